"""Quality rules for documents, as column expressions only.

A document is compared with ordinary prose of its language by two histograms:
its classes of characters and its most common words.  The Jensen-Shannon
distance of each says how far it is from prose: tables of words, shouted text
and words hung with symbols are far away.  Before that, plain rules reject
texts that are very short or mostly repeat themselves.

The histograms of each language are learned from the corpus itself; given ones
stand in for languages that it holds too little of.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.sources.store import materialize

WHITE = r"[\x20\x09-\x0D]+"

# Shares of characters in ordinary prose: lower-case and other letters, capitals,
# digits, white space, punctuation, symbols.
CHARACTER_SHARES = [0.79, 0.015, 0.003, 0.165, 0.026, 0.001]

# The commonest words of each language, most frequent first.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "on"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "las", "del", "un", "por"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "pour"],
}

# Share of all words that the word of each rank has; alike in these languages.
RANK_SHARES = [0.062, 0.036, 0.026, 0.020, 0.016, 0.014, 0.012, 0.0105, 0.0095, 0.0085, 0.0075,
               0.007]


class Reference(NamedTuple):
    """Ordinary prose of a language: shares of the character classes, its
    commonest words and the share of all words that each has."""
    characters: list[float]
    words: list[str]
    shares: list[float]


GIVEN = {lang: Reference(CHARACTER_SHARES, words, RANK_SHARES) for lang, words in COMMON_WORDS.items()}

N_COMMON = 24             # words in a learned histogram
MIN_LEARNED = 10_000      # words of a language that a histogram is learned from, at least
MAX_LANGUAGES = 100       # languages learned, those with most words first
MIN_WORDS = 50            # below this a document is rejected
MAX_DISTANCE = 0.22       # mean of the two distances beyond which it is rejected


def jensen_shannon(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(F.lit(0.0))

    divergence = F.aggregate(F.zip_with(left, right, lambda p, q: part(p, q) + part(q, p)),
                             F.lit(0.0), lambda total, x: total + x) / 2
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _distances(references: dict[str, Reference], lang: Column) -> Column:
    """Distances ``characters`` and ``words`` of a document to its language, or
    to the nearest one if that is unknown."""
    array = lambda values: F.array(*map(F.lit, values))
    known = F.array(*(F.struct(
        F.lit(name).alias("lang"), array(r.characters).alias("characters"), array(r.words).alias("words"),
        array([*r.shares, max(1 - sum(r.shares), 0.0)]).alias("shares")) for name, r in sorted(references.items())))
    own = F.filter(known, lambda r: r["lang"] == lang)

    def count(r: Column) -> Column:
        found = F.transform(r["words"], lambda w: (
            F.size("_common") - F.size(F.array_remove("_common", w))) / F.col("n_words"))
        return F.struct(r["characters"].alias("characters"), r["shares"].alias("shares"), found.alias("found"))

    def compare(r: Column) -> Column:
        rest = F.greatest(1.0 - F.aggregate(r["found"], F.lit(0.0), lambda total, x: total + x), F.lit(0.0))
        characters = jensen_shannon(F.col("_shares"), r["characters"])
        words = jensen_shannon(F.concat(r["found"], F.array(rest)), r["shares"])
        return F.struct((characters + words).alias("sum"), characters.alias("characters"), words.alias("words"))

    chosen = F.when(F.size(own) > 0, own).otherwise(known)
    return F.array_min(F.transform(F.transform(chosen, count), compare))


def _read_text(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Add the words of each text and the sizes of its character classes."""
    def count(pattern: str) -> Column:
        return F.regexp_count("_rare", F.lit(pattern)).cast("long")

    # Latin small letters and white space make up most texts; the rest is counted by class.
    return docs.withColumns({"_body": F.coalesce(F.col(text), F.lit("")), "_lang": F.col(lang)}).withColumns({
        "_words": F.array_remove(F.split("_body", WHITE), ""),
        "_rare": F.regexp_replace("_body", r"[a-zß-öø-ÿ\x20\x09-\x0D]+", "")}).withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": count(r"[#*$%&|<>]"), "_chars": F.length("_body"),
            "_capitals": count(r"\p{Lu}"), "_digits": count(r"\p{Nd}"),
            "_symbols": count(r"[\p{S}#*%&@/\\]"), "_marks": count(r"[\p{P}&&[^#*%&@/\\]]")})


def _character_classes() -> list[Column]:
    """Sizes of the classes, in the order of ``CHARACTER_SHARES``."""
    white = F.col("_chars") - F.col("word_chars")
    letters = F.col("word_chars") - F.col("_capitals") - F.col("_digits") - F.col("_symbols") - F.col("_marks")
    return [F.greatest(letters, F.lit(0)), F.col("_capitals"), F.col("_digits"), white, F.col("_marks"),
            F.col("_symbols")]


def learn_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, Reference]:
    """Histograms of each language over all its documents.

    A character class has its median share, which tables and other junk do not
    move while they are the minority.  Common words hold a letter.

    Languages with under ``MIN_LEARNED`` words, and those beyond the
    ``MAX_LANGUAGES`` largest, keep the given histograms, if there are any.
    Documents without a language are not counted.
    """
    read = _read_text(docs.select(text, lang), text, lang)
    sizes = (read.groupBy("_lang").agg(F.sum("n_words").alias("n"), *(
        F.percentile_approx(F.when(F.col("n_words") >= MIN_WORDS, c / F.col("_chars")), 0.5).alias(f"c{i}")
        for i, c in enumerate(_character_classes())))
        .where(F.col("_lang").isNotNull() & (F.col("n") >= MIN_LEARNED) & F.col("c0").isNotNull())
        .orderBy(F.desc("n"), "_lang").limit(MAX_LANGUAGES).collect())
    if not sizes:
        return GIVEN
    total = {r["_lang"]: r["n"] for r in sizes}
    by_count = Window.partitionBy("_lang").orderBy(F.desc("n"), "word")
    words = (docs.where(F.col(lang).isin(list(total)))
             .select(F.col(lang).alias("_lang"), F.explode(F.split(text, WHITE)).alias("word"))
             .where(F.col("word").rlike(r"\p{L}")).groupBy("_lang", "word").agg(F.count("*").alias("n"))
             .withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= N_COMMON)
             .orderBy("_lang", "rank").collect())
    learned = {}
    for r in sizes:
        classes, own = list(r[2:]), [w for w in words if w["_lang"] == r["_lang"]]
        learned[r["_lang"]] = Reference([c / sum(classes) for c in classes], [w["word"] for w in own],
                                        [w["n"] / r["n"] for w in own])
    return {**GIVEN, **learned}


def rate_documents(docs: DataFrame, text: str = "text", lang: str = "lang",
                   references: dict[str, Reference] = GIVEN) -> DataFrame:
    """Add counts, distances and the verdict ``kept`` to every document.

    Added columns: ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words`` (words in three-word
    windows that occur twice or more in the text), ``base_failed``,
    ``character_distance``, ``word_distance`` (both null below the minimum
    length) and ``kept``.  Columns of ``docs`` with these names are replaced.  A null
    text has no words and is rejected; without a known language the nearest
    of the ``references`` counts; repeated rows are each rated.
    """
    # The caller's columns travel as one, so that none of their names can clash.
    own = [F.col(f"`{c}`") for c in docs.columns]
    packed = docs.select(F.struct(*own).alias("_row"), F.col(text).alias("_text"), F.col(lang).alias("_lang"))
    counted = _read_text(packed, "_text", "_lang").withColumn(
        "_lines", F.filter(F.split("_body", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    windows = counted.withColumns({
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.slice(F.transform("_words", lambda w, i: F.xxhash64(
            w, F.get("_words", i + 1), F.get("_words", i + 2))),
            1, F.greatest(F.size("_words") - 2, F.lit(0))),
    })
    # Only texts that repeat a window sort their windows; equal ones are then neighbours.
    placed = windows.withColumns({"_keys": F.sort_array("_windows"), "_placed": F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda x, i: F.struct(x.alias("w"), i.alias("i")))))})
    repeated = placed.withColumn("_repeated", F.sort_array(F.transform(
        F.filter("_placed", lambda x, i: ((F.get("_keys", i + 1) == x["w"])
                                          | (F.get("_keys", i - 1) == x["w"]))),
        lambda x: x["i"])))
    # Windows overlap: each adds the words that the one before it does not cover.
    covered = F.aggregate("_repeated", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
                          lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(i, a["upto"])).alias("n"),
                                                (i + 3).alias("upto")))["n"]
    every_common = sorted({w for r in references.values() for w in r.words})
    compared = repeated.withColumns({
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        "_common": F.filter("_words", lambda w: w.isin(every_common)),
        "_shares": F.transform(F.array(*_character_classes()), lambda x: x / F.greatest("_chars", F.lit(1))),
    }).withColumn("_distance", F.when(F.col("n_words") >= MIN_WORDS, _distances(references, F.col("_lang"))))
    rated = compared.withColumns({
        "character_distance": F.col("_distance.characters"), "word_distance": F.col("_distance.words"),
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    }).withColumn("kept", ~F.col("base_failed") & (F.col("_distance.sum") <= 2 * MAX_DISTANCE))
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             "character_distance", "word_distance", "kept"]
    return rated.select(*(F.col("_row")[c].alias(c) for c in docs.columns if c not in added), *added)


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep.

    The ratings are written before the filter applies.  Spark would otherwise
    push the filter below them and repeat their work for every array element.
    """
    return materialize(rate_documents(docs, references=learn_references(docs)), "rated-documents").where("kept").select(*docs.columns)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, distances and verdict of every document, without its text."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    return rate_documents(docs, references=learn_references(docs)).drop("text", "lang")
