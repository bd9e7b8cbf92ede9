"""Chat formatting with typed content parts, as column expressions only.

A turn is a list of parts: text, image, audio or document.  Formatting visits
the parts in order.  Text is written escaped; each attachment becomes a
placeholder, and its reference and the number of tokens that it expands to are
recorded in the same order.

    <|turn|>role<|body|>text <|image|> text<|end|>

Control strings inside texts and roles get a backslash after their first
character (one more if they have some already), so no text can imitate a
marker, and reading back takes one away again.  Neighbouring texts are joined
before they are escaped, so a marker can't be put together from parts either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tokens that one unit of an attachment expands to: an image's tiles, a
# recording's seconds, a document's pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}

# Beginnings and ends of turns in this template and other common ones.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|/?SYS>)"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|/?SYS>)"

PART = "struct<kind:string,text:string,ref:string,units:bigint>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _kind(part: Column) -> Column:
    """Null means text; a kind that isn't known is handled as a document."""
    return F.when(part["kind"].isNull() | (part["kind"] == "text"), "text").when(
        part["kind"].isin(*TOKENS_PER_UNIT), part["kind"]).otherwise("document")


def _visit(parts: Column) -> Column:
    """The body of a turn.  ``text`` gathers what is said until an attachment ends it."""
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))

    def step(seen: Column, part: Column) -> Column:
        kind = _kind(part)
        return F.when(kind == "text", F.struct(
            seen["done"].alias("done"),
            F.concat(seen["text"], F.coalesce(part["text"], F.lit(""))).alias("text"))).otherwise(F.struct(
                F.concat(seen["done"], escape(seen["text"]), F.lit("<|"), kind, F.lit("|>")).alias("done"),
                F.lit("").alias("text")))

    return F.aggregate(parts, start, step, lambda seen: F.concat(seen["done"], escape(seen["text"])))


def _attachment(part: Column) -> Column:
    rate = F.coalesce(*(F.when(_kind(part) == k, F.lit(n)) for k, n in TOKENS_PER_UNIT.items()))
    return F.struct(_kind(part).alias("kind"), part["ref"].alias("ref"),
                    (F.coalesce(part["units"], F.lit(1)) * rate).alias("n_tokens"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format each conversation of ``turns`` (``conv_id, turn, role, parts``).

    Returns ``conv_id, n_turns, formatted, loss_spans`` (start and length, in
    characters, of what the assistant says) and ``attachments`` (kind,
    reference and tokens, in the order of their placeholders).  Turns are in
    order of ``turn``, null first, then role and text; repeated rows are all
    kept.  Null roles, texts and part lists are empty, and rows without a
    ``conv_id`` form one conversation.  Other columns are left out.
    """
    parts = F.coalesce(F.col("parts").cast(f"array<{PART}>"), F.array().cast(f"array<{PART}>"))
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts")
    ).select(
        "conv_id", "turn", "role",
        F.concat(F.lit("<|turn|>"), escape(F.col("role")), F.lit("<|body|>")).alias("head"),
        _visit(F.col("parts")).alias("body"),
        F.transform(F.filter("parts", lambda p: _kind(p) != "text"), _attachment).alias("files"))
    whole = F.concat("head", "body", F.lit("<|end|>"))
    turn = F.struct("turn", "role", "body", "files", whole.alias("whole"),
                    F.length("head").alias("skip"), F.length("body").alias("n"),
                    F.length(whole).alias("length"))
    talks = said.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Each span starts where the turns before it end.
    walked = F.aggregate(
        "turns", F.struct(F.lit(1).alias("at"),
                          F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda a, t: F.struct(
            (a["at"] + t["length"]).alias("at"),
            F.when(t["role"] == "assistant", F.concat(a["spans"], F.array(F.struct(
                (a["at"] + t["skip"]).alias("start"), t["n"].alias("length")))))
            .otherwise(a["spans"]).alias("spans")))
    return talks.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.whole", "").alias("formatted"),
        walked["spans"].alias("loss_spans"), F.flatten("turns.files").alias("attachments"))


def _turn_fields(formatted: Column, group: int) -> Column:
    """The roles (1) or bodies (2) of a formatted conversation, still escaped."""
    return F.regexp_extract_all(formatted, F.lit(r"(?s)<\|turn\|>(.*?)<\|body\|>(.*?)<\|end\|>"),
                                F.lit(group))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: ``role`` and ``text``, unescaped."""
    return F.arrays_zip(F.transform(_turn_fields(formatted, 1), unescape).alias("role"),
                        F.transform(_turn_fields(formatted, 2), unescape).alias("text"))


def read_parts(formatted: Column) -> Column:
    """The content parts of each turn: ``kind`` and ``text`` (null for attachments).

    A text that says ``<|image|>`` is escaped, so it isn't taken for a placeholder.
    Neighbouring texts come back as one, and empty ones are left out.
    """
    mark = r"<\|(" + "|".join(TOKENS_PER_UNIT) + r")\|>"

    def parts(body: Column) -> Column:
        texts = F.transform(F.split(body, mark, -1), lambda t: F.struct(
            F.lit("text").alias("kind"), unescape(t).alias("text")))
        files = F.transform(F.regexp_extract_all(body, F.lit(mark), F.lit(1)), lambda k: F.struct(
            k.alias("kind"), F.lit(None).cast("string").alias("text")))
        both = F.flatten(F.zip_with(texts, files, lambda t, f: F.array(t, f)))
        return F.filter(both, lambda p: p["kind"].isNotNull() & ~F.coalesce(p["text"] == "", F.lit(False)))

    return F.transform(_turn_fields(formatted, 2), parts)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain text turns (``conv_id, turn, role, text``) and report, read
    back from the result, checksums of all turns and of what is trained on."""
    typed = turns.select("conv_id", "turn", "role", F.array(F.struct(
        F.lit("text").alias("kind"), "text", F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("long").alias("units"))).alias("parts"))
    talks = format_conversations(typed).withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"],
                                                    F.lit("\n")))
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring("formatted", s["start"], s["length"]))), "")
    return talks.withColumn("loss", loss).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
