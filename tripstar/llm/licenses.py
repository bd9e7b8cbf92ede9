"""Licences of documents, recognised by their sentences.

Sentences are normalised and looked up among known licence sentences.  The
identifiers found, in order, are then matched against rules; the first rule
that fits at a place names the licence, so a full text wins over a mention.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.arrow_text import bounded_chunks, text_array

# What may stand between the name of a GNU licence and its version, or before both.
OF = r"(?:version (\d(?: \d)?) of the )?"
BY = r"(?: as published by the free software foundation)?(?: either)?(?: version| v)?"
DATED = r"version (\d(?: \d)?) (?:\d+ )?[a-z]+ \d{4}"
NOT_ENDORSE = r"(?:neither the names? of|the names? of?) .*?(?:may|must) (?:not )?be used to endorse"

# Known sentences: a word that each holds, and its pattern in normalised text.
# What a group matches (a version or variant) becomes part of the identifier.
SENTENCES = {
    # Titles of whole licence texts, and sentences that stand at or near their ends.
    "gpl-text": ("license", rf"^gnu general public license {DATED}"),
    "lgpl-text": ("license", rf"^gnu (?:lesser|library) general public license {DATED}"),
    "agpl-text": ("license", rf"^gnu affero general public license {DATED}"),
    "gfdl-text": ("license", rf"^gnu free documentation license {DATED}"),
    "apache-text": ("license", rf"^apache license {DATED}"),
    "mpl-text": ("license", r"^mozilla public license version (\d \d)$"),
    "epl-text": ("license", r"^eclipse public license(?: version| v)? ?(\d \d)$"),
    "eupl-text": ("licence", r"^european union public licence v ?(\d \d)"),
    "artistic-text": ("license", r"^the artistic license(?: (\d \d))?$"),
    "close": ("", r"end of terms and conditions|instead of this license|why not lgpl html"
                  r"|that s all there is to it|choose that version for the library"
                  r"|how to apply and follow the gnu agpl|permit their use in free software"
                  r"|limitations under the license$|as defined by the mozilla public license"
                  r"|exhibit a may differ slightly|license the source code under secondary licenses"
                  r"|waives its rights to a jury trial|production of a new eupl version|^the end$"),
    # Sentences of short licences.
    "mit-grant": ("permission", r"permission is hereby granted free of charge to any person obtaining a copy"),
    "mit-notice": ("permission", r"the above copyright notice and this permission notice(?: \w+){0,5} shall be included"),
    "as-is": ("provided", r"(?:the|this) software is provided (?:by .*? )?as is"),
    "boost-grant": ("permission", r"permission is hereby granted free of charge to any person or organization obtaining"),
    "bsd-grant": ("redistribution", r"redistribution and use (?:in|of this software in) source and binary forms"),
    "bsd-source": ("redistributions", r"redistributions of source code must retain the (?:above )?copyright notice"),
    "bsd-binary": ("redistributions", r"redistributions in binary form must reproduce the above copyright notice"),
    "bsd-advert": ("advertising", r"all advertising materials mentioning features or use of this software"),
    "bsd-endorse": ("endorse", NOT_ENDORSE),
    "isc-grant": ("permission", r"permission to use copy modify and (?:or )?distribute this software for any purpose "
                                r"with or without fee is hereby granted provided"),
    "0bsd-grant": ("permission", r"permission to use copy modify and (?:or )?distribute this software for any purpose "
                                 r"with or without fee is hereby granted"),
    "postgresql-grant": ("permission", r"permission to use copy modify and distribute this software and its documentation "
                                       r"for any purpose without fee and without a written agreement"),
    "hpnd-grant": ("permission", r"permission to use copy modify (?:and )?distribute (?:and sell )?this software and its "
                                 r"documentation for any purpose(?: and without fee| is hereby granted)"),
    "zlib-grant": ("permission", r"permission is granted to anyone to use this software for any purpose"),
    "unlicense-grant": ("unencumbered", r"this is free and unencumbered software released into the public domain"),
    # Mentions by name.
    "agpl": ("license", rf"{OF}gnu affero general public license{BY}(?: ?(3)\b)?"),
    "lgpl": ("license", rf"{OF}gnu (?:lesser|library) general public license{BY}(?: ?([23](?: 1)?)\b)?"),
    "gpl": ("license", rf"{OF}gnu general public license{BY}(?: ?([123])\b)?"),
    "gfdl": ("license", r"gnu free documentation license(?: version| v)?(?: ?(1 \d)\b)?"),
    "later": ("later", r"or (?:at your option )?any later version|(?<=\d )or later\b"),
    "apache": ("apache", r"apache (?:software )?license(?: version| v)? ?([12](?: \d)?)\b|apache ([12](?: \d)?) license"),
    "mpl": ("license", r"mozilla public license(?: version| v)? ?([12] \d)"),
    "epl": ("license", r"eclipse public license(?: version| v)? ?([12] \d)"),
    "eupl": ("licen[sc]e", r"european union public licen[sc]e(?: version| v)? ?(1 \d)"),
    "cddl": ("license", r"common development and distribution license(?: cddl)?(?: version| v)? ?(1 \d)"),
    "boost": ("license", r"boost software license(?: version| v)? ?(1 0)"),
    "ofl": ("license", r"sil open font license(?: version| v)? ?(1 \d)"),
    "psf": ("license", r"(?:python software foundation|psf) license(?: agreement)?(?: version)? (2)\b"),
    "artistic": ("license", r"artistic license(?: version| v)? ?([12] 0)"),
    "wtfpl": ("license", r"do what the fuck you want to public license"),
    "mit": ("mit", r"(?:under|by) the (?:terms of the )?mit license|mit licensed?$|^license mit$"),
    "bsd": ("bsd", r"\bbsd ([234]) clause|\b([234]) clause bsd"),
    "cc0": (r"\bcc0|creative", r"\bcc0\b|creative commons zero"),
    "cc": (r"\bcc|creative", r"(?:\bcc|creative commons) (by(?: nc)?(?: sa| nd)?)\b(?: license)?(?: (\d \d))?"),
    "cc-words": ("creative", r"creative commons (attribution(?: non ?commercial)?(?: share ?alike| no ?deriv\w*)?)"
                             r"(?: (\d \d))?"),
    "reserved": ("reserved", r"^(?:copyright .*)?all rights reserved$"),
}

# Usual spelling of common licence tags; others stay as written.
TAGS = ["AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0",
        "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC",
        "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MPL-2.0"]

# Ordered rules: a run of identifiers and the licence that it means.  Braces
# take what the first such sentence's pattern caught.  ``...`` stands for all
# that a whole text says, other licences' names included, up to its end.
RULES = [
    *(((f"{name.lower()}-text", *rest), f"{name}-{{}}") for rest in ((..., "close"), ())
      for name in ("GPL", "LGPL", "AGPL", "GFDL", "Apache", "MPL", "EPL", "EUPL", "Artistic")),
    (("mit-grant", "bsd-source", "bsd-binary"), "NCSA"),
    (("mit-grant", "mit-notice", "as-is"), "MIT"), (("mit-grant", "mit-notice"), "MIT"),
    (("mit-grant",), "MIT"), (("boost-grant",), "BSL-1.0"), (("isc-grant",), "ISC"), (("0bsd-grant",), "0BSD"),
    (("postgresql-grant",), "PostgreSQL"), (("hpnd-grant",), "HPND"), (("zlib-grant",), "Zlib"),
    (("unlicense-grant",), "Unlicense"), (("wtfpl",), "WTFPL"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-advert"), "BSD-4-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-endorse"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("agpl", "later"), "AGPL-{}-or-later"), (("lgpl", "later"), "LGPL-{}-or-later"),
    (("gpl", "later"), "GPL-{}-or-later"), (("gfdl", "later"), "GFDL-{}-or-later"),
    (("agpl",), "AGPL-{}"), (("lgpl",), "LGPL-{}"), (("gpl",), "GPL-{}"), (("gfdl",), "GFDL-{}"),
    (("apache",), "Apache-{}"), (("mpl",), "MPL-{}"), (("epl",), "EPL-{}"), (("eupl",), "EUPL-{}"),
    (("cddl",), "CDDL-{}"), (("boost",), "BSL-{}"), (("ofl",), "OFL-{}"), (("psf",), "PSF-{}"),
    (("artistic",), "Artistic-{}"), (("mit",), "MIT"), (("bsd",), "BSD-{}-Clause"), (("cc0",), "CC0-1.0"),
    (("cc",), "CC-{}"), (("cc-words",), "CC-{}"), (("spdx",), "{}"), (("reserved",), "All rights reserved"),
]

# A rule's first sentence holds its word, so texts with none of these words have no licence.
FIRST = {names[0] for names, _ in RULES} - {"spdx"}
HINT = "(?i)spdx|" + "|".join(sorted({SENTENCES[name][0] for name in FIRST}))
PATTERNS = {name: (re.compile(word), re.compile(pattern)) for name, (word, pattern) in SENTENCES.items()}
CC_PARTS = {"commercial": " nc", "share": " sa", "deriv": " nd"}
SPELLING = {tag.lower(): tag for tag in TAGS}
COMMENT = re.compile(r"(?m)^[ \t]*(?:/\*+|\*+/?|#+|//+|;+|--+|%+|<!--)(?=\s|$)")
TAG = r"\(*[A-Za-z0-9][\w.+:-]*\)*"
SPDX = re.compile(rf"(?i:SPDX-License-Identifier):[ \t]*({TAG}(?:\s+(?:AND|OR|WITH)\s+{TAG})*)")
# The dot of "v. 2.0" ends no sentence.  One goes on in the next line if that starts in lower case or with a
# word that licence names are made of.
END = r"(?:(?<! v)[.!?](?=\s|$)|(?=\n)|$)"
WRAP = (r"(?:\n(?=[ \t]*[a-z(])|(?<=ersion)\n(?=[ \t]*\d)|(?<=[\w,;])\n(?=[ \t]*(?:GNU|Affero|Lesser|"
        r"Library|General|Public|Free|Software|Foundation|License|Version|Apache|Mozilla|MIT|BSD)\b))")
SENTENCE = re.compile(rf"[^\n]+?{END}(?:{WRAP}[^\n]*?{END})*")


def normalise(sentence: str) -> str:
    """Lower case, without punctuation; one space between words."""
    return " ".join(re.findall(r"\w+", sentence.lower()))


def identify(sentence: str) -> list[tuple[str, str]]:
    """Identifiers in a normalised sentence, in order, each with the version or
    variant that it names."""
    hits = sorted(((m.start(), i, name, m) for i, (name, (word, pattern)) in enumerate(PATTERNS.items())
                   if word.search(sentence) for m in pattern.finditer(sentence)), key=lambda hit: hit[:2])
    found, end = [], 0
    for start, _, name, match in hits:
        if start < end:
            continue
        end = match.end()
        parts = [g for g in match.groups() if g]
        if name == "cc-words":
            parts[0] = "by" + "".join(short for word, short in CC_PARTS.items() if word in parts[0])
        if name.startswith("cc"):
            parts[:1] = [p.upper().replace(" ", "-") for p in parts[:1]]
        found.append((name, "-".join(p.replace(" ", "." if p[0].isdigit() else "-") for p in parts)))
    return found


def tagged(expression: str) -> list[str]:
    """Licences of a tag's expression; an exception stays with its licence."""
    words = [w.rstrip(".:-") for w in re.sub(r"[()]", " ", expression).split()]
    names = re.split(r" (?:AND|OR) ", " ".join(SPELLING.get(w.lower(), w) for w in words))
    return [n for n in names if n not in ("NONE", "NOASSERTION")]


def run_length(names: list[str], at: int, rule: tuple) -> int:
    """How many identifiers from a place on fit a rule; 0 if they don't.

    A whole text reaches to the last closing sentence before the next title.
    """
    if ... not in rule:
        return len(rule) if tuple(names[at:at + len(rule)]) == rule else 0
    if names[at] != rule[0]:
        return 0
    last = 0
    for i in range(at + 1, len(names)):
        if names[i].endswith("-text"):
            break
        if names[i] == rule[-1]:
            last = i + 1 - at
    return last


def find_licenses(text: str) -> list[dict]:
    """Licences of a text in order: ``license, sentences, start, end`` (characters)."""
    blank = lambda m: re.sub(r"[^\n]", " ", m.group())
    text = COMMENT.sub(blank, text)      # places stay the same
    known = [("spdx", name, m.start(), m.end()) for m in SPDX.finditer(text)
             for name in tagged(m.group(1))]
    known += [(*hit, m.start(), m.end()) for m in SENTENCE.finditer(SPDX.sub(blank, text))
              for hit in identify(normalise(m.group()))]
    known.sort(key=lambda k: k[2])
    names = [k[0] for k in known]
    found, at = [], 0
    while at < len(known):
        # A copyright line above a licence's own text reserves nothing more.
        granted = names[at] == "reserved" and at + 1 < len(names) and names[at + 1].endswith("-grant")
        for rule, license_name in [] if granted else RULES:
            if length := run_length(names, at, rule):
                run = known[at:at + length]
                detail = next((k[1] for k in run if k[1]), "") if "{}" in license_name else ""
                name = license_name.replace("-{}", f"-{detail}" if detail else "").replace("{}", detail)
                # "See the GNU General Public License" after its notice is no other licence.
                if detail or "{}" not in license_name or not any(
                        f["license"].startswith(f"{name}-") for f in found):
                    found.append({"license": name, "sentences": [k[0] for k in run],
                                  "start": run[0][2], "end": run[-1][3]})
                at += length
                break
        else:
            at += 1
    return found


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences of every document: ``doc_id``, ``licenses`` (distinct names in
    order of appearance) and ``found`` (each one's sentences and place).  Both
    lists are empty for texts without a known licence, and for null texts."""
    item = pa.struct([("license", pa.string()), ("sentences", pa.list_(pa.string())),
                      ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in bounded_chunks(batches, text):
            texts = text_array(chunk, text)
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            for i in pc.indices_nonzero(pc.match_substring_regex(texts, HINT)).to_pylist():
                found[i] = find_licenses(texts[i].as_py())
            names = [list(dict.fromkeys(x["license"] for x in hits)) for hits in found]
            yield pa.RecordBatch.from_pydict({
                "doc_id": chunk.column(key).combine_chunks(),
                "licenses": pa.array(names, pa.list_(pa.string())),
                "found": pa.array(found, pa.list_(item))})

    return docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(
        scan, "doc_id long, licenses array<string>, found array<struct<license:string,"
              "sentences:array<string>,start:long,end:long>>")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named or quoted in each document of the corpus."""
    return scan_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
