"""Fill-in-the-middle examples against a plain version.  All texts are made up."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from tripstar.llm.fill_in_middle import FenwickTree, infill_examples, restore_text

TEXTS = ["", None, "a", "é", "one two, three", "x" * 3000, "no <M> twice", "Ĉu 東京 ok?\n" * 90,
         " ", "<", "a<S", "<P", ">" * 700] + [f"word{i} and more {'ü' * i}" for i in range(200)]


def plain_example(key, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(p) for p in (units[:low], units[low:high], units[high:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = (f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else
              f"<P>{prefix}<S>{suffix}<M>{middle}")
    return len(units), form, len(prefix), len(middle), output


def test_examples_match_plain_version_and_restore(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(TEXTS)] + [(None, "null key", "", ""),
                                                                     (4, TEXTS[4], "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, key string")
    found = infill_examples(docs).withColumn(
        "restored", restore_text(F.col("output"), F.col("form"))).collect()
    texts = {row[0]: row[1] for row in rows}
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r)[1:6] == plain_example(r["key"], texts[r["key"]])
        assert r["restored"] == (texts[r["key"]] or "")
    assert {r["form"] for r in found} == {"plain", "spm", "psm"}
    assert infill_examples(docs.limit(0)).collect() == []


def test_tree_finds_every_item():
    counts = np.array([0, 3, 0, 0, 2, 5, 0, 1, 0])
    tree = FenwickTree(counts)
    assert tree.before(np.arange(10)).tolist() == [0, *np.cumsum(counts)]
    block, rest = tree.find(np.arange(counts.sum() + 1))
    expected = [(b, i) for b, n in enumerate(counts) for i in range(n)]
    assert list(zip(block[:-1].tolist(), rest[:-1].tolist())) == expected
    assert block[-1] >= len(counts)
