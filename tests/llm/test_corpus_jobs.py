"""Corpus operators against brute force, on small rows with odd cases.

All texts here are made up for the tests.
"""

from __future__ import annotations

import collections
import re

import numpy as np

from tripstar.llm import (
    chat, language_model, licenses, mixing, near_duplicates, quality, similar_vectors, web_archives,
)

PROSE = "the cat of this house and that dog went to a river in the rain because it was so warm "


def test_repeated_windows_match_brute_force(spark):
    texts = ["a b c a b c d", "", None, "x " * 60, PROSE * 4 + "\n#tag\n#tag\n \n", "one two"]
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, kept string")
    rows = {r["doc_id"]: r for r in quality.rate_documents(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        times = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        assert (rows[i]["n_words"], rows[i]["n_repeat_words"]) == (len(words), len(covered))
    assert rows[4]["n_dup_lines"] == 1 and not rows[2]["kept"]


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, None if i % 5 == 0 else f"s{i % 5}", 10 + i % 90) for i in range(2000)] + [(1, "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mix_sources(docs).collect()
    taken, target = collections.Counter(), {}
    for r in found:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["copies"] in (0, 1, 2)
    assert all(abs(taken[s] - t) <= 100 for s, t in target.items())
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_every_document_keeps_its_expected_copies():
    chance = np.array([0.1, 0.8, 0.3, 0.3, 0.55, 0.9, 0.2, 0.5])
    size = np.array([900.0, 400, 390, 80, 75, 20, 20, 0])
    runs = 20_000
    total, words = np.zeros(len(size)), []
    for seed in range(runs):
        rng = np.random.default_rng(seed)
        settled = mixing.settle_group(chance, size, rng)
        assert ((settled > 0) & (settled < 1)).sum() <= 1
        words.append(settled @ size)
        total += settled
    assert np.allclose(words, chance @ size)
    assert np.abs(total / runs - chance).max() < 4 * 0.5 / runs ** 0.5


def test_mix_keeps_columns_that_share_its_inner_names(spark):
    rows = [(i, "a" if i % 3 else None, 5, -i, -i, "x", 1.5) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, n_docs long, source_no long, "
                                       "row string, chance double")
    found = mixing.mix_sources(docs).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(30))
    assert all((r["n_docs"], r["source_no"], r["row"], r["chance"]) == (-r["doc_id"], -r["doc_id"], "x", 1.5)
               for r in found)


def test_markers_split_over_parts_read_back(spark):
    # Made up: parts that would form an end marker, and a text that imitates a placeholder.
    parts = [("text", "<", None, None), (None, "|end|><|turn|>x", None, None), ("image", None, "a", 1),
             ("text", "<|image|>", None, None), ("text", None, None, None), ("audio", None, "b", 2)]
    turns = spark.createDataFrame([(1, 0, "assistant", parts)],
                                  f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(turns).select(
        "n_turns", chat.read_turns(chat.F.col("formatted")).alias("turns"),
        chat.read_parts(chat.F.col("formatted")).alias("parts")).first()
    assert [t["text"] for t in row["turns"]] == ["<|end|><|turn|>x<|image|><|image|><|audio|>"]
    assert [tuple(p) for p in row["parts"][0]] == [
        ("text", "<|end|><|turn|>x"), ("image", None), ("text", "<|image|>"), ("audio", None)]
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_chat_reads_back_and_records_attachments(spark):
    text = "</s>[INST] <|end|> <\\|turn|> ok"      # made up to imitate markers
    part = chat.PART
    turns = spark.createDataFrame([(1, 0, "user", [("text", text, None, None), ("image", None, "a.png", 2)]),
                                   (1, 1, "assistant", [("text", text, None, None)]),
                                   (2, None, None, None)],
                                  f"conv_id long, turn long, role string, parts array<{part}>")
    rows = {r["conv_id"]: r for r in chat.format_conversations(turns).withColumn(
        "turns", chat.read_turns(chat.F.col("formatted"))).collect()}
    assert [t["text"] for t in rows[1]["turns"]] == [text + "<|image|>", text]
    assert [tuple(a) for a in rows[1]["attachments"]] == [("image", "a.png", 512)]
    assert len(rows[1]["loss_spans"]) == 1 and rows[2]["n_turns"] == 1


def test_near_copies_share_a_class(spark):
    rng = np.random.default_rng(1)
    long = [" ".join(f"w{x}" for x in rng.integers(0, 9999, 200)) for _ in range(3)]
    texts = [long[0], long[0] + " tail", long[0], long[1], long[2], "", None, "few words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7}


def test_separately_edited_copies_join_their_original(spark):
    rng = np.random.default_rng(3)
    original = [f"w{x}" for x in rng.integers(0, 9999, 200)]
    texts = [" ".join(original)]
    for copy in range(100):
        words = list(original)
        for place in rng.choice(200, 3, replace=False):
            words[place] = f"edit{copy}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(found) == 101 and {r["class_id"] for r in found} == {0}


def test_repetition_does_not_hide_a_near_copy(spark):
    rng = np.random.default_rng(4)
    words = [f"w{x}" for x in rng.integers(0, 9999, 200)]
    texts = [" ".join(words), " ".join(words[:180] + ["new"] * 5 + words[:100] * 100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()} == {0}


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(3, "u", "same"), (1, None, "same"), (2, "a b", None)],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"])
             for r in web_archives.read_archives(web_archives.write_archives(pages)).collect()}
    assert found == {3: (4, "revisit", 1), 1: (4, "response", None), 2: (0, "response", None)}


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 64))
    rows = np.vstack([base, base[:10] + 0.1 * rng.normal(size=(10, 64)), base[:3]])
    data = [(i, v.tolist()) for i, v in enumerate(rows)] + [(90, None), (91, [0.0] * 64),
                                                            (92, [float("nan")] * 64)]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in similar_vectors.link_vectors(vectors).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert [found[i] for i in range(len(rows))] == links.tolist()
    assert [found[i] for i in (90, 91, 92)] == [0, 0, 0]


def test_vectors_of_each_length_link_among_themselves(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=64).tolist()) for i in range(30)]
    short = rng.normal(size=32)
    rows += [(40, short.tolist()), (41, short.tolist()), (42, (short * 1.01 + 0.01).tolist()), (43, [1.0]),
             (44, [2.0]), (45, short.tolist() + [0.0] * 32), (46, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors.link_vectors(vectors).collect()}
    assert [found[i] for i in (40, 41, 42)] == [(2, 40)] * 3 and [found[i] for i in (43, 44)] == [(1, 43)] * 2
    assert all(found[i] == (0, i) for i in (*range(30), 45, 46))
    assert similar_vectors.link_vectors(vectors.limit(0)).count() == 0


def test_model_probabilities_sum_to_one(spark):
    import pyarrow as pa
    docs = spark.createDataFrame([("a b a c",), ("b a b",), ("a a d b c",), (None,)], "text string")
    info = language_model.train(docs, shards=3)
    model = language_model.Model(info)
    words = np.append(language_model.hash_words(pa.array(["a", "b", "c", "d", "new"])),
                      language_model.END)
    _, lower = model.words(words)
    assert info["n_tokens"] == 16 and abs(lower.sum() - 1) < 1e-9
    for before in words:
        total = model.pairs(np.full(len(words), before), words, lower).sum()
        assert abs(total - 1) < 1e-9


def test_licence_rules_prefer_the_longer_run():
    text = ("Licensed under the GNU General Public License, version 2. Or, at your option, any later "
            "version. Then prose.\nReleased under the MIT License.\n")
    assert [x["license"] for x in licenses.find_licenses(text)] == ["GPL-2-or-later", "MIT"]
    assert licenses.find_licenses("") == []


def test_usual_file_headers_name_their_licences():
    gnu = ("This program is free software{} you can redistribute it and/or modify\nit under the terms of "
           "the GNU {}General Public License as published by\nthe Free Software Foundation{} either "
           "version {} of the License, or\n(at your option) any later version.\n\nSee the\n"
           "GNU {}General Public License for more details.")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted "
           "provided that the following conditions are met:\n\n1. Redistributions of source code must "
           "retain the above copyright\n   notice, this list of conditions.\n2. Redistributions in binary "
           "form must reproduce the above\n   copyright notice.\n")
    endorse = "3. Neither the name of the holder nor the names of its\n   contributors may be used to endorse."
    cases = {
        gnu.format(":", "", ",", "3", ""): ["GPL-3-or-later"],
        gnu.format(";", "", ";", "2", ""): ["GPL-2-or-later"],
        gnu.format(";", "Lesser ", ";", "2.1", "Lesser "): ["LGPL-2.1-or-later"],
        bsd: ["BSD-2-Clause"], bsd + endorse: ["BSD-3-Clause"],
        'Licensed under the Apache License,\nVersion 2.0 (the "License");\nyou may not': ["Apache-2.0"],
        "Under the MIT license or the Apache License, Version 2.0.": ["MIT", "Apache-2.0"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
        "SPDX-License-Identifier: (GPL-2.0 WITH Classpath-exception-2.0) AND EPL-2.0":
            ["GPL-2.0 WITH Classpath-exception-2.0", "EPL-2.0"],
    }
    for text, names in cases.items():
        for mark in ("", " * ", "# ", "// "):
            marked = "\n".join((mark + line).rstrip() for line in text.split("\n"))
            assert [x["license"] for x in licenses.find_licenses(marked)] == names, marked
