"""A word language model of the whole corpus, for scoring its documents.

The model is an interpolated modified Kneser-Ney bigram model.  Tasks count
word pairs, Spark brings each context's pairs together in a shard, and every
shard is stored as sorted arrays of hashes in the shared folder.  Scoring tasks
memory-map the shards and look up their pairs in sorted order, so a worker
holds no part of the model of its own.

Tokens are words in lower case (A to Z only) and one end for each text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.arrow_text import bounded_chunks, hash_words, mix64, split_words, text_array
from tripstar.llm.files import map_array, new_folder, open_output

BEGIN, END = np.uint64(2), np.uint64(1)
CHUNK = 32 << 20
ROWS = "shard int, path string, sizes array<long>, a binary, b binary, c binary"
SCHEMA = pa.schema([("shard", pa.int32()), ("path", pa.string()), ("sizes", pa.list_(pa.int64())),
                    ("a", pa.binary()), ("b", pa.binary()), ("c", pa.binary())])


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each token, of the token before it, and the text of each."""
    words, counts = split_words(pc.ascii_lower(texts))
    ends = np.cumsum(counts)
    current = np.insert(hash_words(words), ends, END)
    owner = np.repeat(np.arange(len(counts)), counts + 1)
    before = np.concatenate([[BEGIN], current[:-1]]) if len(current) else current
    before[np.concatenate([[0], (ends + np.arange(1, len(ends) + 1))[:-1]])
           if len(ends) else np.zeros(0, int)] = BEGIN
    return current, before, owner


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (mix64(hashes) % np.uint64(shards)).astype(np.int32)


def pair_key(before: np.ndarray, current: np.ndarray) -> np.ndarray:
    return mix64(mix64(before) ^ current)


def sum_by(keys: tuple[np.ndarray, ...], values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order (the first key counts most), with summed values."""
    order = np.lexsort(keys[::-1])
    keys = tuple(k[order] for k in keys)
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    first = np.flatnonzero(new)
    sums = np.add.reduceat(values[order], first, axis=0) if len(first) else values[:0]
    return *(k[first] for k in keys), sums


def _row(shard: int, path=None, sizes=None, a=b"", b=b"", c=b"") -> dict:
    return {"shard": int(shard), "path": path, "sizes": sizes, "a": a, "b": b, "c": c}


def _by_shard(shard: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order])) + 1
    for part in np.split(order, cuts) if len(order) else []:
        yield pa.RecordBatch.from_pylist(
            [_row(shard[part[0]], **{n: x[part].tobytes() for n, x in zip("abc", columns)})], SCHEMA)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """The rows of each shard of a partition that is sorted by shard."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and held[0]["shard"] != row["shard"]:
                yield held[0]["shard"], held
                held = []
            held.append(row)
    if held:
        yield held[0]["shard"], held


def _join(rows: list[dict], name: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(r[name] for r in rows), dtype)


def _write_arrays(folder: str, arrays: list[np.ndarray]) -> str:
    path = f"{folder}/{uuid.uuid4().hex}.bin"
    with open_output(path) as stream:
        for array in arrays:
            stream.write(array.tobytes())
    return path


def count_of_counts(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def train(docs: DataFrame, text: str = "text", shards: int | None = None) -> dict:
    """Count the tokens of all texts and store the model.

    Returns its description: the files of each shard and the corpus totals.
    ``shards`` grows with the input, so that each fits a task's memory.  A null
    text is empty and counts as one end.
    """
    shards = shards or max(64, 2 * docs.rdd.getNumPartitions())
    folder = new_folder(docs.sparkSession, "language-model")

    def count(batches):
        for chunk in bounded_chunks(batches, text, CHUNK):
            current, before, _ = tokens(text_array(chunk, text))
            before, current, n = sum_by((before, current), np.ones(len(current), np.uint32))
            yield from _by_shard(shard_of(before, shards), before, current, n.astype(np.uint32))

    def store_pairs(batches):
        """Store each shard's pairs and contexts; pass on what each word follows."""
        for shard, rows in _shards(batches):
            before, current, n = sum_by((_join(rows, "a", np.uint64), _join(rows, "b", np.uint64)),
                                        _join(rows, "c", np.uint32))
            keys = pair_key(before, current)
            order = np.argsort(keys)
            once = n[order] == 1
            kinds = np.stack([n, n == 1, n == 2, n > 2], axis=1).astype(np.uint32)
            contexts, stats = sum_by((before,), kinds)
            arrays = [keys[order][once], keys[order][~once], contexts,
                      n[order][~once].astype(np.uint32), stats.astype(np.uint32)]
            sizes = [len(arrays[0]), len(arrays[1]), len(contexts), *count_of_counts(n)]
            yield pa.RecordBatch.from_pylist(
                [_row(shard, _write_arrays(folder, arrays), sizes)], SCHEMA)
            word, sums = sum_by((current,), np.stack([np.ones(len(n), np.int64), n], axis=1))
            yield from _by_shard(shard_of(word, shards), word, sums[:, 0].astype(np.uint32),
                                 sums[:, 1].astype(np.uint32))

    def store_words(batches):
        for shard, rows in _shards(batches):
            for row in rows:
                if row["path"]:
                    yield pa.RecordBatch.from_pylist([row], SCHEMA)
            values = np.stack([_join(rows, "b", np.uint32), _join(rows, "c", np.uint32)], axis=1)
            word, sums = sum_by((_join(rows, "a", np.uint64),), values.astype(np.int64))
            if len(word):
                sizes = [len(word), int(sums[:, 0].sum()), int(sums[:, 1].sum()),
                         *count_of_counts(sums[:, 0]), int((sums[:, 0] > 2).sum())]
                path = _write_arrays(folder, [word, sums])
                yield pa.RecordBatch.from_pylist([_row(shard, path, sizes, a=b"w")], SCHEMA)

    def gathered(rows: DataFrame) -> DataFrame:
        return rows.repartition(shards, "shard").sortWithinPartitions("shard")

    counted = docs.select(text).mapInArrow(count, ROWS)
    stored = gathered(gathered(counted).mapInArrow(store_pairs, ROWS)).mapInArrow(store_words, ROWS)
    files = stored.select("shard", "path", "sizes", F.octet_length("a").alias("words")).collect()
    pairs = {r["shard"]: (r["path"], r["sizes"]) for r in files if not r["words"]}
    words = {r["shard"]: (r["path"], r["sizes"]) for r in files if r["words"]}
    total = lambda table, i: sum(sizes[i] for _, sizes in table.values())
    return {"shards": shards, "pairs": pairs, "words": words,
            "n_words": total(words, 0), "n_pairs": total(words, 1), "n_tokens": total(words, 2),
            "pair_discounts": discounts([total(pairs, i) for i in range(3, 7)]),
            "word_discounts": discounts([total(words, i) for i in range(3, 7)]),
            "word_kinds": [total(words, 3), total(words, 4), total(words, 7)]}


def discounts(n: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more; by halves if the corpus is
    too small to estimate it."""
    if not all(n):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n[0] / (n[0] + 2 * n[1])
    found = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0, *np.clip(found, 0.05, [0.95, 1.95, 2.95])])


def find(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return at, sorted_keys[at] == wanted


class Model:
    """Looks up probabilities in the memory-mapped arrays of a stored model."""

    def __init__(self, info: dict):
        self.info = info

    def _parts(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        shard = shard_of(hashes, self.info["shards"])
        order = np.argsort(shard, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else []:
            yield int(shard[part[0]]), part

    def words(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token count of each word and its probability whatever stands before it."""
        info, kinds = self.info, np.zeros((len(word), 2), np.int64)
        for shard, part in self._parts(word):
            if shard in info["words"]:
                path, (n, *_) = info["words"][shard]
                at, there = find(map_array(path, np.uint64, 0, n), word[part])
                values = map_array(path, np.int64, 8 * n, 2 * n).reshape(n, 2)
                kinds[part[there]] = values[at[there]]
        cut = info["word_discounts"]
        pairs = max(info["n_pairs"], 1)
        spare = float(cut[1:] @ info["word_kinds"]) / pairs if info["n_pairs"] else 1.0
        own = (kinds[:, 0] - cut[np.minimum(kinds[:, 0], 3)]) / pairs
        return kinds[:, 1], own + spare / (info["n_words"] + 1)

    def pairs(self, before: np.ndarray, current: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Probability of each word after another; ``lower`` is that without context."""
        cut, found = self.info["pair_discounts"], lower.copy()
        for shard, part in self._parts(before):
            if shard not in self.info["pairs"]:
                continue
            path, (ones, more, contexts, *_) = self.info["pairs"][shard]
            wanted = pair_key(before[part], current[part])
            order = np.argsort(wanted)
            part, wanted = part[order], wanted[order]
            count = find(map_array(path, np.uint64, 0, ones), wanted)[1].astype(np.int64)
            at, there = find(map_array(path, np.uint64, 8 * ones, more), wanted)
            start = 8 * (ones + more + contexts)
            count[there] = map_array(path, np.uint32, start, more)[at[there]]
            at, there = find(map_array(path, np.uint64, 8 * (ones + more), contexts), before[part])
            stats = map_array(path, np.uint32, start + 4 * more, 4 * contexts).reshape(-1, 4)
            stats, part, count = stats[at[there]].astype(np.float64), part[there], count[there]
            found[part] = (count - cut[np.minimum(count, 3)]
                           + stats[:, 1:] @ cut[1:] * lower[part]) / stats[:, 0]
        return found


def score(docs: DataFrame, info: dict, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score whole texts: ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (log10 probability by smoothed token counts), ``score``
    (log10 probability by the model) and ``perplexity``, with the key."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(info)
        for chunk in bounded_chunks(batches, text, CHUNK // 2):
            current, before, owner = tokens(text_array(chunk, text))
            words, place = np.unique(current, return_inverse=True)
            count, lower = model.words(words)
            base = np.log10((count + 1) / (info["n_tokens"] + info["n_words"] + 1))
            logs = np.log10(model.pairs(before, current, lower[place]))
            n = chunk.num_rows
            total = lambda x: np.bincount(owner, weights=x, minlength=n)
            sizes, scores = np.bincount(owner, minlength=n), total(logs)
            yield pa.RecordBatch.from_pydict({
                key: chunk.column(key).combine_chunks(), "n_tokens": sizes,
                "n_known": total(count[place] > 0).astype(np.int64), "base_score": total(base[place]),
                "score": scores, "perplexity": 10 ** (-scores / sizes)})

    return docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(
        rate, f"`{key}` long, n_tokens long, n_known long, base_score double, score double, "
              "perplexity double")


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents by a model of six sevenths of them; the others
    (``held_out``) show how well it does on new text."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2,
                          F.lit(False))
    info = train(docs.where(~held_out))
    return score(docs, info).withColumns({
        "held_out": held_out, "train_tokens": F.lit(info["n_tokens"]).cast("long")})
