"""Fill-in-the-middle examples from whole texts.

A text is cut at two places into prefix, middle and suffix, which are written in
another order with a mark before each, so that a model learns to fill gaps.
Cuts fall between units (a run of ASCII letters, or any other character), never
inside a word.

To find a cut, the texts of a chunk are divided into blocks of fixed size whose
numbers of units and characters are stored in two Fenwick trees.  A descent by
powers of two finds the block that holds the wanted unit, and only that block is
searched for the exact place.  All cuts of a chunk descend together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.arrow_text import bounded_chunks, text_array

BLOCK = 256                                  # bytes
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10                           # texts that stay as they are
SUFFIX_FIRST_PERCENT = 20                    # of the others


class FenwickTree:
    """Prefix sums over blocks, answered for many positions at once."""

    def __init__(self, counts: np.ndarray):
        size = 1 << int(len(counts)).bit_length()
        self.tree = np.zeros(size + 1, np.int64)
        self.tree[1:len(counts) + 1] = counts
        step = 1
        while step < size:
            at = np.arange(2 * step, size + 1, 2 * step)
            self.tree[at] += self.tree[at - step]
            step *= 2
        self.top = size

    def before(self, blocks: np.ndarray) -> np.ndarray:
        """Sum over all blocks before each of the given ones."""
        at, total = blocks.copy(), np.zeros(len(blocks), np.int64)
        while at.any():
            total += self.tree[at]
            at &= at - 1
        return total

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block that holds item ``number`` (from 0), and its number there."""
        block, rest = np.zeros(len(numbers), np.int64), numbers.copy()
        step = self.top // 2
        while step:
            inside = self.tree[block + step]
            skip = inside <= rest
            rest -= np.where(skip, inside, 0)
            block += np.where(skip, step, 0)
            step //= 2
        return block, rest


class UnitIndex:
    """Units and characters of a chunk of UTF-8 texts, counted by blocks."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        size = max(1, -(-len(data) // BLOCK)) * BLOCK
        letter = np.zeros(size, bool)
        letter[:len(data)] = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        first = np.zeros(size, bool)
        first[:len(data)] = (data & 0xC0) != 0x80
        unit = first.copy()
        unit[1:] &= ~(letter[1:] & letter[:-1])
        unit[offsets[:-1][np.diff(offsets) > 0]] = True
        self.size = len(data)
        self.chars, self.units = first.reshape(-1, BLOCK), unit.reshape(-1, BLOCK)
        self.char_tree = FenwickTree(self.chars.sum(axis=1))
        self.unit_tree = FenwickTree(self.units.sum(axis=1))

    def _count(self, tree: FenwickTree, marks: np.ndarray, places: np.ndarray) -> np.ndarray:
        block, local = np.divmod(places, BLOCK)
        total = tree.before(block)
        for at in range(0, len(places), 1 << 14):
            part = slice(at, at + (1 << 14))
            inside = np.arange(BLOCK) < local[part, None]
            total[part] += (marks[np.minimum(block[part], len(marks) - 1)] & inside).sum(axis=1)
        return total

    def units_before(self, places: np.ndarray) -> np.ndarray:
        """Units that begin before each byte position."""
        return self._count(self.unit_tree, self.units, places)

    def chars_before(self, places: np.ndarray) -> np.ndarray:
        """Characters that begin before each byte position."""
        return self._count(self.char_tree, self.chars, places)

    def place_of(self, numbers: np.ndarray) -> np.ndarray:
        """Byte position at which each unit begins; the end for one too many."""
        block, rest = self.unit_tree.find(numbers)
        found = np.full(len(numbers), self.size)
        inside = np.flatnonzero(block < len(self.units))
        for at in range(0, len(inside), 1 << 14):
            part = inside[at:at + (1 << 14)]
            order = np.cumsum(self.units[block[part]], axis=1, dtype=np.int32)
            found[part] = block[part] * BLOCK + (order > rest[part, None]).argmax(axis=1)
        return found


def cut_texts(texts: pa.Array, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut places of texts from two random numbers each.

    Returns the number of units of each text and, as two columns each, its cuts
    in characters and in bytes from its beginning.  A draw ``h`` cuts a text of
    ``n`` units after ``h % (n + 1)`` of them.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    index = UnitIndex(data, offsets)
    units = index.units_before(offsets)
    n_units = np.diff(units)
    cuts = np.sort(draws % (n_units + 1)[:, None], axis=1)
    places = index.place_of((units[:-1, None] + cuts).reshape(-1)).reshape(-1, 2)
    # A cut after the last unit lies at the end of its own text.
    places = np.minimum(places, offsets[1:, None])
    chars = index.chars_before(places.reshape(-1)).reshape(-1, 2) - index.chars_before(
        offsets[:-1])[:, None]
    return n_units, chars, places - offsets[:-1, None]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    for chunk in bounded_chunks(batches, "text", 8 << 20):
        texts = text_array(chunk, "text")
        draws = np.stack([np.asarray(chunk.column(c)) for c in ("h1", "h2")], axis=1)
        n_units, chars, places = cut_texts(texts, draws)
        forms = chunk.column("form").combine_chunks()
        output = []
        for text, form, (first, second) in zip(texts.cast(pa.large_binary()).to_pylist(),
                                               forms.to_pylist(), places.tolist()):
            if form != "plain":
                prefix, suffix, middle = (mark + part for mark, part in zip(
                    marks, (text[:first], text[second:], text[first:second])))
                text = prefix + suffix + middle if form == "psm" else suffix + prefix + middle
            output.append(text)
        plain = np.asarray(pc.equal(forms, "plain"))
        yield pa.RecordBatch.from_pydict({
            "key": chunk.column("key").combine_chunks(), "n_units": pa.array(n_units), "form": forms,
            "prefix_chars": pa.array(chars[:, 0], mask=plain),
            "middle_chars": pa.array(chars[:, 1] - chars[:, 0], mask=plain),
            "output": pa.array(output, pa.binary()).cast(pa.string())})


def infill_examples(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    seed: int = 1) -> DataFrame:
    """A fill-in-the-middle example of every document.

    Returns ``key, n_units, form, prefix_chars, middle_chars, output``.  The form
    is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain`` (the
    text itself, lengths null).  Cuts and form depend on ``seed`` and the key
    alone, so reruns agree and repeated rows get equal examples.  Texts that are
    empty or hold a mark stay plain.  A null text counts as empty, a null key as
    an empty one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = lambda n: F.conv(F.substring(digest, 8 * n + 1, 8), 16, 10).cast("long")
    marked = F.contains(body, F.lit(PREFIX)) | F.contains(body, F.lit(SUFFIX)) | F.contains(
        body, F.lit(MIDDLE))
    form = F.when((body == "") | marked | (draw(2) % 100 >= 100 - PLAIN_PERCENT), "plain").when(
        draw(3) % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    return docs.select(F.col(key).alias("key"), body.alias("text"), draw(0).alias("h1"),
                       draw(1).alias("h2"), form.alias("form")).mapInArrow(
        _cut, f"key {docs.schema[key].dataType.simpleString()}, n_units long, form string, "
              "prefix_chars long, middle_chars long, output string")


def restore_text(output: Column, form: Column) -> Column:
    """The original text of an example.  Each mark occurs once, unless it is plain."""
    def part(mark: str) -> Column:
        found = F.substring_index(output, mark, -1)
        for other in (PREFIX, SUFFIX, MIDDLE):
            found = F.substring_index(found, other, 1)
        return found
    return F.when(form == "plain", output).otherwise(
        F.concat(part(PREFIX), part(MIDDLE), part(SUFFIX)))


def infilled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents as digests of the example and
    of the text rebuilt from it."""
    made = infill_examples(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return made.select(
        F.col("key").alias("doc_id"), F.col("n_units").alias("n"), "form", "prefix_chars",
        "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
