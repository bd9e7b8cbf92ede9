"""The corpus pipeline: from raw documents to encoded training text.

Each stage takes the documents that the one before it kept, written as Parquet,
and applies its decisions:

1. quality: documents that fail the quality rules go;
2. near_duplicates: one document of each class of near-duplicates stays;
3. mix: documents are dropped, kept or repeated until sources have their weight;
4. encode: texts become piece ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.mixing import count_words, mix_sources
from tripstar.llm.near_duplicates import near_duplicate_classes
from tripstar.llm.quality import good_documents
from tripstar.llm.sentence_pieces import encode_documents
from tripstar.sources.store import materialize


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each class of near-duplicates; identical
    rows count as one."""
    # One key for id and text, so that joining and dropping repeats need one shuffle.
    row = lambda node: F.concat(node, F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    first = near_duplicate_classes(docs).where("kept").select(row(F.col("node")).alias("_row"))
    node = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    return (docs.withColumn("_row", row(node)).join(first, "_row", "left_semi")
            .dropDuplicates(["_row"]).select(*docs.columns))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources needs it."""
    mixed = mix_sources(docs.withColumn("_words", count_words()), size="_words")
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixed.where("copies > 0").select(*docs.columns, times.alias("_time")).drop("_time")


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode texts as piece ids; the model file is in the folder TOKENIZER_DIR names."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [("quality", keep_good), ("near_duplicates", keep_one_of_each), ("mix", mix),
          ("encode", encode)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), f"corpus-{name}")
    return docs
