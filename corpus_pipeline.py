"""Turn raw documents into a training corpus: five stages, each written before the next begins.

Rate and filter, keep one of each near-duplicate group, cut repeated passages,
lay the sources out in a steady mix, and tokenize. Each stage takes
(spark, docs, data_dir) and works on all that the one before it kept. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import bpe, mixing, quality, repeats, simhash
from barsmith.sources.sinks import stored


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality.quality_rules(docs, labels, with_rows=True).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id.

    A document without doc_id is named by a hash of its text here. Different texts under
    one doc_id are documents of their own; of rows that repeat both, one stays.
    """
    name, text = F.coalesce(F.col("doc_id"), F.xxhash64("text")), F.xxhash64("text")
    key = F.xxhash64(name, text)
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    named = docs.select(key.alias("key"), F.struct(name.alias("name"), text.alias("hash")).alias("id")).distinct()
    grouped = groups.select(F.col("doc_id").alias("key"), "component_id").distinct().join(named, "key")
    first = stored(grouped.groupBy("component_id").agg(F.min("id").alias("id")).select("id.*"), "first-of-group")
    rows = docs.select(name.alias("name"), text.alias("hash"), F.struct("*").alias("row"))
    return rows.join(first, ["name", "hash"], "left_semi").dropDuplicates(["name", "hash"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 35 words that occur elsewhere too; those with no word left go."""
    cut = repeats.without_repeats(docs, window=35)
    kept = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    text, length = F.col("kept_text"), F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    changed = F.col("n_removed") > 0
    return kept.select(*[
        text.alias(c) if c == "text" else F.when(changed, length).otherwise(F.col("row.n_chars")).alias(c) if c == "n_chars"
        else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in training order: every stretch of the table holds the sources in their target shares."""
    return mixing.mixed(docs, flattening=0.5).orderBy("slot", "place").select("row.*")


def with_position(docs: DataFrame) -> DataFrame:
    """``docs`` with ``position``: numbers, with gaps, that rise in the order in which the rows were written.

    Stored files are read in any order, so the place comes from the number of the file and
    the row in it. Rows that do not come from files are numbered as they stand.
    """
    def number(pattern: str) -> Column:
        return F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("long")

    file = F.shiftleft(number(r"^part-(\d+)"), 43) + F.shiftleft(F.coalesce(number(r"-c(\d+)\."), F.lit(0)), 32)
    try:
        return docs.withColumn("position", file + F.col("_metadata.row_index"))
    except AnalysisException:
        return docs.withColumn("position", F.monotonically_increasing_id())


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, number of tokens and token ids (decimal, joined by one space) of each document.

    Sorted by ``position``, the documents are in training order.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.tokenized(with_position(docs), path, ("position",)).select("doc_id", "position", "n_tokens", "ids")


STAGES = [
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
