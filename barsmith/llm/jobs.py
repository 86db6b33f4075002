"""Jobs over the text tables: each takes (spark, data_dir) and returns one table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import alignment, bpe, byte_net, chat, html_text, language, mixing, neighbours, quality, repeats, runs, simhash, warc
from barsmith.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on? Counts behind the verdict, and the verdict."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    rated = quality.quality_rules(docs, _table(spark, data_dir, "labels"))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "shares")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents say nearly the same? Fingerprint and group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crawled pages into WARC archives, then read back what each record says."""
    path = scratch_path(spark, f"archives-{uuid.uuid4().hex}")
    warc.write_archives(_table(spark, data_dir, "pages"), path, revisit_min_bytes=0)
    return warc.read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """In what order should documents be trained on, so that large sources don't drown small ones?"""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mixed(docs, flattening=0.5).select(
        F.col("row.doc_id").alias("doc_id"), "source", "share", "block", "release", "deadline", "slot", "place")


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ten vectors are nearest to each query vector?"""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), query_every=100, k=10)


def render_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training dialogues that let a model speak as each participant in turn."""
    return chat.perspectives(_table(spark, data_dir, "conversations"))


def strip_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 35 words that occur elsewhere too?"""
    cut = repeats.without_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"), window=35)
    words = F.array_remove(F.split(F.coalesce("kept_text", F.lit("")), quality.WORD_GAP), "")
    return cut.select(F.col("row.doc_id").alias("doc_id"), "n_words", "n_removed",
                      F.sha2(F.array_join(words, " ").cast("binary"), 256).alias("kept_sha256"))


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """How many tokens has each document, and which? Digests of the ids and of the decoded text."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    done = bpe.tokenized(_table(spark, data_dir, "documents"), path)
    return done.select("doc_id", "n_tokens", F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What does each web page say, without menus, adverts and the rest of its frame?"""
    texts = html_text.extracted(_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which language is each document written in? A third of the documents is held out from training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.train(docs.where(~held_out))
    return language.identified(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good is each document, as people would mark it? A fifth of the documents is held out from training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = byte_net.train(docs.where(~held_out), labels)
    return byte_net.scored(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def report_runs(docs: DataFrame) -> DataFrame:
    """Which words of each document only say again what stands before them? The strongest run, and digests of all runs and of the other words."""
    found = runs.with_runs(docs, min_words=6, min_repeats=4)
    # Doubles tell any two ratios of word counts apart, so the highest is the exact one.
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("kept_text").cast("binary"), 256).alias("collapsed_sha256"))


def align_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How do the tokens of two vocabularies correspond in each document, and how usual are these pairs in all of them?"""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    done = alignment.aligned(
        _table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"),
        shown=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups.cast("binary"), 256)))
    return done.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
