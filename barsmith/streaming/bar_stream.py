"""Continuous ingest of landed bar files into the clean-bar table.

``readStream`` watches a folder of landed Parquet files; each micro-batch is
merged in ``foreachBatch``:

1. the batch's bar versions are merged into a *versions* table (latest
   ``landed_at`` per feed, ticker, interval and ts) -- a max over the union,
   so replaying a batch changes nothing;
2. for every series touched by the batch, the feed choice and the clean rows
   are recomputed from the merged versions, so a restated or late bar
   replaces the old version instead of adding a row;
3. the touched partitions of the versions, clean and quarantine tables are
   replaced with dynamic partition overwrite.

Tables are partitioned by ``interval`` and a hash bucket of the ticker, so a
batch rewrites only the buckets it touches.  The merged frames are written
through reliable ``checkpoint()`` files before they overwrite the partitions
they were read from.  The query's own checkpoint makes the stream resume
after a stop or a lost driver without loss or duplicates; the end state
equals the batch cleaning job over all landed rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from barsmith import schemas
from barsmith.session import checkpoint_dir
from barsmith.sources import bars as bar_src

BUCKETS = 16
PARTS = ["interval", "_bucket"]


def _bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("_bucket", F.pmod(F.xxhash64("ticker"), F.lit(buckets)).cast("int"))


def _read_parts(spark: SparkSession, path: str, schema, touched: DataFrame) -> DataFrame | None:
    """Stored rows of the touched partitions, or None before the first write.

    ``touched`` holds one row per (interval, bucket), at most intervals x buckets rows.
    """
    try:
        stored = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return stored.join(F.broadcast(touched), PARTS, "left_semi")


def _overwrite(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTS).parquet(path))


def merge_batch(spark: SparkSession, batch: DataFrame, out_dir: str, buckets: int = BUCKETS) -> None:
    """Merge one batch of landed bar rows into the versions and bars tables.

    The bars table holds the chosen feed's latest rows; ``reason`` is NULL for
    clean bars and ``null_close`` for quarantined ones, so every touched
    partition is rewritten whole and never keeps a stale row.
    """
    checkpoint_dir(spark)
    versions_path = os.path.join(out_dir, "versions")
    bars_path = os.path.join(out_dir, "bars")
    landed = _bucket(batch.select(*schemas.PRICE_BARS.fieldNames()), buckets)
    touched = landed.select(*PARTS).distinct().checkpoint()
    if touched.isEmpty():
        return
    batch_versions = _bucket(bar_src.latest_versions(landed), buckets)
    version_cols = batch_versions.columns
    old = _read_parts(spark, versions_path, batch_versions.schema, touched)
    merged_src = batch_versions if old is None else old.select(*version_cols).unionByName(batch_versions)
    merged = _bucket(bar_src.latest_versions(
        merged_src.select(*[c for c in version_cols if c != "_bucket"])), buckets).checkpoint()
    chosen = merged.join(bar_src.chosen_feeds(merged), ["ticker", "interval", "feed"], "inner")
    out = _bucket(bar_src.fill_prices(chosen).select(
        *bar_src.CLEAN_COLS, "landed_at",
        F.when(F.col("close").isNull(), F.lit("null_close")).alias("reason")), buckets)
    _overwrite(merged, versions_path)
    _overwrite(out, bars_path)


def start_bar_stream(spark: SparkSession, landed_dir: str, out_dir: str, query_checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream; returns the ``StreamingQuery``.

    With ``available_now`` the stream consumes every file present and stops,
    which is how a scheduled run catches up; restarting with the same
    ``query_checkpoint`` continues where the last run stopped.
    """
    reader = spark.readStream.schema(schemas.PRICE_BARS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landed_dir)
    writer = (stream.writeStream.option("checkpointLocation", query_checkpoint)
              .foreachBatch(lambda df, batch_id: merge_batch(df.sparkSession, df, out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _bars(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "bars"))


def read_clean_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean-bar table maintained by the stream."""
    return _bars(spark, out_dir).where(F.col("reason").isNull()).select(*bar_src.CLEAN_COLS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of the chosen feeds held back, with the reason."""
    return _bars(spark, out_dir).where(F.col("reason").isNotNull()).select(
        *bar_src.CLEAN_COLS, "landed_at", "reason")
