"""Writers: partitioned Parquet tables with dynamic overwrite, and a run log.

A rerun of the same partition (run date, interval) replaces only that
partition.  Row counts are taken with ``DataFrame.observe`` during the write
itself, so logging costs no second pass over the data.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.session import scratch_path

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("step", T.StringType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
    T.StructField("error", T.StringType()),
])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Such a table survives lost executors, is computed once however often it is read,
    and gives the planner its real size, so sides are broadcast only when measured small.
    """
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str],
                      fmt: str = "parquet") -> int:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions present.

    Returns the number of rows written, observed during the write.
    """
    obs = Observation("rows_written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (observed.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .format(fmt)
     .save(path))
    return int(obs.get.get("rows", 0))


def write_if_rows(df: DataFrame, path: str, partition_by: list[str]) -> int:
    """Write only when there are rows, so an empty result never replaces good data."""
    if df.isEmpty():
        return 0
    return write_partitioned(df, path, partition_by)


def append_run_log(spark: SparkSession, path: str, run_date: dt.date, step: str,
                   row_count: int | None, column_count: int, error: str | None = None) -> None:
    """Append one step record to the run log table (partitioned by run date)."""
    now = dt.datetime.now(dt.timezone.utc)
    row = [(run_date, step, now, row_count, column_count, error)]
    (spark.createDataFrame(row, RUN_LOG_SCHEMA)
     .write.mode("append").partitionBy("run_date").parquet(path))
