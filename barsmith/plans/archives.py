"""Jobs over delivered files whose layouts differ: quote files and the archive of forecast files."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.session import scratch_path
from barsmith.sources import quote_files
from barsmith.sources.csv_archive import read_csv_files
from barsmith.sources.forecasts import PREDICTION_COLS, repaired
from barsmith.sources.sinks import stored
from barsmith.sources.tables import read_table

NEEDED = ("ticker", "actual", "pred")


def import_quote_files(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Which daily bars do the delivered quote files hold? One per ticker and day, from the newest file with a value.

    Writes ``bars`` and ``rejected`` (files and lines that could not be read, with the reason) under
    ``out_path``, a new folder by default, and returns the bars.
    """
    out_path = out_path or scratch_path(spark, f"quotes-{uuid.uuid4().hex}")
    entries = stored(quote_files.read_entries(read_table(spark, data_dir, "quote_files")), "quote-entries")
    quote_files.rejected_lines(entries).write.parquet(os.path.join(out_path, "rejected"))
    bars = quote_files.quote_bars(entries)
    bars.write.parquet(os.path.join(out_path, "bars"))
    return spark.read.schema(bars.schema).parquet(os.path.join(out_path, "bars"))


def load_forecast_archive(spark: SparkSession, archive: str, out_path: str | None = None) -> DataFrame:
    """Can every file of a forecast archive be read, and how many forecasts does each give?

    Files may have any columns in any order. Writes the clean ``predictions`` of all files by run date under
    ``out_path``, a new folder by default. Returns per file its ``status`` (empty_file, missing_columns,
    zero_rows or ok), data records and distinct clean forecasts.
    """
    out_path = out_path or scratch_path(spark, f"forecast-archive-{uuid.uuid4().hex}")
    names = schemas.FORECASTS.fieldNames()
    files, records = read_csv_files(spark, archive, names[1:])
    records = records.withColumn("actual", F.col("actual").try_cast("double")).select(*names)
    clean = repaired(records.dropDuplicates()).where("pred IS NOT NULL AND actual IS NOT NULL")
    clean = stored(clean.select("file_name", *PREDICTION_COLS).dropDuplicates(), "archived-predictions")
    predictions = clean.select(*PREDICTION_COLS).dropDuplicates()
    predictions.repartition("run_date").write.partitionBy("run_date").parquet(os.path.join(out_path, "predictions"))
    counts = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    clean_counts = clean.groupBy("file_name").agg(F.count(F.lit(1)).alias("clean_rows"))
    complete = F.size(F.array_intersect("header", F.array(*map(F.lit, NEEDED)))) == len(NEEDED)
    rows, clean_rows = (F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "clean_rows"))
    status = (F.when(F.col("header").isNull(), "empty_file").when(~complete, "missing_columns")
              .when(F.col("rows").isNull(), "zero_rows").otherwise("ok"))
    return (files.join(counts, "file_name", "left").join(clean_counts, "file_name", "left")
            .select("file_name", status.alias("status"), rows, clean_rows))
