"""Folders of CSV files whose headers differ: one file per name, written and read by column name.

Every value that is not null stands in quotes, so empty texts, blanks, quotes and line breaks come back as they were.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.sources.sinks import stored

MAX_COLUMNS = 100  # columns further right are not read
NAME = "file_name"
NOTHING = "\0"  # stands for a cell without quotes or text while it is read, to tell it from an empty text


def _quoted(value: Column) -> Column:
    return F.coalesce(F.concat(F.lit('"'), F.replace(value.cast("string"), F.lit('"'), F.lit('""')), F.lit('"')), F.lit(""))


def write_csv_files(rows: DataFrame, layouts: DataFrame, path: str) -> None:
    """Write ``rows`` into one CSV file per ``file_name``, under a header line.

    ``layouts`` (file_name, columns): which columns each file has, in order. A file with a layout and no rows
    gets its header alone. A file is written by one task as a stream of sorted lines, never held as a whole.
    """
    fields = [c for c in rows.columns if c != NAME]
    cells = F.map_from_arrays(F.array(*map(F.lit, fields)), F.array(*[_quoted(F.col(c)) for c in fields]))
    body = rows.select(NAME, cells.alias("cells")).join(layouts, NAME).select(
        NAME, F.lit(1).alias("place"), F.array_join(F.transform("columns", lambda c: F.col("cells")[c]), ",").alias("line"))
    heads = layouts.select(NAME, F.lit(0).alias("place"), F.array_join(F.transform("columns", _quoted), ",").alias("line"))
    # A name that can't be null lets the writer keep this order, so headers stay on top.
    lines = heads.unionByName(body).withColumn(NAME, F.coalesce(NAME, F.lit("")))
    staging = os.path.join(path, f"_written-{uuid.uuid4().hex}")
    lines.repartition(NAME).sortWithinPartitions(NAME, "place").select(NAME, "line").write.partitionBy(NAME).text(staging)
    _name_files(rows.sparkSession, staging, path)


def _name_files(spark: SparkSession, staging: str, path: str) -> None:
    """Give the one file of each ``file_name=...`` folder that name."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(staging)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for found in files.globStatus(hadoop.Path(folder, f"{NAME}=*/part-*")):
        name = unquote(found.getPath().getParent().getName().removeprefix(f"{NAME}="))
        if not files.rename(found.getPath(), hadoop.Path(path, name)):
            raise FileExistsError(f"{name} is in {path} already")


def read_csv_files(spark: SparkSession, path: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The files of a folder as (files, records).

    ``files``: file_name, and ``header``, null if the file is empty. ``records``: file_name and ``columns`` as
    text, found by the header of their file; null where it has no such column.
    """
    names = [unquote(os.path.basename(file)) for file in spark.read.text(path).inputFiles()]
    slots = [f"c{i}" for i in range(MAX_COLUMNS)]
    raw = spark.read.schema(", ".join(f"{c} string" for c in slots)).csv(path, multiLine=True, escape='"', nullValue=NOTHING)
    # A file is read from top to bottom by one task, so the first of its numbers is the header's.
    rows = stored(raw.select(F.col("_metadata.file_name").alias(NAME), F.monotonically_increasing_id().alias("number"),
                             F.array(*slots).alias("cells")), "csv-rows")
    heads = rows.groupBy(NAME).agg(F.min("number").alias("first"), F.min_by("cells", "number").alias("header"))
    heads = heads.withColumn("header", F.transform(F.filter("header", lambda c: c.isNotNull()), F.trim))
    files = spark.createDataFrame([(n,) for n in names], f"{NAME} string").join(heads.drop("first"), NAME, "left")
    body = rows.join(heads, NAME).where(F.col("number") > F.col("first"))
    return files, body.select(NAME, *[
        F.get("cells", (F.array_position("header", F.lit(c)) - 1).cast("int")).alias(c) for c in columns])
