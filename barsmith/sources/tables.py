"""Readers for the landed tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barsmith import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of one landed table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table by name with its declared schema (no inference).

    Declaring the schema keeps column types stable across files and lets the
    Parquet scan prune columns and push filters down.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
