"""Shared inputs of the jobs: clean bars and clean forecasts read from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.sources import bars as bar_src
from barsmith.sources import forecasts as fc_src
from barsmith.sources.tables import read_table


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars of every interval (see ``sources.bars.ingest_bars``)."""
    return bar_src.ingest_bars(read_table(spark, data_dir, "price_bars"))


def interval_bars(spark: SparkSession, data_dir: str, interval: str = "1d") -> DataFrame:
    """Clean bars of one interval.

    The interval filter sits above the cleaning aggregation on a grouping key,
    so Catalyst pushes it down to the Parquet scan.
    """
    return clean_bars(spark, data_dir).where(F.col("interval") == interval)


def intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bars(spark, data_dir).where(F.col("interval").isin("1h", "5m"))


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean forecast rows (see ``sources.forecasts.ingest_forecast_files``)."""
    return fc_src.ingest_forecast_files(read_table(spark, data_dir, "forecasts"))


# DuckDB reference SQL for the clean bars, as a CTE named ``clean`` that other
# reference queries build on.  Views are registered under the table names.
CLEAN_BARS_SQL_CTE = """
WITH landed AS (
  SELECT feed, feed_priority, ticker, "interval", ts,
         CASE WHEN isfinite(open) THEN open END AS open,
         CASE WHEN isfinite(high) THEN high END AS high,
         CASE WHEN isfinite(low) THEN low END AS low,
         CASE WHEN isfinite(close) THEN close END AS close,
         CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close,
         CASE WHEN isfinite(volume) THEN volume END AS volume,
         landed_at
  FROM price_bars),
versions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, ticker, "interval", ts ORDER BY landed_at DESC) AS rn
    FROM landed) WHERE rn = 1),
feeds AS (
  SELECT ticker, "interval", feed, min(feed_priority) AS p
  FROM versions GROUP BY ticker, "interval", feed HAVING count(close) > 0),
chosen AS (
  SELECT ticker, "interval", feed FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, "interval" ORDER BY p, feed) AS rn FROM feeds)
  WHERE rn = 1),
clean AS (
  SELECT v.ticker, v."interval", v.ts,
         coalesce(v.open, v.close) AS open, coalesce(v.high, v.close) AS high,
         coalesce(v.low, v.close) AS low, v.close, v.adj_close,
         coalesce(v.volume, 0.0) AS volume, v.feed
  FROM versions v JOIN chosen c ON v.ticker = c.ticker AND v."interval" = c."interval" AND v.feed = c.feed
  WHERE v.close IS NOT NULL),
daily AS (SELECT * FROM clean WHERE "interval" = '1d')
"""
