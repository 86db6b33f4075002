"""Universe selection and per-ticker summaries over clean daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.numeric import div


def ticker_stats(daily_bars: DataFrame, end_date: DataFrame) -> DataFrame:
    """Mean volume, sample std of simple returns and total return over (end - 6 months, end].

    ``end_date`` is a one-row DataFrame with column ``end_date``.
    """
    end = end_date.select("end_date").scalar()
    b = daily_bars.where((F.to_date("ts") > F.add_months(end, -6)) & (F.to_date("ts") <= end))
    w = Window.partitionBy("ticker").orderBy("ts")
    b = b.withColumn("_r", div(F.col("close"), F.lag("close").over(w)) - 1)
    agg = b.groupBy("ticker").agg(
        F.avg("volume").alias("avg_volume"), F.stddev_samp("_r").alias("volatility"),
        F.min_by("close", "ts").alias("_first"), F.max_by("close", "ts").alias("_last"))
    return agg.select("ticker", "avg_volume", "volatility",
                      (div(F.col("_last"), F.col("_first")) - 1).alias("total_return"))


def select_universe(stats: DataFrame) -> DataFrame:
    """Five highest volumes, then three lowest volatilities, then two highest returns of the rest.

    Each tier is a top-k over a per-ticker table (one row per ticker), linked
    to the next by an anti-join.
    """
    t1 = (stats.orderBy(F.col("avg_volume").desc_nulls_last(), "ticker").limit(5)
          .select("ticker", F.lit("volume").alias("tier"), F.lit(0).alias("_tier")))
    rest = stats.join(t1, "ticker", "left_anti")
    t2 = (rest.orderBy(F.col("volatility").asc_nulls_last(), "ticker").limit(3)
          .select("ticker", F.lit("low_vol").alias("tier"), F.lit(1).alias("_tier")))
    rest2 = rest.join(t2, "ticker", "left_anti")
    t3 = (rest2.orderBy(F.col("total_return").desc_nulls_last(), "ticker").limit(2)
          .select("ticker", F.lit("top_return").alias("tier"), F.lit(2).alias("_tier")))
    tiers = t1.unionByName(t2).unionByName(t3).join(
        stats.select("ticker", "avg_volume", "volatility", "total_return"), "ticker")
    order = F.when(F.col("_tier") == 0, -F.col("avg_volume")).when(
        F.col("_tier") == 1, F.col("volatility")).otherwise(-F.col("total_return"))
    w = Window.orderBy("_tier", order.asc_nulls_last(), "ticker")
    return tiers.select("ticker", "tier", F.row_number().over(w).alias("rank"))


def filter_universe(watchlist: DataFrame, daily_bars: DataFrame) -> DataFrame:
    counts = daily_bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("bar_count"))
    listed = watchlist.select("ticker").distinct()
    out = listed.join(counts, "ticker", "left").withColumn("bar_count", F.coalesce("bar_count", F.lit(0)).cast("long"))
    status = (F.when(F.col("bar_count") == 0, "no_data").when(F.col("bar_count") == 1, "too_short")
              .otherwise("ok"))
    return out.select("ticker", "bar_count", status.alias("status"))


def recent_bars(daily_bars: DataFrame, n: int = 15) -> DataFrame:
    w = Window.partitionBy("ticker").orderBy(F.col("ts").desc())
    return (daily_bars.withColumn("n", F.row_number().over(w)).where(F.col("n") <= n)
            .select("ticker", "ts", "n", "open", "high", "low", "close", "volume"))
