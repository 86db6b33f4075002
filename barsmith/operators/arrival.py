"""How long bars take to arrive, from daily summaries that stay small however many bars a day has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.monitoring import minutes_between

SKETCH_SIZE = 1000  # ranks are right to about 0.3 % of the bars


def daily_delays(landed: DataFrame) -> DataFrame:
    """One summary per interval and day of bar time: counts, sum and highest of the delays in minutes, and a quantile sketch.

    A bar's delay runs from its time, read as UTC, to its first arrival, so copies and restated versions add nothing.
    """
    first = landed.groupBy("feed", "ticker", "interval", "ts").agg(F.min("landed_at").alias("landed_at"))
    return first.select("interval", F.to_date("ts").alias("day"), minutes_between(F.col("landed_at"), F.col("ts")).alias("delay")).groupBy("interval", "day").agg(
        F.count(F.lit(1)).alias("bars"), F.count("delay").alias("arrived"), F.sum("delay").alias("total"), F.max("delay").alias("highest"),
        F.kll_sketch_agg_double("delay", SKETCH_SIZE).alias("sketch"))


def delays_by_span(days: DataFrame) -> DataFrame:
    """Delays per interval and calendar week, month and quarter, from the summaries of their days alone."""
    spans = F.explode(F.array(*[F.struct(F.lit(span).alias("span"), F.to_date(F.date_trunc(span, "day")).alias("start")) for span in ("week", "month", "quarter")]))
    merged = days.select("*", spans.alias("s")).groupBy("interval", "s.span", "s.start").agg(
        F.sum("bars").alias("bars"), (F.sum("total") / F.nullif(F.sum("arrived"), F.lit(0))).alias("mean_delay"), F.max("highest").alias("max_delay"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    quantiles = [F.when(F.col("max_delay").isNotNull(), F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name) for q, name in ((0.5, "p50_delay"), (0.95, "p95_delay"))]
    return merged.select("interval", "span", "start", "bars", "mean_delay", "max_delay", *quantiles)
