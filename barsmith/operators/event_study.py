"""How prices move around scheduled events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.numeric import div
from barsmith.sources.events import event_days

MARKET_EVENTS = ("fomc", "cpi")


def event_study(daily_bars: DataFrame, events: DataFrame, reach: int = 5, wait_days: int = 4) -> DataFrame:
    """Returns from ``reach`` bars before to ``reach`` bars after earnings, policy meetings and inflation releases.

    Earnings concern their own ticker, the other kinds every ticker. Day 0 is a
    ticker's first bar on the event date or up to ``wait_days`` calendar days later;
    an event without such a bar is left out for that ticker.

    Each bar names the few dates it is day 0 of, so events are found by equal dates:
    no table of all tickers and all events is made.
    """
    order = Window.partitionBy("ticker").orderBy("ts")
    bars = daily_bars.select("ticker", "ts", "close", F.to_date("ts").alias("day"))
    bars = bars.withColumns({"r": div(F.col("close"), F.lag("close").over(order)) - 1, "before": F.lag("day").over(order)})
    bars = bars.withColumns({
        "moves": F.array(*[F.lag("r", -k).over(order) for k in range(-reach, reach + 1)]),
        "usual": F.avg(F.abs("r")).over(Window.partitionBy("ticker")),
        "since": F.greatest(F.date_sub("day", wait_days), F.date_add("before", 1))})
    opened = bars.where("since <= day").select("ticker", "moves", "usual", F.explode(F.sequence("since", "day")).alias("date"))
    own = event_days(events, ("earnings",)).where(F.col("ticker").isNotNull())
    market = event_days(events, MARKET_EVENTS).select("kind", "date").distinct()
    pairs = opened.join(own, ["ticker", "date"]).select("kind", "moves", "usual").unionByName(
        opened.join(market, "date").select("kind", "moves", "usual"))
    r = F.col("r")
    return (pairs.select("kind", "usual", F.posexplode("moves").alias("at", "r")).where(r.isNotNull())
            .groupBy("kind", (F.col("at") - reach).alias("day"))
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg(r).alias("mean_return"), F.avg(F.abs(r)).alias("mean_abs_return"),
                 F.avg((r > 0).cast("double")).alias("up_share"), F.avg("usual").alias("usual_abs_return")))
