"""Ledger analytics: daily equity, drawdown, strategy summaries and leaderboards.

Daily state is built from running sums over a per-strategy business-day
spine.  Open positions are expanded only over the days they are actually
open (one row per position-day), then priced with an equi-join on the daily
closes, so work grows with the ledger's real exposure, not with pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.signals import STRATEGIES

START_CASH = 10000.0


def _business_days(start, end):
    return F.filter(F.sequence(start, end), lambda d: F.weekday(d) < 5)


def ledger_equity(ledger: DataFrame, daily_bars: DataFrame, start_cash: float = START_CASH) -> DataFrame:
    buy = F.col("event") == "BUY"
    sell = F.col("event") == "SELL"
    spine = (ledger.groupBy("strategy").agg(F.min("trade_date").alias("_lo"), F.max("trade_date").alias("_hi"))
             .select("strategy", F.explode(_business_days(F.col("_lo"), F.col("_hi"))).alias("day")))
    flows = ledger.groupBy("strategy", F.col("trade_date").alias("day")).agg(
        F.count_if(buy).alias("buys"), F.count_if(sell).alias("sells"),
        F.sum("commission").alias("fees"), F.sum("net_pnl").alias("realised"),
        F.sum(F.when(buy, -(F.col("notional") + F.col("commission")))
              .when(sell, F.col("notional") - F.col("commission")).otherwise(0.0)).alias("_cash_flow"))
    # Weekend trades move the cash of all later days, but get no row of their own.
    days = spine.unionByName(flows.select("strategy", "day")).distinct()
    w = Window.partitionBy("strategy").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    daily = (days.join(flows, ["strategy", "day"], "left")
             .withColumn("cash", F.lit(start_cash) + F.sum(F.coalesce("_cash_flow", F.lit(0.0))).over(w))
             .where(F.weekday("day") < 5))

    # Positions: state after each trade day of a (strategy, ticker), valid until its next trade day.
    pos_events = ledger.groupBy("strategy", "ticker", "trade_date").agg(
        F.sum(F.when(buy, F.col("shares")).when(sell, -F.col("shares")).otherwise(0)).alias("_dq"),
        F.max_by(F.when(buy, F.col("execution_price")), F.when(buy, F.col("entry_id"))).alias("_buy_px"))
    pw = Window.partitionBy("strategy", "ticker").orderBy("trade_date")
    pos_state = pos_events.withColumns({
        "_qty": F.sum("_dq").over(pw.rowsBetween(Window.unboundedPreceding, 0)),
        "_px": F.last("_buy_px", ignorenulls=True).over(pw.rowsBetween(Window.unboundedPreceding, 0)),
        "_next": F.lead("trade_date").over(pw),
    })
    hi = ledger.groupBy("strategy").agg(F.max("trade_date").alias("_hi"))
    open_days = (pos_state.where(F.col("_qty") > 0).join(hi, "strategy")
                 .withColumn("_end", F.coalesce(F.date_sub(F.col("_next"), 1), F.col("_hi")))
                 .select("strategy", "ticker", "_qty", "_px",
                         F.explode(F.sequence(F.col("trade_date"), F.greatest("_end", "trade_date"))).alias("day")))
    closes = daily_bars.select("ticker", F.to_date("ts").alias("day"), F.col("close").alias("_close"))
    priced = open_days.join(closes, ["ticker", "day"], "left")
    mv = priced.groupBy("strategy", "day").agg(
        F.count(F.lit(1)).alias("open_positions"),
        F.sum(F.col("_qty") * F.coalesce(F.col("_close"), F.col("_px"))).alias("market_value"))
    out = daily.join(mv, ["strategy", "day"], "left")
    return out.select(
        "strategy", "day",
        F.coalesce("buys", F.lit(0)).cast("long").alias("buys"),
        F.coalesce("sells", F.lit(0)).cast("long").alias("sells"),
        F.coalesce("fees", F.lit(0.0)).alias("fees"),
        F.coalesce("realised", F.lit(0.0)).alias("realised"),
        "cash",
        F.coalesce("open_positions", F.lit(0)).cast("long").alias("open_positions"),
        F.coalesce("market_value", F.lit(0.0)).alias("market_value"),
        (F.col("cash") + F.coalesce("market_value", F.lit(0.0))).alias("equity"))


def max_drawdown(equity: DataFrame) -> DataFrame:
    w = Window.partitionBy("strategy").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    dd = equity.withColumn("_peak", F.max("equity").over(w))
    frac = F.when(F.col("_peak") > 0, (F.col("_peak") - F.col("equity")) / F.col("_peak"))
    return dd.groupBy("strategy").agg(F.coalesce(F.max(frac), F.lit(0.0)).alias("max_drawdown"))


def strategy_summary(ledger: DataFrame, equity: DataFrame, start_cash: float = START_CASH) -> DataFrame:
    sells = F.col("event") == "SELL"
    base = ledger.groupBy("strategy").agg(
        F.count_if(F.col("event") == "BUY").alias("buys"), F.count_if(sells).alias("sells"),
        F.sum("commission").alias("fees"), F.coalesce(F.sum("net_pnl"), F.lit(0.0)).alias("realised"),
        F.count_if(sells & (F.col("net_pnl") > 0)).alias("_wins"))
    final = equity.groupBy("strategy").agg(F.max_by("equity", "day").alias("final_equity"))
    dd = max_drawdown(equity)
    out = base.join(final, "strategy", "left").join(dd, "strategy", "left")
    return out.select(
        "strategy", "buys", "sells", "fees", "realised", "final_equity",
        (100.0 * (F.col("final_equity") / start_cash - 1)).alias("return_pct"),
        (100.0 * F.col("max_drawdown")).alias("drawdown_pct"),
        (100.0 * F.col("_wins") / F.greatest(F.col("sells"), F.lit(1))).alias("win_pct"))


def strategy_leaderboard(summary: DataFrame, spark, n: int = 5, start_cash: float = START_CASH) -> DataFrame:
    names = spark.createDataFrame([(s,) for s in STRATEGIES], "strategy string")
    full = names.join(summary, "strategy", "full")
    filled = full.select(
        "strategy",
        F.coalesce("return_pct", F.lit(0.0)).alias("return_pct"),
        F.coalesce("final_equity", F.lit(start_cash)).alias("final_equity"),
        (F.coalesce("drawdown_pct", F.lit(0.0)) / 100.0).alias("drawdown"),
        F.coalesce("win_pct", F.lit(0.0)).alias("win_pct"),
        F.coalesce("sells", F.lit(0)).cast("long").alias("sells"))
    order = [F.col("return_pct").desc(), F.col("strategy")]
    # Top-k first (partial per partition), then rank the n survivors.
    top = filled.orderBy(*order).limit(n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "strategy", "return_pct", "final_equity", "drawdown", "win_pct", "sells"))


def action_history(recs: DataFrame) -> DataFrame:
    action = F.coalesce(F.col("action"), F.lit("HOLD"))
    per = recs.groupBy("run_date").agg(
        F.count_if(action == "BUY").alias("buy"), F.count_if(action == "SELL").alias("sell"),
        F.count_if(action == "HOLD").alias("hold"), F.countDistinct("ticker").alias("tickers"),
        F.avg("score").alias("mean_score"))
    latest = per.orderBy(F.col("run_date").desc()).limit(1).select(
        F.when((F.col("buy") >= F.col("sell")) & (F.col("buy") >= F.col("hold")), "BUY")
        .when(F.col("sell") >= F.col("hold"), "SELL").otherwise("HOLD").alias("latest_action"))
    return per.withColumn("latest_action", latest.scalar())
