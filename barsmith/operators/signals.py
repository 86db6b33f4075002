"""Strategy signals from each day's model forecasts, daily picks, recommendations
and standalone trade outcomes.

Scores are summed as integer tenths (12, 11, 8, 10, 9) and divided once, so
thresholds such as 2.8 compare exactly and ties between tickers are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.calendar import add_business_days
from barsmith.functions.numeric import div, sign_dead_zone
from barsmith.operators.asof import asof

SIGNALS = ["winner_take_all", "top3_ensemble", "consensus_vote", "risk_adjusted_edge",
           "downtrend_rebound"]
WEIGHT_TENTHS = {"winner_take_all": 12, "top3_ensemble": 11, "consensus_vote": 8,
                 "risk_adjusted_edge": 10, "downtrend_rebound": 9}
STRATEGIES = SIGNALS + ["composite"]
BUY_SCORE, SELL_SCORE = 2.8, -1.8


def trend_returns(daily_bars: DataFrame) -> DataFrame:
    """Per daily bar: close, 5-bar and 21-bar close returns (NULL when the base close is 0)."""
    w = Window.partitionBy("ticker").orderBy("ts")
    return daily_bars.select(
        "ticker", F.to_date("ts").alias("bar_date"), "close",
        (div(F.col("close"), F.lag("close", 5).over(w)) - 1).alias("ret_5"),
        (div(F.col("close"), F.lag("close", 21).over(w)) - 1).alias("ret_21"))


def strategy_signals(predictions: DataFrame, ranked: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Five signals and the weighted score per (run_date, ticker).

    ``ranked``: (ticker, model, mae) from the latest training run. Where any of the
    day's models is ranked, only ranked ones can be best or among the top three;
    otherwise all are taken by name.
    """
    per_model = (predictions.groupBy("run_date", "ticker", "model")
                 .agg(F.avg("pred").alias("pred"), F.avg("actual").alias("actual"))
                 .join(ranked.select("ticker", "model", "mae", F.lit(1).alias("_ranked")), ["ticker", "model"], "left"))
    day = Window.partitionBy("run_date", "ticker")
    w = day.orderBy(F.col("_ranked").asc_nulls_last(), F.col("mae").asc_nulls_last(), "model")
    per_model = per_model.withColumns({"_rn": F.row_number().over(w), "_any": F.max("_ranked").over(day)})
    actual = F.col("actual")
    scale = F.when(F.col("mae").isNull() | (F.col("mae") <= 0),
                   F.greatest(0.01 * F.abs(actual), F.lit(1e-6))).otherwise(F.col("mae"))
    per_model = per_model.withColumns({
        "_edge": (F.col("pred") - actual) / scale,
        "_vote": sign_dead_zone(F.col("pred") - actual),
    })
    day = per_model.groupBy("run_date", "ticker").agg(
        F.avg("actual").alias("actual"),
        F.min_by("pred", "_rn").alias("_best"),
        F.avg(F.when((F.col("_rn") <= 3) & F.col("_ranked").eqNullSafe(F.col("_any")), F.col("pred"))).alias("_top3"),
        F.sum("_vote").alias("_votes"),
        F.max_by("_edge", F.struct(F.abs("_edge"), "_edge")).alias("_edge"))  # of equal sizes, the rise
    trend = trend_returns(daily_bars)
    day = asof(day, trend, "ticker", "run_date", "bar_date", ["ret_5", "ret_21"], "backward")
    sig = day.select(
        "run_date", "ticker",
        sign_dead_zone(F.col("_best") - F.col("actual")).alias("winner_take_all"),
        sign_dead_zone(F.col("_top3") - F.col("actual")).alias("top3_ensemble"),
        sign_dead_zone(F.col("_votes")).alias("consensus_vote"),
        F.when(F.abs("_edge") >= 0.25, sign_dead_zone(F.col("_edge"))).otherwise(0).alias("risk_adjusted_edge"),
        F.when((F.col("ret_5") < 0) & (F.col("ret_21") < 0), 1).otherwise(0).alias("downtrend_rebound"))
    tenths = sum(F.col(s) * w for s, w in WEIGHT_TENTHS.items())
    return sig.withColumn("score", tenths / 10.0)


def daily_picks(signals: DataFrame, n: int = 3) -> DataFrame:
    w = Window.partitionBy("run_date").orderBy(F.abs("score").desc(), "ticker")
    return (signals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("run_date", "ticker", "rank", "score"))


def action_of(score: Column) -> Column:
    return F.when(score >= BUY_SCORE, "BUY").when(score <= SELL_SCORE, "SELL").otherwise("HOLD")


def recommendations(signals: DataFrame, daily_bars: DataFrame, days: int = 60) -> DataFrame:
    """Actions over the latest ``days`` run dates with forward returns and 5-bar hit status."""
    latest = signals.agg(F.max("run_date")).scalar()
    recent = signals.where(F.col("run_date") >= F.date_sub(latest, days))
    w = Window.partitionBy("ticker").orderBy("ts")
    bars = daily_bars.select("ticker", F.to_date("ts").alias("bar_date"), F.col("close").alias("c0"),
                             *[F.lead("close", k).over(w).alias(f"_c{k}") for k in (1, 5, 20)])
    j = asof(recent.select("run_date", "ticker", "score"), bars, "ticker", "run_date", "bar_date",
             ["c0", "_c1", "_c5", "_c20"], "backward")
    fwd = {f"fwd_{k}": F.when(F.col("c0") != 0, F.col(f"_c{k}") / F.col("c0") - 1) for k in (1, 5, 20)}
    out = j.withColumn("action", action_of(F.col("score"))).withColumns(fwd)
    f5 = F.col("fwd_5")
    hit = (F.when(f5.isNull(), None)
           .when(F.col("action") == "BUY", f5 > 0)
           .when(F.col("action") == "SELL", f5 < 0)
           .otherwise(F.abs(f5) <= 0.01))
    return out.select("run_date", "ticker", "score", "action", "fwd_1", "fwd_5", "fwd_20",
                      hit.alias("hit_5"))


# --------------------------------------------------------------------------- trades

BUY_SLIP, SELL_SLIP = 1.0018, 0.9982


def trade_costs(daily_bars: DataFrame, notional: float = 1200.0) -> DataFrame:
    """Execution prices 18 bps against the trade, whole shares of ``notional`` and fees."""
    return _priced(daily_bars.where(F.col("close") > 0), notional).drop("close")


def _priced(bars: DataFrame, notional: float) -> DataFrame:
    """Trade costs beside every close; no shares where the close is not positive."""
    buy = F.col("close") * BUY_SLIP
    sell = F.col("close") * SELL_SLIP
    shares = F.floor(F.lit(notional) / F.when(buy > 0, buy)).cast("long")
    return bars.select("ticker", "ts", "close", buy.alias("buy_price"), sell.alias("sell_price"),
                       shares.alias("shares")).withColumns({
        "buy_fee": F.round(0.35 + 0.0004 * F.col("shares") * F.col("buy_price"), 4),
        "sell_fee": F.round(0.35 + 0.000425 * F.col("shares") * F.col("sell_price"), 4),
    })


def strategy_rows(signals: DataFrame) -> DataFrame:
    """Long (strategy, run_date, ticker, value) rows: each signal and the composite score."""
    entries = [F.struct(F.lit(s).alias("strategy"), F.col(s).cast("double").alias("value"))
               for s in SIGNALS]
    entries.append(F.struct(F.lit("composite").alias("strategy"), F.col("score").alias("value")))
    return signals.select("run_date", "ticker", F.inline(F.array(*entries)))


def is_entry(strategy: Column, value: Column) -> Column:
    return F.when(strategy == "composite", value >= BUY_SCORE).otherwise(value > 0)


def is_exit(strategy: Column, value: Column) -> Column:
    return F.when(strategy == "composite", value <= SELL_SCORE).otherwise(value < 0)


def signal_outcomes(signals: DataFrame, daily_bars: DataFrame, notional: float = 1200.0,
                    take_profit: float = 0.03, hold_business_days: int = 2) -> DataFrame:
    """Each daily pick with a positive signal as a standalone trade.

    Entry: first bar on or after the run date; no trade if its close is zero.
    Exit: the first later bar at least two business days after entry (time_exit),
    or an earlier one that reaches +3% (take_profit) or carries a negative
    same-strategy signal (signal_exit).  Bars without a positive close are no exits.
    The candidate exit bars are the entry's successors up to the time-exit bar,
    enumerated by bar position and equi-joined, so no range join is needed.
    """
    w = Window.partitionBy("ticker").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    every = _priced(daily_bars, notional).select(
        "ticker", F.to_date("ts").alias("bar_date"), "close", "buy_price", "sell_price", "shares",
        "buy_fee", "sell_fee", F.count_if(F.col("close") > 0).over(w).cast("int").alias("pos"))
    bars = every.where(F.col("close") > 0)
    picks = daily_picks(signals).select("run_date", "ticker")
    strat = strategy_rows(signals)
    entries = (strat.join(picks, ["run_date", "ticker"], "left_semi")
               .where(is_entry(F.col("strategy"), F.col("value")))
               .select("strategy", "ticker", "run_date"))
    entries = asof(entries, every, "ticker", "run_date", "bar_date",
                   ["pos", "close", "buy_price", "shares", "buy_fee"], "forward", prefix="e_")
    entries = (entries.where(F.col("e_bar_date").isNotNull() & (F.col("e_shares") > 0))
               .dropDuplicates(["strategy", "ticker", "e_bar_date"]))
    entries = entries.withColumn("_time_date", add_business_days(F.col("e_bar_date"), hold_business_days))
    entries = asof(entries, bars.select("ticker", "bar_date", "pos"), "ticker", "_time_date",
                   "bar_date", ["pos"], "forward", prefix="t_")
    last_pos = bars.groupBy("ticker").agg(F.max("pos").alias("_last_pos"))
    entries = entries.join(last_pos, "ticker", "left")
    upto = F.coalesce(F.col("t_pos"), F.col("_last_pos"))
    cand = entries.withColumn("pos", F.explode(F.sequence(F.col("e_pos") + 1, F.greatest(upto, F.col("e_pos") + 1))))
    cand = cand.where(F.col("pos") <= upto).join(bars, ["ticker", "pos"], "inner")
    sig_today = strat.select("strategy", "ticker", F.col("run_date").alias("bar_date"),
                             F.col("value").alias("_sig"))
    cand = cand.join(sig_today, ["strategy", "ticker", "bar_date"], "left")
    reason = (F.when(F.col("pos") == F.col("t_pos"), "time_exit")
              .when(F.col("close") >= (1 + take_profit) * F.col("e_close"), "take_profit")
              .when(F.coalesce(is_exit(F.col("strategy"), F.col("_sig")), F.lit(False)), "signal_exit"))
    cand = cand.withColumn("close_reason", reason).where(F.col("close_reason").isNotNull())
    exits = cand.groupBy("strategy", "ticker", "e_bar_date").agg(
        F.min_by(F.struct("bar_date", "close", "sell_price", "sell_fee", "close_reason"), "pos").alias("_x"))
    trades = entries.join(exits, ["strategy", "ticker", "e_bar_date"], "left")
    gross = (F.col("_x.sell_price") - F.col("e_buy_price")) * F.col("e_shares")
    net = gross - F.col("_x.sell_fee")
    return trades.select(
        "strategy", "ticker", F.col("e_bar_date").alias("entry_date"),
        F.col("_x.bar_date").alias("exit_date"), F.col("e_shares").alias("shares"),
        F.coalesce(F.col("_x.close_reason"), F.lit("open")).alias("close_reason"),
        gross.alias("gross_pnl"), net.alias("net_pnl"), (net - F.col("e_buy_fee")).alias("round_trip_pnl"),
        F.col("e_buy_price").alias("buy_price"), F.col("_x.sell_price").alias("sell_price"),
        F.col("e_buy_fee").alias("buy_fee"), F.col("_x.sell_fee").alias("sell_fee"),
        F.col("e_close").alias("buy_signal_price"), F.col("_x.close").alias("sell_signal_price"))


def trades_to_ledger(trades: DataFrame) -> DataFrame:
    """BUY and SELL ledger rows (the SELL only for closed trades).

    ``entry_id`` rises with the trade date and is the same in every run: the day
    number, then 40 bits of a hash of strategy, ticker and event.
    """
    buy = trades.select("strategy", F.col("entry_date").alias("trade_date"), "ticker",
                        F.lit("BUY").alias("event"), "shares", F.col("buy_signal_price").alias("signal_price"),
                        F.col("buy_price").alias("execution_price"),
                        (F.col("buy_price") * F.col("shares")).alias("notional"),
                        F.col("buy_fee").alias("commission"),
                        F.lit(None).cast("double").alias("gross_pnl"),
                        F.lit(None).cast("double").alias("net_pnl"),
                        F.lit(None).cast("string").alias("close_reason"))
    sell = trades.where(F.col("exit_date").isNotNull()).select(
        "strategy", F.col("exit_date").alias("trade_date"), "ticker", F.lit("SELL").alias("event"),
        "shares", F.col("sell_signal_price").alias("signal_price"), F.col("sell_price").alias("execution_price"),
        (F.col("sell_price") * F.col("shares")).alias("notional"),
        F.col("sell_fee").alias("commission"), "gross_pnl", "net_pnl", "close_reason")
    within = F.xxhash64("strategy", "ticker", "event").bitwiseAND(F.lit((1 << 40) - 1))
    return buy.unionByName(sell).select((F.unix_date("trade_date").cast("long") * (1 << 40) + within).alias("entry_id"), "*")
