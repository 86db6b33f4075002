"""Paper-trading accounts: the daily picks traded with shared cash, one account per strategy.

What can be done per row is done by Spark: signals, picks, and the price of each
pick on every day on which it may still be held. Cash ties the trades of an
account together, so its days are replayed in order, in one group per strategy.
Such a group holds a few picks per run date and never grows with tickers or bars.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.calendar import add_business_days
from barsmith.operators.asof import asof
from barsmith.operators.signals import BUY_SLIP, SELL_SLIP, daily_picks, is_entry, is_exit, strategy_rows

START_CASH, CASH_SHARE, SMALLEST_ORDER, TAKE_PROFIT = 10_000.0, 0.12, 300.0, 1.03
TRADES = "array<struct<ticker:string,event:string,shares:long,price:double,fee:double,pnl:double,close_reason:string>>"
HOLDINGS = "array<struct<ticker:string,shares:long,buy_price:double,bought_on:date,close:double>>"
ACCOUNT_COLS = ["strategy", "day", "buys", "sells", "fees", "realised", "cash", "open_positions", "equity"]
ACCOUNT_SCHEMA = ("strategy string, day date, buys long, sells long, fees double, realised double, cash double, "
                  f"open_positions long, equity double, trades {TRADES}, holdings {HOLDINGS}")


class Holding(NamedTuple):
    shares: int
    buy_price: float
    bought_on: dt.date
    due: dt.date
    closes: dict[dt.date, float]  # latest close by run date, up to the day on which it must be sold


def _fee(rate: float, amount: float) -> float:
    """Fixed and proportional fee, half a unit of the fourth decimal rounded up."""
    return float(Decimal(repr(0.35 + rate * amount)).quantize(Decimal("0.0001"), ROUND_HALF_UP))


def replay(picks: pd.DataFrame) -> pd.DataFrame:
    """Trade one strategy's picks day by day; one row per day with its trades and what is held after them."""
    strategy, cash, held, out = picks["strategy"].iloc[0], START_CASH, {}, []
    for day, today in picks.sort_values(["day", "rank"]).groupby("day"):
        trades = []

        def sell(ticker: str, reason: str) -> float:
            h = held.pop(ticker)
            price = h.closes[day] * SELL_SLIP
            fee = _fee(0.000425, h.shares * price)
            trades.append({"ticker": ticker, "event": "SELL", "shares": h.shares, "price": price, "fee": fee,
                           "pnl": (price - h.buy_price) * h.shares - fee, "close_reason": reason})
            return h.shares * price - fee

        for ticker in sorted(t for t, h in held.items() if day >= h.due):
            cash += sell(ticker, "time_exit")
        for pick in today.itertuples(index=False):
            closes = {c["day"]: c["close"] for c in pick.closes}
            close = closes[day]
            if close is None:
                continue
            if pick.ticker in held:
                if close >= TAKE_PROFIT * held[pick.ticker].buy_price:
                    cash += sell(pick.ticker, "take_profit")
                elif pick.leave:
                    cash += sell(pick.ticker, "signal_exit")
            elif pick.enter:
                price, order = close * BUY_SLIP, CASH_SHARE * min(cash, START_CASH)
                shares = math.floor(order / price)
                fee = _fee(0.0004, shares * price)
                if order >= SMALLEST_ORDER and shares and shares * price + fee <= cash:
                    cash -= shares * price + fee
                    held[pick.ticker] = Holding(shares, price, day, pick.due, closes)
                    trades.append({"ticker": pick.ticker, "event": "BUY", "shares": shares, "price": price, "fee": fee,
                                   "pnl": None, "close_reason": None})
        sells = [t for t in trades if t["event"] == "SELL"]
        holdings = [{"ticker": t, "shares": h.shares, "buy_price": h.buy_price, "bought_on": h.bought_on, "close": h.closes[day]}
                    for t, h in sorted(held.items())]
        out.append((strategy, day, len(trades) - len(sells), len(sells), sum(t["fee"] for t in trades), sum(t["pnl"] for t in sells),
                    cash, len(held), cash + sum(h["shares"] * h["close"] for h in holdings), trades, holdings))
    return pd.DataFrame(out, columns=[*ACCOUNT_COLS, "trades", "holdings"]).astype({"fees": float, "realised": float})


def pick_values(signals: DataFrame, picks: DataFrame) -> DataFrame:
    """Long (strategy, run_date, ticker, value) rows of the picks alone.

    The few picks of each run date go to the signals before these are spread over the
    strategies, so signals of tickers that were not picked are neither copied nor moved.
    """
    return strategy_rows(signals.join(F.broadcast(picks.select("run_date", "ticker")), ["run_date", "ticker"], "left_semi"))


def paper_accounts(signals: DataFrame, daily_bars: DataFrame, hold_business_days: int = 2) -> DataFrame:
    """One row per strategy and run date: trades, fees, realised profit, cash and equity of its account.

    Each day, holdings whose time has come are sold first. Then the picks are taken by
    rank: a held one is sold at a profit of 3% or on a negative signal, one not held is
    bought on a positive signal for a share of the cash. Columns ``trades`` and
    ``holdings`` list the day's trades and the positions open after them. Prices are
    the latest positive close on or before the day; a pick without one is passed over.
    """
    picks = daily_picks(signals).select("run_date", "ticker", "rank")
    days = picks.agg(F.sort_array(F.collect_set("run_date"))).scalar()
    due = add_business_days(F.col("run_date"), hold_business_days)
    later = F.filter("days", lambda d: d >= F.col("run_date"))
    # Up to the first run date on which the pick, if bought, has to be sold.
    until_sold = F.slice(later, 1, F.size(F.filter(later, lambda d: d < due)) + 1)
    priced = asof(picks.withColumn("days", days).select("run_date", "ticker", "rank", F.explode(until_sold).alias("day")),
                  daily_bars.where(F.col("close") > 0).select("ticker", F.to_date("ts").alias("bar_date"), "close"),
                  "ticker", "day", "bar_date", ["close"])
    followed = (priced.groupBy("run_date", "ticker", "rank")
                .agg(F.sort_array(F.collect_list(F.struct("day", "close"))).alias("closes")).withColumn("due", due))
    strategy, value = F.col("strategy"), F.col("value")
    rows = pick_values(signals, picks).join(followed, ["run_date", "ticker"]).select(
        "strategy", F.col("run_date").alias("day"), "ticker", "rank", "due", "closes",
        F.coalesce(is_entry(strategy, value), F.lit(False)).alias("enter"),
        F.coalesce(is_exit(strategy, value), F.lit(False)).alias("leave"))
    return rows.groupBy("strategy").applyInPandas(replay, ACCOUNT_SCHEMA)
