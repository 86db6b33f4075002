"""Out-of-sample test of portfolio weights: fit on the past year, follow the next month.

Each ticker's returns are packed into one row per month. A packed month is sent
to the thirteen tests that need it: its own, and those of the next twelve months,
for which it is history. Every (portfolio, month) is then a small group of its
own, a year of dates by the portfolio's members, however long the whole history is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.portfolio import daily_returns, mean_variance_weights

HISTORY_MONTHS = 12
BACKTEST_COLS = "portfolio string, month date, members long, days long, month_return double, equal_return double"


def _weights(history: pd.DataFrame) -> np.ndarray:
    """Mean-variance weights over the dates on which every member has a return, else equal ones."""
    known = history.dropna().to_numpy()
    m = history.shape[1]
    solved = None
    if len(known) > m:
        solved = mean_variance_weights(known.mean(axis=0), np.cov(known, rowvar=False, bias=True).reshape(m, m))
    return np.full(m, 1.0 / m) if solved is None else solved


def _followed(min_dates: int):
    def follow(packed: pd.DataFrame) -> pd.DataFrame:
        portfolio, month = packed["portfolio"].iloc[0], packed["month"].iloc[0]
        long = packed[["ticker", "past", "dates", "returns"]].explode(["dates", "returns"])
        wide = long.astype({"returns": float}).pivot(index=["past", "dates"], columns="ticker", values="returns").sort_index()
        past = wide.index.get_level_values("past")
        history = wide[past]
        members = history.columns[history.notna().sum() >= min_dates]
        now = wide.loc[~past, members].dropna(how="all")
        if not len(now):
            return pd.DataFrame(columns=[c.split()[0] for c in BACKTEST_COLS.split(", ")])
        daily = now.fillna(0.0).to_numpy()
        gained = [float(np.prod(1 + daily @ w) - 1) for w in (_weights(history[members]), np.full(len(members), 1 / len(members)))]
        return pd.DataFrame([(portfolio, month, len(members), len(now), *gained)],
                            columns=[c.split()[0] for c in BACKTEST_COLS.split(", ")])
    return follow


def portfolio_backtest(watchlist: DataFrame, daily_bars: DataFrame, min_dates: int = 200) -> DataFrame:
    """One row per portfolio and month: return of fitted weights and of equal weights.

    Members are the portfolio's tickers with a return on at least ``min_dates`` dates
    of the twelve months before. Weights are fitted on those months alone; where they
    cannot be (too few common dates, singular covariance), they are equal. A member
    without a return on a day counts as unchanged. Months without members or
    without returns give no row.
    """
    packed = (daily_returns(daily_bars).groupBy("ticker", F.trunc("date", "month").alias("traded"))
              .agg(F.sort_array(F.collect_list(F.struct("date", "r"))).alias("days")))
    tests = packed.select("ticker", "traded", F.col("days.date").alias("dates"), F.col("days.r").alias("returns"),
                          F.explode(F.sequence(F.lit(0), F.lit(HISTORY_MONTHS))).alias("ahead"))
    members = watchlist.select("portfolio", "ticker").distinct()
    rows = members.join(tests, "ticker").select(
        "portfolio", "ticker", F.add_months("traded", F.col("ahead")).alias("month"), (F.col("ahead") > 0).alias("past"), "dates", "returns")
    return rows.groupBy("portfolio", "month").applyInPandas(_followed(min_dates), BACKTEST_COLS)
