"""Portfolio return covariance and unconstrained mean-variance weights.

Covariances are built from partial sums: the complete-date returns of each
portfolio are cut into monthly blocks, each block contributes its Gram
matrix (sum of r_a * r_b), sums and count in one grouped pandas step, and the
block partials are added with an ordinary grouped sum.  A portfolio with m
members therefore emits m(m+1)/2 partial rows per month instead of one row per
member pair per day, and the covariance is exact (population form).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions.numeric import div

PARTIAL_SCHEMA = T.StructType([
    T.StructField("portfolio", T.StringType()), T.StructField("ticker_a", T.StringType()),
    T.StructField("ticker_b", T.StringType()), T.StructField("s_ab", T.DoubleType()),
    T.StructField("s_a", T.DoubleType()), T.StructField("s_b", T.DoubleType()),
    T.StructField("n", T.LongType())])


def daily_returns(daily_bars: DataFrame) -> DataFrame:
    """(ticker, date, r): close-to-close return of each daily bar that has one."""
    wt = Window.partitionBy("ticker").orderBy("ts")
    r = div(F.col("close"), F.lag("close", 1).over(wt)) - 1
    return daily_bars.select("ticker", F.to_date("ts").alias("date"), r.alias("r")).where(F.col("r").isNotNull())


def complete_returns(watchlist: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """(portfolio, ticker, date, r) on the dates where every member with bars has a return."""
    w_members = watchlist.select("portfolio", "ticker").distinct()
    with_bars = daily_bars.select("ticker").distinct()
    members = w_members.join(with_bars, "ticker", "left_semi")
    size = members.groupBy("portfolio").agg(F.count(F.lit(1)).alias("_m"))
    mr = members.join(daily_returns(daily_bars), "ticker", "inner")
    full_dates = (mr.groupBy("portfolio", "date").agg(F.count(F.lit(1)).alias("_k"))
                  .join(size, "portfolio").where(F.col("_k") == F.col("_m")).select("portfolio", "date"))
    return mr.join(full_dates, ["portfolio", "date"], "left_semi")


def _block_partials(pdf: pd.DataFrame) -> pd.DataFrame:
    wide = pdf.pivot_table(index="date", columns="ticker", values="r", aggfunc="first")
    tickers = sorted(wide.columns)
    x = wide[tickers].to_numpy(dtype=float)
    gram = x.T @ x
    sums = x.sum(axis=0)
    rows = []
    portfolio = pdf["portfolio"].iloc[0]
    for i, a in enumerate(tickers):
        for j in range(i, len(tickers)):
            rows.append((portfolio, a, tickers[j], float(gram[i, j]), float(sums[i]),
                         float(sums[j]), int(x.shape[0])))
    return pd.DataFrame(rows, columns=[f.name for f in PARTIAL_SCHEMA.fields])


def return_covariance(watchlist: DataFrame, daily_bars: DataFrame) -> DataFrame:
    rets = complete_returns(watchlist, daily_bars).withColumn("_block", F.trunc("date", "month"))
    partials = rets.groupBy("portfolio", "_block").applyInPandas(_block_partials, PARTIAL_SCHEMA)
    tot = partials.groupBy("portfolio", "ticker_a", "ticker_b").agg(
        F.sum("s_ab").alias("s_ab"), F.sum("s_a").alias("s_a"), F.sum("s_b").alias("s_b"),
        F.sum("n").alias("days"))
    mean_a = F.col("s_a") / F.col("days")
    mean_b = F.col("s_b") / F.col("days")
    return tot.select("portfolio", "ticker_a", "ticker_b", mean_a.alias("mean_a"), mean_b.alias("mean_b"),
                      (F.col("s_ab") / F.col("days") - mean_a * mean_b).alias("cov"), "days")


WEIGHT_SCHEMA = T.StructType([
    T.StructField("portfolio", T.StringType()), T.StructField("ticker", T.StringType()),
    T.StructField("weight", T.DoubleType()), T.StructField("status", T.StringType())])


def mean_variance_weights(mean: np.ndarray, cov: np.ndarray) -> np.ndarray | None:
    """inverse(cov) mean, scaled to sum to one; equal weights if that sum is 0, None if ``cov`` is singular."""
    m = len(mean)
    if np.linalg.matrix_rank(cov) < m:
        return None
    raw = np.linalg.solve(cov, mean)
    total = raw.sum()
    return np.full(m, 1.0 / m) if total == 0 else raw / total


def _solve_weights(rf: float):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        portfolio = pdf["portfolio"].iloc[0]
        tickers = sorted(set(pdf["ticker_a"]) | set(pdf["ticker_b"]))
        idx = {t: i for i, t in enumerate(tickers)}
        m = len(tickers)
        cov = np.zeros((m, m))
        mean = np.zeros(m)
        for rec in pdf.itertuples(index=False):
            i, j = idx[rec.ticker_a], idx[rec.ticker_b]
            cov[i, j] = cov[j, i] = rec.cov
            mean[i], mean[j] = rec.mean_a, rec.mean_b
        solved = mean_variance_weights(mean - rf, cov)
        weights = [None] * m if solved is None else [round(float(v), 3) for v in solved]
        return pd.DataFrame({"portfolio": portfolio, "ticker": tickers, "weight": weights,
                             "status": "singular" if solved is None else "ok"})
    return solve


def portfolio_weights(covariance: DataFrame, rf: float = 0.0) -> DataFrame:
    """w proportional to inverse(S) (m - rf), summing to 1, rounded to 3 places; shorts allowed.

    One group per portfolio holds its m(m+1)/2 covariance entries, so the
    solve's input is bounded by the portfolio size, never by the history length.
    """
    cols = covariance.select("portfolio", "ticker_a", "ticker_b", "mean_a", "mean_b", "cov")
    return cols.groupBy("portfolio").applyInPandas(_solve_weights(rf), WEIGHT_SCHEMA)
