"""Time-aware training: targets, splits, folds, feature selection and model fits.

Closed-form models are fitted from distributed sufficient statistics: one
grouped aggregate per (ticker[, fold]) gives means and population
covariances (Spark's numerically stable online updates), and a tiny
``mapInPandas`` step solves the p x p system per group.  Nothing but those
statistics (O(p^2) numbers per group) ever reaches Python, so fitting scales
with the number of groups, not the number of rows.  Tree ensembles are one
pooled MLlib model across tickers.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions.numeric import div

SERIES = ["ticker", "interval"]
RIDGE_FEATURES = ["delta", "close_lag_1", "sma_13", "ema_10", "rsi_14", "volatility_5"]
RIDGE_ALPHAS = (0.1, 1.0, 10.0)
COLLINEAR_FEATURES = ["gap_abs", "gap_pct", "drawdown_from_prev_close", "simple_return",
                      "log_return", "volatility_5", "volatility_10", "close_lag_1", "close_lag_7",
                      "sma_13", "ma_5", "std_5", "norm_band_20", "rsi_14", "atr"]
EVENT_PREDICTORS = ["gap_abs", "gap_pct", "gap_atr_norm", "drawdown_from_prev_close",
                    "recovery_bars_5pct", "recovery_bars_10pct", "recovery_bars_20pct"]


# --------------------------------------------------------------------------- targets and splits

def target_choice(watchlist: DataFrame) -> DataFrame:
    """Per ticker, the target column: its watchlist choice, close when NULL or when choices differ."""
    choice = F.coalesce(F.col("target_col"), F.lit("close"))
    per = watchlist.groupBy("ticker").agg(F.countDistinct(choice).alias("_k"),
                                          F.max(choice).alias("_c"))
    return per.select("ticker", F.when(F.col("_k") == 1, F.col("_c")).otherwise("close").alias("target_col"))


def make_target(bars: DataFrame, watchlist: DataFrame, series=SERIES, keep_all: bool = False) -> DataFrame:
    """y, delta = y - previous y, target = next y - y; rows without delta or target dropped.

    ``keep_all`` keeps every bar (used to read the current change on the latest bar).
    """
    choice = target_choice(watchlist)
    b = bars.join(choice, "ticker", "left")
    y = F.when(F.col("target_col") == "adj_close", F.col("adj_close")).otherwise(F.col("close"))
    w = Window.partitionBy(*series).orderBy("ts")
    out = b.withColumn("y", y).withColumns({
        "delta": F.col("y") - F.lag("y", 1).over(w),
        "target": F.lead("y", 1).over(w) - F.col("y"),
    }).drop("target_col")
    if keep_all:
        return out
    return out.where(F.col("delta").isNotNull() & F.col("target").isNotNull())


def time_split(labelled: DataFrame, daily_test_days: int = 56, intraday_test_rows: int = 200,
               min_train: int = 20) -> DataFrame:
    """Mark rows train/test; drop series with under ``min_train`` train rows or no test rows."""
    series = Window.partitionBy(*SERIES)
    ordered = series.orderBy("ts")
    n = F.count(F.lit(1)).over(series)
    last = F.max("ts").over(series)
    pos = F.row_number().over(ordered)
    daily_test = F.col("ts") >= last - F.expr(f"INTERVAL {daily_test_days} DAYS")
    intraday_test = pos > F.greatest(n - intraday_test_rows, F.lit(1))
    is_test = F.when(F.col("interval") == "1d", daily_test).otherwise(intraday_test)
    marked = labelled.withColumn("dataset", F.when(is_test, "test").otherwise("train"))
    counts = marked.withColumns({
        "_train": F.count_if(F.col("dataset") == "train").over(series),
        "_test": F.count_if(F.col("dataset") == "test").over(series),
    })
    return counts.where((F.col("_train") >= min_train) & (F.col("_test") > 0)).drop("_train", "_test")


def _positions(train_rows: DataFrame) -> DataFrame:
    series = Window.partitionBy(*SERIES)
    return train_rows.withColumns({
        "_p": F.row_number().over(series.orderBy("ts")) - 1,
        "_n": F.count(F.lit(1)).over(series),
    })


def rolling_folds(train_rows: DataFrame, train_size: int = 90, max_splits: int = 24,
                  daily_horizon: int = 20, intraday_horizon: int = 30) -> DataFrame:
    """Rolling-origin folds; each row is emitted once per fold it belongs to (at most ``max_splits``)."""
    p = _positions(train_rows)
    h = F.when(F.col("interval") == "1d", daily_horizon).otherwise(intraday_horizon)
    k = F.least(F.lit(max_splits), F.greatest(F.lit(1), F.floor((F.col("_n") - train_size) / h)))
    p = p.withColumns({"_h": h, "_k": k.cast("int")})
    p = p.withColumn("fold", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)))
    s = F.col("_n") - (F.col("_k") - F.col("fold")) * F.col("_h")
    pos = F.col("_p")
    role = (F.when((pos >= s) & (pos < s + F.col("_h")), "test")
            .when((pos >= F.greatest(F.lit(0), s - train_size)) & (pos < s), "train"))
    return (p.withColumn("role", role).where(F.col("role").isNotNull())
            .drop("_p", "_n", "_h", "_k"))


def gapped_folds(train_rows: DataFrame, train_window: int = 90, gap: int = 5, stride: int = 7,
                 max_folds: int = 10) -> DataFrame:
    """Forward folds: train [stride*i, stride*i + train_window), test stride*i + train_window + gap."""
    p = _positions(train_rows).withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(max_folds - 1))))
    start = F.col("fold") * stride
    test_pos = start + train_window + gap
    pos = F.col("_p")
    role = (F.when(pos == test_pos, "test")
            .when((pos >= start) & (pos < start + train_window), "train"))
    return (p.where(test_pos < F.col("_n")).withColumn("role", role)
            .where(F.col("role").isNotNull()).drop("_p", "_n"))


# --------------------------------------------------------------------------- correlations

def _moments(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Per pair of columns, over rows where both are known: their number, both means, and the sums of squares and products around these."""
    patterns, of = np.unique(~np.isnan(values), axis=1, return_inverse=True)
    one, other = of.ravel()[left], of.ravel()[right]
    out = np.zeros((6, len(left)))
    # Pairs whose columns miss the same rows share one matrix product.
    for a, b in set(zip(one.tolist(), other.tolist())):
        rows, at = values[patterns[:, a] & patterns[:, b]], np.flatnonzero((one == a) & (other == b))
        if len(rows):
            away = rows - rows[0]  # exactly 0 in a constant column, so that it has no spread
            shift = away.mean(axis=0)
            away -= shift
            x, y, products, mean = left[at], right[at], away.T @ away, rows[0] + shift
            out[:, at] = np.full(len(at), len(rows)), mean[x], mean[y], products[x, x], products[y, y], products[x, y]
    return out


def _correlations(parts: np.ndarray) -> np.ndarray:
    """Correlation of each pair from the ``_moments`` of all parts of its rows; NaN if undefined."""
    n, mx, my, xx, yy, xy = np.moveaxis(parts, 1, 0)
    total, first = n.sum(axis=0), (n > 0).argmax(axis=0)[None]
    with np.errstate(divide="ignore", invalid="ignore"):
        dx, dy = (m - np.take_along_axis(m, first, 0) for m in (mx, my))
        dx, dy = (d - (n * d).sum(axis=0) / total for d in (dx, dy))
        spread = np.sqrt((xx + n * dx * dx).sum(axis=0)) * np.sqrt((yy + n * dy * dy).sum(axis=0))
        return np.where((total >= 2) & (spread > 0), (xy + n * dx * dy).sum(axis=0) / spread, np.nan)


def pairwise_correlations(rows: DataFrame, pairs, keys) -> DataFrame:
    """(keys..., a, b, r) for each listed column pair, over pairwise non-NULL rows.

    Each batch of rows gives one row of sums per key, and only these are exchanged, so
    that a key may have any number of rows. A key keeps its rows even when no pair is
    complete (r is then NULL), so callers can read the keys here.
    """
    keys, columns = list(keys), list(dict.fromkeys(c for pair in pairs for c in pair))
    left, right = (np.array([columns.index(pair[side]) for pair in pairs]) for side in (0, 1))
    key_fields = [rows.schema[k] for k in keys]
    sums = T.StructType([*key_fields, T.StructField("_sums", T.ArrayType(T.DoubleType()))])
    found = T.StructType([*key_fields, T.StructField("_r", T.ArrayType(T.DoubleType()))])

    def add_up(batches):
        for batch in batches:
            values, out = batch[columns].to_numpy(np.float64), []
            for _, at in batch.groupby(keys, dropna=False, sort=False).indices.items():
                out.append([*batch[keys].iloc[at[0]], _moments(values[at], left, right).ravel()])
            yield pd.DataFrame(out, columns=[*keys, "_sums"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        r = _correlations(np.stack(parts["_sums"].to_list()).reshape(len(parts), 6, len(pairs)))
        return parts[keys].head(1).assign(_r=[[None if np.isnan(v) else v for v in r.tolist()]])

    partial = rows.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns]).mapInPandas(add_up, sums)
    listed = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    merged = partial.groupBy(*keys).applyInPandas(merge, found)
    return merged.select(*keys, F.inline(F.zip_with(listed, "_r", lambda pair, r: F.struct(pair["a"].alias("a"), pair["b"].alias("b"), r.alias("r")))))


def drop_collinear(features: DataFrame, names=COLLINEAR_FEATURES, threshold: float = 0.9,
                   keys=("ticker",), absolute: bool = False, corr: DataFrame | None = None) -> DataFrame:
    """Per key: feature j is dropped when r(i, j) > threshold for any earlier-listed i.

    The earlier feature counts whether or not it was dropped itself.  An
    undefined correlation (constant column, under two rows) never exceeds.
    ``corr`` holds the ``pairwise_correlations`` of ``features``, if known.
    """
    keys = list(keys)
    pairs = list(itertools.combinations(names, 2))
    if not pairs:
        dropped = features.select(*keys).distinct().withColumn("_dropped", F.array().cast("array<string>"))
    else:
        corr = pairwise_correlations(features, pairs, keys) if corr is None else corr
        r = F.abs(F.col("r")) if absolute else F.col("r")
        over = F.col("a").isin(*names) & F.col("b").isin(*names) & (r > threshold)
        dropped = corr.groupBy(*keys).agg(F.collect_set(F.when(over, F.col("b"))).alias("_dropped"))
    listed = F.array(*[F.struct(F.lit(n).alias("feature"), F.lit(j).alias("position"))
                       for j, n in enumerate(names)])
    return (dropped.select(*keys, "_dropped", F.inline(listed))
            .select(*keys, "feature", "position", (~F.array_contains("_dropped", F.col("feature"))).alias("kept")))


def select_by_correlation(features_with_target: DataFrame, kept: DataFrame, names=COLLINEAR_FEATURES,
                          relevance: float = 0.05, keys=("ticker",), corr: DataFrame | None = None) -> DataFrame:
    """Kept features whose |r(feature, target)| >= relevance, plus kept event predictors.

    ``corr`` holds the ``pairwise_correlations`` of each feature and the target, if known.
    """
    keys = list(keys)
    if corr is None:
        corr = pairwise_correlations(features_with_target, [(n, "target") for n in names], keys)
    rel = corr.where(F.col("b") == "target").select(*keys, F.col("a").alias("feature"),
                     F.coalesce(F.abs(F.col("r")) >= relevance, F.lit(False)).alias("_relevant"))
    out = kept.join(rel, [*keys, "feature"], "left")
    is_event = F.col("feature").isin(*EVENT_PREDICTORS)
    selected = F.col("kept") & (is_event | F.coalesce("_relevant", F.lit(False)))
    return out.select(*keys, "feature", selected.alias("selected"))


# --------------------------------------------------------------------------- ridge

def ridge_stats(rows: DataFrame, keys, features=RIDGE_FEATURES, target: str = "target") -> DataFrame:
    """Sufficient statistics of centred least squares per group (means and population covariances)."""
    p = len(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(target).alias("my")]
    aggs += [F.avg(f).alias(f"m{i}") for i, f in enumerate(features)]
    aggs += [F.covar_pop(features[i], features[j]).alias(f"c{i}_{j}")
             for i in range(p) for j in range(i, p)]
    aggs += [F.covar_pop(f, target).alias(f"cy{i}") for i, f in enumerate(features)]
    return rows.groupBy(*keys).agg(*aggs)


def _solve_rows(pdf: pd.DataFrame, p: int, alphas, keys, mask_col: str | None) -> pd.DataFrame:
    out = []
    for rec in pdf.to_dict("records"):
        n = float(rec["n"])
        cov = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                cov[i, j] = cov[j, i] = rec[f"c{i}_{j}"]
        cy = np.array([rec[f"cy{i}"] for i in range(p)], dtype=float)
        mx = np.array([rec[f"m{i}"] for i in range(p)], dtype=float)
        mask = np.ones(p, dtype=bool)
        if mask_col is not None and rec.get(mask_col) is not None:
            mask = np.array(list(rec[mask_col]), dtype=bool)
        idx = np.flatnonzero(mask)
        for alpha in alphas:
            w = np.zeros(p)
            if idx.size:
                gram = n * cov[np.ix_(idx, idx)] + alpha * np.eye(idx.size)
                w[idx] = np.linalg.solve(gram, n * cy[idx])
            b = float(rec["my"] - mx @ w)
            row = {k: rec[k] for k in keys}
            row.update(alpha=float(alpha), intercept=b, coefficients=w.tolist(), n_rows=int(n))
            out.append(row)
    cols = list(keys) + ["alpha", "intercept", "coefficients", "n_rows"]
    return pd.DataFrame(out, columns=cols)


def ridge_solve(stats: DataFrame, keys, p: int, alphas=RIDGE_ALPHAS,
                mask_col: str | None = None) -> DataFrame:
    """Minimise SSE + alpha*|w|^2 (unscaled features, free intercept) for each alpha.

    ``stats`` holds one row per group, so the Python step handles O(groups x p^2) numbers.
    An optional boolean-array ``mask_col`` restricts the fit to a feature subset
    (the sub-Gram of the same statistics); masked-out weights are 0.
    """
    key_fields = [stats.schema[k] for k in keys]
    schema = T.StructType(key_fields + [
        T.StructField("alpha", T.DoubleType()), T.StructField("intercept", T.DoubleType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("n_rows", T.LongType())])
    keys = list(keys)

    def run(batches):
        for pdf in batches:
            yield _solve_rows(pdf, p, alphas, keys, mask_col)

    return stats.mapInPandas(run, schema)


def linear_prediction(intercept: Column, coefficients: Column, features) -> Column:
    """intercept + sum(coefficients[i] * features[i])."""
    x = F.array(*[F.col(f).cast("double") for f in features])
    prods = F.zip_with(coefficients, x, lambda c, v: c * v)
    return intercept + F.aggregate(prods, F.lit(0.0), lambda acc, v: acc + v)


def fit_ridge(train_rows: DataFrame, features=RIDGE_FEATURES, alphas=RIDGE_ALPHAS,
              keys=("ticker",)) -> DataFrame:
    clean = train_rows.dropna(subset=list(features) + ["target"])
    return ridge_solve(ridge_stats(clean, keys, features), keys, len(features), alphas)


def grid_search(rows: DataFrame, folds: DataFrame, features=RIDGE_FEATURES, alphas=RIDGE_ALPHAS) -> DataFrame:
    """Choose each ticker's alpha by the lowest mean fold MAE, then refit on all training rows.

    ``rows``: train rows (ticker, ts, features, target); ``folds``: (ticker, fold, ts, role).
    """
    clean = rows.dropna(subset=list(features) + ["target"])
    fr = folds.select("ticker", "fold", "ts", "role").join(clean, ["ticker", "ts"], "inner")
    fits = ridge_solve(ridge_stats(fr.where(F.col("role") == "train"), ["ticker", "fold"], features),
                       ["ticker", "fold"], len(features), alphas)
    test = fr.where(F.col("role") == "test").join(fits, ["ticker", "fold"], "inner")
    err = F.abs(F.col("target") - linear_prediction(F.col("intercept"), F.col("coefficients"), features))
    per_fold = test.groupBy("ticker", "alpha", "fold").agg(F.avg(err).alias("_mae"))
    per_alpha = per_fold.groupBy("ticker", "alpha").agg(F.avg("_mae").alias("mean_mae"))
    best = per_alpha.groupBy("ticker").agg(F.min(F.struct("mean_mae", "alpha")).alias("_b")) \
        .select("ticker", F.col("_b.alpha").alias("best_alpha"), F.col("_b.mean_mae").alias("mean_mae"))
    full = fit_ridge(clean, features, alphas)
    return (best.join(full, (best["ticker"] == full["ticker"]) & (best["best_alpha"] == full["alpha"]))
            .select(best["ticker"], "best_alpha", "mean_mae", "intercept", "coefficients"))


# --------------------------------------------------------------------------- AR(1)

def fit_ar1(train_rows: DataFrame, keys=("ticker",)) -> DataFrame:
    """Conditional least squares AR(1) with constant on the target, and its one-step forecast."""
    w = Window.partitionBy(*keys).orderBy("ts")
    pairs = train_rows.select(*keys, "ts", "target", F.lag("target", 1).over(w).alias("_prev"))
    agg = pairs.groupBy(*keys).agg(
        F.count("_prev").alias("n_pairs"),
        F.regr_intercept("target", "_prev").alias("_c"),
        F.regr_slope("target", "_prev").alias("_phi"),
        F.var_pop(F.when(F.col("_prev").isNotNull(), F.col("_prev"))).alias("_vx"),
        F.max_by("target", "ts").alias("_last"))
    ok = (F.col("n_pairs") >= 3) & (F.col("_vx") > 0)
    return agg.select(*keys, F.when(ok, F.col("_c")).alias("const"),
                      F.when(ok, F.col("_phi")).alias("phi"),
                      F.when(ok, F.col("_c") + F.col("_phi") * F.col("_last")).alias("forecast"),
                      "n_pairs")


# --------------------------------------------------------------------------- permutation importance

def permutation_importance(test_rows: DataFrame, models: DataFrame, features=RIDGE_FEATURES,
                           repeats: int = 5, seed: int = 42) -> DataFrame:
    """Rise in test MAE when one feature is shuffled within a ticker's test rows.

    For a linear model the shuffled prediction is the base prediction plus
    w_f * (x_f[shuffled] - x_f[own]), so only the changed term is recomputed.
    Each shuffle is a seeded hash order of the rows' positions; rows are
    matched to their shuffled source by an equi-join on (ticker, position).
    Output: ticker, feature, importance_mean, importance_std (population),
    importance_mean_minus_std.
    """
    rows = test_rows.dropna(subset=list(features) + ["target"]).join(models, "ticker", "inner")
    pos_w = Window.partitionBy("ticker").orderBy("ts")
    base = rows.withColumns({
        "_pos": F.row_number().over(pos_w),
        "_pred": linear_prediction(F.col("intercept"), F.col("coefficients"), features),
    })
    long = base.select("ticker", "_pos", "target", "_pred",
                       F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i).alias("_fi"),
                                                   F.col(f).cast("double").alias("_x"),
                                                   F.col("coefficients")[i].alias("_w"))
                                          for i, f in enumerate(features)])))
    reps = long.withColumn("_rep", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    shuffle_w = Window.partitionBy("ticker", "feature", "_rep").orderBy(
        F.xxhash64(F.lit(seed), "_rep", "feature", "_pos"), "_pos")
    reps = reps.withColumn("_src", F.row_number().over(shuffle_w))
    src = long.select("ticker", "feature", F.col("_pos").alias("_src"), F.col("_x").alias("_xs"))
    shuffled = reps.join(src, ["ticker", "feature", "_src"], "inner")
    perm_err = F.abs(F.col("target") - (F.col("_pred") + F.col("_w") * (F.col("_xs") - F.col("_x"))))
    per_rep = shuffled.groupBy("ticker", "feature", "_rep").agg(
        (F.avg(perm_err) - F.avg(F.abs(F.col("target") - F.col("_pred")))).alias("_rise"))
    out = per_rep.groupBy("ticker", "feature").agg(
        F.avg("_rise").alias("importance_mean"), F.stddev_pop("_rise").alias("importance_std"))
    return out.withColumn("importance_mean_minus_std", F.col("importance_mean") - F.col("importance_std"))


def test_metrics_of(test_rows: DataFrame, fits: DataFrame, features=RIDGE_FEATURES,
                    keys=("ticker",)) -> DataFrame:
    """MAE, RMSE, MAPE of a fitted linear model on the price scale (y + target vs y + pred)."""
    rows = test_rows.dropna(subset=list(features) + ["target"]).join(fits, list(keys), "inner")
    pred = linear_prediction(F.col("intercept"), F.col("coefficients"), features)
    real_price = F.col("y") + F.col("target")
    pred_price = F.col("y") + pred
    e = real_price - pred_price
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e) / F.greatest(F.abs(real_price), F.lit(2.0 ** -52))).alias("mape"))
