"""Model jobs: registry checks, scoring, targets, splits, folds, selection and fits.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame (MLlib fits
run eagerly inside the call, as MLlib does).
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.numeric import finite
from barsmith.operators import registry as reg
from barsmith.operators import training as tr
from barsmith.operators import trees
from barsmith.operators import windows as win
from barsmith.operators.factors import FACTOR_COLS
from barsmith.operators.feature_table import BAR_COLS, FEATURE_COLS, SESSION_COLS, build_features, technical_features
from barsmith.plans.common import clean_bars, interval_bars
from barsmith.plans.features import next_target_ts, training_window
from barsmith.sources.bars import ingest_bars
from barsmith.sources.sinks import stored
from barsmith.sources.tables import read_table


def _watchlist(spark, data_dir):
    return read_table(spark, data_dir, "watchlist")


def make_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars labelled with the current change (delta) and next change (target) of y."""
    bars = interval_bars(spark, data_dir, "1d")
    out = tr.make_target(bars, _watchlist(spark, data_dir))
    return out.select("ticker", "ts", "y", "delta", "target")


def labelled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-window bars of every series, labelled and marked train/test."""
    bars = training_window(clean_bars(spark, data_dir))
    labelled = tr.make_target(bars, _watchlist(spark, data_dir))
    return tr.time_split(labelled.select("ticker", "interval", "ts", "y", "delta", "target"))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_split(spark, data_dir).select("ticker", "interval", "ts", "dataset")


def _train_rows(spark, data_dir):
    return labelled_split(spark, data_dir).where(F.col("dataset") == "train")


def rolling_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.rolling_folds(_train_rows(spark, data_dir)).select(
        "ticker", "interval", "fold", "ts", "role")


def gapped_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.gapped_folds(_train_rows(spark, data_dir)).select(
        "ticker", "interval", "fold", "ts", "role")


def daily_features(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    """The technical features ``names`` of the daily bars (full history of each series)."""
    return technical_features(interval_bars(spark, data_dir, "1d").drop("feed"), names)


def drop_collinear(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = daily_features(spark, data_dir, tr.COLLINEAR_FEATURES).select("ticker", *tr.COLLINEAR_FEATURES)
    return tr.drop_collinear(feats).select("ticker", "feature", "kept")


def select_by_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected features per ticker; one pass over the bars gives all correlations, those with the target too."""
    feats = daily_features(spark, data_dir, tr.COLLINEAR_FEATURES)
    labelled = tr.make_target(feats, _watchlist(spark, data_dir), keep_all=True)
    # Every bar counts between features; only those with both changes count for the target.
    rows = labelled.select("ticker", *tr.COLLINEAR_FEATURES, F.when(F.col("delta").isNotNull(), F.col("target")).alias("target"))
    pairs = list(itertools.combinations([*tr.COLLINEAR_FEATURES, "target"], 2))
    corr = stored(tr.pairwise_correlations(rows, pairs, ["ticker"]), "correlations")
    return tr.select_by_correlation(rows, tr.drop_collinear(rows, corr=corr), corr=corr)


HOLD_ROWS = 20  # last training rows that judge features


def model_rows(spark: SparkSession, data_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """Daily split rows with the ridge and tree features attached; ``daily`` are the clean daily bars, if they are at hand.

    Features need each series' full history, labels only its training window.
    Both come from the same daily bars, so the feature rows are windowed,
    labelled and split in place (the same series partitioning throughout)
    rather than joined to a separately labelled table on (ticker, ts).
    """
    feat_cols = [c for c in dict.fromkeys(tr.RIDGE_FEATURES + trees.TREE_FEATURES) if c != "delta"]
    daily = interval_bars(spark, data_dir, "1d") if daily is None else daily
    feats = technical_features(daily.drop("feed"), [c for c in feat_cols if c not in ("dow", "month")])
    feats = feats.withColumns({"dow": F.weekday("ts"), "month": F.month("ts")})
    recent = training_window(feats.select("ticker", "interval", "ts", "close", "adj_close", *feat_cols))
    labelled = tr.make_target(recent, _watchlist(spark, data_dir))
    split = tr.time_split(labelled)
    return split.select("ticker", "interval", "ts", "y", "delta", "target", "dataset", *feat_cols)


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = model_rows(spark, data_dir).where(F.col("dataset") == "train")
    return tr.fit_ridge(rows).select("ticker", "alpha", "intercept", "coefficients", "n_rows")


def _searched(train: DataFrame) -> DataFrame:
    """Grid-searched ridge models; the folds come from the train rows themselves."""
    return tr.grid_search(train, tr.rolling_folds(train.select("ticker", "interval", "ts")))


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return _searched(stored(model_rows(spark, data_dir).where(F.col("dataset") == "train"), "train-rows"))


def fit_ar1(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_split(spark, data_dir).where(
        (F.col("interval") == "1d") & (F.col("dataset") == "train"))
    return tr.fit_ar1(rows)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each ridge feature for each ticker's grid-searched model, on its test rows."""
    rows = stored(model_rows(spark, data_dir), "model-rows")
    best = _searched(rows.where(F.col("dataset") == "train"))
    test = rows.where(F.col("dataset") == "test")
    return tr.permutation_importance(test, best.select("ticker", "intercept", "coefficients"))


def prune_and_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-fit and pruned-refit test metrics of every ticker's ridge model."""
    return ridge_metrics(stored(model_rows(spark, data_dir), "model-rows"))


def ridge_models(rows: DataFrame) -> DataFrame:
    """First and pruned ridge model per ticker (``retrained`` 0 and 1): alpha, intercept, coefficients.

    The refit keeps the features with positive permutation importance when
    they form a non-empty proper subset; it reuses the same sufficient
    statistics, solving only the sub-system of the kept features.
    """
    every = rows.where(F.col("dataset") == "train")
    train = every.dropna(subset=tr.RIDGE_FEATURES + ["target"])
    best = stored(_searched(every), "searched-models")
    # Features are chosen on the last training rows, by a model fitted to the rows before them.
    latest = Window.partitionBy("ticker").orderBy(F.col("ts").desc())
    train = train.withColumn("_back", F.row_number().over(latest))
    earlier = tr.fit_ridge(train.where(F.col("_back") > HOLD_ROWS)).join(
        best.select("ticker", F.col("best_alpha").alias("alpha")), ["ticker", "alpha"], "left_semi")
    imp = tr.permutation_importance(train.where(F.col("_back") <= HOLD_ROWS),
                                    earlier.select("ticker", "intercept", "coefficients"))
    mask = imp.groupBy("ticker").agg(F.map_from_entries(F.collect_list(
        F.struct("feature", F.col("importance_mean") > 0))).alias("_m"))
    mask = mask.select("ticker", F.array(*[F.coalesce(F.col("_m")[f], F.lit(False))
                                           for f in tr.RIDGE_FEATURES]).alias("_mask"))
    n_kept = F.aggregate("_mask", F.lit(0), lambda acc, v: acc + F.when(v, 1).otherwise(0))
    mask = mask.where((n_kept > 0) & (n_kept < len(tr.RIDGE_FEATURES)))
    stats = tr.ridge_stats(train, ["ticker"]).join(mask, "ticker", "inner") \
        .join(best.select("ticker", "best_alpha"), "ticker", "inner")
    refits = tr.ridge_solve(stats, ["ticker"], len(tr.RIDGE_FEATURES), tr.RIDGE_ALPHAS, "_mask")
    refits = refits.join(best.select("ticker", F.col("best_alpha").alias("alpha")), ["ticker", "alpha"],
                         "left_semi")
    first = best.withColumnRenamed("best_alpha", "alpha").withColumn("retrained", F.lit(0))
    columns = ["ticker", "retrained", "alpha", "intercept", "coefficients"]
    return first.select(*columns).unionByName(refits.withColumn("retrained", F.lit(1)).select(*columns))


def ridge_metrics(rows: DataFrame, models: DataFrame | None = None) -> DataFrame:
    """Test metrics per ticker of the first and the pruned ridge model (``retrained`` 0 and 1)."""
    models = stored(ridge_models(rows), "ridge-models") if models is None else models
    test = rows.where(F.col("dataset") == "test")
    first, second = [tr.test_metrics_of(test, models.where(F.col("retrained") == k).select("ticker", "intercept", "coefficients"))
                     for k in (0, 1)]
    return (first.withColumn("retrained", F.lit(0))
            .unionByName(second.withColumn("retrained", F.lit(1)))
            .select("ticker", F.lit("Ridge").alias("model"), F.lit("test").alias("dataset"),
                    "retrained", "rows", "mae", "rmse", "mape"))


def ar1_models(rows: DataFrame) -> DataFrame:
    """AR(1) model per ticker, as a linear model of the target before."""
    fits = tr.fit_ar1(rows.where(F.col("dataset") == "train")).where(F.col("phi").isNotNull())
    return fits.select("ticker", F.col("const").alias("intercept"), F.array("phi").alias("coefficients"))


def ar1_test_rows(rows: DataFrame) -> DataFrame:
    """Test rows with the target before each, ``target_lag_1``."""
    before = F.lag("target").over(Window.partitionBy("ticker").orderBy("ts"))
    return rows.withColumn("target_lag_1", before).where(F.col("dataset") == "test")


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return trees.fit_forest(spark, model_rows(spark, data_dir))


def fit_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    return trees.fit_boosted(spark, model_rows(spark, data_dir))


def select_by_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top floor(sqrt(p)) + 7 features by pooled forest importance, collinear ones dropped
    in rank order, event predictors always kept."""
    rows = stored(model_rows(spark, data_dir), "model-rows")
    ranked = trees.forest_importances(spark, rows)
    keep_n = trees.forest_keep_count(len(trees.TREE_FEATURES))
    order = [r["feature"] for r in ranked.orderBy("rank").select("feature").collect()]
    kept = tr.drop_collinear(rows.where(F.col("dataset") == "train").select(*order).withColumn("_all", F.lit(1)), order, keys=("_all",))
    return (ranked.join(kept.select("feature", "kept"), "feature", "left")
            .select("feature", "mean_importance", "rank",
                    ((F.col("rank") <= keep_n) & F.col("kept")
                     | F.col("feature").isin(*tr.EVENT_PREDICTORS)).alias("selected")))


# --------------------------------------------------------------------------- registry

def _registry(spark, data_dir):
    return read_table(spark, data_dir, "model_registry")


def validate_model_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.validate_model_schema(_registry(spark, data_dir))


def latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.latest_models(_registry(spark, data_dir), _watchlist(spark, data_dir),
                             clean_bars(spark, data_dir).select("ticker", "interval"))


def named_features(spark: SparkSession, data_dir: str, models: DataFrame) -> tuple[DataFrame, list[str]]:
    """Every bar of the series that ``models`` are for, with the features they name, and these names.

    Only these series are read, and only features that some model names are computed. ``_delta_*`` are the
    changes from the bar before, ``_step`` is the time since then, and ``target_col`` tells which change counts.
    """
    # The names are those of columns, so their number does not grow with the models.
    known = [*BAR_COLS[3:], *(c for c in FEATURE_COLS if c != "bucket"), *FACTOR_COLS]
    asked = {r.name for r in models.select(F.explode("features").alias("name")).where(F.col("name").isin(known)).distinct().collect()}
    names = [c for c in known if c in asked or c == "close"]
    bars = read_table(spark, data_dir, "price_bars").join(models.select("ticker", "interval").distinct(), ["ticker", "interval"], "left_semi")
    outside = [read_table(spark, data_dir, t) for t in ("factor_quotes", "market_events")] if asked & set(FACTOR_COLS) else []
    feats = build_features(ingest_bars(bars), *outside, names=names)
    w = win.series_window()
    return feats.withColumns({
        "_delta_close": F.col("close") - F.lag("close", 1).over(w),
        "_delta_adj": F.col("adj_close") - F.lag("adj_close", 1).over(w),
        "_step": F.col("ts") - F.lag("ts", 1).over(w),
    }), names


def _input_map(row: str, names: list[str]) -> Column:
    """What a model can read of the struct ``row``, by name; ``delta`` is the change of the ticker's target column."""
    delta = F.when(F.col("target_col") == "adj_close", F.col(f"{row}._delta_adj")).otherwise(F.col(f"{row}._delta_close"))
    every = F.map_concat(reg.name_map(row, names), F.create_map(F.lit("delta"), delta))
    # Session columns exist for intraday bars only.
    return F.when(F.col("interval") == "1d", F.map_filter(every, lambda name, _: ~name.isin(*SESSION_COLS))).otherwise(every)


def scoring_inputs(spark: SparkSession, data_dir: str):
    """(candidate models, validity, latest values per series) for scoring.

    One grouped ``max_by`` per series takes the values from its latest bar.
    """
    registry = _registry(spark, data_dir)
    latest = latest_models(spark, data_dir)
    candidates = stored(registry.join(latest.select("model_id", "algo"), "model_id", "inner"), "newest-models")
    valid = reg.validate_model_schema(registry)
    feats, names = named_features(spark, data_dir, candidates)
    rows = reg.latest_rows(feats, names + ["_delta_close", "_delta_adj"], raw=("_step",))
    rows = rows.join(tr.target_choice(_watchlist(spark, data_dir)), "ticker", "left")
    latest = rows.select(
        "ticker", "interval", _input_map("_v", names).alias("values"), _input_map("_f", names).alias("filled"), F.col("_v.close").alias("last_close"),
        next_target_ts(F.col("last_ts"), F.col("_r._step"), F.col("interval")).alias("target_ts"))
    return candidates, valid, latest


def replay_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good were the forecasts of each model version while it was the newest of its kind?

    Every version is scored on each bar of its time in service as on a latest bar, and compared with the next
    bar's close and with the forecast that nothing changes. Features look back only, so no forecast knows later bars.
    """
    registry = _registry(spark, data_dir)
    versions = stored(reg.service_times(usable_models(registry, reg.validate_model_schema(registry))), "model-versions")
    feats, names = named_features(spark, data_dir, versions)
    inputs = F.struct(*[finite(F.col(n).cast("double")).alias(n) for n in [*names, "_delta_close", "_delta_adj"]])
    bars = feats.select("ticker", "interval", F.col("ts").cast("timestamp").alias("at"), F.col("close").alias("last_close"), inputs.alias("_v"),
                        F.lead("close").over(win.series_window()).alias("real")).where(F.col("real").isNotNull())
    served = (versions.join(bars, ["ticker", "interval"])
              .where((F.col("at") > F.col("trained_at")) & (F.col("until").isNull() | (F.col("at") <= F.col("until")))))
    served = served.join(tr.target_choice(_watchlist(spark, data_dir)), "ticker", "left").withColumn("values", _input_map("_v", names))
    move, real_move = F.col("pred") - F.col("last_close"), F.col("real") - F.col("last_close")
    hit = ((move > 0) & (real_move > 0)) | ((move < 0) & (real_move < 0))
    return (served.select("model_id", "ticker", "interval", "algo", "last_close", "real", reg.forecast_price().alias("pred"))
            .groupBy("model_id", "ticker", "interval", "algo")
            .agg(F.count(F.lit(1)).alias("bars"), F.avg(F.abs(F.col("pred") - F.col("real"))).alias("mae"),
                 F.avg(F.abs(real_move)).alias("naive_mae"), F.avg(hit.cast("double")).alias("hit_rate")))


def usable_models(candidates: DataFrame, valid: DataFrame) -> DataFrame:
    """Candidates with coefficients whose feature list matches its stored hash."""
    return (candidates.where(F.col("coefficients").isNotNull() & F.col("intercept").isNotNull())
            .join(valid.where("valid").select("model_id"), "model_id", "left_semi"))


def score_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ticker's newest linear/autoregressive models with a valid feature schema."""
    candidates, valid, latest = scoring_inputs(spark, data_dir)
    return reg.score_models(usable_models(candidates, valid), latest)


def scoring_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of newest models that could not be scored, by reason."""
    candidates, valid, latest = scoring_inputs(spark, data_dir)
    scored = reg.score_models(usable_models(candidates, valid), latest)
    return reg.skipped_models(candidates, valid, scored)


def scoring_input_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well are the newest models fed? Their input features by how each is filled on the latest bar."""
    candidates, _, latest = scoring_inputs(spark, data_dir)
    return reg.input_gaps(candidates, latest)
