"""Training operators against closed forms and known fold layouts."""

import datetime as dt
import hashlib
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from barsmith.operators import registry as reg
from barsmith.operators import training as tr
from barsmith.plans import modeling

from builders import days

FEATS = ["x1", "x2"]


def _rows(spark, n=60, seed=1, ticker="AAA", interval="1d"):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(0, 1, n)
    x2 = rng.normal(5, 2, n)
    target = 0.5 + 1.5 * x1 - 0.3 * x2 + rng.normal(0, 0.1, n)
    ts = days(dt.date(2023, 1, 1), n)
    data = [(ticker, interval, t, float(a), float(b), float(y)) for t, a, b, y in zip(ts, x1, x2, target)]
    df = spark.createDataFrame(data, "ticker string, interval string, ts timestamp_ntz, x1 double, x2 double, "
                                     "target double")
    return df, np.column_stack([x1, x2]), target


def _ridge_numpy(x, y, alpha):
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return ym - xm @ w, w


def test_ridge_matches_closed_form(spark):
    df, x, y = _rows(spark)
    out = tr.fit_ridge(df, FEATS).orderBy("alpha").toPandas()
    assert out["alpha"].tolist() == [0.1, 1.0, 10.0]
    for _, r in out.iterrows():
        b, w = _ridge_numpy(x, y, r["alpha"])
        assert abs(r["intercept"] - b) < 1e-8
        assert np.allclose(r["coefficients"], w, atol=1e-8)
        assert r["n_rows"] == len(y)


def test_ridge_subset_mask(spark):
    df, x, y = _rows(spark)
    stats = tr.ridge_stats(df, ["ticker"], FEATS).withColumn("_mask", F.array(F.lit(True), F.lit(False)))
    out = tr.ridge_solve(stats, ["ticker"], 2, (1.0,), "_mask").first()
    b, w = _ridge_numpy(x[:, :1], y, 1.0)
    assert abs(out["intercept"] - b) < 1e-8 and abs(out["coefficients"][0] - w[0]) < 1e-8
    assert out["coefficients"][1] == 0.0


def test_ar1_conditional_least_squares(spark):
    rng = np.random.default_rng(4)
    y = [0.0]
    for _ in range(80):
        y.append(0.2 + 0.6 * y[-1] + rng.normal(0, 0.1))
    ts = days(dt.date(2023, 1, 1), len(y))
    df = spark.createDataFrame([("AAA", t, float(v)) for t, v in zip(ts, y)],
                               "ticker string, ts timestamp_ntz, target double")
    out = tr.fit_ar1(df).first()
    prev, cur = np.array(y[:-1]), np.array(y[1:])
    phi, const = np.polyfit(prev, cur, 1)
    assert abs(out["phi"] - phi) < 1e-9 and abs(out["const"] - const) < 1e-9
    assert abs(out["forecast"] - (const + phi * y[-1])) < 1e-9 and out["n_pairs"] == 80


def _positions(n, interval="1d"):
    return [("AAA", interval, t) for t in days(dt.date(2020, 1, 1), n)]


def _fold_counts(spark, n, **kw):
    df = spark.createDataFrame(_positions(n), "ticker string, interval string, ts timestamp_ntz")
    return tr.rolling_folds(df, **kw)


def test_rolling_fold_counts(spark):
    for n, train, h, k, expected in ((100, 60, 1, 5, 5), (62, 60, 1, 5, 2), (200, 90, 20, 10, 5)):
        folds = _fold_counts(spark, n, train_size=train, max_splits=k, daily_horizon=h)
        assert folds.select("fold").distinct().count() == expected


def test_rolling_folds_never_train_on_the_future(spark):
    folds = _fold_counts(spark, 300).toPandas()
    for _, g in folds.groupby("fold"):
        assert g.loc[g["role"] == "train", "ts"].max() < g.loc[g["role"] == "test", "ts"].min()
        assert (g["role"] == "train").sum() <= 90 and (g["role"] == "test").sum() == 20


def test_gapped_folds_layout(spark):
    df = spark.createDataFrame(_positions(200), "ticker string, interval string, ts timestamp_ntz")
    folds = tr.gapped_folds(df).toPandas()
    assert folds["fold"].nunique() == 10
    first = folds[folds["fold"] == 0].sort_values("ts")
    train = first[first["role"] == "train"]
    test = first[first["role"] == "test"]
    assert len(train) == 90 and len(test) == 1
    assert (test["ts"].iloc[0] - train["ts"].max()).days == 6
    second = folds[folds["fold"] == 1]
    assert (second["ts"].min() - first["ts"].min()).days == 7


def test_time_split_intraday(spark):
    ts = [dt.datetime(2024, 1, 2, 9, 30) + dt.timedelta(minutes=5 * i) for i in range(30)]
    df = spark.createDataFrame([("AAA", "5m", t) for t in ts], "ticker string, interval string, ts timestamp_ntz")
    out = tr.time_split(df, intraday_test_rows=6).toPandas()
    assert (out["dataset"] == "train").sum() == 24 and (out["dataset"] == "test").sum() == 6


def test_drop_collinear_signed(spark):
    x1 = np.linspace(0, 1, 100)
    rows = [("AAA", float(a), float(0.95 * a + 0.05), float(1 - a)) for a in x1]
    df = spark.createDataFrame(rows, "ticker string, x1 double, x2 double, x3 double")
    out = tr.drop_collinear(df, ["x1", "x2", "x3"], threshold=0.8).toPandas().set_index("feature")
    assert out.loc["x1", "kept"] and not out.loc["x2", "kept"] and out.loc["x3", "kept"]


def test_constant_event_predictors_are_kept(spark):
    rows = [("AAA", float(i), 0.0, 0.0, float(i % 3)) for i in range(50)]
    df = spark.createDataFrame(rows, "ticker string, gap_abs double, gap_pct double, sma_13 double, target double")
    names = ["gap_abs", "gap_pct", "sma_13"]
    kept = tr.drop_collinear(df.drop("target"), names)
    sel = tr.select_by_correlation(df, kept, names, relevance=0.99).toPandas().set_index("feature")
    assert sel.loc["gap_abs", "selected"] and sel.loc["gap_pct", "selected"]
    assert not sel.loc["sma_13", "selected"]


def test_correlations_of_many_batches_skip_missing_rows(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(100, 3, 900)
    table = pd.DataFrame({"key": rng.choice(["A", "B"], 900), "x": x, "y": x + rng.normal(0, 2, 900), "flat": 0.1, "late": rng.normal(0, 1, 900)})
    table.loc[rng.choice(900, 300, replace=False), "y"] = np.nan
    table.loc[:898, "late"] = np.nan
    pairs = list(itertools.combinations(["x", "y", "flat", "late"], 2))
    rows = spark.createDataFrame(table.astype(object).where(table.notna(), None), "key string, x double, y double, flat double, late double")
    got = {(r.key, r.a, r.b): r.r for r in tr.pairwise_correlations(rows.repartition(7), pairs, ["key"]).collect()}
    assert len(got) == 2 * len(pairs)
    for key, part in table.groupby("key"):
        np.testing.assert_allclose(got.pop((key, "x", "y")), part["x"].corr(part["y"]))
    assert set(got.values()) == {None}


def test_features_are_selected_in_one_pass_over_the_bars(spark, tiny):
    selected = modeling.select_by_correlation(spark, tiny)
    assert not [f for f in selected.inputFiles() if "price_bars" in f]
    assert selected.count() == modeling.drop_collinear(spark, tiny).count() > 0


def test_bars_are_cleaned_once_for_the_selection_by_forest(spark, tiny, monkeypatch):
    monkeypatch.setattr(modeling.trees, "forest_importances", lambda spark, rows: found.append(rows) or spark.createDataFrame(
        [(f, 0.0, i + 1) for i, f in enumerate(modeling.trees.TREE_FEATURES)], "feature string, mean_importance double, rank int"))
    found = []
    assert modeling.select_by_forest(spark, tiny).count() == len(modeling.trees.TREE_FEATURES)
    assert not [f for f in found[0].inputFiles() if "price_bars" in f]


def test_schema_hash(spark):
    rows = [(1, ["a", "b"]), (2, ["only"]), (3, ["x", "y", "z"])]
    df = spark.createDataFrame(rows, "model_id long, features array<string>")
    expected = {1: "('a', 'b')", 2: "('only',)", 3: "('x', 'y', 'z')"}
    df = df.withColumn("schema_hash", F.when(F.col("model_id") == 3, F.lit("0000000000"))
                       .otherwise(reg.expected_schema_hash("features")))
    out = reg.validate_model_schema(df).toPandas().set_index("model_id")
    for k, text in expected.items():
        assert out.loc[k, "expected_hash"] == hashlib.sha1(text.encode("utf-8")).hexdigest()[:10]
    assert out.loc[1, "valid"] and out.loc[2, "valid"] and not out.loc[3, "valid"]


def test_permutation_importance_zero_for_unused_feature(spark):
    df, x, y = _rows(spark, n=40)
    models = spark.createDataFrame([("AAA", 0.5, [1.5, 0.0])], "ticker string, intercept double, coefficients array<double>")
    out = tr.permutation_importance(df, models, FEATS).toPandas().set_index("feature")
    assert out.loc["x2", "importance_mean"] == 0.0 and out.loc["x2", "importance_std"] == 0.0
    assert out.loc["x1", "importance_mean"] > 0


def test_score_models_linear(spark):
    models = spark.createDataFrame(
        [(7, "AAA", "1d", "Ridge", ["f1", "f2", "absent"], [2.0, 1.0, 5.0], [None, 3.0, 9.0], 1.0, "diff"),
         (8, "AAA", "1d", "ARIMAModel", ["target_lag_1"], [0.5], None, 0.0, "return"),
         (9, "AAA", "1d", "Ridge", ["f1", "target_lag_1"], [1.0, 4.0], None, 0.0, "price"),
         (10, "BBB", "1d", "Ridge", ["f1"], [1.0], None, 0.0, "price")],
        "model_id long, ticker string, interval string, algo string, features array<string>, "
        "coefficients array<double>, feature_medians array<double>, intercept double, target_type string")
    latest = spark.createDataFrame(
        [("AAA", "1d", {"f1": 2.0, "f2": None, "delta": 0.1}, 100.0, dt.datetime(2024, 1, 3))],
        "ticker string, interval string, values map<string,double>, last_close double, "
        "target_ts timestamp_ntz")
    out = reg.score_models(models, latest).toPandas().set_index("model_id")
    # diff: 100 + (1 + 2*2 + 1*3 (NULL takes the median) + 5*0 (absent counts 0)) = 108
    assert out.loc[7, "pred"] == 108.0
    # return: 100 * (1 + 0.5 * delta)
    assert abs(out.loc[8, "pred"] - 105.0) < 1e-12
    # target_lag_1 reads delta only as a lone feature; in a longer list it is absent
    assert out.loc[9, "pred"] == 2.0
    # a series without a latest bar is not scored
    assert 10 not in out.index
    assert pd.api.types.is_float_dtype(out["actual"])
