"""Landed rows accounted for, published forecasts, past feature states and moves around events."""

import datetime as dt

import numpy as np
import pandas as pd
from builders import bars, days

from barsmith import schemas
from barsmith.operators.event_study import event_study
from barsmith.plans import features, jobs, modeling
from barsmith.sources.tables import read_table


def test_ingest_writes_tables_and_accounts_for_all_rows(spark, tiny, tmp_path):
    counts = []
    for _ in range(2):  # the second run replaces the partitions of the first
        account = jobs.ingest_audit_job(spark, tiny, str(tmp_path)).toPandas()
        counts.append({t: spark.read.parquet(str(tmp_path / t)).count()
                       for t in ("bars", "predictions", "quarantined_bars", "quarantined_forecasts")})
    assert counts[0] == counts[1] and min(counts[0].values()) > 0
    for source in ("price_bars", "forecasts"):
        assert account[account.source == source].rows.sum() == read_table(spark, tiny, source).count()
    total = account.groupby(["source", "outcome"]).rows.sum()
    assert total["price_bars", "written"] == counts[0]["bars"] == features.ingest_bars(spark, tiny).count()
    assert total["price_bars", "null_close"] == counts[0]["quarantined_bars"]
    log = spark.read.parquet(str(tmp_path / "run_log")).toPandas()
    assert len(log) == 8 and set(log[log.step == "bars"].row_count) == {counts[0]["bars"]}


def test_event_study_matches_a_loop(spark):
    rng, dates = np.random.default_rng(5), days(dt.date(2026, 1, 1), 60, business=True)
    prices = {t: 100 * np.exp(np.cumsum(rng.normal(0, 0.02, 60))) for t in ("A", "B")}
    daily = bars(spark, [{"ticker": t, "ts": d, "close": float(c)} for t, p in prices.items() for d, c in zip(dates, p)])
    events = [(1, "earnings", "A", "2026-02-07", None), (2, "earnings", "A", "02/07/2026", None), (3, "earnings", None, "2026-02-10", None),
              (4, "fomc", None, "2026-01-02", None), (5, "cpi", None, "2026-02-11", None), (6, "cpi", None, "2026-02-31", None),
              (7, "fomc", None, "2027-01-01", None), (8, "split", "A", "2026-02-11", None)]
    got = event_study(daily, spark.createDataFrame(events, schemas.MARKET_EVENTS)).toPandas().set_index(["kind", "day"])

    moves = []
    for kind, tickers, date in (("earnings", "A", "2026-02-07"), ("fomc", "AB", "2026-01-02"), ("cpi", "AB", "2026-02-11")):
        zero = next(i for i, d in enumerate(dates) if d >= pd.Timestamp(date))
        for t in tickers:
            r = np.concatenate(([np.nan], prices[t][1:] / prices[t][:-1] - 1))
            moves += [(kind, k, r[zero + k], np.nanmean(abs(r))) for k in range(-5, 6) if 0 < zero + k < 60]
    want = pd.DataFrame(moves, columns=["kind", "day", "r", "usual"]).groupby(["kind", "day"]).agg(
        pairs=("r", "size"), mean_return=("r", "mean"), mean_abs_return=("r", lambda r: r.abs().mean()),
        up_share=("r", lambda r: (r > 0).mean()), usual_abs_return=("usual", "mean"))
    pd.testing.assert_frame_equal(got.sort_index(), want, check_index_type=False, check_dtype=False)


def test_published_forecasts_hold_models_persistence_and_ensemble(spark, tiny, tmp_path):
    out = jobs.publish_forecasts_job(spark, tiny, str(tmp_path), dt.date(2026, 1, 5)).toPandas()
    assert not out.duplicated(["ticker", "interval", "model"]).any()
    assert out.model_id.notna().sum() == modeling.score_latest(spark, tiny).count() > 0
    naive = out[out.model == "_NaiveModel"]
    assert len(naive) and (naive.actual == naive.pred).all()
    rated = {r.ticker for r in jobs.latest_errors(spark, tiny).select("ticker").distinct().collect()}
    ensemble = out[out.model == jobs.ENSEMBLE_MODEL].set_index(["ticker", "interval"]).pred
    for key, rows in out[out.model != jobs.ENSEMBLE_MODEL].groupby(["ticker", "interval"]):
        if key[0] not in rated:
            assert np.isclose(ensemble[key], rows.pred.mean())
    jobs.publish_forecasts_job(spark, tiny, str(tmp_path), dt.date(2026, 1, 6))
    assert spark.read.parquet(str(tmp_path / "forecasts")).count() == 2 * len(out)


def test_snapshot_knows_only_what_had_landed(spark, tiny):
    landed_rows = read_table(spark, tiny, "price_bars").toPandas()
    moment = landed_rows.ts.max().normalize() - pd.Timedelta(days=10)
    snapshot = features.feature_table_snapshot(spark, tiny).toPandas()
    known = landed_rows[landed_rows.landed_at <= moment]
    keys = ["feed", "ticker", "interval", "ts"]
    latest = known.sort_values("landed_at").drop_duplicates(keys, keep="last")
    both = snapshot.merge(latest, on=keys, how="left", suffixes=("", "_landed"))
    assert len(both) == len(snapshot) > 0 and (both.close == both.close_landed).all()
