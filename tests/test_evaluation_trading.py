"""Known answers for forecast evaluation, signals, trades, ledgers, portfolios and monitoring."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from barsmith.operators import ledger as lg
from barsmith.operators import portfolio as pf
from barsmith.operators import signals as sg
from barsmith.operators import universe as uni
from barsmith.sources import bars as bar_src
from barsmith.sources import forecasts as fc_src

from builders import bars, days, landed


def test_strategy_signals_known_answer(spark):
    run = dt.date(2024, 3, 1)
    preds = spark.createDataFrame(
        [(run, "AAA", m, 100.0, p) for m, p in (("Ridge", 102.0), ("RandomForestRegressor", 101.0),
                                                ("XGBRegressor", 99.0), ("LGBMRegressor", 103.0))],
        "run_date date, ticker string, model string, actual double, pred double")
    ranked = spark.createDataFrame(
        [("AAA", m, mae) for m, mae in (("Ridge", 1.1), ("RandomForestRegressor", 1.4),
                                        ("XGBRegressor", 1.7), ("LGBMRegressor", 1.2))],
        "ticker string, model string, mae double")
    daily = bars(spark, [{"ts": dt.datetime(2024, 2, 1), "close": 100.0}], ticker="AAA").select("ticker", "ts", "close")
    out = sg.strategy_signals(preds, ranked, daily).first()
    assert [out[s] for s in sg.SIGNALS] == [1, 1, 1, 1, 0]
    assert out["score"] == 4.1


def test_downtrend_rebound(spark):
    ts = days(dt.date(2024, 1, 1), 25, business=True)
    daily = bars(spark, [{"ts": t, "close": 130.0 - i} for i, t in enumerate(ts)], ticker="AAA") \
        .select("ticker", "ts", "close")
    run = ts[-1].date()
    preds = spark.createDataFrame([(run, "AAA", "Ridge", 100.0, 100.0)],
                                  "run_date date, ticker string, model string, actual double, pred double")
    ranked = spark.createDataFrame([], "ticker string, model string, mae double")
    assert sg.strategy_signals(preds, ranked, daily).first()["downtrend_rebound"] == 1


def test_trade_costs_formula(spark):
    daily = bars(spark, [{"ts": dt.datetime(2024, 1, 2), "close": 100.0}]).select("ticker", "ts", "close")
    out = sg.trade_costs(daily, 10000.0).first()
    assert round(out["buy_price"], 10) == 100.18 and round(out["sell_price"], 10) == 99.82
    assert out["shares"] == 99
    assert out["buy_fee"] == round(0.35 + 0.0004 * 99 * 100.18, 4)
    assert out["sell_fee"] == round(0.35 + 0.000425 * 99 * 99.82, 4)


def test_max_drawdown(spark):
    eq = spark.createDataFrame([("s", dt.date(2024, 1, d), v) for d, v in ((1, 100.0), (2, 110.0), (3, 90.0), (4, 95.0))],
                               "strategy string, day date, equity double")
    assert round(lg.max_drawdown(eq).first()["max_drawdown"], 4) == 0.1818


def test_ledger_equity_round_trip(spark):
    rows = [(1, "s", dt.date(2024, 1, 2), "AAA", "BUY", 10, 100.0, 100.0, 1000.0, 1.0, None, None, None),
            (2, "s", dt.date(2024, 1, 4), "AAA", "SELL", 10, 110.0, 110.0, 1100.0, 1.5, 100.0, 98.5, "time_exit")]
    from barsmith import schemas
    ledger = spark.createDataFrame(rows, schemas.LEDGER_ENTRIES)
    daily = bars(spark, [{"ts": dt.datetime(2024, 1, 3), "close": 105.0}], ticker="AAA").select("ticker", "ts", "close")
    out = lg.ledger_equity(ledger, daily).orderBy("day").toPandas()
    assert out["day"].tolist() == [dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4)]
    assert out["cash"].tolist() == [8999.0, 8999.0, 10097.5]
    assert out["market_value"].tolist() == [1000.0, 1050.0, 0.0]
    assert out["equity"].tolist() == [9999.0, 10049.0, 10097.5]


def test_portfolio_weights_known_answer(spark):
    ts = days(dt.date(2024, 1, 1), 4, business=True)
    a = [100.0, 110.0, 115.5, 113.19]
    b = [100.0, 102.0, 105.06, 109.2624]
    daily = bars(spark, [{"ts": t, "close": c, "ticker": "A"} for t, c in zip(ts, a)]
                 + [{"ts": t, "close": c, "ticker": "B"} for t, c in zip(ts, b)]).select("ticker", "ts", "close")
    wl = spark.createDataFrame([("A", "p", None, dt.date(2020, 1, 1)), ("B", "p", None, dt.date(2020, 1, 1))],
                               "ticker string, portfolio string, target_col string, added_on date")
    cov = pf.return_covariance(wl, daily)
    w = pf.portfolio_weights(cov).orderBy("ticker").toPandas()
    assert w["weight"].tolist() == [0.142, 0.858] and set(w["status"]) == {"ok"}


def test_select_universe_tiers(spark):
    rows = []
    rs = [0.02, 0.04, 0.06, -0.08, -0.10] + [0.03] * 5
    for i in range(1, 11):
        for k, t in enumerate(days(dt.date(2024, 1, 1), 3, business=True)):
            c = 100.0 if k < 2 else 100.0 * (1 + rs[i - 1])
            rows.append({"ticker": f"T{i}", "ts": t, "close": c, "volume": 100.0 + i})
    daily = bars(spark, rows)
    end = spark.createDataFrame([(dt.date(2024, 1, 3),)], "end_date date")
    out = uni.select_universe(uni.ticker_stats(daily, end)).orderBy("rank").toPandas()
    assert out["ticker"].tolist() == ["T10", "T9", "T8", "T7", "T6", "T1", "T2", "T3", "T4", "T5"]


def test_ingest_versions_feeds_and_quarantine(spark):
    def at(d):
        return dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)

    t1, t2 = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    rows = [
        # feed b (priority 1) carries closes; feed a (priority 2) is not chosen.
        ("b", 1, "AAA", "1d", t1, None, None, None, 10.0, None, None, at(2)),
        ("b", 1, "AAA", "1d", t1, None, None, None, 11.0, None, 5.0, at(5)),   # restated later
        ("b", 1, "AAA", "1d", t1, None, None, None, 11.0, None, 5.0, at(5)),   # exact copy
        ("b", 1, "AAA", "1d", t2, float("nan"), float("inf"), None, None, None, None, at(3)),
        ("a", 2, "AAA", "1d", t1, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, at(2)),
        # feed c has priority 0 but only NULL closes, so it cannot be chosen.
        ("c", 0, "AAA", "1d", t1, 1.0, 1.0, 1.0, None, 1.0, 1.0, at(2)),
    ]
    df = landed(spark, rows)
    clean = bar_src.ingest_bars(df).toPandas()
    assert len(clean) == 1
    r = clean.iloc[0]
    assert r["feed"] == "b" and r["close"] == 11.0 and r["open"] == 11.0 and r["volume"] == 5.0
    assert pd.isna(r["adj_close"])
    q = bar_src.quarantined_bars(df).toPandas()
    assert len(q) == 1 and q.iloc[0]["reason"] == "null_close"


def test_forecast_file_shapes(spark):
    rows = [
        ("2025-07-11_edge_prediction.csv", "AAA", None, 50.0, "[50.848100]", None, None, "2025-07-12", None),
        ("2026-08-08_edge_prediction.csv", "AAA", " linreg", 10.0, "11", None, None, "2026-08-10 00:00:00", None),
        ("2026-08-08_edge_prediction.csv", "AAA", " linreg", 10.0, "11", None, None, "2026-08-10 00:00:00", None),
        ("2026-08-09_daily_predictions.csv", "AAA", "rf", 0.0, "1e999", None, None, "junk", None),
        ("2026-08-09_daily_predictions.csv", "BBB", "Sequential", 0.0, "2", None, None, "junk", None),
    ]
    from barsmith import schemas
    raw = spark.createDataFrame(rows, schemas.FORECASTS)
    out = fc_src.ingest_forecast_files(raw).orderBy("run_date", "ticker").toPandas()
    assert len(out) == 3
    assert out["model"].tolist() == [None, "Ridge", "LSTM"]
    assert out["pred"].tolist() == [50.8481, 11.0, 2.0]
    assert out["target_date"].tolist() == [dt.date(2025, 7, 12), dt.date(2026, 8, 10), dt.date(2026, 8, 9)]
    assert out["delta_pct"].iloc[2] == 0.0
    assert fc_src.quarantined_forecasts(raw).count() == 1


def test_only_ranked_models_form_the_top_three(spark):
    run = dt.date(2024, 3, 1)
    preds = spark.createDataFrame([(run, "AAA", m, 100.0, p) for m, p in (("A", 101.0), ("B", 101.0), ("C", 50.0))]
                                  + [(run, "BBB", m, 100.0, p) for m, p in (("A", 101.0), ("B", 101.0), ("C", 50.0))],
                                  "run_date date, ticker string, model string, actual double, pred double")
    ranked = spark.createDataFrame([("AAA", "A", 1.0), ("AAA", "B", None)], "ticker string, model string, mae double")
    daily = bars(spark, [{"ts": dt.datetime(2024, 2, 1), "close": 100.0}], ticker="AAA").select("ticker", "ts", "close")
    out = {r.ticker: r.top3_ensemble for r in sg.strategy_signals(preds, ranked, daily).collect()}
    assert out == {"AAA": 1, "BBB": -1}


def test_each_exit_reason_and_its_ledger(spark):
    ts = days(dt.date(2024, 1, 1), 6, business=True)
    closes = {"PROFIT": [100, 104, 100, 100], "TIME": [100, 101, 110, 100], "SIGNAL": [100, 99, 100, 100], "ZERO": [0, 100, 100, 100], "OPEN": [100]}
    daily = spark.createDataFrame([(t, ts[i], float(c)) for t, cs in closes.items() for i, c in enumerate(cs)], "ticker string, ts timestamp_ntz, close double")
    rows = [(ts[0].date(), t, 1, 0, 0, 0, 0, 1.2) for t in closes] + [(ts[1].date(), "SIGNAL", -1, 0, 0, 0, 0, -1.2)]
    signals = spark.createDataFrame(rows, "run_date date, ticker string, " + ", ".join(f"{s} int" for s in sg.SIGNALS) + ", score double")
    trades = None
    for ticker in closes:  # one pick list holds three tickers a day, so each is traded alone
        one = sg.signal_outcomes(signals.where(F.col("ticker") == ticker), daily)
        trades = one if trades is None else trades.unionByName(one)
    trades = trades.cache()
    got = {r.ticker: (r.close_reason, r.exit_date) for r in trades.collect()}
    assert got == {"PROFIT": ("take_profit", ts[1].date()), "TIME": ("time_exit", ts[2].date()), "SIGNAL": ("signal_exit", ts[1].date()), "OPEN": ("open", None)}
    ledger = sg.trades_to_ledger(trades)
    assert ledger.select("entry_id").distinct().count() == ledger.count() == 7
    equity = lg.ledger_equity(ledger, daily)
    assert equity.where("open_positions > 0").count() > 0


def test_weekend_trade_gets_no_row_but_counts(spark):
    from barsmith import schemas
    rows = [(1, "s", dt.date(2024, 1, 5), "A", "BUY", 1, 10.0, 10.0, 10.0, 1.0, None, None, None),
            (2, "s", dt.date(2024, 1, 6), "B", "BUY", 1, 20.0, 20.0, 20.0, 1.0, None, None, None),
            (3, "s", dt.date(2024, 1, 8), "A", "SELL", 1, 10.0, 10.0, 10.0, 1.0, 0.0, -1.0, "time_exit")]
    none = spark.createDataFrame([], "ticker string, ts timestamp_ntz, close double")
    out = lg.ledger_equity(spark.createDataFrame(rows, schemas.LEDGER_ENTRIES), none).orderBy("day").collect()
    assert [(r.day.day, r.cash) for r in out] == [(5, 9989.0), (8, 9977.0)]
