"""Paper accounts, the out-of-sample portfolio test and the account of model inputs, on small made-up rows."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from builders import bars, days

from barsmith.operators.account import paper_accounts, pick_values
from barsmith.operators.backtest import portfolio_backtest
from barsmith.operators.registry import input_gaps

SIGNALS = ("run_date date, ticker string, winner_take_all int, top3_ensemble int, consensus_vote int, "
           "risk_adjusted_edge int, downtrend_rebound int, score double")


def test_account_trades_picks_with_shared_cash(spark):
    monday, tuesday, wednesday = (dt.date(2025, 1, d) for d in (6, 7, 8))
    closes = {"A": [100.0, 104.0, 104.0], "B": [50.0, 50.0, 50.0], "C": [10.0, 11.0, 9.0], "D": [0.0, 0.0, 0.0]}
    rows = [{"ticker": t, "ts": dt.datetime(2025, 1, 6 + i), "close": c} for t, cs in closes.items() for i, c in enumerate(cs)]
    signals = spark.createDataFrame([
        (monday, "A", 1, 0, 0, 0, 0, 5.0), (monday, "B", 1, 0, 0, 0, 0, 1.2), (monday, "C", 1, 0, 0, 0, 0, 1.1),
        (tuesday, "A", 1, 0, 0, 0, 0, 1.2), (tuesday, "B", -1, 0, 0, 0, 0, -1.2),
        (wednesday, "D", 1, 0, 0, 0, 0, 5.0)], SIGNALS)
    out = paper_accounts(signals, bars(spark, rows)).toPandas().set_index(["strategy", "day"]).sort_index()
    assert len(out) == 6 * 3
    first, second, third = (out.loc["winner_take_all", d] for d in (monday, tuesday, wednesday))
    assert [(t["ticker"], t["shares"]) for t in first["trades"]] == [("A", 11), ("B", 21), ("C", 93)]
    assert first["trades"][0]["fee"] == round(0.35 + 0.0004 * 11 * 100.18, 4)
    assert first["cash"] == pytest.approx(10000 - 11 * 100.18 - 21 * 50.09 - 93 * 10.018 - first["fees"])
    assert first["equity"] == pytest.approx(first["cash"] + 1100 + 1050 + 930)
    assert [(t["ticker"], t["close_reason"]) for t in second["trades"]] == [("A", "take_profit"), ("B", "signal_exit")]
    assert second["equity"] == pytest.approx(second["cash"] + 93 * 11)
    # Bought on Monday, so due on Wednesday; D has no price above zero.
    assert [(t["ticker"], t["close_reason"]) for t in third["trades"]] == [("C", "time_exit")]
    assert third["realised"] == pytest.approx((9 * 0.9982 - 10.018) * 93 - third["fees"])
    assert third["open_positions"] == 0 and third["equity"] == third["cash"]
    assert out.loc["composite", monday]["buys"] == 1 and out.loc["composite", tuesday]["sells"] == 1
    assert (out.loc["consensus_vote"]["equity"] == 10000).all()


def test_only_picks_are_spread_over_the_strategies(spark):
    day = dt.date(2025, 1, 6)
    signals = spark.createDataFrame([(day, f"T{i:03}", 1, 0, 0, 0, 0, float(i)) for i in range(500)], SIGNALS)
    picks = spark.createDataFrame([(day, "T499", 1), (day, "T498", 2)], "run_date date, ticker string, rank int")
    plan = pick_values(signals, picks)._jdf.queryExecution().optimizedPlan().toString()
    # The plan is printed from its last step to its first.
    assert plan.index("Generate inline") < plan.index("Join LeftSemi")
    found = {(r["strategy"], r["ticker"]): r["value"] for r in pick_values(signals, picks).collect()}
    assert len(found) == 6 * 2 and found["composite", "T498"] == 498.0


def backtested(spark, returns):
    dates = days(dt.date(2023, 1, 2), len(returns) + 1, business=True)
    rows = [{"ticker": t, "ts": d, "close": float(c)} for t in returns for d, c in zip(dates, 100 * np.cumprod([1, *(1 + returns[t])]))]
    members = spark.createDataFrame([("P", "A"), ("P", "B"), ("P", "C"), ("P", "none")], "portfolio string, ticker string")
    out = portfolio_backtest(members, bars(spark, rows)).toPandas().sort_values("month").reset_index(drop=True)
    return out, returns.set_index(pd.DatetimeIndex(dates[1:]))


def test_backtest_matches_a_loop_and_never_looks_ahead(spark):
    returns = pd.DataFrame(np.random.default_rng(3).normal(0.001, 0.01, (320, 3)), columns=list("ABC"))
    out, dated = backtested(spark, returns)
    assert len(out)
    for row in out.itertuples():
        month = pd.Timestamp(row.month)
        past = dated[(dated.index >= month - pd.DateOffset(months=12)) & (dated.index < month)]
        now = dated[(dated.index >= month) & (dated.index < month + pd.DateOffset(months=1))]
        raw = np.linalg.inv(np.cov(past.T, bias=True)) @ past.mean()
        assert len(past) >= 200 and (row.members, row.days) == (3, len(now))
        assert row.month_return == pytest.approx(np.prod(1 + now @ (raw / raw.sum())) - 1)
        assert row.equal_return == pytest.approx(np.prod(1 + now.mean(axis=1)) - 1)
    later = returns.copy()
    later.iloc[-15:] *= -3
    changed, _ = backtested(spark, later)
    settled = pd.to_datetime(out["month"]) < dated.index[-15].replace(day=1)
    assert settled.any() and np.allclose(out[settled]["month_return"], changed[settled]["month_return"])


def test_backtest_weighs_dependent_members_equally(spark):
    one = np.random.default_rng(5).normal(0, 0.01, 280)
    out, _ = backtested(spark, pd.DataFrame({"A": one, "B": one, "C": one}))
    assert len(out) and np.allclose(out["month_return"], out["equal_return"])


def test_input_gaps_fall_in_one_group_each(spark):
    models = spark.createDataFrame(
        [(1, "A", "1d", ["x", "x", "empty", "late", "late", "unknown"], [None, None, 1.0, 2.0, None, 3.0]),
         (2, "A", "1d", ["target_lag_1"], None), (3, "A", "1d", [], None)],
        "model_id long, ticker string, interval string, features array<string>, feature_medians array<double>")
    latest = spark.createDataFrame(
        [("A", "1d", {"x": 1.0, "empty": None, "late": None, "delta": 0.5}, {"x": True, "empty": False, "late": True, "delta": True})],
        "ticker string, interval string, values map<string,double>, filled map<string,boolean>")
    found = {r[0]: tuple(r[3:]) for r in input_gaps(models, latest).collect()}
    assert found == {1: (1, 1, 1, 1, 2), 2: (0, 0, 0, 0, 1), 3: (0, 0, 0, 0, 0)}
