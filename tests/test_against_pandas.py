"""Windows, resampling, targets, recommendations and reports against plain pandas."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from builders import bars, days

from barsmith import schemas
from barsmith.operators import  resample, signals, training
from barsmith.operators import windows as win


@pytest.fixture(scope="module")
def prices():
    rng, dates = np.random.default_rng(11), days(dt.date(2026, 1, 1), 100, business=True)
    close = 50 * np.exp(np.cumsum(rng.normal(0, 0.02, 100)))
    return pd.DataFrame({"ts": dates, "open": close * rng.uniform(0.99, 1.01, 100), "high": close * 1.02,
                         "low": close * 0.97, "close": close, "volume": rng.integers(1, 99, 100).astype(float)})


@pytest.fixture(scope="module")
def table(spark, prices):
    rows = prices.assign(adj_close=prices.close / 2).to_dict("records")
    return bars(spark, [{**row, "ts": row["ts"].to_pydatetime()} for row in rows]).cache()


def same(got, want):
    np.testing.assert_allclose(got.to_numpy(float), want.to_numpy(float), rtol=1e-9, atol=1e-9)


def test_window_indicators(table, prices):
    out = win.add_sign_entropy(win.add_volatility(win.add_rolling_stats(win.add_stochastic(table)))).toPandas().sort_values("ts")
    close = prices.close
    for k in win.ROLL_SIZES:
        rolling = close.rolling(k, min_periods=1)
        for name, want in (("ma", rolling.mean()), ("min", rolling.min()), ("max", rolling.max()), ("std", rolling.std())):
            same(out[f"{name}_{k}"], want)
        same(out[f"norm_band_{k}"], (close - rolling.mean()) / rolling.std())
    low, high = prices.low.rolling(14).min(), prices.high.rolling(14).max()
    stoch = 100 * (close - low) / (high - low)
    same(out.stoch, stoch)
    same(out.stoch_signal, stoch.rolling(3).mean())
    returns = np.log(close).diff()
    for k in (5, 10):
        same(out[f"volatility_{k}"], returns.rolling(k, min_periods=2).std())
    up = (close.diff() > 0).astype(float).rolling(20).mean()
    same(out.entropy_20, -up * np.log(up) - (1 - up) * np.log(1 - up))


def test_resampled_bars(table, prices):
    by_day = prices.set_index("ts")
    shared = {"open": "first", "high": "max", "low": "min", "volume": "sum"}
    for got, label, rule, close in ((resample.resample_weekly(table), "week_end", "W-SUN", "mean"),
                                    (resample.resample_monthly(table), "month_end", "ME", "last")):
        want, got = by_day.resample(rule).agg({**shared, "close": close}), got.toPandas().sort_values(label)
        assert list(pd.to_datetime(got[label])) == list(want.index)
        for c in want.columns:
            same(got[c], want[c])


def test_targets_follow_the_chosen_column(spark, table, prices):
    for choice, y in (("adj_close", prices.close / 2), (None, prices.close)):
        watchlist = spark.createDataFrame([("T1", "p", choice, dt.date(2026, 1, 1))], schemas.WATCHLIST)
        out = training.make_target(table, watchlist).toPandas().sort_values("ts")
        same(out.delta, y.diff()[1:-1])
        same(out.target, y.diff().shift(-1)[1:-1])


def test_recommendations_look_ahead_from_the_latest_bar(spark, table, prices):
    scores = {10: 3.0, 20: -3.0, 30: 0.0, 97: 3.0}
    rows = [(prices.ts[i].date(), "T1", s) for i, s in scores.items()]
    got = signals.recommendations(spark.createDataFrame(rows, "run_date date, ticker string, score double"), table, days=400)
    got = got.toPandas().sort_values("run_date").reset_index(drop=True)
    assert list(got.action) == ["BUY", "SELL", "HOLD", "BUY"]
    ahead = [prices.close[i + 5] / prices.close[i] - 1 for i in (10, 20, 30)]
    np.testing.assert_allclose(got.fwd_5[:3].astype(float), ahead)
    assert list(got.hit_5[:3]) == [ahead[0] > 0, ahead[1] < 0, abs(ahead[2]) <= 0.01]
    assert got.fwd_5.isna()[3] and got.hit_5[3] is None
