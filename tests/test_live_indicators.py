"""Indicators of a stream against the same indicators over whole series."""

import datetime as dt
import uuid

import numpy as np
import pandas as pd
import pytest

from barsmith.operators import recurrences
from barsmith.schemas import PRICE_BARS
from barsmith.session import scratch_path
from barsmith.streaming.live_indicators import SERIES, current_indicators, start_live_indicators

START = dt.datetime(2024, 1, 1)
NAN, INF = float("nan"), float("inf")


def landed_rows():
    """Bars made up for the test: restated, repeated, late, out of order and with prices that are no numbers."""
    rng = np.random.default_rng(5)
    rows = []
    for ticker, step in (("DAILY", 24), ("HOURLY", 1), ("SHORT", 24)):
        for i in range(6 if ticker == "SHORT" else 60):
            ts = START + dt.timedelta(hours=step * i)
            for delay in rng.choice([1, 5, 30, 47, 48, 49, 90], size=rng.integers(1, 4)):
                close = float(rng.choice([NAN, INF, *(50 + rng.random(12))]))
                high, low = (float(rng.choice([NAN, close + s * rng.random()])) for s in (1, -1))
                row = ("feed", 1, ticker, "1d" if step == 24 else "1h", ts, None, high, low, close, None, 1.0, ts + dt.timedelta(hours=int(delay)))
                rows += [row] * int(rng.integers(1, 3))
    return sorted(rows, key=lambda r: r[-1])


def expected(rows):
    frame = pd.DataFrame(rows, columns=PRICE_BARS.fieldNames())
    frame = frame[np.isfinite(frame["close"])]
    frame["late"] = frame["landed_at"] > frame["ts"] + pd.Timedelta(hours=48)
    found = []
    for _, series in frame.groupby(SERIES):
        bars = series[~series["late"]].sort_values("landed_at", kind="stable").drop_duplicates("ts", keep="last").sort_values("ts")
        close = bars["close"].reset_index(drop=True)
        high, low = (bars[c].reset_index(drop=True).where(lambda x: np.isfinite(x), close) for c in ("high", "low"))
        found.append(bars[[*SERIES, "ts", "late", "close"]].reset_index(drop=True).assign(
            ema_20=recurrences.ema(close, 2 / 21), rsi_14=recurrences.rsi(close), atr=recurrences.atr(high, low, close)))
        late = series[~series["ts"].isin(bars["ts"])].drop_duplicates("ts")
        found.append(late[[*SERIES, "ts", "late"]])
    return pd.concat(found).sort_values([*SERIES, "ts"]).reset_index(drop=True)


@pytest.mark.parametrize("pieces", [1, 5])
def test_stream_equals_whole_series_whatever_the_batches(spark, pieces):
    rows = landed_rows()
    root = scratch_path(spark, f"live-{uuid.uuid4().hex}")
    want = expected(rows)
    assert want["late"].sum() > 3
    size = -(-len(rows) // pieces)
    for at in range(0, len(rows), size):
        spark.createDataFrame(rows[at:at + size], PRICE_BARS).coalesce(1).write.mode("append").parquet(f"{root}/landed")
        start_live_indicators(spark, f"{root}/landed", f"{root}/out", f"{root}/checkpoint").awaitTermination()
        if at == 0:
            first = current_indicators(spark, f"{root}/out").count()
            assert first == len(expected(rows[:size]))
    got = current_indicators(spark, f"{root}/out").toPandas().sort_values([*SERIES, "ts"]).reset_index(drop=True)
    got["ts"] = got["ts"].astype("datetime64[us]")
    want["ts"] = want["ts"].astype("datetime64[us]")
    pd.testing.assert_frame_equal(got, want[got.columns], rtol=1e-9, check_dtype=False)
