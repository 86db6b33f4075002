"""Indicators that continue from a stored state, against whole series."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from barsmith.operators import running
from barsmith.plans import features
from barsmith.schemas import PRICE_BARS
from barsmith.sources.sinks import stored

DAY = dt.datetime(2024, 1, 1)


def walk(n, seed):
    """Bars made up for the test."""
    rng = np.random.default_rng(seed)
    close = 50 + rng.normal(size=n).cumsum()
    return pd.DataFrame({"ticker": "A", "interval": "1d", "ts": pd.date_range("2024-01-01", periods=n), "feed": "f", "close": close,
                         "high": close + rng.random(n), "low": close - rng.random(n), "volume": rng.integers(0, 99, n).astype(float)})


@pytest.mark.parametrize("cuts", [[1], [13], [14], [5, 14, 49], [50], [1, 2, 3, 80], list(range(1, 90))])
def test_pieces_equal_the_whole(cuts):
    bars = walk(90, len(cuts))
    whole, _ = running.advance(bars, running.START)
    state, found = running.START, []
    for a, b in zip([0, *cuts], [*cuts, 90]):
        if a < b:
            rows, state = running.advance(bars[a:b], state)
            found.append(rows)
            assert len(state["closes"]) <= 49 and len(state["ranges"]) < 14
    pd.testing.assert_frame_equal(pd.concat(found, ignore_index=True), whole, rtol=1e-9)


def landed(ticker, days, feed="main", priority=1, arrived=0, shift=0.0):
    return [(feed, priority, ticker, "1d", DAY + dt.timedelta(days=d), None, 11.0 + d % 5, 9.0, 10.0 + d % 3 + shift, None, 5.0, DAY + dt.timedelta(days=100 + arrived)) for d in days]


def test_refresh_equals_a_full_build_and_reads_old_bars_only_where_needed(spark):
    before = [*landed("NEWBAR", range(60)), *landed("SAME", range(20)), *landed("RESTATED", range(60)), *landed("LATE", [*range(30), *range(31, 40)]),
              *landed("BETTER", range(20), "spare", 2), *landed("SPARE", range(20)), *landed("SPARE", range(20), "spare", 2)]
    later = [*landed("NEWBAR", [60, 61], arrived=1), *landed("NEWBAR", [61], arrived=2, shift=1.0), *landed("RESTATED", [20, 60], arrived=1, shift=0.5),
             *landed("LATE", [30], arrived=1), *landed("BETTER", range(5), arrived=1), *landed("SPARE", [20], "spare", 2, arrived=1),
             *landed("FIRST", range(3), arrived=1)]
    old, new = (spark.createDataFrame(rows, PRICE_BARS) for rows in (before, later))
    every = old.unionByName(new)
    table = stored(running.build_table(old), "table")
    assert running.differences(table, features.indicator_table(old)).count() == 0
    # The old bars of series that need none are withheld.
    refreshed = stored(running.refresh_table(table, new, every.where("ticker NOT IN ('NEWBAR', 'SAME', 'SPARE')")), "refreshed")
    assert running.differences(refreshed, features.indicator_table(every)).count() == 0
    assert running.differences(table, features.indicator_table(every)).count() > 0
    # A refreshed table can be refreshed again, and without new bars it stays as it is.
    last = spark.createDataFrame(landed("NEWBAR", [62], arrived=3), PRICE_BARS)
    again = running.refresh_table(refreshed, last, last)
    assert running.differences(again, features.indicator_table(every.unionByName(last))).count() == 0
    assert running.differences(running.refresh_table(table, new.limit(0), new.limit(0)), table).count() == 0
