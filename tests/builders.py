"""Small DataFrames built inside tests."""

from __future__ import annotations

import datetime as dt

from barsmith import schemas

BAR_SCHEMA = ("ticker string, interval string, ts timestamp_ntz, open double, high double, "
              "low double, close double, adj_close double, volume double")


def bars(spark, rows, ticker="T1", interval="1d"):
    """rows: list of dicts with ts and any of open/high/low/close/adj_close/volume."""
    data = []
    for r in rows:
        c = r.get("close")
        data.append((r.get("ticker", ticker), r.get("interval", interval), r["ts"],
                     r.get("open", c), r.get("high", c), r.get("low", c), c,
                     r.get("adj_close"), r.get("volume", 0.0)))
    return spark.createDataFrame(data, BAR_SCHEMA)


def days(start: dt.date, n: int, business: bool = False):
    out, d = [], start
    while len(out) < n:
        if not business or d.weekday() < 5:
            out.append(dt.datetime(d.year, d.month, d.day))
        d += dt.timedelta(days=1)
    return out


def landed(spark, rows):
    return spark.createDataFrame(rows, schemas.PRICE_BARS)
