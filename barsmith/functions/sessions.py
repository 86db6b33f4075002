"""Trading-session buckets of a bar or forecast time.

Three schemes share [09:30, 11:30) as the open and [11:30, 15:00) as midday:

* ``bars``: [15:00, 16:00] (16:00 included) is ``close``, all else ``after_hours``;
* ``features``: every other time is ``close``;
* ``evaluation``: the open is called ``opening``, [15:00, 16:00) is ``close``,
  and 16:00 onwards, before 09:30 and NULL times are ``after_hours``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEMES = ("bars", "features", "evaluation")
OPEN_START, MIDDAY_START, CLOSE_START, CLOSE_END = 9 * 60 + 30, 11 * 60 + 30, 15 * 60, 16 * 60


def session_label(ts, scheme: str = "bars") -> Column:
    if scheme not in SCHEMES:
        raise ValueError(f"unknown session scheme {scheme!r}; expected one of {SCHEMES}")
    ts = F.col(ts) if isinstance(ts, str) else ts
    m = F.hour(ts) * 60 + F.minute(ts)
    is_open = (m >= OPEN_START) & (m < MIDDAY_START)
    is_mid = (m >= MIDDAY_START) & (m < CLOSE_START)
    if scheme == "bars":
        return (F.when(is_open, "open").when(is_mid, "midday")
                .when((m >= CLOSE_START) & (m <= CLOSE_END), "close").otherwise("after_hours"))
    if scheme == "features":
        return F.when(ts.isNull(), None).when(is_open, "open").when(is_mid, "midday").otherwise("close")
    return (F.when(ts.isNull(), "after_hours").when(is_open, "opening").when(is_mid, "midday")
            .when((m >= CLOSE_START) & (m < CLOSE_END), "close").otherwise("after_hours"))
