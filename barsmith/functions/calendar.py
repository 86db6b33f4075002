"""Calendar column expressions: business days, cycles, flags, US federal holidays.

All rules are pure functions of the date, expressed as Spark column
expressions (no lookup tables, no joins), so they run inside whole-stage
codegen on every partition and never depend on which bars exist.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def weekday(d) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(_c(d))


def next_business_day(d) -> Column:
    """Next Monday-to-Friday date strictly after ``d`` (holidays ignored)."""
    d = _c(d)
    wd = F.weekday(d)
    return F.date_add(d, F.when(wd == 4, 3).when(wd == 5, 2).otherwise(1))


def prev_business_day(d) -> Column:
    """Previous Monday-to-Friday date strictly before ``d``."""
    d = _c(d)
    wd = F.weekday(d)
    return F.date_sub(d, F.when(wd == 0, 3).when(wd == 6, 2).otherwise(1))


def add_business_days(d, n: int) -> Column:
    """Shift ``d`` by ``n`` Monday-to-Friday days; from a weekend, +1 is Monday, -1 Friday."""
    d = _c(d)
    if n == 0:
        return d
    wd = F.weekday(d)
    if n > 0:
        # Move a weekend date back to Friday, then step whole weeks and the remainder.
        base = F.date_sub(d, F.when(wd == 5, 1).when(wd == 6, 2).otherwise(0))
        bwd = F.weekday(base)
        weeks, rem = divmod(n, 5)
        extra = F.when(bwd + rem > 4, 2).otherwise(0)
        return F.date_add(base, F.lit(weeks * 7 + rem) + extra)
    base = F.date_add(d, F.when(wd == 5, 2).when(wd == 6, 1).otherwise(0))
    bwd = F.weekday(base)
    weeks, rem = divmod(-n, 5)
    extra = F.when(bwd - rem < 0, 2).otherwise(0)
    return F.date_sub(base, F.lit(weeks * 7 + rem) + extra)


def first_weekday_on_or_after(d: Column, wd: int) -> Column:
    return F.date_add(d, F.pmod(F.lit(wd) - F.weekday(d), F.lit(7)))


def nth_weekday(year: Column, month: int, wd: int, n: int) -> Column:
    """The n-th given weekday (Monday = 0) of a month."""
    first = F.make_date(year, F.lit(month), F.lit(1))
    return F.date_add(first_weekday_on_or_after(first, wd), 7 * (n - 1))


def last_weekday(year: Column, month: int, wd: int) -> Column:
    last = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    return F.date_sub(last, F.pmod(F.weekday(last) - F.lit(wd), F.lit(7)))


def observed(d: Column) -> Column:
    """A fixed-date holiday on Saturday is observed Friday, on Sunday Monday."""
    wd = F.weekday(d)
    return F.when(wd == 5, F.date_sub(d, 1)).when(wd == 6, F.date_add(d, 1)).otherwise(d)


def federal_holidays(year: Column) -> Column:
    """Array of the observed US federal holiday dates of ``year``.

    The 11 holidays: New Year's Day, Martin Luther King Jr. Day (3rd Monday of
    January), Washington's Birthday (3rd Monday of February), Memorial Day
    (last Monday of May), Juneteenth (June 19, from 2021), Independence Day,
    Labor Day (1st Monday of September), Columbus Day (2nd Monday of October),
    Veterans Day (November 11), Thanksgiving (4th Thursday of November) and
    Christmas Day.  New Year's Day of the next year can be observed on Dec 31.
    """
    def fixed(m, d):
        return observed(F.make_date(year, F.lit(m), F.lit(d)))

    juneteenth = F.when(year >= 2021, fixed(6, 19))
    days = [
        fixed(1, 1),
        nth_weekday(year, 1, 0, 3),
        nth_weekday(year, 2, 0, 3),
        last_weekday(year, 5, 0),
        juneteenth,
        fixed(7, 4),
        nth_weekday(year, 9, 0, 1),
        nth_weekday(year, 10, 0, 2),
        fixed(11, 11),
        nth_weekday(year, 11, 3, 4),
        fixed(12, 25),
        observed(F.make_date(year + 1, F.lit(1), F.lit(1))),
    ]
    return F.array(*days)


def is_federal_holiday(d) -> Column:
    d = _c(d)
    return F.coalesce(F.array_contains(federal_holidays(F.year(d)), d), F.lit(False))


def election_day(year: Column) -> Column:
    """Tuesday after the first Monday of November."""
    nov1 = F.make_date(year, F.lit(11), F.lit(1))
    return F.date_add(first_weekday_on_or_after(nov1, 0), 1)


def is_election_day(d) -> Column:
    d = _c(d)
    y = F.year(d)
    return (F.pmod(y, F.lit(2)) == 0) & (d == election_day(y))


def calendar_cycle_columns(ts) -> dict[str, Column]:
    """dow (Monday 0), dom, month and sin/cos of 2*pi*dayofyear/p."""
    ts = _c(ts)
    d = F.dayofyear(ts).cast("double")
    cols = {"dow": F.weekday(ts), "dom": F.dayofmonth(ts), "month": F.month(ts)}
    for name, p in (("week", 7.0), ("month", 30.5), ("quarter", 91.25), ("year", 365.0)):
        cols[f"sin_{name}"] = F.sin(2 * math.pi * d / p)
        cols[f"cos_{name}"] = F.cos(2 * math.pi * d / p)
    return cols


def calendar_flag_columns(ts) -> dict[str, Column]:
    d = F.to_date(_c(ts))
    wd = F.weekday(d)
    friday = F.date_add(d, F.pmod(F.lit(4) - wd, F.lit(7)))
    return {
        "is_month_end": d == F.last_day(d),
        "is_month_start": F.dayofmonth(d) == 1,
        "is_monday": wd == 0,
        "is_friday": wd == 4,
        "is_september": F.month(d) == 9,
        "is_turn_of_month": (F.dayofmonth(d) >= 28) | (F.dayofmonth(next_business_day(d)) <= 3),
        "is_quadruple_witching_week": F.month(friday).isin(3, 6, 9, 12)
        & F.dayofmonth(friday).between(15, 21),
    }


def holiday_flag_columns(ts) -> dict[str, Column]:
    d = F.to_date(_c(ts))
    return {
        "is_holiday": is_federal_holiday(d),
        "next_is_holiday": is_federal_holiday(next_business_day(d)),
        "prev_is_holiday": is_federal_holiday(F.date_sub(d, 1)),
        "is_election_day": is_election_day(d),
        "next_is_election_day": is_election_day(F.date_add(d, 1)),
    }


def utc_date(instant) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(instant)) / 86400).cast("int"))
