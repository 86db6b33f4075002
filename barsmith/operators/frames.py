"""Statistics of the trailing closes of every bar, for one whole series at a time.

The same values as those of the window layers in ``windows`` (moving averages, moving
statistics, quantiles, moments and trend lines), for jobs that need all of them. A window
function goes through its whole frame again for every bar and column; here all bars of a
series are taken together, in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np

from barsmith.operators.windows import ROLL_SIZES

AVERAGE_SIZES, MOMENT_SIZES, TREND_SIZES = (13, 20, 26, 50), (5, 10, 20), (30, 60, 90)
BLOCK = 4096

FRAME_COLS = ([f"sma_{k}" for k in AVERAGE_SIZES] + ["bb_s"]
              + [f"{p}_{k}" for k in ROLL_SIZES for p in ("ma", "min", "max", "std", "q25", "median", "q75")]
              + [f"{p}_{k}" for k in MOMENT_SIZES for p in ("skew", "kurt")] + [f"trend_line_{k}" for k in TREND_SIZES])


def _quantile(ordered: np.ndarray, m: np.ndarray, p: float) -> np.ndarray:
    """Linearly interpolated quantile of the first ``m`` values of each sorted row."""
    at = p * (m - 1)
    low, high = (np.take_along_axis(ordered, f(at).astype(np.int64)[:, None], 1)[:, 0] for f in (np.floor, np.ceil))
    return low + (at - np.floor(at)) * (high - low)


def _sums(rows: np.ndarray) -> np.ndarray:
    """Sum of each row, added up from its first value to its last as a window function does."""
    return np.ascontiguousarray(rows.T).sum(axis=0)


def _of_frame(values: np.ndarray, m: np.ndarray, number: np.ndarray, names: set[str]) -> dict[str, np.ndarray]:
    """Statistics of the last ``m`` values of each row of ``values`` (bars x frame size); ``number`` is the bar's, from 1.

    Quantiles and moments, which take longest, are left out unless one is in ``names``.
    """
    k = values.shape[1]
    age = np.arange(k - 1, -1, -1)
    within = age < m[:, None]
    known = np.where(within, values, 0.0)
    total = _sums(known)
    mean = total / m
    out = {}
    if k in AVERAGE_SIZES:
        out[f"sma_{k}"] = np.where(m == k, mean, np.nan) if k in (20, 50) else mean
    if k in TREND_SIZES:
        slope = (_sums((number[:, None] - age) * known) - (number - (m - 1) / 2) * total) / (m * (m * m - 1.0) / 12)
        out[f"trend_line_{k}"] = np.where(m >= 2, mean + slope * (m - 1) / 2, np.nan)
    if k not in ROLL_SIZES or names <= out.keys():
        return out
    away = np.where(within, values - mean[:, None], 0.0)
    least, most = np.where(within, values, np.inf).min(axis=1), np.where(within, values, -np.inf).max(axis=1)
    flat = least == most
    squares = np.where(flat, 0.0, (away * away).sum(axis=1))
    out |= {f"ma_{k}": mean, f"min_{k}": least, f"max_{k}": most, f"std_{k}": np.where(m > 1, np.sqrt(squares / (m - 1)), np.nan)}
    quantiles = {f"q25_{k}": 0.25, f"median_{k}": 0.5, f"q75_{k}": 0.75}
    if names & quantiles.keys():
        ordered = np.sort(np.where(within, values, np.inf), axis=1)
        out |= {name: _quantile(ordered, m, p) for name, p in quantiles.items()}
    if k == 20:
        out["bb_s"] = np.sqrt(squares / m)
    if names & {f"skew_{k}", f"kurt_{k}"}:
        cubes, fourths = (away ** 3).sum(axis=1), (away ** 4).sum(axis=1)
        skew = np.sqrt(m) * cubes / squares ** 1.5 * np.sqrt(m * (m - 1.0)) / (m - 2)
        kurt = ((m + 1) * (m * fourths / squares ** 2 - 3) + 6) * (m - 1) / ((m - 2.0) * (m - 3))
        out[f"skew_{k}"] = np.where(m >= 3, np.where(flat, 0.0, skew), np.nan)
        out[f"kurt_{k}"] = np.where(m >= 4, np.where(flat, -3.0, kurt), np.nan)
    return out


def frame_statistics(close: np.ndarray, names=FRAME_COLS) -> dict[str, np.ndarray]:
    """``names`` of ``FRAME_COLS`` for every bar of a series with closes ``close``, in order of time."""
    n = len(close)
    out = {c: np.empty(n) for c in names}
    by_size = {}
    for c in names:
        by_size.setdefault(20 if c == "bb_s" else int(c.rsplit("_", 1)[1]), set()).add(c)
    for k, asked in sorted(by_size.items()):
        frames = np.lib.stride_tricks.sliding_window_view(np.concatenate((np.zeros(k - 1), close)), k)
        for start in range(0, n, BLOCK):
            block = slice(start, min(start + BLOCK, n))
            with np.errstate(divide="ignore", invalid="ignore"):
                number = np.arange(block.start, block.stop) + 1
                found = _of_frame(frames[block], np.minimum(number, k), number, asked)
            for name in asked:
                out[name][block] = found[name]
    return out
