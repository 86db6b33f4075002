"""Find stretches of words that repeat with a fixed period, such as a menu or a phrase said over and over.

Texts are read online. Each completed block of 1, 2, 4, ... words keeps a catcher.
Words that are appended complete new suffixes of these lengths, and every suffix is
compared with the catchers that lie a matching distance back. A hit is extended to
both sides, and if it makes a square, two equal halves side by side, it is reported
as part of a run. Squares of one run are followed as one, and runs that reach the
end of the text grow with the next words.

A square whose halves have q words holds a whole block in its first half if the
block has at most (q + 1) / 2 words, so each period belongs to one block length and
each appended word costs two comparisons a length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import parts

SLAB = 1 << 16  # words that are appended at once
PART_BYTES = 1 << 22
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for two neighbouring windows."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + right
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class SquareCatcher:
    """Follows the runs of one growing sequence of word numbers."""

    def __init__(self) -> None:
        self.words = np.zeros(0, np.int64)
        self.windows: list[tuple[int, np.ndarray]] = []  # per level: first position kept, hashes from there on
        self.stretches: list[list[int]] = []  # start, end, period

    def append(self, words: np.ndarray) -> None:
        """Take in the next words."""
        old, self.words = len(self.words), np.concatenate((self.words, words)) if len(self.words) else words
        n = len(self.words)
        for stretch in self.stretches:
            if stretch[1] == old:
                stretch[1] += self._equal_from(old - stretch[2], old)
        level, fresh = 0, words.astype(np.uint64)
        while not level or n >= (3 << level) - 1:
            size = 1 << level
            if level == len(self.windows):
                self.windows.append((0, np.zeros(0, np.uint64)))
            first, hashes = self.windows[level]
            if level:
                lower, below = self.windows[level - 1]
                at = first + len(hashes) - lower
                fresh = _mixed(below[at:len(below) - size // 2], below[at + size // 2:])
            new_from = first + len(hashes)
            self.windows[level] = first, np.concatenate((hashes, fresh)) if len(hashes) else fresh
            self._compare(level, new_from)
            level += 1
        for level, (first, hashes) in enumerate(self.windows):
            spare = n - (6 << level) - first
            if spare > 0:
                self.windows[level] = first + spare, hashes[spare:].copy()

    def _compare(self, level: int, new_from: int) -> None:
        """Hold the suffixes of one length that begin at ``new_from`` or later against the catchers behind them."""
        size, (first, hashes) = 1 << level, self.windows[level]
        found = []
        for far in (0, size):
            begin = max(new_from, 2 * size - 1 + far)
            suffix = np.arange(begin, first + len(hashes))
            if not len(suffix):
                continue
            block = (suffix - (2 * size - 1)) // size * size - far
            hit = np.flatnonzero(hashes[begin - first:] == hashes[block - first])
            if len(hit):
                suffix, block = suffix[hit], block[hit]
                # The block before, met at the same distance, already follows this stretch.
                known = (block >= size) & (hashes[suffix - size - first] == hashes[np.maximum(block - size, first) - first])
                found.append(np.stack((suffix - block, block), axis=1)[~known])
        if not found or not sum(map(len, found)):
            return
        found = np.concatenate(found)
        if self.stretches:
            # Inside a run of a period up to ``size``, other distances that fit are its multiples.
            runs = np.array([s for s in self.stretches if s[2] <= size and s[1] - s[0] >= 2 * s[2]]).reshape(-1, 3)
            if len(runs):
                runs = runs[np.argsort(runs[:, 0], kind="stable")]
                reach = np.concatenate(([0], np.maximum.accumulate(runs[:, 1])))
                found = found[reach[np.searchsorted(runs[:, 0], found[:, 1], "right")] < found[:, 1] + found[:, 0] + size]
        for period, block in found.tolist():
            ahead = self._equal_from(block, block + period)
            if ahead >= size:
                start = block - self._equal_before(block, block + period, size)
                end = block + period + ahead
                if end - start >= 2 * period or end == len(self.words):
                    self.stretches.append([start, end, period])

    def _equal_from(self, a: int, b: int) -> int:
        """Number of words that agree from positions ``a`` < ``b`` on."""
        same, step = 0, 32
        while b + same < len(self.words):
            later = self.words[b + same:b + same + step]
            differ = self.words[a + same:a + same + len(later)] != later
            at = int(differ.argmax())
            if differ[at]:
                return same + at
            same += len(later)
            step *= 2
        return same

    def _equal_before(self, a: int, b: int, most: int) -> int:
        """Number of words that agree going back from before ``a`` and ``b``, up to ``most``."""
        most = min(a, most)
        differ = (self.words[a - most:a] != self.words[b - most:b])[::-1]
        return int(differ.argmax()) if differ.any() else most

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, period) of every run so far, by start and period; no run has a shorter period than given."""
        shortest: dict[tuple[int, int], int] = {}
        for start, end, period in self.stretches:
            if end - start >= 2 * period:
                shortest[start, end] = min(period, shortest.get((start, end), period))
        return sorted((start, end - start, period) for (start, end), period in shortest.items())


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run: words one period apart are equal, there are two periods or more, and no neighbour fits."""
    numbers: dict[bytes, int] = {}
    numbered = np.fromiter([numbers.setdefault(w, len(numbers)) for w in words], np.int64, len(words))
    catcher = SquareCatcher()
    for at in range(0, len(numbered), SLAB):
        catcher.append(numbered[at:at + SLAB])
    return catcher.runs()


def without_echoes(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that are in no run, or in the first period of each of theirs."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def with_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """(doc_id, n_words, runs, kept_text) for every row of ``docs`` (doc_id, text; others are ignored).

    ``runs`` lists start (word number from 0), length and period of the runs with at least
    ``min_words`` words and ``min_repeats`` periods, by start and period. ``kept_text`` has the
    words that such runs do not merely say again, joined by one space. Null and empty texts have
    no words, no runs and an empty ``kept_text``; repeated rows are read each; an empty
    table gives an empty result.
    """
    if min_repeats < 2:
        raise ValueError("a run has two periods at least")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_words", "runs", "kept_text"]
        kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
        for part in parts(batches, 1, PART_BYTES):
            counts, found, kept = [], [], []
            for text in part.column(1).to_pylist():
                words = text.split() if text else []
                runs = [r for r in find_runs(words) if r[1] >= max(min_words, min_repeats * r[2])]
                counts.append(len(words))
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                kept.append(b" ".join(without_echoes(words, runs)))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), pa.array(found, kind),
                                              pa.array(kept, pa.binary()).cast(pa.string())], names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(read, f"doc_id long, n_words long, runs {RUNS}, kept_text string")
