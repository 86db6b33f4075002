"""Remove passages that occur more than once, found by level-wise doubling of word windows.

A removable window has ``window`` words. The first level looks at windows of half
that length, and only at anchors: in every full window one half-length window is
chosen by its content alone, so copies choose alike. Only anchors that occur
twice are extended to twice their length.

The extension begins with the block of all full windows around an anchor. If the
whole block occurs twice, all its windows do. Other blocks are opened and their
windows counted one by one, together with those of one copy of each repeated
block that shares the anchor. No candidates, no further level.

Windows are compared by 64-bit hashes. Counting is pre-aggregated before each
shuffle, so a passage that a third of all documents share is no burden to one task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.sources.sinks import stored

BASE = 0x9E3779B97F4A7C15
BATCH_ROWS = 200_000
CHUNK_BYTES = 1 << 16


def _scatter(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** n, modulo 2 ** 64."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


INVERSE = pow(BASE, -1, 1 << 64)
LETTERS = _scatter(np.arange(1, 257, dtype=np.uint64))  # a number for each byte
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
CHUNK_POWERS, CHUNK_INVERSES = _powers(BASE, CHUNK_BYTES), _powers(INVERSE, CHUNK_BYTES)


def hash_words(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, from running sums over the bytes of a chunk of whole words."""
    octets = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(~SPACES[octets], prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    found, at = np.zeros(len(starts), np.uint64), 0
    while at < len(starts):
        first = starts[at]
        upto = int(np.searchsorted(stops, first + CHUNK_BYTES, "right"))
        if upto == at:  # one word longer than a chunk
            found[at] = xxhash.xxh64_intdigest(text[first:stops[at]])
            at += 1
            continue
        a, b = starts[at:upto] - first, stops[at:upto] - first
        sums = np.zeros(b[-1] + 1, np.uint64)
        np.cumsum(LETTERS[octets[first:first + b[-1]]] * CHUNK_POWERS[:b[-1]], out=sums[1:])
        found[at:upto] = _scatter((sums[b] - sums[a]) * CHUNK_INVERSES[a])
        at = upto
    return found


def lowest_in_span(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the lowest value, the first of equals, in each span of ``width`` values; spans double in each step."""
    least, at, done = values, np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        left, right = least[:-step], least[step:]
        at = np.where(right < left, at[step:], at[:-step])
        least = np.minimum(left, right)
        done += step
    return at


class Windows:
    """Hashes of any word windows of one text, from running sums."""

    def __init__(self, text: bytes):
        hashes = hash_words(text)
        self.n = len(hashes)
        self.back = _powers(INVERSE, self.n)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers(BASE, self.n)[:-1])))

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return _scatter((self.sums[stops] - self.sums[starts]) * self.back[starts])

    def anchors(self, window: int, half: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of the half-length windows with the lowest hash of any full window."""
        if self.n < window:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        starts = np.arange(self.n - half + 1)
        found = self.hashes(starts, starts + half)
        at = lowest_in_span(found, window - half + 1)
        at = at[np.flatnonzero(np.diff(at, prepend=-1))]
        return at, found[at]

    def block(self, at: np.ndarray, window: int, half: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and end of all full windows that hold the anchors at ``at``."""
        return np.maximum(at + half - window, 0), np.minimum(at + window, self.n)


def _key() -> Column:
    """Names a document by id and text, so rows that share an id are told apart."""
    return F.xxhash64("doc_id", "text")


def _rows(docs: DataFrame, emit: Callable[..., list[np.ndarray]], schema: str) -> DataFrame:
    """Rows that ``emit(text, key, *other columns)`` makes of each document as int64 columns."""
    names = [part.split()[0] for part in schema.split(",")]

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(parts: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in zip(*parts)], names)

        parts, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                row = emit(*(c[i].as_py() for c in batch.columns))
                if len(row[0]):
                    parts.append(row)
                    size += len(row[0])
                if size >= BATCH_ROWS:
                    yield batch_of(parts)
                    parts, size = [], 0
        if parts:
            yield batch_of(parts)

    return docs.mapInArrow(made, schema)


def _twice(rows: DataFrame, column: str) -> DataFrame:
    return stored(rows.groupBy(column).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(column), f"repeated-{column}")


def repeated_places(docs: DataFrame, window: int) -> DataFrame:
    """(key, places: array of (at, whole)): where repeated windows, or whole blocks around an anchor, begin."""
    half = (window + 1) // 2
    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"), _key().alias("key"))

    def short(text: bytes, key: int) -> list[np.ndarray]:
        return [Windows(text).anchors(window, half)[1]]

    def blocks(text: bytes, key: int) -> list[np.ndarray]:
        words = Windows(text)
        at, found = words.anchors(window, half)
        if not len(at):
            return [found] * 4
        first, stop = words.block(at, window, half)
        # Blocks cut short by a text's end are equal only if cut alike.
        whole = _scatter(words.hashes(first, stop) + ((at - first) << 32 | (stop - first)).view(np.uint64))
        return [found, whole, np.full(len(at), key, np.int64).view(np.uint64), at.view(np.uint64)]

    level = _twice(_rows(texts, short, "anchor long"), "anchor")
    found = _rows(texts, blocks, "anchor long, block long, key long, at long")
    found = stored(found.join(level, "anchor", "left_semi"), "anchored-blocks")
    sizes = stored(found.groupBy("anchor", "block").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "at")).alias("one")), "blocks")
    settled = found.join(sizes.where("n > 1").select("anchor", "block"), ["anchor", "block"], "left_semi")
    # Stored, so that the join below can split an anchor that stands in very many different blocks.
    single = stored(sizes.where("n = 1").select("anchor").distinct(), "single-blocks")
    opened = sizes.join(single, "anchor", "left_semi").select("one.*").groupBy("key").agg(F.collect_list("at").alias("ats"))
    opened = stored(opened, "opened-blocks")

    def full(text: bytes, key: int, ats: list[int]) -> list[np.ndarray]:
        words = Windows(text)
        first, stop = words.block(np.array(ats, np.int64), window, half)
        starts = np.unique(np.concatenate([np.arange(a, b - window + 1) for a, b in zip(first, stop)]))
        return [words.hashes(starts, starts + window), np.full(len(starts), key, np.int64).view(np.uint64), starts.view(np.uint64)]

    windows = stored(_rows(texts.join(opened, "key").select("text", "key", "ats"), full, "hash long, key long, at long"), "windows")
    # Rows of one document that came twice were opened once each: count places, not rows.
    windows = windows.distinct()
    repeated = windows.join(_twice(windows, "hash"), "hash", "left_semi")
    places = settled.select("key", "at", F.lit(True).alias("whole")).unionByName(repeated.select("key", "at", F.lit(False).alias("whole")))
    return stored(places.groupBy("key").agg(F.collect_set(F.struct("at", "whole")).alias("places")), "places")


def cut(text: bytes, places: list[dict] | None, window: int) -> tuple[int, int, bytes]:
    """Number of words, number removed, and the text without them; other spacing stays as it is."""
    spans = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", text)] if places else None
    if not spans:
        return len(text.split()), 0, text
    n, half = len(spans), (window + 1) // 2
    edges = np.zeros(n + 1, np.int64)
    for place in places:
        at = place["at"]
        first, stop = (max(at + half - window, 0), min(at + window, n)) if place["whole"] else (at, at + window)
        edges[first] += 1
        edges[stop] -= 1
    gone = np.cumsum(edges[:-1]) > 0
    turns = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])).astype(np.int8)))
    kept = [text[spans[a][0]:spans[b - 1][1]] for a, b in zip(turns[::2].tolist(), turns[1::2].tolist())]
    return n, int(gone.sum()), b"\n".join(kept)


def without_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Every row of ``docs`` without the words in any window of ``window`` words that also starts elsewhere.

    ``docs`` has doc_id and text. Returns row (the input row, whatever its column
    names), n_words, n_removed and kept_text, where pieces around a removed passage
    meet in a line break. All copies of a passage go, the first included, and so do
    repeats within one document. Null texts have no words and stay null; repeated rows
    are copies of each other; texts under ``window`` words stay whole; an empty
    table gives an empty result.
    """
    if window < 3:
        raise ValueError("a window has three words at least")
    places = repeated_places(docs, window)
    rows = docs.select(_key().alias("key"), F.struct("*").alias("row")).join(places, "key", "left")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(0)
            texts = row.field("text").cast(pa.binary())
            cuts = [cut(t.as_py() or b"", p.as_py(), window) for t, p in zip(texts, batch.column(1))]
            total, gone, kept = zip(*cuts) if cuts else ((), (), ())
            kept = [None if not t.is_valid else k for t, k in zip(texts, kept)]
            yield pa.RecordBatch.from_arrays([row, pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["row", "n_words", "n_removed", "kept_text"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.select("row", "places").mapInArrow(removed, f"row {kind}, n_words long, n_removed long, kept_text string")
