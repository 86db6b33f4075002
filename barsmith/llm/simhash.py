"""Near-duplicate documents by SimHash fingerprints and pigeonring search.

A fingerprint is 64 bits; two documents are linked when at most ``max_bits``
of them differ. The 64 bits form a ring of ``max_bits + 1`` segments. If two
fingerprints are that close, the ring has a starting segment from which every
chain of consecutive segments stays within its share of the budget: the first
segment is equal, the first two differ in at most one bit, and so on. So one
half of the second segment is equal too. First segment and equal half make the
search key (24 bits for three bits of difference), and the chain budgets prune
the pairs of a key before the full Hamming check.

Equal fingerprints are merged first. Within a key only the links of a spanning
forest are returned, never all pairs, and a key with many fingerprints is cut
into blocks that are compared two by two in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.components import connected_components
from barsmith.sources.sinks import stored

BLOCK = 512  # fingerprints of one key that a task compares with each other


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit number; 0 without words."""
    words = text.lower().split()  # bytes: A-Z only, ASCII white space only
    if not words:
        return 0
    if len(words) < shingle_words:
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words), 42)], np.uint64)
    else:
        line = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate(([0], ends[:-1]))[: len(words) - shingle_words + 1].tolist()
        stops = (ends[shingle_words - 1:] - 1).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(starts, stops)), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint: the 64 bits as a signed long) per row; null text counts as no words."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(hashed, "doc_id long, fingerprint long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each ring segment."""
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _search_keys(prints: DataFrame, max_bits: int) -> DataFrame:
    """Per fingerprint: (start segment, half, equal bits) keys that any close fingerprint shares at least once."""
    ring = _segments(max_bits)
    def bits(first: int, width: int):
        return F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1).cast("long"))

    keys = []
    for i, (first, width) in enumerate(ring):
        second, wide = ring[(i + 1) % len(ring)]
        for half, (a, w) in enumerate(((second, wide // 2), (second + wide // 2, wide - wide // 2))):
            keys.append(F.struct(F.lit(i).alias("start"), F.lit(half).alias("half"),
                                 bits(first, width).alias("segment"), bits(a, w).alias("rest")))
    return prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))


def close_links(values: np.ndarray, start: int, max_bits: int) -> tuple[list[int], list[int]]:
    """Links of a spanning forest over the values of one key (positions), found breadth first.

    A pair counts if its chain from segment ``start`` keeps every proportional
    budget and the whole Hamming distance is at most ``max_bits``.
    """
    ring = _segments(max_bits)
    chain = [ring[(start + i) % len(ring)] for i in range(len(ring) - 1)]
    left, right = [], []
    rest = np.arange(len(values))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            diff = values[rest] ^ values[one]
            near = np.arange(len(rest))
            spent = np.zeros(len(rest), np.int64)
            for length, (first, width) in enumerate(chain, 1):
                part = (diff[near] >> np.uint64(first)) & np.uint64((1 << width) - 1)
                spent = spent + np.bitwise_count(part)
                viable = spent * len(ring) <= length * max_bits
                near, spent = near[viable], spent[viable]
            near = near[np.bitwise_count(diff[near]) <= max_bits]
            if len(near):
                found = rest[near]
                left += [one] * len(found)
                right += found.tolist()
                queue += found.tolist()
                rest = np.delete(rest, near)
    return left, right


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs at ``max_bits`` or fewer differing bits.

    ``prints`` has one row per distinct ``fingerprint``. ``max_bits`` may be 1 to 7.
    """
    if not 1 <= max_bits <= 7:
        raise ValueError("max_bits must be 1 to 7")
    keyed = _search_keys(prints, max_bits)
    shared = stored(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-keys")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.sequence(F.lit(0), F.col("blocks") - 1)
    paired = (keyed.join(shared, "key").select("key", "fingerprint", blocks.alias("blocks"))
              .select("key", "fingerprint", own.alias("own"), F.explode(other).alias("other")))
    groups = (paired.groupBy("key", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"))
              .agg(F.collect_list("fingerprint").alias("members"))
              .select(F.col("key.start").alias("start"), "members").where(F.size("members") > 1))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for start, members in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = members.values.to_numpy(zero_copy_only=False).view(np.uint64)
                left, right = close_links(values, start, max_bits)
                if left:
                    a.append(values[left])
                    b.append(values[right])
            ends = [np.concatenate(x).view(np.int64) if x else np.zeros(0, np.int64) for x in (a, b)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], ["a", "b"])

    return groups.mapInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint: hex, component_id: smallest doc_id reachable over links) for every row of ``docs``.

    Needs columns doc_id and text; others are ignored. Null and empty texts have
    fingerprint zero and are linked like any other. Rows without doc_id take part,
    but name a component only if all its rows lack one (component_id is then null).
    Repeated rows are returned as often as they come; an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    rooted = stored(rooted, "rooted")
    smallest = stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "smallest")
    named = stored(rooted.join(smallest, "root").select("fingerprint", "component_id"), "named")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
