"""Line up the tokens of two tokenizers over the same text, and count which of them stand for each other.

Both tokenizers cut the same bytes, so a token is known by the byte where it ends.
The two rising lists of ends are merged along the merge path: a binary search on
every ``PIECE``-th diagonal finds how many ends of either list come before it, and
the pieces between diagonals, all of equal length, are merged independently and in
step with each other. A piece emits the pairs of tokens that overlap. Where both
tokenizers end a token at once, a group ends; a group that crosses from one piece to
the next is put together by numbering the ends over all pieces.

Texts are aligned in blocks. Each block is stored with a list of its distinct pairs,
so what is shuffled to count pairs over all texts is that list and not the links.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import parts
from barsmith.llm.bpe import byte_alphabet
from barsmith.sources.sinks import stored

PIECE = 256
BLOCK_BYTES = 1 << 22
#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
UNEVEN = re.compile(r"\s\x20|^\x20|\x20$")
DOCUMENT = pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                      ("n_links", pa.int64()), ("n_pairs", pa.int64()), ("groups", pa.string())])


def merge_path(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens (index in ``a``, index in ``b``) in text order, and whether both end there.

    ``a`` and ``b`` are the rising ends of two ways to cut the same bytes.
    """
    total = len(a) + len(b)
    if not total:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    diagonal = np.arange(0, total, PIECE)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[diagonal - middle - 1])
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)
    beyond = np.full(PIECE + 1, np.iinfo(np.int64).max)
    a, b = np.concatenate((a, beyond)), np.concatenate((b, beyond))
    i, j = low, diagonal - low
    at_a, at_b = np.empty((2, PIECE, len(diagonal)), np.int64)
    kind = np.empty((PIECE, len(diagonal)), np.int8)
    for step in range(PIECE):
        end_a, end_b = a[i], b[j]
        first = end_a <= end_b
        at_a[step], at_b[step] = i, j
        # An end of b that a has just reached as well closes no further pair.
        kind[step] = np.where(first, end_a == end_b, np.where((i > 0) & (a[i - 1] == end_b), -1, 0))
        i, j = i + first, j + ~first
    kind = kind.T.ravel()[:total]
    real = np.flatnonzero(kind >= 0)
    return at_a.T.ravel()[real], at_b.T.ravel()[real], kind[real] == 1


class TokenizerPair:
    """A byte-level BPE (A, a file of the tokenizers library) and a sentencepiece model (B)."""

    def __init__(self, definition: str, model: bytes):
        spec = json.loads(definition)
        vocabulary, octet = spec["model"]["vocab"], {c: i for i, c in enumerate(byte_alphabet())}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes([octet[c] for c in t]): i for t, i in vocabulary.items() if t not in special}
        made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        before = spec["pre_tokenizer"]
        if spec["normalizer"] or before["type"] != "ByteLevel" or before["add_prefix_space"] or made != sorted(made):
            raise ValueError("the first tokenizer is not a plain byte-level one with ids in order of merging")
        # Merging by id is the same as merging by rank then, and several times faster here.
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        size_a, size_b = max(ranks.values()) + 1, self.b.get_piece_size()
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(size_b)]
        self.joins_words = any(re.search("[^▁]▁", self.b.id_to_piece(i)) for i in range(size_b))
        self.lengths_a, self.lengths_b = np.zeros(size_a, np.int64), np.fromiter(map(len, self.bytes_b), np.int64)
        self.lengths_a[list(ranks.values())] = list(map(len, ranks))
        # Each id as text with the sign that may follow it: A within and at the end of a group, then B.
        self.signed = np.array([f"{i}{sign}" for size, signs in ((size_a, ",|"), (size_b, ",;")) for i in range(size) for sign in signs], object)

    def encode(self, texts: list[str | None]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """For A and B: ids of all ``texts``, and how many each text has. Each text is read with a space before it.

        Neither side joins letters with a space behind them, so a word is encoded once for all its places.
        Texts where white space stands before a space are encoded whole.
        """
        split = [[] if not t else [t] if self.joins_words or UNEVEN.search(t) else t.split(" ") for t in texts]
        numbers: dict[str, int] = {}
        number = np.fromiter([numbers.setdefault(w, len(numbers)) for words in split for w in words], np.int64)
        words = list(numbers)
        found = [self.a.encode_ordinary(" " + w) for w in words], self.b.encode(words, num_threads=1)
        same = np.fromiter([self.a.decode_bytes(a) == (whole := b" " + w.encode()) and b"".join(map(self.bytes_b.__getitem__, b)) == whole
                            for w, a, b in zip(words, *found)], bool, len(words))
        owner = np.repeat(np.arange(len(texts)), list(map(len, split)))
        # If one side doesn't give back a text's bytes, the text has no tokens.
        good = np.bincount(owner, ~same[number], len(texts))[owner] == 0
        number, owner = number[good], owner[good]

        def spread(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            flat, starts = np.fromiter(chain.from_iterable(ids), np.int64, int(sizes.sum())), np.cumsum(sizes) - sizes
            own = sizes[number]
            inner = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            return flat[np.repeat(starts[number], own) + inner], np.bincount(owner, own, len(texts)).astype(np.int64)

        return spread(found[0]), spread(found[1])

    def spell(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
        """Ids with their signs in the order of the groups: A's tokens of a group, then B's; ``last_*`` end a group."""
        closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closes_a[last_a] = closes_b[last_b] = 1
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        out = np.empty(len(a) + len(b), np.int64)
        out[np.arange(len(a)) + np.concatenate(([0], last_b + 1))[group_a]] = 2 * a + closes_a
        out[np.arange(len(b)) + (last_a + 1)[group_b]] = 2 * (len(self.lengths_a) + b) + closes_b
        return self.signed[out]


def align_block(pair: TokenizerPair, doc_ids: list[int | None], texts: list[str | None]) -> dict:
    """One block: its documents, its distinct pairs with their counts, and which of them each document has."""
    (ids_a, n_a), (ids_b, n_b) = pair.encode(texts)
    at_a, at_b, both = merge_path(np.cumsum(pair.lengths_a[ids_a]), np.cumsum(pair.lengths_b[ids_b]))
    owner = np.repeat(np.arange(len(texts)), n_a)[at_a]
    n_links, n_groups = (np.bincount(o, minlength=len(texts)) for o in (owner, owner[both]))
    # Distinct pairs are few beside the links: number them by hashing and sort only them.
    number, pairs = pd.factorize(ids_a[at_a] << 32 | ids_b[at_b])
    counts, order = np.bincount(number, minlength=len(pairs)), np.argsort(pairs)
    place = np.empty(len(pairs), np.int64)
    place[order] = np.arange(len(pairs))
    own, repeats = np.unique(owner * max(len(pairs), 1) + place[number], return_counts=True)
    n_pairs = np.bincount(own // max(len(pairs), 1), minlength=len(texts))
    signed, stops = pair.spell(ids_a, ids_b, at_a[both], at_b[both]), np.cumsum(n_a + n_b).tolist()
    groups = ["".join(signed[begin:stop])[:-1] for begin, stop in zip([0, *stops], stops)]
    rows = zip(doc_ids, *(n.tolist() for n in (n_a, n_b, n_groups, n_links, n_pairs)), groups)
    packed = zstandard.compress(np.diff(own, prepend=0).astype(np.uint32).tobytes() + repeats.astype(np.uint32).tobytes())
    return {"docs": [dict(zip(DOCUMENT.names, r)) for r in rows], "pairs": pairs[order], "counts": counts[order], "packed": packed}


def aligned(docs: DataFrame, path_a: str, path_b: str, shown: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """How the tokens of two vocabularies correspond in every row of ``docs`` (doc_id, text; others are ignored).

    A is a byte-level BPE file of the tokenizers library, given a space before the text; B is a
    sentencepiece model that adds this space itself. Returns doc_id, the numbers of tokens n_a
    and n_b, n_groups (shortest stretches that both cut alike), n_links (overlapping token pairs),
    groups (ids as ``a1,a2|b1;a3|b2``, put through ``shown`` before it is stored), n_best (links
    to the A token that is linked with their B token most often over all texts, ties included) and count_sum
    (over the links, how often their pair is linked in all texts).

    Null and empty texts, and those that a tokenizer changes, have no tokens: counts of 0 and empty
    groups. Repeated rows count each; an empty table gives an empty result.
    """
    context = docs.sparkSession.sparkContext
    with open(path_a, encoding="utf-8") as a, open(path_b, "rb") as b:
        files = context.broadcast((a.read(), b.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, partition = None, TaskContext.get().partitionId()
        for number, part in enumerate(parts(batches, 1, BLOCK_BYTES)):
            pair = pair or TokenizerPair(*files.value)
            block = align_block(pair, part.column(0).to_pylist(), part.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([
                pa.array([partition << 32 | number]), pa.array([block["docs"]], pa.list_(DOCUMENT)), pa.array([block["pairs"]], pa.list_(pa.int64())),
                pa.array([block["counts"]], pa.list_(pa.int64())), pa.array([block["packed"]], pa.binary())], ["block", "docs", "pairs", "counts", "packed"])

    fields = "doc_id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, n_pairs: bigint, groups: string"
    blocks = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        align, f"block long, docs array<struct<{fields}>>, pairs array<bigint>, counts array<bigint>, packed binary")
    blocks = stored(blocks.withColumn("docs", F.transform("docs", lambda d: d.withField("groups", shown(d["groups"])))), "aligned-blocks")

    linked = blocks.select("block", F.inline(F.arrays_zip("pairs", "counts")).alias("pair", "n"))
    totals = stored(linked.groupBy("pair").agg(F.sum("n").alias("total")), "linked-pairs")
    side_b = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    most = totals.groupBy(side_b.alias("b")).agg(F.max("total").alias("most"))
    rated = totals.withColumn("b", side_b).join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    known = linked.select("block", "pair").join(rated, "pair").groupBy("block").agg(F.collect_list(F.struct("pair", "total", "best")).alias("rated"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                rows = batch.column(0)[row].values
                numbers = np.frombuffer(zstandard.decompress(batch.column(1)[row].as_py()), np.uint32).astype(np.int64).reshape(2, -1)
                found = batch.column(2)[row].values
                columns = {c: rows.field(c) for c in DOCUMENT.names}
                sums = np.zeros((2, len(rows)), np.int64)
                if found is not None and len(found):
                    order = np.argsort(found.field("pair").to_numpy())
                    total = found.field("total").to_numpy()[order]
                    best = found.field("best").to_numpy(zero_copy_only=False)[order]
                    owner = np.repeat(np.arange(len(rows)), columns["n_pairs"].to_numpy())
                    place = np.cumsum(numbers[0]) - owner * len(order)
                    np.add.at(sums[0], owner, numbers[1] * best[place])
                    np.add.at(sums[1], owner, numbers[1] * total[place])
                names = [c for c in DOCUMENT.names if c != "n_pairs"]
                yield pa.RecordBatch.from_arrays([*(columns[c] for c in names), pa.array(sums[0]), pa.array(sums[1])], [*names, "n_best", "count_sum"])

    return blocks.join(known, "block", "left").select("docs", "packed", "rated").mapInArrow(
        score, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long")
