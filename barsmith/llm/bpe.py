"""Byte-pair encoding by speculation: propose the longest tokens, verify all pairs at once, merge only what fails.

For each new word, greedy longest match proposes tokens. The proposal is what
merging would give if each token is what its own text merges to, and if between
no two neighbours a merge would have fired before their own merges were done.
That second test runs for all neighbours of a batch together, in NumPy. Words
that fail it are merged pair by pair.

Tokenizers with word ends (``end_of_word_suffix``) and a byte alphabet are read
from the JSON file of the tokenizers library.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEVER = np.iinfo(np.int64).max
BATCH_CHARS = 1 << 20
CACHED_WORDS = 200_000  # in each of two generations
LONG_WORD = 100
END = "\n"  # stands behind each word while tokens are proposed; no byte is spelled so


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else the next free one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in shown else next(free)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary; words already seen are kept in a bounded cache."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (self.ids | self.special).items()}
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        split, octets = spec["pre_tokenizer"]["pretokenizers"]
        if (steps != ["NFC", "Replace", "Lowercase"] or split["behavior"] != "Removed" or not split["invert"]
                or octets["type"] != "ByteLevel" or spec["decoder"] is not None):
            raise ValueError("the tokenizer file asks for steps that this encoder does not have")
        # \s in the file means Unicode white space, which the regex module's own \s exceeds.
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.alphabet = byte_alphabet()
        self.cache: dict[str, tuple[int, str, str]] = {}
        self.older: dict[str, tuple[int, str, str]] = {}
        self._index(model["merges"])

    def _index(self, merges: list) -> None:
        size = max(self.ids.values()) + 1
        self.born = np.full(size, -1, np.int64)  # rank of the merge that makes a token; -1: a letter
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.ranks: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(merges):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            one, a, b = self.ids[a + b], self.ids[a], self.ids[b]
            self.ranks[a, b] = rank
            self.born[one], self.left[one], self.right[one] = rank, a, b
        keys = np.array([a << 32 | b for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], np.fromiter(self.ranks.values(), np.int64)[order]
        self.tokens = ahocorasick.Automaton()
        for token, i in self.ids.items():
            text = token.removesuffix(self.end) + END * token.endswith(self.end)
            self.tokens.add_word(text, (len(text), i))
        self.tokens.make_automaton()
        made = np.flatnonzero(self.born >= 0)
        self.made = made[np.argsort(self.born[made])].tolist()  # by rank: the token that a merge makes
        own = np.ones(size, bool)
        own[made] = self.stays_apart(self.left[made], self.right[made], self.born[made])
        for t in self.made:
            own[t] &= own[self.left[t]] and own[self.right[t]]
        self.own_text = own  # tokens that merging their text gives back

    def stays_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """For each pair of neighbours: no merge fires across their border before rank ``until``.

        The merges inside both tokens are taken back, latest first. While two symbols
        face each other, a merge of the two fires if its turn comes before either is
        used up; at equal rank the one further left goes first.
        """
        a, b = a.copy(), b.copy()
        a_ends, b_ends = np.zeros((2, len(a)), np.int64) + until
        apart, todo = np.ones(len(a), bool), np.arange(len(a))
        while len(todo):
            x, y = a[todo], b[todo]
            rank = self.rank_of(x, y)
            fires = (rank < a_ends[todo]) & (rank <= b_ends[todo]) & (rank < np.broadcast_to(until, len(a))[todo])
            apart[todo[fires]] = False
            born_a, born_b = self.born[x], self.born[y]
            undo_a = born_a > born_b
            open_ = ~fires & (np.maximum(born_a, born_b) >= 0)
            i, j = todo[open_ & undo_a], todo[open_ & ~undo_a]
            a_ends[i], a[i] = self.born[a[i]], self.right[a[i]]
            b_ends[j], b[j] = self.born[b[j]], self.left[b[j]]
            todo = todo[open_]
        return apart

    def rank_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of neighbours, ``NEVER`` without one."""
        keys = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def propose(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest tokens from left to right: tokens of all words, the word of each, and which words they spell out whole."""
        joined = END.join(words) + END
        stops, found = zip(*self.tokens.iter_long(joined))
        sizes, tokens = np.array(found, np.int64).T
        stops = np.array(stops, np.int64) + 1
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        owner = np.searchsorted(ends, stops)
        return tokens, owner, np.bincount(owner, sizes, len(words)) == np.diff(ends, prepend=0)

    def merge(self, word: str) -> list[int]:
        """Merge the pair of lowest rank, leftmost first, until none is left."""
        parts = [self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + self.end]]
        if len(parts) > LONG_WORD:
            return self.merge_long(np.array(parts, np.int64))
        rank_of = self.ranks.get
        ranks = [rank_of(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != NEVER:
            at = ranks.index(least)
            parts[at:at + 2] = [self.made[least]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], parts[at]), NEVER)
            if at < len(ranks):
                ranks[at] = rank_of((parts[at], parts[at + 1]), NEVER)
        return parts

    def merge_long(self, parts: np.ndarray) -> list[int]:
        """The same for a long word: all places of one merge at once, as no later merge can come before it."""
        ranks = self.rank_of(parts[:-1], parts[1:])
        while len(ranks) and (least := ranks.min()) != NEVER:
            at = np.flatnonzero(ranks == least)
            # Places that share a letter, as in "aaaa": every other one, from the left.
            first = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
            at = at[(at - first) % 2 == 0]
            parts[at] = self.made[least]
            parts, ranks = np.delete(parts, at + 1), np.delete(ranks, at)
            new = at - np.arange(len(at))
            new = np.unique(np.concatenate((new - 1, new)))
            new = new[(new >= 0) & (new < len(ranks))]
            ranks[new] = self.rank_of(parts[new], parts[new + 1])
        return parts.tolist()

    def learn(self, words: list[str]) -> None:
        """Encode new words together and cache count, ids and tokens of each, as text."""
        spelled = ["".join([self.alphabet[b] for b in w.encode("utf-8", "replace")]) for w in words]
        flat, owner, good = self.propose(spelled)
        good[owner[~self.own_text[flat]]] = False
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, back = np.unique(flat[inner] << 32 | flat[inner + 1], return_inverse=True)
        apart = self.stays_apart(pairs >> 32, pairs & 0xFFFFFFFF)
        good[owner[inner[~apart[back]]]] = False
        stops, tokens = np.cumsum(np.bincount(owner, minlength=len(words))).tolist(), flat.tolist()
        for word, text, start, stop, whole in zip(words, spelled, [0, *stops], stops, good.tolist()):
            own = tokens[start:stop] if whole else self.merge(text)
            self.cache[word] = (len(own), " ".join(map(str, own)), " ".join([self.names[t] for t in own]))

    def split(self, text: str) -> list[str]:
        """The text's words, in the tokenizer's spelling; special tokens in the text stay whole."""
        found = []
        for i, part in enumerate(self.marks.split(text) if self.marks else [text]):
            if i % 2:
                found.append(part)
            elif part:
                # Letters are lower-cased one by one, so a final sigma is like any other.
                found += self.words.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return found

    def encode(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """Per text: number of tokens, ids and decoded text, both joined by one space."""
        if len(self.cache) > CACHED_WORDS:
            self.cache, self.older = {}, self.cache
        for mark, i in self.special.items():
            self.cache[mark] = (1, str(i), mark)
        split = [self.split(t) for t in texts]
        new = set().union(*split).difference(self.cache)
        known = new.intersection(self.older)
        self.cache.update((w, self.older[w]) for w in known)
        if new := list(new - known):
            self.learn(new)
        out = []
        for words in split:
            counts, ids, tokens = zip(*map(self.cache.__getitem__, words)) if words else ((), (), ())
            out.append((sum(counts), " ".join(ids), " ".join(tokens)))
        return out


def tokenized(docs: DataFrame, tokenizer_path: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) per row of ``docs`` (doc_id, text), then the columns ``carried`` as they are.

    ``ids`` are decimal numbers joined by one space. Null and empty texts have no
    tokens; repeated rows are encoded each; an empty table gives an empty result.
    The tokenizer file is read once, by the driver; its size is that of the vocabulary.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", "n_tokens", "ids", "decoded", *carried]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = None
        for batch in batches:
            model = model or WordBpe(shared.value)
            at = 0
            while at < batch.num_rows:
                texts, size = [], 0
                while at + len(texts) < batch.num_rows and (not texts or size < BATCH_CHARS):
                    texts.append(batch.column(1)[at + len(texts)].as_py() or "")
                    size += len(texts[-1])
                counts, ids, decoded = zip(*model.encode(texts))
                own, _, *rest = [c.slice(at, len(texts)) for c in batch.columns]
                yield pa.RecordBatch.from_arrays([own, pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded), *rest], names)
                at += len(texts)

    types = "".join([f", {c} {docs.schema[c].dataType.simpleString()}" for c in carried])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *carried).mapInArrow(
        encoded, "doc_id long, n_tokens long, ids string, decoded string" + types)
