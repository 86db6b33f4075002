"""Language of each word, and of each text, by a linear-chain conditional random field.

A word is described by its affixes, its letter n-grams and itself (the lexicon),
hashed into one weight table. Learned transition weights say how readily a text
switches language. Forward-backward gives each word's probabilities, so texts
that mix languages are labelled word by word.

The model is fitted by gradient ascent on stretches of a bounded sample of
labelled texts; half of the stretches are joined from two languages, which is
what teaches the transitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.sources.sinks import stored

#: Runs of over 40 letters, as in scripts without spaces, are read as several words.
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]{0,39}+\p{M}{0,9}")
TABLE = 1 << 16
STRETCH, MARGIN = 128, 16  # words that are labelled together, and those read with them on both sides
CACHED_WORDS = 200_000
BATCH_WORDS = 1 << 20


def features(words: list[str]) -> np.ndarray:
    """Places in the weight table, one row per word: its n-grams, affixes and whole form.

    Rows are filled up with ``TABLE``, a place without weight.
    """
    edged = np.array([f"<{w.lower()}>" for w in words])
    letters = edged.view(np.uint32).reshape(len(words), -1).astype(np.uint64)
    sizes = np.char.str_len(edged)
    at = np.arange(letters.shape[1])
    found, inside = [], []
    gram = np.zeros_like(letters)
    for n in range(1, 5):
        # One letter more: shift what was hashed so far and add the next letter, if there is one.
        gram = gram * np.uint64(0x100000001B3) + np.pad(letters, ((0, 0), (0, n)))[:, n - 1:n - 1 + len(at)] + np.uint64(n)
        whole = at + n <= sizes[:, None]
        # Of four letters only the first and last group count: the affixes of three.
        found.append(gram)
        inside.append(whole if n < 4 else whole & ((at == 0) | (at + n == sizes[:, None])))
    powers = np.cumprod(np.full(len(at), 0x9E3779B97F4A7C15, np.uint64))
    found.append((letters * powers).sum(axis=1, keepdims=True))
    inside.append(np.ones((len(words), 1), bool))
    mixed = np.concatenate(found, axis=1) * np.uint64(0xBF58476D1CE4E5B9)
    return np.where(np.concatenate(inside, axis=1), mixed >> np.uint64(48), np.uint64(TABLE)).astype(np.int64)


def forward_backward(emissions: np.ndarray, moves: np.ndarray, lengths: np.ndarray,
                     with_moves: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Label probabilities per word, and if asked for the expected moves, of chains padded to one length.

    ``emissions`` is (chains, words, labels), ``moves`` (labels, labels); both are logarithms.
    """
    seen = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    inside = np.arange(emissions.shape[1]) < lengths[:, None]
    seen[~inside] = 1.0
    step = np.exp(moves - moves.max())
    ahead, behind = np.empty_like(seen), np.ones_like(seen)
    ahead[:, 0] = seen[:, 0] / seen[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, seen.shape[1]):
        ahead[:, t] = (ahead[:, t - 1] @ step) * seen[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(seen.shape[1] - 2, -1, -1):
        after = (behind[:, t + 1] * seen[:, t + 1]) @ step.T
        behind[:, t] = np.where(inside[:, t + 1, None], after / after.sum(axis=1, keepdims=True), 1.0)
    each = ahead * behind
    each /= each.sum(axis=2, keepdims=True)
    if not with_moves:
        return each, None
    pairs = ahead[:, :-1, :, None] * step * (behind[:, 1:] * seen[:, 1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return each, (pairs * inside[:, 1:, None, None]).sum(axis=(0, 1))


class LanguageCrf:
    """Weights for ``labels``; labels words and texts."""

    def __init__(self, labels: list[str], weights: np.ndarray, moves: np.ndarray):
        self.labels, self.weights, self.moves = labels, weights, moves
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.labels)), np.float32)

    def __getstate__(self) -> tuple:
        return self.labels, self.weights, self.moves

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    @classmethod
    def fit(cls, texts: list[tuple[str, str]], rounds: int = 4, length: int = 24, seed: int = 5) -> LanguageCrf:
        """Fit to (text, language) pairs by AdaGrad on the exact chain likelihood."""
        labels = sorted({lang for _, lang in texts})
        rng = np.random.default_rng(seed)
        runs = []
        for text, lang in texts:
            words = WORD.findall(text)
            runs += [(words[i:i + length // 2], labels.index(lang)) for i in range(0, len(words), length // 2)]
        by_label = [[i for i, r in enumerate(runs) if r[1] == tag] for tag in range(len(labels))]
        known = sorted({w for words, _ in runs for w in words})
        places_of = {w: row[row < TABLE].tolist() for w, row in zip(known, features(known))}
        weights, moves = np.zeros((TABLE + 1, len(labels))), np.zeros((len(labels),) * 2)
        pace, move_pace = np.full(weights.shape, 1e-6), np.full(moves.shape, 1e-6)
        for _ in range(rounds):
            # A run is joined with a random other one; half of the time, with one of its own language.
            same = rng.random(len(runs)) < 0.5
            joined = [(runs[i], runs[by_label[runs[i][1]][rng.integers(len(by_label[runs[i][1]]))] if same[i] else rng.integers(len(runs))])
                      for i in rng.permutation(len(runs))]
            for at in range(0, len(joined), 64):
                chains = joined[at:at + 64]
                lengths = np.array([len(a[0]) + len(b[0]) for a, b in chains])
                emissions, truth = np.zeros((len(chains), lengths.max(), len(labels))), np.zeros((len(chains), lengths.max(), len(labels)))
                places, owners = [], []
                seen_moves = np.zeros(moves.shape)
                for c, (a, b) in enumerate(chains):
                    tags = [a[1]] * len(a[0]) + [b[1]] * len(b[0])
                    truth[c, np.arange(len(tags)), tags] = 1
                    np.add.at(seen_moves, (tags[:-1], tags[1:]), 1)
                    for t, word in enumerate(a[0] + b[0]):
                        found = places_of[word]
                        emissions[c, t] = weights[found].sum(axis=0)
                        places += found
                        owners += [c * emissions.shape[1] + t] * len(found)
                each, expected = forward_backward(emissions, moves, lengths, with_moves=True)
                each[np.arange(each.shape[1]) >= lengths[:, None]] = 0
                change = (truth - each).reshape(-1, len(labels))[owners]
                gradient = np.zeros(weights.shape)
                np.add.at(gradient, places, change)
                rows = np.unique(places)
                gradient = gradient[rows] - 1e-3 * weights[rows]
                pace[rows] += gradient ** 2
                weights[rows] += 0.1 * gradient / np.sqrt(pace[rows])
                gradient = seen_moves - expected - 1e-3 * moves
                move_pace += gradient ** 2
                moves += 0.1 * gradient / np.sqrt(move_pace)
        return cls(labels, weights.astype(np.float32), moves)

    def _learn(self, words: set[str]) -> None:
        """Score new words, those of similar length together."""
        new = sorted(words.difference(self.known), key=len)
        while len(self.known) + len(new) > len(self.scores):
            self.scores = np.concatenate((self.scores, np.zeros_like(self.scores)))
        for at in range(0, len(new), 4096):
            part, first = new[at:at + 4096], len(self.known)
            self.scores[first:first + len(part)] = self.weights[features(part)].sum(axis=1)
            self.known.update(zip(part, range(first, first + len(part))))

    def word_probabilities(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (words of all texts, labels) and number of words per text.

        Texts are labelled in stretches of ``STRETCH`` words, all stretches side by side. Each is
        read with ``MARGIN`` words of its text before and after it, so that labels agree across its borders.
        """
        if len(self.known) > CACHED_WORDS:
            self._forget()
        words = [WORD.findall(t or "") for t in texts]
        self._learn(set().union(*words))
        counts = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, int(counts.sum()))
        stretches = -(-counts // STRETCH)
        begins, ends = (np.repeat(x, stretches) for x in (np.cumsum(counts) - counts, np.cumsum(counts)))
        starts = begins + STRETCH * (np.arange(len(begins)) - np.repeat(np.cumsum(stretches) - stretches, stretches))
        stops = np.minimum(starts + STRETCH, ends)
        firsts, lasts = np.maximum(starts - MARGIN, begins), np.minimum(stops + MARGIN, ends)
        out = np.zeros((len(flat), len(self.labels)), np.float32)
        for at in range(0, len(starts), 2048):
            start, stop, first, last = (x[at:at + 2048, None] for x in (starts, stops, firsts, lasts))
            places = first + np.arange((last - first).max())
            each, _ = forward_backward(self.scores[flat[np.minimum(places, len(flat) - 1)]], self.moves.astype(np.float32), (last - first)[:, 0])
            own = (places >= start) & (places < stop)
            out[places[own]] = each[own]
        return out, counts

    def label_words(self, text: str) -> list[tuple[str, str]]:
        """(word, language) for each word of a text that may mix languages."""
        each, _ = self.word_probabilities([text])
        return [(w, self.labels[i]) for w, i in zip(WORD.findall(text), each.argmax(axis=1))]

    def label_texts(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Per text: the language of most words, and its share by probability; ``und`` without a letter."""
        each, counts = self.word_probabilities(texts)
        ends = np.cumsum(counts)
        out = []
        for end, n in zip(ends, counts):
            share = each[end - n:end].mean(axis=0, dtype=np.float64) if n else None
            out.append((self.labels[int(share.argmax())], min(float(share.max()), 1.0)) if n else ("und", 0.0))
        return out


def train(labelled: DataFrame, texts_per_language: int = 150, text_chars: int = 800, seed: int = 3) -> LanguageCrf | None:
    """Fit a model to a bounded sample of ``labelled`` (doc_id, text, lang); None without any usable row.

    The sample is ``texts_per_language`` texts of each language, chosen by a hash of
    their id, and a stretch of ``text_chars`` characters from each, begun at a hashed place.
    """
    rank = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    ids = stored(usable.select("doc_id", "lang").withColumn("at", F.row_number().over(rank))
                 .where(F.col("at") <= texts_per_language).select("doc_id"), "language-sample")
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - text_chars, F.lit(1))).cast("int") + 1
    rows = usable.join(ids.distinct(), "doc_id", "left_semi").select("doc_id", "lang", F.substring("text", start, F.lit(text_chars)).alias("text"))
    texts = [(r.text, r.lang) for r in rows.orderBy("lang", "doc_id").collect() if WORD.search(r.text)]
    return LanguageCrf.fit(texts) if texts else None


def identified(docs: DataFrame, model: LanguageCrf | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text; others are ignored).

    Texts are read whole. Null texts and those without a letter are ``und`` with score
    0, as is everything without a model; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                texts, size = [], 0
                while at + len(texts) < batch.num_rows and (not texts or size < BATCH_WORDS):
                    texts.append(batch.column(1)[at + len(texts)].as_py())
                    size += len(texts[-1] or "")
                found = shared.value.label_texts(texts) if shared.value else [("und", 0.0)] * len(texts)
                langs, scores = zip(*found)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(langs), pa.array(scores, pa.float64())],
                                                 ["doc_id", "lang_pred", "score"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(labelled, "doc_id long, lang_pred string, score double")
