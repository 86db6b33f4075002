"""How likely is a text of good quality? A small convolutional network over its bytes, in NumPy.

A text is cut into chunks that overlap by one filter width, so that together they hold
every stretch of ``WIDTH`` bytes. Learned filters score each stretch, and each filter's
highest score in a chunk is what the chunk is known by. Over all chunks of the text the
mean, the lowest and the highest of these are combined into one probability. The lowest
tell a chunk that says one thing over and over: few different stretches, few high scores.

A filter is a table of one weight per place and byte value. To score, the tables of
neighbouring places are added up for each pair of bytes, which halves the lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import parts
from barsmith.sources.sinks import stored

WIDTH, CHUNK, FILTERS = 8, 256, 16
TOGETHER = 32  # chunks that are scored at once, so that the scores stay in cache
PART_BYTES = 1 << 22


def chunked(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of all texts (one row each, filled up with zeros) and the number of chunks per text; an empty text has one."""
    counts = np.fromiter([max(1, -(-len(t) // CHUNK)) for t in texts], np.int64, len(texts))
    joined = b"".join([t.ljust(n * CHUNK, b"\0") for t, n in zip(texts, counts.tolist())])
    own = np.frombuffer(joined, np.uint8).reshape(-1, CHUNK)
    following = np.zeros((len(own), WIDTH - 1), np.uint8)
    following[:-1] = own[1:, :WIDTH - 1]
    following[np.cumsum(counts) - 1] = 0
    return np.concatenate((own, following), axis=1), counts


def pooled(peaks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean, lowest and highest over the chunks of each text, side by side."""
    starts = np.cumsum(counts) - counts
    return np.concatenate((np.add.reduceat(peaks, starts) / counts[:, None], np.minimum.reduceat(peaks, starts), np.maximum.reduceat(peaks, starts)), axis=1)


class ByteNet:
    """Filters (place, byte, filter), and the weights of the combined features with a constant at the end."""

    def __init__(self, filters: np.ndarray, weights: np.ndarray):
        self.filters, self.weights = filters.astype(np.float32), weights
        self.pairs: np.ndarray | None = None

    def __getstate__(self) -> tuple:
        return self.filters, self.weights

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def peaks(self, chunks: np.ndarray) -> np.ndarray:
        """The highest score of each filter in each chunk."""
        if self.pairs is None:
            self.pairs = (self.filters[::2, :, None] + self.filters[1::2, None, :]).reshape(WIDTH // 2, 1 << 16, -1)
        out = np.empty((len(chunks), self.filters.shape[2]), np.float32)
        for at in range(0, len(chunks), TOGETHER):
            part = chunks[at:at + TOGETHER].astype(np.intp)
            codes = part[:, :-1] << 8 | part[:, 1:]
            scores = self.pairs[0].take(codes[:, :CHUNK], axis=0)
            for place in range(1, WIDTH // 2):
                scores += self.pairs[place].take(codes[:, 2 * place:2 * place + CHUNK], axis=0)
            while scores.shape[1] > 1:
                half = scores.shape[1] // 2
                scores = np.maximum(scores[:, :half], scores[:, half:])
            out[at:at + TOGETHER] = scores[:, 0]
        return np.tanh(out)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text, read whole."""
        chunks, counts = chunked(texts)
        return 1 / (1 + np.exp(-(pooled(self.peaks(chunks), counts) @ self.weights[:-1] + self.weights[-1])))

    @classmethod
    def fit(cls, texts: list[bytes], labels: np.ndarray, lessons: int = 48_000, batch: int = 64, pace: float = 0.01, seed: int = 11) -> ByteNet:
        """Fit to labelled texts with Adam; each filter learns at the stretch where it scored highest.

        ``lessons`` is the number of texts read in training, so fewer texts are read more often.
        """
        epochs = -(-lessons // len(texts))
        rng = np.random.default_rng(seed)
        filters = rng.normal(0, 0.15, (WIDTH, 256, FILTERS))
        share = np.clip(labels.mean(), 0.01, 0.99)
        weights = np.append(rng.normal(0, 0.05, 3 * FILTERS), np.log(share / (1 - share)))
        moments = [np.zeros_like(x) for x in (filters, filters, weights, weights)]
        chunks, counts = chunked(texts)
        starts, steps, at_filter = np.cumsum(counts) - counts, 0, np.arange(FILTERS)
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            for begin in range(0, len(order), batch):
                chosen = order[begin:begin + batch]
                own = counts[chosen]
                part = chunks[np.concatenate([np.arange(starts[i], starts[i] + counts[i]) for i in chosen])].astype(np.intp)
                scores = np.zeros((len(part), CHUNK, FILTERS), np.float32)
                tables = filters.astype(np.float32)
                for place in range(WIDTH):
                    scores += tables[place].take(part[:, place:place + CHUNK], axis=0)
                top = scores.argmax(axis=1)
                peaks = np.tanh(np.take_along_axis(scores, top[:, None], axis=1)[:, 0]).astype(np.float64)
                features = pooled(peaks, own)
                off = (1 / (1 + np.exp(-(features @ weights[:-1] + weights[-1]))) - labels[chosen]) / len(chosen)
                change = np.append(off @ features, off.sum()) + 1e-5 * weights
                mean, low, high = (off[:, None] * weights[:-1]).reshape(len(chosen), 3, FILTERS).transpose(1, 0, 2)
                text = np.repeat(np.arange(len(chosen)), own)
                to_peaks = (mean / own[:, None])[text]
                to_peaks += np.where(peaks == features[text, FILTERS:2 * FILTERS], low[text], 0) + np.where(peaks == features[text, 2 * FILTERS:], high[text], 0)
                to_peaks *= 1 - peaks ** 2
                to_filters = np.zeros_like(filters)
                for place in range(WIDTH):
                    np.add.at(to_filters[place], (np.take_along_axis(part, top + place, axis=1), at_filter), to_peaks)
                steps += 1
                rate = pace * (1 - epoch / epochs)
                for values, gradient, first, second in ((filters, to_filters, *moments[:2]), (weights, change, *moments[2:])):
                    first += 0.1 * (gradient - first)
                    second += 0.001 * (gradient ** 2 - second)
                    values -= rate * (first / (1 - 0.9 ** steps)) / (np.sqrt(second / (1 - 0.999 ** steps)) + 1e-8)
        return cls(filters, weights)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, text_bytes: int = 8192, seed: int = 3) -> ByteNet | float:
    """Fit to ``sample_rows`` labelled texts: ``docs`` (doc_id, text) with a label 0 or 1 in ``labels`` (doc_id, label).

    The sample is chosen by a hash of the id; of each text the first ``text_bytes`` bytes are learned from.
    If only one label occurs, its value is returned instead of a model, and 0.5 if none does.
    """
    known = labels.where(F.col("label").isin(0, 1)).groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    ids = docs.select("doc_id").distinct().join(known, "doc_id")
    ids = stored(ids.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(sample_rows), "labelled-sample")
    start = F.substring(F.coalesce("text", F.lit("")).cast("binary"), 1, text_bytes)
    # Of texts that share an id, one is taken.
    rows = docs.select("doc_id", start.alias("text")).join(ids, "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    found = sorted((r.doc_id, r.label, bytes(r.text)) for r in rows.collect())
    label = np.array([r[1] for r in found])
    if len(set(label)) < 2:
        return float(label[0]) if len(found) else 0.5
    return ByteNet.fit([r[2] for r in found], label)


def scored(docs: DataFrame, model: ByteNet | float) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text; others are ignored): the probability of label 1.

    Texts are read whole. Null texts count as empty ones, which have a score as well; repeated
    rows are scored each; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, 1, PART_BYTES):
            texts, net = [t or b"" for t in part.column(1).to_pylist()], shared.value
            scores = np.full(len(texts), net) if isinstance(net, float) else net.score(texts)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(read, "doc_id long, score double")
