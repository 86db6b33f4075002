"""The byte network: gradients, coverage of whole texts, and accuracy on held-out documents."""

import numpy as np
import pytest

from barsmith.llm import byte_net, jobs


@pytest.fixture(scope="module")
def net():
    rng = np.random.default_rng(1)
    return byte_net.ByteNet(rng.normal(0, 0.3, (byte_net.WIDTH, 256, byte_net.FILTERS)), rng.normal(0, 1, 3 * byte_net.FILTERS + 1))


def test_scores_equal_a_plain_convolution(net):
    texts = [b"", b"a", b"some words " * 3, bytes(range(256)) * 5, b"x" * 256]
    for text, score in zip(texts, net.score(texts)):
        padded = text.ljust(max(1, -(-len(text) // 256)) * 256, b"\0") + bytes(byte_net.WIDTH)
        peaks = [np.max([sum(net.filters[k, padded[at + k]] for k in range(byte_net.WIDTH)) for at in range(chunk, chunk + 256)], axis=0)
                 for chunk in range(0, max(len(text), 1), 256)]
        peaks = np.tanh(peaks)
        features = np.concatenate((peaks.mean(axis=0), peaks.min(axis=0), peaks.max(axis=0), [1]))
        assert score == pytest.approx(1 / (1 + np.exp(-features @ net.weights)), abs=1e-5)


def test_every_part_of_a_long_text_counts(net):
    text = b"plain text. " * 100_000
    changed = text[:-30] + b"\xff\xfe\xfd\xfc" * 5 + text[-10:]
    assert net.score([text])[0] != net.score([changed])[0]


def test_held_out_documents(spark, small):
    scored = jobs.score_quality(spark, small).toPandas()
    assert scored.doc_id.is_unique and scored.score.between(0, 1).all() and (scored.predicted == (scored.score >= 0.3)).all()
    labels = spark.read.parquet(f"{small}/labels.parquet").toPandas()
    held_out = scored[scored.held_out].merge(labels, on="doc_id")
    assert len(held_out) > 50
    assert (held_out.predicted == held_out.quality).mean() > 0.93
    assert held_out[held_out.quality == 1].predicted.mean() > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "a", 5), (2, "good", 5), (2, "good", 5), (3, "bad", 5)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(2, 1), (2, None), (3, 0), (1, 1), (None, 0), (9, 1)], "doc_id long, label int")
    rows = byte_net.scored(docs, byte_net.train(docs, labels)).collect()
    assert len(rows) == 6 and all(0 <= r.score <= 1 for r in rows)
    assert byte_net.train(docs, labels.where("label = 1")) == 1.0
    assert byte_net.train(docs, labels.limit(0)) == 0.5
    assert byte_net.scored(docs.limit(0), 0.5).count() == 0
