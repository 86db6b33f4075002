"""Language labels: exact forward-backward, held-out accuracy, and texts that switch language."""

import itertools

import numpy as np
import regex

from barsmith.llm import language


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    emissions, moves, lengths = rng.normal(size=(3, 5, 3)), rng.normal(size=(3, 3)), np.array([5, 3, 1])
    each, pairs = language.forward_backward(emissions, moves, lengths, with_moves=True)
    all_moves = np.zeros((3, 3))
    for c, n in enumerate(lengths):
        paths = list(itertools.product(range(3), repeat=int(n)))
        scores = np.exp([sum(emissions[c, t, y] for t, y in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
        scores /= scores.sum()
        exact = np.zeros((n, 3))
        for p, s in zip(paths, scores):
            exact[np.arange(n), p] += s
            for a, b in zip(p, p[1:]):
                all_moves[a, b] += s
        assert np.allclose(each[c, :n], exact)
    assert np.allclose(pairs, all_moves)


def test_held_out_texts_and_mixed_texts(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    model = language.train(docs.where("doc_id % 3 != 1"))
    # Texts made up for the test: nothing to read, no letters, and a very long one.
    odd = [(-1, None), (-2, ""), (-3, "12 -- ½"), (-4, "the and of with " * 50_000)]
    held = docs.where("doc_id % 3 = 1").select("doc_id", "text").unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    got = {r.doc_id: r for r in language.identified(held, model).collect()}
    truth = {r.doc_id: r.lang for r in docs.where("doc_id % 3 = 1").collect()}
    assert len(got) == len(truth) + len(odd)
    assert np.mean([got[d].lang_pred == lang for d, lang in truth.items()]) > 0.98
    assert [got[d].lang_pred for d in (-1, -2, -3, -4)] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in got.values())
    samples = {lang: next(r.text for r in docs.where(f"doc_id % 3 = 1 AND lang = '{lang}' AND n_chars > 900").take(1)) for lang in ("de", "es")}
    parts = [(lang, language.WORD.findall(samples[lang])[:40]) for lang in ("de", "es", "de")]
    labels = model.label_words(" ".join(w for _, words in parts for w in words))
    expected = [lang for lang, words in parts for _ in words]
    assert np.mean([a == b for (_, a), b in zip(labels, expected)]) > 0.9


def test_every_letter_counts_in_text_without_spaces():
    # Made up for the test: two languages told apart by their letters.
    model = language.LanguageCrf.fit([("kalami tokila mika " * 30, "a"), ("gudrun bezog wurd " * 30, "b")] * 5)
    assert [lang for lang, _ in model.label_texts(["kalamitokila" * 4 + "gudrunbezogwurd" * 20])] == ["b"]
    assert [lang for lang, _ in model.label_texts(["kalamitokila" * 40])] == ["a"]
    text = "日本語の文" * 1000 + "e\u0301" * 500
    assert regex.sub(r"\P{L}", "", "".join(language.WORD.findall(text))) == regex.sub(r"\P{L}", "", text)


def test_stretches_agree_with_one_long_chain(monkeypatch):
    rng = np.random.default_rng(3)
    model = language.LanguageCrf(["a", "b", "c"], rng.normal(0, 0.5, (language.TABLE + 1, 3)).astype(np.float32), rng.normal(0, 0.7, (3, 3)))
    texts = [" ".join(rng.choice(["ab", "cde", "fg", "hijk", "l"], n)) for n in (1, 127, 128, 129, 700)] + ["", None]
    each, counts = model.word_probabilities(texts)
    monkeypatch.setattr(language, "STRETCH", 10_000)
    whole, _ = model.word_probabilities(texts)
    assert counts.tolist() == [1, 127, 128, 129, 700, 0, 0] and np.abs(each - whole).max() < 1e-3


def test_nothing_to_learn_or_label(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language.train(docs) is None
    assert [tuple(r) for r in language.identified(docs, None).collect()] == [(1, "und", 0.0)]
    assert language.identified(docs.limit(0), None).count() == 0
