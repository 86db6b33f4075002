"""Speculative BPE against the tokenizers library: ids, decoded text and the pair test itself."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from barsmith.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no vocabulary")

# Texts made up for the test.
ODD = ["", " ", "\n", "<|endoftext|>", "a<|startoftext|>b <|endoftext |>", "ΟΔΟΣ Σ ΑΣ.", "İstanbul ǅ ß ẞ", "I'll we've 'S 'x it's",
       "é å ẛ̣", "x y z\x1cw\x85v᠎u​t", "12345 ½ ² Ⅷ", "\U0001f600\U0001f468‍\U0001f469 日本語 한국어",
       "aaaaaaaaaaaaaaaaaaaaaaaaa", "!!!!!!!??!!***---###", "www.example.com/a_b-c", "a" * 3000, "\x00\x01�"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def own():
    with open(PATH, encoding="utf-8") as file:
        return bpe.WordBpe(file.read())


def expected(library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    return len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)


def test_texts_equal_the_library(spark, small, library):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()] + [(10**6 + i, t) for i, t in enumerate(ODD)] + [(None, None), (0, "again"), (0, "again")]
    got = bpe.tokenized(spark.createDataFrame(rows, docs.schema), PATH).collect()
    assert sorted((r.doc_id or -1, *r[1:]) for r in got) == sorted((d or -1, *expected(library, t or "")) for d, t in rows)


def test_random_words_equal_the_library(own, library):
    rng = random.Random(1)
    tokens = [t.removesuffix("</w>") for t in own.ids if t.isascii()]
    texts = [" ".join("".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(200)) for _ in range(40)]
    texts += [" ".join("".join(rng.choices("abeinorst", k=rng.randint(1, 12))) for _ in range(300)) for _ in range(20)]
    assert own.encode(texts) == [expected(library, t) for t in texts]


def test_long_words_and_a_full_cache(own, library, monkeypatch):
    rng = random.Random(3)
    words = ["".join(rng.choices(letters, k=rng.randint(101, 400))) for letters in ("a", "ab", "the", "acgt", "!?", "etaoinshr") for _ in range(15)]
    assert own.encode(words) == [expected(library, w) for w in words]
    assert own.encode(["acgt" * 100_000])[0][0] > 1000
    monkeypatch.setattr(bpe, "CACHED_WORDS", 5)
    for _ in range(3):
        assert own.encode(["some words again", "and others"]) == [expected(library, t) for t in ("some words again", "and others")]


def test_pair_test_equals_merging_the_joined_text(own):
    rng = np.random.default_rng(2)
    inner = np.array([i for t, i in own.ids.items() if not t.endswith("</w>") and own.own_text[i]])
    final = np.array([i for t, i in own.ids.items() if t.endswith("</w>") and own.own_text[i]])
    a, b = rng.choice(inner, 4000), rng.choice(final, 4000)
    merged = [own.merge(own.names[x] + own.names[y].removesuffix("</w>")) == [x, y] for x, y in zip(a.tolist(), b.tolist())]
    assert own.stays_apart(a, b).tolist() == merged


def test_empty_table(spark):
    assert bpe.tokenized(spark.createDataFrame([], "doc_id long, text string, ids int"), PATH).count() == 0
