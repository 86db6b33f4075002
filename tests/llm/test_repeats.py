"""Repeated-passage removal against a direct look-up of every window."""

import random
import re

import numpy as np

from barsmith.llm import repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_removal(rows, window):
    words = [WORD.findall(t or "") for _, t in rows]
    seen = {}
    for i, ws in enumerate(words):
        for s in range(len(ws) - window + 1):
            seen.setdefault(tuple(ws[s:s + window]), []).append((i, s))
    gone = [set() for _ in rows]
    for places in seen.values():
        if len(places) > 1:
            for i, s in places:
                gone[i].update(range(s, s + window))
    return sorted((d or -1, len(ws), len(g), [w for j, w in enumerate(ws) if j not in g])
                  for (d, _), ws, g in zip(rows, words, gone))


def removal(spark, rows, window):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    out = repeats.without_repeats(docs, window).collect()
    return sorted((r.row.doc_id or -1, r.n_words, r.n_removed, WORD.findall(r.kept_text or "")) for r in out)


def test_real_documents_equal_brute_force(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    assert removal(spark, rows, 35) == plain_removal(rows, 35)


def test_made_up_texts_equal_brute_force(spark):
    # Invented texts that share passages of all lengths around the limit, overlap, repeat inside and are cut at ends.
    rng = random.Random(3)
    stock = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    rows = [(None, None), (1, ""), (2, " \n\t"), (3, "x " * 90), (3, "x " * 90), (4, "x " * 7), (5, "a b " * 40)]
    for i in range(250):
        text = []
        for _ in range(rng.randint(1, 4)):
            text += [f"u{rng.randrange(10**9)}" for _ in range(rng.choice([0, 1, 5, 30]))]
            at = rng.randrange(390)
            text += stock[at:at + rng.choice([8, 9, 10, 11, 12, 15, 20, 40])]
        rows.append((10 + i, rng.choice([" ", "\n", "  "]).join(text)))
    for window in (9, 10, 3):
        assert removal(spark, rows, window) == plain_removal(rows, window)


def test_spacing_other_columns_and_empty_table(spark):
    passage = " ".join(f"p{i}" for i in range(10))
    docs = spark.createDataFrame([(1, f"one\n\n two {passage} three  four", "k"), (2, f"{passage}", "l"), (3, "a  b", None)],
                                 "doc_id long, text string, key string")
    out = {r.row.doc_id: (r.row.key, r.kept_text) for r in repeats.without_repeats(docs, 10).collect()}
    assert out == {1: ("k", "one\n\n two\nthree  four"), 2: ("l", ""), 3: (None, "a  b")}
    assert repeats.without_repeats(docs.limit(0), 10).count() == 0


def test_lowest_in_span_matches_a_loop():
    values = np.random.default_rng(2).integers(0, 6, 200).astype(np.uint64)
    for width in (1, 2, 5, 8, 18, 200):
        expected = [i + int(values[i:i + width].argmin()) for i in range(len(values) - width + 1)]
        assert repeats.lowest_in_span(values, width).tolist() == expected


def test_word_hashes_are_equal_only_for_equal_words():
    long = "x" * (repeats.CHUNK_BYTES + 5)
    rng = random.Random(4)
    words = ["".join(rng.choices("ab\x00é", k=rng.randint(1, 9))) for _ in range(60_000)] + [long, "a", long, long + "y"]
    text = "".join(w + rng.choice([" ", "\n", "\t \r", "\x0b\x0c"]) for w in words)
    found = repeats.hash_words((" " + text).encode()).tolist()
    assert len(found) == len(words)
    assert len(set(zip(words, found))) == len(set(words)) == len(set(found))
    assert len(repeats.hash_words(b"")) == len(repeats.hash_words(b" \n")) == 0
