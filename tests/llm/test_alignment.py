"""Token alignment against the tokenizers' own libraries and plain counting."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from barsmith.llm import alignment, jobs
from barsmith.llm.bpe import byte_alphabet

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not os.path.exists(os.path.join(FOLDER, "piece_bpe_32k.model")), reason="TOKENIZER_DIR names no vocabularies")

# Texts made up for the test.
ODD = ["", None, " ", "  ", "\n", " a", "a ", "a  b", "a\n b", "\t\t x", "<|endoftext|> </s> <s> <unk>", "<0x41> x", "x▁y", "a b 　 c",
       "don't I'll 's", "日本 語 \U0001f600", "é ́x", "\x00 a", "ﬁ ½ ﬃ", "word " * 30_000, "a" * 20_000]


@pytest.mark.parametrize("piece", [1, 3, 256])
def test_merge_path_equals_all_cuts(piece, monkeypatch):
    monkeypatch.setattr(alignment, "PIECE", piece)
    rng = np.random.default_rng(piece)
    for _ in range(100):
        n = int(rng.integers(1, 1500))
        a, b = (np.append(np.flatnonzero(rng.random(n - 1) < rng.random()) + 1, n) for _ in range(2))
        at_a, at_b, both = alignment.merge_path(a, b)
        cuts = np.union1d(a, b)
        assert (at_a == np.searchsorted(a, cuts)).all() and (at_b == np.searchsorted(b, cuts)).all()
        assert (both == (np.isin(cuts, a) & np.isin(cuts, b))).all()


def groups_and_links(text, a, b, octet):
    """Groups and overlapping pairs of one text, token by token."""
    if not text:
        return [], []
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes([octet[c] for c in a.id_to_token(i)]) for i in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
        return [], []
    groups, links, i, j, end_a, end_b = [([], [])], [], -1, -1, 0, 0
    while i < len(ids_a) - 1 or j < len(ids_b) - 1:
        step_a, step_b = end_a <= end_b, end_b <= end_a
        if step_a and step_b and groups[-1] != ([], []):
            groups.append(([], []))
        if step_a:
            i += 1
            end_a += len(bytes_a[i])
            groups[-1][0].append(ids_a[i])
        if step_b:
            j += 1
            end_b += len(bytes_b[j])
            groups[-1][1].append(ids_b[j])
        links.append((ids_a[i], ids_b[j]))
    return groups, links


def test_documents_equal_plain_alignment(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 40_000)  # several blocks
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    rng = random.Random(4)
    docs = [r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").select("text").collect()]
    texts = docs + ODD + docs[:5] + ["".join(rng.choices(" \n\tab1'!é▁", k=rng.randint(1, 30))) for _ in range(300)]
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in jobs.align_tokenizers(spark, str(tmp_path), FOLDER).collect()}
    octet = {c: i for i, c in enumerate(byte_alphabet())}
    found = [groups_and_links(t, a, b, octet) for t in texts]
    totals = Counter(pair for _, links in found for pair in links)
    most = Counter()
    for (_, right), n in totals.items():
        most[right] = max(most[right], n)
    assert len(got) == len(texts)
    for i, (groups, links) in enumerate(found):
        spelled = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        digest = hashlib.sha256(spelled.encode()).hexdigest() if groups else ""
        assert got[i] == (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
                          sum(totals[p] == most[p[1]] for p in links), sum(totals[p] for p in links), digest), texts[i][:50]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.aligned(docs, os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")).count() == 0
