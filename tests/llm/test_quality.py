"""Quality rules against plain-Python counts, exact binomial sums and the promised rejection bound."""

import math
import re

import pytest
from pyspark.sql import functions as F

from barsmith.llm import quality


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i:i + 5]), []).append(i)
    inside = {i + j for at in windows.values() if len(at) > 1 for i in at for j in range(5)}
    n = len(words)
    return (n, sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside), n < 10 or 100 * len(inside) > 20 * n)


# Texts made up for the test: empty, white space only, repeats that overlap, odd spaces, symbols.
ODD = [None, "", " \n\t ", "one", "a b c d e f a b c d e", "a " * 40, "a b " * 20, "x\n\nx\nx \n y\nx",
       "na me z\u0085 w\x1cv \x0b q", "#1 *2* $ % & | <a> \U0001f600", "\n".join(["same line here"] * 5),
       "p q r s t u v w x y z " * 2, "A B C D E F G H I J K L M N O P"]


def test_counts_equal_plain_python(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(10**6 + i, t, None) for i, t in enumerate(ODD)], docs.schema)
    rows = quality.measured(docs.unionByName(odd)).select(
        "row.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert len(rows) == docs.count() + len(ODD)
    for row in rows:
        assert tuple(row[1:]) == plain_counts(row.text), row.text


@pytest.mark.parametrize("n,p", [(1, 0.05), (50, 0.05), (400, 0.02), (3000, 0.3)])
def test_binomial_tail_is_exact(spark, n, p):
    ks = sorted({0, 1, int(n * p / 2), max(int(n * p) - 1, 0)})
    got = spark.createDataFrame([(k, n) for k in ks], "k int, n int").select(
        "k", quality.binomial_cdf(F.col("k"), F.col("n"), p)).collect()
    for k, value in got:
        exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                             + i * math.log(p) + (n - i) * math.log1p(-p)) for i in range(k + 1))
        assert value == pytest.approx(1.0 if k >= n * p else exact, rel=1e-8)


def test_cutoffs_reject_junk_and_respect_the_bound(spark):
    words = [f"w{i}" for i in range(30)]
    good = [(i, " ".join(words[i % 7:] + [f"u{i}"]), "en") for i in range(900)]
    junk = [(1000 + i, " ".join(w + "###" for w in words[i % 5:]) + f" v{i}", "en") for i in range(100)]
    few = [(2000 + i, " ".join(w + "###" for w in words) + f" v{i}", "xx") for i in range(5)]
    docs = spark.createDataFrame(good + junk + few, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(d, int(d < 1000)) for d, _, _ in good + junk if d % 2] + [(None, None)],
                                   "doc_id long, quality int")
    out = {r.doc_id: r.kept for r in quality.quality_rules(docs, labels).collect()}
    assert all(out[d] for d, _, _ in good)
    assert not any(out[d] for d, _, _ in junk)
    assert all(out[d] for d, _, _ in few), "a stratum without labels has no cutoff"


def test_wrong_labels_admit_no_cutoff(spark):
    # Every tenth good document looks like junk: any useful cutoff would reject too many.
    text = lambda i: " ".join(f"w{j}{'#' * (i % 10 == 0)}" for j in range(20)) + f" u{i}"
    docs = spark.createDataFrame([(i, text(i), "en") for i in range(800)], "doc_id long, text string, lang string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert quality.quality_rules(docs, labels).where("not kept").count() == 0


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, kept string, row int, m int")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.quality_rules(docs, labels, with_rows=True).count() == 0
    one = spark.createDataFrame([(None, None, None, "k", 7, 8)], docs.schema)
    got = quality.quality_rules(one, labels, with_rows=True).select("row.*", F.col("kept").alias("verdict")).collect()
    assert tuple(got[0]) == (None, None, None, "k", 7, 8, False)
