"""The corpus pipeline end to end, stage by stage."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barsmith.llm import quality

NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def results(spark, small):
    docs, found = spark.read.parquet(f"{small}/documents.parquet"), {}
    found["documents"] = docs
    for name, stage in corpus_pipeline.STAGES:
        if name == "tokens" and "TOKENIZER_DIR" not in os.environ:
            break
        docs = found[name] = stage(spark, docs, small).cache()
    return found


def test_stages_keep_the_columns(results):
    for name in NAMES[:-1]:
        assert results[name].dtypes == results["documents"].dtypes, name


def test_each_decision_takes_effect(results):
    counts = {name: df.count() for name, df in results.items()}
    assert counts["documents"] > counts["quality rules"] > counts["near duplicates"] >= counts["repeated passages"] > 0
    assert counts["source mix"] == counts["repeated passages"]
    assert results["near duplicates"].groupBy("text").count().where("count > 1").count() == 0
    sizes = results["repeated passages"].select((F.length("text") == F.col("n_chars")).alias("same")).distinct().collect()
    assert [r.same for r in sizes] == [True]
    assert quality.measured(results["quality rules"]).where("base_failed").count() == 0


def test_training_order_outlives_storage(spark, tmp_path):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat(uuid(), cast(1 + id / 100 AS int))").alias("text"))
    rows.repartitionByRange(9, "doc_id").sortWithinPartitions("doc_id").write.parquet(str(tmp_path / "mix"))
    for docs in (spark.read.parquet(str(tmp_path / "mix")), rows):
        placed = corpus_pipeline.with_position(docs).select("doc_id", "position").collect()
        assert [r.doc_id for r in sorted(placed, key=lambda r: r.position)] == list(range(3000))
    if "TOKENIZER_DIR" in os.environ:
        out = corpus_pipeline.tokenize(spark, spark.read.parquet(str(tmp_path / "mix")).where("doc_id % 50 = 0"), "").collect()
        assert [r.doc_id for r in sorted(out, key=lambda r: r.position)] == list(range(0, 3000, 50))


def test_different_texts_under_one_id_are_kept(spark, small):
    one, two = " ".join(f"a{i}" for i in range(80)), " ".join(f"b{i}" for i in range(80))
    docs = spark.createDataFrame([(5, one), (5, two), (5, two), (4, two), (9, one)], "doc_id long, text string")
    out = corpus_pipeline.drop_near_duplicates(spark, docs, small).collect()
    assert sorted((r.doc_id, r.text) for r in out) == [(4, two), (5, one)]


def test_rows_without_any_value_pass_through(spark, results, small):
    schema = results["documents"].schema
    rows = spark.createDataFrame([(None,) * 5, (None,) * 5, (1, "", "en", None, 0), (2, " ".join(map(str, range(60))), None, None, None)], schema)
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, rows, small)
        assert out.columns == schema.names
        assert out.count() == {"quality rules": 1, "near duplicates": 2, "repeated passages": 4, "source mix": 4}[name], name
        assert stage(spark, rows.limit(0), small).count() == 0
