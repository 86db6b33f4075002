"""Approximate neighbours against a full comparison."""

import numpy as np

from barsmith.llm import neighbours


def brute_force(ids, points, query, k=10):
    others = ids != query
    scores = np.sqrt(np.square(points[others] - points[ids == query][0]).sum(axis=1))
    order = np.lexsort((ids[others], scores))[:k]
    return list(zip(ids[others][order].tolist(), scores[order].tolist()))


def test_recall_on_vectors_without_structure(spark, small):
    table = spark.read.parquet(f"{small}/../sf0.1/embeddings.parquet")
    rows = table.select("vec_id", "embedding").collect()
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float64)
    got = {}
    for r in neighbours.nearest_neighbours(table).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == {i for i in ids.tolist() if i % 100 == 0}
    hits = 0
    for query, found in got.items():
        true = brute_force(ids, points, query)
        assert sorted(found) == list(range(1, 11))
        assert [found[i] for i in range(1, 11)] == sorted(found.values(), key=lambda x: (x[1], x[0]))
        for vec, score in found.values():
            assert abs(score - np.linalg.norm(points[ids == vec][0] - points[ids == query][0])) < 1e-12
        hits += len({v for v, _ in true} & {v for v, _ in found.values()})
    assert hits >= 0.9 * 10 * len(got)


def test_copies_ties_and_unusable_rows(spark):
    same = [(i, [1.0, 0.0]) for i in range(100, 160)]
    odd = [(200, None), (300, [0.0, 0.0]), (400, [float("nan"), 1.0]), (500, [float("inf"), 1.0]), (600, [None, 1.0]), (700, [1.0]), (None, [1.0, 1.0])]
    rows = same + odd + [(800, [0.0, 1.0]), (801, [0.0, 2.0]), (801, [0.0, 2.0])]
    out = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), leaf_share=1.0).collect()
    got = {q: [(r.vec_id, r.score) for r in sorted(out, key=lambda r: r.rank) if r.query_id == q] for q in (100, 800)}
    assert {r.query_id for r in out} == {100, 800}
    assert got[100] == [(i, 0.0) for i in range(101, 111)]
    assert got[800] == [(801, 1.0)] + [(i, 2 ** 0.5) for i in range(100, 109)]


def test_few_rows_and_none(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in neighbours.nearest_neighbours(rows).collect()] == [(0, 1, 1, 1.0)]
    assert neighbours.nearest_neighbours(rows.limit(0)).count() == 0
    assert neighbours.nearest_neighbours(rows.where("vec_id = 1")).count() == 0
