"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves the vectors at the median of a random projection, down to its
leaves. The trees are fitted on a bounded sample; every row is then put into one
leaf of each tree. A query walks all trees through one shared priority queue,
which always opens the branch whose planes it has missed by least, until it has
a given share of all leaves. The rows of these leaves are ranked by their exact
distance. Leaves are compared in blocks, each a task of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.sources.sinks import stored

ROWS_PER_TASK, QUERIES_PER_TASK = 50_000, 10_000

#: A tree is a list of nodes: a leaf number, or (direction, median, left node, right node).
Tree = list[int | tuple[np.ndarray, float, int, int]]


def grow(sample: np.ndarray, leaf_rows: int, rng: np.random.Generator) -> tuple[Tree, int]:
    """A tree over ``sample`` and its number of leaves; equal projections stay together."""
    nodes: Tree = [0]
    leaves, todo = 0, [(0, np.arange(len(sample)))]
    while todo:
        at, rows = todo.pop()
        direction = rng.standard_normal(sample.shape[1])
        heights = sample[rows] @ direction
        middle = float(np.median(heights)) if len(rows) else 0.0
        low = heights <= middle
        if len(rows) <= leaf_rows or low.all():
            nodes[at], leaves = leaves, leaves + 1
            continue
        nodes += [0, 0]
        nodes[at] = (direction, middle, len(nodes) - 2, len(nodes) - 1)
        todo += [(len(nodes) - 2, rows[low]), (len(nodes) - 1, rows[~low])]
    return nodes, leaves


def leaf_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf that each vector falls into."""
    found, todo = np.zeros(len(vectors), np.int32), [(0, np.arange(len(vectors)))]
    while todo:
        at, rows = todo.pop()
        if isinstance(tree[at], int):
            found[rows] = tree[at]
        elif len(rows):
            direction, middle, left, right = tree[at]
            low = vectors[rows] @ direction <= middle
            todo += [(left, rows[low]), (right, rows[~low])]
    return found


def leaves_near(forest: list[Tree], query: np.ndarray, n_leaves: int) -> list[tuple[int, int]]:
    """The first ``n_leaves`` (tree, leaf) that the shared priority queue reaches."""
    queue, found = [(0.0, t, 0) for t in range(len(forest))], []
    while queue and len(found) < n_leaves:
        missed, t, at = heapq.heappop(queue)
        node = forest[t][at]
        if isinstance(node, int):
            found.append((t, node))
            continue
        direction, middle, left, right = node
        gap = float(query @ direction) - middle
        near, far = (left, right) if gap <= 0 else (right, left)
        heapq.heappush(queue, (missed, t, near))
        heapq.heappush(queue, (max(missed, abs(gap)), t, far))
    return found


def nearest(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its number, the ids of its ``k`` nearest vectors (ties: smaller id) and their distances."""
    k = min(k, len(ids))
    lengths = np.einsum("ij,ij->i", vectors, vectors)
    for at in range(0, len(queries), 64):
        block = queries[at:at + 64]
        # |a-b|^2 from one matrix product picks all that could be among the k; only these are measured exactly.
        rough = lengths - 2 * block @ vectors.T
        slack = 1e-9 * (1 + lengths.max() + np.einsum("ij,ij->i", block, block))
        limit = np.partition(rough, k - 1, axis=1)[:, k - 1] + slack
        for i, query in enumerate(block):
            near = np.flatnonzero(rough[i] <= limit[i])
            exact = np.sqrt(np.square(vectors[near] - query).sum(axis=1))
            order = np.lexsort((ids[near], exact))[:k]
            yield at + i, ids[near][order], exact[order]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, query_every: int = 100, k: int = 10, trees: int = 4, leaf_share: float = 0.34,
                       sample_rows: int = 32_768, seed: int = 11) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` rows found nearest to each query, by Euclidean distance.

    ``vectors`` has vec_id (long) and embedding (array of float or double); others are
    ignored. Queries are the rows whose vec_id is divisible by ``query_every``;
    candidates are all other rows. ``leaf_share`` of the leaves are searched: a third
    finds over nine tenths of the neighbours even among vectors without structure.

    Rows whose id or vector is null, or whose vector is zero, holds null or non-finite
    components or has another length than most, take no part. Repeated rows count once; an id
    given to different vectors stands for each of them.
    Of equal vectors only the ``k + 1`` smallest ids can be in an answer, so only they
    are indexed. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & whole & F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    lengths = valid.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    answer = "query_id long, rank int, vec_id long, score double"
    if not lengths:
        return spark.createDataFrame([], answer)
    size, total = lengths[0]
    valid = valid.where(F.size("embedding") == size).distinct()
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = stored(valid.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    asked = valid.where(F.col("vec_id") % query_every == 0)
    # Equal queries are searched once.
    queries = stored(asked.groupBy("embedding").agg(F.min("vec_id").alias("search_id")), "queries")

    share = min(1.0, sample_rows / total)
    chosen = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 20)) < int(share * (1 << 20))
    sample = rows.where(chosen).select("embedding").limit(2 * sample_rows).toArrow().column(0)
    if not len(sample):
        sample = rows.select("embedding").limit(1).toArrow().column(0)
    points, rng = _matrix(sample), np.random.default_rng(seed)
    grown = [grow(points, max(len(points) // 128, 16), rng) for _ in range(trees)]
    forest, n_leaves = [t for t, _ in grown], sum(n for _, n in grown)
    visits = max(int(np.ceil(leaf_share * n_leaves)), trees)
    shared = spark.sparkContext.broadcast(forest)
    n_queries = queries.count()
    row_blocks = -(-total * trees // (n_leaves * ROWS_PER_TASK))
    query_blocks = max(-(-n_queries // QUERIES_PER_TASK), 1)

    def by_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(1)) if batch.num_rows else None
            for t, tree in enumerate(shared.value if batch.num_rows else []):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(batch.num_rows, t, np.int32)), pa.array(leaf_of(tree, points)), *batch.columns],
                    ["tree", "leaf", "vec_id", "embedding"])

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(1)) if batch.num_rows else []
            for at in range(0, len(points), 256):
                found = [(i, *leaf) for i in range(at, min(at + 256, len(points))) for leaf in leaves_near(shared.value, points[i], visits)]
                i, tree, leaf = np.array(found, np.int32).T
                part = batch.take(pa.array(i))
                yield pa.RecordBatch.from_arrays([pa.array(tree), pa.array(leaf), *part.columns], ["tree", "leaf", "search_id", "embedding"])

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            searched = right["search_id"].to_numpy()
            for i, ids, scores in nearest(_matrix(left["embedding"]), left["vec_id"].to_numpy(), _matrix(right["embedding"]), k + 1):
                found.append((np.full(len(ids), searched[i]), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("search_id", "vec_id", "score"), columns)))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    own = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    indexed = (rows.mapInArrow(by_leaf, "tree int, leaf int, vec_id long, embedding array<double>")
               .withColumn("p", own("vec_id", row_blocks)).withColumn("q", every(query_blocks)))
    sought = (queries.select("search_id", "embedding").mapInArrow(routed, "tree int, leaf int, search_id long, embedding array<double>")
              .withColumn("q", own("search_id", query_blocks)).withColumn("p", every(row_blocks)))
    keys = ["tree", "leaf", "p", "q"]
    pairs = indexed.groupBy(*keys).cogroup(sought.groupBy(*keys)).applyInArrow(compared, "search_id long, vec_id long, score double")
    # One row more than asked for, since each query's own row goes in the end.
    best = Window.partitionBy("search_id").orderBy("score", "vec_id")
    found = stored(pairs.distinct().withColumn("at", F.row_number().over(best)).where(F.col("at") <= k + 1), "found")
    same = asked.select("vec_id", "embedding").distinct().join(queries, "embedding").select(F.col("vec_id").alias("query_id"), "search_id")
    last = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (same.join(found, "search_id").where(F.col("query_id") != F.col("vec_id"))
            .withColumn("rank", F.row_number().over(last)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
