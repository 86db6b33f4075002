"""Connected components of a link table by repeated contraction.

In each pass every node points to the neighbour (or itself) with the lowest
pseudo-random rank, and the links are redrawn between the nodes pointed to. A
constant share of the nodes vanishes per pass in expectation, long chains
included, so the number of passes grows with the logarithm of the node count.
Only aggregates and equi-joins over stored tables are used: hubs are
pre-aggregated map-side, and their joins can be split at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.sources.sinks import stored


def _rank(node: str, seed: Column) -> Column:
    return F.struct(F.xxhash64(node, seed).alias("r"), F.col(node).alias("n"))


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, root) per node of ``links`` (a, b: long); nodes are connected iff roots are equal.

    Repeated links, links in both directions and self-links are fine; rows with a null end are ignored.
    """
    edges = stored(links.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "links")
    passes = []
    while not edges.isEmpty():
        seed = F.lit(len(passes))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(_rank("b", seed)).alias("low"))
        step = stored(lowest.select(F.col("a").alias("node"), F.least("low", _rank("a", seed))["n"].alias("root")), "pointers")
        passes.append(step)
        edges = stored(
            edges.join(step.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
            .where(F.col("ra") != F.col("rb"))
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "links")
    if not passes:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    # Later pointers know only the nodes that were still linked; the others stay where they are.
    found = passes[0]
    for step in passes[1:]:
        nxt = step.select(F.col("node").alias("root"), F.col("root").alias("_next"))
        found = found.join(nxt, "root", "left").select("node", F.coalesce("_next", "root").alias("root"))
    return stored(found, "components")
