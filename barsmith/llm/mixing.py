"""Interleave sources by Pfair scheduling, so that any stretch of the mix keeps the target weights.

The documents of a source are numbered in pseudo-random order and cut into
blocks. A source with weight w releases its block i at slot floor(i / w) and
must place it before slot ceil((i + 1) / w). Earliest deadline first meets every
window if the weights add up to one, so after any number of slots each source is
less than one block away from its share.

Weights are whole tickets of a common period, so the schedule repeats after one
period; it is made once, for that period, and its size does not depend on the
number of documents. When a source runs out, its slots stay empty and the
others go on in their order. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.sources.sinks import stored


def ticketed(sizes: DataFrame, weights: dict[str, float] | None, flattening: float, period: int) -> DataFrame:
    """(source, n, tickets) per source: each has at least one ticket, and together about ``period``."""
    if weights is None:
        weight = F.pow(F.col("n").cast("double"), flattening)
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None)
        weight = F.coalesce(F.try_element_at(named, F.coalesce("source", F.lit(""))).cast("double"), F.lit(0.0))
    weighed = sizes.select("source", "n", weight.alias("w"))
    total = weighed.agg(F.sum("w").alias("w"), F.count(F.lit(1)).alias("n")).first()
    slots = max(period, 4 * total["n"])
    return weighed.select("source", "n", F.greatest(F.round(F.col("w") / (total["w"] or 1.0) * slots), F.lit(1)).cast("int").alias("tickets"))


def schedule(tickets: DataFrame) -> DataFrame:
    """(source, nth, slot) for one period: earliest deadline first over the released blocks."""
    period = F.aggregate("all", F.lit(0), lambda total, s: total + s["tickets"])

    def due(done: Column, t: Column) -> Column:
        open_blocks = F.transform(F.col("all"), lambda s, i: F.when(
            F.floor(F.get(done, i) * F.col("period") / s["tickets"]) <= t,
            F.struct(F.ceil((F.get(done, i) + 1) * F.col("period") / s["tickets"]).alias("deadline"), i.alias("i"))))
        return F.array_min(F.filter(open_blocks, lambda x: x.isNotNull()))["i"]

    def place(acc: Column, t: Column) -> Column:
        return F.transform(F.array(due(acc["done"], t)), lambda i: F.struct(
            F.transform(acc["done"], lambda n, j: F.when(i == j, n + 1).otherwise(n)).alias("done"),
            F.concat(acc["placed"], F.array(F.struct(i.alias("i"), F.get(acc["done"], i).alias("nth"), t.alias("slot")))).alias("placed")))[0]

    start = F.struct(F.transform("all", lambda s: F.lit(0)).alias("done"),
                     F.array().cast("array<struct<i:int,nth:int,slot:int>>").alias("placed"))
    one = tickets.agg(F.sort_array(F.collect_list(F.struct("source", "tickets"))).alias("all")).where(F.size("all") > 0)
    made = one.withColumn("period", period).select("all", F.explode(F.aggregate(
        F.sequence(F.lit(0), F.col("period") - 1), start, place, lambda acc: acc["placed"])).alias("p"))
    return made.select(F.get("all", F.col("p.i"))["source"].alias("source"), F.col("p.nth").alias("nth"), F.col("p.slot").alias("slot"))


def numbered(docs: DataFrame, sizes: DataFrame, total: int, seed: int) -> DataFrame:
    """``docs`` (row, source) with ``position``: 0, 1, ... within each source, in pseudo-random order.

    A source is cut into buckets of about sqrt(total) rows, so neither the rows of
    a bucket nor the buckets of a source grow beyond that, however large the source.
    """
    width = max(int(total ** 0.5), 1)
    order = F.coalesce(F.col("row.doc_id").cast("long"), F.lit(0))
    dealt = (docs.alias("d").join(sizes.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
             .select("d.row", "d.source", "s.tickets", F.xxhash64(order, F.lit(seed)).alias("mixed"), "s.n")
             .withColumn("bucket", F.pmod("mixed", F.ceil(F.col("n") / width))))
    counts = dealt.groupBy("source", "bucket").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(counts.select("source", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start")), "bucket-starts")
    within = Window.partitionBy("source", "bucket").orderBy(F.xxhash64("mixed"), order)
    placed = dealt.withColumn("nth", F.row_number().over(within) - 1)
    return (placed.alias("p").join(starts.alias("b"), F.col("p.source").eqNullSafe(F.col("b.source"))
                                   & (F.col("p.bucket") == F.col("b.bucket")))
            .select("p.row", "p.source", "p.tickets", (F.col("start") + F.col("p.nth")).alias("position")))


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, flattening: float = 0.5, block_rows: int = 16,
          period: int = 1000, seed: int = 17) -> DataFrame:
    """Every row of ``docs`` with its place in the mix; sort by (slot, place) to lay the mix out.

    ``weights`` are target shares by source; without them a source weighs its row
    count to the power ``flattening`` (0.5: large sources are toned down). Shares are
    rounded to whole tickets of about ``period``, at least one for each source, so a
    source without a weight still comes, rarely.

    Returns row (the input row, whatever its column names), source, share, block,
    release, deadline, slot (release <= slot < deadline) and place (row within the
    block). Rows without source form a source of their own; rows with equal doc_id
    keep a place each, in any order; an empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("source").cast("string").alias("source"))
    sizes = stored(rows.groupBy("source").agg(F.count(F.lit(1)).alias("n")), "source-sizes")
    tickets = stored(ticketed(sizes, weights, flattening, period), "tickets")
    sums = tickets.agg(F.sum("n").alias("n"), F.sum("tickets").alias("period")).first()
    total, length = sums["n"] or 0, sums["period"] or 1
    slots = stored(schedule(tickets), "schedule")
    blocks = (numbered(rows, tickets, total, seed)
              .withColumn("block", F.floor(F.col("position") / block_rows))
              .withColumn("place", F.pmod("position", F.lit(block_rows)))
              .withColumn("nth", F.pmod("block", F.col("tickets"))))
    each = F.lit(length) / F.col("tickets")
    return (blocks.alias("b").join(slots.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source")) & (F.col("b.nth") == F.col("s.nth")))
            .select("row", "b.source", (1 / each).alias("share"), "block",
                    F.floor(F.col("block") * length / F.col("tickets")).alias("release"),
                    F.ceil((F.col("block") + 1) * length / F.col("tickets")).alias("deadline"),
                    (F.floor(F.col("block") / F.col("tickets")) * length + F.col("slot")).alias("slot"), "place"))
