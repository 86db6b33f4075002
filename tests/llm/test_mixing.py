"""The mix keeps every row and strays by less than one block from the target shares."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from barsmith.llm import mixing


def check_mix(rows, block_rows):
    assert all(r.release <= r.slot < r.deadline for r in rows)
    slots = defaultdict(set)
    for r in rows:
        slots[r.slot].add((r.source, r.block))
    assert all(len(b) == 1 for b in slots.values()), "a slot holds one block"
    share, last = {r.source: r.share for r in rows}, {}
    for r in rows:
        last[r.source] = max(last.get(r.source, 0), r.slot)
    done = Counter()
    for slot in range(max(slots, default=-1) + 1):
        for source, _ in slots.get(slot, ()):
            done[source] += 1
        for source, w in share.items():
            if slot <= last[source]:
                assert abs(done[source] - w * (slot + 1)) < 1 - 1e-9 or abs(done[source] - w * (slot + 1)) < 1
    places = defaultdict(list)
    for r in rows:
        places[r.source].append(r.block * block_rows + r.place)
    assert all(sorted(p) == list(range(len(p))) for p in places.values()), "every row has a place of its own"


def test_shares_hold_for_uneven_sources(spark):
    sizes = {"big": 3000, "mid": 500, "small": 40, None: 90, "": 7, "one": 1}
    rows = [(i, s) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    for weights, flattening in ((None, 0.5), (None, 1.0), ({"big": 0.2, "small": 0.7, "mid": 0.1}, 0.5)):
        out = mixing.mixed(docs, weights, flattening, block_rows=4, period=100).collect()
        assert Counter((r.row.doc_id, r.row.source) for r in out) == Counter(rows)
        check_mix(out, 4)
    assert {r.source: round(r.share, 1) for r in out}["small"] == 0.7


def test_repeated_rows_clashing_names_and_nothing(spark):
    docs = spark.createDataFrame([(1, "a", 5)] * 9 + [(None, "a", 6), (None, None, 7)], "doc_id long, source string, slot int")
    out = mixing.mixed(docs, block_rows=2).select("*", F.col("row.slot").alias("own")).collect()
    assert Counter(r.own for r in out) == {5: 9, 6: 1, 7: 1}
    check_mix(out, 2)
    assert mixing.mixed(docs.limit(0)).count() == 0
