"""SimHash groups against a brute-force fingerprint, all-pairs Hamming links and union-find."""

import random
import re

import numpy as np
import xxhash

from barsmith.llm import simhash
from barsmith.llm.components import connected_components


def plain_fingerprint(text, n=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    parts = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(links, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[find(a)] = find(b)
    return {n: find(n) for n in nodes}


def same_partition(got, expected):
    pairs = {(got[n], expected[n]) for n in expected}
    return len(pairs) == len(set(got.values())) == len(set(expected.values()))


def test_documents_equal_brute_force(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    # Texts made up for the test: null, empty, short and with characters that only look like white space.
    odd = [(10**6, None), (10**6 + 1, ""), (10**6 + 2, " \n"), (10**6 + 3, "One"), (10**6 + 4, "one TWO"),
           (10**6 + 5, "É a B\x1cc D"), (None, "no id at all"), (None, "No ID at all")]
    rows = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    texts = [tuple(r) for r in rows.collect()]
    got = simhash.near_duplicates(rows).collect()
    assert len(got) == len(texts)
    prints = {d: plain_fingerprint(t) for d, t in texts if d is not None}
    assert {r.doc_id: r.fingerprint for r in got if r.doc_id is not None} == {d: f"{v:016x}" for d, v in prints.items()}
    ids, values = list(prints), np.array(list(prints.values()), np.uint64)
    links = [(ids[i], ids[j]) for i in range(len(ids))
             for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 3) if j > i]
    roots = plain_components(links, ids)
    least = {}
    for d, r in roots.items():
        least[r] = min(d, least.get(r, d))
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == {d: least[r] for d, r in roots.items()}
    assert {r.component_id for r in got if r.doc_id is None} == {None}


def test_links_connect_every_close_pair_in_crowded_keys(spark, monkeypatch):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(300)}
    for centre in list(values)[:3]:  # crowds around a few centres, and chains leading away from them
        for _ in range(400):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
        step = centre
        for _ in range(60):
            step ^= sum(1 << b for b in rng.sample(range(64), 3))
            values.add(step)
    monkeypatch.setattr(simhash, "BLOCK", 40)
    ring = np.array(sorted(values), np.uint64)
    frame = spark.createDataFrame([(int(v),) for v in ring.view(np.int64)], "fingerprint long")
    for bits in (1, 3, 5):
        got = {(r.a & (2**64 - 1), r.b & (2**64 - 1)) for r in simhash.near_links(frame, bits).collect()}
        assert all((a ^ b).bit_count() <= bits for a, b in got)
        exact = [(int(ring[i]), int(ring[j])) for i in range(len(ring))
                 for j in np.flatnonzero(np.bitwise_count(ring ^ ring[i]) <= bits) if j > i]
        nodes = [int(v) for v in ring]
        assert same_partition(plain_components(got, nodes), plain_components(exact, nodes))


def test_components_of_chains_stars_and_nothing(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + i) for i in range(1, 300)]
    links = chain + star + [(5, 5), (1, 0), (7000, 7001), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert same_partition(got, plain_components(real, {x for e in real for x in e}))
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, fingerprint int, component_id string")
    assert simhash.near_duplicates(docs).count() == 0
