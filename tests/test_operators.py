"""Operators against brute-force versions on small inputs the tests build."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamecat.operators.components import connected_components
from gamecat.operators.dedup import latest_per_key
from gamecat.operators.ranking import with_global_position
from gamecat.operators.similarity import jaccard_links
from gamecat.operators.sketches import approx_distinct, frequent_items


def union_find_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(0, 60)]  # a long chain
    edges += [(100, j) for j in range(101, 160)]  # a hub
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(250)]  # random, with self loops
    edges += [(5, 5), (170, 170)]
    nodes = sorted({x for e in edges for x in e} | {500, 501})
    e_df = spark.createDataFrame(edges, "src long, dst long").repartition(7)
    n_df = spark.createDataFrame([(n,) for n in nodes], "id long")
    got = {r.id: r.component for r in connected_components(e_df, n_df).collect()}
    assert got == union_find_components(nodes, edges)


def test_components_of_strings_use_code_point_order(spark):
    edges = [("b", "é"), ("é", "a"), ("Z", "z"), ("\U0001F600", "ｘ")]
    e_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in connected_components(e_df).collect()}
    assert got == {"a": "a", "b": "a", "é": "a", "Z": "Z", "z": "Z", "\U0001F600": "ｘ", "ｘ": "ｘ"}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_jaccard_links_find_every_similar_pair(spark):
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(60)]
    base = [set(rng.sample(vocab, rng.randrange(10, 30))) for _ in range(25)]
    sets = []
    for i, s in enumerate(base):
        sets.append((i * 10, sorted(s)))
        v = set(s)
        if rng.random() < 0.7:
            v.discard(next(iter(v)))  # a near copy
        sets.append((i * 10 + 1, sorted(v)))
        sets.append((i * 10 + 2, sorted(s)))  # an exact copy
    df = spark.createDataFrame(sets, "id long, words array<string>").repartition(5)
    links = [(r.src, r.dst) for r in jaccard_links(df).collect()]
    by_id = {i: set(w) for i, w in sets}
    truth = {(a, b) for a in by_id for b in by_id if a < b and jaccard(by_id[a], by_id[b]) >= 0.9}
    for a, b in links:
        assert jaccard(by_id[a], by_id[b]) >= 0.9
    ids = [i for i, _ in sets]
    assert union_find_components(ids, links) == union_find_components(ids, truth)


def test_global_positions_are_dense_and_ordered(spark):
    rng = random.Random(9)
    rows = [(i, rng.randrange(0, 20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "row_no long, recs int").repartition(9)
    got = with_global_position(df, [F.col("recs").desc(), F.col("row_no").desc()], "pos")
    expected = sorted(rows, key=lambda r: (-r[1], -r[0]))
    assert [(r.row_no, r.recs) for r in got.orderBy("pos").collect()] == expected
    assert sorted(r.pos for r in got.collect()) == list(range(1, 3001))


def test_latest_per_key_is_idempotent_and_ignores_partitioning(spark):
    rows = [(i, ["x", "y", None, "X"][i % 4]) for i in range(200)]
    df = spark.createDataFrame(rows, "row_no long, title string")
    once = latest_per_key(df.repartition(6), ["title"], [F.col("row_no").desc()])
    twice = latest_per_key(once.repartition(3), ["title"], [F.col("row_no").desc()])
    expect = {("x", 196), ("y", 197), (None, 198), ("X", 199)}
    assert {(r.title, r.row_no) for r in once.collect()} == expect
    assert {(r.title, r.row_no) for r in twice.collect()} == expect


def test_frequent_items_bound(spark):
    rng = random.Random(1)
    items = [f"w{min(int(rng.paretovariate(1.1)), 5000)}" for _ in range(40000)]
    df = spark.createDataFrame([(w,) for w in items], "word string").repartition(8)
    k, capacity = 10, 1024
    est = {r.item: r.est for r in frequent_items(df, "word", k, capacity).collect()}
    truth = Counter(items)
    slack = 3.5 * len(items) / capacity
    assert len(est) == k
    assert all(abs(n - truth[w]) <= slack for w, n in est.items())
    last = sorted(truth.values(), reverse=True)[k - 1]
    assert {w for w, n in truth.items() if n > last + 2 * slack} <= set(est)
    assert frequent_items(df.limit(0), "word").count() == 0


def test_approx_distinct_within_five_percent(spark):
    rows = [(f"t{i % 7000}",) for i in range(20000)] + [(None,)]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("t", T.StringType())])).repartition(6)
    est = df.agg(approx_distinct(F.col("t")).alias("n")).first().n
    assert abs(est - 7001) <= 0.05 * 7001


def test_large_near_copy_cluster_links_into_one_component(spark):
    base = [f"w{i}" for i in range(60)]
    sets = [(0, base)] + [(i, [w for j, w in enumerate(base) if j != i % 60]) for i in range(1, 240)]
    sets += [(1000 + i, [f"u{i}_{j}" for j in range(12)]) for i in range(20)]  # unrelated sets
    df = spark.createDataFrame(sets, "id long, words array<string>").repartition(6)
    links = [(r.src, r.dst) for r in jaccard_links(df).collect()]
    by_id = {i: set(w) for i, w in sets}
    truth = {(a, b) for a in by_id for b in by_id if a < b and jaccard(by_id[a], by_id[b]) >= 0.9}
    ids = [i for i, _ in sets]
    assert union_find_components(ids, links) == union_find_components(ids, truth)
    # The cluster is connected through pivots: far fewer links than similar pairs.
    assert len(links) < len(truth) / 10


def test_jaccard_links_at_a_lower_threshold(spark):
    rng = random.Random(11)
    vocab = [f"v{i}" for i in range(40)]
    sets = [(i, sorted(set(rng.sample(vocab, rng.randrange(10, 25))))) for i in range(120)]
    df = spark.createDataFrame(sets, "id long, words array<string>").repartition(4)
    links = [(r.src, r.dst) for r in jaccard_links(df, threshold_num=1, threshold_den=2).collect()]
    by_id = {i: set(w) for i, w in sets}
    truth = {(a, b) for a in by_id for b in by_id if a < b and jaccard(by_id[a], by_id[b]) >= 0.5}
    assert all(jaccard(by_id[a], by_id[b]) >= 0.5 for a, b in links)
    ids = [i for i, _ in sets]
    assert union_find_components(ids, links) == union_find_components(ids, truth)


def test_predecessors_cross_blocks_and_gaps(spark):
    from gamecat.operators.sequence import with_predecessor

    numbers = [-7, -1, 0, 3, 4, 29, 30, 95]
    df = spark.createDataFrame([(n, f"v{n}" if n != 4 else None) for n in numbers], "n long, v string").repartition(3)
    got = {x.n: (x.prev_n, x.prev_v) for x in with_predecessor(df, "n", ["n", "v"], block=10).collect()}
    before = [(None, None), *((n, f"v{n}" if n != 4 else None) for n in numbers)]
    assert got == dict(zip(numbers, before))
    assert with_predecessor(df.limit(0), "n", ["n", "v"]).count() == 0
