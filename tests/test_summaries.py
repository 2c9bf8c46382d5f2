"""Sketches, components and similarity joins against brute force."""

import random
from pricefold.operators import graphs, similarity, sketches


def test_heavy_hitters_bounds(spark):
    rng = random.Random(3)
    # Made-up codes: a few heavy ones and a long tail.
    values = ["hot"] * 3000 + ["warm"] * 150 + ["edge"] * 95 + [f"c{rng.randint(0, 4000)}" for _ in range(6755)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "item_code string").repartition(7)
    got = {r.item_code: r.est_share for r in sketches.heavy_hitters(df, "item_code").collect()}
    n = len(values)
    exact = {v: values.count(v) / n for v in set(values)}
    for v, share in exact.items():
        if share >= 0.01:
            assert v in got
    for v, est in got.items():
        assert exact[v] >= 0.009 and abs(est - exact[v]) <= 0.001


def test_approx_distinct_within_two_percent(spark):
    rows = [(f"chain{c}", f"item{i}") for c in range(3) for i in range(1000 * (c + 1)) for _ in range(2)]
    df = spark.createDataFrame(rows, "chain_id string, item_code string")
    for r in sketches.approx_distinct(df, "chain_id", "item_code").collect():
        exact = 1000 * (int(r.chain_id[-1]) + 1)
        assert abs(r.approx_items - exact) <= 0.02 * exact


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(f"n{rng.randint(0, 300):03d}", f"n{rng.randint(0, 300):03d}") for _ in range(250)]
    # A long chain needs many propagation steps.
    edges += [(f"x{i:03d}", f"x{i + 1:03d}") for i in range(120)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in graphs.connected_components(df).collect()}
    want = union_find(edges)
    assert got == {k: v for k, v in want.items()}


def test_grouped_members_through_shared_carriers(spark):
    rows = [("a", "1", "x"), ("b", "1", "x"), ("b", "2", "y"), ("c", "2", "y"), ("d", "3", "z")]
    df = spark.createDataFrame(rows, "code string, chain string, item string")
    got = {r.code: (r.group_member, r.group_size) for r in graphs.grouped_members(df, "code", ["chain", "item"]).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1)}


def grams(s):
    return {s} if len(s) < 3 else {s[i:i + 3] for i in range(len(s) - 2)}
