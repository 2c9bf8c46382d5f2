import hashlib
import random

import numpy as np
import pytest

from pricefold.llm import clustering
from pricefold.llm.clustering import cluster_vectors, encode_block


def plain_clusters(rows, k, rounds, salt="1:"):
    """The same clusters by loops over whole numbers."""
    starts = sorted((hashlib.sha256(f"{salt}{i}".encode()).hexdigest(), v) for i, v in rows if i is not None)[:k]
    centroids = [list(v) for _, v in starts]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in rows:
            members.setdefault(nearest(v)[1], []).append(v)
        for n, own in members.items():
            centroids[n] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = [(i, *nearest(v)[::-1]) for i, v in rows]
    inertia = {n: sum(d for _, c, d in found if c == n) for n in range(len(centroids))}
    return [(i, n, d, inertia[n], sum(inertia.values()), centroids[n]) for i, n, d in found]


def test_clusters_equal_those_of_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(clustering, "CHUNK_ROWS", 50)
    rng = random.Random(3)
    rows = [(i, [rng.choice([-40, -1, 0, 3, 90]) + rng.randint(-2, 2) for _ in range(5)]) for i in range(400)]
    rows += [rows[0]] * 130 + [(None, [1, 2, 3, 4, 5]), (900, [5_000_000] * 5)]  # repeated, without an id, far away
    odd = [(901, None), (902, [1, 2]), (903, [1, 2, None, 4, 5]), (904, [])]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows + odd], "id long, vector array<long>, cluster string").repartition(3)
    for k, rounds in ((7, 3), (1, 1), (4, 0)):
        got = [tuple(r) for r in cluster_vectors(table, 5, k, rounds).collect()]
        assert sorted(got, key=repr) == sorted(plain_clusters(rows, k, rounds), key=repr)
    few = cluster_vectors(table.where("id < 3"), 5, 500, 2)  # fewer vectors than clusters
    assert {r.distance for r in few.collect()} == {0}
    assert cluster_vectors(table.limit(0), 5, 3, 3).count() == 0


def test_too_large_components_are_refused(spark):
    table = spark.createDataFrame([(1, [2**40, 0]), (2, [0, 0])], "id long, vector array<long>")
    with pytest.raises(Exception, match="too large for exact distances"):
        cluster_vectors(table, 2, 2, 1).collect()


def test_dictionaries_lose_nothing():
    rows = np.random.default_rng(1).integers(-3, 4, (500, 3))
    entries, codes = encode_block(rows)
    assert np.array_equal(entries[codes], rows) and len(entries) == len({tuple(r) for r in rows.tolist()})
