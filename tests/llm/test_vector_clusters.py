"""Clusters against plain k-means in Python's whole numbers."""

import hashlib
import random

import numpy as np
import pytest

from riskframe.llm import vector_clusters


def plain_clusters(rows, k, rounds, dimensions, seed="3"):
    kept = []
    for i, v in rows:
        if v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v):
            kept.append((i, [int(np.floor(float(x) * 1024)) for x in v]))
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    places = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(places))

    for _ in range(rounds):
        near = [nearest(v)[1] for _, v in kept]
        for j in range(len(places)):
            own = [v for (_, v), n in zip(kept, near) if n == j]
            if own:
                places[j] = [sum(column) // len(own) for column in zip(*own)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = {j: sum(d for _, d, n in found if n == j) for j in range(len(places))}
    return sorted((i, j, d, inertia[j], sum(inertia.values()), places[j]) for i, d, j in found)


def clustered(spark, rows, **options):
    found = vector_clusters.cluster(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), **options)
    return sorted(tuple(row) for row in found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid").collect())


@pytest.mark.parametrize("k", [1, 2, 8])
def test_clusters_equal_plain_k_means(spark, k):
    rng = random.Random(k)
    centres = [[rng.gauss(0, 1) for _ in range(4)] for _ in range(6)]
    rows = [(i, [float(np.float32(c + rng.gauss(0, 0.4))) for c in rng.choice(centres)]) for i in range(400)]
    # Coarse values make ties; some rows repeat, others can't be used.
    rows += [(1000 + i, [float(rng.randint(-1, 1)) for _ in range(4)]) for i in range(150)]
    rows += [rows[0], rows[7], (2001, None), (2002, []), (2003, [1.0] * 5), (2004, [0.0, None, 0.0, 0.0]), (2005, [0.0, float("nan"), 0.0, 0.0])]
    rows += [(2006, [float("inf"), 0.0, 0.0, 0.0]), (2007, [0.0] * 4), (2008, [-0.0] * 4)]
    assert clustered(spark, rows, k=k, rounds=6, dimensions=4) == plain_clusters(rows, k, 6, 4)


def test_few_vectors_and_none(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [5.0, 5.0])]
    assert clustered(spark, rows, k=8, rounds=3, dimensions=2) == plain_clusters(rows, 8, 3, 2)
    assert clustered(spark, [(1, None)], dimensions=2) == []
    assert clustered(spark, [], dimensions=2) == []
