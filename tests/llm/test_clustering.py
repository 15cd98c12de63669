"""K-means by bounds compared with plain k-means over Python integers."""

import hashlib
import math

import numpy as np

from planforge.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def expected(rows, clusters, rounds, dims):
    points = {}
    for i, v in rows:
        if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v):
            points[i] = [math.floor(1024 * float(np.float32(x))) for x in v]
    centroids = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def assigned():
        return {i: min((distance(p, c), n) for n, c in enumerate(centroids)) for i, p in points.items()}

    for _ in range(rounds):
        found = assigned()
        for n in range(len(centroids)):
            own = [points[i] for i, (_, cluster) in found.items() if cluster == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    found = assigned()
    inertia = [sum(d for d, cluster in found.values() if cluster == n) for n in range(len(centroids))]
    return {i: (n, d, centroids[n], inertia[n], sum(inertia)) for i, (d, n) in found.items()}


def test_clusters_equal_those_of_plain_k_means(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + 0.3 * rng.standard_normal(16)).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[3][1]) for i in range(50)] + [(2000, None), (2001, []), (2002, [1.0] * 15), (2003, [None] + [1.0] * 15)]
    rows += [(2004, [float("nan")] * 16), (2005, [float("inf")] * 16), (2006, [0.0] * 16), (2007, [-0.0] * 16)]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(5)
    for rounds in (0, 1, 4):
        found = clustering.cluster_vectors(vectors, clusters=8, rounds=rounds, dims=16).collect()
        assert {r[0]: tuple(r)[1:] for r in found} == expected(rows, 8, rounds, 16)


def test_few_or_no_vectors(spark):
    rows = [(i, [float(i), 0.0]) for i in range(3)]
    found = clustering.cluster_vectors(spark.createDataFrame([(*r, "") for r in rows], SCHEMA), dims=2).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected(rows, 8, 10, 2)
    same = spark.createDataFrame([(None, [1.0, 2.0], ""), (None, [1.0, 2.0], ""), (1, [1e30, 0.0], "")], SCHEMA)
    assert [tuple(r)[:3] for r in clustering.cluster_vectors(same, dims=2).collect()] == [(None, 0, 0)] * 2
    assert clustering.cluster_vectors(same.limit(0), dims=2).count() == 0


def test_bounds_never_exceed_distances():
    points = np.random.default_rng(6).integers(-2000, 2000, (300, 5))
    pivots = clustering.Pivots(points[:4])
    away = np.sqrt(clustering._distances(points, points[:50]).astype(float))
    bounds = pivots.bounds(pivots.distances(points), pivots.distances(points[:50]))
    assert (bounds <= away).all() and (bounds > 0.5 * away).mean() > 0.05
