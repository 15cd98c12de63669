import math

import numpy as np

from planforge.llm import vector_links

SCHEMA = "vec_id long, embedding array<float>, component_id string"


def expected(rows, min_cosine):
    def cosine(a, b):
        if a is None or b is None or len(a) != len(b) or not all(x is not None and math.isfinite(x) for x in [*a, *b]):
            return -1
        a, b = np.float32(a).astype(float), np.float32(b).astype(float)
        return float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)) if a.any() and b.any() else -1

    near = {(i, j) for i, a in rows for j, b in rows if i != j and cosine(a, b) >= min_cosine}
    first = {i: i for i, _ in rows}
    for _ in rows:
        for i, j in near:
            first[i] = min(first[i], first[j])
    return {i: (sum(a == i for a, _ in near), first[i], first[i] == i) for i, _ in rows}


def found(spark, rows, min_cosine=0.9):
    vectors = spark.createDataFrame([(i, v, "clash") for i, v in rows], SCHEMA)
    return {r[0]: tuple(r)[1:] for r in vector_links.link_vectors(vectors, min_cosine).collect()}


def made_up(n, dims, seed):
    rng = np.random.default_rng(seed)
    rows = [rng.standard_normal(dims)]
    while len(rows) < n:
        near = rng.random() < 0.6
        rows.append(rows[rng.integers(len(rows))] + 0.45 * rng.standard_normal(dims) if near else rng.standard_normal(dims))
    return [(i * 3, [float(x) for x in v]) for i, v in enumerate(rows)]


def test_links_equal_those_of_all_pairs(spark):
    rows = made_up(250, 24, 1)
    copies = [(1000 + i, rows[7][1]) for i in range(5)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [None] + [1.0] * 23), (2003, [float("nan")] * 24), (2004, []), (2005, [2.0]), (2006, [3.0]), (2007, [-1e-30])]
    assert found(spark, rows + copies + odd) == expected(rows + copies + odd, 0.9)


def test_crowded_caps_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", 10)
    rows = made_up(120, 8, 2)
    assert found(spark, rows) == expected(rows, 0.9)


def test_links_of_vectors_that_differ_in_one_half_only(spark):
    rng = np.random.default_rng(3)
    strong, weak = rng.standard_normal((2, 600, 32))
    weak *= 0.2 * np.linalg.norm(strong, axis=1, keepdims=True) / np.linalg.norm(weak, axis=1, keepdims=True)
    for halves in ([strong, weak], [weak, strong]):
        other = [-h if h is weak else h for h in halves]
        vectors = np.vstack([np.hstack(halves), np.hstack(other)]).astype(np.float32).astype(float)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
        assert links.min() == 1
        assert {i: n for i, (n, _, _) in found(spark, list(enumerate(vectors.tolist()))).items()} == dict(enumerate(links))


def test_no_vectors(spark):
    assert found(spark, []) == {}


def test_vectors_without_an_id_count(spark):
    rows = [(None, [1.0, 0.0]), (5, [1.0, 0.1]), (None, [0.0, 1.0]), (None, [0.0, 1.0]), (None, None), (7, [-1.0, -1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = sorted((tuple(r) for r in vector_links.link_vectors(vectors, 0.9).collect()), key=str)
    assert found == sorted([(None, 1, 5, False), (5, 1, 5, True), (None, 1, None, True), (None, 1, None, True), (None, 0, None, True), (7, 0, 7, True)], key=str)
