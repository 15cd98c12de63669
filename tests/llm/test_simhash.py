import random

import xxhash

from planforge.llm import simhash
from planforge.operators.components import connected_components


def plain_fingerprint(text: str | None, k: int) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    first = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if linked(a, b) and first[a] != first[b]:
                old, new = max(first[a], first[b]), min(first[a], first[b])
                first = {n: new if f == old else f for n, f in first.items()}
    return first


def test_fingerprints_follow_their_definition(spark):
    # Made-up texts, odd ones among them.
    texts = [None, "", " \n", "one", "One  two\tTHREE", "É é ß a b c d", "x" * 5000, "a b c d " * 3000, "\x1c a\xa0b", "w " * 9]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    for row in simhash.fingerprints(docs, 4).collect():
        assert row.fingerprint % (1 << 64) == plain_fingerprint(texts[row.doc_id], 4)


def near_values(count):
    rng = random.Random(5)
    values = {0}
    while len(values) < count:
        base = rng.choice([*values]) if rng.random() < 0.7 else rng.getrandbits(64)
        for _ in range(rng.randint(0, 7)):
            base ^= 1 << rng.randrange(64)
        values.add(base)
    return sorted(v - (v >> 63 << 64) for v in values)


def check_links(spark, max_bits, tree_size):
    values = near_values(300)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), max_bits, tree_size)
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = components(values, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= max_bits)
    assert {v: found.get(v, v) for v in values} == expected


def test_trees_link_all_near_fingerprints(spark):
    check_links(spark, 4, 1000)


def test_overfull_buckets_link_all_near_fingerprints(spark):
    check_links(spark, 3, 3)
    check_links(spark, 4, 1)


def test_every_row_gets_the_smallest_id_of_its_group(spark):
    # Made-up texts: copies, a repeated row, texts without words, a row without id.
    rows = [(5, "a b c d e f"), (3, "A b  c d e f"), (3, "A b  c d e f"), (9, None), (8, "\n"), (None, ""), (1, "other words stand in this one")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component_id int")
    found = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs, 4, 4).collect())
    assert found == [(0, 8), (1, 1), (3, 3), (3, 3), (5, 3), (8, 8), (9, 8)]
    assert simhash.near_duplicates(docs.limit(0), 4, 4).count() == 0


def test_long_chains_reach_their_smallest_node(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "src long, dst long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100}
