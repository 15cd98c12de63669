"""Token files and archives read back as they were written."""

import hashlib
import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from planforge.llm import sharding, token_counts, token_files, warc

# Made-up texts, odd ones among them.
TEXTS = [None, "", " ", "a  b   c \n d", "x<|endoftext|>y  <|endoftext|>", "L'été 1989!! ", "word " * 4000, "z" * 3000, "\x00\x1c \x85 q", "日本語 の 文"]


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_files_and_counts(spark, tmp_path):
    rows = [(100 - i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", ""), (100, "again", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)
    library = Tokenizer.from_file(tokenizer())
    parts = token_files.write_token_files(docs, str(tmp_path / "files"), tokenizer(), 2)
    start, expected = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(parts, str(tmp_path / "files")).collect()), key=lambda r: r[1]) == expected
    counted = token_counts.count_tokens(docs, tokenizer())
    assert counted.columns == ["doc_id", "text", "n_tokens"]
    assert sorted(r.n_tokens for r in counted.collect()) == sorted(n - 1 for _, _, n, _ in expected)
    empty = token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer(), 2)
    assert token_files.read_token_files(empty, str(tmp_path / "none")).count() == 0


def test_each_word_is_merged_once_whatever_follows_it(monkeypatch):
    encoder = token_files.TextEncoder(tokenizer())
    merged, ids = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda symbols: merged.append(symbols) or ids(symbols))
    text = "the water water. water, water!\nthe water's été. été"
    library = Tokenizer.from_file(tokenizer())
    assert np.frombuffer(encoder(text), encoder.dtype).tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(merged) == len({*merged})


def test_archives(spark, tmp_path, monkeypatch):
    long = "é" * 700
    pages = [(1, "http://a/\r\nx", long), (2, None, long), (3, "http://b", long), (4, "http://c", "short"), (5, "http://d", "short"), (6, "u", None), (None, "v", "\r\n\r\nWARC/1.1"), (3, "http://b", long)]
    stored = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, payload int")
    manifest = warc.write_archives(stored, str(tmp_path / "a"), "2026-01-01T00:00:00Z", file_bytes=600)
    assert manifest.count() > 1
    found = sorted(map(tuple, warc.read_archives(manifest, str(tmp_path / "a")).collect()), key=str)
    data = [(p, (h or "").encode()) for p, _, h in pages]
    revisit = lambda p, d: len(d) >= 1000 and p != 3
    assert found == sorted([(p, len(d), hashlib.sha1(d).hexdigest(), "revisit" if revisit(p, d) else "response", 3 if revisit(p, d) else None) for p, d in data], key=str)
    monkeypatch.setattr(warc, "SENT_DIGESTS", 0)
    again = warc.write_archives(stored.repartition(2), str(tmp_path / "b"), "2026-01-01T00:00:00Z", file_bytes=600)
    for file in (r.file for r in again.collect()):
        assert (tmp_path / "a" / file).read_bytes() == (tmp_path / "b" / file).read_bytes()


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "t" * (i % 37) if i % 3 else "the same text", 0) for i in range(3000)] + [(None, None, 0), (7, "x", 0), (7, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int")
    found = sharding.shard(docs, 8).toPandas()
    assert len(found) == len(rows)
    assert sorted(found["size"]) == sorted(len(t or "") + 1 for _, t, _ in rows)
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.05 * sizes.min()
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert sharding.shard(docs.limit(0), 8).count() == 0


def test_equal_texts_share_a_shard_beside_a_very_common_one(spark):
    rows = [(i, f"text {i % 4000}") for i in range(20_000)] + [(20_000 + i, "the same text") for i in range(10_000)]
    found = sharding.shard(spark.createDataFrame(rows, "doc_id long, text string"), 8).toPandas()
    assert len(found) == len(rows)
    rare = found[found["doc_id"] < 20_000]
    assert (rare.groupby(rare["doc_id"] % 4000)["shard"].nunique() == 1).all()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.05 * sizes.min()


def test_common_texts_that_fit_a_shard_stay_whole(spark):
    # 30 texts with a fiftieth of the corpus each, and one with a quarter, which fits no shard.
    rows = [f"common text {i:02d}" for i in range(30) for _ in range(200)] + ["the same text!"] * 3000 + [f"rare {i:09d}" for i in range(2000)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    found = sharding.shard(docs, 8).toPandas().sort_values("doc_id")
    assert len(found) == len(rows)
    texts = found.groupby(rows)["shard"].nunique()
    assert set(texts.drop("the same text!")) == {1}
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.05 * sizes.min()
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in found.groupby("shard"))
    assert found["text_crc32"].tolist() == [zlib.crc32(t.encode()) for t in rows]
