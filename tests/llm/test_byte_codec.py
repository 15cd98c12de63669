"""Byte-level BPE ids compared with the tiktoken library's."""

import os
import random

import tiktoken

from planforge.llm import bpe_text, byte_codec, worker_memory

# Made-up texts, odd ones among them.
ODD = [None, "", " ", "a  b   c \n d", "x<|endoftext|>y", "L'été 1989!! we'll", "word " * 4000, "z" * 3000, "\x00\x1c \x85 q", "日本語" * 500, "😀 ́"]


def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def library():
    ranks = {token: rank for rank, token in enumerate(byte_codec.read_ranks(ranks_path()))}
    return tiktoken.Encoding("own", pat_str=bpe_text.WORDS, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_librarys_and_decode(spark):
    rng = random.Random(4)
    parts = [" ", "  ", "\n", "a", "the", " the", "é", "日本", "12", "!", "'s", "<s>", "😀", "zzzz", "q" * 60]
    rows = ODD + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 15))) for _ in range(500)] + ["twice", "twice"]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(rows)], "doc_id long, text string, token_ids string, decoded int")
    encoded = byte_codec.encode(docs, ranks_path())
    assert encoded.columns == ["doc_id", "text", "decoded", "token_ids"]
    own, found = library(), byte_codec.decode(encoded, ranks_path()).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.token_ids == own.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert byte_codec.decode(byte_codec.encode(docs.limit(0), ranks_path()), ranks_path()).count() == 0


def test_null_ids_decode_to_null(spark):
    rows = spark.createDataFrame([(None,), ([],), ([0, 0],)], "token_ids array<int>")
    assert [r.decoded for r in byte_codec.decode(rows, ranks_path()).collect()] == [None, b"", b"!!"]


def test_every_key_has_its_own_number():
    for n in (0, 1, 2, 7, 5000):
        keys = [f"key {i}".encode() for i in range(n)]
        assert sorted(byte_codec.PerfectHash(keys)(keys).tolist()) == list(range(n))


def test_remembered_words_are_bounded_by_bytes():
    memory = worker_memory.WordMemory(limit=1_000_000)
    for start in range(0, 100, 10):
        memory.make_room()
        assert memory.bytes <= 1_000_000
        memory.remember([f"{i}" * 20_000 for i in range(start, start + 10)], [b"x"] * 10)
    assert len(memory) < 60


def test_the_first_words_stay_remembered():
    memory = worker_memory.WordMemory(limit=100_000, beside=800)
    memory.remember(map(str, range(200)), [b""] * 200)
    memory.make_room()
    assert list(memory) == [str(i) for i in range(len(memory))] and 40 < len(memory) < 60
    assert 0 < memory.bytes <= 50_000


def test_other_work_frees_the_kept_tool():
    first = worker_memory.keep_tool(list, "ab")
    worker_memory.release_tool(but=list)
    assert worker_memory.keep_tool(list, "ab") is first
    worker_memory.release_tool()
    assert worker_memory.keep_tool(list, "ab") is not first


def test_a_worker_keeps_one_tool():
    first = worker_memory.keep_tool(list, "ab")
    assert worker_memory.keep_tool(list, "ab") is first
    assert worker_memory.keep_tool(tuple, "ab") == ("a", "b")
    assert worker_memory.keep_tool(list, "ab") is not first
