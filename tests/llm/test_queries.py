"""The corpus jobs' derived columns on a small made-up folder of tables, against plain Python."""

import hashlib
import os
import zlib

import pytest
from tokenizers import Tokenizer

from planforge.llm import queries
from tests.llm.test_models import WORDS, texts

ITEM = "some question about seven wise owls that sat upon an old wall at noon and waited for rain"


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def documents():
    found = [(t, lang, 0) for lang in ("en", "de") for t in texts(WORDS[lang], 90, lang)]
    found += [(t, "en", 1) for t in texts(WORDS["en"], 60, 3, "idiot moron")]
    found += [(f"the night {ITEM} the people", "en", 0), (ITEM + " the" * 2000, "en", 0), (None, None, 0), ("", None, 0), ("12 ½", "de", 0)]
    return [(i, *row) for i, row in enumerate(found)]


def written(spark, folder, docs):
    spark.createDataFrame([(i, t, lang, "s", 0) for i, t, lang, _ in docs], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 0, toxic) for i, _, _, toxic in docs], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(10, ITEM), (9, ITEM), (8, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return written(spark, tmp_path_factory.mktemp("corpus"), documents())


def test_held_out_labels_change_no_prediction(spark, folder, tmp_path):
    changed = [(i, t, "xx" if held_out(i) else lang, 1 - toxic if held_out(i) else toxic) for i, t, lang, toxic in documents()]
    other = written(spark, tmp_path / "changed", changed)
    for job in (queries.document_languages, queries.document_toxicity):
        found = {r.doc_id: tuple(r) for r in job(spark, folder).collect()}
        assert {r.doc_id: tuple(r) for r in job(spark, other).collect()} == found
        assert {i: row[1] for i, row in found.items()} == {i: held_out(i) for i, *_ in documents()}
    assert all(predicted == (score >= 0.3) for _, _, score, predicted in found.values())


def test_benchmark_columns(spark, folder):
    found = {r.doc_id: r for r in queries.benchmark_overlap(spark, folder).collect()}
    assert len(found) == len(documents())
    digest = hashlib.sha256(b"10,9").hexdigest()
    hit, diluted = (found[i] for i, t, *_ in documents() if t and ITEM in t)
    assert (hit.n_words, hit.n_hit, hit.n_items, hit.items_sha256, hit.contaminated) == (22, 18, 2, digest, True)
    assert (diluted.n_words, diluted.n_hit, diluted.items_sha256, diluted.contaminated) == (2018, 18, digest, False)


def test_sizes_and_shards(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sizes = {r.doc_id: tuple(r)[1:] for r in queries.document_token_counts(spark, folder).collect()}
    shards = {r.doc_id: r for r in queries.document_shards(spark, folder).collect()}
    for i, text, *_ in documents():
        data = (text or "").encode()
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert sizes[i] == (len(data), n, n > 512)
        assert (shards[i].size, shards[i].text_crc32, shards[i].law, shards[i].grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
