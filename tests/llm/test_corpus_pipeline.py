import corpus_pipeline

from tests.llm.test_models import WORDS, texts


def test_short_documents_that_fit_several_languages_stay(spark):
    # Made-up documents: the same words in three languages.
    rows = [(i, "ja takk", ["da", "nb", "nn"][i % 3]) for i in range(60)] + [(60, "12 !", "da"), (61, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_unknown_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(60)]


def test_each_stage_drops_what_it_is_for(spark, tmp_path):
    # Made-up documents; ids and sources are missing or repeat in some.
    clean = texts(WORDS["en"], 120, 1) + texts(WORDS["de"], 120, 2)
    toxic = texts(WORDS["en"], 60, 3, "idiot moron")
    item = "some question about seven wise owls that sat upon an old wall at noon and waited for rain"
    rows = [(i, t, "en" if i < 120 else "de", "s", len(t)) for i, t in enumerate(clean)]
    rows += [(1000 + i, t, "en", "s", None) for i, t in enumerate(toxic)]
    rows += [(2000, clean[5], "en", "s", 1), (2001, clean[5].upper(), None, None, 1), (2002, "1234 !!", None, None, 7), (2003, f"the night {item} the people", "en", None, 9)]
    rows += [(None, "people of the little house would friend water night", "en", None, None), (None, "wasser nacht der menschen durch kleine haus freund mit", "de", None, None), (2004, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 0, int(i >= 1000)) for i in [*range(240), *range(1000, 1060)]], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in found]
    assert not {i for i in ids if i and i >= 1000}
    assert ids.count(None) == 2
    assert len({*range(240)} - {*ids}) <= 3 and len(ids) == len({*ids}) + 1
    assert all(r.round_trip and r.piece_ids for r in found)
