import math
import os
import random
import re
import subprocess
import sys
from fractions import Fraction

import numpy as np
from sentencepiece import SentencePieceProcessor

from planforge.llm import language_id, piece_codec, toxicity

# A few words of each language; the texts made up from them are not real.
WORDS = {
    "en": "the and of that with house water through little night would people friend",
    "de": "der und das nicht mit haus wasser durch kleine nacht würde menschen freund",
    "fr": "le et de que avec maison eau petite nuit serait gens les ami des",
}
ODD = [None, "", " \n", "12 ½ ²?", "word", "日本語", "é" * 3000, "the " * 20000, "x\x00y"]


def texts(words, n, seed, extra=""):
    rng = random.Random(seed)
    choice = lambda: " ".join(rng.choice(words.split()) for _ in range(rng.randint(5, 40)))
    return [f"{choice()} {rng.choice(extra.split())} {choice()}" if extra else choice() for _ in range(n)]


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_languages_of_unseen_texts(spark):
    pieces = piece_codec.PieceVocabulary(model_path()).pieces
    rows = [(t, lang) for lang, words in WORDS.items() for t in texts(words, 40, lang)] + [(None, "en"), ("lone", None)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"), pieces)
    new = [(t, lang, "clash") for lang, words in WORDS.items() for t in texts(words, 30, lang + "new")]
    docs = spark.createDataFrame(new + [(t, "odd", "clash") for t in ODD], "text string, lang string, score string")
    found = language_id.add_language(docs, model).collect()
    assert len(found) == len(new) + len(ODD)
    assert all(r.lang_pred == r.lang and r.score > 0.5 for r in found if r.lang != "odd")
    assert [r.lang_pred for r in found if r.lang == "odd"][:4] == ["und"] * 4
    nothing = language_id.fit(spark.createDataFrame([], "text string, lang string"), pieces)
    assert {r.lang_pred for r in language_id.add_language(docs, nothing).collect()} == {"und"}
    assert language_id.add_language(docs.limit(0), model).count() == 0


def test_word_likelihood_sums_all_segmentations():
    lattice = language_id.PieceLattice(["▁", "▁a", "a", "b", "ab", "▁ab", "bb"])
    weights = np.random.default_rng(1).random((lattice.size, 2))
    number = {p: i for i, p in enumerate(sorted({"▁", "▁a", "a", "b", "ab", "▁ab", "bb"}), 1)}

    def ways(rest):
        if not rest:
            return np.ones(2)
        known = [rest[:n] for n in range(1, len(rest) + 1) if rest[:n] in number]
        return sum((weights[number[p]] * ways(rest[len(p) :]) for p in known), np.zeros(2)) + (weights[0] * ways(rest[1:]) if rest[0] not in number else 0)

    runs = ["▁abba", "▁b", "▁zab", "abb"]
    edges = lattice.edges(runs)
    assert np.allclose(lattice.log_sums(runs, weights), np.log([ways(r) for r in runs]))
    assert np.allclose(lattice.sums(edges, weights)[edges[4]], [ways(r) for r in runs])
    backward = lattice.sums(language_id._reversed(edges), weights)[language_id._mirror(*edges[4:])]
    assert np.allclose(backward[edges[4] - edges[5]], [ways(r) for r in runs])


def test_long_runs_count_all_segmentations():
    rng, known = random.Random(2), ["a", "b", "ab", "▁ab", "bb", "aba", "bbab"]
    lattice = language_id.PieceLattice(known)
    weights = np.random.default_rng(2).random((lattice.size, 2)) * [1e-3, 1e-5]
    number = {p: i for i, p in enumerate(sorted(known), 1)}
    runs = ["▁" + "".join(rng.choice("aabbz") for _ in range(n)) for n in (5, 29, 30, 31, 59, 60, 61, 700)]

    def log_ways(run, column):
        """Exact sums in whole fractions, from the run's end."""
        ways = [Fraction(1)]
        for at in range(len(run) - 1, -1, -1):
            pieces = [(n, number[run[at : at + n]]) for n in range(1, 5) if run[at : at + n] in number and at + n <= len(run)]
            pieces = pieces if run[at] in number else [*pieces, (1, 0)]
            ways.insert(0, sum(Fraction(weights[p][column]) * ways[n - 1] for n, p in pieces))
        return math.log(ways[0].numerator) - math.log(ways[0].denominator)

    assert np.allclose(lattice.log_sums(runs, weights), [[log_ways(r, c) for c in range(2)] for r in runs])


def test_toxicity_of_unseen_texts(spark):
    # Made-up insults: known English ones, and a word that only the labels tell about.
    clean, toxic = texts(WORDS["en"], 300, 1), texts(WORDS["en"], 60, 2, "idiot! moron") + texts(WORDS["de"], 60, 3, "grumpfig grumpfer grumpfes")
    clean += texts(WORDS["de"], 200, 4)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(clean + toxic)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i >= len(clean))) for i in range(len(clean + toxic))] + [(-1, 1), (None, 0), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert {b[:4] for b in model.beginnings} >= {"grum"}
    new = [(t, 0) for t in texts(WORDS["en"], 40, 5)] + [(t, 1) for t in texts(WORDS["en"], 40, 6, "Moron IDIOT") + texts(WORDS["de"], 40, 7, "grumpfig")]
    found = toxicity.add_toxicity(spark.createDataFrame(new + [(t, None) for t in ODD], "text string, toxic int"), model).collect()
    assert len(found) == len(new) + len(ODD)
    assert all(0 <= r.score <= 1 for r in found)
    assert np.mean([(r.score >= 0.3) == r.toxic for r in found if r.toxic is not None]) > 0.97
    assert {r.score for r in toxicity.add_toxicity(docs, toxicity.fit(docs, labels.where("toxic = 0"))).collect()} == {0.0}


def test_toxic_beginnings_are_counted_in_full_where_a_part_cannot_rule_them_out(spark):
    # Made-up texts: "grum..." is toxic, "seldom" stands in a few clean places, the others in all texts.
    rng = random.Random(4)
    pick = lambda words: " ".join(rng.choice(words.split()) for _ in range(30))
    rows = [(0.0, pick(WORDS["en"])) for _ in range(90)] + [(0.0, ""), (0.0, "...")]
    rows += [(0.0, f"{word} seldom") for word in WORDS["en"].split()[:9]]
    rows += [(1.0, pick(WORDS["en"] + " grumpfig Grumpfer grum seldom")) for _ in range(30)]
    rows += rows[:5] + rows[-5:]
    seen = {}
    for label, text in rows:
        words = re.split(r"[\W\d_]+", text.lower())
        for before, word in zip(["", *words], words):
            for start in {word[:n] for n in toxicity.BEGINNINGS if len(word) >= n}:
                seen.setdefault(start, (set(), set()))[int(label)].add(before)
    share = sum(label for label, _ in rows) / len(rows)
    odds = {start: (len(toxic) + 0.5) / (len(clean) + 0.5) * (1 - share) / share for start, (clean, toxic) in seen.items()}
    expected = [s for s in seen if len(seen[s][1]) >= toxicity.LEAST_PLACES and odds[s] >= toxicity.LEAST_RATIO]
    found = toxicity._toxic_beginnings(spark.createDataFrame(rows, "label double, text string"))
    assert [r.start for r in found.collect()] == sorted(expected, key=lambda s: (-len(seen[s][1]), s))
    assert set(expected) == {"grum", "grump"} and len(seen["seld"][1]) >= toxicity.LEAST_PLACES
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and "LeftSemi, BuildRight" in plan


def test_pieces_equal_the_librarys_and_decode(spark):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "a", "the", " the", "é", "日本", "12", "!", "<0x0A>", "<s>", "😀", "zzzz", "q" * 60]
    rows = ODD + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 15))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(rows)], "doc_id long, text string, piece_ids string")
    library = SentencePieceProcessor(model_file=model_path())
    found = piece_codec.decode(piece_codec.encode(docs, model_path()), model_path()).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.piece_ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "")


def test_words_beside_signs_are_indexed_once(monkeypatch):
    encoder = piece_codec.PieceEncoder(model_path())
    indexed, merged = [], encoder._merged
    monkeypatch.setattr(encoder, "_merged", lambda words: indexed.extend(words) or merged(words))
    texts = ["water water. water, (water) water!\nwater", "été² wasser?wasser 12wasser"]
    library = SentencePieceProcessor(model_file=model_path())
    assert [np.frombuffer(ids, np.int32).tolist() for ids in encoder(texts)] == [library.encode(t) for t in texts]
    assert len(indexed) == len({*indexed}) and sorted(w for w in indexed if "water" in w) == ["water", "▁water"]


def test_new_words_are_scored_in_portions(monkeypatch):
    languages = ["de", "en"]
    lattice = language_id.PieceLattice(["▁", "a", "b", "ab"])
    scores = language_id.WordScores(language_id.LanguageModel(lattice, languages, np.full((lattice.size, 2), [0.1, 0.2])))
    sizes, log_sums = [], lattice.log_sums
    monkeypatch.setattr(lattice, "log_sums", lambda runs, weights: sizes.append(len(runs)) or log_sums(runs, weights))
    words = [f"{i:015b}".replace("0", "a").replace("1", "b") for i in range(25_000)]
    assert scores.predict([" ".join(words)])[0] == ["en"]
    assert sum(sizes) == 25_000 and max(sizes) <= language_id.RUNS_TOGETHER


def test_long_words_are_scored_few_at_a_time(monkeypatch):
    lattice = language_id.PieceLattice(["▁", "a", "b", "ab"])
    scores = language_id.WordScores(language_id.LanguageModel(lattice, ["de", "en"], np.full((lattice.size, 2), [0.1, 0.2])))
    letters, log_sums = [], lattice.log_sums
    monkeypatch.setattr(lattice, "log_sums", lambda runs, weights: letters.append(sum(map(len, runs))) or log_sums(runs, weights))
    assert scores.predict([" ".join("a" * n for n in range(1000, 1200)), ""])[0] == ["en", "und"]
    assert sum(letters) == sum(range(1001, 1201)) and max(letters) < 40_000


def test_languages_stay_the_same_when_words_are_forgotten(monkeypatch):
    lattice = language_id.PieceLattice(["▁", "a", "b", "ab"])
    weights = np.random.default_rng(1).random((lattice.size, 3))
    model = language_id.LanguageModel(lattice, ["de", "en", "fr"], weights / weights.sum(axis=0))
    texts = [" ".join(f"{i:012b}".replace("0", "a").replace("1", "b") for i in range(n, n + 40)) for n in range(0, 4000, 20)]
    expected = language_id.WordScores(model).predict(texts)
    monkeypatch.setattr(language_id, "STAGE_BYTES", 50_000)
    scores = language_id.WordScores(model)
    found = [scores.predict([t]) for t in texts]
    assert ([n for names, _ in found for n in names], [c for _, chances in found for c in chances]) == expected
    assert len(scores._scores) < 2000


def test_word_marks_need_no_machine_learning_library():
    code = "import sys, planforge.llm.toxic_words; sys.exit('pyspark.ml' in sys.modules)"
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert subprocess.run([sys.executable, "-c", code], cwd=root).returncode == 0
