import random
import re

from planforge.llm import decontamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(text, items):
    own, hit, found = words(text), set(), set()
    for item, content in items:
        theirs = words(content)
        size = min(13, len(theirs))
        windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if theirs else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_hits_equal_those_of_all_windows(spark):
    # Made-up texts of few different words, so that they share many spans.
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(["a", "b", "Éa", "x1", "Word", "zz,"]) for _ in range(n))
    items = [(i, text(rng.randint(10, 60))) for i in range(25)] + [(90, None), (91, "!!"), (92, "Only; three words"), (93, "solo"), (94, "twelve " * 12)]
    docs = []
    for _ in range(80):
        piece = (rng.choice(items[:25])[1] + " ")[rng.randint(0, 9) :] * rng.randint(0, 2)
        docs.append(text(rng.randint(0, 70)) + " " + piece + text(rng.randint(0, 9)))
    docs += [None, "", "...", "only THREE-words", "so solo solo", "twelve " * 40, "日本 " * 30, items[3][1], items[3][1]]
    stored = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(docs)], "doc_id long, text string, items string")
    known = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, gram int")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_benchmark_words(stored, known).collect()}
    assert found == {i: plain(t, items) for i, t in enumerate(docs)}
    assert decontamination.find_benchmark_words(stored, known.limit(0)).agg({"n_hit": "sum"}).first()[0] == 0
    assert decontamination.find_benchmark_words(stored.limit(0), known).count() == 0
