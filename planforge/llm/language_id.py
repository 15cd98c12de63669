"""Language identification by unigram models over a fixed vocabulary of word pieces.

Each language has a probability for every piece.  A word can be put together
from pieces in many ways, and its likelihood under a language is the sum over
all of them, which a forward pass over its letters gives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planforge.llm.worker_memory import STAGE_BYTES, WordMemory, keep_tool

# Expected number of labelled documents of each language that the model is fitted on.
FITTED_DOCS = 150
ROUNDS = 4
# Letter runs that are fitted together, which bounds the driver's memory.
RUNS_TOGETHER = 10_000
# Letters that are scored together, which bounds a worker's memory.
LETTERS_TOGETHER = 30_000
# Added to every piece's count, so that no language rules a piece out.
SMOOTHING = 0.02
# Sums over a run of letters are scaled after so many letters, or they would vanish in long runs.
# Piece probabilities are fitted on parts of this length.
RUN_LETTERS = 30
UNKNOWN = "und"
WORD_START = "▁"
_LETTERS = regex.compile(r"\p{L}+")


def letter_runs(word: str) -> list[str]:
    """The word's runs of letters, each beginning with a word mark."""
    return [WORD_START + run for run in _LETTERS.findall(word)]


def _parts(run: str) -> list[str]:
    return [run[at : at + RUN_LETTERS] for at in range(0, len(run), RUN_LETTERS)]


class PieceLattice:
    """All places of vocabulary pieces in words, and sums over the ways to put words together."""

    def __init__(self, pieces: Iterable[str]) -> None:
        known = sorted({p.lower() for p in pieces if _LETTERS.fullmatch(p.removeprefix(WORD_START)) or p == WORD_START})
        self.longest = max(map(len, known), default=1)
        self.size = len(known) + 1  # piece 0 stands for any letter that the vocabulary lacks
        nodes, piece_of = {}, {}
        for number, piece in enumerate(known, 1):
            node = 0
            for letter in piece:
                node = nodes.setdefault((node, ord(letter)), len(nodes) + 1)
            piece_of[node] = number
        edges = sorted(((node << 21) + letter, child) for (node, letter), child in nodes.items())
        self._keys, self._children = (np.array(x, np.int64) for x in zip(*edges))
        self._piece = np.array([piece_of.get(node, 0) for node in range(len(nodes) + 1)])

    def edges(self, runs: list[str]) -> tuple[np.ndarray, ...]:
        """Start, end and piece of every occurrence, ordered by its end's place in its run; the runs' ends.

        Positions count over all runs, each of which is followed by a gap.
        """
        lengths = np.array([len(r) for r in runs])
        ends = np.cumsum(lengths + 1) - 1
        codes = np.frombuffer("\0".join([*runs, ""]).encode("utf-32-le"), "<u4").astype(np.int64)
        inside = np.flatnonzero(codes)
        at, node, found = inside, np.zeros(len(inside), np.int64), []
        for length in count(1):
            keys = (node << 21) + codes[at + length - 1]
            slots = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            alive = self._keys[slots] == keys
            if length == 1:
                found.append((at, at + 1, np.where(alive, self._piece[self._children[slots]], 0)))
            at, node = at[alive], self._children[slots[alive]]
            if not len(at):
                break
            whole = self._piece[node] > 0
            if length > 1:
                found.append((at[whole], at[whole] + length, self._piece[node[whole]]))
        start, end, piece = (np.concatenate(x) for x in zip(*found))
        place = end - np.repeat(ends - lengths, lengths + 1)[np.minimum(end, len(codes) - 1)]
        order = np.lexsort((end, place))
        return start[order], end[order], piece[order], np.searchsorted(place[order], np.arange(1, lengths.max() + 2)), ends, lengths

    @staticmethod
    def sums(edges: tuple[np.ndarray, ...], weights: np.ndarray) -> np.ndarray:
        """At every position, for each language, the summed probability of all ways from the run's start."""
        start, end, piece, places, ends, lengths = edges
        sums = np.zeros((ends[-1] + 1, weights.shape[1]))
        sums[ends - lengths] = 1
        for a, b in zip(places, places[1:]):
            PieceLattice._add(sums, start[a:b], end[a:b], weights[piece[a:b]])
        return sums

    @staticmethod
    def _add(sums: np.ndarray, start: np.ndarray, end: np.ndarray, weights: np.ndarray) -> None:
        """Fill the sums at ``end``, whose equal values stand together."""
        if len(start):
            firsts = np.flatnonzero(np.r_[True, end[1:] != end[:-1]])
            sums[end[firsts]] = np.add.reduceat(sums[start] * weights, firsts)

    def log_sums(self, runs: list[str], weights: np.ndarray) -> np.ndarray:
        """For each run and language the logarithm of the summed probability of all ways to put it together.

        Every ``RUN_LETTERS`` letters the sums that later pieces can start from
        are divided by the latest one, whose logarithm is kept.
        """
        start, end, piece, places, ends, lengths = self.edges(runs)
        sums = np.zeros((ends[-1] + 1, weights.shape[1]))
        sums[ends - lengths] = 1
        logs = np.zeros((len(runs), weights.shape[1]))
        for place, (a, b) in enumerate(zip(places, places[1:]), 1):
            self._add(sums, start[a:b], end[a:b], weights[piece[a:b]])
            if place % RUN_LETTERS == 0 and len(longer := np.flatnonzero(lengths > place)):
                at = (ends - lengths)[longer] + place
                latest = sums[at]
                logs[longer] += np.log(latest)
                for back in range(min(self.longest, place + 1)):
                    sums[at - back] /= latest
        return logs + np.log(sums[ends])


class LanguageModel:
    def __init__(self, lattice: PieceLattice, languages: list[str], weights: np.ndarray) -> None:
        self.lattice, self.languages, self.weights = lattice, languages, weights


class WordScores:
    """Languages of texts under a model, which scores each different word once."""

    def __init__(self, model: LanguageModel) -> None:
        self._model = model
        self._scores = np.zeros((1024, len(model.languages) + 1))
        self._rows = WordMemory(STAGE_BYTES, beside=2 * self._scores[0].nbytes)  # the array can be twice as long as it needs

    def _remember(self, words: list[str]) -> None:
        """Add the words' log-likelihoods under each language, and their letters' number."""
        runs = [letter_runs(word) for word in words]
        owner = np.repeat(np.arange(len(words)), [len(r) for r in runs])
        flat = [run for own in runs for run in own]
        first = len(self._rows)
        if first + len(words) > len(self._scores):
            self._scores = np.r_[self._scores, np.zeros((len(self._scores) + len(words), self._scores.shape[1]))]
        new = self._scores[first : first + len(words)]
        new[:] = 0
        if flat:
            scored = np.c_[self._model.lattice.log_sums(flat, self._model.weights), [len(r) for r in flat]]
            for column in range(new.shape[1]):
                new[:, column] = np.bincount(owner, scored[:, column], len(words))
        self._rows.remember(words, range(first, first + len(words)))

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its probability among the known ones."""
        self._rows.make_room()
        languages = self._model.languages
        parts = [text.lower().split() for text in texts]
        new = list(set().union(*parts).difference(self._rows))
        portions = np.cumsum([len(word) for word in new]) // LETTERS_TOGETHER
        for first, end in pairwise([*np.flatnonzero(np.diff(portions, prepend=-1)), len(new)]):
            self._remember(new[first:end])
        names, chances = [], []
        for words in parts:
            total = self._scores[list(map(self._rows.__getitem__, words))].sum(axis=0)
            if not total[-1] or not languages:
                names.append(UNKNOWN)
                chances.append(0.0)
                continue
            best = int(total[:-1].argmax())
            names.append(languages[best])
            chances.append(float(1 / np.exp(total[:-1] - total[best]).sum()))
        return names, chances


def fit(labelled: DataFrame, pieces: Iterable[str], text: str = "text", lang: str = "lang", fitted_docs: int = FITTED_DOCS) -> LanguageModel:
    """Learn piece probabilities by expectation maximisation from rows with a language.

    About ``fitted_docs`` random documents of each language are read; only the
    counts of their different letter runs come to the driver.
    """
    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    docs = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    sampled = rows.sampleBy("lang", {name: min(1.0, fitted_docs / n) for name, n in docs.items()}, seed=1)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(name, part) for name, t in zip(*(c.to_pylist() for c in batch.columns)) for word in t.lower().split() for run in letter_runs(word) for part in _parts(run)]
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*pairs)], names=["lang", "run"])

    found = sampled.mapInArrow(counted, "lang string, run string").groupBy("lang", "run").count().toPandas()
    languages, runs = sorted(found["lang"].unique()), sorted(found["run"].unique())
    counts = np.zeros((len(runs), len(languages)))
    counts[np.searchsorted(runs, found["run"]), np.searchsorted(languages, found["lang"])] = found["count"]
    lattice = PieceLattice(pieces)
    weights = np.full((lattice.size, len(languages)), 1 / lattice.size)
    blocks = [(lattice.edges(runs[at : at + RUNS_TOGETHER]), counts[at : at + RUNS_TOGETHER]) for at in range(0, len(runs), RUNS_TOGETHER)]
    for _ in range(ROUNDS if runs else 0):
        totals = sum(_expected_uses(lattice, edges, weights, own) for edges, own in blocks) + SMOOTHING
        weights = totals / totals.sum(axis=0)
    return LanguageModel(lattice, [str(x) for x in languages], weights)


def _expected_uses(lattice: PieceLattice, edges: tuple[np.ndarray, ...], weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each language is expected to use each piece, when its runs come as often as ``counts`` says."""
    start, end, piece, _, ends, lengths = edges
    before, after = lattice.sums(edges, weights), lattice.sums(_reversed(edges), weights)[_mirror(ends, lengths)]
    share = (counts / before[ends])[np.repeat(np.arange(len(lengths)), lengths + 1)[start]]
    uses = before[start] * weights[piece] * after[end] * share
    return np.stack([np.bincount(piece, column, lattice.size) for column in uses.T], axis=1)


def _mirror(ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For every position the one as far from its run's other end."""
    return np.repeat(2 * ends - lengths, lengths + 1) - np.arange(ends[-1] + 1)


def _reversed(edges: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """The same lattice read from the runs' ends to their starts."""
    start, end, piece, _, ends, lengths = edges
    mirror = _mirror(ends, lengths)
    start, end = mirror[end], mirror[start]
    place = end - np.repeat(ends - lengths, lengths + 1)[end]
    order = np.lexsort((end, place))
    return start[order], end[order], piece[order], np.searchsorted(place[order], np.arange(1, lengths.max() + 2)), ends, lengths


def add_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the language of each row's whole text and its probability.

    A null text or one without letters is ``und`` with probability 0, as is
    everything if no language was learned.  Equal likelihoods go to the first
    language by name.  All rows are kept; columns of the new names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in (into.lower(), score.lower())]
    schema = docs.select(*kept, F.lit("").alias(into), F.lit(0.0).alias(score)).schema
    column = [c.lower() for c in kept].index(text.lower())
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = keep_tool(WordScores, shipped.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                names, chances = scores.predict([t or "" for t in part.column(column).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(chances, pa.float64())], names=schema.names)

    return docs.select(*kept).mapInArrow(predicted, schema)
