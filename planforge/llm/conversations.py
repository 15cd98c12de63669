"""Repair of conversations whose turns are missing, repeated, empty, cut off or given to the wrong speaker.

A sound conversation is empty, or has an optional system turn and then user and
assistant in turn.  The turns found are aligned with such a sequence at the
least cost of edits, and the audit keeps one letter for each edit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
FAULTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
WHITE = " \t\n\x0b\x0c\r"
ENDINGS = ".!?"
# Turns that are aligned at once.  Longer conversations are aligned stretch by stretch, which gives the
# same edits in time proportional to their length.
STRETCH = 8
# The last role's initial so far, and what it costs to end a conversation after it.
LAST = ("", "s", "u", "a")
TO_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
# In the outline of a conversation a turn is its role's initial, a capital if the text is cut off.
# Turns that must go and turns of other roles have marks of their own.
MUST_GO, OTHER, OTHER_TRUNCATED = ".", "-", "="


def _use(turn: str, role: str) -> tuple[int, str] | None:
    """Cost and letter of letting a turn stand for a role, if it can."""
    if turn == MUST_GO:
        return None
    extra = TRUNCATED_COST if turn.isupper() or turn == OTHER_TRUNCATED else 0
    if turn.lower() == role:
        return extra, KEEP
    return None if role == "s" else (extra + REROLE_COST, REROLE)


_USES = {(turn, role): _use(turn, role) for turn in "suaSUA" + MUST_GO + OTHER + OTHER_TRUNCATED for role in "sua"}


def _targets(last: str, length: int) -> list[str]:
    """The ways to go on with ``length`` roles after ``last``."""
    roles = ("au" if last == "u" else "ua") * (length // 2 + 1)
    return [roles[:length]] if last else [roles[:length], "s" + roles[: length - 1]]


def _aligned(turns: str, target: str, room: int) -> tuple[int, str] | None:
    """Least cost of turning ``turns`` into ``target``, and the first audit by alphabet of those that cost it.

    Only cells near the diagonal are filled: with ``room`` as the most that the
    edits may cost, so many deletions and insertions are possible at most.  No
    insertion follows the last turn.
    """
    rows, columns = len(turns), len(target)
    deleted = (room - INSERT_COST * (columns - rows)) // (DELETE_COST + INSERT_COST)
    inserted = deleted + columns - rows
    if deleted < 0 or inserted < 0:
        return None
    never = room + 1
    costs = {(rows, columns): 0}
    for i in range(rows - 1, -1, -1):
        for j in range(min(columns, i + inserted), max(0, i - deleted) - 1, -1):
            least = costs.get((i + 1, j), never) + DELETE_COST
            if j < columns:
                least = min(least, costs.get((i, j + 1), never) + INSERT_COST)
                if use := _USES[turns[i], target[j]]:
                    least = min(least, costs.get((i + 1, j + 1), never) + use[0])
            if least <= room:
                costs[i, j] = least
    if (0, 0) not in costs:
        return None
    i = j = 0
    audit = []
    while i < rows:
        left = costs[i, j]
        if costs.get((i + 1, j), never) + DELETE_COST == left:
            audit.append(DELETE)
            i += 1
        elif costs.get((i, j + 1), never) + INSERT_COST == left:
            audit.append(INSERT)
            j += 1
        else:
            audit.append(_USES[turns[i], target[j]][1])
            i, j = i + 1, j + 1
    return costs[0, 0], "".join(audit)


@lru_cache(50_000)
def _stretch_edits(turns: str, last: str, after: tuple[int, ...]) -> tuple[int, str, str]:
    """Cost, audit and last role of the cheapest edits of a stretch that follows ``last``.

    ``after`` is the cost of going on after each of the roles ``LAST``.  The
    turns are aligned with every length of target that the best cost so far
    leaves possible, the nearest lengths first.
    """
    rows = len(turns)
    best = DELETE_COST * rows + after[LAST.index(last)], DELETE * rows, last
    longest = rows + (best[0] - min(after)) // INSERT_COST
    for length in sorted(range(1, longest + 1), key=lambda n: abs(n - rows)):
        for target in _targets(last, length):
            to_go = after[LAST.index(target[-1])]
            if found := _aligned(turns, target, best[0] - to_go):
                best = min(best, (found[0] + to_go, found[1], target[-1]))
    return best


def cheapest_edits(outline: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair, the first by alphabet among equals."""
    stretches = [outline[at : at + STRETCH] for at in range(0, len(outline), STRETCH)]
    after, base, onward = TO_END, 0, []
    for turns in reversed(stretches):  # what it costs to go on from each stretch's start
        onward.append(after)
        if len(onward) < len(stretches):
            costs = [_stretch_edits(turns, last, after)[0] for last in LAST]
            base += min(costs)
            after = tuple(cost - min(costs) for cost in costs)
    last, audits, cost = "", [], base
    for turns, after in zip(stretches, reversed(onward)):
        found, audit, last = _stretch_edits(turns, last, after)
        cost = cost if audits else base + found
        audits.append(audit)
    return cost, "".join(audits) + INSERT * (TO_END[LAST.index(last)] // INSERT_COST)


def _repaired(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Role, text and edit of every turn of the repaired conversation."""
    last = ""
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = "assistant" if last == "u" else "user"
        last = role[:1]
        yield role, text, edit


def _outlined(turns: Iterable[dict]) -> tuple[str, dict]:
    """The outline of one conversation, and its faults."""
    faults = dict.fromkeys(FAULTS, 0)
    outline, seen, before = [], set(), None
    latest = None
    for turn in turns:
        initial, ending, number = turn["initial"], turn["ending"], turn["turn"]
        if before is not None and before + initial not in ("su", "ua", "au"):
            faults["illegal"] += 1
        before = initial
        if number is not None and number != latest:
            faults["gaps"] += number - latest - 1 if latest is not None else 0
            latest = number
        known = initial if initial and initial in "sua" else OTHER
        if not ending:
            faults["blank"] += 1
            known = MUST_GO
        elif turn["digest"] in seen:
            faults["duplicate"] += 1
            known = MUST_GO
        elif ending not in ENDINGS:
            faults["truncated"] += 1
            known = OTHER_TRUNCATED if known == OTHER else known.upper()
        seen.add(turn["digest"])
        outline.append(known)
    return "".join(outline), faults


def _in_order(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Every conversation's outline rows and then its full rows, both in order of turns.

    The edits are known once the outline has been read, so the texts can pass by one after the other.
    """
    columns = [F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn")]
    columns += [F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    marks = {
        "initial": F.left("role", F.lit(1)),
        "ending": F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1)),
        "digest": F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")),
        "start": F.left("text", F.lit(100)),
    }
    rows = turns.select(*columns).withColumns(marks).withColumn("full", F.explode(F.array(F.lit(False), F.lit(True))))
    return (
        rows.withColumn("text", F.when(F.col("full"), F.col("text")))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "full", F.asc_nulls_first("turn"), "role", "start", "digest")
        .select("conv_id", "full", "turn", "role", "text", "initial", "ending", "digest")
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield from batch.slice(at, 1000).to_pylist()


def _by_conversation(rows: DataFrame, describe: Callable[..., Iterator[tuple]], **columns: str) -> DataFrame:
    """``describe`` each conversation by its faults, cost, audit and repaired turns; ``columns`` are the results' types."""
    schema = StructType([rows.schema["conv_id"]])
    for name, kind in columns.items():
        schema.add(name, kind)
    arrow = to_arrow_schema(schema)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, own in groupby(_rows(batches), key=lambda row: row["conv_id"]):
            parts = groupby(own, key=lambda row: row["full"])
            outline, faults = _outlined(next(parts)[1])
            cost, audit = cheapest_edits(outline)
            texts = ((row["role"], row["text"]) for row in next(parts)[1])
            for found in describe(faults, cost, audit, _repaired(audit, texts)):
                yield conv_id, *found

    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = described(batches)
        while some := list(islice(found, 500)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], schema=arrow)

    return rows.mapInArrow(batched, schema)


def repair_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` from 0 on, ``role``, ``text`` and the ``edit`` behind each turn.

    Turns go by number, those without one first, then by role and text.  A null
    role is unknown and a null text empty.  Inserted turns have an empty text.
    A conversation of which nothing is left has no rows.
    """

    def listed(faults: dict, cost: int, audit: str, repaired: Iterator[tuple[str, str, str]]) -> Iterator[tuple]:
        return ((place, *row) for place, row in enumerate(repaired))

    rows = _in_order(turns, conv_id, turn, role, text)
    return _by_conversation(rows, listed, place="long", role="string", text="string", edit="string")


def audit_conversations(
    turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """What is wrong with each conversation, and how it is repaired at the least cost.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the turns with that fault first, and ``illegal`` the
    neighbours that no sound conversation has.  ``audit`` has a letter for each
    edit, ``cost`` is what they cost, and ``repaired_sha256`` is the digest of
    the repaired turns, one ``role:text`` a line.  Order and nulls are as in
    ``repair_turns``.  Every id in ``conversations`` has a row, even if ``turns``
    has none of its turns.
    """

    def summed_up(faults: dict, cost: int, audit: str, repaired: Iterator[tuple[str, str, str]]) -> Iterator[tuple]:
        digest, line_end = hashlib.sha256(), ""
        for role, text, _ in repaired:
            digest.update(f"{line_end}{role}:{text}".encode())
            line_end = "\n"
        yield *faults.values(), cost, audit, digest.hexdigest()

    figures = dict.fromkeys([*FAULTS, "cost"], "long") | {"audit": "string", "repaired_sha256": "string"}
    found = _by_conversation(_in_order(turns, conv_id, turn, role, text), summed_up, **figures)
    if conversations is None:
        return found
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    asked = conversations.select(F.col(conv_id).alias("asked")).distinct()
    return asked.join(found, F.col("asked").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("asked").alias("conv_id"), *(F.coalesce(name, F.lit(nothing.get(name, 0))).alias(name) for name in figures)
    )
