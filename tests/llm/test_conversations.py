"""Conversation repair compared with a shortest-path search over all edits."""

import hashlib
import random
from heapq import heappop, heappush

from planforge.llm import conversations

WHITE = " \t\n\x0b\x0c\r"
# Made-up turns, odd ones among them.
ROLES = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
TEXTS = ["Yes.", "No!", "Why?  \n", "cut o", " \t", None, "", "Well.", "so. then", "\xa0"]


def cheapest(turns):
    """Cost, audit and repaired turns: all edits tried, the cheapest first and by alphabet among equals."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, kept = heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit, kept
        role = "assistant" if last == "u" else "user"
        heappush(heap, (cost + 5, audit + "I", at, role[0], (*kept, (role, ""))))
        if at < len(turns):
            own, text, fault = turns[at]
            heappush(heap, (cost + 2, audit + "D", at + 1, last, kept))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                if own[:1] == role[0] or (own[:1] == "s" and not last):
                    heappush(heap, (cost + more, audit + "K", at + 1, own[0], (*kept, (own, text))))
                heappush(heap, (cost + more + 1, audit + "R", at + 1, role[0], (*kept, (role, text))))


def expected(rows):
    rows = sorted(((n, role or "", text or "") for n, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    turns, seen = [], set()
    for _, role, text in rows:
        bare = text.rstrip(WHITE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {n for n, _, _ in rows if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, kept = cheapest(turns)
    faults = [sum(fault == name for _, _, fault in turns) for name in ("blank", "duplicate", "truncated")]
    text = "\n".join(f"{role}:{text}" for role, text in kept)
    return (gaps, *faults, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()), [*kept]


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(7)
    found = {}
    for conv_id in [*range(150), None]:
        length = 90 if conv_id == 3 else rng.randint(1, 12)
        found[conv_id] = [(rng.choice([*range(length)] * 3 + [None]), rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(length)]
    found[4] = [(i, ["user", "assistant"][i % 2], f"{i} " + "long. " * 20_000) for i in range(6)]
    rows = [(key, *row, "clash") for key, own in found.items() for row in own]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string").repartition(7)
    audits = {r.conv_id: tuple(r)[1:] for r in conversations.audit_conversations(turns).collect()}
    assert audits == {key: expected(own)[0] for key, own in found.items()}
    repaired = {}
    for r in conversations.repair_turns(turns).orderBy("conv_id", "place").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert repaired == {key: kept for key, own in found.items() if (kept := expected(own)[1])}


def test_stretches_give_the_edits_of_the_whole(monkeypatch):
    rng = random.Random(8)
    outlines = ["".join(rng.choice("suuuaaaSUA.-=") for _ in range(rng.randint(0, 30))) for _ in range(150)]
    found = [conversations.cheapest_edits(outline) for outline in outlines]
    monkeypatch.setattr(conversations, "STRETCH", 100)
    assert found == [conversations.cheapest_edits(outline) for outline in outlines]


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hello.")], "conv_id long, turn long, role string, text string")
    asked = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    found = {r.conv_id: r for r in conversations.audit_conversations(turns, asked).collect()}
    assert set(found) == {1, 2, None} and found[1].audit in ("D", "KI")
    assert tuple(found[2])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert conversations.audit_conversations(turns.limit(0)).count() == 0
    assert conversations.repair_turns(turns.limit(0)).count() == 0
