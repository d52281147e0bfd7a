"""Repairs of conversations against a search through all edits. All turns are made up for the test."""

import hashlib
import heapq
import random

from thermoscope.llm import conversations as conv
from thermoscope.llm.queries import report_repairs

MUST_GO = (1, 2)


def search(turns):
    """The cheapest edits by Dijkstra over (turns done, role expected next), ties by the letters so far."""
    heap, done = [(0, "", 0, "start")], set()
    while heap:
        cost, edits, i, state = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in ("start", "user"):
            return cost, edits
        wanted = "a" if state == "assistant" else "u"
        after = "user" if wanted == "a" else "assistant"
        heapq.heappush(heap, (cost + 2, edits + "I", i, after))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, state))
            if fault not in MUST_GO:
                late = fault == 3
                heapq.heappush(heap, (cost + late + (0 if role == wanted else 2), edits + ("K" if role == wanted else "R"), i + 1, after))
                if role == "s" and state == "start":
                    heapq.heappush(heap, (cost + late, edits + "K", i + 1, "after system"))
    raise AssertionError("every conversation can be repaired")


def draw_turns(draw, n):
    return [(draw.choice("suuuuaaaaax"), draw.choice([0, 0, 0, 0, 1, 2, 3])) for _ in range(n)]


def test_edits_equal_a_full_search(monkeypatch):
    draw = random.Random(5)
    for block in (64, 3):
        monkeypatch.setattr(conv, "BLOCK", block)
        for _ in range(1500):
            turns = draw_turns(draw, draw.randint(0, 12))
            assert conv.cheapest_edits(turns) == search(turns), turns
        turns = draw_turns(draw, 300)
        assert conv.cheapest_edits(turns) == search(turns)


def plain_report(rows):
    """(gaps, blank, duplicate, truncated, illegal, cost, edits, digest) of turns in order."""
    spaces, seen, turns, faults = " \t\n\v\f\r", set(), [], [0] * 4
    for _, role, text in rows:
        fault = 1 if not text.strip(spaces) else 2 if (role, text) in seen else 3 if text.rstrip(spaces)[-1] not in ".!?" else 0
        seen.add((role, text))
        faults[fault] += 1
        turns.append((role[:1], fault))
    cost, edits = search(turns)
    out, i = [], 0
    for e in edits:
        users = sum(not line.startswith("s") for line in out)
        role, text = rows[i][1:] if e != "I" else (None, "")
        if e != "D":
            out.append(f"{role if e == 'K' else ('user', 'assistant')[users % 2]}:{text}")
        i += e != "I"
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, *faults[1:], illegal, cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_reports_of_whole_tables(spark):
    draw, rows = random.Random(6), []
    texts = ["Hello.", "Hello", "What? ", "Fine!\n", "", " \t", None, "a\nb.", "é"]
    for c in [None, *range(80)]:
        for t in range(draw.choice([1, 2, 3, 5, 8, 90])):
            turn = draw.choice([None, t, t, t, t + 1, 10**6])
            rows.append((c, turn, draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), draw.choice(texts), "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in (None, *range(82))], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in report_repairs(turns, ids).collect()}
    assert len(found) == 83
    nothing = (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())
    assert found.pop(80) == found.pop(81) == nothing
    for c, report in found.items():
        own = [(t, r if r is not None else " ", x if x is not None else " ") for i, t, r, x, _ in rows if i == c]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        assert report == plain_report(own), own


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert report_repairs(none, none).count() == 0
