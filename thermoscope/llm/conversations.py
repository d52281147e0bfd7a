"""Repairs the structure of conversations: an optional system turn, then user and assistant by turns.

Each conversation is aligned to the alternating role string of every feasible length, and the
cheapest edits are kept: K keeps a turn (0), R gives it the other role (2), D deletes it (3),
I inserts an empty turn (2). Blank turns and repeated ones must go; a turn that stays without an
end to its last sentence costs 1. Of equally cheap repairs the alphabetically first one is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACES = " \t\n\v\f\r"
INSERT, REROLE, DELETE, UNFINISHED = 2, 2, 3, 1
#: turns that are aligned in one table; longer conversations continue from the best of each parity
BLOCK = 64
BEYOND = 1 << 60
FAULTS = ["", "blank", "duplicate", "truncated"]
AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class Table:
    """The costs of aligning a block of turns to the end of the alternating string, by its length.

    ``tail`` is (cost, edits) of what follows the block, which takes up a string of odd or even
    length. As the string ends with an assistant, one table serves all its lengths. A quick repair
    bounds the cost, and cells whose surplus of turns or places alone costs more are left out.
    """

    def __init__(self, turns: list[tuple[str, int]], tail: tuple[int, str], odd: int):
        self.turns, self.tail, self.odd = turns, tail, odd
        quick, place = 4, odd + 1
        for role, fault in reversed(turns):
            change = self.change(role, fault, place)
            quick += min(change, DELETE)
            place += change < DELETE
        n = len(turns)
        width = n + quick // INSERT + 1
        self.costs = [[BEYOND] * width for _ in range(n)] + [[INSERT * j for j in range(width)]]
        for i in reversed(range(n)):
            role, fault = turns[i]
            own, below, left = self.costs[i], self.costs[i + 1], n - i
            changes = [self.change(role, fault, odd), self.change(role, fault, odd + 1)]
            for j in range(max(0, left - quick // DELETE), min(width, left + quick // INSERT + 1)):
                least = below[j] + DELETE
                if j:
                    least = min(least, own[j - 1] + INSERT, below[j - 1] + changes[j % 2])
                own[j] = least

    @staticmethod
    def change(role: str, fault: int, place: int) -> int:
        """The cost of a turn that stays, at a place counted from the end of the string."""
        if FAULTS[fault] in ("blank", "duplicate"):
            return BEYOND
        return (0 if role == "ua"[place % 2] else REROLE) + (UNFINISHED if FAULTS[fault] == "truncated" else 0)

    def edits(self, j: int) -> str:
        """The alphabetically first of the cheapest edits that give ``j`` places."""
        i, out = 0, []
        while i < len(self.turns) or j:
            cost, turn = self.costs[i][j], self.turns[i] if i < len(self.turns) else None
            if turn and self.costs[i + 1][j] + DELETE == cost:
                out.append("D")
                i += 1
            elif j and self.costs[i][j - 1] + INSERT == cost:
                out.append("I")
                j -= 1
            else:
                out.append("K" if turn[0] == "ua"[(self.odd + j) % 2] else "R")
                i, j = i + 1, j - 1
        return "".join(out) + self.tail[1]


def alternating(turns: list[tuple[str, int]]) -> tuple[dict[str, tuple[int, str]], list[int]]:
    """The cheapest (cost, edits) for an empty, an even and an odd string, and the even cost from each turn on."""
    tails, evens = {"empty": (0, "")}, [2 * INSERT]
    for start in reversed(range(0, len(turns), BLOCK)):
        block = turns[start : start + BLOCK]
        tables = [(name, Table(block, tail, name == "odd")) for name, tail in tails.items()]
        found = {"empty": (DELETE * len(block) + tails["empty"][0], "D" * len(block) + tails["empty"][1])}
        own = [BEYOND] * len(block)
        for parity, name in enumerate(("even", "odd")):
            ends = [(t, j) for kind, t in tables for j in range(len(t.costs[0])) if (t.odd + j) % 2 == parity and (j or kind != "empty")]
            for i in range(len(block)) if name == "even" else ():
                own[i] = min(t.tail[0] + t.costs[i][j] for t, j in ends)
            least = min(t.tail[0] + t.costs[0][j] for t, j in ends)
            found[name] = (least, min(t.edits(j) for t, j in ends if t.tail[0] + t.costs[0][j] == least))
        tails, evens = found, own + evens
    return tails, evens


def cheapest_edits(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """(cost, edits) of the best repair of turns, each given as the initial of its role and the number of its fault."""
    tails, evens = alternating(turns)
    options = [tails[name] for name in ("empty", "even") if name in tails]
    costs = {
        i: DELETE * i + UNFINISHED * (FAULTS[fault] == "truncated") + evens[i + 1]
        for i, (role, fault) in enumerate(turns)
        if role == "s" and FAULTS[fault] in ("", "truncated")
    }
    if costs and min(costs.values()) <= min(options)[0]:
        least = min(costs.values())
        first = max(i for i, cost in costs.items() if cost == least)  # deletions come before what is kept
        rest = alternating(turns[first + 1 :])[0].get("even", (2 * INSERT, "II"))
        options.append((least, "D" * first + "K" + rest[1]))
    return min(options)


def _turns(turns: DataFrame, key: str) -> DataFrame:
    """Null roles and texts become one space; ``place`` orders the turns of a conversation."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    rows = turns.select(F.col(key).alias("conversation"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.select("*", F.struct("turn", "role", F.left("text", F.lit(40)).alias("head"), F.md5("text").alias("digest")).alias("place"))


def audit_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """The faults of each conversation and its cheapest repair: a row for each ``key``.

    Columns: gaps, the numbers missing between the least and the greatest turn; blank, duplicate (role and
    text came before) and truncated turns, each counted by its first fault; illegal, neighbours whose
    roles may not follow each other; cost and ``audit``, the letters of the edits in order.

    Turns go by number, null first, then by role and by text (its first 40 characters, then
    its MD5). Null roles and texts count as one space, and null keys as one conversation.
    Turns pass in order without their texts, and a task keeps one byte for each.
    """
    rows = _turns(turns, key).withColumn("end", F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))).drop("text").repartition("conversation")
    again = F.row_number().over(Window.partitionBy("conversation", "role", F.col("place.digest")).orderBy("turn")) > 1
    fault = F.when(F.col("end") == "", 1).when(again, 2).when(~F.col("end").isin(*".!?"), 3).otherwise(0)
    first = F.left("role", F.lit(1))
    initial = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
    coded = rows.select("conversation", "turn", "place", (4 * initial + fault).cast("int").alias("code"))
    coded = coded.sortWithinPartitions("conversation", "place").drop("place")
    schema = StructType.fromDDL(f"conversation {rows.schema['conversation'].dataType.simpleString()}, {AUDIT}")
    arrow = to_arrow_schema(schema)

    def report(name, numbers: list[int], codes: bytes, repair) -> dict:
        cost, edits = repair(codes) if len(codes) <= BLOCK else repair.__wrapped__(codes)
        roles = "".join("suax"[c // 4] for c in codes)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        faults = [sum(c % 4 == f for c in codes) for f in (1, 2, 3)]
        gaps = min(numbers[1] - numbers[0] + 1 - numbers[2], (1 << 63) - 1) if numbers else 0
        return dict(zip(arrow.names, (name, gaps, *faults, illegal, cost, edits)))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair = lru_cache(200_000)(lambda codes: cheapest_edits([("suax"[c // 4], c % 4) for c in codes]))
        name, numbers, codes = None, [], bytearray()
        for batch in batches:
            out = []
            for own, turn, code in zip(*(batch.column(c).to_pylist() for c in ("conversation", "turn", "code"))):
                if codes and own != name:
                    out.append(report(name, numbers, bytes(codes), repair))
                    numbers, codes = [], bytearray()
                name = own
                codes.append(code)
                if turn is not None:
                    numbers = [numbers[0], turn, numbers[2] + (turn != numbers[1])] if numbers else [turn, turn, 1]
            yield pa.RecordBatch.from_pylist(out, schema=arrow)
        if codes:
            yield pa.RecordBatch.from_pylist([report(name, numbers, bytes(codes), repair)], schema=arrow)

    return coded.mapInArrow(audit, schema).withColumnRenamed("conversation", key)


def repair_conversations(turns: DataFrame, audits: DataFrame, key: str = "conv_id") -> DataFrame:
    """The repaired turns by the ``audits`` of :func:`audit_conversations`: ``key``, position, edit, role and text.

    Rows of a conversation follow each other in order within one partition. An audit is sorted
    before the turns of its conversation, so a task holds one audit and one batch of turns.
    """
    rows = _turns(turns, key).select("conversation", F.lit(None).cast("string").alias("audit"), "place", "role", "text")
    plans = audits.select(F.col(key).alias("conversation"), "audit")
    both = plans.unionByName(rows, allowMissingColumns=True).repartition("conversation")
    both = both.sortWithinPartitions("conversation", F.col("audit").isNull(), "place").drop("place")
    schema = StructType.fromDDL(f"conversation {rows.schema['conversation'].dataType.simpleString()}, position long, edit string, role string, text string")
    arrow = to_arrow_schema(schema)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, edits, at, position, place, out = None, "", 0, 0, 0, []

        def give(edit: str, role: str | None, text: str) -> None:
            nonlocal position, place
            system = edit == "K" and role[0] == "s"
            out.append((name, position, edit, role if edit == "K" else ("user", "assistant")[place % 2], text))
            position, place = position + 1, place + (not system)

        def insert() -> None:
            nonlocal at
            while edits[at : at + 1] == "I":
                give("I", None, "")
                at += 1

        def batch_of() -> pa.RecordBatch:
            columns = zip(*out) if out else [[] for _ in arrow.names]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

        for batch in batches:
            for own, plan, role, text in zip(*(batch.column(c).to_pylist() for c in ("conversation", "audit", "role", "text"))):
                if plan is not None:
                    insert()
                    name, edits, at, position, place = own, plan, 0, 0, 0
                    continue
                insert()
                if edits[at] != "D":
                    give(edits[at], role, text)
                at += 1
            yield batch_of()
            out.clear()
        insert()
        yield batch_of()

    return both.mapInArrow(repair, schema).withColumnRenamed("conversation", key)


def text_digests(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """(``key``, sha256) of each conversation of :func:`repair_conversations`, its turns as lines of ``role:text``.

    The hash takes the turns one after another, so they pass through in order and none is kept.
    """
    schema = StructType.fromDDL(f"conversation {repaired.schema[key].dataType.simpleString()}, sha256 string")
    arrow = to_arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, own = None, None
        for batch in batches:
            out = []
            for conversation, position, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if position == 0:
                    if own:
                        out.append({"conversation": name, "sha256": own.hexdigest()})
                    name, own = conversation, sha256()
                own.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist(out, schema=arrow)
        if own:
            yield pa.RecordBatch.from_pylist([{"conversation": name, "sha256": own.hexdigest()}], schema=arrow)

    return repaired.select(key, "position", "role", "text").mapInArrow(digest, schema).withColumnRenamed("conversation", key)
