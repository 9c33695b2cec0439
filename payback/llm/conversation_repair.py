"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or a question and an answer, repeated, with a system message before them if any.
Rows may be kept, given the other role or deleted, and empty messages may be inserted. The cheapest list of edits is
a shortest path through a lattice: a node says how many rows are done and which role came last, an edge is an
edit. Two searches run towards each other, one from the first row and one from the last, each with a heap of
its own. Once no cheaper path can be left, and all equally cheap meetings are seen, the least list of edits by letter wins.

Edits and their costs: ``K`` keep 0, ``R`` change the role to user or assistant 2, ``D`` delete 3, ``I`` insert an empty
message 2. A truncated message that stays adds 1. Blank messages and repeats have to go.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a conversation that one search covers. Longer conversations are searched in parts, which are then joined.
PART = 256
#: Parts that are joined at a time. Few, since each search holds the letters of all its ways.
JOINED = 8
KEEP, ROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
BLANKS = " \t\n\x0b\x0c\r"

# States: nothing yet, after a system message, after a user's, after an assistant's.
_STATES = range(4)
_SOUND_ENDS = (0, 3)
_AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_NEXT = {0: (2, "user"), 1: (2, "user"), 2: (3, "assistant"), 3: (2, "user")}
_LEGAL = {"su", "ua", "au"}

#: An edge: the state before, the state after, its cost and the letters of its edits.
Edge = tuple[int, int, int, str]
_INSERTS = [(state, after, INSERT, "I") for state, (after, _) in _NEXT.items()]


def _row_edges(code: str) -> list[Edge]:
    """The edits of one row. Its code is the role's initial (``o`` for others), in upper case if truncated, or ``x`` if it must go."""
    edges = [(state, state, DELETE, "D") for state in _STATES]
    if code == "x":
        return edges
    extra = TRUNCATED if code.isupper() else 0
    edges += [(state, after, KEEP + extra, "K") for (state, role), after in _AFTER.items() if role == code.lower()]
    return edges + [(state, after, ROLE + extra, "R") for state, (after, _) in _NEXT.items()]


def cheapest_path(steps: list[list[Edge]], inserts: list[Edge], starts: Iterable[int], ends: Iterable[int]) -> tuple[int, str] | None:
    """The least cost from a start before the first step to an end after the last, and the least letters at that cost.

    ``steps`` holds the edges that lead past each row; ``inserts`` may be used between any two rows. Of two
    different ways to a node at equal cost, neither's letters can begin the other's, since each insertion costs something.
    So the least letters to a node stay the least however the path goes on.
    """
    last = len(steps)
    goals = {(last, end) for end in ends}
    sources = {(0, start) for start in starts}
    forward: list[dict[int, list[Edge]]] = [{} for _ in range(last + 1)]
    backward: list[dict[int, list[Edge]]] = [{} for _ in range(last + 1)]
    for at in range(last + 1):
        for moved, edges in ((0, inserts), (1, steps[at] if at < last else [])):
            for before, after, cost, letters in edges:
                forward[at].setdefault(before, []).append((moved, after, cost, letters))
                backward[at + moved].setdefault(after, []).append((-moved, before, cost, letters))
    # Heaps order by cost, then by rows done, so that a free edge never leads back to a settled node.
    heaps = [[(0, 0, "", node) for node in sorted(sources)], [(0, 0, "", node) for node in sorted(goals)]]
    settled: list[dict[tuple[int, int], tuple[int, str]]] = [{}, {}]
    best: tuple[int, str] | None = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, done, letters, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = (cost, letters)
        if node in (sources if side else goals):
            best = min(best or (cost, letters), (cost, letters))
        at, state = node
        for moved, other, more, edit in (backward if side else forward)[at].get(state, []):
            there = (at + moved, other)
            path = edit + letters if side else letters + edit
            if there in settled[1 - side]:
                rest, rest_letters = settled[1 - side][there]
                whole = (cost + more + rest, rest_letters + path if side else path + rest_letters)
                best = min(best or whole, whole)
            if there not in settled[side]:
                heapq.heappush(heaps[side], (cost + more, done + abs(moved), path, there))
    return best


def _across(steps: list[list[Edge]], inserts: list[Edge]) -> list[Edge]:
    """The cheapest way past all ``steps`` for each state before and after them, as edges of a coarser lattice."""
    found = [(a, b, cheapest_path(steps, inserts, [a], [b])) for a in _STATES for b in _STATES]
    return [(a, b, *path) for a, b, path in found if path]


@lru_cache(20_000)
def _short_edits(codes: str) -> tuple[int, str]:
    return cheapest_path([_row_edges(code) for code in codes], _INSERTS, [0], _SOUND_ENDS)


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a conversation, given the codes of its rows."""
    if len(codes) <= PART:
        return _short_edits(codes)
    parts = [_across([_row_edges(code) for code in codes[at : at + PART]], _INSERTS) for at in range(0, len(codes), PART)]
    while len(parts) > JOINED:
        parts = [_across(parts[at : at + JOINED], []) for at in range(0, len(parts), JOINED)]
    return cheapest_path(parts, [], [0], _SOUND_ENDS)


def find_faults(rows: DataFrame) -> DataFrame:
    """``rows`` with ``fault``: ``blank``, ``duplicate``, ``truncated`` or null, whichever comes first in this order."""
    text = F.rtrim("text", F.lit(BLANKS))
    earlier = "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn NULLS FIRST) > 1"
    return rows.withColumn("_again", F.expr(earlier)).select(
        *rows.columns,
        F.when(text == "", "blank")
        .when(F.col("_again"), "duplicate")
        .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated")
        .alias("fault"),
    )


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_PLAN = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in _COUNTS), ("audit", pa.string())])
_REPAIR = _PLAN.append(pa.field("repaired_sha256", pa.string()))
_DDL = f"conv_id bigint, {', '.join(f'{name} bigint' for name in _COUNTS)}, audit string"


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """The rows of each conversation, read one batch at a time."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    return groupby(rows, itemgetter(0))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5_000) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in some], schema)


def _plan(conv_id: int, rows: Iterator[tuple]) -> tuple:
    """Faults and the cheapest edits of one conversation. Its rows are (conv_id, turn, role's initial, fault), in order."""
    codes, faults, illegal, before = [], dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, ""
    first = last = None
    turns = 0
    for _, turn, initial, fault in rows:
        if turn is not None and turn != last:
            first, last, turns = turn if first is None else first, turn, turns + 1
        illegal += bool(codes) and before + initial not in _LEGAL
        before = initial
        code = initial if initial in ("s", "u", "a") else "o"
        if fault:
            faults[fault] += 1
            code = code.upper() if fault == "truncated" else "x"
        codes.append(code)
    gaps = last - first + 1 - turns if turns else 0
    return conv_id, gaps, *faults.values(), illegal, *cheapest_edits("".join(codes))


def apply_edits(audit: str, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The repaired (role, text) rows of a conversation, made while its rows are read one by one."""
    state = 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "K":
            state = _AFTER[state, role[0]]
        elif edit != "D":
            state, role = _NEXT[state]
        if edit != "D":
            yield role, text


def _repair(conv_id: int, rows: Iterator[tuple]) -> tuple:
    """The plan of a conversation with the digest of its repaired rows; the plan comes first, then the rows in order."""
    plan = next(rows)[3:]
    digest, between = hashlib.sha256(), b""
    for role, text in apply_edits(plan[-1], (row[1:3] for row in rows)):
        digest.update(between + f"{role}:{text}".encode())
        between = b"\n"
    return conv_id, *plan, digest.hexdigest()


def plan_repairs(rows: DataFrame) -> DataFrame:
    """One row for each conversation with its faults and the cheapest edits, see :func:`repair_conversations`."""
    ordered = find_faults(rows.repartition("conv_id")).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    codes = ordered.select("conv_id", "turn", F.left("role", F.lit(1)), "fault")
    return codes.mapInArrow(lambda batches: _batches((_plan(*c) for c in _by_conversation(batches)), _PLAN), _DDL)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: what is wrong with it, the cheapest repair and the digest of the repaired text.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows are taken by
    turn, missing turns first, and within a turn by role and text. Returned are

    * ``gaps``: turn numbers missing between the first and the last; rows without a turn do not count;
    * ``blank``, ``duplicate``, ``truncated``: rows without text, rows that repeat an earlier role and text, and
      rows that do not end a sentence; each row counts once, in this order;
    * ``illegal``: neighbours whose roles cannot follow each other;
    * ``cost`` and ``audit``: the cheapest edits, a letter each, and what they cost;
    * ``repaired_sha256``: SHA-256 of the repaired rows as ``role:text``, joined by line feeds.

    A null role or text counts as empty. A table without rows gives none.

    A digest covers a whole conversation in order, so its rows pass through one task, but one by one: only a letter
    for each row is held. The plan of a conversation travels ahead of its rows.
    """
    texts = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *texts)
    plans = plan_repairs(rows).withColumn("_row", F.lit(0))
    streamed = rows.withColumn("_row", F.lit(1)).unionByName(plans, allowMissingColumns=True).repartition("conv_id")
    ordered = streamed.sortWithinPartitions("conv_id", "_row", F.asc_nulls_first("turn"), "role", "text")
    return ordered.select("conv_id", "role", "text", *_PLAN.names[1:]).mapInArrow(
        lambda batches: _batches((_repair(*c) for c in _by_conversation(batches)), _REPAIR), f"{_DDL}, repaired_sha256 string"
    )
