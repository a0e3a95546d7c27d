"""Repair of chat records whose turns are missing, doubled, cut off or under the wrong role.

A conversation may begin with a system turn; after it, user and assistant take
turns, and the assistant has the last word. Turns are kept, given another
role, deleted or inserted, each at a cost. The cheapest repair is a lightest
derivation: the item ``(i, state)`` stands for a legal rest of the
conversation from turn ``i`` on, and each edit derives one item from another.
An agenda finalises items in the order of their weights until the whole
conversation is derived.

Turns are shuffled once. A task reads a conversation's turns in order, first
without their texts to plan the edits, then with them, so it holds one short
record per turn but never all texts of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.tables import limit_batches

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

ROLES = {"u": "user", "a": "assistant"}

# Steps between states, as (before, role's initial, after). A conversation begins and may end in state 0; 1 follows the
# system turn, 2 a user turn and 3 an assistant turn.
STEPS = [(0, "s", 1), (0, "u", 2), (1, "u", 2), (2, "a", 3), (3, "u", 2)]
FINAL = (0, 3)

LEGAL_PAIRS = {"su", "ua", "au"}

# Characters that count as white space.
SPACES = " \t\n\x0b\x0c\r"

REPORT = (
    "struct<gaps: long, blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string>"
)


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of ``turns``, two characters each: the role's initial and the fault.

    Turns with fault ``x`` must be deleted, those with ``t`` cost more if they
    stay. Of repairs that cost the same, the one whose edits come first in
    ASCII order is taken.

    Weights are ordered by cost, then by the number of turns covered, then by
    the first edit. Each edit raises one of the first two, so an item's first
    weight on the agenda is its least. No two edits of one letter derive the
    same item, so the first letter decides between equal costs.
    """
    n = len(turns) // 2
    agenda: list[tuple] = []
    for state in FINAL:
        heappush(agenda, (0, 0, "", state, None))
    done: dict[tuple[int, int], tuple[str, Any]] = {}
    while agenda:
        cost, covered, edit, state, rest = heappop(agenda)
        if (covered, state) in done:
            continue
        done[covered, state] = (edit, rest)
        if (covered, state) == (n, 0):
            return cost, "".join(_edits(done, (covered, state)))
        here = (covered, state)
        before = [(start, role) for start, role, end in STEPS if end == state]
        for start, role in before:
            if role in ROLES:
                heappush(agenda, (cost + INSERT_COST, covered, INSERT, start, here))
        if covered == n:
            continue
        own, fault = turns[2 * (n - covered) - 2 : 2 * (n - covered)]
        heappush(agenda, (cost + DELETE_COST, covered + 1, DELETE, state, here))
        if fault == "x":
            continue
        stays = cost + (TRUNCATED_COST if fault == "t" else 0)
        for start, role in before:
            if role == own:
                heappush(agenda, (stays, covered + 1, KEEP, start, here))
            elif role in ROLES:
                heappush(agenda, (stays + REROLE_COST, covered + 1, REROLE, start, here))
    raise AssertionError("every conversation can be deleted")


def _edits(done: dict, item: tuple[int, int] | None) -> Iterator[str]:
    while item is not None:
        edit, item = done[item]
        yield edit


def _plan(turns: Iterable[dict]) -> dict:
    """Faults and edits of one conversation from its turns without their texts."""
    seen: set[bytes] = set()
    numbers: set[int] = set()
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    codes, illegal, last = [], 0, None
    for turn in turns:
        if turn["turn"] is not None:
            numbers.add(turn["turn"])
        fault = turn["fault"]
        if fault != "blank" and turn["digest"] in seen:
            fault = "duplicate"
        seen.add(turn["digest"])
        if fault:
            counts[fault] += 1
        initial = turn["role"][:1]
        illegal += last is not None and last + initial not in LEGAL_PAIRS
        last = initial
        codes.append((initial or " ") + {"": ".", "truncated": "t"}.get(fault, "x"))
    cost, audit = cheapest_edits("".join(codes))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return {"gaps": gaps, **counts, "illegal": illegal, "cost": cost, "audit": audit}


def _apply(audit: str, turns: Iterator[dict]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that the edits leave."""
    last = ""
    for edit in audit:
        turn = next(turns) if edit != INSERT else {"role": "", "text": ""}
        if edit == DELETE:
            continue
        role = turn["role"] if edit == KEEP else ROLES["a" if last == "u" else "u"]
        last = role[:1]
        yield role, turn["text"]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _repair(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def repaired() -> Iterator[dict]:
        for conv_id, rows in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            phases = groupby(rows, key=lambda r: r["phase"])
            report = None
            for phase, turns in phases:
                if phase == 1:
                    report = _plan(turns)
                    yield {"conv_id": conv_id, "position": 0, "report": report}
                elif phase == 2:
                    for position, (role, text) in enumerate(_apply(report["audit"], turns), 1):
                        yield {"conv_id": conv_id, "position": position, "role": role, "text": text}
            if report is None:
                yield {"conv_id": conv_id, "position": 0, "report": _plan([])}

    yield from _batched(repaired(), schema)


def _batched(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repaired conversations as rows ``conv_id, position, role, text, report``.

    ``turns`` holds conv_id, turn, role and text; other columns are left out.
    Position 0 holds a conversation's report: missing turn numbers, faults,
    breaks in the order of roles, cost and edits. Its turns follow from
    position 1, in order and in one partition. ``conversations`` (conv_id)
    names conversations that get a report even without turns.

    Turns are taken by number, those without one first; equal numbers by role
    and content. A null role or text counts as empty, a null conv_id as a
    conversation of its own. Repeated rows are duplicates.
    """
    limit_batches(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    shown = F.rtrim(text, F.lit(SPACES))
    fault = F.when(shown == "", "blank").when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    read = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), fault.alias("fault"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
    )
    phases = F.array(
        F.struct(F.lit(1).alias("phase"), F.lit(None).cast("string").alias("text")), F.struct(F.lit(2).alias("phase"), "text")
    )
    twice = read.select("conv_id", "turn", "role", "fault", "digest", F.explode(phases).alias("p"))
    rows = twice.select("conv_id", "p.phase", "turn", "role", "digest", "fault", "p.text")
    if conversations is not None:
        named = conversations.select("conv_id").distinct().withColumn("phase", F.lit(0))
        rows = rows.unionByName(named, allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "phase", "turn", "role", "digest")
    kind = dict(turns.dtypes)["conv_id"]
    schema = f"conv_id {kind}, position long, role string, text string, report {REPORT}"
    return ordered.mapInArrow(lambda batches: _repair(batches, _arrow(kind)), schema)


def _arrow(kind: str) -> pa.Schema:
    """Arrow schema of the rows that :func:`repair` returns."""
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    report = pa.struct([*[(name, pa.int64()) for name in counts], ("audit", pa.string())])
    ids = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    return pa.schema([("conv_id", ids), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("report", report)])


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's report, with the SHA-256 of its repaired turns as lines ``role:text``."""
    kind = dict(turns.dtypes)["conv_id"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[dict]:
            for conv_id, rows in groupby(_rows(batches), key=lambda r: r["conv_id"]):
                report, lines = next(rows)["report"], hashlib.sha256()
                for row in rows:
                    lines.update(("\n" * (row["position"] > 1) + f"{row['role']}:{row['text']}").encode())
                yield {"conv_id": conv_id, "report": report, "repaired_sha256": lines.hexdigest()}

        whole = _arrow(kind)
        yield from _batched(conversations(), pa.schema([whole.field("conv_id"), whole.field("report"), ("repaired_sha256", pa.string())]))

    found = repair(turns, conversations).mapInArrow(digest, f"conv_id {kind}, report {REPORT}, repaired_sha256 string")
    return found.select("conv_id", "report.*", "repaired_sha256")
