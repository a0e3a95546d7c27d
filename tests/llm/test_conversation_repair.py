"""Repairs of small conversations, made up for the tests, against all repairs there are."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from streamtally.llm.conversation_repair import cheapest_edits, repair, repair_digests


def all_repairs(turns: list[tuple[str, str]], inserts: int):
    """Cost, edits and role initials of every way to edit ``turns``, legal or not."""
    if inserts:
        for role in "ua":
            for cost, edits, roles in all_repairs(turns, inserts - 1):
                yield cost + 5, "I" + edits, role + roles
    if not turns:
        yield 0, "", ""
        return
    (own, fault), rest = turns[0], turns[1:]
    for cost, edits, roles in all_repairs(rest, inserts):
        yield cost + 2, "D" + edits, roles
        if fault != "x":
            stays = cost + 5 * (fault == "t")
            yield stays, "K" + edits, own + roles
            for role in "ua":
                yield stays + 1, "R" + edits, role + roles


@pytest.mark.parametrize("seed", range(60))
def test_cheapest_edits_equal_exhaustive_search(seed):
    rng = random.Random(seed)
    turns = [(rng.choice("suuaa "), rng.choice("....tx")) for _ in range(rng.randint(0, 5))]
    legal = [(cost, edits) for cost, edits, roles in all_repairs(turns, 2) if re.fullmatch("(s?(ua)+)?", roles)]
    assert cheapest_edits("".join(a + b for a, b in turns)) == min(legal)


TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "One?"), (2, 1, "user", "Two."), (2, 1, "user", "Two."), (2, 4, "assistant", " \n"),
    (3, None, None, "Who?"), (3, 7, "tool", "It works."), (3, 9, "assistant", "cut o"), (None, 0, "user", None),
]


def test_reports_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn int, role string, text string, report string")
    named = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    rows = repair(turns, named).collect()
    reports = {r.conv_id: tuple(r.report) for r in rows if r.position == 0}
    assert reports == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 0, 2, 5, "KRDD"), 3: (1, 0, 0, 1, 2, 4, "RRD"),
        9: (0, 0, 0, 0, 0, 0, ""), None: (0, 1, 0, 0, 0, 2, "D"),
    }
    texts = {}
    for r in rows:
        if r.position:
            texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[2] == ["user:One?", "assistant:Two."] and texts[3] == ["user:Who?", "assistant:It works."]
    digests = {r.conv_id: r.repaired_sha256 for r in repair_digests(turns, named).collect()}
    assert digests == {i: hashlib.sha256("\n".join(texts.get(i, [])).encode()).hexdigest() for i in reports}
    assert repair_digests(turns.limit(0)).count() == 0


def test_long_conversation(spark):
    """One conversation of many turns and texts much longer than usual."""
    turns = spark.range(20_001).selectExpr(
        "7L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, repeat(' word', 200), '.') AS text"
    )
    row = repair_digests(turns).first()
    assert (row.cost, row.audit.count("K"), row.audit.count("D")) == (2, 20_000, 1)
