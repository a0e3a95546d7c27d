"""The n-gram join on small made-up texts against all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from streamtally.llm import jaccard_join, links
from tests.llm.test_text_filters import ONE, OTHER, words


def groups_by_definition(texts: dict[int, str | None], size: int = 4) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        own = (text or "").lower().split()
        sets[i] = {tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def drifting_copies() -> dict[int, str | None]:
    """Copies that drift apart into chains, many copies of one text, texts made of common passages, and odd ones."""
    rng = random.Random(5)
    base, texts = words(1, 150, ONE).split(), {}
    for i in range(50):
        base = [w if rng.random() > 0.01 else f"new{rng.random()}" for w in base]
        texts[i] = " ".join(base)
    common = words(2, 200, OTHER).split()
    for i in range(60, 140):
        texts[i] = " ".join([f"own{i}", *common[: rng.choice([40, 41, 90, 160, 200])], f"last{i}"])
    passages = [words(50 + i, 40, ONE) for i in range(6)]
    for i in range(140, 170):
        texts[i] = "\n".join(rng.sample(passages, 4))
    texts |= {i: words(i, 90, ONE) for i in range(200, 230)}
    return texts | {300: None, 301: "", 302: "One two", 303: "one  TWO", 304: "one", 305: texts[3].upper(), 306: " \n"}


@pytest.mark.parametrize("block", [300, 2_000_000])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    """Also with blocks of few documents and many fragments."""
    monkeypatch.setattr(jaccard_join, "BLOCK_GRAMS", block)
    monkeypatch.setattr(jaccard_join, "FRAGMENT_BYTES", 40 * block)
    monkeypatch.setattr(links, "BLOCK_MEMBERS", 7 if block == 300 else 256)
    texts = drifting_copies()
    rows = [(i, t, 0.5) for i, t in texts.items()] + [(3, texts[3], 0.1), (None, texts[3], 0.1), (None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, component double")
    got = jaccard_join.similar_groups(frame).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == groups_by_definition(texts)
    assert [r.component_id for r in got if r.doc_id is None] == [None, None]


def test_empty_table(spark):
    assert jaccard_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
