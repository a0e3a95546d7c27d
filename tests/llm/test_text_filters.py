"""Language identification, quality rules, near duplicates and mixing on small made-up texts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtally.llm import language_id, links, mixing, near_duplicates, quality

SCHEMA = "doc_id long, text string, lang string, source string, score double, mix_slot string, verdict string"


def words(seed: int, n: int, syllables: str) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


ONE, OTHER = "th er ing on an ea", "sch ung keit ein ber zu"
MANY = " ".join(a + b for a in "bdfklmnrst" for b in "aeiou")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, words(i, 80 + i, ONE if i % 2 else OTHER), "aa" if i % 2 else "bb", f"s{i % 3}") for i in range(160)]
    rows += [(900, None, "aa", None), (901, "", None, "s1"), (902, "12 34 !!", None, None), (None, words(7, 90, ONE), "aa", "s1")]
    rows += [(903, "%%% ### $$$ &&& " * 40, "aa", "s0"), (904, "word again and again it goes on so " * 30, "aa", "s0"), (5, rows[5][1], "aa", "s2")]
    return spark.createDataFrame([(*r, 0.5, "x", "y") for r in rows], SCHEMA)


def test_languages_are_told_apart(docs):
    filters = language_id.learn_filters(docs.where("doc_id % 3 = 0"))
    got = {r.doc_id: r for r in language_id.identify(docs, filters, "doc_id").collect()}
    assert len(got) == docs.select("doc_id").distinct().count()
    assert all(got[i].lang_pred == ("aa" if i % 2 else "bb") for i in range(160))
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (900, 901, 902))


def test_nothing_learned_means_no_language(docs):
    filters = language_id.learn_filters(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, filters).collect()} == {"und"}


def repeats_by_definition(text: list[str], window: int = 8) -> int:
    runs = [tuple(text[i : i + window]) for i in range(len(text) - window + 1)]
    return len({i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(window)})


@pytest.mark.parametrize("seed", range(8))
def test_repeated_words(seed):
    rng = random.Random(seed)
    text = [rng.choice("ab") for _ in range(rng.randint(0, 60))]
    assert quality.repeated_words([w.encode() for w in text]) == repeats_by_definition(text)


def test_base_counts():
    assert quality.base_counts("a b\né#\n \na b\né#\r") == (6, 8, 2, 1, 0)
    assert quality.base_counts(None) == quality.base_counts("") == (0, 0, 0, 0, 0)


def test_byte_model_is_a_distribution():
    text = words(1, 400, ONE).encode()
    grams = np.concatenate([g for g, _, _ in quality.gram_blocks([text], 3)])
    longest = quality.GramCounts.complete(*np.unique(grams, return_counts=True))
    model = quality.fit_model(longest, longest.shorter(2), order=3)
    for context in (b"th", b"er", b"zz"):
        start = np.uint32(int.from_bytes(context, "big") << 8)
        assert np.exp(-model.surprise(start + np.arange(256, dtype=np.uint32))).sum() == pytest.approx(1, abs=1e-6)


def test_odd_documents_are_rejected_and_plain_ones_kept(docs):
    got = [(r.row.doc_id, r.verdict) for r in quality.judge(docs, keep=docs.columns).collect()]
    assert len(got) == docs.count()
    assert {i for i, v in got if not v.kept} == {900, 901, 902, 903, 904}
    assert {i for i, v in got if v.base_failed} >= {900, 901, 902, 904}
    assert quality.judge(docs.limit(0), keep=["doc_id"]).count() == 0


def test_documents_of_rare_languages_are_judged(spark, docs):
    rare = [(950, words(9, 90, "%% ## $& <>"), "cc"), (951, words(3, 90, ONE), "cc")]
    both = docs.select("doc_id", "text", "lang").union(spark.createDataFrame(rare, "doc_id long, text string, lang string"))
    got = quality.judge(both, keep=["doc_id"]).where("row.doc_id IN (950, 951)").collect()
    assert {r.row.doc_id: (r.verdict.base_failed, r.verdict.kept) for r in got} == {950: (False, False), 951: (False, True)}


def similar(a: set, b: set) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def groups_by_definition(texts: dict[int, str | None], size: int) -> dict[int, int]:
    sets = {i: set(near_duplicates.shingle_set(t, size).tolist()) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if similar(sets[a], sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("members", [4, 256])
def test_groups_equal_all_pairs(spark, monkeypatch, members):
    """Also with buckets cut into blocks of four members."""
    monkeypatch.setattr(links, "BLOCK_MEMBERS", members)
    rng = random.Random(3)
    base, texts = words(1, 120, ONE).split(), {}
    for i in range(60):  # copies that drift apart, so that groups are chains
        base = [w if rng.random() > 0.012 else f"new{rng.random()}" for w in base]
        texts[i] = " ".join(base)
    texts |= {100: words(9, 100, OTHER), 101: None, 102: "", 103: "one two", 104: "One  TWO", 105: "one", 106: texts[3].upper()}
    rows = [(i, t) for i, t in texts.items()] + [(3, texts[3]), (None, texts[3])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(frame, 4).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == groups_by_definition(texts, 4)
    assert [r.kept for r in got if r.doc_id is None] == [False]
    left = near_duplicates.without_near_duplicates(frame, 4)
    assert left.where("doc_id is not null").count() == len(set(groups_by_definition(texts, 4).values()))


@pytest.mark.parametrize("quotas", [[1], [1, 2, 3], [333, 333, 334], [1] * 20 + [80], [5, 0, 1, 7, 13]])
def test_no_source_is_a_block_off_its_share(quotas):
    order = np.concatenate([*mixing.pfair_order(quotas)])
    slots = np.arange(1, len(order) + 1)
    for source, quota in enumerate(quotas):
        assert (np.abs(np.cumsum(order == source) - slots * quota / len(order)) < 1).all()


def test_shares_do_not_drift():
    weights = np.array([0.7, 0.2, 0.1])
    order = np.concatenate([*mixing.pfair_order([70_000, 20_000, 10_000], weights)])
    placed = np.cumsum(order[:, None] == np.arange(3), axis=0)
    assert (np.abs(placed - np.arange(1, 100_001)[:, None] * weights) < 1).all()


def fair_shares(blocks: list[int], weights: list[float]) -> np.ndarray:
    """Blocks of each source after each slot if slots could be shared."""
    left, weight, out = np.array(blocks, dtype=float), np.array(weights, dtype=float), []
    for _ in range(sum(blocks)):
        room = 1.0
        while room > 1e-9 and (left > 1e-9).any():
            active = np.where(left > 1e-9, weight, 0)
            step = min(room / active.sum(), (left[active > 0] / active[active > 0]).min())
            left -= step * active
            room -= step * active.sum()
        out.append(blocks - left)
    return np.array(out)


def test_order_places_every_block_once():
    blocks, weights = [1, 17, 2500, 40], [1, 2, 3, 4]
    order = np.concatenate([*mixing.pfair_order(blocks, weights)])
    assert np.bincount(order).tolist() == blocks
    placed = np.cumsum(order[:, None] == np.arange(4), axis=0)
    assert (np.abs(placed - fair_shares(blocks, weights)) < 1 + 1e-6).all()


def blocks_of(mixed, names: list[str]) -> np.ndarray:
    """Blocks of each source placed after each slot of a mix."""
    slots = sorted({(r.mix_slot, r.source) for r in mixed.select("mix_slot", "source").collect()})
    assert [slot for slot, _ in slots] == list(range(len(slots)))
    return np.cumsum([[source == name for name in names] for _, source in slots], axis=0)


def test_small_sources_keep_to_their_weights(spark):
    weights = {"a": 19.0} | {f"b{i}": 1.0 for i in range(19)}
    names = list(weights)
    docs = spark.range(20 * 32).selectExpr("id AS doc_id", "IF(id % 20 = 0, 'a', concat('b', id % 20 - 1)) AS source")
    placed = blocks_of(mixing.mix(docs, weights, block_docs=4), names)
    assert (np.abs(placed - fair_shares([8] * 20, [*weights.values()])) < 1 + 1e-6).all()
    assert placed[15, 0] == 8


def test_every_source_has_a_weight_of_its_own(spark):
    docs = spark.range(150 * 12).selectExpr("id AS doc_id", "concat('s', id % 150) AS source")
    placed = blocks_of(mixing.mix(docs, block_docs=4), [f"s{i}" for i in range(150)])
    assert (np.abs(placed - np.arange(1, 451)[:, None] / 150) < 1).all()


def test_mix_keeps_every_row(docs):
    mixed = mixing.mix(docs, {"s0": 3, "s1": 1}, block_docs=4)
    rows = mixed.collect()
    assert len(rows) == docs.count() == len({r.mix_position for r in rows})
    assert sorted(mixed.columns) == sorted([*docs.columns, "mix_position"])
    assert mixing.mix(docs.limit(0)).count() == 0


def sentences(seed: int, n: int, order: random.Random | None = None) -> str:
    """Made-up sentences; with ``order`` their words are shuffled."""
    rng = random.Random(seed)
    text = " ".join(words(rng.random(), rng.randint(4, 10), MANY).capitalize() + "." for _ in range(n))
    return " ".join(order.sample(text.split(), text.count(" ") + 1)) if order else text


@pytest.mark.parametrize("size", [12, 120])
def test_disordered_and_monotonous_texts_are_rejected(spark, size):
    order = random.Random(1)
    rows = [(i, sentences(i, 60), "aa") for i in range(size)]
    rows += [(1000 + i, sentences(i, 60, order), "aa") for i in range(size // 10)]
    rows += [(2000, " ".join(order.choices(["tila", "tane", "mido"], k=300)), "aa")]
    got = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), keep=["doc_id"]).collect()
    verdicts = {r.row.doc_id: r.verdict for r in got}
    assert not any(v.base_failed for v in verdicts.values())
    assert {i for i, v in verdicts.items() if v.kept} == set(range(size))
    assert verdicts[2000].perplexity < verdicts[2000].low
    assert all(v.perplexity > v.high for i, v in verdicts.items() if 1000 <= i < 2000)


def test_rare_grams_are_left_to_shorter_ones(spark, monkeypatch):
    rows = spark.createDataFrame([(sentences(i, 60),) for i in range(20)], "text string")
    full = quality.learn_model(rows)
    monkeypatch.setattr(quality, "MODEL_GRAMS", 500)
    small = quality.learn_model(rows)
    assert len(small.grams[-1]) <= 500 < len(full.grams[-1])
    start = np.uint32(int.from_bytes(b"ing", "big") << 8)
    for model in (full, small):
        assert np.exp(-model.surprise(start + np.arange(256, dtype=np.uint32))).sum() == pytest.approx(1, abs=1e-5)


def test_known_language_fills_missing_labels(docs):
    filters = language_id.learn_filters(docs.where("doc_id % 3 = 0"))
    unlabelled = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    got = language_id.with_known_language(unlabelled, filters)
    assert got.columns == docs.columns
    langs = {r.doc_id: r.lang for r in got.collect()}
    assert all(langs[i] == ("aa" if i % 2 else "bb") for i in range(160))
    assert not {900, 901, 902} & set(langs)
