"""Spelling variants of small made-up vocabularies against all pairs of words."""

from __future__ import annotations

import random

import pytest

from streamtally.llm.spelling import letter_runs, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def vocabulary(seed: int) -> dict[str, int]:
    """Words of few letters, so that many are near each other and repeat their own parts."""
    rng = random.Random(seed)
    words = {"".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(250)}
    for word in [*words]:
        at = rng.randrange(len(word))
        words |= {word[:at] + word[at + 1 :], word[:at] + "a" + word[at:], word[:at] + "ÿ" + word[at + 1 :]}
    return {w: int(5 * 1.7 ** rng.randint(0, 12)) for w in words}


@pytest.mark.parametrize("seed", [1, 2])
def test_near_words_equal_all_pairs(spark, seed):
    words = vocabulary(seed)
    frame = spark.createDataFrame([*words.items()], "word string, n long")
    got = near_words(frame).collect()
    assert len(got) == len({(r.word, r.near) for r in got})
    assert {(r.word, r.near): r.n for r in got} == {(a, b): words[b] for a in words for b in words if one_edit(a, b)}


def test_forms_and_roots(spark):
    words = {w: n for w, n in vocabulary(3).items() if len(w) >= 6}
    frame = spark.createDataFrame([*words.items(), ("rarely", 4), ("short", 900), (None, 9)], "word string, n int")
    got = {r.word: tuple(r) for r in spelling_variants(frame.selectExpr("word", "explode(sequence(1, n)) AS word_no")).collect()}
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-words[w], w), default=None)
        form[word] = best if best and words[best] >= 5 * words[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    assert any(form[w] and form[form[w]] for w in words)
    assert got == {w: (w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Abc-ÀÉx 12 Ωy"), (2, None), (3, "")], "doc_id long, text string")
    assert [(r.doc_id, r.word) for r in letter_runs(docs, "doc_id").collect()] == [(1, "abc"), (1, "ÀÉx"), (1, "y")]
    assert spelling_variants(letter_runs(docs.limit(0))).count() == 0


def test_grams_are_not_broadcast(spark):
    words = spark.createDataFrame([("sample", 9), ("samples", 5), ("simple", 7)], "word string, n long")
    found = near_words(words)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.word, r.near) for r in found.collect()} == {
        ("sample", "samples"), ("samples", "sample"), ("sample", "simple"), ("simple", "sample")
    }
