"""Licence notices in documents, found through a positional index of rare words.

Each notice template is indexed by its words and their places. For a document
that holds an anchor word of any template, the words of each template's key
phrases that are rarest in the corpus (by inverse document frequency) are
looked up. Every hit says where a template would start; a start on which all
its hits agree is verified by the template's key phrases, which must stand at
their places. A notice that passes has all those words in place, so none is
missed, however many notices a document holds.

Everything is expressed in Spark SQL functions, within each row. The templates
are part of this module, so the index has a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.tables import read_columns
from streamtally.sources.sinks import materialize

# Words are runs of digits, letters and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that name a licence by themselves, and their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Label, notice text, and the phrases of the notice that must be there.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0", ["apache license version 2 0"]),
    ("gpl", "licensed under the gnu general public license", ["gnu general public license"]),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation", ["gnu general public license", "free software foundation"]),
    ("lgpl", "under the terms of the gnu lesser general public license", ["gnu lesser general public license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ["permission is hereby granted", "copy of this software"]),
    ("mit", "released under the mit license", ["mit license"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ["source and binary forms", "are permitted"]),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    ("cc-by", "licensed under a creative commons attribution license", ["creative commons attribution license"]),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike license", ["attribution sharealike license"]),
    ("cc-by", "licensed under cc by 4 0", ["cc by 4 0"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa"]),
    ("all-rights-reserved", "all rights reserved", ["all rights reserved"]),
]

# Every template's key phrases and every phrase hold a match of one of these, whatever stands between the words.
ANCHORS = ("license", "reserved", "permission", "binary", r"cc[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+by")

# Rarest words of each template that are looked up; as many hits must agree on where a template starts.
AGREEING_HITS = 2

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> Column:
    return F.array(*[F.lit(w) for w in text.split()])


def _vocabulary() -> list[str]:
    return sorted({w for _, text, _ in TEMPLATES for w in text.split()})


def tokens(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, the template words it holds (``own``) and, where an anchor occurs, its lower-case ``words`` (else null)."""
    text = F.coalesce("text", F.lit(""))
    anchored = text.rlike("(?i)" + "|".join(ANCHORS))
    found = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))
    return docs.withColumns({
        "n_words": F.size(found).cast("long"),
        "own": F.array_intersect(found, F.array(*[F.lit(w) for w in _vocabulary()])),
        "words": F.when(anchored, found),
    })


def word_weights(found: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every template word among all documents."""
    counts = found.select(F.explode("own").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()
    seen = {r["word"]: r["n"] for r in counts}
    total = found.count()
    return {w: math.log((total + 1) / (seen.get(w, 0) + 0.5)) for w in _vocabulary()}


def phrase_starts(phrase: str) -> Column:
    """Places in ``words`` where the phrase's words stand in a row."""
    want = phrase.split()
    places = F.sequence(F.lit(0), F.size("words") - len(want))
    here = lambda i: reduce(Column.__and__, [F.get("words", i + k) == w for k, w in reversed(list(enumerate(want)))])
    return F.when(F.size("words") >= len(want), F.filter(places, here)).otherwise(F.array().cast("array<int>"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body's own functions use it."""
    return F.get(F.transform(F.array(value), body), 0)


def rare_words(weights: dict[str, float]) -> list[str]:
    """The words to look up: of each template's key phrases the ``AGREEING_HITS`` of highest weight."""
    rarest = lambda keys: sorted(set(" ".join(keys).split()), key=lambda w: (-weights[w], w))[:AGREEING_HITS]
    return sorted({w for _, _, keys in TEMPLATES for w in rarest(keys)})


def template_matches(weights: dict[str, float]) -> Column:
    """``label, share`` of each verified template; share is the part of its words that stand at their places."""
    postings = F.create_map(*[
        x
        for w in rare_words(weights)
        for x in (
            F.lit(w),
            F.array(*[
                F.struct(F.lit(t).alias("t"), F.lit(i).alias("at"))
                for t, (_, text, _) in enumerate(TEMPLATES) for i, own in enumerate(text.split()) if own == w
            ]),
        )
    ])
    places = F.sequence(F.lit(0), F.size("words") - 1)
    hits = F.filter(places, lambda i: F.get("words", i).isin(rare_words(weights)))
    starts = F.array_sort(F.flatten(F.transform(hits, lambda i: F.transform(
        F.element_at(postings, F.get("words", i)), lambda p: F.struct(p["t"].alias("t"), (i - p["at"]).alias("start"))
    ))))
    agreed = let(starts, lambda all_: F.array_distinct(F.filter(all_, lambda x, i: F.get(all_, i + AGREEING_HITS - 1) == x)))

    def verified(x: Column) -> Column:
        """Whether the key phrases of the template stand at their places."""
        tests = F.lit(False)
        for t, (_, text, keys) in enumerate(TEMPLATES):
            words = text.split()
            places = sorted({text[: text.index(key)].count(" ") + k for key in keys for k in range(len(key.split()))})
            tests = F.when(x["t"] == t, reduce(Column.__and__, [F.get("words", x["start"] + k) == words[k] for k in places])).otherwise(tests)
        return F.coalesce(tests, F.lit(False))

    texts = F.array(*[_words(text) for _, text, _ in TEMPLATES])
    labels = F.array(*[F.lit(label) for label, _, _ in TEMPLATES])

    def match(x: Column) -> Column:
        want = F.get(texts, x["t"])
        same = F.filter(want, lambda w, k: F.coalesce(F.get("words", x["start"] + k) == w, F.lit(False)))
        return F.struct(F.get(labels, x["t"]).alias("label"), (F.size(same) / F.size(want)).alias("share"))

    return F.transform(F.filter(agreed, verified), match)


def scan(docs: DataFrame) -> DataFrame:
    """Licences named in each row of ``docs`` (doc_id, text).

    ``n_base`` counts the places of the plain phrases, ``first_word`` and
    ``last_word`` are the first and last word at which one starts.
    ``base_labels`` come from these, ``labels`` also from templates; both are
    sorted and joined by commas (empty: none). ``score`` is the largest part
    of a phrase or template found in place. A null text has no words. Rows
    that repeat are scanned each on their own; other columns are not read.
    """
    found = materialize(docs.sparkSession, tokens(docs.select("doc_id", "text")).drop("text"), "license-words")
    matches = template_matches(word_weights(found))
    none = F.array().cast("array<string>")
    held = F.col("words").isNotNull()
    found = found.withColumns({f"at_{label}": F.when(held, phrase_starts(phrase)) for phrase, label in PHRASES.items()})
    found = found.withColumn("matches", F.when(held, matches))
    places = F.concat(*[F.col(f"at_{label}") for label in PHRASES.values()])
    base = F.filter(F.array(*[F.when(F.size(f"at_{label}") > 0, F.lit(label)) for label in PHRASES.values()]), lambda x: x.isNotNull())
    every = F.array_union(F.col("base"), F.coalesce(F.transform("matches", lambda m: m["label"]), none))
    return found.withColumns({"places": places, "base": base}).select(
        "doc_id",
        "n_words",
        F.when(held, F.size("places")).otherwise(0).cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score."""
    return scan(read_columns(spark, folder, "documents", "doc_id", "text"))
