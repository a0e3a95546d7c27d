"""Co-occurrence clusters equal the connected components a union-find gives."""

from __future__ import annotations


from streamtally.operators.components import connected_components
from streamtally.plans import cooccurrence as CO


def union_find_components(pairs):
    parent: dict[str, str] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {w: find(w) for w in parent}


def test_long_chain_and_separate_clusters(spark):
    # A 40-word path (long diameter), a star and a lone pair.
    chain = [(f"w{i:03d}", f"w{i + 1:03d}") for i in range(40)]
    star = [("hub", f"s{i}") for i in range(5)]
    pairs = chain + star + [("x", "y")]
    edges = spark.createDataFrame(pairs, "a string, b string")
    got = {r.node: r.component for r in connected_components(spark, edges, "test-components").collect()}
    assert got == union_find_components(pairs)


def test_components_of_landed_records(spark, odd):
    pairs = [(r.word_a, r.word_b) for r in CO.word_cooccurrence_pairs(spark, odd).collect()]
    got = {r.word: r.component for r in CO.token_cooccurrence_components(spark, odd).collect()}
    assert got == union_find_components(pairs)
