"""Word co-occurrence: pairs of payload words seen in the same records, and
the clusters those pairs connect.

A record contributes the pairs of its distinct non-empty payload words;
records with more than ``max_words`` distinct words are left out, which also
bounds the pairs a single record can emit. Clusters are the connected
components of the pair graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import records as R
from streamtally.operators.components import connected_components
from streamtally.operators.counts import merge_copies
from streamtally.plans import duck_sql as D
from streamtally.sources.tables import read_table
from streamtally.functions.text import ctl_trim, split_spaces


def record_words(lines: DataFrame) -> DataFrame:
    """``line_id, words``: sorted distinct non-empty payload words of each record."""
    recs = R.with_payload(merge_copies(lines.select("line_id", "line"), ["line_id"]))
    words = F.array_sort(F.array_distinct(F.filter(F.transform(split_spaces("payload"), ctl_trim), lambda w: w != "")))
    # Records without a payload get null words and are dropped by the size test of the pairing step.
    return recs.select("line_id", words.alias("words"))


def word_pairs(records: DataFrame, max_words: int = 50, min_records: int = 2) -> DataFrame:
    """Unordered word pairs (``word_a < word_b``) and the number of records holding both.

    Each record's sorted words are exploded with their position, then each
    word is paired with the words after it by a second explode; both steps
    stay in generated code, and the pair counts combine map-side.
    """
    w = F.col("words")
    kept = records.where(w.isNotNull() & F.size(w).between(2, max_words))
    firsts = kept.select("words", F.posexplode("words").alias("i", "word_a"))
    pairs = firsts.select("word_a", F.explode(F.slice("words", F.col("i") + 2, F.size("words"))).alias("word_b"))
    counts = pairs.groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("n_records"))
    return counts.where(F.col("n_records") >= min_records)


def word_cooccurrence_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of distinct payload words occurring together in at least two records."""
    return word_pairs(record_words(read_table(spark, folder, "record_lines")))


def token_cooccurrence_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of payload words connected by co-occurrence pairs."""
    pairs = word_cooccurrence_pairs(spark, folder)
    edges = pairs.select(F.col("word_a").alias("a"), F.col("word_b").alias("b"))
    return connected_components(spark, edges, "token_cooccurrence_components").withColumnRenamed("node", "word")


# Reference SQL (DuckDB).
WORD_COOCCURRENCE_PAIRS_SQL = f"""
WITH l AS (SELECT DISTINCT ON (line_id) * FROM record_lines WHERE line IS NOT NULL),
e AS (SELECT line_id, {D.entries('line')} AS ent FROM l),
w AS (SELECT line_id, list_distinct(list_filter({D.trimmed_tokens(D.value_of('ent', 'data'))}, lambda x: x <> '')) AS ws
      FROM e WHERE {D.has_key('ent', 'data')}),
u AS (SELECT line_id, unnest(ws) AS word FROM w WHERE len(ws) BETWEEN 2 AND 50)
SELECT a.word AS word_a, b.word AS word_b, count(*)::BIGINT AS n_records
FROM u a JOIN u b ON a.line_id = b.line_id AND a.word < b.word
GROUP BY 1, 2 HAVING count(*) >= 2
"""
