"""Physical plan shape: one exchange per count, pushed filters, no Python in hot paths."""

from __future__ import annotations

from streamtally.plans import messages, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_word_count_has_one_exchange_and_partial_aggregate(spark, sf0001):
    plan = _optimized(words.word_count(spark, sf0001))
    physical = words.word_count(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert physical.count("Exchange hashpartitioning") == 1
    assert "partial_count" in physical
    assert "PythonUDF" not in plan and "BatchEvalPython" not in physical


def test_topic_filter_reaches_the_scan(spark, sf0001):
    df = messages.audit_trail_word_count(spark, sf0001)
    physical = df._jdf.queryExecution().executedPlan().toString()
    pushed = physical.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "EqualTo(topic,audit-trail)" in pushed and "IsNotNull(value)" in pushed


def test_parse_runs_once_per_row(spark, sf0001):
    df = words.tagged_payload_counts(spark.read.parquet(f"{sf0001}/record_lines.parquet"), "key1")
    plan = _optimized(df)
    assert plan.count("split(line#") == 1


def test_avro_decoding_is_the_python_step(spark, sf0001):
    plan = messages.avro_decode_typed(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan or "PythonMapInArrow" in plan
