"""The corpus pipeline from documents to tokens in the order of the mix."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

from streamtally.llm import mixing
from streamtally.llm.tables import read_columns
from streamtally.sources.sinks import materialize


def test_tokens_keep_the_order_of_the_mix(spark, sf0001, monkeypatch):
    tables = {}

    def keep(session, frame, job):
        tables[job] = materialize(session, frame, job)
        return tables[job]

    monkeypatch.setattr(corpus_pipeline, "materialize", keep)
    tokens = corpus_pipeline.run(spark, sf0001).orderBy("mix_position").collect()
    documents = read_columns(spark, sf0001, "documents", "*")
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert tables[f"corpus-{name}"].columns == documents.columns
    mixed = mixing.mix(tables["corpus-near_duplicates"]).orderBy("mix_position").select("doc_id").collect()
    assert [t.mix_position for t in tokens] == list(range(len(tokens)))
    assert [t.doc_id for t in tokens] == [m.doc_id for m in mixed]
    assert 0 < len(tokens) < documents.count()
