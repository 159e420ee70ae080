"""The whole pipeline over a small folder of test tables."""

import corpus_pipeline
from linkrank.llm.cells import table
from linkrank.llm.personal_data import pattern_spans


def test_stages_pass_on_documents(spark, sf_small):
    docs = table(spark, sf_small, "documents")
    columns, before = docs.columns, {r.doc_id for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small)
        rows = docs.collect()
        assert docs.columns == columns and {r.doc_id for r in rows} <= before
        docs, before = spark.createDataFrame(rows, docs.schema), {r.doc_id for r in rows}
    assert not any(pattern_spans(r.text or "") for r in rows)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == before


def test_run(spark, sf_small):
    assert corpus_pipeline.run(spark, sf_small).where("offset = 0").count() > 0
