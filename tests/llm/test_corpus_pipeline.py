import os

import corpus_pipeline
from courierlake.llm.tables import read_table, staged


def test_stages_pass_documents_on(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, root, "documents")
    columns, known = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, root), "test-stage")
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and ids and ids <= known, name
        known = ids
    last = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert {i for r in last.collect() for i in r.doc_ids} == known
