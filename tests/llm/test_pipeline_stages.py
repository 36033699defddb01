from __future__ import annotations

import corpus_pipeline
from tidemart.llm.storage import documents


def test_every_stage_keeps_columns_and_removes_its_own(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = documents(spark, folder)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        assert kept.columns == docs.columns
        assert docs.count() * 0.6 < kept.count() <= docs.count()
        docs = kept
    pieces = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.count() < documents(spark, folder).count()
    assert corpus_pipeline.run(spark, folder).count() == pieces.count()
