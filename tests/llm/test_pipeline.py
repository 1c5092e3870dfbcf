"""The whole way from documents to packed sequences, on odd rows and on an empty table."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline


def test_odd_documents_and_none(spark, odd_docs, no_docs, tmp_path):
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        kept = spark.read.parquet(str(tmp_path / name / "documents.parquet"))
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, str(tmp_path / name))
            assert kept.columns == docs.columns
        pieces = corpus_pipeline.run(spark, str(tmp_path / name)).collect()
        length, tokens = defaultdict(int), {}
        for p in pieces:
            length[p.sequence_id] += p.length
            tokens[p.doc_id] = p.doc_tokens
        assert all(n <= 4096 for n in length.values())
        # Of the three equal texts and their edited copy one stays; blank and repetitive texts go.
        assert len({8, 9, 10, 11} & set(tokens)) == (name == "odd") and not {0, 1, 2, 13} & set(tokens)
