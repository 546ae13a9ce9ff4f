"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_mixing_keeps_columns_named_like_its_own(spark):
    rows = [(i, f"{source} has words {i} " * 5, source, "own", i) for i, source in enumerate(["a", "a", "b", None, "c", "b"])]
    docs = spark.createDataFrame([*rows, (9, None, "a", None, None)], "doc_id long, text string, source string, copies string, copy long")
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    got = mixed.collect()
    assert got and {tuple(r) for r in got} <= {tuple(r) for r in docs.collect()}
    assert corpus_pipeline.mix(spark, docs.limit(0), "").count() == 0
