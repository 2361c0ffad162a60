"""The stages of the corpus pipeline keep whatever columns documents have."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridcast.llm.text import documents

CLASHING = ["grade", "tail", "expected_grade", "selected", "_text", "component", "set_id", "item_id", "spans", "a b"]


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    return documents(spark, sf0001).withColumns({c: F.concat(F.lit(f"{c} "), F.col("doc_id").cast("string")) for c in CLASHING})


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_clashing_columns(spark, sf0001, docs, stage):
    kept = stage(spark, docs, sf0001)
    assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    same = ["doc_id", "lang", "source", *[f"`{c}`" for c in CLASHING]]
    assert kept.select(*same).exceptAll(docs.select(*same)).count() == 0
    empty = stage(spark, docs.limit(0), sf0001)
    assert empty.columns == docs.columns and empty.count() == 0


def test_pipeline_encodes_what_it_kept(spark, sf0001):
    made = corpus_pipeline.run(spark, sf0001)
    assert 0 < made.count() < documents(spark, sf0001).count() and made.where("not decoded_same").count() == 0
