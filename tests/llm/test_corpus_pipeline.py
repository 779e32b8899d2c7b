"""The stages in turn: columns, rows and decisions."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.sources.inputs import read_input


def test_each_stage_passes_documents_on(spark):
    for scale in ("sf0.01", "odd"):
        docs = read_input(spark, data_dir(scale), "documents")
        names, counts = docs.columns, [docs.count()]
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, data_dir(scale)).checkpoint()
            counts.append(docs.count())
            if name != "subwords":
                assert docs.columns == names
            if name == "near duplicates":
                assert near_duplicates(docs).where("not kept").count() == 0
        whole, civil, single, masked, mixed, encoded = counts
        assert whole > civil > single > 0.6 * whole
        assert masked == single and encoded == mixed
        assert docs.where("not lossless").count() == 0


def test_further_columns_and_empty_tables(spark):
    docs = read_input(spark, data_dir("odd"), "documents")
    more = ["toxic", "time", "times", "decided_id", "document", "decision", "kept", "taken"]
    docs = docs.select("*", *[F.concat(F.lit(f"{name} "), F.xxhash64("doc_id").cast("string")).alias(name) for name in more])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), data_dir("odd")).isEmpty()
        docs = stage(spark, docs, data_dir("odd")).checkpoint()
        assert not docs.isEmpty()
        for column in more:
            assert docs.where(~F.col(column).eqNullSafe(F.concat(
                F.lit(f"{column} "), F.xxhash64("doc_id").cast("string")))).isEmpty(), (name, column)
    assert corpus_pipeline.encode(spark, docs.limit(0), data_dir("odd")).isEmpty()
