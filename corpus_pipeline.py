"""Prepare the ``documents`` table for training, in five stages.

Each stage takes all documents its predecessor kept and is written to the
shared work folder before the next one reads it, so a lost executor or a
restart costs one stage at most.

Documents may have further columns of any name, which all stages but the last
pass on unchanged.  Null and empty texts are kept until the sources are mixed,
which takes no document without words.  Documents with the same id share what
is decided about them, and so do those without one.  An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.personal_data import mask_personal_data
from tidemark.llm.source_mix import mix_sources
from tidemark.llm.subwords import MODEL_FILE, encode_documents
from tidemark.llm.toxicity import score_toxicity
from tidemark.session import new_work_dir
from tidemark.sources.inputs import read_input


def _with_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Each ``document`` with the ``decision`` on it; rows without an id are matched by that.

    Both are structs, so no column of the documents can clash with one of a stage."""
    return docs.select(F.struct("*").alias("document")).join(
        decisions.select(F.struct("*").alias("decision")),
        F.col("document.doc_id").eqNullSafe(F.col("decision.doc_id")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not called toxic, judged by models learned from ``labels``."""
    scores = score_toxicity(docs, read_input(spark, sf_dir, "labels"))
    fine = scores.groupBy("doc_id").agg(F.max("predicted").alias("toxic")).where("toxic = 0")
    return _with_decisions(docs, fine).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return _with_decisions(docs, kept).select("document.*").dropDuplicates(["doc_id", "text"])


def mask_contacts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by the name of its kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, none to three times."""
    times = (mix_sources(docs).where("taken > 0").groupBy("doc_id")
             .agg(F.max((F.col("taken") / F.col("size")).cast("int")).alias("times")))
    return (_with_decisions(docs, times)
            .select("document", F.explode(F.sequence(F.lit(1), "decision.times"))).select("document.*"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_contacts),
    ("source mix", mix_to_weights),
    ("subwords", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the tokens of the prepared corpus."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
