"""Counts per kind agree with what the texts hold."""

from __future__ import annotations

from tidemark.llm.personal_data import document_personal_data
from tidemark.llm.secret_scan import document_secrets


def test_counts_per_kind(spark, work_dir):
    # Credentials and contacts are made up for the test.
    texts = ["token = abcdef99 and AKIA" + "A1" * 8 + " and " + "0a" * 12 + " and " + "1b" * 12,
             "write to a.b@example.com or c@example.org from 10.0.0.1, call +1 202 555 0100", None]
    (spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
     .write.parquet(f"{work_dir}/documents.parquet"))
    secrets = document_secrets(spark, work_dir).select("doc_id", "n_assign", "n_access", "n_hex")
    assert sorted(map(tuple, secrets.collect())) == [(0, 1, 1, 2), (1, 0, 0, 0), (2, 0, 0, 0)]
    contacts = document_personal_data(spark, work_dir).select("doc_id", "n_email", "n_ip", "n_card", "n_phone")
    assert sorted(map(tuple, contacts.collect()))[1:] == [(1, 2, 1, 0, 1), (2, 0, 0, 0, 0)]
