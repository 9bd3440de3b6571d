"""Embeddings from a table of word pieces."""

from __future__ import annotations

import os

import pytest

from tablescout.operators.sentence_model import embed_with_model, word_pieces
from tablescout.plans.retrieval_jobs import embed_documents_model

#: A made-up model with two directions.
MODEL = [("invoice", [2.0, 0.0]), ("inv", [1.0, 0.0]), ("##s", [0.0, 0.5]), ("pay", [0.0, 1.0]),
         ("[UNK]", [0.0, 0.25]), ("invoice", [2.0, 0.0])]


def test_longest_pieces_first():
    known = dict(MODEL)
    assert word_pieces("invoices", known) == ["invoice", "##s"]
    assert word_pieces("invs", known) == ["inv", "##s"]
    assert word_pieces("payment", known) == ["[UNK]"]


def test_whole_texts_are_embedded(spark):
    model = spark.createDataFrame(MODEL, "piece string, vector array<float>")
    texts = [(1, "INVOICE_inv"), (2, "pay " * 10_000 + "invoice " * 5_000), (3, " ?! "), (4, None)]
    df = spark.createDataFrame(texts, "id int, text string")
    got = {r.id: r.embedding for r in embed_with_model(df, "text", model).collect()}
    assert got[1] == pytest.approx([1.0, 0.0])
    assert got[2] == pytest.approx([0.5 ** 0.5, 0.5 ** 0.5])
    assert got[3] is None and got[4] is None


def test_documents_and_questions(spark, data_root):
    rows = embed_documents_model(spark, os.path.join(data_root, "sf0.001")).collect()
    assert {r.kind for r in rows} == {"document", "question"}
    assert all(len(r.embedding) == 384 for r in rows if r.embedding)
