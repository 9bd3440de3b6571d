"""Nearest-neighbour operators against a brute-force scorer, on vectors the tests build."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablescout.functions import vectors
from tablescout.functions.vectors import round_distance
from tablescout.operators import retrieval

SCHEMA_Q = "qid bigint, embedding array<float>"
SCHEMA_C = "cid string, embedding array<float>"


def brute_force(queries, corpus, k, exclude_self=False):
    """Exact top-k by (rounded distance, id) with plain Python loops."""
    out = {}
    for qid, qv in queries:
        if qv is None or not any(qv):
            continue
        q = np.asarray(qv, dtype=np.float64)
        scored = []
        for cid, cv in corpus:
            if cv is None or not any(cv) or (exclude_self and cid == qid):
                continue
            c = np.asarray(cv, dtype=np.float64)
            d = 1 - float(q @ c) / (np.sqrt(q @ q) * np.sqrt(c @ c))
            scored.append((round_distance(np.array([d]))[0], cid))
        scored.sort()
        out[qid] = [(rank + 1, cid, dist) for rank, (dist, cid) in enumerate(scored[:k])]
    return out


def as_dict(rows, qcol, ccol):
    out = {}
    for r in rows:
        out.setdefault(r[qcol], []).append((r["rank"], r[ccol], r["distance"]))
    return {k: sorted(v) for k, v in out.items()}


def random_vectors(rng, n, dim, dup_every=7):
    vecs = rng.normal(size=(n, dim)).astype(np.float32)
    vecs[::dup_every] = vecs[0]          # exact copies tie on distance
    out = [v.tolist() for v in vecs]
    out[3] = [0.0] * dim                 # a zero vector is never scored
    out[5] = None                        # nor is a missing one
    return out


@pytest.fixture(scope="module")
def vector_tables(spark):
    rng = np.random.default_rng(11)
    qv = random_vectors(rng, 40, 16)
    cv = random_vectors(rng, 300, 16)
    queries = [(i, v) for i, v in enumerate(qv)]
    corpus = [(f"d{i:03d}", v) for i, v in enumerate(cv)]
    return (queries, corpus, spark.createDataFrame(queries, SCHEMA_Q),
            spark.createDataFrame(corpus, SCHEMA_C))


@pytest.mark.parametrize("block_rows", [1000, 37])
def test_exact_join_agrees_with_brute_force(vector_tables, block_rows):
    queries, corpus, qdf, cdf = vector_tables
    got = retrieval.nearest_neighbors(qdf, cdf, 8, query_key="qid", corpus_key="cid", dim=16,
                                      block_rows=block_rows)
    assert as_dict(got.collect(), "qid", "cid") == brute_force(queries, corpus, 8)


def test_self_join_excludes_the_row_itself(spark):
    rng = np.random.default_rng(3)
    corpus = [(f"t{i}", v) for i, v in enumerate(random_vectors(rng, 60, 8))]
    cdf = spark.createDataFrame(corpus, SCHEMA_C)
    for block_rows in (1000, 9):
        got = retrieval.nearest_neighbors(cdf, cdf, 5, query_key="cid", corpus_key="cid",
                                          out_corpus="nid", dim=8, exclude_self=True,
                                          block_rows=block_rows)
        assert as_dict(got.collect(), "cid", "nid") == brute_force(corpus, corpus, 5, True)


def test_small_corpus_case(spark):
    corpus = [("a", [1.0, 0.0]), ("b", [2.0, 0.0]), ("c", [1.0, 1.0]), ("d", [0.0, 1.0]),
              ("e", [-1.0, 0.0]), ("z", [0.0, 0.0])]
    got = retrieval.search_top_k(spark.createDataFrame(corpus, SCHEMA_C), [1.0, 0.0], 8,
                                 corpus_key="cid")
    rows = [(r["rank"], r["cid"], r["distance"]) for r in got.collect()]
    assert rows == [(1, "a", 0.0), (2, "b", 0.0), (3, "c", 0.292893), (4, "d", 1.0),
                    (5, "e", 2.0)]


def test_rounding_matches_spark_round(spark):
    values = [0.1234565, 2.5e-7, 5e-7, 0.2928932188134524, 1e-17, 1.0000005, 0.9999995]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    expected = [r[0] for r in df.select(F.round("d", 6)).collect()]
    assert list(round_distance(np.asarray(values))) == expected


def test_no_scoring_task_gets_more_rows_than_a_block(spark):
    rows = spark.range(1000)
    assert retrieval.spread(rows, 1000, block_rows=50).rdd.getNumPartitions() == 20
    assert retrieval.spread(rows, 1000).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_outcome_reports_start_no_retrieval(spark, data_root, monkeypatch):
    import os

    from tablescout.plans import retrieval_jobs

    def unexpected(*args, **kwargs):
        raise AssertionError("retrieval is not needed here")

    monkeypatch.setattr(retrieval_jobs, "catalog_corpus", unexpected)
    monkeypatch.setattr(retrieval, "nearest_neighbors", unexpected)
    data_dir = os.path.join(data_root, "sf0.001")
    assert retrieval_jobs.session_transcripts(spark, data_dir).count() > 0
    assert retrieval_jobs.daily_request_outcomes(spark, data_dir).count() > 0


def test_a_block_holds_its_vectors_once():
    rows = pd.DataFrame({"key": range(2000), "vec": list(np.ones((2000, 384), dtype=np.float32))})
    tracemalloc.start()
    _, units = retrieval.to_block(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * units.nbytes


@pytest.mark.parametrize("exclude_self", [False, True])
def test_block_scorer_equals_all_distances(exclude_self):
    """Sparse vectors with many ties, copies under other keys, a repeated key and a NaN."""
    rng = np.random.default_rng(5)
    matrix = rng.integers(-1, 3, (1500, 40)) * (rng.random((1500, 40)) < 0.1).astype(float)
    matrix[:, 0] += matrix.any(axis=1) == 0
    matrix[700:900] = matrix[3]
    matrix[5, 1] = np.nan
    keys = np.asarray([f"t{i % 1490}" for i in rng.permutation(1500)], dtype=object)
    units = vectors.unit_rows(matrix)
    got = vectors.block_top_k(keys[:400], units[:400], keys, units, 5, exclude_self)
    distances = vectors.round_distance(np.nan_to_num(1.0 - units[:400] @ units.T, nan=np.inf))
    expected = []
    for key, row in zip(keys, distances):
        hits = sorted((d, other) for d, other in zip(row, keys)
                      if np.isfinite(d) and not (exclude_self and other == key))
        expected += [(key, other, d) for d, other in hits[:5]]
    assert sorted(got.itertuples(index=False, name=None)) == sorted(expected)
