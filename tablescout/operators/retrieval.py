"""Nearest-neighbour retrieval over vector tables: exact k-NN joins, single-vector search,
an inverted-file (IVF) approximate join, and the operators around them.

Exact k-NN needs every query scored against every corpus vector, so the work is
``queries x corpus x dim``; it is kept in NumPy blocks and never emits a pair row. Queries and corpus
are hashed into blocks of about ``block_rows`` rows at most, each query block meets each corpus block
in one task, and one shuffle by query merges the blocks' top-k. No vector passes through Spark's
driver, and no task holds more than two blocks. Distances are rounded and ties broken alike in all
blocks, so results do not depend on their number.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescout.functions.vectors import block_top_k, stack_vectors, unit_rows, usable_vector
from tablescout.workspace import ship_package

DEFAULT_BLOCK_ROWS = 20_000
# Queries are spread over all task slots, but not into blocks smaller than this.
LEAST_BLOCK_ROWS = 100


def _keyed(df: DataFrame, key: str, vector_col: str, dim: int | None) -> DataFrame:
    return (df.select(F.col(key).alias("key"), F.col(vector_col).alias("vec"))
            .where(usable_vector(F.col("vec"), dim)))


def to_block(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys and unit-length vectors of a pandas batch with ``key`` and ``vec``."""
    keys = np.asarray(pdf["key"].tolist(), dtype=object)
    matrix = stack_vectors(pdf["vec"].tolist())
    return keys, unit_rows(matrix, out=matrix)


def spread(df: DataFrame, rows: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Spread ``rows`` rows over all task slots before CPU-heavy scoring, and over more tasks where
    a task would get more than ``block_rows`` of them.

    Small inputs that come out of a shuffle are coalesced by adaptive execution into very few
    partitions, which would leave the scoring to one core; an explicit partition count keeps
    it parallel. The shuffle moves only keys and vectors.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(slots, math.ceil(rows / block_rows)))


def merge_top_k(partial: DataFrame, k: int) -> DataFrame:
    """Global top-k per query from partial lists: one shuffle by query, partial limits first."""
    w = Window.partitionBy("qkey").orderBy("distance", "ckey")
    return (partial.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))


def in_blocks(queries: DataFrame, corpus: DataFrame, score, schema: str,
              block_rows: int = DEFAULT_BLOCK_ROWS, n_corpus: int | None = None) -> DataFrame:
    """Apply ``score(queries, corpus)`` to every block of queries with every block of the corpus.

    Both sides have a column ``key``; rows of equal key share a block. ``n_corpus`` is the number of
    keys in the corpus, by default that of its rows.
    """
    n_q, n_c = queries.count(), corpus.count() if n_corpus is None else n_corpus
    corpus_blocks = max(1, math.ceil(n_c / block_rows))
    slots = queries.sparkSession.sparkContext.defaultParallelism
    query_blocks = max(1, math.ceil(n_q / block_rows),
                       min(slots // corpus_blocks, n_q // LEAST_BLOCK_ROWS))
    q = (queries.withColumn("qb", F.pmod(F.xxhash64("key"), F.lit(query_blocks)).cast("int"))
         .withColumn("cb", F.explode(F.sequence(F.lit(0), F.lit(corpus_blocks - 1)))))
    c = (corpus.withColumn("cb", F.pmod(F.xxhash64("key"), F.lit(corpus_blocks)).cast("int"))
         .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    return (q.groupBy("qb", "cb").cogroup(c.groupBy("qb", "cb")).applyInPandas(score, schema))


def nearest_neighbors(queries: DataFrame, corpus: DataFrame, k: int, *,
                      query_key: str, corpus_key: str, vector_col: str = "embedding",
                      out_query: str | None = None, out_corpus: str | None = None,
                      dim: int | None = None, exclude_self: bool = False,
                      block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Exact top-``k`` corpus rows for every query row by cosine distance.

    Rows whose vector is NULL, all zero or not of length ``dim`` are skipped on both sides.
    With ``exclude_self`` a query never matches the corpus row of the same key. Each query
    gets ``min(k, usable corpus size)`` rows (one fewer candidate with ``exclude_self``).

    Returns ``out_query, rank, out_corpus, distance``.
    """
    spark = queries.sparkSession
    ship_package(spark)
    q = _keyed(queries, query_key, vector_col, dim)
    c = _keyed(corpus, corpus_key, vector_col, dim)
    qtype = queries.schema[query_key].dataType.simpleString()
    ctype = corpus.schema[corpus_key].dataType.simpleString()

    partial = in_blocks(q, c, block_scorer(k, exclude_self),
                        f"qkey {qtype}, ckey {ctype}, distance double", block_rows)
    result = merge_top_k(partial, k)
    return result.select(
        F.col("qkey").alias(out_query or query_key), "rank",
        F.col("ckey").alias(out_corpus or corpus_key), "distance")


def block_scorer(k: int, exclude_self: bool = False):
    """A function that scores a block of queries against a block of the corpus."""
    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if len(left) == 0 or len(right) == 0:
            return pd.DataFrame({"qkey": left["key"][:0], "ckey": right["key"][:0],
                                 "distance": np.zeros(0)})
        q_ids, q_mat = to_block(left)
        c_ids, c_mat = to_block(right)
        return block_top_k(q_ids, q_mat, c_ids, c_mat, k, exclude_self)
    return score


def search_top_k(corpus: DataFrame, vector, k: int, *, corpus_key: str,
                 vector_col: str = "embedding", dim: int | None = None) -> DataFrame:
    """The ``k`` corpus rows nearest to one vector: ``rank, <corpus_key>, distance``.

    Each corpus partition keeps its own top-k in NumPy; Spark's ordered limit merges them.
    """
    ship_package(corpus.sparkSession)
    q = np.asarray(vector, dtype=np.float64)[None, :]
    q_unit = unit_rows(q)
    q_ids = np.asarray([0], dtype=object)
    c = _keyed(corpus, corpus_key, vector_col, dim)
    ctype = corpus.schema[corpus_key].dataType.simpleString()

    def score(batches):
        best = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            keys, mat = to_block(pdf)
            part = block_top_k(q_ids, q_unit, keys, mat, k)
            if best is not None:
                part = (pd.concat([best, part], ignore_index=True)
                        .sort_values(["distance", "ckey"], kind="stable").head(k))
            best = part
        if best is not None:
            yield best[["ckey", "distance"]]

    top = (c.mapInPandas(score, f"ckey {ctype}, distance double")
           .orderBy("distance", "ckey").limit(k))
    w = Window.orderBy("distance", "ckey")
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      F.col("ckey").alias(corpus_key), "distance")


def attach_documents(hits: DataFrame, documents: DataFrame, hit_key: str = "doc_id",
                     doc_key: str = "id", fields=("document", "column_count")) -> DataFrame:
    """Each hit with the text and column count of its document (NULL when there is none).

    The join runs after top-k, so document text never passes through the scoring stage.
    """
    docs = documents.select(F.col(doc_key).alias(hit_key), *fields)
    return hits.join(docs, hit_key, "left")


def retrieval_popularity(hits: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per retrieved document: hits, first-place hits and distinct questions."""
    return hits.groupBy(key).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(F.col("rank") == 1, 1)).alias("first_hits"),
        F.count_distinct("request_id").alias("questions"))


def retrieval_gaps(valid: DataFrame, hits: DataFrame, threshold: float,
                   hit_key: str = "id") -> DataFrame:
    """Valid questions whose nearest document is at ``threshold`` or farther, or that have no
    hit at all: where the index lacks a fitting table."""
    best = hits.where(F.col("rank") == 1).select(
        "request_id", F.col(hit_key).alias("best_id"), F.col("distance").alias("best_distance"))
    return (valid.where("valid").select("request_id", "message")
            .join(best, "request_id", "left")
            .where(F.col("best_distance").isNull() | (F.col("best_distance") >= threshold)))


def owner_retrieval_share(hits: DataFrame, documents: DataFrame, hit_key: str = "id") -> DataFrame:
    """Per owner: hits on its tables, first-place hits, and distinct questions served."""
    owners = documents.select(F.col("id").alias(hit_key), "owner")
    return (hits.join(owners, hit_key)
            .groupBy("owner")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count(F.when(F.col("rank") == 1, 1)).alias("first_hits"),
                 F.count_distinct("request_id").alias("questions")))


def changed_hits(old: DataFrame, new: DataFrame, query_key: str = "request_id",
                 corpus_key: str = "doc_id") -> DataFrame:
    """``query_key, old_tables, new_tables`` for each query whose ranked hits differ in any place."""
    def listed(hits: DataFrame, name: str) -> DataFrame:
        return hits.groupBy(query_key).agg(F.transform(
            F.array_sort(F.collect_list(F.struct("rank", corpus_key))),
            lambda hit: hit[corpus_key]).alias(name))

    none = F.array().cast("array<string>")
    return (listed(old, "old_tables").join(listed(new, "new_tables"), query_key, "full")
            .select(query_key, F.coalesce("old_tables", none).alias("old_tables"),
                    F.coalesce("new_tables", none).alias("new_tables"))
            .where("old_tables != new_tables"))
