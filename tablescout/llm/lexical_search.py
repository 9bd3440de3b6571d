"""Ranked full-text search: the best documents for every query of a table, by shared terms.

A term is a run of ASCII letters and digits and of all characters beyond ASCII, with A-Z
lower-cased. Rare terms weigh more, repeats count less and less, and long documents are held
back. All scores are integers, so ranks do not depend on how the documents are stored.

A first pass turns each document into its counts of the queries' terms. The second pass scores
documents portion by portion. In a portion, each term's posting list is cut into blocks of
documents that resemble each other, and a block keeps, for each term, the highest impact among
its documents. The sum of a query's terms over that summary bounds every score in the block, so a
block is left out only if none of its documents can reach the best ones found so far. The rank
is therefore exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescout.llm.common import (
    TERM,
    TERM_BYTES,
    lower_ascii,
    prepare_workers,
    stored,
    text_or_empty,
)

#: Queries are answered in passes of about this many (query, term) pairs, which workers hold.
PASS_TERMS = 20_000
#: Documents are scored in portions of at most this many (document, term) cells.
PORTION_CELLS = 8_000_000
#: Directions onto which documents are projected to see which ones resemble each other.
DIRECTIONS = 16


def search(documents: DataFrame, queries: DataFrame, k: int = 50, *, key: str = "doc_id",
           query_key: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each query: ``query_key``, ``rank`` from 1,
    ``key`` and ``score``. Equal scores rank by ascending ``key``.

    Only documents that share a term with the query are hits, so there may be fewer, or none.
    Rows of ``queries`` that share a key are one query with the terms of all. Documents are
    ranked row by row: a repeated row is a hit of its own, and a row without a key counts in the
    statistics but is no hit. Null texts have no terms. ``key`` must be an integer.
    """
    prepare_workers(documents)
    pairs = queries.select(
        F.col(query_key).alias("query"), F.explode(F.array_distinct(F.regexp_extract_all(
            lower_ascii(text_or_empty(text)), F.lit(TERM), F.lit(0)))).alias("term")).distinct()
    pairs = stored(pairs, "search-terms")
    passes = max(1, math.ceil(pairs.count() / PASS_TERMS))
    part = F.pmod(F.xxhash64("query"), F.lit(passes))
    rows = documents.select(F.col(key).cast("long").alias("key"),
                            text_or_empty(text).cast("binary").alias("text"))
    hits = None
    for i in range(passes):
        found = _pass(rows, pairs.where(part == i), k)
        hits = found if hits is None else hits.union(found)
    type_ = documents.schema[key].dataType
    return hits.select(F.col("query").alias(query_key), "rank",
                       F.col("key").cast(type_).alias(key), "score")


def _pass(rows: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """Answer one pass of queries over all documents."""
    terms: dict[str, int] = {}
    asked: dict[object, list[int]] = {}
    for query, term in pairs.collect():
        asked.setdefault(query, []).append(terms.setdefault(term, len(terms)))
    vocabulary = {term.encode(): number for term, number in terms.items()}
    wanted = [np.array(sorted(numbers)) for numbers in asked.values()]
    related = _related(wanted, len(terms))

    counted = stored(rows.mapInArrow(
        lambda batches: map(lambda batch: _counts(batch, vocabulary), batches),
        "key long, length long, terms array<int>, counts array<int>"), "search-counts")
    n_docs, length = counted.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    holding = np.zeros(len(terms), dtype=np.int64)
    for number, n in counted.select(F.explode("terms").alias("term")).groupBy("term") \
            .count().collect():  # one row for each term of the pass at most
        holding[number] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
                        for n in holding.tolist()], dtype=np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in wanted]
        for portion in _portions(batches, weights, n_docs, length, related):
            for i, numbers in enumerate(wanted):
                best[i] = portion.best(numbers, *best[i], k)
        sizes = [len(keys) for keys, _ in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best), dtype=np.int32), sizes)),
             pa.array(np.concatenate([b[0] for b in best] or [np.zeros(0, np.int64)])),
             pa.array(np.concatenate([b[1] for b in best] or [np.zeros(0, np.int64)]))],
            names=["number", "key", "score"])

    hits = counted.where("key is not null and size(terms) > 0").mapInArrow(
        score, "number int, key long, score long")
    names = pairs.sparkSession.createDataFrame(
        list(enumerate(asked)), f"number int, query {pairs.schema['query'].dataType.simpleString()}")
    # every task brings its own k; cut them down in two steps, so that no task gets all of them
    for by in (["number", F.pmod("key", F.lit(64))], ["number"]):
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "key")
        hits = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return hits.join(names, "number").select("query", "rank", "key", "score")


def _counts(batch: pa.RecordBatch, vocabulary: dict[bytes, int]) -> pa.RecordBatch:
    """Each document's number of terms, and how often it has those of the vocabulary."""
    lengths, offsets, terms, counts = [], [0], [], []
    for text in batch.column("text"):
        words = text.as_py().translate(TERM_BYTES).split()
        lengths.append(len(words))
        for word, count in Counter(words).items():
            number = vocabulary.get(word)
            if number is not None:
                terms.append(number)
                counts.append(count)
        offsets.append(len(terms))
    lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))
             for values in (terms, counts)]
    return pa.RecordBatch.from_arrays(
        [batch.column("key"), pa.array(lengths, pa.int64()), *lists],
        names=["key", "length", "terms", "counts"])


def _related(wanted: list[np.ndarray], n_terms: int) -> list[np.ndarray]:
    """For each term, all terms of the queries that have it: what its summaries must cover."""
    queries: list[list[np.ndarray]] = [[] for _ in range(n_terms)]
    for numbers in wanted:
        for number in numbers:
            queries[number].append(numbers)
    return [np.unique(np.concatenate(of_term)) for of_term in queries]


def _portions(batches: Iterator[pa.RecordBatch], weights: np.ndarray, n_docs: int,
              length: int, related: list[np.ndarray]) -> Iterator["_Portion"]:
    """Documents with the impact of each of their terms, in portions of bounded size."""
    step = max(1, PORTION_CELLS // max(1, len(weights)))
    for whole in batches:
        for start in range(0, whole.num_rows, step):
            batch = whole.slice(start, step)
            lists = batch.column("terms")
            sizes = np.diff(lists.offsets.to_numpy())
            numbers = lists.flatten().to_numpy()
            tf = batch.column("counts").flatten().to_numpy().astype(np.int64)
            size = batch.column("length").to_numpy()
            norm = 50 + 50 * size * n_docs // length  # 100 for a document of mean length
            docs = np.repeat(np.arange(batch.num_rows), sizes)
            impacts = weights[numbers] * (1_000_000_000 * tf // (1000 * tf + 20 * norm[docs]))
            yield _Portion(batch.column("key").to_numpy(), docs, numbers, impacts, related)


class _Portion:
    """Some documents and their posting lists, each in blocks of similar documents."""

    def __init__(self, keys: np.ndarray, docs: np.ndarray, terms: np.ndarray,
                 impacts: np.ndarray, related: list[np.ndarray]):
        n_terms = len(related)
        self.keys, self.related = keys, related
        self.impacts = np.zeros((len(keys), n_terms), dtype=np.int64)
        self.impacts[docs, terms] = impacts
        self.highest = self.impacts.max(axis=0)
        order = np.argsort(terms, kind="stable")
        self.postings = docs[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        directions = np.random.default_rng(5).standard_normal((n_terms, DIRECTIONS))
        shapes = self.impacts.astype(np.float32) @ directions.astype(np.float32)
        self.shapes = shapes / np.maximum(np.linalg.norm(shapes, axis=1, keepdims=True), 1e-9)
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def block_list(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents ordered by block, the blocks' sizes, and their summaries: the
        highest impact of each related term. A block gathers the documents nearest to one of
        about sqrt(n) of them."""
        if term not in self.blocks:
            docs = self.postings[self.starts[term]:self.starts[term + 1]]
            centres = docs[::max(1, math.isqrt(len(docs)))]
            nearest = np.argmax(self.shapes[docs] @ self.shapes[centres].T, axis=1)
            order = np.argsort(nearest, kind="stable")
            docs, starts = docs[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))
            self.blocks[term] = (docs, np.diff(starts, append=len(docs)), np.maximum.reduceat(
                self.impacts[np.ix_(docs, self.related[term])], starts))
        return self.blocks[term]

    def best(self, terms: np.ndarray, keys: np.ndarray, scores: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge this portion's documents into a query's ``k`` best so far."""
        terms = terms[np.argsort(self.highest[terms], kind="stable")]
        # a document that has none of the terms from i on scores reach[i - 1] at most
        reach = np.cumsum(self.highest[terms])
        seen = np.zeros(len(self.keys), dtype=bool)
        for i in range(len(terms) - 1, -1, -1):
            least = scores[-1] if len(scores) == k else 1
            if reach[i] < least:
                break
            if self.highest[terms[i]] == 0:
                break
            docs, sizes, summaries = self.block_list(terms[i])
            covered = np.searchsorted(self.related[terms[i]], terms[:i + 1])
            kept = np.repeat(summaries[:, covered].sum(axis=1) >= least, sizes)
            docs = docs[kept & ~seen[docs]]
            seen[docs] = True
            found = self.impacts[np.ix_(docs, terms)].sum(axis=1)
            good = found >= least
            keys = np.concatenate([keys, self.keys[docs[good]]])
            scores = np.concatenate([scores, found[good]])
            top = np.lexsort((keys, -scores))[:k]
            keys, scores = keys[top], scores[top]
        return keys, scores
