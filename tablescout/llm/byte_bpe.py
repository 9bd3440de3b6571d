"""Byte-level BPE encoding and decoding with a given rank file.

Text is split into pieces by a pattern. A piece starts as its bytes; of all neighbours whose
concatenation has a rank, those with the lowest rank are merged, again and again. Most pieces are
repeated words, so the merges are folded over the distinct words that occur most often, and
documents look their pieces up; only pieces outside this dictionary are folded in place. Both use
the same expression, so the dictionary's size changes the speed but no result.
"""

from __future__ import annotations

import base64
from contextlib import ExitStack

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescout.llm.common import constant, let, stored, text_or_empty

#: The split pattern of the rank files, with Unicode white space written as Java names it.
PATTERN = (r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\p{IsWhite_Space}\p{L}\p{N}]++"
           r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+")
NO_RANK = 2**31 - 1


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """``piece`` (binary) and ``id`` from a rank file on the driver: base64 piece, space, rank."""
    with open(path, "rb") as lines:
        rows = [line.split() for line in lines if line.strip()]
    return spark.createDataFrame(pd.DataFrame({
        "piece": [base64.b64decode(piece) for piece, _ in rows],
        "id": [int(rank) for _, rank in rows]}), "piece binary, id int")


def lookup_table(rows: DataFrame, key: str, value: str, buckets: int) -> DataFrame:
    """One row with a hash table: an array of small maps.

    Looking a key up in a Spark map scans all its keys; here it scans one short bucket.
    """
    filled = rows.groupBy(F.pmod(F.hash(key), F.lit(buckets)).alias("bucket")).agg(
        F.map_from_entries(F.collect_list(F.struct(key, value))).alias("entries"))
    return (rows.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
            .join(filled, "bucket", "left")
            .agg(F.array_sort(F.collect_list(F.struct("bucket", "entries")),
                              lambda a, b: a["bucket"] - b["bucket"])["entries"]))


def look_up(table: Column, key: Column, buckets: int) -> Column:
    """The key's value in a table made by :func:`lookup_table`, or null."""
    return table[F.pmod(F.hash(key), F.lit(buckets))][key]


def merged_ids(piece: Column, ranks: Column, buckets: int) -> Column:
    """The token ids of one binary piece.

    The fold's state is the list of neighbouring parts, each pair with the rank of its joined
    bytes and its places in the piece. A step merges the leftmost pair of the lowest rank, which
    changes the pair before it and the one after it. The time grows with the square of the
    piece's length.
    """
    part_id = lambda start, stop: look_up(
        ranks, F.substring(piece, start + 1, stop - start), buckets)
    pair = lambda start, middle, stop: F.struct(
        F.coalesce(part_id(start, stop), F.lit(NO_RANK)).alias("rank"), start.alias("start"),
        middle.alias("middle"), stop.alias("stop"))

    def merge(pairs: Column, low: Column) -> Column:
        return F.transform(F.array_remove(pairs, low), lambda other: F.when(
            other["stop"] == low["middle"], pair(other["start"], other["middle"], low["stop"]))
            .when(other["start"] == low["middle"], pair(low["start"], other["middle"], other["stop"]))
            .otherwise(other))

    step = lambda pairs, _: let(F.array_min(pairs), lambda low: F.when(
        low["rank"] < NO_RANK, merge(pairs, low)).otherwise(pairs))
    ids = lambda pairs: F.concat(
        F.array(part_id(pairs[0]["start"], pairs[0]["middle"])),
        F.transform(pairs, lambda last: part_id(last["middle"], last["stop"])))
    steps = F.sequence(F.lit(1), F.length(piece) - 1)
    folded = F.aggregate(steps, F.transform(steps, lambda i: pair(i - 1, i, i + 1)), step, ids)
    return let(look_up(ranks, piece, buckets), lambda whole: F.when(
        whole.isNotNull(), F.array(whole)).otherwise(folded))


class ByteBpe:
    """A byte-level BPE vocabulary, to be used in a ``with`` block.

    DataFrames that are built in the block stay valid after it. ``path`` names the rank file on the driver; its content reaches the executors as constants
    in the plan. ``dictionary_words`` bounds the dictionary of frequent words, which is sent along
    in the same way.
    """

    BUCKETS = 1 << 14
    WORD_BUCKETS = 1 << 18

    def __init__(self, spark: SparkSession, path: str, dictionary_words: int = 300_000):
        self.dictionary_words = dictionary_words
        vocabulary = read_ranks(spark, path)
        self._constants = ExitStack()
        self.ranks = self._constants.enter_context(constant(
            lookup_table(vocabulary, "piece", "id", self.BUCKETS)))
        self.pieces = self._constants.enter_context(constant(vocabulary.agg(F.sort_array(
            F.collect_list(F.struct("id", F.col("piece").cast("string").alias("piece"))))["piece"])))

    def __enter__(self) -> ByteBpe:
        return self

    def __exit__(self, *error: object) -> None:
        self._constants.close()

    def encoded(self, docs: DataFrame) -> DataFrame:
        """Add the column ``ids`` to every row: the token ids of the whole ``text``, without
        special tokens. Null and empty texts have none."""
        pieces = F.regexp_extract_all(text_or_empty(), F.lit(PATTERN), F.lit(0))
        merged = lambda word: merged_ids(word.cast("binary"), self.ranks, self.BUCKETS)
        frequent = (docs.select(F.explode(pieces).alias("word")).groupBy("word").count()
                    .orderBy(F.desc("count"), "word").limit(self.dictionary_words))
        known = stored(stored(frequent, "byte-bpe").repartition("word").select(
            "word", merged(F.col("word")).alias("ids")), "byte-bpe")
        with constant(lookup_table(known, "word", "ids", self.WORD_BUCKETS)) as words:
            return docs.withColumn("ids", F.flatten(F.transform(pieces, lambda piece: F.coalesce(
                look_up(words, piece, self.WORD_BUCKETS), merged(piece)))))

    def decoded(self, ids: Column) -> Column:
        """The bytes that a column of token ids stands for. Ids outside the vocabulary fail."""
        return F.array_join(F.transform(ids, lambda i: self.pieces[i]), "").cast("binary")
