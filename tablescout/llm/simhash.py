"""SimHash near-duplicate detection.

Every text gets a 64-bit fingerprint in which each bit is the majority vote of its shingles'
hashes. Two fingerprints that differ in at most d bits must agree on all but d of any set of
bit blocks, so close pairs meet in a join on combinations of blocks, and only fingerprints that
meet are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescout.llm.common import connected_components, prepare_workers, stored, text_or_empty

SEED = 42


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of one UTF-8 text as an unsigned 64-bit number; 0 for a text without words."""
    words = text.lower().split()  # on bytes, both know only ASCII letters and white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts, last)], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at:at + 65536].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text that tells rows with one id apart) and the
    signed 64-bit ``fingerprint`` of every row. A null text counts as empty."""
    prepare_workers(docs)

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        values = [text_fingerprint(text.as_py(), shingle_words) for text in texts]
        return pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    text = text_or_empty()
    return docs.select("doc_id", F.xxhash64(text).alias("text_key"),
                       fingerprint(text.cast("binary")).alias("fingerprint"))


def block_masks(blocks: int, max_bits: int) -> list[int]:
    """Signed 64-bit masks, one for each choice of ``blocks - max_bits`` of the bit blocks."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [int(np.uint64(sum(chosen)).astype(np.int64))
            for chosen in combinations(parts, blocks - max_bits)]


def spanning_links(values: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links between distinct fingerprints that connect exactly those connected by pairs within
    ``max_bits``: fewer links than fingerprints, however many pairs are close."""
    found, rest, queue = [], values, []
    while len(rest):
        if queue:
            value = queue.pop()
        else:
            value, rest = rest[0], rest[1:]
        near = np.bitwise_count(rest ^ value) <= max_bits
        if near.any():
            reached = rest[near]
            found.append(np.column_stack([np.full(len(reached), value), reached]))
            queue.extend(reached)
            rest = rest[~near]
    return found


def link_fingerprints(prints: DataFrame, max_bits: int = 4, blocks: int = 6,
                      group_rows: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits``.

    ``prints`` has one column ``fingerprint`` without repeats. A group of fingerprints that
    agree on the same blocks is compared in one task up to ``group_rows``; a larger one is cut
    into chunks, and every two chunks meet in a task of their own, so no pair is left out.
    More ``blocks`` make smaller groups at the price of more rows.
    """
    masks = block_masks(blocks, max_bits)
    keyed = prints.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(mask).alias("bits"))
        for i, mask in enumerate(masks)))).alias("block")).select("fingerprint", "block.*")
    large = (keyed.groupBy("choice", "bits").count().where(F.col("count") > group_rows)
             .select("choice", "bits", F.ceil(F.col("count") / group_rows).alias("chunks")))
    chunk = F.pmod(F.xxhash64("fingerprint"), F.col("chunks"))
    tiles = F.when(F.col("chunks").isNull(), F.array(F.struct(
        F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high")))).otherwise(
        F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda other: F.struct(
            F.least(chunk, other).alias("low"), F.greatest(chunk, other).alias("high"))))
    placed = (keyed.join(large, ["choice", "bits"], "left")
              .select("fingerprint", "choice", "bits", F.explode(tiles).alias("tile")))
    key = ["choice", "bits", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive sorted by group; a group may go on in the next batch."""
        carry = None
        for batch in batches:
            rows = batch if carry is None else pd.concat([carry, batch], ignore_index=True)
            if not len(rows):
                continue
            new = np.ones(len(rows), dtype=bool)
            new[1:] = (rows[key].to_numpy()[1:] != rows[key].to_numpy()[:-1]).any(axis=1)
            starts = np.flatnonzero(new)
            carry = rows.iloc[starts[-1]:]
            yield from groups(rows["fingerprint"].to_numpy(), starts)
        if carry is not None:
            yield from groups(carry["fingerprint"].to_numpy(), np.array([0, len(carry)]))

    def groups(values: np.ndarray, starts: np.ndarray) -> Iterator[pd.DataFrame]:
        found = []
        for i in np.flatnonzero(np.diff(starts) > 1):
            found += spanning_links(values[starts[i]:starts[i + 1]], max_bits)
        if found:
            yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return (placed.select("fingerprint", "choice", "bits", "tile.*")
            .repartition(*key).sortWithinPartitions(*key)
            .mapInPandas(compare, "a long, b long").distinct())


def simhash_components(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group texts whose fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The result has one row
    for each row of ``docs``: ``doc_id``, ``text_key``, ``fingerprint`` and ``component_id``,
    the smallest id in the row's group (null if no row of the group has one). Null and blank
    texts have the fingerprint 0 and are linked like any other; repeated rows get equal rows;
    an empty table gives an empty result.
    """
    rows = stored(simhash_fingerprints(docs, shingle_words), "simhash")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    links = link_fingerprints(prints.select("fingerprint"), max_bits)
    members = connected_components(links).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(members, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id", "root")
    return rows.join(groups, "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "component_id", "root")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one row of each group of near-duplicates, with all its columns.

    It is the row with the smallest ``doc_id`` (nulls last); rows that share it are told apart
    by their text, and of fully equal ones any stays.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key")
    kept = (simhash_components(docs, shingle_words, max_bits)
            .groupBy("root").agg(F.min(order).alias("row")).select("row.doc_id", "row.text_key"))
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id",
                        F.xxhash64(text_or_empty()).alias("text_key"))
    same = (keyed["text_key"] == kept["text_key"]) & keyed["doc_id"].eqNullSafe(kept["doc_id"])
    return (keyed.join(kept, same, "left_semi").groupBy("doc_id", "text_key")
            .agg(F.first("doc").alias("doc")).select("doc.*"))
