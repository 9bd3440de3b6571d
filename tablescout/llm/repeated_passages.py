"""Removal of passages that already stand in an earlier document.

A passage is a byte string of a given length. Every passage that also starts in a document with
a smaller id is marked, and the bytes under any mark are removed, so a document keeps only what no
earlier one says at that length.

Passages are compared by 64-bit hashes of their bytes. Several steps keep their number down. Of
documents with equal texts only the first takes part, as all others lose everything. Of all short
strings inside a passage, the one with the least hash is its anchor; equal passages have equal
anchors, and neighbouring passages with one anchor form a run. A first pass finds out which anchors
recur, and only their runs are compared. A run that an earlier document has is repeated as a whole.
Passages are compared one by one only in the first copy of a run, and only if its anchor has other
runs too.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescout.llm.common import prepare_workers, stored, text_or_empty

ANCHOR = 24
#: The filter that tells workers which anchors recur has about as many bits as the texts have bytes,
#: within these powers of two. Anchors that share a bit with one that does only cost time and disk.
LEAST_FILTER_BITS, MOST_FILTER_BITS = 20, 30
#: The filter's parts, in which tasks hand it over.
PART_BYTES = 1 << 17
#: Odd multipliers that join the hashes of two neighbouring strings of 1, 2, 4, ... bytes.
FACTORS = np.random.default_rng(7).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTES = np.random.default_rng(8).integers(0, 2**64, 256, dtype=np.uint64)


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of every substring of ``length`` bytes, built from strings of doubled length."""
    part, size, whole, covered = BYTES[data], 1, None, 0
    while True:
        if length & size:
            if whole is None:
                whole = part
            else:
                count = len(data) - covered - size + 1
                whole = whole[:count] * FACTORS[covered % 64] + part[covered:covered + count]
            covered += size
        if size * 2 > length:
            break
        part = part[:-size] * FACTORS[size.bit_length() + 40] + part[size:]
        size *= 2
    whole = whole ^ whole >> np.uint64(29)
    return whole * np.uint64(0xBF58476D1CE4E5B9) ^ whole >> np.uint64(32)


def anchors(data: np.ndarray, length: int) -> np.ndarray:
    """For every passage of ``length`` bytes, the least hash of the anchors inside it."""
    least, size, width = substring_hashes(data, ANCHOR), 1, length - ANCHOR + 1
    while size * 2 <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    return np.minimum(least[: len(least) - width + size], least[width - size:]) \
        if width > size else least


def filter_bits(n_bytes: int) -> int:
    """The power of two of the filter's size for texts of ``n_bytes`` in all."""
    return min(max(n_bytes.bit_length(), LEAST_FILTER_BITS), MOST_FILTER_BITS)


def filter_place(anchor: np.ndarray, bits: int) -> np.ndarray:
    """Where an anchor stands in a filter of ``2 ** bits`` bits. Least hashes are small numbers, so they
    are spread anew."""
    return anchor * FACTORS[0] >> np.uint64(64 - bits)


def anchored_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The runs of neighbouring passages with one anchor: each run's start, number of passages,
    anchor and a hash of all its passages in order."""
    least, hashes = anchors(data, length), substring_hashes(data, length)
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    counts = np.diff(np.append(starts, len(least)))
    place = (np.arange(len(least)) - np.repeat(starts, counts)).astype(np.uint64)
    return starts, counts, least[starts], np.add.reduceat(
        hashes * (place * np.uint64(2) + np.uint64(1)), starts)


def list_array(lengths: list[int], **columns: np.ndarray) -> pa.Array:
    """Arrow lists of structs, cut from columns that hold all lists' values in a row."""
    ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]).astype(np.int32)
    values = pa.StructArray.from_arrays([pa.array(column) for column in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array(ends), values)


def kept_bytes(text: bytes, starts: np.ndarray, counts: np.ndarray, length: int) -> tuple[bytes, int]:
    """The text without the passages in runs of ``counts`` from ``starts`` on, and the number of
    gaps."""
    change = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts + (length - 1), -1)
    gone = np.cumsum(change[:-1]) > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(text, dtype=np.uint8)[~gone].tobytes(), spans


def recurring(texts: DataFrame, length: int, bits: int) -> np.ndarray:
    """A filter of ``2 ** bits`` bits with one set for every anchor that more than one text has.

    Every task marks the anchors of its texts in filters of its own, one for those seen and one for
    those seen again; the filters are cut into parts, and each part's are joined.
    """

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, again = np.zeros((2, (1 << bits) // 8), dtype=np.uint8)
        for batch in batches:
            for text in batch["text"]:
                least = anchors(np.frombuffer(text, dtype=np.uint8), length)
                place = filter_place(least[np.flatnonzero(np.append(True, least[1:] != least[:-1]))], bits)
                at, bit = place >> np.uint64(3), np.uint8(128) >> (place & np.uint64(7)).astype(np.uint8)
                known = (seen[at] & bit) > 0
                np.bitwise_or.at(again, at[known], bit[known])
                np.bitwise_or.at(seen, at, bit)
        for part, filters in enumerate(zip(seen.reshape(-1, PART_BYTES),
                                           again.reshape(-1, PART_BYTES))):
            if filters[0].any():
                seen_part, again_part = (zlib.compress(part_bits.tobytes(), 1) for part_bits in filters)
                yield pd.DataFrame({"part": [part], "seen": [seen_part], "again": [again_part]})

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, *filters in batch[["part", "seen", "again"]].itertuples(index=False):
                seen, again = (np.frombuffer(zlib.decompress(packed), dtype=np.uint8)
                               for packed in filters)
                if part in parts:
                    before = parts[part]
                    seen, again = before[0] | seen, before[1] | again | before[0] & seen
                parts[part] = seen, again
        for part, (_, again) in parts.items():
            yield pd.DataFrame({"part": [part], "again": [again.tobytes()]})

    found = np.zeros(((1 << bits) // 8 // PART_BYTES, PART_BYTES), dtype=np.uint8)
    for row in (texts.select("text").mapInPandas(marked, "part int, seen binary, again binary")
                .repartition("part").mapInPandas(joined, "part int, again binary").toLocalIterator()):
        found[row["part"]] = np.frombuffer(row["again"], dtype=np.uint8)
    return found.ravel()


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Every document without the passages of ``length`` bytes that an earlier one has.

    ``docs`` needs ``doc_id`` and ``text``. The result has one row for each input row: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (gaps) and ``kept`` (the remaining bytes, which may
    begin or end within a character). Matches never cross documents and are judged on the input
    texts. A null text counts as empty; rows that share an id are not earlier than each other; a
    row without an id neither loses passages nor counts as earlier.
    """
    prepare_workers(docs)
    text = text_or_empty()
    key = F.xxhash64(text)
    firsts = stored(docs.where((F.octet_length(text) >= length) & F.col("doc_id").isNotNull())
                    .select("doc_id", key.alias("text_key"), F.octet_length(text).alias("n_bytes"))
                    .groupBy("text_key").agg(F.min("doc_id").alias("first_id"),
                                             F.max("n_bytes").alias("n_bytes")), "passages")
    bits = filter_bits(firsts.agg(F.sum("n_bytes")).first()[0] or 0)
    rows = docs.select("doc_id", key.alias("text_key"), text.cast("binary").alias("text"))
    long_enough = rows.where((F.length("text") >= length) & F.col("doc_id").isNotNull())
    shared = docs.sparkSession.sparkContext.broadcast(recurring(long_enough, length, bits))

    @F.arrow_udf("array<struct<start:int,passages:int,anchor:long,run:long>>")
    def shared_runs(texts: pa.Array) -> pa.Array:
        found, lengths = [[np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)] * 2], []
        for value in texts:
            if not value.is_valid:
                lengths.append(0)
                continue
            runs = anchored_runs(np.frombuffer(value.as_py(), dtype=np.uint8), length)
            place = filter_place(runs[2], bits)
            bit = shared.value[place >> np.uint64(3)] >> (7 - (place & np.uint64(7)).astype(np.uint8))
            found.append([column[(bit & 1) == 1] for column in runs])
            lengths.append(len(found[-1][0]))
        start, passages, anchor, run = map(np.concatenate, zip(*found))
        return list_array(lengths, start=start.astype(np.int32), passages=passages.astype(np.int32),
                          anchor=anchor.view(np.int64), run=run.view(np.int64))

    # All uses of the joined rows read the same shuffled texts. A filter on them would be applied before
    # the join and so shuffle the texts anew; instead, texts that a step does not need are null there.
    joined = rows.join(firsts.drop("n_bytes"), "text_key", "left")
    # no id is smaller than the first; an equality would become a key of the join and shuffle anew
    first = F.col("doc_id") <= F.col("first_id")
    same_anchor = Window.partitionBy("anchor")
    compared = (joined.select("doc_id", "text_key", F.explode(
                    shared_runs(F.when(first, F.col("text")))).alias("at"))
                .select("doc_id", "text_key", "at.*")
                .withColumn("mixed", F.min("run").over(same_anchor) < F.max("run").over(same_anchor))
                .withColumn("repeated", F.col("doc_id") > F.min("doc_id").over(
                    Window.partitionBy("anchor", "run")))
                .where("repeated OR mixed").groupBy("text_key")
                .agg(F.collect_set(F.struct("start", "passages", "repeated", F.when(
                    ~F.col("repeated"), F.col("anchor")).alias("anchor"))).alias("runs")))
    texts = joined.join(compared, "text_key", "left")
    # Equal passages have equal anchors. So the bytes of a whole run are shuffled by its anchor, and cut
    # into passages only where these are compared.
    unsure = F.transform(F.filter("runs", lambda run: ~run["repeated"]), lambda run: F.struct(
        run["start"].alias("start"), run["passages"].alias("passages"), run["anchor"].alias("anchor"),
        F.substring(F.col("text"), run["start"] + 1, run["passages"] + (length - 1)).alias("bytes")))
    passages = F.transform(F.sequence(F.lit(0), F.col("passages") - 1), lambda i: F.struct(
        (F.col("start") + i).alias("start"),
        F.xxhash64(F.substring(F.col("bytes"), i + 1, F.lit(length))).alias("passage")))
    marks = (texts.select("doc_id", "text_key", F.explode(F.when(first, unsure)).alias("run"))
             .select("doc_id", "text_key", "run.*").repartition("anchor")
             .select("doc_id", "text_key", "anchor", F.explode(passages).alias("at"))
             .select("doc_id", "text_key", "anchor", "at.*")
             .withColumn("earliest", F.min("doc_id").over(Window.partitionBy("anchor", "passage")))
             .where("doc_id > earliest").groupBy("text_key")
             .agg(F.collect_set("start").alias("singles")))

    @F.arrow_udf("kept binary, n_spans long")
    def without(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        left = [kept_bytes(value.as_py(), runs.values.field("start").to_numpy(),
                           runs.values.field("passages").to_numpy(), length) if len(runs)
                else (value.as_py(), 0) for value, runs in zip(texts, repeated)]
        return pa.StructArray.from_arrays([pa.array([kept for kept, _ in left], pa.binary()), pa.array(
            [spans for _, spans in left], pa.int64())], ["kept", "n_spans"])

    none = F.array().cast("array<struct<start:int,passages:int>>")
    whole = F.transform(F.filter("runs", lambda run: run["repeated"]),
                        lambda run: F.struct(run["start"].alias("start"), run["passages"].alias("passages")))
    singles = F.transform("singles", lambda start: F.struct(
        start.alias("start"), F.lit(1).alias("passages")))
    repeated = F.when(F.col("doc_id").isNotNull(), F.concat(
        F.coalesce(whole, none), F.coalesce(singles, none))).otherwise(none)
    copy = F.col("doc_id") > F.col("first_id")
    left = F.when(copy, F.struct(F.lit(b"").alias("kept"), F.lit(1).cast("long").alias("n_spans")))
    return (texts.join(marks, "text_key", "left")
            .select("doc_id", F.length("text").cast("long").alias("n_bytes"),
                    left.otherwise(without("text", repeated)).alias("left"))
            .select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("left.kept")).alias("n_removed"),
                    "left.n_spans", "left.kept"))
