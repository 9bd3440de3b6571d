"""Document fingerprints that stay close when a text is edited.

A fingerprint counts the hashed byte triplets of a text in buckets, notes for each bucket the
quartile that its count falls into, and adds the text's length on a logarithmic scale. Texts with
much in common agree in most quartiles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescout.llm.common import prepare_workers, text_or_empty

BUCKETS = 256
#: The length's part in the score, and the ratio of lengths, as a power of 2, at which it is full.
LENGTH_WEIGHT = 0.1
LENGTH_RANGE = 4.0


def fingerprint(text: bytes) -> str:
    """Two hex digits for the length, then two bits for each bucket's quartile, in hex."""
    data = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    triplets = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) if len(data) > 2 else data[:0]
    buckets = (triplets * np.uint32(2654435761)) >> np.uint32(24)
    counts = np.bincount(buckets, minlength=BUCKETS)
    ordered = np.sort(counts)
    limits = ordered[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartiles = (counts[:, None] > limits).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = quartiles[:, 0] << 6 | quartiles[:, 1] << 4 | quartiles[:, 2] << 2 | quartiles[:, 3]
    length = min(255, round(8 * math.log2(len(text) + 1)))
    return bytes([length]).hex() + packed.tobytes().hex()


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1. Equal ones score 1.

    The difference adds up the distances between quartiles, of at most 3 for each bucket, and
    the bounded difference of the lengths.
    """
    if a == b:
        return 1.0
    one, two = (np.frombuffer(bytes.fromhex(x), dtype=np.uint8) for x in (a, b))
    distance = sum(np.abs((one[1:] >> shift & 3).astype(np.int8) - (two[1:] >> shift & 3)).sum()
                   for shift in (0, 2, 4, 6)) / (3 * BUCKETS)
    length = min(1.0, abs(int(one[0]) - int(two[0])) / 8 / LENGTH_RANGE)
    return float(1 - (1 - LENGTH_WEIGHT) * distance - LENGTH_WEIGHT * length)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; a null text counts as empty."""
    prepare_workers(docs)

    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py()) for text in texts], pa.string())

    return docs.select("doc_id", digest(text_or_empty().cast("binary")).alias("fingerprint"))


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")


def edited_text(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of another one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def edit_resistance(docs: DataFrame, sample_rows: int = 20) -> DataFrame:
    """How far each text's fingerprint moves when half of the text is overwritten.

    The second half of every text is replaced by the start of the next document in the order of
    ``doc_id`` (nulls first; rows that share an id follow each other in the order of a hash of
    their text); the last document takes from the first. ``near_edited`` is the fingerprint's
    likeness to the edited text's, ``near_next`` to the next document's.

    Rows are cut into ranges of that order at keys taken from a hash-chosen sample of
    ``sample_rows`` for each range. The first row of each range also goes, as a follower, to the
    range before it, so every text is moved once and no range waits for another.
    """
    prepare_workers(docs)
    spark = docs.sparkSession
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = text_or_empty()
    order = F.struct("doc_id", F.xxhash64(text).alias("text_key"))
    keys = docs.select(order.alias("key"))
    first = keys.agg(F.min("key").alias("key")).first()["key"]
    if first is None:
        return spark.createDataFrame([], RESULT)
    sample = sorted((row["doc_id"] is not None, row["doc_id"] or 0, row["text_key"]) for row in (
        keys.orderBy(F.xxhash64("key.doc_id", "key.text_key")).limit(sample_rows * ranges)
        .select("key.*").collect()))
    literal = lambda known, doc_id, key: F.struct(
        F.lit(doc_id if known else None).cast("long").alias("doc_id"), F.lit(key).alias("text_key"))
    chosen = sorted({*sample[sample_rows::sample_rows], (
        first["doc_id"] is not None, first["doc_id"] or 0, first["text_key"])})
    starts = F.array(*(literal(*key) for key in chosen))
    own = F.size(F.filter(starts, lambda start: start <= F.col("key"))) - 1
    before = F.when(F.array_contains(starts, F.col("key")), F.array(F.pmod(
        own - 1, F.lit(len(chosen))))).otherwise(F.array().cast("array<int>"))
    rows = (docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text)
                                 .alias("text_key")).alias("key"), text.alias("text"))
            .withColumn("place", F.explode(F.concat(
                F.array(F.struct(own.alias("range"), F.lit(0).alias("follower"))),
                F.transform(before, lambda r: F.struct(r.alias("range"), F.lit(1).alias("follower")))
            )))
            .select("place.*", "key.*", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by range and key, followers last."""
        held = None
        for batch in batches:
            found = []
            columns = [batch.column(name) for name in ("range", "follower", "doc_id", "text")]
            for place, follower, doc_id, value in zip(*columns):
                row = (place.as_py(), follower.as_py(), doc_id.as_py(), value.as_py())
                row += (fingerprint(row[3].encode()),)
                if held and held[0] == row[0] and not held[1]:
                    found.append(compared(held, row))
                held = row
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()),
                        ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                        ("near_next", pa.float64())])
    return (rows.repartition("range")
            .sortWithinPartitions("range", "follower", "doc_id", "text_key")
            .mapInArrow(compare, RESULT))


def compared(row: tuple, following: tuple) -> dict:
    """The result for one text and its successor, each (range, follower, id, text, fingerprint)."""
    _, _, doc_id, text, own = row
    edited = edited_text(text, following[3]).encode()
    changed = fingerprint(edited)
    return {"doc_id": doc_id, "n_chars": len(text),
            "edited_sha256": hashlib.sha256(edited).hexdigest(), "fingerprint": own,
            "edited_fingerprint": changed, "near_edited": likeness(own, changed),
            "near_next": likeness(own, following[4])}
