"""Streaming jobs over several micro-batches and a restart equal their batch definitions."""

from __future__ import annotations

import datetime as dt
from tablescout.sources.tables import read_table_stream
import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from tablescout.plans import chat_jobs
from tablescout.streaming.history import stream_history


def split_by_arrival(table_path: str, parts: int) -> tuple[str, list[str]]:
    """Write the table's rows, in arrival order, as ``parts`` files of a new folder."""
    table = pq.read_table(table_path).sort_by("received_at")
    folder = tempfile.mkdtemp(prefix="stream-in-")
    staged = tempfile.mkdtemp(prefix="stream-staged-")
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), os.path.join(staged, name))
        names.append(name)
    return folder, [os.path.join(staged, n) for n in names]


def release(folder: str, staged: list[str]) -> None:
    for path in staged:
        target = os.path.join(folder, os.path.basename(path))
        os.link(path, target)
        now = time.time()
        os.utime(target, (now, now))
        time.sleep(0.02)


def run(spark, stream_df, out: str, ckpt: str) -> None:
    q = (stream_df.writeStream.format("parquet").outputMode("append")
         .option("path", out).option("checkpointLocation", ckpt)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def brute_force_history(path: str, n: int = 10) -> dict:
    rows = {(r["conv_id"], r["turn"]): r for r in pq.read_table(path).to_pylist()}
    by_conv = {}
    for (conv, _), r in rows.items():
        by_conv.setdefault(conv, []).append(r)
    out = {}
    for conv, msgs in by_conv.items():
        for m in msgs:
            if m["role"] != "user":
                continue
            seen = [x for x in msgs
                    if x["turn"] <= m["turn"] and x["received_at"] <= m["received_at"]]
            resets = [x["turn"] for x in seen if x["reset"]]
            floor = max(resets) if resets else None
            keep = sorted((x for x in seen if floor is None or x["turn"] >= floor),
                          key=lambda x: x["turn"])[-n:]
            out[(conv, m["turn"])] = [(x["role"], x["content"]) for x in keep]
    return out


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_stream_history_across_batches_and_restart(spark, data_root, data_set):
    path = os.path.join(data_root, data_set, "chat_messages.parquet")
    folder, staged = split_by_arrival(path, 4)
    schema = spark.read.parquet(path).schema
    out, ckpt = tempfile.mkdtemp(prefix="stream-out-"), tempfile.mkdtemp(prefix="stream-ck-")

    def stream():
        return stream_history(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                              .parquet(folder), 10)

    release(folder, staged[:2])
    run(spark, stream(), out, ckpt)
    release(folder, staged[2:])
    run(spark, stream(), out, ckpt)
    got = spark.read.parquet(out).collect()
    keys = [(r["conv_id"], r["turn"]) for r in got]
    assert len(keys) == len(set(keys))
    assert {k: [(m["role"], m["content"]) for m in r["history"]]
            for k, r in zip(keys, got)} == brute_force_history(path)


def test_stream_history_without_late_rows_equals_batch(spark, data_root):
    path = os.path.join(data_root, "sf0.01", "chat_messages.parquet")
    table = pq.read_table(path).sort_by([("conv_id", "ascending"), ("turn", "ascending")])
    folder = tempfile.mkdtemp(prefix="stream-ordered-")
    # received_at replaced by a clock that follows turn order, so nothing arrives late
    import pyarrow as pa
    import pyarrow.compute as pc
    start_us = 1_767_225_600_000_000  # 2026-01-01; the initial watermark is the epoch
    ticks = pa.array(range(table.num_rows), pa.int64())
    clock = pc.cast(pc.add(pc.multiply(ticks, 1_000_000), start_us), pa.timestamp("us", tz="UTC"))
    pq.write_table(table.set_column(table.schema.get_field_index("received_at"), "received_at",
                                    clock), os.path.join(folder, "part-000.parquet"))
    stream = stream_history(spark.readStream.schema(spark.read.parquet(path).schema)
                            .parquet(folder), 10)
    out, ckpt = tempfile.mkdtemp(prefix="stream-out-"), tempfile.mkdtemp(prefix="stream-ck-")
    run(spark, stream, out, ckpt)
    got = {(r["conv_id"], r["turn"]): [tuple(m) for m in r["history"]]
           for r in spark.read.parquet(out).collect()}
    want = {(r["conv_id"], r["turn"]): [tuple(m) for m in r["history"]]
            for r in chat_jobs.history_windows(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert got == want


def _files(spark, folder, batches, schema):
    """Each batch as one more part file of the table, in order of arrival."""
    for i, rows in enumerate(batches):
        path = f"{folder}/part-{i:04d}.parquet"
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _drain(stream, tmp_path):
    query = (stream.writeStream.format("parquet").option("path", str(tmp_path / "sink"))
             .option("checkpointLocation", str(tmp_path / "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return stream.sparkSession.read.parquet(str(tmp_path / "sink"))


def test_conversation_goes_on_after_22_days(spark, tmp_path):
    at = lambda d: dt.datetime(2026, 1, d)
    batches = [[(1, 0, "user", "a", False, at(1))], [(2, 0, "user", "b", False, at(22))],
               [(1, 1, "user", "c", False, at(23))]]
    (tmp_path / "chat_messages.parquet").mkdir()
    _files(spark, tmp_path / "chat_messages.parquet", batches,
           "conv_id long, turn long, role string, content string, reset boolean, received_at timestamp")
    messages = read_table_stream(spark, str(tmp_path), "chat_messages", max_files_per_trigger=1)
    got = _drain(stream_history(messages), tmp_path).collect()
    history = {(r.conv_id, r.turn): [m.content for m in r.history] for r in got}
    assert history == {(1, 0): ["a"], (2, 0): ["b"], (1, 1): ["a", "c"]}
