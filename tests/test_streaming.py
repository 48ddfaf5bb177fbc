"""Streaming forms: results across a stop and restart equal the batch operators' results."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from runnel.plans import streams
from runnel.plans.common import LINE_ORDER
from runnel.operators.running import running_count
from runnel.operators.tokenize import tokenize
from runnel.streaming import jobs
from runnel.streaming.runner import (full_batch_release_sink, latest_per_key, run_batches_to_table,
                                     run_to_files, run_with_sink)

SCHEMA = "line_id bigint, received_at timestamp, value string"

# Made-up received lines: ties in time, doubled spaces, a blank line, an empty
# line, a re-read copy of line 2 arriving in the second file.
FIRST = [(1, 0.0, "a b a"), (2, 1.0, "b  a"), (3, 1.0, " a"), (4, 2.0, "   "), (5, 3.0, "")]
SECOND = [(2, 1.0, "b  a"), (6, 4.0, "a a a"), (7, 9.5, "b a"), (8, 20.0, "a")]


# Times are seconds after this instant (2026-05-04 00:00 UTC); watermarks start
# at the epoch, so test times must lie well after it.
BASE = 1_777_852_800


def _frame(spark, rows):
    return spark.createDataFrame(
        [(i, dt.datetime.fromtimestamp(BASE + t, dt.timezone.utc), v) for i, t, v in rows], SCHEMA)


def _replay(spark, build, out_fmt="files"):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, out, ckpt = (os.path.join(root, p) for p in ("in", "out", "ckpt"))
    schema = _frame(spark, FIRST).schema
    for i, rows in enumerate([FIRST, SECOND]):
        _frame(spark, rows).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
        if out_fmt == "files":
            run_to_files(build(stream), out, ckpt, timeout=300)
        else:
            run_batches_to_table(build(stream), out, ckpt, timeout=300)
    return out


def _batch_counts(spark, collapse=True):
    lines = _frame(spark, FIRST + SECOND).dropDuplicates(["line_id"])
    toks = tokenize(lines, "value", collapse=collapse, token="word")
    return running_count(toks, ["word"], LINE_ORDER, "cnt")


@pytest.mark.parametrize("kind", ["value", "list", "map", "reduce", "aggregate"])
def test_running_state_shapes_survive_restart(spark, kind):
    out = _replay(spark, lambda s: jobs.running_word_counts_stream(s, kind))
    got = Counter((r["word"], r["cnt"]) for r in spark.read.parquet(out).collect())
    want = Counter((r["word"], r["cnt"]) for r in _batch_counts(spark).collect())
    assert got == want


def test_count_trigger_stream(spark):
    out = _replay(spark, jobs.count_trigger_word_count_stream)
    got = sorted((r["word"], r["cnt"]) for r in spark.read.parquet(out).collect())
    want = sorted((r["word"], r["cnt"]) for r in _batch_counts(spark).where(F.col("cnt") % 3 == 0).collect())
    assert got == want


def test_ttl_stream(spark):
    from runnel.operators.running import running_sum_ttl
    out = _replay(spark, jobs.ttl_word_count_stream)
    got = Counter((r["word"], r["cnt"], r["line_id"], r["pos"]) for r in spark.read.parquet(out).collect())
    lines = _frame(spark, FIRST + SECOND).dropDuplicates(["line_id"])
    toks = tokenize(lines, "value", collapse=False, token="word").withColumn("one", F.lit(1))
    want = Counter((r["word"], r["total"], r["line_id"], r["pos"]) for r in
                   running_sum_ttl(toks, ["word"], "received_at", LINE_ORDER, 5.0, "one").collect())
    assert got == want


def test_buffered_batches_stream(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, out, rest, ckpt = (os.path.join(root, p) for p in ("in", "out", "rest", "ckpt"))
    schema = _frame(spark, FIRST).schema
    sink = full_batch_release_sink(out, rest, LINE_ORDER, 3)
    for rows in [FIRST, SECOND]:
        _frame(spark, rows).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
        run_with_sink(jobs.running_word_counts_stream(stream), sink, ckpt, timeout=300)
    got = sorted((r["batch_no"], r["word"], r["cnt"]) for r in spark.read.parquet(out).collect())
    assert len(got) % 3 == 0
    assert [b for b, _, _ in got] == [i // 3 for i in range(len(got))]
    counts = _batch_counts(spark).orderBy(*LINE_ORDER).collect()
    want = [(i // 3, r["word"], r["cnt"]) for i, r in enumerate(counts[: len(counts) // 3 * 3])]
    assert got == sorted(want)


def test_changed_totals_stream(spark):
    out = _replay(spark, jobs.changed_word_totals, out_fmt="batches")
    got = {r["word"]: r["cnt"] for r in latest_per_key(spark, out, ["word"], ["cnt"]).collect()}
    want = {}
    for r in _batch_counts(spark).collect():
        want[r["word"]] = max(want.get(r["word"], 0), r["cnt"])
    assert got == want


def test_late_rows_go_to_side_output(spark):
    from runnel.streaming.windows import split_outputs, windows_with_late_rows
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, out, ckpt = (os.path.join(root, p) for p in ("in", "out", "ckpt"))
    schema = "id bigint, word string, t timestamp"
    # Made-up records in arrival order: the third file brings a record for a
    # window the watermark has already passed (t=3 after t=40 with no delay).
    files = [[(1, "a", 1.0), (2, "a", 2.0), (3, "b", 12.0)], [(4, "a", 40.0)], [(5, "a", 3.0), (6, "a", 41.0)]]
    for rows in files:
        spark.createDataFrame([(i, w, dt.datetime.fromtimestamp(t, dt.timezone.utc)) for i, w, t in rows],
                              schema).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
    rows = windows_with_late_rows(stream.withWatermark("t", "0 seconds"), ["word"], "t", 10, "id", check_every_ms=1)
    run_to_files(rows, out, ckpt, timeout=120, timers=True)
    windows, late = split_outputs(spark.read.parquet(out), ["word"])
    assert sorted((r["word"], r["window_start"].timestamp(), r["records"]) for r in windows.collect()) == [
        ("a", 0.0, 2), ("b", 10.0, 1)]
    assert [(r["word"], r["id"]) for r in late.collect()] == [("a", 5)]


def test_keyed_full_batches_stream(spark):
    from runnel.operators.batching import emit_full_batches
    from runnel.streaming.state import full_batches_state
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, out, ckpt = (os.path.join(root, p) for p in ("in", "out", "ckpt"))
    schema = "seq bigint, word string, total bigint, at timestamp"
    # Made-up running totals arriving in two files; a timestamp rides along in the kept remainder.
    first = [(i, w, t, dt.datetime.fromtimestamp(BASE + i, dt.timezone.utc)) for i, w, t in
             [(1, "a", 1), (2, "b", 1), (3, "a", 2), (4, "a", 3), (5, "b", 2)]]
    second = [(i, w, t, dt.datetime.fromtimestamp(BASE + i, dt.timezone.utc)) for i, w, t in
              [(6, "a", 4), (7, "b", 3), (8, "a", 5), (9, "a", 6), (10, "b", 4)]]
    for rows in (first, second):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
        run_to_files(full_batches_state(stream, ["seq"], 3, keys=["word"]), out, ckpt, timeout=300)
    got = sorted((r["word"], r["batch_no"], r["seq"], r["total"], r["at"]) for r in spark.read.parquet(out).collect())
    batch = emit_full_batches(spark.createDataFrame(first + second, schema), ["seq"], 3, ["word"])
    want = sorted((r["word"], r["batch_no"], r["seq"], r["total"], r["at"]) for r in batch.collect())
    assert got == want


def test_release_sink_with_small_buckets(spark):
    # The same global release, with buckets forced small so that micro-batches are split.
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, out, rest, ckpt = (os.path.join(root, p) for p in ("in", "out", "rest", "ckpt"))
    schema = _frame(spark, FIRST).schema
    sink = full_batch_release_sink(out, rest, LINE_ORDER, 3, bucket_rows=2)
    for rows in [FIRST, SECOND]:
        _frame(spark, rows).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
        run_with_sink(jobs.running_word_counts_stream(stream), sink, ckpt, timeout=300)
    got = sorted((r["batch_no"], r["word"], r["cnt"]) for r in spark.read.parquet(out).collect())
    counts = _batch_counts(spark).orderBy(*LINE_ORDER).collect()
    want = [(i // 3, r["word"], r["cnt"]) for i, r in enumerate(counts[: len(counts) // 3 * 3])]
    assert got == sorted(want)


def test_bounded_dedup_gives_same_counts_for_timely_copies(spark):
    # The copy of line 2 arrives well within the delay, so bounded de-duplication drops it too.
    out = _replay(spark, lambda s: jobs.running_word_counts_stream(s, "value", dedup_within="1 minute"))
    got = Counter((r["word"], r["cnt"]) for r in spark.read.parquet(out).collect())
    want = Counter((r["word"], r["cnt"]) for r in _batch_counts(spark).collect())
    assert got == want


def test_wall_clock_expiry_restarts_idle_words(spark):
    import time

    from runnel.streaming.state import expiring_count_state
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, out, ckpt = (os.path.join(root, p) for p in ("in", "out", "ckpt"))
    schema = _frame(spark, FIRST).schema
    for i, rows in enumerate([FIRST, SECOND]):
        if i:
            time.sleep(6)  # longer than the 5 s time-to-live: every word's state has expired
        _frame(spark, rows).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
        toks = jobs.stream_tokens(stream)
        counted = expiring_count_state(toks, ["word"], "received_at", LINE_ORDER, 5.0, None, "cnt", clock="processing")
        run_to_files(counted, out, ckpt, timeout=300, timers=True)
    got = {(r["line_id"], r["pos"]): r["cnt"] for r in spark.read.parquet(out).collect()}
    assert got[(1, 0)] == 1 and got[(1, 2)] == 2 and got[(2, 1)] == 3
    # After the pause the counts start again: line 6 holds three more 'a' tokens.
    assert [got[(6, p)] for p in range(3)] == [1, 2, 3]


@pytest.mark.parametrize("delay, late_counts", [("30 seconds", False), ("10 minutes", True)])
def test_windowed_word_count_across_a_restart(spark, tmp_path, delay, late_counts):
    """Each window is written once; a line behind the allowed delay is the only one that may be missing."""
    source, job = str(tmp_path / "in"), str(tmp_path / "job")
    # Made-up deliveries: a re-read copy of line 2 and a late line 9 in the third;
    # blank lines only move time on.
    deliveries = [FIRST, [(7, 100.0, " ")], [(2, 1.0, "b  a"), (9, 4.0, "late"), (10, 101.0, "a b")],
                  [(11, 5_000.0, " ")]]
    for rows in deliveries:
        _frame(spark, rows).coalesce(1).write.mode("append").parquet(source)
        streams.run_windowed_word_count(spark, source, job, "tumbling", delay=delay)
    found = streams.read_output(spark, job)
    got = {(r["word"], r["start"] - BASE): r["cnt"] for r in found.select(
        "word", F.col("window_start").cast("long").alias("start"), "cnt").collect()}
    # A leading space and an empty line each give one empty token.
    want = {("", 0): 2, ("a", 0): 4, ("b", 0): 2, ("a", 100): 1, ("b", 100): 1} | ({("late", 0): 1} if late_counts else {})
    assert got == want
    assert found.count() == len(want)


def test_wall_clock_windows_serve_many_words_at_once(spark, tmp_path):
    import time

    from runnel.streaming.windows import KEY_GROUPS, wall_clock_windows
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    word = F.when(F.col("id") % 3000 > 0, F.concat(F.lit("w"), F.col("id") % 3000))
    spark.range(9000).select(word.alias("word")).write.parquet(source)
    rows = wall_clock_windows(spark.readStream.schema("word string").parquet(source), ["word"], 2)
    query = (rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", str(tmp_path / "ckpt"))
             .trigger(processingTime="1 second").start())
    groups, end = 0, time.time() + 240
    while time.time() < end and query.isActive:
        states = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
        groups = max([groups, *states])
        if groups and states[-1] == 0:
            break
        time.sleep(0.5)
    query.stop()
    assert 0 < groups <= KEY_GROUPS
    counts = {r.word: r.n for r in spark.read.parquet(out).groupBy("word").agg(F.sum("records").alias("n")).collect()}
    assert counts == {f"w{i}" if i else None: 3 for i in range(3000)}
