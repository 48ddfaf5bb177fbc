"""Jobs that run as Structured Streaming queries over the tables read as streams.

Each job reads its table as an unbounded file stream, runs to the end of the
available input with a checkpoint under ``spark.checkpoint.dir`` (so running
it again with the same checkpoint would resume), writes to a sink, and returns
the sink's content read back as a table.
"""

from __future__ import annotations

import math
import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.functions.binary import utf8_text
from runnel.functions.text import format_arrow_pair
from runnel.functions.time import iso_utc_text
from runnel.operators.prefix import Buckets, Prefix, order_buckets
from runnel.operators.tokenize import tokenize
from runnel.operators.windows import (gap_when_contains, session, sliding, tumbling, weighted_counts,
                                      window_reduce)
from runnel.session import new_job_folder
from runnel.sinks.files import read_time_buckets, with_time_bucket
from runnel.sinks.kafka import keyed_messages, value_messages
from runnel.sinks.messages import publish_batches
from runnel.sources.lines import stream_lines
from runnel.sources.tables import read_table, stream_table
from runnel.streaming.jobs import LINE_ORDER, changed_word_totals, stream_tokens
from runnel.streaming.runner import (StatePartitions, count_trigger_sink, expiring_totals_sink, full_batch_release_sink, in_turn,
                                     latest_per_key, run_batches_to_table, run_to_files, run_with_sink, running_state_sink,
                                     running_totals_sink, table_sink)
from runnel.streaming.state import KINDS
from runnel.streaming.windows import split_outputs, wall_clock_windows, windows_with_late_rows

WINDOW, SESSION_GAP = "10 seconds", "10 seconds"
# How far event time may run behind the latest seen before a window is final.
WATERMARK_DELAY = "20 minutes"


def stream_word_count_update(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming word count in update mode; the result is each word's latest emitted total.

    Every micro-batch emits only the words whose totals changed; they are
    written per micro-batch and the latest row per word is the current total.
    """
    job = new_job_folder(spark, "stream-word-count")
    lines = stream_table(spark, folder, "socket_lines").select("line_id", "value")
    out = os.path.join(job, "out")
    run_batches_to_table(changed_word_totals(lines), out, os.path.join(job, "checkpoint"))
    return latest_per_key(spark, out, ["word"], ["cnt"])


def _timed_records(spark: SparkSession, folder: str) -> DataFrame:
    events = stream_table(spark, folder, "word_events").select("event_id", "word", "cnt", "event_time")
    timed = events.where(F.col("event_time").isNotNull()).withWatermark("event_time", WATERMARK_DELAY)
    # With the watermark, the ids kept for de-duplication expire with it.
    return timed.dropDuplicatesWithinWatermark(["event_id"])


def event_time_tumbling_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time tumbling totals per word on a stream with a watermark.

    A window is emitted once the watermark passes its end; records arriving
    after that are dropped.  Windows the watermark has not passed when the
    input ends stay open (and would be emitted by later input).
    """
    job = new_job_folder(spark, "event-time-tumbling")
    windows = tumbling(_timed_records(spark, folder), ["word"], "event_time", WINDOW, weighted_counts())
    out = os.path.join(job, "out")
    run_to_files(windows, out, os.path.join(job, "checkpoint"))
    return spark.read.parquet(out)


def event_time_session_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time session totals per word, each emitted once the watermark passes its end."""
    job = new_job_folder(spark, "event-time-session")
    sessions = session(_timed_records(spark, folder), ["word"], "event_time", SESSION_GAP, weighted_counts())
    out = os.path.join(job, "out")
    run_to_files(sessions, out, os.path.join(job, "checkpoint"))
    return spark.read.parquet(out)


def lines_from_folder(spark: SparkSession, text_folder: str, job: str) -> DataFrame:
    """All lines that the text files in ``text_folder`` have brought so far, as a table.

    The checkpoint in ``job`` remembers which files were read, so each run reads
    only those that have arrived since the last.
    """
    out, ckpt = os.path.join(job, "out"), os.path.join(job, "checkpoint")
    run_to_files(stream_lines(spark, text_folder), out, ckpt)
    return spark.read.parquet(out)


LATE_DELAY = "5 minutes"
LATE_CHECK_MS = 1


def late_rows_side_output(spark: SparkSession, stream_folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Event-time tumbling totals per word, with late records routed to their own table.

    ``stream_folder`` holds ``word_events``-shaped Parquet files that arrive in
    ingest order, ``files_per_trigger`` of them in each micro-batch.  Windows close when the watermark
    (``event_time`` minus 5 minutes) passes their end; a record for a window
    already closed is written to the ``late`` table instead of being dropped.
    Returns the late records; the closed windows are in the ``windows`` table
    of the same job folder.
    """
    job = new_job_folder(spark, "late-rows")
    schema = spark.read.parquet(stream_folder).schema
    # Copies are dropped before the watermark is defined: a watermarked
    # de-duplication would itself discard late records before they could be
    # routed to the side output.  The id state then grows with the stream.
    records = (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_trigger)).parquet(stream_folder)
               .select("event_id", "word", "cnt", "event_time").where(F.col("event_time").isNotNull())
               .dropDuplicates(["event_id"]).withWatermark("event_time", LATE_DELAY))
    rows = windows_with_late_rows(records, ["word"], "event_time", 10, "event_id", "cnt", LATE_CHECK_MS)
    out = os.path.join(job, "rows")
    run_to_files(rows, out, os.path.join(job, "checkpoint"), partition_by=["kind"], timers=True)
    windows, late = split_outputs(spark.read.parquet(out), ["word"])
    windows.write.parquet(os.path.join(job, "windows"))
    late.write.parquet(os.path.join(job, "late"))
    return spark.read.parquet(os.path.join(job, "late")).select(
        F.col("id").alias("event_id"), "word", F.col("time").alias("event_time"), "window_start", "window_end")


IDLE_WINDOW_SECONDS = 10


def wall_clock_idle_close(spark: SparkSession, folder: str) -> DataFrame:
    """Processing-time 10-second word counts that close on the wall clock while the stream is idle.

    The lines are read as a stream; each token takes the processing time of
    its micro-batch.  After the input is consumed the stream stays idle, and
    every window is still emitted when its end passes on the clock.  The query
    is stopped once no window is left open.
    """

    job = new_job_folder(spark, "wall-clock")
    empty = read_table(spark, folder, "socket_lines").isEmpty()
    lines = stream_table(spark, folder, "socket_lines").select("line_id", "value")
    rows = wall_clock_windows(stream_tokens(lines), ["word"], IDLE_WINDOW_SECONDS)
    out = os.path.join(job, "rows")
    with StatePartitions(spark):
        query = (rows.writeStream.format("parquet").outputMode("append").option("path", out)
                 .option("checkpointLocation", os.path.join(job, "checkpoint"))
                 .trigger(processingTime="1 second").start())
    try:
        while not empty and query.isActive:
            time.sleep(1)
            progress = query.recentProgress
            consumed = sum(p["numInputRows"] for p in progress)
            windows_open = [op["numRowsTotal"] for op in (progress[-1]["stateOperators"] if progress else [])
                            if "dedup" not in op.get("operatorName", "").lower()]
            if consumed > 0 and windows_open and max(windows_open) == 0:
                break
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    finally:
        query.stop()
    return split_outputs(spark.read.parquet(out), ["word"])[0].select(
        "word", "window_start", "window_end", F.col("records").alias("cnt"))


# Default time that a line may arrive behind the latest seen and still count; also how long
# a line id is remembered for dropping re-reads (at least the window size, so
# a re-read is either dropped as a copy or dropped as late, never counted).
LINE_DELAY = "30 seconds"


# ---------------------------------------------------------------- restartable runs
#
# Each ``run_*`` function below is one run of a restartable job: it reads the
# Parquet files in ``source`` as a stream (one micro-batch, or several of
# ``files_per_trigger`` files in file order), continues from the checkpoint in ``job`` if there is one, and stops
# when the files present are consumed.  Running it again after more files
# have arrived resumes where it stopped.  ``read_*`` reads the job's output.

def _source(spark: SparkSession, source: str, *cols: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    stream = reader.parquet(source)
    return stream.select(*cols) if cols else stream


def _paths(job: str) -> tuple[str, str]:
    return os.path.join(job, "out"), os.path.join(job, "checkpoint")


# Rows of a micro-batch that one task adds up, about.
ARRIVAL_BUCKET_ROWS = 100_000


def _line_time_buckets(rows: DataFrame) -> Buckets | None:
    """Stretches of receive time, which spread a hot word over tasks."""
    return order_buckets(rows, "received_at", ARRIVAL_BUCKET_ROWS)


def run_running_word_count(spark: SparkSession, source: str, job: str, kind: str = "value", collapse: bool = True,
                           show: bool = False, files_per_trigger: int | None = None) -> None:
    """Running ``(word, cnt)`` per token occurrence of a line stream.

    The words' states lie in a table that each micro-batch brings up to date.
    ``kind`` is their shape: one total (``value``), every single weight, summed
    again each time (``list``), the total of the word's own entry in its map
    (``map``), weights folded by addition (``reduce``), or an accumulator of
    total and number, of which the total is the result (``aggregate``).
    ``show`` prints every row.
    """
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}")
    out, ckpt = _paths(job)
    lines = _source(spark, source, "line_id", "received_at", "value", files_per_trigger=files_per_trigger)
    tokens = stream_tokens(lines, collapse)
    keys, parts = ["word"], {"cnt": Prefix("sum", F.lit(1))}
    if kind == "map":
        keys, tokens = ["word", "entry"], tokens.withColumn("entry", F.col("word"))
    elif kind == "aggregate":
        parts["n"] = Prefix("sum", F.lit(1))
    sink = running_state_sink(out, os.path.join(job, "totals"), keys, LINE_ORDER, _line_time_buckets, parts,
                              history=kind == "list", show=["word", "cnt"] if show else ())
    run_with_sink(tokens, sink, ckpt)


def run_ttl_word_count(spark: SparkSession, source: str, job: str, ttl_seconds: float = 5.0, show: bool = False) -> None:
    """Running count per word whose state expires after ``ttl_seconds`` without the word."""
    out, ckpt = _paths(job)
    lines = _source(spark, source, "line_id", "received_at", "value")
    sink = expiring_totals_sink(out, os.path.join(job, "totals"), ["word"], "received_at", LINE_ORDER, ttl_seconds,
                                _line_time_buckets, show=show)
    run_with_sink(stream_tokens(lines, collapse=False), sink, ckpt)


def run_count_trigger_word_count(spark: SparkSession, source: str, job: str, n: int = 3, show: bool = False) -> None:
    """At every ``n``-th occurrence of a word, its count so far."""
    out, ckpt = _paths(job)
    lines = _source(spark, source, "line_id", "received_at", "value")
    sink = count_trigger_sink(out, os.path.join(job, "totals"), ["word"], LINE_ORDER, _line_time_buckets, n, out="cnt", show=show)
    run_with_sink(stream_tokens(lines), sink, ckpt)


def run_top_words(spark: SparkSession, source: str, job: str, places: int = 10, delay: str = LINE_DELAY,
                  show: bool = False) -> None:
    """The most frequent words of every minute, written once, when the minute closes.

    ``minute_start, place, word, cnt``; ties go to the word that sorts first.
    All counts of a minute leave the window step in the same micro-batch, which
    then ranks them.  Each task keeps its own best before they meet, so a busy
    minute isn't gathered in one task.  ``delay`` is how far a line may arrive
    behind the latest seen and surely count.
    """
    def best(closed: DataFrame) -> DataFrame:
        order = Window.partitionBy("window_start").orderBy(F.desc("cnt"), "word")
        return closed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places).select(
            F.col("window_start").alias("minute_start"), "place", "word", "cnt")

    counts = tumbling(_timed_line_tokens(spark, source, delay), ["word"], "received_at", "1 minute", {"cnt": F.count(F.lit(1))})
    out, ckpt = _paths(job)
    run_with_sink(counts, table_sink(out, show, best), ckpt)


def run_buffered_word_count(spark: SparkSession, source: str, job: str, n: int = 3) -> None:
    """Running word counts released in global groups of exactly ``n``; the remainder is kept by the job."""
    out, ckpt = _paths(job)
    lines = _source(spark, source, "line_id", "received_at", "value")
    counts = os.path.join(job, "counts")
    count = running_totals_sink(counts, os.path.join(job, "totals"), ["word"], LINE_ORDER, _line_time_buckets)
    release = full_batch_release_sink(out, os.path.join(job, "remainder"), LINE_ORDER, n)
    run_with_sink(stream_tokens(lines), in_turn(count, counts, release, ["word", *LINE_ORDER, "cnt"]), ckpt)


def run_changed_word_totals(spark: SparkSession, source: str, job: str) -> None:
    """Per-word totals in update mode: each micro-batch writes the words whose totals changed."""
    out, ckpt = _paths(job)
    lines = _source(spark, source, "line_id", "value")
    run_batches_to_table(changed_word_totals(lines), out, ckpt)


def run_event_count_trigger(spark: SparkSession, source: str, job: str, n: int = 3) -> None:
    """Count-triggered totals per word over a stream of word records (order: ``event_id``)."""
    out, ckpt = _paths(job)
    records = _source(spark, source, "event_id", "word", "cnt").dropDuplicates(["event_id"])
    sink = count_trigger_sink(out, os.path.join(job, "totals"), ["word"], ["event_id"], _event_buckets, n, "cnt")
    run_with_sink(records, sink, ckpt)


def run_event_full_batches(spark: SparkSession, source: str, job: str, n: int = 3) -> None:
    """Running totals per word released in global groups of ``n`` in ``event_id`` order."""
    out, ckpt = _paths(job)
    records = _source(spark, source, "event_id", "word", "cnt").dropDuplicates(["event_id"])
    counts = os.path.join(job, "counts")
    count = running_totals_sink(counts, os.path.join(job, "totals"), ["word"], ["event_id"], _event_buckets, "cnt", "total")
    release = full_batch_release_sink(out, os.path.join(job, "remainder"), ["event_id"], n)
    run_with_sink(records, in_turn(count, counts, release, ["event_id", "word", "total"]), ckpt)


def run_topic_word_count(spark: SparkSession, source: str, job: str, topic: str = "wordstream-in") -> None:
    """Running word count over a topic's values, published as ``word->n`` messages to the log ``<job>/messages``."""
    out, ckpt = _paths(job)
    records = (_source(spark, source, "topic", "partition", "offset", "value").where(F.col("topic") == topic)
               .dropDuplicates(["topic", "partition", "offset"]))
    toks = tokenize(records.select("partition", "offset", utf8_text("value").alias("value")), "value",
                    token="word")
    count = running_totals_sink(out, os.path.join(job, "totals"), ["word"], ["partition", "offset", "pos"], _offset_buckets)
    publish = publish_batches(os.path.join(job, "messages"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        count(batch, batch_id)
        counted = spark.read.parquet(os.path.join(out, f"batch_id={batch_id}"))
        publish(value_messages(counted, format_arrow_pair("word", "cnt")), batch_id)

    run_with_sink(toks, sink, ckpt)


def _event_buckets(rows: DataFrame) -> Buckets | None:
    """Stretches of ``event_id``, which spread a hot word over tasks."""
    return order_buckets(rows, "event_id", ARRIVAL_BUCKET_ROWS)


def _offset_buckets(rows: DataFrame, offsets: int = 1_000_000) -> Buckets:
    """Stretches of a partition's offsets, rising with partition and offset; -1 for totals from before."""
    stretch = F.coalesce(F.shiftleft(F.col("partition").cast("long"), 40) + F.floor(F.col("offset") / offsets),
                         F.lit(-1)).cast("long")
    return Buckets(stretch, math.ceil(max(1, rows.count()) / ARRIVAL_BUCKET_ROWS))


def read_output(spark: SparkSession, job: str) -> DataFrame:
    """The rows a restartable job has written so far."""
    return spark.read.parquet(_paths(job)[0])


def _timed_line_tokens(spark: SparkSession, source: str, delay: str) -> DataFrame:
    lines = (_source(spark, source, "line_id", "received_at", "value")
             .withWatermark("received_at", delay)
             .dropDuplicates(["line_id", "received_at"]))
    return tokenize(lines, "value", token="word")


def run_windowed_word_count(spark: SparkSession, source: str, job: str, shape: str = "tumbling",
                            delay: str = LINE_DELAY, show: bool = False) -> None:
    """Word counts per window of receive time, each window written once when the watermark passes its end.

    ``shape``: ``tumbling`` (10 s), ``sliding`` (10 s every 5 s), ``session``
    (10 s gap), ``dynamic_session`` (5 s gap for words containing ``a``, else
    1 s) or ``reduce`` (tumbling, folding unit pairs by addition).  Lines that
    arrive more than ``delay`` behind the latest seen may be dropped; it should
    be no shorter than the window.
    """
    toks = _timed_line_tokens(spark, source, delay)
    count = {"cnt": F.count(F.lit(1))}
    if shape == "tumbling":
        res = tumbling(toks, ["word"], "received_at", WINDOW, count)
    elif shape == "sliding":
        res = sliding(toks, ["word"], "received_at", WINDOW, "5 seconds", count)
    elif shape == "session":
        res = session(toks, ["word"], "received_at", SESSION_GAP, count)
    elif shape == "dynamic_session":
        res = session(toks, ["word"], "received_at", gap_when_contains("word", "a", "5 seconds", "1 second"), count)
    elif shape == "reduce":
        res = window_reduce(toks.withColumn("one", F.lit(1).cast("long")), ["word"], "received_at", WINDOW,
                            {"cnt": F.sum("one")})
    else:
        raise ValueError(f"unknown window shape {shape!r}")
    out, ckpt = _paths(job)
    run_with_sink(res, table_sink(out, show), ckpt)


def run_windowed_counts_to_buckets(spark: SparkSession, source: str, job: str,
                                   zone: str = "Asia/Shanghai", pattern: str = "yyyy-MM-dd-HH:mm",
                                   delay: str = LINE_DELAY) -> None:
    """10-second window counts written, as each window closes, into one folder per minute of its start.

    ``delay`` is how far a line may arrive behind the latest seen and surely count.
    """
    tokens = _timed_line_tokens(spark, source, delay)
    counts = tumbling(tokens, ["word"], "received_at", WINDOW, {"cnt": F.count(F.lit(1))})
    rows = with_time_bucket(counts, "window_start", zone, pattern).select("word", "window_start", "cnt", "bucket")
    out, ckpt = _paths(job)
    run_to_files(rows, out, ckpt, partition_by=["bucket"])


def read_buckets(spark: SparkSession, job: str) -> DataFrame:
    """The bucket folders written by :func:`run_windowed_counts_to_buckets`, the bucket from the folder name."""
    return read_time_buckets(spark, _paths(job)[0], "word string, window_start timestamp, cnt bigint")


def run_windowed_counts_to_messages(spark: SparkSession, source: str, job: str, delay: str = LINE_DELAY) -> None:
    """10-second window counts as messages, each written once when its window closes.

    Key: the window start as ISO-8601 UTC text; value: ``word->cnt``; both
    UTF-8.  They are published to the log ``<job>/messages``.  ``delay`` is how
    far a line may arrive behind the latest seen and surely count.
    """
    tokens = _timed_line_tokens(spark, source, delay)
    counts = tumbling(tokens, ["word"], "received_at", WINDOW, {"cnt": F.count(F.lit(1))})
    messages = keyed_messages(counts, iso_utc_text("window_start"), format_arrow_pair("word", "cnt"))
    run_with_sink(messages, publish_batches(os.path.join(job, "messages")), _paths(job)[1])


def run_event_time_windows(spark: SparkSession, source: str, job: str, shape: str = "tumbling",
                           delay: str = WATERMARK_DELAY, files_per_trigger: int = 1) -> None:
    """Event-time totals per word over arriving record files, each window written once the watermark passes it.

    The watermark trails the largest ``event_time`` seen by ``delay``; a record
    whose window (or session) has already been written is dropped.
    ``shape``: ``tumbling`` (10 s) or ``session`` (10 s gap).  A micro-batch
    takes ``files_per_trigger`` files, in the order in which they arrived.
    """
    # Copies are dropped before the watermark is defined, so that only the
    # window operator decides what is late: a record is dropped only when its
    # window has been written.
    records = (_source(spark, source, "event_id", "word", "cnt", "event_time",
                       files_per_trigger=files_per_trigger)
               .where(F.col("event_time").isNotNull())
               .dropDuplicates(["event_id"])
               .withWatermark("event_time", delay))
    if shape == "tumbling":
        res = tumbling(records, ["word"], "event_time", WINDOW, weighted_counts())
    elif shape == "session":
        res = session(records, ["word"], "event_time", SESSION_GAP, weighted_counts())
    else:
        raise ValueError(f"unknown window shape {shape!r}")
    out, ckpt = _paths(job)
    run_to_files(res, out, ckpt)
