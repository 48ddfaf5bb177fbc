"""Jobs over keyed, weighted word records (``word_events``).

Records are identified by ``event_id``; redelivered copies are identical rows
and count once.  A null word is a word of its own and a null ``cnt`` adds
nothing.  Running jobs order a word's records by ``event_id`` and emit one row
per distinct record; they drop copies inside the exchange that groups a
word's records, and split hot words into ``event_id`` buckets.  Windowed jobs
use ``event_time`` and drop records without one.

The ``*_SQL`` constants state the same results in plain SQL over the table
``word_events``; the tests run them on an independent engine as a check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.operators.accumulate import accumulate_windows
from runnel.operators.activity import CoveredTime
from runnel.operators.batching import emit_full_batches as _emit_full_batches
from runnel.operators.running import (count_trigger as _count_trigger, running_by_subkey as _running_by_subkey,
                                      running_history as _running_history, running_mean,
                                      running_reduce as _running_reduce, running_sum as _running_sum,
                                      running_sum_ttl as _running_sum_ttl)
from runnel.operators.sketch import approx_counts
from runnel.operators.totals import keyed_totals as _keyed_totals
from runnel.operators.windows import (gap_when_contains, heaviest_record, session, sliding, tumbling,
                                      weighted_counts, window_reduce as _window_reduce)
from runnel.operators.prefix import order_buckets
from runnel.plans.common import EVENT_BUCKET_ROWS, distinct_events, event_id_buckets, events
from runnel.session import new_job_folder

ORDER = ["event_id"]
ID = ["event_id"]
INITIAL_VALUE = 1000
TRIGGER_COUNT = 3
BATCH_SIZE = 3
TTL_SECONDS = 5.0
WINDOW, SLIDE, SESSION_GAP = "10 seconds", "5 seconds", "10 seconds"
LONG_GAP, SHORT_GAP = "5 seconds", "1 second"
SKETCH_EPSILON, SKETCH_DELTA = 0.001, 0.01
COLUMNS = ["event_id", "word", "cnt", "event_time", "ingest_time", "source"]


def _raw(spark: SparkSession, folder: str, *cols: str):
    raw = events(spark, folder, *cols)
    return raw, event_id_buckets(raw)


# ---------------------------------------------------------------- totals

def keyed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per word: total of non-null weights and number of distinct records."""
    return _keyed_totals(distinct_events(spark, folder, "event_id", "word", "cnt"), ["word"])


def keyed_totals_multi_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per producing host and word: total weight and number of distinct records."""
    return _keyed_totals(distinct_events(spark, folder, "event_id", "source", "word", "cnt"), ["source", "word"])


def approx_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated record count per word from a count-min sketch (never below the true count).

    Error at most 0.001 x (distinct records) for at least 99% of words.
    """
    return approx_counts(distinct_events(spark, folder, "event_id", "word"), "word", SKETCH_EPSILON,
                         SKETCH_DELTA, "est")


# ---------------------------------------------------------------- running

def running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """For every distinct record, its word's total weight so far."""
    raw, bucket = _raw(spark, folder, "event_id", "word", "cnt")
    return _running_sum(raw, ["word"], ORDER, "cnt", "total", 0, bucket, ID).select("event_id", "word", "total")


def running_value(spark: SparkSession, folder: str) -> DataFrame:
    """Running total kept as one value per word that starts from 1000."""
    raw, bucket = _raw(spark, folder, "event_id", "word", "cnt")
    return _running_sum(raw, ["word"], ORDER, "cnt", "total", INITIAL_VALUE, bucket, ID).select(
        "event_id", "word", "total")


def running_history(spark: SparkSession, folder: str) -> DataFrame:
    """Length and sum of each word's history of weights, on every record."""
    raw, bucket = _raw(spark, folder, "event_id", "word", "cnt")
    return _running_history(raw, ["word"], ORDER, "cnt", "history_len", "total", bucket, ID).select(
        "event_id", "word", "history_len", "total")


def running_by_subkey(spark: SparkSession, folder: str) -> DataFrame:
    """Running total per word and producing host (a map entry under the word)."""
    raw, bucket = _raw(spark, folder, "event_id", "word", "source", "cnt")
    return _running_by_subkey(raw, ["word"], "source", ORDER, "cnt", "total", bucket, ID).select(
        "event_id", "word", "source", "total")


def running_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Running fold keeping the largest weight seen so far per word."""
    raw, bucket = _raw(spark, folder, "event_id", "word", "cnt")
    return _running_reduce(raw, ["word"], ORDER, "cnt", "max", "running_max", bucket, ID).select(
        "event_id", "word", "running_max")


def running_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Running mean weight per word (accumulator: sum and count; result: their ratio)."""
    raw, bucket = _raw(spark, folder, "event_id", "word", "cnt")
    return running_mean(raw, ["word"], ORDER, "cnt", "running_mean", bucket, ID).select(
        "event_id", "word", "running_mean")


def running_sum_ttl(spark: SparkSession, folder: str) -> DataFrame:
    """Running total per word whose state expires after 5 s of event time without a record."""
    raw = events(spark, folder, "event_id", "word", "cnt", "event_time").where(F.col("event_time").isNotNull())
    bucket = order_buckets(raw, "event_time", EVENT_BUCKET_ROWS)
    res = _running_sum_ttl(raw, ["word"], "event_time", ["event_time", "event_id"], TTL_SECONDS, "cnt", "total",
                           bucket, ID)
    return res.select("event_id", "word", "total")


def count_trigger(spark: SparkSession, folder: str) -> DataFrame:
    """At every third record of a word, the word's total of all records so far."""
    raw, bucket = _raw(spark, folder, "event_id", "word", "cnt")
    return _count_trigger(raw, ["word"], ORDER, "cnt", TRIGGER_COUNT, "fire_no", "total", bucket, ID).select(
        "word", "fire_no", "event_id", "total")


def _running_totals(spark: SparkSession, folder: str):
    raw, bucket = _raw(spark, folder, "event_id", "word", "cnt")
    return _running_sum(raw, ["word"], ORDER, "cnt", "total", 0, bucket, ID), bucket


def emit_full_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals numbered by ``event_id`` over all words, released in full groups of three."""
    totals, bucket = _running_totals(spark, folder)
    return _emit_full_batches(totals, ORDER, BATCH_SIZE, (), "batch_no", bucket).select(
        "batch_no", "event_id", "word", "total")


def emit_full_batches_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's running totals released in full groups of three."""
    totals, bucket = _running_totals(spark, folder)
    return _emit_full_batches(totals, ORDER, BATCH_SIZE, ["word"], "batch_no", bucket).select(
        "word", "batch_no", "event_id", "total")


# ---------------------------------------------------------------- windows

def _timed(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_events(spark, folder, "event_id", "word", "cnt", "event_time").where(
        F.col("event_time").isNotNull())


def tumbling_window(spark: SparkSession, folder: str) -> DataFrame:
    """Total weight and records per word and 10-second event-time window."""
    return tumbling(_timed(spark, folder), ["word"], "event_time", WINDOW, weighted_counts())


def sliding_window(spark: SparkSession, folder: str) -> DataFrame:
    """Total weight and records per word in 10-second windows starting every 5 seconds."""
    return sliding(_timed(spark, folder), ["word"], "event_time", WINDOW, SLIDE, weighted_counts())


def _time_buckets(spark: SparkSession, folder: str):
    return order_buckets(events(spark, folder, "event_time"), "event_time", EVENT_BUCKET_ROWS)


def session_window(spark: SparkSession, folder: str) -> DataFrame:
    """Total weight and records per word and event-time session with a 10-second gap.

    Large inputs find sessions with prefix scans split by time buckets, so a
    hot word is spread over many tasks.
    """
    return session(_timed(spark, folder), ["word"], "event_time", SESSION_GAP, weighted_counts(),
                   order=["event_id"], bucket=_time_buckets(spark, folder))


def session_dynamic_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per word whose gap is 5 s when the word contains ``a``, else 1 s."""
    gap = gap_when_contains("word", "a", LONG_GAP, SHORT_GAP)
    return session(_timed(spark, folder), ["word"], "event_time", gap, weighted_counts(),
                   order=["event_id"], bucket=_time_buckets(spark, folder))


def window_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per word and 10-second window, the heaviest record (ties: smaller ``event_id``)."""
    return _window_reduce(_timed(spark, folder), ["word"], "event_time", WINDOW, heaviest_record()).select(
        "word", "window_start", "window_end", "event_id", "cnt")


# ---------------------------------------------------------------- cleaning

def dedup_word_events(spark: SparkSession, folder: str) -> DataFrame:
    """The record log without redelivered copies, written as a table and read back."""
    out = new_job_folder(spark, "word-events-clean")
    distinct_events(spark, folder, *COLUMNS).write.parquet(out)
    return spark.read.parquet(out)


def quarantine_reasons() -> F.Column:
    """Comma-joined names of the null columns among word, cnt and event_time ('' if none)."""
    return F.concat_ws(",", F.when(F.col("word").isNull(), F.lit("word")),
                       F.when(F.col("cnt").isNull(), F.lit("cnt")),
                       F.when(F.col("event_time").isNull(), F.lit("event_time")))


def word_events_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records that time windows cannot use (null word, weight or event time), with the reason.

    One pass writes every distinct record under ``status=passed`` or
    ``status=quarantined``; each folder is a table of its own.  The result is
    the quarantine table read back.
    """
    out = new_job_folder(spark, "word-events-split")
    d = distinct_events(spark, folder, *COLUMNS).withColumn("reason", quarantine_reasons())
    d = d.withColumn("status", F.when(F.col("reason") == "", "passed").otherwise("quarantined"))
    d.write.partitionBy("status").parquet(out)
    split = spark.read.schema(d.schema).parquet(out)
    return split.where("status = 'quarantined'").select("event_id", "reason")


def arrival_delay_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """How late each host's records arrive: their number, exact percentiles and the largest delay, in microseconds.

    Helps to choose a watermark delay that loses few records.  Equal delays of a
    host are counted before they are ordered, so a busy host costs its distinct
    delays, not its records.  Records without an event time are left out.
    """
    delay = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    counted = (distinct_events(spark, folder, "event_id", "source", "event_time", "ingest_time")
               .where("event_time is not null").groupBy("source", delay.alias("delay")).agg(F.count("*").alias("n")))
    upward = Window.partitionBy("source").orderBy("delay")
    placed = counted.withColumns({"upto": F.sum("n").over(upward), "all": F.sum("n").over(Window.partitionBy("source"))})
    return placed.groupBy("source").agg(
        F.sum("n").alias("records"),
        *(F.min(F.when(F.col("upto") * 100 >= F.col("all") * p, F.col("delay"))).alias(f"p{p}_us") for p in (50, 95, 99)),
        F.max("delay").alias("max_us"))


def host_active_time(spark: SparkSession, folder: str, active: str = "10 seconds") -> DataFrame:
    """How long each host was active in every hour, in microseconds.

    A record keeps its host active for ``active`` from its event time on, or to
    the end of its hour; time covered twice counts once.  Redelivered copies
    cover the same time, so they need no dropping.
    """
    records = events(spark, folder, "source", "event_time").withColumns({
        "begin": F.unix_micros("event_time"), "hour_end": F.unix_micros(F.window("event_time", "1 hour").getField("end")),
        "stop": F.unix_micros(F.col("event_time") + F.expr(f"INTERVAL {active}"))})
    spans = records.select("source", "event_time", "begin", F.least("stop", "hour_end").alias("end"))
    return accumulate_windows(spans, ["source"], "event_time", "1 hour", ["begin", "end"], CoveredTime(),
                              "active_us", "bigint").drop("window_end")


# ---------------------------------------------------------------- reference SQL

HOST_ACTIVE_TIME_SQL = """
WITH s AS (
  SELECT source, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, epoch_us(event_time) AS b,
         least(epoch_us(event_time) + 10000000, epoch_us(time_bucket(INTERVAL 1 HOUR, event_time)) + 3600000000) AS e
  FROM word_events WHERE event_time IS NOT NULL),
r AS (SELECT *, max(e) OVER (PARTITION BY source, window_start ORDER BY b, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM s)
SELECT source, window_start, CAST(sum(greatest(e - greatest(b, coalesce(reach, b)), 0)) AS BIGINT) AS active_us
FROM r GROUP BY source, window_start
"""

ARRIVAL_DELAY_BY_HOST_SQL = """
WITH d AS (
  SELECT any_value(source) AS source, epoch_us(any_value(ingest_time)) - epoch_us(any_value(event_time)) AS delay
  FROM word_events WHERE event_time IS NOT NULL GROUP BY event_id)
SELECT source, count(*) AS records, quantile_disc(delay, 0.5) AS p50_us, quantile_disc(delay, 0.95) AS p95_us,
       quantile_disc(delay, 0.99) AS p99_us, max(delay) AS max_us
FROM d GROUP BY source
"""

_DISTINCT = """
WITH d AS (
  SELECT event_id, any_value(word) AS word, any_value(cnt) AS cnt, any_value(event_time) AS event_time,
         any_value(ingest_time) AS ingest_time, any_value(source) AS source
  FROM word_events GROUP BY event_id)
"""

KEYED_TOTALS_SQL = _DISTINCT + """
SELECT word, CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total, count(*) AS records FROM d GROUP BY word
"""
KEYED_TOTALS_MULTI_KEY_SQL = _DISTINCT + """
SELECT source, word, CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total, count(*) AS records FROM d GROUP BY source, word
"""
_W = "OVER (PARTITION BY word ORDER BY event_id)"
RUNNING_SUM_SQL = _DISTINCT + f"SELECT event_id, word, CAST(coalesce(sum(cnt) {_W}, 0) AS BIGINT) AS total FROM d"
RUNNING_VALUE_SQL = _DISTINCT + f"SELECT event_id, word, CAST(1000 + coalesce(sum(cnt) {_W}, 0) AS BIGINT) AS total FROM d"
RUNNING_HISTORY_SQL = _DISTINCT + f"""
SELECT event_id, word, count(*) {_W} AS history_len, CAST(coalesce(sum(cnt) {_W}, 0) AS BIGINT) AS total FROM d
"""
RUNNING_BY_SUBKEY_SQL = _DISTINCT + """
SELECT event_id, word, source,
       CAST(coalesce(sum(cnt) OVER (PARTITION BY word, source ORDER BY event_id), 0) AS BIGINT) AS total FROM d
"""
RUNNING_REDUCE_SQL = _DISTINCT + f"SELECT event_id, word, max(cnt) {_W} AS running_max FROM d"
RUNNING_AGGREGATE_SQL = _DISTINCT + f"SELECT event_id, word, avg(cnt) {_W} AS running_mean FROM d"
RUNNING_SUM_TTL_SQL = _DISTINCT + """
, g AS (SELECT *, CASE WHEN lag(epoch_us(event_time)) OVER w IS NULL
                         OR epoch_us(event_time) - lag(epoch_us(event_time)) OVER w >= 5000000 THEN 1 ELSE 0 END AS starts
        FROM d WHERE event_time IS NOT NULL WINDOW w AS (PARTITION BY word ORDER BY event_time, event_id)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY word ORDER BY event_time, event_id) AS seg FROM g)
SELECT event_id, word,
       CAST(coalesce(sum(cnt) OVER (PARTITION BY word, seg ORDER BY event_time, event_id), 0) AS BIGINT) AS total
FROM s
"""
COUNT_TRIGGER_SQL = _DISTINCT + f"""
, r AS (SELECT event_id, word, row_number() {_W} AS k, coalesce(sum(cnt) {_W}, 0) AS total FROM d)
SELECT word, CAST(k // 3 AS BIGINT) AS fire_no, event_id, CAST(total AS BIGINT) AS total FROM r WHERE k % 3 = 0
"""
EMIT_FULL_BATCHES_SQL = _DISTINCT + f"""
, r AS (SELECT event_id, word, CAST(coalesce(sum(cnt) {_W}, 0) AS BIGINT) AS total FROM d),
n AS (SELECT *, row_number() OVER (ORDER BY event_id) - 1 AS k, count(*) OVER () AS size FROM r)
SELECT CAST(k // 3 AS BIGINT) AS batch_no, event_id, word, total FROM n WHERE k < (size // 3) * 3
"""
EMIT_FULL_BATCHES_PER_KEY_SQL = _DISTINCT + f"""
, r AS (SELECT event_id, word, CAST(coalesce(sum(cnt) {_W}, 0) AS BIGINT) AS total FROM d),
n AS (SELECT *, row_number() {_W} - 1 AS k, count(*) OVER (PARTITION BY word) AS size FROM r)
SELECT word, CAST(k // 3 AS BIGINT) AS batch_no, event_id, total FROM n WHERE k < (size // 3) * 3
"""
_TIMED = _DISTINCT + ", e AS (SELECT *, epoch_us(event_time) AS t FROM d WHERE event_time IS NOT NULL)\n"
TUMBLING_WINDOW_SQL = _TIMED + """
SELECT word, make_timestamp((t // 10000000) * 10000000) AS window_start,
       make_timestamp((t // 10000000) * 10000000 + 10000000) AS window_end,
       CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total, count(*) AS records
FROM e GROUP BY ALL
"""
SLIDING_WINDOW_SQL = _TIMED + """
, x AS (SELECT word, cnt, (t // 5000000) * 5000000 - k * 5000000 AS s FROM e, (SELECT unnest([0, 1]) AS k))
SELECT word, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total, count(*) AS records
FROM x GROUP BY ALL
"""
_SESSIONS = """
, a AS (SELECT word, event_id, cnt, t, t + {gap} AS en FROM e),
b AS (SELECT *, CASE WHEN t <= max(en) OVER (PARTITION BY word ORDER BY t, event_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens FROM a),
c AS (SELECT *, sum(opens) OVER (PARTITION BY word ORDER BY t, event_id) AS sid FROM b)
SELECT word, make_timestamp(min(t)) AS session_start, make_timestamp(max(en)) AS session_end,
       CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total, count(*) AS records
FROM c GROUP BY word, sid
"""
SESSION_WINDOW_SQL = _TIMED + _SESSIONS.format(gap="10000000")
SESSION_DYNAMIC_GAP_SQL = _TIMED + _SESSIONS.format(
    gap="CASE WHEN coalesce(contains(word, 'a'), false) THEN 5000000 ELSE 1000000 END")
WINDOW_REDUCE_SQL = _TIMED + """
SELECT word, make_timestamp((t // 10000000) * 10000000) AS window_start,
       make_timestamp((t // 10000000) * 10000000 + 10000000) AS window_end,
       arg_max(event_id, (cnt IS NOT NULL, coalesce(cnt, 0), -event_id)) AS event_id,
       arg_max(cnt, (cnt IS NOT NULL, coalesce(cnt, 0), -event_id)) AS cnt
FROM e GROUP BY ALL
"""
DEDUP_WORD_EVENTS_SQL = _DISTINCT + "SELECT * FROM d"
WORD_EVENTS_QUARANTINE_SQL = _DISTINCT + """
SELECT event_id, concat_ws(',', CASE WHEN word IS NULL THEN 'word' END, CASE WHEN cnt IS NULL THEN 'cnt' END,
                           CASE WHEN event_time IS NULL THEN 'event_time' END) AS reason
FROM d WHERE word IS NULL OR cnt IS NULL OR event_time IS NULL
"""
