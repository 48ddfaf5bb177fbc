"""Jobs over records read from a message log (``topic_records``) and offset commits.

A record is identified by ``(topic, partition, offset)``; redelivered copies
are identical rows and count once.  Keys and values are bytes; decoding reads
them as UTF-8 and turns each maximal invalid byte sequence into one U+FFFD.

The ``*_SQL`` constants state the results in plain SQL over the tables
``topic_records`` and ``offset_commits`` where that is practical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.binary import is_valid_utf8, utf8_text
from runnel.functions.text import format_arrow_pair, tokens
from runnel.operators.offsets import (RECORD_ID, consumer_lag, latest_commits, offset_audit,
                                      pending_records)
from runnel.operators.prefix import Buckets, order_buckets
from runnel.operators.running import running_count
from runnel.operators.tokenize import tokenize
from runnel.operators.windows import tumbling
from runnel.session import new_job_folder
from runnel.sources.kafka import message_records, message_values
from runnel.sources.tables import read_table

INPUT_TOPIC = "wordstream-in"
COUNTER_GROUP = "wc-counter"
WINDOW = "10 seconds"
RECORD_BUCKET_ROWS = 2_000_000
COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "headers"]


def _records(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    df = read_table(spark, folder, "topic_records")
    return df.select(*cols) if cols else df


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "offset_commits")


# ---------------------------------------------------------------- reading

def topic_values_read(spark: SparkSession, folder: str) -> DataFrame:
    """The input topic's values as text: ``partition, offset, value``."""
    return message_values(_records(spark, folder, "topic", "partition", "offset", "value"), INPUT_TOPIC)


def topic_records_read(spark: SparkSession, folder: str) -> DataFrame:
    """The input topic's records: ``key, value`` as text, ``offset, partition``."""
    return message_records(_records(spark, folder, "key", "value", "topic", "partition", "offset"), INPUT_TOPIC)


def _input_tokens(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    raw = _records(spark, folder, "topic", "partition", "offset", "value", *cols).where(
        F.col("topic") == INPUT_TOPIC).dropDuplicates(RECORD_ID)
    text = raw.select(*RECORD_ID, *cols, utf8_text("value").alias("value"))
    return tokenize(text, "value", collapse=True, token="word")


def topic_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each token over all values of the input topic."""
    return _input_tokens(spark, folder).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def topic_windowed_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per token and 10-second window of the record timestamp."""
    return tumbling(_input_tokens(spark, folder, "timestamp"), ["word"], "timestamp", WINDOW,
                    {"cnt": F.count(F.lit(1))})


def topic_key_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """For every distinct record, the number of records so far with the same raw key bytes.

    A key's records are ordered by ``(topic, partition, offset)``.  A hot key
    is split into buckets of that order (topic, partition, offset range).
    """
    raw = _records(spark, folder, "key", "topic", "partition", "offset")
    bucket = order_buckets(raw, "offset", RECORD_BUCKET_ROWS)
    if bucket is not None:
        # Rises with (topic, partition, offset): the offset bucket refines the partition.
        bucket = Buckets(F.struct(F.col("topic"), F.col("partition"), bucket.column), bucket.tasks)
    res = running_count(raw, ["key"], RECORD_ID, "seen", bucket, RECORD_ID)
    return res.select("topic", "partition", "offset", "seen")


def restartable_topic_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``word->n`` published by the running word count over the input topic.

    The batch form of the checkpointed topic-to-topic stream, whose
    at-least-once output collapses to this set of distinct values: for a word
    seen N times, ``word->1`` to ``word->N``.
    """
    totals = topic_word_totals(spark, folder)
    pairs = totals.select("word", F.explode(F.sequence(F.lit(1).cast("long"), F.col("cnt"))).alias("cnt"))
    return pairs.select(format_arrow_pair("word", "cnt").alias("value"))


# ---------------------------------------------------------------- bookkeeping

def committed_offsets_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current committed position of each consumer group on each partition."""
    return latest_commits(_commits(spark, folder))


def consumer_group_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each consumer group trails the end of each partition."""
    return consumer_lag(_records(spark, folder, "topic", "partition", "offset"), _commits(spark, folder))


def topic_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: offset range, redeliveries, missing offsets, tombstones, undecodable values."""
    return offset_audit(_records(spark, folder, "topic", "partition", "offset", "value"))


def resume_from_group_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Records the ``wc-counter`` group still has to read from its committed positions."""
    return pending_records(_records(spark, folder, "topic", "partition", "offset", "value"),
                           _commits(spark, folder), COUNTER_GROUP)


# ---------------------------------------------------------------- cleaning

def dedup_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """The log without redelivered copies, all eight columns untouched, written and read back."""
    out = new_job_folder(spark, "topic-records-clean")
    _records(spark, folder, *COLUMNS).dropDuplicates(RECORD_ID).write.parquet(out)
    return spark.read.parquet(out)


def utf8_reasons() -> F.Column:
    """``key``, ``value`` or ``key,value``: which non-null fields are not valid UTF-8 ('' if none)."""
    bad_key = F.col("key").isNotNull() & ~is_valid_utf8("key")
    bad_value = F.col("value").isNotNull() & ~is_valid_utf8("value")
    return F.concat_ws(",", F.when(bad_key, F.lit("key")), F.when(bad_value, F.lit("value")))


def topic_utf8_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records whose key or value is not valid UTF-8, with raw bytes and the reason.

    One pass writes every distinct record under ``status=passed`` (key and
    value decoded to text) or ``status=quarantined`` (raw bytes and reason).
    The result is the quarantine table read back.
    """
    out = new_job_folder(spark, "topic-records-split")
    d = _records(spark, folder, *COLUMNS).dropDuplicates(RECORD_ID).withColumn("reason", utf8_reasons())
    passed = F.col("reason") == ""
    d = d.select(
        *RECORD_ID, "timestamp", "timestampType", "headers",
        F.when(passed, utf8_text("key")).alias("key_text"), F.when(passed, utf8_text("value")).alias("value_text"),
        F.when(~passed, F.col("key")).alias("key"), F.when(~passed, F.col("value")).alias("value"),
        F.when(~passed, F.col("reason")).alias("reason"),
        F.when(passed, "passed").otherwise("quarantined").alias("status"))
    d.write.partitionBy("status").parquet(out)
    return spark.read.schema(d.schema).parquet(out).where("status = 'quarantined'").select(
        "topic", "partition", "offset", "key", "value", "reason")


def user_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records and tokens that each registered user sent to the log, and when; unknown senders share a row without id.

    A record belongs to the user whose id is its key in plain decimal digits.
    Records are added up by key before they meet the users.
    """
    records = read_table(spark, folder, "topic_records").select(*RECORD_ID, "key", "value", "timestamp").dropDuplicates(
        RECORD_ID)
    words = F.greatest(F.coalesce(F.size(tokens(F.col("value").cast("string"))), F.lit(0)), F.lit(0))
    by_key = records.groupBy(F.col("key").cast("string").alias("key")).agg(
        F.count("*").alias("records"), F.sum(words).alias("tokens"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    users = read_table(spark, folder, "app_users").select("id", "name")
    joined = users.join(by_key, F.col("id").cast("string") == F.col("key"), "full")
    return joined.groupBy("id", "name").agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))


# ---------------------------------------------------------------- reference SQL

_DISTINCT = """
WITH d AS (
  SELECT topic, partition, "offset", any_value(key) AS key, any_value(value) AS value,
         any_value("timestamp") AS ts
  FROM topic_records GROUP BY topic, partition, "offset")
"""
COMMITTED_OFFSETS_LATEST_SQL = """
SELECT group_id, topic, partition,
       arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset,
       max(commit_time) AS commit_time, count(*) AS commits
FROM offset_commits GROUP BY group_id, topic, partition
"""
CONSUMER_GROUP_LAG_SQL = """
WITH ends AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM topic_records GROUP BY ALL),
g AS (SELECT DISTINCT group_id FROM offset_commits),
c AS (SELECT group_id, topic, partition,
             arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset
      FROM offset_commits GROUP BY ALL)
SELECT g.group_id, ends.topic, ends.partition, end_offset, c.committed_offset,
       end_offset - c.committed_offset AS lag
FROM ends CROSS JOIN g
LEFT JOIN c ON c.group_id = g.group_id AND c.topic = ends.topic AND c.partition = ends.partition
"""
TOPIC_OFFSET_AUDIT_SQL = """
WITH r AS (SELECT topic, partition, "offset", count(*) AS copies, bool_or(value IS NULL) AS tomb,
                  bool_or(value IS NOT NULL AND try(decode(value)) IS NULL) AS bad
           FROM topic_records GROUP BY ALL)
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       CAST(sum(copies) - count(*) AS BIGINT) AS redelivered,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       count(*) FILTER (WHERE tomb) AS tombstones, count(*) FILTER (WHERE bad) AS bad_utf8
FROM r GROUP BY topic, partition
"""
TOPIC_KEY_RUNNING_COUNT_SQL = _DISTINCT + """
SELECT topic, partition, "offset",
       row_number() OVER (PARTITION BY key ORDER BY topic, partition, "offset") AS seen FROM d
"""
DEDUP_TOPIC_RECORDS_SQL = """
SELECT any_value(key) AS key, any_value(value) AS value, topic, partition, "offset",
       any_value("timestamp") AS "timestamp", any_value(timestampType) AS timestampType,
       any_value(headers) AS headers
FROM topic_records GROUP BY topic, partition, "offset"
"""
TOPIC_UTF8_QUARANTINE_SQL = """
WITH d AS (SELECT topic, partition, "offset", any_value(key) AS key, any_value(value) AS value
           FROM topic_records GROUP BY topic, partition, "offset"),
r AS (SELECT *, concat_ws(',', CASE WHEN key IS NOT NULL AND try(decode(key)) IS NULL THEN 'key' END,
                               CASE WHEN value IS NOT NULL AND try(decode(value)) IS NULL THEN 'value' END) AS reason
      FROM d)
SELECT topic, partition, "offset", key, value, reason FROM r WHERE reason <> ''
"""
