"""Loading a message log into tables, as a consumer group that commits its positions with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.binary import utf8_text
from runnel.operators.offsets import RECORD_ID, latest_commits, partition_ends
from runnel.plans.topics import COUNTER_GROUP, utf8_reasons
from runnel.session import new_job_folder
from runnel.sinks.commits import Commits, commit_load, new_load, read_commits, read_committed, table_path
from runnel.sources.tables import read_table

PARTITION = ["topic", "partition"]
POSITIONS = "topic string, partition int, from_offset bigint, next_offset bigint, loaded bigint, quarantined bigint"
QUARANTINE = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, reason string"


def start_positions(spark: SparkSession, commits: Commits, records: DataFrame, group_commits: DataFrame) -> DataFrame:
    """``topic, partition, from_offset``: where the next load begins in every partition.

    That is where the job's last load ended; before the first, the group's
    latest commit; and without one, the end of the log.
    """
    own = read_committed(spark, commits, "positions", POSITIONS).groupBy(*PARTITION).agg(F.max("next_offset").alias("own"))
    group = latest_commits(group_commits, PARTITION).select(*PARTITION, "committed_offset")
    return (partition_ends(records).join(group, PARTITION, "full").join(own, PARTITION, "full")
            .select(*PARTITION, F.coalesce("own", "committed_offset", "end_offset").alias("from_offset")))


def load_unread(spark: SparkSession, records: DataFrame, group_commits: DataFrame, job: str) -> DataFrame:
    """Load what a consumer group has not read yet, and return what was done in each partition.

    ``records`` is the log, ``group_commits`` the group's offset commits.  Redelivered
    records count once.  Those whose key and value are valid UTF-8 go to the
    table ``clean`` as text, all others to ``quarantine`` as they are.  One
    commit makes both tables and the new positions valid, so a run that breaks
    off anywhere has loaded nothing, and running it again loses and repeats no
    record.  A run without new records commits nothing.
    """
    commits = read_commits(spark, job)
    load = new_load()
    starts_path = table_path(job, "starts", load)
    start_positions(spark, commits, records, group_commits).write.parquet(starts_path)
    starts = spark.read.parquet(starts_path)
    unread = records.join(starts, PARTITION).where("offset >= from_offset").select(
        *RECORD_ID, "timestamp", "key", "value").dropDuplicates(RECORD_ID).withColumn("reason", utf8_reasons())
    passed = F.col("reason") == ""
    records_path, positions_path = table_path(job, "records", load), table_path(job, "positions", load)
    # Both tables are written in one pass over the log, each as a folder of its own.
    unread.select(*RECORD_ID, "timestamp", F.when(passed, utf8_text("key")).alias("key_text"),
                  F.when(passed, utf8_text("value")).alias("value_text"), F.when(~passed, F.col("key")).alias("key"),
                  F.when(~passed, F.col("value")).alias("value"), F.when(~passed, F.col("reason")).alias("reason"),
                  F.when(passed, "clean").otherwise("quarantine").alias("table")).write.partitionBy("table").parquet(
        records_path)
    written = spark.read.schema("topic string, partition int, offset bigint, table string").parquet(records_path)
    counts = written.groupBy(*PARTITION).agg(
        (F.max("offset") + 1).alias("next"), F.count_if(F.col("table") == "clean").alias("loaded"),
        F.count_if(F.col("table") == "quarantine").alias("quarantined"))
    starts.join(counts, PARTITION, "left").select(
        *PARTITION, "from_offset", F.coalesce("next", "from_offset").alias("next_offset"),
        F.coalesce("loaded", F.lit(0)).alias("loaded"), F.coalesce("quarantined", F.lit(0)).alias("quarantined")).write.parquet(
        positions_path)
    positions = spark.read.schema(POSITIONS).parquet(positions_path)
    if not commits.loads or not positions.where("next_offset > from_offset").isEmpty():
        commit_load(spark, load, commits)
    return positions


def read_clean(spark: SparkSession, job: str) -> DataFrame:
    """All records loaded so far, key and value as text."""
    rows = read_committed(spark, read_commits(spark, job), "records",
                          "topic string, partition int, offset bigint, timestamp timestamp, key_text string, "
                          "value_text string, table string")
    return rows.where("table = 'clean'").select(*RECORD_ID, "timestamp", F.col("key_text").alias("key"),
                                                F.col("value_text").alias("value"))


def read_quarantine(spark: SparkSession, job: str) -> DataFrame:
    """All records set aside so far, with their raw bytes and what is wrong: ``key``, ``value`` or both."""
    return read_committed(spark, read_commits(spark, job), "records", QUARANTINE + ", table string").where(
        "table = 'quarantine'").drop("table")


def topic_load_and_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Load the log from where the counting group stands, and return the new positions."""
    records = read_table(spark, folder, "topic_records").select(*RECORD_ID, "timestamp", "key", "value")
    group_commits = read_table(spark, folder, "offset_commits").where(F.col("group_id") == COUNTER_GROUP)
    return load_unread(spark, records, group_commits, new_job_folder(spark, "topic-load"))


TOPIC_LOAD_AND_COMMIT_SQL = """
WITH d AS (SELECT topic, partition, "offset", any_value(key) AS key, any_value(value) AS value
           FROM topic_records GROUP BY topic, partition, "offset"),
e AS (SELECT topic, partition, max("offset") + 1 AS log_end FROM d GROUP BY ALL),
c AS (SELECT topic, partition, arg_max(committed_offset, (commit_time, committed_offset)) AS pos
      FROM offset_commits WHERE group_id = 'wc-counter' GROUP BY ALL),
s AS (SELECT topic, partition, coalesce(pos, log_end) AS from_offset FROM e FULL JOIN c USING (topic, partition)),
r AS (SELECT d.*, (key IS NOT NULL AND try(decode(key)) IS NULL) OR (value IS NOT NULL AND try(decode(value)) IS NULL) AS bad
      FROM d JOIN s USING (topic, partition) WHERE "offset" >= from_offset)
SELECT s.topic, s.partition, from_offset, coalesce(max("offset") + 1, from_offset) AS next_offset,
       count(*) FILTER (WHERE NOT bad) AS loaded, count(*) FILTER (WHERE bad) AS quarantined
FROM s LEFT JOIN r ON s.topic = r.topic AND s.partition = r.partition GROUP BY s.topic, s.partition, from_offset
"""
