"""Message-log bookkeeping: committed positions, lag, audits and resumption.

A log record is identified by ``(topic, partition, offset)``; an offset commit
of a consumer group says the next offset it will read in a partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.functions.binary import is_valid_utf8, utf8_text

RECORD_ID = ["topic", "partition", "offset"]
POSITION = ["group_id", "topic", "partition"]


def latest_commits(commits: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per group and partition: offset and time of the latest commit, and the number of commits.

    Latest is by ``commit_time``; ties take the larger offset.  A reset to an
    earlier offset is still the current position.  One partial-then-final
    aggregate: ``max_by`` over ``(commit_time, committed_offset)``.
    """
    keys = keys or POSITION
    latest = F.max_by(F.struct("committed_offset", "commit_time"), F.struct("commit_time", "committed_offset"))
    return commits.groupBy(*keys).agg(latest.alias("_l"), F.count(F.lit(1)).alias("commits")).select(
        *keys, F.col("_l.committed_offset").alias("committed_offset"),
        F.col("_l.commit_time").alias("commit_time"), "commits")


def partition_ends(records: DataFrame) -> DataFrame:
    """Per (topic, partition): one past the largest offset in the log."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per consumer group and log partition: end offset, committed offset and lag.

    Every group present in ``commits`` gets a row for every partition present
    in ``records``; a group that never committed in a partition has null
    committed offset and lag.  A commit past the log's end gives a negative
    lag.  The product of groups and partitions is the result's size; how it is
    joined is left to the planner's size estimates.
    """
    ends = partition_ends(records)
    groups = commits.select("group_id").distinct()
    pairs = ends.crossJoin(groups)
    current = latest_commits(commits).select(*POSITION, "committed_offset")
    joined = pairs.join(current, on=POSITION, how="left")
    return joined.select("group_id", "topic", "partition", "end_offset", "committed_offset",
                         (F.col("end_offset") - F.col("committed_offset")).alias("lag"))


def offset_audit(records: DataFrame) -> DataFrame:
    """Per (topic, partition): offset range, redeliveries, gaps, tombstones and undecodable values.

    First a grouping per record id counts copies and carries two flags (the
    bytes themselves never reach the shuffle), then a small grouping per
    partition sums them.
    """
    per_record = records.select(
        *RECORD_ID, F.col("value").isNull().alias("_tomb"),
        (F.col("value").isNotNull() & ~is_valid_utf8("value")).alias("_bad"),
    ).groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("_copies"), F.max("_tomb").alias("_tomb"),
                              F.max("_bad").alias("_bad"))
    audit = per_record.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"), F.sum("_copies").alias("_rows"),
        F.count_if("_tomb").alias("tombstones"), F.count_if("_bad").alias("bad_utf8"))
    return audit.select(
        "topic", "partition", "first_offset", "last_offset", "records",
        (F.col("_rows") - F.col("records")).cast("long").alias("redelivered"),
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        F.col("tombstones").cast("long").alias("tombstones"), F.col("bad_utf8").cast("long").alias("bad_utf8"))


def pending_records(records: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Records a consumer group still has to read when it restarts from its committed offsets.

    Per partition the position is the group's latest commit (ties: larger
    offset); partitions without a commit start after the last record and
    contribute nothing.  Values are decoded as UTF-8 text.  The positions table
    has one row per partition; adaptive execution broadcasts it when small.
    """
    positions = latest_commits(commits.where(F.col("group_id") == group_id)).select(
        "topic", "partition", F.col("committed_offset").alias("_pos"))
    pending = records.join(positions, on=["topic", "partition"], how="inner").where(
        F.col("offset") >= F.col("_pos"))
    return pending.dropDuplicates(RECORD_ID).select("topic", "partition", "offset",
                                                    utf8_text("value").alias("value"))
