"""Reading message-log records (Kafka) and projecting them.

``read_topic`` builds the streaming (or batch) Kafka reader; its rows have the
columns ``key, value, topic, partition, offset, timestamp, timestampType`` and
optionally ``headers``.  The projections below work on any DataFrame with
those columns, such as a stored copy of a topic, so the decoding logic is the
same for a live stream, a batch read and a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.binary import utf8_text

RECORD_ID = ["topic", "partition", "offset"]


def topic_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for subscribing to one topic from ``starting_offsets``."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": starting_offsets, "includeHeaders": "true"}
    opts.update(extra or {})
    return opts


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
               streaming: bool = True, extra: dict[str, str] | None = None) -> DataFrame:
    """Records of ``topic`` as a stream (or a bounded batch with ``streaming=False``).

    After a restart, a streaming query resumes from the offsets in its own
    checkpoint; ``starting_offsets`` applies only to its first run.  To start
    from a consumer group's committed positions, pass them as a JSON offsets
    string (see :func:`runnel.operators.offsets.latest_commits`).
    """
    reader = spark.readStream if streaming else spark.read
    return reader.format("kafka").options(**topic_options(bootstrap_servers, topic, starting_offsets, extra)).load()


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``: redelivered copies dropped."""
    return records.dropDuplicates(RECORD_ID)


def message_values(records: DataFrame, topic: str | None = None) -> DataFrame:
    """``partition, offset, value``: values as UTF-8 text, tombstones as null."""
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return distinct_records(records).select("partition", "offset", utf8_text("value").alias("value"))


def message_records(records: DataFrame, topic: str | None = None) -> DataFrame:
    """``key, value, offset, partition``: key and value as UTF-8 text, nulls kept."""
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return distinct_records(records).select(utf8_text("key").alias("key"), utf8_text("value").alias("value"),
                                            "offset", "partition")
