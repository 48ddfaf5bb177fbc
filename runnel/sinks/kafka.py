"""Message-log sinks: the message columns a Kafka writer takes, and the writer.

The projections build ``value`` (and ``key``, ``topic``) as UTF-8 bytes; they
are plain DataFrame transformations, so they can be checked without a broker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runnel.functions.binary import utf8_bytes

# Producer settings: wait for all in-sync replicas, retry three times, and
# give up on a request after two seconds.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3", "kafka.request.timeout.ms": "2000"}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_messages(df: DataFrame, value: Column | str) -> DataFrame:
    """Keyless messages: ``value`` as UTF-8 bytes."""
    return df.select(utf8_bytes(_c(value).cast("string")).alias("value"))


def keyed_messages(df: DataFrame, key: Column | str, value: Column | str,
                   topic: Column | str | None = None) -> DataFrame:
    """Keyed messages: key and value as UTF-8 bytes of their text, and a per-record topic."""
    cols = [utf8_bytes(_c(key).cast("string")).alias("key"), utf8_bytes(_c(value).cast("string")).alias("value")]
    if topic is not None:
        cols.append((F.lit(topic) if isinstance(topic, str) else topic).alias("topic"))
    return df.select(*cols)


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Publish a batch of messages; with ``topic=None`` each row's ``topic`` column is used."""
    writer = messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    writer = writer.options(**PRODUCER_OPTIONS)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()


def stream_to_topic(messages: DataFrame, bootstrap_servers: str, checkpoint: str, topic: str | None = None,
                    trigger_seconds: float = 1.0) -> StreamingQuery:
    """Publish a stream of messages, checkpointing sources and state every ``trigger_seconds``.

    Output is at-least-once: after a failure the last micro-batch may be
    published again.
    """
    writer = (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .options(**PRODUCER_OPTIONS).option("checkpointLocation", checkpoint)
              .trigger(processingTime=f"{trigger_seconds} seconds"))
    if topic is not None:
        writer = writer.option("topic", topic)
    return writer.start()
