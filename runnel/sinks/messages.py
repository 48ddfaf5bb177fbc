"""Publishing messages to a log on shared storage, whole batches at a time.

A batch of messages is one committed load: readers see all of it or, if a task
or the whole run failed, nothing.  :mod:`runnel.sinks.kafka` writes the same
message columns to a broker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.sinks.commits import Commits, commit_load, new_load, read_commits, read_committed, table_path

FIELDS = {"topic": "string", "key": "binary", "value": "binary"}


def publish(messages: DataFrame, log: str, since: Commits | None = None) -> None:
    """Append ``messages`` (``value`` and, where there are such, ``key`` and ``topic``) to ``log`` as one batch."""
    spark = messages.sparkSession
    since, load = since or read_commits(spark, log), new_load()
    messages.select(*[F.col(name) if name in messages.columns else F.lit(None).cast(kind).alias(name)
                      for name, kind in FIELDS.items()]).write.parquet(table_path(log, "messages", load))
    commit_load(spark, load, since)


def publish_batches(log: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that publishes every micro-batch once, also if it is repeated after a failure."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        since = read_commits(batch.sparkSession, log)
        # The stream is the log's only writer, so a micro-batch has its own number of commits before it.
        if len(since.loads) <= batch_id:
            publish(batch, log, since)

    return sink


def read_messages(spark: SparkSession, log: str) -> DataFrame:
    """``topic, key, value`` of all messages published to ``log``."""
    return read_committed(spark, read_commits(spark, log), "messages",
                          ", ".join(f"{name} {kind}" for name, kind in FIELDS.items()))
