"""A resumable parallel counter stream.

Each of ``lanes`` lanes emits its own 0, 1, 2, ... at a steady rate.  Built on
the ``rate`` source, whose checkpointed position makes a restarted query
continue where it stopped, with no gap and no repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def counter_stream(spark: SparkSession, lanes: int = 1, per_lane_per_second: int = 1) -> DataFrame:
    """Stream of ``lane, counter, timestamp``."""
    rate = (spark.readStream.format("rate")
            .option("rowsPerSecond", str(lanes * per_lane_per_second))
            .option("numPartitions", str(lanes)).load())
    return counter_from_sequence(rate, lanes)


def counter_from_sequence(seq: DataFrame, lanes: int, value: str = "value") -> DataFrame:
    """Deal a sequence of numbers 0, 1, 2, ... to ``lanes`` lanes, each counting from 0."""
    return seq.select((F.col(value) % lanes).alias("lane"), F.floor(F.col(value) / lanes).cast("long").alias("counter"),
                      *[c for c in seq.columns if c == "timestamp"])
