"""Keyed totals: the latest value of a running sum, computed as one aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_totals(df: DataFrame, keys: Sequence[str], value: str | Column | None = "cnt",
                 total: str = "total", records: str | None = "records") -> DataFrame:
    """One row per distinct key: the sum of non-null ``value`` (0 if none) and the row count.

    Null keys form their own group.  Planned as a partial aggregate before the
    shuffle and a final one after it, so a hot key is combined on every
    executor before it moves.  ``value=None`` counts rows as the total.
    """
    aggs = []
    if value is None:
        aggs.append(F.count(F.lit(1)).alias(total))
    else:
        v = F.col(value) if isinstance(value, str) else value
        aggs.append(F.coalesce(F.sum(v), F.lit(0)).cast("long").alias(total))
    if records:
        aggs.append(F.count(F.lit(1)).alias(records))
    return df.groupBy(*keys).agg(*aggs)
