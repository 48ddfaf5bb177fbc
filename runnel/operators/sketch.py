"""Count-min sketch: approximate counts per key from a fixed-size summary.

The sketch is a ``depth x width`` table of counters.  Each record adds one to
one counter per row, chosen by a seeded hash of its key; a key's estimate is
the smallest of its ``depth`` counters.  Estimates never undercount, and with
``width = ceil(e / epsilon)`` and ``depth = ceil(ln(1 / delta))`` each estimate
exceeds the true count by at most ``epsilon * N`` with probability at least
``1 - delta`` (Cormode and Muthukrishnan, 2005).

The counters are built by an ordinary grouped count on ``(row, cell)``, which
combines map-side, so the shuffle carries at most ``depth * width`` partial
counters per task whatever the input size.  The finished table has a fixed
size, so it is safe to broadcast for the lookup.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEED_BASE = 0x5EED


def sketch_shape(epsilon: float, delta: float) -> tuple[int, int]:
    """``(depth, width)`` for additive error ``epsilon * N`` with failure probability ``delta``."""
    return max(1, math.ceil(math.log(1.0 / delta))), max(1, math.ceil(math.e / epsilon))


def _cells(key: Column, depth: int, width: int) -> Column:
    return F.array(*[F.struct(F.lit(i).alias("row"),
                              F.pmod(F.xxhash64(key, F.lit(_SEED_BASE + i)), F.lit(width)).alias("cell"))
                     for i in range(depth)])


def count_min_sketch(df: DataFrame, key: str, depth: int, width: int) -> DataFrame:
    """The sketch as a table ``(row, cell, counter)`` with at most ``depth * width`` rows."""
    cells = df.select(F.explode(_cells(F.col(key), depth, width)).alias("c"))
    return cells.groupBy(F.col("c.row").alias("row"), F.col("c.cell").alias("cell")).agg(
        F.count(F.lit(1)).alias("counter"))


def estimate_counts(keys: DataFrame, key: str, sketch: DataFrame, depth: int, width: int,
                    out: str = "est") -> DataFrame:
    """Estimated count of each row of ``keys`` (distinct keys) from ``sketch``."""
    probes = keys.select(F.col(key), F.posexplode(_cells(F.col(key), depth, width)).alias("_i", "c")).select(
        key, "_i", F.col("c.row").alias("row"), F.col("c.cell").alias("cell"))
    looked = probes.join(F.broadcast(sketch), on=["row", "cell"], how="left")
    return looked.groupBy(key).agg(F.min(F.coalesce(F.col("counter"), F.lit(0))).cast("long").alias(out))


def approx_counts(df: DataFrame, key: str, epsilon: float = 0.001, delta: float = 0.01,
                  out: str = "est") -> DataFrame:
    """Estimated record count for every distinct ``key`` of ``df`` (null is a key of its own)."""
    depth, width = sketch_shape(epsilon, delta)
    sketch = count_min_sketch(df, key, depth, width)
    return estimate_counts(df.select(key).distinct(), key, sketch, depth, width, out)
