"""Running streaming queries to completion and reading their output back.

``availableNow`` processes everything the sources hold at start (in as many
micro-batches as their rate limits make) and then stops, committing offsets
and state to the checkpoint.  Starting the same query again with the same
checkpoint continues from there, which is how a stopped job resumes.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.operators.prefix import DEFAULT_BUCKET_ROWS, Buckets, Prefix, order_buckets, prefix_scan
from runnel.operators.running import running_sum_ttl
from runnel.sinks.console import print_rows

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class StatePartitions:
    """Start a query with one state partition per default task slot.

    A stream's number of state partitions is fixed by its checkpoint when it
    first starts; the session's shuffle setting sized for batch joins (often
    hundreds) would give every micro-batch that many small state tasks.  The
    setting is restored after the start; a resumed query keeps its
    checkpoint's number either way.
    """

    def __init__(self, spark):
        self.spark = spark
        self.previous = spark.conf.get(SHUFFLE_PARTITIONS)

    def __enter__(self):
        slots = max(1, self.spark.sparkContext.defaultParallelism)
        self.spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(self.previous), slots)))
        return self

    def __exit__(self, *exc):
        self.spark.conf.set(SHUFFLE_PARTITIONS, self.previous)
        return False


def _finish(query, timeout: int | None) -> None:
    """Wait for the end of a run; ``timeout`` seconds at most where one is given."""
    if timeout is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def run_to_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 partition_by: Sequence[str] | None = None, timeout: int | None = None,
                 timers: bool = False) -> None:
    """Append a stream's rows to files at ``path`` until its sources are drained.

    The file sink's own log makes each micro-batch's files visible exactly
    once, even if a micro-batch is re-run after a failure.  ``timers=True`` is
    for queries with processing-time timeouts: their pending timers would keep
    an ``availableNow`` run starting empty micro-batches, so empty batches are
    switched off for the run (timers still fire in batches that carry data).
    """
    writer = (df.writeStream.format(fmt).outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    spark = df.sparkSession
    previous = spark.conf.get(NO_DATA_BATCHES, "true")
    if timers:
        spark.conf.set(NO_DATA_BATCHES, "false")
    try:
        with StatePartitions(spark):
            query = writer.start()
        _finish(query, timeout)
    finally:
        spark.conf.set(NO_DATA_BATCHES, previous)


def run_batches_to_table(df: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
                         timeout: int | None = None) -> None:
    """Write each micro-batch's output under ``path/batch_id=<n>``.

    For update-mode results (changed rows only).  Writing a batch overwrites
    its own folder, so a micro-batch replayed after a failure replaces its
    first attempt instead of adding to it.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    with StatePartitions(df.sparkSession):
        query = (df.writeStream.outputMode(output_mode).foreachBatch(sink)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _finish(query, timeout)


def table_sink(path: str, show: bool = False, rank: Callable[[DataFrame], DataFrame] | None = None
               ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each micro-batch's rows under ``path/batch_id=<n>``.

    A micro-batch repeated after a failure replaces its first attempt.
    ``rank`` changes the rows first.  With ``show`` every written row is also
    printed, on the worker that reads it.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        here = os.path.join(path, f"batch_id={batch_id}")
        (rank(batch) if rank else batch).write.mode("overwrite").parquet(here)
        if show:
            print_rows(batch.sparkSession.read.parquet(here))

    return sink


def _batch(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def _with_state(batch: DataFrame, before: DataFrame | None) -> DataFrame:
    """The rows of a micro-batch (``_new``), and the state of every key as a row of the same columns."""
    rows = batch.withColumn("_new", F.lit(True))
    return rows if before is None else rows.unionByName(before.withColumn("_new", F.lit(False)), allowMissingColumns=True)


def _write_state(written: DataFrame, before: DataFrame | None, keys: Sequence[str], order: Sequence[str],
                 parts: Sequence[str], path: str) -> None:
    """Each key's ``parts`` at its last row in ``order``; keys without new rows keep what they had."""
    latest = written.groupBy(*keys).agg(F.max_by(F.struct(*parts), F.struct(*order)).alias("_last"), F.lit(1).alias("_age"))
    if before is not None:
        latest = latest.unionByName(before.select(*keys, F.struct(*parts).alias("_last"), F.lit(0).alias("_age"))).groupBy(
            *keys).agg(F.max_by("_last", "_age").alias("_last"))
    latest.select(*keys, "_last.*").write.mode("overwrite").parquet(path)


def running_state_sink(path: str, state_path: str, keys: Sequence[str], order: Sequence[str], bucket: Callable[[DataFrame], Buckets | None],
                       parts: dict[str, Prefix], result: Callable[[DataFrame], DataFrame] | None = None,
                       history: bool = False, show: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that gives every row its key's state so far, over all micro-batches.

    ``parts`` names the parts of a key's state, each a running ``sum``, ``max``
    or ``min`` of a whole number.  The states of all keys lie in a table,
    ``state_path/batch_id=<n>`` after micro-batch ``n``.  They enter the next
    micro-batch as rows that come before all others, and one prefix scan adds
    up: nothing is looked up key by key.  ``bucket`` sizes buckets to a
    micro-batch's rows (rising with ``order``, -1 for nulls), which spread a hot
    key over several tasks.  The rows are held on disk meanwhile, so that the
    stream's own state is brought up to date once.  With ``history`` the
    table keeps every single value instead (``_<part>``), and each micro-batch
    folds them all again.  ``result`` turns the rows with their parts into those to
    write under ``path``; the columns ``show`` of these are printed.  Each
    micro-batch writes only folders of its own, so one repeated after a failure
    gives the same result.
    """
    fold = {"sum": F.sum, "max": F.max, "min": F.min}
    values = [f"_{name}" for name in parts]

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, before = batch.sparkSession, None
        if batch_id > 0 and history:
            before = spark.read.parquet(*(_batch(state_path, k) for k in range(batch_id))).groupBy(*keys).agg(
                *[fold[part.kind](f"_{name}").alias(name) for name, part in parts.items()])
        elif batch_id > 0:
            before = spark.read.parquet(_batch(state_path, batch_id - 1))
        arrived = batch.select(*keys, *order, *[part.value.cast("long").alias(f"_{name}") for name, part in parts.items()])
        arrived = arrived.persist(StorageLevel.DISK_ONLY)
        rows = _with_state(
            arrived, None if before is None else before.select(*keys, *[F.col(name).alias(f"_{name}") for name in parts]))
        scanned = prefix_scan(rows, keys, order, {name: Prefix(part.kind, F.col(f"_{name}")) for name, part in parts.items()},
                              bucket(arrived)).where("_new").select(*keys, *order, *parts, *(values if history else []))
        here = _batch(path, batch_id)
        counted = _batch(state_path, batch_id) if history else _batch(f"{state_path}-rows", batch_id) if result else here
        scanned.write.mode("overwrite").parquet(counted)
        arrived.unpersist()
        written = spark.read.schema(scanned.schema).parquet(counted)
        if counted != here:
            (result(written) if result else written.drop(*values)).write.mode("overwrite").parquet(here)
        if not history:
            _write_state(written, before, keys, order, list(parts), _batch(state_path, batch_id))
        if show:
            print_rows(spark.read.parquet(here).select(*show))

    return sink


def running_totals_sink(path: str, totals_path: str, keys: Sequence[str], order: Sequence[str], bucket: Callable[[DataFrame], Buckets | None],
                        value: str | None = None, out: str = "cnt", show: bool = False) -> Callable[[DataFrame, int], None]:
    """:func:`running_state_sink` with one total per key: of ``value``, whose nulls add nothing, or of the rows."""
    added = F.coalesce(F.col(value), F.lit(0)) if value else F.lit(1)
    return running_state_sink(path, totals_path, keys, order, bucket, {out: Prefix("sum", added)},
                              show=[*keys, out] if show else ())


def count_trigger_sink(path: str, state_path: str, keys: Sequence[str], order: Sequence[str], bucket: Callable[[DataFrame], Buckets | None],
                       n: int = 3, value: str | None = None, out: str = "total", show: bool = False
                       ) -> Callable[[DataFrame, int], None]:
    """At every ``n``-th row of a key: ``fire_no`` and the key's total of all rows so far.

    The state of a key is its number of rows and their total (see
    :func:`running_state_sink`); nothing is ever purged.
    """
    def fired(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("seen") % n == 0).select(*keys, *order, (F.col("seen") / n).cast("long").alias("fire_no"), out)

    added = F.coalesce(F.col(value), F.lit(0)) if value else F.lit(1)
    return running_state_sink(path, state_path, keys, order, bucket, {"seen": Prefix("sum", F.lit(1)), out: Prefix("sum", added)},
                              fired, show=[*keys, out] if show else ())


def expiring_totals_sink(path: str, state_path: str, keys: Sequence[str], time: str, order: Sequence[str],
                         ttl_seconds: float, bucket: Callable[[DataFrame], Buckets | None], out: str = "cnt", show: bool = False
                         ) -> Callable[[DataFrame, int], None]:
    """Running row count per key that restarts when ``ttl_seconds`` or more have passed since the key's previous row.

    ``time`` is one of the ``order`` columns.  The state of a key is its count
    and the time of its last row; it is kept and taken up as in
    :func:`running_state_sink`.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, here = batch.sparkSession, _batch(path, batch_id)
        before = spark.read.parquet(_batch(state_path, batch_id - 1)) if batch_id > 0 else None
        arrived = batch.select(*keys, *order, F.lit(1).cast("long").alias("_add")).persist(StorageLevel.DISK_ONLY)
        buckets = bucket(arrived)
        if buckets is not None:
            # States carry the time of a key's last row, which must not place them among the new rows.
            buckets = Buckets(F.when(F.col("_new"), buckets.column).otherwise(F.lit(-1).cast("long")), buckets.tasks)
        rows = _with_state(arrived,
                           None if before is None else before.select(*keys, time, F.col(out).alias("_add")))
        counted = running_sum_ttl(rows, keys, time, ["_new", *order], ttl_seconds, "_add", out, buckets)
        counted = counted.where("_new").select(*keys, *order, out)
        counted.write.mode("overwrite").parquet(here)
        arrived.unpersist()
        written = spark.read.schema(counted.schema).parquet(here)
        _write_state(written, before, keys, order, [out, time], _batch(state_path, batch_id))
        if show:
            print_rows(written.select(*keys, out))

    return sink


def in_turn(first: Callable[[DataFrame, int], None], path: str, then: Callable[[DataFrame, int], None],
            columns: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that hands what ``first`` writes under ``path`` on to ``then``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        first(batch, batch_id)
        then(batch.sparkSession.read.parquet(_batch(path, batch_id)).select(*columns), batch_id)

    return sink


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """From batches written by :func:`run_batches_to_table`, each key's row of the latest batch."""
    batches = spark.read.parquet(path)
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return batches.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def full_batch_release_sink(path: str, remainder_path: str, order: Sequence[str], n: int = 3,
                            batch_no: str = "batch_no", bucket_rows: int = DEFAULT_BUCKET_ROWS):
    """A ``foreachBatch`` function releasing rows in global groups of exactly ``n``.

    Rows not yet forming a full group are kept as a table under
    ``remainder_path/batch_id=<n>`` (next to the checkpoint) together with the
    next group number, and taken up by the next micro-batch.  Each micro-batch
    overwrites only its own folders, so one replayed after a failure releases
    the same rows again instead of new ones, and no row is released twice.
    The rows are numbered with the bucketed prefix count of
    :mod:`runnel.operators.prefix` (buckets of the first order column, sized
    to the micro-batch), so a large micro-batch is not numbered in one task.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cols = batch.columns
        prev = os.path.join(remainder_path, f"batch_id={batch_id - 1}")
        pending = None
        first_no = 0
        if batch_id > 0:
            # Every micro-batch leaves a remainder, so a missing one is an error: its rows would be lost.
            pending = spark.read.parquet(prev).select(*cols)
            first_no = spark.read.parquet(prev + "-next").first()["next_batch"]
        rows = (batch if pending is None else pending.unionByName(batch)).cache()
        bucket = order_buckets(rows, order[0], bucket_rows)
        numbered = prefix_scan(rows, [], order, {"_k": Prefix("count", F.lit(1))}, bucket)
        numbered = numbered.withColumn("_k", F.col("_k") - 1).cache()
        total = numbered.count()
        full = total // n * n
        released = numbered.where(F.col("_k") < full).withColumn(
            batch_no, (F.lit(first_no) + (F.col("_k") / n).cast("long")).cast("long"))
        released.select(batch_no, *cols).write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))
        here = os.path.join(remainder_path, f"batch_id={batch_id}")
        numbered.where(F.col("_k") >= full).select(*cols).write.mode("overwrite").parquet(here)
        spark.createDataFrame([(first_no + full // n,)], "next_batch long").write.mode("overwrite").parquet(
            here + "-next")
        numbered.unpersist()
        rows.unpersist()

    return sink


def run_with_sink(df: DataFrame, sink, checkpoint: str, output_mode: str = "append",
                  timeout: int | None = None) -> None:
    """Run a stream through a ``foreachBatch`` function until its sources are drained."""
    with StatePartitions(df.sparkSession):
        query = (df.writeStream.outputMode(output_mode).foreachBatch(sink)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _finish(query, timeout)
