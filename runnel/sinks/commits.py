"""Several tables and the positions read so far, made valid together by one commit record.

A job's folder holds ``tables/<name>/load=<id>`` with each load's part of every
table, and ``commits/<number>``, one small file for each committed load that names it.
Readers see committed loads only.  A load that breaks off leaves files that no
commit names; the next run writes a new load and never looks at them.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

LOAD_ID_LENGTH = 32


class LoadConflict(RuntimeError):
    """Another run has committed since this load began; both together would repeat rows."""


@dataclass(frozen=True)
class Commits:
    """State of a job: its committed loads, oldest first, and the next commit's number."""

    job: str
    loads: tuple[str, ...]
    next_number: int


def _store(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def read_commits(spark: SparkSession, job: str) -> Commits:
    """All commits so far.  One without a whole load id was broken off while it was written, and counts for nothing."""
    store, folder = _store(spark, os.path.join(job, "commits"))
    if not store.exists(folder):
        return Commits(job, (), 0)
    found = {}
    for status in store.listStatus(folder):
        stream = store.open(status.getPath())
        try:
            found[int(status.getPath().getName())] = bytes(stream.readNBytes(LOAD_ID_LENGTH)).decode()
        finally:
            stream.close()
    return Commits(job, tuple(found[n] for n in sorted(found) if len(found[n]) == LOAD_ID_LENGTH), max(found, default=-1) + 1)


def new_load() -> str:
    """An id for a new load."""
    return uuid.uuid4().hex


def table_path(job: str, table: str, load: str) -> str:
    """Where a load writes its part of ``table``."""
    return os.path.join(job, "tables", table, f"load={load}")


def commit_load(spark: SparkSession, load: str, since: Commits) -> None:
    """Make all tables of ``load`` valid at once.

    ``since`` is the state that the load began from.  The commit takes the next
    number, which only one run can create.
    """
    store, path = _store(spark, os.path.join(since.job, "commits", f"{since.next_number:012d}"))
    try:
        stream = store.create(path, False)
    except Py4JJavaError as error:
        if store.exists(path):
            raise LoadConflict(f"commit {since.next_number} of {since.job} is taken") from error
        raise
    try:
        stream.write(load.encode())
    finally:
        stream.close()


def read_committed(spark: SparkSession, commits: Commits, table: str, schema: str) -> DataFrame:
    """The rows of ``table`` over all committed loads."""
    if not commits.loads:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", os.path.join(commits.job, "tables", table)).parquet(
        *[table_path(commits.job, table, load) for load in commits.loads])
    return rows.drop("load")
