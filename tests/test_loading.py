"""Loading the log: against SQL, run twice, and broken off between any two of its steps."""

import pytest
from pyspark.sql import functions as F

from runnel.plans import loading
from runnel.session import new_job_folder
from runnel.sinks import commits
from tests.compare import assert_same

COMMITS = "group_id string, topic string, partition int, committed_offset long, commit_time timestamp"


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_positions_match_sql(spark, odd_dir, small_dir, size):
    folder = odd_dir if size == "odd" else small_dir
    assert_same(loading.topic_load_and_commit(spark, folder), folder, loading.TOPIC_LOAD_AND_COMMIT_SQL)


@pytest.fixture(scope="module")
def log(spark):
    """A log of two partitions with a redelivered record, a tombstone and bytes that are no text; made up for the test."""
    rows = spark.range(40).select(
        F.lit("t").alias("topic"), (F.col("id") % 2).cast("int").alias("partition"), F.floor(F.col("id") / 2).alias("offset"),
        F.timestamp_seconds("id").alias("timestamp"), F.encode(F.col("id").cast("string"), "UTF-8").alias("key"),
        F.when(F.col("id") % 7 == 0, F.unhex(F.lit("FFFE"))).when(F.col("id") % 5 != 0, F.encode(F.lit("text"), "UTF-8")).alias("value"))
    return rows.unionByName(rows.where("offset = 9"))


def loaded(spark, job):
    ids = [(r.partition, r.offset) for table in (loading.read_clean, loading.read_quarantine) for r in table(spark, job).collect()]
    assert len(ids) == len(set(ids))
    return set(ids)


def test_later_runs_continue_where_the_last_ended(spark, log):
    job = new_job_folder(spark, "loads")
    group = spark.createDataFrame([("g", "t", 0, 3, None), ("g", "gone", 5, 7, None)], COMMITS)
    first = loading.load_unread(spark, log.where("offset < 10"), group, job).collect()
    assert {(r.topic, r.partition, r.from_offset, r.next_offset, r.loaded + r.quarantined) for r in first} == {
        ("t", 0, 3, 10, 7), ("t", 1, 10, 10, 0), ("gone", 5, 7, 7, 0)}
    again = loading.load_unread(spark, log.where("offset < 10"), group, job).collect()
    assert all(r.from_offset == r.next_offset for r in again) and len(commits.read_commits(spark, job).loads) == 1
    loading.load_unread(spark, log, group, job)
    assert loaded(spark, job) == {(0, k) for k in range(3, 20)} | {(1, k) for k in range(10, 20)}
    assert {r.reason for r in loading.read_quarantine(spark, job).collect()} == {"value"}
    assert loading.read_clean(spark, job).where("value is null").count() > 0


@pytest.mark.parametrize("step", ["records", "positions", "commit"])
def test_broken_off_runs_lose_and_repeat_nothing(spark, log, step, monkeypatch):
    job = new_job_folder(spark, "loads")
    group = spark.createDataFrame([("g", "t", 0, 0, None), ("g", "t", 1, 0, None)], COMMITS)
    loading.load_unread(spark, log.where("offset < 5"), group, job)
    write_to = loading.table_path

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        if step == "commit":
            patched.setattr(loading, "commit_load", stop)
        else:
            patched.setattr(loading, "table_path", lambda job, table, load:
                            write_to(job, table, load) if table != step else "unknown://store/")
        with pytest.raises(Exception, match="stopped|unknown"):
            loading.load_unread(spark, log, group, job)
    assert loaded(spark, job) == {(p, k) for p in (0, 1) for k in range(5)}
    loading.load_unread(spark, log, group, job)
    assert loaded(spark, job) == {(p, k) for p in (0, 1) for k in range(20)}


def test_only_one_of_two_runs_commits(spark):
    job = new_job_folder(spark, "loads")
    before = commits.read_commits(spark, job)
    commits.commit_load(spark, commits.new_load(), before)
    with pytest.raises(commits.LoadConflict):
        commits.commit_load(spark, commits.new_load(), before)
    assert len(commits.read_commits(spark, job).loads) == 1
