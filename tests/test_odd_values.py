"""Values that are easily lost on the way: nulls, very large integers, null markers, and tables in several files."""

import os

import pytest

from runnel.plans import topics, words
from runnel.sinks.files import read_csv, write_csv
from runnel.sources.tables import stream_table
from runnel.streaming.runner import run_to_files
from runnel.streaming.state import running_state


@pytest.fixture
def results(spark, tmp_path):
    def run(rows, **options):
        spark.createDataFrame(rows, "k string, n long, sub string, v long").write.parquet(str(tmp_path / "in.parquet"))
        stream = running_state(stream_table(spark, str(tmp_path), "in"), ["k"], ["n"], "v", **options)
        run_to_files(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        return [r.cnt for r in spark.read.parquet(str(tmp_path / "out")).orderBy("n").collect()]
    return run


def test_null_and_empty_sub_keys_are_apart(results):
    assert results([("a", 1, None, 1), ("a", 2, "", 1), ("a", 3, None, 1)], kind="map", subkey="sub") == [1, 1, 2]


def test_nulls_leave_a_fold_as_it_is(results):
    rows = [("a", 0, None, None), ("a", 1, None, -5), ("a", 2, None, None), ("a", 3, None, -3)]
    assert results(rows, kind="reduce", reducer=max) == [None, -5, -5, -3]


def test_large_integers_stay_exact_beside_nulls(results):
    assert results([("a", 1, None, 2 ** 53 + 1), ("a", 2, None, None)]) == [2 ** 53 + 1] * 2


def test_csv_keeps_every_token(spark, tmp_path):
    rows = [("\\N", 1), ("", 2), (None, 3), ('a"b,c', 4)]
    write_csv(spark.createDataFrame(rows, "word string, n int").coalesce(1), str(tmp_path / "out"))
    found = read_csv(spark, str(tmp_path / "out"), "word string, n int").orderBy("n").collect()
    assert [tuple(r) for r in found] == rows


def test_a_table_in_several_files_streams_whole(spark, tmp_path):
    spark.range(500).repartition(3).write.parquet(str(tmp_path / "numbers.parquet"))
    run_to_files(stream_table(spark, str(tmp_path), "numbers"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 500


@pytest.mark.parametrize("job, table, clean", [
    (words.word_events_quarantine, "word_events", "word is not null and cnt is not null and event_time is not null"),
    (topics.topic_utf8_quarantine, "topic_records", "key is null and value is null")])
def test_clean_input_has_an_empty_quarantine(spark, small_dir, tmp_path, job, table, clean):
    path = os.path.join(small_dir, f"{table}.parquet")
    spark.read.parquet(path).where(clean).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert job(spark, str(tmp_path)).count() == 0
