"""Stream jobs stopped and resumed, against the same work done at once; all lines are made up for the tests."""

import datetime as dt
import os
import random
import subprocess
import sys
from collections import Counter, defaultdict
from functools import partial

import pytest

from runnel.plans import streams
from runnel.session import new_job_folder

START = dt.datetime(2026, 5, 4)
SCHEMA = "line_id long, received_at timestamp, value string"


def made_lines(n: int = 400) -> list[tuple]:
    draw = random.Random(4)
    lines = [(k, START + dt.timedelta(seconds=k * 1.5), " ".join(draw.choices(["to", "be", "or", "not", "été", "a", "b"], k=6)))
             for k in range(n)]
    return lines + [lines[7], lines[n // 2]]


def delivered(spark, parts, run) -> str:
    """Runs the job after each part has arrived, in several files."""
    source, job = new_job_folder(spark, "arrivals"), new_job_folder(spark, "job")
    for part in parts:
        spark.createDataFrame(part, SCHEMA).repartition(3).write.mode("append").parquet(source)
        run(source, job)
    return job


def thirds(lines: list[tuple]) -> list[list[tuple]]:
    lines = sorted(lines)
    return [lines[:len(lines) // 3], lines[len(lines) // 3:-100], lines[-100:]]


@pytest.mark.parametrize("kind, files", [("value", None), ("value", 1), ("reduce", None), ("list", None)])
def test_running_counts_go_on_after_each_stop(spark, kind, files):
    parts = thirds(made_lines())
    if files == 1:
        # One file is one micro-batch here, so counts depend on the order of files; their set does not.
        parts = parts[:2]
    job = delivered(spark, parts, lambda source, job: streams.run_running_word_count(
        spark, source, job, kind, files_per_trigger=files))
    counts = Counter(word for line in {line[0]: line for part in parts for line in part}.values() for word in line[2].split())
    found = Counter((r.word, r.cnt) for r in streams.read_output(spark, job).collect())
    assert found == Counter((word, n) for word, total in counts.items() for n in range(1, total + 1))


def made_events() -> list[tuple]:
    draw = random.Random(8)
    return [(k, draw.choice(["to", "be", None]), draw.choice([1, 2, None])) for k in range(200)]


# Each job with the parts of a word's state.
TABLE_STATES = [
    # the list keeps every weight
    (partial(streams.run_running_word_count, kind="list"), ["_cnt"]),
    (partial(streams.run_running_word_count, kind="reduce"), ["cnt"]),
    (streams.run_buffered_word_count, ["cnt"]),
    (streams.run_event_full_batches, ["total"]),
    (partial(streams.run_running_word_count, kind="map"), ["entry", "cnt"]),
    (streams.run_count_trigger_word_count, ["seen", "cnt"]),
    (streams.run_ttl_word_count, ["cnt", "received_at"]),
    (streams.run_event_count_trigger, ["seen", "total"]),
    (partial(streams.run_running_word_count, kind="aggregate"), ["cnt", "n"]),
]


@pytest.mark.parametrize("run, parts", TABLE_STATES)
def test_states_of_words_lie_in_a_table(spark, run, parts):
    source, job = new_job_folder(spark, "arrivals"), new_job_folder(spark, "job")
    events = "event" in getattr(run, "__name__", "")
    rows, schema = (made_events(), "event_id long, word string, cnt long") if events else (made_lines(), SCHEMA)
    for part in rows[:150], rows[150:]:
        spark.createDataFrame(part, schema).write.mode("append").parquet(source)
        run(spark, source, job)
    states = spark.read.parquet(os.path.join(job, "totals"))
    assert set(parts) <= set(states.columns)
    words = {row[1] for row in rows} if events else {word for line in rows for word in line[2].split()}
    assert {r.word for r in states.select("word").distinct().collect()} == words


def test_running_counts_follow_the_order_of_lines(spark):
    job = delivered(spark, thirds(made_lines()), lambda source, job: streams.run_running_word_count(spark, source, job))
    rows = streams.read_output(spark, job).where("word = 'to'").orderBy("received_at", "line_id", "pos").collect()
    assert [r.cnt for r in rows] == list(range(1, len(rows) + 1))


def test_top_words_of_each_minute_are_written_once(spark):
    lines = made_lines()
    end = [(9999, START + dt.timedelta(days=1), " ")]
    job = delivered(spark, [*thirds(lines), end], lambda source, job: streams.run_top_words(spark, source, job, places=3))
    minutes = defaultdict(Counter)
    for _, at, value in {line[0]: line for line in lines}.values():
        minutes[at.replace(second=0, microsecond=0)].update(value.split())
    expected = Counter((minute, place, word, n) for minute, words in minutes.items()
                       for place, (word, n) in enumerate(sorted(words.items(), key=lambda w: (-w[1], w[0].encode()))[:3], 1))
    found = streams.read_output(spark, job).select("minute_start", "place", "word", "cnt").collect()
    assert Counter(map(tuple, found)) == expected


PRINTING_JOB = """
import sys
from runnel.plans import streams
from runnel.session import build_session
spark = build_session("local[2]", shuffle_partitions=2, extra={"spark.checkpoint.dir": sys.argv[1]})
streams.run_running_word_count(spark, sys.argv[2], sys.argv[1] + "/job", show=True)
"""


def test_every_written_row_is_printed(spark, tmp_path):
    lines = made_lines(40)
    source = new_job_folder(spark, "arrivals")
    spark.createDataFrame(lines, SCHEMA).write.parquet(source)
    # Workers print to the output of the process that started them, so the job gets a process of its own.
    done = subprocess.run([sys.executable, "-c", PRINTING_JOB, str(tmp_path), source], capture_output=True, text=True,
                          check=True, cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    words = Counter(word for line in lines[:40] for word in line[2].split())
    printed = Counter((done.stdout + done.stderr).splitlines())
    assert all(printed[f"{word},{n}"] == 1 for word, total in words.items() for n in range(1, total + 1))


@pytest.mark.parametrize("run, columns, counted", [
    (streams.run_running_word_count, ["word", "cnt"], "out"), (streams.run_ttl_word_count, ["word", "cnt"], "out"),
    (streams.run_count_trigger_word_count, ["word", "fire_no", "cnt"], "totals-rows")])
def test_large_micro_batches_are_dealt_out_among_more_tasks(spark, monkeypatch, run, columns, counted):
    def written():
        job = delivered(spark, thirds(made_lines()), lambda source, job: run(spark, source, job))
        rows = streams.read_output(spark, job).select(*columns, "line_id", "pos").collect()
        return Counter(map(tuple, rows)), len(spark.read.parquet(os.path.join(job, counted)).inputFiles())

    whole, few = written()
    monkeypatch.setattr(streams, "ARRIVAL_BUCKET_ROWS", 10)
    split, many = written()
    assert split == whole
    assert many > 2 * few
