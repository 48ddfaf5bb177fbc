"""Small hand-worked cases with known answers, including odd inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from runnel.functions.binary import utf8_text
from runnel.functions.text import format_arrow_pair, format_paren_pair, tokens
from runnel.functions.time import iso_utc_text, zone_minute_bucket
from runnel.operators.batching import emit_full_batches
from runnel.operators.prefix import Prefix, prefix_scan
from runnel.operators.running import (count_trigger, running_count, running_history, running_mean,
                                      running_reduce, running_sum, running_sum_ttl)
from runnel.operators.sketch import approx_counts
from runnel.operators.windows import (gap_when_contains, heaviest_record, session, sliding, tumbling,
                                      window_reduce)
from runnel.sources.collections import from_records, from_values, sequence
from runnel.sources.kafka import message_records


def ts(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


TOKEN_CASES = [
    ("a b", ["a", "b"], ["a", "b"]),
    ("a\tb", ["a", "b"], ["a", "b"]),
    ("a  b", ["a", "b"], ["a", "", "b"]),
    (" a", ["", "a"], ["", "a"]),
    ("a ", ["a"], ["a"]),
    ("", [""], [""]),
    (" ", [], []),
    ("\t\r\n", [], []),
    ("a　b", ["a　b"], ["a　b"]),
    ("a b", ["a b"], ["a b"]),
    ("a b\r", ["a", "b"], ["a", "b"]),
    ("x\u000by\u000cz", ["x", "y", "z"], ["x", "y", "z"]),
    ("a  ", ["a", " "], ["a", " "]),
    (None, None, None),
]


@pytest.mark.parametrize("line,runs,single", TOKEN_CASES)
def test_tokenizer(spark, line, runs, single):
    df = spark.createDataFrame([(line,)], "value string")
    row = df.select(tokens("value", True).alias("r"), tokens("value", False).alias("s")).first()
    assert row["r"] == runs
    assert row["s"] == single


def _words(spark):
    rows = [(i + 1, w, 1) for i, w in enumerate("a b a a b a a a".split())]
    return spark.createDataFrame(rows, "seq bigint, word string, cnt bigint")


def test_running_forms_agree(spark):
    df = _words(spark)
    want = [("a", 1), ("b", 1), ("a", 2), ("a", 3), ("b", 2), ("a", 4), ("a", 5), ("a", 6)]
    got = running_sum(df, ["word"], ["seq"], "cnt", "total").orderBy("seq").select("word", "total").collect()
    assert [tuple(r) for r in got] == want
    got = running_count(df, ["word"], ["seq"], "n").orderBy("seq").select("word", "n").collect()
    assert [tuple(r) for r in got] == want
    got = running_history(df, ["word"], ["seq"]).orderBy("seq").select("word", "total").collect()
    assert [tuple(r) for r in got] == want
    got = running_reduce(df, ["word"], ["seq"], "cnt", "sum", "total").orderBy("seq").select("word", "total").collect()
    assert [tuple(r) for r in got] == want


def test_count_trigger_never_purges(spark):
    got = count_trigger(_words(spark), ["word"], ["seq"], "cnt", 3).orderBy("seq").select("word", "total").collect()
    assert [tuple(r) for r in got] == [("a", 3), ("a", 6)]


def test_full_batches_global(spark):
    counts = running_sum(_words(spark), ["word"], ["seq"], "cnt", "total")
    got = emit_full_batches(counts, ["seq"], 3).orderBy("seq").select("batch_no", "word", "total").collect()
    assert [tuple(r) for r in got] == [(0, "a", 1), (0, "b", 1), (0, "a", 2), (1, "a", 3), (1, "b", 2), (1, "a", 4)]


def test_running_with_nulls(spark):
    # Made-up records: a null key, null weights, zero and negative weights.
    rows = [(1, None, 5), (2, "x", None), (3, None, None), (4, "x", -1), (5, "x", 0), (6, None, 2)]
    df = spark.createDataFrame(rows, "id bigint, k string, v bigint")
    got = {r["id"]: (r["total"], r["m"], r["mean"]) for r in
           running_reduce(running_mean(running_sum(df, ["k"], ["id"], "v", "total"), ["k"], ["id"], "v", "mean"),
                          ["k"], ["id"], "v", "max", "m").collect()}
    assert got[1] == (5, 5, 5.0)
    assert got[2] == (0, None, None)
    assert got[3] == (5, 5, 5.0)
    assert got[4] == (-1, -1, -1.0)
    assert got[5] == (-1, 0, -0.5)
    assert got[6] == (7, 5, 3.5)


def test_ttl_expiry(spark):
    rows = [(i, "a", 1, ts(t)) for i, t in enumerate([0, 4, 8, 13, 14, 19, 19])]
    df = spark.createDataFrame(rows, "id bigint, word string, cnt bigint, t timestamp")
    got = running_sum_ttl(df, ["word"], "t", ["t", "id"], 5.0).orderBy("id").select("total").collect()
    assert [r[0] for r in got] == [1, 2, 3, 1, 2, 1, 2]


def _timed(spark, data):
    rows = [(w, ts(t)) for w, times in data.items() for t in times]
    return spark.createDataFrame(rows, "word string, t timestamp")


def _windows(df, start="window_start", end="window_end"):
    return sorted((r["word"], r[start].timestamp(), r[end].timestamp(), r["cnt"]) for r in df.collect())


def test_tumbling_and_sliding(spark):
    df = _timed(spark, {"a": [10, 14.999, 19.999, 20], "b": [15]})
    cnt = {"cnt": F.count(F.lit(1))}
    assert _windows(tumbling(df, ["word"], "t", "10 seconds", cnt)) == [
        ("a", 10, 20, 3), ("a", 20, 30, 1), ("b", 10, 20, 1)]
    assert _windows(sliding(df, ["word"], "t", "10 seconds", "5 seconds", cnt)) == [
        ("a", 5, 15, 2), ("a", 10, 20, 3), ("a", 15, 25, 2), ("a", 20, 30, 1), ("b", 10, 20, 1), ("b", 15, 25, 1)]


def test_sessions(spark):
    df = _timed(spark, {"a": [0, 4, 9, 14.001], "b": [0, 0.9, 4]})
    cnt = {"cnt": F.count(F.lit(1))}
    got = _windows(session(df, ["word"], "t", "10 seconds", cnt), "session_start", "session_end")
    assert got == [("a", 0, 24.001, 4), ("b", 0, 14, 3)]
    gap = gap_when_contains("word", "a", "5 seconds", "1 second")
    got = _windows(session(df, ["word"], "t", gap, cnt), "session_start", "session_end")
    assert got == [("a", 0, 14, 3), ("a", 14.001, 19.001, 1), ("b", 0, 1.9, 2), ("b", 4, 5, 1)]


def test_heaviest_record(spark):
    rows = [(1, "a", None, ts(1)), (2, "a", 3, ts(2)), (3, "a", 3, ts(3)), (4, "b", None, ts(1)),
            (5, "b", None, ts(2)), (6, "c", -1, ts(3)), (7, "c", None, ts(4))]
    df = spark.createDataFrame(rows, "event_id bigint, word string, cnt bigint, t timestamp")
    got = sorted(tuple(r) for r in window_reduce(df, ["word"], "t", "10 seconds", heaviest_record()).select(
        "word", "event_id", "cnt").collect())
    assert got == [("a", 2, 3), ("b", 4, None), ("c", 6, -1)]


def test_bucketed_prefix_equals_single_window(spark):
    import random
    rnd = random.Random(7)
    # Made-up skewed records: one key holds about a third of the rows; copies repeat a row.
    rows = []
    for i in range(3000):
        k = "hot" if rnd.random() < 0.35 else (None if rnd.random() < 0.05 else f"k{rnd.randint(0, 40)}")
        v = None if rnd.random() < 0.1 else rnd.randint(-3, 9)
        rows.append((i, k, v))
    rows += [rows[j] for j in rnd.sample(range(3000), 60)]
    df = spark.createDataFrame(rows, "id bigint, k string, v bigint")
    specs = {"s": Prefix("sum", F.col("v")), "n": Prefix("count", F.lit(1)), "m": Prefix("max", F.col("v")),
             "lo": Prefix("min", F.col("v")), "prev": Prefix("last", F.col("v"), inclusive=False)}
    totals = {"size": Prefix("count", F.lit(1))}
    plain = prefix_scan(df, ["k"], ["id"], specs, None, ["id"], totals)
    split = prefix_scan(df, ["k"], ["id"], specs, F.floor(F.col("id") / 97), ["id"], totals)
    a = sorted(tuple(r) for r in plain.collect())
    b = sorted(tuple(r) for r in split.collect())
    assert len(a) == 3000
    assert a == b


def test_approx_counts_one_sided(spark):
    rows = [(f"w{i % 500}" if i % 7 else "hot",) for i in range(20000)] + [(None,)] * 30
    df = spark.createDataFrame(rows, "word string")
    est = {r["word"]: r["est"] for r in approx_counts(df, "word", 0.001, 0.01).collect()}
    exact = {}
    for (w,) in rows:
        exact[w] = exact.get(w, 0) + 1
    assert set(est) == set(exact)
    assert all(est[w] >= c for w, c in exact.items())
    within = sum(est[w] <= c + 0.001 * len(rows) for w, c in exact.items())
    assert within >= 0.99 * len(exact)


def test_sources(spark):
    assert from_values(spark, ["hello spark", "hello stream"]).count() == 2
    assert sequence(spark, 1, 10).agg(F.sum("id")).first()[0] == 55
    assert sequence(spark, 1, 20, 4).count() == 20
    users = from_records(spark, [(1, "zs"), (2, "lisi")], "id int, name string")
    assert [tuple(r) for r in users.collect()] == [(1, "zs"), (2, "lisi")]


def test_kafka_record_projection(spark):
    rows = [(None, bytes([0x61, 0xFF]), "t", 2, 7)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")
    assert [tuple(r) for r in message_records(df).collect()] == [(None, "a�", 7, 2)]


def test_formats(spark):
    df = spark.createDataFrame([("a", 3, ts(1704124830))], "w string, n bigint, t timestamp")
    row = df.select(format_paren_pair("w", "n"), format_arrow_pair("w", "n"), zone_minute_bucket("t"),
                    iso_utc_text("t"), utf8_text(F.encode(F.col("n").cast("string"), "UTF-8"))).first()
    assert tuple(row) == ("(a,3)", "a->3", "2024-01-02-00:00", "2024-01-01T16:00:30Z", "3")


@pytest.mark.parametrize("dynamic", [False, True])
def test_bucketed_sessions_equal_native_sessions(spark, dynamic):
    import random
    rnd = random.Random(3)
    # Made-up skewed records: one word holds 40% of rows; null words and weights.
    rows = []
    for i in range(4000):
        w = "hat" if rnd.random() < 0.4 else rnd.choice(["b", "ca", None, "dd"])
        rows.append((i, w, ts(rnd.randint(0, 2000) / 2), rnd.choice([1, None, 2])))
    df = spark.createDataFrame(rows, "id bigint, word string, t timestamp, cnt bigint")
    aggs = {"total": F.coalesce(F.sum("cnt"), F.lit(0)), "records": F.count(F.lit(1))}
    gap = gap_when_contains("word", "a", "5 seconds", "1 second") if dynamic else "10 seconds"
    native = sorted(map(tuple, session(df, ["word"], "t", gap, aggs).collect()), key=str)
    split = session(df, ["word"], "t", gap, aggs, order=["id"], bucket=F.floor(F.unix_seconds("t") / 37))
    assert sorted(map(tuple, split.collect()), key=str) == native


def test_console_shows_batch_rows(spark, capsys):
    from runnel.sinks.console import write_console
    write_console(spark.createDataFrame([("a", 3)], "word string, cnt bigint"))
    assert "|a   |3  |" in capsys.readouterr().out


def test_counter_resumes_without_gap_or_repeat(spark):
    import os
    import tempfile
    import time

    from runnel.sources.counter import counter_stream
    root = tempfile.mkdtemp(prefix="counter-")
    for _ in range(2):
        query = (counter_stream(spark, lanes=2, per_lane_per_second=5).writeStream.format("parquet")
                 .option("path", os.path.join(root, "out")).option("checkpointLocation", os.path.join(root, "ck"))
                 .trigger(processingTime="1 second").start())
        time.sleep(4)
        query.stop()
    rows = spark.read.parquet(os.path.join(root, "out")).collect()
    by_lane = {}
    for r in rows:
        by_lane.setdefault(r["lane"], []).append(r["counter"])
    assert set(by_lane) == {0, 1}
    for counters in by_lane.values():
        assert sorted(counters) == list(range(len(counters)))


def test_running_reduce_with_python_function(spark):
    import random

    from runnel.operators.running import running_reduce_with
    rnd = random.Random(11)
    # Made-up skewed records with null keys and null values.
    rows = [(i, "hot" if rnd.random() < 0.4 else rnd.choice(["x", None, "y"]),
             None if rnd.random() < 0.1 else rnd.randint(-5, 9)) for i in range(600)]
    df = spark.createDataFrame(rows, "id bigint, k string, v bigint")

    # Associative folds: the largest value, and the latest value (order matters).
    for fn in (max, lambda a, b: b):
        want, acc = {}, {}
        for i, k, v in rows:
            if v is not None:
                acc[k] = v if acc.get(k) is None else fn(acc[k], v)
            want[i] = acc.get(k)
        for bucket in (None, F.floor(F.col("id") / 37)):
            res = running_reduce_with(df, ["k"], ["id"], "v", fn, "r", bucket)
            assert {r["id"]: r["r"] for r in res.collect()} == want


def test_file_sinks_refuse_or_replace_existing_folders(spark):
    import os
    import tempfile

    from pyspark.errors import AnalysisException

    from runnel.sinks.files import read_csv, write_csv, write_text
    root = tempfile.mkdtemp(prefix="sinks-")
    first = spark.createDataFrame([("(a,1)",), ("(a,2)",)], "value string")
    second = spark.createDataFrame([("(b,1)",)], "value string")
    text = os.path.join(root, "text")
    write_text(first, text)
    with pytest.raises(AnalysisException):
        write_text(second, text)
    write_text(second, text, mode="overwrite")
    assert [r[0] for r in spark.read.text(text).collect()] == ["(b,1)"]
    with pytest.raises(ValueError):
        write_text(second, text, mode="append")
    csv = os.path.join(root, "csv")
    pairs = spark.createDataFrame([("a,b", 1), ("", 2), ('q"t', 3)], "word string, cnt bigint")
    write_csv(pairs, csv)
    with pytest.raises(AnalysisException):
        write_csv(pairs, csv)
    assert sorted(map(tuple, read_csv(spark, csv, "word string, cnt bigint").collect())) == [
        ("", 2), ("a,b", 1), ('q"t', 3)]
