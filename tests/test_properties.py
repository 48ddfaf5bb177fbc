"""Properties that must hold for any input: generated records, checked with hypothesis."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runnel.operators.prefix import Prefix, dealt_out, order_buckets, prefix_scan
from runnel.operators.running import (count_trigger, running_by_subkey, running_count, running_history,
                                      running_mean, running_reduce, running_sum)
from runnel.operators.totals import keyed_totals
from runnel.operators.windows import sliding, tumbling

# Generated records: small key alphabet (so keys repeat), nullable keys and
# weights, times within a minute.
records = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot", None]), st.one_of(st.none(), st.integers(-3, 9)),
              st.integers(0, 60_000)),
    min_size=1, max_size=60)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, rows):
    data = [(i, k, v, dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)) for i, (k, v, ms) in enumerate(rows)]
    return spark.createDataFrame(data, "id bigint, k string, v bigint, t timestamp")


@SETTINGS
@given(rows=records)
def test_running_forms_agree_and_end_at_the_total(spark, rows):
    df = _df(spark, rows)
    base = {r["id"]: r["total"] for r in running_sum(df, ["k"], ["id"], "v").collect()}
    hist = {r["id"]: r["total"] for r in running_history(df, ["k"], ["id"], "v").collect()}
    by_sub = {r["id"]: r["total"] for r in
              running_by_subkey(df.withColumn("s", F.col("k")), ["k"], "s", ["id"], "v").collect()}
    red = {r["id"]: r["r"] for r in running_reduce(df, ["k"], ["id"], "v", "sum", "r").collect()}
    split = {r["id"]: r["total"] for r in
             running_sum(df, ["k"], ["id"], "v", bucket=F.floor(F.col("id") / 7)).collect()}
    assert base == hist == by_sub == split
    assert base == {i: (0 if r is None else r) for i, r in red.items()}
    totals = {r["k"]: r["total"] for r in keyed_totals(df, ["k"], "v").collect()}
    last = {}
    for i, (k, _, _) in enumerate(rows):
        last[k] = base[i]
    assert last == totals


@SETTINGS
@given(rows=records)
def test_counts_and_means_split_equal_single(spark, rows):
    df = _df(spark, rows)
    bucket = F.floor(F.col("id") / 5)
    for fn in (lambda d, b: running_count(d, ["k"], ["id"], "n", b),
               lambda d, b: running_mean(d, ["k"], ["id"], "v", "m", b)):
        assert sorted(map(tuple, fn(df, None).collect()), key=str) == sorted(map(tuple, fn(df, bucket).collect()),
                                                                             key=str)


@SETTINGS
@given(rows=records, n=st.integers(1, 4))
def test_count_trigger_fires_floor_r_over_n(spark, rows, n):
    df = _df(spark, rows)
    fired = Counter(r["k"] for r in count_trigger(df, ["k"], ["id"], "v", n).collect())
    sizes = Counter(k for k, _, _ in rows)
    assert fired == Counter({k: c // n for k, c in sizes.items() if c // n})


@SETTINGS
@given(rows=records)
def test_window_counts_add_up(spark, rows):
    df = _df(spark, rows)
    cnt = {"c": F.count(F.lit(1))}
    assert sum(r["c"] for r in tumbling(df, ["k"], "t", "10 seconds", cnt).collect()) == len(rows)
    assert sum(r["c"] for r in sliding(df, ["k"], "t", "10 seconds", "5 seconds", cnt).collect()) == 2 * len(rows)


@SETTINGS
@given(rows=records)
def test_last_value_prefix(spark, rows):
    df = _df(spark, rows)
    spec = {"p": Prefix("last", F.col("v"), inclusive=False)}
    got = {r["id"]: r["p"] for r in prefix_scan(df, ["k"], ["id"], spec, F.floor(F.col("id") / 3)).collect()}
    prev, want = {}, {}
    for i, (k, v, _) in enumerate(rows):
        want[i] = prev.get(k)
        if v is not None:
            prev[k] = v
    assert got == want


def test_large_inputs_are_dealt_out_among_more_tasks(spark):
    df = spark.range(1000).withColumn("k", F.lit("a")).withColumn("v", F.lit(1)).repartition(2)
    for rows, tasks in (500, 2), (50, 20):
        bucket = order_buckets(df, "id", rows)
        assert bucket.tasks == tasks
        totals = running_sum(df, ["k"], ["id"], "v", bucket=bucket, dedup_on=["id"])
        assert {r.id: r.total for r in totals.collect()} == {k: k + 1 for k in range(1000)}
        assert dealt_out(df, ["k"], bucket).rdd.getNumPartitions() == tasks
