"""Published messages and large integers in stream state; all messages are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from runnel.session import new_job_folder
from runnel.sinks.kafka import keyed_messages, value_messages
from runnel.sinks.messages import publish, publish_batches, read_messages
from runnel.streaming.runner import run_with_sink, table_sink
from runnel.streaming.state import count_trigger_state, expiring_count_state


def test_batches_are_published_whole_or_not_at_all(spark):
    log = new_job_folder(spark, "messages")
    publish(value_messages(spark.range(3), F.col("id")), log)
    broken = spark.range(100, numPartitions=4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("lost"))).otherwise("x").alias("v"))
    with pytest.raises(Exception, match="lost"):
        publish(value_messages(broken, "v"), log)
    publish(keyed_messages(spark.range(1), F.lit("k"), F.lit("é"), F.lit("other")), log)
    found = {(r.topic, r.key and bytes(r.key), bytes(r.value)) for r in read_messages(spark, log).collect()}
    assert found == {(None, None, b"0"), (None, None, b"1"), (None, None, b"2"), ("other", b"k", "é".encode())}


def test_a_repeated_micro_batch_is_published_once(spark):
    log = new_job_folder(spark, "messages")
    sink = publish_batches(log)
    for batch_id in (0, 1, 1, 2):
        sink(value_messages(spark.range(batch_id, batch_id + 1), F.col("id")), batch_id)
    assert sorted(bytes(r.value) for r in read_messages(spark, log).collect()) == [b"0", b"1", b"2"]


@pytest.mark.parametrize("build", [
    lambda rows: count_trigger_state(rows, ["word"], ["event_id"], "cnt", 3).select("total"),
    lambda rows: expiring_count_state(rows, ["word"], "at", ["event_id"], 100, "cnt", "total").where("event_id = 3").select("total"),
    lambda rows: expiring_count_state(rows, ["word"], "at", ["event_id"], 100, "cnt", "total", clock="processing").where(
        "event_id = 3").select("total")])
def test_large_integers_beside_nulls_stay_exact(spark, build):
    folder, job = new_job_folder(spark, "arrivals"), new_job_folder(spark, "job")
    rows = spark.createDataFrame([(1, "a", 2 ** 53 + 1), (2, "a", None), (3, "a", 0)], "event_id long, word string, cnt long").withColumn(
        "at", F.timestamp_seconds("event_id"))
    rows.write.parquet(folder)
    stream = spark.readStream.schema(rows.schema).parquet(folder)
    previous = spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled", "true")
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        run_with_sink(build(stream), table_sink(f"{job}/out"), f"{job}/checkpoint")
    finally:
        spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", previous)
    assert [r.total for r in spark.read.parquet(f"{job}/out").collect()] == [2 ** 53 + 1]
