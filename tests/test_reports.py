"""Reports over the record log: delays against SQL, user messages against plain Python."""

import os
from collections import defaultdict

import duckdb
import pytest

from runnel.plans import topics, words


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_arrival_delays_match_sql(spark, odd_dir, small_dir, size):
    folder = odd_dir if size == "odd" else small_dir
    con = duckdb.connect()
    con.execute(f"CREATE VIEW word_events AS SELECT * FROM '{os.path.join(folder, 'word_events.parquet')}'")
    expected = con.execute(words.ARRIVAL_DELAY_BY_HOST_SQL).fetchall()
    assert sorted(map(tuple, words.arrival_delay_by_host(spark, folder).collect())) == sorted(expected)


def test_user_messages_match_plain_counting(spark, small_dir):
    records = {(r.topic, r.partition, r.offset): r for r in spark.read.parquet(
        os.path.join(small_dir, "topic_records.parquet")).collect()}
    names = {str(u.id).encode(): (u.id, u.name) for u in spark.read.parquet(
        os.path.join(small_dir, "app_users.parquet")).collect()}
    sums = defaultdict(lambda: [0, 0], {user: [0, 0] for user in names.values()})
    for r in records.values():
        total = sums[names.get(bytes(r.key) if r.key is not None else None, (None, None))]
        value = bytes(r.value) if r.value is not None else None
        total[0] += 1
        if value is not None:
            total[1] += 1 if value == b"" else len(value.split()) + (value.strip() != b"" and value[:1].isspace())
    found = {(r.id, r.name): [r.records, r.tokens] for r in topics.user_message_report(spark, small_dir).collect()}
    assert found == dict(sums)
