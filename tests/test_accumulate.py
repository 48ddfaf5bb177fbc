"""User-written accumulators: any split of the records gives the same result; hot keys use several tasks."""

import datetime as dt

import pytest
from runnel.plans import words
from tests.compare import assert_same


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_host_active_time_matches_sql(spark, odd_dir, small_dir, size):
    folder = odd_dir if size == "odd" else small_dir
    assert_same(words.host_active_time(spark, folder), folder, words.HOST_ACTIVE_TIME_SQL)
