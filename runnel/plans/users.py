"""Typed user records (``app_users``) read as a bounded stream with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runnel.sinks.console import print_rows
from runnel.sources.collections import from_records
from runnel.sources.tables import read_table

USER_SCHEMA = "id int, name string"


def users_from_records(spark: SparkSession, folder: str, show: bool = True) -> DataFrame:
    """Every user row as stored (``id, name``), typed by an explicit schema.

    With ``show=True`` every row is also printed by the worker that reads it.
    """
    users = from_records(spark, read_table(spark, folder, "app_users"), USER_SCHEMA)
    if show:
        print_rows(users)
    return users


USERS_FROM_RECORDS_SQL = "SELECT id, name FROM app_users"
