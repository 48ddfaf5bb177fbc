"""Bounded sources from literal values, typed records and number ranges."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_values(spark: SparkSession, values: Iterable, type_name: str = "string", name: str = "value") -> DataFrame:
    """A one-column DataFrame of literal scalars."""
    return spark.createDataFrame([(v,) for v in values], f"{name} {type_name}")


def from_records(spark: SparkSession, rows: Sequence[tuple] | DataFrame, schema: StructType | str) -> DataFrame:
    """Typed records with an explicit schema; no inference.

    ``rows`` may be literal tuples or an existing DataFrame, whose columns are
    then cast to the schema by name (so its values keep their order and
    content, and a mismatch fails instead of guessing).
    """
    if isinstance(rows, DataFrame):
        struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        return rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in struct.fields])
    return spark.createDataFrame(list(rows), schema)


def sequence(spark: SparkSession, first: int, last: int, num_partitions: int | None = None,
             name: str = "id") -> DataFrame:
    """The numbers ``first`` to ``last``, both included, split over parallel partitions."""
    df = spark.range(first, last + 1, 1, num_partitions)
    return df if name == "id" else df.withColumnRenamed("id", name)
