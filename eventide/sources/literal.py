"""Small relations made from literal records: rule tables, defaults, test inputs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A DataFrame of the given records with a declared schema (no inference)."""
    return spark.createDataFrame(list(rows), schema)
