"""Stateless routing: bands, grades, replication and merging of routed streams.

Routes are a column, not separate streams: one pass computes the route and
each output is a filter on it, or one write partitioned by it. Everything here
works unchanged on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.columns import grade_route, temperature_band


def route_by_band(df: DataFrame, value: str = "temp", route: str = "route") -> DataFrame:
    """Add the temperature band of every row; rows with a null value have no band and are dropped."""
    return df.withColumn(route, temperature_band(value)).filter(F.col(route).isNotNull())


def route_by_grade(df: DataFrame, score: str = "score", route: str = "route") -> DataFrame:
    """Add the grade of every 0-100 score; null and out-of-range scores are dropped."""
    return df.withColumn(route, grade_route(score)).filter(F.col(route).isNotNull())


def select_routes(df: DataFrame, routes: Sequence[str], route: str = "route") -> DataFrame:
    """The rows of some routes, e.g. the union of low and high; duplicates are kept."""
    return df.filter(F.col(route).isin(list(routes)))


def merge_aligned(a: DataFrame, b: DataFrame, a_cols: Sequence[Column], b_cols: Sequence[Column]) -> DataFrame:
    """Bring two DataFrames of different shapes into one shape and union them (no matching)."""
    return a.select(*a_cols).unionByName(b.select(*b_cols))


def replicate_by_key(df: DataFrame, counts: Mapping[str, int], key: str = "sensor_id",
                     copy: str = "copy") -> DataFrame:
    """Emit each row ``counts[key]`` times with a 1-based ``copy`` number; other keys emit nothing."""
    n = F.lit(0)
    for k, c in counts.items():
        n = F.when(F.col(key) == F.lit(k), F.lit(int(c))).otherwise(n)
    kept = df.withColumn("_n", n).filter(F.col("_n") > 0)
    return kept.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("_n")


def replicate_by_rules(df: DataFrame, rules: DataFrame, key: str = "sensor_id", count: str = "n",
                       copy: str = "copy") -> DataFrame:
    """As ``replicate_by_key`` with the counts in a rule table (``key``, ``count``).

    The rule table is joined by key, broadcast when its size is proven small.
    """
    from eventide.operators.lookup import maybe_broadcast

    r = rules.select(F.col(key).alias("_rk"), F.col(count).cast("int").alias("_n"))
    kept = df.join(maybe_broadcast(r), F.col(key) == F.col("_rk"), "inner").filter(F.col("_n") > 0)
    return kept.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("_rk", "_n")
