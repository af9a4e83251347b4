"""Incidents: longest runs of a key's rows that stay at or above a limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.columns import valid_number
from eventide.operators import scan


def incidents(df: DataFrame, key: str = "sensor_id", order: str = "seq", ts: str = "ts", value: str = "temp",
              limit: float = 80.0, alarm: float = 100.0, blocks: int | None = None) -> DataFrame:
    """One row per incident: where it starts and ends, its rows, those at ``alarm`` or more, the peak, and what cleared it.

    Rows with a null or NaN value are passed over. All rows of an incident, and
    the cool row that ends it, have the same number of cool rows before them.
    That number comes from a scan in blocks and the rest from partial
    aggregates, so neither a busy key nor an endless incident meets in one task.
    """
    kept = df.where(valid_number(value).isNotNull()).withColumn("_cool", (F.col(value) < limit).cast("long"))
    numbered = scan.prefix_scan(kept, [key], [order], [scan.running_sum("_cooled", F.col("_cool"))], blocks=blocks)
    hot = F.col("_cool") == 0
    first, last = (f(F.when(hot, F.struct(order, ts))) for f in (F.min, F.max))
    runs = numbered.groupBy(key, (F.col("_cooled") - F.col("_cool")).alias("_run")).agg(
        first.alias("_first"), last.alias("_last"), F.count(F.when(hot, 1)).alias("n_readings"),
        F.count(F.when(F.col(value) >= alarm, 1)).alias("n_alarm"), F.max(F.when(hot, F.col(value))).alias(f"max_{value}"),
        F.max(F.when(~hot, F.col(order))).alias(f"cleared_{order}"))
    return runs.where("n_readings > 0").select(
        key, F.col(f"_first.{order}").alias(f"start_{order}"), F.col(f"_last.{order}").alias(f"end_{order}"),
        F.col(f"_first.{ts}").alias(f"start_{ts}"), F.col(f"_last.{ts}").alias(f"end_{ts}"),
        "n_readings", "n_alarm", f"max_{value}", f"cleared_{order}")
