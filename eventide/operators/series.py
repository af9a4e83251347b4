"""Exact medians, outliers and regular grids of irregular readings, with busy keys cut into blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import scan
from eventide.operators.lookup import maybe_broadcast
from eventide.session import written


def finite(df: DataFrame, value: str) -> DataFrame:
    """The rows whose value is a finite number."""
    return df.where(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))))


def exact_medians(df: DataFrame, key: str, value: str, order: str, totals: DataFrame, blocks: int | None = None) -> DataFrame:
    """``key`` and ``median``: the middle value, or the mean of the two middle ones, of its finite values.

    ``totals`` has each key's number of rows, ``_all``. Rows are numbered by value in blocks, so a busy key's values are never sorted or held by one task.
    """
    spread = F.greatest(F.least(F.col(value), F.lit(1e12)), F.lit(-1e12)) * 1000
    numbered = scan.prefix_scan(df.select(key, value, order), [key], [value, order], [scan.running_count("_n")], F.floor(spread), blocks)
    middle = F.col("_n").between(F.floor((F.col("_all") + 1) / 2), F.floor((F.col("_all") + 2) / 2))
    return numbered.join(maybe_broadcast(totals), key).where(middle).groupBy(key).agg(F.avg(value).alias("median"))


def outliers(df: DataFrame, key: str = "sensor_id", value: str = "temp", order: str = "seq", limit: float = 3.5, blocks: int | None = None) -> DataFrame:
    """Rows far from their key's median: 0.6745 times the distance exceeds ``limit`` times the median distance (``spread``).

    What is known of each key is written to the scratch folder once, so that no step orders all rows again for the next.
    """
    kept = finite(df, value).select(order, key, value)
    totals = written(kept.groupBy(key).agg(F.count("*").alias("_all")), "totals")
    medians = maybe_broadcast(written(exact_medians(kept, key, value, order, totals, blocks).withColumnRenamed("median", f"median_{value}"), "medians"))
    apart = kept.join(medians, key).withColumn("_apart", F.abs(F.col(value) - F.col(f"median_{value}")))
    spreads = maybe_broadcast(written(exact_medians(apart, key, "_apart", order, totals, blocks).withColumnRenamed("median", "spread"), "spreads"))
    return apart.join(spreads, key).where(0.6745 * F.col("_apart") > limit * F.col("spread")).select(order, key, value, f"median_{value}", "spread")


def regular_grid(df: DataFrame, key: str = "sensor_id", ts: str = "ts", value: str = "temp", order: str = "seq", step_s: int = 3600,
                 blocks: int | None = None) -> DataFrame:
    """Per key, its value at every full hour (or other step) from its first to its last reading: key, ``at``, value, ``gap_s``.

    A value between two readings lies on the straight line from one to the
    other, and ``gap_s`` tells how far these are apart; 0 for a reading at the
    hour itself. Each reading gives the hours up to the next one.
    """
    after = F.struct(F.col(ts).alias("ts"), F.col(value).alias("value"))
    rows = scan.prefix_scan(finite(df, value).select(key, ts, value, order), [key], [ts, order], [scan.next_value("_next", after)], blocks=blocks)
    first, last = F.ceil(F.col(ts) / step_s), F.floor((F.coalesce(F.col("_next.ts"), F.col(ts) + 1) - 1) / step_s)
    hours = rows.where(first <= last).withColumn("_at", F.explode(F.sequence(first, last)))
    at, gap = F.col("_at") * step_s, F.col("_next.ts") - F.col(ts)
    between = F.col(value) + (F.col("_next.value") - F.col(value)) * ((at - F.col(ts)) / gap)
    return hours.select(key, F.timestamp_seconds(at).alias("at"), F.when(at == F.col(ts), F.col(value)).otherwise(between).alias(value),
                        F.when(at == F.col(ts), F.lit(0)).otherwise(gap).cast("long").alias("gap_s"))
