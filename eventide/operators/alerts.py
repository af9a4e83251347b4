"""Per-key alerts that compare a row with its neighbour in arrival order.

The neighbour comes from a two-level scan, so the batch form needs no
single-key partition; the streaming form keeps the same neighbour in keyed
state (``eventide.streaming.stateful``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.columns import temperature_band, valid_number
from eventide.operators import scan


def _jumped(before: str, now: str, threshold: float) -> Column:
    """Whether two values differ by more than ``threshold``; null or false where they have no difference (null, NaN, equal infinities)."""
    return valid_number(F.abs(F.col(now).cast("double") - F.col(before).cast("double"))) > threshold


def jump_alerts(df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "temp",
                threshold: float = 5.0, blocks: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose value differs from the key's previous row by more than ``threshold``.

    Every row is the next row's previous, whatever its value; a step touching
    a null or NaN and one between equal infinities are silent, and a key's
    first row never alerts. The difference
    is taken in doubles. Output: order, key, ``prev_<value>``, value and the
    columns in ``keep``.
    """
    prev = F.struct(F.col(value).alias("v"))
    res = scan.prefix_scan(df, [key], [order], [scan.previous_value("_prev", prev)], blocks=blocks)
    return res.filter(_jumped("_prev.v", value, threshold)).select(
        order, key, F.col("_prev.v").alias(f"prev_{value}"), value, *keep
    )


def jump_alerts_ttl(df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "temp",
                    time_col: str = "ingest_ts", ttl_seconds: int = 10, threshold: float = 5.0,
                    blocks: int | None = None) -> DataFrame:
    """``jump_alerts`` whose memory of the previous row expires.

    The previous row is forgotten when ``time_col`` advanced by ``ttl_seconds``
    or more since it; the row then counts as the key's first.
    """
    prev = F.struct(F.col(value).alias("v"), F.col(time_col).alias("t"))
    res = scan.prefix_scan(df, [key], [order], [scan.previous_value("_prev", prev)], blocks=blocks)
    fresh = F.col(time_col) < F.col("_prev.t") + F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")
    return res.filter(fresh & _jumped("_prev.v", value, threshold)).select(
        order, key, F.col("_prev.v").alias(f"prev_{value}"), value
    )


def band_transitions(df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "temp",
                     blocks: int | None = None) -> DataFrame:
    """Rows whose temperature band differs from the band of the key's previous row.

    Rows with a null value are skipped and are nobody's previous.
    """
    kept = df.filter(F.col(value).isNotNull()).withColumn("route", temperature_band(value))
    prev = F.struct(F.col("route").alias("r"))
    res = scan.prefix_scan(kept, [key], [order], [scan.previous_value("_prev", prev)], blocks=blocks)
    return res.filter(F.col("_prev").isNotNull() & (F.col("_prev.r") != F.col("route"))).select(
        order, key, F.col("_prev.r").alias("prev_route"), "route", value
    )


def idle_alerts(df: DataFrame, key: str = "sensor_id", order: str = "seq", time_col: str = "ingest_ts",
                timeout_seconds: int = 60, blocks: int | None = None) -> DataFrame:
    """Rows after which the key stayed silent for more than ``timeout_seconds``.

    A row alerts when the key's next row arrives more than the timeout later,
    or when there is no next row; this is the batch form of a per-key timer
    that each row resets.
    """
    nxt = F.struct(F.col(time_col).alias("t"))
    res = scan.prefix_scan(df, [key], [order], [scan.next_value("_next", nxt)], blocks=blocks)
    due = F.col(time_col) + F.expr(f"INTERVAL {int(timeout_seconds)} SECONDS")
    return res.filter(F.col("_next").isNull() | (F.col("_next.t") > due)).select(
        order, key, F.col(time_col).alias(f"last_{time_col}"), due.alias("alert_at")
    )
