"""Openings that nothing settles in time, such as a cart that is filled but never paid.

Time is told by the rows themselves: the clock at a row is the greatest time of
all rows so far. It only rises, so the row at which an opening's time is up is the
next one along the clock. Openings and clock steps are therefore put in one order
of time, and a scan in blocks finds each opening's next step; no row is compared
with a range of others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators import scan


def waits(rows: DataFrame, key: str, order: str, time: str, opens: Column, settles: Column, minutes: int) -> DataFrame:
    """One row per opening: ``key``, ``order``, ``time``, ``settled`` and ``due``.

    ``settled`` is the ``order`` of the key's next row that settles or opens, and
    ``due`` that of the first later row, of any key, at which the clock is more
    than ``minutes`` past the opening. Both are null while there is no such row.
    """
    none = F.lit(None).cast(rows.schema[order].dataType)
    named = rows.select(key, order, time, F.coalesce(opens, F.lit(False)).alias("_opens"),
                        F.coalesce(opens | settles, opens, settles, F.lit(False)).alias("_settles"), F.unix_micros(time).alias("_time"))
    timed = scan.prefix_scan(named, [], [order], [scan.running_max("_clock", F.col("_time")), scan.next_value("_next", F.col(order))])
    steps = scan.measure(named.where("_settles"), [key], F.col(order))
    opened = scan.prefix_scan(timed.where("_settles"), [key], [order], [scan.next_value("settled", F.col(order))], layout=steps).where("_opens")
    # Along the falling clock, the least arrival number so far is that of the first row beyond the opening's time.
    ends = opened.select(key, order, time, "settled", "_next", (-F.col("_time") - minutes * 60_000_000).alias("_at"), F.lit(0).alias("_kind"), none.alias("_row"))
    clock = timed.groupBy("_clock").agg(F.min(order).alias("_row")).select((-F.col("_clock")).alias("_at"), F.lit(1).alias("_kind"), "_row")
    both = ends.unionByName(clock, allowMissingColumns=True)
    up = scan.prefix_scan(both, [], ["_at", "_kind", order], [scan.running_min("_up", F.col("_row"))], layout=scan.measure(named, [], -F.col("_time")))
    due = F.when(F.col("_up").isNotNull() & F.col("_next").isNotNull(), F.greatest("_up", "_next"))
    return up.where("_kind = 0").select(key, order, time, "settled", due.alias("due"))


def overdue(found: DataFrame) -> DataFrame:
    """The openings whose time was up before anything settled them."""
    return found.where(F.col("due").isNotNull() & (F.col("settled").isNull() | (F.col("settled") >= F.col("due"))))
