"""Joins that stay parallel when one key holds most of the rows.

The interval join pairs rows of one key whose times lie a bounded distance apart. An equality join on the key alone would put all rows of a hot key into one
task and compare every pair. Instead both sides get a time bucket as a second
join key: with buckets as wide as the interval, the partners of a left row lie
in at most two buckets, so the left row is emitted once per candidate bucket
and the join is an equi-join on (key, bucket) plus the exact range test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import scan


def interval_join(left: DataFrame, right: DataFrame, key: str, time: str, lower: int, upper: int,
                  left_cols: dict[str, str], right_cols: dict[str, str]) -> DataFrame:
    """Inner join: equal ``key`` and ``right.time`` in ``[left.time + lower, left.time + upper]``.

    ``time`` is an integer column (e.g. epoch seconds); bounds are inclusive.
    ``left_cols`` / ``right_cols`` map input column names to output names.
    Adds ``gap`` = right time minus left time.
    """
    width = max(1, upper - lower + 1)
    lb = F.floor((F.col(time) + F.lit(lower)) / width)
    ub = F.floor((F.col(time) + F.lit(upper)) / width)
    l = left.select(
        F.col(key).alias("_k"), F.col(time).alias("_lt"),
        *[F.col(c).alias(o) for c, o in left_cols.items()],
        F.explode(F.sequence(lb, ub)).alias("_b"),
    )
    r = right.select(
        F.col(key).alias("_rk"), F.col(time).alias("_rt"),
        *[F.col(c).alias(o) for c, o in right_cols.items()],
        F.floor(F.col(time) / width).alias("_rb"),
    )
    cond = (
        (l["_k"] == r["_rk"]) & (l["_b"] == r["_rb"])
        & (r["_rt"] >= l["_lt"] + lower) & (r["_rt"] <= l["_lt"] + upper)
    )
    return l.join(r, cond, "inner").select(
        F.col("_k").alias(key), *left_cols.values(), *right_cols.values(),
        (F.col("_rt") - F.col("_lt")).alias("gap"),
    )


def spread_join(many: DataFrame, few: DataFrame, key: str, spread_by: str, blocks: int | None = None, tasks: int | None = None) -> DataFrame:
    """Inner join on ``key``, with the rows that ``many`` has of a frequent key dealt over several tasks.

    They are dealt by a hash of ``spread_by``; the few partners of a frequent key go to each of those tasks.
    ``tasks`` is their number where the joined rows are much larger than the input, from which Spark would judge it.
    """
    dealt = F.xxhash64(spread_by)
    layout = scan.measure(many, [key], dealt, blocks)
    task = F.coalesce(scan.BLOCK, F.lit(-1))
    left = scan.with_blocks(many, [key], dealt, layout).withColumn(scan.BLOCK, task)
    right = scan.in_every_block(few, [key], layout).withColumn(scan.BLOCK, task)
    if tasks:
        left, right = (side.repartition(tasks, key, scan.BLOCK) for side in (left, right))
    return left.join(right, [key, scan.BLOCK]).drop(scan.BLOCK)
