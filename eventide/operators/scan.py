"""Ordered per-key scans that stay parallel when one key holds most of the rows.

A running aggregate ("so far, in arrival order") is naturally written as a
window ``partitionBy(key).orderBy(seq)``. That puts every row of a key into one
task, so a key holding a third of a 100 TB input would be one 33 TB task.

``prefix_scan`` computes the same result in two levels instead:

1. Rows of hot keys are cut into *blocks*: ranges of the ordering column
   (``seq``, or a time). The running value is computed inside each
   ``(key, block)`` with a window, so a hot key is spread over as many tasks
   as it has blocks; a key no bigger than one block's share is one block.
2. Each block of a hot key is summarised by a partial-aggregating ``groupBy``;
   the summary has a row per block, however many other keys there are.
3. A window over the summary (per key, ordered by block) carries the value
   of all earlier blocks; it is joined back on ``(key, block)`` and combined
   with the in-block value.

Every part is an associative combine (sum, max, min, first, last, best row,
count), so the result is exactly the one-window result. The big input is
shuffled once, on ``(key, block)``; the join back reuses that partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

BLOCK = "_blk"
ORDER = "_ord"
UNBOUNDED = Window.unboundedPreceding


@dataclass(frozen=True)
class Part:
    """One running quantity of a scan.

    local:   the in-block value, given the block's ordered window.
    block:   an aggregate summarising one whole block.
    carry:   the value of all earlier blocks, given the summary column and the
             per-key window over blocks.
    combine: the final value from (carry, local); carry is null for a key's
             first block.
    """

    name: str
    local: Callable[[WindowSpec], Column]
    block: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(UNBOUNDED, Window.currentRow)


def _before(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(UNBOUNDED, -1)


def _plus(carry: Column, local: Column) -> Column:
    return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)


def running_sum(name: str, value: Column) -> Part:
    """Sum so far of ``value`` (nulls skipped; null while no value was seen)."""
    return Part(
        name,
        lambda w: F.sum(value).over(_running(w)),
        F.sum(value),
        lambda b, wp: F.sum(b).over(_before(wp)),
        _plus,
    )


def running_count(name: str) -> Part:
    """1-based row number within the key, in scan order."""
    return Part(
        name,
        lambda w: F.row_number().over(w).cast("long"),
        F.count(F.lit(1)),
        lambda b, wp: F.sum(b).over(_before(wp)),
        lambda c, loc: F.coalesce(c, F.lit(0)) + loc,
    )


def running_rank(name: str) -> Part:
    """1 plus the number of the key's rows that come before this one in scan order; rows equal in it share a rank.

    Here alone the order need not be unique, if ``block_by`` depends on nothing else.
    """
    return Part(
        name,
        lambda w: F.rank().over(w).cast("long"),
        F.count(F.lit(1)),
        lambda b, wp: F.sum(b).over(_before(wp)),
        lambda c, loc: F.coalesce(c, F.lit(0)) + loc,
    )


def running_max(name: str, value: Column) -> Part:
    """Greatest value so far; works for any orderable type, structs included."""
    return Part(
        name,
        lambda w: F.max(value).over(_running(w)),
        F.max(value),
        lambda b, wp: F.max(b).over(_before(wp)),
        lambda c, loc: F.greatest(c, loc),
    )


def running_min(name: str, value: Column) -> Part:
    """Least value so far; works for any orderable type, structs included."""
    return Part(
        name,
        lambda w: F.min(value).over(_running(w)),
        F.min(value),
        lambda b, wp: F.min(b).over(_before(wp)),
        lambda c, loc: F.least(c, loc),
    )


def max_before(name: str, value: Column) -> Part:
    """Greatest value among the rows strictly before this one (null for the first row)."""
    return Part(
        name,
        lambda w: F.max(value).over(_before(w)),
        F.max(value),
        lambda b, wp: F.max(b).over(_before(wp)),
        lambda c, loc: F.greatest(c, loc),
    )


def first_value(name: str, value: Column) -> Part:
    """Value of the key's first row in scan order (a struct keeps a null value apart from 'no row')."""
    wrapped = F.struct(value.alias("v"))
    return Part(
        name,
        lambda w: F.first(wrapped).over(_running(w)),
        F.min_by(wrapped, F.col(ORDER)),
        lambda b, wp: F.first(b).over(_before(wp)),
        lambda c, loc: F.when(c.isNull(), loc).otherwise(c)["v"],
    )


def previous_value(name: str, value: Column) -> Part:
    """Value of the key's previous row in scan order; null (as a whole) for the first row.

    ``value`` should be a non-null struct so that a missing row differs from
    a row whose fields are null.
    """
    return Part(
        name,
        lambda w: F.lag(value).over(w),
        F.max_by(value, F.col(ORDER)),
        lambda b, wp: F.lag(b).over(wp),
        lambda c, loc: F.when(loc.isNull(), c).otherwise(loc),
    )


def next_value(name: str, value: Column) -> Part:
    """Value of the key's next row in scan order; null for the last row."""
    return Part(
        name,
        lambda w: F.lead(value).over(w),
        F.min_by(value, F.col(ORDER)),
        lambda b, wp: F.lead(b).over(wp),
        lambda c, loc: F.when(loc.isNull(), c).otherwise(loc),
    )


def default_blocks(df: DataFrame) -> int:
    """Blocks per scan: enough that a key holding every row still spreads over all cores."""
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(4 * shuffle, 32)


#: Rows that one task should order or group at most. Larger inputs get more tasks than the session's setting.
TASK_ROWS = 500_000


def tasks(df: DataFrame, rows: int | None = None) -> int:
    """Tasks for a shuffle of all rows of ``df``: the session's setting, or more so that none gets much over ``TASK_ROWS``.

    ``rows`` is their number if it is known; counting a table of files reads only their footers.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(least, math.ceil((df.count() if rows is None else rows) / TASK_ROWS))


@dataclass(frozen=True)
class Layout:
    """How a scan cuts its input: the keys that are cut into blocks, each with the rising values at which its later blocks start.

    ``hot`` has a row (key values, cuts) per such key. Together they have
    at most twice as many blocks as asked for, whatever the number of keys.
    ``rows`` is the size of the input.
    """

    schema: StructType
    hot: list[tuple]
    rows: int = 0


def measure(df: DataFrame, keys: Sequence[str], block_by: Column, blocks: int | None = None) -> Layout:
    """Find the keys with more rows than one block's share, and quantiles of their ``block_by``.

    Fewer than ``blocks`` keys can hold more than that share, so the rows that
    reach the driver are bounded by the block count, not by the data. Cutting at
    quantiles keeps blocks alike in size even if a few values lie far off, as
    after a wrong clock.
    """
    n = blocks or default_blocks(df)
    values = df.select(*keys, block_by.cast("long").alias("_by"))
    schema = StructType([StructField(f"_cut_key{i}", values.schema[k].dataType) for i, k in enumerate(keys)]
                        + [StructField("_cuts", ArrayType(LongType()))])
    if keys:
        sizes = values.groupingSets([list(keys), []], *keys).agg(F.grouping_id().alias("_all"), F.count(F.lit(1)).alias("_n"))
        rows = sizes.orderBy(F.desc("_n")).limit(n + 1).collect()
        total = max((r["_n"] for r in rows if r["_all"]), default=0)
        large = [(*[r[k] for k in keys], math.ceil(r["_n"] * n / total)) for r in rows if not r["_all"] and r["_n"] > max(1, total // n)]
        if not large:
            return Layout(schema, [], total)
        shares = StructType([*schema.fields[:-1], StructField("_share", IntegerType())])
        hot = F.broadcast(df.sparkSession.createDataFrame(large, shares))  # fewer rows than blocks
        values = values.join(hot, [F.col(k) == F.col(f"_cut_key{i}") for i, k in enumerate(keys)])
        most = max(r[-1] for r in large)
    else:
        total = values.count()
        most = n if blocks else max(n, 4 * tasks(df, total))
        values = values.withColumn("_share", F.lit(most))
    steps = F.percentile_approx("_by", [i / most for i in range(1, most)] or [0.5], 20 * most)
    found = values.groupBy(*keys, "_share").agg(steps.alias("_steps")).collect()
    # A key with fewer blocks than the largest one takes every so-manieth of the same quantiles.
    return Layout(schema, [(*[r[k] for k in keys], sorted({r["_steps"][i * most // r["_share"] - 1] for i in range(1, r["_share"])}))
                           for r in found if r["_steps"]], total)


def _blocks_before(cuts: Column, value: Column, most: int) -> Column:
    """How many of the rising ``cuts`` (at most ``most``) are no greater than ``value``, by binary search."""
    strides = F.array(*[F.lit(1 << k) for k in reversed(range(most.bit_length()))])
    return F.aggregate(strides, F.lit(0), lambda at, stride: F.when(F.get(cuts, at + stride - 1) <= value, at + stride).otherwise(at))


def with_blocks(df: DataFrame, keys: Sequence[str], block_by: Column, layout: Layout) -> DataFrame:
    """Add ``_blk``: the row's range of ``block_by`` if its key is cut into blocks, else null."""
    if not layout.hot:
        return df.withColumn(BLOCK, F.lit(None).cast("long"))
    if keys:
        # Fewer rows than blocks, see measure().
        hot = F.broadcast(df.sparkSession.createDataFrame(layout.hot, layout.schema))
        df_cut = df.join(hot, [F.col(k) == F.col(f"_cut_key{i}") for i, k in enumerate(keys)], "left")
        cuts = F.col("_cuts")
    else:
        df_cut, cuts = df, F.lit(layout.hot[0][0]) if layout.hot[0][0] else F.array().cast("array<long>")
    # A row without a value of block_by comes first in the order, so it belongs to the first block.
    block = F.when(cuts.isNotNull(), _blocks_before(cuts, block_by.cast("long"), max(len(r[-1]) for r in layout.hot)).cast("long"))
    return df_cut.select(*[F.col(c) for c in df.columns], block.alias(BLOCK))


def in_every_block(df: DataFrame, keys: Sequence[str], layout: Layout) -> DataFrame:
    """Add ``_blk``: each row once for every block that its key is cut into; null for other keys."""
    if not layout.hot:
        return df.withColumn(BLOCK, F.lit(None).cast("long"))
    hot = F.broadcast(df.sparkSession.createDataFrame(layout.hot, layout.schema))  # fewer rows than blocks
    joined = df.join(hot, [F.col(k) == F.col(f"_cut_key{i}") for i, k in enumerate(keys)], "left")
    every = F.explode_outer(F.sequence(F.lit(0).cast("long"), F.array_size("_cuts").cast("long")))
    return joined.select(*[F.col(c) for c in df.columns], every.alias(BLOCK))


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    parts: Sequence[Part],
    block_by: Column | None = None,
    blocks: int | None = None,
    layout: Layout | None = None,
) -> DataFrame:
    """Add one column per part: the running quantity per key in ``order``.

    ``order`` must be unique within a key; ``block_by`` (default: the first
    order column) must never decrease along it. With no keys the scan runs
    over all rows at once, still in parallel blocks.

    ``layout`` is measured on ``df`` unless given. Pass one measured on the raw
    source where ``df`` is costly to compute; it changes the blocks, not the result.
    """
    keys = list(keys)
    order = list(order)
    block_by = F.col(order[0]) if block_by is None else block_by
    layout = layout or measure(df, keys, block_by, blocks)
    base = with_blocks(df, keys, block_by, layout).withColumn(ORDER, F.struct(*[F.col(c) for c in order]))

    n = tasks(df, layout.rows)
    if n > tasks(df, 0):
        base = base.repartition(n, *keys, BLOCK)

    wl = Window.partitionBy(*keys, BLOCK).orderBy(*[F.col(c) for c in order])
    local = base.select("*", *[p.local(wl).alias(f"_l_{p.name}") for p in parts])
    columns = [F.col(c) for c in df.columns]
    if not layout.hot:
        return local.select(*columns, *[p.combine(F.lit(None), F.col(f"_l_{p.name}")).alias(p.name) for p in parts])

    # Only keys cut into blocks have anything to carry from one block to the next.
    summary = base.where(F.col(BLOCK).isNotNull()).groupBy(*keys, BLOCK).agg(*[p.block.alias(f"_b_{p.name}") for p in parts])
    wp = Window.partitionBy(*keys).orderBy(BLOCK) if keys else Window.orderBy(BLOCK)
    carry = summary.select(*keys, BLOCK, *[p.carry(F.col(f"_b_{p.name}"), wp).alias(f"_c_{p.name}") for p in parts])

    # Plain equality keeps the join on the (key, block) partitioning the window
    # already produced, so the large side is not shuffled again.
    joined = local.join(carry, [*keys, BLOCK], "left")
    return joined.select(*columns, *[p.combine(F.col(f"_c_{p.name}"), F.col(f"_l_{p.name}")).alias(p.name) for p in parts])
