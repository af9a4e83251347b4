"""How far each key gets through a series of steps, in order, with anything in between.

Within a block of a key's rows, a window that looks at later rows tells for each
step where the series goes on from its first row. That is all a later join of
blocks needs: whatever step a key waits for when a block begins, the block says
which steps follow and when. So the rows of a busy key are spread over many
blocks, and only one short summary per block comes together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators import scan


def step_times(df: DataFrame, key: str, order: Sequence[str], action: str, steps: Sequence[str], blocks: int | None = None) -> DataFrame:
    """One row per key: ``<step>_<time>`` for every step, where time is the first column of ``order``.

    The first step is the key's first row with that action; each other step is
    the first row with its action after the step before. Null if there is none,
    and then for all later steps too. ``order`` is unique within a key.
    """
    time = order[0]
    block_by = F.unix_micros(time)
    rows = scan.with_blocks(df.select(key, *order, action), [key], block_by, scan.measure(df, [key], block_by, blocks))
    later = Window.partitionBy(key, scan.BLOCK).orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    none = F.array().cast(f"array<{df.schema[time].dataType.simpleString()}>")
    onward = none
    for i, step in reversed(list(enumerate(steps))):
        reached = F.concat(F.array(time), onward)
        rows = rows.withColumn(f"_from{i}", F.when(F.col(action) == step, F.struct(*order, reached.alias("reached"))))
        rows = rows.withColumn(f"_next{i}", F.min(f"_from{i}").over(later))
        onward = F.coalesce(F.col(f"_next{i}.reached"), none)
    firsts = [F.coalesce(F.min(f"_from{i}")["reached"], none) for i in range(len(steps))]
    summary = rows.groupBy(key, scan.BLOCK).agg(F.array(*firsts).alias("reached"))
    joined = summary.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(F.coalesce(scan.BLOCK, F.lit(0)).alias("at"), "reached"))).alias("all"))
    times = F.aggregate("all", none, lambda so_far, block: F.concat(so_far, F.coalesce(F.get(block["reached"], F.size(so_far)), none)))
    return joined.select(key, times.alias("_times")).select(key, *[F.get("_times", i).alias(f"{s}_{time}") for i, s in enumerate(steps)])
