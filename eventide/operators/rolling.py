"""Rolling (per key, in arrival order) and final aggregates.

A rolling aggregate emits one row per input row with the value so far. The
variants differ in which row supplies the other fields:

* ``running_total`` / ``running_extreme``: the aggregate of one field, other
  fields (here ``carry``) from the key's *first* row;
* ``running_best_row``: the *whole row* holding the best value so far, with
  ties going to the earliest or the latest arrival.

All are two-level scans (see ``eventide.operators.scan``), so a hot key does not
serialise into one task. ``final_aggregates`` is the one-row-per-key form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.columns import valid_number, valid_sum
from eventide.operators import scan


def running_total(df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "temp",
                  carry: str = "ts", out: str = "sum_temp", blocks: int | None = None) -> DataFrame:
    """Per key and row: sum so far of the valid values; ``carry`` from the key's first row."""
    parts = [
        scan.running_sum(out, valid_number(value)),
        scan.first_value("_first", F.col(carry)),
    ]
    res = scan.prefix_scan(df, [key], [order], parts, blocks=blocks)
    return res.select(order, key, F.col("_first").alias(carry), F.col(out).cast("double").alias(out))


def running_extreme(df: DataFrame, kind: str = "max", key: str = "sensor_id", order: str = "seq",
                    value: str = "temp", carry: str = "ts", out: str | None = None,
                    blocks: int | None = None, layout: scan.Layout | None = None) -> DataFrame:
    """Per key and row: the highest (``kind='max'``) or lowest valid value so far; ``carry`` from the first row."""
    out = out or f"{kind}_{value}"
    v = valid_number(value)
    part = scan.running_max(out, v) if kind == "max" else scan.running_min(out, v)
    res = scan.prefix_scan(df, [key], [order], [part, scan.first_value("_first", F.col(carry))], blocks=blocks,
                           layout=layout)
    return res.select(order, key, F.col("_first").alias(carry), F.col(out))


def running_best_row(df: DataFrame, kind: str = "max", ties: str = "earliest", keys: tuple[str, ...] = ("sensor_id",),
                     order: str = "seq", value: str = "temp", fields: tuple[str, ...] = ("ts",),
                     blocks: int | None = None) -> DataFrame:
    """Per key and kept row: the whole kept row with the best value so far.

    Rows whose value is null or NaN are skipped and give no output. Among equal
    values the earliest (smallest ``order``) or the latest arrival wins.
    Output: ``out_<order>`` (the emitting row), ``best_<order>``, the keys,
    ``fields`` and ``value`` of the best row.
    """
    kept = df.filter(valid_number(value).isNotNull())
    # Orderable struct: value first, then the arrival number signed so that the
    # wanted arrival wins the comparison among equal values.
    if kind == "max":
        tie = -F.col(order) if ties == "earliest" else F.col(order)
    else:
        tie = F.col(order) if ties == "earliest" else -F.col(order)
    best = F.struct(F.col(value).alias("v"), tie.alias("t"), F.col(order).alias("o"),
                    *[F.col(f).alias(f"f_{f}") for f in fields])
    part = scan.running_max("_best", best) if kind == "max" else scan.running_min("_best", best)
    res = scan.prefix_scan(kept, list(keys), [order], [part], blocks=blocks)
    return res.select(
        F.col(order).alias(f"out_{order}"),
        *keys,
        F.col("_best.o").alias(f"best_{order}"),
        *[F.col(f"_best.f_{f}").alias(f) for f in fields],
        F.col("_best.v").alias(value),
    )


def final_aggregates(df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "temp",
                     carry: str = "ts") -> DataFrame:
    """One row per key: the last values of every rolling aggregate.

    n_rows counts all rows; sum/max/min skip null and NaN; ``first_<carry>`` is
    from the smallest ``order``; ``max_<order>`` is the earliest row holding the
    maximum and ``min_<order>`` the latest row holding the minimum.
    A hash aggregate with map-side partial aggregation: hot keys are combined
    before the shuffle.
    """
    v = valid_number(value)
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by(F.col(carry), F.col(order)).alias(f"first_{carry}"),
        valid_sum(value).alias(f"sum_{value}"),
        F.max(v).alias(f"max_{value}"),
        F.min(v).alias(f"min_{value}"),
        (-F.max(F.when(v.isNotNull(), F.struct(v.alias("v"), (-F.col(order)).alias("t"))))["t"]).alias(f"max_{order}"),
        (-F.min(F.when(v.isNotNull(), F.struct(v.alias("v"), (-F.col(order)).alias("t"))))["t"]).alias(f"min_{order}"),
    )
