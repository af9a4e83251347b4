"""Lookups of facts against a dimension that arrives as a change log.

Facts and dimension rows share one arrival order (``seq``). A dimension row
replaces the previous value of its key from its ``seq`` on. Two lookups:

* ``snapshot_lookup``: every fact sees the final value of each key;
* ``as_of_lookup``: every fact sees the value in force when it arrived, and
  old output is never revised.

For ``as_of_lookup`` each dimension row becomes a version valid over
``[seq, next seq of the key)``; a fact then matches at most one version by key
equality plus a range test. When the version table is provably small (a
bounded count, checked with ``LIMIT``) it is broadcast, so the fact side is
never shuffled and a hot key cannot skew the join; otherwise it is a
shuffled equi-join on the key, where adaptive execution splits skewed
partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators import scan

# Largest dimension broadcast to every task; beyond it the join is shuffled.
BROADCAST_MAX_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` rows to find out."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only behind a size check; a larger side is left to the planner."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def latest_versions(dim: DataFrame, key: str, order: str = "seq", value: str = "value") -> DataFrame:
    """One row per key: the value of its row with the greatest ``order``, ``last_<order>`` and ``n_versions``."""
    return dim.groupBy(key).agg(
        F.max_by(F.col(value), F.col(order)).alias(value),
        F.max(order).alias(f"last_{order}"),
        F.count(F.lit(1)).alias("n_versions"),
    )


def version_ranges(dim: DataFrame, key: str | None, order: str = "seq") -> DataFrame:
    """Add ``valid_from`` and ``valid_to`` (exclusive; null while current) to a change log.

    With no key the log is one sequence of versions (one value in force at a time);
    a long one is ordered in blocks.
    """
    if not key and not is_small(dim):
        return scan.prefix_scan(dim.withColumn("valid_from", F.col(order)), [], [order], [scan.next_value("valid_to", F.col(order))])
    w = Window.partitionBy(key).orderBy(order) if key else Window.orderBy(order)
    return dim.withColumn("valid_from", F.col(order)).withColumn("valid_to", F.lead(order).over(w))


def in_force(fact_order: Column, versions: DataFrame) -> Column:
    """The version of ``versions`` applies to a fact arriving at ``fact_order``."""
    return (versions["valid_from"] < fact_order) & (versions["valid_to"].isNull() | (fact_order < versions["valid_to"]))


def snapshot_lookup(facts: DataFrame, fact_key: Column, dim: DataFrame, dim_key: str, value: str,
                    default: Column, order: str = "seq", out: str | None = None) -> DataFrame:
    """Left lookup of every fact against the final state of the dimension."""
    out = out or value
    latest = latest_versions(dim, dim_key, order, value).select(
        F.col(dim_key).alias("_dk"), F.col(value).alias("_dv"))
    joined = facts.withColumn("_fk", fact_key).join(maybe_broadcast(latest), F.col("_fk") == F.col("_dk"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_dv"), default)).drop("_fk", "_dk", "_dv")


def as_of_lookup(facts: DataFrame, fact_key: Column, dim: DataFrame, dim_key: str, value: str,
                 default: Column, order: str = "seq", out: str | None = None) -> DataFrame:
    """Left lookup of every fact against the dimension value in force at its arrival."""
    out = out or value
    versions = version_ranges(dim.select(dim_key, order, value), dim_key, order).select(
        F.col(dim_key).alias("_dk"), F.col(value).alias("_dv"), "valid_from", "valid_to")
    versions = maybe_broadcast(versions)
    f = facts.withColumn("_fk", fact_key)
    cond = (f["_fk"] == versions["_dk"]) & in_force(f[order], versions)
    joined = f.join(versions, cond, "left")
    return joined.withColumn(out, F.coalesce(F.col("_dv"), default)).drop("_fk", "_dk", "_dv", "valid_from", "valid_to")


def match_pair_in_force(rows: DataFrame, patterns: DataFrame, first: str, second: str,
                        order: str = "seq", p1: str = "action1", p2: str = "action2") -> DataFrame:
    """Rows whose (first, second) equal the one pattern in force at their arrival.

    ``patterns`` is a change log with one pattern active at a time; a row
    before the first pattern matches nothing; nulls never match.
    """
    versions = version_ranges(patterns.select(order, p1, p2), None, order).select(
        F.col(order).alias("pattern_seq"), F.col(p1).alias("_p1"), F.col(p2).alias("_p2"), "valid_from", "valid_to")
    versions = maybe_broadcast(versions)
    cond = (rows[first] == versions["_p1"]) & (rows[second] == versions["_p2"]) & in_force(rows[order], versions)
    return rows.join(versions, cond, "inner").drop("_p1", "_p2", "valid_from", "valid_to")
