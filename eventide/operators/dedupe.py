"""Removal of resent rows: groups of identical rows keep their first arrival."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_of_copies(df: DataFrame, same: Sequence[str], order: str = "seq", count: str = "n_copies") -> DataFrame:
    """One row per group of rows equal in ``same`` (nulls equal nulls, NaN equals NaN).

    The kept row is the one with the smallest ``order``; its other columns are
    carried with ``min_by`` on primitive values so the aggregate stays a hash
    aggregate with partial aggregation.
    """
    others = [c for c in df.columns if c not in set(same) and c != order]
    return df.groupBy(*same).agg(
        F.min(order).alias(order),
        *[F.min_by(F.col(c), F.col(order)).alias(c) for c in others],
        F.count(F.lit(1)).alias(count),
    ).select(order, *[c for c in df.columns if c != order], count)
