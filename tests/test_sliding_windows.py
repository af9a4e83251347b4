"""Overlapping windows against plain versions written here, on made-up rows with one busy key."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators import windows

SCHEMA = "seq long, k string, t long, v double"


def made_up_rows(n: int) -> list[tuple]:
    rng = random.Random(8)
    return [(i, rng.choice(["busy", "busy", "a", "b", None]), rng.randrange(0, 300) ** 2 // 7, rng.choice([1.5, -2.0, 40.0, None])) for i in range(n)]


def in_windows(rows: list[tuple], size: int, slide: int) -> dict[tuple, list[tuple]]:
    found: dict[tuple, list[tuple]] = {}
    for row in rows:
        for start in range(row[2] // slide * slide, row[2] - size, -slide):
            found.setdefault((row[1], start), []).append(row)
    return found


@pytest.mark.parametrize("span", [1, 7, 4096])
def test_sliding_windows_over_spans_of_any_length(spark, span):
    rows = made_up_rows(600)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    out = windows.sliding_window(df, F.timestamp_seconds("t"), "10 seconds", "2 seconds", ["k"], {
        "most": F.max("v"), "first": F.min_by("t", "seq"), "last": F.max_by("t", "seq"), "n": F.count(F.lit(1))}, span=span)
    found = [((r.k, r.start), (r.most, r.first, r.last, r.n)) for r in out.withColumn("start", F.unix_seconds("window_start")).collect()]
    expected = {at: (max((x[3] for x in own if x[3] is not None), default=None), own[0][2], own[-1][2], len(own)) for at, own in in_windows(rows, 10, 2).items()}
    assert len(found) == len(expected) and dict(found) == expected


def test_rows_are_shuffled_once_and_not_once_per_window(spark):
    df = spark.createDataFrame(made_up_rows(50), SCHEMA)
    out = windows.sliding_window(df, F.timestamp_seconds("t"), "10 seconds", "2 seconds", ["k"], {"total": F.sum("v"), "last": F.max_by("t", "seq")})
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Aggregate" not in plan
