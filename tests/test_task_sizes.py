"""Large inputs get more tasks, and what a job knows of its keys is neither computed twice nor sent through the driver; rows are made up."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.operators import edges, scan, series, windows


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def readings(spark):
    return spark.range(1000).select(F.col("id").alias("seq"), F.concat(F.lit("s"), F.col("id") % 7).alias("sensor_id"),
                                    (F.col("id") * 5 - F.col("id") % 11 * 9).alias("ts"), (F.col("id") * 37 % 101).cast("double").alias("temp"))


@pytest.mark.parametrize("stamp", ["last", "first"])
def test_event_time_windows_get_tasks_by_their_rows(readings, monkeypatch, stamp):
    expected = {tuple(r) for r in windows.event_time_window_min(readings, stamp=stamp).collect()}
    monkeypatch.setattr(scan, "TASK_ROWS", 50)
    out = windows.event_time_window_min(readings, stamp=stamp)
    assert plan_of(out).count(", 20), REPARTITION_BY_NUM") >= 2
    assert {tuple(r) for r in out.collect()} == expected


def test_medians_are_not_worked_out_again_by_later_steps(readings):
    plan = plan_of(series.outliers(readings))
    assert "Window" not in plan and "Sort " not in plan


def test_a_round_of_influence_broadcasts_nothing(spark):
    listed = spark.createDataFrame([("a", "b"), ("b", "c")], "user string, friend string")
    now = spark.createDataFrame([("a", 1, 0, 0.5), ("b", 1, 1, 0.3), ("c", 0, 1, 0.2)], "user string, n_lists long, n_listed_by long, influence double")
    after = edges.passed_on(listed, now, 0.1, 0.5)
    assert "Broadcast" not in plan_of(after)
    assert {r.user: round(r.influence, 9) for r in after.collect()} == {"a": 0.1, "b": 0.35, "c": 0.25}


def test_lists_travel_whole_to_followers(spark, monkeypatch):
    monkeypatch.setattr(edges, "OWN_LIST", 3)  # so that most people are counted in several groups
    listed = {p: sorted({p * k % 23 for k in range(2, 3 + p % 9)}) for p in range(23)}
    out = edges.friends_in_common(spark.createDataFrame([*listed.items()], "person long, lists array<long>"))
    assert "explode(candidates" in plan_of(out).split("Exchange")[0]
    expected = Counter((p, c) for p, own in listed.items() for via in own for c in listed[via] if c != p and c not in own)
    assert {(r.person, r.candidate): r.n_common for r in out.collect()} == expected and out.count() == len(expected)
