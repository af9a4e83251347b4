"""Peak users by the hour, on made-up actions; their sessions are worked out once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.plans import actions


def at(hour: int, minute: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1, hour, minute, tzinfo=dt.timezone.utc)


@pytest.fixture
def peaks(spark, tmp_path):
    rows = [(1, "a", "view", at(10, 0)), (2, "b", "view", at(10, 10)), (2, "b", "view", at(10, 10)), (3, None, "pay", at(10, 20)),
            (4, "c", None, None), (5, "a", "cart", at(13, 45))]
    spark.createDataFrame(rows, "seq long, user_id string, action string, ts timestamp").write.parquet(str(tmp_path / "user_actions.parquet"))
    return actions.peak_concurrent_users(spark, str(tmp_path))


def test_quiet_hours_repeated_rows_and_missing_values(peaks):
    found = {r.hour: (r.active_at_start, r.peak_users, r.peak_at) for r in peaks.select(
        F.date_format("hour", "HH").alias("hour"), "active_at_start", "peak_users", F.date_format("peak_at", "HH:mm").alias("peak_at")).collect()}
    assert found == {None: (None, 0, None), "10": (1, 3, "10:20"), "11": (0, 0, "11:00"), "12": (0, 0, "12:00"), "13": (0, 1, "13:45"), "14": (1, 1, "14:00")}


def test_sessions_are_not_worked_out_again_for_each_step(peaks):
    assert "user_id" not in peaks._jdf.queryExecution().executedPlan().toString()
