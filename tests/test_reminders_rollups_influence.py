"""Cart reminders, hourly figures and influence against plain versions written here, on made-up rows with one busy key."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from eventide.operators import edges, reminders, rollups
from eventide.streaming import jobs
from eventide.streaming.reminders import start_reminders

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def user_actions(n: int) -> list[tuple]:
    rng = random.Random(3)
    at = [START + dt.timedelta(minutes=2 * i - rng.choice([0, 0, 0, 1, 50])) for i in range(n)]
    return [(3 * i, rng.choice(["busy", "busy", "a", "b", "c", "d", "e"]), rng.choice(["cart", "pay", "view", "view", "view", None]), t) for i, t in enumerate(at)]


def reminders_by_loop(rows: list[tuple]) -> set[tuple[int, int]]:
    open_carts, clock, found = {}, START - dt.timedelta(days=1), set()
    for seq, user, action, at in rows:
        clock = max(clock, at)
        for owner, (cart, since) in list(open_carts.items()):
            if clock > since + dt.timedelta(minutes=30):
                found.add((cart, seq))
                del open_carts[owner]
        if action in ("cart", "pay"):
            open_carts.pop(user, None)
        if action == "cart":
            open_carts[user] = (seq, at)
    return found


def test_reminders_are_the_same_for_all_cuts_of_the_stream(spark, tmp_path):
    rows, schema = user_actions(240), "seq long, user_id string, action string, ts timestamp"
    expected = reminders_by_loop(rows)
    opens, settles = F.col("action") == "cart", F.col("action") == "pay"
    batch = reminders.overdue(reminders.waits(spark.createDataFrame(rows, schema), "user_id", "seq", "ts", opens, settles, 30))
    assert {(r.seq, r.due) for r in batch.collect()} == expected and len(expected) > 10
    for name, cuts in (("few", [0, 100, 240]), ("many", [0, 1, 2, 77, 78, 240])):
        folder, out = tmp_path / name / "in", str(tmp_path / name / "out")
        for lo, hi in zip(cuts, cuts[1:]):
            spark.createDataFrame(rows[lo:hi], schema).coalesce(1).write.mode("append").parquet(str(folder))
            jobs.run_to_end(start_reminders(jobs.parquet_stream(spark, str(folder), schema), "user_id", "seq", "ts", opens, settles, 30,
                                            jobs.parquet_batches(out), str(tmp_path / name / "state"), str(tmp_path / name / "checkpoint")))
        found = [(r.seq, r.due) for r in spark.read.parquet(out).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_hours_are_revised_once_per_slice(spark, tmp_path):
    rng = random.Random(4)
    rows = [(rng.choice("aab"), rng.randrange(0, 5 * 3600), rng.choice([None, float("nan"), 1.5, 20.0, -3.0]), 1 + i // 50) for i in range(200)]
    store = rollups.hourly_store(spark, str(tmp_path / "hours"))
    for part in (1, 2, 2, 3, 4, 4, 1):
        rollups.refresh_hours(store, spark.createDataFrame([r for r in rows if r[3] == part], "sensor_id string, ts long, temp double, slice int"))
    found = {(r.sensor_id, int(r.hour.timestamp()) % 86400): r for r in rollups.hourly_figures(store).collect()}
    groups = {(r[0], r[1] // 3600 * 3600) for r in rows}
    assert found.keys() == groups
    for key, r in found.items():
        own = [x for x in rows if (x[0], x[1] // 3600 * 3600) == key]
        valid = [x[2] for x in own if x[2] is not None and x[2] == x[2]]
        assert (r.n_rows, r.n_valid, r.last_slice, r.n_slices) == (len(own), len(valid), max(x[3] for x in own), len({x[3] for x in own}))
        assert (r.min_temp, r.max_temp) == (min(valid, default=None), max(valid, default=None))
        assert r.avg_temp is None if not valid else abs(r.avg_temp - sum(valid) / len(valid)) < 1e-9


def test_influence_solves_its_equations(spark):
    rng = random.Random(5)
    pairs = [(f"u{rng.randrange(30)}", rng.choice(["hub", "", f"u{rng.randrange(60)}"])) for _ in range(150)] + [("u1", "u1"), ("alone", "alone")]
    found = {r.user: r for r in edges.influence(spark.createDataFrame(pairs, "user string, friend string")).collect()}
    listed = {(u, f) for u, f in pairs if f and u != f}
    names = sorted({x for pair in listed for x in pair})
    n, at = len(names), {x: i for i, x in enumerate(names)}
    flow = np.zeros((n, n))
    for u, f in listed:
        flow[at[f], at[u]] = 1 / sum(x == u for x, _ in listed)
    flow[:, flow.sum(axis=0) == 0] = 1 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    assert sorted(found) == names
    assert all(abs(found[x].influence / exact[at[x]] - 1) < 1e-3 for x in names)
    assert all(found[x].n_listed_by == sum(f == x for _, f in listed) for x in names)
    assert edges.influence(spark.createDataFrame([], "user string, friend string")).count() == 0
