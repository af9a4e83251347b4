"""Streams equal their batch forms across micro-batch cuts and a stop and resume."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from eventide.operators import alerts, text
from eventide.sources import stores
from eventide.streaming import jobs, stateful
from tests.compare import normalized

READINGS = "seq long, sensor_id string, ts long, temp double, ingest_ts timestamp"


def _readings(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        sensor = "hot" if rnd.random() < 0.4 else f"s{rnd.randint(1, 5)}"
        t = rnd.choice([None, float("nan")]) if rnd.random() < 0.05 else round(rnd.uniform(20, 90), 2)
        rows.append((i * 3, sensor, 1_700_000_000 + i, t, i))
    df = spark.createDataFrame(rows, "seq long, sensor_id string, ts long, temp double, s long")
    return df.withColumn("ingest_ts", F.timestamp_seconds("s")).drop("s")


def _land_in_slices(df, folder, order, bounds):
    for lo, hi in bounds:
        df.filter((F.col(order) >= lo) & (F.col(order) < hi)).coalesce(1).write.mode("append").parquet(folder)


def test_jump_alerts_stream_survives_a_restart(spark, tmp_path):
    df = _readings(spark)
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    _land_in_slices(df, src, "seq", [(0, 300), (300, 600)])
    jobs.run_to_end(jobs.start_append(stateful.jump_alerts_stream(jobs.parquet_stream(spark, src, READINGS)), out, cp))
    _land_in_slices(df, src, "seq", [(600, 900), (900, 2000)])
    jobs.run_to_end(jobs.start_append(stateful.jump_alerts_stream(jobs.parquet_stream(spark, src, READINGS)), out, cp))
    got = normalized([tuple(r) for r in spark.read.parquet(out).select("seq", "sensor_id", "prev_temp", "temp").collect()])
    want = normalized([tuple(r) for r in alerts.jump_alerts(df).collect()])
    assert got == want and len(want) > 10


def test_running_word_count_stream_equals_batch(spark, tmp_path):
    rnd = random.Random(3)
    vocab = ["a", "b", "Kamo", "kamo", ""]
    lines = [(i, " ".join(rnd.choice(vocab) for _ in range(rnd.randint(0, 6)))) for i in range(1, 200)]
    df = spark.createDataFrame(lines, "line_id long, value string")
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")

    def start():
        s = jobs.parquet_stream(spark, src, "line_id long, value string")
        return jobs.start_append(stateful.running_word_count_stream(text.tokenize(s, token="word")), out, cp)

    _land_in_slices(df, src, "line_id", [(0, 50), (50, 120)])
    jobs.run_to_end(start())
    _land_in_slices(df, src, "line_id", [(120, 1000)])
    jobs.run_to_end(start())
    got = normalized([tuple(r) for r in spark.read.parquet(out).collect()])
    want = normalized([tuple(r) for r in text.running_word_count(text.tokenize(df, token="word")).collect()])
    assert got == want


def test_event_time_windows_close_on_the_watermark(spark, tmp_path):
    # One file per micro-batch. A window is emitted once the watermark (greatest
    # event time minus 3 s) has passed its end; rows of emitted windows are dropped.
    batches = [[(1, 1, 30.0), (2, 17, 50.0)], [(3, 2, 20.0)], [(4, 18, 60.0)], [(5, 3, 10.0)], [(6, 40, 70.0)],
               [(7, 4, 5.0)]]
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    for b in batches:
        rows = [(s, "k", t, v, 0) for s, t, v in b]
        d = spark.createDataFrame(rows, "seq long, sensor_id string, ts long, temp double, z long")
        d.withColumn("ingest_ts", F.timestamp_seconds("z")).drop("z").coalesce(1).write.mode("append").parquet(src)
    q = jobs.start_append(jobs.event_time_window_min_stream(jobs.parquet_stream(spark, src, READINGS)), out, cp)
    jobs.run_to_end(q)
    got = sorted((r["window_start"].timestamp(), r["min_temp"], r["n_rows"], r["last_ts"])
                 for r in spark.read.parquet(out).collect())
    assert got == [(0, 10.0, 3, 3), (15, 50.0, 2, 18)]


def test_ingest_is_idempotent_on_replays(spark, tmp_path):
    lines = [(1, "a,1,2.5"), (2, "b,x,1"), (3, "c,3,4.0"), (2, "b,x,1"), (4, "d,4")]
    df = spark.createDataFrame(lines, "offset long, line string")
    typed, rejects = str(tmp_path / "typed"), str(tmp_path / "rejects")
    jobs.ingest_batch(spark, df, typed, rejects)
    jobs.ingest_batch(spark, df, typed, rejects)
    jobs.ingest_batch(spark, df.filter("offset = 3"), typed, rejects)
    assert sorted(r["offset"] for r in spark.read.parquet(typed).collect()) == [1, 3]
    assert sorted((r["offset"], r["reason"]) for r in spark.read.parquet(rejects).collect()) == [(2, "bad_ts"), (4, "short")]


def test_store_upsert_last_arrival_wins_and_replays_are_harmless(spark, tmp_path):
    store = stores.KeyedTableStore(spark, str(tmp_path / "store"), "id", "seq", ["timestamp", "temp"])
    b1 = spark.createDataFrame([("a", 1, 100, 1.0), ("b", 2, 100, 2.0)], "id string, seq long, timestamp long, temp double")
    b2 = spark.createDataFrame([("a", 3, 50, float("nan")), ("c", 4, 10, None)], "id string, seq long, timestamp long, temp double")
    store.upsert(b1)
    store.upsert(b2)
    first = normalized([tuple(r) for r in store.read().collect()])
    store.upsert(b2)
    store.upsert(b1)
    assert normalized([tuple(r) for r in store.read().collect()]) == first
    got = {r["id"]: (r["timestamp"], r["temp"]) for r in store.read().collect()}
    assert got["a"][0] == 50 and got["b"] == (100, 2.0) and got["c"] == (10, None)


def test_hash_store_lookup_misses_give_null(spark, tmp_path):
    h = stores.HashStore(spark, str(tmp_path / "hash"))
    rows = spark.createDataFrame([("s1", 1, 10, 1.5), ("s1", 2, 11, float("nan")), ("s2", 3, 12, None)],
                                 "sensor_id string, seq long, ts long, temp double")
    h.upsert(stores.hash_values(rows, "sensor_id", "seq", ["ts", "temp"]))
    keys = spark.createDataFrame([("s1",), ("s2",), ("S1",), (" s1",)], "field string")
    got = {r["field"]: r["value"] for r in h.lookup(keys).collect()}
    assert got == {"s1": "11&NaN", "s2": "12&null", "S1": None, " s1": None}


def test_jump_alerts_stream_with_ttl_equals_batch(spark, tmp_path):
    df = _readings(spark, 300, seed=11).withColumn(
        "ingest_ts", F.timestamp_seconds(F.col("seq") * 2 + (F.col("seq") % 7) * 3))
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")

    def start():
        s = jobs.parquet_stream(spark, src, READINGS)
        return jobs.start_append(stateful.jump_alerts_stream(s, time_col="ingest_ts", ttl_seconds=10), out, cp)

    _land_in_slices(df, src, "seq", [(0, 400)])
    jobs.run_to_end(start())
    _land_in_slices(df, src, "seq", [(400, 5000)])
    jobs.run_to_end(start())
    got = normalized([tuple(r) for r in spark.read.parquet(out).select("seq", "sensor_id", "prev_temp", "temp").collect()])
    want = normalized([tuple(r) for r in alerts.jump_alerts_ttl(df).collect()])
    assert got == want and len(want) > 0


def test_idle_timers_fire_once_per_silent_gap(spark, tmp_path):
    # Arrival seconds per sensor; a far-future row of another sensor moves the
    # watermark past every timer at the end.
    rows = [(1, "a", 0), (2, "a", 30), (3, "b", 40), (4, "a", 200), (5, "b", 90), (6, "a", 230), (7, "z", 10_000)]
    df = spark.createDataFrame(rows, "seq long, sensor_id string, s long").withColumn(
        "ingest_ts", F.timestamp_seconds("s")).withColumn("ts", F.col("s")).withColumn("temp", F.lit(1.0))
    df = df.select("seq", "sensor_id", "ts", "temp", "ingest_ts")
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    _land_in_slices(df, src, "seq", [(0, 4), (4, 7), (7, 8)])
    jobs.run_to_end(jobs.start_append(stateful.idle_alerts_stream(jobs.parquet_stream(spark, src, READINGS)), out, cp))
    got = sorted(r["seq"] for r in spark.read.parquet(out).collect())
    want = sorted(r["seq"] for r in alerts.idle_alerts(df).collect() if r["sensor_id"] != "z")
    assert got == want == [2, 5, 6]


def test_versioned_lookup_stream_equals_the_batch_as_of_lookup(spark, tmp_path):
    from eventide.operators import lookup

    facts = spark.createDataFrame([(1, "100001A"), (3, "100001B"), (5, "100001C"), (6, "100"), (8, "200002X")],
                                  "seq long, com_id string")
    facts = facts.withColumn("city_id", F.when(F.length("com_id") >= 6, F.substring("com_id", 1, 6)))
    dims = spark.createDataFrame([(2, "100001", "Oldtown"), (4, "100001", "Newtown"), (7, "200002", "Far")],
                                 "seq long, city_id string, city_name string")
    fsrc, dsrc = str(tmp_path / "facts"), str(tmp_path / "dims")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    for lo, hi in [(0, 4), (4, 9)]:
        facts.filter((F.col("seq") >= lo) & (F.col("seq") < hi)).write.mode("append").parquet(fsrc)
        dims.filter((F.col("seq") >= lo) & (F.col("seq") < hi)).write.mode("append").parquet(dsrc)
        fs = jobs.parquet_stream(spark, fsrc, "seq long, com_id string, city_id string", 10)
        ds = jobs.parquet_stream(spark, dsrc, "seq long, city_id string, city_name string", 10)
        enriched = stateful.versioned_lookup_stream(fs, ds, "city_id", "seq", "city_name", "not find", ["seq", "com_id"])
        jobs.run_to_end(jobs.start_append(enriched, out, cp))
    got = sorted((r["seq"], r["city_name"]) for r in spark.read.parquet(out).collect())
    key = F.col("city_id")
    want = sorted((r["seq"], r["city_name"]) for r in
                  lookup.as_of_lookup(facts, key, dims, "city_id", "city_name", F.lit("not find")).collect())
    assert got == want == [(1, "not find"), (3, "Oldtown"), (5, "Newtown"), (6, "not find"), (8, "Far")]


def test_stream_interval_join_equals_the_batch_join(spark, tmp_path):
    from eventide.operators import joins

    df = _readings(spark, 120, seed=5).withColumn("ts", (F.col("seq") / 3 * 2).cast("long"))
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    _land_in_slices(df, src, "seq", [(0, 10_000)])
    s = jobs.parquet_stream(spark, src, READINGS, 10)
    j = jobs.interval_join_stream(s, s, "sensor_id", "ts", 1, 10, "1 minute", {"seq": "left_seq"}, {"seq": "right_seq"})
    jobs.run_to_end(jobs.start_append(j, out, cp))
    got = sorted((r["left_seq"], r["right_seq"], r["gap"]) for r in spark.read.parquet(out).collect())
    b = joins.interval_join(df, df, "sensor_id", "ts", 1, 10, {"seq": "left_seq"}, {"seq": "right_seq"})
    want = sorted((r["left_seq"], r["right_seq"], r["gap"]) for r in b.collect())
    assert got == want and len(want) > 0


def test_batchwise_jump_alerts_survive_restarts_and_replays(spark, tmp_path):
    df = _readings(spark, 400, seed=13)
    src, cp, state, out = str(tmp_path / "src"), str(tmp_path / "cp"), str(tmp_path / "state"), str(tmp_path / "out")

    def sink(found, batch_id):
        # One folder per micro-batch, overwritten on a replay.
        found.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    def start():
        return jobs.start_jump_alerts_by_batches(jobs.parquet_stream(spark, src, READINGS), sink, state, cp)

    _land_in_slices(df, src, "seq", [(0, 300), (300, 700)])
    jobs.run_to_end(start())
    _land_in_slices(df, src, "seq", [(700, 5000)])
    jobs.run_to_end(start())
    got = normalized([tuple(r) for r in spark.read.parquet(out).select("seq", "sensor_id", "prev_temp", "temp").collect()])
    want = normalized([tuple(r) for r in alerts.jump_alerts(df).collect()])
    assert got == want and len(want) > 10


def test_pattern_matches_on_a_stream_equal_the_batch_matches(spark, tmp_path):
    from pyspark.sql import Window

    from eventide.operators import lookup

    rnd = random.Random(21)
    acts = [(i * 2, rnd.choice(["bot", "u1", "u2"]), rnd.choice(["login", "pay", "view", None])) for i in range(1, 300)]
    df = spark.createDataFrame(acts, "seq long, user_id string, action string")
    patterns = spark.createDataFrame([(1, "login", "pay"), (301, "view", "view")], "seq long, action1 string, action2 string")
    src, cp, state, out = str(tmp_path / "src"), str(tmp_path / "cp"), str(tmp_path / "state"), str(tmp_path / "out")

    def matches(rows):
        prev = rows.withColumn("prev_action", F.lag("action").over(Window.partitionBy("user_id").orderBy("seq")))
        return lookup.match_pair_in_force(prev, patterns, "prev_action", "action").select(
            "seq", "user_id", "prev_action", "action", "pattern_seq")

    def sink(found, batch_id):
        found.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    def start():
        s = jobs.parquet_stream(spark, src, "seq long, user_id string, action string", 10)
        return jobs.start_carrying_last_row(s, matches, sink, state, cp, "user_id", "seq", ["action"])

    _land_in_slices(df, src, "seq", [(0, 250)])
    jobs.run_to_end(start())
    _land_in_slices(df, src, "seq", [(250, 10_000)])
    jobs.run_to_end(start())
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("seq", "user_id", "pattern_seq").collect())
    want = sorted(tuple(r) for r in matches(df).select("seq", "user_id", "pattern_seq").collect())
    assert got == want and len(want) > 5


def test_count_windows_on_a_stream_equal_the_batch_forms(spark, tmp_path):
    from eventide.operators import windows

    df = _readings(spark, 300, seed=17)
    src = str(tmp_path / "src")
    _land_in_slices(df, src, "seq", [(0, 400)])
    results = {}
    for kind in ("tumbling", "sliding"):
        out, cp = str(tmp_path / f"out-{kind}"), str(tmp_path / f"cp-{kind}")

        def start(kind=kind, out=out, cp=cp):
            s = jobs.parquet_stream(spark, src, READINGS)
            return jobs.start_append(stateful.count_windows_stream(s, kind), out, cp)

        jobs.run_to_end(start())
        if kind == "tumbling":
            _land_in_slices(df, src, "seq", [(400, 5000)])
        jobs.run_to_end(start())
        results[kind] = normalized([tuple(r) for r in spark.read.parquet(out).collect()])
    assert results["tumbling"] == normalized([tuple(r) for r in windows.count_tumbling(df).collect()])
    assert results["sliding"] == normalized([tuple(r) for r in windows.count_sliding(df).collect()])
    assert len(results["tumbling"]) > 5 and len(results["sliding"]) > 50
