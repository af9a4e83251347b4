"""Properties: scans equal a plain fold whatever the blocks and partitions; plans stay native."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from eventide.operators import scan
from eventide.plans import friends, sensors, sinks, user_functions, words
from tests.compare import assert_same, normalized


def _fold(rows):
    """Plain fold: per key in seq order, sum so far, count, previous value, best (max, earliest)."""
    out, state = {}, {}
    for seq, k, v in sorted(rows, key=lambda r: r[0]):
        s = state.setdefault(k, {"sum": None, "n": 0, "prev": "none", "best": None})
        if v is not None:
            s["sum"] = round((s["sum"] or 0) + v, 6)
        s["n"] += 1
        prev, s["prev"] = s["prev"], v
        if v is not None and (s["best"] is None or v > s["best"][0]):
            s["best"] = (v, seq)
        out[seq] = (s["sum"], s["n"], prev, None if s["best"] is None else s["best"][1])
    return out


@pytest.mark.parametrize("seed,blocks,parts,n_small", [(1, 1, 1, 3), (2, 3, 4, 3), (3, 17, 8, 3), (4, 64, 3, 3),
                                                       (5, 16, 4, 60)])
def test_prefix_scan_equals_a_fold(spark, seed, blocks, parts, n_small):
    # With many small keys only the hot key is cut into blocks; the result must not change.
    rnd = random.Random(seed)
    keys = ["hot"] * (2 * n_small) + [f"k{i}" for i in range(n_small)]
    rows = [(rnd.randrange(0, 10_000) * 1000 + i, rnd.choice(keys), rnd.choice([None, round(rnd.uniform(-5, 5), 2)]))
            for i in range(500)]
    df = spark.createDataFrame(rows, "seq long, k string, v double").repartition(parts)
    out = scan.prefix_scan(df, ["k"], ["seq"], [
        scan.running_sum("s", F.col("v").cast("decimal(38,6)")),
        scan.running_count("n"),
        scan.previous_value("p", F.struct(F.col("v").alias("v"))),
        scan.running_max("b", F.when(F.col("v").isNotNull(), F.struct(F.col("v").alias("v"), (-F.col("seq")).alias("t")))),
    ], blocks=blocks)
    want = _fold(rows)
    for r in out.collect():
        s, n, prev, best = want[r["seq"]]
        assert (None if r["s"] is None else float(r["s"])) == s
        assert r["n"] == n
        assert (r["p"] is None and prev == "none") or (r["p"] is not None and r["p"]["v"] == (None if prev == "none" else prev))
        assert (r["b"] is None and best is None) or (-r["b"]["t"] == best)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    base = normalized([tuple(r) for r in sensors.running_sum(spark, small_dir).collect()])
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        again = normalized([tuple(r) for r in sensors.running_sum(spark, small_dir).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert base == again


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_native_jobs_run_no_python(spark, small_dir):
    for job in (sensors.running_sum, sensors.temperature_jump_alerts, sensors.event_time_window_min,
                sensors.count_sliding, sensors.reading_line_ingest):
        plan = _plan(job(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    from eventide.plans import scores

    plan = _plan(scores.filter_scores(spark, small_dir))
    assert "PushedFilters: [IsNotNull(class_id), IsNotNull(course), EqualTo(class_id,1), EqualTo(course,math)]" in plan
    proj = _plan(sensors.running_max(spark, small_dir))
    assert "ReadSchema: struct<seq:bigint,sensor_id:string,ts:bigint,temp:double>" in proj


def test_no_window_over_all_fact_rows_in_one_partition(spark, small_dir):
    # Windows partitioned only by a key would put a hot key in one task; the
    # scans partition by (key, block) and window over block summaries only.
    for job in (sensors.late_row_report, sensors.running_sum, words.running_word_count):
        windows = [line for line in _plan(job(spark, small_dir)).splitlines() if "Window [" in line]
        assert windows and all("_blk" in w for w in windows), job.__name__


def test_user_fold_equals_the_batch_alerts(spark, small_dir):
    a = normalized([tuple(r) for r in user_functions.keyed_fold(spark, small_dir).collect()])
    b = normalized([tuple(r) for r in sensors.temperature_jump_alerts(spark, small_dir).collect()])
    assert a == b


def test_window_function_equals_the_sliding_sums(spark, small_dir):
    w = user_functions.window_apply(spark, small_dir)
    got = {(r["sensor_id"], r["window_start"]): (r["n_rows"], r["sum_temp"]) for r in w.collect()}
    want = {(r["sensor_id"], r["window_start"]): (r["n_rows"], r["sum_temp"])
            for r in sensors.processing_time_sliding_sum(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    for k, (n, s) in want.items():
        assert got[k][0] == n
        assert (s is None and got[k][1] is None) or math.isclose(got[k][1], s, rel_tol=1e-9, abs_tol=1e-9)


def test_labelled_output_reads_back(spark, small_dir, tmp_path):
    df = sinks.labelled_output(spark, small_dir, str(tmp_path / "labelled"))
    assert_same(df, small_dir, sinks.LABELLED_OUTPUT_SQL)
    assert sorted(p.name for p in (tmp_path / "labelled").iterdir() if p.name.startswith("label=")) == [
        "label=excellent", "label=fail", "label=good", "label=pass"]


def test_topic_from_latest_is_empty_on_a_finished_topic(spark, small_dir):
    assert friends.topic_decode_latest(spark, small_dir).count() == 0
    assert friends.topic_decode(spark, small_dir).count() > 0


def test_results_do_not_depend_on_the_session_time_zone(spark, small_dir):
    from eventide.plans import actions
    from eventide.streaming import jobs

    cases = [
        (sensors.sensor_daily_stats, sensors.SENSOR_DAILY_STATS_SQL),
        (sensors.daily_jump_alert_counts, sensors.DAILY_JUMP_ALERT_COUNTS_SQL),
        (sensors.hourly_band_counts, sensors.HOURLY_BAND_COUNTS_SQL),
        (sensors.tumbling_ingest_time, sensors.TUMBLING_INGEST_TIME_SQL),
        (sensors.session_windows, sensors.SESSION_WINDOWS_SQL),
        (actions.pattern_match_daily, actions.PATTERN_MATCH_DAILY_SQL),
        (actions.user_sessions, actions.USER_SESSIONS_SQL),
    ]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for job, sql in cases:
            assert_same(job(spark, small_dir), small_dir, sql)
        rendered = jobs.render_readings(spark.read.parquet(f"{small_dir}/readings.parquet")).collect()
        assert {r["bucket"] for r in rendered if r["seq"] == 373760} == {"2024-03-10--02"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_scan_summary_grows_with_blocks_not_keys(spark):
    # One key holds half the rows, 3,000 keys hold one each.
    df = spark.range(6000).select(F.col("id").alias("seq"), F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("k"))
    layout = scan.measure(df, ["k"], F.col("seq"), 16)
    assert [row[0] for row in layout.hot] == ["hot"]
    cut = scan.with_blocks(df, ["k"], F.col("seq"), layout).where(F.col(scan.BLOCK).isNotNull())
    assert 1 < cut.select("k", scan.BLOCK).distinct().count() <= 32
    even = scan.measure(df.where("seq % 2 = 1"), ["k"], F.col("seq"), 16)
    assert even.hot == []
    assert scan.measure(df.limit(0), ["k"], F.col("seq"), 16).hot == scan.measure(df.limit(0), [], F.col("seq"), 16).hot == []


def test_scan_reads_its_input_twice_at_most(spark, small_dir):
    plan = sensors.running_sum(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= 2


@pytest.mark.parametrize("keys", [["k"], []])
def test_blocks_stay_alike_in_size_beside_outliers(spark, keys):
    n = 20_000
    far = F.when(F.col("id") == 0, -(2**60)).when(F.col("id") == n - 1, 2**60).otherwise(F.col("id"))
    df = spark.range(n).select(far.alias("seq"), F.when(F.col("id") % 4 < 3, "hot").otherwise(F.col("id").cast("string")).alias("k"))
    layout = scan.measure(df, keys, F.col("seq"), 16)
    sizes = [r["count"] for r in scan.with_blocks(df, keys, F.col("seq"), layout).where("_blk is not null").groupBy("_blk").count().collect()]
    assert len(sizes) >= 12 and max(sizes) < 3 * sum(sizes) / len(sizes)
    found = scan.prefix_scan(df, keys, ["seq"], [scan.running_count("n")], blocks=16).groupBy(*keys).agg(
        F.max("n").alias("last"), F.count_distinct("n").alias("all"), F.count("*").alias("rows"))
    assert found.where("last != rows or all != rows").count() == 0


def test_ranks_with_ties_across_blocks(spark):
    df = spark.range(3000).select((F.col("id") % 40).alias("v"), F.lit("a").alias("k"))
    ranked = scan.prefix_scan(df, ["k"], ["v"], [scan.running_rank("r")], blocks=16).distinct().collect()
    assert sorted((r["v"], r["r"]) for r in ranked) == [(v, 75 * v + 1) for v in range(40)]


def test_a_long_run_of_spaces_splits_in_linear_time(spark):
    import time

    from eventide.functions.columns import split_keep_inner

    df = spark.createDataFrame([("a" + " " * 1_000_000 + "b  ",)], "t string")
    start = time.perf_counter()
    assert df.select(F.size(split_keep_inner("t", " "))).first()[0] == 1_000_001
    assert time.perf_counter() - start < 20


def test_steps_between_equal_infinities_are_silent(spark):
    from eventide.operators import alerts

    inf, nan = math.inf, math.nan
    temps = [1.0, inf, inf, -inf, -inf, 3.0, nan, 9.0, None, 1.0, 6.0, 12.0]
    df = spark.createDataFrame([(i, "s", t) for i, t in enumerate(temps)], "seq long, sensor_id string, temp double")
    assert sorted(r["seq"] for r in alerts.jump_alerts(df).collect()) == [1, 3, 5, 11]
