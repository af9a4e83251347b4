"""Small hand-made inputs that pin ties, boundaries and carried fields of each operator."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.functions.columns import grade_route, split_keep_inner, temperature_band
from eventide.operators import alerts, edges, ingest, lookup, rolling, routing, text, windows

READINGS = "seq long, sensor_id string, ts long, temp double"


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(cols[0]).collect()]


def test_rolling_aggregates_pick_the_right_row(spark):
    data = [(1, "k", 10, 20.0), (2, "k", 12, 30.0), (3, "k", 11, 30.0), (4, "k", 14, 15.0), (5, "k", 9, 15.0)]
    df = spark.createDataFrame(data, READINGS)
    s = rolling.running_total(df, blocks=3)
    assert rows(s, "seq", "ts", "sum_temp") == [(1, 10, 20.0), (2, 10, 50.0), (3, 10, 80.0), (4, 10, 95.0), (5, 10, 110.0)]
    m = rolling.running_extreme(df, "max", blocks=2)
    assert [r[2] for r in rows(m, "seq", "ts", "max_temp")] == [20.0, 30.0, 30.0, 30.0, 30.0]
    mb = rolling.running_best_row(df, "max", "earliest", blocks=4)
    assert rows(mb, "out_seq", "ts", "temp") == [(1, 10, 20.0), (2, 12, 30.0), (3, 12, 30.0), (4, 12, 30.0), (5, 12, 30.0)]
    mn = rolling.running_extreme(df, "min", blocks=5)
    assert rows(mn, "seq", "ts", "min_temp") == [(1, 10, 20.0), (2, 10, 20.0), (3, 10, 20.0), (4, 10, 15.0), (5, 10, 15.0)]
    nb = rolling.running_best_row(df, "min", "latest", blocks=2)
    assert rows(nb, "out_seq", "ts", "temp") == [(1, 10, 20.0), (2, 10, 20.0), (3, 10, 20.0), (4, 14, 15.0), (5, 9, 15.0)]


def test_final_aggregates_equal_last_running_rows(spark):
    data = [(1, "k", 10, 20.0), (2, "k", 12, 30.0), (3, "k", 11, 30.0), (4, "k", 14, 15.0), (5, "k", 9, 15.0),
            (6, "k", 8, None), (7, "j", 1, float("nan"))]
    f = {r["sensor_id"]: r for r in rolling.final_aggregates(spark.createDataFrame(data, READINGS)).collect()}
    k = f["k"]
    assert (k.n_rows, k.first_ts, k.sum_temp, k.max_temp, k.min_temp, k.max_seq, k.min_seq) == (6, 10, 110.0, 30.0, 15.0, 2, 5)
    j = f["j"]
    assert (j.n_rows, j.sum_temp, j.max_temp, j.max_seq, j.min_seq) == (1, None, None, None, None)


def test_split_rules(spark):
    df = spark.createDataFrame([("a  b ",), (" a",), ("",), ("  ",), (None,)], "v string")
    got = [r[0] for r in df.select(split_keep_inner("v", " ")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], None]
    lines = spark.createDataFrame([(1, "u,a b a"), (2, "u,a,,"), (3, "u"), (4, "u,"), (5, "u, "), (6, "u,a,b")],
                                  "offset long, value string")
    assert rows(edges.friend_edges(lines), "offset", "position", "user", "friend") == [
        (1, 1, "u", "a"), (1, 2, "u", "b"), (1, 3, "u", "a"), (2, 1, "u", "a")]


def test_tokens_and_counts(spark):
    df = spark.createDataFrame([(1, "hello a"), (2, "hello b"), (3, "a  a "), (4, "   "), (5, "")],
                               "line_id long, value string")
    toks = text.tokenize(df, token="word")
    counts = {r["word"]: r["n"] for r in text.word_count(toks).collect()}
    assert counts == {"hello": 2, "a": 3, "b": 1, "": 2}
    run = rows(text.running_word_count(toks, blocks=3), "line_id", "position", "word", "n")
    assert sorted(run) == [(1, 1, "hello", 1), (1, 2, "a", 1), (2, 1, "hello", 2), (2, 2, "b", 1),
                           (3, 1, "a", 2), (3, 2, "", 1), (3, 3, "a", 3), (5, 1, "", 2)]


def test_bands_and_grades(spark):
    temps = spark.createDataFrame([(t,) for t in [40.0, 40.01, 79.99, 80.0, 99.99, float("nan"), 100.0, None]], "t double")
    assert [r[0] for r in temps.select(temperature_band("t")).collect()] == [
        "low", "normal", "normal", "high", "high", "high", "alarm", None]
    scores = spark.createDataFrame([(s,) for s in [0, 59, 60, 74, 75, 89, 90, 100, -1, 101, None]], "s int")
    assert [r[0] for r in scores.select(grade_route("s")).collect()] == [
        "fail", "fail", "pass", "pass", "good", "good", "excellent", "excellent", None, None, None]


def test_replicate_by_key(spark):
    df = spark.createDataFrame([(1, "mary"), (2, "bob"), (3, "eve")], "seq long, sensor_id string")
    assert rows(routing.replicate_by_key(df, {"mary": 1, "bob": 2}), "seq", "copy") == [(1, 1), (2, 1), (2, 2)]


def test_jump_alerts_and_ttl(spark):
    temps = [50.0, 55.0, 60.5, 54.0, float("nan"), 90.0]
    df = spark.createDataFrame([(i + 1, "k", i, t) for i, t in enumerate(temps)], READINGS)
    assert rows(alerts.jump_alerts(df, blocks=3), "seq", "prev_temp", "temp") == [(3, 55.0, 60.5), (4, 60.5, 54.0)]
    timed = spark.createDataFrame([(1, "k", 10.0, 0), (2, "k", 20.0, 9), (3, "k", 30.0, 19), (4, "k", 40.0, 20)],
                                  "seq long, sensor_id string, temp double, s long")
    timed = timed.withColumn("ingest_ts", F.timestamp_seconds("s"))
    assert rows(alerts.jump_alerts_ttl(timed, blocks=2), "seq", "prev_temp", "temp") == [(2, 10.0, 20.0), (4, 30.0, 40.0)]


def test_idle_alerts_and_band_transitions(spark):
    df = spark.createDataFrame([(1, "k", 0, 30.0), (2, "k", 30, 50.0), (3, "k", 100, None), (4, "k", 161, 45.0)],
                               "seq long, sensor_id string, s long, temp double")
    df = df.withColumn("ingest_ts", F.timestamp_seconds("s"))
    assert [r[0] for r in rows(alerts.idle_alerts(df, blocks=2), "seq")] == [2, 3, 4]
    assert rows(alerts.band_transitions(df, blocks=2), "seq", "prev_route", "route") == [(2, "low", "normal")]


def test_count_windows(spark):
    df = spark.createDataFrame([(i, "k", i, float(i)) for i in range(1, 14)], READINGS)
    t = windows.count_tumbling(df, blocks=3).collect()
    assert [(r["block"], r["sum_temp"]) for r in t] == [(0, 55.0)]
    s = rows(windows.count_sliding(df, blocks=3), "seq", "n_rows", "sum_temp")
    assert [r[2] for r in s] == [3.0, 10.0, 21.0, 36.0, 55.0, 75.0]
    assert [r[1] for r in s] == [2, 4, 6, 8, 10, 10]


def test_sessions_merge_an_exact_gap(spark):
    df = spark.createDataFrame([(1, "k", 0), (2, "k", 600), (3, "k", 1260)], "seq long, sensor_id string, s long")
    df = df.withColumn("t", F.timestamp_seconds("s"))
    s = windows.sessions(df, "sensor_id", "t", "seq", gap_minutes=10, blocks=2)
    starts = [r["session_start"] for r in s.orderBy("seq").collect()]
    assert starts[0] == starts[1] != starts[2]


def test_lateness_marks_and_window_min(spark):
    data = [(1, "k", 1, 30.0), (2, "k", 17, 50.0), (3, "k", 2, 20.0), (4, "k", 18, 60.0), (5, "k", 3, 10.0), (6, "k", 40, 70.0)]
    df = spark.createDataFrame(data, READINGS)
    late = rows(windows.late_rows(df, blocks=3), "seq", "mark")
    assert late == [(5, 18)]
    w = {r["window_start"].timestamp(): r for r in windows.event_time_window_min(df, blocks=3).collect()}
    assert (w[0].min_temp, w[0].n_rows, w[0].last_ts) == (20.0, 2, 2)
    assert (w[15].min_temp, w[15].n_rows) == (50.0, 2)


def test_lookups_respect_versions(spark):
    facts = spark.createDataFrame([(1, "100001A"), (3, "100001B"), (5, "100001C"), (6, "100")], "seq long, com_id string")
    dim = spark.createDataFrame([(2, "100001", "Oldtown"), (4, "100001", "Newtown")], "seq long, city_id string, city_name string")
    key = F.when(F.length("com_id") >= 6, F.substring("com_id", 1, 6))
    asof = rows(lookup.as_of_lookup(facts, key, dim, "city_id", "city_name", F.lit("not find")), "seq", "city_name")
    assert asof == [(1, "not find"), (3, "Oldtown"), (5, "Newtown"), (6, "not find")]
    snap = rows(lookup.snapshot_lookup(facts, key, dim, "city_id", "city_name", F.lit("not find")), "seq", "city_name")
    assert snap == [(1, "Newtown"), (3, "Newtown"), (5, "Newtown"), (6, "not find")]


def test_action_pairs_match_only_the_pattern_in_force(spark):
    acts = spark.createDataFrame([(1, "zs", "login"), (2, "ls", "login"), (4, "zs", "pay"), (5, "ls", "car"), (6, "ww", "login")],
                                 "seq long, user_id string, action string")
    acts = acts.withColumn("prev_action", F.lag("action").over(Window.partitionBy("user_id").orderBy("seq")))
    pats = spark.createDataFrame([(0, "login", "pay")], "seq long, action1 string, action2 string")
    m = lookup.match_pair_in_force(acts, pats, "prev_action", "action")
    assert rows(m, "seq", "user_id", "pattern_seq") == [(4, "zs", 0)]


def test_ingest_rules(spark):
    lines = ["s,1,2.5,extra", "s,1", "s,1,", "s,x,2.5", "s,1.5,2", "a,1,1e400", "a,1,inf", " b , 7 , 5.5 "]
    df = spark.createDataFrame(list(enumerate(lines)), "offset long, line string")
    got = {r["offset"]: (r["sensor_id"], r["ts"], r["temp"], r["reason"]) for r in ingest.parse_reading_lines(df).collect()}
    assert got[0] == ("s", 1, 2.5, None)
    assert [got[i][3] for i in (1, 2, 3, 4)] == ["short", "short", "bad_ts", "bad_ts"]
    assert got[5][2] == math.inf and got[5][3] is None
    assert got[6][3] == "bad_temp"
    assert got[7] == (" b ", 7, 5.5, None)


def test_replicate_by_rule_table(spark):
    from eventide.sources.literal import literal_table

    df = spark.createDataFrame([(1, "mary"), (2, "bob"), (3, "eve")], "seq long, sensor_id string")
    rules = literal_table(spark, [("mary", 1), ("bob", 2)], "sensor_id string, n int")
    assert rows(routing.replicate_by_rules(df, rules), "seq", "copy") == [(1, 1), (2, 1), (2, 2)]
