"""Values and lines at the edge of what the operators take, with expected results written by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from eventide.functions.columns import split_keep_inner, valid_sum
from eventide.operators import ingest, rolling, udf, windows
from eventide.streaming import jobs

INF = math.inf


def readings(spark, temps):
    return spark.createDataFrame([(i, "s", i, t) for i, t in enumerate(temps, 1)], "seq long, sensor_id string, ts long, temp double")


def test_running_sum_keeps_small_and_infinite_values(spark):
    out = rolling.running_total(readings(spark, [1e-7, None, 1e13, math.nan, INF])).orderBy("seq").collect()
    assert [r.sum_temp for r in out] == [1e-7, 1e-7, 1e13 + 1e-7, 1e13 + 1e-7, INF]


def test_count_sliding_forgets_an_infinite_value_with_its_row(spark):
    out = windows.count_sliding(readings(spark, [INF, 1.0, 2.0, 3.0, 4.0, None]), n=3, slide=2).orderBy("seq").collect()
    assert [(r.row_no, r.n_rows, r.sum_temp) for r in out] == [(2, 2, INF), (4, 3, 6.0), (6, 3, 7.0)]


def test_count_sliding_reaches_over_stretches(spark, monkeypatch):
    monkeypatch.setattr(windows, "STRETCH_ROWS", 4)
    out = windows.count_sliding(readings(spark, [float(i) for i in range(1, 31)])).orderBy("seq").collect()
    assert [r.sum_temp for r in out] == [float(sum(range(max(1, i - 9), i + 1))) for i in range(2, 31, 2)]


def test_slide_that_does_not_divide_the_size(spark):
    rows = spark.createDataFrame([("s", dt.datetime(2024, 1, 1, 0, 0, 9), 1e13)], "k string, t timestamp, v double")
    out = windows.time_window(rows, F.col("t"), "10 seconds", "4 seconds", ["k"], {"v": valid_sum("v")}).collect()
    # Windows start at multiples of 4 s since the epoch; midnight is one.
    assert sorted((r.window_start.second, r.v) for r in out) == [(0, 1e13), (4, 1e13), (8, 1e13)]


@pytest.mark.parametrize(("field", "value"), [
    ("2.5", 2.5), (" -1e2 ", -100.0), ("-Infinity", -INF), ("1e400", INF), ("2.5\r", None), ("2.5\u0085", None),
    ("+NaN", None), ("-NaN", None), ("+Infinity", None), ("inf", None)])
def test_temperature_field(spark, field, value):
    line = spark.createDataFrame([(1, f"s,7,{field}")], "offset long, line string")
    row = ingest.parse_reading_lines(line).first()
    assert (row.temp, row.reason) == (value, None if value is not None else "bad_temp")


def test_fail_fast_stops_at_a_bad_line(spark):
    lines = spark.createDataFrame([(1, "s,7,1"), (2, "s,x,1")], "offset long, line string")
    with pytest.raises(PySparkException, match="bad_ts"):
        ingest.fail_fast(ingest.parse_reading_lines(lines)).collect()


def test_trailing_delimiter_before_a_line_end_stays(spark):
    row = spark.createDataFrame([("a b \r",)], "v string").select(split_keep_inner("v", " ").alias("x")).first()
    assert row.x == ["a", "b", "\r"]


@pytest.mark.parametrize("first", ["s,1,1", "bad"])
def test_ingest_of_only_good_or_only_bad_lines_goes_on(spark, tmp_path, first):
    typed, rejects = str(tmp_path / "typed"), str(tmp_path / "rejects")
    for lines in ([(1, first)], [(1, first), (2, "s,2,2"), (3, "bad")]):
        jobs.ingest_batch(spark, spark.createDataFrame(lines, "offset long, line string"), typed, rejects)
    counts = spark.read.parquet(typed).count(), spark.read.parquet(rejects).count()
    assert counts == ((2, 1) if first != "bad" else (1, 2))


def test_window_function_sees_rows_in_order(spark):
    rows = spark.range(400).select(
        F.col("id").alias("seq"), F.lit("s").alias("k"), F.timestamp_seconds(F.lit(1000)).alias("t")).orderBy(F.rand(3)).repartition(7)
    out = udf.window_apply(rows, ["k"], "t", 10, None, lambda k, w, r: [(int(r["seq"][0]), int(r["seq"][-1]))],
                           "first long, last long", order="seq").collect()
    assert [tuple(r) for r in out] == [(0, 399)]
