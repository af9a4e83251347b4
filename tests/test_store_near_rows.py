"""A store reads back only the rows that an update concerns."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.operators import rollups
from eventide.sources.stores import KeyedTableStore


def test_only_hours_that_are_touched_are_read_for_a_revision(spark, tmp_path):
    store = rollups.hourly_store(spark, str(tmp_path / "hours"))
    rows = spark.range(200).select(F.lit("s").alias("sensor_id"), (F.col("id") * 3600).alias("ts"), F.lit(1.0).alias("temp"), F.lit(1).alias("slice"))
    rollups.refresh_hours(store, rows)
    near = spark.createDataFrame([(7200,)], "ts long").select(F.struct(F.lit("s").alias("key"), F.timestamp_seconds("ts").alias("hour")).alias("id"))
    assert [r.hour for r in store.current(near).select(F.unix_seconds("id.hour").alias("hour")).collect()] == [7200]


def test_stored_hours_are_looked_up_in_the_files(spark, tmp_path):
    store = rollups.hourly_store(spark, str(tmp_path / "hours"))
    schema = "sensor_id string, ts long, temp double, slice int"
    rollups.refresh_hours(store, spark.createDataFrame([("s", 3600 * h, 1.0, 1) for h in range(40)], schema))
    near = spark.createDataFrame([(7200,)], "ts long").select(F.struct(F.lit("s").alias("key"), F.timestamp_seconds("ts").alias("hour")).alias("id"))
    plan = store.current(near)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(_place,7200)" in plan


def test_readings_without_sensor_or_time_and_old_hours_are_revised(spark, tmp_path, monkeypatch):
    schema = "sensor_id string, ts long, temp double, slice int"
    first = [(None, 0, 1.0, 1), ("s", None, 2.0, 1), *[("s", 3600 * h, 1.0, 1) for h in range(30)]]
    second = [(None, 5, 3.0, 2), ("s", None, 4.0, 2), ("s", 3600 * 29 + 1, 5.0, 2), ("s", 7, 7.0, 2)]
    found = []
    for most in (2000, 1):  # with few and with many hours for one update
        monkeypatch.setattr(KeyedTableStore, "MOST_PLACES", most)
        store = rollups.hourly_store(spark, str(tmp_path / f"hours-{most}"))
        for rows in (first, second, second):
            rollups.refresh_hours(store, spark.createDataFrame(rows, schema))
        found.append({(r.sensor_id, r.h): (r.n_rows, r.max_temp, r.n_slices) for r in rollups.hourly_figures(store).withColumn("h", F.unix_seconds("hour")).collect()})
    assert found[0] == found[1] and len(found[0]) == 32
    assert found[0]["s", 0] == (2, 7.0, 2) and found[0]["s", 3600 * 29] == (2, 5.0, 2) and found[0]["s", 3600] == (1, 1.0, 1)
    assert found[0][None, 0] == (2, 3.0, 2) and found[0]["s", None] == (2, 4.0, 2)
