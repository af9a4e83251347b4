"""Jobs that run user-supplied functions: a per-key fold and a per-window function."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from eventide.operators import udf
from eventide.tables import read_table


def jump_alert_step(threshold: float = 5.0):
    """A user fold in the style of a rich flat-map: remember the last temperature, alert on jumps."""
    def step(state, row):
        prev = state
        temp = row["temp"]
        out = []
        ok = prev is not None and temp is not None and not math.isnan(prev) and not math.isnan(temp)
        if ok and abs(temp - prev) > threshold:
            out.append((row["seq"], row["sensor_id"], prev, temp))
        return (float("nan") if temp is None else temp), out
    return step


def keyed_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """The jump alert written as a user fold over each sensor's readings in arrival order."""
    r = read_table(spark, base_dir, "readings").select("seq", "sensor_id", "temp")
    return udf.keyed_fold(r, "sensor_id", "seq", jump_alert_step(), lambda: None,
                          "seq long, sensor_id string, prev_temp double, temp double")


def window_summary(keys: tuple, bounds: tuple, rows: dict, at: np.ndarray) -> list[np.ndarray]:
    """A function of many windows: their keys, bounds and a summary of all rows of each."""
    temps = rows["temp"].astype("float64")
    valid = ~np.isnan(temps)
    sums = np.where(np.logical_or.reduceat(valid, at), np.add.reduceat(np.where(valid, temps, 0.0), at), np.nan)
    return [keys[0], *bounds, np.diff(np.append(at, len(temps))), sums, np.minimum.reduceat(rows["seq"], at), np.maximum.reduceat(rows["seq"], at)]


def window_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user function over every sensor's 10 s windows of arrival time sliding every 2 s."""
    r = read_table(spark, base_dir, "readings").select("seq", "sensor_id", "temp", "ingest_ts")
    return udf.window_apply(r, ["sensor_id"], "ingest_ts", 10, 2, window_summary,
                            "sensor_id string, window_start timestamp, window_end timestamp, n_rows long, "
                            "sum_temp double, first_seq long, last_seq long", order="seq", many=True)
