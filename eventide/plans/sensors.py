"""Jobs over sensor readings: projections, routing, rolling aggregates, alerts, windows.

Every job takes ``(spark, base_dir)``, reads the ``readings`` table (or
``reading_lines``) from that folder and returns a DataFrame. The ``*_SQL``
constants state the same results in plain SQL over tables registered under
their names; tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import utc_day_of_seconds, valid_number, valid_sum
from eventide.operators import alerts, dedupe, incidents, ingest, joins, rolling, routing, scan, series, windows
from eventide.session import new_scratch_path
from eventide.sources.files import write_apart
from eventide.tables import read_table


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "readings")


# ---------------------------------------------------------------- projections

def reading_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event time from epoch seconds and the temperature in Fahrenheit."""
    r = readings(spark, base_dir)
    return r.select("seq", "sensor_id", F.timestamp_seconds("ts").alias("event_time"),
                    (F.col("temp") * 9 / 5 + 32).alias("temp_f"))


READING_PROJECTION_SQL = """
SELECT seq, sensor_id, to_timestamp(ts) AS event_time, temp * 9 / 5 + 32 AS temp_f FROM readings
"""


def replicate_by_id(spark: SparkSession, base_dir: str, once_id: str = "sensor_101",
                    twice_id: str = "sensor_7") -> DataFrame:
    """One copy of each row of ``once_id``, two of each row of ``twice_id``, none of the rest."""
    r = readings(spark, base_dir).select("seq", "sensor_id")
    out = routing.replicate_by_key(r, {once_id: 1, twice_id: 2})
    return out.select("seq", F.col("copy").cast("int"), "sensor_id")


REPLICATE_BY_ID_SQL = """
SELECT seq, c.copy::INTEGER AS copy, sensor_id
FROM readings r, (VALUES (1), (2)) c(copy)
WHERE (r.sensor_id = 'sensor_101' AND c.copy = 1) OR (r.sensor_id = 'sensor_7')
"""


# ---------------------------------------------------------------- routing

def temperature_band_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with a temperature, with its band: low, normal, high or alarm."""
    return routing.route_by_band(readings(spark, base_dir).drop("ingest_ts"))


BAND_CASE = """CASE WHEN (temp::VARCHAR = 'nan') THEN 'high' WHEN temp <= 40 THEN 'low' WHEN temp < 80 THEN 'normal'
  WHEN temp >= 100 THEN 'alarm' ELSE 'high' END"""

TEMPERATURE_BAND_ROUTING_SQL = f"""
SELECT seq, sensor_id, ts, temp, {BAND_CASE} AS route FROM readings WHERE temp IS NOT NULL
"""


def union_low_high(spark: SparkSession, base_dir: str) -> DataFrame:
    """The low and high bands as one output, duplicates kept."""
    return routing.select_routes(temperature_band_routing(spark, base_dir), ["low", "high"])


UNION_LOW_HIGH_SQL = f"""
SELECT * FROM ({TEMPERATURE_BAND_ROUTING_SQL}) WHERE route IN ('low', 'high')
"""


def merge_normal_alarm(spark: SparkSession, base_dir: str) -> DataFrame:
    """The normal and alarm bands reduced to one shape (seq, sensor id, temperature, band).

    One pass over the routed rows: the two bands are a filter on the route
    column, so the input is scanned once rather than once per band.
    """
    routed = temperature_band_routing(spark, base_dir)
    return routing.select_routes(routed, ["normal", "alarm"]).select("seq", "sensor_id", "temp", "route")


MERGE_NORMAL_ALARM_SQL = f"""
SELECT seq, sensor_id, temp, route FROM ({TEMPERATURE_BAND_ROUTING_SQL}) WHERE route IN ('normal', 'alarm')
"""


def hourly_band_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and distinct sensors per event-time hour and band."""
    routed = temperature_band_routing(spark, base_dir)
    hour = F.timestamp_seconds(F.floor(F.col("ts") / 3600) * 3600)
    return routed.groupBy(hour.alias("hour"), "route").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("sensor_id").alias("n_sensors"))


HOURLY_BAND_COUNTS_SQL = f"""
SELECT to_timestamp((ts // 3600) * 3600) AS hour, route, count(*) AS n_rows, count(DISTINCT sensor_id) AS n_sensors
FROM ({TEMPERATURE_BAND_ROUTING_SQL}) GROUP BY ALL
"""


# ---------------------------------------------------------------- rolling aggregates

def running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and row: temperature sum so far; ts of the sensor's first row."""
    return rolling.running_total(readings(spark, base_dir))


VALID = "CASE WHEN NOT (temp::VARCHAR = 'nan') THEN temp END"
W_RUN = "OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

RUNNING_SUM_SQL = f"""
SELECT seq, sensor_id, first(ts) {W_RUN} AS ts, (sum({VALID}) {W_RUN})::DOUBLE AS sum_temp FROM readings
"""


def running_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and row: highest temperature so far; ts of the sensor's first row."""
    return rolling.running_extreme(readings(spark, base_dir), "max")


RUNNING_MAX_SQL = f"""
SELECT seq, sensor_id, first(ts) {W_RUN} AS ts, max({VALID}) {W_RUN} AS max_temp FROM readings
"""


def running_max_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and valid row: the earliest row holding the highest temperature so far."""
    return rolling.running_best_row(readings(spark, base_dir), "max", "earliest")


RUNNING_MAX_BY_SQL = """
WITH k AS (SELECT * FROM readings WHERE temp IS NOT NULL AND NOT (temp::VARCHAR = 'nan')),
b AS (SELECT seq AS out_seq, sensor_id,
  max({'v': temp, 't': -seq}) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM k)
SELECT out_seq, b.sensor_id, k.seq AS best_seq, k.ts, k.temp FROM b JOIN k ON k.seq = -b.best.t
"""


def running_min_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and valid row: the latest row holding the lowest temperature so far."""
    return rolling.running_best_row(readings(spark, base_dir), "min", "latest")


RUNNING_MIN_BY_SQL = """
WITH k AS (SELECT * FROM readings WHERE temp IS NOT NULL AND NOT (temp::VARCHAR = 'nan')),
b AS (SELECT seq AS out_seq, sensor_id,
  min({'v': temp, 't': -seq}) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM k)
SELECT out_seq, b.sensor_id, k.seq AS best_seq, k.ts, k.temp FROM b JOIN k ON k.seq = -b.best.t
"""


def final_sensor_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per sensor with the final value of each rolling aggregate."""
    agg = rolling.final_aggregates(readings(spark, base_dir))
    return agg.select("sensor_id", "n_rows", "first_ts", "sum_temp", "max_temp", "min_temp", "max_seq", "min_seq")


FINAL_SENSOR_AGGREGATES_SQL = f"""
SELECT sensor_id, count(*) AS n_rows, arg_min(ts, seq) AS first_ts,
  sum({VALID})::DOUBLE AS sum_temp, max({VALID}) AS max_temp, min({VALID}) AS min_temp,
  -max(CASE WHEN NOT (temp::VARCHAR = 'nan') THEN {{'v': temp, 't': -seq}} END).t AS max_seq,
  -min(CASE WHEN NOT (temp::VARCHAR = 'nan') THEN {{'v': temp, 't': -seq}} END).t AS min_seq
FROM readings GROUP BY sensor_id
"""


# ---------------------------------------------------------------- alerts

def temperature_jump_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings more than 5 degrees away from the sensor's previous reading."""
    return alerts.jump_alerts(readings(spark, base_dir))


JUMPS_SQL = """
WITH p AS (SELECT seq, sensor_id, ts, temp, lag(temp) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev_temp,
  row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS rn FROM readings)
SELECT seq, sensor_id, prev_temp, temp, ts FROM p
WHERE rn > 1 AND prev_temp IS NOT NULL AND temp IS NOT NULL AND NOT (prev_temp::VARCHAR = 'nan') AND NOT (temp::VARCHAR = 'nan')
  AND abs(temp - prev_temp) > 5
"""

TEMPERATURE_JUMP_ALERTS_SQL = f"SELECT seq, sensor_id, prev_temp, temp FROM ({JUMPS_SQL})"


def jump_alerts_ttl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jump alerts whose memory of the previous reading expires after 10 s of arrival time."""
    return alerts.jump_alerts_ttl(readings(spark, base_dir))


JUMP_ALERTS_TTL_SQL = """
WITH p AS (SELECT seq, sensor_id, temp, ingest_ts, lag(temp) OVER w AS prev_temp, lag(ingest_ts) OVER w AS prev_ingest
  FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY seq))
SELECT seq, sensor_id, prev_temp, temp FROM p
WHERE prev_ingest IS NOT NULL AND ingest_ts < prev_ingest + INTERVAL 10 SECOND
  AND prev_temp IS NOT NULL AND temp IS NOT NULL AND NOT (prev_temp::VARCHAR = 'nan') AND NOT (temp::VARCHAR = 'nan')
  AND abs(temp - prev_temp) > 5
"""


def daily_jump_alert_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jump alerts per sensor and UTC day: count, upward count and the largest jump."""
    r = readings(spark, base_dir)
    a = alerts.jump_alerts(r, keep=("ts",))
    return a.groupBy("sensor_id", utc_day_of_seconds("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.count(F.when(F.col("temp") > F.col("prev_temp"), 1)).alias("n_up"),
        F.max(F.abs(F.col("temp") - F.col("prev_temp"))).alias("max_jump"),
    )


DAILY_JUMP_ALERT_COUNTS_SQL = f"""
SELECT sensor_id, to_timestamp(ts)::DATE AS day, count(*) AS n_alerts, count(*) FILTER (WHERE temp > prev_temp) AS n_up,
  max(abs(temp - prev_temp)) AS max_jump FROM ({JUMPS_SQL}) GROUP BY ALL
"""


def band_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose band differs from the sensor's previous reading's band."""
    return alerts.band_transitions(readings(spark, base_dir))


BAND_TRANSITIONS_SQL = f"""
WITH b AS (SELECT seq, sensor_id, temp, {BAND_CASE} AS route FROM readings WHERE temp IS NOT NULL),
p AS (SELECT *, lag(route) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev_route FROM b)
SELECT seq, sensor_id, prev_route, route, temp FROM p WHERE prev_route IS NOT NULL AND prev_route <> route
"""


def idle_sensor_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings after which the sensor sent nothing for more than 60 s of arrival time."""
    out = alerts.idle_alerts(readings(spark, base_dir))
    return out.select("seq", "sensor_id", "last_ingest_ts", "alert_at")


IDLE_SENSOR_ALERTS_SQL = """
WITH n AS (SELECT seq, sensor_id, ingest_ts, lead(ingest_ts) OVER (PARTITION BY sensor_id ORDER BY seq) AS next_ts,
  lead(seq) OVER (PARTITION BY sensor_id ORDER BY seq) AS next_seq FROM readings)
SELECT seq, sensor_id, ingest_ts AS last_ingest_ts, ingest_ts + INTERVAL 60 SECOND AS alert_at FROM n
WHERE next_seq IS NULL OR next_ts > ingest_ts + INTERVAL 60 SECOND
"""


# ---------------------------------------------------------------- dedupe and joins

def dedupe_resent_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resent readings removed: the first arrival of each (sensor, ts, temp), with the copy count."""
    out = dedupe.first_of_copies(readings(spark, base_dir), ["sensor_id", "ts", "temp"])
    return out.select("seq", "sensor_id", "ts", "temp", "ingest_ts", "n_copies")


DEDUPE_RESENT_READINGS_SQL = """
SELECT min(seq) AS seq, sensor_id, ts, temp, arg_min(ingest_ts, seq) AS ingest_ts, count(*) AS n_copies
FROM readings GROUP BY sensor_id, ts, temp
"""


def reading_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of one sensor's readings whose event times lie 1 to 10 s apart (right after left)."""
    r = readings(spark, base_dir).select("seq", "sensor_id", "ts", "temp")
    out = joins.interval_join(r, r, "sensor_id", "ts", 1, 10,
                              {"seq": "left_seq", "temp": "left_temp"}, {"seq": "right_seq", "temp": "right_temp"})
    return out.select("left_seq", "right_seq", "sensor_id", "left_temp", "right_temp", F.col("gap").alias("gap_s"))


READING_INTERVAL_JOIN_SQL = """
SELECT l.seq AS left_seq, r.seq AS right_seq, l.sensor_id, l.temp AS left_temp, r.temp AS right_temp, r.ts - l.ts AS gap_s
FROM readings l JOIN readings r ON l.sensor_id = r.sensor_id AND r.ts BETWEEN l.ts + 1 AND l.ts + 10
"""


# ---------------------------------------------------------------- windows

def sensor_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and UTC day: readings, valid readings, min, max and mean temperature."""
    r = readings(spark, base_dir)
    v = valid_number("temp")
    return r.groupBy("sensor_id", utc_day_of_seconds("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("n_valid"), F.min(v).alias("min_temp"),
        F.max(v).alias("max_temp"), (valid_sum("temp") / F.count(v)).alias("avg_temp"))


SENSOR_DAILY_STATS_SQL = f"""
SELECT sensor_id, to_timestamp(ts)::DATE AS day, count(*) AS n_rows, count({VALID}) AS n_valid,
  min({VALID}) AS min_temp, max({VALID}) AS max_temp,
  sum({VALID})::DOUBLE / count({VALID}) AS avg_temp
FROM readings GROUP BY ALL
"""


def late_row_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings a 15 s event-time window with 3 s delay drops as late, with the mark they met."""
    out = windows.late_rows(readings(spark, base_dir))
    return out.select("seq", "sensor_id", "ts", "window_end", "mark", "lag_s")


MARKS_SQL = """
SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark,
  (ts // 15) * 15 + 15 AS window_end FROM readings
"""

LATE_ROW_REPORT_SQL = f"""
SELECT seq, sensor_id, ts, window_end, mark, mark - ts AS lag_s FROM ({MARKS_SQL}) WHERE window_end <= mark - 3
"""


def event_time_window_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and 15 s event-time window: minimum temperature of the rows not late, last arrival's ts."""
    return windows.event_time_window_min(readings(spark, base_dir), stamp="last")


def _window_min_sql(delay: int, stamp: str) -> str:
    pick = "arg_max" if stamp == "last" else "arg_min"
    return f"""
SELECT sensor_id, to_timestamp((ts // 15) * 15) AS window_start, to_timestamp((ts // 15) * 15 + 15) AS window_end,
  min({VALID}) AS min_temp, {pick}(ts, seq) AS {stamp}_ts, count(*) AS n_rows
FROM ({MARKS_SQL}) WHERE mark IS NULL OR window_end > mark - {delay} GROUP BY sensor_id, ts // 15
"""


EVENT_TIME_WINDOW_MIN_SQL = _window_min_sql(3, "last")


def tumbling_min_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """As event_time_window_min, with the first kept arrival's ts."""
    return windows.event_time_window_min(readings(spark, base_dir), stamp="first")


TUMBLING_MIN_FIRST_SQL = _window_min_sql(3, "first")


def ordered_time_window_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 s minimum assuming ordered time: no delay, any row behind the latest time in a closed window is dropped."""
    return windows.event_time_window_min(readings(spark, base_dir), delay_s=0, stamp="last")


ORDERED_TIME_WINDOW_MIN_SQL = _window_min_sql(0, "last")


def unkeyed_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per one-minute event-time window over all sensors: rows, distinct sensors, temperature range."""
    r = readings(spark, base_dir)
    v = valid_number("temp")
    return windows.time_window(r, F.timestamp_seconds("ts"), "1 minute", None, [], {
        "n_rows": F.count(F.lit(1)), "n_sensors": F.count_distinct("sensor_id"),
        "min_temp": F.min(v), "max_temp": F.max(v)})


UNKEYED_WINDOW_SQL = f"""
SELECT to_timestamp((ts // 60) * 60) AS window_start, to_timestamp((ts // 60) * 60 + 60) AS window_end,
  count(*) AS n_rows, count(DISTINCT sensor_id) AS n_sensors, min({VALID}) AS min_temp, max({VALID}) AS max_temp
FROM readings GROUP BY ts // 60
"""


def tumbling_ingest_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and 10 s tumbling window of arrival time: temperature sum and rows."""
    r = readings(spark, base_dir)
    return windows.time_window(r, F.col("ingest_ts"), "10 seconds", None, ["sensor_id"], {
        "sum_temp": valid_sum("temp"), "n_rows": F.count(F.lit(1))})


US = "epoch_us(ingest_ts)"

TUMBLING_INGEST_TIME_SQL = f"""
SELECT sensor_id, make_timestamp(({US} // 10000000) * 10000000) AS window_start,
  make_timestamp(({US} // 10000000) * 10000000 + 10000000) AS window_end,
  sum({VALID})::DOUBLE AS sum_temp, count(*) AS n_rows
FROM readings GROUP BY sensor_id, {US} // 10000000
"""


def _sliding(r: DataFrame, aggs: dict) -> DataFrame:
    return windows.sliding_window(r, F.col("ingest_ts"), "10 seconds", "2 seconds", ["sensor_id"], aggs)


SLIDES_SQL = f"""
SELECT r.*, (({US} // 2000000) - k.k) * 2000000 AS ws FROM readings r, (VALUES (0), (1), (2), (3), (4)) k(k)
"""


def _sliding_sql(select: str) -> str:
    return f"""
SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, {select}
FROM ({SLIDES_SQL}) GROUP BY sensor_id, ws
"""


def processing_time_sliding_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, 10 s windows of arrival time every 2 s: temperature sum and rows."""
    return _sliding(readings(spark, base_dir), {"sum_temp": valid_sum("temp"), "n_rows": F.count(F.lit(1))})


PROCESSING_TIME_SLIDING_SUM_SQL = _sliding_sql(f"sum({VALID})::DOUBLE AS sum_temp, count(*) AS n_rows")


def window_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, sliding 10 s / 2 s windows of arrival time: highest temperature, first arrival's ts."""
    v = valid_number("temp")
    return _sliding(readings(spark, base_dir), {"max_temp": F.max(v), "first_ts": F.min_by("ts", "seq")})


WINDOW_MAX_SQL = _sliding_sql(f"max({VALID}) AS max_temp, arg_min(ts, seq) AS first_ts")


def window_sum_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, sliding 10 s / 2 s windows of arrival time: temperature sum, last arrival's ts."""
    return _sliding(readings(spark, base_dir), {"sum_temp": valid_sum("temp"), "last_ts": F.max_by("ts", "seq")})


WINDOW_SUM_LAST_SQL = _sliding_sql(f"sum({VALID})::DOUBLE AS sum_temp, arg_max(ts, seq) AS last_ts")


def session_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, sessions of arrival time closed by 30 idle minutes: bounds, rows and temperature sum."""
    r = readings(spark, base_dir)
    s = windows.sessions(r, "sensor_id", "ingest_ts", "seq", 30)
    return s.groupBy("sensor_id", F.col("session_start").alias("window_start")).agg(
        (F.max("ingest_ts") + F.expr("INTERVAL 30 MINUTES")).alias("window_end"),
        F.count(F.lit(1)).alias("n_rows"), valid_sum("temp").alias("sum_temp"))


SESSION_WINDOWS_SQL = f"""
WITH g AS (SELECT *, CASE WHEN lag(ingest_ts) OVER w IS NULL OR ingest_ts > lag(ingest_ts) OVER w + INTERVAL 30 MINUTE
  THEN 1 ELSE 0 END AS new FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY ingest_ts, seq)),
s AS (SELECT *, sum(new) OVER (PARTITION BY sensor_id ORDER BY ingest_ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT sensor_id, min(ingest_ts) AS window_start, max(ingest_ts) + INTERVAL 30 MINUTE AS window_end, count(*) AS n_rows,
  sum({VALID})::DOUBLE AS sum_temp FROM s GROUP BY sensor_id, sid
"""


def count_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, every full block of ten consecutive readings: first/last seq and temperature sum."""
    return windows.count_tumbling(readings(spark, base_dir))


COUNT_TUMBLING_SQL = f"""
WITH n AS (SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1) // 10 AS block FROM readings)
SELECT sensor_id, block, min(seq) AS first_seq, max(seq) AS last_seq, sum({VALID})::DOUBLE AS sum_temp
FROM n GROUP BY sensor_id, block HAVING count(*) = 10
"""


def count_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, at every second reading: rows and temperature sum of the last ten at most."""
    return windows.count_sliding(readings(spark, base_dir))


COUNT_SLIDING_SQL = f"""
WITH n AS (SELECT seq, sensor_id, row_number() OVER w AS row_no,
  count(*) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS n_rows,
  (sum({VALID}) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))::DOUBLE AS sum_temp
  FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY seq))
SELECT seq, sensor_id, row_no, n_rows, sum_temp FROM n WHERE row_no % 2 = 0
"""


# ---------------------------------------------------------------- reading lines

def reading_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.distinct_offsets(read_table(spark, base_dir, "reading_lines"))


def typed_reading_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings of the raw lines that parse, one per distinct offset."""
    return ingest.accepted_readings(ingest.parse_reading_lines(reading_lines(spark, base_dir)))


def reading_line_ingest(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The typed table of the raw lines that parse; one pass writes it and the rejects table, both under ``folder``."""
    parsed = ingest.parse_reading_lines(reading_lines(spark, base_dir))
    good, _ = write_apart(parsed, F.col("reason").isNull(), folder or new_scratch_path(spark, "reading-lines"))
    return good.select("offset", "sensor_id", "ts", "temp")


def reading_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantined lines of ``reading_line_ingest`` with their reason."""
    return ingest.rejected_lines(ingest.parse_reading_lines(reading_lines(spark, base_dir)))


PARSED_LINES_SQL = r"""
WITH d AS (SELECT DISTINCT "offset", line FROM reading_lines),
f AS (SELECT "offset", line, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
  ELSE string_split(rtrim(line, ','), ',') END AS f FROM d),
t AS (SELECT "offset", line, f, len(f) AS n, f[1] AS sensor_id, trim(f[2], ' ') AS ts_txt, trim(f[3], ' ') AS temp_txt FROM f),
p AS (SELECT *, CASE WHEN regexp_full_match(ts_txt, '[+-]?[0-9]+') THEN TRY_CAST(ts_txt AS BIGINT) END AS ts,
  regexp_full_match(temp_txt, 'NaN|-?Infinity|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AS temp_ok FROM t)
SELECT "offset", line, sensor_id, ts,
  CASE WHEN temp_ok THEN coalesce(TRY_CAST(temp_txt AS DOUBLE),
    CASE WHEN temp_txt LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) END AS temp,
  CASE WHEN n < 3 THEN 'short' WHEN ts IS NULL THEN 'bad_ts' WHEN NOT temp_ok THEN 'bad_temp' END AS reason
FROM p
"""

READING_LINE_INGEST_SQL = f"""
SELECT "offset", sensor_id, ts, temp FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
"""


def ingest_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected raw lines counted per reason, with their offset range."""
    return ingest.reject_summary(ingest.parse_reading_lines(reading_lines(spark, base_dir)))


INGEST_REJECT_SUMMARY_SQL = f"""
SELECT reason, count(*) AS n_lines, min("offset") AS min_offset, max("offset") AS max_offset
FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL GROUP BY reason
"""


def running_min_from_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and accepted line, in offset order: lowest temperature so far, first row's ts."""
    typed = typed_reading_lines(spark, base_dir)
    # Blocks measured on the raw lines, so the parse and dedupe need not run once more.
    ids = read_table(spark, base_dir, "reading_lines").select(F.substring_index("line", ",", 1).alias("sensor_id"), "offset")
    return rolling.running_extreme(typed, "min", order="offset", layout=scan.measure(ids, ["sensor_id"], F.col("offset")))


RUNNING_MIN_FROM_LINES_SQL = f"""
SELECT "offset", sensor_id,
  first(ts) OVER (PARTITION BY sensor_id ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts,
  min({VALID}) OVER (PARTITION BY sensor_id ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temp
FROM ({READING_LINE_INGEST_SQL})
"""


READING_LINE_REJECTS_SQL = f"""
SELECT "offset", line, reason FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL
"""


def late_rows_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: readings the 15 s / 3 s event-time window drops as late, and the largest lag."""
    late = windows.late_rows(readings(spark, base_dir))
    return late.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_late"), F.max("lag_s").alias("max_lag_s"))


LATE_ROWS_PER_SENSOR_SQL = f"""
SELECT sensor_id, count(*) AS n_late, max(lag_s) AS max_lag_s FROM ({LATE_ROW_REPORT_SQL}) GROUP BY sensor_id
"""


def overheating_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's spells of 80 degrees or more: start, end, readings, peak and what cleared them."""
    return incidents.incidents(readings(spark, base_dir))


OVERHEATING_INCIDENTS_SQL = """
WITH k AS (SELECT * FROM readings WHERE temp IS NOT NULL AND temp::VARCHAR <> 'nan'),
c AS (SELECT *, count(*) FILTER (WHERE temp < 80) OVER (PARTITION BY sensor_id ORDER BY seq) AS cooled,
  lead(seq) OVER (PARTITION BY sensor_id ORDER BY seq) AS next_seq FROM k)
SELECT sensor_id, min(seq) AS start_seq, max(seq) AS end_seq, arg_min(ts, seq) AS start_ts, arg_max(ts, seq) AS end_ts,
  count(*) AS n_readings, count(*) FILTER (WHERE temp >= 100) AS n_alarm, max(temp) AS max_temp,
  max({'s': seq, 'n': next_seq}).n AS cleared_seq FROM c WHERE temp >= 80 GROUP BY sensor_id, cooled
"""


def temperature_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings far outside their sensor's usual range, judged by exact medians."""
    return series.outliers(readings(spark, base_dir))


FINITE_SQL = "SELECT * FROM readings WHERE temp IS NOT NULL AND temp::VARCHAR NOT IN ('nan', 'inf', '-inf')"

TEMPERATURE_OUTLIERS_SQL = f"""
WITH k AS ({FINITE_SQL}),
m AS (SELECT sensor_id, median(temp) AS median_temp FROM k GROUP BY sensor_id),
d AS (SELECT k.seq, k.sensor_id, k.temp, m.median_temp, abs(temp - median_temp) AS apart FROM k JOIN m USING (sensor_id)),
s AS (SELECT sensor_id, median(apart) AS spread FROM d GROUP BY sensor_id)
SELECT seq, sensor_id, temp, median_temp, spread FROM d JOIN s USING (sensor_id) WHERE 0.6745 * apart > 3.5 * spread
"""


def sensor_hourly_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's temperature at every full hour, on a straight line between the readings around it."""
    return series.regular_grid(readings(spark, base_dir)).withColumnRenamed("at", "hour")


SENSOR_HOURLY_GRID_SQL = f"""
WITH n AS (SELECT *, lead({{'ts': ts, 'temp': temp}}) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS later FROM ({FINITE_SQL})),
h AS (SELECT *, unnest(range((ceil(ts / 3600.0))::BIGINT * 3600, coalesce(later.ts, ts + 1), 3600)) AS moment FROM n)
SELECT sensor_id, to_timestamp(moment) AS hour, CASE WHEN moment = ts THEN temp ELSE temp + (later.temp - temp) * ((moment - ts) / (later.ts - ts)) END AS temp,
  CASE WHEN moment = ts THEN 0 ELSE later.ts - ts END AS gap_s FROM h
"""
