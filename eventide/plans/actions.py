"""Jobs over user actions: action-pattern matching against a changing pattern, and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import utc_day_of_timestamp
from eventide.operators import funnel, lookup, reminders, scan, windows
from eventide.session import written
from eventide.tables import read_table


def _with_previous_action(actions: DataFrame) -> DataFrame:
    prev = F.struct(F.col("action").alias("a"))
    res = scan.prefix_scan(actions, ["user_id"], ["seq"], [scan.previous_value("_prev", prev)])
    return res.withColumn("prev_action", F.col("_prev.a")).drop("_prev")


def _matches(spark: SparkSession, base_dir: str) -> DataFrame:
    actions = read_table(spark, base_dir, "user_actions")
    patterns = read_table(spark, base_dir, "action_patterns")
    return lookup.match_pair_in_force(_with_previous_action(actions), patterns, "prev_action", "action")


def action_pattern_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """User actions whose previous and current action equal the pattern in force at their arrival."""
    return _matches(spark, base_dir).select("seq", "user_id", "prev_action", "action", "pattern_seq")


MATCHES_SQL = """
WITH a AS (SELECT *, lag(action) OVER (PARTITION BY user_id ORDER BY seq) AS prev_action FROM user_actions),
p AS (SELECT seq AS pattern_seq, action1, action2, lead(seq) OVER (ORDER BY seq) AS valid_to FROM action_patterns)
SELECT a.seq, a.user_id, a.prev_action, a.action, p.pattern_seq, a.ts, p.action1, p.action2 FROM a JOIN p
  ON a.prev_action = p.action1 AND a.action = p.action2 AND p.pattern_seq < a.seq AND (p.valid_to IS NULL OR a.seq < p.valid_to)
"""

ACTION_PATTERN_MATCH_SQL = f"SELECT seq, user_id, prev_action, action, pattern_seq FROM ({MATCHES_SQL})"


def pattern_match_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pattern matches per pattern and UTC day, with distinct users."""
    m = _matches(spark, base_dir)
    return m.groupBy("pattern_seq", utc_day_of_timestamp("ts").alias("day")).agg(
        F.first("prev_action").alias("action1"), F.first("action").alias("action2"),
        F.count(F.lit(1)).alias("n_matches"), F.count_distinct("user_id").alias("n_users"))


PATTERN_MATCH_DAILY_SQL = f"""
SELECT pattern_seq, (ts AT TIME ZONE 'UTC')::DATE AS day, any_value(action1) AS action1, any_value(action2) AS action2,
  count(*) AS n_matches, count(DISTINCT user_id) AS n_users FROM ({MATCHES_SQL}) GROUP BY ALL
"""


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, sessions of event time closed by 30 idle minutes, with action and payment counts."""
    a = read_table(spark, base_dir, "user_actions")
    s = windows.sessions(a, "user_id", "ts", "seq", 30)
    return s.groupBy("user_id", "session_start").agg(
        (F.max("ts") + F.expr("INTERVAL 30 MINUTES")).alias("session_end"),
        F.count(F.lit(1)).alias("n_actions"),
        F.count(F.when(F.col("action") == "pay", 1)).alias("n_pay"))


USER_SESSIONS_SQL = """
WITH g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts > lag(ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
  FROM user_actions WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS n_actions,
  count(*) FILTER (WHERE action = 'pay') AS n_pay FROM s GROUP BY user_id, sid
"""


def purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each user first logged in, then viewed, then filled the cart, then paid."""
    return funnel.step_times(read_table(spark, base_dir, "user_actions"), "user_id", ["ts", "seq"], "action", ["login", "view", "cart", "pay"])


PURCHASE_FUNNEL_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM user_actions),
l AS (SELECT user_id, min({'t': ts, 's': seq}) AS at FROM user_actions WHERE action = 'login' GROUP BY user_id),
v AS (SELECT a.user_id, min({'t': ts, 's': seq}) AS at FROM user_actions a JOIN l ON a.user_id = l.user_id
  AND action = 'view' AND {'t': ts, 's': seq} > l.at GROUP BY a.user_id),
c AS (SELECT a.user_id, min({'t': ts, 's': seq}) AS at FROM user_actions a JOIN v ON a.user_id = v.user_id
  AND action = 'cart' AND {'t': ts, 's': seq} > v.at GROUP BY a.user_id),
p AS (SELECT a.user_id, min({'t': ts, 's': seq}) AS at FROM user_actions a JOIN c ON a.user_id = c.user_id
  AND action = 'pay' AND {'t': ts, 's': seq} > c.at GROUP BY a.user_id)
SELECT u.user_id, l.at.t AS login_ts, v.at.t AS view_ts, c.at.t AS cart_ts, p.at.t AS pay_ts
FROM u LEFT JOIN l USING (user_id) LEFT JOIN v USING (user_id) LEFT JOIN c USING (user_id) LEFT JOIN p USING (user_id)
"""


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many are active on each later day up to the table's last."""
    days = read_table(spark, base_dir, "user_actions").select("user_id", utc_day_of_timestamp("ts").alias("day"))
    users = days.groupBy("user_id").agg(F.collect_set("day").alias("days")).withColumn("first_day", F.array_min("days"))
    active = users.select("first_day", F.explode("days").alias("day")).groupBy("first_day", F.date_diff("day", "first_day").alias("day_no")).agg(
        F.count("*").alias("n_active"))
    last = days.agg(F.max("day")).first()[0]
    cohorts = users.groupBy("first_day").agg(F.count("*").alias("cohort_size")).withColumn(
        "day_no", F.explode(F.sequence(F.lit(0), F.date_diff(F.lit(last).cast("date"), "first_day"))))
    n_active = F.coalesce("n_active", F.lit(0))
    return cohorts.join(active, ["first_day", "day_no"], "left").select(
        "first_day", "day_no", "cohort_size", n_active.alias("n_active"), (n_active / F.col("cohort_size")).alias("share"))


USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, (ts AT TIME ZONE 'UTC')::DATE AS day FROM user_actions),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id),
c AS (SELECT first_day, count(*) AS cohort_size, unnest(range(0, (SELECT max(day) FROM d) - first_day + 1)) AS day_no FROM f GROUP BY first_day),
a AS (SELECT first_day, day - first_day AS day_no, count(*) AS n FROM d JOIN f USING (user_id) GROUP BY ALL)
SELECT first_day, day_no::INTEGER AS day_no, cohort_size, coalesce(n, 0) AS n_active, coalesce(n, 0) / cohort_size AS share
FROM c LEFT JOIN a USING (first_day, day_no)
"""


def peak_concurrent_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour, the users active at its start, the most at any one moment, and the first moment with that many.

    Starts and ends of sessions count up and down along one line of time, which a scan adds up in blocks.
    They are written out once, as the scan reads them several times.
    """
    sessions = user_sessions(spark, base_dir).select("session_start", "session_end")
    hour_us = 3_600_000_000
    changes = sessions.select(F.explode(F.array(
        F.struct(F.unix_micros("session_start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.unix_micros("session_end").alias("at"), F.lit(-1).alias("change")))).alias("c")).select("c.*")
    moments = written(changes.groupBy("at").agg(F.sum("change").alias("change")), "moments")
    begun = written(moments.groupBy(F.floor(F.col("at") / hour_us).alias("h")).agg(F.min("at").alias("at")), "first-moments")
    hours = begun.select(F.explode(F.sequence(F.min("h"), F.max("h"))).alias("h")).select((F.col("h") * hour_us).alias("at"), F.lit(0).alias("change"))
    quiet = hours.join(begun, "at", "left_anti")
    active = scan.prefix_scan(moments.unionByName(quiet), [], ["at"], [scan.running_sum("active", F.col("change"))])
    start = F.floor(F.col("at") / hour_us) * hour_us
    peak = F.max(F.struct("active", (-F.col("at")).alias("earlier")))
    return active.groupBy(start.alias("hour")).agg(F.max(F.when(F.col("at") == start, F.col("active"))).alias("active_at_start"), peak.alias("peak")).select(
        F.timestamp_micros("hour").alias("hour"), "active_at_start", F.col("peak.active").alias("peak_users"),
        F.timestamp_micros(-F.col("peak.earlier")).alias("peak_at"))


PEAK_CONCURRENT_USERS_SQL = f"""
WITH s AS ({USER_SESSIONS_SQL}),
h AS (SELECT unnest(generate_series(date_trunc('hour', min(session_start)), date_trunc('hour', max(session_end)), INTERVAL 1 HOUR)) AS hour FROM s),
m AS (SELECT session_start AS moment FROM s UNION SELECT session_end FROM s UNION SELECT hour FROM h),
a AS (SELECT moment, (SELECT count(*) FROM s WHERE session_start <= moment AND moment < session_end) AS n FROM m)
SELECT hour, max(n) FILTER (WHERE moment = hour) AS active_at_start, max(n) AS peak_users, arg_max(moment, {{'n': n, 'e': -epoch_us(moment)}}) AS peak_at
FROM a JOIN h ON date_trunc('hour', moment) = hour GROUP BY hour
"""


#: Minutes after which the user of a filled cart is reminded.
CART_MINUTES = 30


def cart_reminders(overdue: DataFrame) -> DataFrame:
    """Overdue carts as reminders: the cart's row and time, and the row at which its time was up."""
    return overdue.select("seq", "user_id", F.col("ts").alias("cart_ts"), F.col("due").alias("reminder_seq"))


def abandoned_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carts that their users neither paid nor filled again within 30 minutes."""
    actions = read_table(spark, base_dir, "user_actions")
    return cart_reminders(reminders.overdue(reminders.waits(actions, "user_id", "seq", "ts", F.col("action") == "cart", F.col("action") == "pay", CART_MINUTES)))


ABANDONED_CARTS_SQL = """
WITH a AS (SELECT seq, max(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS clock FROM user_actions),
s AS (SELECT seq, user_id, ts, action, lead(seq) OVER (PARTITION BY user_id ORDER BY seq) AS settled FROM user_actions WHERE action IN ('pay', 'cart')),
c AS (SELECT s.*, (SELECT min(a.seq) FROM a WHERE a.seq > s.seq AND a.clock > s.ts + INTERVAL 30 MINUTE) AS due FROM s WHERE action = 'cart')
SELECT seq, user_id, ts AS cart_ts, due AS reminder_seq FROM c WHERE due IS NOT NULL AND (settled IS NULL OR settled >= due)
"""
