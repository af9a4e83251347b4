"""Jobs over HTTP requests labelled by a changing first-octet rule table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import written_time
from eventide.operators import lookup
from eventide.session import new_scratch_path
from eventide.sources.files import write_apart
from eventide.tables import read_table


def first_octet(ip: Column) -> Column:
    """Text before the first dot (all of it when there is none), untrimmed."""
    return F.substring_index(ip, ".", 1)


def default_label(octet: Column) -> Column:
    """Built-in labels for octets the rule table has not (yet) labelled."""
    return (F.when(octet == "192", F.lit("internal"))
            .when(octet.isin("76", "78"), F.lit("group"))
            .otherwise(F.lit("external")))


def request_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request labelled by the rule in force for its first octet when it arrived."""
    req = read_table(spark, base_dir, "http_requests")
    rules = read_table(spark, base_dir, "request_types")
    octet = first_octet(F.col("device_ip"))
    out = lookup.as_of_lookup(req, octet, rules, "req_num", "req_type", default_label(octet), out="label")
    return out.select("seq", "device_ip", "http_address", "label")


REQUEST_CLASSIFICATION_SQL = """
WITH r AS (SELECT *, CASE WHEN strpos(device_ip, '.') > 0 THEN substr(device_ip, 1, strpos(device_ip, '.') - 1)
  ELSE device_ip END AS octet FROM http_requests)
SELECT seq, device_ip, http_address,
  coalesce((SELECT arg_max(t.req_type, t.seq) FROM request_types t WHERE t.req_num = r.octet AND t.seq < r.seq),
    CASE WHEN octet = '192' THEN 'internal' WHEN octet IN ('76', '78') THEN 'group' ELSE 'external' END) AS label
FROM r
"""


def request_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, distinct devices and requests without address per label."""
    c = request_classification(spark, base_dir)
    return c.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_distinct("device_ip").alias("n_devices"),
        F.count(F.when(F.col("http_address").isNull(), 1)).alias("n_no_address"))


REQUEST_LABEL_COUNTS_SQL = f"""
SELECT label, count(*) AS n_requests, count(DISTINCT device_ip) AS n_devices,
  count(*) FILTER (WHERE http_address IS NULL) AS n_no_address
FROM ({REQUEST_CLASSIFICATION_SQL}) GROUP BY label
"""


def site_requests(spark: SparkSession, base_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Requests with their ``site`` and ``hour``, and those set aside because either can't be read; both written under ``folder``."""
    site = F.lower(F.regexp_extract("http_address", r"(?s)^.*?://([^/?#]*)", 1))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(written_time("datetime")) / 3600) * 3600)
    parsed = read_table(spark, base_dir, "http_requests").withColumn("site", site).withColumn("hour", hour)
    return write_apart(parsed, (F.col("site") != "") & F.col("hour").isNotNull(), folder)


def site_traffic_hourly(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Requests and distinct devices per web site and UTC hour; unreadable requests go to a rejects table in ``folder``."""
    good, _ = site_requests(spark, base_dir, folder or new_scratch_path(spark, "site-requests"))
    return good.groupBy("site", "hour").agg(F.count("*").alias("n_requests"), F.count_distinct("device_ip").alias("n_devices"))


SITE_TRAFFIC_HOURLY_SQL = r"""
WITH p AS (SELECT device_ip, lower(regexp_extract(http_address, '^.*?://([^/?#]*)', 1, 's')) AS site,
  CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN date_trunc('hour', try_cast(replace(datetime, 'T', ' ') AS TIMESTAMP)) END AS hour FROM http_requests)
SELECT site, hour AT TIME ZONE 'UTC' AS hour, count(*) AS n_requests, count(DISTINCT device_ip) AS n_devices
FROM p WHERE site <> '' AND hour IS NOT NULL GROUP BY ALL
"""
