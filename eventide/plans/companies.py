"""Jobs over company records enriched from a changing city-code dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import has_referee, written_date
from eventide.operators import dedupe, lookup
from eventide.session import new_scratch_path, written
from eventide.sources.files import write_apart
from eventide.sources.stores import KeyedTableStore
from eventide.tables import read_table

MISS = "not find"


def city_prefix(com_id: Column, length: int = 6) -> Column:
    """The city code in a company id: its first six characters; null when the id is shorter."""
    return F.when(F.length(com_id) >= length, F.substring(com_id, 1, length))


def enriched_columns(looked_up: DataFrame) -> DataFrame:
    """The output shape of an enriched company: seq, name, owner, city name and the referee flag."""
    return looked_up.select("seq", "com_name", "owner", "city_name", has_referee("referee").alias("has_referee"))


def prefix_lookup_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every company with the current (final) name of the city its id names."""
    c = read_table(spark, base_dir, "companies")
    cities = read_table(spark, base_dir, "city_codes")
    out = lookup.snapshot_lookup(c, city_prefix(F.col("com_id")), cities, "city_id", "city_name", F.lit(MISS))
    return enriched_columns(out)


PREFIX_LOOKUP_SNAPSHOT_SQL = """
WITH d AS (SELECT city_id, arg_max(city_name, seq) AS city_name FROM city_codes GROUP BY city_id)
SELECT c.seq, c.com_name, c.owner, coalesce(d.city_name, 'not find') AS city_name,
  CASE WHEN c.referee IS NOT NULL AND c.referee <> '' THEN 1 ELSE 0 END::INTEGER AS has_referee
FROM companies c LEFT JOIN d ON length(c.com_id) >= 6 AND substr(c.com_id, 1, 6) = d.city_id
"""


def company_city_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every company with the city name in force when it arrived; never revised by later city rows."""
    c = read_table(spark, base_dir, "companies")
    cities = read_table(spark, base_dir, "city_codes")
    out = lookup.as_of_lookup(c, city_prefix(F.col("com_id")), cities, "city_id", "city_name", F.lit(MISS))
    return enriched_columns(out)


COMPANY_CITY_ENRICHMENT_SQL = """
SELECT c.seq, c.com_name, c.owner,
  coalesce((SELECT arg_max(d.city_name, d.seq) FROM city_codes d
            WHERE length(c.com_id) >= 6 AND d.city_id = substr(c.com_id, 1, 6) AND d.seq < c.seq), 'not find') AS city_name,
  CASE WHEN c.referee IS NOT NULL AND c.referee <> '' THEN 1 ELSE 0 END::INTEGER AS has_referee
FROM companies c
"""


def city_company_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched companies per city name as of arrival, and how many have a referee."""
    e = company_city_enrichment(spark, base_dir)
    return e.groupBy("city_name").agg(F.count(F.lit(1)).alias("n_companies"),
                                      F.sum("has_referee").cast("long").alias("n_referee"))


CITY_COMPANY_COUNTS_SQL = f"""
SELECT city_name, count(*) AS n_companies, sum(has_referee)::BIGINT AS n_referee
FROM ({COMPANY_CITY_ENRICHMENT_SQL}) GROUP BY city_name
"""


def city_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current city dimension: latest name, last arrival and number of versions per city."""
    cities = read_table(spark, base_dir, "city_codes")
    return lookup.latest_versions(cities, "city_id", "seq", "city_name").select(
        "city_id", "city_name", "last_seq", "n_versions")


CITY_SNAPSHOT_SQL = """
SELECT city_id, arg_max(city_name, seq) AS city_name, max(seq) AS last_seq, count(*) AS n_versions
FROM city_codes GROUP BY city_id
"""


def dedupe_resent_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resent company records removed: the first arrival of each identical record, with the copy count."""
    c = read_table(spark, base_dir, "companies")
    same = ["com_name", "owner", "com_id", "tel", "referee", "start_time"]
    return dedupe.first_of_copies(c, same).select("seq", *same, "n_copies")


DEDUPE_RESENT_COMPANIES_SQL = """
SELECT min(seq) AS seq, com_name, owner, com_id, tel, referee, start_time, count(*) AS n_copies
FROM companies GROUP BY com_name, owner, com_id, tel, referee, start_time
"""


def store_enriched(spark: SparkSession, base_dir: str, folder: str) -> KeyedTableStore:
    """Write every company's city name, as known when it arrived, to a keyed store that can be corrected later."""
    c = read_table(spark, base_dir, "companies").select("seq", "com_id")
    named = lookup.as_of_lookup(c, city_prefix(F.col("com_id")), read_table(spark, base_dir, "city_codes"), "city_id", "city_name", F.lit(MISS))
    store = KeyedTableStore(spark, folder, "seq", "revision", ["com_id", "city_name"])
    store.upsert(named.withColumn("revision", F.lit(0)))
    return store


def correct_city_names(store: KeyedTableStore, cities: DataFrame) -> DataFrame:
    """Bring the stored names up to date with the city table; returns the rows corrected, with both names.

    Only the buckets of corrected rows are written. A second call finds nothing, until cities change again.
    """
    stored = store.read(with_order=True).withColumnRenamed("city_name", "written_name")
    named = lookup.snapshot_lookup(stored, city_prefix(F.col("com_id")), cities, "city_id", "city_name", F.lit(MISS), out="current_name")
    outdated = written(named.where(F.col("written_name") != F.col("current_name")), "city-corrections")
    if not outdated.isEmpty():
        store.upsert(outdated.select("seq", (F.col("revision") + 1).alias("revision"), "com_id", F.col("current_name").alias("city_name")))
    return outdated.select("seq", "com_id", "written_name", "current_name")


def city_name_corrections(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Stored companies whose city name has changed since they were written; they are corrected in the store."""
    store = store_enriched(spark, base_dir, folder or new_scratch_path(spark, "enriched"))
    return correct_city_names(store, read_table(spark, base_dir, "city_codes"))


CITY_NAME_CORRECTIONS_SQL = f"""
SELECT w.seq, c.com_id, w.city_name AS written_name, n.city_name AS current_name
FROM ({COMPANY_CITY_ENRICHMENT_SQL}) w JOIN ({PREFIX_LOOKUP_SNAPSHOT_SQL}) n USING (seq) JOIN companies c USING (seq)
WHERE w.city_name <> n.city_name
"""


def company_register(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """One row per company from all its records: latest names, last readable start date, current city.

    Records whose id is no longer than a city code go to a rejects table under ``folder``.
    """
    records, _ = write_apart(read_table(spark, base_dir, "companies"), F.length("com_id") > 6, folder or new_scratch_path(spark, "register"))
    start = written_date("start_time")
    latest = records.groupBy("com_id").agg(
        F.max_by(F.struct("com_name", "owner", "tel"), "seq").alias("r"),
        F.max_by(start, F.when(start.isNotNull(), F.col("seq"))).alias("start_date"), F.count("*").alias("n_records"))
    named = lookup.snapshot_lookup(latest, city_prefix(F.col("com_id")), read_table(spark, base_dir, "city_codes"), "city_id", "city_name", F.lit(MISS))
    return named.select("com_id", "r.com_name", "r.owner", "r.tel", "start_date", "city_name", "n_records")


COMPANY_REGISTER_SQL = r"""
WITH c AS (SELECT *, CASE WHEN regexp_full_match(start_time, '[0-9]{4}(-[0-9]{1,2}-[0-9]{1,2}|/[0-9]{1,2}/[0-9]{1,2}|[0-9]{4})')
    AND start_time NOT LIKE '0000%' THEN try_cast(CASE WHEN length(start_time) = 8 AND regexp_full_match(start_time, '[0-9]+')
    THEN start_time[1:4] || '-' || start_time[5:6] || '-' || start_time[7:8] ELSE replace(start_time, '/', '-') END AS DATE) END AS day
  FROM companies WHERE length(com_id) > 6),
d AS (SELECT city_id, arg_max(city_name, seq) AS city_name FROM city_codes GROUP BY city_id),
r AS (SELECT com_id, max({'s': seq, 'v': com_name}).v AS com_name, max({'s': seq, 'v': owner}).v AS owner, max({'s': seq, 'v': tel}).v AS tel,
  max({'s': seq, 'v': day}) FILTER (WHERE day IS NOT NULL).v AS start_date, count(*) AS n_records FROM c GROUP BY com_id)
SELECT com_id, com_name, owner, tel, start_date, coalesce(city_name, 'not find') AS city_name, n_records
FROM r LEFT JOIN d ON substr(com_id, 1, 6) = city_id
"""
