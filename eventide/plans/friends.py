"""Jobs over friend-list lines read as a topic: decoding, edges and degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import edges
from eventide.sources import topic
from eventide.tables import read_table


def friend_records(spark: SparkSession, base_dir: str, start: str = "earliest") -> DataFrame:
    """The friend-list topic's records as (offset, value), redeliveries removed."""
    return topic.decode_records(read_table(spark, base_dir, "friend_lines"), start)


def topic_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic read from the earliest position: one text value per distinct offset."""
    return friend_records(spark, base_dir, "earliest")


def topic_decode_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic read from the latest position: only later records, so none on a finished topic."""
    return friend_records(spark, base_dir, "latest")


TOPIC_DECODE_SQL = 'SELECT DISTINCT "offset", value FROM friend_lines'


def friend_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """One user-friend edge per listed friend of every distinct line."""
    return edges.friend_edges(friend_records(spark, base_dir))


FRIEND_EDGES_SQL = r"""
WITH d AS (SELECT DISTINCT "offset", value FROM friend_lines),
f AS (SELECT "offset", CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
  ELSE string_split(rtrim(value, ','), ',') END AS f FROM d),
t AS (SELECT "offset", f[1] AS "user", CASE WHEN f[2] = '' THEN [''] WHEN rtrim(f[2], ' ') = '' THEN []::VARCHAR[]
  ELSE string_split(rtrim(f[2], ' '), ' ') END AS fr FROM f WHERE len(f) = 2)
SELECT "offset", u.i::INTEGER AS position, "user", fr[u.i] AS friend FROM t, unnest(range(1, len(fr) + 1)) u(i)
"""


def friend_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: edges, distinct non-empty friends and distinct lines."""
    return edges.friend_degree(friend_edges(spark, base_dir))


FRIEND_DEGREE_SQL = f"""
SELECT "user", count(*) AS n_edges, count(DISTINCT CASE WHEN friend <> '' THEN friend END) AS n_friends,
  count(DISTINCT "offset") AS n_lines FROM ({FRIEND_EDGES_SQL}) GROUP BY "user"
"""


def friend_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten people per user whom they don't list, but most of their friends do."""
    return edges.friend_suggestions(friend_edges(spark, base_dir))


FRIEND_SUGGESTIONS_SQL = f"""
WITH e AS (SELECT DISTINCT "user" AS u, friend AS f FROM ({FRIEND_EDGES_SQL}) WHERE friend <> ''),
c AS (SELECT a.u, b.f AS candidate, count(*) AS n_common FROM e a JOIN e b ON a.f = b.u WHERE b.f <> a.u GROUP BY ALL),
r AS (SELECT c.*, row_number() OVER (PARTITION BY c.u ORDER BY n_common DESC, candidate) AS rank
  FROM c ANTI JOIN e ON e.u = c.u AND e.f = c.candidate)
SELECT u AS "user", rank::INTEGER AS rank, candidate, n_common FROM r WHERE rank <= 10
"""


def friend_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's influence: high if listed by many people who are influential themselves and list few others."""
    return edges.influence(friend_edges(spark, base_dir))
