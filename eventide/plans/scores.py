"""Jobs over exam scores: filtering, best score so far, grade routing and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import rolling, routing, scan
from eventide.tables import read_table


def exam_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "exam_scores")


def filter_scores(spark: SparkSession, base_dir: str, class_id: str = "1", course: str = "math") -> DataFrame:
    """Scores of one class and course, compared exactly; the two tests are ANDed and reach the scan."""
    s = exam_scores(spark, base_dir)
    return s.filter(F.col("class_id") == class_id).filter(F.col("course") == course)


FILTER_SCORES_SQL = """
SELECT seq, class_id, course, name, score FROM exam_scores WHERE class_id = '1' AND course = 'math'
"""


def best_score_so_far(spark: SparkSession, base_dir: str, class_id: str = "1", course: str = "math") -> DataFrame:
    """For one class and course, after each score: the record of the best score so far (earliest on ties)."""
    kept = filter_scores(spark, base_dir, class_id, course)
    best = rolling.running_best_row(kept, "max", "earliest", keys=("class_id", "course"), value="score",
                                    fields=("name",))
    return best.select("out_seq", "best_seq", "class_id", "course", "name", "score")


BEST_SCORE_SO_FAR_SQL = """
WITH k AS (SELECT * FROM exam_scores WHERE class_id = '1' AND course = 'math' AND score IS NOT NULL),
b AS (SELECT seq AS out_seq, max({'v': score, 't': -seq}) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS best FROM k)
SELECT out_seq, k.seq AS best_seq, k.class_id, k.course, k.name, k.score FROM b JOIN k ON k.seq = -b.best.t
"""


def class_course_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class and course: the best score's record (earliest on ties) and the number of scores."""
    s = exam_scores(spark, base_dir).filter(F.col("score").isNotNull())
    best = F.max(F.struct(F.col("score").alias("v"), (-F.col("seq")).alias("t"), F.col("name").alias("n")))
    return s.groupBy("class_id", "course").agg(best.alias("_b"), F.count(F.lit(1)).alias("n_scores")).select(
        "class_id", "course", (-F.col("_b.t")).alias("best_seq"), F.col("_b.n").alias("name"),
        F.col("_b.v").alias("score"), "n_scores")


CLASS_COURSE_LEADERBOARD_SQL = """
SELECT class_id, course, -max({'v': score, 't': -seq}).t AS best_seq, arg_max(name, {'v': score, 't': -seq}) AS name,
  max(score) AS score, count(*) AS n_scores
FROM exam_scores WHERE score IS NOT NULL GROUP BY class_id, course
"""


def grade_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores in 0-100 with their grade route; null and out-of-range scores are dropped."""
    return routing.route_by_grade(exam_scores(spark, base_dir))


GRADE_CASE = """CASE WHEN score BETWEEN 90 AND 100 THEN 'excellent' WHEN score BETWEEN 75 AND 89 THEN 'good'
  WHEN score BETWEEN 60 AND 74 THEN 'pass' WHEN score BETWEEN 0 AND 59 THEN 'fail' END"""

GRADE_ROUTING_SQL = f"""
SELECT seq, class_id, course, name, score, {GRADE_CASE} AS route FROM exam_scores WHERE score BETWEEN 0 AND 100
"""


def grade_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed scores and distinct students per class, course and grade."""
    return grade_routing(spark, base_dir).groupBy("class_id", "course", "route").agg(
        F.count(F.lit(1)).alias("n_scores"), F.count_distinct("name").alias("n_students"))


GRADE_DISTRIBUTION_SQL = f"""
SELECT class_id, course, route, count(*) AS n_scores, count(DISTINCT name) AS n_students
FROM ({GRADE_ROUTING_SQL}) GROUP BY ALL
"""


def class_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The students of each class ranked by the mean of their best scores per course; equal means share a rank.

    Means are cut into ranges, so a class of any size is ranked by many tasks.
    """
    kept = exam_scores(spark, base_dir).where(F.col("score").between(0, 100))
    best = kept.groupBy("class_id", "name", "course").agg(F.max("score").alias("best"))
    students = best.groupBy("class_id", "name").agg(F.avg("best").alias("avg_score"), F.count("*").alias("n_courses"))
    behind = students.withColumn("_behind", -F.col("avg_score"))
    ranked = scan.prefix_scan(behind, ["class_id"], ["_behind"], [scan.running_rank("rank")], block_by=F.floor(F.col("_behind") * 1_000_000))
    return ranked.select("class_id", "name", F.col("rank").cast("int").alias("rank"), "avg_score", "n_courses")


CLASS_RANKING_SQL = """
WITH b AS (SELECT class_id, name, course, max(score) AS best FROM exam_scores WHERE score BETWEEN 0 AND 100 GROUP BY ALL),
s AS (SELECT class_id, name, avg(best) AS avg_score, count(*) AS n_courses FROM b GROUP BY ALL)
SELECT class_id, name, (rank() OVER (PARTITION BY class_id ORDER BY avg_score DESC))::INTEGER AS rank, avg_score, n_courses FROM s
"""
