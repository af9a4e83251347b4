"""Jobs that write results out: labelled result folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans import scores
from eventide.session import new_scratch_path


def write_labelled(df: DataFrame, path: str, label: str = "label") -> None:
    """Write rows under one folder per label (``label=<value>``)."""
    df.write.mode("overwrite").partitionBy(label).parquet(path)


def read_labelled(spark: SparkSession, path: str, columns: list[str], label: str = "label") -> DataFrame:
    """Read every label folder back, the label restored from the folder name."""
    return spark.read.parquet(path).select(*columns, F.col(label).cast("string").alias(label))


def labelled_output(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Routed exam scores written as labelled result sets, one folder per grade, and read back."""
    routed = scores.grade_routing(spark, base_dir).withColumnRenamed("route", "label")
    out = path or new_scratch_path(spark, "labelled")
    write_labelled(routed, out)
    return read_labelled(spark, out, ["seq", "class_id", "course", "name", "score"])


LABELLED_OUTPUT_SQL = f"SELECT seq, class_id, course, name, score, route AS label FROM ({scores.GRADE_ROUTING_SQL})"
