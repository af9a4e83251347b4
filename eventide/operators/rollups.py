"""A stored table of hourly figures that is revised as slices of readings arrive.

A slice is first reduced to one row per key and hour. Only the stored rows of
those hours are read, added to and written again. Each hour remembers the last
slice that it counted, so a slice that comes again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import valid_number
from eventide.sources.stores import KeyedTableStore

FIGURES = ["n_rows", "n_valid", "least", "greatest", "total", "n_slices"]


def hourly_store(spark: SparkSession, folder: str) -> KeyedTableStore:
    """The store of hourly figures, one row per ``id``, a struct of key and hour; an hour's rows share a bucket."""
    return KeyedTableStore(spark, folder, "id", "last_slice", FIGURES, bucket_by="id.hour", place=F.unix_seconds("id.hour"))


def refresh_hours(store: KeyedTableStore, readings: DataFrame, key: str = "sensor_id", ts: str = "ts", value: str = "temp", part: str = "slice") -> None:
    """Count ``readings`` in; ``part`` numbers their slices, which must come in rising order, though any may come again."""
    hour = F.timestamp_seconds(F.floor(F.col(ts) / 3600) * 3600)
    number = valid_number(value)
    slices = readings.groupBy(F.struct(F.col(key).alias("key"), hour.alias("hour")).alias("id"), F.col(part).alias("part")).agg(
        F.count("*").alias("n_rows"), F.count(number).alias("n_valid"), F.min(number).alias("least"), F.max(number).alias("greatest"), F.sum(number).alias("total"))
    slices = slices.persist()
    try:
        stored = store.current(slices)
        if stored is None:
            known = slices.withColumn("was", F.lit(None).cast("struct<last_slice:int,n_rows:long,n_valid:long,least:double,greatest:double,total:double,n_slices:long>"))
        else:
            known = slices.join(stored.select("id", F.struct("last_slice", *FIGURES).alias("was")), "id", "left")
        new = known.where(F.col("was").isNull() | (F.col("part") > F.col("was.last_slice"))).groupBy("id").agg(
            F.first("was").alias("was"), F.max("part").alias("last_slice"), F.count("*").alias("n_slices"), F.sum("n_rows").alias("n_rows"),
            F.sum("n_valid").alias("n_valid"), F.min("least").alias("least"), F.max("greatest").alias("greatest"), F.sum("total").alias("total"))
        added = [(F.col(c) + F.coalesce(F.col(f"was.{c}"), F.lit(0))).alias(c) for c in ("n_rows", "n_valid", "n_slices")]
        total = F.coalesce(F.col("total") + F.col("was.total"), "total", "was.total")
        store.upsert(new.select("id", "last_slice", *added, F.least("least", "was.least").alias("least"),
                                F.greatest("greatest", "was.greatest").alias("greatest"), total.alias("total")))
    finally:
        slices.unpersist()


def hourly_figures(store: KeyedTableStore, key: str = "sensor_id", value: str = "temp") -> DataFrame:
    """The stored table: key, hour, row counts, least, greatest and mean value, last slice and number of slices."""
    return store.read(with_order=True).select(
        F.col("id.key").alias(key), "id.hour", "n_rows", "n_valid", F.col("least").alias(f"min_{value}"), F.col("greatest").alias(f"max_{value}"),
        F.try_divide("total", "n_valid").alias(f"avg_{value}"), "last_slice", F.col("n_slices").cast("int").alias("n_slices"))
