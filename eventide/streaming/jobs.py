"""Checkpointed streaming jobs: sources, windowed aggregates, ingest, lookups and sinks.

Every ``start_*`` function takes a streaming DataFrame and paths, starts the
query with a checkpoint and returns the ``StreamingQuery``. With the default
``available_now=True`` trigger a query processes what has landed and stops,
which makes it an incremental batch job; stopping and starting it again with
the same checkpoint resumes after the last committed micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.columns import java_double_text, utc_hour_bucket, valid_number
from eventide.operators import ingest
from eventide.sources.stores import path_exists

READINGS_SCHEMA = "seq long, sensor_id string, ts long, temp double, ingest_ts timestamp"
LINES_SCHEMA = "offset long, line string"


def parquet_stream(spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """A landing folder of Parquet files read as a stream, a few files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def text_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """A landing folder of text files read as a stream of lines."""
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("lineSep", "\n").text(folder)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- windows

def event_time_window_min_stream(stream: DataFrame, key: str = "sensor_id", order: str = "seq", ts: str = "ts",
                                 value: str = "temp", size: str = "15 seconds", delay: str = "3 seconds") -> DataFrame:
    """Per key and tumbling event-time window: minimum valid value, last arrival's ts and rows.

    A bounded-disorder watermark (``delay``) closes windows; in append mode
    each window is emitted once, when closed, and rows for closed windows are
    dropped as late. The aggregate is native (no Python) and keeps one buffer
    per open window.
    """
    timed = stream.withColumn("event_time", F.timestamp_seconds(ts)).withWatermark("event_time", delay)
    return timed.groupBy(key, F.window("event_time", size).alias("w")).agg(
        F.min(valid_number(value)).alias(f"min_{value}"),
        F.max_by(F.col(ts), F.col(order)).alias(f"last_{ts}"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             f"min_{value}", f"last_{ts}", "n_rows")


def start_append(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                 interval: str = "1 second", partition_by: list[str] | None = None, fmt: str = "parquet"
                 ) -> StreamingQuery:
    """Append a stream to files; files are committed with the checkpoint, so none is partial after a restart."""
    w = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _trigger(w, available_now, interval).start()


# ---------------------------------------------------------------- ingest

def _offset_block(order: str, block: int) -> F.Column:
    return F.floor(F.col(order) / block).cast("long")


def ingest_batch(spark: SparkSession, batch: DataFrame, typed_path: str, rejects_path: str,
                 order: str = "offset", block: int = 1 << 20) -> None:
    """Append one batch of raw lines: typed rows to ``typed_path``, rejects to ``rejects_path``.

    Offsets already present in either table are skipped, so a replayed batch
    or a re-sent offset never adds a row. Both tables are partitioned by
    offset block, and the check reads only the blocks this batch touches.
    """
    lines = ingest.distinct_offsets(batch.select(order, "line"), order)
    parsed = ingest.parse_reading_lines(lines).withColumn("offset_block", _offset_block(order, block))
    bounds = parsed.agg(F.min("offset_block"), F.max("offset_block")).first()
    if bounds[0] is None:
        return
    lo, hi = int(bounds[0]), int(bounds[1])
    seen = None
    for path in (typed_path, rejects_path):
        if not path_exists(spark, path):
            continue
        old = spark.read.schema(f"{order} long, offset_block long").parquet(path).filter(F.col("offset_block").between(lo, hi)).select(order)
        seen = old if seen is None else seen.unionByName(old)
    fresh = parsed if seen is None else parsed.join(seen.distinct(), order, "left_anti")
    fresh = fresh.persist()
    try:
        typed = ingest.accepted_readings(fresh, keep=(order, "offset_block"))
        rejects = ingest.rejected_lines(fresh, keep=(order, "line", "offset_block"))
        for rows, path in ((typed, typed_path), (rejects, rejects_path)):
            if not rows.isEmpty():  # an empty write would leave a table without partitions
                rows.write.mode("append").partitionBy("offset_block").parquet(path)
    finally:
        fresh.unpersist()


def start_line_ingest(stream: DataFrame, typed_path: str, rejects_path: str, checkpoint: str,
                      available_now: bool = True, interval: str = "1 second") -> StreamingQuery:
    """Ingest raw reading lines from a stream into a typed table and a rejects table."""
    spark = stream.sparkSession

    def run(df: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, df, typed_path, rejects_path)

    w = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


# ---------------------------------------------------------------- lookups

def parquet_batches(path: str) -> Callable[[DataFrame, int], None]:
    """A sink of micro-batches under ``path/batch_id=<id>``; a replayed batch overwrites its own folder."""
    return lambda rows, batch_id: rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def start_static_lookup(stream: DataFrame, enrich: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
                        available_now: bool = True, interval: str = "1 second") -> StreamingQuery:
    """Enrich each micro-batch with ``enrich`` and write it under ``path/batch_id=<id>``.

    ``enrich`` re-reads its dimension on every call, so a dimension file
    added while the query runs is seen from the next micro-batch on (a plain
    stream-static join would keep the file list of its start). A replayed
    micro-batch overwrites its own folder, so output is never doubled.
    """
    def run(df: DataFrame, batch_id: int) -> None:
        enrich(df).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    w = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def interval_join_stream(left: DataFrame, right: DataFrame, key: str, time: str, lower_s: int, upper_s: int,
                         delay: str = "1 minute", left_cols: dict[str, str] | None = None,
                         right_cols: dict[str, str] | None = None) -> DataFrame:
    """Stream-stream interval join: equal ``key`` and right time in [left + lower, left + upper].

    ``time`` is epoch seconds on both sides. Both sides carry a watermark, so
    Spark can drop buffered rows once no future partner can arrive; the time
    bound in the join condition is what lets it do so.
    """
    lc = left_cols or {}
    rc = right_cols or {}
    lt = left.select(F.col(key).alias("_lk"), F.timestamp_seconds(time).alias("_lt"), F.col(time).alias("_ls"),
                     *[F.col(c).alias(o) for c, o in lc.items()]).withWatermark("_lt", delay)
    rt = right.select(F.col(key).alias("_rk"), F.timestamp_seconds(time).alias("_rt"), F.col(time).alias("_rs"),
                      *[F.col(c).alias(o) for c, o in rc.items()]).withWatermark("_rt", delay)
    cond = (F.col("_lk") == F.col("_rk")) & F.expr(
        f"_rt BETWEEN _lt + INTERVAL {int(lower_s)} SECONDS AND _lt + INTERVAL {int(upper_s)} SECONDS")
    return lt.join(rt, cond, "inner").select(F.col("_lk").alias(key), *lc.values(), *rc.values(),
                                             (F.col("_rs") - F.col("_ls")).alias("gap"))


def start_carrying_last_row(stream: DataFrame, compute: Callable[[DataFrame], DataFrame],
                            sink: Callable[[DataFrame, int], None], state_path: str, checkpoint: str,
                            key: str, order: str, columns: list[str], available_now: bool = True,
                            interval: str = "1 second") -> StreamingQuery:
    """Run a batch operator that looks one row back per key on a stream, natively.

    Each micro-batch (``key``, ``order``, ``columns``) is unioned with the last
    row of every key from the snapshot of the previous batch. ``compute`` (a
    batch operator such as ``jump_alerts``, which splits hot keys) runs over
    that, its output rows whose ``order`` belongs to this batch go to
    ``sink(rows, batch_id)``, and the new last row per key becomes this batch's
    snapshot. A replayed batch reads the same earlier snapshot, so with an
    idempotent sink the output is exactly-once. No Python runs per key; each
    key's rows must arrive in rising ``order`` across batches.
    """
    from eventide.sources.stores import BatchSnapshots

    spark = stream.sparkSession
    snapshots = BatchSnapshots(spark, state_path)
    cols = [key, order, *columns]

    def run(df: DataFrame, batch_id: int) -> None:
        rows = df.select(*cols).withColumn("_old", F.lit(False))
        prev = snapshots.before(batch_id)
        both = rows if prev is None else prev.select(*cols).withColumn("_old", F.lit(True)).unionByName(rows)
        both = both.persist()
        try:
            found = compute(both.drop("_old"))
            sink(found if prev is None else found.join(prev.select(order), order, "left_anti"), batch_id)
            # Column by column, so that rows need no sorting; all columns come from the same row.
            last = both.groupBy(key).agg(F.max(order).alias(order), *[F.max_by(c, order).alias(c) for c in columns])
            snapshots.write(batch_id, last)
        finally:
            both.unpersist()

    w = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def start_running_word_counts(lines: DataFrame, path: str, state_path: str, checkpoint: str, available_now: bool = True,
                              interval: str = "1 second") -> StreamingQuery:
    """For every token of a stream of lines (line_id, value), the count of its word so far, under ``path/batch_id=<id>``.

    A micro-batch numbers its own tokens with the batch operator, which splits
    frequent words, and adds what the words had before from the snapshot of the
    previous batch. A replayed micro-batch reads that same snapshot and
    overwrites its own output, so no token is lost or counted twice. Lines must
    arrive in rising ``line_id`` across batches.
    """
    from eventide.operators import text
    from eventide.operators.lookup import maybe_broadcast
    from eventide.sources.stores import BatchSnapshots

    snapshots = BatchSnapshots(lines.sparkSession, state_path)

    def run(df: DataFrame, batch_id: int) -> None:
        tokens = text.tokenize(df, token="word")
        counted, totals = text.running_word_count(tokens), text.word_count(tokens)
        before = snapshots.before(batch_id)
        if before is not None:
            earlier = maybe_broadcast(before.withColumnRenamed("n", "_before"))
            counted = counted.join(earlier, "word", "left").withColumn("n", F.col("n") + F.coalesce("_before", F.lit(0)))
            totals = totals.unionByName(before).groupBy("word").agg(F.sum("n").alias("n"))
        counted.select("line_id", "position", "word", "n").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        snapshots.write(batch_id, totals)

    return _trigger(lines.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint), available_now, interval).start()


def start_jump_alerts_by_batches(stream: DataFrame, sink: Callable[[DataFrame, int], None], state_path: str,
                                 checkpoint: str, key: str = "sensor_id", order: str = "seq", value: str = "temp",
                                 threshold: float = 5.0, available_now: bool = True,
                                 interval: str = "1 second", keep: tuple[str, ...] = ()) -> StreamingQuery:
    """Streaming jump alerts, computed natively per micro-batch (see ``start_carrying_last_row``), with the columns in ``keep``."""
    from eventide.operators import alerts

    return start_carrying_last_row(
        stream, lambda both: alerts.jump_alerts(both, key, order, value, threshold, keep=keep), sink, state_path, checkpoint,
        key, order, [value, *keep], available_now, interval)


# ---------------------------------------------------------------- sinks

def render_readings(df: DataFrame, order: str = "seq") -> DataFrame:
    """(seq, bucket, line): ``SensorReading(id,ts,temp)`` with temp as the JVM prints a double,
    and the hour of arrival (UTC) as ``yyyy-MM-dd--HH``."""
    line = F.concat(F.lit("SensorReading("), F.col("sensor_id"), F.lit(","), F.col("ts").cast("string"), F.lit(","),
                    java_double_text("temp"), F.lit(")"))
    return df.select(order, utc_hour_bucket("ingest_ts").alias("bucket"), line.alias("line"))


def start_text_sink(rendered: DataFrame, folder: str, checkpoint: str, available_now: bool = True,
                    interval: str = "1 second", files: int = 4) -> StreamingQuery:
    """Write rendered lines as text files in one folder per bucket, committed with the checkpoint.

    Each micro-batch writes at most ``files`` files per bucket, however many tasks it has.
    """
    dealt = rendered.select("bucket", "line").repartition("bucket", F.pmod(F.xxhash64("line"), F.lit(files)))
    return start_append(dealt, folder, checkpoint, available_now, interval,
                        partition_by=["bucket"], fmt="text")


def start_upserts(stream: DataFrame, upsert: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True, interval: str = "1 second") -> StreamingQuery:
    """Apply an idempotent upsert to every micro-batch (``foreachBatch``)."""
    w = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()
