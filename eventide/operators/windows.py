"""Time, count and session windows.

* Time windows (tumbling and sliding, event or processing time) are Spark's
  ``window`` grouping: a hash aggregate with map-side partial aggregation, so
  a hot key is combined before the shuffle.
* Sliding windows of fixed figures (``sliding_window``) move each row once, not
  once per window, and read their figures off ordered rows.
* Lateness is replayed per row: the watermark a row meets is the greatest
  event time of all earlier arrivals (any key) minus the delay. That running
  maximum is a two-level scan over arrival-number blocks, never one partition.
* Count windows number each key's rows with a two-level scan; tumbling blocks
  are then ordinary groups of ``n`` rows, and sliding sums are differences of
  exact prefix sums.
* Sessions mark a new session where the gap to the key's previous row
  exceeds the gap length, then carry the session start forward; both steps
  are two-level scans, so one endless session of a hot key stays parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.columns import valid_number, valid_sum
from eventide.operators import scan


def epoch_seconds(ts: str) -> Column:
    """Event time from epoch seconds."""
    return F.timestamp_seconds(F.col(ts))


def lateness_marks(df: DataFrame, order: str = "seq", ts: str = "ts", size_s: int = 15,
                   blocks: int | None = None) -> DataFrame:
    """Add ``mark`` (greatest ``ts`` among earlier arrivals, any key) and ``window_end`` (epoch seconds)."""
    res = scan.prefix_scan(df, [], [order], [scan.max_before("mark", F.col(ts))], blocks=blocks)
    return res.withColumn("window_end", (F.floor(F.col(ts) / size_s) * size_s + size_s).cast("long"))


def late_flag(delay_s: int) -> Column:
    """A row is late when its window ended at or before the watermark it met."""
    return F.coalesce(F.col("window_end") <= F.col("mark") - F.lit(delay_s), F.lit(False))


def late_rows(df: DataFrame, order: str = "seq", ts: str = "ts", size_s: int = 15, delay_s: int = 3,
              blocks: int | None = None) -> DataFrame:
    """Rows an event-time window of ``size_s`` with ``delay_s`` tolerance drops as late."""
    marked = lateness_marks(df, order, ts, size_s, blocks)
    return marked.filter(late_flag(delay_s)).withColumn("lag_s", (F.col("mark") - F.col(ts)).cast("long"))


def event_time_window_min(df: DataFrame, key: str = "sensor_id", order: str = "seq", ts: str = "ts",
                          value: str = "temp", size_s: int = 15, delay_s: int = 3, stamp: str = "last",
                          blocks: int | None = None) -> DataFrame:
    """Per key and tumbling event-time window: minimum of the kept rows' valid values.

    Late rows (see ``late_rows``) are dropped. ``stamp`` picks the timestamp of
    the last (``last_<ts>``) or first (``first_<ts>``) kept arrival.
    """
    kept = lateness_marks(df, order, ts, size_s, blocks).filter(~late_flag(delay_s))
    start = F.floor(F.col(ts) / size_s) * size_s
    pick = F.max_by if stamp == "last" else F.min_by
    # Windows hold few rows each, so all of them come to as many tasks as their number needs.
    dealt = kept.withColumn("_ws", start.cast("long")).repartition(scan.tasks(df), key, "_ws")
    return (
        dealt.groupBy(key, "_ws")
        .agg(
            F.min(valid_number(value)).alias(f"min_{value}"),
            pick(F.col(ts), F.col(order)).alias(f"{stamp}_{ts}"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .select(
            key,
            F.timestamp_seconds("_ws").alias("window_start"),
            F.timestamp_seconds(F.col("_ws") + size_s).alias("window_end"),
            f"min_{value}", f"{stamp}_{ts}", "n_rows",
        )
    )


def time_window(df: DataFrame, time: Column, size: str, slide: str | None, keys: list[str],
                aggs: dict[str, Column]) -> DataFrame:
    """Group by keys and epoch-aligned time windows (tumbling, or sliding when ``slide`` is set).

    ``aggs`` maps output names to aggregate expressions. A sliding window puts
    each row in ``size / slide`` windows, rounded up or down; empty windows give no row. Windows
    are keyed by their start in microseconds (a long), which hashes and
    compares faster than Spark's window struct; the bounds are timestamps in
    the output. Streams use ``F.window`` so that watermarks apply.
    """
    size_us = _micros(size)
    slide_us = _micros(slide) if slide else size_us
    us = F.unix_micros(time)
    last = F.floor(us / slide_us) * slide_us
    if slide_us == size_us:
        start = last.cast("long")
    else:
        first = last - F.lit((-(-size_us // slide_us) - 1) * slide_us)
        start = F.explode(F.sequence(first.cast("long"), last.cast("long"), F.lit(slide_us)))
    tagged = df.select("*", start.alias("_ws")).filter(F.col("_ws") + size_us > us)
    return tagged.groupBy(*keys, "_ws").agg(*[a.alias(n) for n, a in aggs.items()]).select(
        *keys, F.timestamp_micros("_ws").alias("window_start"),
        F.timestamp_micros(F.col("_ws") + size_us).alias("window_end"), *aggs.keys()
    )


#: Slides that one group of rows spans: it bounds what a task holds of a busy key.
SPAN_SLIDES = 4096


def sliding_window(df: DataFrame, time: Column, size: str, slide: str, keys: list[str], aggs: dict[str, Column],
                   span: int = SPAN_SLIDES) -> DataFrame:
    """As ``time_window`` for windows that overlap, ``size`` being a multiple of ``slide``; ``aggs`` can't be distinct counts.

    Rows are grouped by key and a span of time, so each is shuffled once; those
    shortly after the end of a span also go to the span before, whose last windows reach
    them. A window's figures are those of its last row over the slides before it,
    so they come in order, without a table of all windows in memory.
    """
    size_us, slide_us = _micros(size), _micros(slide)
    n = size_us // slide_us
    if n * slide_us != size_us:
        raise ValueError(f"{size} is not a multiple of {slide}")
    at = F.floor(F.unix_micros(time) / slide_us)
    spans = F.explode(F.sequence(F.floor((F.col("_at") - (n - 1)) / span), F.floor(F.col("_at") / span)))
    rows = df.withColumn("_at", at).withColumn("_span", spans)
    rows = rows.repartition(scan.tasks(df), *keys, "_span")
    w = Window.partitionBy(*keys, "_span").orderBy("_at")
    figures = [F.struct(*[a.over(w.rangeBetween(-k, 0)).alias(name) for name, a in aggs.items()]).alias(f"_w{k}") for k in range(n)]
    seen = rows.select(*keys, "_at", "_span", F.lead("_at").over(w).alias("_next"), *figures)
    found = []
    for k in range(n):
        first = F.col("_at") - k
        # The next row lies past the window's end, so this one is its last.
        closes = (F.floor(first / span) == F.col("_span")) & F.coalesce(F.col("_next") >= first + n, F.lit(True))
        found.append(F.when(closes, F.struct((first * slide_us).alias("_ws"), F.col(f"_w{k}").alias("_w"))))
    return seen.select(*keys, F.inline(F.array_compact(F.array(*found)))).select(
        *keys, F.timestamp_micros("_ws").alias("window_start"), F.timestamp_micros(F.col("_ws") + size_us).alias("window_end"), "_w.*")


def _micros(duration: str) -> int:
    n, unit = duration.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600,
             "day": 86400, "days": 86400}[unit.lower()]
    return int(n) * scale * 1_000_000


def row_numbers(df: DataFrame, key: str, order: str, blocks: int | None = None) -> DataFrame:
    """Add ``row_no``, 1-based per key in order."""
    return scan.prefix_scan(df, [key], [order], [scan.running_count("row_no")], blocks=blocks)


def count_tumbling(df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "temp",
                   n: int = 10, blocks: int | None = None) -> DataFrame:
    """Per key, each full block of ``n`` consecutive rows: first/last arrival and value sum."""
    numbered = row_numbers(df, key, order, blocks).withColumn(
        "block", F.floor((F.col("row_no") - 1) / n).cast("long"))
    return (
        numbered.groupBy(key, "block")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(order).alias(f"first_{order}"),
            F.max(order).alias(f"last_{order}"),
            valid_sum(value).alias(f"sum_{value}"),
        )
        .filter(F.col("_n") == n)
        .drop("_n")
    )


#: Numbered rows of a key that one task sums over; each stretch also gets the few rows before it.
STRETCH_ROWS = 100_000


def count_sliding(df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "temp",
                  n: int = 10, slide: int = 2, blocks: int | None = None) -> DataFrame:
    """Per key, at every ``slide``-th row: row count and value sum of the last ``n`` rows at most.

    Each sum adds up its own rows, so an infinite value leaves with its row. A
    key's rows are cut into stretches, and a row near the end of one is also
    given to the next, where windows still reach back to it.
    """
    numbered = row_numbers(df, key, order, blocks).select(order, key, value, "row_no")
    own = F.floor((F.col("row_no") - 1) / STRETCH_ROWS)
    reach = F.floor((F.col("row_no") + n - 2) / STRETCH_ROWS)
    spread = numbered.select("*", own.alias("_own"), F.explode(F.sequence(own, reach)).alias("_stretch"))
    last = Window.partitionBy(key, "_stretch").orderBy("row_no").rowsBetween(1 - n, Window.currentRow)
    summed = spread.withColumn(f"sum_{value}", valid_sum(value).over(last))
    return summed.where((F.col("_own") == F.col("_stretch")) & (F.col("row_no") % slide == 0)).select(
        order, key, "row_no", F.least(F.col("row_no"), F.lit(n)).cast("long").alias("n_rows"), f"sum_{value}")


def sessions(df: DataFrame, key: str, time: str, order: str | None = None, gap_minutes: int = 30,
             blocks: int | None = None) -> DataFrame:
    """Add ``session_start`` per key: rows sorted by ``time`` (then ``order``); a gap of more
    than ``gap_minutes`` to the previous row starts a new session, an equal gap does not."""
    order_cols = [time] + ([order] if order else [])
    block_by = F.unix_micros(F.col(time))
    # Both passes cut the same blocks, measured once on the input.
    layout = scan.measure(df, [key], block_by, blocks)
    prev = scan.prefix_scan(df, [key], order_cols,
                            [scan.previous_value("_prev", F.struct(F.col(time).alias("t")))],
                            block_by=block_by, layout=layout)
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    flagged = prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (F.col(time) > F.col("_prev.t") + gap), F.col(time))
    ).drop("_prev")
    return scan.prefix_scan(flagged, [key], order_cols, [scan.running_max("session_start", F.col("_start"))],
                            block_by=block_by, layout=layout).drop("_start")
