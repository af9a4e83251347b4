"""Typed ingest of delimited reading lines, with a rejects output.

A line is ``id,ts,temp``: trailing commas are removed, the rest is split on
commas, fields after the third are ignored. The id is kept exactly as sent.
``ts`` must be a 64-bit integer and ``temp`` a double in decimal or exponent
notation, ``NaN``, ``Infinity`` or ``-Infinity``; spaces around a number are
allowed. Everything is a built-in expression, so parsing runs in generated
code and works the same on batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.columns import split_keep_inner

# Accepted number shapes, after spaces around the field are removed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^(NaN|-?Infinity|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)\z"

REASONS = ("short", "bad_ts", "bad_temp")


def _trim_spaces(c: Column) -> Column:
    return F.trim(c)  # spaces only


def _parse_double(txt: Column) -> Column:
    """The double of an accepted text; magnitudes beyond the double range become +/-Infinity."""
    cast = txt.try_cast("double")
    overflow = F.when(F.substring(txt, 1, 1) == "-", F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return F.coalesce(cast, overflow)


def parse_reading_lines(df: DataFrame, line: str = "line", delim: str = ",") -> DataFrame:
    """Add ``sensor_id``, ``ts``, ``temp`` and ``reason`` (null for an accepted line).

    The reason is the first that applies: ``short`` (fewer than three fields),
    ``bad_ts`` or ``bad_temp``.
    """
    fields = split_keep_inner(F.col(line), delim)
    ts_txt = _trim_spaces(F.get(fields, 1))
    temp_txt = _trim_spaces(F.get(fields, 2))
    ts_val = F.when(ts_txt.rlike(INTEGER_PATTERN), ts_txt.try_cast("long"))
    temp_ok = temp_txt.rlike(DOUBLE_PATTERN)
    reason = (
        F.when(F.coalesce(F.size(fields), F.lit(0)) < 3, F.lit("short"))
        .when(ts_val.isNull(), F.lit("bad_ts"))
        .when(~F.coalesce(temp_ok, F.lit(False)), F.lit("bad_temp"))
    )
    return df.select(
        "*",
        F.get(fields, 0).alias("sensor_id"),
        ts_val.alias("ts"),
        F.when(temp_ok, _parse_double(temp_txt)).alias("temp"),
        reason.alias("reason"),
    )


def accepted_readings(parsed: DataFrame, keep: tuple[str, ...] = ("offset",)) -> DataFrame:
    """The typed rows of accepted lines."""
    return parsed.filter(F.col("reason").isNull()).select(*keep, "sensor_id", "ts", "temp")


def rejected_lines(parsed: DataFrame, keep: tuple[str, ...] = ("offset", "line")) -> DataFrame:
    """The rejected lines with their reason, for a quarantine table."""
    return parsed.filter(F.col("reason").isNotNull()).select(*keep, "reason")


def fail_fast(parsed: DataFrame, order: str = "offset") -> DataFrame:
    """Accepted rows only; the job fails on the first rejected line it meets."""
    msg = F.concat(F.lit("unparseable line at "), F.col(order).cast("string"), F.lit(": "), F.col("reason"))
    checked = parsed.withColumn("_ok", F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(msg)))
    return checked.filter(F.col("_ok")).drop("_ok", "reason")


def distinct_offsets(df: DataFrame, order: str = "offset") -> DataFrame:
    """Drop replays: rows sharing an arrival number are identical copies, keep one."""
    return df.dropDuplicates([order])


def reject_summary(parsed: DataFrame, order: str = "offset") -> DataFrame:
    """Rejected lines counted per reason, with the offset range they span."""
    return (
        parsed.filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min(order).alias(f"min_{order}"), F.max(order).alias(f"max_{order}"))
    )
