"""Reusable column expressions.

Everything here is a composition of ``pyspark.sql.functions`` so it stays
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_number(c: Column | str) -> Column:
    """The value with NaN turned into null, so aggregates skip both."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def valid_sum(c: Column | str) -> Column:
    """Aggregate: sum of the non-null, non-NaN values as a double (null if none); infinities count."""
    return F.sum(valid_number(c))


def to_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def split_keep_inner(c: Column | str, delim: str) -> Column:
    """Split on a delimiter of one character the way a JVM ``String.split`` does.

    Trailing delimiters are removed first, leading and inner empty pieces stay,
    a value made only of delimiters gives no pieces, and the empty string gives
    one empty piece. A null value gives null.
    """
    c = _col(c)
    quoted = "\\Q" + delim + "\\E"
    stripped = F.rtrim(c, F.lit(delim))  # time in proportion to the text, unlike a pattern that starts anew at every delimiter
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def temperature_band(t: Column | str, low: float = 40.0, high: float = 80.0, alarm: float = 100.0) -> Column:
    """Four-way band: low (t <= 40), normal (40 < t < 80), alarm (t >= 100), otherwise high.

    NaN is high. A null temperature has no band.
    """
    t = _col(t)
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(t), F.lit("high"))
        .when(t <= low, F.lit("low"))
        .when(t < high, F.lit("normal"))
        .when(t >= alarm, F.lit("alarm"))
        .otherwise(F.lit("high"))
    )


def grade_route(score: Column | str) -> Column:
    """Grade of a 0-100 score: excellent 90-100, good 75-89, pass 60-74, fail 0-59; null outside."""
    s = _col(score)
    return (
        F.when((s >= 90) & (s <= 100), F.lit("excellent"))
        .when((s >= 75) & (s < 90), F.lit("good"))
        .when((s >= 60) & (s < 75), F.lit("pass"))
        .when((s >= 0) & (s < 60), F.lit("fail"))
    )


def has_referee(referee: Column | str) -> Column:
    """1 when the referee is present and not the empty string (a single space counts), else 0."""
    r = _col(referee)
    return F.when(r.isNotNull() & (r != ""), F.lit(1)).otherwise(F.lit(0)).cast("int")


def utc_day_of_seconds(c: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(_col(c) / 86400).cast("int"))


def utc_day_of_timestamp(c: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / 86_400_000_000).cast("int"))


def utc_hour_bucket(c: Column | str) -> Column:
    """``yyyy-MM-dd--HH`` of a timestamp in UTC, built from epoch arithmetic (no time-zone rules)."""
    hours = F.floor(F.unix_micros(_col(c)) / 3_600_000_000)
    day = F.date_from_unix_date(F.floor(hours / 24).cast("int"))
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("--"), F.lpad(F.pmod(hours, F.lit(24)).cast("string"), 2, "0"))


def java_double_text(c: Column | str) -> Column:
    """Render a double as the JVM does (26.3, 26.0, 1.0E7, NaN); null renders as ``null``."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def written_time(c: Column | str) -> Column:
    """The UTC time of a text ``YYYY-MM-DD HH:MM:SS`` (or with a ``T``) in ASCII digits; null unless it is exactly that and real."""
    c = _col(c)
    shape = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
    day = F.when(c.rlike(shape), F.substring(c, 1, 10).try_cast("date"))
    hours, minutes, seconds = (F.substring(c, at, 2).try_cast("int") for at in (12, 15, 18))
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400 + hours * 3600 + minutes * 60 + seconds)


def written_date(c: Column | str) -> Column:
    """The date of a text ``YYYY-M-D``, ``YYYY/M/D`` or ``YYYYMMDD`` in ASCII digits; null unless it is exactly that and real."""
    c = _col(c)
    shape = r"^(?!0000)([0-9]{4})(?:([-/])([0-9]{1,2})\2([0-9]{1,2})|([0-9]{2})([0-9]{2}))\z"
    month, day = (F.lpad(F.concat(F.regexp_extract(c, shape, a), F.regexp_extract(c, shape, b)), 2, "0") for a, b in ((3, 5), (4, 6)))
    return F.when(c.rlike(shape), F.concat_ws("-", F.regexp_extract(c, shape, 1), month, day).try_cast("date"))
