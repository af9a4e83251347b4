"""Typed ingest of delimited lines for every record type that has a fixed list of fields.

A line's trailing delimiters are removed, the rest is split at each delimiter,
fields are kept exactly as sent and those after the last column are ignored.
Lines that do not parse go to a rejects table with the reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.columns import split_keep_inner
from eventide.operators.ingest import INTEGER_PATTERN


@dataclass(frozen=True)
class Record:
    """A record type: its columns in line order, which of them are 32-bit integers, and the delimiter."""

    name: str
    columns: tuple[str, ...]
    integers: tuple[str, ...] = ()
    delimiter: str = ","


RECORDS = (
    Record("exam_scores", ("class_id", "course", "name", "score"), integers=("score",)),
    Record("companies", ("com_name", "owner", "com_id", "tel", "referee", "start_time")),
    Record("city_codes", ("city_id", "city_name")),
    Record("user_actions", ("user_id", "action")),
    Record("action_patterns", ("action1", "action2")),
    Record("http_requests", ("device_ip", "http_address", "datetime"), delimiter="\t"),
    Record("request_types", ("req_num", "req_type")),
)


def parse_record_lines(lines: DataFrame, record: Record, line: str = "line") -> DataFrame:
    """Add the record's typed columns and ``reason``: null if accepted, else ``short`` or ``bad_<column>``.

    A null line is short.
    """
    fields = split_keep_inner(F.col(line), record.delimiter)
    texts = {c: F.get(fields, i) for i, c in enumerate(record.columns)}
    numbers = {c: F.when(texts[c].rlike(INTEGER_PATTERN), texts[c].try_cast("int")) for c in record.integers}
    reason = F.when(F.coalesce(F.size(fields), F.lit(0)) < len(record.columns), F.lit("short"))
    for c, number in numbers.items():
        reason = reason.when(number.isNull(), F.lit(f"bad_{c}"))
    return lines.select("*", *[numbers.get(c, text).alias(c) for c, text in texts.items()], reason.alias("reason"))


def ingest_record_lines(lines: DataFrame, record: Record, folder: str, order: str = "seq", line: str = "line") -> None:
    """Append accepted lines to the typed table ``<folder>/<record>`` and the others to ``<folder>/rejects``."""
    parsed = parse_record_lines(lines.select(order, line), record, line)
    accepted = parsed.where(F.col("reason").isNull()).select(order, *record.columns)
    rejected = parsed.where(F.col("reason").isNotNull()).select(F.lit(record.name).alias("record"), order, line, "reason")
    accepted.write.mode("append").parquet(f"{folder}/{record.name}")
    rejected.write.mode("append").parquet(f"{folder}/rejects")
