"""Column expressions shared by the operators; all are built-in Spark functions."""

from eventide.functions.columns import (
    grade_route,
    has_referee,
    java_double_text,
    split_keep_inner,
    temperature_band,
    to_double,
    utc_day_of_seconds,
    utc_day_of_timestamp,
    utc_hour_bucket,
    valid_number,
    valid_sum,
)
