"""Column expressions shared by the jobs."""

from txrisk.functions.columns import (
    EVENT_TIME_PATTERN,
    event_time,
    time_status,
    nan_to_null,
    is_missing,
    seconds_between,
    whole_days_between,
    ntz_literal,
)

__all__ = [
    "EVENT_TIME_PATTERN",
    "event_time",
    "time_status",
    "nan_to_null",
    "is_missing",
    "seconds_between",
    "whole_days_between",
    "ntz_literal",
]
