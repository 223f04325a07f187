"""Scalar column expressions.

Everything here builds a :class:`pyspark.sql.Column` from built-in functions,
so it runs in the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time texts, after trimming white space:
#   YYYY-MM-DDTHH:MM:SSZ, YYYY-MM-DD HH:MM:SS, YYYY-MM-DDTHH:MM:SS+00:00, YYYY-MM-DD
EVENT_TIME_PATTERN = (
    r"^\s*\d{4}-\d{2}-\d{2}"
    r"(?:T\d{2}:\d{2}:\d{2}(?:Z|\+00:00)| \d{2}:\d{2}:\d{2})?\s*$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space and line ends removed around event-time text before it is read.
_BLANKS = " \t\n\r\f\u000b\u0085\u2028\u2029"


def event_time(text="TransactionStartTime") -> Column:
    """Parse raw event-time text as a UTC wall-clock ``timestamp_ntz``.

    Only the four forms of :data:`EVENT_TIME_PATTERN` are read; a date-only
    text means midnight.  Anything else -- blanks, ``N/A``, day-first dates,
    impossible dates such as month 13 or February 30 -- gives null.  The
    strict ``try_cast`` never rolls an impossible date over.  One regular
    expression validates the form; the cast reads all four and ignores the zone.
    """
    text = _col(text)
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.btrim(text, F.lit(_BLANKS)).try_cast("timestamp_ntz"))


def time_status(text="TransactionStartTime", parsed="event_time") -> Column:
    """``ok`` when parsed, ``missing`` when the text is null, else ``bad``."""
    text, parsed = _col(text), _col(parsed)
    return (
        F.when(parsed.isNotNull(), F.lit("ok"))
        .when(text.isNull(), F.lit("missing"))
        .otherwise(F.lit("bad"))
    )


def nan_to_null(c) -> Column:
    """NaN becomes null; other values pass through."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c, data_type: str) -> Column:
    """True when a value is null, or NaN for floating columns."""
    c = _col(c)
    if data_type in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def seconds_between(start, end) -> Column:
    """Whole seconds of elapsed time from ``start`` to ``end``.

    Works on ``timestamp_ntz`` without any time-zone conversion: the
    difference is a day-time interval, cast to whole seconds.
    """
    diff = _col(end) - _col(start)
    return diff.cast("interval second").cast("bigint")


def whole_days_between(start, end) -> Column:
    """Complete 24-hour periods from ``start`` to ``end`` (elapsed time)."""
    return F.floor(seconds_between(start, end) / F.lit(86400)).cast("bigint")


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive ``datetime`` (or null).

    Written through text, so the session time zone never shifts it (a
    ``datetime`` literal is read in the session zone, which moves wall-clock
    times that fall into a daylight-saving gap there).
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
