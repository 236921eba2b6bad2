"""Column expressions that turn raw event text into typed values.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event time as delivered: date, a space or 'T', time of day, optional white space around.
EVENT_TIME_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})\s*$"
STRICT_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Whole numbers with an optional sign, nothing else.
INTEGER_TEXT_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: str | Column) -> Column:
    """Strict, zone-free parse of ``yyyy-MM-dd HH:mm:ss`` (or with ``T``) text.

    Surrounding white space is ignored. Anything else, including impossible
    calendar times such as 30 February, becomes null rather than failing the job.
    """
    c = _col(c)
    normalised = F.when(c.rlike(EVENT_TIME_PATTERN), F.regexp_replace(c, EVENT_TIME_PATTERN, "$1 $2"))
    return normalised.try_cast("timestamp_ntz")


def parse_event_time_strict(c: str | Column) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss``; text with white space around it or a ``T`` is null, like all else."""
    c = _col(c)
    return F.when(c.rlike(STRICT_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def lenient_tinyint(c: str | Column) -> Column:
    """Text holding an optional sign and digits in -128..127 becomes a tinyint, all else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT_PATTERN), c.try_cast("tinyint"))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a zone-free timestamp; no session zone is applied."""
    return (_col(ts) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("long")


def whole_seconds(interval: Column) -> Column:
    """A day-time interval as whole seconds, truncated toward zero."""
    return interval.cast("long")


def hour_of(ts: str | Column) -> Column:
    return F.hour(_col(ts)).cast("tinyint")


def weekday_of(ts: str | Column) -> Column:
    """Day of week with Monday 1 and Sunday 7."""
    return (F.weekday(_col(ts)) + 1).cast("tinyint")


def key_text(c: str | Column) -> Column:
    """A category value as text: integers in decimal, strings unchanged, null stays null."""
    return _col(c).cast("string")


def exact_amount(c: str | Column, scale: int = 2) -> Column:
    """An amount as a decimal so that sums and differences of sums are exact."""
    return _col(c).cast(f"decimal(38,{scale})")
