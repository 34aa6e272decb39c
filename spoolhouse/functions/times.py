"""Timestamp parsing and calendar helpers. All timestamps are timezone-naive UTC values."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_COLUMN_SUFFIX = "_dt"

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)?\z"
)


def parse_time_text(text: Column) -> Column:
    """Parse an ISO date or datetime as a timestamp; null for other formats and invalid dates.

    The format is validated first because Spark's cast also accepts ``2025``, ``2025-3-1``,
    timezone offsets and the year 0.
    """
    text = F.trim(text)
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN) & ~text.startswith("0000"),
        text.try_cast("timestamp_ntz"),
    )


def time_text_fault(text: Column) -> Column:
    """Classify a timestamp parse failure as ``blank``, ``format`` or ``impossible``.

    Returns null if the input is valid or null.
    """
    return (
        F.when(F.trim(text) == "", "blank")
        .when(~F.trim(text).rlike(_ISO_TIMESTAMP_PATTERN), "format")
        .when(text.isNotNull() & parse_time_text(text).isNull(), "impossible")
    )


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session timezone."""
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def week_start(time: Column) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(time.cast("date"), "week")


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(time.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds, independent of the session timezone."""
    return (end - start).cast("decimal(18,6)").cast("double")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def literal(value: object) -> Column:
    """Create a literal like ``F.lit``, but map naive datetimes to ``timestamp_ntz``."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return F.lit(value.isoformat()).cast("timestamp_ntz")
    return F.lit(value)
