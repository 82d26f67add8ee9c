"""Bar time parsing and arithmetic on timestamps without a time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_valid_time(text: Column) -> Column:
    """Return whether the text is exactly ``HH:MM`` or ``HH:MM:SS``, up to 23:59:59."""
    return text.rlike(_TIME_PATTERN)


def second_of_day(text: Column) -> Column:
    """Convert a valid time string to seconds since midnight."""
    hours, minutes, seconds = (
        F.substring(text, pos, 2).try_cast("int") for pos in (1, 4, 7)
    )
    return (
        hours * 3600
        + minutes * 60
        + F.when(F.octet_length(text) > 5, seconds).otherwise(0)
    )


def floor_to_bucket(seconds: Column, width: Column | int) -> Column:
    """Round ``seconds`` down to the start of its bucket of ``width`` seconds."""
    return seconds - F.pmod(seconds, width)


def moment(day: Column, seconds: Column) -> Column:
    """Build a ``timestamp_ntz`` from a date and seconds since midnight."""
    return F.timestamp_add("SECOND", seconds, day.cast("timestamp_ntz"))


def epoch_seconds(timestamp: Column) -> Column:
    """Return exact seconds since the epoch as a decimal, without time zone conversion."""
    return (timestamp - F.expr(_EPOCH)).cast("decimal(18,6)")


def epoch_seconds_from_parts(day: Column, seconds: Column) -> Column:
    """Compute ``epoch_seconds`` from a date and seconds since midnight in integer arithmetic."""
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + seconds


def to_instant(timestamp: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC. Watermarks and time windows require an instant."""
    return F.timestamp_seconds(epoch_seconds(timestamp))


def from_instant(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC; the inverse of ``to_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))
