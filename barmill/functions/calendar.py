"""The workday calendar: Monday to Friday, with holidays counted as workdays."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from barmill.schemas import quoted

# 1970-01-05, the first Monday after the Unix epoch, in days since the epoch.
_FIRST_MONDAY_EPOCH_DAY = 4


def is_workday(day: Column) -> Column:
    """Return whether the date falls on Monday through Friday."""
    return F.weekday(day) < 5


def previous_workday(day: Column) -> Column:
    """Return the last workday before the date: Friday for Saturday, Sunday and Monday."""
    previous_day = F.date_sub(day, 1)
    return F.date_sub(previous_day, F.greatest(F.weekday(previous_day) - 4, F.lit(0)))


def workday_number(day: Column) -> Column:
    """Return the date's workday index, where consecutive workdays differ by one.

    Saturday and Sunday share the index of the following Monday.
    """
    weeks = F.floor((F.unix_date(day) - _FIRST_MONDAY_EPOCH_DAY) / 7)
    return weeks * 5 + F.least(F.weekday(day), F.lit(5))


def workdays_between(start: Column, end: Column) -> Column:
    """Return an array of workdays from start to end inclusive, or null if end precedes start."""
    # Without the guard, sequence would generate a descending range.
    return F.when(start <= end, F.filter(F.sequence(start, end), is_workday))


def date_array(days: Iterable[date]) -> Column:
    """Return the dates as a sorted array literal."""
    return F.expr(f"CAST(array({_format_date_literals(days)}) AS ARRAY<DATE>)")


def is_in_dates(column: str, days: Iterable[date]) -> Column:
    """Build an ``IN`` predicate for the dates that can be pushed down to the file scan."""
    literals = _format_date_literals(days)
    return F.expr(f"{quoted(column)} IN ({literals})") if literals else F.lit(False)


def _format_date_literals(days: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
