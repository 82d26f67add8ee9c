"""Workday calendar helpers for Python dates, used to select the files and partitions a job reads.

A workday is Monday to Friday, holidays included. ``functions.calendar`` implements the same rules
as column expressions.
"""

from collections.abc import Iterable
from datetime import date, timedelta


def is_workday(day: date) -> bool:
    """Return whether the date falls on Monday through Friday."""
    return day.weekday() < 5


def previous_workday(day: date) -> date:
    """Return the last workday before ``day`` (Friday for Saturday, Sunday and Monday)."""
    previous_day = day - timedelta(days=1)
    return previous_day if is_workday(previous_day) else previous_workday(previous_day)


def days_between(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end`` inclusive, or an empty list if ``end < start``."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def workdays_between(start: date, end: date) -> list[date]:
    """Return the workdays from ``start`` to ``end`` inclusive."""
    return [day for day in days_between(start, end) if is_workday(day)]


def with_previous_workdays(days: Iterable[date]) -> set[date]:
    """Return the dates plus their previous workdays, i.e. all input dates for their reports."""
    days = set(days)
    return days | {previous_workday(day) for day in days if day > date.min}


def with_dependent_days(days: Iterable[date]) -> set[date]:
    """Return the dates plus every date whose previous workday is one of them.

    These are all the report dates affected by bars on the given dates.
    """
    days = set(days)
    following_days = {
        day + timedelta(days=offset)
        for day in days
        for offset in (1, 2, 3)
        if (date.max - day).days >= offset
    }
    return days | {day for day in following_days if previous_workday(day) in days}
