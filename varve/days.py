"""Parse and resolve date parameters for jobs."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable
from datetime import date, datetime, timedelta

from varve.errors import InvalidDay

Day = date | str

ONE_DAY = timedelta(days=1)


def parse_day(day: Day) -> date:
    """Convert ``day`` to a date. Strings must be valid dates in yyyy-MM-dd format."""
    if isinstance(day, datetime):
        return day.date()
    if isinstance(day, date):
        return day
    if not isinstance(day, str) or not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        raise InvalidDay(f"{day!r} is not a day of the form yyyy-MM-dd")
    try:
        return date.fromisoformat(day)
    except ValueError as error:
        raise InvalidDay(f"{day!r} is not a real day: {error}") from None


def parse_range(first_day: Day | None, last_day: Day | None) -> tuple[date, date]:
    """Parse an inclusive date range, treating None as unbounded."""
    return (
        date.min if first_day is None else parse_day(first_day),
        date.max if last_day is None else parse_day(last_day),
    )


def resolve_as_of_days(
    days: Iterable[date], load_days: Iterable[date]
) -> dict[date, date]:
    """Map each date to the latest load date on or before it, omitting dates with no such load."""
    sorted_days = sorted(load_days)
    positions = {day: bisect_right(sorted_days, day) for day in days}
    return {
        day: sorted_days[position - 1]
        for day, position in positions.items()
        if position
    }
