"""Column expressions for load dates and month boundaries."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sequence, transform, trunc


def day_literal(day: date) -> Column:
    """Return a date literal without ``lit``, whose calendar conversion fails before the year 1000."""
    return expr(f"DATE '{day}'")


def on_days(days: Collection[date]) -> Column:
    """Return a predicate that checks whether ``ds`` is in ``days``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return expr(f"ds IN ({date_literals})" if days else "false")


def next_load_day(load_days: Sequence[date]) -> Column:
    """Return the load date after ``ds``, or null for the last load. ``ds`` must be in ``load_days``."""
    sorted_days = sorted(load_days)
    return lookup_day(dict(zip(sorted_days, sorted_days[1:])))


def previous_load_day(load_days: Sequence[date]) -> Column:
    """Return the load date before ``ds``, or null for the first load. ``ds`` must be in ``load_days``."""
    sorted_days = sorted(load_days)
    return lookup_day(dict(zip(sorted_days[1:], sorted_days)))


def lookup_day(day_mapping: dict[date, date]) -> Column:
    """Look up ``ds`` in a map literal to avoid a join. Unmapped dates return null."""
    entries = ", ".join(
        f"DATE '{day}', DATE '{target}'" for day, target in day_mapping.items()
    )
    return expr(f"try_element_at(CAST(map({entries}) AS map<date, date>), ds)")


def month_starts(first_day: Column | str, last_day: Column | str) -> Column:
    """Return the first day of each month that overlaps the inclusive date range."""
    one_month = expr("INTERVAL 1 MONTH")
    return sequence(trunc(first_day, "month"), trunc(last_day, "month"), one_month)


def month_ends(first_day: Column | str, last_day: Column | str) -> Column:
    """Return the last day of each month that overlaps the inclusive date range."""
    return transform(month_starts(first_day, last_day), F.last_day)
