"""Date arithmetic for ages, milestones and working days."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from doseledger.targets import MILESTONE_MONTHS

# Age bands from youngest to oldest, each with its exclusive upper bound.
_AGE_BANDS_BY_MONTHS = {
    "Infant (<1yr)": 12,
    "Toddler (1-2yr)": 24,
    "Preschool (2-5yr)": 60,
}
_AGE_BANDS_BY_YEARS = {
    "Child (5-12yr)": 12,
    "Adolescent (12-18yr)": 18,
    "Adult (18-65yr)": 65,
}
_OLDEST_AGE_BAND = "Senior (65+yr)"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal to match load timestamps. Plain ``lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(day, "month")


def calendar_years_between(start: Column | str, end: Column | str) -> Column:
    """Count the year boundaries crossed, ignoring months and days."""
    return F.year(end) - F.year(start)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries crossed, so 31 January to 1 February is one month."""
    return calendar_years_between(start, end) * 12 + F.month(end) - F.month(start)


def age_band(born: Column | str, day: Column | str) -> Column:
    """Return the first matching age band. A null birth date maps to the oldest band, a future one to the youngest."""
    months = calendar_months_between(born, day)
    years = calendar_years_between(born, day)
    return F.coalesce(
        *[F.when(months < bound, band) for band, bound in _AGE_BANDS_BY_MONTHS.items()],
        *[F.when(years < bound, band) for band, bound in _AGE_BANDS_BY_YEARS.items()],
        F.lit(_OLDEST_AGE_BAND),
    )


def milestone_on(born: Column, day: Column) -> Column:
    """Return the milestone that applies to a child on ``day``, or null before the first milestone.

    Each milestone applies up to and including the date of the next one.
    """
    labels = list(MILESTONE_MONTHS)
    start_date, *end_dates = [
        F.add_months(born, months) for months in MILESTONE_MONTHS.values()
    ]
    cases = [
        F.when(day <= end_date, label) for label, end_date in zip(labels, end_dates)
    ]
    return F.when(day >= start_date, F.coalesce(*cases, F.lit(labels[-1])))


def working_days_between(start: Column | str, end: Column | str) -> Column:
    """Count the weekdays from ``start`` (exclusive) to ``end`` (inclusive). Holidays are not excluded."""
    whole_weeks = (
        (F.datediff(end, start) - F.weekday(end) + F.weekday(start)) / 7
    ).cast("bigint")
    friday = F.lit(4)
    return (
        whole_weeks * 5
        + F.least(F.weekday(end), friday)
        - F.least(F.weekday(start), friday)
    )
