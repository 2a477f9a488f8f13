"""Display rules shared by the profile and catalog jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Departments in the order the catalog files people under; others follow alphabetically.
DEPARTMENT_ORDER = [
    "Acting", "Directing", "Writing", "Production", "Camera", "Editing", "Sound", "Art",
    "Costume & Make-Up", "Visual Effects", "Lighting", "Crew",
]

EM_DASH = "—"
EN_DASH = "–"


def department_rank(department: Column) -> Column:
    """Sort key: the listed departments by position, then any other by name.

    A struct ``(position, name)``: listed departments have positions 1..12 and sort
    before every other department (position 13), which then sort by binary name.
    """
    position = F.array_position(F.array(*[F.lit(d) for d in DEPARTMENT_ORDER]), department)
    rank = F.when(position > 0, position).otherwise(F.lit(len(DEPARTMENT_ORDER) + 1))
    return F.struct(rank.cast("int").alias("rank"),
                    F.when(position > 0, F.lit("")).otherwise(department).alias("name"))


def activity_label(first_year: Column, last_year: Column, as_of_year: int) -> Column:
    """Career or activity period: a year, a span, or an open span ending in ``Active``."""
    first = first_year.cast("string")
    last = last_year.cast("string")
    return (
        F.when(first_year.isNull(), F.lit(EM_DASH))
        .when((last_year >= as_of_year) & (first_year == last_year), F.lit("Active"))
        .when(last_year >= as_of_year, F.concat(first, F.lit(f"{EN_DASH}Active")))
        .when(first_year == last_year, first)
        .otherwise(F.concat(first, F.lit(EN_DASH), last))
    )


def in_calendar(day: Column) -> Column:
    """True when a date lies in the warehouse calendar (1900-01-01 to 2035-12-31).

    The calendar dimension is a generated date range, so membership is a range
    predicate and needs no join.
    """
    return day.between(F.lit("1900-01-01").cast("date"), F.lit("2035-12-31").cast("date"))


def decade_of(day: Column) -> Column:
    return (F.floor(F.year(day) / 10) * 10).cast("int")
