"""Lenient casts of text scalars: anything that does not parse becomes null.

ANSI mode is on in Spark 4, so a plain ``cast`` would fail the job on dirty text;
every cast here is a guarded ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal notation: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Whole numbers, optionally written with a zero fraction such as "120.0".
_INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def to_bigint(text: Column) -> Column:
    """Integer text (or a decimal with zero fraction) as bigint; anything else null."""
    trimmed = F.trim(text)
    whole = F.regexp_extract(trimmed, r"^([+-]?[0-9]+)", 1)
    return F.when(trimmed.rlike(_INTEGER_TEXT), whole.try_cast("bigint"))


def to_double(text: Column) -> Column:
    """Decimal-number text as double; words such as NaN or Infinity are null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DECIMAL_TEXT), trimmed.try_cast("double"))


def to_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text of a real calendar date as date; anything else null."""
    return F.when(text.rlike(_ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def half_away(value: Column, scale: int, precision: int) -> Column:
    """Round half away from zero to ``scale`` places, stored as decimal(precision, scale).

    Values that do not fit the decimal become null instead of failing the job.
    """
    return F.round(value, scale).try_cast(f"decimal({precision},{scale})")


def exact_mean(value: Column, in_scale: int, out_scale: int = 2, half_even: bool = False) -> Column:
    """Aggregate: the exact mean of a numeric column, rounded to ``out_scale`` places.

    Values are taken as decimals with ``in_scale`` places (a double by its shortest
    decimal text), summed in integer units, and the mean ``S / n`` is rounded with
    integer arithmetic — half away from zero, or half to even — so no intermediate
    floating-point or decimal rounding can tip a tie.  Null when no value is present.
    """
    def dec(number: int) -> Column:
        return F.lit(number).cast("decimal(38,0)")

    units = F.sum((value.cast(f"decimal(38,{in_scale})") * F.lit(10 ** in_scale)).cast("decimal(38,0)"))
    count = F.count(value).cast("decimal(38,0)")
    shift = out_scale - in_scale
    numerator = F.abs(units) * dec(10 ** shift) if shift >= 0 else F.abs(units)
    denominator = count if shift >= 0 else count * dec(10 ** -shift)
    remainder = F.pmod(numerator, denominator)
    floor_q = ((numerator - remainder) / denominator).cast("decimal(38,0)")
    twice = remainder * dec(2)
    if half_even:
        up = (twice > denominator) | ((twice == denominator) & (F.pmod(floor_q, dec(2)) == 1))
    else:
        up = twice >= denominator
    rounded = F.when(count > 0, F.when(up, floor_q + dec(1)).otherwise(floor_q))
    signed = F.when(units < 0, -rounded).otherwise(rounded)
    step = F.lit(10 ** -out_scale).cast(f"decimal({out_scale + 1},{out_scale})")
    return (signed * step).cast(f"decimal(38,{out_scale})")
