"""Number parsing for the year and vehicle-count text fields.

A text parses when it is an optional sign, then digits with an optional point and optional
further digits (or a point and digits), then an optional exponent.  The value is kept only
when it is integral and fits the target type; anything else becomes null and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted numeric text, applied to text that has already been normalised (upper case).
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(E[+-]?[0-9]+)?$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"

TARGETS = ("int", "bigint")


def parse_integral(text: Column, target: str = "bigint") -> Column:
    """Parse normalised numeric text into ``int`` or ``bigint``; null when not integral.

    Plain integers are cast as they are.  In forms with a point or an exponent, the exponent
    moves the point through the digits: the number is integral if only zeros follow it, and
    the digits before it are cast, so no value is rounded on the way.
    """
    if target not in TARGETS:
        raise ValueError(f"unsupported target type {target!r}")
    parts = r"^([+-]?)0*([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"
    sign, whole, fraction, exponent = (F.regexp_extract(text, parts, i) for i in range(1, 5))
    digits = F.concat(whole, fraction)
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int"))
    point = F.length(whole) + F.greatest(F.least(shift, F.lit(10_000)), F.lit(-10_000))
    before = F.rpad(F.substring(digits, F.lit(1), F.greatest(point, F.lit(0))), point, F.lit("0"))
    after = F.substring(digits, F.greatest(point, F.lit(0)) + 1, F.length(digits))
    shifted = F.when(digits.rlike("^0*$"), F.lit("0")).when(after.rlike("^0*$"), before)
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast(target)).when(
        text.rlike(NUMBER), F.concat(sign, shifted).try_cast(target)
    )


def snapshot_age(snapshot_year: Column, year_made: Column) -> Column:
    """Vehicle age in the snapshot year; null when the year is unknown or out of range."""
    return F.try_subtract(snapshot_year.cast("int"), year_made)
