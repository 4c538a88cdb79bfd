"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant 2**27 + 1, used to split a double into two halves
# whose products with small integers are exact.
_SPLITTER = 134217729.0

# Characters stripped from the ends of source text: Unicode white space plus the
# ASCII information separators that Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
_SIGNED_DIGITS = r"^[+-]?[0-9]+$"


def ratio(num: Column, den: Column) -> Column:
    """Floating-point division; NULL for a zero or NULL denominator, never an error."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def percent(num: Column, den: Column) -> Column:
    """``ratio`` times 100, neither rounded nor clamped."""
    return ratio(num, den) * F.lit(100.0)


def round_half_away(value: Column, places: int) -> Column:
    """Round a double half away from zero on its exact binary value.

    Spark's ``round`` decides on the shortest decimal text of the double, so
    65.225 (really 65.2249999...) would become 65.23. Here the scaled value
    ``|x| * 10**places`` is formed together with its exact rounding error
    (Dekker's two-product), so a product that lands on ``.5`` only because of
    floating-point rounding is decided by the sign of that error.
    """
    scale = float(10 ** places)
    a = F.abs(value.cast("double"))
    p = a * F.lit(scale)
    t = a * F.lit(_SPLITTER)
    hi = t - (t - a)
    lo = a - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    base = F.floor(p).cast("double")
    frac = p - base
    up = (frac > F.lit(0.5)) | ((frac == F.lit(0.5)) & (err >= F.lit(0.0)))
    rounded = F.when(up, base + F.lit(1.0)).otherwise(base) / F.lit(scale)
    signed = F.when(value < F.lit(0.0), -rounded).otherwise(rounded)
    # Add 0.0 so that a negative value rounding to zero gives 0.0, not -0.0.
    return signed + F.lit(0.0)


def strip_text(text: Column) -> Column:
    """Remove surrounding white space (including tabs and non-breaking spaces)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def parse_to_par(text: Column) -> Column:
    """Parse to-par text: stripped; 'E'/'e' is 0; a signed ASCII integer is itself; else NULL."""
    s = strip_text(text)
    return (
        F.when(s.isin("E", "e"), F.lit(0))
        .when(s.rlike(_SIGNED_DIGITS), s.try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def parse_int_strict(text: Column, what: str, target: str = "bigint") -> Column:
    """Integer from stripped text; a NULL or unparsable value stops the job."""
    s = strip_text(text)
    parsed = F.when(s.rlike(_SIGNED_DIGITS), s.try_cast(target))
    return F.when(parsed.isNull(), F.raise_error(F.lit(f"missing or malformed {what}"))).otherwise(parsed)


def date_prefix(text: Column) -> Column:
    """The first ten characters of an ISO date-time text as a date, with no time-zone shift."""
    return F.substring(text, 1, 10).cast("date")


def nonempty(text: Column) -> Column:
    """True when text is neither NULL nor the empty string."""
    return text.isNotNull() & (text != F.lit(""))


def result_letter(points_for: Column, points_against: Column) -> Column:
    """'W', 'L' or 'T' from one side's view; a NULL score falls through to 'T'."""
    return (
        F.when(points_for > points_against, F.lit("W"))
        .when(points_for < points_against, F.lit("L"))
        .otherwise(F.lit("T"))
    )
