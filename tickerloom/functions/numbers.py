"""Numeric parsing and cleaning helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts "NaN", "1d" and hexadecimal, none of which is valid market data.
DECIMAL_PATTERN = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"


def nan_to_null(value: Column) -> Column:
    """Replace NaN and infinities with null, since they would otherwise sort as extreme values."""
    return F.when(F.abs(value) < math.inf, value)


def is_finite_sql(value: str) -> str:
    """Return the ``nan_to_null`` predicate as SQL, which is much faster to build for many columns."""
    return f"abs({value}) < double('inf')"


def safe_number(text: Column) -> Column:
    """Parse a string as a double, returning null unless it is a finite decimal number."""
    return F.when(text.rlike(DECIMAL_PATTERN), nan_to_null(text.try_cast("double")))


def strict_double(value: Column) -> Column:
    """Cast to double, failing the query if a non-null value cannot be converted."""
    number = value.try_cast("double")
    cast_error = F.raise_error(F.concat(F.lit("not a number: "), value.cast("string")))
    return F.when(value.isNotNull(), F.coalesce(number, cast_error))


def fill_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two row counts as decimals to avoid 64-bit integer overflow."""
    return left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)")
