"""Floating-point helpers that compare results at nine decimal places and treat rounding error as zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when

DECIMALS = 9
EPSILON = 10.0**-DECIMALS


def as_column(value: Column | str) -> Column:
    """Resolve a column or column name to a ``Column``, as the built-in functions do."""
    return col(value) if isinstance(value, str) else value


def snap_to_zero(value: Column | str) -> Column:
    """Replace values with magnitude below ``EPSILON`` with zero, preserving nulls."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(as_column(value))


def quantize(value: Column | str) -> Column:
    """Convert a value to integer units of ``EPSILON``, so summation order cannot break ties."""
    return rint(as_column(value) * 10.0**DECIMALS).cast("long")


def finite_or_null(value: Column | str) -> Column:
    """Cast a value to double, replacing NaN and infinity with null."""
    number = as_column(value).cast("double")
    return when(F.abs(number) < float("inf"), number)
