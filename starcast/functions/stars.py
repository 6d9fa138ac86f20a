"""Parsing and validation of ratings, which consist of a user ID, a business ID and one to five stars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnan, substring, when

from starcast.functions.numeric import as_column

MIN_STARS = 1.0
MAX_STARS = 5.0

# Cold-start fallback when there is no data for either the user or the business.
DEFAULT_STARS = 3.75

# A valid rating string is exactly one digit from 1 to 5 with an optional fractional part.
STARS_PATTERN = r"\A[1-5](\.[0-9]+)?\z"

# Header lines are detected by the name of their last column.
HEADER_SUFFIX = "stars"


def parse_stars(text: Column | str) -> Column:
    """Parse a rating and truncate it to an integer (``4.5`` becomes 4). Return null for invalid input."""
    return when(
        as_column(text).rlike(STARS_PATTERN), substring(text, 1, 1).try_cast("int")
    )


def is_header(text: Column | str) -> Column:
    """Check whether a line, or its last field, is a CSV header. Headers can appear anywhere in concatenated files."""
    return as_column(text).endswith(HEADER_SUFFIX).eqNullSafe(True)


def is_valid_id(text: Column | str) -> Column:
    """Check that an ID is neither null nor empty. IDs are never trimmed or case-folded."""
    column = as_column(text)
    return column.isNotNull() & (column != "")


def has_valid_ids() -> Column:
    """Check that a row has a valid ``user_id`` and ``business_id``."""
    return is_valid_id("user_id") & is_valid_id("business_id")


def clamp_stars(
    score: Column | str, low: float = MIN_STARS, high: float = MAX_STARS
) -> Column:
    """Clamp a score to the rating range. Null and NaN are preserved rather than replaced with a bound."""
    column = as_column(score)
    return (
        when(column < low, low)
        .when((column > high) & ~isnan(column), high)
        .otherwise(column)
    )
