"""Features derived from a single field of a user or business profile."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    datediff,
    lit,
    map_keys,
    octet_length,
    replace,
    split,
    try_multiply,
    when,
)

from starcast.functions.numeric import as_column

# The keys of a business's opening hours, in feature order.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Profile export conventions: empty friend list placeholder, category delimiter and date format.
NO_FRIENDS = "None"
CATEGORY_SEPARATOR = ", "
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def fans_squared(fans: Column | str) -> Column:
    """Return the squared follower count, or null on 64-bit overflow."""
    count = as_column(fans).cast("long")
    return try_multiply(count, count)


def friends_squared(friends: Column | str) -> Column:
    """Return the squared friend count, computed without splitting the comma-separated list."""
    text = as_column(friends)
    count = (octet_length(text) - octet_length(replace(text, lit(","))) + 1).cast(
        "long"
    )
    return count * count * (text != NO_FRIENDS).cast("long")


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    column = as_column(text)
    return when(column.rlike(DATE_PATTERN), column.try_cast("date"))


def tenure_days(member_since: Column | str, as_of: date) -> Column:
    """Count the days from sign-up to ``as_of``. The explicit date keeps features independent of the run date."""
    return datediff(lit(as_of.isoformat()).cast("date"), parse_date(member_since))


def category_set(categories: Column | str) -> Column:
    """Split a category list into distinct, untrimmed names. Return an empty array for null or empty input."""
    text = as_column(categories)
    names = array_distinct(split(text, CATEGORY_SEPARATOR))
    return when(text != "", names).otherwise(array().cast("array<string>"))


def open_days(hours: Column | str) -> Column:
    """Return the keys of the opening hours map, or an empty array if the map is null."""
    return coalesce(map_keys(hours), array().cast("array<string>"))


def weekday_flags(hours: Column | str) -> list[Column]:
    """Return a 0/1 flag for each day, Monday to Sunday, indicating whether it appears in the opening hours."""
    days = open_days(hours)
    return [array_contains(days, weekday).cast("int") for weekday in WEEKDAYS]
