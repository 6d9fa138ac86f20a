"""Column expressions for a row's physical position in a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import monotonically_increasing_id


def position_in_partition() -> Column:
    """Return the zero-based row index within a partition: the lower 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
