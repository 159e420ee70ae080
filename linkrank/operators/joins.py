"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sides with at most this many rows are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 1 << 20


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast only when a row count proves it small.

    The count is one cheap job; above ``max_rows`` the side is returned as is
    and the planner shuffles both sides instead.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
