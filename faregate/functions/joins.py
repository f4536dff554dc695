"""Join helpers that broadcast a side only behind a check of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup this small is copied to every executor instead of shuffling the
# large side; above it the planner's shuffle join takes over.
BROADCAST_ROW_LIMIT = 1_000_000


def sized_broadcast(lookup: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``lookup`` for broadcast when it holds at most ``row_limit`` rows.

    The count runs on the lookup only (a dimension table, never the fact
    side). Larger lookups are returned unmarked, so the join falls back to a
    shuffle (sort-merge) join with adaptive skew handling.
    """
    if lookup.limit(row_limit + 1).count() <= row_limit:
        return F.broadcast(lookup)
    return lookup
