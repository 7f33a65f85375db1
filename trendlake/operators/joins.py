"""Join helpers that broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.session import checkpointed

# Rows up to which a derived lookup side (one row per snapshot, per category item,
# per region...) is broadcast.  Larger sides take a shuffle join instead.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_side(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Materialise a small derived side and mark it for broadcast when it is small.

    The side is checkpointed to the shared folder, counted, and wrapped in a
    broadcast hint only when the count is within ``row_limit``; otherwise the
    plain DataFrame is returned and Spark picks a shuffle join (with adaptive
    skew splitting).  The count is the proof of the size bound.
    """
    stored = checkpointed(df)
    return F.broadcast(stored) if stored.count() <= row_limit else stored
