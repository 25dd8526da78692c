"""Join helpers: broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension side is broadcast only when it has at most this many rows;
# beyond it the join falls back to a shuffle join that Spark sizes itself.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``side`` for broadcast when it provably holds at most ``max_rows``.

    The check is one ``count`` on the (small, already filtered) side; only
    a number comes back to the driver.  Larger sides are joined by shuffle.
    """
    n = side.limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side
