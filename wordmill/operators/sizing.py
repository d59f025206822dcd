"""Broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may have and still be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for a broadcast join when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it is cheap for the small
    derived tables it is meant for (positions, word lists, block summaries).
    Beyond the bound the frame is returned unhinted and the join shuffles.
    """
    n = df.limit(int(max_rows) + 1).count()
    return F.broadcast(df) if n <= max_rows else df
