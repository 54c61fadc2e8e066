"""Broadcasting small lookup sides only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side that is shipped to every executor; above it the join shuffles.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``max_rows`` rows, else leave it to a shuffle.

    Meant for vocabulary-derived lookups (their size does not grow with the fact tables);
    the check is a bounded ``limit(max_rows + 1).count()`` over that lookup only.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
