"""Physical-plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default cap for broadcasting a planning table, in rows.  Planning tables
# have a few narrow columns (under 64 bytes a row), so this keeps a broadcast
# below about 64 MB; bigger tables are joined by shuffle instead.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Hint a broadcast of ``df`` only when its row count is proven small.

    ``df`` should be persisted or checkpointed first so that counting it is
    cheap and the join reads the same rows.  Above the cap the join stays a
    shuffle join, which adaptive execution may still split for skew.
    """
    limit = DEFAULT_BROADCAST_ROWS if max_rows is None else max_rows
    n = df.count()
    return F.broadcast(df) if n <= limit else df
