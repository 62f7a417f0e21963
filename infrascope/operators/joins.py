"""Join helpers: broadcast only what is proven small.

Dimension tables (region members, link weights, calendars) and per-run
tables (run definitions, run years) are small, but they still grow with the
model's configuration. Rather than hinting a broadcast blindly, the side's
bytes are added up first, and it is only hinted when they are within the limit;
beyond it the join is left to the planner, which shuffles both sides and, with
adaptive execution on, splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table hinted for broadcast, as the bytes of its rows written as JSON.
BROADCAST_BYTES = 64 << 20


def small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint if its rows take at most ``max_bytes`` as JSON."""
    size = df.select(F.octet_length(F.to_json(F.struct("*"))).alias("n")).agg(F.sum("n")).first()[0]
    return F.broadcast(df) if (size or 0) <= max_bytes else df
