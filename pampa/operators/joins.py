"""Joins against small tables: broadcast only after the size is checked.

A broadcast copies one side to every executor, so it is safe only when that
side is known to be small.  ``bounded_broadcast`` counts at most
``max_rows + 1`` rows of the candidate side (a cheap, short job) and marks it
for broadcast only below the bound; above it the join stays an ordinary
shuffle join, so a larger-than-expected catalog or split list slows the job
down instead of exhausting executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold: catalogs, per-task and per-split counts.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, else unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
