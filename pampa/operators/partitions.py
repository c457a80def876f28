"""Spreading CPU-heavy work over the cluster when the input arrives in few pieces.

A Parquet file written as one large row group is read by one task, whatever
the split size, so regular-expression cleaning, HTML extraction or gunzip after
such a scan would run on a single core.  ``spread`` repartitions round-robin
only when a DataFrame has very few partitions: fewer than twice the cluster's
parallelism and fewer than ``SMALL_INPUT_PARTITIONS``.  Large inputs, and the
outputs of shuffles, always have more, so no extra exchange is added at scale;
an input small enough to trigger it is cheap to move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Below this many partitions an input counts as small enough to redistribute.
SMALL_INPUT_PARTITIONS = 64


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` redistributed over ``min_partitions`` (default: twice the parallelism) if it has very few."""
    target = min_partitions or 2 * df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= min(target, SMALL_INPUT_PARTITIONS):
        return df
    return df.repartition(target)
