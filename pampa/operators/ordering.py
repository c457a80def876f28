"""Exact consecutive positions without funnelling a group through one task.

``row_number()`` over a window puts a whole group in one task, which fails
when one crawl holds a third of the index.  Instead the rows are range-sorted
over all tasks; every row learns its index inside its task from
``monotonically_increasing_id``; a small table of per-(task, group) counts,
one row per task and group it touches, gives each group's start in each task.
The only exchange of the big data is the sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pampa.operators.joins import bounded_broadcast

_ROW_BITS = 33


def consecutive_positions(df: DataFrame, group_cols: list[str], order_cols: list[str],
                          name: str = "position", checkpoint: bool = True) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... within each group in ``order_cols`` order.

    Rows equal in all order columns get distinct consecutive positions.  The
    sorted rows are checkpointed so that row ids stay fixed if a task is
    recomputed after an executor is lost.
    """
    keys = [*group_cols, *order_cols]
    s = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    s = s.withColumn("_mid", F.monotonically_increasing_id())
    if checkpoint:
        s = s.checkpoint(eager=True)
    s = s.withColumn("_task", F.shiftright("_mid", _ROW_BITS)).withColumn(
        "_idx", F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1)
    )
    per_task = s.groupBy(*group_cols, "_task").agg(
        F.count("*").alias("_n"), F.min("_idx").alias("_idx0")
    )
    w = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = per_task.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # At most one row per task and group it touches: tasks + groups rows.
    out = s.join(bounded_broadcast(per_task.drop("_n")), [*group_cols, "_task"])
    pos = (F.col("_before") + F.col("_idx") - F.col("_idx0")).cast("bigint")
    return out.withColumn(name, pos).drop("_mid", "_task", "_idx", "_idx0", "_before")
