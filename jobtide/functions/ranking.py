"""Ranks over a whole table without funnelling it through one task.

``row_number()`` over a window with no partition key moves every row into a
single task. ``with_global_rank`` instead range-partitions on the sort key,
sorts inside each partition, counts the rows of each partition and adds the
partition's offset to each row's position in it. Only the per-partition
counts (one row per partition) are gathered, and they are broadcast back.

The sort key must be a total order (end it with a unique column) so that the
ranks do not depend on how rows arrive from the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def with_global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                     num_partitions: int | None = None, materialize: bool = True) -> DataFrame:
    """``df`` plus ``rank_col`` = 1..n in ``order``; rows keep their columns.

    The sorted rows are checkpointed to the shared checkpoint folder, so the
    counting pass and the numbering pass read the same partitions.
    """
    spark = df.sparkSession
    ranges = [num_partitions, *order] if num_partitions else order  # else adaptive execution sets the number
    ordered = df.repartitionByRange(*ranges).sortWithinPartitions(*order)
    numbered = ordered.withColumn("_row_id", F.monotonically_increasing_id())
    if materialize:
        from jobtide.session import checkpoint_root

        checkpoint_root(spark)
        numbered = numbered.checkpoint(eager=True)
    numbered = (numbered
                .withColumn("_part", F.shiftright("_row_id", _POS_BITS))
                .withColumn("_pos", F.col("_row_id").bitwiseAND(F.lit((1 << _POS_BITS) - 1))))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = numbered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint")) \
        .drop("_row_id", "_part", "_pos", "_offset")


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ranks 1..k.

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition, so the numbering window sees only k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
