"""Dense row numbers over a sort order without funnelling rows into one task.

``row_number()`` over a window with no PARTITION BY moves every row to a
single task, and a window partitioned by a low-cardinality group (a shard, a
hot campaign) leaves one task holding that whole group. Instead the rows are
range-partitioned on the sort order (range bounds split even a hot group
across many tasks) and sorted within each partition. A row's number is then
its place inside its partition plus the number of rows of the same group in
all earlier partitions. Only one small row per (partition, group) is combined
centrally, and that table is bounded by the number of partitions plus the
number of groups, so it is safe to broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockpulse.sources.warehouse import materialize


def with_ordinal(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "ordinal",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` within its ``partition_by`` group.

    Rows that tie on every sort key get consecutive numbers in an arbitrary
    order, exactly as ``row_number()`` does.
    """
    groups = list(partition_by)
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    shuffled = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    # Stored once: range bounds are sampled anew each time a plan runs, so counting and numbering must read
    # the same partitions from one copy.
    ranged = materialize(
        shuffled.sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    per_part = ranged.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first")
    )
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", *groups, "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    small = offsets.select([F.col(c).alias(f"_o{c}") for c in offsets.columns])
    # Null-safe on the groups, so rows whose group value is NULL keep their number.
    match = F.col("_part") == F.col("_o_part")
    for g in groups:
        match = match & F.col(g).eqNullSafe(F.col(f"_o{g}"))
    numbered = ranged.join(F.broadcast(small), match, "inner").select(
        *ranged.columns, F.col("_o_first").alias("_first"), F.col("_o_offset").alias("_offset")
    )
    position = F.col("_offset") + (F.col("_seq") - F.col("_first")) + F.lit(1)
    return numbered.withColumn(name, position.cast("bigint")).drop("_part", "_seq", "_first", "_offset")
