"""Dense row numbering (surrogate keys) without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into
one task.  Here the rows are range-partitioned and sorted by the ordering,
frozen with a reliable checkpoint so that every later pass sees the same
partitions, and numbered as

    key = (rows in all earlier partitions) + (position inside the partition) + 1.

The per-partition counts (one row per partition, so bounded by the partition
count) are brought to the driver and joined back as a small local table.
The only full shuffle is the range exchange that any global ordering needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id puts the partition index above bit 33 and the
# row's position inside the partition below it.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    key_name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_name`` numbering the rows 1..N in ``order``.

    ``order`` must be a total order up to rows that are identical in the
    columns kept downstream; ties are otherwise numbered in an arbitrary but
    fixed order.  Needs the session's checkpoint directory, which on a
    cluster must be a shared folder.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    frozen = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)

    mid = F.col("__mid")
    positioned = (
        frozen.withColumn("__mid", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright(mid, _POSITION_BITS))
        .withColumn("__pos", mid.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
        .drop("__mid")
    )
    # One row per non-empty partition: a result bounded by the partition count.
    counts = sorted(tuple(r) for r in positioned.groupBy("__part").count().collect())
    starts = [0, *accumulate(n for _, n in counts)][:-1]
    offsets = spark.createDataFrame(
        [(p, s) for (p, _), s in zip(counts, starts)], "__part long, __offset long"
    )
    numbered = positioned.join(F.broadcast(offsets), "__part").withColumn(
        key_name, (F.col("__offset") + F.col("__pos") + 1).cast("long")
    )
    return numbered.drop("__part", "__pos", "__offset")


def rows_below(df: DataFrame, value: str) -> DataFrame:
    """Every distinct ``value`` with the number of rows that have a strictly lower one, as ``below``.

    Values are counted, spread by ranges and summed up within each range; the ranges' totals, one row per partition,
    give what lies before each.  So no task sees all values.  NULL counts as the lowest.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value).asc_nulls_first()
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__rows")).repartitionByRange(parts, order)
    counts = counts.withColumn("__part", F.spark_partition_id()).checkpoint()
    inside = F.sum("__rows").over(Window.partitionBy("__part").orderBy(order)) - F.col("__rows")
    totals = counts.groupBy("__part").agg(F.sum("__rows").alias("__total"))
    # One row per partition, so a single task can run over them.
    before = totals.select("__part", (F.sum("__total").over(Window.orderBy("__part")) - F.col("__total")).alias("__before"))
    return counts.withColumn("__inside", inside).join(F.broadcast(before), "__part").select(value, (F.col("__inside") + F.col("__before")).alias("below"))
