"""Dense sequential ids in a total order, without a single-partition window.

Rows are range-partitioned on the order columns and sorted within each
partition, then checkpointed so their placement is fixed even if an executor
is lost and work is recomputed.  Each row's id is the number of rows in
earlier partitions (a prefix sum over one count per partition, a table with
as many rows as partitions) plus its position in its own partition.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentimacro.session import checkpoint_root

_PID, _POS, _N, _OFF = "_id_part", "_id_pos", "_id_count", "_id_offset"


def assign_ids(df: DataFrame, order: list[str], id_col: str, start_after=0,
               partitions: int | None = None) -> DataFrame:
    """Adds ``id_col`` = start_after + 1, + 2, ... following ``order``.

    ``start_after`` is a number or a Column evaluated per row (for example a
    stored maximum attached to every row).  Rows equal in every order column
    get distinct ids in an unspecified order among themselves.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # The range boundaries are sampled from the input before the shuffle reads
    # it, so the input is kept while the checkpoint is written instead of
    # being computed twice; it is a cache only, recomputed if an executor is lost.
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        placed = (staged.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                  .checkpoint(eager=True))
    finally:
        staged.unpersist()
    tagged = (placed.withColumn(_PID, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()
                          - F.shiftleft(F.col(_PID).cast("long"), 33)))
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_N))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_OFF))
    base = start_after if hasattr(start_after, "_jc") else F.lit(int(start_after))
    return (tagged.join(F.broadcast(offsets), _PID)
            .withColumn(id_col, base.cast("long") + F.col(_OFF) + F.col(_POS) + F.lit(1))
            .drop(_PID, _POS, _OFF))
