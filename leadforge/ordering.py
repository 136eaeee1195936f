"""Distributed 1-based row numbers over a total order.

``row_number()`` over an unpartitioned window moves every row into one
task.  Instead the rows are range-partitioned on the order keys and sorted
within each partition, then checkpointed so partition boundaries and order
are fixed.  A small per-partition count (one row per partition) gives each
partition its starting offset, and each row adds its position inside the
partition.  The only data on the driver is one count per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several branches of a plan, so
    expensive expressions (regex keys, parsed pages) are evaluated once and a
    lost executor re-reads the checkpoint instead of recomputing upstream.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (which must be total)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    fixed = sorted_df.checkpoint(eager=True)
    with_pos = fixed.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    counts = {r["_pid"]: r["c"] for r in with_pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("c")).collect()}
    offsets, running = [], 0
    for pid in range(fixed.rdd.getNumPartitions()):
        offsets.append(running)
        running += counts.get(pid, 0)
    offset_col = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1) \
        if offsets else F.lit(0).cast("long")
    return with_pos.withColumn(name, offset_col + F.col("_pos") + 1).drop("_pid", "_pos")
