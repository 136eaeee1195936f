"""Buckets of a similarity search, in which every two rows of a bucket must meet.

A bucket with more than ``cap`` rows is cut into blocks, and each pair of blocks becomes a part of
its own, so one large group of near copies spreads over many tasks and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_buckets(rows: DataFrame, key: str, member: str, cap: int = 16_384) -> DataFrame:
    """Shuffle ``rows`` so that each bucket's rows, or each pair of its blocks, stand together.

    Adds ``part`` (equal for rows that meet) and ``block`` (a row's own block).  Two rows of the
    same block meet in one part only, and so do two rows of different blocks.  Rows come sorted by
    ``part`` within their partition.
    """
    large = rows.groupBy(key).count().where(F.col("count") > cap)
    if large.isEmpty():
        dealt = rows.withColumn("block", F.lit(0)).withColumn("part", F.xxhash64(key))
    else:
        blocks = F.ceil(F.coalesce("count", F.lit(1)) / F.lit(cap / 2)).cast("int")
        cut = rows.join(large, key, "left").withColumn("blocks", blocks).drop("count")
        cut = cut.withColumn("block", F.pmod(F.xxhash64(member), "blocks").cast("int"))
        met = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        pair = (F.least("block", "other"), F.greatest("block", "other"))
        dealt = met.withColumn("part", F.when(F.col("blocks") == 1, F.xxhash64(key)).otherwise(
            F.xxhash64(key, *pair))).drop("blocks", "other")
    return dealt.repartition("part").sortWithinPartitions("part")


def groups(batches: Iterator[pa.RecordBatch], key: str = "part") -> Iterator[pa.Table]:
    """Cut batches sorted by ``key`` into tables that never split the rows of one key."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.concat_tables([*held, pa.Table.from_batches([batch])])
        keys = table[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1], "left"))
        if last:
            yield table.slice(0, last)
        held = [table.slice(last)]
    yield from held


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of each run of two or more equal neighbours."""
    edges = np.flatnonzero(np.diff(values)) + 1
    starts, ends = np.r_[0, edges], np.r_[edges, len(values)]
    wide = ends - starts > 1
    return zip(starts[wide].tolist(), ends[wide].tolist())
