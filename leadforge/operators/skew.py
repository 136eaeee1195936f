"""Joins that stay balanced when one key holds a large share of the rows.

A chain's domain, a central phone number or a shared organization can own a
third of all listings.  A plain shuffle join sends every row of such a key
to one task.  ``lookup_join`` attaches a one-row-per-key table to a large
table in two parts: keys whose row count reaches ``hot_rows`` are joined by
broadcast (their number is at most total rows / ``hot_rows``, which bounds
the broadcast), all other keys by an ordinary shuffle join.  The split is
purely physical: any threshold gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 1_000_000


def by_shuffle(rows: DataFrame) -> DataFrame:
    """``rows`` as a side that joins must shuffle, not broadcast.

    Spark estimates a table from the size of its files.  Rows that were multiplied since, such as one
    per grid cell or per spelling, may be a hundred times as large, and a broadcast passes through the
    driver's memory.
    """
    return rows.hint("merge")


def lookup_join(big: DataFrame, small: DataFrame, key: str | list[str], weight: str | None, how: str = "left",
                hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Join ``small`` (unique on ``key``, one column or several) onto ``big``.

    ``weight`` is a column of ``small`` estimating how many ``big`` rows carry
    each key (a stored count may be stale; it only routes rows).  Without one
    the join is left to adaptive execution's skew handling.
    """
    if weight is None:
        return big.join(small, key, how)
    keys = [key] if isinstance(key, str) else list(key)
    hot = small.filter(F.col(weight) >= hot_rows)
    hot_keys = hot.select(*[F.col(k).alias(f"_hot_{k}") for k in keys], F.lit(True).alias("_is_hot"))
    match = None
    for k in keys:
        eq = big[k] == hot_keys[f"_hot_{k}"]
        match = eq if match is None else match & eq
    flagged = big.join(F.broadcast(hot_keys), match, "left").drop(*[f"_hot_{k}" for k in keys])
    hot_part = flagged.filter(F.col("_is_hot").isNotNull()).drop("_is_hot").join(F.broadcast(hot), keys, how)
    cold_small = small.filter(F.col(weight).isNull() | (F.col(weight) < hot_rows))
    if how == "inner":  # in which Spark might broadcast ``big``
        cold_small = by_shuffle(cold_small)
    cold_part = flagged.filter(F.col("_is_hot").isNull()).drop("_is_hot").join(cold_small, keys, how)
    return hot_part.unionByName(cold_part)
