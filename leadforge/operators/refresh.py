"""Few searches that together find every known place again: a greedy cover, chosen in parallel.

Taking the search with the most new places again and again needs one step per search.  But searches
that share no open place don't affect each other, so every search that beats all those it shares one
with can be taken at once: nothing taken before its turn could have changed its number of new places.
Numbers within ``TOLERANCE`` of each other count as equal here and are settled by a hash, which keeps
chains of searches that wait for one another short.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadforge.operators.ingest import parse_places, read_search_pages
from leadforge.ordering import global_row_number, materialize

#: Least share of the best search's new places that a search taken in its stead adds.
TOLERANCE = 0.91
#: Steps whose running total is summed in one task.
BLOCK = 100_000


def found_places(search_responses: DataFrame) -> DataFrame:
    """``(search, place_id)``, each once; ``search`` holds the query and the type, '' if it has none."""
    typed = search_responses.withColumn("included_type", F.coalesce("included_type", F.lit("")))
    return parse_places(read_search_pages(typed)).filter("place_id <> ''").select(
        F.struct("query", "included_type").alias("search"), "place_id").distinct()


def greedy_cover(found: DataFrame) -> DataFrame:
    """``(search, level, pass, new_places)`` of the searches taken; by falling level, then by pass.

    In that order each search adds ``new_places`` that no earlier one has, at least ``TOLERANCE`` of
    the most that any other could add.
    """
    open_, taken = materialize(found), []
    while not open_.isEmpty():
        gains = open_.groupBy("search").agg(F.count(F.lit(1)).alias("gain"))
        level = F.floor(F.log(F.col("gain").cast("double")) / -math.log(TOLERANCE) + 1e-9)
        strength = F.struct(level.alias("level"), F.xxhash64("search").alias("tie"), "search", "gain")
        ranked = open_.join(gains.select("search", strength.alias("strength")), "search")
        best = materialize(ranked.groupBy("place_id").agg(F.max("strength").alias("best")))
        won = best.groupBy("best").agg(F.count(F.lit(1)).alias("won")).filter(F.col("won") == F.col("best.gain"))
        chosen = materialize(won.select("best.search", "best.level", F.lit(len(taken)).alias("pass"), F.col("won").alias("new_places")))
        taken.append(chosen)
        left = best.join(chosen.select("search"), F.col("best.search") == F.col("search"), "left_anti").select("place_id")
        open_ = materialize(open_.join(left, "place_id", "left_semi"))
    return reduce(DataFrame.union, taken) if taken else found.select(
        "search", F.lit(0).cast("long").alias("level"), F.lit(0).alias("pass"), F.lit(0).cast("long").alias("new_places"))


def refresh_searches(search_responses: DataFrame) -> DataFrame:
    """``(step, query, included_type, new_places, total_places)``: the searches to repeat, best first."""
    order = [F.col("level").desc(), F.col("pass"), F.col("new_places").desc(), F.col("search")]
    steps = global_row_number(greedy_cover(found_places(search_responses)), order, "step").withColumn(
        "block", F.floor((F.col("step") - 1) / BLOCK))
    sums = steps.groupBy("block").agg(F.sum("new_places").alias("sum"))  # one row per BLOCK searches
    earlier = sums.select("block", (F.sum("sum").over(Window.orderBy("block")) - F.col("sum")).alias("earlier"))
    total = F.sum("new_places").over(Window.partitionBy("block").orderBy("step")) + F.col("earlier")
    return steps.join(earlier, "block").select(
        "step", "search.query", F.nullif("search.included_type", F.lit("")).alias("included_type"), "new_places",
        total.alias("total_places"))
