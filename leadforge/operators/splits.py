"""Split searches: the narrower searches sent where a search reached the result cap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.operators.ingest import parse_places, read_search_pages
from leadforge.ordering import materialize
from leadforge.profile import DEFAULT_PROFILE, Profile


def _with_type_key(searches: DataFrame) -> DataFrame:
    """A missing included type as '', so that searches join on equal keys."""
    return searches.withColumn("included_type", F.coalesce("included_type", F.lit("")))


def split_places(split_searches: DataFrame, split_responses: DataFrame) -> DataFrame:
    """Places that the split searches returned, as parsed places with the split id in ``search_seq``.

    Pages are read like those of any search.  Pages of unknown split searches are left out.
    """
    pages = split_responses.select(
        F.col("split_id").cast("string").alias("query"), F.lit(None).cast("string").alias("included_type"),
        "page_no", "http_status", "body", "fetched_at")
    places = parse_places(read_search_pages(pages)).withColumn("search_seq", F.col("query").cast("long"))
    searches = _with_type_key(split_searches).select(
        F.col("split_id").alias("search_seq"), "query", "included_type", F.col("query").alias("search_query"))
    return places.drop("query", "included_type", "search_query").join(searches, "search_seq")


def split_yield(split_searches: DataFrame, split_responses: DataFrame, search_responses: DataFrame,
                businesses: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per split search with landed pages, its places and how many of them nobody knew before it.

    A place is new if it is neither stored nor among the places of the capped parent search.  Each
    split search is judged alone, so one that only repeats its neighbour still counts its places.
    """
    search = ["query", "included_type"]
    found = materialize(split_places(split_searches, split_responses).groupBy(
        F.col("search_seq").alias("split_id"), *search, "place_id").agg(F.count(F.lit(1)).alias("times")))
    parents = _with_type_key(search_responses).join(_with_type_key(split_searches).select(*search), search, "left_semi")
    seen = parse_places(read_search_pages(parents)).select(*search, "place_id")
    new = found.join(businesses.select("place_id"), "place_id", "left_anti").join(seen, [*search, "place_id"], "left_anti")
    totals = found.groupBy("split_id").agg(F.sum("times").alias("result_count"), F.count(F.lit(1)).alias("places"))
    landed = split_searches.join(split_responses.select("split_id"), "split_id", "left_semi")
    counted = landed.join(totals, "split_id", "left").join(
        new.groupBy("split_id").agg(F.count(F.lit(1)).alias("new_places")), "split_id", "left").fillna(
            0, ["result_count", "places", "new_places"])
    return counted.select("split_id", "query", "lat", "lng", "radius_meters", "result_count",
                          (F.col("result_count") >= profile.capped_result_count).alias("capped"), "places", "new_places")
