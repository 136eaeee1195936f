"""What the searches have not shown yet: unseen practices per town, and practices that are new."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.functions.keys import domain_key
from leadforge.operators.ingest import parse_places, read_search_pages, search_pages, search_type_key

#: Standard deviations between an estimate and its bounds, for 19 of 20 towns.
SPREAD = 1.96


def places_by_search(plan: DataFrame, search_responses: DataFrame) -> DataFrame:
    """``(metro_id, search_seq, place_id)``: which known places each planned search found."""
    typed = search_responses.withColumn("included_type", F.coalesce("included_type", F.lit("")))
    places = parse_places(read_search_pages(typed)).filter("place_id <> ''").select("query", "included_type", "place_id")
    searches = plan.select("metro_id", "search_seq", "query", F.coalesce("included_type", F.lit("")).alias("included_type"))
    return searches.join(places, ["query", "included_type"]).select("metro_id", "search_seq", "place_id").distinct()


def estimate_unseen(found: DataFrame) -> DataFrame:
    """Per metro, how many places its searches have missed, from those that only few of them found.

    If many places were found by a single search, many more were found by none.  The estimate is
    Chao's for repeated samples, which is a lower bound if some places are hard to find.  ``low`` and
    ``high`` hold the true number in 19 of 20 towns whose places are equally easy to find: the
    estimate's logarithm is taken to vary normally.  With one search there is nothing to compare.
    """
    per_place = found.groupBy("metro_id", "place_id").agg(F.count(F.lit(1)).alias("times"))
    places = per_place.groupBy("metro_id").agg(
        F.count(F.lit(1)).alias("found"), F.count_if(F.col("times") == 1).alias("once"), F.count_if(F.col("times") == 2).alias("twice"))
    searches = found.groupBy("metro_id").agg(F.count_distinct("search_seq").alias("searches"))
    a, b = F.col("once").cast("double"), F.col("twice") + F.lit(1.0)
    share = (F.col("searches") - 1) / F.col("searches")
    unseen = share * a * (a - 1) / (2 * b)
    variance = unseen + share ** 2 * a * (2 * a - 1) ** 2 / (4 * b ** 2) + share ** 2 * a ** 2 * (b - 1) * (a - 1) ** 2 / (4 * b ** 4)
    factor = F.exp(SPREAD * F.sqrt(F.log(1 + variance / unseen ** 2)))
    several = lambda value: F.when(F.col("searches") >= 2, value)
    return searches.join(places, "metro_id").select(
        "metro_id", "searches", "found", "once", "twice", several(unseen).alias("unseen"),
        several(F.when(unseen > 0, unseen / factor).otherwise(0.0)).alias("low"),
        several(F.when(unseen > 0, unseen * factor).otherwise(SPREAD * F.sqrt(variance))).alias("high"))


def unseen_businesses(plan: DataFrame, metro_areas: DataFrame, search_responses: DataFrame) -> DataFrame:
    """``estimate_unseen`` for every metro; one whose searches found nothing has zeros and no estimate."""
    estimates = estimate_unseen(places_by_search(plan, search_responses))
    return metro_areas.select("metro_id").join(estimates, "metro_id", "left").fillna(0, ["searches", "found", "once", "twice"])


def new_openings(search_log: DataFrame, search_responses: DataFrame, businesses: DataFrame, organizations: DataFrame) -> DataFrame:
    """Places that a search finds now although its earlier runs, none of them cut short, did not.

    A search counts if all its log rows have a time and were not capped; a place it shows after the
    latest of them (``missing_at``) has opened since.  Each place comes from its first sighting.
    ``organization_id`` is the organization that owns the website's domain, if one does.
    """
    typed = lambda df: df.withColumn("included_type", F.coalesce("included_type", F.lit("")))
    complete = F.coalesce(~F.col("capped") & F.col("searched_at").isNotNull(), F.lit(False))
    searches = typed(search_log).groupBy("query", "included_type").agg(
        F.min(complete).alias("complete"), F.max("searched_at").alias("missing_at")).filter("complete").drop("complete")
    later = typed(search_responses).join(searches, ["query", "included_type"]).filter("fetched_at > missing_at")
    pages = search_pages(later).withColumn("seen_at", F.timestamp_micros("fetched_micros"))
    shown = pages.select("query", "included_type", "page_no", "seen_at", F.posexplode("places").alias("position", "place_json"))
    seen_at = shown.select("query", "included_type", "page_no", "seen_at").distinct()
    places = parse_places(shown.drop("seen_at")).filter("place_id <> ''").join(businesses.select("place_id"), "place_id", "left_anti")
    details = ["name", "address", "phone", "website"]
    first = places.join(seen_at, ["query", "included_type", "page_no"]).groupBy("place_id").agg(
        F.min(F.struct("seen_at", "query", "included_type", "page_no", "position", *details)).alias("first")).select("place_id", "first.*")
    owners = organizations.filter("website_domain is not null").groupBy(F.col("website_domain").alias("domain")).agg(
        F.min("id").alias("organization_id"))
    return first.join(searches, ["query", "included_type"]).withColumn("domain", domain_key(F.col("website"))).join(
        owners, "domain", "left").select("place_id", *details, "missing_at", "seen_at", "organization_id")
