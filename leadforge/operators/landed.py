"""Landed responses: which pages a search still lacks, and which rows no job can use."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadforge.operators.pages import site_requests
from leadforge.profile import DEFAULT_PROFILE, Profile
from leadforge.schemas import SEARCH_PAGE
from leadforge.sources.tables import stored

OUTCOMES = ("unlinked", "failed", "unreadable", "usable")


def _is_one_value(text: Column) -> Column:
    """Whether ``text`` is one JSON value with nothing but white space around it.

    The JSON functions stop reading at the end of the first value.  In a list, text behind it is an
    error, or closes the list early; then a longer list doesn't have more elements.
    """
    length = lambda rest: F.json_array_length(F.concat(F.lit("["), text, F.lit(rest)))
    return F.coalesce((length(",0]") == 2) & (length(",0,0]") == 3), F.lit(False))


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is one whole JSON object."""
    return F.json_object_keys(text).isNotNull() & _is_one_value(text)


def is_json_array(text: Column) -> Column:
    """Whether ``text`` is one whole JSON array."""
    return F.json_array_length(text).isNotNull() & _is_one_value(text)


def search_fetch_gaps(plan: DataFrame, search_log: DataFrame, search_responses: DataFrame) -> DataFrame:
    """The next page to request of every incomplete search: query, included_type, page_no, landed, logged.

    Looks at planned searches that are not logged and at all that have landed rows.  A search's
    pages are followed from the first one; it is complete at a readable page without a successor.
    ``landed`` tells a page that came back unusable from one that never came.
    """
    search = ["query", "included_type"]
    typed = lambda df: df.withColumn("included_type", F.coalesce("included_type", F.lit("")))
    responses, logged = typed(search_responses), typed(search_log).select(*search).distinct()
    page = F.from_json("body", SEARCH_PAGE)
    good = F.coalesce((F.col("http_status") == 200) & is_json_object(F.col("body")), F.lit(False))
    goes_on = (F.coalesce(F.size(page["places"]), F.lit(0)) > 0) & (F.coalesce(page["nextPageToken"], F.lit("")) != "")
    pages = responses.filter("page_no >= 1").select(*search, "page_no", good.alias("good"), (good & ~goes_on).alias("final")) \
        .groupBy(*search, "page_no").agg(F.max("good").alias("good"), F.max("final").alias("final"))
    place = F.row_number().over(Window.partitionBy(*search).orderBy("page_no"))
    followed = pages.withColumn("_place", place).filter("page_no = _place").groupBy(*search).agg(
        F.min(F.when(~F.col("good") | F.col("final"), F.struct("page_no", "good"))).alias("stop"),
        F.max("page_no").alias("last"))
    searches = typed(plan).select(*search).join(logged, search, "left_anti").union(responses.select(*search)).distinct()
    return searches.join(followed, search, "left").filter(~F.coalesce("stop.good", F.lit(False))).join(
        logged.withColumn("_logged", F.lit(True)), search, "left").select(
            "query", F.nullif("included_type", F.lit("")).alias("included_type"),
            F.coalesce("stop.page_no", F.col("last") + 1, F.lit(1)).cast("int").alias("page_no"),
            F.col("stop").isNotNull().alias("landed"), F.col("_logged").isNotNull().alias("logged"))


def _judged(source: str, rows: DataFrame, keys: dict[str, Column], requests: DataFrame, readable: Column,
            linked: str = "true") -> DataFrame:
    """``rows`` with ``source`` and ``outcome``; ``requests`` holds the known values of ``keys``.

    Only keys that no request has are joined to the rows.  They are few, so the bodies stay in place.
    """
    unknown = stored(rows.select(*[c.alias(k) for k, c in keys.items()]).distinct()
                     .join(requests, list(keys), "left_anti"), f"unlinked-{source}")
    unknown = unknown.select(*[F.col(k).alias(f"_{k}") for k in keys], F.lit(True).alias("_unlinked"))
    same = reduce(and_, [c.eqNullSafe(F.col(f"_{k}")) for k, c in keys.items()])
    outcome = F.when(F.col("_unlinked").isNotNull() | ~F.expr(linked), "unlinked") \
        .when(F.coalesce(F.col("http_status") != 200, F.lit(True)), "failed").when(~readable, "unreadable").otherwise("usable")
    return rows.join(unknown, same, "left").select(F.lit(source).alias("source"), outcome.alias("outcome"), *rows.columns)


def judge_landed_rows(plan: DataFrame, search_responses: DataFrame, split_searches: DataFrame,
                      split_responses: DataFrame, route_requests: DataFrame, route_responses: DataFrame,
                      businesses: DataFrame, site_pages: DataFrame, profile: Profile = DEFAULT_PROFILE) -> dict[str, DataFrame]:
    """The landed tables by name, each row with its ``source`` and ``outcome``.

    ``unlinked`` rows answer no known request, ``failed`` ones have a status other than 200, and
    ``unreadable`` ones no body of the expected form.  The first that fits is a row's outcome.
    """
    type_key = F.coalesce("included_type", F.lit(""))
    sites = site_requests(businesses.filter("website <> ''"), profile).select(F.col("url").alias("site_url"))
    judged = [
        ("search_responses", search_responses, {"search": F.col("query"), "search_type": type_key},
         plan.select(F.col("query").alias("search"), type_key.alias("search_type")),
         is_json_object(F.col("body")), "page_no is not null"),
        ("split_responses", split_responses, {"split": F.col("split_id")},
         split_searches.select(F.col("split_id").alias("split")), is_json_object(F.col("body"))),
        ("route_responses", route_responses, {"run": F.col("run_id"), "batch": F.col("batch_id")},
         route_requests.select(F.col("run_id").alias("run"), F.col("batch_id").alias("batch")),
         is_json_array(F.col("body"))),
        ("site_pages", site_pages, {"site_url": F.col("url")}, sites, F.col("html").isNotNull()),
    ]
    return {source: _judged(source, *rest) for source, *rest in judged}


def count_outcomes(judged: dict[str, DataFrame]) -> DataFrame:
    """Rows per source and outcome, zeros included: source, outcome, row_count."""
    counts = [rows.agg(F.lit(source).alias("source"), *[F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES])
              for source, rows in judged.items()]
    return reduce(DataFrame.unionByName, counts).unpivot("source", list(OUTCOMES), "outcome", "row_count")
