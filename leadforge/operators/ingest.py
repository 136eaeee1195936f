"""Collect: search plan, landed result pages, place records and insert-if-absent.

Arrival order (search, page, position in page) decides which sighting of a
place is stored, so every step carries it explicitly; nothing relies on
physical row order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadforge.operators.landed import is_json_object
from leadforge.ordering import global_row_number, materialize
from leadforge.profile import DEFAULT_PROFILE, Profile
from leadforge.schemas import BUSINESSES, PLACE, SEARCH_PAGE

LATEST_MICROS = 2 ** 62


def search_type_key(included_type: Column) -> Column:
    """Included type as a search key: '' and NULL both mean a text search."""
    return F.nullif(included_type, F.lit(""))


def search_plan(metro_areas: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Every search to run: each metro, in metro_id order, with the typed then the text terms.

    Columns: search_seq, metro_id, query, included_type, center_lat, center_lng, radius_meters.
    """
    terms = [(t, t) for t in profile.typed_search_terms] + [(t, None) for t in profile.text_search_terms]
    per_metro = len(terms)
    term_array = F.array(*[F.struct(F.lit(i).alias("term_no"), F.lit(t).alias("term"),
                                    F.lit(ty).cast("string").alias("included_type"))
                           for i, (t, ty) in enumerate(terms, start=1)])
    metros = global_row_number(metro_areas, [F.col("metro_id").asc()], "metro_no")
    return metros.select("*", F.inline(term_array)).select(
        ((F.col("metro_no") - 1) * per_metro + F.col("term_no")).cast("long").alias("search_seq"),
        "metro_id",
        F.concat_ws(" ", F.concat(F.col("term"), F.lit(" in "), F.col("town")), F.col("state")).alias("query"),
        "included_type", "center_lat", "center_lng", "radius_meters",
    )


def pending_searches(plan: DataFrame, search_log: DataFrame) -> DataFrame:
    """Planned searches with no log row of the same query and type (NULL equals NULL, '' is NULL)."""
    done = search_log.select(F.col("query").alias("_q"), search_type_key(F.col("included_type")).alias("_t")).distinct()
    cond = (plan["query"] == done["_q"]) & plan["included_type"].eqNullSafe(done["_t"])
    return plan.join(done, cond, "left_anti")


QUADRANTS = (("NE", 1, 1), ("NW", 1, -1), ("SE", -1, 1), ("SW", -1, -1))


def search_split_plan(search_log: DataFrame, plan: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Four narrower searches for every logged search that hit the result cap.

    A capped search's circle of radius r is covered by four circles of radius
    r * sqrt(2) / 2 around the centres of its quadrant squares, r / 2 north or
    south and r / 2 east or west of the centre: each quadrant square of side
    r lies inside its circumscribed circle.  The centre and radius come from
    the latest capped log row that has them (by searched_at, then id), else
    from the planned search of the same query and type; a search with neither
    keeps its four rows with NULL centres.

    Columns: query, included_type, split_no, quadrant, center_lat,
    center_lng, radius_meters, parent_lat, parent_lng, parent_radius_meters,
    max_results.
    """
    log = search_log.withColumn("included_type", search_type_key(F.col("included_type")))
    located = F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("radius_meters").isNotNull()
    capped = F.coalesce(F.col("capped"), F.lit(False))
    groups = log.groupBy("query", "included_type").agg(
        F.max(capped.cast("int")).alias("_c"),
        F.max(F.col("result_count")).alias("max_results"),
        F.max(F.when(capped & located, F.struct(F.col("searched_at"), F.col("id"), F.col("lat"), F.col("lng"),
                                               F.col("radius_meters")))).alias("_at"),
    ).filter(F.col("_c") == 1)
    planned = plan.select(F.col("query").alias("_q"), F.col("included_type").alias("_t"), "center_lat", "center_lng",
                          F.col("radius_meters").alias("_r"))
    cond = (groups["query"] == planned["_q"]) & groups["included_type"].eqNullSafe(planned["_t"])
    parents = groups.join(planned, cond, "left").select(
        "query", "included_type", "max_results",
        F.coalesce(F.col("_at.lat"), F.col("center_lat")).alias("parent_lat"),
        F.coalesce(F.col("_at.lng"), F.col("center_lng")).alias("parent_lng"),
        F.when(F.col("_at").isNotNull(), F.col("_at.radius_meters")).otherwise(F.col("_r"))
        .alias("parent_radius_meters"),
    )
    quads = F.array(*[F.struct(F.lit(i).alias("split_no"), F.lit(q).alias("quadrant"), F.lit(ns).alias("ns"),
                               F.lit(ew).alias("ew")) for i, (q, ns, ew) in enumerate(QUADRANTS, start=1)])
    metres_per_degree = profile.earth_radius_miles * profile.metres_per_mile * 3.141592653589793 / 180.0
    half = F.col("parent_radius_meters") / F.lit(2.0)
    d_lat = half / F.lit(metres_per_degree)
    d_lng = half / (F.lit(metres_per_degree) * F.cos(F.radians(F.col("parent_lat"))))
    return parents.select("*", F.inline(quads)).select(
        "query", "included_type", "split_no", "quadrant",
        (F.col("parent_lat") + F.col("ns") * d_lat).alias("center_lat"),
        (F.col("parent_lng") + F.col("ew") * d_lng).alias("center_lng"),
        F.ceil(F.col("parent_radius_meters") * F.lit(2 ** 0.5 / 2)).cast("long").alias("radius_meters"),
        "parent_lat", "parent_lng", "parent_radius_meters", "max_results",
    )


def search_pages(search_responses: DataFrame) -> DataFrame:
    """Each search's landed pages that are read, up to its first stopping page.

    A repeated page counts once (earliest fetch).  A page stops its search
    when it failed, is not a JSON object, has no places, or has no next-page
    token; a failed or unreadable stopping page adds nothing.  Pages without
    a page number are skipped.  All pages of a search are shuffled to one
    place once; they are few.  Columns: query, included_type, page_no,
    fetched_micros (``LATEST_MICROS`` if unknown), places.
    """
    earliest = F.coalesce(F.unix_micros("fetched_at"), F.lit(LATEST_MICROS).cast("long"))
    # A page without a number has no place in its search's order and is not read.
    numbered = search_responses.filter(F.col("page_no").isNotNull()).repartition("query", "included_type")
    pages = numbered.groupBy("query", "included_type", "page_no").agg(
        F.min(F.struct(earliest.alias("t"), F.col("http_status").alias("status"), F.col("body").alias("body")))
        .alias("p"))
    parsed = pages.select(
        "query", "included_type", "page_no", F.col("p.t").alias("fetched_micros"), F.col("p.status").alias("status"),
        F.when(is_json_object(F.col("p.body")), F.from_json(F.col("p.body"), SEARCH_PAGE)).alias("doc"))
    failed = F.coalesce(F.col("status") != 200, F.lit(True)) | F.col("doc").isNull()
    no_places = F.coalesce(F.size("doc.places"), F.lit(0)) <= 0
    no_token = F.coalesce(F.col("doc.nextPageToken"), F.lit("")) == ""
    flagged = parsed.withColumn("failed", failed).withColumn("stops", failed | no_places | no_token)
    # Pages without a query belong to no search, so none of them stops another.
    own_stop = F.when(F.col("stops") & F.col("query").isNotNull(), F.col("page_no"))
    kept = flagged.withColumn("stop_at", F.min(own_stop).over(Window.partitionBy("query", "included_type"))) \
        .filter(F.col("stop_at").isNull() | (F.col("page_no") <= F.col("stop_at"))).filter(~F.col("failed"))
    return kept.select("query", "included_type", "page_no", "fetched_micros", F.col("doc.places").alias("places"))


def read_search_pages(search_responses: DataFrame) -> DataFrame:
    """One row per place on the pages of ``search_pages``: query, included_type, page_no, position, place_json."""
    return search_pages(search_responses).select(
        "query", "included_type", "page_no", F.posexplode("places").alias("position", "place_json"))


def _text_default(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def parse_places(place_pages: DataFrame) -> DataFrame:
    """Flatten place records to listing columns with the collect defaults.

    Absent or JSON-null fields: name ``Unknown``, other strings ``''``,
    numbers NULL, types an empty list.  Values are kept as given.
    """
    return _with_place_values(place_pages, ["query", "included_type", "page_no", "position"])


def _with_place_values(places: DataFrame, kept: list[str]) -> DataFrame:
    """The ``kept`` columns of places and the listing columns read from their ``place_json``."""
    return places.withColumn("_p", F.from_json(F.col("place_json"), PLACE)).select(
        *kept,
        _text_default(F.col("_p.id")).alias("place_id"),
        F.coalesce(F.col("_p.displayName.text"), F.lit("Unknown")).alias("name"),
        _text_default(F.col("_p.formattedAddress")).alias("address"),
        F.col("_p.location.latitude").alias("lat"),
        F.col("_p.location.longitude").alias("lng"),
        _text_default(F.col("_p.nationalPhoneNumber")).alias("phone"),
        _text_default(F.col("_p.websiteUri")).alias("website"),
        F.col("_p.rating").alias("rating"),
        F.col("_p.userRatingCount").alias("rating_count"),
        F.coalesce(F.col("_p.types"), F.array().cast("array<string>")).alias("types"),
        _text_default(F.col("_p.primaryType")).alias("primary_type"),
        F.col("query").alias("search_query"),
        F.col("place_json").alias("raw_json"),
    )


def runnable_places(pending: DataFrame, places: DataFrame) -> DataFrame:
    """Places of pending searches, tagged with the search's plan position."""
    p = pending.select("search_seq", F.col("query").alias("_q"), F.col("included_type").alias("_t"))
    cond = (places["query"] == p["_q"]) & search_type_key(places["included_type"]).eqNullSafe(p["_t"])
    return places.join(p, cond).drop("_q", "_t")


def ingest(businesses: DataFrame, arrivals: DataFrame, run_time: _dt.datetime | None = None) -> dict[str, DataFrame]:
    """Insert-if-absent by place id: first arrival wins; stored listings never change.

    ``arrivals`` are parsed places with ``search_seq``, ``page_no`` and
    ``position``.  Only their place records are compared and shuffled; the
    other columns are read again from the records of the new places, which
    are fewer.  Returns ``winners`` (arrivals that were inserted, with
    their new id) and ``inserted`` (new rows under the listing schema).
    """
    arrival = ["search_seq", "page_no", "position", "query", "included_type"]
    firsts = arrivals.groupBy("place_id").agg(F.min(F.struct(*arrival, F.col("raw_json").alias("place_json"))).alias("w"))
    firsts = firsts.select("place_id", "w.*")
    stored_ids = businesses.select("place_id")
    new = firsts.join(stored_ids, "place_id", "left_anti")
    max_id = businesses.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).collect()[0]["m"]
    numbered = global_row_number(new, [F.col("search_seq"), F.col("page_no"), F.col("position")], "arrival_no")
    winners = _with_place_values(numbered.drop("place_id"), [*arrival, "arrival_no"]).withColumn(
        "id", F.lit(max_id).cast("long") + F.col("arrival_no"))
    created = F.lit(run_time).cast("timestamp") if run_time is not None else F.current_timestamp()
    values = {
        "types": F.when(F.size("types") > 0, F.col("types")),
        "created_at": created,
    }
    inserted = winners.select(*[
        values.get(f.name, F.col(f.name) if f.name in winners.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in BUSINESSES.fields])
    return {"winners": winners, "inserted": inserted}


def search_results(runnable: DataFrame, winners: DataFrame) -> DataFrame:
    """Per search run: places read, inserted and duplicates."""
    won = winners.select("search_seq", "page_no", "position", F.lit(1).alias("_won"))
    tagged = runnable.join(won, ["search_seq", "page_no", "position"], "left")
    return tagged.groupBy("search_seq").agg(
        F.count(F.lit(1)).alias("result_count"),
        F.count("_won").alias("inserted"),
    ).withColumn("duplicates", F.col("result_count") - F.col("inserted"))


def new_log_rows(search_log: DataFrame, ran: DataFrame, results: DataFrame, run_time=None,
                 profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One log row per search run, ids continuing after the stored log, in plan order."""
    max_id = search_log.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).collect()[0]["m"]
    rows = ran.join(results.select("search_seq", "result_count"), "search_seq", "left") \
        .withColumn("result_count", F.coalesce("result_count", F.lit(0)).cast("long"))
    numbered = global_row_number(rows, [F.col("search_seq")], "n")
    searched = F.lit(run_time).cast("timestamp") if run_time is not None else F.current_timestamp()
    return numbered.select(
        (F.lit(max_id).cast("long") + F.col("n")).alias("id"),
        "query", "included_type",
        F.col("center_lat").alias("lat"), F.col("center_lng").alias("lng"),
        F.col("radius_meters").cast("long").alias("radius_meters"),
        "result_count",
        (F.col("result_count") >= profile.capped_result_count).alias("capped"),
        searched.alias("searched_at"),
        "search_seq",
    )


def collect(metro_areas: DataFrame, search_log: DataFrame, search_responses: DataFrame, businesses: DataFrame,
            run_time=None, profile: Profile = DEFAULT_PROFILE) -> dict[str, DataFrame]:
    """The whole collect step as frames: plan, pending, runnable places, inserted listings, log rows."""
    plan = search_plan(metro_areas, profile)
    pending = pending_searches(plan, search_log)
    # Finished searches' pages stay landed for good, so they go before any body is parsed.
    wanted = pending.select(F.col("query").alias("_q"), F.col("included_type").alias("_t"))
    asked = (search_responses["query"] == F.col("_q")) & search_type_key(search_responses["included_type"]).eqNullSafe(F.col("_t"))
    places = parse_places(read_search_pages(search_responses.join(wanted, asked, "left_semi")))
    # Read by the insert and by the per-search counts; parsed once.
    runnable = materialize(runnable_places(pending, places))
    landed = search_responses.select(F.col("query").alias("_q"), search_type_key(F.col("included_type")).alias("_t")) \
        .distinct()
    ran = pending.join(landed, (pending["query"] == landed["_q"]) & pending["included_type"].eqNullSafe(landed["_t"]),
                       "left_semi")
    result = ingest(businesses, runnable, run_time)
    results = search_results(runnable, result["winners"])
    log_rows = new_log_rows(search_log, ran, results, run_time, profile)
    return {
        "plan": plan, "pending": pending, "ran": ran, "runnable": runnable,
        "winners": result["winners"], "inserted": result["inserted"], "results": results, "log_rows": log_rows,
    }
