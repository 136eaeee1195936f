"""What changed since listings were stored and since the last call list."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadforge.operators.ingest import LATEST_MICROS, search_pages
from leadforge.operators.landed import is_json_object
from leadforge.schemas import PLACE, SEARCH_PAGE

#: Contact details of a listing and where a place record has them.
CONTACT_FIELDS = {"name": "displayName.text", "address": "formattedAddress", "phone": "nationalPhoneNumber",
                  "website": "websiteUri"}


def listing_changes(businesses: DataFrame, search_responses: DataFrame) -> DataFrame:
    """Contact details that search results newer than the listing contradict: id, field, old_value, new_value.

    The latest page that has a value for a field decides, at equal times the smallest value.  Missing
    and empty values say nothing, and a listing that no search found again has no row.
    """
    pages = search_pages(search_responses).filter(F.col("fetched_micros") < LATEST_MICROS)
    places = pages.select("fetched_micros", F.explode("places").alias("place")).select(
        "fetched_micros", F.from_json("place", PLACE).alias("p"))
    value = lambda path: F.nullif(F.col(f"p.{path}"), F.lit(""))
    # A place found by many searches is reduced to one row per fetch time before the join.
    sightings = places.filter("p.id <> ''").groupBy(F.col("p.id").alias("place_id"), "fetched_micros").agg(
        *[F.min(value(path)).alias(f"new_{field}") for field, path in CONTACT_FIELDS.items()])
    listings = businesses.select("id", "place_id", F.unix_micros("created_at").alias("_created"), *CONTACT_FIELDS)
    newest = lambda field: F.min(F.when(F.col(f"new_{field}").isNotNull(), F.struct(
        (-F.col("fetched_micros")).alias("age"), F.col(f"new_{field}").alias("value"))))["value"]
    newer = listings.join(sightings, "place_id").filter("fetched_micros > _created")
    latest = newer.groupBy("id", *CONTACT_FIELDS).agg(*[newest(field).alias(f"new_{field}") for field in CONTACT_FIELDS])
    rows = F.array(*[F.struct(F.lit(field).alias("field"), F.nullif(F.col(field), F.lit("")).alias("old_value"),
                              F.col(f"new_{field}").alias("new_value")) for field in CONTACT_FIELDS])
    return latest.select("id", F.inline(rows)).filter(
        F.col("new_value").isNotNull() & ~F.col("new_value").eqNullSafe(F.col("old_value")))


def prospect_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Listings that joined or left the call list or changed tier in it.

    Columns: id, name, change (``new``, ``gone`` or ``tier``), old_tier, new_tier, old_rank, new_rank.
    """
    side = lambda df, age: df.select("id", *[F.col(c).alias(f"{age}_{c}") for c in ("name", "tier", "rank")])
    both = side(before, "old").join(side(after, "new"), "id", "full")
    change = F.when(F.col("old_rank").isNull(), "new").when(F.col("new_rank").isNull(), "gone") \
        .when(F.col("old_tier") != F.col("new_tier"), "tier")
    return both.select("id", F.coalesce("new_name", "old_name").alias("name"), change.alias("change"),
                       "old_tier", "new_tier", "old_rank", "new_rank").filter(F.col("change").isNotNull())


def _sightings(responses: DataFrame) -> DataFrame:
    """Contact details in every place record of every readable landed row, at the time it was fetched."""
    readable = responses.filter((F.col("http_status") == 200) & is_json_object(F.col("body")))
    places = readable.select("fetched_at", F.explode(F.from_json("body", SEARCH_PAGE)["places"]).alias("place"))
    return places.select("fetched_at", F.from_json("place", PLACE).alias("p")).select(
        F.col("p.id").alias("place_id"), F.col("fetched_at").alias("valid_from"),
        *[F.col(f"p.{path}").alias(field) for field, path in CONTACT_FIELDS.items()])


def listing_history(businesses: DataFrame, *responses: DataFrame) -> DataFrame:
    """What was known of each place, and when: place_id, valid_from, valid_to and the contact details.

    Stored listings and all landed ``responses`` are sightings.  A field keeps its latest value until
    a sighting has another; missing and empty values and the name ``Unknown`` say nothing, and of
    several values at one time the smallest counts.  A version ends where the next one begins, the
    last one is open.
    """
    listed = businesses.select("place_id", F.col("created_at").alias("valid_from"), *CONTACT_FIELDS)
    seen = reduce(DataFrame.unionByName, map(_sightings, responses), listed).filter("place_id <> '' and valid_from is not null")
    said = {field: F.nullif(F.col(field), F.lit("")) for field in CONTACT_FIELDS}
    said["name"] = F.nullif(said["name"], F.lit("Unknown"))
    at_once = seen.groupBy("place_id", "valid_from").agg(*[F.min(value).alias(field) for field, value in said.items()])
    order = Window.partitionBy("place_id").orderBy("valid_from")
    known = at_once.select("place_id", "valid_from", *[F.last(field, ignorenulls=True).over(order).alias(field) for field in CONTACT_FIELDS])
    state = F.struct(*CONTACT_FIELDS)
    nothing = F.struct(*[F.lit(None).cast("string").alias(field) for field in CONTACT_FIELDS])
    versions = known.withColumn("_before", F.lag(state).over(order)).filter(~state.eqNullSafe(F.coalesce("_before", nothing)))
    return versions.select("place_id", "valid_from", F.lead("valid_from").over(order).alias("valid_to"), *CONTACT_FIELDS)


def as_of(history: DataFrame, rows: DataFrame, time: str) -> DataFrame:
    """``rows`` (with ``place_id``) beside the version of their place that held at column ``time``."""
    versions = history.withColumnRenamed("place_id", "_place")
    held = (F.col("_place") == F.col("place_id")) & (F.col("valid_from") <= F.col(time)) & \
        (F.col("valid_to").isNull() | (F.col("valid_to") > F.col(time)))
    return rows.join(versions, held, "left").drop("_place")
