"""Drive times: pending listings, routing batches, landed route answers, estimates.

The routing service answers one batch of up to 25 destinations per call; the
request table maps (run, batch, destination index) back to a listing, since
the answer refers to destinations only by index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadforge.functions import geo
from leadforge.operators.landed import is_json_array
from leadforge.operators.skew import by_shuffle
from leadforge.ordering import global_row_number
from leadforge.profile import DEFAULT_PROFILE, Profile
from leadforge.schemas import ROUTE_ELEMENT

DRIVE_COLUMNS = ["drive_time_minutes", "distance_miles", "drive_zone"]


def pending_drive_times(businesses: DataFrame) -> DataFrame:
    """Listings without a stored drive time (a zero time is not pending)."""
    return businesses.filter(F.col("drive_time_minutes").isNull())


def route_batches(pending: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Cut pending listings, in id order, into batches: id, batch_no, destination_index, lat, lng."""
    numbered = global_row_number(pending.select("id", "lat", "lng"), [F.col("id").asc()], "n")
    size = profile.route_batch_size
    return numbered.select(
        "id",
        F.floor((F.col("n") - 1) / size).cast("long").alias("batch_no"),
        F.pmod(F.col("n") - 1, F.lit(size)).cast("int").alias("destination_index"),
        "lat", "lng",
    )


def route_elements(route_responses: DataFrame) -> DataFrame:
    """Kept elements of successful answers: run_id, batch_id, destination_index, seconds, metres, order.

    An element is dropped when it reports an error and has no duration, or
    when its duration is not whole seconds like ``754s``.  Absent index,
    duration and distance count as 0.
    """
    ok = route_responses.filter((F.col("http_status") == 200) & is_json_array(F.col("body")))
    parsed = ok.select("run_id", "batch_id", "received_at",
                       F.posexplode(F.from_json("body", T.ArrayType(ROUTE_ELEMENT))).alias("pos", "e"))
    dur = F.col("e.duration")
    code = F.coalesce(F.col("e.status.code"), F.lit(0))
    kept = parsed.filter(F.col("e").isNotNull()).filter(~((code != 0) & dur.isNull())) \
        .filter(dur.isNull() | dur.rlike(r"^[0-9]+s$"))
    seconds = F.coalesce(F.regexp_extract(dur, r"^([0-9]+)s$", 1).try_cast("double"), F.lit(0.0))
    return kept.select(
        "run_id", "batch_id",
        F.coalesce(F.col("e.destinationIndex"), F.lit(0)).alias("destination_index"),
        seconds.alias("seconds"),
        F.coalesce(F.col("e.distanceMeters"), F.lit(0)).alias("metres"),
        F.struct(F.col("received_at"), F.col("pos")).alias("order"),
    )


def parse_route_matrix(route_requests: DataFrame, route_responses: DataFrame,
                       profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Routed minutes and miles per requested listing: id, minutes, miles.

    The last kept element per destination index wins.  Requests are unique
    per (run, batch, index), so the join is one-to-one on that key.
    """
    elements = route_elements(route_responses)
    last = elements.groupBy("run_id", "batch_id", "destination_index").agg(
        F.max(F.struct("order", "seconds", "metres")).alias("w"))
    joined = route_requests.select("run_id", "batch_id", "destination_index", "id").join(
        last, ["run_id", "batch_id", "destination_index"])
    per_id = joined.groupBy("id").agg(F.max(F.struct(F.col("w.order").alias("order"), F.col("w.seconds").alias("s"),
                                                     F.col("w.metres").alias("m"))).alias("v"))
    return per_id.select(
        "id",
        geo.round_half_even_1(F.col("v.s") / F.lit(60.0)).alias("minutes"),
        geo.round_half_even_1(F.col("v.m") / F.lit(profile.metres_per_mile)).alias("miles"),
    )


def route_retry_batches(pending: DataFrame, route_requests: DataFrame, route_responses: DataFrame,
                        profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Destinations of the stored batches that the next run must request again.

    A batch is ``missing`` when no answer landed for its run and batch, and
    ``failed`` when answers landed but none was a readable success; a
    destination of an answered batch is ``no_route`` when no element was
    kept for its index.  A listing is listed only while it has no drive time
    and none of its requests was answered for it, once, at its first
    (run, batch, index).  The listings are cut again into batches in that
    order, so the next run asks only for them.

    Columns: id, lat, lng, run_id, batch_id, destination_index, reason,
    last_status (status of the latest answer, NULL if none), retry_batch,
    retry_index.  Answers are reduced per batch and elements per destination
    before any join, so the requests are joined to small tables once.
    """
    readable = (F.col("http_status") == 200) & is_json_array(F.col("body"))
    outcome = route_responses.groupBy("run_id", "batch_id").agg(
        F.max(F.coalesce(readable, F.lit(False)).cast("int")).alias("_ok"),
        F.max(F.struct(F.col("received_at"), F.col("http_status"))).getField("http_status").alias("last_status"),
    )
    kept = route_elements(route_responses).select("run_id", "batch_id", "destination_index").distinct() \
        .withColumn("_kept", F.lit(True))
    rows = route_requests.select("run_id", "batch_id", "destination_index", "id") \
        .join(outcome, ["run_id", "batch_id"], "left") \
        .join(kept, ["run_id", "batch_id", "destination_index"], "left")
    reason = F.when(F.col("_ok").isNull(), F.lit("missing")).when(F.col("_ok") == 0, F.lit("failed")) \
        .when(F.col("_kept").isNull(), F.lit("no_route"))
    per_id = rows.withColumn("reason", reason).groupBy("id").agg(
        F.min(F.col("reason").isNotNull()).alias("_all_unanswered"),
        F.min(F.struct("run_id", "batch_id", "destination_index", "reason", "last_status")).alias("_first"),
    ).filter(F.col("_all_unanswered"))
    retry = pending.select("id", "lat", "lng").join(per_id, "id").select(
        "id", "lat", "lng", *[F.col(f"_first.{c}").alias(c) for c in
                              ("run_id", "batch_id", "destination_index", "reason", "last_status")])
    numbered = global_row_number(retry, [F.col("run_id"), F.col("batch_id"), F.col("destination_index"),
                                         F.col("id")], "_n")
    size = profile.route_batch_size
    return numbered.select(
        "id", "lat", "lng", "run_id", "batch_id", "destination_index", "reason", "last_status",
        F.floor((F.col("_n") - 1) / size).cast("long").alias("retry_batch"),
        F.pmod(F.col("_n") - 1, F.lit(size)).cast("int").alias("retry_index"),
    )


def drive_times(pending: DataFrame, routed: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per pending listing: the routed time if one came back, else the straight-line estimate.

    Columns: id, drive_time_minutes, distance_miles, drive_zone, routed.
    Routed zones use the rounded minutes; estimated zones the unrounded ones.
    """
    joined = geo.with_estimate(pending.select("id", "lat", "lng"), profile).join(routed, "id", "left")
    is_routed = F.col("minutes").isNotNull()
    ok = F.col("_ok")
    minutes = F.when(is_routed, F.col("minutes")).when(ok, F.col("_est_minutes"))
    miles = F.when(is_routed, F.col("miles")).when(ok, F.col("_est_miles"))
    zone = F.when(is_routed, geo.drive_zone(F.col("minutes"), profile)).when(ok, geo.drive_zone(F.col("_raw"), profile))
    return joined.select("id", minutes.alias("drive_time_minutes"), miles.alias("distance_miles"),
                         zone.alias("drive_zone"), is_routed.alias("routed"))


def apply_updates(businesses: DataFrame, patch: DataFrame, columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` by id from ``patch`` (NULL included); other rows and columns stay.

    The patch is unique on id, so the left join keeps the row count; patch
    ids absent from the table are ignored.  Several patches in a row shuffle the
    table once, as all are joined on the id.
    """
    p = patch.select(F.col("id"), F.lit(True).alias("_hit"), *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = businesses.join(by_shuffle(p), "id", "left")
    out = [F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
           for c in businesses.columns]
    return joined.select(*out)
