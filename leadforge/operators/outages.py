"""Outages of practices' sites, from the status of every fetched page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def site_states(site_pages: DataFrame) -> DataFrame:
    """``(site, fetched_at, down)`` per fetch; a site is its URL without the candidate page's path.

    No answer and server errors mean that the site is down, any other status that it is up.  Fetches
    without status or time say nothing.  Works row by row, so it serves streams too.
    """
    return site_pages.filter("http_status is not null and fetched_at is not null").select(
        F.regexp_replace("url", r"/(?:contact|about)(?:-us)?\z", "").alias("site"), "fetched_at",
        ((F.col("http_status") == 0) | (F.col("http_status") >= 500)).alias("down"))


def site_outages(states: DataFrame, least_hours: int = 72) -> DataFrame:
    """``(site, down_since, last_down_at, back_at)``: runs of down moments that span ``least_hours``.

    A moment is up if any fetch of that time was.  ``back_at`` is NULL while the site is still down.
    Only the first and last moment of each run within a day go on to the site's whole history, so a
    site that is fetched every second is no heavier than one fetched a few times a day.
    """
    moments = states.groupBy("site", "fetched_at").agg(F.min("down").alias("down"))
    day = Window.partitionBy("site", F.to_date("fetched_at")).orderBy("fetched_at")
    inside = (F.lag("down").over(day) == F.col("down")) & (F.lead("down").over(day) == F.col("down"))
    edges = moments.withColumn("inside", F.coalesce(inside, F.lit(False))).filter("not inside")
    before = Window.partitionBy("site").orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, -1)
    # An up moment has as many others before it as the down moments that it ends.
    runs = edges.withColumn("ups", F.count_if(~F.col("down")).over(before)).groupBy("site", "ups").agg(
        F.min(F.when(F.col("down"), F.col("fetched_at"))).alias("down_since"),
        F.max(F.when(F.col("down"), F.col("fetched_at"))).alias("last_down_at"),
        F.max(F.when(~F.col("down"), F.col("fetched_at"))).alias("back_at"))
    spans = F.unix_micros("last_down_at") - F.unix_micros("down_since") >= least_hours * 3_600_000_000
    return runs.filter(spans).drop("ups")
