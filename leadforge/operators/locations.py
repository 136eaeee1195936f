"""How many prospects each town would offer if the property stood at its centre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.functions.geo import estimate_minutes, has_coordinates, haversine_miles, on_globe, round_half_even_1
from leadforge.operators.rank import CALL_TIERS, LEAD_COLUMNS, group_key, leads_with_orgs, score_tiers
from leadforge.profile import DEFAULT_PROFILE, Profile

#: Drive minutes from which a listing isn't too near to move; beyond them its tier stays the same.
FAR_ENOUGH = 10.0


def possible_prospects(businesses: DataFrame, organizations: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """``(practice, lat, lng, tier)`` of the places whose tier is A or B from anywhere far enough away."""
    placed = businesses.select(*LEAD_COLUMNS, "lat", "lng").filter(has_coordinates(F.col("lat"), F.col("lng")))
    leads = leads_with_orgs(placed.withColumn("drive_time_minutes", F.lit(FAR_ENOUGH)), organizations)
    return score_tiers(leads, profile).filter(F.col("tier").isin(*CALL_TIERS)).groupBy(
        group_key().alias("practice"), "lat", "lng").agg(F.min("tier").alias("tier"))


def compare_locations(metro_areas: DataFrame, businesses: DataFrame, organizations: DataFrame,
                      profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """``(metro_id, town, state, tier_a, tier_b)``: practices in reach of each town's centre by best tier.

    Drive times are estimated from the centre.  Centres meet only the places in the cells of a grid
    around them, whose width is the longest way that is still in reach.
    """
    width = (profile.max_drive_minutes + 0.1) / 60 * profile.assumed_mph / profile.road_factor
    cells = {f"c{axis}": F.floor(value / width) for axis, value in
             on_globe(F.col("lat"), F.col("lng"), profile.earth_radius_miles).items()}
    places = possible_prospects(businesses, organizations, profile).withColumns(cells)
    centre = ["center_lat", "center_lng"]
    centres = metro_areas.select(*centre).distinct()
    around = centres.select(*centre, F.col("center_lat").alias("lat"), F.col("center_lng").alias("lng")).withColumns(cells).drop("lat", "lng")
    for name in cells:
        around = around.withColumn(name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1)))
    met = places.join(around, list(cells)).withColumn("miles", haversine_miles(
        F.col("center_lat"), F.col("center_lng"), F.col("lat"), F.col("lng"), profile.earth_radius_miles))
    timed = met.filter(F.col("miles") <= width).withColumn("raw", estimate_minutes(F.col("miles"), profile)).withColumn(
        "minutes", round_half_even_1(F.col("raw")))
    # Within the aggregate, as a filter on the rounded minutes would be moved down and expand them.
    best = F.min(F.when(F.col("minutes").between(FAR_ENOUGH, profile.max_drive_minutes), F.col("tier")))
    counts = timed.groupBy(*centre, "practice").agg(best.alias("tier")).groupBy(*centre).agg(
        F.count_if(F.col("tier") == "A").alias("tier_a"), F.count_if(F.col("tier") == "B").alias("tier_b"))
    return metro_areas.join(counts, centre, "left").fillna(0, ["tier_a", "tier_b"]).select("metro_id", "town", "state", "tier_a", "tier_b")
