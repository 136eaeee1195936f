"""Nearest competitors: an exact search for the closest practices, in widening cells of a grid.

The grid is laid through the globe, over coordinates in miles from its centre, so cells are equally
wide everywhere and nothing special happens at the date line or the poles.  Everything within half a
cell width of a point lies in the 8 cells nearest to it.  A practice whose competitors are found within
that distance is done; only the others look again four times as far.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadforge.functions.geo import haversine_miles, on_globe
from leadforge.operators.rank import group_key
from leadforge.operators.skew import by_shuffle
from leadforge.ordering import materialize
from leadforge.profile import DEFAULT_PROFILE, Profile

FIRST_WIDTH = 0.25
WIDER = 4


def _cell(place: Column, width: float) -> Column:
    return F.floor(place / (2 * width))


def cells_in_reach(asking: DataFrame, width: float) -> DataFrame:
    """Each site once per grid cell that may hold something within ``width``: two along each axis."""
    for name in "xyz":
        reached = F.sequence(_cell(F.col(name) - width, width), _cell(F.col(name) + width, width))
        asking = asking.withColumn(f"c{name}", F.explode(reached)).drop(name)
    return asking


def _nearest(asking: DataFrame, sites: DataFrame, width: float, count: int, profile: Profile) -> DataFrame:
    """The ``count`` nearest sites of other practices within ``width`` of each asking site, or of all if that spans the globe."""
    held = sites.select("business_category", *(_cell(F.col(name), width).alias(f"c{name}") for name in "xyz"), F.col("site").alias("competitor_id"),
                        F.col("practice").alias("other"), F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng"))
    met = cells_in_reach(asking, width).join(by_shuffle(held), ["business_category", "cx", "cy", "cz"]).filter("practice <> other")
    miles = F.round(haversine_miles(F.col("lat"), F.col("lng"), F.col("to_lat"), F.col("to_lng"), profile.earth_radius_miles), 3)
    met = met.select("site", "other", "competitor_id", miles.alias("miles"))
    if width < 2 * profile.earth_radius_miles:
        met = met.filter(F.col("miles") < width)
    # Dealt by site at once, as the places below need them.
    best = met.repartition("site").groupBy("site", "other").agg(F.min(F.struct("miles", "competitor_id")).alias("best"))
    place = F.row_number().over(Window.partitionBy("site").orderBy("best"))
    return best.withColumn("position", place).filter(F.col("position") <= count).select("site", "position", "best.competitor_id", "best.miles")


def nearest_competitors(businesses: DataFrame, count: int = 5, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """``(id, position, competitor_id, miles)``: the nearest other practices of a listing's category.

    Listings of one organization are one practice, which its nearest listing stands for.  Equal
    distances, in thousandths of a mile, go to the smaller id.  Listings without category or
    coordinates take no part.  Listings of one practice at one place are searched for once, and of
    many practices at one place only the first few can be among the nearest, so a crowded building
    stays cheap.  Categories with hardly any competitors are searched as a whole.
    """
    taking_part = businesses.filter("business_category <> '' and lat <> 0 and lng <> 0").select(
        "id", "business_category", "lat", "lng", group_key().alias("practice"))
    spot = ["business_category", "lat", "lng"]
    listings = materialize(taking_part.withColumn("site", F.min("id").over(Window.partitionBy(*spot, "practice"))))
    points = on_globe(F.col("lat"), F.col("lng"), profile.earth_radius_miles)
    asking = materialize(listings.filter("id = site").drop("id").withColumns(points))
    first = F.row_number().over(Window.partitionBy(*spot).orderBy("site"))
    sites = materialize(asking.withColumn("_first", first).filter(F.col("_first") <= count + 1).drop("_first"))
    found, width = [], FIRST_WIDTH
    while True:
        everywhere = width >= 2 * profile.earth_radius_miles
        nearest = materialize(_nearest(asking, sites, width, count, profile))
        done = nearest if everywhere else nearest.join(
            nearest.filter((F.col("position") == count) & (F.col("miles") < width - 0.001)).select("site"), "site", "left_semi")
        found.append(done)
        asking = asking.join(done.select("site"), "site", "left_anti")
        if everywhere or asking.isEmpty():
            break
        asking, width = materialize(asking), width * WIDER
    return listings.select("id", "site").join(reduce(DataFrame.union, found), "site").select("id", "position", "competitor_id", "miles")
