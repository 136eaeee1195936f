"""Distance, drive-time estimate, zones and scores as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadforge.profile import DEFAULT_PROFILE, Profile


def haversine_miles(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                    radius: float = DEFAULT_PROFILE.earth_radius_miles) -> Column:
    """Great-circle distance in miles; NULL if any coordinate is NULL.

    ``a`` is clamped at 1 (rounding can push it just above) while keeping
    NULL, since ``least`` would turn NULL into 1.
    """
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    s_lat = F.sin(dlat / 2)
    s_lng = F.sin(dlng / 2)
    a = s_lat * s_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * (s_lng * s_lng)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(radius * 2) * F.asin(F.sqrt(a))


def on_globe(lat: Column, lng: Column, radius: float) -> dict[str, Column]:
    """A place's coordinates ``x``, ``y`` and ``z`` from the centre of the globe."""
    level = F.cos(F.radians(lat)) * radius
    return {"x": level * F.cos(F.radians(lng)), "y": level * F.sin(F.radians(lng)), "z": F.sin(F.radians(lat)) * radius}


def miles_from_origin(lat: Column, lng: Column, profile: Profile = DEFAULT_PROFILE) -> Column:
    return haversine_miles(F.lit(profile.origin_lat), F.lit(profile.origin_lng), lat, lng,
                           profile.earth_radius_miles)


def round_half_even_1(x: Column) -> Column:
    """Round a double to one decimal from its exact binary value, exact ties to even.

    Spark's ``round`` works on the shortest decimal text, so 9.95 (really
    9.9499999...) would become 10.0.  Here ``p + e`` is exactly ``10 x``
    (``8x`` and ``2x`` are exact and Fast2Sum recovers the error ``e``); when
    ``p`` sits on a half, the sign of ``e`` says which side the true value
    lies on.
    """
    eight = x * F.lit(8.0)
    two = x * F.lit(2.0)
    p = eight + two
    e = two - (p - eight)
    fl = F.floor(p).cast("double")
    on_half = (p - fl) == F.lit(0.5)
    rounded = (
        F.when(on_half & (e > 0), fl + F.lit(1.0))
        .when(on_half & (e < 0), fl)
        .otherwise(F.rint(p))
    )
    return rounded / F.lit(10.0)


def estimate_minutes(straight_miles: Column, profile: Profile = DEFAULT_PROFILE) -> Column:
    """Drive minutes from straight-line miles: road factor, then constant speed."""
    return (straight_miles * F.lit(profile.road_factor)) / F.lit(profile.assumed_mph) * F.lit(60.0)


def has_coordinates(lat: Column, lng: Column) -> Column:
    """Both coordinates present and non-zero (zero marks a missing geocode)."""
    return lat.isNotNull() & lng.isNotNull() & (lat != 0) & (lng != 0)


def with_estimate(df, profile: Profile = DEFAULT_PROFILE):
    """Add ``_ok``, ``_straight``, ``_raw``, ``_est_miles`` and ``_est_minutes`` from ``lat``/``lng``.

    Each value is its own projection step, so the exact rounding (which reads
    its input several times) reads a column instead of re-expanding the
    distance formula; this keeps generated code small.
    """
    ok = has_coordinates(F.col("lat"), F.col("lng"))
    staged = df.withColumn("_ok", ok).withColumn(
        "_straight", F.when(F.col("_ok"), miles_from_origin(F.col("lat"), F.col("lng"), profile)))
    staged = staged.withColumn("_raw", estimate_minutes(F.col("_straight"), profile))
    return staged.withColumn("_est_miles", round_half_even_1(F.col("_straight"))) \
        .withColumn("_est_minutes", round_half_even_1(F.col("_raw")))


def drive_zone(minutes: Column, profile: Profile = DEFAULT_PROFILE) -> Column:
    """Zone label by exclusive upper bounds; NULL stays NULL."""
    expr = None
    for bound, label in profile.drive_zones:
        if bound == float("inf"):
            expr = expr.otherwise(F.lit(label)) if expr is not None else F.lit(label)
            break
        cond = minutes < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(minutes.isNull(), F.lit(None).cast("string")).otherwise(expr)


def drive_score(minutes: Column) -> Column:
    """0 when unknown, 2 for 10 to 25 minutes inclusive, else 1."""
    return (
        F.when(minutes.isNull(), F.lit(0))
        .when((minutes >= 10) & (minutes <= 25), F.lit(2))
        .otherwise(F.lit(1))
    )
