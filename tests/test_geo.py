"""Distance, exact rounding, zones and drive scores."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from leadforge.functions import geo


def test_rounding_matches_python_round(spark):
    rng = random.Random(7)
    seconds = list(range(0, 7201))
    extras = [rng.uniform(0, 500) for _ in range(3000)] + [0.25, 0.75, 1.25, 2.5, 9.95, 9.949999999999999]
    values = [s / 60.0 for s in seconds] + extras
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = df.select("i", "v", geo.round_half_even_1(F.col("v")).alias("r")).collect()
    bad = [(r["v"], r["r"], round(r["v"], 1)) for r in got if r["r"] != round(r["v"], 1)]
    assert not bad, bad[:10]


def test_597_seconds_is_9_9(spark):
    df = spark.createDataFrame([(597.0,), (598.0,)], "s double")
    got = [r[0] for r in df.select(geo.round_half_even_1(F.col("s") / 60.0)).collect()]
    assert got == [9.9, 10.0]


def test_haversine_properties(spark):
    df = spark.createDataFrame([(35.0, -82.0, 35.0, -82.0), (0.0, 0.0, 0.0, 1.0), (90.0, 0.0, -90.0, 0.0),
                                (35.4, -82.5, 36.1, -81.2), (None, -82.0, 35.0, -82.0)], "a double, b double, c double, d double")
    rows = df.select(geo.haversine_miles(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m"),
                     geo.haversine_miles(F.col("c"), F.col("d"), F.col("a"), F.col("b")).alias("back")).collect()
    assert rows[0]["m"] == 0.0
    assert 68 < rows[1]["m"] < 70
    assert 12400 < rows[2]["m"] < 12500
    assert abs(rows[3]["m"] - rows[3]["back"]) < 1e-9
    assert rows[4]["m"] is None


def test_zones_and_scores(spark):
    vals = [None, -1.0, 0.0, 9.99, 10.0, 14.99, 15.0, 19.99, 20.0, 25.0, 25.01]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, m double")
    rows = df.select("i", geo.drive_zone(F.col("m")).alias("z"), geo.drive_score(F.col("m")).alias("s")) \
        .orderBy("i").collect()
    assert [r["z"] for r in rows] == [None, "<10 min", "<10 min", "<10 min", "10-15 min", "10-15 min",
                                      "15-20 min", "15-20 min", "20+ min", "20+ min", "20+ min"]
    assert [r["s"] for r in rows] == [0, 1, 1, 1, 2, 2, 2, 2, 2, 2, 1]


def test_estimate_uses_unrounded_minutes_for_zone(spark):
    # A point whose estimate is just under 10 minutes but rounds to 10.0.
    df = spark.createDataFrame([(1, 35.4444, -82.5366 + d / 1000.0) for d in range(1, 200)], "id int, lat double, lng double")
    rows = geo.with_estimate(df).select("_raw", "_est_minutes", geo.drive_zone(F.col("_raw")).alias("z")).collect()
    for r in rows:
        assert (r["z"] == "<10 min") == (r["_raw"] < 10)
        assert r["_est_minutes"] == round(r["_raw"], 1)
