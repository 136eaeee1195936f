"""Category rules, junk emails and tiers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadforge.operators import classify, rank
from tests.conftest import listing_rows

CATEGORY_CASES = [
    # name, search_query, website, primary_type, expected
    ("Mission Clinic", "dentist in Asha NC", "https://www.missionhealth.org/x", "dentist", "hospital_system"),
    ("Glow Day Spa", "med spa in Asha NC", None, "spa", "cosmetic_spa"),
    ("Glow Medical Spa", "med spa in Asha NC", None, "spa", "med_spa"),
    ("Bright Smiles", "dentist in Asha NC", None, "doctor", "dentist"),
    ("Valley Oral Surgery", "orthodontist in Asha NC", None, None, "oral_surgery"),
    ("Clear Eye Care", "medical clinic in Asha NC", None, None, "optometry"),
    ("Core Physical Therapy", "medical clinic in Asha NC", None, None, "physical_therapy"),
    ("Regional Imaging Center", "radiology imaging center in Asha NC", None, None, "institutional"),
    ("Dental Surgery Center", "dentist in Asha NC", None, None, "dentist"),
    ("Family Doc", "doctor in Asha NC", None, "chiropractor", "chiropractic"),
    (None, None, None, None, "medical_clinic"),
    ("Fit Gym", "doctor in Asha NC", None, "gym", "gym"),
    ("Hotel Health", "doctor in Asha NC", None, "hotel", "hotel"),
    ("Hotel Health", "dentist in Asha NC", None, "hotel", "dentist"),
]


def test_category_rules(spark):
    rows = [dict(id=i, place_id=str(i), name=c[0] if c[0] is not None else "Unknown",
                 search_query=c[1], website=c[2], primary_type=c[3]) for i, c in enumerate(CATEGORY_CASES)]
    got = {r["id"]: r["business_category"]
           for r in classify.classify_businesses(listing_rows(spark, rows)).collect()}
    assert [got[i] for i in range(len(CATEGORY_CASES))] == [c[4] for c in CATEGORY_CASES]


EMAILS = [
    ("info@clinic.test", "info@clinic.test"), ("noreply@clinic.test", None), ("Logo@2x.PNG", None),
    ("user@domain.com", None), ("x@sentry.io", None), ("", ""), (None, None), ("Front.Desk@Clinic.Test", "Front.Desk@Clinic.Test"),
    ("a@wixpress.com", None), ("test@x.test", None), ("contest@x.test", "contest@x.test"),
]


def test_junk_emails(spark):
    # Addresses are made up for the test.
    rows = [dict(id=i, place_id=str(i), name="n", email=e[0]) for i, e in enumerate(EMAILS)]
    out = {r["id"]: (r["email"], r["cleaned"]) for r in classify.clean_junk_emails(listing_rows(spark, rows)).collect()}
    assert [out[i][0] for i in range(len(EMAILS))] == [e[1] for e in EMAILS]
    assert [out[i][1] for i in range(len(EMAILS))] == [e[0] is not None and e[1] is None for e in EMAILS]


TIER_CASES = [
    # category, locs, minutes, signals, rating, reviews, tier
    ("dentist", 2, 9.9, False, 5.0, 100, "D"),
    ("dentist", 2, 10.0, False, None, None, "A"),
    ("dentist", 2, None, False, None, None, "B"),
    ("dentist", 1, None, True, None, None, "B"),
    ("dentist", 1, 12.0, False, 4.0, 50, "B"),
    ("dentist", 1, 12.0, False, 3.9, 50, "C"),
    ("pharmacy", 5, 20.0, True, 5.0, 900, "D"),
    ("acupuncture", 2, 10.0, False, None, None, "B"),
    ("made_up", 1, 30.0, False, 5.0, 100, "C"),
    (None, 2, 11.0, False, None, None, "B"),
    ("podiatry", 0, 11.0, False, 4.5, 60, "B"),
]


@pytest.mark.parametrize("case", TIER_CASES)
def test_tiers(spark, case):
    cat, locs, minutes, sig, rating, reviews, want = case
    row = dict(id=1, place_id="p", name="n", business_category=cat, drive_time_minutes=minutes, rating=rating,
               rating_count=reviews, multi_location_signals=[("heading", "Our Locations", "/", None)] if sig else None)
    df = listing_rows(spark, [row]).withColumn("distinct_location_count", F.lit(locs).cast("long"))
    assert rank.score_tiers(df).select("tier").first()[0] == want


def test_names_and_queries_are_lowered_once(spark, capsys):
    rows = spark.createDataFrame([("Oak Eye Care", "dentist", None, None)],
                                 "name string, search_query string, website string, primary_type string")
    classify.classify_businesses(rows).explain()
    plan = capsys.readouterr().out
    assert plan.count("lower(coalesce(name") == plan.count("lower(coalesce(search_query") == 1
