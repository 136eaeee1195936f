"""Reports, CSV round trips and distributed row numbers."""

from __future__ import annotations

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from leadforge.operators import rank, reports
from leadforge.ordering import global_row_number
from leadforge.sources import csv_sinks
from leadforge.session import fresh_path
from tests.conftest import listing_rows, org_rows


def test_global_row_number_matches_window(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id"))
    got = global_row_number(df.repartition(7), [F.col("k").desc(), F.col("id")], "n", partitions=5)
    want = df.withColumn("w", F.row_number().over(Window.orderBy(F.col("k").desc(), F.col("id"))))
    assert got.join(want, ["k", "id"]).filter(F.col("n") != F.col("w")).count() == 0
    assert got.count() == 5000


def test_csv_round_trip_keeps_quotes_spaces_newlines(spark):
    # Names are made up for the test.
    rows = [(i, f" Name {i} ", 'Say "hi"', "line1\nline2" if i % 2 else "", "a,b") for i in range(1, 40)]
    df = spark.createDataFrame(rows, "rank long, a string, b string, c string, d string")
    path = fresh_path(spark, "csv-test")
    csv_sinks.write_ordered_csv(df.repartition(3), "rank", ["a", "b", "c", "d"], ["A", "B", "C", "D"], path)
    back = csv_sinks.read_back_csv(spark, path, ["a", "b", "c", "d"]).orderBy("line_no").collect()
    assert [(r["line_no"], r["a"], r["b"], r["c"], r["d"]) for r in back] == [(i, a, b, c, d) for i, a, b, c, d in rows]
    header = spark.read.text(path).collect()
    assert any(r[0] == "A,B,C,D" for r in header)


def test_rows_in_order_are_written_without_a_sort(spark, monkeypatch):
    ranked = global_row_number(spark.range(500).select(F.col("id").cast("string").alias("a"), F.col("id")), [F.col("id").desc()], partitions=5)
    path = fresh_path(spark, "csv-test")
    with monkeypatch.context() as patched:
        patched.setattr(type(ranked), "orderBy", lambda *_: pytest.fail("sorted again"))
        csv_sinks.write_ordered_csv(ranked, "rank", ["a"], ["A"], path, in_order=True)
    back = {row.line_no: row.a for row in csv_sinks.read_back_csv(spark, path, ["a"]).collect()}
    assert back == {i + 1: str(499 - i) for i in range(500)}


def test_tier_summary_is_zero_filled(spark):
    b = listing_rows(spark, [dict(id=1, place_id="a", name="a", business_category="pharmacy")])
    tiered = rank.score_tiers(rank.leads_with_orgs(b, org_rows(spark, [])))
    got = {r["tier"]: (r["leads"], r["warning"]) for r in reports.tier_summary(tiered).collect()}
    assert got == {"A": (0, True), "B": (0, False), "C": (0, False), "D": (1, False)}


def test_listing_stats_on_empty_tables(spark):
    got = reports.listing_stats(listing_rows(spark, []), org_rows(spark, [])).collect()
    assert [tuple(r) for r in got] == [(0, 0, 0)]


@pytest.mark.parametrize("hot_rows", [1, 10**6])
def test_rollup_first_category_and_addresses(spark, hot_rows):
    b = listing_rows(spark, [
        dict(id=3, place_id="c", name="c", organization_id=5, address="B st", business_category=None),
        dict(id=1, place_id="a", name="a", organization_id=5, address="A st", business_category="dentist"),
        dict(id=2, place_id="b", name="b", organization_id=5, address="A st", business_category="optometry"),
        dict(id=4, place_id="d", name="d", organization_id=6, address="C st"),
    ])
    o = org_rows(spark, [dict(id=5, name="Org", location_count=3, distinct_location_count=None),
                         dict(id=6, name="Solo", location_count=1, distinct_location_count=1),
                         dict(id=7, name="Empty", location_count=4, distinct_location_count=2)])
    got = [r.asDict() for r in reports.organization_rollup(b, o, hot_rows=hot_rows).collect()]
    assert got == [dict(rank=1, id=5, org_name="Org", domain=None, distinct_locations=1, total_entries=3,
                        category="Dentist", addresses="A st,B st")]
    ml = [r["id"] for r in reports.multi_location_report(o).orderBy("rank").collect()]
    assert ml == [7, 5]


def test_lead_rows_blank_zero_and_null(spark):
    b = listing_rows(spark, [dict(id=1, place_id="a", name="a", rating=0.0, rating_count=120,
                                  drive_time_minutes=12.5, business_category=None)])
    leads = rank.score_tiers(rank.leads_with_orgs(b, org_rows(spark, [])))
    r = csv_sinks.lead_rows(leads).first()
    assert (r["rating"], r["reviews"], r["drive_time"], r["category"], r["phone"], r["distinct_locations"]) == \
        ("", "120", "12.5", "Unknown", "", "1")
