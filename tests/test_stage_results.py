"""What the enrichment run stores; listings and pages are made up."""

from __future__ import annotations

from leadforge.plans import pipeline
from leadforge.schemas import ROUTE_REQUESTS, ROUTE_RESPONSES, SITE_PAGES
from tests.conftest import listing_rows


def test_whole_listings_are_written_once(spark, monkeypatch):
    written = []
    write = pipeline.write_snapshot
    monkeypatch.setattr(pipeline, "write_snapshot", lambda df, path: written.append(df.columns) or write(df, path))
    listings = listing_rows(spark, [
        dict(id=1, place_id="a", name="Oak Dental", website="oak.test", raw_json="{}", lat=35.0, lng=-82.0),
        dict(id=2, place_id="b", name="Elm Dental", email="user@example.com", raw_json="{}", drive_time_minutes=0.0)])
    page = [("https://oak.test", 200, "<a href='/x'>Our Locations</a> front@oak.test")]
    landed = spark.createDataFrame(page, "url string, http_status int, html string")
    for field in SITE_PAGES.fields:
        if field.name not in landed.columns:
            landed = landed.selectExpr("*", f"cast(null as {field.dataType.simpleString()}) as {field.name}")
    empty = [spark.createDataFrame([], schema) for schema in (ROUTE_REQUESTS, ROUTE_RESPONSES)]
    done = pipeline.enrichment(spark, listings, *empty, landed)
    assert sum("raw_json" in columns for columns in written) == 1
    got = {r.id: r for r in done["businesses"].collect()}
    assert (got[1].email, got[1].raw_json, got[1].drive_time_minutes is None) == ("front@oak.test", "{}", False)
    assert (got[2].email, got[2].drive_time_minutes, done["emails_cleaned"].count()) == (None, 0.0, 1)
