"""Answers and pages that no parser expects: trailing text, huge numbers, endless tags.  All of them are made up."""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F
from leadforge.operators import drive, ingest, landed, pages, rank
from leadforge.sources.tables import load

AT = dt.datetime(2026, 5, 1)


def search_pages(spark, *bodies: str):
    rows = [(f"q{i}", None, 1, 200, body, AT) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "query string, included_type string, page_no int, http_status int, body string, fetched_at timestamp")


def test_only_whole_objects_are_search_pages(spark):
    good = json.dumps({"places": [{"id": "p"}]})
    responses = search_pages(spark, good, f"\n {good} ", good + " <html>", good[:-1], f"[{good}]", good + good, good + "]", good + ",0]")
    got = {row.query for row in ingest.read_search_pages(responses).collect()}
    usable = {row.query for row in responses.filter(landed.is_json_object(F.col("body"))).collect()}
    assert got == usable == {"q0", "q1"}


def test_only_whole_arrays_are_routes_and_long_durations_count(spark):
    element = {"destinationIndex": 0, "duration": "600s", "distanceMeters": 1609}
    endless = {**element, "duration": "9" * 20 + "s"}
    bodies = [json.dumps([element]), json.dumps([element]) + " <html>", json.dumps([endless]), json.dumps(element)]
    answers = spark.createDataFrame([("r", i, 200, body, AT) for i, body in enumerate(bodies)],
                                    "run_id string, batch_id long, http_status int, body string, received_at timestamp")
    asked = spark.createDataFrame([("r", i, 0, 100 + i, 1.0, 1.0) for i in range(4)],
                                  "run_id string, batch_id long, destination_index int, id long, lat double, lng double")
    got = {row.id: row.minutes for row in drive.parse_route_matrix(asked, answers).collect()}
    assert got.keys() == {100, 102} and got[100] == 10.0 and got[102] > 1e18
    again = drive.route_retry_batches(asked.select("id", "lat", "lng").withColumn("drive_time_minutes", F.lit(None).cast("double")), asked, answers)
    assert {row.id for row in again.collect()} == {101, 103}


@pytest.mark.parametrize("page", [
    "<meta " + "x" * 100_000 + ' name="description" content="Care">',
    "<meta " + "data-a=1 " * 12_000 + ' NAME = description content="Care">',
    "<!-- never closed " * 8_000 + '<meta name="description" content="Care">',
    "<script>" * 8_000 + "--></style>" + '<meta name="description" content="Care">',
])
def test_endless_tags_and_comments_are_read_once(spark, page):
    df = spark.createDataFrame([("u", page)], "url string, html string")
    pages.page_features(df.limit(0)).collect()  # starts the session, so that only reading is timed
    start = time.monotonic()
    assert pages.page_features(df).first().meta_content == "Care"
    assert time.monotonic() - start < 5


def test_ranks_of_callable_leads_do_not_depend_on_the_rest(spark, data_root):
    tables = [load(spark, f"{data_root}/sf0.001", name) for name in ("businesses", "organizations")]
    ranked = {row.id: row.rank for row in rank.ranked_leads(*tables, columns=["id"]).collect() if row.tier in rank.CALL_TIERS}
    assert {row.id: row.rank for row in rank.ranked_leads(*tables, columns=["id"], tiers=rank.CALL_TIERS).collect()} == ranked
