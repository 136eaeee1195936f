"""Collect and drive-time stages on small invented responses (all made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from leadforge.operators import drive, ingest
from leadforge.schemas import METRO_AREAS, ROUTE_REQUESTS, ROUTE_RESPONSES, SEARCH_LOG, SEARCH_RESPONSES
from tests.conftest import listing_rows

T0 = dt.datetime(2026, 3, 1)


def _place(pid, name="Clinic"):
    return {"id": pid, "displayName": {"text": name}, "formattedAddress": "1 Oak St, Asha", "types": ["doctor"]}


def _resp(spark, rows):
    return spark.createDataFrame(rows, SEARCH_RESPONSES)


def test_failed_page_ends_search_and_log_counts_duplicates(spark):
    metros = spark.createDataFrame([(1, "Asha", "NC", 35.0, -82.0, 20000)], METRO_AREAS)
    log = spark.createDataFrame([], SEARCH_LOG)
    q = "doctor in Asha NC"
    page1 = {"places": [_place(f"p{i}") for i in range(20)] + [_place("p0")], "nextPageToken": "t"}
    rows = [
        (q, "doctor", 1, 200, json.dumps(page1), T0),
        (q, "doctor", 2, 500, '{"error": {}}', T0),
        (q, "doctor", 3, 200, json.dumps({"places": [_place("late")]}), T0),
        (q, "doctor", 1, 200, json.dumps({"places": [_place("dup-page")]}), T0 + dt.timedelta(hours=1)),
        ("dentist in Asha NC", "dentist", 1, 200, "{}", T0),
    ]
    b = listing_rows(spark, [dict(id=7, place_id="p5", name="Stored")])
    c = ingest.collect(metros, log, _resp(spark, rows), b, T0)
    inserted = c["inserted"].orderBy("id").collect()
    assert [r["place_id"] for r in inserted] == [f"p{i}" for i in range(20) if i != 5]
    assert [r["id"] for r in inserted] == list(range(8, 27))
    logged = {r["query"]: (r["result_count"], r["capped"]) for r in c["log_rows"].collect()}
    assert logged == {q: (21, False), "dentist in Asha NC": (0, False)}


def test_search_pages_are_shuffled_once(spark, capsys):
    page = lambda *ids, token="t": json.dumps({"places": [_place(i) for i in ids], "nextPageToken": token})
    rows = [("q", None, 1, 200, page("a"), T0), ("q", None, 1, 200, page("later copy"), None), ("q", None, 2, 200, page("b", token=""), T0),
            ("q", None, 3, 200, page("after the last"), T0), ("q", "", 3, 200, page("c"), T0), ("q", "", None, 200, page("no number"), T0),
            ("r", None, 1, None, page("failed"), T0), ("r", None, 2, 200, page("after a failure"), T0),
            (None, None, 1, 500, None, T0), (None, None, 2, 200, page("d"), T0)]
    found = ingest.read_search_pages(spark.createDataFrame(rows, SEARCH_RESPONSES.simpleString()))
    assert sorted(json.loads(r.place_json)["id"] for r in found.collect()) == ["a", "b", "c", "d"]
    found.explain()
    assert capsys.readouterr().out.split("Initial Plan")[-1].count("Exchange") == 1


def test_first_arrival_keeps_all_its_values(spark):
    """A place seen four times, once under each spelling of a missing type; one stored place; places without an id."""
    pages = [("q", "", 1, 0, "a", "Blank type"), ("q", None, 1, 0, "a", "No type"), ("q", None, 1, 1, "a", "Later"), ("q", None, 2, 0, "a", "Next page"),
             ("q", None, 1, 2, "known", "Stored"), ("q", None, 1, 3, None, None), ("q", None, 1, 4, None, "Second")]
    rows = [(q, t, page, at, json.dumps({"id": i, "displayName": {"text": name}, "rating": 4.5, "types": []})) for q, t, page, at, i, name in pages]
    places = ingest.parse_places(spark.createDataFrame(rows, "query string, included_type string, page_no int, position int, place_json string"))
    found = ingest.ingest(listing_rows(spark, [dict(id=7, place_id="known", name="Stored")]), places.withColumn("search_seq", F.lit(1)), T0)
    assert [(r.id, r.place_id, r.name, r.rating, r.types, r.search_query, r.raw_json) for r in found["inserted"].orderBy("id").collect()] == [
        (8, "a", "No type", 4.5, None, "q", rows[1][-1]), (9, "", "Unknown", 4.5, None, "q", rows[5][-1])]
    assert set(places.columns) < set(found["winners"].columns)


def test_replayed_collect_inserts_nothing(spark):
    metros = spark.createDataFrame([(1, "Asha", "NC", 35.0, -82.0, 20000)], METRO_AREAS)
    log = spark.createDataFrame([], SEARCH_LOG)
    rows = [("doctor in Asha NC", "doctor", 1, 200, json.dumps({"places": [_place("a"), {}, {}]}), T0)]
    empty = listing_rows(spark, [])
    first = ingest.collect(metros, log, _resp(spark, rows), empty, T0)["inserted"]
    got = first.collect()
    assert sorted(r["place_id"] for r in got) == ["", "a"]
    assert [r["name"] for r in got if r["place_id"] == ""] == ["Unknown"]
    again = ingest.collect(metros, log, _resp(spark, rows), first, T0)["inserted"]
    assert again.count() == 0


def test_pending_searches_treat_empty_type_as_text(spark):
    metros = spark.createDataFrame([(1, "Asha", "NC", 35.0, -82.0, 20000)], METRO_AREAS)
    plan = ingest.search_plan(metros)
    log = spark.createDataFrame([
        (1, "orthodontist in Asha NC", "", None, None, None, 3, False, T0),
        (2, "doctor in Asha NC", None, None, None, None, 3, False, T0),
    ], SEARCH_LOG)
    pending = {r["query"] for r in ingest.pending_searches(plan, log).collect()}
    assert "orthodontist in Asha NC" not in pending
    assert "doctor in Asha NC" in pending
    assert plan.count() == 33
    assert plan.filter(F.col("search_seq") == 5).first()["query"] == "orthodontist in Asha NC"


def test_route_elements(spark):
    body = json.dumps([
        {"destinationIndex": 0, "duration": "597s", "distanceMeters": 1000},
        {"destinationIndex": 1, "duration": "598s", "distanceMeters": 2000, "status": {"code": 5}},
        {},
        {"destinationIndex": 3, "status": {"code": 3}},
        {"destinationIndex": 4, "duration": "12.5s"},
        {"destinationIndex": 5, "duration": "60s"},
        {"destinationIndex": 5, "duration": "120s"},
    ])
    requests = spark.createDataFrame([("r", 1, i, 100 + i, 35.0, -82.0) for i in range(7)], ROUTE_REQUESTS)
    responses = spark.createDataFrame([("r", 1, 200, body, T0), ("r", 2, 500, body, T0),
                                       ("old", 1, 200, body, T0)], ROUTE_RESPONSES)
    got = {r["id"]: (r["minutes"], r["miles"]) for r in drive.parse_route_matrix(requests, responses).collect()}
    assert got == {100: (0.0, 0.0), 101: (10.0, 1.2), 105: (2.0, 0.0)}


def test_apply_updates_keeps_rows_and_writes_nulls(spark):
    b = listing_rows(spark, [dict(id=1, place_id="a", name="a", drive_time_minutes=5.0),
                             dict(id=2, place_id="b", name="b", drive_time_minutes=7.0)])
    patch = spark.createDataFrame([(1, None, None, None), (9, 1.0, 1.0, "<10 min")],
                                  "id long, drive_time_minutes double, distance_miles double, drive_zone string")
    out = {r["id"]: r["drive_time_minutes"] for r in drive.apply_updates(b, patch, drive.DRIVE_COLUMNS).collect()}
    assert out == {1: None, 2: 7.0}


def test_route_batches_are_25_wide_in_id_order(spark):
    b = listing_rows(spark, [dict(id=i * 3, place_id=str(i), name="n") for i in range(60)])
    rows = drive.route_batches(drive.pending_drive_times(b)).orderBy("id").collect()
    assert [(r["batch_no"], r["destination_index"]) for r in rows[:2]] == [(0, 0), (0, 1)]
    assert (rows[25]["batch_no"], rows[25]["destination_index"]) == (1, 0)
    assert rows[-1]["batch_no"] == 2 and rows[-1]["destination_index"] == 9
