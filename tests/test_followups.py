"""Follow-up plans: routing retries, site fetch gaps and split plans for capped searches.

Hand-built rows are made up for the test.  The table-level checks compare
each job with a plain-Python rebuild over the stored tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
import re

import pandas as pd
import pytest

from leadforge.operators import drive, ingest, pages
from leadforge.plans import collect
from leadforge.plans import drive as drive_jobs
from leadforge.profile import DEFAULT_PROFILE as P
from leadforge.schemas import METRO_AREAS, ROUTE_REQUESTS, ROUTE_RESPONSES, SEARCH_LOG, SITE_PAGES
from tests.conftest import listing_rows

T0 = dt.datetime(2026, 5, 1)


def _elements(*idx_secs):
    return json.dumps([{"originIndex": 0, "destinationIndex": i, "duration": f"{s}s", "distanceMeters": 1000}
                       for i, s in idx_secs])


def test_retry_reasons_and_rebatching(spark):
    listings = listing_rows(spark, [dict(id=i, name=f"L{i}", place_id=f"p{i}", lat=35.0 + i / 100, lng=-82.0)
                                    for i in range(1, 11)]
                            + [dict(id=11, name="Timed", place_id="p11", drive_time_minutes=12.0)])
    req = spark.createDataFrame([
        ("r2", 1, 0, 1, 0.0, 0.0), ("r2", 1, 1, 2, 0.0, 0.0), ("r2", 1, 2, 3, 0.0, 0.0),  # answered, 3 has no route
        ("r2", 2, 0, 4, 0.0, 0.0), ("r2", 2, 1, 11, 0.0, 0.0),  # never answered; 11 was timed since
        ("r2", 3, 0, 5, 0.0, 0.0),  # failed only
        ("r2", 4, 0, 6, 0.0, 0.0),  # failed, then answered
        ("r2", 5, 0, 7, 0.0, 0.0),  # answered with a truncated body
        ("r2", 6, 0, 8, 0.0, 0.0), ("r2", 7, 0, 8, 0.0, 0.0),  # listing 8 in two batches, one answered
        ("r2", 8, 0, 9, 0.0, 0.0),  # only an answer of an older run
        ("r2", 9, 0, 10, 0.0, 0.0),  # answer without a status
    ], ROUTE_REQUESTS)
    error = json.dumps([{"destinationIndex": 0, "status": {"code": 5}}])
    resp = spark.createDataFrame([
        ("r2", 1, 200, json.dumps(json.loads(_elements((0, 60), (1, 120)))
                                  + [{"destinationIndex": 2, "status": {"code": 5}}]), T0),
        ("r2", 3, 429, '{"error": "slow down"}', T0),
        ("r2", 3, 500, None, T0 + dt.timedelta(minutes=5)),
        ("r2", 4, 503, None, T0),
        ("r2", 4, 200, _elements((0, 300)), T0 + dt.timedelta(hours=1)),
        ("r2", 5, 200, '[{"destinationIndex": 0, "dura', T0),
        ("r2", 6, 200, error, T0),
        ("r2", 7, 200, _elements((0, 90)), T0),
        ("r1", 8, 200, _elements((0, 90)), T0),
        ("r2", 9, None, None, T0),
    ], ROUTE_RESPONSES)
    out = drive.route_retry_batches(drive.pending_drive_times(listings), req, resp, P.__class__(route_batch_size=2))
    got = [(r["id"], r["batch_id"], r["reason"], r["last_status"], r["retry_batch"], r["retry_index"])
           for r in out.orderBy("retry_batch", "retry_index").collect()]
    assert got == [
        (3, 1, "no_route", 200, 0, 0),
        (4, 2, "missing", None, 0, 1),
        (5, 3, "failed", 500, 1, 0),
        (7, 5, "failed", 200, 1, 1),
        (9, 8, "missing", None, 2, 0),
        (10, 9, "failed", None, 2, 1),
    ]
    lat = {r["id"]: r["lat"] for r in out.collect()}
    assert lat[4] == pytest.approx(35.04)


_DURATION = re.compile(r"[0-9]+s")


def _kept_destinations(body):
    """Destination indexes the drive stage keeps from one successful answer."""
    if body is None or not re.match(r"\s*\[", body):
        return set()
    try:
        elements = json.loads(body)
    except ValueError:
        return set()
    kept = set()
    for e in elements:
        if not isinstance(e, dict):
            continue
        dur = e.get("duration")
        code = (e.get("status") or {}).get("code") or 0
        if code != 0 and dur is None:
            continue
        if dur is not None and not _DURATION.fullmatch(dur):
            continue
        kept.add(e.get("destinationIndex") or 0)
    return kept


def _na(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v


def _retry_rebuild(data_dir):
    b = pd.read_parquet(os.path.join(data_dir, "businesses.parquet"), columns=["id", "lat", "lng", "drive_time_minutes"])
    rq = pd.read_parquet(os.path.join(data_dir, "route_requests.parquet"))
    rs = pd.read_parquet(os.path.join(data_dir, "route_responses.parquet"))
    outcome, kept = {}, {}
    for r in rs.itertuples(index=False):
        key = (r.run_id, _na(r.batch_id))
        status, body = _na(r.http_status), _na(r.body)
        ok = status == 200 and body is not None and re.match(r"\s*\[", body) is not None
        when = _na(r.received_at)
        prev = outcome.get(key)
        stamp = (when is not None, when if when is not None else 0, status is not None, status or 0)
        if prev is None:
            outcome[key] = [ok, stamp, status]
        else:
            prev[0] = prev[0] or ok
            if stamp > prev[1]:
                prev[1], prev[2] = stamp, status
        if ok:
            kept.setdefault(key, set()).update(_kept_destinations(body))
    per_id = {}
    for r in rq.itertuples(index=False):
        key = (r.run_id, r.batch_id)
        o = outcome.get(key)
        if o is None:
            reason, last = "missing", None
        elif not o[0]:
            reason, last = "failed", o[2]
        elif r.destination_index not in kept.get(key, set()):
            reason, last = "no_route", o[2]
        else:
            reason, last = None, o[2]
        per_id.setdefault(r.id, []).append((r.run_id, r.batch_id, r.destination_index, reason, last))
    pending = {r.id: (_na(r.lat), _na(r.lng)) for r in b.itertuples(index=False) if _na(r.drive_time_minutes) is None}
    rows = []
    for i, reqs in per_id.items():
        if i in pending and all(q[3] is not None for q in reqs):
            rows.append((*min(reqs, key=lambda q: q[:3]), i))
    rows.sort(key=lambda q: (q[0], q[1], q[2], q[5]))
    return [(i, *pending[i], run, batch, idx, reason, last, n // 25, n % 25)
            for n, (run, batch, idx, reason, last, i) in enumerate(rows)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retry_matches_rebuild(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = [tuple(r) for r in drive_jobs.route_retry_batches(spark, data_dir).orderBy("retry_batch", "retry_index")
           .collect()]
    assert got == _retry_rebuild(data_dir)


def test_fetch_gap_states(spark):
    listings = listing_rows(spark, [
        dict(id=1, name="A", place_id="a", website="www.alpha.test/"),
        dict(id=2, name="A2", place_id="a2", website="https://www.alpha.test"),
        dict(id=3, name="Done", place_id="d", website="done.test", email="x@done.test", description="d",
             multi_location_signals=[]),
    ])
    base = "https://www.alpha.test"
    site = spark.createDataFrame([
        (base, 200, "<html></html>", T0),
        (base + "/contact", 500, "oops", T0),
        (base + "/contact", 404, "gone", T0 + dt.timedelta(days=1)),
        (base + "/about", 200, None, T0),
        (base + "/about-us", 301, "moved", None),
        (base + "/about-us", 200, "<p>us</p>", T0),
        ("https://done.test", 200, "<p>done</p>", T0),
    ], SITE_PAGES)
    out = pages.site_fetch_gaps(pages.pending_sites(listings), site).orderBy("path_no").collect()
    assert [(r["base"], r["listings"], r["path_no"], r["status"], r["last_status"], r["fetches"]) for r in out] == [
        (base, 2, 0, "landed", 200, 1),
        (base, 2, 1, "failed", 404, 2),
        (base, 2, 2, "missing", None, 0),
        (base, 2, 3, "failed", 200, 1),
        (base, 2, 4, "landed", 200, 2),
    ]


def _log(spark, rows):
    return spark.createDataFrame(rows, SEARCH_LOG)


def test_split_plan_centres_and_fallbacks(spark):
    metros = spark.createDataFrame([(1, "Asha", "NC", 35.5, -82.5, 30000)], METRO_AREAS)
    plan = ingest.search_plan(metros)
    log = _log(spark, [
        (1, "dentist in Asha NC", "dentist", 35.0, -82.0, 20000, 60, True, T0),
        (2, "dentist in Asha NC", "dentist", 36.0, -83.0, 10000, 60, True, T0 + dt.timedelta(days=1)),
        (3, "dentist in Asha NC", "", 34.0, -81.0, 10000, 60, True, T0),
        (4, "dentist in Asha NC", "dentist", 37.0, -84.0, 10000, 20, False, T0 + dt.timedelta(days=2)),
        (5, "dental clinic in Asha NC", None, None, None, None, 60, True, T0),
        (6, "orthodontist in Nowhere ZZ", None, None, None, None, 61, True, None),
        (7, "orthodontist in Asha NC", None, 35.0, -82.0, 20000, 59, False, T0),
    ])
    out = ingest.search_split_plan(log, plan).collect()
    parents = {(r["query"], r["included_type"]): (r["parent_lat"], r["parent_lng"], r["parent_radius_meters"],
                                                  r["max_results"]) for r in out}
    assert parents[("dentist in Asha NC", "dentist")] == (36.0, -83.0, 10000, 60)
    assert parents[("dentist in Asha NC", None)] == (34.0, -81.0, 10000, 60)
    # A text search logged without a centre takes its planned metro's centre and radius.
    assert parents[("dental clinic in Asha NC", None)] == (35.5, -82.5, 30000, 60)
    assert parents[("orthodontist in Nowhere ZZ", None)] == (None, None, None, 61)
    assert ("orthodontist in Asha NC", None) not in parents
    counts = {}
    for r in out:
        counts[(r["query"], r["included_type"])] = counts.get((r["query"], r["included_type"]), 0) + 1
    assert set(counts.values()) == {4}


def test_split_circles_cover_the_parent(spark):
    log = _log(spark, [(1, "q", None, 35.6, -82.5, 20000, 60, True, T0),
                       (2, "r", None, 61.2, -149.9, 30000, 60, True, T0)])
    empty_plan = ingest.search_plan(spark.createDataFrame([], METRO_AREAS))
    out = ingest.search_split_plan(log, empty_plan).collect()
    metres_per_mile = P.metres_per_mile
    rng = random.Random(7)
    for query in ("q", "r"):
        subs = [r for r in out if r["query"] == query]
        lat0, lng0, radius = subs[0]["parent_lat"], subs[0]["parent_lng"], subs[0]["parent_radius_meters"]
        assert sorted(r["quadrant"] for r in subs) == ["NE", "NW", "SE", "SW"]
        for _ in range(2000):
            # Random point inside the parent circle on a local flat map (small circles).
            d, a = radius * math.sqrt(rng.random()) * 0.999, rng.uniform(0, 2 * math.pi)
            deg = P.earth_radius_miles * metres_per_mile * math.pi / 180
            lat = lat0 + d * math.sin(a) / deg
            lng = lng0 + d * math.cos(a) / (deg * math.cos(math.radians(lat0)))
            assert any(_miles(lat, lng, s["center_lat"], s["center_lng"]) * metres_per_mile <= s["radius_meters"] * 1.001
                       for s in subs)
        assert all(s["radius_meters"] < radius for s in subs)


def _miles(lat1, lng1, lat2, lng2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2
    return 2 * P.earth_radius_miles * math.asin(math.sqrt(h))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_plan_matches_log(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    log = pd.read_parquet(os.path.join(data_dir, "search_log.parquet"))
    groups = {}
    for r in log.itertuples(index=False):
        key = (r.query, _na(r.included_type) or None)
        g = groups.setdefault(key, {"capped": False, "max": None, "best": None})
        if _na(r.result_count) is not None:
            g["max"] = r.result_count if g["max"] is None else max(g["max"], r.result_count)
        if _na(r.capped):
            g["capped"] = True
            if None not in (_na(r.lat), _na(r.lng), _na(r.radius_meters)):
                at = _na(r.searched_at)
                stamp = (at is not None, at if at is not None else pd.Timestamp(0), r.id)
                if g["best"] is None or stamp > g["best"][0]:
                    g["best"] = (stamp, r.lat, r.lng, int(r.radius_meters))
    got = collect.search_split_plan(spark, data_dir).collect()
    capped = {k for k, g in groups.items() if g["capped"]}
    assert {(r["query"], r["included_type"]) for r in got} == capped
    assert len(got) == 4 * len(capped)
    for r in got:
        g = groups[(r["query"], r["included_type"])]
        assert r["max_results"] == g["max"]
        if g["best"] is not None:
            assert (r["parent_lat"], r["parent_lng"], r["parent_radius_meters"]) == g["best"][1:]
            assert r["radius_meters"] == math.ceil(g["best"][3] * math.sqrt(2) / 2)
