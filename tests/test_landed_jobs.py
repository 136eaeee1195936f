"""Jobs over landed search pages and split searches against plain Python over the stored tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import duckdb
import pytest

from leadforge.operators import changes
from leadforge.plans import collect
from leadforge.profile import DEFAULT_PROFILE as P
from leadforge.schemas import SEARCH_LOG, SEARCH_RESPONSES
from leadforge.operators.landed import search_fetch_gaps
from leadforge.session import checkpoint_root
from leadforge.sources import csv_sinks


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def table(folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    found = con.execute(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    names = [c[0] for c in found.description]
    return [dict(zip(names, row)) for row in found.fetchall()]


def parsed(body):
    try:
        return json.loads(body) if body is not None else None
    except ValueError:
        return None


def fetched(row):
    return row["fetched_at"] or dt.datetime.max.replace(tzinfo=dt.UTC)


def read_pages(rows, search):
    """Per search its read pages, each as (fetched_at, places)."""
    copies = defaultdict(dict)
    for row in rows:
        if row["page_no"] is not None:
            known = copies[search(row)].get(row["page_no"])
            if known is None or fetched(row) < fetched(known):
                copies[search(row)][row["page_no"]] = row
    read = {}
    for key, pages in copies.items():
        read[key] = []
        for _, row in sorted(pages.items()):
            page = parsed(row["body"]) if row["http_status"] == 200 else None
            if not isinstance(page, dict):
                break
            read[key].append((row["fetched_at"], page.get("places") or []))
            if not page.get("places") or not page.get("nextPageToken"):
                break
    return read


def search_of(row):
    return row["query"], row["included_type"] or None


def test_split_searches(spark, folder):
    pages = read_pages(table(folder, "split_responses"), lambda r: r["split_id"])
    parents = read_pages(table(folder, "search_responses"), search_of)
    stored = {b["place_id"] for b in table(folder, "businesses")}
    searches = {s["split_id"]: s for s in table(folder, "split_searches")}
    landed = {r["split_id"] for r in table(folder, "split_responses")}
    want, first = {}, {}
    for split_id in sorted(landed & set(searches)):
        ids = [p.get("id") or "" for _, places in pages.get(split_id, []) for p in places]
        parent = {p.get("id") or "" for _, places in parents.get(search_of(searches[split_id]), []) for p in places}
        want[split_id] = len(ids), len(ids) >= 60, len(set(ids)), len(set(ids) - stored - parent)
        for place_id in ids:
            first.setdefault(place_id, split_id)
    got = {r.split_id: (r.result_count, r.capped, r.places, r.new_places) for r in collect.search_split_yield(spark, folder).collect()}
    assert got == want

    new = [place_id for place_id in first if place_id not in stored]
    rows = sorted(collect.collect_split_searches(spark, folder).collect())
    assert [r.place_id for r in rows] == new
    assert [r.id for r in rows] == list(range(rows[0].id, rows[0].id + len(new)))
    assert all(r.search_query == searches[first[r.place_id]]["query"] for r in rows)


def test_fetch_gaps(spark, folder):
    rows = table(folder, "search_responses")
    logged = {search_of(r) for r in table(folder, "search_log")}
    planned = {(r.query, r.included_type) for r in collect.search_plan(spark, folder).collect()}
    want = {}
    for search in (planned - logged) | {search_of(r) for r in rows}:
        page_no = 1
        while True:
            copies = [r for r in rows if search_of(r) == search and r["page_no"] == page_no]
            good = [page for r in copies if r["http_status"] == 200 and isinstance(page := parsed(r["body"]), dict)]
            if not good:
                want[search] = page_no, bool(copies), search in logged
            if not good or any(not page.get("places") or not page.get("nextPageToken") for page in good):
                break
            page_no += 1
    got = {(r.query, r.included_type): (r.page_no, r.landed, r.logged) for r in collect.search_fetch_gaps(spark, folder).collect()}
    assert got == want


def test_fetch_gap_behind_a_missing_page(spark):
    body = json.dumps({"places": [{"id": "a"}], "nextPageToken": "t"})
    pages = [("gap", 1, body), ("gap", 3, "{}"), ("done", 1, body), ("done", 2, "{}"), ("cut", 1, body), ("cut", 2, body[:-3]),
             ("number", None, body)]
    responses = spark.createDataFrame([(q, "", n, 200, b, None) for q, n, b in pages], SEARCH_RESPONSES)
    plan = spark.createDataFrame([("never", None)], "query string, included_type string")
    got = search_fetch_gaps(plan, spark.createDataFrame([], SEARCH_LOG), responses).collect()
    assert {(r.query, r.page_no, r.landed) for r in got} == {("gap", 2, False), ("cut", 2, True), ("number", 1, False), ("never", 1, False)}


def test_unusable_rows_are_stored_and_counted(spark, folder):
    planned = {(r.query, r.included_type) for r in collect.search_plan(spark, folder).collect()}
    splits = {s["split_id"] for s in table(folder, "split_searches")}
    batches = {(r["run_id"], r["batch_id"]) for r in table(folder, "route_requests")}
    urls = set()
    for site in {b["website"] for b in table(folder, "businesses") if b["website"]}:
        base = (site if site.startswith("http") else f"https://{site}").rstrip("/")
        urls |= {base + path for path in P.site_paths}
    rules = {
        "search_responses": (lambda r: r["page_no"] is not None and search_of(r) in planned, lambda r: isinstance(parsed(r["body"]), dict)),
        "split_responses": (lambda r: r["split_id"] in splits, lambda r: isinstance(parsed(r["body"]), dict)),
        "route_responses": (lambda r: (r["run_id"], r["batch_id"]) in batches, lambda r: isinstance(parsed(r["body"]), list)),
        "site_pages": (lambda r: r["url"] in urls, lambda r: r["html"] is not None),
    }
    want = {}
    for source, (linked, readable) in rules.items():
        want |= {(source, outcome): 0 for outcome in ("unlinked", "failed", "unreadable", "usable")}
        for r in table(folder, source):
            outcome = "unlinked" if not linked(r) else "failed" if r["http_status"] != 200 else "usable" if readable(r) else "unreadable"
            want[source, outcome] += 1
    assert {(r.source, r.outcome): r.row_count for r in collect.quarantine_landed_rows(spark, folder).collect()} == want
    root = checkpoint_root(spark).removeprefix("file:")
    newest = max((os.path.join(root, x) for x in os.listdir(root) if x.startswith("quarantine-")), key=os.path.getmtime)
    for source in rules:
        kept = spark.read.parquet(f"{newest}/{source}").groupBy("outcome").count().collect()
        assert {r.outcome: r["count"] for r in kept} == {o: n for (s, o), n in want.items() if s == source and o != "usable" and n}


def test_listing_changes(spark, folder):
    seen = defaultdict(list)
    raw = read_pages(table(folder, "search_responses"), lambda r: (r["query"], r["included_type"]))
    for pages in raw.values():
        for fetched_at, places in pages:
            for p in places:
                if p.get("id") and fetched_at:
                    seen[p["id"]].append((fetched_at, {
                        "name": (p.get("displayName") or {}).get("text"), "address": p.get("formattedAddress"),
                        "phone": p.get("nationalPhoneNumber"), "website": p.get("websiteUri")}))
    want = set()
    for b in table(folder, "businesses"):
        newer = [(t, fields) for t, fields in seen[b["place_id"]] if b["created_at"] and t > b["created_at"]]
        for field in ("name", "address", "phone", "website"):
            values = [(t, fields[field]) for t, fields in newer if fields[field]]
            if values:
                latest = max(t for t, _ in values)
                new = min(v for t, v in values if t == latest)
                if new != b[field]:
                    want.add((b["id"], field, b[field] or None, new))
    assert {tuple(r) for r in collect.listing_changes(spark, folder).collect()} == want


def test_prospect_changes(spark):
    columns = "id long, name string, tier string, rank long"
    before = spark.createDataFrame([(1, "Stays", "A", 1), (2, "Falls", "A", 2), (3, "Goes", "B", 3)], columns)
    after = spark.createDataFrame([(1, "Stays", "A", 2), (2, "Falls", "B", 3), (4, "Comes", "A", 1)], columns)
    got = {(r.id, r.change, r.old_tier, r.new_tier) for r in changes.prospect_changes(before, after).collect()}
    assert got == {(2, "tier", "A", "B"), (3, "gone", "B", None), (4, "new", None, "A")}


def test_line_numbers_over_many_files(spark, tmp_path):
    rows = spark.range(1, 40).selectExpr("id as rank", "cast(id as string) as a", "'x\ny' as b")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 3)
    try:
        csv_sinks.write_ordered_csv(rows, "rank", ["a", "b"], ["A", "B"], str(tmp_path / "csv"))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    back = csv_sinks.read_back_csv(spark, str(tmp_path / "csv"), ["a", "b"]).collect()
    assert sorted((r.line_no, r.a) for r in back) == [(i, str(i)) for i in range(1, 40)]
