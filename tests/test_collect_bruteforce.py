"""The collect job against a plain-Python replay of the landed search pages."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from leadforge.plans import collect
from leadforge.profile import DEFAULT_PROFILE as P


def _replay(data_dir):
    con = duckdb.connect()

    def q(sql):
        return con.execute(sql.replace("@", data_dir)).fetchall()

    metros = q("SELECT metro_id, town, state FROM read_parquet('@/metro_areas.parquet') ORDER BY metro_id")
    terms = [(t, t) for t in P.typed_search_terms] + [(t, None) for t in P.text_search_terms]
    plan = [(f"{t} in {town} {state}", ty) for _, town, state in metros for t, ty in terms]
    done = {(r[0], r[1] or None) for r in q("SELECT query, included_type FROM read_parquet('@/search_log.parquet')")}
    pages = {}
    for query, ty, page_no, status, body, ts in q(
            "SELECT query, included_type, page_no, http_status, body, epoch_us(fetched_at) "
            "FROM read_parquet('@/search_responses.parquet')"):
        if page_no is None:
            continue
        key = (query, ty or None)
        old = pages.setdefault(key, {}).get(page_no)
        rank = (ts if ts is not None else 2 ** 62, status if status is not None else -2 ** 31, body or "")
        if old is None or rank < old[0]:
            pages[key][page_no] = (rank, status, body)
    stored = q("SELECT id, place_id FROM read_parquet('@/businesses.parquet')")
    seen = {p for _, p in stored}
    next_id = max(i for i, _ in stored)
    inserted = []
    for query, ty in plan:
        if (query, ty) in done or (query, ty) not in pages:
            continue
        for page_no in sorted(pages[(query, ty)]):
            _, status, body = pages[(query, ty)][page_no]
            try:
                doc = json.loads(body) if body is not None else None
            except ValueError:
                doc = None
            if status != 200 or not isinstance(doc, dict):
                break
            places = doc.get("places") or []
            for place in places:
                place = place if isinstance(place, dict) else {}
                pid = place.get("id") or ""
                if place.get("id") is None:
                    pid = ""
                if pid in seen:
                    continue
                seen.add(pid)
                next_id += 1
                inserted.append((next_id, pid, place, query))
            if not places or not doc.get("nextPageToken"):
                break
    return inserted


def _s(v, default=""):
    return default if v is None else v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collect_matches_replay(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = []
    for i, pid, p, query in _replay(data_dir):
        loc = p.get("location") or {}
        name = (p.get("displayName") or {}).get("text")
        want.append((i, pid, _s(name, "Unknown"), _s(p.get("formattedAddress")), loc.get("latitude"),
                     loc.get("longitude"), _s(p.get("nationalPhoneNumber")), _s(p.get("websiteUri")),
                     None if p.get("rating") is None else float(p["rating"]), p.get("userRatingCount"),
                     p.get("types") or None, _s(p.get("primaryType")), query, p))
    got = []
    for r in collect.collect_listings(spark, data_dir).collect():
        row = list(r)
        row[10] = list(row[10]) if row[10] is not None else None
        row[13] = json.loads(row[13])
        got.append(tuple(row))
    assert sorted(got, key=lambda t: t[0]) == want
