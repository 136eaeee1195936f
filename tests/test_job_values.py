"""Every output value of jobs that reshape or count stored rows, against plain Python over the same tables."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest

from leadforge.plans import collect, reports
from leadforge.sources.tables import load

BOTH = pytest.mark.parametrize("folder", ["sf0.01", "odd"])
PERSON = re.compile(r"(?i)\b(?:APRN|CNM|DC|DDS|DMD|DO|DPM|DPT|FAAD|FAAOS|FACS|FAGD|FNP|III|IV|Jr|LCSW|LPC|MAGD|MD|MHS|MPT|NP|OD"
                    r"|PA|PA-C|PhD|PsyD|PT|RN|Sr)\b|^(?:Dr|Mr|Mrs|Ms)\.?\s")


@BOTH
def test_organizations_named_like_a_person(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    want = {(row.id, row.name, row.location_count) for row in load(spark, data, "organizations").collect() if PERSON.search(row.name)}
    assert {tuple(row) for row in reports.audit_org_names(spark, data).collect()} == want and want


@BOTH
def test_new_and_repeated_places_per_search(spark, data_root, folder):
    """The first place record of an unknown id, in the order of the plan, is new; all others are duplicates."""
    data = f"{data_root}/{folder}"
    order = {(row.query, row.included_type): row.search_seq for row in collect.pending_searches(spark, data).collect()}
    ran = {(row.query, row.included_type or None) for row in load(spark, data, "search_responses").collect()} & set(order)
    places = [(order[row.query, row.included_type or None], row.page_no, row.position, row.place_id)
              for row in collect.parse_places(spark, data).collect() if (row.query, row.included_type or None) in order]
    known = {row.place_id for row in load(spark, data, "businesses").collect()}
    new, repeated = Counter(), Counter()
    for search, _, _, place in sorted(places):
        (repeated if place in known else new)[search] += 1
        known.add(place)
    want = {(order[search], search[0], new[order[search]], repeated[order[search]]) for search in ran}
    want.add((None, "TOTAL", new.total(), repeated.total()))
    assert {tuple(row) for row in collect.search_yield(spark, data).collect()} == want
