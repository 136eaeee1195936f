"""Website mining on small invented sites (all hosts and addresses are made up for the test)."""

from __future__ import annotations
from leadforge.operators import pages
from tests.conftest import listing_rows

SITE = "https://alpha.test"


def _pages(spark, rows):
    return spark.createDataFrame(rows, "url string, http_status int, html string, fetched_at timestamp")


def _listing(spark, website=SITE):
    return listing_rows(spark, [dict(id=1, place_id="p1", name="Alpha", website=website)])


def test_description_falls_through_blank_tags(spark):
    home = ("<html><head><META content='' NAME=\"description\">"
            "<meta property='og:description' content='OG text'></head></html>")
    about = '<meta content="  About &amp; us  " name=description>'
    df = _pages(spark, [(SITE, 200, home, None), (SITE + "/about", 200, about, None)])
    out = pages.enrich_from_sites(_listing(spark), df).first()
    assert out["description"] == "About & us"


def test_signals_keep_first_text_and_links_before_headings(spark):
    html = ("<h2>Our Locations</h2><a href='/x'>Our Locations</a><a href=\"/y\">our <b>locations</b></a>"
            "<!-- <a>Find us</a> --><script>var a='<a>Find a location</a>';</script>")
    df = _pages(spark, [(SITE, 200, html, None)])
    sig = pages.enrich_from_sites(_listing(spark), df).first()["multi_location_signals"]
    assert [(s["source"], s["text"], s["page"]) for s in sig] == [
        ("website_link", "Our Locations", "/"), ("website_link", "our locations", "/")]


def test_address_count_is_case_sensitive_and_needs_three(spark):
    html = "1 Oak St, 2 Elm Rd, 3 Old Mill Rd, 4 Ash Street"
    df = _pages(spark, [(SITE, 200, html, None)])
    m = pages.mine_sites(_listing(spark), df)
    assert [r["address_count"] for r in m["address_count"].collect()] == [2]
    assert m["signals"].count() == 0
    html3 = html + " 7 Pine Ave 8 Pine Ave"
    sig = pages.enrich_from_sites(_listing(spark), _pages(spark, [(SITE, 200, html3, None)])).first()
    assert [(s["source"], s["count"]) for s in sig["multi_location_signals"]] == [("address_count", 4)]


def test_emails_lowercased_distinct_and_junk_removed(spark):
    html = ("mailto:Info@Alpha.test <p>info@alpha.test</p> noreply@alpha.test logo@2x.png "
            "<!-- office+west@alpha.test --> test@alpha.test user@domain.com")
    df = _pages(spark, [(SITE + "/contact", 200, html, None)])
    got = sorted(r["email"] for r in pages.page_emails(pages.best_pages(df)).collect())
    assert got == ["info@alpha.test", "office+west@alpha.test"]
    assert pages.enrich_from_sites(_listing(spark), df).first()["email"] == "info@alpha.test"


def test_latest_page_wins_and_failed_pages_are_ignored(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    df = _pages(spark, [
        (SITE, 200, '<meta name="description" content="old">', t1),
        (SITE, 200, '<meta name="description" content="new">', t2),
        (SITE + "/contact", 500, '<meta name="description" content="broken">', t2),
    ])
    assert pages.enrich_from_sites(_listing(spark, SITE + "/"), df).first()["description"] == "new"


def test_stored_values_survive_when_nothing_found(spark):
    b = listing_rows(spark, [dict(id=1, place_id="p", name="A", website=SITE, email="keep@alpha.test",
                                  description=None)])
    out = pages.enrich_from_sites(b, _pages(spark, [(SITE, 404, None, None)])).first()
    assert out["email"] == "keep@alpha.test" and out["description"] is None


def test_not_pending_listings_are_left_out(spark):
    b = listing_rows(spark, [dict(id=1, place_id="p", name="A", website=SITE, email="", description="",
                                  multi_location_signals=[]), dict(id=2, place_id="q", name="B", website="")])
    assert pages.enrich_from_sites(b, _pages(spark, [(SITE, 200, "x@alpha.test", None)])).count() == 0


def test_page_values_read_the_features_once(spark, capsys):
    features = spark.createDataFrame(
        [("u", ["b@x.test", "a@x.test"], " Teeth &amp; gums ", ["1 Oak St"]), ("v", [], "Plain", []), ("w", [], None, [])],
        "url string, emails array<string>, meta_content string, addresses array<string>")
    values = pages.page_values(features)
    values.explain()
    assert "Union" not in capsys.readouterr().out
    assert {r.url: (r.email, r.description) for r in values.collect()} == {
        "u": ("a@x.test", "Teeth & gums"), "v": (None, "Plain"), "w": (None, None)}


def test_pages_come_with_the_sites_that_ask_for_them(spark, capsys):
    # Made-up listings, one twice, of two sites that ask for the same URL; one page was fetched twice, one without a URL.
    listings = listing_rows(spark, [dict(id=i, place_id=f"p{i}", name="Alpha", website=w) for i, w in (
        (1, SITE), (1, SITE), (2, SITE + "/contact/"), (3, "other.test"), (4, None))])
    shared = (SITE + "/contact", 200, "1 Oak St a@alpha.test", None)
    df = _pages(spark, [shared, shared, (SITE, 200, "2 Elm Rd", None), (None, 200, "3 Ash St", None),
                        (SITE + "/about", 500, "4 Ash St", None), ("https://other.test/about", 200, None, None)])
    _, requests, found = pages.mine_pages(listings, df, ["emails", "addresses"])
    assert sorted((r.base, r.path_no, r.page, r.emails) for r in found.collect()) == [
        (SITE, 0, "/", []), (SITE, 1, "/contact", ["a@alpha.test"]), (SITE + "/contact", 0, "/", ["a@alpha.test"])]
    assert sorted(pages.site_weights(requests).collect()) == [(SITE, 2), (SITE + "/contact", 1), ("https://other.test", 1)]
    counts = pages.address_counts(found)
    assert sorted(counts.collect()) == [(SITE, 2), (SITE + "/contact", 1)]
    counts.explain()
    assert capsys.readouterr().out.split("Initial Plan")[-1].count("Exchange") == 1
    merged = sorted((r.id, r.email) for r in pages.enrich_from_sites(listings, df).collect())
    assert merged == [(1, "a@alpha.test")] * 4 + [(2, "a@alpha.test"), (3, None)]


def test_signals_are_numbered_without_a_shuffle(spark, capsys):
    # Made-up pages; the second has a reference that only the full table of references decodes.
    rows = [("u", "<a>About</a><a>Locations &amp; Hours</a><a>Find <b>us</b></a><h2>Our offices</h2>"),
            ("v", "<a>&amp;lt; locations</a><a>&#76;ocations</a><a>&copy locations&nbsp;</a><a>find&nbsp;us</a>")]
    found = pages.page_signal_elements(spark.createDataFrame(rows, "url string, html string"))
    found.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted((r.url, r.source, r.position, r.text) for r in found.collect()) == [
        ("u", "heading", 0, "Our offices"), ("u", "website_link", 0, "Locations & Hours"), ("u", "website_link", 1, "Find us"),
        ("v", "website_link", 0, "&lt; locations"), ("v", "website_link", 1, "Locations"), ("v", "website_link", 2, "© locations")]
