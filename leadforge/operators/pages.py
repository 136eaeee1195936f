"""Website mining over landed pages.

Each site (a normalized website base) is mined once, however many listings
point to it: a chain whose listings all carry the same URL costs one site.
Steps:

1. pending listings -> distinct bases -> five candidate URLs per base;
2. candidate URLs without any landed page are dropped, most sites have only
   one or two of the five; then landed pages, one per URL (latest fetch, then
   smallest body), are joined to the rest on the URL;
3. per page, in one projection over its HTML: emails, meta description,
   links and headings, street addresses; still sorted by URL, these small
   results meet the sites that ask for the page and are materialized, never
   the HTML itself;
4. per site: smallest email, first non-blank description in path order,
   ordered de-duplicated signals, distinct address count;
5. per listing: a lookup join from listing to site that broadcasts only hot
   sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.functions import html as H
from leadforge.operators.classify import junk_email_condition
from leadforge.operators.skew import DEFAULT_HOT_ROWS, lookup_join
from leadforge.ordering import materialize
from leadforge.profile import DEFAULT_PROFILE, Profile
from leadforge.schemas import SIGNALS


def is_pending() -> Column:
    """Whether a listing has a website and lacks an email, description or signal list."""
    return (F.coalesce(F.col("website"), F.lit("")) != "") & (
        F.col("email").isNull() | F.col("description").isNull() | F.col("multi_location_signals").isNull())


def pending_sites(businesses: DataFrame) -> DataFrame:
    """Listings with a website and a missing email, description or signal list."""
    return businesses.filter(is_pending())


def site_base(website: Column) -> Column:
    """Website with an assumed https scheme and no trailing slashes."""
    with_scheme = F.when(website.startswith("http"), website).otherwise(F.concat(F.lit("https://"), website))
    return F.regexp_replace(with_scheme, "/+$", "")


def site_requests(pending: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Distinct bases with their listing counts and the five URLs each: base, listings, path_no, page, url."""
    bases = pending.select(site_base(F.col("website")).alias("base")).groupBy("base").agg(
        F.count(F.lit(1)).alias("listings"))
    paths = F.array(*[F.struct(F.lit(i).alias("path_no"), F.lit(p).alias("path"))
                      for i, p in enumerate(profile.site_paths)])
    return bases.select("base", "listings", F.inline(paths)).select(
        "base", "listings", "path_no",
        F.when(F.col("path") == "", F.lit("/")).otherwise(F.col("path")).alias("page"),
        F.concat(F.col("base"), F.col("path")).alias("url"))


def best_pages(site_pages: DataFrame) -> DataFrame:
    """One usable page per URL: status 200 with a body; latest fetch, then smallest body."""
    ok = site_pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull())
    newest_first = F.coalesce(-F.unix_micros(F.col("fetched_at")), F.lit(2 ** 62).cast("long"))
    return ok.groupBy("url").agg(F.min(F.struct(newest_first.alias("k"), F.col("html").alias("html"))).alias("_b")) \
        .select("url", F.col("_b.html").alias("html"))


def answered_requests(requests: DataFrame, site_pages: DataFrame) -> DataFrame:
    """The requests whose URL was fetched with success, so that few of them travel with the pages."""
    return requests.join(site_pages.filter(F.col("http_status") == 200).select("url"), "url", "left_semi")


def wanted_pages(requests: DataFrame, site_pages: DataFrame) -> DataFrame:
    """The usable page of each requested URL; pages of other URLs go before any page is compared."""
    return best_pages(site_pages.join(requests.select("url"), "url", "left_semi"))


def site_fetch_gaps(pending: DataFrame, site_pages: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Fetch state of each candidate URL of each pending site.

    ``landed``: a status-200 fetch with a body exists (the page mining
    reads); ``failed``: fetched, but no such fetch; ``missing``: never
    fetched.  ``last_status`` is the status of the latest fetch (NULL when
    missing) and ``fetches`` the number of fetches.  Fetches are reduced to
    one small row per URL before the join, so the HTML never moves.

    Columns: base, listings, path_no, url, status, last_status, fetches.
    """
    usable = (F.col("http_status") == 200) & F.col("html").isNotNull()
    per_url = site_pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max(F.coalesce(usable, F.lit(False)).cast("int")).alias("_ok"),
        F.max(F.struct(F.col("fetched_at"), F.col("http_status"))).getField("http_status").alias("last_status"),
    )
    joined = site_requests(pending, profile).join(per_url, "url", "left")
    status = F.when(F.col("fetches").isNull(), F.lit("missing")).when(F.col("_ok") == 1, F.lit("landed")) \
        .otherwise(F.lit("failed"))
    return joined.select("base", "listings", "path_no", "url", status.alias("status"), "last_status",
                         F.coalesce(F.col("fetches"), F.lit(0)).alias("fetches"))


def _meta_tags(visible: Column) -> Column:
    """Name, property and content of every meta tag that can hold a description, in page order."""
    metas = F.filter(F.regexp_extract_all(visible, F.lit(H.META_PATTERN), 0), lambda tag: tag.contains("description"))
    return F.transform(F.transform(metas, H.attributes), lambda found: F.struct(
        H.named_value(found, "name").alias("name"), H.named_value(found, "property").alias("prop"),
        H.named_value(found, "content").alias("content")))


def _meta_description(tags: Column) -> Column:
    """Content of the first name="description" meta tag, else of the first og:description one."""
    by_name = F.filter(tags, lambda m: m["name"] == "description")
    by_prop = F.filter(tags, lambda m: m["prop"] == "og:description")
    return F.when(F.size(by_name) > 0, F.get(by_name, 0)).otherwise(F.get(by_prop, 0))["content"]


def page_features(pages: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Everything mined from a page, in one pass over its HTML.

    Columns: url, emails, meta_content, links, headings, addresses.  Emails
    and addresses are matched in the raw page; meta tags, links and headings
    in the visible page (comments, scripts and styles removed).  Each value
    that is read more than once (the visible page, the parsed meta tags) is
    its own projection step, so it is computed once per page.  The result is
    small next to the HTML, so callers can materialize it instead of pages.
    """
    visible = pages.select("url", "html", H.visible_html(F.col("html")).alias("_visible"))
    found = F.when(F.col("html").contains("@"), H.emails(F.col("html"))).otherwise(
        F.array().cast("array<string>"))
    emails = F.array_distinct(F.transform(found, F.lower))
    mined = visible.select(
        "url",
        F.filter(emails, lambda e: ~junk_email_condition(e, profile)).alias("emails"),
        _meta_tags(F.col("_visible")).alias("_metas"),
        F.regexp_extract_all(H.up_to_last(F.col("_visible"), r"</a\s*+>"), F.lit(H.LINK_PATTERN), 1).alias("links"),
        F.regexp_extract_all(H.up_to_last(F.col("_visible"), r"</h[1-4]\s*+>"), F.lit(H.HEADING_PATTERN), 2)
        .alias("headings"),
        F.array_distinct(F.regexp_extract_all(F.col("html"), F.lit(H.address_pattern(profile)), 0)).alias("addresses"),
    )
    return mined.select("url", "emails", _meta_description(F.col("_metas")).alias("meta_content"), "links",
                        "headings", "addresses")


def _page_columns(features: DataFrame) -> list[str]:
    """The columns that tell whose page it is: url, and for the pages of ``mine_pages`` also base, path_no and page."""
    return [name for name in ("url", "base", "path_no", "page") if name in features.columns]


def emails_of(features: DataFrame) -> DataFrame:
    """Distinct lower-cased non-junk emails per page: its columns, email."""
    return features.select(*_page_columns(features), F.explode("emails").alias("email"))


def descriptions_of(features: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Non-blank meta description per page, decoded, stripped and cut: its columns, description."""
    page = _page_columns(features)
    raw = features.select(*page, F.col("meta_content").alias("content")).filter(F.col("content").isNotNull())
    text = F.substring(H.strip_text(F.col("content")), 1, profile.description_max_chars)
    return _decode(raw, "content").select(*page, text.alias("description")).filter(F.col("description") != "")


def signal_elements_of(features: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Keyword links and headings per page: its columns, source, source_no, position, text."""
    page = _page_columns(features)
    # Without an entity, a text that has no keyword now has none later.
    possible = lambda text: text.contains("&") | H.keyword_condition(text, profile)
    texts = lambda elements: F.filter(F.transform(elements, H.inner_text), possible)
    sources = F.array(*[F.struct(F.lit(source).alias("source"), F.lit(number).alias("source_no"), texts(F.col(name)).alias("texts"))
                        for number, (source, name) in enumerate((("website_link", "links"), ("heading", "headings")))])
    found = features.select(*page, F.inline(sources)).filter(F.size("texts") > 0)
    unusual = F.exists("texts", lambda text: text.rlike(H.OTHER_ENTITY))
    decoded = F.coalesce(H.unescape_lists(F.when(unusual, F.col("texts"))), F.transform("texts", H.common_entities))
    matching = F.filter(F.transform("texts", H.strip_text), lambda text: H.keyword_condition(text, profile))
    # Position among matching elements of the same source on one page.
    return found.withColumn("texts", decoded).select(
        *page, "source", "source_no", F.posexplode(matching).alias("position", "text"))


def addresses_of(features: DataFrame) -> DataFrame:
    """Street-address strings matched in raw page text: url, address."""
    return features.select("url", F.explode("addresses").alias("address"))


def _decode(df: DataFrame, col: str) -> DataFrame:
    """Decode entities; only texts with unusual ones are sent to Python."""
    unusual = F.col(col).contains("&") & F.col(col).rlike(H.OTHER_ENTITY)
    return df.withColumn(col, F.coalesce(H.unescape_entities(F.when(unusual, F.col(col))), H.common_entities(F.col(col))))


def page_emails(pages: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Distinct lower-cased non-junk emails per page: url, email."""
    return emails_of(page_features(pages, profile))


def page_descriptions(pages: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Meta description of each page: the name tag, or og:description only if no name tag exists."""
    return descriptions_of(page_features(pages, profile), profile)


def page_signal_elements(pages: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Keyword links and headings per page: url, source, source_no, position, text."""
    return signal_elements_of(page_features(pages, profile), profile)


def page_addresses(pages: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Street-address strings matched in raw page text: url, address."""
    return addresses_of(page_features(pages, profile))


def page_values(features: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per page, the values a site keeps: its columns, email (smallest), description, addresses.

    Computed without a shuffle from the mined features, so one shuffle
    brings all of them to their site at once.
    """
    page = _page_columns(features)
    content = features.select(*page, F.array_min("emails").alias("email"),
                              F.col("meta_content").alias("content"), "addresses")
    text = F.nullif(F.substring(H.strip_text(F.col("content")), 1, profile.description_max_chars), F.lit(""))
    return _decode(content, "content").select(*page, "email", text.alias("description"), "addresses")


def mine_pages(businesses: DataFrame, site_pages: DataFrame, values: list[str],
               profile: Profile = DEFAULT_PROFILE) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pending listings, the URLs asked of their sites, and the named ``page_features`` of the landed pages.

    Pages are searched for these values only.  There is one row per site and
    landed page, with the site's base and the page's path_no, page and url: a
    page is mined once, then given to each site that asks for its URL.
    """
    pending = pending_sites(businesses).select("id", "website", "email", "description", "multi_location_signals",
                                               site_base(F.col("website")).alias("base"))
    requests = materialize(site_requests(pending, profile))
    answered = materialize(answered_requests(requests.drop("listings"), site_pages))
    features = page_features(wanted_pages(answered, site_pages), profile).select("url", *values)
    return pending, requests, materialize(features.join(answered, "url"))


def by_site(rows: DataFrame) -> DataFrame:
    """``rows`` of pages with each site in one partition, so that distinct values are counted there without another shuffle.

    A site has a handful of pages, so none fills a partition.
    """
    return rows.repartition("base")


def address_counts(features: DataFrame) -> DataFrame:
    """Distinct street addresses per site with landed pages: base, address_count."""
    found = by_site(features.select("base", "addresses")).select("base", F.explode_outer("addresses").alias("address"))
    return found.groupBy("base").agg(F.count_distinct("address").cast("long").alias("address_count"))


def add_signals(site: DataFrame, features: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """``site`` (with base and address_count) and its ordered, de-duplicated signals.

    Every site with signal elements has pages, so ``site`` holds all of them.
    """
    ordered = signal_elements_of(features, profile).select(
        "base", "text", F.struct("path_no", "source_no", "position", "source", "page").alias("o"))
    firsts = ordered.groupBy("base", "text").agg(F.min("o").alias("o"))
    link_lists = firsts.groupBy("base").agg(F.array_sort(F.collect_list(F.struct(
        F.col("o.path_no"), F.col("o.source_no"), F.col("o.position"),
        F.struct(F.col("o.source").alias("source"), F.col("text").alias("text"), F.col("o.page").alias("page"),
                 F.lit(None).cast("long").alias("count")).alias("sig")))).alias("l"))
    link_lists = link_lists.select("base", F.transform("l", lambda x: x["sig"]).alias("sigs"))
    empty = F.array().cast(SIGNALS)
    addr_sig = F.when(F.col("address_count") >= profile.address_signal_min, F.array(F.struct(
        F.lit("address_count").alias("source"), F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("string").alias("page"), F.col("address_count").alias("count")))).otherwise(empty)
    return site.join(link_lists, "base", "left").select(
        *site.columns, F.concat(F.coalesce("sigs", empty), addr_sig).alias("signals"))


def mine_sites(businesses: DataFrame, site_pages: DataFrame, profile: Profile = DEFAULT_PROFILE) -> dict:
    """Everything mined from every pending listing's website, per site.

    A single aggregate per base gives the smallest email, the first
    description in path order and the distinct address count.  Signals are
    grouped on their own, since they are many rows per page.
    """
    pending, requests, features = mine_pages(
        businesses, site_pages, ["emails", "meta_content", "links", "headings", "addresses"], profile)
    per_page = by_site(page_values(features, profile).drop("url", "page"))
    site = per_page.select("base", "email", "path_no", "description", F.explode_outer("addresses").alias("address")) \
        .groupBy("base").agg(
            F.min("email").alias("email"),
            F.min(F.when(F.col("description").isNotNull(), F.struct("path_no", "description")))
            .getField("description").alias("description"),
            F.count_distinct("address").cast("long").alias("address_count"))
    with_signals = add_signals(site, features, profile)
    return {
        "pending": pending,
        "address_count": site.select("base", "address_count"),
        "signals": with_signals.filter(F.size("signals") > 0).select("base", "signals"),
        "site": with_signals,
        "weights": site_weights(requests),
    }


def site_weights(requests: DataFrame) -> DataFrame:
    """Listings per site: base, listings.  Each site asks for its first path once."""
    return requests.filter(F.col("path_no") == 0).select("base", "listings")


def per_listing(pending: DataFrame, site_result: DataFrame, weights: DataFrame,
                hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Attach a per-site result to each pending listing of that site."""
    weighted = site_result.join(weights, "base")
    return lookup_join(pending.select("id", "base"), weighted, "base", "listings", "inner", hot_rows).drop("listings")


def site_values(businesses: DataFrame, site_pages: DataFrame, profile: Profile = DEFAULT_PROFILE,
                hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Pending listings with their stored values and those found on their site: new_email, new_desc, signals."""
    mined = mine_sites(businesses, site_pages, profile)
    site = mined["site"].select("base", F.col("email").alias("new_email"), F.col("description").alias("new_desc"),
                                "signals")
    return mined["pending"].join(per_listing(mined["pending"], site, mined["weights"], hot_rows).drop("base"), "id", "left")


def merge_site_values(found: DataFrame) -> DataFrame:
    """``site_values`` merged: a found value overwrites, nothing found keeps the stored value."""
    has_sigs = F.coalesce(F.size("signals"), F.lit(0)) > 0
    return found.select(
        "id",
        F.coalesce("new_email", "email").alias("email"),
        F.coalesce("new_desc", "description").alias("description"),
        F.when(has_sigs, F.col("signals")).otherwise(F.col("multi_location_signals")).alias("multi_location_signals"),
    )


def enrich_from_sites(businesses: DataFrame, site_pages: DataFrame, profile: Profile = DEFAULT_PROFILE,
                      hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Pending listings with mined values merged in: id, email, description, multi_location_signals."""
    return merge_site_values(site_values(businesses, site_pages, profile, hot_rows))
