"""Fixed schemas of the stored tables and of the JSON the services return."""

from __future__ import annotations

from pyspark.sql import types as T

SIGNAL = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("count", T.LongType()),
])
SIGNALS = T.ArrayType(SIGNAL)

BUSINESSES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("place_id", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("address", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("phone", T.StringType()),
    T.StructField("website", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rating_count", T.LongType()),
    T.StructField("types", T.ArrayType(T.StringType())),
    T.StructField("primary_type", T.StringType()),
    T.StructField("search_query", T.StringType()),
    T.StructField("distance_miles", T.DoubleType()),
    T.StructField("drive_time_minutes", T.DoubleType()),
    T.StructField("drive_zone", T.StringType()),
    T.StructField("organization_id", T.LongType()),
    T.StructField("multi_location_signals", SIGNALS),
    T.StructField("raw_json", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("business_category", T.StringType()),
])

ORGANIZATIONS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("website_domain", T.StringType()),
    T.StructField("location_count", T.LongType()),
    T.StructField("notes", T.StringType()),
    T.StructField("distinct_location_count", T.LongType()),
])

SEARCH_LOG = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("query", T.StringType(), False),
    T.StructField("included_type", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("radius_meters", T.LongType()),
    T.StructField("result_count", T.LongType()),
    T.StructField("capped", T.BooleanType()),
    T.StructField("searched_at", T.TimestampType()),
])

OUTREACH = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("business_id", T.LongType(), False),
    T.StructField("contact_date", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("status", T.StringType()),
])

METRO_AREAS = T.StructType([
    T.StructField("metro_id", T.LongType(), False),
    T.StructField("town", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("center_lat", T.DoubleType()),
    T.StructField("center_lng", T.DoubleType()),
    T.StructField("radius_meters", T.LongType()),
])

SEARCH_RESPONSES = T.StructType([
    T.StructField("query", T.StringType(), False),
    T.StructField("included_type", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

ROUTE_REQUESTS = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("destination_index", T.IntegerType(), False),
    T.StructField("id", T.LongType(), False),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
])

ROUTE_RESPONSES = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("batch_id", T.LongType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

SITE_PAGES = T.StructType([
    T.StructField("url", T.StringType(), False),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# What outage alerts keep of a page.
SITE_STATES = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("down", T.BooleanType()),
])

SPLIT_SEARCHES = T.StructType([
    T.StructField("split_id", T.LongType(), False),
    T.StructField("query", T.StringType(), False),
    T.StructField("included_type", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("radius_meters", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
])

SPLIT_RESPONSES = T.StructType([
    T.StructField("split_id", T.LongType(), False),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

TABLES: dict[str, T.StructType] = {
    "businesses": BUSINESSES,
    "organizations": ORGANIZATIONS,
    "search_log": SEARCH_LOG,
    "outreach": OUTREACH,
    "metro_areas": METRO_AREAS,
    "search_responses": SEARCH_RESPONSES,
    "route_requests": ROUTE_REQUESTS,
    "route_responses": ROUTE_RESPONSES,
    "site_pages": SITE_PAGES,
    "split_searches": SPLIT_SEARCHES,
    "split_responses": SPLIT_RESPONSES,
}

# A place record as the search service returns it; any field may be absent.
PLACE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("displayName", T.StructType([
        T.StructField("text", T.StringType()),
        T.StructField("languageCode", T.StringType()),
    ])),
    T.StructField("formattedAddress", T.StringType()),
    T.StructField("location", T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ])),
    T.StructField("nationalPhoneNumber", T.StringType()),
    T.StructField("websiteUri", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("userRatingCount", T.LongType()),
    T.StructField("types", T.ArrayType(T.StringType())),
    T.StructField("primaryType", T.StringType()),
])

# A result page: places kept as raw JSON text so that each record's text survives.
SEARCH_PAGE = T.StructType([
    T.StructField("places", T.ArrayType(T.StringType())),
    T.StructField("nextPageToken", T.StringType()),
])

# One element of a route-matrix answer.
ROUTE_ELEMENT = T.StructType([
    T.StructField("originIndex", T.IntegerType()),
    T.StructField("destinationIndex", T.IntegerType()),
    T.StructField("duration", T.StringType()),
    T.StructField("distanceMeters", T.LongType()),
    T.StructField("status", T.StructType([T.StructField("code", T.IntegerType())])),
])
