"""Column names, layer schemas and the fixed lists the pipeline works with."""

from pyspark.sql import types as T

# Snapshot partition columns: one dataset for one region on one day, as zero-padded strings.
SNAPSHOT = ["region", "year", "month", "day"]

# The 54 region codes an ingest run requests, in the order the ingest job lists them.
REGIONS = [
    "AR", "AU", "AT", "BE", "BR", "CA", "CL", "CO", "CZ", "DK", "EG", "FI", "FR", "DE",
    "GH", "GR", "HK", "HU", "IN", "ID", "IE", "IL", "IT", "JP", "KE", "KR", "MY", "MX",
    "NL", "NZ", "NG", "NO", "PE", "PH", "PL", "PT", "RO", "RU", "SA", "SG", "ZA", "ES",
    "SE", "CH", "TW", "TH", "TR", "UG", "UA", "AE", "GB", "US", "VN", "ZW",
]

# Dataset folder names in the raw and clean layers, and the API resource of each.
VIDEOS_DATASET = "trending-videos"
CATEGORIES_DATASET = "video-categories"
RESOURCE_OF_DATASET = {VIDEOS_DATASET: "videos", CATEGORIES_DATASET: "videoCategories"}

# Item fields the video cleaner keeps, as dotted paths into a raw item.
CLEAN_VIDEO_FIELDS = [
    "id", "snippet.publishedAt", "snippet.channelId", "snippet.title",
    "snippet.description", "snippet.categoryId", "snippet.defaultLanguage",
    "statistics.viewCount", "statistics.likeCount", "statistics.commentCount",
]

# Clean video layer: each kept field under its path in snake case, then the snapshot.
CLEAN_VIDEO_COLUMNS = [
    "id", "snippet_published_at", "snippet_channel_id", "snippet_title",
    "snippet_description", "snippet_category_id", "snippet_default_language",
    "statistics_view_count", "statistics_like_count", "statistics_comment_count",
] + SNAPSHOT

CLEAN_VIDEO_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CLEAN_VIDEO_COLUMNS])

CLEAN_CATEGORY_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("snippet_title", T.StringType()),
    T.StructField("snippet_assignable", T.BooleanType()),
    T.StructField("snippet_channel_id", T.StringType()),
] + [T.StructField(c, T.StringType()) for c in SNAPSHOT])

SERVING_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("publishedat", T.StringType()),
    T.StructField("channelid", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("defaultlanguage", T.StringType()),
    T.StructField("viewcount", T.LongType()),
    T.StructField("likecount", T.LongType()),
    T.StructField("commentcount", T.LongType()),
] + [T.StructField(c, T.StringType()) for c in SNAPSHOT] + [
    T.StructField("category_id", T.StringType()),
    T.StructField("category_title", T.StringType()),
])
SERVING_COLUMNS = SERVING_SCHEMA.fieldNames()

# Raw video item as the API returns it; counts are strings.
RAW_ITEM_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("snippet", T.StructType([
        T.StructField("publishedAt", T.StringType()),
        T.StructField("channelId", T.StringType()),
        T.StructField("channelTitle", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("categoryId", T.StringType()),
        T.StructField("defaultLanguage", T.StringType()),
        T.StructField("liveBroadcastContent", T.StringType()),
    ])),
    T.StructField("statistics", T.StructType([
        T.StructField("viewCount", T.StringType()),
        T.StructField("likeCount", T.StringType()),
        T.StructField("favoriteCount", T.StringType()),
        T.StructField("commentCount", T.StringType()),
    ])),
])

CATEGORY_ITEM_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("snippet", T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("assignable", T.BooleanType()),
        T.StructField("channelId", T.StringType()),
    ])),
])

CATEGORY_ENVELOPE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("items", T.ArrayType(CATEGORY_ITEM_SCHEMA)),
])

# Reply of either API resource: the page token and each item kept as JSON text.
API_REPLY_SCHEMA = "nextPageToken string, items array<string>, error struct<code: int>"

# Object-created notification: every record of the payload.
NOTIFICATION_SCHEMA = (
    "Records array<struct<eventTime: string, eventName: string, "
    "s3: struct<bucket: struct<name: string>, object: struct<key: string, size: bigint, eTag: string>>>>"
)

ARRIVALS_SCHEMA = "message_id string, received_at timestamp, payload string"

# Routing markers of the cleaner: a key naming both routes to categories.
CATEGORY_MARKER = "video-categories/"
VIDEO_MARKER = "trending-videos/"
