"""End-to-end refresh: logged API replies to landed raw JSON, clean layers and serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions import path_segment
from trendlake.operators.clean import snake_path
from trendlake.operators.replies import follow_chains
from trendlake.plans import inputs
from trendlake.plans.cleaning import write_clean_categories, write_clean_videos
from trendlake.plans.ingest import CHAINS_SQL, land_raw_documents
from trendlake.plans.serving import enrich_from_layers, serving_table_name
from trendlake.plans.sql_views import calendar_date_sql, strict_long_sql
from trendlake.schemas import (
    CATEGORIES_DATASET,
    CATEGORY_ENVELOPE_SCHEMA,
    CLEAN_VIDEO_COLUMNS,
    CLEAN_VIDEO_FIELDS,
    RAW_ITEM_SCHEMA,
    SNAPSHOT,
    VIDEOS_DATASET,
)
from trendlake.session import lake_path


def read_raw_documents(spark: SparkSession, raw_path: str, dataset: str) -> DataFrame:
    """Whole raw documents of one dataset with the snapshot read from each file's path."""
    docs = (spark.read.option("recursiveFileLookup", "true")
                 .text(f"{raw_path}/{dataset}", wholetext=True)
                 .select("value", F.col("_metadata.file_path").alias("file_path"),
                         F.col("_metadata.file_modification_time").alias("fetched_at")))
    return docs.select("value", "file_path", "fetched_at",
                       *[path_segment("file_path", c).alias(c) for c in SNAPSHOT])


def raw_video_rows(docs: DataFrame) -> DataFrame:
    """Landed video documents (bare arrays) as chart rows with their array position."""
    items = docs.select(*SNAPSHOT, F.posexplode(F.from_json("value", "array<string>")).alias("position", "item"))
    typed = items.select(*SNAPSHOT, "position", F.from_json("item", RAW_ITEM_SCHEMA).alias("i"))
    return typed.select(*SNAPSHOT, "position", "i.*")


def raw_category_envelopes(docs: DataFrame) -> DataFrame:
    """Landed category documents (envelopes) as one row per snapshot."""
    env = docs.select(*SNAPSHOT, "fetched_at", F.from_json("value", CATEGORY_ENVELOPE_SCHEMA).alias("e"))
    return env.select(*SNAPSHOT, "fetched_at", F.lit(0).cast("long").alias("run_id"),
                      "e.kind", "e.etag", "e.items")


def end_to_end_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replay logged API replies through landing, cleaning and enrichment to the serving table.

    Chains are followed and landed as raw JSON documents; each landed document
    is cleaned into the clean layers (replacing its snapshot); the clean layers
    are joined into the serving table, which is returned through the catalog.
    """
    raw = lake_path(spark, root, "e2e", "raw")
    chain_pages, status = follow_chains(inputs.api_pages(spark, root))
    land_raw_documents(chain_pages, status, raw)

    video_docs = read_raw_documents(spark, raw, VIDEOS_DATASET)
    rows = raw_video_rows(video_docs)
    clean = rows.select(*[F.col(p).alias(snake_path(p)) for p in CLEAN_VIDEO_FIELDS], *SNAPSHOT)
    videos_path = lake_path(spark, root, "e2e", "clean", "trending-videos")
    write_clean_videos(clean.select(*CLEAN_VIDEO_COLUMNS), videos_path,
                       lake_path(spark, root, "e2e", "audit", "clean_status"),
                       touched=video_docs.select(*SNAPSHOT))

    cats_path = lake_path(spark, root, "e2e", "clean", "video-categories")
    envelopes = raw_category_envelopes(read_raw_documents(spark, raw, CATEGORIES_DATASET))
    write_clean_categories(envelopes, cats_path, lake_path(spark, root, "e2e", "audit", "clean_status"))

    return enrich_from_layers(spark, videos_path, cats_path,
                              lake_path(spark, root, "e2e", "serving", "trending-videos"),
                              serving_table_name(root + "#e2e"),
                              lake_path(spark, root, "e2e", "audit", "serving_drift"))


# Reference SQL (DuckDB): serving rows from the landed chains, the latest landed run per dataset and snapshot.
END_TO_END_REFRESH_SQL = CHAINS_SQL + f"""
, landed AS (
    SELECT run_id, resource, region,
           strftime(timezone('UTC', coalesce(first_chain, first_any)), '%Y') AS year,
           strftime(timezone('UTC', coalesce(first_chain, first_any)), '%m') AS month,
           strftime(timezone('UTC', coalesce(first_chain, first_any)), '%d') AS day
    FROM status WHERE landed
    QUALIFY row_number() OVER (PARTITION BY resource, region, year, month, day ORDER BY run_id DESC) = 1),
  pages AS (SELECT c.*, l.year, l.month, l.day FROM chain c JOIN landed l USING (run_id, resource, region)),
  vitems AS (SELECT region, year, month, day, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item
             FROM pages WHERE resource = 'videos'),
  v AS (SELECT region, year, month, day, json_extract_string(item, '$.id') AS id,
               json_extract_string(item, '$.snippet.publishedAt') AS pub,
               json_extract_string(item, '$.snippet.channelId') AS channelid,
               json_extract_string(item, '$.snippet.title') AS title,
               json_extract_string(item, '$.snippet.description') AS description,
               json_extract_string(item, '$.snippet.categoryId') AS category,
               json_extract_string(item, '$.snippet.defaultLanguage') AS defaultlanguage,
               json_extract_string(item, '$.statistics.viewCount') AS vc,
               json_extract_string(item, '$.statistics.likeCount') AS lc,
               json_extract_string(item, '$.statistics.commentCount') AS cc
        FROM vitems),
  citems AS (SELECT region, year, month, day, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item
             FROM pages WHERE resource = 'videoCategories' AND k = 0),
  c AS (SELECT region, year, month, day, json_extract_string(item, '$.id') AS category_id,
               json_extract_string(item, '$.snippet.title') AS category_title FROM citems)
SELECT v.id, strftime({calendar_date_sql('v.pub')}, '%Y-%m-%d') AS publishedat, v.channelid, v.title, v.description,
       v.defaultlanguage, {strict_long_sql('v.vc')} AS viewcount, {strict_long_sql('v.lc')} AS likecount,
       {strict_long_sql('v.cc')} AS commentcount, v.region, v.year, v.month, v.day, c.category_id, c.category_title
FROM v JOIN c ON v.category = c.category_id AND v.region = c.region AND v.year = c.year AND v.month = c.month
 AND v.day = c.day"""
