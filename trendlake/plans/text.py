"""Text jobs over trending videos: tags, hashtags, title words and reuploaded descriptions."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.operators.landing import LANDING_COLUMNS, current_chart_rows, current_landing
from trendlake.operators.near_duplicates import near_duplicate_pairs
from trendlake.operators.ranking import top_n_per_group
from trendlake.plans import inputs
from trendlake.plans.sql_views import with_views
from trendlake.session import checkpointed

# Functions of this module run inside Python tasks; pickling them by value means
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HASHTAG_PATTERN = r"(#[\p{L}\p{N}_]+)"
TITLE_WORD_PATTERN = r"([\p{L}\p{N}\p{M}]+)"
DESCRIPTION_WORD_PATTERN = r"([\p{L}\p{N}]+)"


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC normal form of each text (Arrow-batched)."""
    return text.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else t)


def tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trending videos and regions per tag (trimmed, lower-cased, empty tags ignored)."""
    entries = inputs.chart_entries(spark, root)
    rows = current_chart_rows(entries.select(*LANDING_COLUMNS, "id", F.col("snippet.tags").alias("tags")))
    tags = rows.select("id", "region", F.explode("tags").alias("tag"))
    tags = tags.select("id", "region", F.lower(F.trim("tag")).alias("tag")).where(F.col("tag") != "")
    return tags.groupBy("tag").agg(F.count_distinct("id").alias("videos"),
                                   F.count_distinct("region").alias("regions"))


def tag_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Tags that videos carry together, with how much more often than chance (``lift``).

    Repeated chart rows of a video are reduced to its distinct tags first, so pairs are
    formed once per video and only within its own tag list.
    """
    entries = inputs.chart_entries(spark, root)
    rows = current_chart_rows(entries.select(*LANDING_COLUMNS, "id", F.col("snippet.tags").alias("tags")))
    tags = (rows.select("id", F.explode("tags").alias("tag")).select("id", F.lower(F.trim("tag")).alias("tag"))
                .where(F.col("tag") != ""))
    videos = checkpointed(tags.groupBy("id").agg(F.array_sort(F.collect_set("tag")).alias("tags")))
    carried = videos.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    first = videos.select("tags", F.posexplode("tags").alias("place", "tag_a"))
    pairs = (first.select("tag_a", F.explode(F.slice("tags", F.col("place") + 2, F.size("tags"))).alias("tag_b"))
                  .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("videos")))
    out = (pairs.join(carried.select(F.col("tag").alias("tag_a"), F.col("n").alias("videos_a")), "tag_a")
                .join(carried.select(F.col("tag").alias("tag_b"), F.col("n").alias("videos_b")), "tag_b"))
    lift = F.col("videos").cast("double") * videos.count() / (F.col("videos_a").cast("double") * F.col("videos_b"))
    return out.select("tag_a", "tag_b", "videos", "videos_a", "videos_b", lift.alias("lift"))


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags in trending video descriptions, as distinct videos per region."""
    clean = inputs.clean_videos(spark, root)
    tags = clean.select("region", "id", F.explode(
        F.regexp_extract_all(F.col("snippet_description"), F.lit(HASHTAG_PATTERN), 1)).alias("hashtag"))
    pairs = tags.select("region", "id", F.lower("hashtag").alias("hashtag")).distinct()
    return pairs.groupBy("region", "hashtag").agg(F.count(F.lit(1)).alias("videos"))


def title_word_counts(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent title words per region, as distinct videos per word."""
    clean = inputs.clean_videos(spark, root)
    titles = clean.groupBy("region", "id").agg(F.min("snippet_title").alias("title"))
    words = titles.select("region", "id", F.explode(F.regexp_extract_all(
        F.lower(nfc("title")), F.lit(TITLE_WORD_PATTERN), 1)).alias("word")).distinct()
    counts = words.groupBy("region", "word").agg(F.count(F.lit(1)).alias("videos"))
    ranked = top_n_per_group(counts, ["region"], [F.col("videos").desc(), F.col("word")], n)
    return ranked.select("region", F.col("rank").cast("int").alias("rank"), "word", "videos")


def reupload_near_duplicates(spark: SparkSession, root: str, threshold: float = 0.8,
                             min_words: int = 20) -> DataFrame:
    """Pairs of videos on different channels whose descriptions are near copies."""
    rows = current_landing(inputs.chart_entries(spark, root).select(
        *LANDING_COLUMNS, "id", F.col("snippet.description").alias("description"), F.col("snippet.channelId").alias("channel_id")))
    # Copies of a row don't change a minimum, so they need no removal.
    per_id = rows.where(F.col("description").isNotNull()).groupBy("id").agg(F.min(F.struct("description", "channel_id")).alias("_d"))
    words = F.regexp_extract_all(F.lower(F.col("_d.description")), F.lit(DESCRIPTION_WORD_PATTERN), 1)
    docs = (per_id.select("id", F.col("_d.channel_id").alias("channel_id"), words.alias("words"))
                  .where(F.size("words") >= min_words)
                  .select("id", "channel_id", F.array_sort(F.array_distinct("words")).alias("words")))
    return near_duplicate_pairs(docs, threshold)


# Reference SQL (DuckDB) for the results of the jobs above.
TAG_FREQUENCY_SQL = with_views("cur_rows") + """
, t AS (SELECT id, region, lower(trim(unnest(snippet.tags))) AS tag FROM cur_rows)
SELECT tag, count(DISTINCT id) AS videos, count(DISTINCT region) AS regions FROM t WHERE tag <> '' GROUP BY tag"""
TAG_PAIR_AFFINITY_SQL = with_views("cur_rows") + """
, u AS (SELECT id, lower(trim(unnest(snippet.tags))) AS tag FROM cur_rows),
  t AS (SELECT DISTINCT id, tag FROM u WHERE tag <> ''),
  c AS (SELECT tag, count(*) AS n FROM t GROUP BY tag),
  p AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS videos FROM t a JOIN t b ON a.id = b.id AND a.tag < b.tag GROUP BY ALL)
SELECT tag_a, tag_b, videos, ca.n AS videos_a, cb.n AS videos_b,
       CAST(videos AS DOUBLE) * (SELECT count(DISTINCT id) FROM t) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM p JOIN c ca ON ca.tag = tag_a JOIN c cb ON cb.tag = tag_b"""
HASHTAG_COUNTS_SQL = with_views("clean_videos") + """
, h AS (SELECT DISTINCT region, id, lower(unnest(regexp_extract_all(snippet_description, '#[\\pL\\pN_]+'))) AS hashtag
        FROM clean_videos)
SELECT region, hashtag, count(*) AS videos FROM h GROUP BY ALL"""
TITLE_WORD_COUNTS_SQL = with_views("clean_videos") + """
, t AS (SELECT region, id, min(snippet_title) AS title FROM clean_videos GROUP BY ALL),
  w AS (SELECT DISTINCT region, id, unnest(regexp_extract_all(lower(nfc_normalize(title)), '[\\pL\\pN\\pM]+')) AS word FROM t),
  c AS (SELECT region, word, count(*) AS videos FROM w GROUP BY ALL)
SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY videos DESC, word) AS INTEGER) AS rank, word, videos
FROM c QUALIFY rank <= 20"""
