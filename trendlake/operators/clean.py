"""Flatten landed chart rows and category envelopes into the clean layers."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions import item_count
from trendlake.operators.landing import LANDING_COLUMNS, current_landing, without_copies
from trendlake.schemas import CLEAN_VIDEO_COLUMNS, CLEAN_VIDEO_FIELDS, SNAPSHOT


def snake_path(path: str) -> str:
    """``snippet.publishedAt`` -> ``snippet_published_at``."""
    return "_".join(re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", part).lower() for part in path.split("."))


def flatten_struct(df: DataFrame, sep: str = ".", keep_arrays: bool = True) -> DataFrame:
    """Flatten nested structs to any depth into ``parent<sep>child`` columns.

    Arrays and maps stay whole.  The walk happens on the schema on the driver and
    emits a single projection, so the executors run one codegen'd ``select``.
    """
    def walk(dtype: T.DataType, path: list[str], expr: Column) -> list[Column]:
        if isinstance(dtype, T.StructType):
            out = []
            for field in dtype.fields:
                out.extend(walk(field.dataType, path + [field.name], expr.getField(field.name)))
            return out
        return [expr.alias(sep.join(path))]

    columns = []
    for field in df.schema.fields:
        columns.extend(walk(field.dataType, [field.name], F.col(f"`{field.name}`")))
    return df.select(*columns)


def clean_video_rows(entries: DataFrame) -> DataFrame:
    """The clean video layer: ten string fields of each current chart row plus the snapshot.

    Values are copied unchanged (nulls kept, text not trimmed); repeats of an id
    inside a landing stay, copies of a row count once.
    """
    fields = [F.col(path).alias(snake_path(path)) for path in CLEAN_VIDEO_FIELDS]
    projected = entries.select(*LANDING_COLUMNS, *fields)
    return without_copies(current_landing(projected)).select(*CLEAN_VIDEO_COLUMNS)


def current_envelopes(lists: DataFrame) -> DataFrame:
    """Each snapshot's current category envelope (one row per snapshot)."""
    return current_landing(lists).dropDuplicates([*SNAPSHOT, "run_id"])


def clean_category_rows(lists: DataFrame) -> DataFrame:
    """The clean category layer: one flat row per item of each current envelope.

    An envelope with null or empty ``items`` gives no rows; items are not
    deduplicated and non-assignable categories stay.
    """
    return clean_category_items(current_envelopes(lists))


def clean_category_items(envelopes: DataFrame, *carried: str) -> DataFrame:
    """One flat row per item of the given envelopes, followed by their snapshot and ``carried`` columns."""
    items = envelopes.select(*SNAPSHOT, *carried, F.explode("items").alias("item"))
    return items.select(
        F.col("item.kind").alias("kind"),
        F.col("item.etag").alias("etag"),
        F.col("item.id").alias("id"),
        F.col("item.snippet.title").alias("snippet_title"),
        F.col("item.snippet.assignable").alias("snippet_assignable"),
        F.col("item.snippet.channelId").alias("snippet_channel_id"),
        *SNAPSHOT, *carried)


def envelope_status(lists: DataFrame) -> DataFrame:
    """Cleaner outcome per current envelope: 500 for null items, 200 otherwise."""
    env = current_envelopes(lists)
    ok = F.col("items").isNotNull()
    return env.select(
        F.lit("video-categories").alias("dataset"), *SNAPSHOT, "run_id",
        F.when(ok, 200).otherwise(500).alias("response_code"),
        F.when(ok, F.lit("Processed successfully")).otherwise(F.lit("Envelope has no items")).alias("msg"),
        item_count("items").cast("long").alias("rows"))


FILL_TEXT_COLUMNS = [
    "id", "snippet_published_at", "snippet_channel_id", "snippet_title",
    "snippet_description", "snippet_category_id", "snippet_default_language",
]
FILL_COUNT_COLUMNS = ["statistics_view_count", "statistics_like_count", "statistics_comment_count"]


def fill_defaults(clean: DataFrame, text_default: str = "none", count_default: str = "0") -> DataFrame:
    """Clean video rows with defaults for nulls: ``'none'`` for text, ``'0'`` for counts.

    Filled per column with ``coalesce``; empty strings and other values stay.
    """
    out = []
    for name in clean.columns:
        if name in FILL_TEXT_COLUMNS:
            out.append(F.coalesce(F.col(name), F.lit(text_default)).alias(name))
        elif name in FILL_COUNT_COLUMNS:
            out.append(F.coalesce(F.col(name), F.lit(count_default)).alias(name))
        else:
            out.append(F.col(name))
    return clean.select(*out)
