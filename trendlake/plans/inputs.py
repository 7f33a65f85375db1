"""Frames shared by the jobs, built from the landed tables without storing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators.clean import clean_category_rows, clean_video_rows
from trendlake.operators.enrich import serving_rows
from trendlake.operators.landing import chart_items
from trendlake.sources import read_table


def chart_entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chart_entries")


def category_lists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "category_lists")


def api_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_pages")


def arrivals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "arrivals")


def clean_videos(spark: SparkSession, root: str) -> DataFrame:
    """The clean video layer as a frame (see :func:`clean_video_rows`)."""
    return clean_video_rows(chart_entries(spark, root))


def clean_categories(spark: SparkSession, root: str) -> DataFrame:
    """The clean category layer as a frame (see :func:`clean_category_rows`)."""
    return clean_category_rows(category_lists(spark, root))


def serving(spark: SparkSession, root: str, keep_assignable: bool = False) -> DataFrame:
    """Serving rows as a frame: clean videos joined to the same snapshot's categories."""
    return serving_rows(clean_videos(spark, root), clean_categories(spark, root), keep_assignable)


def items(spark: SparkSession, root: str, *attributes: str) -> DataFrame:
    """One row per video per snapshot of the current landings with ``attributes`` (see :func:`chart_items`)."""
    return chart_items(chart_entries(spark, root), attributes)
