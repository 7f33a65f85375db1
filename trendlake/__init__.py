"""trendlake: daily trending-video charts and their category lists as Spark tables.

The library lands paged API replies as raw JSON snapshots, cleans them into flat
Parquet layers, joins each chart to the category list of the same region and day,
and publishes a partitioned serving table.  Batch jobs and Structured Streaming
jobs share the same DataFrame transforms.  Analysis jobs over the cleaned layers
(chart movement, channel and category totals, text statistics, sketches, graph
and model jobs) live beside the pipeline.
"""

from trendlake.session import build_session, lake_path, workspace

__all__ = ["build_session", "lake_path", "workspace"]
