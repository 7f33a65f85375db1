"""Sources: the landed tables, the raw JSON layer and logged API replies."""

from trendlake.sources.tables import read_table, stream_table

__all__ = ["read_table", "stream_table"]
