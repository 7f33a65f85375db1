"""Column mappings over made-up rows."""

from __future__ import annotations

import datetime

import pytest

from trendlake.operators.mapping import map_columns


def test_columns_are_renamed_cast_and_selected(spark):
    df = spark.createDataFrame([("12", "2024-10-05T23:59:59Z", 7), (" 12", "soon", None), ("12", None, 7)], "Views string, `at.utc` string, extra int")
    out = map_columns(df, [("AT.UTC", "string", "day", "date"), ("views", "string", "n", "bigint"), ("extra", "int", "text", "string")])
    assert out.columns == ["day", "n", "text"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(datetime.date(2024, 10, 5), 12, "7"), (None, None, None), (None, 12, "7")], key=str)


def test_a_source_must_match_one_column(spark):
    df = spark.createDataFrame([("a", "b")], "Name string, NAME string")
    assert map_columns(df, [("NAME", "string", "x", "string")]).first().x == "b"
    for source in ("name", "other"):
        with pytest.raises(ValueError):
            map_columns(df, [(source, "string", "x", "string")])
