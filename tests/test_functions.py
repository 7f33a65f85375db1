"""Column functions on hand-made values, including the odd ones the landed data holds."""

from __future__ import annotations

from pyspark.sql import functions as F

from trendlake.functions import (
    calendar_date,
    form_decode,
    output_key,
    path_segment,
    request_url,
    route_of_key,
    served_date_text,
    strict_long,
    with_page_token,
)


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strict_long_accepts_only_sign_and_digits(spark):
    values = ["3000000000", "", "n/a", "9223372036854775808", "-9223372036854775808", " 12", "+7", "12.0",
              "1e3", None, "٣"]
    assert one_column(spark, values, strict_long) == [
        3000000000, None, None, None, -9223372036854775808, None, 7, None, None, None, None]


def test_calendar_date_reads_the_first_ten_characters(spark):
    values = ["2024-10-19T23:30:00Z", "2024-02-30T00:00:00Z", "2024-1-05T00:00:00Z", "2024-10-01T01:02:03.123Z",
              None, "2024", "garbage"]
    assert one_column(spark, values, served_date_text) == [
        "2024-10-19", None, None, "2024-10-01", None, None, None]


def test_calendar_date_ignores_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert one_column(spark, ["2024-10-19T23:30:00Z"], served_date_text) == ["2024-10-19"]
        assert str(one_column(spark, ["2024-10-19T23:30:00Z"], calendar_date)[0]) == "2024-10-19"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_form_decode_handles_plus_escapes_and_stray_percent(spark):
    values = ["trending-videos/region%3DUS/year%3D2024/data.json", "a+b", "a%2Bb", "100%", "50%zz", "caf%C3%A9"]
    assert one_column(spark, values, form_decode) == [
        "trending-videos/region=US/year=2024/data.json", "a b", "a+b", "100%", "50%zz", "café"]


def test_routing_is_a_case_sensitive_substring_test(spark):
    values = ["trending-videos/region=US/data.json", "x/video-categories/y", "video-categories/trending-videos/",
              "Trending-Videos/a", "other/file.json"]
    assert one_column(spark, values, route_of_key) == ["videos", "categories", "categories", None, None]


def test_path_segments_and_output_keys(spark):
    key = "trending-videos/region=NO/year=2024/month=01/day=5/a.json/b.json"
    df = spark.createDataFrame([(key,), ("misc/region=US",)], "k string")
    got = df.select(*[path_segment("k", c) for c in ["region", "year", "month", "day"]], output_key("k")).collect()
    assert tuple(got[0]) == ("NO", "2024", "01", "5",
                             "trending-videos/region=NO/year=2024/month=01/day=5/a.parquet/b.parquet")
    assert tuple(got[1]) == ("US", None, None, None, None)


def test_request_urls_carry_no_credential(spark):
    df = spark.createDataFrame([("videos", "US", None), ("videos", "US", "tok"), ("videoCategories", "VN", "")],
                               "resource string, region string, token string")
    urls = [r[0] for r in df.select(with_page_token(request_url(F.lit("https://api.test/v3/"), "resource", "region"),
                                                    "token")).collect()]
    assert urls == [
        "https://api.test/v3/videos?part=id,snippet,statistics&chart=mostPopular&regionCode=US",
        "https://api.test/v3/videos?part=id,snippet,statistics&chart=mostPopular&regionCode=US&pageToken=tok",
        "https://api.test/v3/videoCategories?part=snippet&regionCode=VN",
    ]
    assert not any("key=" in u for u in urls)
