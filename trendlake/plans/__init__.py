"""Jobs: each reads the landed tables under a root folder and returns a DataFrame.

Every job function takes ``(spark, root)`` where ``root`` holds the tables as
``<root>/<name>.parquet``; jobs that keep stored layers write them under the
shared folder of :func:`trendlake.session.lake_path`.
"""
