"""Notification streams converge on the batch result across two waves and a restart."""

from __future__ import annotations

import glob
import shutil
import tempfile

from pyspark.sql import functions as F

from tests.conftest import DATA_DIR, duck, rows
from trendlake.compare import diff
from trendlake.plans.notifications import RECORDS_SQL
from trendlake.session import lake_path
from trendlake.streaming import notifications as streams

STREAM_JOBS = [
    (streams.decode_arrival_records, streams.DECODE_ARRIVAL_RECORDS_SQL),
    (streams.dedupe_notifications_stream, streams.DEDUPE_NOTIFICATIONS_STREAM_SQL),
    (streams.arrival_counts_windowed, streams.ARRIVAL_COUNTS_WINDOWED_SQL),
    (streams.snapshot_readiness_stream, streams.SNAPSHOT_READINESS_STREAM_SQL),
    (streams.clean_on_arrival_stream, streams.CLEAN_ON_ARRIVAL_STREAM_SQL),
    (streams.clean_categories_on_arrival_stream, streams.CLEAN_CATEGORIES_ON_ARRIVAL_STREAM_SQL),
    (streams.triggered_enrich_refresh, streams.TRIGGERED_ENRICH_REFRESH_SQL),
]


def single_file(df, folder: str) -> str:
    df.coalesce(1).write.parquet(folder)
    (part,) = glob.glob(f"{folder}/part-*.parquet")
    return part


def test_streams_over_two_waves_and_a_restart_equal_batch(spark):
    source = f"{DATA_DIR}/sf0.01"
    root = tempfile.mkdtemp(prefix="waves-")
    for name in ["chart_entries", "category_lists", "api_pages"]:
        shutil.copy(f"{source}/{name}.parquet", f"{root}/{name}.parquet")
    arrivals = spark.read.parquet(f"{source}/arrivals.parquet")
    # Redeliveries of one message may fall in different waves, as they do when delivered later.
    parity = F.crc32(F.concat("message_id", F.col("received_at").cast("string"))) % 2
    scratch = tempfile.mkdtemp(prefix="wave-files-")
    shutil.copy(single_file(arrivals.where(parity == 0), f"{scratch}/a"), f"{root}/arrivals.parquet")
    later = single_file(arrivals.where(parity == 1), f"{scratch}/b")
    for job, _ in STREAM_JOBS:
        job(spark, root)
    shutil.copy(later, f"{root}/arrivals-2.parquet")
    con = duck(source)
    for job, sql in STREAM_JOBS:
        first = rows(job(spark, root))
        restarted = rows(job(spark, root))
        assert not diff(first, restarted), f"{job.__name__} changed on a restart without new input"
        cols = job(spark, root).columns
        expected = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall()
        problem = diff(restarted, expected, columns=cols)
        assert not problem, f"{job.__name__}: {problem}"
    # Every notified video object has one status row, however often it was notified.
    keys = "SELECT DISTINCT key FROM routed WHERE route = 'videos' AND region || year || month || day IS NOT NULL"
    notified = {key for (key,) in con.execute(RECORDS_SQL + keys).fetchall()}
    log = spark.read.parquet(lake_path(spark, root, "stream", "clean_videos", "status"))
    assert sorted(r.key for r in log.select("key").collect()) == sorted(notified)
