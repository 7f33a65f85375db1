"""Published versions against the serving rows of the landings known at each time, and the changes between them."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.conftest import DATA_DIR, copy_tables, duck, rows
from trendlake.compare import diff
from trendlake.plans import inputs, versions
from trendlake.plans.serving import ENRICH_SERVING_TABLE_SQL, serving_table_name
from trendlake.schemas import SERVING_COLUMNS


def served_at(root: str, cutoff) -> list[tuple]:
    """Serving rows of the landings up to ``cutoff``."""
    con = duck(root)
    for table in ("chart_entries", "category_lists") if cutoff else ():
        con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet') WHERE fetched_at <= '{cutoff}+00'::timestamptz")
    return con.execute(f"SELECT {', '.join(SERVING_COLUMNS)} FROM ({ENRICH_SERVING_TABLE_SQL})").fetchall()


@pytest.fixture(scope="module")
def root():
    return copy_tables(f"{DATA_DIR}/odd")


def test_versions_and_changes(spark, root):
    totals = rows(versions.versioned_serving_publish(spark, root))
    feed = versions.serving_change_feed(spark, root).collect()
    for version in (1, 3, 12, 30, 34):
        expected = served_at(root, versions.CUTOFFS[version - 1])
        folder, view = versions.publish_serving_versions(spark, root), f"version_{version}"
        versions.show_version(spark, folder, version, view)
        assert not diff(rows(spark.table(view)), expected)
        by_snapshot = {}
        for row in expected:
            by_snapshot.setdefault(row[9:13], []).append(row)
        assert {t[1:5]: t[5:] for t in totals if t[0] == version} == {
            key: (len(found), len({r[0] for r in found}), max((r[6] for r in found if r[6] is not None), default=None)) for key, found in by_snapshot.items()}
        summed = Counter()
        for change in feed:
            if change.version <= version:
                summed[tuple(change)[1:-1]] += change.copies
        assert +summed == Counter(expected) and not -summed
    assert not diff(rows(versions.versioned_serving_publish(spark, root)), totals)
    assert Counter(versions.serving_change_feed(spark, root).collect()) == Counter(feed)


def test_a_stopped_publish_shows_nothing(spark, root, monkeypatch):
    again = copy_tables(root)
    folder, view = versions.lake_path(spark, again, "serving", "versions"), serving_table_name(again + "#versions")
    tables = inputs.chart_entries(spark, again), inputs.category_lists(spark, again)
    versions.publish_versions(spark, *tables, versions.CUTOFFS[:12], folder, view)
    before = served_at(again, versions.CUTOFFS[11])

    def stop(*_):
        raise RuntimeError("stopped after the rows were written")

    with monkeypatch.context() as patch:
        patch.setattr(versions, "append_rows", stop)
        with pytest.raises(RuntimeError):
            versions.publish_versions(spark, *tables, versions.CUTOFFS, folder, view)
    assert not diff(rows(spark.table(view)), before)
    versions.publish_versions(spark, *tables, versions.CUTOFFS, folder, view)
    assert not diff(rows(spark.table(view)), served_at(again, None))
