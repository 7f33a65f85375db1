"""Graph, near-duplicate, sketch and model jobs against brute force and held-out accuracy."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.conftest import duck, rows
from trendlake.plans import models, network, sketches, text
from trendlake.plans.sql_views import with_views

ITEMS_SQL = with_views("items") + "SELECT region, id, date, views, channel_id FROM items"


@pytest.fixture(scope="module")
def items(roots):
    return duck(roots["sf0.01"]).execute(ITEMS_SQL).fetchall()


def test_components_match_union_find(spark, roots, items):
    root = roots["sf0.01"]
    sets = defaultdict(set)
    for region, vid, *_ in items:
        sets[region].add(vid)
    parent = {r: r for r in sets}

    def find(r):
        while parent[r] != r:
            r = parent[r]
        return r

    names = sorted(sets)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if len(sets[a] & sets[b]) >= 50:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for r in names:
        members[find(r)].append(r)
    expected = {r: (min(members[find(r)]), len(members[find(r)])) for r in names}
    got = {r.region: (r.component, r.size) for r in network.region_cotrend_components(spark, root).collect()}
    assert got == expected


def test_pagerank_matches_dense_power_iteration(spark, roots, items):
    root = roots["sf0.01"]
    first = {}
    for region, vid, date, *_ in items:
        key = (vid, region)
        first[key] = min(first.get(key, date), date)
    names = sorted({r for _, r in first})
    pos = {r: i for i, r in enumerate(names)}
    n = len(names)
    by_id = defaultdict(dict)
    for (vid, region), d in first.items():
        by_id[vid][region] = d
    w = np.zeros((n, n))
    for regions in by_id.values():
        for a, da in regions.items():
            for b, db in regions.items():
                if da < db:
                    w[pos[a], pos[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.full(n, 0.15 / n)
        for i in range(n):
            if out[i] > 0:
                nxt += 0.85 * r[i] * w[i] / out[i]
            else:
                nxt += 0.85 * r[i] / n
        if np.abs(nxt - r).max() < 1e-13:
            r = nxt
            break
        r = nxt
    got = {x.region: (x.rank, x.position) for x in network.region_influence_rank(spark, root).collect()}
    order = sorted(names, key=lambda name: (-round(r[pos[name]], 12), name))
    for name in names:
        assert abs(got[name][0] - r[pos[name]]) < 1e-8
    assert [name for name, _ in sorted(got.items(), key=lambda kv: kv[1][1])] == order
    assert abs(sum(v for v, _ in got.values()) - 1.0) < 1e-9


def test_near_duplicates_find_every_close_pair(spark, roots):
    root = roots["sf0.01"]
    sql = with_views("clean_videos") + """
        SELECT id, min((snippet_description, snippet_channel_id)) AS d FROM clean_videos GROUP BY id"""
    docs = {}
    for vid, d in duck(root).execute(sql).fetchall():
        desc, channel = d[0], d[1]
        words = re.findall(r"[^\W_]+", (desc or "").lower())
        if len(words) >= 20:
            docs[vid] = (set(words), channel)
    ids = sorted(docs)
    truth = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if docs[a][1] == docs[b][1]:
                continue
            sa, sb = docs[a][0], docs[b][0]
            truth[(a, b)] = len(sa & sb) / len(sa | sb)
    got = {(r.id_a, r.id_b): r.similarity for r in text.reupload_near_duplicates(spark, root).collect()}
    for pair, sim in truth.items():
        if sim >= 0.9:
            assert pair in got, pair
    for pair, sim in got.items():
        assert truth.get(pair, 0.0) >= 0.7
        assert abs(sim - truth[pair]) <= 0.05


def test_heavy_channels_within_bounds(spark, roots, items):
    counts = Counter(c for *_, c in items)
    n = len(items)
    got = {r.channel_id: r.slots for r in sketches.approx_heavy_channels(spark, roots["sf0.01"]).collect()}
    for channel, c in counts.items():
        if c >= 0.01 * n:
            assert channel in got
        if c < 0.005 * n:
            assert channel not in got
    for channel, est in got.items():
        assert abs(est - counts[channel]) <= 0.001 * n


def test_heavy_channels_keep_slots_without_a_channel(spark, monkeypatch):
    # Made-up slots: half without a channel, a third of one channel, the rest of channels with one slot each.
    slots = [(None,)] * 600 + [("",)] * 400 + [(f"c{i}",) for i in range(200)]
    df = spark.createDataFrame(slots, "channel_id string")
    monkeypatch.setattr(sketches.inputs, "items", lambda *_: df)
    assert set(rows(sketches.approx_heavy_channels(spark, "unused"))) == {(None, 600), ("", 400)}


def test_approx_distinct_within_error(spark, roots, items):
    exact = defaultdict(set)
    sizes = Counter()
    for region, vid, date, *_ in items:
        for key in [(region, date), (region, None)]:
            exact[key].add(vid)
            sizes[key] += 1
    got = {(r.region, r.day): (r.videos, r.exact_rows) for r in sketches.approx_distinct_videos(spark, roots["sf0.01"]).collect()}
    assert set(got) == set(exact)
    for key, ids in exact.items():
        est, n = got[key]
        assert n == sizes[key]
        true = len(ids)
        allowed = 0.05 * true if true >= 1000 else max(2, 0.10 * true)
        assert abs(est - true) <= allowed


def test_view_percentiles_within_rank_error(spark, roots):
    root = roots["sf0.01"]
    sql = with_views("serving") + "SELECT category_id, viewcount FROM serving WHERE viewcount IS NOT NULL"
    groups = defaultdict(list)
    for cat, v in duck(root).execute(sql).fetchall():
        groups[cat].append(v)
    for r in sketches.approx_view_percentiles(spark, root).collect():
        values = sorted(groups[r.category_id])
        assert r.rows == len(values)
        for q, est in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values))


def test_category_model_beats_the_majority_label(spark, roots):
    root = roots["sf0.01"]
    scored = rows(models.category_from_text_model(spark, root))
    accuracy = sum(1 for _, label, pred in scored if label == pred) / len(scored)
    examples = models.category_examples(models.inputs.chart_entries(spark, root),
                                        models.inputs.category_lists(spark, root))
    train = [r.label for r in examples.collect() if r.id[0] not in models.HELD_OUT_PREFIXES]
    majority = Counter(train).most_common(1)[0][1] / len(train)
    assert accuracy >= 0.5 and accuracy >= 2 * majority


def test_forecast_beats_the_previous_day(spark, roots, items):
    views = {(region, vid, date): v for region, vid, date, v, _ in items}
    got = rows(models.next_day_views_forecast(spark, roots["sf0.01"]))
    import datetime as dt
    ours, naive = [], []
    for region, vid, day, actual, predicted in got:
        prev = views[(region, vid, day - dt.timedelta(days=1))]
        ours.append(abs(predicted - actual) / actual)
        naive.append(abs(prev - actual) / actual)
    assert got and np.median(ours) <= 0.8 * np.median(naive)


def _paths(obj, prefix=""):
    for k, v in obj.items():
        path = f"{prefix}{k}"
        yield path, isinstance(v, dict)
        if isinstance(v, dict):
            yield from _paths(v, path + ".")


def test_near_duplicate_pairs_on_made_up_descriptions(spark):
    from trendlake.operators.near_duplicates import near_duplicate_pairs

    # Made-up descriptions: a base text, a one-word edit of it, an exact copy on the same channel, an unrelated one.
    base = [f"w{i}" for i in range(40)]
    edited = base[:-1] + ["other"]
    docs = [("a", "c1", base), ("b", "c2", edited), ("c", "c1", base), ("d", "c3", [f"z{i}" for i in range(40)]),
            ("e", "c4", base)]
    df = spark.createDataFrame([(i, c, sorted(set(w))) for i, c, w in docs], "id string, channel_id string, words array<string>")
    got = {(r.id_a, r.id_b): round(r.similarity, 4) for r in near_duplicate_pairs(df, 0.8).collect()}
    sim = round(39 / 41, 4)
    assert got == {("a", "b"): sim, ("b", "c"): sim, ("a", "e"): 1.0, ("c", "e"): 1.0, ("b", "e"): sim}


def test_texts_of_common_words_give_few_candidate_pairs(spark):
    from trendlake.operators.near_duplicates import candidate_pairs

    # Made-up texts that share many common words (similarity about 0.3), and an edited copy of each tenth one.
    rng = np.random.default_rng(5)
    texts = [sorted(f"w{i}" for i in rng.choice(220, 100, replace=False)) for _ in range(400)]
    texts += [sorted({*text[:-3], "x", "y"}) for text in texts[::10]]
    sets = spark.createDataFrame([(f"{i:03}", text) for i, text in enumerate(texts)], "set_key string, words array<string>")
    got = {(r.ka, r.kb) for r in candidate_pairs(sets, 0.8).collect()}
    assert {(f"{10 * i:03}", f"{400 + i}") for i in range(40)} <= got
    assert len(got) < 0.01 * len(texts) ** 2 / 2


def test_training_examples_are_gathered_once(spark, roots):
    root = roots["odd"]
    examples = models.category_examples(models.inputs.chart_entries(spark, root), models.inputs.category_lists(spark, root))
    assert examples.inputFiles() == []  # no pass of the training reads the charts again
