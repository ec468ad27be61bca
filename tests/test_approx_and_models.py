"""Approximate jobs within their error bounds; clusters against union-find; models."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from encore.operators import sketches
from encore.operators.components import bipartite_components
from encore.plans import analytics, approx, audits, models, star
from oracle import duck_rows


def test_daily_active_estimates_within_five_percent(spark, data_dirs):
    d = data_dirs["sf0.1"]
    exact = {r.activity_date: r.users for r in analytics.daily_active_users(spark, d).collect()}
    est = {r.activity_date: r.users_estimate
           for r in approx.approx_daily_active_users(spark, d).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_listener_estimates_within_bound(spark, data_dirs):
    d = data_dirs["sf0.1"]
    _, rows = duck_rows(star.STAR_CTES + "SELECT song, COUNT(DISTINCT userId) FROM plays "
                        "WHERE userId IS NOT NULL AND song IS NOT NULL GROUP BY song", d)
    exact = dict(rows)
    est = {r.song: r.listeners_estimate
           for r in approx.approx_listeners_per_title(spark, d).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= max(0.05 * exact[k], 2) for k in exact)


def test_quantiles_are_actual_values_near_their_rank(spark, data_dirs):
    d = data_dirs["sf0.1"]
    _, rows = duck_rows(star.STAR_CTES + "SELECT level, length FROM plays "
                        "WHERE length IS NOT NULL AND level IS NOT NULL", d)
    per_level = defaultdict(list)
    for level, length in rows:
        per_level[level].append(length)
    for r in approx.approx_play_length_quantiles(spark, d).collect():
        xs = sorted(per_level[r.level])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n


def test_heavy_hitters_on_skewed_made_up_stream(spark):
    rng = random.Random(1)
    items = ["hot"] * 3000 + ["warm"] * 400 + ["edge"] * 95 + \
            [f"t{rng.randint(0, 5000)}" for _ in range(6505)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "song string").repartition(7)
    got = {r.song: r.estimate for r in sketches.heavy_hitters(df, "song", 0.01, 200).collect()}
    n = len(items)
    counts = Counter(items)
    assert {"hot", "warm"} <= set(got)
    assert all(counts[k] >= 0.009 * n for k in got)
    assert all(abs(got[k] - counts[k]) <= n / 200 for k in got)


def test_top_titles_bounds(spark, data_dirs):
    d = data_dirs["sf0.1"]
    _, rows = duck_rows(star.STAR_CTES + "SELECT song, COUNT(*) FROM plays "
                        "WHERE song IS NOT NULL GROUP BY song", d)
    counts = dict(rows)
    n = sum(counts.values())
    got = {r.song: r.plays_estimate for r in approx.approx_top_titles(spark, d).collect()}
    assert {k for k, v in counts.items() if v >= 0.011 * n} <= set(got)
    assert not {k for k, v in counts.items() if v < 0.009 * n} & set(got)
    assert all(abs(got[k] - counts[k]) <= 0.001 * n for k in got)


def _normal(name: str) -> str:
    return " ".join(name.split()).lower()


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = defaultdict(list)
    for ident, name in pairs:
        find(ident)
        by_name[_normal(name)].append(ident)
    for ids in by_name.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for ident in parent:
        groups[find(ident)].append(ident)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_artist_clusters_match_union_find(spark, data_dirs):
    d = data_dirs["sf0.01"]
    raw = pq.read_table(os.path.join(d, "song_records.parquet"),
                        columns=["artist_id", "artist_name"]).to_pylist()
    expected = _union_find([(r["artist_id"], r["artist_name"]) for r in raw
                            if r["artist_id"] is not None and r["artist_name"] is not None])
    got = {r.artist_id: (r.cluster_id, r.cluster_size)
           for r in audits.artist_identity_clusters(spark, d).collect()}
    assert got == expected


def test_components_follow_long_chains(spark):
    edges = [(f"a{i:03d}", f"k{i}") for i in range(60)] + \
            [(f"a{i + 1:03d}", f"k{i}") for i in range(59)] + [("z1", "solo")]
    df = spark.createDataFrame(edges, "id string, key string")
    got = {r.id: r.component for r in bipartite_components(df, "id", "key").collect()}
    assert set(got.values()) == {"a000", "z1"}


def test_recommendations_skip_played_songs(spark, data_dirs):
    d = data_dirs["sf0.01"]
    recs = models.recommend_songs(spark, d)
    rows = recs.collect()
    played = {(r.user_id, r.song_id) for r in
              star.songplay_rows(spark, d).select("user_id", "song_id").collect()}
    assert rows and not {(r.user_id, r.song_id) for r in rows} & played
    per_user = Counter(r.user_id for r in rows)
    assert max(per_user.values()) <= 10
    players = star.plays(spark, d).where("userId IS NOT NULL").select("userId").distinct()
    assert set(per_user) == {r.userId for r in players.collect()}
    ranks = defaultdict(list)
    for r in rows:
        ranks[r.user_id].append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in ranks.values())


def test_upgrade_model_beats_chance_on_a_later_snapshot(spark, data_dirs):
    events = star.staged_events(spark, data_dirs["sf0.1"]).where(
        "userId IS NOT NULL AND ts IS NOT NULL")
    _, auc = models.fit_upgrade_model(events)
    assert auc is not None and auc > 0.55


def test_upgrade_scores_cover_free_users(spark, data_dirs):
    scores = models.predict_upgrade(spark, data_dirs["sf0.01"]).collect()
    assert scores and all(0.0 <= r.upgrade_score <= 1.0 for r in scores)
    assert sorted(r.rank for r in scores) == list(range(1, len(scores) + 1))
