"""Skew-safe ordered operators against brute-force Python versions."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from encore.functions.keys import with_dense_id
from encore.plans import activity

GAP = 1_800_000


@pytest.fixture(scope="module")
def events(spark):
    """Made-up activity: one heavy user spread over many hours, others sparse."""
    rng = random.Random(3)
    rows = []
    for user, n in ((1, 3000), (2, 40), (3, 1), (4, 200)):
        t = 1_700_000_000_000
        for i in range(n):
            t += rng.choice([0, 1000, 60_000, GAP, GAP + 1, 4 * GAP])
            rows.append((user, t, rng.choice(["NextSong", "Home"]), rng.choice(["free", "paid"]),
                         i))
    rng.shuffle(rows)
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, "userId int, ts bigint, page string, level string, "
                                       "itemInSession int")


def _brute_sessions(rows):
    per_user = defaultdict(list)
    for u, t, page, _, _ in rows:
        per_user[u].append((t, page))
    out = []
    for u, evs in per_user.items():
        evs.sort()
        no, start, prev, n, plays = 0, None, None, 0, 0
        for t, page in evs:
            if prev is None or t - prev > GAP:
                if prev is not None:
                    out.append((u, no, start, prev, n, plays))
                no, start, n, plays = no + 1, t, 0, 0
            n += 1
            plays += page == "NextSong"
            prev = t
        out.append((u, no, start, prev, n, plays))
    return sorted(out)


def test_gap_sessions_match_brute_force(spark, events):
    got = activity.sessionize(_df(spark, events)).collect()
    assert sorted(tuple(r) for r in got) == _brute_sessions(events)


def _brute_levels(rows):
    per_user = defaultdict(list)
    for u, t, _, level, _ in rows:
        per_user[u].append((t, level))
    out = []
    for u, evs in per_user.items():
        evs.sort()
        periods = []
        for t, level in evs:
            if not periods or periods[-1][1] != level:
                periods.append((t, level))
        for i, (t, level) in enumerate(periods):
            nxt = periods[i + 1][0] if i + 1 < len(periods) else None
            out.append((u, level, t, nxt, nxt is None))
    return sorted(out, key=lambda r: (r[0], r[2], r[1]))


def test_level_history_matches_brute_force(spark, events):
    got = activity.level_history(_df(spark, events)).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: (r[0], r[2], r[1])) == \
        _brute_levels(events)


def test_dense_ids_follow_the_order_and_any_partitioning(spark):
    rows = [(i % 7, None if i % 5 == 0 else f"v{i % 11}") for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string")
    expected = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or ""))
    for parts in (1, 3, 16):
        got = with_dense_id(df, ["a", "b"], num_partitions=parts, start=10).collect()
        got.sort(key=lambda r: r.id)
        assert [r.id for r in got] == list(range(10, 510))
        assert [(r.a, r.b) for r in got] == expected


def test_dense_ids_without_an_order_need_no_shuffle(spark):
    df = spark.createDataFrame([(i % 3,) for i in range(100)], "a int").repartition(7)
    ranged = []
    real = type(df).repartitionByRange
    type(df).repartitionByRange = lambda *args: ranged.append(args) or real(*args)
    try:
        got = with_dense_id(df.where("a < 2"), start=5).collect()
    finally:
        type(df).repartitionByRange = real
    assert not ranged
    assert sorted(r.id for r in got) == list(range(5, 72))
    assert sorted(r.a for r in got) == sorted(i % 3 for i in range(100) if i % 3 < 2)
