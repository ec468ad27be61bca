"""Each job against its DuckDB statement over the same raw tables."""

from __future__ import annotations

import pytest

from encore.plans import (analytics, capacity, loads,
                          star)
from oracle import assert_same


def test_weekday_counts_at_smallest_scale(spark, data_dirs):
    rows = analytics.plays_by_weekday(spark, data_dirs["sf0.001"]).collect()
    assert [r.week_day for r in rows] == sorted(r.week_day for r in rows)
    total = star.count_songplays(spark, data_dirs["sf0.001"]).first().n
    assert sum(r.count_songplays for r in rows) == total
