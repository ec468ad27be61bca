"""The search for the best songs against all products of users and songs."""

from __future__ import annotations

import numpy as np
import pytest

from encore.operators import best_songs


@pytest.mark.parametrize("spread", [0.0, 2.0])
def test_search_finds_what_all_products_give(spark, monkeypatch, spread):
    monkeypatch.setattr(best_songs, "SONGS_PER_BLOCK", 16)
    monkeypatch.setattr(best_songs, "USERS_PER_GROUP", 20)
    rng = np.random.default_rng(3)
    # Small whole numbers have exact products, many of them equal.
    users = rng.integers(-3, 4, (50, 4)).astype("float32")
    songs = (rng.integers(-3, 4, (300, 4)) * 2.0 ** np.floor(rng.normal(0, spread, (300, 1)))).astype("float32")
    played = rng.random((50, 300)) < 0.1
    played[0], played[1], played[2, :297] = True, False, True
    frames = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id int, features array<float>")
              for x in (users, songs)]
    plays = spark.createDataFrame([tuple(map(int, p)) for p in np.argwhere(played)], "user int, item int")
    found = {(r.user, r.rank): (r.item, r.score) for r in best_songs.best_unplayed(*frames, plays, 5).collect()}
    scores, expected = users @ songs.T, {}
    for u in range(50):
        left = sorted(np.flatnonzero(~played[u]), key=lambda i: (-scores[u, i], i))[:5]
        expected |= {(u, n): (i, scores[u, i]) for n, i in enumerate(left, 1)}
    assert found == expected


def test_most_songs_are_not_looked_at(spark, monkeypatch):
    """Users whose best songs have the longest factors are done after the first block."""
    monkeypatch.setattr(best_songs, "SONGS_PER_BLOCK", 16)
    monkeypatch.setattr(best_songs, "_best_in_block", _only_long(best_songs._best_in_block))
    users = spark.createDataFrame([(i, [1.0, 0.0]) for i in range(20)], "id int, features array<float>")
    songs = spark.createDataFrame([(i, [9.0 if i < 16 else 1.0, 0.0]) for i in range(200)],
                                  "id int, features array<float>")
    plays = spark.createDataFrame([(0, 0)], "user int, item int")
    assert best_songs.best_unplayed(users, songs, plays, 3).count() == 60


def _only_long(search):
    def checked(k):
        best = search(k)

        def run(users, songs):
            assert not users.num_rows or min(songs["features"].to_pylist())[0] == 9.0
            return best(users, songs)
        return run
    return checked
