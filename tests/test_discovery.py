import itertools
import random
from collections import Counter

import numpy as np
import pytest
from ratewise.operators.rating_levels import rating_levels


def heavy_tailed_ratings(seed: int, users: int, items: int, n: int) -> list[tuple[str, str, float]]:
    """Ratings among which one item, one user and a few active users hold a large part."""
    rng = random.Random(seed)
    rows = [(f"u{int(rng.paretovariate(0.5)) % users}", f"i{int(rng.paretovariate(0.7)) % items}",
             float(rng.randint(1, 5))) for _ in range(n)]
    rows += [("bot", f"i{i}", 3.0) for i in range(items)] + [("bot2", f"i{i}", 5.0) for i in range(0, items, 2)]
    return rows + [(f"u{u}", "i0", 4.0) for u in range(0, users, 3)]


def exact_levels(rows, damping=5.0):
    """Levels from the normal equations."""
    ids = sorted({("user", u) for u, _, _ in rows}) + sorted({("business", i) for _, i, _ in rows})
    at = {x: n for n, x in enumerate(ids)}
    mean = np.mean([r for *_, r in rows])
    left, right = damping * np.eye(len(ids)), np.zeros(len(ids))
    for user, item, rating in rows:
        pair = [at["user", user], at["business", item]]
        left[np.ix_(pair, pair)] += 1
        right[pair] += rating - mean
    return dict(zip(ids, mean + np.linalg.solve(left, right)))


def test_rating_levels_match_the_exact_solution(spark):
    rows = heavy_tailed_ratings(1, 60, 30, 500)
    want = exact_levels(rows)
    got = rating_levels(spark.createDataFrame(rows, "user_id string, item_id string, rating double")).collect()
    assert {(r["side"], r["id"]): r["level"] for r in got} == pytest.approx(want, abs=1e-4)
    counts = Counter(i for _, i, _ in rows)
    assert all(r["ratings"] == counts[r["id"]] for r in got if r["side"] == "business")


def test_rating_levels_of_no_ratings(spark):
    assert rating_levels(spark.createDataFrame([], "user_id string, item_id string, rating double")).count() == 0


def exact_walk(likes, user, restart=0.15):
    """Share of steps by place, from the walk's linear equations."""
    places = sorted({("u", u) for u, _ in likes} | {("i", i) for _, i in likes})
    at = {p: n for n, p in enumerate(places)}
    move = np.zeros((len(places), len(places)))
    for u, i in likes:
        move[at["i", i], at["u", u]] = move[at["u", u], at["i", i]] = 1
    start = np.zeros(len(places))
    start[at["u", user]] = restart
    share = np.linalg.solve(np.eye(len(places)) - (1 - restart) * move / move.sum(axis=0), start)
    return {i: share[n] for (kind, i), n in at.items() if kind == "i"}
