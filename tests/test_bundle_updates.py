"""Vectors for users and businesses that a bundle cannot score."""

import numpy as np

from ratewise.operators.sinks import latest_version
from ratewise.plans.bundle_updates import top_up_bundle
from ratewise.sources.bundle import load_bundle
from ratewise.sources.reviews import current_ratings, seen_items


def solved(ratings, known, mean):
    """Vector of each id by a dense solve over its (id, other, rating) rows."""
    rows = {}
    for own, other, rating in ratings:
        if other in known:
            rows.setdefault(own, []).append((known[other], rating))
    out = {}
    for own, pairs in rows.items():
        q, r = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])
        ridge = 0.1 * len(pairs) * np.eye(len(mean))
        out[own] = np.linalg.solve(q.T @ q + ridge, q.T @ r + ridge @ mean), len(pairs)
    return out


def test_new_ids_get_least_squares_vectors(spark, tiny, tmp_path):
    got = top_up_bundle(spark, tiny, out_dir=f"{tmp_path}/bundle").collect()
    bundle = load_bundle(spark, tiny)
    users = {r[0]: np.array(r[1], dtype=float) for r in bundle.users().collect()}
    items = {r[0]: np.array(r[1], dtype=float) for r in bundle.items().collect()}
    reviews = spark.read.parquet(f"{tiny}/reviews.parquet")
    ratings = [tuple(r) for r in current_ratings(reviews).collect()]
    seen = {tuple(r) for r in seen_items(reviews).collect()}
    new_users = solved([r for r in ratings if r[0] not in users], items,
                       np.mean(list(users.values()), axis=0))
    new_items = solved([(i, u, r) for u, i, r in ratings if i not in items], users,
                       np.mean(list(items.values()), axis=0))
    catalogue = items | {i: v for i, (v, _) in new_items.items()}
    expected = {}
    for user, (p, n) in new_users.items():
        best = sorted(((round(float(p @ q), 6), i) for i, q in catalogue.items()
                       if (user, i) not in seen), reverse=True)[:10]
        expected |= {(user, rank): (i, s, n) for rank, (s, i) in enumerate(best, 1)}
    assert new_users and {(r["user_id"], r["rank"]): (r["item_id"], r["score"], r["ratings"])
                          for r in got} == expected
    written = load_bundle(spark, latest_version(spark, f"{tmp_path}/bundle"))
    served = {r[0]: np.array(r[1]) for r in written.users().collect()}
    assert served.keys() == users.keys() | new_users.keys()
    assert all((served[u] == v).all() for u, v in users.items())
