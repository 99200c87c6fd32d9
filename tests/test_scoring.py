"""The dot-product top-k scorer equals a brute-force ranking, including its awkward cases."""


import pytest

from ratewise.operators.popularity import popular_unseen
from ratewise.operators.scoring import top_k_by_dot_product

USERS = [("u1", [1.0, 0.0]), ("u2", [0.5, 0.5]), ("u3", [-1.0, 2.0]), ("u4", [0.0, 0.0]),
         ("u5", [3.0, 1.0]), ("u6", None)]
# i2 and i3 share a vector (exact ties); i9 has no vector.
ITEMS = [("i1", [1.0, 1.0]), ("i2", [2.0, 0.0]), ("i3", [2.0, 0.0]), ("i4", [0.0, 3.0]),
         ("i5", [-1.0, -1.0]), ("i6", [0.25, 0.5]), ("i9", None)]
SEEN = [("u1", "i2"), ("u1", "i1"), ("u2", "i1"), ("u2", "i2"), ("u2", "i3"), ("u2", "i4"),
        ("u2", "i5"), ("u2", "i6"), ("u3", "zz"), ("u5", "i4"), ("u5", "i4")]


def brute(k, exclude):
    out = []
    seen = set(exclude)
    for uid, u in USERS:
        if u is None:
            continue
        cands = []
        for iid, v in ITEMS:
            if v is None or (uid, iid) in seen:
                continue
            s = 0.0
            for a, b in zip(u, v):
                s += a * b
            cands.append((s, iid))
        cands.sort(key=lambda t: (t[0], t[1]), reverse=True)
        out += [(uid, r + 1, iid, s) for r, (s, iid) in enumerate(cands[:k])]
    return sorted(out)


def frames(spark):
    users = spark.createDataFrame(USERS, "user_id string, features array<float>")
    items = spark.createDataFrame(ITEMS, "item_id string, features array<float>")
    seen = spark.createDataFrame(SEEN, "user_id string, item_id string")
    return users, items, seen


@pytest.mark.parametrize("few_users", [False, True])
@pytest.mark.parametrize("k,block", [(1, 1_000_000), (3, 1_000_000), (3, 2), (10, 3)])
def test_top_k_with_exclusion_matches_brute_force(spark, k, block, few_users):
    users, items, seen = frames(spark)
    got = sorted(tuple(r) for r in top_k_by_dot_product(users, items, k, exclude=seen,
                                                       max_block_items=block,
                                                       few_users=few_users).collect())
    assert got == brute(k, SEEN)


@pytest.mark.parametrize("few_users", [False, True])
def test_top_k_without_exclusion_and_k_above_catalogue(spark, few_users):
    users, items, _ = frames(spark)
    got = sorted(tuple(r) for r in top_k_by_dot_product(users, items, 50,
                                                       few_users=few_users).collect())
    assert got == brute(50, [])


def test_user_block_plan_merges_across_item_batches(spark):
    # Many items in few partitions: each task sees several Arrow batches of items.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        items = spark.createDataFrame(
            [(f"j{i:03d}", [float((i * 37) % 11), float((i * 17) % 5)]) for i in range(200)],
            "item_id string, features array<float>")
        users = spark.createDataFrame([("a", [1.0, 0.5]), ("b", [-0.5, 2.0])],
                                      "user_id string, features array<float>")
        fast = top_k_by_dot_product(users, items, 12, few_users=True).collect()
        wide = top_k_by_dot_product(users, items, 12).collect()
        assert sorted(tuple(r) for r in fast) == sorted(tuple(r) for r in wide)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_user_who_has_seen_everything_gets_nothing(spark):
    users, items, seen = frames(spark)
    got = top_k_by_dot_product(users, items, 10, exclude=seen).where("user_id = 'u2'")
    assert got.count() == 0


def test_popular_unseen_matches_brute_force(spark):
    # Item counts with ties; user "heavy" has seen most of the catalogue.
    pop = [(f"p{i:02d}", c) for i, c in enumerate([9, 9, 7, 7, 7, 5, 3, 3, 2, 1, 1, 1])]
    seen = ([("heavy", f"p{i:02d}") for i in range(10)] + [("light", "p00"), ("light", "p03")]
            + [("none", "x")])
    users = [("heavy",), ("light",), ("none",), ("fresh",)]
    got = popular_unseen(spark.createDataFrame(users, "user_id string"),
                         spark.createDataFrame(pop, "item_id string, cnt long"),
                         spark.createDataFrame(seen, "user_id string, item_id string"), k=3)
    expected = []
    order = sorted(pop, key=lambda t: (t[1], t[0]), reverse=True)
    for (u,) in users:
        s = {i for uu, i in seen if uu == u}
        keep = [(i, c) for i, c in order if i not in s][:3]
        expected += [(u, r + 1, i, float(c)) for r, (i, c) in enumerate(keep)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
