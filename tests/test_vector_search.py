"""The search that rules out most items unscored finds what scoring every pair finds."""

import numpy as np
import pyarrow as pa
import pytest

from ratewise.operators import vector_search
from ratewise.operators.scoring import _grid_scorer
from ratewise.operators.vector_search import VectorSearch, exact_scores, highest_columns


@pytest.mark.parametrize("scale", [1.0, 1e-3, 1e6])
def test_search_matches_scoring_every_pair(monkeypatch, scale):
    monkeypatch.setattr(vector_search, "TILE_ITEMS", 16)
    monkeypatch.setattr(vector_search, "FIRST_TILES", 4)
    monkeypatch.setattr(vector_search, "MAX_FOUND", 500)
    rng = np.random.default_rng(3)
    u, v = rng.normal(size=(60, 5)) * scale, rng.normal(size=(1500, 5))
    u[7], v[100:140] = 0.0, v[5]
    # One user has seen nearly everything, the others a few items, among them their best.
    best = np.argsort(-(u @ v.T), axis=1)[:, :3]
    rows = np.concatenate([np.repeat(np.arange(60), 3), np.full(1495, 2)])
    cols = np.concatenate([best.ravel(), np.arange(1495)])
    order = np.argsort(rows, kind="stable")
    got = list(zip(*VectorSearch(v).best(u, 8, (rows[order], cols[order]))))
    expected = []
    for user in range(60):
        scores = exact_scores(np.repeat(u[user:user + 1], len(v), axis=0), v)
        scores[cols[rows == user]] = -np.inf
        top = np.lexsort((-np.arange(len(v)), -scores))[:8]
        expected += [(user, item, scores[item]) for item in top if scores[item] > -np.inf]
    assert got == expected


def test_equal_scores_do_not_multiply_what_leaves_a_task():
    rows = pa.table({"user_id": ["u"], "features": [[1.0, 2.0]], "excluded": pa.array([None], pa.string())})
    items = pa.table({"item_id": [f"i{n:03}" for n in range(400)], "features": [[0.5, 0.5]] * 400})
    assert _grid_scorer(2, 3, 0.0)(rows, items)["item_id"].to_pylist() == ["i399", "i398", "i397"]


def test_highest_columns_are_as_many_as_asked_for_among_equal_values():
    table = np.array([[1, 3, 3, 3, 0], [5, 4, 3, 2, 1], [7, 7, 7, 7, 7]], np.float32)
    assert [sorted(table[row, cols]) for row, cols in enumerate(highest_columns(table, 2))] == [[3, 3], [4, 5], [7, 7]]


def test_users_of_several_searches_get_what_one_search_finds(monkeypatch):
    rng = np.random.default_rng(5)
    u, v, none = rng.normal(size=(50, 4)), rng.normal(size=(900, 4)), (np.zeros(0, np.int64), np.zeros(0, np.int64))
    at_once = VectorSearch(v).best(u, 5, none)
    monkeypatch.setattr(vector_search, "SEARCH_USERS", 20)
    monkeypatch.setattr(vector_search, "CHUNK_USERS", 7)
    assert all(np.array_equal(a, b) for a, b in zip(VectorSearch(v).best(u, 5, none), at_once))


def test_most_of_a_large_catalogue_is_never_looked_at():
    rng = np.random.default_rng(6)
    u, v, none = rng.normal(size=(40, 4)), rng.normal(size=(60_000, 4)) + 3, (np.zeros(0, np.int64), np.zeros(0, np.int64))
    search = VectorSearch(v, u)
    search.scaled = search.scaled[:len(v) // 4]  # Looking further fails.
    best = np.sort(u @ v.T, axis=1)[:, :-11:-1]
    assert np.sort(search.best(u, 10, none)[2].reshape(40, 10), axis=1)[:, ::-1] == pytest.approx(best)


@pytest.mark.parametrize("spread", [1e-3, 1e-9, 1e-15, 0.0])
def test_items_that_lie_close_together_far_out_are_told_apart(spread):
    rng = np.random.default_rng(7)
    u, v = rng.normal(size=(30, 4)), 5 + spread * rng.normal(size=(6000, 4))
    rows, cols, scores = VectorSearch(v, u).best(u, 3, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
    for user in range(30):
        every = exact_scores(np.repeat(u[user:user + 1], len(v), axis=0), v)
        top = np.lexsort((-np.arange(len(v)), -every))[:3]
        assert cols[rows == user].tolist() == top.tolist() and scores[rows == user].tolist() == every[top].tolist()
