"""Exact search for the vectors with the greatest dot products, without looking at most of them.

Measured from the middle of the catalogue, a vector can score at most its length times the user's. The
longest come first, in tiles, and a user is done at the first tile too short to reach the user's ``k`` best;
nearly all of a large catalogue lies behind that. What is looked at is scored in single precision with a
margin above its rounding error, and what passes is scored again in double precision, so neither lengths nor
rounding change the result.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]

TILE_ITEMS = 256
# Users whose first bounds are sought at once, and users searched for at once.
CHUNK_USERS = 2048
SEARCH_USERS = 2048
# Tiles from which a user's first lower bound comes.
FIRST_TILES = 16
# Pairs held before they are cut to the best of each user.
MAX_FOUND = 1 << 21


def exact_scores(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Row-wise dot products summed left to right in double precision."""
    acc = np.zeros(u.shape[0], dtype=np.float64)
    for j in range(u.shape[1]):
        acc = acc + u[:, j].astype(np.float64) * v[:, j]
    return acc


def lengths(v: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        return np.sqrt(np.einsum("ij,ij->i", v, v, dtype=np.float64))


def cut_to_best(pairs: Pairs, n: int, k: int, tolerance: float) -> tuple[Pairs, np.ndarray]:
    """Of each of ``n`` users the ``k`` best pairs, and its ``k``-th best score less the tolerance.

    Ties go to the greater item row. With a tolerance all pairs that close to the ``k``-th stay.
    """
    rows, cols, scores = pairs
    order = np.lexsort((-cols, -scores, rows))
    rows, cols, scores = rows[order], cols[order], scores[order]
    first = np.searchsorted(rows, np.arange(n + 1))
    last = first[:-1] + k - 1
    full = last < first[1:]
    floor = np.full(n, -np.inf)
    kth = scores[last[full]]
    floor[full] = kth - tolerance * (1.0 + np.abs(kth))
    keep = scores >= floor[rows] if tolerance else np.arange(len(rows)) - first[rows] < k
    return (rows[keep], cols[keep], scores[keep]), floor


def highest_columns(table: np.ndarray, n: int) -> np.ndarray:
    """For each row the columns of ``n`` of its highest values."""
    last = table.shape[1] - n
    rows, cols = np.nonzero(table >= np.partition(table, last, axis=1)[:, last, None])
    # Equal values can make more than ``n``.
    first = np.searchsorted(rows, np.arange(len(table)))
    return cols[first[:, None] + np.arange(n)]


def balance(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Factors for the columns of ``v``, to divide those of ``u`` by, that make products of lengths small."""
    # Column by column, as a copy of the catalogue would double a task's memory.
    size, spread = np.sqrt((u * u).mean(axis=0)), np.array([column.std(dtype=np.float64) for column in v.T])
    if not (size.any() and spread.any()):
        return np.ones(v.shape[1])
    return np.sqrt(np.maximum(size / size.max(), 1e-3) / np.maximum(spread / spread.max(), 1e-3))


class VectorSearch:
    """A catalogue of finite vectors, one per row of ``v``, longest first.

    ``v`` may be in single precision, which halves what a task holds; scores are the same.
    ``users`` are vectors like those to be searched for. They make the search faster, not different.
    """

    def __init__(self, v: np.ndarray, users: np.ndarray | None = None):
        self.v = v
        self.longest = lengths(v).max()
        self.middle = v.mean(axis=0, dtype=np.float64)
        self.factors = np.ones(v.shape[1]) if users is None or not len(users) else balance(users, v)
        far = np.zeros(len(v))
        for j, factor in enumerate(self.factors):
            far += ((v[:, j].astype(np.float64) - self.middle[j]) * factor) ** 2
        far = np.sqrt(far)
        # Not so small that the rounding of scores in double precision would count.
        self.unit = max(far.max(), self.longest * self.factors.max() * 2.0 ** -24) or 1.0
        self.order = np.argsort(-far, kind="stable")
        self.starts = np.arange(0, len(v), TILE_ITEMS)
        self.reach = far[self.order[self.starts]] / self.unit
        # The last column takes the user's lower bound off a score.
        self.scaled = np.ones((len(v), v.shape[1] + 1), np.float32)
        for j, factor in enumerate(self.factors):
            self.scaled[:, j] = ((v[:, j].astype(np.float64) - self.middle[j]) * (factor / self.unit))[self.order]
        self.margin = np.float32((v.shape[1] + 8) * 2.0 ** -22)

    def best(self, u: np.ndarray, k: int, out: tuple[np.ndarray, np.ndarray], tolerance: float = 0.0) -> Pairs:
        """Rows of ``u``, rows of the catalogue and scores of the ``k`` best pairs of each user.

        ``out`` holds rows (ascending) and columns of pairs that do not count.
        """
        place = np.empty(len(self.order), np.int64)
        place[self.order] = np.arange(len(self.order))
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for low in range(0, len(u), SEARCH_USERS):
            chunk = u[low:low + SEARCH_USERS]
            first, end = np.searchsorted(out[0], (low, low + len(chunk)))
            rows, cols, scores = self._search(chunk, k, out[0][first:end] - low, place[out[1][first:end]], tolerance)
            parts.append((rows + low, cols, scores))
        return tuple(np.concatenate(column) for column in zip(*parts))

    def _search(self, u: np.ndarray, k: int, out_rows: np.ndarray, out_places: np.ndarray, tolerance: float
                ) -> Pairs:
        n, size = len(u), len(self.order)
        w = u / self.factors
        length = lengths(w)
        length[length == 0] = 1.0
        w = (w / length[:, None]).astype(np.float32)
        # Scores are counted from that of the middle, in units of the greatest possible one.
        base, unit = u @ self.middle, length * self.unit
        floor = self._first_floor(w, k, out_rows, out_places)
        floor -= (tolerance * (1 + lengths(u) * self.longest) / unit).astype(np.float32)
        w = np.hstack([w, -floor[:, None]])
        left_out = np.unique(out_rows * size + out_places)
        kept, found, held = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)), [], 0
        for tile, start in enumerate(self.starts):
            users = np.flatnonzero(self.reach[tile] + self.margin >= -w[:, -1])
            if len(users):
                scores = self.scaled[start:start + TILE_ITEMS] @ w[users].T
                # Few users find anything in a tile.
                some = np.flatnonzero(scores.max(axis=0) >= 0)
                at, user = np.nonzero(scores[:, some] >= 0)
                found.append((users[some[user]], at + start))
                held += len(at)
            last = not len(users) or tile == len(self.starts) - 1
            # Bounds rise most at first, so they are renewed each time the tiles have doubled.
            if held and (last or held > MAX_FOUND or (tile >= FIRST_TILES and tile & (tile - 1) == 0)):
                rows, places = (np.concatenate(column) for column in zip(*found))
                counts = ~np.isin(rows * size + places, left_out)
                rows, cols = rows[counts], self.order[places[counts]]
                new = (rows, cols, exact_scores(u[rows], self.v[cols]))
                kept, reached = cut_to_best(tuple(np.concatenate(c) for c in zip(kept, new)), n, k, tolerance)
                reached = ((reached - base) / unit).astype(np.float32) - self.margin
                w[:, -1] = -np.maximum(-w[:, -1], reached)
                found, held = [], 0
            if last:
                break
        return kept

    def _first_floor(self, w: np.ndarray, k: int, out_rows: np.ndarray, out_places: np.ndarray) -> np.ndarray:
        """A score that at least ``k`` items of each user reach, from the first tiles."""
        head = self.scaled[:FIRST_TILES * TILE_ITEMS, :-1]
        floor = np.full(len(w), -2, np.float32)
        if k > len(head):
            return floor
        known = out_places < len(head)
        out_rows, out_places = out_rows[known], out_places[known]
        for low in range(0, len(w), CHUNK_USERS):
            scores = w[low:low + CHUNK_USERS] @ head.T
            first, end = np.searchsorted(out_rows, (low, low + len(scores)))
            scores[out_rows[first:end] - low, out_places[first:end]] = -2
            # The greater of two items each time, while enough remain: reached by as many items at least.
            while scores.shape[1] >= 16 * k:
                half = scores.shape[1] // 2
                scores = np.maximum(scores[:, :half], scores[:, half:2 * half])
            best = np.take_along_axis(scores, highest_columns(scores, k), axis=1)
            floor[low:low + len(scores)] = best.min(axis=1)
        return floor - self.margin
