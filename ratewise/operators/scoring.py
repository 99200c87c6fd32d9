"""Latent-factor scoring: exact top-k items per user by dot product.

Design for scale
----------------
* Any user may get any item, so every group of users meets every block of items. The work is a
  grid: users fall into groups and items into blocks by a hash of their ids, and one task scores
  one group against one block. Both are bounded, so a task's memory does not grow with the data,
  and neither users nor items pass through the driver. No user-item pair becomes a row before
  the cut.
* Items excluded for a user (already seen) travel to the task that scores the two, and are struck
  out there. Inside a task, Arrow columns become NumPy matrices without a copy per row, most items are
  ruled out unscored (``vector_search``), and only the best ``k`` per user leave it, however many the
  user has seen.
* Every pair that leaves a task is scored as a left-to-right double sum. Where ties are not broken in
  the task, candidates close to the cut-off are kept, so rounding never changes the result.
* The final cut is ``row_number <= k``.
* For one user or a small cohort the (size-checked) users are broadcast instead and the catalogue
  is scored where it lies, without a shuffle. There each user keeps ``k`` items plus as many as are
  excluded for it, and a left-anti join takes those out.
"""

from __future__ import annotations

import logging
import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.ranking import exclude_pairs, top_k_per_group
from ratewise.operators.vector_search import VectorSearch, exact_scores, lengths

# Task functions of this module travel by value, so executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CANDIDATE_SCHEMA = "user_id string, item_id string, score double"

# Most items in one block and users in one group, on average, and most numbers in the vectors of a block
# (about 100 MB), so that longer vectors make smaller blocks.
DEFAULT_MAX_BLOCK_ITEMS = 750_000
MAX_BLOCK_NUMBERS = 12_000_000
MAX_GROUP_USERS = 131_072
# Groups are not made smaller than this only to occupy more cores.
MIN_GROUP_USERS = 256
# Largest cohort that is broadcast.
DEFAULT_MAX_BLOCK_USERS = 4096
# Largest score matrix one task holds at once (doubles).
MAX_SCORE_CELLS = 1 << 22
# Scores this close to a user's cut-off, relative to their size, stay in until the exact ranking.
TOLERANCE = 1e-9


def stored_vectors(features, dim: int) -> np.ndarray:
    """An Arrow list column, all of length ``dim``, as a matrix of the numbers as they are stored."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), dim)


def vectors(features, dim: int) -> np.ndarray:
    """An Arrow list column, all of length ``dim``, as a float64 matrix."""
    return stored_vectors(features, dim).astype(np.float64, copy=False)


def _best_pairs(u: np.ndarray, depths: np.ndarray, v: np.ndarray, tolerance: float,
                out: tuple[np.ndarray, np.ndarray] | None = None
                ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per row of ``u`` its ``depth`` best rows of ``v`` (plus near ties): rows, columns, scores.

    ``out`` holds rows (ascending) and columns of pairs that do not count. Works in chunks so that at
    most ``MAX_SCORE_CELLS`` scores are held at once.
    """
    n_items = len(v)
    if n_items == 0:
        return
    depths = np.minimum(depths, n_items)
    step = max(1, MAX_SCORE_CELLS // n_items)
    for lo in range(0, len(u), step):
        chunk, depth = u[lo:lo + step], depths[lo:lo + step]
        scores = chunk @ v.T
        if out is not None:
            first, end = np.searchsorted(out[0], (lo, lo + len(chunk)))
            scores[out[0][first:end] - lo, out[1][first:end]] = -np.inf
        deepest = int(depth.max())
        top = np.sort(np.partition(scores, n_items - deepest, axis=1)[:, n_items - deepest:], axis=1)
        cut = top[np.arange(len(depth)), deepest - depth]
        cut = cut - tolerance * (1.0 + np.abs(cut))
        rows, cols = np.nonzero((scores >= cut[:, None]) & (scores > -np.inf))
        yield rows + lo, cols, exact_scores(chunk[rows], v[cols])


def _keep_best(rows: np.ndarray, items: np.ndarray, scores: np.ndarray, depths: np.ndarray,
               tolerance: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each user row, the entries scoring at least its ``depth``-th best score (near ties stay)."""
    order = np.lexsort((-scores, rows))
    rows, items, scores = rows[order], items[order], scores[order]
    users = np.arange(len(depths))
    last = np.searchsorted(rows, users) + depths - 1
    full = last < np.searchsorted(rows, users, side="right")
    floor = np.full(len(depths), -np.inf)
    cut = scores[last[full]]
    floor[full] = cut - tolerance * (1.0 + np.abs(cut))
    keep = scores >= floor[rows]
    return rows[keep], items[keep], scores[keep]


def split_group(rows: pa.Table, items: pa.Table) -> tuple[pa.Table, tuple[np.ndarray, np.ndarray]]:
    """The users of a group, and the places (user row ascending, item row) of pairs to leave out."""
    excluded = pc.is_valid(rows["excluded"])
    users, pairs = rows.filter(pc.invert(excluded)), rows.filter(excluded)
    at = pc.index_in(pairs["user_id"], value_set=users["user_id"].combine_chunks())
    cols = pc.index_in(pairs["excluded"], value_set=items["item_id"].combine_chunks())
    both = pc.and_(pc.is_valid(at), pc.is_valid(cols))
    at, cols = at.filter(both).to_numpy(), cols.filter(both).to_numpy()
    order = np.argsort(at, kind="stable")
    return users, (at[order], cols[order])


def _grid_scorer(dim: int, k: int, tolerance: float):
    """Scores one group of users against one block of items.

    Without a tolerance exactly the ``k`` best leave the task, ties already broken by item id.
    """

    def score(rows: pa.Table, items: pa.Table) -> pa.Table:
        if tolerance == 0:
            items = items.take(pc.sort_indices(items["item_id"]))
        users, out = split_group(rows, items)
        u, v = vectors(users["features"], dim), stored_vectors(items["features"], dim)
        items = items.select(["item_id"])
        parts = []
        if len(u) and len(v):
            if np.isfinite(lengths(u)).all() and np.isfinite(lengths(v)).all():
                parts = [VectorSearch(v, u).best(u, k, out, tolerance)]
            else:
                parts = _best_pairs(u, np.full(len(u), k), v.astype(np.float64), tolerance or TOLERANCE, out)
        none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        at, cols, scores = (np.concatenate(column) for column in zip(none, *parts))
        return pa.table({"user_id": users["user_id"].take(pa.array(at)),
                         "item_id": items["item_id"].take(pa.array(cols)), "score": scores})

    return score


def _cohort_scorer(cohort, dim: int, tolerance: float):
    """Scores item batches against the broadcast users.

    A task keeps a running best-``depth`` per user across its batches and emits it once, so its
    output is bounded by users x depth however many items it reads.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        user_ids, u, depths = cohort.value
        best = (np.zeros(0, np.int64), np.zeros(0, object), np.zeros(0))
        for batch in batches:
            ids = batch.column("item_id").to_numpy(zero_copy_only=False)
            for rows, cols, scores in _best_pairs(u, depths, vectors(batch.column("features"), dim),
                                                  tolerance):
                merged = [np.concatenate(pair) for pair in zip(best, (rows, ids[cols], scores))]
                best = _keep_best(*merged, depths, tolerance)
        rows, items, scores = best
        if len(rows):
            yield pa.record_batch({"user_id": pa.array(user_ids[rows], pa.string()),
                                   "item_id": pa.array(items, pa.string()), "score": scores})

    return score


def _score_cohort(users: pa.Table, catalogue: DataFrame, dim: int, tolerance: float) -> DataFrame:
    cohort = catalogue.sparkSession.sparkContext.broadcast(
        (users["user_id"].to_numpy(), vectors(users["features"], dim), users["depth"].to_numpy()))
    return catalogue.mapInArrow(_cohort_scorer(cohort, dim, tolerance), CANDIDATE_SCHEMA)


def grid_size(n_users: int, n_items: int, max_block_items: int, cores: int) -> tuple[int, int]:
    """Groups of users and blocks of items that keep both small and the cores busy."""
    blocks = max(1, math.ceil(n_items / max_block_items))
    spread = min(2 * cores, n_users // MIN_GROUP_USERS)
    return max(1, math.ceil(n_users / MAX_GROUP_USERS), math.ceil(spread / blocks)), blocks


def score_grid(users: DataFrame, catalogue: DataFrame, exclude: DataFrame | None, groups: int, blocks: int,
               task: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``task`` once for each group of users and block of the catalogue.

    Its first table holds ``(user_id, features, excluded)``: the group's users, and a row without
    features for each item of the block that a user must not get (see ``split_group``).
    """
    def part(column: str, n: int):
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Twice as many partitions as cells, so that few cells share a task.
    tasks = 2 * groups * blocks
    left = users.withColumn("excluded", F.lit(None).cast("string")).withColumn("_block", every(blocks))
    if exclude is not None:
        no_vector = F.lit(None).cast(users.schema["features"].dataType)
        pairs = exclude.where(F.col("item_id").isNotNull()).select(
            "user_id", no_vector.alias("features"), F.col("item_id").alias("excluded"),
            part("item_id", blocks).alias("_block"))
        left = left.unionByName(pairs)
    left = left.withColumn("_group", part("user_id", groups)).repartition(tasks, "_group", "_block")
    right = (catalogue.withColumn("_block", part("item_id", blocks))
             .withColumn("_group", every(groups)).repartition(tasks, "_group", "_block"))
    return (left.groupBy("_group", "_block").cogroup(right.groupBy("_group", "_block"))
            .applyInArrow(task, schema))


def usual_length(items: DataFrame) -> tuple[int, int]:
    """The most common vector length of a catalogue (ties: the longer one) and its number of items."""
    sizes = items.where(F.col("features").isNotNull()).groupBy(F.size("features").alias("n"))
    lengths = {row["n"]: row["count"] for row in sizes.count().collect()}
    dim = max(lengths, key=lambda n: (lengths[n], n), default=0)
    if others := sum(lengths.values()) - lengths.get(dim, 0):
        logging.getLogger(__name__).warning(
            "%d items are left out: their vectors are not %d numbers long like most", others, dim)
    return dim, lengths.get(dim, 0)


def _candidates(users: DataFrame, items: DataFrame, k: int, exclude: DataFrame | None,
                max_block_items: int, few_users: bool, tolerance: float) -> DataFrame:
    """Per user at least its ``k`` best items that are not excluded; unordered."""
    spark = users.sparkSession
    dim, n_items = usual_length(items)
    usable = F.size("features") == F.lit(dim)
    users = users.select("user_id", "features").where(usable)
    # New column identities, as users and items may come from one frame.
    catalogue = items.where(usable).select(F.col("item_id").alias("item_id"),
                                           F.col("features").alias("features"))
    if dim == 0:
        return spark.createDataFrame([], CANDIDATE_SCHEMA)
    if few_users:
        deep = users.withColumn("depth", F.lit(k).cast("long"))
        if exclude is not None:
            per_user = exclude.distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
            deep = users.join(per_user, "user_id", "left").select(
                "user_id", "features", (F.lit(k) + F.coalesce("_n", F.lit(0))).alias("depth"))
        head = deep.limit(DEFAULT_MAX_BLOCK_USERS + 1).toArrow()
        if head.num_rows == 0:
            return spark.createDataFrame([], CANDIDATE_SCHEMA)
        if head.num_rows <= DEFAULT_MAX_BLOCK_USERS:
            found = _score_cohort(head, catalogue, dim, tolerance)
            return found if exclude is None else exclude_pairs(found, exclude)
    max_block_items = min(max_block_items, max(1, MAX_BLOCK_NUMBERS // dim))
    groups, blocks = grid_size(users.count(), n_items, max_block_items, spark.sparkContext.defaultParallelism)
    # Scores that are not rounded afterwards are final in the tasks.
    grid_tolerance = 0.0 if tolerance == TOLERANCE else tolerance
    return score_grid(users, catalogue, exclude, groups, blocks, _grid_scorer(dim, k, grid_tolerance), CANDIDATE_SCHEMA)


def top_k_by_dot_product(users: DataFrame, items: DataFrame, k: int,
                         exclude: DataFrame | None = None,
                         max_block_items: int = DEFAULT_MAX_BLOCK_ITEMS,
                         few_users: bool = False, decimals: int | None = None) -> DataFrame:
    """Exact per-user top-k ``(user_id, rank, item_id, score)`` over all scorable items.

    ``users``: ``(user_id, features)``; ``items``: ``(item_id, features)``, ids unique. Vectors
    that are null or not of the catalogue's most common length cannot be scored; such items are logged. ``exclude``
    holds ``(user_id, item_id)`` pairs that must not be recommended (seen items). Order: score
    descending, ties by item id descending; ranks are 1..n without gaps. ``decimals`` rounds
    scores before they are ranked. ``few_users`` broadcasts the users if they are at most
    ``DEFAULT_MAX_BLOCK_USERS``; the result is the same.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    tolerance = TOLERANCE if decimals is None else max(TOLERANCE, 2 * 10.0 ** -decimals)
    if exclude is not None:
        exclude = exclude.select("user_id", "item_id")
    found = _candidates(users, items, k, exclude, max_block_items, few_users, tolerance)
    if decimals is not None:
        found = found.withColumn("score", F.round("score", decimals))
    return top_k_per_group(found, k).select("user_id", "rank", "item_id", "score")
