"""Merkle manifest of a dataset: one root digest that vouches for every row, and a check of a copy.

Rows are leaves, ordered within their part; every 8 consecutive nodes are hashed into one until a part
has a single subroot, and the subroots are joined in the same way into the root. A task folds a
superblock of 8^4 nodes, so each pass leaves 4096 times fewer. On the way back every superblock meets,
in one cogroup, the nodes outside it that its rows need: the task folds its own levels again, joins
both parts of each proof and follows it up to the root. No task or driver ever holds a whole part.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ratewise.operators.indexing import global_index

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Children of a node, levels that one task folds, and the nodes it starts from.
FAN = 8
LEVELS = 4
BLOCK = FAN ** LEVELS

NODE = "tree long, pos long, size long, digest string"
PATH = "tree long, pos long, digest string, left array<string>, right array<string>, subroot string, root string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 (lowercase hex) of values written one after another.

    A value is its length in UTF-8 bytes, ``:`` and its text; null is ``-``. So no two different rows
    are written alike.
    """
    texts = [f.cast("string") for f in fields]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
               for t in texts]
    return F.sha2(F.concat(*written).cast("binary"), 256)


def fold_block(nodes: list[str], alone: bool) -> list[list[str]]:
    """A superblock's nodes and the levels above them.

    A tree that fits one superblock (``alone``) ends at its single node, others after ``LEVELS`` levels.
    """
    levels = [nodes]
    while len(levels[-1]) > 1 if alone else len(levels) <= LEVELS:
        last = levels[-1]
        levels.append([digest("".join(last[i:i + FAN])) for i in range(0, len(last), FAN)])
    return levels


def siblings(level: list[str]) -> list[tuple[str, str]]:
    """For each node of a level the digests left and right of it in its run."""
    runs = [level[i:i + FAN] for i in range(0, len(level), FAN)]
    return [("".join(run[:at]), "".join(run[at + 1:])) for run in runs for at in range(len(run))]


def follow(node: str, left: list[str], right: list[str]) -> str:
    """The root that a node leads to with its siblings, lowest level first."""
    for before, after in zip(left, right):
        node = digest(before + node + after)
    return node


def _sorted(nodes: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    nodes = nodes.sort_by("pos")
    return nodes, fold_block(nodes["digest"].to_pylist(), nodes["size"][0].as_py() <= BLOCK)


def _fold(nodes: pa.Table) -> pa.Table:
    """A superblock as one node of the next pass."""
    _, levels = _sorted(nodes)
    first = nodes.slice(0, 1).to_pylist()[0]
    return pa.table({"tree": [first["tree"]], "pos": [first["pos"] // BLOCK],
                     "size": [-(-first["size"] // BLOCK)], "digest": levels[-1]})


def _proofs(levels: list[list[str]], outer: dict) -> list[tuple[list[str], list[str]]]:
    """For each node of the lowest level its siblings on all levels up to the root."""
    around = [siblings(level) for level in levels[:-1]]
    out = []
    for at in range(len(levels[0])):
        pairs = [near[at // FAN ** height] for height, near in enumerate(around)]
        out.append(([p[0] for p in pairs] + outer["left"], [p[1] for p in pairs] + outer["right"]))
    return out


def _extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Paths to the root for the nodes of a superblock, given the path of the node it folds into."""
    nodes, levels = _sorted(nodes)
    outer = above.to_pylist()[0]
    left, right = map(list, zip(*_proofs(levels, outer)))
    texts, n = pa.list_(pa.string()), nodes.num_rows
    return pa.table({"tree": nodes["tree"], "pos": nodes["pos"], "digest": nodes["digest"],
                     "left": pa.array(left, texts), "right": pa.array(right, texts),
                     "subroot": pa.array([outer["subroot"]] * n, pa.string()),
                     "root": pa.array([outer["root"]] * n, pa.string())})


def _check(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The manifest's rows for a superblock of leaves."""
    nodes, levels = _sorted(nodes)
    outer = above.to_pylist()[0]
    proofs, folded = [], []
    for received, (left, right) in zip(nodes["received"].to_pylist(), _proofs(levels, outer)):
        proofs.append(digest("".join(a + b for a, b in zip(left, right))))
        folded.append(follow(received, left, right))
    n = nodes.num_rows
    return pa.table({"key": nodes["key"], "leaf": nodes["digest"], "subroot": [outer["subroot"]] * n,
                     "root": [outer["root"]] * n, "proof_sha256": proofs, "folded_root": folded,
                     "verified": [f == outer["root"] for f in folded]})


def _by_block(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("pos") / F.lit(BLOCK)).alias("block"))


def _meet(nodes: DataFrame, above: DataFrame, task: Callable, schema: str | StructType) -> DataFrame:
    return _by_block(nodes).cogroup(above.groupBy("tree", "pos")).applyInArrow(task, schema)


def _grow(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The nodes and what each pass makes of them, up to one node per tree."""
    passes = [nodes]
    while len(passes) == 1 or largest > 1:
        passes.append(_by_block(passes[-1].select("tree", "pos", "size", "digest"))
                      .applyInArrow(_fold, NODE).checkpoint())
        largest = -(-largest // BLOCK)
    return passes


def _leaves(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leaves with their place in their tree, and one row per tree; trees are numbered by part.

    The sort cuts large parts into many partitions; a leaf's place is its place in its partition plus
    the part's leaves in earlier ones.
    """
    ordered = (rows.orderBy("part", "key", "digest").withColumn("_pid", F.spark_partition_id())
               .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    cuts = ordered.groupBy("_pid", "part").agg(F.count(F.lit(1)).alias("n"), F.min("_at").alias("_first"))
    trees = global_index(cuts.groupBy("part").agg(F.sum("n").alias("size")), [F.col("part")], "tree")
    before = F.sum("n").over(Window.partitionBy("part").orderBy("_pid")) - F.col("n")
    starts = cuts.withColumn("_shift", before - F.col("_first")).join(trees, "part")
    leaves = ordered.join(starts.drop("n", "_first"), ["_pid", "part"])
    return leaves.select("tree", (F.col("_at") + F.col("_shift")).alias("pos"), "size", "digest",
                         "received", "key"), trees


def merkle_manifest(rows: DataFrame, fields: list[str], part: str = "lang", key: str = "doc_id",
                    received: dict[str, str] | None = None) -> DataFrame:
    """The manifest of ``rows`` and the result of checking them: one output row for each input row.

    ``fields`` are the columns that a leaf covers. Leaves are ordered by ``key`` within their ``part``,
    and parts by name, null first. ``received`` names, for fields of a delivered copy, the columns that
    hold the copy's values; fields it leaves out are taken as delivered unchanged.

    Columns: ``key`` and ``part`` under their own names, ``leaf``, ``subroot`` (of the part), ``root``,
    ``proof_sha256`` (digest of the siblings from leaf to root), ``folded_root`` (where the received
    row leads with these siblings) and ``verified``. Nulls are values like any other; rows with equal
    keys are ordered by leaf, and each has its place. No rows give no rows. Other columns are not read.
    """
    own = row_digest([F.col(f"`{f}`") for f in fields])
    copies = received or {}
    theirs = row_digest([F.col(f"`{copies.get(f, f)}`") for f in fields])
    same = F.lit(True)
    for field, copy in copies.items():
        same = same & F.col(f"`{field}`").eqNullSafe(F.col(f"`{copy}`"))
    # Null becomes a part of its own that sorts before all others.
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{part}`").cast("string")), F.lit(""))
    digests = rows.select(F.struct(F.col(f"`{key}`"), F.col(f"`{part}`")).alias("key"), name.alias("part"),
                          own.alias("digest"), same.alias("_same"), theirs.alias("_theirs"))
    digests = digests.select("key", "part", "digest", F.when(F.col("_same"), F.col("digest"))
                             .otherwise(F.col("_theirs")).alias("received")).checkpoint()
    leaves, trees = _leaves(digests)
    size = trees.agg(F.max("size"), F.count(F.lit(1))).first()
    parts = _grow(leaves, size[0] or 0)
    subroots = parts[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"),
                                F.lit(size[1]).cast("long").alias("size"), "digest")
    tops = _grow(subroots, size[1])
    none = F.array().cast("array<string>")
    paths = tops[-1].select("tree", "pos", "digest", none.alias("left"), none.alias("right"),
                            F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(tops[:-1]):
        paths = _meet(nodes, paths, _extend, PATH)
    paths = paths.select(F.col("pos").alias("tree"), F.lit(0).cast("long").alias("pos"), "digest", "left",
                         "right", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(parts[1:-1]):
        paths = _meet(nodes, paths, _extend, PATH)
    texts = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    schema = StructType([StructField("key", leaves.schema["key"].dataType),
                         *[StructField(c, StringType()) for c in texts],
                         StructField("verified", BooleanType())])
    checked = _meet(leaves, paths, _check, schema)
    return checked.select("key.*", *texts, "verified")
