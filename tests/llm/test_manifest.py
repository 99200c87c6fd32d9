import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ratewise.llm import manifest
from ratewise.llm.manifest import merkle_manifest
from tests.llm.rows import documents

FIELDS = ["doc_id", "source", "lang", "text"]


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def slow_leaf(values) -> str:
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def slow_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a tree and, for each node, its siblings level by level."""
    paths, spot = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for node, at in enumerate(spot):
            start = at // 8 * 8
            paths[node].append(("".join(nodes[start:at]), "".join(nodes[at + 1:start + 8])))
        nodes = [h("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        spot = [at // 8 for at in spot]
    return nodes[0], paths


def slow_manifest(rows, received):
    """Sorted output rows; ``received`` changes a text as the delivered copy has it."""
    parts = {}
    for doc_id, text, lang, source in rows:
        leaf = slow_leaf((doc_id, source, lang, text))
        copy = slow_leaf((doc_id, source, lang, received(text)))
        parts.setdefault((lang is not None, lang or ""), []).append((doc_id, leaf, copy))
    trees = [(sorted(leaves), *slow_tree([x[1] for x in sorted(leaves)]))
             for _, leaves in sorted(parts.items())]
    root, tops = slow_tree([tree[1] for tree in trees])
    out = []
    for (leaves, subroot, paths), top in zip(trees, tops):
        for (doc_id, leaf, copy), path in zip(leaves, paths):
            node = copy
            for left, right in path + top:
                node = h(left + node + right)
            proof = h("".join(a + b for a, b in path + top))
            out.append((doc_id, leaf, subroot, root, proof, node, node == root))
    return sorted(out)


@pytest.mark.parametrize("levels", [1, 2])
def test_matches_a_tree_built_in_memory(spark, monkeypatch, levels):
    # Small superblocks, so that these few rows need several passes.
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 8 ** levels)
    rng = random.Random(4)
    rows = [(i, f"Text {i}", rng.choice(["en"] * 9 + ["é", None]), rng.choice(["a", None])) for i in range(700)]
    rows += [(701, None, "fr", "a"), (702, "ß \n", "es", ""), (703, "", "es", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = merkle_manifest(df.withColumn("copy", F.lower("text")), FIELDS, received={"text": "copy"})
    want = slow_manifest(rows, lambda t: None if t is None else t.lower())
    assert sorted(tuple(r) for r in got.drop("lang").collect()) == want
    assert {r[-1] for r in want} == {True, False}


def test_odd_rows_and_an_unchanged_copy(spark):
    docs = documents(spark)
    got = merkle_manifest(docs, docs.columns).collect()
    assert len(got) == docs.count() and all(r["verified"] for r in got)
    assert len({r["root"] for r in got}) == 1
    assert merkle_manifest(docs.limit(0), docs.columns).count() == 0


def test_a_single_leaf_is_the_root(spark):
    row = merkle_manifest(spark.createDataFrame([(1, None)], "doc_id long, lang string"), ["doc_id"]).first()
    assert row["leaf"] == row["subroot"] == row["root"] == slow_leaf([1]) and row["proof_sha256"] == h("")
