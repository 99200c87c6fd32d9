import random

import numpy as np
import xxhash

from ratewise.llm import near_duplicates as nd
from tests.llm.rows import documents, prose


def slow_fingerprint(text: str, shingle: int) -> int:
    words = text.encode().lower().split()
    runs = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance:
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_fingerprints_do_not_depend_on_the_block_size(monkeypatch):
    text = prose(5, 700)
    monkeypatch.setattr(nd, "SHINGLE_BLOCK", 64)
    for t in (text, "one two", ""):
        assert nd.fingerprint(t.encode(), 4) % (1 << 64) == slow_fingerprint(t, 4)


def test_close_fingerprints_share_a_variant():
    rng = random.Random(3)
    masks = nd.segment_variant_masks(4)
    assert len(masks) == 64
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 4):
            b ^= 1 << bit
        assert any((a ^ b) & (m % (1 << 64)) == 0 for m in masks)


def test_groups_match_all_pairs(spark):
    rows = [(i, prose(i // 6, 90).replace("river", f"river{i % 6}", i % 4), None, None, 0, "", "", "")
            for i in range(60)]
    prints = {r[0]: slow_fingerprint(r[1], 4) for r in rows}
    want = slow_groups(prints, 4)
    assert len(set(want.values())) < len(rows)
    got = nd.near_duplicate_groups(documents(spark, rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want


def test_large_buckets_are_split_without_losing_links(spark):
    centre = 0x0123456789ABCDEF
    values = [centre] + [centre ^ (1 << a) ^ (1 << b) for a in range(0, 40, 3) for b in range(41, 60, 5)]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    from ratewise.llm.components import connected_components
    nodes = connected_components(nd.near_links(prints, 4, block=8)).collect()
    assert {r["node"] for r in nodes} == set(values)
    assert {r["component"] for r in nodes} == {min(values)}


def test_bucket_links_are_fewer_than_its_members():
    links = nd.links_of_bucket(np.arange(16, dtype=np.int64), 4)
    assert len(links) == 15


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    kept = nd.drop_near_duplicates(docs).collect()
    # Null, empty and blank texts share fingerprint 0; ids 5 and 6 are copies, and rows repeat.
    ids = sorted(r["doc_id"] for r in kept)
    assert ids[0] == 0 and 1 not in ids and 2 not in ids and ids.count(5) == 1 and 6 not in ids
    assert 7 in ids and len(ids) == len(set(ids)) and kept[0].asDict().keys() == set(docs.columns)
    assert nd.drop_near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_share_only_their_id_are_kept_apart(spark):
    rows = [(1, prose(1, 50), None, None, 0, "", "", ""), (1, prose(2, 50), None, None, 0, "", "", ""),
            (None, prose(3, 50), None, None, 0, "", "", "")]
    assert nd.drop_near_duplicates(documents(spark, rows)).count() == 3
