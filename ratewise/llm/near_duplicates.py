"""Near-duplicate documents by SimHash fingerprints and one-wildcard segment variants.

A fingerprint is cut into ``distance // 2 + 1`` segments. If two fingerprints differ in at most
``distance`` bits, at least one segment differs in at most one bit, so both carry an equal
variant of that segment in which the same single bit is ignored. Every distinct fingerprint is
indexed under all such variants (64 in total), equal variants meet in one shuffle, and the full
bit distance decides. Equal fingerprints are one row from the start, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components
from ratewise.llm.text_batches import add_text_fields
from ratewise.session import checkpoint_root

HASH_SEED = 42
# Shingles hashed and counted at a time: bounds memory for very long texts.
SHINGLE_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, as a signed number.

    A-Z are lower-cased; a text with fewer words than a shingle is one shingle of all its words,
    and a text without words has fingerprint 0. A bit is 1 if more than half the hashes set it.
    """
    words = text.lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle + 1)
    digest, join, ones = xxhash.xxh64_intdigest, b" ".join, np.zeros(64, np.int64)
    for start in range(0, last, SHINGLE_BLOCK):
        stop = min(last, start + SHINGLE_BLOCK)
        shifted = [words[start + i:stop + i] for i in range(min(shingle, len(words)))]
        hashes = np.array([digest(join(s), HASH_SEED) for s in zip(*shifted)], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4,
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a long column ``fingerprint``. Null text counts as empty."""
    return add_text_fields(
        docs, text, "fingerprint long",
        lambda: lambda texts: {"fingerprint": [fingerprint(t, shingle) for t in texts]}, keep)


def segment_variant_masks(distance: int) -> list[int]:
    """Bit masks (signed) of every segment with one of its bits ignored."""
    cuts = [round(i * 64 / (distance // 2 + 1)) for i in range(distance // 2 + 2)]
    masks = []
    for low, high in zip(cuts, cuts[1:]):
        segment = ((1 << high) - 1) ^ ((1 << low) - 1)
        masks += [segment & ~(1 << bit) for bit in range(low, high)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def bit_distance(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def links_of_bucket(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect the same fingerprints as all pairs within ``distance`` do.

    Each fingerprint reached is compared once with those not reached yet, so there are fewer
    links than fingerprints however dense the bucket is.
    """
    links, rest = [], prints
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            one = frontier.pop()
            near = bit_distance(rest, one) <= distance
            if near.any():
                found = rest[near]
                links += [(int(one), int(x)) for x in found]
                frontier += list(found)
                rest = rest[~near]
    return links


def near_links(prints: DataFrame, distance: int = 4, block: int = 2048) -> DataFrame:
    """Links ``(a, b)`` between distinct values of ``fingerprint`` that differ in few bits.

    They join the same groups as all pairs within ``distance`` bits. A bucket of more than
    ``block`` fingerprints is dealt into parts, and each pair of parts is compared by a task of
    its own, so no task holds more than about ``2 * block`` of them at a time.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in segment_variant_masks(distance)])
    variants = (prints.select("fingerprint", F.posexplode(masks).alias("slot", "mask"))
                .select("fingerprint", "slot",
                        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("variant")))
    large = (variants.groupBy("slot", "variant").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > block)
             .select("slot", "variant", F.ceil(F.col("n") / block).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    cells = (variants.join(large, ["slot", "variant"], "left")
             .withColumn("own", F.pmod(F.xxhash64("fingerprint"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("fingerprint", "slot", "variant", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))
    keys = ["slot", "variant", "low", "high"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Compares runs of equal keys in a sorted partition; a run may span batches."""
        held = None
        for frame in frames:
            if frame.empty:
                continue
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            k = frame[keys].to_numpy()
            starts = np.flatnonzero(np.r_[True, (k[1:] != k[:-1]).any(axis=1)])
            held = frame.iloc[starts[-1]:]
            yield links(frame["fingerprint"].to_numpy(), starts)
        if held is not None:
            yield links(held["fingerprint"].to_numpy(), np.array([0, len(held)]))

    def links(values: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
        """Links of the runs between consecutive starts; runs of two are compared all at once."""
        size = np.diff(starts)
        two = starts[:-1][size == 2]
        a, b = values[two], values[two + 1]
        near = bit_distance(a, b) <= distance
        found = [x for s, n in zip(starts[:-1][size > 2], size[size > 2])
                 for x in links_of_bucket(values[s:s + n], distance)]
        more = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": np.r_[a[near], more[:, 0]], "b": np.r_[b[near], more[:, 1]]})

    return (cells.repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(compare, "a long, b long").distinct())


def _grouped(docs: DataFrame, id_col: str, text: str, shingle: int, distance: int) -> DataFrame:
    """``(id, text_key, fingerprint, group, component_id)`` per row of ``docs``."""
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col), F.col(text).alias("_text"),
                       F.xxhash64(text).alias("text_key"))
    marked = fingerprints(rows, "_text", shingle, keep=[id_col, "text_key"]).checkpoint()
    first = marked.groupBy("fingerprint").agg(F.min(id_col).alias("_first")).checkpoint()
    groups = connected_components(near_links(first, distance))
    named = first.join(groups, first["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("group"))
    names = named.groupBy("group").agg(F.min("_first").alias("component_id"))
    by_print = named.join(names, "group").select("fingerprint", "group", "component_id")
    return marked.join(by_print, "fingerprint")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                          shingle: int = 4, distance: int = 4) -> DataFrame:
    """``(id, fingerprint, component_id)``: each document's group, named by its smallest id.

    Documents link when their fingerprints differ in at most ``distance`` bits; a group holds
    everything reachable over links. One row per input row; an empty table gives no rows. Null
    ids never name a group unless it has no others.
    """
    return _grouped(docs, id_col, text, shingle, distance).select(
        id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                         shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    All columns stay as they are. Rows equal in id and text count as copies of each other; rows
    that share an id but not their text are told apart.
    """
    kept = (_grouped(docs, id_col, text, shingle, distance).groupBy("group")
            .agg(F.min(F.struct(F.col(id_col).isNull(), F.col(id_col).alias("id"), "text_key"))
                 .alias("first"))
            .select(F.col("first.id").alias("_kept_id"), F.col("first.text_key").alias("_kept")))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), F.col(id_col).alias("_id"),
                        F.xxhash64(text).alias("_key"))
    return (keyed.join(kept, keyed["_id"].eqNullSafe(kept["_kept_id"]) & (keyed["_key"] == kept["_kept"]),
                       "left_semi").dropDuplicates(["_id", "_key"]).select("_doc.*"))
