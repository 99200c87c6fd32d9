"""Phrases whose words occur together far more often than their parts do on their own.

Counting follows a weighted de Bruijn graph. Every word starts one run of up to ``longest`` words, cut
where its piece of text ends. Full runs are the edges between the overlapping shorter runs they begin
and end with, and only they are gathered from the texts. A shorter run occurs as often as edges leave
it, plus the times that a piece ends right after it; folding the counts one word at a time therefore
gives all shorter counts, down to single words and the total. A node whose flow goes mostly through one
edge does not branch there: it is merged into that edge, so the longer phrase stands for its parts.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.ranking import top_k_per_group

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters that end a piece of text: punctuation and line breaks.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
# Groups that a part's ranking is first made in, so that no task gets a whole part.
SALTS = 64


def runs(text: bytes, longest: int) -> Iterator[bytes]:
    """For every word of a text the words from it on, ``longest`` at most, within its piece."""
    for piece in text.lower().translate(bytes.maketrans(PIECE_ENDS, b"\n" * len(PIECE_ENDS))).split(b"\n"):
        words = piece.split()
        yield from map(b" ".join, zip(*[words[i:] for i in range(longest)]))
        for start in range(max(0, len(words) - longest + 1), len(words)):
            yield b" ".join(words[start:])


def _bucket(run: bytes, buckets: int) -> int:
    """The bucket of all runs that begin with the same two words."""
    words = run.split(b" ", 2)
    return crc32(words[1], crc32(words[0])) % buckets if len(words) > 1 else crc32(run) % buckets


def gather_runs(docs: DataFrame, longest: int, buckets: int, text: str, part: str, unnamed: str,
                held: int = 400_000) -> DataFrame:
    """``(part, bucket, runs, times)``: runs of words, one a line, and how often each occurs.

    A task holds at most about ``held`` different runs, plus those of one text, and sends what it has
    for a bucket as one row.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter[bytes]] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for name, counted in found.items():
                lines, times = defaultdict(list), defaultdict(list)
                for run, n in counted.items():
                    bucket = _bucket(run, buckets)
                    lines[bucket].append(run)
                    times[bucket].append(n)
                yield pa.record_batch({
                    "part": pa.array([name] * len(lines), pa.string()), "bucket": pa.array(list(lines), pa.int32()),
                    "runs": pa.array([b"\n".join(x) for x in lines.values()], pa.binary()).cast(pa.string()),
                    "times": pa.array(list(times.values()), pa.list_(pa.int32()))})
            found.clear()

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                found[name].update(runs(value.as_buffer().to_pybytes(), longest))
                if sum(map(len, found.values())) > held:
                    yield from flush()
        yield from flush()

    texts = docs.select(F.coalesce(F.col(f"`{part}`").cast("string"), F.lit(unnamed)).alias("part"),
                        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(count, "part string, bucket int, runs string, times array<int>")


def _summed(phrase: pa.Array, n: pa.Array) -> tuple[pa.Array, pa.Array]:
    sums = pa.table({"phrase": phrase, "n": n}).group_by("phrase", use_threads=False).aggregate([("n", "sum")])
    return sums["phrase"].combine_chunks(), sums["n_sum"].combine_chunks()


def _flow(longest: int, least: int) -> Callable[[pa.Table], pa.Table]:
    """Counts of a bucket's phrases; those of two words and more are complete there."""

    def fold(rows: pa.Table) -> pa.Table:
        phrase, n = _summed(pc.split_pattern(rows["runs"].combine_chunks(), "\n").flatten(),
                            rows["times"].combine_chunks().flatten().cast(pa.int64()))
        out = []
        for size in range(longest, 0, -1):
            whole = pc.equal(pc.count_substring(phrase, " "), size - 1)
            full, times = phrase.filter(whole), n.filter(whole)
            frequent = pc.greater_equal(times, least if size > 1 else 1)
            out.append(pa.table({"size": pa.array([size] * frequent.true_count, pa.int32()),
                                 "phrase": full.filter(frequent), "n": times.filter(frequent)}))
            if size > 1:
                # Edges flow into the run one word shorter, where they meet runs that ended a piece.
                begin = pc.split_pattern(full, " ", max_splits=1, reverse=True).flatten()
                begin = begin.take(pa.array(range(0, len(begin), 2), pa.int64()))
                ended = pc.invert(whole)
                phrase, n = _summed(pa.concat_arrays([phrase.filter(ended), begin]),
                                    pa.concat_arrays([n.filter(ended), times]))
        table = pa.concat_tables(out)
        return table.add_column(0, "part", pa.array([rows["part"][0].as_py()] * table.num_rows, pa.string()))

    return fold


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, text: str = "text", part: str = "lang",
                  unnamed: str = "und", bucket_bytes: int = 1 << 24) -> DataFrame:
    """``(part, size, phrase, n)`` for all phrases of up to ``longest`` words that occur ``least`` times.

    The empty phrase, of size 0, holds the number of all words of a part. Runs that begin with the same
    two words meet in one bucket, for about ``bucket_bytes`` of text each; only single words are summed
    up over buckets.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`").cast("string")))).first()[0] or 0
    gathered = gather_runs(docs, longest, 1 + size // bucket_bytes, text, part, unnamed)
    flows = gathered.groupBy("part", "bucket").applyInArrow(
        _flow(longest, least), "part string, size int, phrase string, n long")
    counts = flows.groupBy("part", "size", "phrase").agg(F.sum("n").alias("n")).checkpoint()
    words = counts.where(F.col("size") == 1).groupBy("part").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least).unionByName(
        words.select("part", F.lit(0).alias("size"), F.lit("").alias("phrase"), "n"))


def merge_into_longer(phrases: DataFrame, share: int = 50) -> DataFrame:
    """Phrases without those that a phrase one word longer holds in ``share`` percent of all cases.

    A phrase that is still longer occurs no more often, so it need not be looked at.
    """
    around = phrases.select("part", F.col("n").alias("_around"), F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"),
        F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    most = around.groupBy("part", "phrase").agg(F.max("_around").alias("_around"))
    return (phrases.join(most, ["part", "phrase"], "left")
            .where(F.col("_around").isNull() | (100 * F.col("_around") < share * F.col("n")))
            .drop("_around"))


def collocations(docs: DataFrame, top: int = 2000, longest: int = 3, least: int = 10, share: int = 50,
                 text: str = "text", part: str = "lang", unnamed: str = "und") -> DataFrame:
    """The ``top`` phrases of each part: ``(part, rank, phrase, a, l, r, n, score)``.

    A phrase with count a, cut into two parts with counts l and r, scores a * a / (l * r) in millionths,
    rounded down; its lowest-scoring cut counts (the first, on a tie). Ties between phrases go to the
    greater a, then to the smaller phrase. n is the number of words in the part.

    Null texts have no words, null parts are named ``unnamed``; repeated rows count each time. Products
    are exact up to 38 digits. No rows give no rows. Other columns are not read.
    """
    counts = phrase_counts(docs, longest, least, text, part, unnamed).checkpoint()
    phrases = merge_into_longer(counts.where(F.col("size") >= 2), share)
    cuts = (phrases.withColumnRenamed("n", "a")
            .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("_begin", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("_end", F.expr("substring_index(phrase, ' ', cut - size)")))
    shorter = counts.where((F.col("size") >= 1) & (F.col("size") < longest))
    for piece, count in (("_begin", "l"), ("_end", "r")):
        cuts = cuts.join(shorter.select("part", F.col("phrase").alias(piece), F.col("n").alias(count)),
                         ["part", piece])
    exact = {c: f"cast({c} as decimal(15, 0))" for c in "alr"}
    score = F.expr(f"({exact['a']} * {exact['a']} * 1000000) div ({exact['l']} * {exact['r']})")
    scored = (cuts.groupBy("part", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r"))
                                                      .alias("_low"))
              .select("part", "phrase", "a", "_low.l", "_low.r", "_low.score",
                      F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).alias("_salt")))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    best = top_k_per_group(top_k_per_group(scored, top, ["part", "_salt"], order), top, "part", order)
    words = counts.where(F.col("size") == 0).select("part", "n")
    return best.join(words, "part").select(F.col("part").alias(part), F.col("rank").cast("long"), "phrase",
                                           "a", "l", "r", "n", "score")
