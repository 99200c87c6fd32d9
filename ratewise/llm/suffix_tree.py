"""Score texts by a probabilistic suffix tree: a language model with contexts of varying length.

The symbols are the bytes of a text in lower case with single spaces, closed by an end symbol. All
runs of ``depth + 1`` symbols of the training texts are counted by Spark, partitioned by the last symbols
of their context, so that each partition can test its contexts and all their ends. A context of up to ``depth``
symbols enters the tree if its next-symbol distribution diverges from that of the context one symbol
shorter. A symbol's probability comes from the longest context of the tree that ends right before it.

The tree grows with the training texts. Its common contexts are an automaton that every task holds;
its rare ones stay a table, which is joined with the runs that need them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.text_batches import add_text_fields

END = 10
# Texts are counted and scored in pieces of about so many symbols.
PIECE = 1 << 19
LANE = 256
# Contexts of up to so many symbols are few; every task holds them.
SHORT = 2


def symbols(text: bytes) -> bytes:
    """Words (A-Z lower-cased) with single spaces, and the end symbol."""
    return b" ".join(text.lower().replace(b"\0", b"\1").split()) + b"\n"


def run_counts(text: bytes, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of ``depth`` symbols and the next one, packed into numbers, with their counts."""
    padded = np.frombuffer(b"\0" * (depth - 1) + b"\n" + text, np.uint8)
    for start in range(0, len(text), PIECE):
        n = min(PIECE, len(text) - start)
        codes = np.zeros(n, np.int64)
        for i in range(depth + 1):
            codes = (codes << 8) | padded[start + i:start + i + n]
        yield np.unique(codes, return_counts=True)


def count_runs(docs: DataFrame, text: str, depth: int) -> DataFrame:
    """``(end, run, n)``: how often each run of ``depth`` symbols and the next one occurs.

    Symbols are packed into one number and are never 0, so the runs that open a text are shorter. All
    runs whose context has the same last three symbols, ``end``, lie in one partition.
    """
    def count(batches):
        codes, counts, size = [], [], 0
        for batch in batches:
            for value in batch["_text"]:
                for c, n in run_counts(symbols(bytes(value)), depth):
                    codes.append(c)
                    counts.append(n)
                    size += len(c)
                if size > 4 * PIECE:
                    codes, counts = map(list, zip(merged(codes, counts)))
                    size = len(codes[0])
                    if size > 2 * PIECE:
                        yield pd.DataFrame({"run": codes[0], "n": counts[0]})
                        codes, counts, size = [], [], 0
        if codes:
            yield pd.DataFrame(dict(zip(("run", "n"), merged(codes, counts))))

    texts = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("_text"))
    return (texts.mapInPandas(count, "run long, n long")
            .withColumn("end", _last(F.shiftrightunsigned("run", 8), SHORT + 1)).repartition("end")
            .groupBy("end", "run").agg(F.sum("n").alias("n")))


def merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    values, at = np.unique(np.concatenate(codes), return_inverse=True)
    return values, np.bincount(at, np.concatenate(counts), len(values)).astype(np.int64)


@dataclass
class Level:
    """All contexts of one length: their runs with chances, and how much each context tells.

    ``runs`` is sorted. ``first`` is where each context's runs begin; ``all`` its occurrences, and
    ``gain`` the bits that it saves over the context one symbol shorter.
    """
    runs: np.ndarray
    n: np.ndarray
    p: np.ndarray
    first: np.ndarray
    contexts: np.ndarray
    all: np.ndarray
    gain: np.ndarray


def judge_level(runs: np.ndarray, n: np.ndarray, size: int, shorter: tuple[np.ndarray, np.ndarray],
               prior: float, least_count: int) -> Level:
    """The contexts of ``size`` symbols among longer ``runs``; ``shorter`` has the level below.

    Contexts that occur less than ``least_count`` times are left out.
    """
    whole = runs >= 1 << 8 * size
    runs, n = merged([runs[whole] & ((1 << 8 * (size + 1)) - 1)], [n[whole]])
    contexts, first, length = np.unique(runs >> 8, return_index=True, return_counts=True)
    total = np.add.reduceat(n, first) if len(n) else n
    often = total >= least_count
    stay = np.repeat(often, length)
    runs, n, total, length, contexts = runs[stay], n[stay], total[often], length[often], contexts[often]
    first = np.cumsum(length) - length
    everywhere = np.repeat(total, length)
    q = shorter[1][np.searchsorted(shorter[0], runs & ((1 << 8 * size) - 1))]
    gain = np.add.reduceat(n * np.log2(n / everywhere / q), first) if len(n) else q
    return Level(runs, n, (n + prior * q) / (everywhere + prior), first, contexts, total, gain)


def with_ends(levels: dict[int, Level], least_gain: float, named: np.ndarray | None = None
              ) -> dict[int, np.ndarray]:
    """For each length the contexts that tell enough, and the ends of longer ones that do."""
    kept, longer = {}, np.zeros(0, np.int64) if named is None else named
    for size in sorted(levels, reverse=True):
        level = levels[size]
        kept[size] = np.union1d(level.contexts[level.gain >= least_gain], longer & ((1 << 8 * size) - 1))
        longer = kept[size]
    return kept


@dataclass
class SuffixTree:
    """The tree's common contexts as an automaton, and its rare ones as a table.

    ``log_p`` and ``following`` hold log10 probability and next state by state and symbol class.
    ``lengths`` is the length of each state's context, and ``longer`` tells which symbol classes
    before that context make it a rare context. ``rare`` has a row for each rare context.
    """
    depth: int
    classes: np.ndarray
    log_p: np.ndarray
    following: np.ndarray
    lengths: np.ndarray
    longer: np.ndarray
    prior: float = 4.0
    rare: DataFrame | None = None

    def score(self, texts: list[bytes]) -> np.ndarray:
        """log10 probability of each text by the common contexts alone."""
        return self.read(texts, False)[0]

    def read(self, texts: list[bytes], apart: bool = True) -> tuple[np.ndarray, list[dict]]:
        """log10 probability of each text, without the runs that need a rare context, and these runs.

        Texts are cut into lanes that advance together. A state depends on the last ``depth``
        symbols only, so a lane that starts so many symbols early arrives in the right state.
        """
        width = self.log_p.shape[1]
        log_p, following = self.log_p.ravel(), self.following.ravel()
        start = self.classes[np.frombuffer(b"\0" * (self.depth - 1) + b"\n", np.uint8)]
        apart = apart and bool(self.longer.any())
        some = self.longer.any(axis=1)
        out = np.zeros(len(texts))
        runs: list[dict] = [{} for _ in texts]
        parts, owner, fill = [], [], 0
        for i, text in enumerate(texts):
            coded = np.r_[start, self.classes[np.frombuffer(symbols(text), np.uint8)]]
            n = len(coded) - self.depth
            lanes = -(-n // LANE)
            padded = np.zeros(lanes * LANE + self.depth, self.classes.dtype)
            padded[:len(coded)] = coded
            parts.append(np.lib.stride_tricks.sliding_window_view(padded, LANE + self.depth)[::LANE])
            owner += [i] * lanes
            fill += lanes
            if fill * LANE >= PIECE or i == len(texts) - 1:
                steps = np.ascontiguousarray(np.concatenate(parts).T)
                state, total = np.zeros(fill, np.int32), np.zeros(fill)
                before = np.zeros(steps.shape if apart else (0, 0), np.int32)
                for t, symbol in enumerate(steps):
                    if apart:
                        before[t] = state
                    at = state * width + symbol
                    if t >= self.depth:
                        total += log_p[at]
                    state = following[at]
                np.add.at(out, owner, total)
                if apart:
                    self._set_apart(steps, before, some, np.array(owner), out, runs)
                parts, owner, fill = [], [], 0
        return out, runs

    def _set_apart(self, steps: np.ndarray, before: np.ndarray, some: np.ndarray, owner: np.ndarray,
                   out: np.ndarray, runs: list[dict]) -> None:
        """Moves the runs that need a rare context from ``out`` to ``runs``."""
        t, lane = np.nonzero(some[before[self.depth:]] & (steps[self.depth:] > 0))
        t += self.depth
        state = before[t, lane]
        need = self.longer[state, steps[t - self.lengths[state] - 1, lane]]
        t, lane, state = t[need], lane[need], state[need]
        log_p = self.log_p[state, steps[t, lane]].astype(float)
        text = owner[lane]
        np.subtract.at(out, text, log_p)
        # Symbols never seen become 0, which no context of the table holds.
        byte = np.zeros(self.log_p.shape[1], np.int64)
        known = np.flatnonzero(self.classes > 1)
        byte[self.classes[known]] = known
        run = np.zeros(len(t), np.int64)
        for back in range(self.depth, -1, -1):
            run = (run << 8) | byte[steps[t - back, lane]]
        order = np.lexsort((run, text))
        text, run, log_p = text[order], run[order], log_p[order]
        new = np.flatnonzero(np.r_[len(run) > 0, (text[1:] != text[:-1]) | (run[1:] != run[:-1])])
        times = np.diff(np.r_[new, len(run)])
        owners, first = np.unique(text[new], return_index=True)
        for i, start, stop in zip(owners, first, [*first[1:], len(new)]):
            part = new[start:stop]
            runs[i] = {"run": run[part], "log_p": log_p[part].astype(np.float32),
                       "times": times[start:stop].astype(np.int32)}


def _last(packed: Column, size: int) -> Column:
    """The last ``size`` symbols of a packed run or context."""
    return packed.bitwiseAND(F.lit((1 << 8 * size) - 1))


LONG_CONTEXTS = "context long, length int, all long, symbols array<int>, times array<long>"


def long_contexts(counts: DataFrame, depth: int, shorter: tuple[np.ndarray, np.ndarray], prior: float,
                  least_gain: float, least_count: int) -> DataFrame:
    """The tree's contexts of more than ``SHORT`` symbols, with counts of the symbols after them.

    A context and all its ends of more than ``SHORT`` symbols lie next to each other in one partition, so
    they are tested together, about ``PIECE`` runs at a time. Ends of ``SHORT`` symbols that enter the
    tree with a longer context are returned as rows without symbols.
    """
    shared = counts.sparkSession.sparkContext.broadcast(shorter)

    def pieces(batches):
        runs = n = np.zeros(0, np.int64)
        for batch in batches:
            runs, n = np.r_[runs, batch.column(0).to_numpy()], np.r_[n, batch.column(1).to_numpy()]
            if len(runs) > PIECE:
                ends = runs >> 8 & ((1 << 8 * (SHORT + 1)) - 1)
                cut = int(np.argmax(ends == ends[-1]))
                if cut:
                    yield runs[:cut], n[:cut]
                    runs, n = runs[cut:], n[cut:]
        if len(runs):
            yield runs, n

    def test(batches):
        for runs, n in pieces(batches):
            yield from test_piece(runs, n)

    def test_piece(runs, n):
        below, levels = shared.value, {}
        for size in range(SHORT + 1, depth + 1):
            levels[size] = judge_level(runs, n, size, below, prior, least_count)
            below = levels[size].runs, levels[size].p
        for size, kept in with_ends(levels, least_gain).items():
            level = levels[size]
            at = np.searchsorted(level.contexts, kept)
            ends = np.r_[level.first, len(level.runs)]
            parts = [slice(ends[i], ends[i + 1]) for i in at]
            yield pa.RecordBatch.from_pydict({
                "context": kept, "length": np.full(len(kept), size, np.int32), "all": level.all[at],
                "symbols": pa.array([(level.runs[x] & 255).astype(np.int32) for x in parts], pa.list_(pa.int32())),
                "times": pa.array([level.n[x] for x in parts], pa.list_(pa.int64()))})
            if size == SHORT + 1:
                short = np.unique(kept & ((1 << 8 * SHORT) - 1))
                yield pa.RecordBatch.from_pydict({
                    "context": short, "length": np.full(len(short), SHORT, np.int32), "all": pa.nulls(len(short), pa.int64()),
                    "symbols": pa.nulls(len(short), pa.list_(pa.int32())),
                    "times": pa.nulls(len(short), pa.list_(pa.int64()))})

    return counts.select("run", "n").mapInArrow(test, LONG_CONTEXTS)


def fit_suffix_tree(training: DataFrame, text: str = "text", depth: int = 5, held: int = 150_000,
                    least_gain: float = 20.0, prior: float = 4.0, least_count: int = 10) -> SuffixTree:
    """Fits the tree on all texts of ``training``.

    A context must occur ``least_count`` times and save ``least_gain`` bits on the training texts
    over the context one symbol shorter (its count times the divergence); the ends of such a context
    enter with it. Distributions are smoothed by ``prior`` symbols drawn from the shorter context, the
    shortest by even chances. Every task holds the ``held`` most frequent contexts (a few hundred bytes
    each) besides those of up to ``SHORT`` symbols; further ones are looked up by a join. That does not
    change any probability. Null texts count as empty, which is an end symbol alone.
    """
    counts = count_runs(training, text, depth).sortWithinPartitions("end").checkpoint()
    # At most 256^3 rows: contexts of up to SHORT symbols and the next one.
    brief = (counts.groupBy(_last(F.col("run"), SHORT + 1).alias("run")).agg(F.sum("n").alias("n"))
             .toPandas().sort_values("run"))
    runs, n = brief["run"].to_numpy(np.int64), brief["n"].to_numpy(np.int64)
    symbol, times = merged([runs & 255], [n])
    total, seen = int(times.sum()), len(np.union1d(symbol, [END]))
    below, levels = (symbol, (times + prior / (seen + 1)) / (total + prior)), {}
    for size in range(1, min(SHORT, depth) + 1):
        levels[size] = judge_level(runs, n, size, below, prior, least_count)
        below = levels[size].runs, levels[size].p
    found = long_contexts(counts, depth, below, prior, least_gain, least_count).checkpoint()
    named = found.where(F.col("symbols").isNull()).select("context").distinct().toPandas()["context"]
    table = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64), symbol, times)]
    for size, kept in sorted(with_ends(levels, least_gain, named.to_numpy(np.int64)).items()):
        level = levels[size]
        inside = np.isin(level.runs >> 8, kept)
        contexts, first = np.unique(level.runs[inside] >> 8, return_index=True)
        table.append((size, contexts, first, level.runs[inside] & 255, level.n[inside]))
    tree = found.where(F.col("symbols").isNotNull())
    beyond = tree.select("all").orderBy(F.col("all").desc()).offset(held).first()
    is_common = F.col("all") > (beyond["all"] if beyond else 0)
    common = tree.where(is_common)
    rare = tree.where(~is_common).select(
        "context", "length", "all", F.map_from_arrays("symbols", "times").alias("next"))
    for size in range(SHORT + 1, depth + 1):
        rows = common.where(F.col("length") == size).select("context", "symbols", "times").toArrow().sort_by("context")
        parts = rows["symbols"].combine_chunks(), rows["times"].combine_chunks()
        table.append((size, rows["context"].to_numpy(), parts[0].offsets.to_numpy()[:-1] - parts[0].offsets[0].as_py(),
                      *[p.flatten().to_numpy() for p in parts]))
    # Rare contexts that are one symbol longer than one every task holds.
    context = F.col("context")
    end = F.coalesce(*[F.when(F.col("length") == i, _last(context, i - 1)) for i in range(1, depth + 1)])
    outermost = rare.where(F.col("length") == SHORT + 1).unionByName(
        rare.withColumn("_end", end).join(common.select(context.alias("_end")), "_end", "left_semi").drop("_end"))
    longer = outermost.select((F.col("length") - 1).alias("length"), context.alias("whole")).toPandas()
    model = build_tree(table, longer, depth, prior)
    model.rare = rare if len(longer) else None
    return model


def build_tree(table: list[tuple], longer: pd.DataFrame, depth: int, prior: float) -> SuffixTree:
    """The automaton of the common contexts.

    ``table`` has an entry for each length, shortest first: the length, its contexts, where the symbols
    of each begin, these symbols and their counts. ``longer`` has the rare contexts (``whole``) that end
    in a common one and are one symbol longer.
    """
    seen = np.union1d(table[0][3], [END]).astype(np.int64)
    # Class 0 is padding, which costs nothing; class 1 stands for every symbol never seen.
    classes = np.ones(256, np.uint8 if len(seen) < 254 else np.uint16)
    classes[0] = 0
    classes[seen] = np.arange(2, len(seen) + 2)
    width = len(seen) + 2
    even = np.full(width, 1 / (width - 1))
    even[0] = 0.0
    chances: dict[bytes, np.ndarray] = {}
    for size, contexts, first, symbol, n in table:
        for context, start, stop in zip(contexts.tolist(), first.tolist(), [*first[1:].tolist(), len(symbol)]):
            name = context.to_bytes(size, "big")
            own = np.zeros(width)
            own[classes[symbol[start:stop]]] = n[start:stop]
            smooth = (own + prior * (chances[name[1:]] if name else even)) / (own.sum() + prior)
            chances[name] = smooth.astype(np.float32)
    # Every beginning of a context is a state too, so that each symbol leads from state to state.
    states = sorted({c[:i] for c in chances for i in range(len(c) + 1)}, key=lambda c: (len(c), c))
    number = {c: i for i, c in enumerate(states)}
    log_p, following = np.zeros((len(states), width), np.float32), np.zeros((len(states), width), np.int32)
    sizes, more = np.zeros(len(states), np.int64), np.zeros((len(states), width), bool)
    for size, whole in zip(longer["length"].tolist(), longer["whole"].tolist()):
        name = whole.to_bytes(size + 1, "big")
        more[number[name[1:]], classes[name[0]]] = True
    children: dict[bytes, list[bytes]] = {}
    for c in states[1:]:
        children.setdefault(c[:-1], []).append(c)
    for i, c in enumerate(states):
        back = next((number[c[j:]] for j in range(1, len(c) + 1) if c[j:] in number), 0)
        if i:
            following[i] = following[back]
        for child in children.get(c, ()):
            following[i, classes[child[-1]]] = number[child]
        if c in chances:
            log_p[i, 1:], sizes[i] = np.log10(chances[c][1:]), len(c)
        else:
            log_p[i, 1:], sizes[i], more[i] = log_p[back, 1:], sizes[back], more[back]
    following[:, 0] = 0
    return SuffixTree(depth, classes, log_p, following, sizes, more, prior)


def score_common(docs: DataFrame, model: SuffixTree, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``log10_probability`` by common contexts, and ``rare_runs`` for ``add_rare``."""
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.depth, model.classes, model.log_p, model.following, model.lengths, model.longer))

    def make():
        tree = SuffixTree(*shared.value)

        def measure(texts: list[bytes]) -> dict[str, list]:
            scores, runs = tree.read(texts)
            return {"log10_probability": scores.tolist(), "rare_runs": runs}
        return measure
    return add_text_fields(docs, text, "log10_probability double, rare_runs struct<run:"
                           "array<long>,log_p:array<float>,times:array<int>>", make, keep)


def add_rare(scored: DataFrame, model: SuffixTree) -> DataFrame:
    """Adds the probabilities of ``rare_runs`` to ``log10_probability``."""
    if model.rare is None:
        return scored.drop("rare_runs")
    kept = [F.col(f"`{c}`") for c in scored.columns if c not in ("rare_runs", "log10_probability")]
    rows = scored.select(F.struct(*kept).alias("_doc"), "log10_probability", "rare_runs",
                         F.monotonically_increasing_id().alias("_row")).checkpoint()
    runs = rows.select("_row", F.inline(F.arrays_zip(
        *[F.col(f"rare_runs.{c}").alias(c) for c in ("run", "log_p", "times")])))
    n = F.coalesce(F.try_element_at("next", _last(F.col("run"), 1)), F.lit(0))
    # From the common context on, each longer one smooths its counts by the one before.
    chance = F.aggregate(F.array_sort("steps"), F.pow(F.lit(10.0), F.col("log_p").cast("double")), lambda shorter, step: (
        step["n"] + model.prior * shorter) / (step["all"] + model.prior))
    history = F.shiftrightunsigned("run", 8)
    ends = F.array(*[_last(history, i) for i in range(1, model.depth + 1)])
    known = (runs.dropDuplicates(["run"])
             .select("run", "log_p", F.explode(F.array_distinct(ends)).alias("context"))
             .join(model.rare, "context")
             .groupBy("run", "log_p").agg(F.collect_list(F.struct("length", n.alias("n"), "all")).alias("steps"))
             .select("run", F.log10(chance).alias("_log_p")))
    more = (runs.join(known, "run").groupBy("_row").agg(F.sum(F.col("times") * F.col("_log_p")).alias("_more")))
    return rows.join(more, "_row", "left").select("_doc.*", (
        F.col("log10_probability") + F.coalesce("_more", F.lit(0.0))).alias("log10_probability"))


def score_texts(docs: DataFrame, model: SuffixTree, text: str = "text",
                keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``log10_probability``; null counts as the empty text."""
    return add_rare(score_common(docs, model, text, keep), model)
