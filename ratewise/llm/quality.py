"""Text quality by weak supervision: simple rules vote, and a label model weighs the votes.

Each rule votes good, bad or abstains. Expectation-maximisation over the counts of all vote
patterns estimates how often each rule votes what on good and on bad documents, without any labels;
a document's quality is the posterior probability that it is good given all its votes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.text_batches import add_text_fields

_SPACES = b" \t\n\v\f\r"
_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123))
# Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
FUNCTION_WORDS = frozenset(
    "the of and to in is that it for was on are with as be by at this from have or an not der die "
    "das und den von ist des ein eine nicht auf le la les de et du que est une dans pour pas sur "
    "el los las y en del se por con una il di e che per non o os do da em um het een van dat op te "
    "a i un no si al su lo".encode().split())

METRICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "n_letters long, n_capitals long, n_function_words long, n_exclamations long")

# Rule: condition for a vote of good, condition for a vote of bad; otherwise it abstains.
RULES = {
    "length": ("n_words >= 50", "n_words < 20"),
    "word_length": ("word_chars between 3 * n_words and 9 * n_words",
                    "word_chars < 2 * n_words or word_chars > 12 * n_words"),
    "symbols": ("50 * n_symbols <= n_words", "5 * n_symbols > n_words"),
    "repeated_words": ("20 * n_repeat_words <= n_words", "5 * n_repeat_words > n_words"),
    "repeated_lines": ("n_dup_lines = 0", "n_dup_lines >= 3"),
    "capitals": ("5 * n_capitals <= n_letters", "2 * n_capitals > n_letters"),
    "function_words": ("20 * n_function_words >= n_words", "100 * n_function_words < n_words"),
    "exclamations": ("50 * n_exclamations <= n_words", "5 * n_exclamations > n_words"),
}


def repeated_window_words(words: list[bytes], window: int = 8) -> int:
    """Number of words inside ``window``-word runs that occur twice or more, first one included.

    Runs get exact ids by doubling: a run of 2n words is a pair of runs of n words.
    ``window`` is a power of two.
    """
    if len(words) <= window:
        return 0
    ids: dict[bytes, int] = {}
    runs = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    length = 1
    while length < window:
        pairs = runs[:-length] * (int(runs.max()) + 1) + runs[length:]
        length *= 2
        if length == window:
            break
        runs = np.unique(pairs, return_inverse=True)[1]
    order = np.argsort(pairs, kind="stable")
    same = pairs[order[1:]] == pairs[order[:-1]]
    if not same.any():
        return 0
    starts = np.unique(np.r_[order[1:][same], order[:-1][same]])
    inside = np.zeros(len(words) + 1, np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + window, -1)
    return int((np.cumsum(inside)[:-1] > 0).sum())


def text_metrics(text: bytes) -> tuple[int, ...]:
    """The measures named in ``METRICS`` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, _SPACES + _CONTINUATION)),
            len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)),
            repeated_window_words(words), len(text) - len(text.translate(None, _LETTERS)),
            len(text) - len(text.translate(None, _CAPITALS)),
            sum(map(FUNCTION_WORDS.__contains__, text.lower().split())), text.count(b"!"))


def quality_metrics(docs: DataFrame, text: str = "text",
                    keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the measures in ``METRICS``; null text has no words."""
    names = [field.split()[0] for field in METRICS.split(", ")]

    def measure(texts: list[bytes]) -> dict[str, list]:
        return dict(zip(names, map(list, zip(*map(text_metrics, texts))))) if texts else {
            n: [] for n in names}

    return add_text_fields(docs, text, METRICS, lambda: measure, keep)


def votes() -> dict[str, Column]:
    """Each rule's vote: 2 good, 1 abstains, 0 bad."""
    return {name: F.when(F.expr(bad), 0).when(F.expr(good), 2).otherwise(1)
            for name, (good, bad) in RULES.items()}


@dataclass
class LabelModel:
    """Log odds of being good: at first, and for each rule and vote (bad, abstains, good)."""
    start: float
    weights: dict[str, list[float]]

    def probability(self) -> Column:
        odds = F.lit(self.start)
        for name, vote in votes().items():
            wheel = F.array(*[F.lit(w) for w in self.weights[name]])
            odds = odds + F.get(wheel, vote)
        return 1 / (1 + F.exp(-odds))


def fit_label_model(metrics: DataFrame, rounds: int = 200) -> LabelModel:
    """Estimates the rules' reliability from the votes on all documents.

    The counts of vote patterns, at most 3 to the number of rules, hold all the model needs. It
    starts from the belief that a vote of bad is usually right. An empty table gives a model that
    follows this belief.
    """
    named = votes()
    rows = (metrics.select(*[v.alias(n) for n, v in named.items()]).groupBy(*named)
            .agg(F.count(F.lit(1)).alias("_n")).collect())
    patterns = np.array([[r[n] for n in named] for r in rows], np.int64).reshape(-1, len(named))
    n = np.array([r["_n"] for r in rows], float)
    hot = np.eye(3)[patterns]
    # Pseudo-counts, as shares of the documents: each class is known by votes seen a few times.
    belief = {"good": np.array([0.002, 0.098, 0.9]), "bad": np.array([0.3, 0.2, 0.5])}
    weight = 0.01 * n.sum() + 1
    good = np.where((patterns == 0).any(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        table = {}
        for name, share in (("good", good), ("bad", 1 - good)):
            seen = np.einsum("p,prv->rv", n * share, hot) + weight * belief[name]
            table[name] = np.log(seen / seen.sum(axis=1, keepdims=True))
        total = (n * good).sum() + weight * 0.8, (n * (1 - good)).sum() + weight * 0.2
        start, weights = math.log(total[0] / total[1]), table["good"] - table["bad"]
        now = 1 / (1 + np.exp(-np.clip(start + np.einsum("prv,rv->p", hot, weights), -500, 500)))
        if len(n) == 0 or np.abs(now - good).max() < 1e-9:
            break
        good = now
    return LabelModel(float(start), {name: w.tolist() for name, w in zip(named, weights)})


def keep_good_documents(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """The documents that are good with a probability of at least ``least``, columns unchanged.

    The votes are taken twice, once to fit the model and once to filter, so texts are never
    shuffled. Null and empty texts are rejected.
    """
    model = fit_label_model(quality_metrics(docs, text, keep=[]))
    return (quality_metrics(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns])
                                        .alias("_doc"), F.col(text).alias("_text")),
                            "_text", keep=["_doc"])
            .where((F.col("n_words") > 0) & (model.probability() >= least)).select("_doc.*"))
