"""Find and cut passages of evaluation items in training text, with a suffix automaton.

The automaton holds every run of consecutive words of every item. A document's words are followed
through it one by one, which yields at each word the length of the longest passage of any item that
ends there; a passage of ``window`` words, or a shorter item as a whole, is a leak.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.text_batches import add_text_fields
from ratewise.session import checkpoint_root

# Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
_FOLD = bytes(b if b >= 0x80 or 48 <= b < 58 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32
              for b in range(256))


def leak_words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of items ``(id, words)``."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.steps: list[dict[bytes, int]] = [{}]
        self.back = [-1]
        self.longest = [0]
        ends = [self._insert(words) for _, words in items]
        by_length = sorted(range(1, len(self.steps)), key=self.longest.__getitem__)
        # For each state, the state of its last ``window`` words and its longest whole short item.
        self.last_window, self.short = [0] * len(self.steps), [0] * len(self.steps)
        whole = {end for end, (_, words) in zip(ends, items) if 0 < len(words) < window}
        for s in by_length:
            if self.longest[s] >= window:
                up = self.back[s]
                self.last_window[s] = self.last_window[up] if self.longest[up] >= window else s
            self.short[s] = s if s in whole else self.short[self.back[s]]
        self.owners: dict[int, set[str]] = {}
        for (name, words), end in zip(items, ends):
            if 0 < len(words) < window:
                self.owners.setdefault(end, set()).add(name)
            state = 0
            for i, word in enumerate(words):
                state = self.steps[state][word]
                if i + 1 >= window:
                    self.owners.setdefault(self.last_window[state], set()).add(name)

    def _new(self, length: int, steps: dict[bytes, int], back: int) -> int:
        self.steps.append(steps)
        self.back.append(back)
        self.longest.append(length)
        return len(self.steps) - 1

    def _insert(self, words: list[bytes]) -> int:
        last = 0
        for word in words:
            last = self._extend(last, word)
        return last

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the item's words so far, after one more word."""
        if (known := self.steps[last].get(word)) is not None:
            return self._split(last, known, word)
        new = self._new(self.longest[last] + 1, {}, 0)
        while last != -1 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.back[last]
        if last != -1:
            self.back[new] = self._split(last, self.steps[last][word], word)
        return new

    def _split(self, from_: int, to: int, word: bytes) -> int:
        """The state for exactly ``from_``'s longest run plus ``word``, taken out of ``to``."""
        if self.longest[to] == self.longest[from_] + 1:
            return to
        copy = self._new(self.longest[from_] + 1, dict(self.steps[to]), self.back[to])
        self.back[to] = copy
        while from_ != -1 and self.steps[from_].get(word) == to:
            self.steps[from_][word] = copy
            from_ = self.back[from_]
        return copy

    def leaks(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Merged word spans ``[start, end)`` inside leaked passages, and the ids of their items."""
        steps, back, longest, short = self.steps, self.back, self.longest, self.short
        spans: list[list[int]] = []
        found: set[int] = set()
        state = length = 0
        for i, word in enumerate(words):
            to = steps[state].get(word)
            if to is None:
                if not state:
                    continue
                while state and to is None:
                    state = back[state]
                    to = steps[state].get(word)
                length = longest[state]
                if to is None:
                    continue
            state = to
            length += 1
            start = i + 1
            if length >= self.window:
                found.add(self.last_window[state])
                start = i + 1 - self.window
            whole = short[state]
            if whole and longest[whole] > length:
                whole = short[back[whole]]
            while whole:
                found.add(whole)
                start = min(start, i + 1 - longest[whole])
                whole = short[back[whole]]
            if start <= i:
                while spans and start <= spans[-1][1]:
                    start = min(start, spans.pop()[0])
                spans.append([start, i + 1])
        return spans, set().union(*(self.owners[s] for s in found))


def without_spans(text: bytes, spans: list[list[int]]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    kept, at, todo, start = [], 0, iter(spans), 0
    span = next(todo, None)
    for i, word in enumerate(_WORD.finditer(text)):
        if span is None:
            break
        if i == span[0]:
            start = word.start()
        if i == span[1] - 1:
            kept.append(text[at:start])
            at, span = word.end(), next(todo, None)
    return b"".join(kept) + text[at:]


def _item_blocks(items: DataFrame, id_col: str, text: str,
                 max_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in blocks of about ``max_words`` words; one block is held at a time."""
    block, size = [], 0
    rows = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    for row in rows.toLocalIterator():
        block.append((row["id"], leak_words(bytes(row["text"]))))
        size += len(block[-1][1])
        if size >= max_words:
            yield block
            block, size = [], 0
    yield block


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = 10, keep: list[str] | None = None,
               max_words: int = 200_000) -> DataFrame:
    """``docs`` with ``n_words``, ``leak_spans`` (word offsets, end exclusive) and ``leak_items``.

    Texts and items are compared as lower-case words. Null and empty texts have no words; items
    without words never match, and equal items are all reported. Items go to the tasks in blocks
    of about ``max_words`` words, one pass over the documents each.
    """
    checkpoint_root(docs.sparkSession)
    kept = list(docs.columns if keep is None else keep)
    fields = ("n_words long, leak_spans array<struct<start:long,end:long>>, "
              "leak_items array<string>")
    result = None
    for block in _item_blocks(items, item_id, item_text, max_words):
        def make(block=block):
            automaton = ItemAutomaton(block, window)

            def measure(texts: list[bytes]) -> dict[str, list]:
                words = [leak_words(t) for t in texts]
                found = [automaton.leaks(w) for w in words]
                return {"n_words": [len(w) for w in words],
                        "leak_spans": [[{"start": a, "end": b} for a, b in s] for s, _ in found],
                        "leak_items": [sorted(names) for _, names in found]}
            return measure

        if result is None:
            result = add_text_fields(docs, text, fields, make, keep)
            continue
        # A further block: what is known so far travels along, and the text comes from ``docs``.
        if keep is not None:
            return find_leaks(docs, items, text, item_id, item_text, window, None,
                              max_words).select(*kept, "n_words", "leak_spans", "leak_items")
        before = result.withColumnsRenamed(
            {"leak_spans": "_spans", "leak_items": "_items"}).checkpoint()
        result = (add_text_fields(before, text, fields, make)
                  .withColumn("leak_spans", _merged(F.concat("leak_spans", "_spans")))
                  .withColumn("leak_items", F.array_sort(F.array_union("leak_items", "_items")))
                  .drop("_spans", "_items"))
    return result


def _merged(spans):
    """Overlapping and touching spans as one."""
    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"),
                          F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (span["start"] <= F.try_element_at(done, F.lit(-1))["end"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                               F.array(joined))).otherwise(F.concat(done, F.array(span)))
    empty = F.array().cast("array<struct<start:long,end:long>>")
    return F.aggregate(F.array_sort(spans), empty, add)


def leaked_words(spans: str = "leak_spans"):
    """Number of words inside the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def remove_leaks(docs: DataFrame, items: DataFrame, text: str = "text", window: int = 10,
                 max_coverage: float = 0.5, **options) -> DataFrame:
    """``docs`` with leaked passages cut out of the text, without the documents they dominate.

    A document goes if more than ``max_coverage`` of its words are leaked. Others lose exactly the
    leaked passages, and texts without any stay as they are, null included.
    """
    # Packed, so that no column of the documents meets those that are added on the way.
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"),
                         F.col(f"`{text}`").alias("_text"))
    marked = find_leaks(packed, items, "_text", window=window, **options)
    leaked = F.size("leak_spans") > 0
    # Python sees the texts with leaks only; for all others it is handed a null.
    cut = F.udf(lambda t, spans: None if t is None else without_spans(
        t.encode(), [[s["start"], s["end"]] for s in spans]).decode(), "string")
    cleaned = F.coalesce(cut(F.when(leaked, F.col("_text")), "leak_spans"), F.col("_text"))
    return (marked.where(leaked_words() <= max_coverage * F.col("n_words")).withColumn("_text", cleaned)
            .select(*[(F.col("_text") if c == text else F.col("_doc")[c]).alias(c) for c in docs.columns]))
