"""Secrets in text: known forms, and values after credential words that are costly to guess.

The cost of a value is the least number of guesses, in bits, over all ways to cut it into common
words, dates, repeats, keyboard walks and spans that only brute force finds. Which words are common is
counted in the texts themselves. Credential words occur in prose too ("the pass: mountainous terrain"),
so a value that reads like plain words is no credential, whatever it costs.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.text_batches import add_text_fields
from ratewise.llm.word_frequencies import count_tokens

KINDS = ("assign", "access", "hex", "credential")
_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"api")
_ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     rb"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{24,}")
# Words that announce a credential, also as parts of longer names. The value may hold any visible
# character but quotes; in a URL it ends at the @ before the host.
_CONTEXTS = (b"pwd", b"pass", b"auth", b"bearer", b"credential", b"key", b"secret", b"token", b"://")
_CREDENTIAL = re.compile(
    rb"""(?:(?<![A-Za-z0-9])(?:pwd|pass|passphrase|passcode|password|passwd|auth|authorization|credentials?|"""
    rb"""secret|token|(?:api|access|private|client|secret)[_-]?(?:key|token|secret))"""
    rb"""(?:[_-][A-Za-z0-9]{1,64}+){0,8}+["']?\x20*+[:=]\x20*+(?:bearer\x20|basic\x20)?["']?|"""
    rb"""\bbearer\x20)([\x21\x23-\x26\x28-\x7E]{6,})|"""
    rb"""://[A-Za-z0-9._-]++:([\x21\x23-\x26\x28-\x3F\x41-\x7E]{6,})""", re.IGNORECASE)

# Common words of passwords, most frequent first.
COMMON_WORDS = (
    "password pass admin welcome login qwerty letmein love dragon monkey master hello princess "
    "sunshine shadow football baseball superman batman secret summer winter spring autumn test user "
    "root guest default changeme example sample demo token key value string name null none true "
    "false your here insert enter company office home house flower star blue red green black white "
    "happy money freedom whatever trust angel soccer hockey computer internet server database "
    "system access private public hunter killer jordan michael daniel thomas andrew robert jessica "
    "ashley charlie ginger pepper cookie cheese banana orange apple tiger lion eagle").split()
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
# Words longer than this are put together from parts.
LONGEST_WORD = 16
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?[01]\d(?:[-/.]?[0-3]\d)?)?|[0-3]?\d[-/.][01]?\d[-/.](?:19|20)?\d\d")
# What common letter replacements stand for.
_PLAIN = str.maketrans("0134578@$!", "oieastbasi")


_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 2)}
_STEPS = {step for row in KEY_ROWS for a, b in zip(row, row[1:]) for step in (a + b, b + a)}


def common_words(docs: DataFrame, text: str = "text", most: int = 50_000) -> dict[str, int]:
    """Ranks of the passwords' usual words and of the ``most`` frequent words of three letters or more."""
    words = (count_tokens(docs, text).withColumn("word", F.col("token").cast("string"))
             .where(F.col("word").rlike(f"^[a-z]{{3,{LONGEST_WORD}}}$")))
    frequent = words.orderBy(F.col("n").desc(), "word").limit(most).select("word").toPandas()["word"]
    return {word: rank for rank, word in enumerate(frequent, 2)} | _RANKS


def reads_like_words(value: str) -> bool:
    """Whether a value consists of pronounceable words: small letters but for the first, with vowels."""
    parts = re.split(r"[-_/.,;:!?()]+", value)
    return all(re.fullmatch(r"[A-Za-z]?[a-z]*", p) and not re.search(r"(?i)[^aeiouy]{6}", p)
               and (len(p) < 3 or re.search(r"(?i)[aeiouy]", p)) for p in parts)


def guess_bits(value: str, ranks: dict[str, int] = _RANKS) -> float:
    """Bits of the fewest guesses that find ``value``; 0 for an empty one."""
    lower = value.lower()
    plain = lower.translate(_PLAIN)
    best = [0.0] * (len(value) + 1)
    same = walk = 0
    for i in range(1, len(value) + 1):
        c = value[i - 1]
        single = math.log2(10 if c.isdigit() else 26 if c.isalpha() else 33)
        options = [best[i - 1] + single]
        if i > 1:
            # First characters of the run of one character, and of the keyboard walk, that end here.
            same = same if value[i - 2] == c else i - 1
            walk = walk if lower[i - 2:i] in _STEPS else i - 1
            if i - same >= 3:
                options.append(best[same] + single + math.log2(i - same) + 1)
            if i - walk >= 3:
                options.append(best[walk] + math.log2(2 * 36 * (i - walk)) + 1)
        for start in range(max(0, i - LONGEST_WORD), i - 2):
            part = lower[start:i]
            rank = ranks.get(part)
            if rank is None and (rank := ranks.get(plain[start:i])):
                rank *= 4
            if rank:
                capitals = 0 if value[start:i].islower() else 2
                options.append(best[start] + math.log2(rank) + capitals + 1)
            elif 4 <= i - start <= 10 and part[0].isdigit() and _DATE.fullmatch(part):
                options.append(best[start] + math.log2(366 * 120) + 1)
        best[i] = min(options)
    return best[-1]


def find_secrets(text: bytes, least_bits: float = 40.0, ranks: dict[str, int] = _RANKS
                 ) -> list[tuple[int, int, str, float]]:
    """``(start, end, kind, bits)`` in bytes, sorted by start and kind, end exclusive.

    The known forms are kept whatever they cost; a value after a credential word is added if it
    overlaps none of them, does not read like plain words and takes at least ``least_bits`` to guess.
    """
    lower = text.lower()
    found = []
    if any(k in lower for k in _KEYWORDS):
        found += [(m.start(), m.end(), 0, m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if b"AKIA" in text:
        found += [(m.start(), m.end(), 1, m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), 2, m[0]) for m in _HEX.finditer(text)]
    spans = [(a, b, kind, guess_bits(value.decode(), ranks)) for a, b, kind, value in found]
    if any(k in lower for k in _CONTEXTS):
        known = sorted((a, b) for a, b, *_ in found)
        at = 0
        for m in _CREDENTIAL.finditer(text):
            while at < len(known) and known[at][1] <= m.start():
                at += 1
            if at < len(known) and known[at][0] < m.end():
                continue
            value = m[m.lastindex].decode()
            bits = 0.0 if reads_like_words(value) else guess_bits(value, ranks)
            if bits >= least_bits:
                spans.append((*m.span(m.lastindex), 3, bits))
    return [(a, b, KINDS[kind], bits) for a, b, kind, bits in sorted(spans)]


def in_characters(text: bytes, spans: list[tuple]) -> list[tuple]:
    """The spans (sorted by start) with offsets in code points instead of bytes."""
    out, at, chars = [], 0, 0
    for start, end, *rest in spans:
        chars += len(text[at:start].decode())
        at = start
        out.append((chars, chars + len(text[start:end].decode()), *rest))
    return out


def secret_spans(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                 least_bits: float = 40.0, ranks: dict[str, int] | None = None) -> DataFrame:
    """``docs`` with ``secrets``: start, end (code points, exclusive), kind and bits to guess.

    ``ranks`` are those of ``common_words``, counted in ``docs`` unless given. Null and empty texts have
    no secrets.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common_words(docs, text) if ranks is None else ranks)

    def measure(texts: list[bytes]) -> dict[str, list]:
        return {"secrets": [[dict(zip(("start", "end", "kind", "bits"), s))
                             for s in in_characters(t, find_secrets(t, least_bits, shared.value))]
                            for t in texts]}
    return add_text_fields(
        docs, text, "secrets array<struct<start:long,end:long,kind:string,bits:double>>",
        lambda: measure, keep)
