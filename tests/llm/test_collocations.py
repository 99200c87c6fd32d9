import re
from collections import Counter

from ratewise.llm.collocations import collocations, phrase_counts
from tests.llm.rows import documents, odd_documents, prose


def slow_counts(rows, longest=3):
    counts = {}
    for _, text, lang, *_ in rows:
        found = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            found[()] += len(words)
            for size in range(1, longest + 1):
                found.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts


def slow_collocations(rows, top, least=10):
    out = []
    for lang, f in slow_counts(rows).items():
        frequent = [p for p in f if len(p) > 1 and f[p] >= least]
        hidden = {part for p in frequent for part in (p[1:], p[:-1])
                  if len(p) == 3 and 100 * f[p] >= 50 * f[part]}
        ranked = []
        for p in set(frequent) - hidden:
            a = f[p]
            score, cut = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, f[()], -score))
    return sorted(out)


def corpus():
    names = ["New York City", "the green Café au lait.", "salt, pepper", "ad hoc"]
    rows = [(i, f"{prose(i, 120)} {names[i % 4]} {prose(i + 500, 40)}!\n{names[i % 3]}", ["en", None, "und"][i % 3],
             None, 0, "", "", "") for i in range(150)]
    return rows + odd_documents()


def test_matches_plain_counting(spark):
    rows = corpus()
    for top in (2000, 7):
        got = sorted(tuple(r) for r in collocations(documents(spark, rows), top=top).collect())
        assert got == slow_collocations(rows, top)


def test_flow_gives_the_counts_of_all_shorter_phrases(spark):
    rows = corpus()[:40]
    got = phrase_counts(documents(spark, rows), longest=4, least=1).collect()
    want = slow_counts(rows, longest=4)
    assert {(r["part"], r["phrase"]): r["n"] for r in got} == {
        (lang, " ".join(p)): n for lang, f in want.items() for p, n in f.items() if n}


def test_no_rows(spark):
    assert collocations(documents(spark, [])).count() == 0
