"""The jobs over whole tables return what plain Python computes from the same rows."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from ratewise.llm import queries
from tests.llm.test_near_duplicates import slow_fingerprint, slow_groups

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
SHA = hashlib.sha256


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}


def rows_by_id(job, spark, data_dir, docs):
    rows = job(spark, data_dir).collect()
    assert len(rows) == len(docs)
    return {r["doc_id"]: r for r in rows}


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(spans: list[tuple]) -> str:
    return SHA(",".join(f"{kind}:{a}:{b}" for kind, a, b in spans).encode()).hexdigest()


def test_near_duplicates(spark, data_dir, docs):
    got = rows_by_id(queries.near_duplicate_documents, spark, data_dir, docs)
    prints = {i: slow_fingerprint(r["text"] or "", 4) for i, r in docs.items()}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == prints
    first = {p: min(i for i in docs if prints[i] == p) for p in set(prints.values())}
    groups = slow_groups({i: p for p, i in first.items()}, 4)
    assert {i: r["component_id"] for i, r in got.items()} == {i: groups[first[p]] for i, p in prints.items()}


def test_shards(spark, data_dir, docs):
    got = rows_by_id(queries.document_shards, spark, data_dir, docs)
    shards = defaultdict(list)
    for i, r in got.items():
        text = (docs[i]["text"] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        shards[r["shard"]].append(r["slot"])
    assert set(shards) == set(range(40)) and all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1


def test_languages(spark, data_dir, docs):
    got = rows_by_id(queries.document_languages, spark, data_dir, docs)
    for i, r in got.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r["score"] <= 1
        if not any(c.isalpha() for c in docs[i]["text"] or ""):
            assert r["lang_pred"] == "und"
    known = [i for i, r in got.items() if r["held_out"] and docs[i]["lang"] and len(docs[i]["text"] or "") > 100]
    assert sum(got[i]["lang_pred"] == docs[i]["lang"] for i in known) >= 0.9 * len(known)


def test_benchmark_leaks(spark, data_dir, docs):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect():
        w = words(item["text"])
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(str(item["item_id"]))
    sizes = {len(w) for w in windows}
    for i, r in rows_by_id(queries.benchmark_leaks, spark, data_dir, docs).items():
        w, hit, items = words(docs[i]["text"]), set(), set()
        for size in sizes:
            for at in range(len(w) - size + 1):
                if found := windows.get(tuple(w[at:at + size])):
                    hit.update(range(at, at + size))
                    items |= found
        assert (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) == (len(w), len(hit), len(items), bool(hit))
        assert r["items_sha256"] == SHA(",".join(sorted(items)).encode()).hexdigest()


def test_mix(spark, data_dir, docs):
    got = rows_by_id(queries.document_mix, spark, data_dir, docs)
    sizes, taken, targets = Counter(), Counter(), {}
    for i, r in got.items():
        size = len(SPACED.findall(docs[i]["text"] or ""))
        assert r["size"] == size and r["taken"] <= 3 * size
        sizes[docs[i]["source"]] += size
        taken[docs[i]["source"]] += r["taken"]
        targets[docs[i]["source"]] = r["target"]
    assert all(r["source_size"] == sizes[docs[i]["source"]] for i, r in got.items())
    weights = {s: (5, 2, 1)[n % 3] for n, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    want, full = {}, set()
    while len(want) < len(sizes):
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = {s: rest * weights[s] / sum(weights[x] for x in sizes if x not in full) for s in sizes if s not in full}
        above = {s for s, t in share.items() if t > 3 * sizes[s]}
        want = {s: 3.0 * sizes[s] for s in full | above} | ({} if above else share)
        full |= above
    assert targets == pytest.approx(want, rel=1e-6)
    longest = max(r["size"] for r in got.values())
    assert all(abs(taken[s] - t) <= max(0.05 * t, longest) for s, t in targets.items())


def test_quality(spark, data_dir, docs):
    for i, r in rows_by_id(queries.document_quality, spark, data_dir, docs).items():
        text = docs[i]["text"] or ""
        words = SPACED.findall(text)
        places = defaultdict(list)
        for at in range(len(words) - 7):
            places[tuple(words[at:at + 8])].append(at)
        repeated = {at + k for found in places.values() if len(found) > 1 for at in found for k in range(8)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)
        assert not (failed and r["kept"])


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data(spark, data_dir, docs):
    def digits(text):
        return re.sub("[^0-9]", "", text)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    for i, r in rows_by_id(queries.document_personal_data, spark, data_dir, docs).items():
        spans = [(kind, m.start(), m.end()) for kind, (pattern, check) in kinds.items()
                 for m in re.finditer(pattern, docs[i]["text"] or "") if check(m[0])]
        assert [r[f"n_{kind}"] for kind in kinds] == [sum(s[0] == kind for s in spans) for kind in kinds]
        assert r["base_sha256"] == sha(spans)
        assert {f"{k}:{a}:{b}" for k, a, b in spans} <= set(r["spans"].split(","))


def test_secrets(spark, data_dir, docs):
    kinds = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                   lambda m: len(m[1]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)}
    for i, r in rows_by_id(queries.document_secrets, spark, data_dir, docs).items():
        spans = [(kind, m.start(), m.end()) for kind, (pattern, check) in kinds.items()
                 for m in re.finditer(pattern, docs[i]["text"] or "") if check(m)]
        assert [r[f"n_{kind}"] for kind in kinds] == [sum(s[0] == kind for s in spans) for kind in kinds]
        assert r["base_sha256"] == sha(sorted(spans, key=lambda s: (s[1], list(kinds).index(s[0]))))


def test_likelihood(spark, data_dir, docs):
    tokens = {i: [*SPACED.findall(lower(r["text"])), "\n"] for i, r in docs.items()}
    counts = Counter(t for i, found in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for t in found)
    total = counts.total()
    even = total + len(counts) + 1
    for i, r in rows_by_id(queries.document_likelihood, spark, data_dir, docs).items():
        base = sum(math.log10((counts[t] + 1) / even) for t in tokens[i])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            len(tokens[i]), sum(t in counts for t in tokens[i]), total)
        assert r["base_score"] == pytest.approx(base, rel=1e-9) and r["score"] < 0
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 7 == 2)


def test_page_texts_and_verdicts(spark, data_dir):
    pages = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{data_dir}/pages.parquet").collect()}
    texts = queries.page_main_text(spark, data_dir).collect()
    assert {r["page_id"]: r["url"] for r in texts} == pages and all(r["n_chars"] == len(r["text"]) for r in texts)
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    judged = queries.page_verdicts(spark, data_dir).collect()
    assert len(judged) == len(pages)
    for r in judged:
        found = re.search(r"://([^/?#]*)([^?#]*)", pages[r["page_id"]] or "")
        host, path = (lower(found[1]), found[2]) if found else ("", "")
        fits = [x for x in rules if ("." + host).endswith("." + x.split("/")[0]) and path.startswith(x[x.index("/"):])]
        rule = max(fits, key=len, default=None)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == rules.get(rule, r["verdict"]) and r["verdict"] in ("allow", "block")
