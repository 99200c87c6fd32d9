import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratewise.llm import suffix_tree
from ratewise.llm.language import fit_languages, identify_languages
from ratewise.llm.main_text import extract_main_text, main_text
from ratewise.llm.suffix_tree import fit_suffix_tree, score_texts, symbols
from ratewise.llm.word_frequencies import count_tokens, unigram_scores
from tests.llm.rows import documents, odd_documents, prose

# A page made up for this test.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head>
<body><div id="cookie-notice">We use cookies</div><nav><ul><li><a href="/">Home</a></li></ul></nav>
%s<div class="sidebar"><p>Other stories that are long enough to look like text, really.</p></div>
<form><p>Your name</p></form><footer>&copy; us</footer></body></html>"""
STORY = ("<h1>A &amp; B</h1><p>First <b>bold</b>  line\n of text with some length to it.<p>Second one, <a href='x'>"
         "linked</a> here &eacute;.</p><ul><li>Point</li><li>Next</li></ul><div class='comments'><p>Nice!</p></div>")
TEXT = "A & B\nFirst bold line of text with some length to it.\nSecond one, linked here é.\nPoint\nNext"


@pytest.mark.parametrize("frame", ["<article>%s</article>", "<div class='content'>%s</div>", "%s"])
def test_main_text_is_the_article(frame):
    assert main_text(PAGE % (frame % STORY)) == TEXT


@pytest.mark.parametrize("frame", [
    "<div class='content has-sidebar'>%s</div>", "<div class='elementor-widget-container'>%s</div>",
    "<div class='post comments-open'>%s</div>", "<form id='page'>%s</form>",
    "<p class='ad'>Buy this<div>%s</div>", "<div><p><span class='ad'>Buy</div>%s", "<div><nav>Menu</div>%s"])
def test_marks_and_missing_end_tags_do_not_hide_the_article(frame):
    assert main_text(PAGE % (frame % STORY)) == TEXT
    assert main_text((PAGE % (frame % STORY)).replace("</head>", "")) == TEXT


@pytest.mark.parametrize("part", [
    "<h2 id='search'>Search</h2>", "<h2 id='related-work'>Related work</h2>", "<p class='share-price'>It fell.</p>",
    "<section id='notice'><p>%s</p></section>" % ("A paragraph of the article about a notice on a door. " * 3).strip()])
def test_names_that_sound_like_marks_do_not_hide_parts_of_the_article(part):
    words = re.sub("<[^>]*>", "", part)
    assert main_text(PAGE % f"<article>{STORY}{part}</article>") == f"{TEXT}\n{words}"


@pytest.mark.parametrize("part", [
    "<div class='share'><a href='/a'>Send</a> <a href='/b'>Post</a></div>", "<div class='newsletter'>Sign up!</div>",
    "<p class='ad'>Buy this now</p>", "<div class='related'><ul><li><a href='/x'>A story of the same kind, with a "
    "title that is rather long for a link in a list of them, and one more</a></li></ul></div>"])
def test_marked_parts_inside_the_article_are_left_out(part):
    assert main_text(PAGE % f"<article>{STORY}{part}</article>") == TEXT


def test_long_reader_comments_are_not_the_article():
    comments = "<div id='comments'>" + "<p>What a long remark on this story, made up for the test.</p>" * 20 + "</div>"
    assert main_text(PAGE % (STORY + comments)) == TEXT


def test_pages_without_article_text(spark):
    rows = [(1, None), (2, ""), (3, "<html><nav>Menu</nav></html>"), (4, "plain  text"), (5, "<p>open <b>end"),
            (6, "<div>" * 3000 + "deep"), (7, "a < b & c"), (8, "<script>never closed")]
    got = {r["id"]: r["text"] for r in
           extract_main_text(spark.createDataFrame(rows, "id int, html string")).collect()}
    assert got == {1: "", 2: "", 3: "", 4: "plain text", 5: "open end", 6: "deep", 7: "a < b & c", 8: ""}


def test_languages_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("out", F.col("doc_id") % 4 == 1)
    model = fit_languages(docs.where("not out"))
    got = identify_languages(docs.where("out"), model)
    right = got.where(F.col("lang") == F.col("lang_pred")).count()
    assert right >= 0.97 * got.count()
    odd = identify_languages(documents(spark), model)
    assert odd.count() == len(odd_documents())
    assert {r["doc_id"] for r in odd.where("lang_pred = 'und'").collect()} == {0, 1, 2, 9, 11}
    none = fit_languages(docs.limit(0))
    assert identify_languages(docs.limit(3), none).where("lang_pred <> 'und'").count() == 0


def test_suffix_tree_chances_add_up_and_beat_even_ones(spark):
    training = documents(spark, [(i, prose(i, 200), None, None, 0, "", "", "") for i in range(60)])
    model = fit_suffix_tree(training, depth=4)
    assert len(model.log_p) > 10
    assert (10.0 ** model.log_p[:, 1:]).sum(axis=1) == pytest.approx(1.0, abs=1e-4)
    held_out = prose(1000, 500)
    score = model.score([held_out.encode()])[0]
    assert -1.0 * len(held_out) < score < 0 and score > len(held_out) * math.log10(1 / 20)


def test_lanes_score_like_one_symbol_after_another(spark):
    training = documents(spark, [(i, prose(i, 100), None, None, 0, "", "", "") for i in range(30)])
    model = fit_suffix_tree(training, depth=3)
    texts = [prose(9, 400).encode(), b"", "Ünknown \x00 é".encode(), b"x"]
    for text, score in zip(texts, model.score(texts)):
        state = model.following[0][model.classes[10]]
        total = 0.0
        for symbol in model.classes[list(symbols(text))]:
            total += model.log_p[state, symbol]
            state = model.following[state, symbol]
        assert score == pytest.approx(total, rel=1e-6)
    assert score_texts(documents(spark), model).count() == len(odd_documents())


def slow_tree_score(training: list[str], text: str, depth: int, gain: float, prior: float, least: int) -> float:
    """log10 probability of ``text`` by a tree of all contexts, held in dictionaries."""
    counts: dict[bytes, Counter] = {b"": Counter()}
    for line in training:
        coded = b"\n" + symbols(line.encode())
        for i in range(1, len(coded)):
            for k in range(min(i, depth) + 1):
                counts.setdefault(coded[i - k:i], Counter())[coded[i]] += 1
    even = 1 / (len({*counts[b""], 10}) + 1)

    def chance(context: bytes, symbol: int) -> float:
        shorter = chance(context[1:], symbol) if context else even
        return (counts[context][symbol] + prior * shorter) / (counts[context].total() + prior)
    kept = {b""}
    for c, following in counts.items():
        size = following.total()
        if c and size >= least and sum(
                n * math.log2(n / size / chance(c[1:], s)) for s, n in following.items()) >= gain:
            kept.update(c[i:] for i in range(len(c)))
    coded = b"\n" + symbols(text.encode())
    return sum(math.log10(chance(next(coded[j:i] for j in range(max(0, i - depth), i + 1) if coded[j:i] in kept),
                                 coded[i])) for i in range(1, len(coded)))


@pytest.mark.parametrize("held", [10_000, 40, 0])
def test_rare_contexts_count_wherever_they_are_held(spark, monkeypatch, held):
    monkeypatch.setattr(suffix_tree, "PIECE", 500)
    lines = [prose(i, 150) for i in range(30)]
    training = documents(spark, [(i, t, None, None, 0, "", "", "") for i, t in enumerate(lines)])
    model = fit_suffix_tree(training, depth=4, held=held)
    texts = [prose(99, 300), "a quiet Zebra, \x00 é", "", lines[3]]
    docs = documents(spark, [(i, t, None, None, 0, "", "", "") for i, t in enumerate(texts)])
    for row in score_texts(docs, model).collect():
        want = slow_tree_score(lines, row["text"], 4, 20.0, 4.0, 10)
        assert row["log10_probability"] == pytest.approx(want, rel=1e-5)


def test_unigram_scores_match_a_plain_count(spark):
    docs = documents(spark)
    training = docs.where("doc_id % 3 <> 1")
    rows = [(r["text"] or "").encode().lower().split() + [b"\n"] for r in training.collect()]
    seen: dict[bytes, int] = {}
    for w in (w for row in rows for w in row):
        seen[w] = seen.get(w, 0) + 1
    total, distinct = sum(seen.values()), len(seen)
    # With such a share most tokens are looked up by the join.
    got = unigram_scores(docs, count_tokens(training, held=5), common_share=0.05).collect()
    assert len(got) == len(odd_documents())
    for r in got:
        words = (r["text"] or "").encode().lower().split() + [b"\n"]
        want = sum(math.log10((seen.get(w, 0) + 1) / (total + distinct + 1)) for w in words)
        assert r["unigram_score"] == pytest.approx(want, rel=1e-9) and r["train_tokens"] == total
        assert r["n_known"] == sum(w in seen for w in words)


def test_an_empty_corpus_still_gives_scores(spark):
    docs = documents(spark)
    model = fit_suffix_tree(docs.limit(0))
    assert model.score([b"abc"])[0] < 0
    assert unigram_scores(docs, count_tokens(docs.limit(0))).where("n_known > 0").count() == 0
