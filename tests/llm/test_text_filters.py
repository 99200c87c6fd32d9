"""Leaks, quality rules, secrets and personal data against plain Python versions."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratewise.llm import decontamination as dc
from ratewise.llm import quality, secrets
from ratewise.llm.personal_data import personal_data
from tests.llm.rows import documents, odd_documents, prose

ITEMS = [("a", prose(50, 25)), ("b", "Short Item, here!"), ("c", prose(50, 12)), ("d", ""), ("e", None),
         ("f", "item here")]


def slow_leaks(text: str, window: int) -> tuple[int, set[int], set[str]]:
    words = dc.leak_words((text or "").encode())
    hit, names = set(), set()
    for name, item in ITEMS:
        w = dc.leak_words((item or "").encode())
        for i in range(max(1, len(w) - window + 1)) if w else ():
            part = w[i:i + window]
            for j in range(len(words) - len(part) + 1):
                if words[j:j + len(part)] == part:
                    hit.update(range(j, j + len(part)))
                    names.add(name)
    return len(words), hit, names


LEAKY = ["x " + ITEMS[0][1].upper() + " y", prose(50, 9), "a short, item here item here", prose(50, 25)[20:],
         prose(50, 14) + " " + prose(50, 25), None, ""]


@pytest.mark.parametrize("max_words", [200_000, 10])
def test_leaks_match_a_search_for_every_window(spark, max_words):
    docs = documents(spark, [(i, t, None, None, 0, "", "", "") for i, t in enumerate(LEAKY)])
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    got = dc.find_leaks(docs, items, max_words=max_words).collect()
    for row in got:
        n, hit, names = slow_leaks(row["text"], 10)
        spans = {i for s in row["leak_spans"] for i in range(s["start"], s["end"])}
        assert (row["n_words"], spans, set(row["leak_items"])) == (n, hit, names)


def test_leaks_are_cut_and_clean_texts_stay(spark):
    clean = prose(7, 40)
    texts = [clean, "Before it, " + ITEMS[0][1] + " after. " + clean, ITEMS[0][1], None, ""]
    docs = documents(spark, [(i, t, None, None, 0, "", "", "") for i, t in enumerate(texts)])
    items = spark.createDataFrame(ITEMS[:1], "item_id string, text string")
    got = {r["doc_id"]: r["text"] for r in dc.remove_leaks(docs, items).collect()}
    assert got.keys() == {0, 1, 3, 4} and got[0] == clean and got[3] is None and got[4] == ""
    assert got[1].startswith("Before it, ") and got[1].endswith(" after. " + clean)
    assert dc.remove_leaks(docs, items.limit(0)).count() == 5


def test_repeated_words_match_a_count_of_windows():
    texts = [prose(1, 40) + " " + prose(1, 12), "a b " * 30, prose(2, 8), "", prose(3, 300) * 2]
    for text in texts:
        w = text.encode().split()
        seen = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        inside = {j for i in range(len(w) - 7) if seen[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert quality.repeated_window_words(w) == len(inside)


def test_votes_tell_junk_from_prose(spark):
    good = [prose(i, 80 + i) for i in range(80)]
    junk = ["### " + t.replace(" ", "*** ") for t in good[:6]] + [t.upper().replace(" ", "!! ") for t in good[:6]]
    docs = documents(spark, [(i, t, None, None, 0, "", "", "") for i, t in enumerate(good + junk)])
    kept = {r["doc_id"] for r in quality.keep_good_documents(docs).collect()}
    assert kept == set(range(80))


def test_quality_has_a_result_for_odd_and_no_rows(spark):
    docs = documents(spark)
    kept = quality.keep_good_documents(docs)
    ids = {r["doc_id"] for r in kept.collect()}
    assert {5, 7, 8} <= ids and not ids & {0, 1, 2, 9} and kept.columns == docs.columns
    assert quality.keep_good_documents(docs.limit(0)).count() == 0


def test_guess_cost_prefers_patterns_over_brute_force():
    cost = secrets.guess_bits
    assert cost("") == 0 and cost("password") < cost("xkqpwzrm")
    assert cost("aaaaaaaaaaaa") < cost("ahtkwmzpqlxy") and cost("qwertyuiop") < 15
    assert cost("19990412") < cost("83920571") and cost("P4ssw0rd") < 12
    # Appending a character never makes a value cheaper than its cheapest part.
    assert cost("dragon1999") <= cost("dragon") + cost("1999")


@pytest.mark.parametrize("text", ["pass: understanding", "The pass: mountainous terrain",
                                  "Auth: required-for-all-endpoints", "token: " + "-".join(["word"] * 20000)])
def test_prose_after_credential_words_is_no_secret(text):
    assert [s for s in secrets.find_secrets(text.encode()) if s[2] == "credential"] == []


# Credentials made up for the test.
@pytest.mark.parametrize("text, value", [
    ("pass:" + " " * 40 + "x9Kq27vLpZ0w", "x9Kq27vLpZ0w"), ("pwd: xkqzvbnmwptrs", "xkqzvbnmwptrs"),
    ("http://" + "u" * 90 + ":x9Kq27vLpZ0w@host", "x9Kq27vLpZ0w")])
def test_credentials_are_found_at_any_distance(text, value):
    assert [text[a:b] for a, b, kind, _ in secrets.find_secrets(text.encode()) if kind == "credential"] == [value]


def test_words_of_the_corpus_are_cheap_to_guess(spark):
    rows = [(i, "The quarzilith lay on the shelf", None, None, 0, "", "", "") for i in range(5)]
    ranks = secrets.common_words(documents(spark, rows))
    assert ranks["quarzilith"] < 10 and ranks["password"] == 2
    assert secrets.guess_bits("Quarzilith77", ranks) < 20 < secrets.guess_bits("Quarzilith77")


def test_secrets_after_credential_words(spark):
    # Credentials made up for this test.
    texts = ['pwd: "xK9#vQ2$mZ7!pL" ok', "passphrase: password1", "é token = abcdef123", "AKIA" + "Q7" * 8,
             "see 0123456789abcdef01234567 there", None, "", "the key: morning"]
    docs = documents(spark, [(i, t, None, None, 0, "", "", "") for i, t in enumerate(texts)])
    got = {r["doc_id"]: [(s["kind"], r["text"][s["start"]:s["end"]]) for s in r["secrets"]]
           for r in secrets.secret_spans(docs).collect()}
    assert got == {0: [("credential", "xK9#vQ2$mZ7!pL")], 1: [], 2: [("assign", "token = abcdef123")],
                   3: [("access", texts[3])], 4: [("hex", "0123456789abcdef01234567")], 5: [], 6: [], 7: []}


@pytest.mark.parametrize("text, value", [
    # Credentials made up for this test.
    ("AWS_SECRET_ACCESS_KEY=zQ8/vK2mXw+L5tRb9YcJ4hNf7GpD3sEuA6kTq1Wo", "zQ8/vK2mXw+L5tRb9YcJ4hNf7GpD3sEuA6kTq1Wo"),
    ("export DB_PASS=vR7#kz!Qm2&Lx", "vR7#kz!Qm2&Lx"), ("MYSQL_PWD='xK9#vQ2$mZ7!pL'", "xK9#vQ2$mZ7!pL"),
    ("pwd: Tr@9xK#mQ2!vL ok", "Tr@9xK#mQ2!vL"), ("auth-key-old = q<7Vz>Kp#2mXw", "q<7Vz>Kp#2mXw"),
    ("ftp://joe:vR7#kz!Qm2&Lx@example.com/a", "vR7#kz!Qm2&Lx"), ("bypass: xK9#vQ2$mZ7!pL", None)])
def test_credentials_in_longer_names_and_with_any_sign(text, value):
    found = [text[a:b] for a, b, kind, _ in secrets.find_secrets(text.encode()) if kind == "credential"]
    assert found == ([value] if value else [])


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_personal_data_spans(spark):
    # Addresses and numbers made up for this test.
    texts = ["\U0001F600 a@b.c_d@e.f, x.y@mail.example.com!", "10.0.0.1 1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4",
             "card 4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (555) 010-9999 +12 +1 ((((",
             "IBAN GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32", "ssn 078-05-1120; part 078-05-1120",
             None, "", "9" * 20_000 + "a" * 20_000 + "@"]
    docs = documents(spark, [(i, t, None, None, 0, "", "", "") for i, t in enumerate(texts)])
    got = {r["doc_id"]: [(s["kind"], r["text"][s["start"]:s["end"]]) for s in r["personal_data"]]
           for r in personal_data(docs).collect()}
    for i in (0, 3):
        want = [(k, m[0]) for k, p in BASE.items() for m in re.finditer(p, texts[i])
                if k != "phone" or 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert got[i] == want and want
    assert [v for _, v in got[1]] == ["10.0.0.1", "1.2.3.4", "5.6.7.8", "001.2.3.4"]
    assert got[2] == [("card", "4111 1111 1111 1111")]
    assert got[4] == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert got[5] == [("ssn", "078-05-1120")]
    assert got[6] == got[7] == got[8] == []


def test_numbers_in_lists_and_before_their_name(spark):
    # Numbers made up for this test.
    texts = ["SSN: 123-45-6789, 987-65-4321, 123-45-6780 and 123-45-6781", "123-45-6789 (SSN)",
             "pay DE89 3704 0044 0532 0130 00 EUR", "DE89370400440532013000 GB82 WEST 1234 5698 7654 32 GBP 20"]
    docs = documents(spark, [(i, t, None, None, 0, "", "", "") for i, t in enumerate(texts)])
    got = {r["doc_id"]: [r["text"][s["start"]:s["end"]] for s in r["personal_data"]]
           for r in personal_data(docs).collect()}
    assert got == {0: ["123-45-6789", "987-65-4321", "123-45-6780", "123-45-6781"], 1: ["123-45-6789"],
                   2: ["DE89 3704 0044 0532 0130 00"], 3: ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"]}


def test_span_filters_keep_every_odd_row(spark):
    docs = documents(spark)
    for found in (personal_data(docs), secrets.secret_spans(docs)):
        assert found.count() == len(odd_documents())
        assert set(docs.columns) < set(found.columns)
        assert found.where(F.col("text").isNull()).count() == 2
