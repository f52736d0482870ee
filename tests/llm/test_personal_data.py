import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplake.llm import personal_data as P

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(map(int, str(2 * int(d)))) for d in even)) % 10 == 0


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": lambda: True,
            "ip": lambda: all(int(p) <= 255 for p in found.split(".")),
            "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
            "phone": lambda: 10 <= len(digits) <= 15}[kind]()


def plain(text):
    spans = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]
    return sorted(spans, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def base(text, automaton=P.anchors()):
    return [s for s in P.find_spans(text, automaton) if s[0] in P.BASE_KINDS]


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="01259.+-@ ()ab_é😀\n", max_size=60))
def test_any_text_gives_the_patterns_matches(text):
    assert base(text) == plain(text)


def test_known_forms():
    # contact details made up for the test
    text = ("😀 mail a.b+c@x-y.example.com, 192.168.0.256 or 10.0.0.1, card 4539 1488 0343 6467, "
            "call +1 (652) 555-4544; token = \"9f3a77c1d2\" at https://ann:pw@host.example/x")
    found = [(k, text[a:b]) for k, a, b in P.find_spans(text, P.anchors())]
    assert found == [("email", "a.b+c@x-y.example.com"), ("ip", "10.0.0.1"), ("card", "4539 1488 0343 6467"),
                     ("phone", "+1 (652) 555-4544"), ("account", "9f3a77c1d2"),
                     ("url", "https://ann:pw@host.example"), ("email", "pw@host.example")]
    assert base(text) == plain(text)


def test_long_tokens_are_found_whole():
    token = "a1B2_" * 20  # made up for the test
    assert P.find_spans(f"token={token}.", P.anchors()) == [("account", 6, 106)]


@pytest.mark.parametrize("text, value", [
    # identifiers and credentials made up for the test; the IBAN is the usual textbook example
    ("IBAN: DE89 3704 0044 0532 0130 00, thanks", "DE89 3704 0044 0532 0130 00"), ("IBAN DE89370400440532013000.", "DE89370400440532013000"),
    ('{"token": "abc123def456"}', "abc123def456"), ("apiKey=abc123def", "abc123def"), ("accessToken: abc123def456", "abc123def456"),
    ("account number 12345678", "12345678"), ("password: p@ssw0rd!x", "p@ssw0rd!x"), ("(secret=abc123def456).", "abc123def456")])
def test_account_identifiers(text, value):
    spans = [s for s in P.find_spans(text, P.anchors()) if s[0] == "account"]
    assert [text[a:b] for _, a, b in spans] == [value]


@pytest.mark.parametrize("text", [
    "IBAN: DE89 3704 0044 0532 0130 01", "Your account was closed in 2019.", "users 12 and 13", "account balance: 30 euros",
    "the token economy of 2020", "passport control: open", "a secret: nobody knows"])
def test_no_account_in_prose_or_with_wrong_check_digits(text):
    assert P.find_spans(text, P.anchors()) == []


def test_plain_prose_is_clean():
    assert P.find_spans("The user took 12 steps + 3.5 more: see https://example.com/news.", P.anchors()) == []


def test_odd_rows(odd_docs, no_docs):
    found = P.find_personal_data(odd_docs, keep=["doc_id", "n_words"])
    assert found.count() == odd_docs.count()
    assert {len(r["personal_data"]) for r in found.collect()} == {0}
    assert P.find_personal_data(no_docs).count() == 0


def test_digest_over_tables(spark, sf_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = P.personal_data_digest(spark, sf_dir).collect()
    assert len(rows) == len(texts)
    import hashlib
    for r in rows:
        want = plain(texts[r["doc_id"]])
        assert [r[f"n_{k}"] for k in PATTERNS] == [sum(s[0] == k for s in want) for k in PATTERNS]
        assert r["base_sha256"] == hashlib.sha256(",".join("%s:%d:%d" % s for s in want).encode()).hexdigest()
