import math
import random
import re
from collections import Counter

from shoplake.llm import search as S

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(docs, items, top=20):
    """Every document scored for every item."""
    counted = [(key, Counter(t)) for key, text in docs if (t := terms(text))]
    n_docs, n_all = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    result = []
    for item, text in items:
        found = []
        for key, c in counted:
            m = 100 - 25 + 25 * sum(c.values()) * n_docs // n_all
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            if score > 0:
                found.append((-score, key is None, key))
        result += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(found)[:top], 1)]
    return result


def test_matches_over_tables(spark, sf_dir):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{sf_dir}/{t}.parquet").select(k, "text").collect()]
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = sorted(tuple(r) for r in S.benchmark_matches(spark, sf_dir).collect())
    assert got == sorted(by_hand(docs, items))


def test_blocks_strata_and_ties(spark, monkeypatch):
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choices("abcdefgh", k=rng.choice([1, 2, 2, 9, 80])))) for i in range(400)]
    docs += [(1000 + i, "a b") for i in range(30)]
    items = [(i, " ".join(rng.choices("abcdefghxyz", k=4))) for i in range(12)] + [(50, "zzz"), (51, "A a-b")]
    tables = [spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")]
    want = sorted(by_hand(docs, items))
    assert sorted(tuple(r) for r in S.search(*tables).collect()) == want
    monkeypatch.setattr(S, "INDEXED", 37)  # many small indexes give the same ranking
    assert sorted(tuple(r) for r in S.search(*tables).collect()) == want
    monkeypatch.setattr(S, "BLOCK_CHARS", 20)
    blocks = list(S.query_blocks(tables[1], "item_id", "text", 20))
    assert len(blocks) > 3 and sum(len(b.terms) for b in blocks) == len(items)


def test_odd_rows(spark, odd_docs, no_docs):
    items = [(1, "same line word"), (2, None), (3, ""), (None, "one é"), (4, "word " * 5000), (4, "line"), (4, "line")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    docs = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    key = lambda row: tuple((v is None, v or 0) for v in row)
    assert sorted((tuple(r) for r in S.search(odd_docs, queries).collect()), key=key) == sorted(by_hand(docs, items), key=key)
    assert S.search(no_docs, queries).count() == 0
    assert S.search(odd_docs, queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert S.search(odd_docs, queries.limit(0)).count() == 0
