import hashlib

import numpy as np
import pytest

from shoplake.llm import fingerprints as P


def similarity(a, b, shingle=5):
    """Exact share of common shingles."""
    sets = []
    for words in (a.lower().split(), b.lower().split()):
        size = min(shingle, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1]) if sets[0] | sets[1] else 1.0


def test_estimates_follow_exact_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for length in (5, 8, 20, 100, 3000):  # few shingles leave most bins to be borrowed
        for share in (0, 0.1, 0.5, 0.9, 1):
            for _ in range(40):
                words = [f"w{i}" for i in rng.integers(0, 10**6, length)]
                cut = round(share * length)
                other = words[:cut] + [f"v{i}" for i in rng.integers(0, 10**6, length - cut)]
                a, b = " ".join(words), " ".join(other)
                errors.append(P.likeness(P.sketch(a), P.sketch(b)) - similarity(a, b))
    assert abs(np.mean(errors)) < 0.01  # the correction leaves no bias
    assert np.quantile(np.abs(errors), 0.99) < 0.16


def test_packing_and_equal_texts():
    for text in ("one", "a b c d e f g", "x " * 9000):
        values = P.sketch(text)
        assert (P.unpack(P.pack(values)) == values).all() and len(P.pack(values)) == 256
        assert P.likeness(values, P.sketch(text.upper())) == 1
    assert P.pack(P.sketch(" \n")) == "" and P.unpack("") is None
    assert P.likeness(None, None) == 1 and P.likeness(None, P.sketch("one")) == 0


def by_hand(rows):
    """rows: (key, text) in order."""
    texts = [t or "" for _, t in rows]
    found = []
    for (key, _), text, following in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        prints = [P.sketch(t) for t in (text, edited, following)]
        found.append((key, len(text), hashlib.sha256(edited.encode()).hexdigest(), P.pack(prints[0]), P.pack(prints[1]),
                      P.likeness(prints[0], prints[1]), P.likeness(prints[0], prints[2])))
    return found


@pytest.mark.parametrize("partitions", [1, 8])
def test_neighbours_over_tables(spark, sf_dir, partitions):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", partitions == 1)
    try:
        got = sorted(tuple(r) for r in P.document_fingerprints(spark, sf_dir).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == by_hand(sorted(tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()))


def test_odd_rows(spark, odd_docs, no_docs):
    got = P.compare_neighbours(odd_docs)
    assert got.count() == odd_docs.count() and got.where("doc_id is null").count() == 1
    assert P.compare_neighbours(no_docs).count() == 0
    alone = P.compare_neighbours(odd_docs.where("doc_id = 6")).first()
    assert alone["near_next"] == 1 and alone["n_chars"] == 19
    kept = P.fingerprints(odd_docs)
    assert sorted(kept.columns) == sorted(odd_docs.columns) and kept.where("fingerprint = 'x'").count() == 0
