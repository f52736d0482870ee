import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from shoplake.llm import collocations as C


def by_hand(rows, min_count, top=2000):
    """Every phrase counted and scored one by one."""
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        rows = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), a, f[p[:k]], f[p[k:]], n[lang], score))
        result += [(lang, i, r[2].decode(), *r[3:]) for i, r in enumerate(sorted(rows)[:top], 1)]
    return sorted(result)


def mined(docs, **options):
    return sorted(tuple(r) for r in C.collocations(docs, **options).collect())


def test_chunks_cover_every_phrase_once():
    rng = np.random.default_rng(3)
    texts = ["", " .", "one"]
    for length in (1, 3, 4, 5, 6, 40, 400):
        for vocabulary in (1, 2, 50):
            texts.append(" ".join(f"w{i}" + ".;  \n"[rng.integers(0, 40) % 5 if i == 1 else 2] for i in rng.integers(0, vocabulary, length)))
    found, want, chunks = Counter(), Counter(), 0
    for chunk, own in C.chunks_of(texts):
        split = chunk.split(b" ")
        chunks += own < len(split)
        for k in range(1, 6):
            found.update(tuple(split[i:i + k]) for i in range(own) if i + k <= len(split))
    for text in texts:
        for words in (piece.encode().split() for piece in re.split("[.;\n]", text)):
            for k in range(1, 6):
                want.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    assert found == want and chunks > 20  # some pieces were cut


def test_phrases_are_passed_on_once_for_several_small_batches(monkeypatch):
    rows = pa.RecordBatch.from_pydict({"lang": ["en", "fr"] * 3, "chunk": ["a b c d e", "a b c d e"] * 3,
                                       "own": pa.array([5] * 6, pa.int32()), "times": [1, 10] * 3})
    small = [rows.slice(at, 1) for at in range(rows.num_rows)]
    assert [batch.num_rows for batch in C.larger(iter(small))] == [6]
    monkeypatch.setattr(C, "COUNTED", 4)
    assert [batch.num_rows for batch in C.larger(iter(small))] == [4, 2]
    for largest in (C.MAX_NUMBER, 10):  # the second renumbers phrases at every word
        monkeypatch.setattr(C, "MAX_NUMBER", largest)
        counted = C.phrases_in(pa.concat_batches(small), 4, None, 27).to_pylist()
        assert sorted(tuple(row.values()) for row in counted) == [
            ("en", "a b c d", 3), ("en", "b c d e", 3), ("fr", "a b c d", 30), ("fr", "b c d e", 30)]


def test_report_over_tables(spark, sf_dir):
    rows = [(r["lang"], r["text"]) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    got = sorted(tuple(r) for r in C.phrase_report(spark, sf_dir).collect())
    assert got and got == by_hand(rows, 100)


def test_small_counts_and_a_full_bitmap(spark):
    rng = np.random.default_rng(4)
    rows = [(["en", None, "und"][i % 3], " ".join(rng.choice(["New", "york", "CITY", "a", "é", "b.", "c\n"], 60))) for i in range(60)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    for bits in (3, 20):  # a bitmap of 8 bits marks everything, so only the exact counts decide
        assert mined(docs, min_count=5, bitmap_bits=bits) == by_hand(rows, 5)
    assert len(mined(docs, min_count=5, top=3)) == 6


def test_odd_rows(odd_docs, no_docs):
    rows = [(r["lang"], r["text"]) for r in odd_docs.collect()]
    assert mined(odd_docs, min_count=2) == by_hand(rows, 2)
    assert mined(no_docs) == []
    assert C.collocations(no_docs).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
