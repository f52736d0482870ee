import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from shoplake.llm import quality_rules as Q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_count(spark, sf_dir, odd_docs):
    texts = [r["text"] or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("text").collect()]
    texts += ["a b c d e f g h a b c d e f g h", "x y\x1cz \x0b w", "|" * 9, "a " * 40]
    for text in texts:
        assert Q.measure_text(text)[:5] == by_hand(text)
    assert Q.measure_quality(odd_docs).count() == odd_docs.count()


@pytest.mark.parametrize("k, n, rate", [(0, 50, 0.02), (3, 400, 0.02), (1, 1000, 0.005), (7, 2000, 0.01)])
def test_binomial_tail_is_exact(k, n, rate):
    exact = sum(comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))
    assert Q.chance_of_at_most(k, n, rate) == pytest.approx(exact, rel=1e-9)


def made_up(spark, n_good, n_noisy):
    """Measured documents made up for the test: good ones with few symbols, noisy ones with many."""
    good = [(i, "en", 100, 500, i % 4, 0, 0, 5, 0) for i in range(n_good)]
    noisy = [(10**6 + i, "en", 100, 500, 90, 0, 0, 5, 0) for i in range(n_noisy)]
    rows = spark.createDataFrame(good + noisy, f"doc_id long, lang string, {Q.FIELDS}")
    labels = spark.createDataFrame([(r[0], 1) for r in good] + [(r[0], 0) for r in noisy] + [(5, None)],
                                   "doc_id long, quality int")
    return rows, labels


def test_cutoffs_reject_noise_and_keep_good(spark):
    rows, labels = made_up(spark, 3000, 200)
    judged = Q.judge(rows, Q.learn_cutoffs(rows, labels))
    assert judged.where("kept and doc_id >= 1000000").count() == 0
    assert judged.where("not kept and doc_id < 1000000").count() <= 0.02 * 3000


def test_a_few_hundred_good_documents_per_language_suffice(spark):
    rows, labels = made_up(spark, 217, 30)
    langs = spark.createDataFrame([("en",), ("de",), ("fr",), ("es",)], "lang string")
    rows = rows.drop("lang").crossJoin(langs).select(*rows.columns)
    judged = Q.judge(rows, Q.learn_cutoffs(rows, labels))
    assert judged.where("kept and doc_id >= 1000000").count() == 0
    assert judged.where("not kept and doc_id < 1000000").count() <= 0.02 * 4 * 217


def test_all_rules_together_keep_the_limit(spark):
    # made-up good documents: 1.2 % repeat lines and another 1.2 % repeat words, each below the limit, both above it
    kinds = [(60, 0)] * 60 + [(0, 60)] * 60 + [(0, 0)] * 4880
    rows = spark.createDataFrame([(i, "en", 100, 500, 0, lines, 0, 100, words) for i, (lines, words) in enumerate(kinds)],
                                 f"doc_id long, lang string, {Q.FIELDS}")
    labels = rows.select("doc_id", F.lit(1).alias("quality"))
    assert Q.judge(rows, Q.learn_cutoffs(rows, labels)).where("not kept").count() <= 0.02 * 5000


def test_too_few_labels_give_no_cutoff(spark):
    rows, labels = made_up(spark, 50, 20)
    assert Q.judge(rows, Q.learn_cutoffs(rows, labels)).where("not kept").count() == 0


def test_kept_rows_are_unchanged(spark):
    # made-up columns named like the measures and verdicts
    text = " ".join(f"word{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text, "en", -7, "x", None), (2, "short", "en", 1, "y", 3.0)],
                                 "doc_id long, text string, lang string, n_lines int, kept string, step double")
    kept = Q.keep_good(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert kept.schema == docs.schema and kept.collect() == [docs.first()]


def test_query_keeps_good_documents(spark, sf_dir):
    rows = {r["doc_id"]: r for r in Q.quality_verdicts(spark, sf_dir).collect()}
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    assert rows.keys() == {r["doc_id"] for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id").collect()}
    assert not any(r["kept"] and r["base_failed"] for r in rows.values())
    good = [r for i, r in rows.items() if labels.get(i) == 1 and not r["base_failed"]]
    bad = [r for i, r in rows.items() if labels.get(i) == 0]
    assert sum(r["kept"] for r in good) >= 0.97 * len(good)
    assert sum(r["kept"] for r in bad) <= 0.6 * len(bad)


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(5, 1), (5, 0), (None, 1), (7, None)], "doc_id long, quality int")
    kept = Q.keep_good(odd_docs, labels)
    assert kept.columns == odd_docs.columns
    assert kept.count() == 0  # all are short or repeat themselves
    assert Q.keep_good(no_docs, labels.limit(0)).count() == 0
