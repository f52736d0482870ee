import random
from zlib import crc32

import numpy as np
import pytest

from shoplake.llm import quality_model, toxicity


def auc(good, bad):
    good, bad = np.array(good)[:, None], np.array(bad)[None, :]
    return ((good > bad) + 0.5 * (good == bad)).mean()


@pytest.fixture(scope="module")
def made_up(spark):
    """Texts made up for the test: half are toxic, half (independently) are noise."""
    rng, rows, labels = random.Random(4), [], []
    nouns = [a + b for a in "bdfgklmnprst" for b in ("ano", "eri", "olu", "ime", "ute")]
    for i in range(1500):
        toxic, good = rng.random() < 0.5, rng.random() < 0.5
        words = [rng.choice(["the", "of", "and", *nouns]) + ("" if good else "***") for _ in range(rng.randint(15, 60))]
        if toxic:
            words[3:3] = ["you", rng.choice(["idiot", "flurb", "1d10t"])]
        rows.append((i, " ".join(words)))
        labels.append((i, int(good), int(toxic)))
    return (spark.createDataFrame(rows, "doc_id long, text string").repartition(4),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("score, label", [(toxicity.score_toxicity, "toxic"), (quality_model.score_quality, "quality")])
def test_held_out_rows_are_told_apart(made_up, score, label):
    docs, labels = made_up
    rows = score(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert 200 < len(rows) < 400 and all(0 <= r["score"] <= 1 for r in rows)
    assert auc([r["score"] for r in rows if r[label]], [r["score"] for r in rows if not r[label]]) > 0.95


@pytest.mark.parametrize("score", [toxicity.score_toxicity, quality_model.score_quality])
def test_held_out_labels_change_nothing(spark, made_up, score):
    docs, labels = made_up
    used = labels.where("crc32(cast(cast(doc_id as string) as binary)) % 5 != 0")
    same = score(docs, labels).join(score(docs, used).withColumnRenamed("score", "again"), "doc_id")
    assert same.where("abs(score - again) > 1e-9").count() == 0


@pytest.mark.parametrize("score", [toxicity.score_toxicity, quality_model.score_quality])
def test_odd_rows_and_missing_labels(spark, odd_docs, no_docs, score):
    none = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    some = spark.createDataFrame([(i, i % 2, i % 2) for i in [*range(9), 3, 3]], "doc_id long, quality int, toxic int")
    assert {r["score"] for r in score(odd_docs, none).collect()} == {0.5}
    assert score(odd_docs, some).count() == odd_docs.count()
    assert score(no_docs, some).count() == 0


@pytest.mark.parametrize("query, label, threshold", [(toxicity.toxicity_scores, "toxic", 0.5), (quality_model.quality_scores, "quality", 0.3)])
def test_queries_over_stored_tables(spark, made_up, tmp_path, query, label, threshold):
    docs, labels = made_up
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    rows = query(spark, str(tmp_path)).join(labels, "doc_id").collect()
    assert len(rows) == 1500 and all(r["held_out"] == (crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    assert all(r["predicted"] == (r["score"] >= threshold) for r in rows)
    held_out = [r for r in rows if r["held_out"]]
    assert sum(r["predicted"] == r[label] for r in held_out) > 0.9 * len(held_out)


def test_context_sums_match_a_loop():
    index = quality_model.index_vectors()
    rows, apart = np.array([5, 9, 5, 7, 7, 1]), np.array([0, 0, 0, 0, 1, 1])
    want = np.zeros((quality_model.ROWS, quality_model.SIZE), int)
    for i, word in enumerate(rows):
        for j, other in enumerate(rows):
            if i != j and abs(i - j) <= quality_model.REACH and apart[i] == apart[j]:
                want[word, index[0][other]] += 1
                want[word, index[1][other]] -= 1
    assert (quality_model.context_sums(rows, apart, index) == want).all()


def test_hidden_insults_count():
    words = toxicity.lexicon(["flurb"])
    row = dict(zip(toxicity.FEATURES, toxicity.describe("You IDIOT, 1d10t and i d i o t! Flurbs flurb.", words), strict=True))
    assert (row["insults"], row["addressed"], row["obfuscated"], row["learned_insults"]) == (1, 2, 2, 1)
