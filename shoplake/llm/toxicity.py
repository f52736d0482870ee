"""Toxicity scores from boosted trees over a few dense features of each text.

The features are densities of insulting words, how many of them address the
reader, how many are obfuscated (``1d10t``, ``i d i o t``), and the shares of
capitals and punctuation. The lexicon is a list of insults plus the words that
labelled toxic texts use far more often than others. The trees give a raw
score, which isotonic regression on rows kept from the trees turns into a
probability.
"""

from __future__ import annotations

import math
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.texts import map_texts
from shoplake.session import materialize

#: Insulting words in English, German, French and Spanish.
INSULTS = """
ass asshole bastard bitch bullshit clown coward crap creep cretin cunt degenerate despicable dimwit disgusting
douchebag dumb dumbass fool freak fuck fucking garbage idiot idiotic idiots imbecile jerk kill liar loser losers lowlife
maggot moron moronic morons motherfucker pathetic pig prick retard retarded scum scumbag shit shitty slut stupid
trash twat ugly vermin vile whore worthless
abschaum arschloch blödmann dreckig dumm dummkopf hurensohn idioten miststück scheiße trottel versager widerlich wichser
abruti bâtard connard connasse crétin débile enculé imbécile merde minable ordure pourriture salaud salope
basura cabrón escoria estúpido gilipollas hijoputa idiota imbécil inútil mierda pendejo puta
""".split()
LISTED = frozenset(INSULTS)

#: Digits and signs that stand for letters in obfuscated words.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
ADDRESS = re.compile(r"\b(?:you|your|you're|u|ur|du|dich|dein|tu|toi|vous|votre|usted|eres)\b")
HIDDEN = re.compile(r"[a-z][0-9@$!]+[a-z]")
SPACED = re.compile(r"(?<!\w)(?:[a-z][ .*_-]){3,}[a-z](?!\w)")
GAPS = re.compile(r"[ .*_-]")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PUNCTUATION = b"!?.,;:*#$%&|<>-_\"'()"
NEARBY = 40  # characters around an insult in which it may address the reader

FEATURES = ("insults", "insults_per_100", "different_insults", "learned_insults", "learned_per_100", "addressed", "obfuscated", "capitals", "exclamations",
            "punctuation", "log_words")
FIELDS = ", ".join(f"{f} double" for f in FEATURES)

FOLDS = 5
TREES, DEPTH = 20, 3

LEXICON_ROWS = 50_000  # labelled texts from which words are learned, drawn by a hash of their ids
LEXICON_SIZE = 5_000  # most words learned
EVIDENCE = 25.0  # least log-likelihood ratio of a learned word; chance alone gives this to one word in two million


def lexicon(words: list[str]) -> ahocorasick.Automaton:
    known = ahocorasick.Automaton()
    for word in {*words, *INSULTS}:
        known.add_word(word, word)
    known.make_automaton()
    return known


def learn_insults(docs: DataFrame, marks: DataFrame, key: str, text: str, max_rows: int = LEXICON_ROWS) -> list[str]:
    """Words that are in a far larger share of toxic than of other labelled texts.

    ``marks`` (__key, label) are the labels that may be used. Its sample is
    small by construction and is broadcast, so no text is shuffled.
    """
    n = marks.count()
    if n > max_rows:
        marks = marks.where(F.pmod(F.xxhash64("__key"), F.lit(1 << 20)) < int((1 << 20) * max_rows / n))
    totals = marks.agg(F.sum("label"), F.count("label")).first()
    toxic, clean = float(totals[0] or 0), float(totals[1] - (totals[0] or 0))
    if not toxic or not clean:
        return []
    texts = docs.select(F.col(key).alias("__id"), F.col(text).alias("__text")).join(F.broadcast(marks), F.col("__id") == F.col("__key"))
    words = texts.select("label", F.explode(F.array_distinct(F.split(F.lower("__text"), r"[^\p{L}]+"))).alias("word"))
    used = words.groupBy("word").agg(F.sum("label").alias("bad"), F.count("label").alias("all")).where("bad > 2 and length(word) > 2")
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    fine, share = F.col("all") - F.col("bad"), F.col("all") / (toxic + clean)
    ratio = 2 * (part(F.col("bad"), share * toxic) + part(fine, share * clean)
                 + part(toxic - F.col("bad"), (1 - share) * toxic) + part(clean - fine, (1 - share) * clean))
    strong = used.where((ratio >= EVIDENCE) & (F.col("bad") / toxic > 4 * fine / clean)).orderBy(ratio.desc(), "word")
    return [r["word"] for r in strong.limit(LEXICON_SIZE).collect()]


def insults(text: str, words: ahocorasick.Automaton) -> list[tuple[int, str]]:
    """Where whole insulting words start in lower-case ``text``."""
    found = []
    for last, word in words.iter(text):
        at = last + 1 - len(word)
        if not (at and text[at - 1].isalpha()) and not text[last + 1 : last + 2].isalpha():
            found.append((at, word))
    return found


def describe(text: str, words: ahocorasick.Automaton) -> tuple[float, ...]:
    low, data = text.lower(), text.encode()
    plain = insults(low, words)
    hidden = sum(len(insults(GAPS.sub("", m[0]), words)) for m in SPACED.finditer(low))
    if HIDDEN.search(low):
        hidden += max(0, len(insults(low.translate(LOOKALIKES), words)) - len(plain))
    addressed = sum(bool(ADDRESS.search(low, max(0, at - NEARBY), at + len(w) + NEARBY)) for at, w in plain)
    n, size = len(data.split()), max(1, len(data))
    listed = sum(w in LISTED for _, w in plain)
    return (listed, 100 * (listed + hidden) / max(1, n), len({w for _, w in plain}), len(plain) - listed,
            100 * (len(plain) - listed) / max(1, n), addressed, hidden,
            1 - len(data.translate(None, CAPITALS)) / size, 100 * data.count(b"!") / size,
            1 - len(data.translate(None, PUNCTUATION)) / size, math.log1p(n))


def text_features(docs: DataFrame, learned: list[str], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the numbers in ``FEATURES`` for each whole text; null counts as empty."""
    def make():
        words = lexicon(learned)

        def work(texts):
            rows = np.array([describe(t, words) for t in texts], float).reshape(-1, len(FEATURES))
            return [pa.array(column) for column in rows.T]
        return work

    return map_texts(docs, make, FIELDS, text, keep)


def fold(key: str) -> Column:
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % FOLDS


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``held_out`` and ``score`` (0 to 1) per document.

    Labels are learned from rows outside fold 0: the lexicon and the trees use
    folds 1 to 3, the calibration fold 4. Rows with a null label are not used. Without
    labels of both kinds in both parts, every score is the share of toxic
    rows among those learned from, or 0.5 if there are none.
    """
    marks = labels.where("toxic is not null").groupBy(F.col(key).alias("__key")).agg(F.max("toxic").cast("double").alias("label"))
    learned = learn_insults(docs, marks.where(fold("__key").between(1, FOLDS - 2)), key, text)
    inputs = materialize(text_features(docs, learned, text, keep=[key]), "toxicity")
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(inputs).withColumn("fold", fold(key))
    known = ready.where("fold != 0").join(marks, F.col(key) == F.col("__key"))
    seen = known.groupBy((F.col("fold") == FOLDS - 1).alias("calibration")).agg(F.sum("label").alias("toxic"), F.count("label").alias("n")).collect()
    out = [F.col(key), (F.col("fold") == 0).alias("held_out")]
    if len(seen) < 2 or any(not 0 < r["toxic"] < r["n"] for r in seen):
        n = sum(r["n"] for r in seen)
        return ready.select(*out, F.lit(sum(r["toxic"] for r in seen) / n if n else 0.5).alias("score"))

    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=42).fit(known.where(F.col("fold") < FOLDS - 1))
    # scores to three decimals: the calibration curve has at most a thousand points, however many rows there are
    raw = F.round(vector_to_array("probability")[1], 3).alias("raw")
    points = (trees.transform(known.where(F.col("fold") == FOLDS - 1)).select(raw, "label")
              .groupBy("raw", "label").agg(F.count("label").cast("double").alias("weight")))
    curve = IsotonicRegression(featuresCol="raw", weightCol="weight", predictionCol="score").fit(points)
    return curve.transform(trees.transform(ready).select(*out, raw)).drop("raw")


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Per document: its toxicity score, whether its label was held out, and the verdict at one half."""
    scored = score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
