"""Quality scores from word vectors made by random indexing and a small network.

Every word has a sparse random index vector; its word vector is the sum of
the index vectors of the words around it in the whole corpus, which one pass
adds up. Words share a fixed number of hashed rows, so the vectors stay small
whatever the vocabulary. A document is the mean of its word vectors, the mean
product of neighbouring ones and a few pooled counts; a two-layer network in
numpy, trained on labelled documents, scores it, and a temperature fitted on
rows kept from training calibrates the probability.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.texts import map_texts
from shoplake.session import materialize, ship_package

ROWS = 1 << 15  # hashed words
SIZE = 32  # dimensions
REACH = 2  # words on either side that count as context
TOKENS = re.compile(rb"[a-z\x80-\xff]+|[0-9]|[^a-z0-9\x80-\xff\s]")
COUNTS = 6
WIDTH = 2 * SIZE + COUNTS
RARE = 1e-3  # share of the corpus from which a word starts to count less

FOLDS = 5
MAX_TRAINING_ROWS = 100_000  # labelled rows the network is fitted on, drawn by a hash of their ids
HIDDEN, PASSES, BATCH, RATE = 32, 12, 256, 3e-3


def word_rows(text: str) -> np.ndarray:
    """The hashed row of each word, digit and sign in a text."""
    words = TOKENS.findall(text.encode().lower())
    return np.fromiter(map(crc32, words), np.int64, len(words)) & (ROWS - 1)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Per row, the dimension with +1 and the one with -1."""
    rng = np.random.default_rng(7)
    plus = rng.integers(0, SIZE, ROWS)
    return plus, (plus + rng.integers(1, SIZE, ROWS)) % SIZE


def context_sums(rows: np.ndarray, apart: np.ndarray, index: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Index vectors of neighbours summed per row; ``apart`` numbers the document of each word."""
    total = np.zeros(ROWS * SIZE, np.int64)
    for step in range(1, REACH + 1):
        same = apart[step:] == apart[:-step]
        left, right = rows[:-step][same], rows[step:][same]
        for word, other in ((left, right), (right, left)):
            total += np.bincount(word * SIZE + index[0][other], minlength=ROWS * SIZE)
            total -= np.bincount(word * SIZE + index[1][other], minlength=ROWS * SIZE)
    return total.reshape(ROWS, SIZE)


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """A (ROWS, SIZE) array of unit word vectors, scaled down for frequent words, from all texts.

    Each task adds up its documents; Spark adds up the tasks by row. The
    result has a fixed size of 4 MB.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        index = index_vectors()
        sums, seen = np.zeros((ROWS, SIZE), np.int64), np.zeros(ROWS, np.int64)
        for batch in batches:
            texts = [word_rows(t or "") for t in batch.column(0).to_pylist()]
            if texts:
                rows = np.concatenate(texts)
                apart = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
                for at in range(0, len(rows), 1 << 20):
                    part = slice(max(0, at - REACH) if at else 0, at + (1 << 20))
                    sums += context_sums(rows[part], apart[part], index)
                seen += np.bincount(rows, minlength=ROWS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(seen[used]), *[pa.array(column) for column in sums[used].T]],
            names=["row", "seen", *[f"v{i}" for i in range(SIZE)]])

    names = ["seen", *[f"v{i}" for i in range(SIZE)]]
    partial = docs.select(F.col(text)).mapInArrow(run, "row long, " + ", ".join(f"{n} long" for n in names))
    table = partial.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    vectors = np.zeros((ROWS, SIZE), np.float32)
    if table.num_rows:
        columns = np.stack([table.column(n).to_numpy() for n in ["row", *names]], axis=1).astype(float)
        seen, sums = columns[:, 1:2], columns[:, 2:]
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        scale = RARE / (RARE + seen / seen.sum())
        vectors[columns[:, 0].astype(int)] = sums / np.maximum(length, 1) * scale
    return vectors


def pooled(text: str, vectors: np.ndarray) -> np.ndarray:
    """One vector per document, whatever its length."""
    rows = word_rows(text)
    out = np.zeros(WIDTH, np.float32)
    n = len(rows)
    if not n:
        return out
    words, products = np.zeros(SIZE), np.zeros(SIZE)
    for at in range(0, n, 1 << 16):
        part = vectors[rows[at : at + (1 << 16) + 1]]
        words += part[: 1 << 16].sum(axis=0)
        products += (part[1:] * part[:-1]).sum(axis=0)
    out[:SIZE], out[SIZE : 2 * SIZE] = words / n * 4, products / n * 16
    pairs = np.unique(rows[1:] * ROWS + rows[:-1])
    data = text.encode()
    out[2 * SIZE :] = (np.log1p(n) / 5, len(np.unique(rows)) / n, len(pairs) / max(1, n - 1), float((rows[1:] == rows[:-1]).mean()) if n > 1 else 0,
                       sum(map(data.count, (b"#", b"*", b"$", b"%", b"&", b"|", b"!"))) / n, len(data) / n / 10)
    return out


def document_vectors(docs: DataFrame, vectors: np.ndarray, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``vector``, the pooled 32-bit floats of each whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def make():
        return lambda texts: [pa.array([pooled(t, shared.value).tobytes() for t in texts], pa.binary())]

    return map_texts(docs, make, "vector binary", text, keep)


class Network:
    """A hidden layer and an output, trained by Adam on the log loss."""

    def __init__(self, width: int, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.mean, self.spread, self.temperature = np.zeros(width), np.ones(width), 1.0
        self.weights = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        self.rng = rng

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum((x - self.mean) / self.spread @ a + b, 0) @ c + d[0]

    def fit(self, x: np.ndarray, y: np.ndarray) -> None:
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
        x = (x - self.mean) / self.spread
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        step = 0
        for _ in range(max(PASSES, -(-2000 * BATCH // max(1, len(x))) if len(x) < 2000 * BATCH // PASSES else PASSES)):
            order = self.rng.permutation(len(x))
            for at in range(0, len(x), BATCH):
                some = order[at : at + BATCH]
                a, b, c, d = self.weights
                hidden = np.maximum(x[some] @ a + b, 0)
                error = (probability(hidden @ c + d[0]) - y[some]) / len(some)
                back = np.outer(error, c) * (hidden > 0)
                slopes = [x[some].T @ back + 1e-4 * a, back.sum(axis=0), hidden.T @ error + 1e-4 * c, np.array([error.sum()])]
                step += 1
                for w, g, m, v in zip(self.weights, slopes, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """The temperature with the least log loss on rows that ``fit`` has not seen."""
        logits = self.logits(x)
        options = np.geomspace(0.25, 8, 61)
        losses = [np.logaddexp(0, np.where(y > 0, -logits, logits) / t).mean() for t in options]
        self.temperature = float(options[int(np.argmin(losses))])

    def score(self, x: np.ndarray) -> np.ndarray:
        return probability(self.logits(x) / self.temperature)


def probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def fold(key: str) -> Column:
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % FOLDS


def train(marked: DataFrame, labels: DataFrame, key: str, max_rows: int = MAX_TRAINING_ROWS) -> Network | float:
    """A calibrated network, or the share of good rows where labels of both kinds are missing.

    Learns from labelled rows outside fold 0, ``max_rows`` of them at most;
    fold 4 sets the temperature.
    """
    marks = labels.where("quality is not null").groupBy(F.col(key).alias("__key")).agg(F.max("quality").alias("label"))
    known = marked.where("fold != 0").join(marks, F.col(key) == F.col("__key"))
    n = marks.count()
    if n > max_rows:
        known = known.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int((1 << 20) * max_rows / n))
    rows = known.select("fold", "label", "vector").toArrow()
    if not rows.num_rows:
        return 0.5
    y, folds = (rows.column(c).to_numpy().astype(float) for c in ("label", "fold"))
    x = np.frombuffer(b"".join(rows.column("vector").to_pylist()), np.float32).reshape(-1, WIDTH).astype(float)
    fitted = folds < FOLDS - 1
    if len(set(y[fitted])) < 2:
        return float(y.mean())
    network = Network(WIDTH)
    network.fit(x[fitted], y[fitted])
    if not fitted.all():
        network.calibrate(x[~fitted], y[~fitted])
    return network


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``held_out`` and ``score`` (0 to 1, higher is better) per document; labels of fold 0 are never used."""
    vectors = word_vectors(docs, text)
    marked = materialize(document_vectors(docs, vectors, text, keep=[key]).withColumn("fold", fold(key)), "vectors")
    model = train(marked, labels, key)
    rows = marked.select(F.col(key), (F.col("fold") == 0).alias("held_out"), "vector")
    if isinstance(model, float):
        return rows.drop("vector").withColumn("score", F.lit(model))

    def run(batches):
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.float32).reshape(-1, WIDTH)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(model.score(x.astype(float)))], names=[key, "held_out", "score"])

    return rows.mapInArrow(run, rows.drop("vector").withColumn("score", F.lit(0.0)).schema)


def quality_scores(spark, folder: str) -> DataFrame:
    """Per document: its quality score, whether its label was held out, and the verdict at 0.3."""
    scored = score_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
