"""Quality rules whose cutoffs carry a guarantee on false rejections.

Each text is measured once. A fixed base rule rejects very short and highly
repetitive texts. The other rules compare measures with cutoffs that tighten
together, step by step in one fixed order. How far they tighten is learned per
stratum (language): documents labelled good that pass the base rule are the
holdout, and a step is accepted only if an exact binomial test shows that all
rules together reject less than the allowed share of them. Steps are tested
from the mildest, stopping at the first failure, which needs no correction;
the error level is divided among the strata alone. A stratum needs
ln(error level / strata) / ln(1 - share) good documents for its first step:
149 if it is the only one, 217 if there are four.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.texts import map_texts
from shoplake.session import materialize

WINDOW = 8  # words
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_adjacent")
FIELDS = ", ".join(f"{m} long" for m in MEASURES)
STEPS = 100  # the mildest cutoffs
STRICTEST = MAX_REPEAT_PERCENT  # the last step: repeats that the base rule allows are no fault elsewhere either

FALSE_REJECTIONS = 0.02  # most good documents that pass the base rule and may be lost, per stratum
ERROR_LEVEL = 0.05  # chance that any stratum loses more


def severity() -> Column:
    """The mildest step whose cutoffs reject a text, from ``STEPS`` (the worst texts) down to 0 (no step does).

    Shares of repeats are held to step / STEPS. Symbols per word are held to
    2 (step / STEPS)^2, which tightens sooner: good lists and verse repeat
    lines, but hardly any good text is full of symbols.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    worst = F.greatest(F.sqrt(F.col("n_symbols") / words / 2), F.col("n_repeat_words") / words,
                       F.col("n_dup_lines") / lines, F.col("n_adjacent") / words)
    return F.least(F.floor(worst * STEPS), F.lit(STEPS)).cast("int")


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more."""
    n = len(ids) - window + 1
    if n < 2:
        return 0
    keys = np.zeros(n, np.uint64)
    for k in range(window):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + n]
    order = np.sort(keys)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(keys, twice))
    edges = np.zeros(len(ids) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure_text(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - (len(data) - len(data.translate(None, WHITE))),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(ids), len(lines), int((ids[1:] == ids[:-1]).sum()))


def measure_quality(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the counts in ``MEASURES``, taken from each whole text (null: no words)."""
    def make():
        def work(texts):
            counts = np.array([measure_text(t) for t in texts], np.int64).reshape(-1, len(MEASURES))
            return [pa.array(column) for column in counts.T]
        return work

    return map_texts(docs, make, FIELDS, text, keep)


def chance_of_at_most(k: int, n: int, rate: float) -> float:
    """P(X <= k) for X binomial(n, rate): the exact p-value against 'the true rate is at least ``rate``'."""
    if k >= n * rate:
        return 1.0  # no evidence; the exact value is above one third and never decides
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(rate) + (n - k) * math.log1p(-rate))
    total = 0.0
    while k >= 0 and term > total * 1e-16:
        total += term
        term *= k * (1 - rate) / ((n - k + 1) * rate)
        k -= 1
    return total


def learn_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", key: str = "doc_id",
                  false_rejections: float = FALSE_REJECTIONS, error_level: float = ERROR_LEVEL) -> DataFrame:
    """One row per stratum with the strictest ``step`` that can be guaranteed, null where none can.

    ``labels`` holds ``key`` and ``quality`` (1 good). Rows without a label
    are not used; a document labelled twice counts as good if any label says
    so. Only good documents per stratum and step are counted, so what reaches
    this process does not grow with the documents.
    """
    good = labels.where(F.col("quality") == 1).select(F.col(key).alias("__key")).distinct()
    passed = (measured.where(~base_failed()).join(good, F.col(key) == F.col("__key"), "left_semi")
              .groupBy(F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), severity().alias("step")).count())
    counts: dict[str, np.ndarray] = {}
    for row in passed.collect():
        counts.setdefault(row["stratum"], np.zeros(STEPS + 1, np.int64))[row["step"]] += row["count"]

    found = []
    for name, steps in counts.items():
        lost = np.cumsum(steps[::-1])[::-1]  # good documents that each step rejects
        best = None
        for step in range(STEPS, STRICTEST - 1, -1):
            if chance_of_at_most(int(lost[step]), int(lost[0]), false_rejections) > error_level / len(counts):
                break
            best = step
        found.append((name, best))
    return measured.sparkSession.createDataFrame(found, "stratum string, step int")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    A stratum that the cutoffs do not know is held to the base rule alone.
    The cutoffs, a row per stratum out of :func:`learn_cutoffs`, are
    broadcast: joining on the stratum would send a whole language to one task.
    """
    over = F.coalesce(severity() >= F.col("__cut.step"), F.lit(False))
    rows = measured.alias("__row").join(
        F.broadcast(cutoffs.alias("__cut")), F.coalesce(F.col(f"__row.{stratum}").cast("string"), F.lit("")) == F.col("__cut.stratum"), "left")
    return rows.select("__row.*", base_failed().alias("base_failed"), (~base_failed() & ~over).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with cutoffs learned on the same documents.

    Texts are measured twice, once to learn the cutoffs and once to apply
    them, so that no text is shuffled.
    """
    cutoffs = learn_cutoffs(measure_quality(docs, keep=["doc_id", "lang"]), labels)
    # set aside under other names, since measures and verdicts take theirs
    columns = [f"__{i}" for i in range(len(docs.columns))]
    apart = docs.toDF(*columns).withColumns({name: F.col(columns[docs.columns.index(name)]) for name in ("text", "lang")})
    kept = judge(measure_quality(apart, keep=[*columns, "lang"]), cutoffs).where("kept")
    return kept.select(*columns).toDF(*docs.columns)


def quality_verdicts(spark, folder: str) -> DataFrame:
    """Per document: the counts behind the rules, whether the base rule rejects it, and whether it is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    measured = materialize(measure_quality(docs, keep=["doc_id", "lang"]), "quality")
    cutoffs = learn_cutoffs(measured, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
