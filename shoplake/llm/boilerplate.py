"""Boilerplate that many sites share, found by distinct-site spread and removed.

The spread of a line is the number of distinct sites it appears on. Each
line hash gets a HyperLogLog sketch of its sites; sketches merge on the map
side, so a line on a billion pages costs one sketch per task. Only lines
whose estimate lies near a threshold are counted exactly.

Spread alone proves little: on a large crawl nearly every short line, such as
a brace or "Thank you.", stands on many sites. So a shared line goes only as
part of a passage, a run of neighbouring shared lines with 30 words or more,
or if it is long (six words or more) and on half of all sites. A passage
reaches from its first long line to its last, so short lines only go from
between long ones. The document with the smallest id keeps its copy of a removed line, so that a text copied across
many sites survives once instead of vanishing.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import materialize

MIN_SITES = 6  # for lines of a passage; low enough for repeats whose copies lie mostly on one large site
PASSAGE_WORDS = 30
WIDE_SHARE = 0.5  # of all sites, for lines that stand alone
LONG_WORDS = 6
LG_SKETCH = 12  # 4096 registers: a standard error of 1.6 %
BAND = 0.08  # estimates this close to a threshold, five standard errors, are counted exactly
BLANK = " \t\r\f\v"


def line_keys(docs: DataFrame, key: str, site: str, text: str) -> DataFrame:
    """Each line that is not blank, without white space at its ends, as two independent hashes.

    With it come the ``key`` and ``site`` of its document, a hash of the whole
    text (``own``), the line's number among all lines (``at``) and among those
    that are not blank (``nth``), and its number of words.
    """
    trimmed = F.transform(F.split(F.col(text), "\n"), lambda line, at: F.struct(F.btrim(line, F.lit(BLANK)).alias("line"), at.alias("at")))
    lines = docs.select(F.col(key).alias("key"), F.col(site).cast("string").alias("site"), F.xxhash64(text).alias("own"),
                        F.posexplode(F.filter(trimmed, lambda x: x["line"] != "")).alias("nth", "x"))
    line = F.col("x.line")
    return lines.select("key", "site", "own", "nth", "x.at", F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2"),
                        F.regexp_count(line, F.lit(r"[^ \t\r\f\x0B]+")).alias("words"))


def shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, key: str = "doc_id", site: str = "source",
                 text: str = "text", wide: int | None = None) -> DataFrame:
    """Hashes (h1, h2) of lines on at least ``min_sites`` distinct sites, their spread, and the first document with each.

    The spread is exact near ``min_sites`` and near ``wide``, else an
    estimate. Rows without a site count towards no site; null texts have no
    lines.
    """
    lines = line_keys(docs, key, site, text)
    spread = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LG_SKETCH)))
    sketched = materialize(lines.groupBy("h1", "h2").agg(spread.alias("sites"), F.min("key").alias("first"))
                           .where(F.col("sites") >= min_sites * (1 - BAND) - 1), "spread")
    near = reduce(lambda a, b: a | b, [F.col("sites").between(t * (1 - BAND) - 1, t * (1 + BAND) + 1)
                                       for t in {min_sites, wide or min_sites}])
    counted = (lines.join(sketched.where(near).select("h1", "h2", "first"), ["h1", "h2"])
               .groupBy("h1", "h2", "site", "first").agg(F.lit(1).alias("one"))
               .groupBy("h1", "h2", "first").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites))
    return sketched.where(~near).select("h1", "h2", "sites", "first").unionByName(counted)


def remove_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, key: str = "doc_id", site: str = "source",
                        text: str = "text", removed: str | None = None, passage_words: int = PASSAGE_WORDS,
                        wide_share: float = WIDE_SHARE, long_words: int = LONG_WORDS) -> DataFrame:
    """``docs`` with boilerplate taken out of ``text``, but for the first document with each line.

    Neighbouring lines on ``min_sites`` sites or more go if they have
    ``passage_words`` words together, from the first line with ``long_words``
    words to the last such, with the blank lines between them. A line of that
    length also goes alone if it is on ``wide_share`` of all sites, and on
    ``min_sites`` at least. All rows stay, also those left with an empty text.
    Rows without an id keep their text.
    ``removed`` names a column for the number of lines taken out.
    """
    sites = docs.select(site).where(F.col(site).isNotNull()).distinct().count()
    wide = max(min_sites, math.ceil(wide_share * sites))
    shared = materialize(shared_lines(docs, min_sites, key, site, text, wide), "shared")
    later = line_keys(docs, key, site, text).join(shared, ["h1", "h2"]).where(F.col("key") != F.col("first"))
    document = Window.partitionBy("key", "own")
    later = (later.select("key", "own", "nth", "at", "words", "sites").repartition("key", "own").distinct()
             .withColumn("run", F.col("nth") - F.row_number().over(document.orderBy("nth"))))
    passage = F.sum("words").over(Window.partitionBy("key", "own", "run")) >= passage_words
    long = F.col("words") >= long_words
    spans = (later.withColumn("passage", passage).where(long & (F.col("passage") | (F.col("sites") >= wide)))
             .groupBy("key", "own", "passage", F.when(F.col("passage"), F.col("run")).otherwise(F.col("nth")).alias("span"))
             .agg(F.struct(F.min("at").alias("from"), F.max("at").alias("to")).alias("lines"))
             .groupBy(F.col("key").alias("__key"), F.col("own").alias("__own")).agg(F.collect_list("lines").alias("__drop")))
    joined = docs.join(spans, (F.col(key) == F.col("__key")) & (F.xxhash64(text) == F.col("__own")), "left")
    lines = F.split(F.col(text), "\n")
    kept = F.filter(lines, lambda line, at: ~F.exists("__drop", lambda span: at.between(span["from"], span["to"])))
    hit = F.col("__drop").isNotNull()
    columns = [F.when(hit, F.array_join(kept, "\n")).otherwise(F.col(text)).alias(text) if c == text else F.col(f"`{c}`")
               for c in docs.columns]
    if removed:
        columns.append(F.when(hit, F.size(lines) - F.size(kept)).otherwise(0).alias(removed))
    return joined.select(*columns)


def documents_without_boilerplate(spark, folder: str) -> DataFrame:
    """Per document: its text without boilerplate that sources share, and how many lines went."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return remove_shared_lines(docs, removed="removed_lines")
