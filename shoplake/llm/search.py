"""Ranked lexical search over a length-stratified index.

A document's length enters its scores only through a small whole number m, so
documents with the same m form a stratum in which a term's impact depends on
its number of occurrences alone and is computed once per number. Within a
stratum, postings are grouped by term and sorted by occurrences, so a term's
first posting bounds its impact there. For each query the strata are visited
by the sum of those bounds, and the visit ends when no stratum left can
reach the scores already found.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.texts import map_texts
from shoplake.session import materialize

TOP = 20
INDEXED = 1 << 14  # documents indexed together in memory
BLOCK_CHARS = 1 << 23  # most query text handled in one pass over the documents, unless one query alone is longer

#: Everything in ASCII but letters and digits ends a term; capitals become small.
FOLD = bytes(b if b >= 128 or chr(b) in string.ascii_lowercase + string.digits else b + 32 if chr(b) in string.ascii_uppercase else 32
             for b in range(256))


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(FOLD).split()


@dataclass
class Queries:
    """A block of queries: their keys, the distinct terms in all of them, and each one's term numbers and repeats."""

    keys: pa.Array
    vocabulary: dict[bytes, int]
    terms: list[tuple[np.ndarray, np.ndarray]]


def query_blocks(queries: DataFrame, key: str, text: str, block_chars: int = BLOCK_CHARS) -> Iterator[Queries]:
    """The queries in blocks of bounded size, fetched one after another."""
    def block(rows):
        vocabulary: dict[bytes, int] = {}
        terms = []
        for row in rows:
            counts = Counter(terms_of(row[1] or ""))
            numbers = [vocabulary.setdefault(term, len(vocabulary)) for term in counts]
            terms.append((np.array(numbers, np.int64), np.array(list(counts.values()), np.int64)))
        return Queries(pa.array([row[0] for row in rows]), vocabulary, terms)

    rows, size = [], 0
    for row in queries.select(F.col(key), F.col(text)).toLocalIterator():
        if rows and size + len(row[1] or "") > block_chars:
            yield block(rows)
            rows, size = [], 0
        rows.append(row)
        size += len(row[1] or "")
    if rows:
        yield block(rows)


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], key: str, text: str) -> DataFrame:
    """``key``, the number ``n`` of terms of each whole text, and the numbers and occurrences of those in ``vocabulary``."""
    def make():
        def work(texts):
            lengths, sizes, terms, tfs = [], [0], [], []
            for words in map(terms_of, texts):
                counts = Counter(words)
                known = counts.keys() & vocabulary.keys()
                lengths.append(len(words))
                sizes.append(sizes[-1] + len(known))
                terms += [vocabulary[term] for term in known]
                tfs += [counts[term] for term in known]
            lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(values, pa.int32())) for values in (terms, tfs)]
            return [pa.array(lengths, pa.int64()), *lists]
        return work

    return map_texts(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), make,
                     "n long, terms array<int>, tfs array<int>", keep=["key"])


class Stratum:
    """Postings of the documents with one m, by term and falling occurrences, with their impacts."""

    def __init__(self, m: int, docs: np.ndarray, owner: np.ndarray, terms: np.ndarray, tfs: np.ndarray, n_terms: int):
        order = np.lexsort((-tfs, terms))
        levels, level = np.unique(tfs[order], return_inverse=True)
        levels = levels.astype(np.int64)
        self.docs = docs
        self.owner = owner[order]
        self.impact = ((1_000_000_000 * levels) // (1000 * levels + 12 * m))[level]
        self.start = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.best = np.zeros(n_terms, np.int64)
        present = np.flatnonzero(np.diff(self.start))
        self.best[present] = self.impact[self.start[present]]

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.docs), np.int64)
        for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
            at = slice(self.start[term], self.start[term + 1])
            total[self.owner[at]] += weight * self.impact[at]
        return total


def search_index(table: pa.Table, queries: list[tuple[np.ndarray, np.ndarray]], n_terms: int, top: int) -> pa.Table:
    """The best documents of ``table`` (key, m, terms, tfs; at most ``INDEXED``) for each query: query, key, score."""
    place = np.empty(table.num_rows, np.int64)  # ties go to the smaller key
    place[pc.sort_indices(table["key"].combine_chunks(), null_placement="at_end").to_numpy()] = np.arange(table.num_rows)
    lists = table["terms"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    terms, tfs = lists.flatten().to_numpy(), table["tfs"].combine_chunks().flatten().to_numpy()
    m = table["m"].to_numpy()
    order = np.argsort(m, kind="stable")
    posting_m, posting_doc = np.repeat(m, sizes), np.repeat(np.arange(len(m)), sizes)
    by_m = np.argsort(posting_m, kind="stable")
    local = np.empty(len(m), np.int64)
    strata = []
    for value in np.unique(m).tolist():
        docs = order[np.searchsorted(m[order], value) : np.searchsorted(m[order], value, "right")]
        mine = by_m[np.searchsorted(posting_m[by_m], value) : np.searchsorted(posting_m[by_m], value, "right")]
        local[docs] = np.arange(len(docs))
        strata.append(Stratum(value, docs, local[posting_doc[mine]], terms[mine], tfs[mine], n_terms))

    best_impacts = np.stack([s.best for s in strata])
    found = []
    for number, (query_terms, weights) in enumerate(queries):
        bounds = (best_impacts[:, query_terms] * weights).sum(axis=1)
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for at in np.argsort(-bounds, kind="stable"):
            worst = scores[-1] if len(scores) == top else 1
            if bounds[at] < worst:
                break
            total = strata[at].scores(query_terms, weights)
            good = np.flatnonzero(total >= worst)
            docs, scores = np.concatenate([docs, strata[at].docs[good]]), np.concatenate([scores, total[good]])
            ranked = np.lexsort((place[docs], -scores))[:top]
            docs, scores = docs[ranked], scores[ranked]
        found.append((np.full(len(docs), number), docs, scores))
    query, docs, scores = (np.concatenate(c) for c in zip(*found, strict=True))
    return pa.table({"query": pa.array(query, pa.int32()), "key": table["key"].take(pa.array(docs)), "score": scores})


def search_block(docs: DataFrame, queries: Queries, key: str, text: str, query_key: str, top: int) -> DataFrame:
    spark, n_terms = docs.sparkSession, len(queries.vocabulary)
    counted = materialize(count_terms(docs, queries.vocabulary, key, text).where("n > 0"), "terms")
    n_docs, n_all = counted.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(n_terms, np.int64)
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
    weighted = [(terms, repeats * weights[terms]) for terms, repeats in queries.terms]

    def search(batches):
        held, rows = [], 0

        def results():
            for batch in search_index(pa.Table.from_batches(held), weighted, n_terms, top).to_batches():
                number, found, score = batch.columns
                yield pa.RecordBatch.from_arrays([number, found, score], names=["query", "key", "score"])

        for batch in batches:
            for at in range(0, batch.num_rows, INDEXED):
                part = batch.slice(at, INDEXED)
                if rows + part.num_rows > INDEXED:
                    yield from results()
                    held, rows = [], 0
                held.append(part)
                rows += part.num_rows
        if held:
            yield from results()

    m = F.lit(75) + F.expr(f"(25 * n * {n_docs}) div {max(n_all, 1)}")
    strata = counted.select("key", m.alias("m"), "terms", "tfs").repartitionByRange(max(1, math.ceil(n_docs / INDEXED)), "m", "key")
    kind = counted.schema["key"].dataType.simpleString()
    found = strata.sortWithinPartitions("m").mapInArrow(search, f"query int, key {kind}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = spark.createDataFrame(pa.table({"query": pa.array(range(len(queries.keys)), pa.int32()), query_key: queries.keys}))
    return materialize(ranked.join(F.broadcast(names), "query").select(query_key, "rank", F.col("key").alias(key), "score"), "ranking")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``top`` best documents for each query: ``query_key``, ``rank`` from 1, ``key`` and ``score``.

    Terms are runs of letters, digits and characters outside ASCII, capitals
    A-Z in lower case. A term weighs more the fewer documents hold it, and
    counts as often as the query repeats it; more occurrences in a document
    add ever less, and less in long documents. Scores are whole numbers.
    Equal scores are ranked by ascending ``key``, null last.

    Queries and documents without terms find nothing and are not found. Each
    row counts as a document of its own, also with a repeated or null key,
    and repeated queries are each answered. Queries are taken in blocks of
    bounded size; each block costs one pass over the documents.
    """
    result = None
    for block in query_blocks(queries, query_key, query_text):
        found = search_block(docs, block, key, text, query_key, top)
        result = found if result is None else result.unionByName(found)
    if result is not None:
        return result
    return docs.join(queries.select(F.col(query_key)), F.lit(False)).select(
        F.col(query_key), F.lit(0).alias("rank"), F.col(key), F.lit(0).cast("long").alias("score"))


def benchmark_matches(spark, folder: str) -> DataFrame:
    """The 20 documents most like each benchmark item, to see what a training corpus may give away."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return search(docs, items)
