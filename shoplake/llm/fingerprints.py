"""Document fingerprints by one-permutation MinHash, and how alike two of them are.

Every word shingle is hashed once. The top bits of a hash choose one of 256
bins and each bin keeps its smallest hash; a bin that got none borrows from
another one, drawn by a fixed sequence of tries, which keeps the estimate as
sharp as full bins would (optimal densification). Only the low 4 bits of each
bin are stored, packed into 128 bytes. Two different texts still agree in one
stored value out of 16 by chance; the estimate subtracts that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.texts import map_texts
from shoplake.session import materialize, ship_package

SHINGLE = 5  # words
BIN_BITS = 8
BINS = 1 << BIN_BITS
LOW_BITS = 4
CHANCE = 1 / (1 << LOW_BITS)  # share of stored values that agree by accident
TRIES = 4096
ROWS = 512  # finished rows passed on at once


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes of 64-bit values, all bits well mixed."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


#: Which bin an empty bin (column) looks at on each try (row).
PROBES = (mixed(np.arange(1, TRIES * BINS + 1, dtype=np.uint64)) >> np.uint64(64 - BIN_BITS)).astype(np.intp).reshape(TRIES, BINS)


def shingle_hashes(text: str, shingle: int = SHINGLE) -> np.ndarray:
    """Hashes of all word shingles, ASCII letters in lower case; a shorter text is one shingle."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(shingle, len(words))
    hashes = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + len(hashes)]
    return mixed(hashes)


def sources(filled: np.ndarray) -> np.ndarray:
    """For each bin itself if it is ``filled``, else the first filled bin it tries."""
    empty = np.flatnonzero(~filled)
    source = np.arange(BINS)
    at, step = 0, 16
    while len(empty) and at < TRIES:
        tried = PROBES[at : at + step, empty]
        hit = filled[tried]
        found = hit.any(axis=0)
        source[empty[found]] = tried[hit.argmax(axis=0)[found], np.flatnonzero(found)]
        empty, at, step = empty[~found], at + step, 4 * step
    source[empty] = np.argmax(filled)  # one bin in ten million gets here
    return source


def sketch(text: str, shingle: int = SHINGLE) -> np.ndarray | None:
    """The low bits of all bins, or None for a text without words."""
    hashes = np.sort(shingle_hashes(text, shingle))
    if not len(hashes):
        return None
    bins = (hashes >> np.uint64(64 - BIN_BITS)).astype(np.intp)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    smallest, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    smallest[bins[first]] = hashes[first]
    filled[bins[first]] = True
    # mixed with the bin's number, so that one shingle in many bins does not agree with another one in all of them
    values = mixed(smallest[sources(filled)] + np.arange(BINS, dtype=np.uint64))
    return (values & np.uint64((1 << LOW_BITS) - 1)).astype(np.uint8)


def pack(values: np.ndarray | None) -> str:
    """A sketch as hexadecimal text; the empty string for a text without words."""
    return "" if values is None else (values[0::2] << LOW_BITS | values[1::2]).tobytes().hex()


def unpack(fingerprint: str) -> np.ndarray | None:
    if not fingerprint:
        return None
    packed = np.frombuffer(bytes.fromhex(fingerprint), np.uint8)
    return np.stack([packed >> LOW_BITS, packed & ((1 << LOW_BITS) - 1)], axis=1).ravel()


def likeness(a: np.ndarray | None, b: np.ndarray | None) -> float:
    """Estimated share of common shingles (Jaccard similarity), 0 to 1; texts without words are like each other only."""
    if a is None or b is None:
        return float(a is b)
    return max(0.0, (float(np.mean(a == b)) - CHANCE) / (1 - CHANCE))


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the packed ``fingerprint`` of each whole text; null counts as empty."""
    def make():
        return lambda texts: [pa.array([pack(sketch(t, shingle)) for t in texts], pa.string())]

    return map_texts(docs, make, "fingerprint string", text, keep)


COMPARED = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")
ARROW_COMPARED = [("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                  ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
ARROW_ENDS = [("part", pa.int32()), ("first", pa.string()), ("last", pa.string())]


def compare(text: str, own: np.ndarray | None, following: str, its: np.ndarray | None) -> dict:
    """The ``COMPARED`` values of a text whose last quarter is replaced by the start of the ``following`` one."""
    quarter = len(text) // 4
    edited = text[: len(text) - quarter] + following[:quarter]
    changed = own if edited == text else sketch(edited)
    return {"n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(), "fingerprint": pack(own),
            "edited_fingerprint": pack(changed), "near_edited": likeness(own, changed), "near_next": likeness(own, its)}


def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each (key, text) with the next one; the last comes out with the first and last text of the task instead."""
    before, first, done, schema = None, None, [], None
    for batch in batches:
        schema = schema or pa.schema([batch.schema.field(0), *ARROW_COMPARED, *ARROW_ENDS])
        for key, text in zip(*batch.columns, strict=True):
            text = text.as_py()
            this = text, sketch(text)
            if before is None:
                first = text
            else:
                done.append({"key": before[0], **compare(*before[1], *this)})
            before = key.as_py(), this
            if len(done) == ROWS:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
    if before is not None:
        done.append({"key": before[0], "part": TaskContext.get().partitionId(), "first": first, "last": before[1][0]})
        yield pa.RecordBatch.from_pylist(done, schema)


def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare (key, text, following text)."""
    for batch in batches:
        schema = pa.schema([batch.schema.field(0), *ARROW_COMPARED])
        for row in batch.to_pylist():
            text, following = row["last"], row["first"]
            yield pa.RecordBatch.from_pylist([{"key": row["key"], **compare(text, sketch(text), following, sketch(following))}], schema)


def compare_neighbours(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and, for each document, how its fingerprint survives an edit and differs from the next document's.

    Documents follow each other by ascending ``key`` (null first, equal keys
    by a hash of their text), and the first follows the last. The edit
    replaces the last quarter of a text by the start of the following one. A
    null text is empty; a lone document follows itself.

    Texts are shuffled once, into ranges of keys. Each task walks through its
    range; only the last document of a range has to wait for the first one of
    the next range, so it is stored with both texts and finished afterwards.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = ["key", F.xxhash64("text")]
    kind = rows.schema["key"].dataType.simpleString()
    compared = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                           .mapInArrow(walk, f"key {kind}, {COMPARED}, part int, first string, last string"), "neighbours")

    ends = compared.where("part is not null")  # one row for each range
    everything = Window.partitionBy(F.lit(0))
    after = F.coalesce(F.lead("part").over(everything.orderBy("part")), F.min("part").over(everything))
    closing = (ends.select("part", after.alias("after")).join(ends.select("part", "key", "last"), "part")
               .join(ends.select(F.col("part").alias("after"), "first"), "after").select("key", "last", "first"))
    finished = closing.mapInArrow(finish, f"key {kind}, {COMPARED}")
    return compared.where("part is null").drop("part", "first", "last").unionByName(finished).withColumnRenamed("key", key)


def document_fingerprints(spark, folder: str) -> DataFrame:
    """Per document: its fingerprint, that of an edited copy, and its likeness to that copy and to the next document."""
    return compare_neighbours(spark.read.parquet(f"{folder}/documents.parquet"))
