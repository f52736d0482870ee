"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds 64 majority votes over the hashes of a text's word
shingles; near-copies differ in few bits. Fingerprints are cut into two
blocks more than bits may differ, so every close pair agrees on at least two
blocks: pairs are joined on those and verified by their Hamming distance.
Copies collapse first, because equal texts share a fingerprint. A block value
shared by very many fingerprints is not paired out; its members are linked
through the fingerprints one bit away from each (two fingerprints differ in at
most two bits exactly if they share one), which grows in proportion to them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import connected_components
from shoplake.llm.texts import map_texts
from shoplake.session import materialize

SHINGLE = 3  # words
MAX_BITS = 2
SEED = 42
PAIRED_OUT = 64  # most fingerprints that share blocks and are compared pair by pair
CHUNK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """64 majority votes over the XXH64 hashes of all word shingles; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1 :]
    first = np.concatenate(([0], ends[: len(last) - 1] + 1))
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for at in range(0, len(last), CHUNK):
        spans = zip(first[at : at + CHUNK].tolist(), last[at : at + CHUNK].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(last), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``fingerprint`` (a long holding the 64 bits) of each whole text; null counts as empty."""
    def make():
        def work(texts):
            return [pa.array(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))]
        return work

    return map_texts(docs, make, "fingerprint long", text, keep)


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS, paired_out: int = PAIRED_OUT) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart, and no others.

    ``distinct`` holds each ``fingerprint`` once. Below ``paired_out``
    fingerprints per block value every close pair is a row; above it, only
    links between members that share a neighbour, which connect the same ones.
    """
    fp, blocks = F.col("fingerprint"), max_bits + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:], strict=False)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = distinct.select(fp, F.posexplode(F.array(
        *[fp.bitwiseAND(F.lit(signed(a | b))) for a, b in combinations(masks, 2)])).alias("part", "block"))
    shared = keys.groupBy("part", "block").count().where("count > 1")
    members = materialize(keys.join(shared, ["part", "block"]), "blocks")

    few = members.where(F.col("count") <= paired_out)
    a, b = few.alias("a"), few.alias("b")
    pairs = a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.block") == F.col("b.block"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                   & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits))
    pairs = pairs.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))

    if max_bits != 2:
        raise ValueError("crowded blocks are linked through neighbours one bit away, which needs max_bits = 2")
    crowded = members.where(F.col("count") > paired_out).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(signed(1 << bit)) for bit in range(64)])
    near = crowded.select(fp, F.explode(flips).alias("flip")).select(fp, fp.bitwiseXOR(F.col("flip")).alias("via"))
    hubs = near.groupBy("via").agg(F.array_sort(F.collect_list("fingerprint")).alias("m")).where(F.size("m") > 1)
    through = hubs.select(F.col("m")[0].alias("a"), F.explode(F.slice("m", 2, 64)).alias("b"))
    return pairs.union(through).distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` and ``component_id``.

    The component is the smallest key reachable over links between texts
    whose fingerprints differ in at most ``max_bits`` bits. Texts without
    words share fingerprint 0. A null key stays in the result and never
    names a component unless all members are null.
    """
    marked = materialize(fingerprints(docs, shingle, text, keep=[key]), "fingerprints")
    groups = marked.groupBy("fingerprint").agg(F.min(key).alias("first"))
    linked = connected_components(close_links(groups.select("fingerprint"), max_bits))
    roots = (groups.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .withColumn("root", F.coalesce("root", "fingerprint")))
    firsts = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    named = roots.join(firsts, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def keep_first_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: the document with the smallest id of each group stays.

    Documents without an id stay. Of repeated rows with one id, all stay or none.
    """
    groups = near_duplicates(docs)
    later = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("__later")).distinct()
    return docs.join(later, F.col("doc_id") == F.col("__later"), "left_anti")


def near_duplicate_groups(spark, folder: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest id of its near-duplicate group."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
