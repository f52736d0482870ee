"""Phrases whose words keep company more often than chance, mined through prefix-free parsing.

Texts are cut into chunks where the content says so: a chunk starts at each
four-word window whose hash is a multiple of 16 and runs to the end of the next
such window. Repeated passages are cut alike wherever they stand, so they
become repeated chunks, and phrases are counted once per distinct chunk, times
its frequency. Neighbouring chunks overlap by one window; a phrase belongs to
the chunk that holds its first word before that overlap, so none is counted
twice or missed.

Phrases are counted by growing length. One of k words can only be frequent if
both phrases of k - 1 words in it are. Those found so far are marked in a
bitmap of fixed size, and longer phrases that fail it are never formed. The
bitmap lets some rare phrases through, which their exact counts then remove.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import materialize, ship_package

LONGEST = 5  # words
MIN_COUNT = 100
TOP = 2000
NO_LANG = "und"

WINDOW = LONGEST - 1  # words
EVERY = 16  # one window in so many starts a chunk
BITMAP_BITS = 27  # 16 MB
TEXTS = 256  # texts parsed together
HELD = 1 << 17  # distinct chunks counted in a task before they are passed on
COUNTED = 1 << 16  # distinct chunks whose phrases are counted together

#: No phrase crosses punctuation or line ends; they become a byte that UTF-8 never uses.
BREAK = b"\xff"
BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)
STEP = np.uint64(0x9E3779B97F4A7C15)
MAX_NUMBER = 2**63 - 1


def word_hashes(words: list[bytes] | list[str] | np.ndarray) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def phrase_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, from the hashes of the words."""
    found = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        found = (found ^ hashes[k : k + len(found)]) * STEP
        found ^= found >> np.uint64(32)
    return found


def chunks_of(texts: list[str]) -> Iterator[tuple[bytes, int]]:
    """The chunks of some texts, each with the number of its words that start phrases of its own."""
    data = BREAK.join([text.encode().lower().translate(BREAKS) for text in texts])
    words = [BREAK, *data.replace(BREAK, b" " + BREAK + b" ").split(), BREAK]
    hashes = word_hashes(words)
    breaks = hashes == np.uint64(xxhash.xxh3_64_intdigest(BREAK))
    cut = np.zeros(len(words), bool)  # where a window starts the next chunk inside a piece of text
    crossing = np.convolve(breaks, np.ones(WINDOW, bool))[WINDOW - 1 : len(words)]
    cut[: len(crossing)] = ~crossing & (phrase_hashes(hashes, WINDOW) % np.uint64(EVERY) == 0)
    first = np.append(False, breaks[:-1] & ~breaks[1:])
    edges = np.flatnonzero(cut | first | breaks)
    inner = cut & ~first
    starts = ~breaks[edges[:-1]]
    begin, end = edges[:-1][starts], edges[1:][starts]
    last = end + WINDOW * inner[end]  # up to the end of the next chunk's first window
    for a, b, c in zip(begin.tolist(), end.tolist(), last.tolist(), strict=True):
        yield b" ".join(words[a:c]), b - a


def parse(docs: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """The dictionary of chunks: ``lang``, ``chunk``, its ``own`` words and how often it occurs (``times``)."""
    def run(batches):
        counts: Counter = Counter()

        def dictionary():
            langs, chunks, own = zip(*[(name, *chunk) for name, chunk in counts], strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(langs), pa.array(chunks, pa.binary()).cast(pa.string()), pa.array(own, pa.int32()),
                 pa.array(counts.values(), pa.int64())], names=["lang", "chunk", "own", "times"])

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                by_lang = defaultdict(list)
                for name, whole in zip(*(column.to_pylist() for column in batch.slice(at, TEXTS).columns), strict=True):
                    by_lang[name].append(whole)
                for name, texts in by_lang.items():
                    counts.update(zip(repeat(name), chunks_of(texts)))
                if len(counts) > HELD:
                    yield dictionary()
                    counts.clear()
        if counts:
            yield dictionary()

    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANG)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return (rows.mapInArrow(run, "lang string, chunk string, own int, times long")
            .groupBy("lang", "chunk", "own").agg(F.sum("times").alias("times")))


def mark(phrases: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of ``phrases`` (lang, phrase), all with as many words; what reaches this process never exceeds the bitmap's size."""
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            words = [phrase.split(" ") for phrase in batch.column(1).to_pylist()]
            hashes = word_hashes([word for phrase in words for word in phrase])
            places = phrase_hashes(hashes, len(words[0]))[:: len(words[0])] ^ word_hashes(batch.column(0).to_pylist())
            places >>= np.uint64(64 - bits)
            yield pa.RecordBatch.from_arrays([pa.array((places >> np.uint64(3)).astype(np.int32)),
                                              pa.array((1 << (places & np.uint64(7))).astype(np.int32))], names=["at", "bit"])

    bitmap = np.zeros(1 << (bits - 3), np.uint8)
    marked = phrases.select("lang", "phrase").mapInArrow(run, "at int, bit int").groupBy("at").agg(F.bit_or("bit").alias("byte")).toArrow()
    bitmap[marked["at"].to_numpy()] = marked["byte"].to_numpy()
    return bitmap


def larger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``COUNTED`` or a little more, so that fewer phrases are passed on several times."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= COUNTED:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def renumbered(values: np.ndarray) -> tuple[np.ndarray, int]:
    """``values`` with equal ones replaced by equal numbers from 0 on, and how many different ones there are."""
    found = pa.array(values).dictionary_encode()
    return found.indices.to_numpy().astype(np.int64), len(found.dictionary)


def phrases_in(batch: pa.RecordBatch, size: int, known: np.ndarray | None, bits: int) -> pa.RecordBatch:
    """The phrases of ``size`` words in a batch of the dictionary, and how often each occurs.

    With a bitmap of ``known`` phrases one word shorter, phrases are left out
    if their first or last ``size - 1`` words are not in it.
    """
    split = pc.split_pattern(batch["chunk"], " ")
    lengths, words = split.value_lengths().to_numpy(zero_copy_only=False), split.flatten().dictionary_encode()
    langs = batch["lang"].dictionary_encode()
    ids, lang_ids = words.indices.to_numpy().astype(np.int64), langs.indices.to_numpy().astype(np.int64)
    row = np.repeat(np.arange(batch.num_rows), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    # phrases start before the overlap with the next chunk and end within their own
    starts = np.flatnonzero((place < batch["own"].to_numpy()[row]) & (place + size <= lengths[row]))
    if known is not None and len(starts):
        shorter = phrase_hashes(word_hashes(words.dictionary.to_numpy(zero_copy_only=False))[ids], size - 1)
        seeds = word_hashes(langs.dictionary.to_pylist())

        def likely(at: np.ndarray) -> np.ndarray:
            slots = (shorter[at] ^ seeds[lang_ids[row[at]]]) >> np.uint64(64 - bits)
            return (known[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

        starts = starts[likely(starts)]
        starts = starts[likely(starts + 1)]

    # a phrase's number is made of those of its language and words, and is replaced by a smaller one before it outgrows 64 bits
    phrase, many = lang_ids[row[starts]], len(langs.dictionary)
    for k in range(size):
        if many * len(words.dictionary) > MAX_NUMBER:
            phrase, many = renumbered(phrase)
        phrase = phrase * len(words.dictionary) + ids[starts + k]
        many *= len(words.dictionary)
    phrase, many = renumbered(phrase)
    times = np.bincount(phrase, batch["times"].to_numpy()[row[starts]], many).astype(np.int64)
    at = np.zeros(many, np.int64)
    at[phrase] = starts  # any place where the phrase stands
    text = pc.binary_join_element_wise(*[words.dictionary.take(pa.array(ids[at + k])) for k in range(size)], " ")
    return pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(row[at])), text, pa.array(times)], names=["lang", "phrase", "times"])


def count_phrases(dictionary: DataFrame, size: int, shorter: DataFrame | None, min_count: int, bits: int) -> DataFrame:
    """Phrases of ``size`` words that occur ``min_count`` times or more, given those one word ``shorter``."""
    known = None if shorter is None else dictionary.sparkSession.sparkContext.broadcast(mark(shorter, bits))

    def run(batches):
        for batch in larger(batches):
            yield phrases_in(batch, size, known and known.value, bits)

    counted = (dictionary.mapInArrow(run, "lang string, phrase string, times long").groupBy("lang", "phrase")
               .agg(F.sum("times").alias("f")).where(F.col("f") >= min_count))
    return materialize(counted.withColumn("size", F.lit(size)), "phrases")


def phrase_words(phrase: str = "phrase"):
    return F.split(F.col(phrase), " ")


def scored(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two words or more with the cut that scores lowest: lang, phrase, a, l, r, n, score."""
    words = phrase_words()
    cuts = counts.where("size > 1").select(
        "lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), words.alias("w"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("w", 1, F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("w", F.col("k") + 1, LONGEST), " ").alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    exact = "(1000 * cast(a as decimal(19,0)) * cast(n as decimal(19,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"
    both = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(F.broadcast(totals), "lang")
    both = both.withColumn("score", F.expr(exact))
    lowest = both.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    return lowest.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def inside_longer(counts: DataFrame) -> DataFrame:
    """For each phrase inside a longer frequent one, the count of the most frequent of those (``longer``)."""
    def parts(size: int) -> DataFrame:
        starts = F.sequence(F.lit(1), F.col("size") - size + 1)
        runs = F.transform(starts, lambda at: F.array_join(F.slice(phrase_words(), at, size), " "))
        return counts.where(F.col("size") > size).select("lang", "f", F.explode(runs).alias("phrase"))

    inner = reduce(DataFrame.unionByName, map(parts, range(2, LONGEST)))
    return inner.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, inside_percent: int = 100, lang: str = "lang",
                 text: str = "text", bitmap_bits: int = BITMAP_BITS) -> DataFrame:
    """The ``top`` phrases of two to five words per language that occur far more often than their parts would by chance.

    A phrase cut in two parts found l and r times among n words scores
    1000 a n / (l r), rounded down, where a counts the phrase itself; its
    lowest cut counts. Phrases found fewer than ``min_count`` times are left
    out, as are those inside a longer phrase with at least ``inside_percent``
    of their count. Letters A-Z are in lower case and no phrase crosses
    punctuation or a line end. Ties go to the more frequent phrase, then to
    byte order. Texts without a language form the language "und"; null texts
    are empty, and every row counts, also a repeated one.
    """
    dictionary = materialize(parse(docs, lang, text), "chunks")
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    levels = [count_phrases(dictionary, 1, None, min_count, bitmap_bits)]
    for size in range(2, LONGEST + 1):
        levels.append(count_phrases(dictionary, size, levels[-1], min_count, bitmap_bits))
    counts = reduce(DataFrame.unionByName, levels)
    found = scored(counts, totals).join(inside_longer(counts), ["lang", "phrase"], "left")
    found = found.where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark, folder: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
