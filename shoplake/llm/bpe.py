"""Exact byte-pair encoding in linear time, and decoding through an offset table.

The encoder walks a word with the longest vocabulary tokens that an
Aho-Corasick automaton found at each position. A token is accepted if it is
compatible with the one before it, that is, if merging their joined text by
rank would give exactly these two; otherwise a shorter token is tried, and
failing that the walk steps back. Positions that led nowhere are marked, so
each is left once. A sequence in which all neighbours are compatible is the
one that merging produces. Compatibility of each pair is worked out once and
kept in a table.

The vocabulary is a ``tokenizers`` JSON file: byte symbols with an
end-of-word suffix, lower case, white space dropped.
"""

from __future__ import annotations

import json
import os
import re
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm.texts import map_texts

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
ENDED = 0x1000  # added to a word's last symbol, which the vocabulary writes with WORD_END
#: Letters and digits below U+0250, where composing characters changes nothing.
LETTERS = "a-zA-Z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f"
DIGITS = "0-9\xb2\xb3\xb9\xbc-\xbe"
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]|[^{LETTERS}{DIGITS}]+")
#: str.split() also splits at these four, which are not white space to the tokenizer.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
REMEMBERED = 150_000  # chunks of text, per worker process
LONG = 48  # characters; longer chunks are rare and not remembered
NEVER = 1 << 30


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or the next one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class Encoder:
    """Encodes and decodes with one vocabulary; kept once per worker process."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.ids = {self.ended(t): i for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.texts = {i: t for t, i in self.ids.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        rank, parts = {}, {}
        for at, (left, right) in enumerate(merges):
            # only a merge's right part can end a word
            pair = self.ids[left], self.ids[self.ended(right)]
            rank[pair] = at
            parts[self.ids[self.ended(left + right)]] = pair
        self.rank, self.parts = rank, parts
        self.lengths = [0] * (max(self.texts) + 1)
        for token, text in self.texts.items():
            self.lengths[token] = len(text)
        self.compatible: dict[int, bool] = {}
        self.shorter: dict[int, int | None] = {}
        self.found = ahocorasick.Automaton()
        for text, token in self.ids.items():
            self.found.add_word(text, token)
        self.found.make_automaton()
        self.symbols = byte_symbols()
        self.marks = re.compile("|".join(map(re.escape, self.special))) if self.special else None
        self.known: dict[str, bytes] = {}  # chunks
        self.pieces: dict[str, list[int]] = {}
        library = Tokenizer.from_str(vocabulary)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.decoding = self.offset_table(spec["model"]["vocab"] | self.special)

    @staticmethod
    def ended(token: str) -> str:
        if not token.endswith(WORD_END) or token == WORD_END:
            return token
        token = token.removesuffix(WORD_END)
        return token[:-1] + chr(ord(token[-1]) + ENDED)

    # ---------------------------------------------------------------- pairs
    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The symbols that stood at one edge of ``token`` while it was merged, each with the rank that ended it."""
        found, until = [], NEVER
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found[::-1]
            until = self.rank[self.parts[token]]
            token = self.parts[token][side]

    def fits(self, left: int, right: int) -> bool:
        """Whether merging by rank leaves the boundary between these two tokens alone."""
        a, b, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            across = self.rank.get((x, y), NEVER)
            # of equal ranks the leftmost merge comes first
            if across < x_until and across <= y_until:
                return False
            if x_until == y_until == NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        if token not in self.shorter:
            text = self.texts[token]
            self.shorter[token] = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), None)
        return self.shorter[token]

    # -------------------------------------------------------------- encoding
    def encode_piece(self, text: str) -> list[int]:
        """Token ids of one piece, given as byte symbols of which the last is marked as the word's end."""
        size, lengths, compatible = len(text), self.lengths, self.compatible
        longest = [0] * size
        for last, token in self.found.iter(text):
            longest[last + 1 - lengths[token]] = token
        tokens: list[int] = []
        dead = set()
        at, before = 0, -1
        token = longest[0]
        while True:
            end = at + lengths[token]
            if end not in dead:
                if before < 0:
                    fits = True
                else:
                    pair = before << 32 | token
                    fits = compatible.get(pair)
                    if fits is None:
                        if len(compatible) >= REMEMBERED:
                            compatible.clear()
                        fits = compatible[pair] = self.fits(before, token)
                if fits:
                    tokens.append(token)
                    if end == size:
                        return tokens
                    at, before, token = end, token, longest[end]
                    continue
            shorter = self.next_shorter(token)
            while shorter is None:  # nothing fits here: step back and shorten the token before
                dead.add(at)
                token = tokens.pop()
                at -= lengths[token]
                shorter = self.next_shorter(token)
                before = tokens[-1] if tokens else -1
            token = shorter

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids, as little-endian unsigned 32-bit integers, of text without white space."""
        if max(chunk, default="") < "\u0250":
            pieces = PIECES.findall(chunk.lower())
            if not (chunk.isascii() and chunk.isprintable()):
                pieces = ["".join([self.symbols[b] for b in piece.encode()]) for piece in pieces]
        else:  # by the vocabulary's own normal form and character classes
            pieces = [piece for piece, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(chunk))]
        ids = []
        for piece in pieces:
            found = self.pieces.get(piece)
            if found is None:
                found = self.encode_piece(piece[:-1] + chr(ord(piece[-1]) + ENDED))
                if len(piece) <= LONG:
                    if len(self.pieces) >= REMEMBERED:
                        self.pieces.clear()
                    self.pieces[piece] = found
            ids += found
        data = pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= LONG:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[chunk] = data
        return data

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if "<|" in text and self.marks and self.marks.search(text):
            out, at = [], 0
            for mark in self.marks.finditer(text):
                out += [self.encode_plain(text[at : mark.start()]), np.array([self.special[mark[0]]], "<u4").tobytes()]
                at = mark.end()
            return b"".join([*out, self.encode_plain(text[at:])])
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        chunks = WHITE.split(text) if SEPARATORS.search(text) else text.split()
        known, slow = self.known, self.encode_chunk
        return b"".join([known[c] if c in known else slow(c) for c in chunks])

    # -------------------------------------------------------------- decoding
    @staticmethod
    def offset_table(tokens: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """All token texts one after another, each with a space behind it, and where each id's text starts."""
        texts = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            texts[i] = token.encode() + b" "
        return np.frombuffer(b"".join(texts), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in texts])))

    def decode(self, ids: bytes) -> bytes:
        """The tokens' texts in UTF-8, separated by spaces, as this vocabulary (which names no decoder) defines it."""
        data, starts = self.decoding
        ids = np.frombuffer(ids, "<u4").astype(np.int64)
        if not len(ids):
            return b""
        lengths = starts[ids + 1] - starts[ids]
        ends = np.cumsum(lengths)
        at = np.repeat(starts[ids] - (ends - lengths), lengths)
        at += np.arange(ends[-1])
        return data[at].tobytes()[:-1]


_ENCODERS: dict[int, Encoder] = {}


def encoder(vocabulary: str) -> Encoder:
    """The encoder for a vocabulary file's content, built once per process."""
    key = hash(vocabulary)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(vocabulary)
    return _ENCODERS[key]


def read_vocabulary(path: str | None = None) -> str:
    """The content of a vocabulary file, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, vocabulary: str | None = None, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``tokens`` (ids as little-endian unsigned 32-bit integers) and ``decoded``.

    ``vocabulary`` is a file path on the machine that submits the job. Null
    and empty texts have no tokens and decode to the empty string.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))  # one vocabulary file, 2 MB

    def make():
        codec = encoder(shared.value)

        def work(texts):
            tokens = [codec.encode(t) for t in texts]
            return [pa.array(tokens, pa.binary()), pa.array([codec.decode(t) for t in tokens], pa.binary()).cast(pa.string())]
        return work

    return map_texts(docs, make, "tokens binary, decoded string", text, keep)


def token_digest(encoded: DataFrame) -> DataFrame:
    return encoded.select("doc_id", F.expr("octet_length(tokens) div 4").cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark, folder: str) -> DataFrame:
    """Per document: its number of tokens and digests of its token ids and of the text decoded from them."""
    return token_digest(encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id"]))
