import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplake.llm import bpe


@pytest.fixture(scope="module")
def real():
    from tokenizers import Tokenizer
    made = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    made.no_truncation()
    made.no_padding()
    return made


def ours(text):
    codec = bpe.encoder(bpe.read_vocabulary())
    data = codec.encode(text)
    return np.frombuffer(data, "<u4").tolist(), codec.decode(data).decode()


def check(real, text):
    ids = real.encode(text, add_special_tokens=False).ids
    assert ours(text) == (ids, real.decode(ids, skip_special_tokens=False)), repr(text)


@settings(max_examples=1500, deadline=None)
@given(st.one_of(st.text(max_size=40), st.text(alphabet="aeinrstho'sAB1. \n", max_size=60), st.text(alphabet="aan", max_size=30)))
def test_any_text_encodes_like_the_library(real, text):
    check(real, text)


def test_special_cases(real):
    for text in ["", " ", "\x1f\r", "it's THE<|endoftext|>end <|startoftext|>", "ΟΔΟΣ İstanbul é x\x1cy\x85z", "=" * 500,
                 "a" * 3000, "가 ½ ² १२ 漢字仮名", "<|endoftext|><|ENDOFTEXT|>", "don'tll'd 've"]:
        check(real, text)


def test_digest_over_tables(spark, sf_dir, real):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = bpe.encoded_documents(spark, sf_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = real.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256(real.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_odd_rows(odd_docs, no_docs):
    encoded = bpe.encode_texts(odd_docs)
    assert encoded.columns == [*odd_docs.columns, "tokens", "decoded"]
    assert encoded.where("octet_length(tokens) = 0 and decoded = ''").count() == 4
    assert bpe.encode_texts(no_docs).count() == 0
