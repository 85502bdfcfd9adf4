"""Byte-pair encoding against the tokenizer library, and the round trip."""

import base64
import hashlib
import random

import pytest
import tiktoken

from nestlake.llm import byte_pairs
from nestlake.sources.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Made up for the tests: missing, empty, blank, very long, repeated and non-Latin texts, and a special token's string.
ODD = [
    None, "", " ", " \n\t ", "a", "it's we'll  they'RE 'sure ''s '", "x" * 3000, "ab" * 2000 + " " * 50 + "end", "漢字 🎉 é ß 　Ж½ ৩",
    "<|endoftext|> as text", *["same text twice"] * 2, "tab\tand\r\nlines\n\n\n  next", "none of it ends " * 9000,
]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.load_ranks(byte_pairs.ranks_path())


@pytest.fixture(scope="module")
def library():
    with open(byte_pairs.ranks_path(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")


def test_ids_are_those_of_the_library(spark, ranks, library):
    draw = random.Random(5)
    signs = [*"aabst're vemld'  \n\t19½é漢🎉.-'s", " ", "՘", "'ll", " the", "\r\n"]
    texts = ODD + ["".join(draw.choices(signs, k=draw.randint(1, 80))) for _ in range(2000)]
    for r in byte_pairs.encode_texts(frame(spark, texts), ranks).collect():
        assert r.tokens == library.encode_ordinary(r.text or ""), r.text


def test_decoding_gives_the_text_back(spark, ranks):
    encoded = byte_pairs.encode_texts(frame(spark, ODD), ranks, decoded="again")
    rows = byte_pairs.decode_texts(encoded, ranks).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        assert bytes(r.again) == bytes(r.decoded) == (r.text or "").encode()
    nothing = spark.createDataFrame([(None,), ([],)], "tokens array<int>")
    assert [r.decoded for r in byte_pairs.decode_texts(nothing, ranks).collect()] == [None, b""]
    assert byte_pairs.encode_texts(frame(spark, ODD).limit(0), ranks).count() == 0


def test_document_digests(spark, sf0001, library):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, sf0001, "documents").select("doc_id", "text").collect()}
    rows = byte_pairs.document_tokens(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
