"""Encoding and decoding against the public tokenizers library. All texts are made up."""

import hashlib
import os
import random
import struct

import pyarrow as pa
from tokenizers import Tokenizer

from marketlens.llm import token_codec

PARTS = ["Été", "ŁÓDŹ", "×", "÷", "ŉ", "ſ", "ª", "µ", "Straße'S", "naïve,", "it'LL", "@~", "<|endoftext|>", "<|startoftext|>", "<|endoftext", "'s", "'RE", "'", " ", "\n", "\t", "\xa0", "　", "\x1c", "é", "é", "́",
         "ΑΣ", "Σ", "İ", "ß", "ﬁ", "12", "७", "\U0001f600", "中文", "the", "ING", "tion", "xqz", "!!", "##", "</w>", "\x00", "\x7f", "﻿", "a", "b"]


def odd_texts(n: int) -> list:
    rng = random.Random(8)
    letters = [chr(rng.randrange(97, 123)) for _ in range(60_000)]
    return [None, "", " ", "".join(letters[:3000]), "a" * 5000, "ab " * 20_000, " ".join("".join(letters[i:i + 9]) for i in range(0, 60_000, 7))] + [
        "".join(rng.choice(PARTS) for _ in range(rng.randrange(20))) for _ in range(n)]


def expected(texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_codec.VOCABULARY))
    library.no_truncation()
    library.no_padding()
    for text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        yield ids, library.decode(ids, skip_special_tokens=False)


def test_tokens_are_those_of_the_library():
    texts = odd_texts(4000)
    codec = token_codec.Codec(token_codec.read_vocabulary())
    offsets, ids = codec.encode(pa.array(texts, pa.string()))
    for i, (want, text) in enumerate(expected(texts)):
        got = ids[offsets[i]:offsets[i + 1]]
        assert got.tolist() == want, texts[i]
        assert codec.decode(got) == text


def test_digests_and_arrays_of_documents(spark):
    texts = odd_texts(200)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    got = {r.doc_id: r for r in token_codec.token_documents(docs, token_codec.read_vocabulary()).collect()}
    for i, (want, text) in enumerate(expected(texts)):
        assert got[i].ids == want
        assert got[i].n_tokens == len(want)
        assert got[i].ids_sha256 == hashlib.sha256(struct.pack(f"<{len(want)}I", *want)).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert token_codec.token_documents(docs.limit(0), token_codec.read_vocabulary()).count() == 0
