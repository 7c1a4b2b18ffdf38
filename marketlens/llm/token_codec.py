"""Byte-pair encoding and decoding of whole texts with a word-end vocabulary.

A word's tokens are those of a shorter prefix plus one last token, so an
encoding is known from the last token at every prefix.  The distinct words of
a batch are walked in the order of a trie, depth first, and the last tokens
along the way are kept: what words have in common at their start is encoded
once.  A token may follow another only if the vocabulary's merges would not
have joined across their border; that test is remembered for each pair.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from marketlens.llm.staging import document_texts, read_corpus
from marketlens.llm.words import slices, split_words

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
REMEMBERED_PIECES = 300_000  # word pieces kept encoded between batches; beyond that the memory starts anew
REMEMBERED_PAIRS = 300_000
TEXT_BYTES = 4 << 20         # text encoded at once


# Most words have only characters that are normalised letter by letter; they are cut here, which is ten times
# as fast as by the library. The splitter is the one of this kind of vocabulary; Codec rejects others.
SPLITTER = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LETTERS = "a-zA-ZÀ-ÖØ-öø-įı-ſ"
COMMON = re.compile(f"[{LETTERS}!-@\\[-`{{-~]+")
COMMON_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+")


def byte_characters(char: str) -> str:
    """How byte-level vocabularies write a character's bytes: those without a visible Latin-1 form from 256 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return "".join(chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in char.encode())


BYTE_CHARACTERS = {c: byte_characters(chr(c)) for c in range(0xC0, 0x180)}


def endings(tokens: dict[str, int]) -> dict[str, int]:
    """The tokens and, as -1, the strings that only end one: where none is found, no longer token fits either."""
    return {name[i:]: -1 for name in tokens for i in range(1, len(name))} | tokens


def gathered(ends: np.ndarray, values: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``values[ends[c]:ends[c + 1]]`` of all ``codes``, one after the other, with their ends."""
    sizes = np.diff(ends)[codes]
    out = np.concatenate([[0], np.cumsum(sizes)])
    return out, values[np.arange(out[-1]) + np.repeat(ends[codes] - out[:-1], sizes)]


class Codec:
    """Encoder and decoder of one vocabulary in the JSON format of the ``tokenizers`` library.

    The library's own normaliser and splitter cut texts into words.
    """

    def __init__(self, definition: str):
        library, given = Tokenizer.from_str(definition), json.loads(definition)
        if given["model"].get("end_of_word_suffix") != WORD_END or given["decoder"] is not None:
            raise ValueError("a vocabulary with word ends and plain decoding is needed")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in given["added_tokens"]):
            raise ValueError("added tokens must be matched literally")
        if SPLITTER not in json.dumps(given["pre_tokenizer"], ensure_ascii=False).replace("\\\\", "\\"):
            raise ValueError("words must be split as by " + SPLITTER)
        self.normalise, self.cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.vocab = given["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in given["added_tokens"]}
        names = self.vocab | self.special
        self.names = [""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.names[i] = name
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.rank, self.parts, self.joins = [-1] * len(self.names), {}, {}
        for rank, pair in enumerate(given["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = self.vocab[left], self.vocab[right], self.vocab[left + right]
            self.joins[a, b] = rank
            if whole not in self.parts:
                self.parts[whole], self.rank[whole] = (a, b), rank
        # Tokens that the merges really make out of their own text.
        self.whole: set[int] = set()
        for name, i in sorted(self.vocab.items(), key=lambda x: self.rank[x[1]]):
            if i not in self.parts or (self.whole.issuperset(p := self.parts[i]) and self.border_holds(*p, self.rank[i])):
                self.whole.add(i)
        self.inner = endings({n: i for n, i in self.vocab.items() if i in self.whole and not n.endswith(WORD_END)})
        self.final = endings({n[: -len(WORD_END)]: i for n, i in self.vocab.items() if i in self.whole and n.endswith(WORD_END)})
        self.pairs: dict[int, bool] = {}
        self.forget()

    def forget(self) -> None:
        """Start the memory of encoded pieces anew: piece ``i`` has ``tokens[ends[i]:ends[i + 1]]``."""
        self.pieces, self.tokens, self.ends = {}, array("I"), array("Q", [0])

    def remember(self, piece: str, tokens: list[int]) -> None:
        self.pieces[piece] = len(self.pieces)
        self.tokens.extend(tokens)
        self.ends.append(len(self.tokens))

    def border_holds(self, a: int, b: int, before: float = float("inf")) -> bool:
        """Whether no merge joins across the border of ``a`` and ``b`` earlier than ``before``.

        Merges are undone from the last one back; of equal ranks the left one was made first.
        """
        while True:
            if self.joins.get((a, b), before) < before:
                return False
            if self.rank[a] > self.rank[b]:
                before = self.rank[a]
                a = self.parts[a][1]
            elif self.rank[b] >= 0:
                before = self.rank[b] + 1
                b = self.parts[b][0]
            else:
                return True

    def last_token(self, word: str, end: int, tokens: dict[str, int], last: list[int]) -> tuple[int, int]:
        """The last token of ``word[:end]`` and where it starts, given those of all shorter prefixes."""
        pairs = self.pairs
        for start in range(end - 1, -1, -1):
            token = tokens.get(word[start:end])
            if token is None:
                break
            if token < 0:
                continue
            if not start:
                return token, 0
            pair = last[start] << 32 | token
            holds = pairs.get(pair)
            if holds is None:
                if len(pairs) >= REMEMBERED_PAIRS:
                    pairs.clear()
                holds = pairs[pair] = self.border_holds(last[start], token)
            if holds:
                return token, start
        raise ValueError(f"the vocabulary lacks a character of {word!r}")

    def cut_word(self, word: str) -> list[str]:
        """The pieces that the library's normaliser and splitter make of a string, in byte characters."""
        if COMMON.fullmatch(word):
            pieces = COMMON_PIECES.findall(word.lower())
            return pieces if word.isascii() else [p.translate(BYTE_CHARACTERS) for p in pieces]
        return [p for p, _ in self.cut(self.normalise(word))] if word else []

    def encode_pieces(self, pieces: set[str]) -> None:
        """Encode distinct pieces, each a string of the vocabulary's byte characters, and remember them."""
        before = ""
        last, starts = [0], [0]  # by length of the prefix on the way to the current piece
        for piece in sorted(pieces):
            common, most = 0, min(len(last), len(piece)) - 1
            while common < most and before[common] == piece[common]:
                common += 1
            del last[common + 1 :], starts[common + 1 :]
            for end in range(common + 1, len(piece)):
                token, start = self.last_token(piece, end, self.inner, last)
                last.append(token)
                starts.append(start)
            token, at = self.last_token(piece, len(piece), self.final, last)
            tokens = [token]
            while at:
                tokens.append(last[at])
                at = starts[at]
            self.remember(piece, tokens[::-1])
            before = piece

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of distinct strings without white space, as ``(ends, tokens)``."""
        if len(self.pieces) > REMEMBERED_PIECES:
            self.forget()
        cut = []
        for word in words:
            if self.specials.search(word):
                texts, specials = self.specials.split(word), [[s] for s in self.specials.findall(word)]
                for special, in specials:
                    if special not in self.pieces:
                        self.remember(special, [self.special[special]])
                cut.append([p for text, special in zip(texts, [*specials, []]) for p in self.cut_word(text) + special])
            else:
                cut.append(self.cut_word(word))
        self.encode_pieces({p for pieces in cut for p in pieces}.difference(self.pieces))
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        codes = np.fromiter((self.pieces[p] for pieces in cut for p in pieces), np.int64, sizes.sum())
        ends, tokens = gathered(np.array(self.ends, np.int64), np.array(self.tokens, np.uint32), codes)
        return ends[np.concatenate([[0], np.cumsum(sizes)])], tokens

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(offsets, ids)``: the tokens of text ``i`` are ``ids[offsets[i]:offsets[i + 1]]``."""
        offsets, codes, distinct = split_words(texts)
        ends, ids = gathered(*self.encode_words(distinct.to_pylist()), codes)
        return ends[offsets], ids

    def decode(self, ids: np.ndarray) -> str:
        """Tokens with a space between them, special ones too, as vocabularies without a decoder are read."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


def read_vocabulary(path: str | None = None) -> str:
    """A vocabulary file's text; by default that of the folder in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def token_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode the tokens again.

    A null text is an empty one and has no tokens.  Rows with the same text or
    the same id are encoded each for itself; an empty table gives an empty one.

    Returns ``doc_id, n_tokens, ids_sha256`` (of the ids as little-endian
    32-bit numbers), ``decoded_sha256`` and the ``ids`` themselves.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)  # one for each task, so that a reused worker keeps no memory of it
        for batch in slices(batches, most=TEXT_BYTES):
            offsets, ids = codec.encode(batch["text"])
            ids = ids.astype("<u4")
            each = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.diff(offsets)), pa.array([hashlib.sha256(x).hexdigest() for x in each], pa.string()),
                pa.array([hashlib.sha256(codec.decode(x).encode()).hexdigest() for x in each], pa.string()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])

    texts = document_texts(docs, id_col, text_col)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's tokens and of what they decode to."""
    return token_documents(read_corpus(spark, tables_dir), read_vocabulary()).drop("ids")
