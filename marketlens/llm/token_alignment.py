"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizers cut the same bytes, so a text falls apart wherever a token of
each ends at the same byte.  Such shared cuts are found by divide and conquer:
a common end near the middle is located by bisecting one list of ends with
the other's, then both halves are searched in the same way, and a stretch
without any is a group of its own.  All stretches of many texts are halved
together, level by level, on arrays.

Two tokens are linked where their bytes overlap.  How many documents hold a
linked pair is counted over the whole corpus: texts are aligned in blocks of a
few megabytes, each with a short list of its distinct pairs, and only these
lists are counted and sent back, however often a pair occurs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.staging import document_texts, read_corpus, staged
from marketlens.llm.words import slices

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXT_BYTES = 4 << 20  # text aligned at once; a longer text makes a block of its own

# How byte-level vocabularies of this kind split a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_BLANK = re.compile(r"\s{10000}")  # the faster library fails on much longer runs of white space


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 characters as themselves and the other bytes from 256 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _joined(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, values)`` of lists of ids."""
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
    return offsets, np.concatenate([np.zeros(0, np.int64), *[np.asarray(x, np.int64) for x in lists]]).astype(np.int64)


class ByteTokenizer:
    """A byte-level vocabulary in the JSON format of the ``tokenizers`` library; special tokens are plain text."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        self.library.no_truncation()
        self.library.no_padding()
        given = json.loads(definition)
        special, table = {t["content"] for t in given["added_tokens"]}, byte_of_character()
        ranks = {bytes(table[c] for c in name): i for name, i in given["model"]["vocab"].items() if name not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for name, i in ranks.items():
            self.bytes[i] = name

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _joined([self.library.encode(t, add_special_tokens=False).ids if LONG_BLANK.search(t) else self.fast.encode_ordinary(t)
                        for t in texts])


class PieceTokenizer:
    """A ``sentencepiece`` model, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.bytes = [bytes([int(n[3:-1], 16)]) if self.library.is_byte(i) else n.replace("▁", " ").encode()
                      for i, n in enumerate(names)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _joined(self.library.encode(texts, num_threads=1))


def shared_cuts(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens of both kinds end together.

    ``a`` and ``b`` are ascending ends of tokens over many texts written one
    after the other; text ``i`` has those up to ``a_ends[i]`` and ``b_ends[i]``,
    and its last ends are the same.  Returns the ends of all groups as
    positions in ``a`` and ``b``, exclusive and ascending.
    """
    a0, b0 = np.concatenate([[0], a_ends[:-1]]).astype(np.int64), np.concatenate([[0], b_ends[:-1]]).astype(np.int64)
    a1, b1 = a_ends.astype(np.int64), b_ends.astype(np.int64)
    some = a1 > a0
    a0, a1, b0, b1 = a0[some], a1[some], b0[some], b1[some]
    leaves = []
    while len(a0):
        one = (a1 - a0 == 1) | (b1 - b0 == 1)
        leaves.append((a1[one], b1[one]))
        a0, a1, b0, b1 = a0[~one], a1[~one], b0[~one], b1[~one]
        middle = (a0 + a1) // 2 - 1
        at, other = middle.copy(), np.full(len(middle), -1)
        # From the middle on, each list is bisected with the other's next end until they agree.
        search = np.arange(len(at))
        while len(search):
            j = np.searchsorted(b, a[at[search]])
            same = b[j] == a[at[search]]
            other[search[same]] = j[same]
            search, j = search[~same], j[~same]
            at[search] = np.searchsorted(a, b[j])
            search = search[at[search] < a1[search] - 1]
        # Where there is none up to the end, the same towards the start.
        search = np.flatnonzero(other < 0)
        at[search] = middle[search] - 1
        search = search[at[search] >= a0[search]]
        while len(search):
            j = np.searchsorted(b, a[at[search]], "right") - 1
            inside = j >= b0[search]
            search, j = search[inside], j[inside]
            same = b[j] == a[at[search]]
            other[search[same]] = j[same]
            search, j = search[~same], j[~same]
            at[search] = np.searchsorted(a, b[j], "right") - 1
            search = search[at[search] >= a0[search]]
        cut = other >= 0
        leaves.append((a1[~cut], b1[~cut]))
        a_cut, b_cut = at[cut] + 1, other[cut] + 1
        a0, a1 = np.concatenate([a0[cut], a_cut]), np.concatenate([a_cut, a1[cut]])
        b0, b1 = np.concatenate([b0[cut], b_cut]), np.concatenate([b_cut, b1[cut]])
    if not leaves:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.sort(np.concatenate(side)) for side in zip(*leaves))


@dataclass(frozen=True)
class Alignment:
    """Tokens of a block of texts, cut into groups.

    Text ``i`` has the ids ``a[a_ends[i - 1]:a_ends[i]]``, and so on; ``cuts_a``
    and ``cuts_b`` are the ends of groups among the ids, and ``group_ends``
    counts groups up to each text's end.
    """

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    bytes_a: np.ndarray
    bytes_b: np.ndarray
    cuts_a: np.ndarray
    cuts_b: np.ndarray
    group_ends: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(text, id a, id b)`` for every two tokens whose bytes overlap.

        Between two neighbouring ends of either kind lies exactly one such overlap.
        """
        ends = np.union1d(self.bytes_a, self.bytes_b)
        at_a = np.searchsorted(self.bytes_a, ends)
        return np.searchsorted(self.a_ends, at_a, "right"), self.a[at_a], self.b[np.searchsorted(self.bytes_b, ends)]


class Aligner:
    """Aligns lists of texts, made once for each task."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        self.kinds = ByteTokenizer(byte_definition), PieceTokenizer(piece_model)
        self.names = [pa.array(k.bytes, pa.large_binary()) for k in self.kinds]
        self.sizes = [np.array([len(x) for x in k.bytes]) for k in self.kinds]
        # Every id with each mark that may follow it.
        most = max(map(len, self.sizes))
        self.marked = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(most)], pa.large_string())
        self.most = most

    def _kept(self, texts: list[str], side: int, tokens: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Which texts' tokens, joined, are the text with a space before it."""
        offsets, ids = tokens
        data = np.asarray(pc.take(self.names[side], pa.array(ids)).buffers()[2] or b"").view(np.uint8)
        ends = np.concatenate([[0], np.cumsum(self.sizes[side][ids])])[offsets]
        return np.array([t != "" and data[i:j].tobytes() == b" " + t.encode() for t, i, j in zip(texts, ends, ends[1:])], bool)

    def align(self, texts: list[str | None]) -> Alignment:
        """Null and empty texts, and those that a tokenizer doesn't render byte for byte, get no tokens."""
        texts = [t or "" for t in texts]
        spaced = [" " + t if t else "" for t in texts]
        tokens = self.kinds[0].encode(spaced), self.kinds[1].encode(texts)
        good = self._kept(texts, 0, tokens[0]) & self._kept(texts, 1, tokens[1])
        sides = []
        for side, (offsets, ids) in enumerate(tokens):
            n = np.diff(offsets)
            ids = ids[np.repeat(good, n)]
            sides.append((ids, np.cumsum(np.where(good, n, 0)), np.cumsum(self.sizes[side][ids])))
        (a, a_ends, bytes_a), (b, b_ends, bytes_b) = sides
        cuts_a, cuts_b = shared_cuts(bytes_a, bytes_b, a_ends, b_ends)
        return Alignment(a, b, a_ends, b_ends, bytes_a, bytes_b, cuts_a, cuts_b, np.searchsorted(cuts_a, a_ends, "right"))

    def written(self, x: Alignment) -> list[memoryview]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        marks_a, marks_b = np.zeros(len(x.a), np.int64), np.zeros(len(x.b), np.int64)
        marks_a[x.cuts_a - 1], marks_b[x.cuts_b - 1] = 1, 2
        marks_b[x.b_ends[np.diff(x.b_ends, prepend=0) > 0] - 1] = 3
        group_a = np.repeat(np.arange(len(x.cuts_a)), np.diff(x.cuts_a, prepend=0))
        group_b = np.repeat(np.arange(len(x.cuts_b)), np.diff(x.cuts_b, prepend=0))
        order = np.zeros(len(x.a) + len(x.b), np.int64)
        order[np.arange(len(x.a)) + np.concatenate([[0], x.cuts_b])[group_a]] = x.a + marks_a * self.most
        order[np.arange(len(x.b)) + x.cuts_a[group_b]] = x.b + marks_b * self.most
        text = pc.take(self.marked, pa.array(order))
        if not len(order):
            return [memoryview(b"")] * len(x.a_ends)
        _, offsets, data = text.buffers()
        ends = np.frombuffer(offsets, np.int64)[np.concatenate([[0], x.a_ends + x.b_ends])]
        return [memoryview(data)[i:j] for i, j in zip(ends, ends[1:])]


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """The definitions of both tokenizers; by default from the folder in ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as a, open(os.path.join(folder, PIECE_VOCABULARY), "rb") as b:
        return a.read(), b.read()


def align_documents(docs: DataFrame, tokenizers: tuple[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's tokens and groups: ``doc_id, a_ids, b_ids, a_group_ends, b_group_ends``.

    Group ``k`` has the ids up to its ends, counted within the text.  Texts
    that are null, empty, or not rendered byte for byte have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in slices(batches, most=TEXT_BYTES):
            x = aligner.align(batch["text"].to_pylist())

            def lists(ends: np.ndarray, values: np.ndarray) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values, pa.int32()))

            groups = np.diff(x.group_ends, prepend=0)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], lists(x.a_ends, x.a), lists(x.b_ends, x.b),
                lists(x.group_ends, x.cuts_a - np.repeat(np.concatenate([[0], x.a_ends[:-1]]), groups)),
                lists(x.group_ends, x.cuts_b - np.repeat(np.concatenate([[0], x.b_ends[:-1]]), groups))],
                ["doc_id", "a_ids", "b_ids", "a_group_ends", "b_group_ends"])

    texts = document_texts(docs, id_col, text_col)
    return texts.mapInArrow(align, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, a_ids array<int>, b_ids array<int>, "
                                   "a_group_ends array<int>, b_group_ends array<int>")


def link_statistics(docs: DataFrame, tokenizers: tuple[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well each text's links agree with the whole corpus.

    A pair's count is the number of documents in which it is linked.  Returns
    ``doc_id, n_a, n_b, n_groups, n_links, n_best`` (links whose pair has the
    highest count of its first id), ``count_sum`` (over all links) and
    ``groups_sha256`` (of the groups as text; empty without tokens).  Rows
    repeated under one id are documents of their own; an empty table gives an
    empty one.
    """
    texts = document_texts(docs, id_col, text_col)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    id_arrow = texts.limit(0).toArrow().schema.field("doc_id").type
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    schema = pa.schema([("block", pa.int64()), ("doc_id", id_arrow), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                        ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("codes", pa.binary()), ("times", pa.binary()),
                        ("pairs", pa.list_(pa.int64())), ("held_by", pa.list_(pa.int32()))])

    def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(*shared.value), TaskContext.get().partitionId() << 32
        for batch in slices(batches, most=TEXT_BYTES):
            x = aligner.align(batch["text"].to_pylist())
            text, a, b = x.links()
            pairs, code = np.unique(a << 32 | b, return_inverse=True)
            own, times = np.unique(text * len(pairs) + code, return_counts=True)
            codes = (own % max(len(pairs), 1)).astype(np.uint32)
            ends = np.searchsorted(own, np.arange(batch.num_rows + 1) * len(pairs))
            digests = [hashlib.sha256(g).hexdigest() if len(g) else "" for g in aligner.written(x)]
            n_links = np.bincount(text, minlength=batch.num_rows)
            nothing, n = pa.nulls(batch.num_rows), batch.num_rows
            documents = [pa.array(np.full(n, block)), batch["doc_id"], pa.array(np.diff(x.a_ends, prepend=0)), pa.array(np.diff(x.b_ends, prepend=0)),
                         pa.array(np.diff(x.group_ends, prepend=0)), pa.array(n_links), pa.array(digests, pa.string()),
                         pa.array([codes[i:j].tobytes() for i, j in zip(ends, ends[1:])], pa.binary()),
                         pa.array([times[i:j].astype(np.uint32).tobytes() for i, j in zip(ends, ends[1:])], pa.binary()),
                         nothing.cast(schema.field("pairs").type), nothing.cast(schema.field("held_by").type)]
            yield pa.RecordBatch.from_arrays(documents, schema=schema)
            held_by = np.bincount(codes, minlength=len(pairs))
            summary = {"block": [block], "pairs": [pairs], "held_by": [held_by.astype(np.int32)]}
            yield pa.RecordBatch.from_arrays([pa.array(summary[f.name], f.type) if f.name in summary else pa.nulls(1, f.type) for f in schema], schema=schema)
            block += 1

    blocks = staged(texts.mapInArrow(in_blocks, f"block long, doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, "
                                                "groups_sha256 string, codes binary, times binary, pairs array<long>, held_by array<int>"),
                    "token-links")
    listed = blocks.where("pairs is not null").select("block", F.inline(F.arrays_zip("pairs", "held_by"))).withColumnRenamed("pairs", "pair")
    counts = listed.groupBy("pair").agg(F.sum("held_by").alias("count"))
    # One row per id of the first vocabulary at most.
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("highest"))
    known = counts.join(F.broadcast(highest), F.shiftright("pair", 32) == F.col("a")).select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    back = listed.select(F.col("block").alias("of_block"), "pair").join(known, "pair")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]

    def sums(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by("pair")
        count, best = pairs["count"].to_numpy(), pairs["best"].to_numpy()
        codes, times = (np.frombuffer(b"".join(documents[c].to_pylist()), np.uint32).astype(np.int64) for c in ("codes", "times"))
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(documents["codes"]).to_numpy() // 4)])

        def total(each: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.concatenate([[0], np.cumsum(each)])[ends]).astype(np.int64))

        return pa.table([*[documents[c] for c in columns], total(best[codes] * times), total(count[codes] * times), documents["groups_sha256"]],
                        [*columns, "n_best", "count_sum", "groups_sha256"])

    documents = blocks.where("pairs is null").drop("pairs", "held_by")
    return documents.groupBy("block").cogroup(back.groupBy("of_block")).applyInArrow(
        sums, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups and links of every document's tokens under both tokenizers."""
    return link_statistics(read_corpus(spark, tables_dir), read_tokenizers())
