"""Benchmark passages in documents, also when reworded.

Texts are read as overlapping passages.  Words that the benchmark uses are
weighted by how rare they are among all documents.  A randomised singular value
decomposition of the benchmark's weighted passages gives a latent space; its
products run as Spark jobs over the benchmark, and only the directions come
together.  Every passage of every document gets a place in that space and is
compared with all benchmark passages, block by block.  Those with a high cosine
are candidates; a candidate counts if enough of the benchmark item's words
stand in the document in the same order, and its answer too where there is one.

A benchmark item that is longer than a passage is looked for by overlapping
pieces; where some are found, the whole of it is compared.  A benchmark that is
too large for one broadcast is searched for in parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.staging import document_texts, read_corpus, staged
from marketlens.llm.words import LETTERS_AND_DIGITS, mapped, slices, split_words

HALF_PASSAGE = 16        # passages are twice as long and start at every half
DIRECTIONS = 96
OVERSAMPLED = 10         # further random directions, which make the first ones exact
PRODUCTS = 3             # with all benchmark passages
MIN_COSINE = 0.6
MIN_COMMON = 0.6         # share of a benchmark item's words found in order
PART_CHARACTERS = 20_000_000  # of the benchmark that workers hold at once
CELLS = 4_000_000        # cosines worked out at once
WORDS_OF_SUM = 4096      # words whose sums are added up in one group


def common_in_order(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, by one addition of ``len(a)`` bits for each word of ``b``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = left = (1 << len(a)) - 1
    for word in b.tolist():
        if word in places:
            here = left & places[word]
            left = (left + here | left - here) & every
    return len(a) - left.bit_count()


def passages(offsets: np.ndarray, codes: np.ndarray, places: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(text, start, place)`` of all passages, at most ``most`` at once; a place is the sum of its words' places.

    Words outside the vocabulary have the code -1 and so the last place, which is 0.
    """
    halves = -(-np.diff(offsets) // HALF_PASSAGE)
    text = np.repeat(np.arange(len(halves)), halves)
    starts = offsets[text] + (np.arange(len(text)) - (np.cumsum(halves) - halves)[text]) * HALF_PASSAGE
    for first in range(0, len(text), most):
        here = slice(first, first + most + 1)  # one more, as the second half of the last passage
        own = np.zeros((len(starts[here]), places.shape[1]), np.float32)
        for i in range(HALF_PASSAGE):
            at = starts[here] + i
            own += places[np.where(at < offsets[text[here] + 1], codes[np.minimum(at, len(codes) - 1)], -1)]
        both = own.copy()
        both[:-1] += own[1:] * (text[here][1:] == text[here][:-1])[:, None]
        yield text[here][:most], starts[here][:most], both[:most]


def pieces_of(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``(item, start)`` of the pieces of each item, as long as documents' passages and starting at every half."""
    starts = [np.arange(0, max(1, len(w) - HALF_PASSAGE), HALF_PASSAGE) for w in words]
    return np.repeat(np.arange(len(words)), [len(s) for s in starts]), np.concatenate([*starts, np.zeros(0, np.int64)]).astype(np.int64)


@dataclass(frozen=True)
class Benchmark:
    """Benchmark passages as numbers: word ``i`` of the vocabulary has weights ``places[i]`` in the latent space."""

    ids: pa.Array
    words: list[np.ndarray]
    distinct: list[frozenset[int]]  # the same words of each item once
    answers: list[np.ndarray]
    vocabulary: pa.Array
    places: np.ndarray
    pieces: np.ndarray
    item_of: np.ndarray     # the item that each piece belongs to
    piece_from: np.ndarray  # and the word of it that the piece starts at

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float]]:
        """``(text, item, cosine, share of the item's words in order)`` of each match."""
        offsets, codes = coded(texts, self.vocabulary)
        near: dict[tuple[int, int], list[tuple[int, float]]] = {}  # where the item would start, by its pieces
        for texts_of, starts, at in passages(offsets, codes, self.places, max(64, CELLS // max(len(self.pieces), DIRECTIONS))):
            cosines = at / np.maximum(np.linalg.norm(at, axis=1, keepdims=True), 1e-9) @ self.pieces.T
            passage, piece = np.nonzero(cosines >= MIN_COSINE)
            found = (texts_of[passage], self.item_of[piece], starts[passage] - self.piece_from[piece], cosines[passage, piece])
            for text, item, start, cosine in zip(*[f.tolist() for f in found]):
                near.setdefault((text, item), []).append((start, cosine))
        bounds = offsets.tolist()
        for (text, item), starts in near.items():
            words, distinct, best = self.words[item], self.distinct[item], (0.0, 0.0)
            for first, last, cosine in joined(starts, len(words) // 4):
                end = last + max(len(words), 2 * HALF_PASSAGE) + len(words) // 2
                region = codes[max(bounds[text], first - len(words) // 2) : max(bounds[text], min(bounds[text + 1], end))]
                missing = len(distinct) - len(distinct.intersection(region.tolist()))
                if len(words) - missing < MIN_COMMON * len(words):
                    continue  # too few in any order
                share = common_in_order(words, region) / len(words)
                if share >= MIN_COMMON and share > best[1] and np.isin(self.answers[item], region).all():
                    best = cosine, share
            if best[1]:
                yield text, item, *best


def joined(starts: list[tuple[int, float]], width: int) -> Iterator[tuple[int, int, float]]:
    """``(first, last, greatest cosine)`` of starts that are at most ``width`` words apart."""
    group: list[tuple[int, float]] = []
    for start in sorted(starts):
        if group and start[0] - group[0][0] > width:
            yield group[0][0], group[-1][0], max(c for _, c in group)
            group = []
        group.append(start)
    yield group[0][0], group[-1][0], max(c for _, c in group)


def coded(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words as places in the vocabulary, -1 for others, with the texts' offsets."""
    offsets, codes, distinct = split_words(mapped(texts, LETTERS_AND_DIGITS))
    known = pc.fill_null(pc.index_in(distinct, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
    return offsets, known[codes] if len(known) else codes


def document_counts(docs: DataFrame, vocabulary: pa.Array) -> tuple[np.ndarray, int]:
    """In how many documents each word of the vocabulary occurs, and how many documents there are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(len(vocabulary) + 1, np.int64), 0
        for batch in slices(batches):
            offsets, codes = coded(batch["text"], vocabulary)
            pairs = np.repeat(np.arange(batch.num_rows), np.diff(offsets)) * (len(vocabulary) + 1) + codes + 1
            once = np.unique(pairs[codes >= 0])
            seen += np.bincount(once % (len(vocabulary) + 1), minlength=len(seen))
            n += batch.num_rows
        seen[0] = n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    counts[rows["word"].to_numpy()] = rows["n"].to_numpy()
    return counts[1:], int(counts[0])


def product(texts: DataFrame, vocabulary: pa.Array, weight: np.ndarray, base: np.ndarray) -> np.ndarray:
    """``A' A base`` for the matrix ``A`` of weighted passages of ``texts`` by words, of which each task sees its own rows."""
    width = base.shape[1]
    shared = texts.sparkSession.sparkContext.broadcast(
        (vocabulary, weight, np.vstack([base * weight[:, None], np.zeros((1, width))]).astype(np.float32)))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, places = shared.value
        sums = np.zeros((len(known), width), np.float32)
        for batch in slices(batches):
            offsets, codes = coded(batch["text"], known)
            for text, starts, at in passages(offsets, codes, places, CELLS // width):
                for i in range(2 * HALF_PASSAGE):
                    inside = np.flatnonzero(starts + i < offsets[text + 1])
                    inside = inside[codes[starts[inside] + i] >= 0]
                    np.add.at(sums, codes[starts[inside] + i], at[inside])
        sums *= weights[:, None]
        chunks = range(0, len(known), WORDS_OF_SUM)
        yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.int64()), pa.array([sums[c : c + WORDS_OF_SUM].tobytes() for c in chunks], pa.binary())],
                                         ["first", "sums"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(s.as_buffer(), np.float32) for c in parts["sums"].chunks for s in c)
        return pa.table({"first": parts["first"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "first long, sums binary"
    rows = texts.select("text").mapInArrow(multiply, schema).groupBy("first").applyInArrow(add, schema).toArrow().sort_by("first")
    found = b"".join(s.as_py() for s in rows["sums"])
    return np.frombuffer(found, np.float32).reshape(-1, width) if found else np.zeros_like(base)


def latent_directions(texts: DataFrame, vocabulary: pa.Array, weight: np.ndarray, k: int = DIRECTIONS) -> np.ndarray:
    """The ``k`` directions (words by ``k``) along which the weighted passages of ``texts`` are largest."""
    base = np.random.default_rng(5).standard_normal((len(vocabulary), min(k + OVERSAMPLED, len(vocabulary))), np.float32)
    for _ in range(PRODUCTS):
        base = np.linalg.qr(base)[0]
        image = product(texts, vocabulary, weight, base)
        squares, turn = np.linalg.eigh(base.T @ image)  # squares of the singular values, ascending
        directions, base = base @ turn[:, ::-1][:, :k], image
    return directions[:, squares[::-1][:k] > 1e-6 * max(squares.max(), 1e-9)]


def prepare(docs: DataFrame, items: DataFrame) -> Benchmark:
    """Weigh the words of ``items`` (``id, text, answer``) by all documents.  Items without words are left out."""
    given = items.toArrow()
    texts = pa.concat_arrays([c.cast(pa.large_string()) for name in ("text", "answer") for c in given[name].chunks] or [pa.array([], pa.large_string())])
    offsets, codes, vocabulary = split_words(mapped(texts, LETTERS_AND_DIGITS))
    every = [codes[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    real = [i for i in range(len(given)) if len(every[i])]
    words = [every[i] for i in real]
    places = np.zeros((len(vocabulary) + 1, 1), np.float32)
    if words:
        counts, n = document_counts(docs, vocabulary)
        weight = np.log((n + 1) / np.maximum(counts, 1)).astype(np.float32)  # hardly any for words that all texts use
        places = np.pad(latent_directions(items, vocabulary, weight) * weight[:, None], ((0, 1), (0, 0))).astype(np.float32)
    item_of, piece_from = pieces_of(words)
    pieces = np.zeros((len(item_of), places.shape[1]), np.float32)
    for piece, i, at in zip(pieces, item_of, piece_from):
        piece[:] = places[words[i][at : at + 2 * HALF_PASSAGE]].sum(0)
    return Benchmark(
        pa.chunked_array(given["id"].chunks, given["id"].type).take(pa.array(real, pa.int64())).combine_chunks(), words, [frozenset(w.tolist()) for w in words],
        [every[len(given) + i] for i in real], vocabulary, places,
        pieces / np.maximum(np.linalg.norm(pieces, axis=1, keepdims=True), 1e-9), item_of, piece_from)


def parts(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", answer_col: str | None = None) -> list[DataFrame]:
    """The distinct benchmark items as tables of ``id, text, answer``, none much larger than workers can hold."""
    answer = F.coalesce(F.col(answer_col), F.lit("")) if answer_col else F.lit("")
    items = staged(benchmark.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), answer.alias("answer"))
                   .distinct(), "benchmark-items")
    n = 1 + (items.agg(F.sum(F.length("text") + F.length("answer"))).first()[0] or 0) // PART_CHARACTERS
    return [items.where(F.pmod(F.xxhash64("id", "text", "answer"), F.lit(n)) == i) for i in range(n)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """``(doc_id, item_id, cosine, common)`` for every benchmark item that a document holds.

    ``common`` is the share of the item's words that the document has in
    order.  Documents without such an item have no row; null and empty texts
    hold none.  Repeated rows of the benchmark count once; of documents, each
    row is searched by itself, whatever its id.
    """
    texts = document_texts(docs, id_col, text_col)
    return reduce(DataFrame.unionByName, [leaks_of(texts, items) for items in parts(benchmark, item_col, item_text_col, answer_col)])


def leaks_of(texts: DataFrame, items: DataFrame) -> DataFrame:
    """The matches of one part of the benchmark."""
    shared = texts.sparkSession.sparkContext.broadcast(prepare(texts, items))
    kinds = [texts.schema["doc_id"].dataType.simpleString(), items.schema["id"].dataType.simpleString()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches):
            found = list(known.search(batch["text"]))
            text, item = [pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(text), "item_id": known.ids.take(item),
                "cosine": pa.array([f[2] for f in found], pa.float64()), "common": pa.array([f[3] for f in found], pa.float64())})

    return texts.mapInArrow(search, f"doc_id {kinds[0]}, item_id {kinds[1]}, cosine double, common double")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns.

    Each row is judged by its own text where it is read; no row is moved.
    """
    texts = document_texts(docs)
    return reduce(without_leaks, [texts.sparkSession.sparkContext.broadcast(prepare(texts, items)) for items in parts(benchmark)], docs)


def without_leaks(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """The rows of ``docs`` that hold no item of one part of the benchmark."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            clean = np.ones(batch.num_rows, bool)
            clean[[found[0] for found in shared.value.search(pc.fill_null(batch["text"], ""))]] = False
            yield batch.filter(pa.array(clean))

    return docs.mapInArrow(keep, docs.schema)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in the documents."""
    return find_leaks(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "benchmark"))
