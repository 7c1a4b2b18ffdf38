"""Text quality by a vote of similar labelled texts.

A text is described by how its characters follow each other (kinds of
characters, three at a time) and by how its words repeat.  A singular value
decomposition of labelled texts finds the few directions in which they
differ.  The labelled texts' places along these directions are broadcast;
every text is compared with all of them, block by block, and its score is the
mean of their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.staging import document_texts, read_corpus
from marketlens.llm.words import plain, slices, split_words

MAX_LABELLED = 6_000  # labelled texts that are learnt from, a random sample beyond that; also the bound of the broadcast
DIRECTIONS = 48
SHARPNESS = 30.0      # how much more a closer text counts
BLOCK = 512           # texts compared with the labelled ones at once

KINDS_OF_CHARACTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".", ",;:", "!?", "#$%&*@~^", "|/\\_=+<>", "'\"()[]{}-`")
KIND = np.zeros(256, np.int16)  # all others, and letters beyond ASCII, are like small letters
for _i, _characters in enumerate(KINDS_OF_CHARACTERS, 1):
    KIND[list(_characters.encode())] = _i
N_KINDS = len(KINDS_OF_CHARACTERS) + 1
DISTANCES = (1, 2, 3, 4, 5, 6, 7, 8)


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: square roots of the shares of each three kinds of characters, and shares of repeated words."""
    texts = plain(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
    kinds = KIND[np.frombuffer(texts.buffers()[2] or b"", np.uint8)]
    threes = kinds[:-2] * N_KINDS**2 + kinds[1:-1] * N_KINDS + kinds[2:]
    out = np.zeros((len(texts), N_KINDS**3 + len(DISTANCES) + 1), np.float32)
    word_offsets, words, _ = split_words(texts)
    for i in range(len(texts)):
        here = threes[offsets[i] : max(offsets[i], offsets[i + 1] - 2)]
        if len(here):
            out[i, : N_KINDS**3] = np.sqrt(np.bincount(here, minlength=N_KINDS**3) / len(here))
        said = words[word_offsets[i] : word_offsets[i + 1]]
        for j, d in enumerate(DISTANCES):
            if len(said) > d:
                out[i, N_KINDS**3 + j] = np.mean(said[d:] == said[:-d])
    out[:, -1] = 1 / np.sqrt(1 + np.diff(word_offsets))
    return out


@dataclass(frozen=True)
class Electorate:
    """Labelled texts along the directions, and how others get there."""

    centre: np.ndarray
    directions: np.ndarray
    places: np.ndarray
    labels: np.ndarray

    def place(self, rows: np.ndarray) -> np.ndarray:
        at = (rows - self.centre) @ self.directions
        return at / np.maximum(np.linalg.norm(at, axis=1, keepdims=True), 1e-9)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Weighted mean label of the labelled texts for each row; without any labelled text, 0.5."""
        out = np.full(len(rows), 0.5)
        for at in range(0, len(rows) if len(self.labels) else 0, BLOCK):
            cosine = self.place(rows[at : at + BLOCK]) @ self.places.T
            weight = np.exp(SHARPNESS * (cosine - cosine.max(1, keepdims=True)))
            out[at : at + BLOCK] = np.clip(weight @ self.labels / weight.sum(1), 0, 1)
        return out


def learn(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> Electorate:
    """Learn from ``labels`` of ``(doc_id, label)``; rows without label are left out.

    At most ``most`` labelled texts are used, chosen by a hash of their ids.
    """
    chosen = labels.where("label is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "label").limit(most)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [r.tobytes() for r in features(batch["text"]).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch["label"]], ["row", "label"])

    known = docs.join(F.broadcast(chosen.withColumn("label", F.col("label").cast("double"))), "doc_id").select("text", "label")
    got = known.mapInArrow(describe, "row binary, label double").toArrow()
    rows = np.array([np.frombuffer(r.as_buffer(), np.float16) for c in got["row"].chunks for r in c], np.float32)
    if not len(rows):
        return Electorate(*[np.zeros(0)] * 4)
    centre = rows.mean(0)
    # Randomised decomposition: a few products with random directions span what differs most.
    span = (rows - centre).T @ np.random.default_rng(1).standard_normal((len(rows), DIRECTIONS + 8), np.float32)
    for _ in range(3):
        span = (rows - centre).T @ ((rows - centre) @ np.linalg.qr(span)[0])
    base = np.linalg.qr(span)[0]
    directions = base @ np.linalg.svd((rows - centre) @ base, full_matrices=False)[2].T[:, :DIRECTIONS]
    learnt = Electorate(centre, directions, np.zeros(0), np.zeros(0))
    return Electorate(centre, directions, learnt.place(rows), got["label"].to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  most: int = MAX_LABELLED) -> DataFrame:
    """``(doc_id, score)`` per document, from 0 (like texts labelled 0) to 1; null and empty texts get one too."""
    texts = document_texts(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(learn(texts, labels, most))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=4 << 20):
            parts = [batch.slice(i, 2048) for i in range(0, batch.num_rows, 2048)]
            for part in parts:
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(shared.value.scores(features(part["text"])))], ["doc_id", "score"])

    return texts.mapInArrow(vote, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are kept for measuring the scores: a third, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``; labels of documents held out aren't learnt from."""
    learnt = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, learnt).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't predicted to be of low quality, with all their columns.

    Each row is judged by its own text where it is read; no row is moved.
    """
    learnt = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    shared = docs.sparkSession.sparkContext.broadcast(learn(document_texts(docs), learnt))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=4 << 20):
            for part in (batch.slice(i, 2048) for i in range(0, batch.num_rows, 2048)):
                yield part.filter(pa.array(shared.value.scores(features(pc.fill_null(part["text"], ""))) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "labels"))
