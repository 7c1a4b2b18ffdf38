"""Long strings that occur more than once in a corpus, found and cut out byte by byte.

Every offset of a text gets the identifier of its bucket: texts from two
offsets on agree in their first bytes if their buckets agree.  Buckets start
with 8 bytes and are refined by pairing an offset's bucket with that of a
later offset, which doubles their length; each round reuses the buckets of
the last one.  An identifier depends on the bytes alone, so tasks agree on it
without a sort over the whole corpus.

A corpus has too many offsets to shuffle.  The windows of ``length`` bytes are
therefore taken in segments: neighbouring windows whose smallest anchor (a
bucket of half the length) is at the same place.  The anchor is the core of
its segment: a string that all its windows hold.  Where no other segment has
the core, no window is repeated; where another has the whole content, all
are.  Only segments between these cases are split into pieces, which are
compared in the same way, down to single windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.staging import document_texts, read_corpus, staged, staged_by

LENGTH = 400
FIRST_BUCKET = 8           # bytes in the first buckets
BLOCK = 2 ** 19            # windows of a long text that are taken at once
PLACE = np.uint64(2 * BLOCK - 1)
PIECES = 16, 1             # windows in the pieces of each later round
FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)  # odd, with well spread bits


def paired(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The bucket of two buckets in a row, well mixed."""
    ids = first * FACTORS[0] + later
    ids ^= ids >> np.uint64(32)
    ids *= FACTORS[1]
    ids ^= ids >> np.uint64(29)
    return ids


def bucket_ids(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each of the ascending ``lengths``, the bucket of every offset of ``data``."""
    grams = np.lib.stride_tricks.sliding_window_view(data, FIRST_BUCKET)
    ids, size, found = np.ascontiguousarray(grams).view("<u8").ravel(), FIRST_BUCKET, []
    ids = paired(ids, ids)
    for length in lengths:
        while 2 * size <= length:
            ids, size = paired(ids[:-size], ids[size:]), 2 * size
        rest = length - size
        found.append(paired(ids[:len(ids) - rest], ids[rest:]))
    return found


def smallest_in_row(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:])


def contents_of(windows: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Identifiers of runs of windows; the first and the last one cover all bytes of a run."""
    return paired(paired(windows[start], windows[start + size - 1]), size.astype(np.uint64)).view(np.int64)


def pieces(data: np.ndarray, length: int, width: int, place: int, start: int, size: int):
    """Split a segment into pieces of ``width`` windows, counted from the place of its anchor.

    Equal windows are equally far from their anchors, so they come into
    pieces with the same core.
    """
    cores, windows = bucket_ids(data[start:start + size + length - 1], length - width + 1, length)
    piece = (place - start - np.arange(size)) // width
    first = np.flatnonzero(np.diff(piece, prepend=-1))
    sizes = np.diff(first, append=size)
    core = cores[place - start - piece[first] * width].view(np.int64)
    return np.full(len(first), place), first + start, sizes, core, contents_of(windows, first, sizes)


def segments(data: np.ndarray, length: int, block: int):
    """Yield ``(place, start, size, core, content)`` arrays of the segments of each block of a text.

    No two windows of one segment are equal: their first smallest anchor
    would then be at two places.
    """
    anchor_length = length // 2
    for begin in range(0, len(data) - length + 1, block):
        anchors, windows = bucket_ids(data[begin:begin + block + length - 1], anchor_length, length)
        placed = (anchors & ~PLACE) | np.arange(len(anchors), dtype=np.uint64)
        place = (smallest_in_row(placed, length - anchor_length + 1) & PLACE).astype(np.int64)
        start = np.flatnonzero(np.diff(place, prepend=-1))
        size = np.diff(start, append=len(place))
        yield place[start] + begin, start + begin, size, anchors[place[start]].view(np.int64), contents_of(windows, start, size)


SEGMENT = ["row", "place", "start", "size", "core", "content"]
SEGMENT_SCHEMA = ", ".join(f"{name} long" for name in SEGMENT)


def bytes_of(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer(), np.uint8)


def batch_of(columns: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    joined = [np.concatenate(c) if c else np.empty(0, np.int64) for c in columns]
    return pa.record_batch([pa.array(c.astype(np.int64, copy=False)) for c in joined], names)


def segment_rows(length: int, block: int):
    def run(batches):
        for batch in batches:
            columns = [[] for _ in SEGMENT]
            for row, text in zip(batch["row"].to_numpy(), batch["text"]):
                for found in segments(bytes_of(text), length, block):
                    for column, values in zip(columns, (np.full(len(found[0]), row), *found)):
                        column.append(values)
            yield batch_of(columns, SEGMENT)
    return run


def piece_rows(length: int, width: int):
    def run(batches):
        for batch in batches:
            columns = [[] for _ in SEGMENT]
            for row, text, parts in zip(batch["row"].to_numpy(), batch["text"], batch["parts"]):
                data = bytes_of(text)
                for part in parts.as_py():
                    found = pieces(data, length, width, **part)
                    for column, values in zip(columns, (np.full(len(found[0]), row), *found)):
                        column.append(values)
            yield batch_of(columns, SEGMENT)
    return run


def compared(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of segments or pieces, those repeated as a whole, and those to split: one of each content
    whose core has other contents too."""
    # Cores are written before they are joined: a core that a large share of segments has can then be split.
    again = staged(found.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core"), "common-cores")
    common = staged(found.join(again, "core"), "common-segments")
    contents = staged(common.groupBy("core", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "place", "start", "size")).alias("one")), "segment-contents")
    whole = common.join(contents.where("copies > 1").select("core", "content"), ["core", "content"]).select("row", "start", "size")
    differing = staged(contents.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core"), "differing-cores")
    return whole, contents.join(differing, "core").select("one.*")


def merged_spans(parts: pa.ListScalar, length: int) -> list[tuple[int, int]]:
    """The maximal runs of bytes that windows cover, from starts of windows and how many follow each other."""
    if parts.values is None or not len(parts.values):
        return []
    start, size = (parts.values.field(i).to_numpy() for i in (0, 1))
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate((start + size + length - 1)[order])
    gap = np.flatnonzero(start[1:] > end[:-1])
    return list(zip(start[np.append(0, gap + 1)].tolist(), end[np.append(gap, len(end) - 1)].tolist()))


def cut_rows(length: int):
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in batches:
            spans, kept = [], []
            for text, parts in zip(batch["text"], batch["parts"]):
                found, data, at, rest = merged_spans(parts, length), memoryview(text.as_buffer()), 0, []
                for start, end in found:
                    rest.append(data[at:start])
                    at = end
                spans.append([{"start": a, "end": b} for a, b in found])
                kept.append(b"".join([*rest, data[at:]]))
            yield pa.record_batch([batch["doc_id"], pa.array([len(t.as_buffer()) for t in batch["text"]], pa.int64()),
                                   pa.array(spans, span), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])
    return run


def cut_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                         block: int = BLOCK) -> DataFrame:
    """One row per document with the bytes that no repeated string of ``length`` bytes covers.

    A string counts as repeated if it also starts anywhere else, be it in
    another document, in the same one or overlapping itself; all occurrences
    are cut.  Texts are taken as UTF-8, so a cut may fall inside a character.
    A null text is empty, texts below ``length`` bytes stay whole, and rows
    repeated under one id are documents of their own, which repeat each other.

    Returns ``doc_id, n_bytes, spans array<start, end>, kept binary``, with
    offsets in bytes and ends exclusive.  ``length`` is at least 32; ``block``,
    at most ``BLOCK``, bounds the memory a long text takes and not the result.
    """
    texts = staged(document_texts(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    # Texts are joined in every round and are most of what there is to move, so they are moved once.
    texts = staged_by(texts, "row", "texts-by-row")
    long_texts = texts.where(F.octet_length("text") >= length).select("row", F.col("text").cast("binary").alias("text"))
    found = staged(long_texts.mapInArrow(segment_rows(length, block), SEGMENT_SCHEMA), "text-segments")
    repeated, split = compared(found)
    for width in PIECES:
        parts = split.groupBy("row").agg(F.collect_list(F.struct("place", "start", "size")).alias("parts"))
        found = staged(long_texts.join(parts, "row").mapInArrow(piece_rows(length, width), SEGMENT_SCHEMA), "text-segments")
        whole, split = compared(found)
        repeated = repeated.union(whole)
    covered = repeated.groupBy("row").agg(F.collect_list(F.struct("start", "size")).alias("parts"))
    marked = texts.join(covered, "row", "left").select("doc_id", F.col("text").cast("binary").alias("text"), "parts")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(cut_rows(length), f"doc_id {id_type}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeated strings cover, and a digest of what is left."""
    return cut_repeated_strings(read_corpus(spark, tables_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
