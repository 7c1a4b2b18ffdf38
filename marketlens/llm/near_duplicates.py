"""Near duplicates: documents that share at least 80 % of their runs of five words.

A document is the set of its five-word shingles.  Shingles are hashed into
groups, and a document is a point with the number of its shingles in each
group.  Two documents can have no more shingles in common than the smaller
count of each group, summed over the groups; only pairs for which this bound
reaches the threshold are compared shingle by shingle.

Points are brought together by min-hash keys: a pair at the threshold has a
key in common but for one time in two million.  Documents with a common key,
and those with a common key to them, form a cluster.  Large clusters are dealt
into blocks, by size and then at random, and pairs of blocks are compared in
tasks of their own, so no cluster has to fit in one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import components
from marketlens.llm.staging import document_texts, read_corpus, staged
from marketlens.llm.words import LOWER_ASCII, grams, hashes, mapped, mix, slices, split_words

SHINGLE_WORDS = 5
PERCENT = 80              # two documents are linked from this share of common shingles on
KEYS, KEY_HASHES = 28, 4  # a pair at the threshold misses all keys with a chance of (1 - 0.8**4)**28
GROUPS = 64
BLOCK_SHINGLES = 400_000  # shingles of one block of a large cluster


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted: ``(offsets, hashes)``.

    Words are split at ASCII white space and A-Z are lower-cased.  A text of
    one to four words has one shingle, all of it.
    """
    offsets, codes, distinct = split_words(mapped(texts, LOWER_ASCII))
    words = hashes(distinct)[codes]
    starts, values = grams(offsets, words, SHINGLE_WORDS)
    rows = np.repeat(np.arange(len(texts)), np.diff(starts))
    n_words = np.diff(offsets)
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))
    whole = n_words[short].astype(np.uint64)  # of a hash that no five words have
    for i in range(SHINGLE_WORDS - 1):
        has = n_words[short] > i
        whole[has] = mix(whole[has], words[offsets[short[has]] + i])
    rows, values = np.concatenate([rows, short]), np.concatenate([values, whole])
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return np.searchsorted(rows[first], np.arange(len(texts) + 1)), values[first]


def min_hash_keys(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``KEYS`` numbers for each set that isn't empty; sets are alike as often as their keys are equal."""
    factors = np.random.default_rng(11).integers(2**63, size=KEYS * KEY_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.empty((KEYS, len(offsets)), np.uint64)
    for i in range(KEYS):
        key = np.full(len(offsets), i, np.uint64)
        for factor in factors[i * KEY_HASHES : (i + 1) * KEY_HASHES]:
            scrambled = values * factor
            scrambled ^= scrambled >> np.uint64(32)
            scrambled *= factor
            key = mix(key, np.minimum.reduceat(scrambled, offsets))
        keys[i] = key
    return keys.T


def sketches(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, same, keys)``; ``same`` is equal for equal sets, and null for empty ones."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=4 << 20):
            offsets, values = shingle_sets(batch["text"])
            full = np.flatnonzero(np.diff(offsets))
            keys, same = np.zeros((0, KEYS), np.uint64), np.zeros(batch.num_rows, np.uint64)
            if len(full):
                keys = min_hash_keys(offsets[full], values)
                same[full] = mix(np.add.reduceat(mix(values, values), offsets[full]), np.bitwise_xor.reduceat(values, offsets[full]))
            ends = np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)]) * KEYS
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.diff(offsets).astype(np.int64)), pa.array(same.astype(np.int64), mask=np.diff(offsets) == 0),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel().astype(np.int64)))],
                ["doc_id", "n_shingles", "same", "keys"])

    return docs.mapInArrow(sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, same long, keys array<long>")


def with_sets(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``shingles``, the sorted hashes as bytes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=4 << 20):
            offsets, values = shingle_sets(batch["text"])
            sets = pa.array([values[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch[c] if c != "text" else sets for c in batch.schema.names], names)

    names = [c if c != "text" else "shingles" for c in docs.columns]
    kinds = ", ".join(f"{n} {'binary' if n == 'shingles' else docs.schema[n].dataType.simpleString()}" for n in names)
    return docs.mapInArrow(cut, kinds)


def link_block(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join all linked sets of a block: pairs that are connected already aren't compared."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    counts = np.stack([np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=GROUPS) for s in sets]).astype(np.int32)
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    coded = np.split(codes, np.cumsum(sizes)[:-1])
    component, here = np.arange(len(sets)), np.zeros(len(distinct), bool)
    for at, a in enumerate(order):
        # Sizes are sorted, so partners are the sets after this one, up to the size at which 80 % can't be reached.
        stop = np.searchsorted(sizes[order], sizes[a] * 100 // PERCENT, "right")
        others = order[at + 1 : stop]
        others = others[component[others] != component[a]]
        if not len(others):
            continue
        bound = np.minimum(counts[others], counts[a]).sum(1)
        others = others[bound * (100 + PERCENT) >= PERCENT * (sizes[others] + sizes[a])]
        here[coded[a]] = True
        for b in others:
            common = np.count_nonzero(here[coded[b]])
            if component[b] != component[a] and 100 * common >= PERCENT * (sizes[a] + sizes[b] - common):
                component[component == component[b]] = component[a]
                yield a, b
        here[coded[a]] = False


def near_links(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect whatever is linked within ``clusters`` of ``(doc_id, cluster, n_shingles)``."""
    # Sizes that differ by more than a class have too few shingles in common.
    sized = clusters.withColumn("class", F.floor(F.log("n_shingles") / F.log(F.lit(100 / PERCENT))).cast("int"))
    total = sized.groupBy("cluster", "class").agg(F.sum("n_shingles").alias("shingles"))
    blocks = total.groupBy("cluster").agg(F.sum("shingles").alias("shingles"), F.map_from_entries(F.collect_list(F.struct(
        "class", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int")))).alias("blocks"))
    dealt = sized.join(blocks, "cluster").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.element_at("blocks", F.col("class"))).cast("int"))
    own = F.struct(F.col("class").alias("class"), F.col("own").alias("block"))
    partners = F.flatten(F.transform(F.array(*[F.col("class") + i for i in (-1, 0, 1)]), lambda c: F.when(
        F.map_contains_key("blocks", c), F.transform(F.sequence(F.lit(0), F.try_element_at("blocks", c) - 1), lambda b: F.struct(
            c.alias("class"), b.alias("block")))).otherwise(F.array().cast("array<struct<class:int,block:int>>"))))
    pairs = F.when(F.col("shingles") <= BLOCK_SHINGLES, F.array(F.struct(F.lit(None).cast(
        "struct<class:int,block:int>").alias("p"), F.lit(None).cast("struct<class:int,block:int>").alias("q")))).otherwise(
        F.transform(partners, lambda o: F.struct(F.least(own, o).alias("p"), F.greatest(own, o).alias("q"))))
    tasks = dealt.select("doc_id", "cluster", F.explode(pairs).alias("pair"))
    texts = docs.join(clusters.select("doc_id"), "doc_id")
    sets = staged(with_sets(texts), "shingle-sets")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def compare(block: pa.Table) -> pa.Table:
        ids = block["doc_id"].combine_chunks()
        found = list(link_block([np.frombuffer(s.as_buffer(), np.uint64) for c in block["shingles"].chunks for s in c]))
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b))})

    return tasks.join(sets, "doc_id").groupBy("cluster", "pair").applyInArrow(compare, f"a {id_type}, b {id_type}")


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per document: the smallest id that links lead to.

    Documents without words have no shingles and are linked with nothing.
    Rows without id take part in no group and have no component.
    """
    texts = document_texts(docs, id_col, text_col)
    every = staged(sketches(texts), "sketches")
    # Of equal sets one takes part.
    one = staged(every.where("same is not null and doc_id is not null").groupBy("same").agg(
        F.min(F.struct("doc_id", "n_shingles", "keys")).alias("one")).select("same", "one.*"), "distinct-sets")
    keyed = one.select("doc_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    clusters = components(keyed.join(shared, "key").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    sized = staged(clusters.join(one.select(F.col("doc_id").alias("node"), "n_shingles"), "node").select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "n_shingles"), "clusters")
    linked = components(near_links(texts, sized))
    groups = one.join(linked, one["doc_id"] == linked["node"], "left").select(
        "same", F.coalesce("component", "doc_id").alias("component_id"))
    return every.join(groups, "same", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: of each group the one with the smallest id, with all its columns."""
    gone = find_near_duplicates(docs, id_col, text_col).where("doc_id != component_id").select(F.col("doc_id").alias("_gone_id"))
    return docs.join(gone, F.col(id_col) == F.col("_gone_id"), "left_anti")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return find_near_duplicates(read_corpus(spark, tables_dir))
