"""Exact duplicates: texts that are the same but for white space.

Every input partition makes a run of digests, sorted and with one row per
digest.  Runs are then merged in rounds, ``fan_in`` runs into one, and every
merge retains for each digest the row that stays.  However many copies a text
has, a merge sees at most ``fan_in`` rows of it, so no group of copies is ever
gathered in one task.  The way back to the documents goes through the runs
too: first from digests to runs, then from each run to its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.staging import document_texts, read_corpus, staged

WHITE_SPACE = r"[\x20\x09-\x0D]+"
FAN_IN = 16


def text_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, run, digest, size, chars)`` per document: the digest and length in bytes of the text
    without white space, the length of the text itself, and the partition that read it."""
    bare = F.regexp_replace("text", WHITE_SPACE, "")
    return docs.select("doc_id", "text", bare.alias("bare")).select(
        "doc_id", F.spark_partition_id().alias("run"), F.unhex(F.sha2("bare", 256)).alias("digest"),
        F.octet_length("bare").alias("size"), F.length("text").alias("chars"))


def merge_runs(runs: DataFrame, n_runs: int, fan_in: int = FAN_IN) -> DataFrame:
    """Merge runs of ``(run, digest, size, best, copies)`` until one is left.

    Digests are the same only if the texts' lengths agree too.  ``best`` is
    the smallest ``(-chars, doc_id)``: of the longest originals, the smallest id.
    """
    while n_runs > 1:
        runs = runs.groupBy(F.floor(F.col("run") / fan_in).cast("int").alias("run"), "digest", "size").agg(
            F.min("best").alias("best"), F.sum("copies").alias("copies"))
        n_runs = -(-n_runs // fan_in)
    return runs.drop("run")


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          fan_in: int = FAN_IN) -> DataFrame:
    """One row per document, with what becomes of it.

    Two texts are equal when they are identical without blanks, tabs and line
    breaks; a null text is an empty one, and all empty texts are equal.  Of
    equal texts the longest original stays, then the smallest id (a null id
    goes before others).  Rows repeated under one id are counted and share
    one decision; :func:`drop_exact_duplicates` leaves one of them.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    rows = staged(text_digests(document_texts(docs, id_col, text_col)), "text-digests")
    first = rows.groupBy("run", "digest", "size").agg(
        F.min(F.struct((-F.col("chars")).alias("shorter"), "doc_id")).alias("best"), F.count(F.lit(1)).alias("copies"))
    n_runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    merged = merge_runs(first, n_runs, fan_in)
    by_run = first.select("run", "digest", "size").join(merged, ["digest", "size"])
    return rows.join(by_run, ["run", "digest", "size"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: one of each group of equal texts, with all their columns."""
    kept = find_exact_duplicates(docs, id_col, text_col).where("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_sha256")).distinct()
    digest = F.sha2(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, ""), 256)
    named = docs.withColumn("_sha256", digest)
    stay = named.join(kept, F.col(id_col).eqNullSafe(F.col("_kept_id")) & (F.col("_sha256") == F.col("_kept_sha256")))
    return stay.dropDuplicates(["_kept_id", "_kept_sha256"]).select(*docs.columns)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What becomes of each document when only one of equal texts may stay."""
    return find_exact_duplicates(read_corpus(spark, tables_dir))
