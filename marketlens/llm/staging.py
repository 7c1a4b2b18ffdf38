"""Intermediate tables in the cluster's shared folder, and readers of the corpus tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import new_run_dir


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder and return it read back.

    This cuts the lineage: later steps neither recompute ``df`` nor lose it
    with an executor.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def staged_by(df: DataFrame, key: str, job: str) -> DataFrame:
    """Like :func:`staged`, with the rows of a ``key`` lying together, so that joins on it move only the other table.

    Spark reads such files by their buckets only as a table.  It is dropped from
    the catalog at once, which leaves its files where they are.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"spark_catalog.default.staged_{uuid.uuid4().hex}"
    (df.repartition(buckets, key).write.format("parquet").option("compression", "zstd").option("path", new_run_dir(spark, job))
     .bucketBy(buckets, key).sortBy(key).saveAsTable(table))
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return rows


def read_corpus(spark: SparkSession, tables_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def document_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns that operators work on, as ``doc_id`` and ``text``; a null text is empty.

    Taking only these keeps scans narrow and other columns of any name out of the way.
    """
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
