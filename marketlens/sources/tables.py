"""Explicit schemas and readers for the input tables.

A set of tables is named by a folder that holds them as Parquet, or by a
database of the session's catalog; a name without a slash is a database.

Every table is read with a fixed schema, never inferred: market codes stay
text (so ``'0531'`` never equals ``531``), and the wide vendor person file is
read with only the seven columns profiling uses, which the Parquet reader
turns into a pruned column scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOUSEHOLDS_SCHEMA = T.StructType([
    T.StructField("luid", T.StringType()),
    T.StructField("dma", T.StringType()),
    T.StructField("zipcode", T.StringType()),
])

ATTRIBUTES_SCHEMA = T.StructType([
    T.StructField("recd_luid", T.StringType()),
    T.StructField("reliability_code", T.IntegerType()),
    T.StructField("exact_age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("ethnic_group", T.StringType()),
    T.StructField("est_income_amt_thousands", T.IntegerType()),
    T.StructField("education_level", T.StringType()),
])

LOOKUP_SCHEMA = T.StructType([
    T.StructField("dma_code", T.IntegerType()),
    T.StructField("dma_name", T.StringType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_ref", T.StringType()),
    T.StructField("dma_codes", T.ArrayType(T.StringType())),
    T.StructField("zip_codes", T.ArrayType(T.StringType())),
])

DELIVERED_ON = T.StructField("delivered_on", T.DateType())

TABLE_SCHEMAS = {
    "households": HOUSEHOLDS_SCHEMA,
    "person_attributes": ATTRIBUTES_SCHEMA,
    "dma_lookup": LOOKUP_SCHEMA,
    "profile_requests": REQUESTS_SCHEMA,
    "household_deliveries": T.StructType([*HOUSEHOLDS_SCHEMA.fields, DELIVERED_ON]),
    "person_deliveries": T.StructType([*ATTRIBUTES_SCHEMA.fields, DELIVERED_ON]),
}


def table_path(tables: str, name: str) -> str:
    """Where table ``name`` lives: a file or folder below ``tables``, or ``database.name`` in the catalog."""
    return f"{tables.rstrip('/')}/{name}.parquet" if "/" in tables else f"{tables}.{name}"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """The columns that table ``name`` is known for, from a path or a catalog table; others are ignored."""
    schema = TABLE_SCHEMAS[name]
    if "/" in source:
        return spark.read.schema(schema).parquet(source)
    return spark.table(source).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_households(spark: SparkSession, source: str) -> DataFrame:
    """Household geography spine: ``luid, dma, zipcode``, all text."""
    return read_table(spark, source, "households")


def read_person_attributes(spark: SparkSession, source: str) -> DataFrame:
    """The seven profiling columns of the vendor person file; others are ignored."""
    return read_table(spark, source, "person_attributes")


def read_dma_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Market code to name."""
    return read_table(spark, source, "dma_lookup")


def read_profile_requests(spark: SparkSession, source: str) -> DataFrame:
    """Dashboard request log."""
    return read_table(spark, source, "profile_requests")
