"""Removing households that the vendor no longer delivers from all that is answered from.

A household is delisted when deliveries listed it once but the latest one does
not.  Households that no delivery ever listed stay: their absence says nothing.

What remains is published as a set of tables with its own rollup, so readers
see tables and rollup change together.  The rollup isn't built again: the value
counts of the delisted households are taken off the stored one, so its cost
follows what was delisted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import rollup
from marketlens.selections import RELIABLE_ROWS_SQL
from marketlens.sources import published
from marketlens.sources.tables import read_households, read_person_attributes, read_table, table_path


def delisted_households(deliveries: DataFrame) -> DataFrame:
    """``luid`` of each household that ``deliveries`` (``luid, delivered_on``) lists, but not on its latest day."""
    latest = deliveries.agg(F.max("delivered_on")).first()[0]
    last_seen = deliveries.where(F.col("luid").isNotNull()).groupBy("luid").agg(F.max("delivered_on").alias("last_seen"))
    return last_seen.where(F.col("last_seen") < F.lit(latest)).select("luid")


def without(rows: DataFrame, key: str, delisted: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` isn't delisted, unchanged; rows without a key stay."""
    gone = delisted.select(F.col("luid").alias("_delisted"))
    return rows.join(gone, F.col(key) == F.col("_delisted"), "left_anti")


def corrected_rollup(stored: DataFrame, households: DataFrame, persons: DataFrame, delisted: DataFrame) -> DataFrame:
    """``stored`` less the value counts of ``delisted``; cells without persons go.

    ``stored`` is the rollup of ``households`` and ``persons``, both from
    before the removal.
    """
    leaving = households.join(delisted, "luid", "left_semi")
    theirs = persons.join(delisted, F.col("recd_luid") == F.col("luid"), "left_semi")
    off = rollup.build_rollup(leaving, theirs).withColumn("cnt", -F.col("cnt"))
    keys = rollup.ROLLUP_COLUMNS[:-1]
    return stored.unionByName(off).groupBy(*keys).agg(F.sum("cnt").alias("cnt")).where("cnt > 0")


def delist(spark: SparkSession, tables: str, base: str) -> published.TableSet:
    """Publish ``tables`` without delisted households below ``base``, unless that is the current set already.

    ``tables`` holds ``households``, ``person_attributes`` and
    ``household_deliveries``.  The first two are stored with all their columns.
    """
    sources = [table_path(tables, t) for t in ("households", "person_attributes", "household_deliveries")]
    made_from = published.files_digest(spark, *sources)
    now = published.current(spark, base)
    if now is not None and now.made_from == made_from:
        return now
    stored = rollup.read_rollup(spark, rollup.kept_rollup(spark, tables))

    def write(folder: str) -> None:
        # Written once: both tables and the rollup must lose the same households.
        delisted_households(read_table(spark, sources[2], "household_deliveries")).write.parquet(f"{folder}/delisted_households.parquet")
        delisted = spark.read.schema("luid string").parquet(f"{folder}/delisted_households.parquet")
        for source, table, key in zip(sources, ("households", "person_attributes"), ("luid", "recd_luid")):
            rows = spark.read.parquet(source) if "/" in source else spark.table(source)
            without(rows, key, delisted).write.parquet(table_path(folder, table))
        left = corrected_rollup(stored, read_households(spark, sources[0]), read_person_attributes(spark, sources[1]), delisted)
        rollup.store_rollup(left, rollup.inside(folder))

    return published.publish(spark, base, made_from, write)


# Reference SQL.

DELIST_HOUSEHOLDS_SQL = rollup.rollup_sql(f"""
SELECT * FROM ({RELIABLE_ROWS_SQL}) WHERE luid NOT IN (
    SELECT luid FROM household_deliveries GROUP BY luid
    HAVING MAX(delivered_on) < (SELECT MAX(delivered_on) FROM household_deliveries))
""")
