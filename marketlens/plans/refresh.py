"""Taking in a delivery: everything the dashboard answers from is rebuilt and published as one set.

The set is a folder of tables like any other input folder, so every profiling
job runs on it as it is; the reports that answer from a rollup find the one
stored with it and read no person file.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import catalog, rollup
from marketlens.plans.deliveries import common_dates
from marketlens.plans.loading import split_households
from marketlens.plans.markets import market_summaries
from marketlens.sources import published
from marketlens.sources.tables import HOUSEHOLDS_SCHEMA, read_table, table_path

FIGURES_SCHEMA = "dma string, hh_count bigint, total_persons bigint, median_age int, median_income int"


def write_serving_tables(spark: SparkSession, households: DataFrame, persons: DataFrame, lookup: DataFrame,
                         folder: str) -> None:
    """Write base tables and all that is derived from them into ``folder``.

    ``households`` and ``persons`` are written first and read back, so the
    catalogs, the rollup and the figures all come from the rows that were kept.
    """
    accepted, rejected = split_households(households)
    rejected.write.parquet(f"{folder}/rejected_households.parquet")
    for table, rows in (("households", accepted), ("person_attributes", persons), ("dma_lookup", lookup)):
        rows.write.parquet(table_path(folder, table))
    hh = read_table(spark, table_path(folder, "households"), "households")
    people = read_table(spark, table_path(folder, "person_attributes"), "person_attributes")
    catalog.market_catalog(hh, lookup).write.parquet(f"{folder}/market_catalog.parquet")
    catalog.all_zips(hh).write.parquet(f"{folder}/zip_catalog.parquet")
    rollup.store_rollup(rollup.build_rollup(hh, people), rollup.inside(folder))
    known = market_summaries(None, None, rollup=rollup.read_rollup(spark, rollup.inside(folder)))
    sizes = hh.where(F.col("dma").isNotNull()).groupBy("dma").agg(F.count_distinct("luid").alias("hh_count"))
    sizes.join(known, "dma", "left").select(
        "dma", "hh_count", F.coalesce("total_persons", F.lit(0)).cast("long").alias("total_persons"), "median_age",
        "median_income").write.parquet(f"{folder}/market_figures.parquet")


def refresh(spark: SparkSession, tables: str, base: str, as_of: datetime.date | None = None) -> published.TableSet:
    """Publish the current delivery of ``tables`` below ``base``, unless the published set is already made from it.

    The current delivery is the latest one found in both delivery tables, not
    after ``as_of`` if that is given.  Without any, the set's tables are empty.
    """
    sources = [table_path(tables, t) for t in ("household_deliveries", "person_deliveries", "dma_lookup")]
    made_from = f"{published.files_digest(spark, *sources)}, as of {as_of or 'the latest'}"
    now = published.current(spark, base)
    if now is not None and now.made_from == made_from:
        return now
    households, persons = (read_table(spark, s, t) for s, t in zip(sources, ("household_deliveries", "person_deliveries")))
    dates = [d for d in common_dates(households, persons) if as_of is None or d <= as_of]
    on_day = F.col("delivered_on") == F.lit(dates[-1] if dates else None).cast("date")
    lookup = read_table(spark, sources[2], "dma_lookup")
    return published.publish(spark, base, made_from, lambda folder: write_serving_tables(
        spark, households.where(on_day).select(*HOUSEHOLDS_SCHEMA.names), persons.where(on_day).drop("delivered_on"), lookup, folder))


def market_figures(spark: SparkSession, tables: published.TableSet) -> DataFrame:
    """Households, persons and exact medians of every market of a published set."""
    return spark.read.schema(FIGURES_SCHEMA).parquet(f"{tables.folder}/market_figures.parquet")


# Reference SQL.

DELIVERY_REFRESH_SQL = """
WITH d AS (SELECT MAX(delivered_on) AS day FROM household_deliveries
           WHERE delivered_on IN (SELECT delivered_on FROM person_deliveries)),
h AS (SELECT luid, dma FROM household_deliveries, d WHERE delivered_on = d.day AND dma IS NOT NULL
        AND regexp_full_match(dma, '[0-9]{3}') AND COALESCE(regexp_full_match(zipcode, '[0-9]{5}'), true)),
j AS (SELECT h.dma, p.exact_age, p.est_income_amt_thousands FROM h, d, person_deliveries p
      WHERE p.delivered_on = d.day AND p.recd_luid = h.luid AND p.reliability_code BETWEEN 1 AND 4),
s AS (SELECT dma, COUNT(*) AS n, median(exact_age) AS age, median(est_income_amt_thousands) AS income FROM j GROUP BY dma)
SELECT h.dma, CAST(COUNT(DISTINCT luid) AS BIGINT) AS hh_count, CAST(COALESCE(ANY_VALUE(s.n), 0) AS BIGINT) AS total_persons,
       CAST(trunc(ANY_VALUE(s.age)) AS INTEGER) AS median_age, CAST(trunc(ANY_VALUE(s.income)) AS INTEGER) AS median_income
FROM h LEFT JOIN s ON s.dma = h.dma GROUP BY h.dma
"""
