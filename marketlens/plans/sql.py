"""Run a caller's SQL over the input tables.

The tables are registered as temporary views under their own names and the
text runs through ``spark.sql`` with bound parameters (``:name`` markers),
so values are never pasted into the SQL text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, tables: Mapping[str, DataFrame], text: str, args: Mapping | None = None) -> DataFrame:
    """Register ``tables`` and run ``text`` with named parameters ``args``."""
    register_tables(spark, tables)
    return spark.sql(text, args=dict(args or {}))


# Reliable persons and median income per market with at least :min_persons persons.
MARKET_PERSONS_SQL = """
SELECT h.dma, COUNT(*) AS persons, CAST(MEDIAN(p.est_income_amt_thousands) AS DOUBLE) AS median_income
FROM households h
JOIN person_attributes p ON p.recd_luid = h.luid
WHERE h.dma IS NOT NULL AND p.reliability_code BETWEEN 1 AND 4
GROUP BY h.dma
HAVING COUNT(*) >= :min_persons
"""

# The same report for at least 100 persons, with the parameter written in.
MARKET_PERSONS_100_SQL = MARKET_PERSONS_SQL.replace(":min_persons", "100")
