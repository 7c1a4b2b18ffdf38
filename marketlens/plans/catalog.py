"""Market and postal-code pickers.

Household counts are distinct household ids with no reliability filter.
``count_distinct`` is planned as two aggregations: first on (group, luid),
hash-partitioned on both so a large market spreads over many tasks, then a
partial/final count per group -- a market holding a large share of the
households never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import code_text, require_markets, thousands
from marketlens.operators.joins import broadcast_if_small
from marketlens.selections import MARKETS, ONE_MARKET, sql_list

# The market lookup is a fixed-size table (about 200 rows); it is broadcast
# only after a bounded check that it really is small.
LOOKUP_BROADCAST_ROWS = 100_000


def _lookup(lookup: DataFrame) -> DataFrame:
    return broadcast_if_small(lookup.select("dma_code", "dma_name"), LOOKUP_BROADCAST_ROWS)


def market_catalog(households: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct households per named market, largest first."""
    hh = households.where(F.col("dma").isNotNull()).groupBy("dma").agg(F.count_distinct("luid").alias("hh_count"))
    lk = _lookup(lookup).select("dma_code", "dma_name").distinct()
    out = hh.join(lk, hh.dma == code_text(lk.dma_code), "inner")
    return out.select("dma_code", "dma_name", F.col("hh_count").cast("long")).orderBy(
        F.desc("hh_count"), "dma_code", "dma_name")


def approx_market_catalog(households: DataFrame, lookup: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Market catalog with HyperLogLog++ household counts (relative error ~``rsd``).

    The sketch is merged map-side, so the shuffle carries one fixed-size
    sketch per market per task instead of distinct ids.
    """
    hh = households.where(F.col("dma").isNotNull()).groupBy("dma").agg(
        F.approx_count_distinct("luid", rsd).alias("hh_count_approx"))
    lk = _lookup(lookup).select("dma_code", "dma_name").distinct()
    out = hh.join(lk, hh.dma == code_text(lk.dma_code), "inner")
    return out.select("dma_code", "dma_name", F.col("hh_count_approx").cast("long")).orderBy(
        F.desc("hh_count_approx"), "dma_code", "dma_name")


def market_options(catalog: DataFrame) -> DataFrame:
    """Picker labels such as 'Alpha (1,234 HHs)' with the code as text, in catalog order."""
    label = F.concat(F.col("dma_name"), F.lit(" ("), thousands(F.col("hh_count")), F.lit(" HHs)"))
    return catalog.select(label.alias("label"), code_text(F.col("dma_code")).alias("dma_code"))


def zip_catalog(households: DataFrame, dma_codes: Sequence) -> DataFrame:
    """Distinct households per (postal code, market) within the chosen markets."""
    codes = require_markets(dma_codes)
    return all_zips(households.where(F.col("dma").isin(codes)))


def all_zips(households: DataFrame) -> DataFrame:
    """Distinct households per (postal code, market), largest first."""
    hh = households.where(F.col("dma").isNotNull() & F.col("zipcode").isNotNull())
    out = hh.groupBy("zipcode", F.col("dma").alias("dma_code")).agg(F.count_distinct("luid").alias("hh_count"))
    return out.orderBy(F.desc("hh_count"), "zipcode", "dma_code")


def approx_zip_catalog(households: DataFrame, dma_codes: Sequence, rsd: float = 0.01) -> DataFrame:
    """Zip catalog with HyperLogLog++ household counts."""
    codes = require_markets(dma_codes)
    hh = households.where(F.col("dma").isin(codes) & F.col("zipcode").isNotNull())
    out = hh.groupBy("zipcode", F.col("dma").alias("dma_code")).agg(
        F.approx_count_distinct("luid", rsd).cast("long").alias("hh_count_approx"))
    return out.orderBy(F.desc("hh_count_approx"), "zipcode", "dma_code")


def top_zips(households: DataFrame, dma_code: str, k: int = 50) -> DataFrame:
    """The ``k`` postal codes of one market with most households (ties by code)."""
    hh = households.where((F.col("dma") == str(dma_code)) & F.col("zipcode").isNotNull())
    out = hh.groupBy("zipcode").agg(F.count_distinct("luid").alias("hh_count"))
    return out.orderBy(F.desc("hh_count"), "zipcode").limit(k)


def zip_options(households: DataFrame, dma_codes: Sequence) -> DataFrame:
    """Distinct postal codes of the chosen markets in text order, with how many there are."""
    codes = require_markets(dma_codes)
    z = households.where(F.col("dma").isin(codes) & F.col("zipcode").isNotNull()).select("zipcode").distinct()
    # The distinct codes are a small aggregated set; the total is a scalar subquery, not a global window.
    total = z.select(F.count(F.lit(1))).scalar()
    return z.select("zipcode", total.cast("long").alias("zip_count")).orderBy("zipcode")


def zip_rank_within_market(households: DataFrame, k: int = 50) -> DataFrame:
    """Top ``k`` postal codes of every market by distinct households."""
    hh = households.where(F.col("dma").isNotNull() & F.col("zipcode").isNotNull())
    counts = hh.groupBy("dma", "zipcode").agg(F.count_distinct("luid").alias("hh_count"))
    w = Window.partitionBy("dma").orderBy(F.desc("hh_count"), "zipcode")
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "dma", "zipcode", "hh_count", F.col("rank").cast("int"))


def zip_market_overlap(households: DataFrame) -> DataFrame:
    """Postal codes in more than one market, with households per market."""
    hh = households.where(F.col("dma").isNotNull() & F.col("zipcode").isNotNull())
    counts = hh.groupBy("zipcode", "dma").agg(F.count_distinct("luid").alias("hh_count"))
    multi = counts.groupBy("zipcode").agg(F.count(F.lit(1)).alias("n_markets")).where(F.col("n_markets") >= 2)
    return counts.join(multi, "zipcode").select("zipcode", "dma", "hh_count", F.col("n_markets").cast("long"))


# Reference SQL for the pickers with the example selections (see marketlens.selections).

MARKET_CATALOG_SQL = """
WITH sizes AS (SELECT dma, COUNT(DISTINCT luid) AS n FROM households GROUP BY dma),
names AS (SELECT DISTINCT dma_code, dma_name FROM dma_lookup)
SELECT dma_code, dma_name, CAST(n AS BIGINT) AS hh_count FROM names JOIN sizes ON dma = CAST(dma_code AS VARCHAR)
"""

MARKET_OPTIONS_SQL = f"""
SELECT dma_name || ' (' || format('{{:,}}', hh_count) || ' HHs)' AS label, CAST(dma_code AS VARCHAR) AS dma_code
FROM ({MARKET_CATALOG_SQL}) c
"""

ZIP_CATALOG_SQL = f"""
SELECT zipcode, dma AS dma_code, CAST(COUNT(DISTINCT luid) AS BIGINT) AS hh_count
FROM households WHERE dma IN ({sql_list(MARKETS)}) AND zipcode IS NOT NULL
GROUP BY zipcode, dma
"""

TOP_ZIPS_SQL = f"""
SELECT zipcode, CAST(COUNT(DISTINCT luid) AS BIGINT) AS hh_count
FROM households WHERE dma = '{ONE_MARKET}' AND zipcode IS NOT NULL
GROUP BY zipcode ORDER BY hh_count DESC, zipcode LIMIT 50
"""

ZIP_OPTIONS_SQL = f"""
WITH z AS (SELECT DISTINCT zipcode FROM households WHERE dma IN ({sql_list(MARKETS)}) AND zipcode IS NOT NULL)
SELECT zipcode, (SELECT CAST(COUNT(*) AS BIGINT) FROM z) AS zip_count FROM z
"""

ZIP_RANK_WITHIN_MARKET_SQL = """
WITH c AS (SELECT dma, zipcode, CAST(COUNT(DISTINCT luid) AS BIGINT) AS hh_count FROM households
           WHERE dma IS NOT NULL AND zipcode IS NOT NULL GROUP BY dma, zipcode)
SELECT dma, zipcode, hh_count, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY dma ORDER BY hh_count DESC, zipcode) AS INTEGER) AS rank FROM c)
WHERE rank <= 50
"""

ZIP_MARKET_OVERLAP_SQL = """
WITH c AS (SELECT zipcode, dma, CAST(COUNT(DISTINCT luid) AS BIGINT) AS hh_count FROM households
           WHERE dma IS NOT NULL AND zipcode IS NOT NULL GROUP BY zipcode, dma)
SELECT zipcode, dma, hh_count, n_markets FROM (
  SELECT *, CAST(COUNT(*) OVER (PARTITION BY zipcode) AS BIGINT) AS n_markets FROM c) WHERE n_markets >= 2
"""
