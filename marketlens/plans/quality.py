"""Input checks: orphans, code mismatches, repeats, value domains and null counts.

Each check aggregates before it joins, so hot ids (the placeholder
household) and large groups of repeated rows collapse map-side into one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.bands import AGE_DOMAIN, EDUCATION_LEVELS, GENDER_VALUES, INCOME_DOMAIN
from marketlens.functions.columns import code_text, reliable
from marketlens.operators.joins import broadcast_if_small


def orphan_persons(households: DataFrame, persons: DataFrame) -> DataFrame:
    """Person ids that match no household row, with their row counts."""
    per = persons.where(F.col("recd_luid").isNotNull()).groupBy("recd_luid").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count(F.when(reliable(), F.lit(1))).alias("reliable"))
    known = households.where(F.col("luid").isNotNull()).select("luid").distinct()
    return per.join(known, per.recd_luid == known.luid, "left_anti").select(
        "recd_luid", F.col("persons").cast("long"), F.col("reliable").cast("long"))


def market_code_mismatches(households: DataFrame, lookup: DataFrame) -> DataFrame:
    """Household market codes that match no lookup code as text, with their numeric match."""
    per = households.where(F.col("dma").isNotNull()).groupBy("dma").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("luid").alias("households"))
    codes = broadcast_if_small(lookup.where(F.col("dma_code").isNotNull()).select("dma_code").distinct())
    unmatched = per.join(codes, per.dma == code_text(codes.dma_code), "left_anti")
    unmatched = unmatched.withColumn("_n", F.expr("try_cast(trim(dma) AS INT)"))
    out = unmatched.join(codes, unmatched._n == codes.dma_code, "left")
    return out.select("dma", F.col("rows").cast("long"), F.col("households").cast("long"),
                      F.col("dma_code").alias("numeric_match"))


def repeated_location_rows(households: DataFrame) -> DataFrame:
    """Household rows delivered more than once (nulls compare equal)."""
    g = households.groupBy("luid", "dma", "zipcode").agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1).select("luid", "dma", "zipcode", F.col("copies").cast("long"))


def households_multi_address(households: DataFrame) -> DataFrame:
    """Households seen with more than one (market, postal code) pair."""
    pairs = households.groupBy("luid", "dma", "zipcode").agg(F.count(F.lit(1)).alias("n"))
    per = pairs.groupBy("luid").agg(F.count(F.lit(1)).alias("n_addresses"),
                                    F.count_distinct("dma").alias("n_markets"),
                                    F.sum("n").alias("rows"))
    return per.where(F.col("n_addresses") >= 2).select(
        "luid", F.col("n_addresses").cast("long"), F.col("n_markets").cast("long"), F.col("rows").cast("long"))


def heavy_households(persons: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` household ids with most person rows (ties by id), with their share."""
    per = persons.where(F.col("recd_luid").isNotNull()).groupBy("recd_luid").agg(F.count(F.lit(1)).alias("persons"))
    total = per.select(F.sum("persons")).scalar()
    top = per.orderBy(F.desc("persons"), "recd_luid").limit(k)
    w = Window.orderBy(F.desc("persons"), "recd_luid")
    return top.select("recd_luid", F.col("persons").cast("long"),
                      (F.col("persons") / total * 100.0).alias("share"),
                      F.row_number().over(w).cast("int").alias("rank"))


def attribute_value_audit(persons: DataFrame) -> DataFrame:
    """Values outside their documented domain, per attribute and value."""
    checks = [
        ("reliability_code", ~F.col("reliability_code").between(1, 4)),
        ("exact_age", ~F.col("exact_age").between(*AGE_DOMAIN)),
        ("est_income_amt_thousands", ~F.col("est_income_amt_thousands").between(*INCOME_DOMAIN)),
        ("gender", ~F.col("gender").isin(*GENDER_VALUES)),
        ("education_level", ~F.col("education_level").isin(*EDUCATION_LEVELS)),
    ]
    entries = [F.when(F.col(c).isNotNull() & bad, F.struct(F.lit(c).alias("attribute"),
                                                           F.col(c).cast("string").alias("value")))
               for c, bad in checks]
    flagged = persons.select(F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())).alias("e"))
    return flagged.groupBy(F.col("e.attribute").alias("attribute"), F.col("e.value").alias("value")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"))


PROFILED_COLUMNS = {
    "households": ("luid", "dma", "zipcode"),
    "person_attributes": ("recd_luid", "reliability_code", "exact_age", "gender", "ethnic_group",
                          "est_income_amt_thousands", "education_level"),
    "dma_lookup": ("dma_code", "dma_name"),
}


def column_profile(df: DataFrame, table: str, columns) -> DataFrame:
    """``table, column, rows, nulls, distinct`` for the given columns in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{c}__nulls"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"{c}__distinct"))
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"), F.col("_rows").cast("long").alias("rows"),
                 F.col(f"{c}__nulls").cast("long").alias("nulls"),
                 F.col(f"{c}__distinct").cast("long").alias("distinct"))
        for c in columns])))


def input_quality_report(households: DataFrame, persons: DataFrame, lookup: DataFrame) -> DataFrame:
    """Row, null and exact distinct counts for every column the jobs read (12 rows)."""
    parts = [column_profile(households, "households", PROFILED_COLUMNS["households"]),
             column_profile(persons, "person_attributes", PROFILED_COLUMNS["person_attributes"]),
             column_profile(lookup, "dma_lookup", PROFILED_COLUMNS["dma_lookup"])]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Reference SQL.

ORPHAN_PERSONS_SQL = """
SELECT recd_luid, CAST(COUNT(*) AS BIGINT) AS persons,
       CAST(COUNT(*) FILTER (WHERE reliability_code BETWEEN 1 AND 4) AS BIGINT) AS reliable
FROM person_attributes p
WHERE recd_luid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM households h WHERE h.luid = p.recd_luid)
GROUP BY recd_luid
"""

MARKET_CODE_MISMATCHES_SQL = """
WITH u AS (SELECT dma, COUNT(*) AS n, COUNT(DISTINCT luid) AS hh FROM households
           WHERE dma IS NOT NULL AND dma NOT IN (SELECT CAST(dma_code AS VARCHAR) FROM dma_lookup WHERE dma_code IS NOT NULL)
           GROUP BY dma)
SELECT u.dma, CAST(u.n AS BIGINT) AS rows, CAST(u.hh AS BIGINT) AS households,
       (SELECT MIN(d.dma_code) FROM dma_lookup d WHERE d.dma_code = TRY_CAST(trim(u.dma) AS INTEGER)) AS numeric_match
FROM u
"""

REPEATED_LOCATION_ROWS_SQL = """
SELECT luid, dma, zipcode, CAST(COUNT(*) AS BIGINT) AS copies FROM households
GROUP BY luid, dma, zipcode HAVING COUNT(*) > 1
"""

HOUSEHOLDS_MULTI_ADDRESS_SQL = """
SELECT luid, CAST(COUNT(DISTINCT (dma, zipcode)) AS BIGINT) AS n_addresses,
       CAST(COUNT(DISTINCT dma) AS BIGINT) AS n_markets, CAST(COUNT(*) AS BIGINT) AS rows
FROM households GROUP BY luid HAVING COUNT(DISTINCT (dma, zipcode)) >= 2
"""

HEAVY_HOUSEHOLDS_SQL = """
WITH g AS (SELECT recd_luid, COUNT(*) AS persons FROM person_attributes WHERE recd_luid IS NOT NULL GROUP BY 1)
SELECT recd_luid, CAST(persons AS BIGINT) AS persons,
       CAST(persons AS DOUBLE) / CAST((SELECT SUM(persons) FROM g) AS DOUBLE) * 100.0 AS share,
       CAST(row_number() OVER (ORDER BY persons DESC, recd_luid) AS INTEGER) AS rank
FROM g ORDER BY persons DESC, recd_luid LIMIT 20
"""

ATTRIBUTE_VALUE_AUDIT_SQL = """
WITH v AS (
  SELECT 'reliability_code' AS attribute, CAST(reliability_code AS VARCHAR) AS value FROM person_attributes
    WHERE reliability_code IS NOT NULL AND reliability_code NOT BETWEEN 1 AND 4
  UNION ALL SELECT 'exact_age', CAST(exact_age AS VARCHAR) FROM person_attributes
    WHERE exact_age IS NOT NULL AND exact_age NOT BETWEEN 0 AND 119
  UNION ALL SELECT 'est_income_amt_thousands', CAST(est_income_amt_thousands AS VARCHAR) FROM person_attributes
    WHERE est_income_amt_thousands IS NOT NULL AND est_income_amt_thousands NOT BETWEEN 6 AND 2500
  UNION ALL SELECT 'gender', gender FROM person_attributes
    WHERE gender IS NOT NULL AND gender NOT IN ('Male', 'Female', 'Unknown')
  UNION ALL SELECT 'education_level', education_level FROM person_attributes
    WHERE education_level IS NOT NULL AND education_level NOT IN ('Less Than High School Diploma',
      'High School Diploma', 'Some College', 'Completed College', 'Graduate Degree'))
SELECT attribute, value, CAST(COUNT(*) AS BIGINT) AS rows FROM v GROUP BY 1, 2
"""


def _profile_sql(table: str, columns) -> str:
    parts = [f"""SELECT '{table}' AS "table", '{c}' AS "column", CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT {c}) AS BIGINT) AS "distinct"
FROM {table}""" for c in columns]
    return "\nUNION ALL ".join(parts)


INPUT_QUALITY_REPORT_SQL = "\nUNION ALL ".join(_profile_sql(t, cols) for t, cols in PROFILED_COLUMNS.items())
