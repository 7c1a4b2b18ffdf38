"""Distributions of a selection's cohort, as the dashboard and notebook show them.

Each report is computed from the cohort's value counts (one aggregation over
the join rows), so a whole profile costs one join; the reports below are
small transformations of a table of a few thousand rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.bands import AGE_BANDS, ETHNICITY_UNCODED, GENDER_UNKNOWN, INCOME_BANDS
from marketlens.functions.columns import percent, require_markets
from marketlens.operators import profile as P
from marketlens.plans.cohort import cohort_rows, cohort_value_counts, coverage_sql
from marketlens.selections import (
    AGE_LABELS_SQL,
    AGE_POSITION_SQL,
    EDUCATION_LEVELS_SQL,
    INCOME_LABELS_SQL,
    INCOME_POSITION_SQL,
    MARKETS,
    ONE_MARKET,
    ZIP_MARKETS,
    ZIPS,
    cohort_sql,
    label_sql,
    pct_sql,
    trunc_int_sql,
)


def _vc(households, persons, dma_codes, zip_codes, *attributes):
    return cohort_value_counts(households, persons, dma_codes, zip_codes, attributes or P.PROFILE_ATTRIBUTES)


def age_distribution(households, persons, dma_codes, zip_codes=()) -> DataFrame:
    """Persons per open-ended age band with shares, youngest first; empty bands absent."""
    d = P.band_distribution(_vc(households, persons, dma_codes, zip_codes, P.AGE), P.AGE, AGE_BANDS)
    return d.select(F.col("bucket").alias("age_band"), F.col("position").cast("int"), F.col("cnt").cast("long"),
                    "pct", "pct_label").orderBy("position")


def income_distribution(households, persons, dma_codes, zip_codes=()) -> DataFrame:
    """Persons per open-ended household income band with shares, lowest first."""
    d = P.band_distribution(_vc(households, persons, dma_codes, zip_codes, P.INCOME), P.INCOME, INCOME_BANDS)
    return d.select(F.col("bucket").alias("income_band"), F.col("position").cast("int"), F.col("cnt").cast("long"),
                    "pct", "pct_label").orderBy("position")


def gender_distribution(households, persons, dma_codes, zip_codes=()) -> DataFrame:
    """Persons per gender, without null or 'Unknown', largest first."""
    d = P.category_distribution(_vc(households, persons, dma_codes, zip_codes, P.GENDER), P.GENDER, GENDER_UNKNOWN)
    return d.select(F.col("bucket").alias("gender"), F.col("cnt").cast("long"), "pct", "pct_label").orderBy(
        F.desc("cnt"), "gender")


def ethnicity_distribution(households, persons, dma_codes, zip_codes=(), k: int = 10) -> DataFrame:
    """The ``k`` largest ethnic groups without null or 'Uncoded'; shares among those ``k``."""
    d = P.category_distribution(_vc(households, persons, dma_codes, zip_codes, P.ETHNICITY), P.ETHNICITY, ETHNICITY_UNCODED,
                                top=k)
    return d.select(F.col("bucket").alias("ethnic_group"), F.col("cnt").cast("long"), "pct", "pct_label").orderBy(
        F.desc("cnt"), "ethnic_group")


def education_counts(households, persons, dma_codes, zip_codes=()) -> DataFrame:
    """Persons per non-null education value, listed or not; no order."""
    d = P.plain_counts(_vc(households, persons, dma_codes, zip_codes, P.EDUCATION), P.EDUCATION)
    return d.select(F.col("bucket").alias("education_level"), F.col("cnt").cast("long"))


def education_distribution(households, persons, dma_codes, zip_codes=()) -> DataFrame:
    """Persons per listed education level in level order, shares among listed levels."""
    d = P.level_distribution(_vc(households, persons, dma_codes, zip_codes, P.EDUCATION))
    return d.select(F.col("bucket").alias("education_level"), F.col("position").cast("int"),
                    F.col("cnt").cast("long"), "pct", "pct_label").orderBy("position")


def age_histogram(households, persons, dma_codes, zip_codes=()) -> DataFrame:
    """All eight bounded age bands over [0, 120), zero-filled."""
    h = P.histogram(_vc(households, persons, dma_codes, zip_codes, P.AGE), P.AGE, AGE_BANDS)
    return h.select(F.col("bucket").alias("age_band"), "position", "cnt").orderBy("position")


def income_histogram(households, persons, dma_codes, zip_codes=()) -> DataFrame:
    """All eight bounded income bands over [0, 5000), zero-filled."""
    h = P.histogram(_vc(households, persons, dma_codes, zip_codes, P.INCOME), P.INCOME, INCOME_BANDS)
    return h.select(F.col("bucket").alias("income_band"), "position", "cnt").orderBy("position")


def full_profile(households, persons, dma_codes, zip_codes=()) -> DataFrame:
    """The five dashboard distributions in one long table, from one join."""
    return P.full_profile(_vc(households, persons, dma_codes, zip_codes))


def dashboard_profile(households, persons, dma_codes, zip_codes=()) -> DataFrame:
    """Summary figures and all five distributions of one selection, from one join.

    An empty market selection is rejected before any data is read.
    """
    require_markets(dma_codes)
    return P.dashboard(_vc(households, persons, dma_codes, zip_codes))


def age_income_crosstab(households, persons, dma_codes, zip_codes=()) -> DataFrame:
    """Persons by open-ended age band and income band together."""
    rows = cohort_rows(households, persons, dma_codes, zip_codes).where(
        F.col("exact_age").isNotNull() & F.col("est_income_amt_thousands").isNotNull())
    counts = rows.groupBy(AGE_BANDS.position(F.col("exact_age")).alias("age_position"),
                          INCOME_BANDS.position(F.col("est_income_amt_thousands")).alias("income_position")).agg(
        F.count(F.lit(1)).alias("cnt"))
    total = counts.select(F.sum("cnt")).scalar()
    return counts.select(AGE_BANDS.label(F.col("age_position")).alias("age_band"),
                         F.col("age_position").cast("int"),
                         INCOME_BANDS.label(F.col("income_position")).alias("income_band"),
                         F.col("income_position").cast("int"), F.col("cnt").cast("long"),
                         percent(F.col("cnt"), total).alias("pct"))


PYRAMID_GENDERS = ("Male", "Female")


def gender_age_pyramid(households, persons, dma_codes, zip_codes=()) -> DataFrame:
    """Persons by age band and gender ('Male', 'Female'): sixteen rows, zero-filled."""
    rows = cohort_rows(households, persons, dma_codes, zip_codes).where(
        F.col("exact_age").isNotNull() & F.col("gender").isin(*PYRAMID_GENDERS))
    counts = rows.groupBy(AGE_BANDS.position(F.col("exact_age")).alias("position"), "gender").agg(
        F.count(F.lit(1)).alias("n"))
    spark = households.sparkSession
    grid = spark.createDataFrame([(label, pos, g) for g in PYRAMID_GENDERS for label, pos in AGE_BANDS.rows()],
                                 "age_band string, position int, gender string")
    out = F.broadcast(grid).join(counts, ["position", "gender"], "left").withColumn(
        "cnt", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    total = counts.select(F.sum("n")).scalar()
    return out.select("age_band", "position", "gender", "cnt", percent(F.col("cnt"), total).alias("pct"))


def notebook_market_report(households, persons, dma_code: str, zip_codes: Sequence = ()) -> DataFrame:
    """The notebook's whole profile of one market, as ``section, bucket, position, cnt, pct``."""
    vc = P.shared(_vc(households, persons, [dma_code], zip_codes))
    none = F.lit(None).cast("double").alias("pct")
    total = P.summary(vc).select(F.lit("persons").alias("section"), F.lit("total").alias("bucket"),
                                 F.lit(1).alias("position"), F.col("total_persons").alias("cnt"), none)
    parts = [total]
    parts.append(P.histogram(vc, P.AGE, AGE_BANDS).select(F.lit("age").alias("section"), "bucket", "position",
                                                           "cnt", none))
    parts.append(P.histogram(vc, P.INCOME, INCOME_BANDS).select(F.lit("income").alias("section"), "bucket",
                                                                 "position", "cnt", none))
    parts.append(P.category_distribution(vc, P.GENDER, GENDER_UNKNOWN).select(
        F.lit("gender").alias("section"), "bucket", "position", "cnt", none))
    parts.append(P.category_distribution(vc, P.ETHNICITY, ETHNICITY_UNCODED, top=10).select(
        F.lit("ethnicity").alias("section"), "bucket", "position", "cnt", none))
    parts.append(P.level_distribution(vc).select(F.lit("education").alias("section"), "bucket", "position", "cnt",
                                                 none))
    cov = P.coverage(vc).select(
        F.lit("coverage").alias("section"), F.col("attribute").alias("bucket"),
        F.when(F.col("attribute") == "age", 1).when(F.col("attribute") == "income", 2).otherwise(3).alias("position"),
        F.col("non_null").alias("cnt"), F.col("pct"))
    parts.append(cov)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("section", "bucket", F.col("position").cast("int"), F.col("cnt").cast("long"), "pct")


# Reference SQL for the example selections (see marketlens.selections).

_C = cohort_sql(MARKETS)
_CZ = cohort_sql(ZIP_MARKETS, ZIPS)
_AGE_POS = AGE_POSITION_SQL.format(c="exact_age")
_INC_POS = INCOME_POSITION_SQL.format(c="est_income_amt_thousands")


def _band_dist_sql(cohort: str, col: str, pos: str, labels: str, name: str) -> str:
    return f"""
WITH b AS (SELECT CAST({pos} AS INTEGER) AS position, CAST(COUNT(*) AS BIGINT) AS cnt
           FROM ({cohort}) c WHERE {col} IS NOT NULL GROUP BY 1)
SELECT {labels}[position] AS {name}, position, cnt, {pct_sql('cnt', 'SUM(cnt) OVER ()')} AS pct,
       {label_sql(pct_sql('cnt', 'SUM(cnt) OVER ()'))} AS pct_label FROM b
"""


def _cat_dist_sql(cohort: str, col: str, sentinel: str, k: int | None, name: str) -> str:
    top = f"WHERE rk <= {k}" if k else ""
    return f"""
WITH g AS (SELECT {col} AS {name}, CAST(COUNT(*) AS BIGINT) AS cnt FROM ({cohort}) c
           WHERE {col} IS NOT NULL AND {col} <> '{sentinel}' GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY cnt DESC, {name}) AS rk FROM g),
k AS (SELECT * FROM r {top})
SELECT {name}, cnt, {pct_sql('cnt', 'SUM(cnt) OVER ()')} AS pct,
       {label_sql(pct_sql('cnt', 'SUM(cnt) OVER ()'))} AS pct_label FROM k
"""


def _edu_dist_sql(cohort: str) -> str:
    return f"""
WITH b AS (SELECT education_level, CAST(list_position({EDUCATION_LEVELS_SQL}, education_level) AS INTEGER) AS position,
                  CAST(COUNT(*) AS BIGINT) AS cnt
           FROM ({cohort}) c WHERE list_contains({EDUCATION_LEVELS_SQL}, education_level) GROUP BY 1, 2)
SELECT education_level, position, cnt, {pct_sql('cnt', 'SUM(cnt) OVER ()')} AS pct,
       {label_sql(pct_sql('cnt', 'SUM(cnt) OVER ()'))} AS pct_label FROM b
"""


def histogram_sql(cohort: str, col: str, pos: str, labels: str, lo: int, hi: int, name: str) -> str:
    return f"""
WITH b AS (SELECT unnest(range(1, 9)) AS position),
c AS (SELECT CAST({pos} AS INTEGER) AS position, COUNT(*) AS n FROM ({cohort}) c
      WHERE {col} >= {lo} AND {col} < {hi} GROUP BY 1)
SELECT {labels}[b.position] AS {name}, CAST(b.position AS INTEGER) AS position,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS cnt FROM b LEFT JOIN c ON c.position = b.position
"""


AGE_DISTRIBUTION_SQL = _band_dist_sql(_C, "exact_age", _AGE_POS, AGE_LABELS_SQL, "age_band")
INCOME_DISTRIBUTION_SQL = _band_dist_sql(_C, "est_income_amt_thousands", _INC_POS, INCOME_LABELS_SQL, "income_band")
GENDER_DISTRIBUTION_SQL = _cat_dist_sql(_C, "gender", "Unknown", None, "gender")
ETHNICITY_DISTRIBUTION_SQL = _cat_dist_sql(_C, "ethnic_group", "Uncoded", 10, "ethnic_group")
EDUCATION_COUNTS_SQL = f"""
SELECT education_level, CAST(COUNT(*) AS BIGINT) AS cnt FROM ({_C}) c WHERE education_level IS NOT NULL GROUP BY 1
"""
EDUCATION_DISTRIBUTION_SQL = _edu_dist_sql(_C)
AGE_HISTOGRAM_SQL = histogram_sql(_C, "exact_age", _AGE_POS, AGE_LABELS_SQL, 0, 120, "age_band")
INCOME_HISTOGRAM_SQL = histogram_sql(_C, "est_income_amt_thousands", _INC_POS, INCOME_LABELS_SQL, 0, 5000,
                                      "income_band")


def full_profile_sql(cohort: str) -> str:
    """The long five-dimension profile of a cohort query."""
    def ranked(sql, name):
        return f"""SELECT '{name}' AS dimension, b AS bucket,
       CAST(row_number() OVER (ORDER BY cnt DESC, b) AS INTEGER) AS position, cnt, pct, pct_label FROM ({sql}) x"""

    age = _band_dist_sql(cohort, "exact_age", _AGE_POS, AGE_LABELS_SQL, "b")
    inc = _band_dist_sql(cohort, "est_income_amt_thousands", _INC_POS, INCOME_LABELS_SQL, "b")
    gen = _cat_dist_sql(cohort, "gender", "Unknown", None, "b")
    eth = _cat_dist_sql(cohort, "ethnic_group", "Uncoded", 10, "b")
    edu = _edu_dist_sql(cohort)
    return f"""
SELECT 'age' AS dimension, b AS bucket, position, cnt, pct, pct_label FROM ({age}) a
UNION ALL {ranked(gen, 'gender')}
UNION ALL {ranked(eth, 'ethnicity')}
UNION ALL SELECT 'income', b, position, cnt, pct, pct_label FROM ({inc}) i
UNION ALL SELECT 'education', education_level, position, cnt, pct, pct_label FROM ({edu}) e
"""


FULL_PROFILE_SQL = full_profile_sql(_C)

DASHBOARD_PROFILE_SQL = f"""
WITH s AS (SELECT COUNT(*) AS n, {trunc_int_sql('median(exact_age)')} AS ma,
                  {trunc_int_sql('median(est_income_amt_thousands)')} AS mi FROM ({_C}) c)
SELECT 'summary' AS dimension, 'total_persons' AS bucket, 1 AS position, CAST(n AS BIGINT) AS cnt,
       CAST(NULL AS DOUBLE) AS pct, CAST(NULL AS VARCHAR) AS pct_label FROM s
UNION ALL SELECT 'summary', 'median_age', 2, CAST(ma AS BIGINT), NULL, NULL FROM s
UNION ALL SELECT 'summary', 'median_income', 3, CAST(mi AS BIGINT), NULL, NULL FROM s
UNION ALL {FULL_PROFILE_SQL}
"""

AGE_INCOME_CROSSTAB_SQL = f"""
WITH g AS (SELECT CAST({_AGE_POS} AS INTEGER) AS ap, CAST({_INC_POS} AS INTEGER) AS ip, CAST(COUNT(*) AS BIGINT) AS cnt
           FROM ({_CZ}) c WHERE exact_age IS NOT NULL AND est_income_amt_thousands IS NOT NULL GROUP BY 1, 2)
SELECT {AGE_LABELS_SQL}[ap] AS age_band, ap AS age_position, {INCOME_LABELS_SQL}[ip] AS income_band,
       ip AS income_position, cnt, {pct_sql('cnt', 'SUM(cnt) OVER ()')} AS pct FROM g
"""

GENDER_AGE_PYRAMID_SQL = f"""
WITH k AS (SELECT CAST({_AGE_POS} AS INTEGER) AS position, gender FROM ({_C}) c
           WHERE exact_age IS NOT NULL AND gender IN ('Male', 'Female')),
grid AS (SELECT unnest(range(1, 9)) AS position, g AS gender FROM (SELECT unnest(['Male', 'Female']) AS g)),
n AS (SELECT position, gender, COUNT(*) AS n FROM k GROUP BY 1, 2)
SELECT {AGE_LABELS_SQL}[grid.position] AS age_band, CAST(grid.position AS INTEGER) AS position, grid.gender,
       CAST(COALESCE(n.n, 0) AS BIGINT) AS cnt,
       {pct_sql('COALESCE(n.n, 0)', '(SELECT COUNT(*) FROM k)')} AS pct
FROM grid LEFT JOIN n ON n.position = grid.position AND n.gender = grid.gender
"""

_ONE = cohort_sql([ONE_MARKET])
NOTEBOOK_MARKET_REPORT_SQL = f"""
SELECT 'persons' AS section, 'total' AS bucket, 1 AS position, CAST(COUNT(*) AS BIGINT) AS cnt,
       CAST(NULL AS DOUBLE) AS pct FROM ({_ONE}) c
UNION ALL SELECT 'age', age_band, position, cnt, NULL
  FROM ({histogram_sql(_ONE, "exact_age", _AGE_POS, AGE_LABELS_SQL, 0, 120, "age_band")}) a
UNION ALL SELECT 'income', income_band, position, cnt, NULL
  FROM ({histogram_sql(_ONE, "est_income_amt_thousands", _INC_POS, INCOME_LABELS_SQL, 0, 5000, "income_band")}) i
UNION ALL SELECT 'gender', gender, CAST(row_number() OVER (ORDER BY cnt DESC, gender) AS INTEGER), cnt, NULL
  FROM ({_cat_dist_sql(_ONE, "gender", "Unknown", None, "gender")}) g
UNION ALL SELECT 'ethnicity', ethnic_group, CAST(row_number() OVER (ORDER BY cnt DESC, ethnic_group) AS INTEGER),
  cnt, NULL FROM ({_cat_dist_sql(_ONE, "ethnic_group", "Uncoded", 10, "ethnic_group")}) e
UNION ALL SELECT 'education', education_level, position, cnt, NULL FROM ({_edu_dist_sql(_ONE)}) d
UNION ALL SELECT 'coverage', attribute, CASE attribute WHEN 'age' THEN 1 WHEN 'income' THEN 2 ELSE 3 END,
  non_null, pct FROM ({coverage_sql(_ONE)}) v
"""
