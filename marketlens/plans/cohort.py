"""Selecting a cohort and summarising it.

A cohort is every pair of a household row and a reliable person row with
the same household id, where the household lies in the selected markets
(exact text) and, when postal codes are given, in one of them.  Nothing is
deduplicated: repeated household or person rows multiply, as the profile
counts join rows as persons.

The selection filters reach the Parquet scans (market and postal-code
``IN`` on households, reliability range on persons), and the join splits
hot household ids (see :mod:`marketlens.operators.joins`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.bands import EDUCATION_LEVELS
from marketlens.functions.columns import as_codes, in_selection, reliable
from marketlens.operators import profile as P
from marketlens.operators.joins import hot_key_splits, skew_safe_join, tasks_for
from marketlens.selections import (
    EDUCATION_LEVELS_SQL,
    MARKETS,
    ZIP_MARKETS,
    ZIPS,
    cohort_sql,
    label_sql,
    pct_sql,
    sql_list,
    trunc_int_sql,
)

ATTRIBUTE_COLUMNS = list(P.PROFILE_ATTRIBUTES)


def reliable_persons(persons: DataFrame) -> DataFrame:
    """Usable person rows with the join key and the five profiled attributes.

    A null id never matches a household, so it is dropped at the scan.
    """
    return persons.where(reliable() & F.col("recd_luid").isNotNull()).select("recd_luid", *ATTRIBUTE_COLUMNS)


def selected_households(households: DataFrame, dma_codes: Sequence, zip_codes: Sequence = ()) -> DataFrame:
    return households.where(in_selection(dma_codes, zip_codes)).select("luid", "dma", "zipcode")


def join_persons(households: DataFrame, persons: DataFrame, keep: Sequence[str] = (),
                 all_households: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Join household rows to person rows on the household id (exact text).

    Hot ids are looked up on ``persons`` and on ``all_households`` (the
    unfiltered household table, when given): its hot-id list does not depend
    on the selection, so it is found once and reused for every selection.
    """
    stats = (all_households if all_households is not None else households).select("luid")
    rows = skew_safe_join(persons, households, "recd_luid", "luid", "inner",
                          other_splits=hot_key_splits(stats, "luid"), tasks=tasks)
    return rows.select(*keep, *[c for c in persons.columns if c != "recd_luid"])


def cohort_rows(households: DataFrame, persons: DataFrame, dma_codes: Sequence, zip_codes: Sequence = (),
                keep: Sequence[str] = ()) -> DataFrame:
    """Cohort join rows with household columns ``keep`` and the five attributes."""
    hh = selected_households(households, dma_codes, zip_codes)
    return join_persons(hh, reliable_persons(persons), keep, all_households=households)


def reliable_join_rows(households: DataFrame, persons: DataFrame) -> DataFrame:
    """Every market at once: reliable person rows of households with a market.

    ``dma, zipcode`` as stored plus the five attributes.
    """
    hh = households.where(F.col("dma").isNotNull()).select("luid", "dma", "zipcode")
    # A hash table of the narrow household rows leaves the many persons unsorted, so they needn't spill.
    # It must fit in memory, so the number of tasks follows the size of the tables.
    return join_persons(hh.hint("shuffle_hash"), reliable_persons(persons), keep=("dma", "zipcode"), all_households=households,
                        tasks=tasks_for(households, persons))


def cohort(households: DataFrame, persons: DataFrame, dma_codes: Sequence, zip_codes: Sequence = ()) -> DataFrame:
    """One row per reliable person in the selection, with the five attributes."""
    return cohort_rows(households, persons, dma_codes, zip_codes)


def cohort_value_counts(households: DataFrame, persons: DataFrame, dma_codes: Sequence,
                        zip_codes: Sequence = (), attributes: Sequence[str] = P.PROFILE_ATTRIBUTES) -> DataFrame:
    """``attribute, value, cnt`` of the selection's cohort (see :mod:`operators.profile`).

    Only ``attributes`` are read from the person file and counted.
    """
    rows = cohort_rows(households, persons, dma_codes, zip_codes).select(*attributes)
    return P.value_counts(rows, attributes=attributes)


def cohort_summary(households, persons, dma_codes, zip_codes=()) -> DataFrame:
    """Head count and exact medians (truncated) of age and income; one row."""
    return P.summary(cohort_value_counts(households, persons, dma_codes, zip_codes, (P.AGE, P.INCOME)))


def summary_tiles(summary: DataFrame, dma_codes: Sequence) -> DataFrame:
    """The dashboard's four tiles as text; a zero or missing median shows 'N/A'."""
    n_markets = len(as_codes(dma_codes))

    def known(c):
        return F.col(c).isNotNull() & (F.col(c) != 0)

    return summary.select(
        F.format_number(F.col("total_persons"), 0).alias("total_persons"),
        F.when(known("median_age"), F.col("median_age").cast("string")).otherwise(F.lit("N/A")).alias("median_age"),
        F.when(known("median_income"), F.concat(F.lit("$"), F.col("median_income").cast("string"), F.lit("K")))
        .otherwise(F.lit("N/A")).alias("median_income"),
        F.lit(str(n_markets)).alias("markets_selected"),
    )


def attribute_coverage(households, persons, dma_codes, zip_codes=()) -> DataFrame:
    """Known age, income and education among cohort rows: three rows."""
    return P.coverage(cohort_value_counts(households, persons, dma_codes, zip_codes, (P.AGE, P.INCOME, P.EDUCATION)))


def cohort_percentiles(households, persons, dma_codes, zip_codes=()) -> DataFrame:
    """Exact deciles of age and income: ``attribute, p, value`` (18 rows)."""
    return P.percentiles(cohort_value_counts(households, persons, dma_codes, zip_codes, (P.AGE, P.INCOME)))


def approx_cohort_summary(households, persons, dma_codes, zip_codes=(), accuracy: int = 10_000) -> DataFrame:
    """Exact head count and approximate medians for very large selections.

    ``percentile_approx`` keeps a fixed-size sketch per attribute, so the
    memory does not grow with the number of distinct values; with the
    default accuracy the rank error is at most n/10,000.
    """
    rows = cohort_rows(households, persons, dma_codes, zip_codes)
    return rows.agg(
        F.count(F.lit(1)).alias("total_persons"),
        F.percentile_approx("exact_age", 0.5, accuracy).cast("int").alias("median_age_approx"),
        F.percentile_approx("est_income_amt_thousands", 0.5, accuracy).cast("int").alias("median_income_approx"),
    )


def cohort_export(households, persons, dma_codes, zip_codes, path: str) -> DataFrame:
    """Write the cohort rows (with market and postal code) below ``path``,
    partitioned by market, replacing what the folder held; return what was written."""
    rows = cohort_rows(households, persons, dma_codes, zip_codes, keep=("dma", "zipcode"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("dma").parquet(path)
    spark = households.sparkSession
    schema = ("zipcode string, exact_age int, gender string, ethnic_group string, "
              "est_income_amt_thousands int, education_level string, dma string")
    back = spark.read.schema(schema).parquet(path)
    return back.select("dma", "zipcode", *ATTRIBUTE_COLUMNS)


def household_size_distribution(households, persons, dma_codes, zip_codes=()) -> DataFrame:
    """Households of a selection by how many reliable persons they have.

    Counted per household id before joining, so a household id shared by a
    large share of person rows costs one row, not a hot join key:
    persons(luid) = selected household rows of the id x reliable person rows of the id.
    """
    hh = selected_households(households, dma_codes, zip_codes).where(F.col("luid").isNotNull()).groupBy(
        "luid").agg(F.count(F.lit(1)).alias("hh_rows"))
    per = reliable_persons(persons).where(F.col("recd_luid").isNotNull()).groupBy("recd_luid").agg(
        F.count(F.lit(1)).alias("p_rows"))
    joined = hh.join(per, hh.luid == per.recd_luid, "left")
    sizes = joined.select((F.col("hh_rows") * F.coalesce(F.col("p_rows"), F.lit(0))).cast("long").alias("persons"))
    return sizes.groupBy("persons").agg(F.count(F.lit(1)).alias("households"))


def reliability_breakdown(households, persons) -> DataFrame:
    """Join rows per market and reliability code, before the 1-4 filter.

    Pre-aggregated per household id on both sides, so hot ids do not skew
    the join: rows(dma, code) = sum over ids of household rows x person rows.
    """
    hh = households.where(F.col("luid").isNotNull()).groupBy("luid", "dma").agg(F.count(F.lit(1)).alias("h"))
    pr = persons.where(F.col("recd_luid").isNotNull()).groupBy("recd_luid", "reliability_code").agg(
        F.count(F.lit(1)).alias("p"))
    joined = hh.join(pr, hh.luid == pr.recd_luid, "inner")
    out = joined.groupBy("dma", "reliability_code").agg(F.sum(F.col("h") * F.col("p")).cast("long").alias("persons"))
    return out.withColumn("usable", F.coalesce(reliable(), F.lit(False)))


def selection_check(households, persons, lookup, dma_codes: Sequence, zip_codes: Sequence = ()) -> DataFrame:
    """Which chosen markets and postal codes exist and have data.

    Households and persons are those of the selection: with postal codes
    given, a market counts only its rows in them.  A postal code is known if
    it lies in one of the markets.  ``kind, value, known, households, persons``; an empty market list gives
    an ``error`` row, and its postal codes are unknown.
    """
    spark = households.sparkSession
    markets = list(dict.fromkeys(as_codes(dma_codes)))
    zips = list(dict.fromkeys(as_codes(zip_codes)))
    schema = "kind string, value string, known boolean, households bigint, persons bigint"
    if not markets:
        entries = [("error", "no market selected", None, None, None)] + [("zip", z, False, 0, 0) for z in zips]
        return spark.createDataFrame(entries, schema)
    wanted = spark.createDataFrame([("market", v) for v in markets] + [("zip", v) for v in zips],
                                   "kind string, value string")
    hh = selected_households(households, markets, zips)
    rows = join_persons(hh, reliable_persons(persons), keep=("dma", "zipcode"), all_households=households)

    def per_entry(df, count):
        by = [df.groupBy(F.lit("market").alias("kind"), F.col("dma").alias("value")).agg(count)]
        if zips:
            by.append(df.groupBy(F.lit("zip").alias("kind"), F.col("zipcode").alias("value")).agg(count))
        return reduce(DataFrame.unionByName, by)

    counts = per_entry(hh, F.count_distinct("luid").alias("households"))
    heads = per_entry(rows, F.count(F.lit(1)).alias("persons"))
    codes = lookup.select(F.col("dma_code").cast("string").alias("value")).distinct().select(
        F.lit("market").alias("kind"), "value", F.lit(True).alias("k1"))
    zips_known = hh.select(F.lit("zip").alias("kind"), F.col("zipcode").alias("value"), F.lit(True).alias("k2")).distinct()
    out = (wanted.join(counts, ["kind", "value"], "left").join(heads, ["kind", "value"], "left")
           .join(codes, ["kind", "value"], "left").join(zips_known, ["kind", "value"], "left"))
    return out.select(
        "kind", "value",
        F.coalesce(F.col("k1"), F.col("k2"), F.lit(False)).alias("known"),
        F.coalesce(F.col("households"), F.lit(0)).cast("long").alias("households"),
        F.coalesce(F.col("persons"), F.lit(0)).cast("long").alias("persons"),
    )


def median_income_by_education(households, persons, dma_codes, zip_codes=(),
                               levels: tuple[str, ...] = EDUCATION_LEVELS) -> DataFrame:
    """Exact median income per listed education level present in the cohort."""
    from marketlens.functions.bands import level_position
    rows = cohort_rows(households, persons, dma_codes, zip_codes).withColumn(
        "position", level_position(F.col("education_level"), levels)).where(F.col("position").isNotNull())
    # Pre-aggregate to (level, income) counts, then a weighted exact median per level.
    vc = rows.groupBy("education_level", "position", "est_income_amt_thousands").agg(F.count(F.lit(1)).alias("n"))
    out = vc.groupBy("education_level", "position").agg(
        F.sum("n").alias("persons"),
        F.percentile(F.col("est_income_amt_thousands"), F.lit(0.5), F.col("n")).alias("m"))
    return out.select("education_level", F.col("position").cast("int").alias("position"),
                      F.col("persons").cast("long").alias("persons"),
                      F.when(F.col("m").isNotNull(), F.col("m").cast("long").cast("int")).alias("median_income"))


# Reference SQL for the example selections (see marketlens.selections).

_C = cohort_sql(MARKETS)
_CZ = cohort_sql(ZIP_MARKETS, ZIPS)

COHORT_SQL = f"""
SELECT exact_age, gender, ethnic_group, est_income_amt_thousands, education_level FROM ({_C}) c
"""


def _summary_sql(cohort: str) -> str:
    return f"""
SELECT CAST(COUNT(*) AS BIGINT) AS total_persons, {trunc_int_sql('median(exact_age)')} AS median_age,
       {trunc_int_sql('median(est_income_amt_thousands)')} AS median_income
FROM ({cohort}) c
"""


COHORT_EXPORT_SQL = f"""
SELECT dma, zipcode, exact_age, gender, ethnic_group, est_income_amt_thousands, education_level FROM ({_C}) c
"""

COHORT_SUMMARY_SQL = _summary_sql(_C)

SUMMARY_TILES_SQL = f"""
SELECT format('{{:,}}', total_persons) AS total_persons,
       CASE WHEN median_age IS NULL OR median_age = 0 THEN 'N/A' ELSE CAST(median_age AS VARCHAR) END AS median_age,
       CASE WHEN median_income IS NULL OR median_income = 0 THEN 'N/A'
            ELSE '$' || CAST(median_income AS VARCHAR) || 'K' END AS median_income,
       '{len(MARKETS)}' AS markets_selected
FROM ({COHORT_SUMMARY_SQL}) s
"""


def coverage_sql(cohort: str) -> str:
    return f"""
WITH t AS (SELECT COUNT(*) AS n, COUNT(exact_age) AS age, COUNT(est_income_amt_thousands) AS income,
                  COUNT(education_level) AS education FROM ({cohort}) c),
u AS (SELECT 'age' AS attribute, age AS non_null, n FROM t UNION ALL SELECT 'income', income, n FROM t
      UNION ALL SELECT 'education', education, n FROM t)
SELECT attribute, CAST(non_null AS BIGINT) AS non_null, CAST(n AS BIGINT) AS total_persons,
       {pct_sql('non_null', 'n')} AS pct, {label_sql(pct_sql('non_null', 'n'))} AS pct_label FROM u
"""


ATTRIBUTE_COVERAGE_SQL = coverage_sql(_C)

COHORT_PERCENTILES_SQL = f"""
WITH q AS (SELECT quantile_cont(exact_age, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS a,
                  quantile_cont(est_income_amt_thousands, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS i
           FROM ({_CZ}) c),
p AS (SELECT unnest(range(1, 10)) AS k)
SELECT 'age' AS attribute, k / 10.0 AS p, CAST(q.a[k] AS DOUBLE) AS value FROM p, q
UNION ALL SELECT 'income', k / 10.0, CAST(q.i[k] AS DOUBLE) FROM p, q
"""

HOUSEHOLD_SIZE_DISTRIBUTION_SQL = f"""
WITH hh AS (SELECT luid, COUNT(*) AS h FROM households WHERE dma IN ({sql_list(MARKETS)}) AND luid IS NOT NULL
            GROUP BY luid),
pr AS (SELECT recd_luid, COUNT(*) AS p FROM person_attributes WHERE reliability_code BETWEEN 1 AND 4 GROUP BY recd_luid)
SELECT CAST(hh.h * COALESCE(pr.p, 0) AS BIGINT) AS persons, CAST(COUNT(*) AS BIGINT) AS households
FROM hh LEFT JOIN pr ON pr.recd_luid = hh.luid GROUP BY 1
"""

RELIABILITY_BREAKDOWN_SQL = """
SELECT h.dma, p.reliability_code, CAST(COUNT(*) AS BIGINT) AS persons,
       COALESCE(p.reliability_code BETWEEN 1 AND 4, false) AS usable
FROM households h JOIN person_attributes p ON p.recd_luid = h.luid
GROUP BY h.dma, p.reliability_code
"""

_SEL_MARKETS = ZIP_MARKETS + ("0531", "999")
SELECTION_CHECK_SQL = f"""
WITH wanted AS (SELECT DISTINCT 'market' AS kind, unnest([{sql_list(_SEL_MARKETS)}]) AS value
                UNION SELECT DISTINCT 'zip', unnest([{sql_list(ZIPS)}])),
hh AS (SELECT * FROM households WHERE dma IN ({sql_list(_SEL_MARKETS)}) AND zipcode IN ({sql_list(ZIPS)})),
rows AS (SELECT h.dma, h.zipcode FROM hh h JOIN person_attributes p ON p.recd_luid = h.luid
         WHERE p.reliability_code BETWEEN 1 AND 4)
SELECT w.kind, w.value,
       CASE WHEN w.kind = 'market' THEN EXISTS (SELECT 1 FROM dma_lookup d WHERE CAST(d.dma_code AS VARCHAR) = w.value)
            ELSE EXISTS (SELECT 1 FROM hh WHERE hh.zipcode = w.value) END AS known,
       CAST(CASE WHEN w.kind = 'market' THEN (SELECT COUNT(DISTINCT luid) FROM hh WHERE hh.dma = w.value)
            ELSE (SELECT COUNT(DISTINCT luid) FROM hh WHERE hh.zipcode = w.value) END AS BIGINT) AS households,
       CAST(CASE WHEN w.kind = 'market' THEN (SELECT COUNT(*) FROM rows WHERE rows.dma = w.value)
            ELSE (SELECT COUNT(*) FROM rows WHERE rows.zipcode = w.value) END AS BIGINT) AS persons
FROM wanted w
"""

_INCOME_BY_EDU = cohort_sql(MARKETS)
MEDIAN_INCOME_BY_EDUCATION_SQL = f"""
SELECT education_level, CAST(list_position({EDUCATION_LEVELS_SQL}, education_level) AS INTEGER) AS position,
       CAST(COUNT(*) AS BIGINT) AS persons, {trunc_int_sql('median(est_income_amt_thousands)')} AS median_income
FROM ({_INCOME_BY_EDU}) c WHERE list_contains({EDUCATION_LEVELS_SQL}, education_level)
GROUP BY education_level
"""
