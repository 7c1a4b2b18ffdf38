"""Estimate missing household income from similar persons.

For each reliable person in a market whose income is missing, the estimate
is the exact median income of reliable persons with a known income in the
most specific group that has enough of them (shrunk toward the broader
groups' estimate), trying in order:

1. market, postal code, age band and education level
2. market, age band and education level
3. market and age band
4. age band and education level (all markets)
5. everyone

Group medians are computed from per-group value counts (one aggregation per
level, a few thousand rows per group at most) and joined back to the
persons on their group keys -- no per-person Python and no pairwise search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.bands import AGE_BANDS
from marketlens.operators.profile import shared
from marketlens.plans.cohort import join_persons, reliable_persons

LEVELS = (
    ("zip_age_education", ("dma", "zipcode", "age_band", "education")),
    ("market_age_education", ("dma", "age_band", "education")),
    ("market_age", ("dma", "age_band")),
    ("age_education", ("age_band", "education")),
    ("everyone", ()),
)
MIN_SUPPORT = 20
SHRINK = 50.0


def _features(rows: DataFrame) -> DataFrame:
    age = AGE_BANDS.position(F.col("exact_age"))
    return rows.withColumn("age_band", F.coalesce(age, F.lit(0))).withColumn(
        "education", F.coalesce(F.col("education_level"), F.lit("")))


def group_medians(known: DataFrame, keys) -> DataFrame:
    vc = known.groupBy(*keys, "est_income_amt_thousands").agg(F.count(F.lit(1)).alias("n"))
    return vc.groupBy(*keys).agg(F.sum("n").alias("support"),
                                 F.percentile("est_income_amt_thousands", F.lit(0.5), F.col("n")).alias("median"))


def impute_income(rows: DataFrame, min_support: int = MIN_SUPPORT, shrink: float = SHRINK) -> DataFrame:
    """Persons of ``rows`` with a missing income, with an estimate and the level it came from.

    ``rows`` holds reliable join rows (``dma, zipcode`` and the five
    attributes, plus any other columns, which are passed through).  Returns
    the rows without income, with ``imputed_income`` and the ``level`` of
    the most specific group with at least ``min_support`` known incomes.

    Small groups give noisy medians, so each level's median is shrunk
    toward the estimate of the next broader level:
    ``(n * median + shrink * broader) / (n + shrink)``.
    """
    passthrough = [c for c in rows.columns if c != "est_income_amt_thousands"]
    rows = _features(rows)
    known = rows.where(F.col("est_income_amt_thousands").isNotNull())
    missing = rows.where(F.col("est_income_amt_thousands").isNull())
    out = missing
    # From the broadest level to the most specific, each estimate builds on the previous one.
    est, level = None, None
    for i, (name, keys) in reversed(list(enumerate(LEVELS))):
        med = group_medians(known, keys)
        if keys:
            med = med.where(F.col("support") >= min_support).select(
                *keys, F.col("median").alias(f"m{i}"), F.col("support").alias(f"n{i}"))
            out = out.join(med, list(keys), "left")
        else:
            # The overall median is one value: a scalar subquery, not a join.
            out = out.withColumn(f"m{i}", med.select("median").scalar()).withColumn(
                f"n{i}", med.select("support").scalar())
        m, n = F.col(f"m{i}"), F.col(f"n{i}").cast("double")
        blended = m if est is None else (n * m + F.lit(shrink) * est) / (n + F.lit(shrink))
        est = blended if est is None else F.when(m.isNotNull(), blended).otherwise(est)
        level = F.lit(name) if level is None else F.when(m.isNotNull(), F.lit(name)).otherwise(level)
        out = out.withColumn("_est", est).withColumn("_level", level)
        est, level = F.col("_est"), F.col("_level")
    return out.select(*passthrough, F.round(F.col("_est")).cast("int").alias("imputed_income"),
                      F.col("_level").alias("level"))


def income_imputation(households: DataFrame, persons: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Income estimates for every reliable person with a market and no known income.

    Rows carry the household id (``luid``).  The joined rows are written once:
    every level of groups reads them again.
    """
    located = households.where(F.col("dma").isNotNull())
    rows = join_persons(located, reliable_persons(persons), keep=("luid", "dma", "zipcode"), all_households=households)
    return impute_income(shared(rows, "located_persons"), min_support)
