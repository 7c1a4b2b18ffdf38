"""Choosing whom a campaign is sent to: target households, areas by income, and markets by reach."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import reliable
from marketlens.operators import profile as P
from marketlens.plans.cohort import cohort_rows, selected_households
from marketlens.selections import MARKETS, ONE_MARKET, sql_list
from marketlens.session import new_run_dir
from marketlens.sources import published


@dataclass(frozen=True)
class TargetGroup:
    """Conditions that one person must meet together; those left out exclude nobody.

    Bounds are included, incomes are in $1,000s, and an unknown value fails
    every condition on it.
    """

    min_age: int | None = None
    max_age: int | None = None
    min_income: int | None = None
    max_income: int | None = None
    education_levels: tuple[str, ...] = ()

    def fits(self) -> Column:
        """Whether a reliable person row meets every condition."""
        fits = reliable() & F.col("recd_luid").isNotNull()
        for column, low, high in ((P.AGE, self.min_age, self.max_age), (P.INCOME, self.min_income, self.max_income)):
            fits = fits & (F.col(column) >= low) if low is not None else fits
            fits = fits & (F.col(column) <= high) if high is not None else fits
        return fits & F.col(P.EDUCATION).isin(list(self.education_levels)) if self.education_levels else fits


def target_households(households: DataFrame, persons: DataFrame, dma_codes: Sequence, zip_codes: Sequence = (),
                      group: TargetGroup = TargetGroup()) -> DataFrame:
    """``luid, persons``: households of a selection with somebody in ``group``, and how many.

    Persons are counted per household id before ids meet the selection, so
    neither repeated addresses nor an id shared by many persons multiply rows.
    """
    fitting = persons.where(group.fits()).groupBy(F.col("recd_luid").alias("luid")).agg(F.count(F.lit(1)).alias("persons"))
    return fitting.join(selected_households(households, dma_codes, zip_codes), "luid", "left_semi")


def publish_list(targets: DataFrame, base: str) -> DataFrame:
    """Store a list of target households below ``base`` in place of the one before; returns the stored rows."""
    spark = targets.sparkSession
    now = published.publish(spark, base, "target households", lambda folder: targets.write.parquet(f"{folder}/target_households.parquet"))
    return spark.read.schema(targets.schema).parquet(f"{now.folder}/target_households.parquet")


def zip_income_ranking(households: DataFrame, persons: DataFrame, dma_code: str) -> DataFrame:
    """Postal codes of one market by exact median income of their persons, highest first.

    Postal codes are as stored; those without any known income are left out.
    """
    placed = cohort_rows(households.where(F.col("zipcode").isNotNull()), persons, [dma_code], keep=("zipcode",))
    counts = P.value_counts(placed.select("zipcode", P.AGE, P.INCOME), ("zipcode",), (P.AGE, P.INCOME))
    known = P.summary(counts, ("zipcode",)).where(F.col("median_income").isNotNull())
    # One row per postal code of a market, so one window over all of them is fine.
    rank = F.row_number().over(Window.orderBy(F.desc("median_income"), "zipcode"))
    return known.select("zipcode", "total_persons", "median_income", rank.cast("int").alias("rank"))


def reach_plan(households: DataFrame, persons: DataFrame, share: float = 0.8, group: TargetGroup = TargetGroup()) -> DataFrame:
    """Markets in the order in which each adds most target households, until ``share`` of all are reached.

    Returns ``step, dma, added, reached, reached_pct``; ties go to the lower
    market code (as text).

    A household matters only through the set of markets it lies in, so
    households are counted per set once and each step works on these counts.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    spark = households.sparkSession
    fitting = persons.where(group.fits()).select(F.col("recd_luid").alias("luid")).distinct()
    sets = (households.where(F.col("dma").isNotNull()).join(fitting, "luid", "left_semi")
            .groupBy("luid").agg(F.sort_array(F.collect_set("dma")).alias("markets"))
            .groupBy("markets").agg(F.count(F.lit(1)).alias("n")))
    path = new_run_dir(spark, "reach_plan")
    sets.write.parquet(path)
    # One row per set of markets that households really have: small enough for one task, which saves a shuffle each step.
    left = spark.read.schema(sets.schema).parquet(path).coalesce(1)
    total = left.agg(F.sum("n")).first()[0] or 0
    steps, reached = [], 0
    while reached < share * total:
        new = left.where(~F.arrays_overlap("markets", F.lit([dma for _, dma, *_ in steps]).cast("array<string>")))
        best = new.select(F.explode("markets").alias("dma"), "n").groupBy("dma").agg(F.sum("n").alias("added")).orderBy(
            F.desc("added"), "dma").first()
        reached += best.added
        steps.append((len(steps) + 1, best.dma, best.added, reached, reached / total * 100))
    return spark.createDataFrame(steps, "step int, dma string, added bigint, reached bigint, reached_pct double")


# Reference SQL for the example selections.

TARGET_HOUSEHOLDS_SQL = f"""
SELECT recd_luid AS luid, CAST(COUNT(*) AS BIGINT) AS persons FROM person_attributes
WHERE reliability_code BETWEEN 1 AND 4 AND recd_luid IN (SELECT luid FROM households WHERE dma IN ({sql_list(MARKETS)}))
GROUP BY recd_luid
"""

ZIP_INCOME_RANKING_SQL = f"""
WITH z AS (SELECT h.zipcode, COUNT(*) AS n, CAST(trunc(median(p.est_income_amt_thousands)) AS INTEGER) AS income
           FROM households h JOIN person_attributes p ON p.recd_luid = h.luid
           WHERE h.dma = '{ONE_MARKET}' AND h.zipcode IS NOT NULL AND p.reliability_code BETWEEN 1 AND 4 GROUP BY h.zipcode)
SELECT zipcode, CAST(n AS BIGINT) AS total_persons, income AS median_income,
       CAST(row_number() OVER (ORDER BY income DESC, zipcode) AS INTEGER) AS rank FROM z WHERE income IS NOT NULL
"""
