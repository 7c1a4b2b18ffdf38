"""Profiles computed from value counts.

Every profile report -- head count, exact medians, percentiles, coverage,
the five distributions and the bounded histograms -- is a function of how
many cohort rows hold each value of each attribute.  :func:`value_counts`
turns cohort rows into that small table in one aggregation (one row per
attribute and value, a few thousand at most), with map-side partial
aggregation so the shuffle carries only partial counts.  The stored rollup
holds the same counts per market and postal code, so the reports below work
unchanged on either: they take a frame ``keys..., attribute, value, cnt``.

Medians and percentiles are exact: they are computed with ``percentile``
weighted by ``cnt`` over distinct values, so the aggregation buffer grows
with the number of distinct ages or incomes, not with the number of persons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.bands import (
    AGE_BANDS,
    EDUCATION_LEVELS,
    ETHNICITY_UNCODED,
    GENDER_UNKNOWN,
    INCOME_BANDS,
    Bands,
    level_position,
)
from marketlens.functions.columns import pct_label, percent, with_share
from marketlens.session import new_run_dir

# Person columns the profiles count, in report order.
PROFILE_ATTRIBUTES = (
    "exact_age",
    "gender",
    "ethnic_group",
    "est_income_amt_thousands",
    "education_level",
)
AGE, INCOME, GENDER, ETHNICITY, EDUCATION = (
    "exact_age", "est_income_amt_thousands", "gender", "ethnic_group", "education_level")

COVERAGE_ATTRIBUTES = (("age", AGE), ("income", INCOME), ("education", EDUCATION))
PROFILE_COLUMNS = ["dimension", "bucket", "position", "cnt", "pct", "pct_label"]


def unpivot_attributes(rows: DataFrame, keys: Sequence[str] = (),
                       attributes: Sequence[str] = PROFILE_ATTRIBUTES) -> DataFrame:
    """One row per input row and attribute: ``keys..., attribute, value`` (text).

    Integers become plain decimal text; nulls stay null.
    """
    pairs = [F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes]
    return rows.select(*keys, F.inline(F.array(*pairs)))


def value_counts(rows: DataFrame, keys: Sequence[str] = (), attributes: Sequence[str] = PROFILE_ATTRIBUTES) -> DataFrame:
    """``keys..., attribute, value, cnt``: cohort rows per attribute value.

    Null values form their own group so that each attribute's counts add up
    to the number of cohort rows.
    """
    return unpivot_attributes(rows, keys, attributes).groupBy(*keys, "attribute", "value").agg(
        F.count(F.lit(1)).alias("cnt"))


def shared(vc: DataFrame, name: str = "value_counts") -> DataFrame:
    """Write a value-count table once for reports that read it more than once.

    Several reports of one profile filter the same value counts in different
    ways; Catalyst pushes each filter below the aggregation, so without this
    every report would repeat the join.  The table is small (one row per key
    and value).  It gets a fresh folder on every call, so a report never
    shows what earlier input files held.
    """
    path = new_run_dir(vc.sparkSession, name)
    vc.write.parquet(path)
    return vc.sparkSession.read.schema(vc.schema).parquet(path)


def _int_values(vc: DataFrame, attribute: str) -> DataFrame:
    return vc.where((F.col("attribute") == attribute) & F.col("value").isNotNull()).withColumn(
        "ivalue", F.col("value").cast("int"))


def _trunc_int(col):
    return F.when(col.isNotNull(), col.cast("long").cast("int"))


def summary(vc: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., total_persons, median_age, median_income``.

    Exact medians (middle pair averaged), truncated toward zero; null when
    no value is known.  Without keys the result has exactly one row, with a
    total of 0 for an empty cohort.
    """
    per_attr = vc.where(F.col("attribute").isin(AGE, INCOME))
    agg = per_attr.groupBy(*keys).agg(
        F.sum(F.when(F.col("attribute") == AGE, F.col("cnt"))).alias("total_persons"),
        F.percentile(F.when((F.col("attribute") == AGE), F.col("value").cast("int")), F.lit(0.5),
                     F.col("cnt")).alias("m_age"),
        F.percentile(F.when((F.col("attribute") == INCOME), F.col("value").cast("int")), F.lit(0.5),
                     F.col("cnt")).alias("m_income"),
    )
    return agg.select(
        *keys,
        F.coalesce(F.col("total_persons"), F.lit(0)).cast("long").alias("total_persons"),
        _trunc_int(F.col("m_age")).alias("median_age"),
        _trunc_int(F.col("m_income")).alias("median_income"),
    )


def percentiles(vc: DataFrame, probabilities: Sequence[float] = tuple(i / 10 for i in range(1, 10))) -> DataFrame:
    """``attribute ('age'|'income'), p, value``: exact interpolated quantiles."""
    probs = [float(p) for p in probabilities]
    vc = shared(vc)
    rows = []
    for name, col in (("age", AGE), ("income", INCOME)):
        vals = vc.where(F.col("attribute") == col).agg(
            F.percentile(F.col("value").cast("int"), F.array(*[F.lit(p) for p in probs]), F.col("cnt")).alias("q"))
        rows.append(vals.select(F.lit(name).alias("attribute"),
                                F.posexplode_outer(F.coalesce(F.col("q"), F.array_repeat(F.lit(None).cast("double"), len(probs))))))
    out = rows[0].unionByName(rows[1])
    return out.select("attribute", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("pos") + 1).alias("p"),
                      F.col("col").alias("value"))


def _banded(vc: DataFrame, attribute: str, bands: Bands, keys: Sequence[str], bounded: bool) -> DataFrame:
    v = _int_values(vc, attribute)
    pos = bands.bounded_position(F.col("ivalue")) if bounded else bands.position(F.col("ivalue"))
    return (v.withColumn("position", pos).where(F.col("position").isNotNull())
            .groupBy(*keys, "position").agg(F.sum("cnt").alias("cnt"))
            .withColumn("bucket", bands.label(F.col("position"))))


def band_distribution(vc: DataFrame, attribute: str, bands: Bands, keys: Sequence[str] = ()) -> DataFrame:
    """Open-ended bands with at least one person: ``keys..., bucket, position, cnt, pct, pct_label``."""
    return with_share(_banded(vc, attribute, bands, keys, bounded=False), by=keys).select(
        *keys, "bucket", "position", "cnt", "pct", "pct_label")


def category_distribution(vc: DataFrame, attribute: str, exclude: str | None, keys: Sequence[str] = (),
                          top: int | None = None) -> DataFrame:
    """Counts per value without null and ``exclude``; optionally the ``top``
    values by count (ties by value), shares among the rows kept.
    ``position`` is the rank by count descending, value ascending."""
    v = vc.where((F.col("attribute") == attribute) & F.col("value").isNotNull())
    if exclude is not None:
        v = v.where(F.col("value") != exclude)
    v = v.groupBy(*keys, F.col("value").alias("bucket")).agg(F.sum("cnt").alias("cnt"))
    v = v.withColumn("position", F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("cnt"), F.asc("bucket"))))
    if top is not None:
        v = v.where(F.col("position") <= top)
    return with_share(v, by=keys).select(*keys, "bucket", "position", "cnt", "pct", "pct_label")


def level_distribution(vc: DataFrame, attribute: str = EDUCATION, levels: tuple[str, ...] = EDUCATION_LEVELS,
                       keys: Sequence[str] = ()) -> DataFrame:
    """Listed levels present, in level order, shares among the listed levels."""
    v = vc.where(F.col("attribute") == attribute).withColumn("position", level_position(F.col("value"), levels))
    v = v.where(F.col("position").isNotNull()).groupBy(*keys, F.col("value").alias("bucket"), "position").agg(
        F.sum("cnt").alias("cnt"))
    return with_share(v, by=keys).select(*keys, "bucket", "position", "cnt", "pct", "pct_label")


def plain_counts(vc: DataFrame, attribute: str, keys: Sequence[str] = ()) -> DataFrame:
    """Every non-null value with its count."""
    return vc.where((F.col("attribute") == attribute) & F.col("value").isNotNull()).groupBy(
        *keys, F.col("value").alias("bucket")).agg(F.sum("cnt").alias("cnt"))


def full_profile(vc: DataFrame, keys: Sequence[str] = (), ethnicity_k: int = 10) -> DataFrame:
    """All five dashboard distributions as one long table."""
    return distributions(shared(vc), keys, ethnicity_k)


def distributions(vc: DataFrame, keys: Sequence[str] = (), ethnicity_k: int = 10) -> DataFrame:
    """:func:`full_profile` of value counts that are stored already; they are read once for each distribution."""
    parts = [
        band_distribution(vc, AGE, AGE_BANDS, keys).withColumn("dimension", F.lit("age")),
        category_distribution(vc, GENDER, GENDER_UNKNOWN, keys).withColumn("dimension", F.lit("gender")),
        category_distribution(vc, ETHNICITY, ETHNICITY_UNCODED, keys, top=ethnicity_k).withColumn(
            "dimension", F.lit("ethnicity")),
        band_distribution(vc, INCOME, INCOME_BANDS, keys).withColumn("dimension", F.lit("income")),
        level_distribution(vc, keys=keys).withColumn("dimension", F.lit("education")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*keys, "dimension", "bucket", F.col("position").cast("int").alias("position"),
                      F.col("cnt").cast("long").alias("cnt"), "pct", "pct_label")


def dashboard(vc: DataFrame) -> DataFrame:
    """Summary rows (dimension ``summary``: head count, median age, median income)
    followed by the five distributions, in the long profile layout."""
    vc = shared(vc)
    s = summary(vc)
    summary_rows = s.select(F.inline(F.array(
        F.struct(F.lit("total_persons").alias("bucket"), F.lit(1).alias("position"),
                 F.col("total_persons").cast("long").alias("cnt")),
        F.struct(F.lit("median_age").alias("bucket"), F.lit(2).alias("position"),
                 F.col("median_age").cast("long").alias("cnt")),
        F.struct(F.lit("median_income").alias("bucket"), F.lit(3).alias("position"),
                 F.col("median_income").cast("long").alias("cnt")),
    ))).select(F.lit("summary").alias("dimension"), "bucket", F.col("position").cast("int"), "cnt",
               F.lit(None).cast("double").alias("pct"), F.lit(None).cast("string").alias("pct_label"))
    return summary_rows.unionByName(distributions(vc))


def band_table(spark: SparkSession, bands: Bands) -> DataFrame:
    """The eight labels and positions of a band list (a fixed 8-row table)."""
    return spark.createDataFrame(bands.rows(), "bucket string, position int")


def histogram(vc: DataFrame, attribute: str, bands: Bands) -> DataFrame:
    """Bounded bands, all eight rows, empty bands 0: ``bucket, position, cnt``."""
    counts = _banded(vc, attribute, bands, (), bounded=True).select("position", "cnt")
    return (F.broadcast(band_table(vc.sparkSession, bands)).join(counts, "position", "left")
            .select("bucket", F.col("position").cast("int").alias("position"),
                    F.coalesce(F.col("cnt"), F.lit(0)).cast("long").alias("cnt")))


def coverage(vc: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Known age, income and education per cohort: three rows per key group.

    ``keys..., attribute, non_null, total_persons, pct, pct_label``.
    """
    aggs = [F.sum(F.when(F.col("attribute") == AGE, F.col("cnt"))).alias("total_persons")]
    for name, col in COVERAGE_ATTRIBUTES:
        aggs.append(F.sum(F.when((F.col("attribute") == col) & F.col("value").isNotNull(), F.col("cnt"))).alias(name))
    wide = vc.groupBy(*keys).agg(*aggs)
    long = wide.select(*keys, F.coalesce("total_persons", F.lit(0)).cast("long").alias("total_persons"),
                       F.inline(F.array(*[F.struct(F.lit(n).alias("attribute"),
                                                   F.coalesce(F.col(n), F.lit(0)).cast("long").alias("non_null"))
                                          for n, _ in COVERAGE_ATTRIBUTES])))
    long = long.withColumn("pct", percent(F.col("non_null"), F.col("total_persons")))
    return long.select(*keys, "attribute", "non_null", "total_persons", "pct", pct_label(F.col("pct")).alias("pct_label"))
