"""A stored rollup that answers any selection without the join.

The rollup holds, for every market and postal code, how many reliable
persons hold each value of each profiled attribute -- the value counts of
:mod:`marketlens.operators.profile` keyed by ``dma, zipcode``.  Any
selection's summary, distributions, coverage and histograms are sums of its
cells followed by the same report code the direct path uses, so both paths
agree by construction.  Distinct household counts do not add up across
postal codes, so the pickers still read the household table.

The rollup of each set of input tables has a fixed place and is kept with a
digest of its input files (:func:`kept_rollup`), so later calls answer from it
until the files change.

Storage: builds are versioned folders partitioned by market, one file per market (see
:mod:`marketlens.sources.store`); a rebuild writes a new build, so a failed
run leaves the previous build readable.  Refreshing chosen markets rewrites
only their partitions of the newest build (dynamic partition overwrite); a
market left without persons gets a zero-count marker row, which readers drop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.bands import AGE_BANDS, INCOME_BANDS
from marketlens.functions.columns import as_codes, require_markets
from marketlens.operators import profile as P
from marketlens.plans.distributions import histogram_sql
from marketlens.plans.requests import cell_value_counts
from marketlens.selections import (
    AGE_LABELS_SQL,
    AGE_POSITION_SQL,
    INCOME_LABELS_SQL,
    INCOME_POSITION_SQL,
    RELIABLE_ROWS_SQL,
    ZIP_MARKETS,
    ZIPS,
    cohort_sql,
)
from marketlens.sources import counts, published, store
from marketlens.sources.tables import read_households, read_person_attributes, table_path

ROLLUP_SCHEMA = "zipcode string, attribute string, value string, cnt bigint, dma string"
ROLLUP_COLUMNS = ["dma", "zipcode", "attribute", "value", "cnt"]


def build_rollup(households: DataFrame, persons: DataFrame) -> DataFrame:
    """``dma, zipcode, attribute, value, cnt`` over reliable join rows with a market."""
    return cell_value_counts(households, persons).select(*ROLLUP_COLUMNS)


def store_rollup(rollup: DataFrame, base: str) -> str:
    """Write ``rollup`` as a new build of the store at ``base``; returns its folder."""
    spark = rollup.sparkSession
    return store.write_version(rollup, base, store.next_version(spark, base), partition_by=("dma",),
                               cluster_by=("dma",))


def read_rollup(spark: SparkSession, base: str) -> DataFrame:
    """The newest committed build, or the sum of all batches where a stream adds to the store; market codes are text."""
    path = store.latest_path(spark, base)
    if path is None and counts.builds(spark, base):
        return counts.read_counts(spark, base, ROLLUP_SCHEMA, ROLLUP_COLUMNS[:-1])
    if path is None:
        raise FileNotFoundError(f"no committed rollup build under {base}")
    return spark.read.schema(ROLLUP_SCHEMA).parquet(path).where(F.col("cnt") > 0).select(*ROLLUP_COLUMNS)


def inside(folder: str) -> str:
    """Where a folder of tables carries the rollup made from them."""
    return f"{folder.rstrip('/')}/profile_rollup"


def kept_rollup(spark: SparkSession, tables: str, if_changed: str = "rebuild") -> str:
    """The store that holds the rollup of ``tables``, a folder or database with ``households`` and ``person_attributes``.

    A folder that carries its own rollup, as a published delivery does, is
    answered from that.  Otherwise the rollup has a fixed place for each
    ``tables``: it is built on first use and reused until the input files
    change.  With ``if_changed="keep"`` even then; ``"replace"`` always builds.
    """
    if "/" in tables and store.latest_path(spark, inside(tables)) and if_changed != "replace":
        return inside(tables)
    base = published.place(spark, "profile_rollup", tables)
    sources = [table_path(tables, t) for t in ("households", "person_attributes")]
    now = published.current(spark, base)
    if now is not None and if_changed == "keep":
        return inside(now.folder)
    made_from = published.files_digest(spark, *sources)
    if now is None or if_changed == "replace" or now.made_from != made_from:
        households, persons = read_households(spark, sources[0]), read_person_attributes(spark, sources[1])
        now = published.publish(spark, base, made_from, lambda folder: store_rollup(build_rollup(households, persons), inside(folder)))
    return inside(now.folder)


def refresh_markets(households: DataFrame, persons: DataFrame, base: str, dma_codes: Sequence) -> DataFrame:
    """Rebuild the rows of the chosen markets in the newest build, leaving other markets untouched."""
    spark = households.sparkSession
    codes = require_markets(dma_codes)
    path = store.latest_path(spark, base)
    if path is None:
        raise FileNotFoundError(f"no committed rollup build under {base}")
    chosen = households.where(F.col("dma").isin(codes))
    fresh = build_rollup(chosen, persons)
    markers = spark.createDataFrame([(c, None, None, None, 0) for c in dict.fromkeys(codes)],
                                    "dma string, zipcode string, attribute string, value string, cnt bigint")
    (fresh.unionByName(markers).repartition("dma").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dma").parquet(path))
    return read_rollup(spark, base)


def selection_counts(rollup: DataFrame, dma_codes: Sequence, zip_codes: Sequence = ()) -> DataFrame:
    """``attribute, value, cnt`` of a selection, summed from its cells.

    The market filter is on the partition column, so only the selected
    markets' folders are read.
    """
    cond = F.col("dma").isin(require_markets(dma_codes))
    zips = as_codes(zip_codes)
    if zips:
        cond = cond & F.col("zipcode").isin(zips)
    return rollup.where(cond).groupBy("attribute", "value").agg(F.sum("cnt").alias("cnt"))


def rollup_summary(rollup, dma_codes, zip_codes=()) -> DataFrame:
    return P.summary(selection_counts(rollup, dma_codes, zip_codes))


def rollup_full_profile(rollup, dma_codes, zip_codes=()) -> DataFrame:
    return P.full_profile(selection_counts(rollup, dma_codes, zip_codes))


def rollup_dashboard_profile(rollup, dma_codes, zip_codes=()) -> DataFrame:
    """The dashboard's whole profile of a selection (summary rows and five distributions) from the rollup."""
    return P.dashboard(selection_counts(rollup, dma_codes, zip_codes))


def rollup_coverage(rollup, dma_codes, zip_codes=()) -> DataFrame:
    return P.coverage(selection_counts(rollup, dma_codes, zip_codes))


def rollup_histograms(rollup, dma_codes, zip_codes=()) -> DataFrame:
    vc = P.shared(selection_counts(rollup, dma_codes, zip_codes))
    age = P.histogram(vc, P.AGE, AGE_BANDS).select(F.lit("age").alias("dimension"), "bucket", "position", "cnt")
    inc = P.histogram(vc, P.INCOME, INCOME_BANDS).select(F.lit("income").alias("dimension"), "bucket", "position",
                                                          "cnt")
    return age.unionByName(inc)


def _summary_long(summary: DataFrame) -> DataFrame:
    return summary.select(F.lit("summary").alias("dimension"), F.inline(F.array(
        F.struct(F.lit("total_persons").alias("bucket"), F.col("total_persons").cast("long").alias("cnt")),
        F.struct(F.lit("median_age").alias("bucket"), F.col("median_age").cast("long").alias("cnt")),
        F.struct(F.lit("median_income").alias("bucket"), F.col("median_income").cast("long").alias("cnt")))))


def consistency_check(direct_counts: DataFrame, rollup: DataFrame, dma_codes, zip_codes=()) -> DataFrame:
    """Differences between the direct profile and the rollup's answer.

    ``direct_counts`` is the selection's value counts from the join.  Rows
    are ``dimension, bucket, direct, from_rollup`` where the counts differ
    or one side lacks the bucket; a current rollup gives no rows.
    """
    direct_vc = P.shared(direct_counts)
    roll_vc = P.shared(selection_counts(rollup, dma_codes, zip_codes))

    def long(vc):
        prof = P.distributions(vc).select("dimension", "bucket", "cnt")
        return prof.unionByName(_summary_long(P.summary(vc)))

    d = long(direct_vc).withColumnRenamed("cnt", "direct")
    r = long(roll_vc).withColumnRenamed("cnt", "from_rollup")
    j = d.join(r, ["dimension", "bucket"], "full_outer")
    differs = ~F.col("direct").eqNullSafe(F.col("from_rollup"))
    return j.where(differs).select("dimension", "bucket", "direct", "from_rollup")


# Reference SQL.

def rollup_sql(rows: str) -> str:
    """SQL that counts the values of reliable join rows, given as a query with market and postal code."""
    return f"""
WITH r AS ({rows}),
u AS (SELECT dma, zipcode, 'exact_age' AS attribute, CAST(exact_age AS VARCHAR) AS value FROM r
      UNION ALL SELECT dma, zipcode, 'gender', gender FROM r
      UNION ALL SELECT dma, zipcode, 'ethnic_group', ethnic_group FROM r
      UNION ALL SELECT dma, zipcode, 'est_income_amt_thousands', CAST(est_income_amt_thousands AS VARCHAR) FROM r
      UNION ALL SELECT dma, zipcode, 'education_level', education_level FROM r)
SELECT dma, zipcode, attribute, value, CAST(COUNT(*) AS BIGINT) AS cnt FROM u GROUP BY ALL
"""


PROFILE_ROLLUP_SQL = rollup_sql(RELIABLE_ROWS_SQL)

ROLLUP_HISTOGRAMS_SQL = f"""
SELECT 'age' AS dimension, age_band AS bucket, position, cnt FROM ({histogram_sql(
    cohort_sql(ZIP_MARKETS, ZIPS), "exact_age", AGE_POSITION_SQL.format(c="exact_age"), AGE_LABELS_SQL, 0, 120,
    "age_band")}) a
UNION ALL
SELECT 'income', income_band, position, cnt FROM ({histogram_sql(
    cohort_sql(ZIP_MARKETS, ZIPS), "est_income_amt_thousands", INCOME_POSITION_SQL.format(c="est_income_amt_thousands"),
    INCOME_LABELS_SQL, 0, 5000, "income_band")}) i
"""

ROLLUP_CONSISTENCY_CHECK_SQL = """
SELECT CAST(NULL AS VARCHAR) AS dimension, CAST(NULL AS VARCHAR) AS bucket, CAST(NULL AS BIGINT) AS direct,
       CAST(NULL AS BIGINT) AS from_rollup WHERE false
"""
