"""One market and postal code per household.

Delivered household tables list some households twice and misspell some
codes, so joins count their persons twice or lose them.  The spine mends the
codes and keeps one row per household id; it has the columns of ``households``
and can take that table's place in every profiling job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources import published
from marketlens.sources.tables import read_table, table_path


def mended_market(code: Column) -> Column:
    """Digits as a plain number (``'0531'`` and ``'531 '`` give ``'531'``); anything else is null."""
    bare = F.trim(code)
    return F.when(bare.rlike(r"^[0-9]+\z"), F.regexp_replace(bare, "^0+(?=[0-9])", ""))


def mended_zip(code: Column) -> Column:
    """Five digits: an appended four-digit part is cut off and lost leading zeros return; anything else is null."""
    bare = F.trim(code)
    return (F.when(bare.rlike(r"^[0-9]{5}(-[0-9]{4})?\z"), F.substring(bare, 1, 5))
            .when(bare.rlike(r"^[0-9]{1,4}\z"), F.lpad(bare, 5, "0")))


def location_spine(households: DataFrame) -> DataFrame:
    """``luid, dma, zipcode`` with one row per household id.

    Both codes come from one row of the household: that with most codes
    known, then the lowest market, then the lowest postal code (as text).
    """
    dma, zipcode = mended_market(F.col("dma")), mended_zip(F.col("zipcode"))
    codes = households.where(F.col("luid").isNotNull()).select("luid", dma.alias("dma"), zipcode.alias("zipcode"))
    missing = F.col("dma").isNull().cast("int") + F.col("zipcode").isNull().cast("int")
    # Nulls sort first, so whether a code is missing comes before the code.
    rank = F.struct(missing.alias("missing"), F.col("dma").isNull().alias("no_dma"), "dma", "zipcode")
    return codes.groupBy("luid").agg(F.min(rank).alias("best")).select("luid", "best.dma", "best.zipcode")


def publish_spine(households: DataFrame, base: str) -> DataFrame:
    """Store the spine below ``base`` as the table ``households`` of a new current set; returns the stored rows."""
    spark = households.sparkSession
    now = published.publish(spark, base, "households", lambda folder: location_spine(households).write.parquet(
        table_path(folder, "households")))
    return read_table(spark, table_path(now.folder, "households"), "households")


# Reference SQL.

LOCATION_SPINE_SQL = """
WITH t AS (SELECT luid, trim(dma, ' ') AS d, trim(zipcode, ' ') AS z FROM households),
m AS (SELECT luid,
  CASE WHEN regexp_full_match(d, '[0-9]+') THEN COALESCE(NULLIF(ltrim(d, '0'), ''), '0') END AS dma,
  CASE WHEN regexp_full_match(z, '[0-9]{5}(-[0-9]{4})?') THEN z[1:5]
       WHEN regexp_full_match(z, '[0-9]{1,4}') THEN lpad(z, 5, '0') END AS zipcode FROM t)
SELECT luid, dma, zipcode FROM m QUALIFY row_number() OVER (PARTITION BY luid ORDER BY
  CAST(dma IS NULL AS INT) + CAST(zipcode IS NULL AS INT), dma NULLS LAST, zipcode NULLS LAST) = 1
"""
