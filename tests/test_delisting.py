"""Households that are no longer delivered leave the tables and the rollup together."""

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import delisting, rollup
from marketlens.sources.tables import table_path
from tests.conftest import duck_for
from tests.util import assert_same_rows, bag


def test_rollup_of_those_that_remain(spark, tables, scratch):
    want = duck_for(tables.folder).execute(delisting.DELIST_HOUSEHOLDS_SQL).fetchall()
    assert_same_rows(jobs.delist_households(spark, tables.folder, base=scratch), want)
    left = jobs.tables_without_delisted(spark, tables.folder, base=scratch)
    assert jobs.tables_without_delisted(spark, tables.folder, base=scratch) == left, "nothing new, nothing written"
    # The corrected rollup is the one that the remaining tables give, and reports use it.
    assert jobs.rollup_consistency_check(spark, left.folder).count() == 0
    assert bag(jobs.rollup_summary(spark, left.folder).collect()) == bag(jobs.cohort_summary(spark, left.folder).collect())


def test_other_rows_stay_as_they_are(spark, scratch):
    source = f"{scratch}/in"
    write = lambda rows, schema, table: spark.createDataFrame(rows, schema).write.parquet(table_path(source, table))
    write([("a", "531", "1", 7), ("a", "531", "1", 7), ("b", "531", None, 8), ("never", "531", "1", 9), ("B", "702", "1", 1)],
          "luid string, dma string, zipcode string, note int", "households")
    person = (2, 40, "Male", None, 50, None)
    write([("a", *person), ("b", *person), ("b", *person), (None, *person), ("never", *person), ("orphan", *person)],
          "recd_luid string, reliability_code int, exact_age int, gender string, ethnic_group string, "
          "est_income_amt_thousands int, education_level string", "person_attributes")
    days = spark.createDataFrame([("a", "2026-01-01"), ("a", "2026-02-01"), ("b", "2026-01-01"), ("b", "2025-01-01"), ("new", "2026-02-01")],
                                 "luid string, day string")
    days.select("luid", F.lit("531").alias("dma"), F.lit("1").alias("zipcode"), F.to_date("day").alias("delivered_on")).write.parquet(
        table_path(source, "household_deliveries"))
    left = jobs.tables_without_delisted(spark, source, base=f"{scratch}/out")
    rows = lambda t: sorted(map(tuple, spark.read.parquet(table_path(left.folder, t)).collect()), key=str)
    assert rows("households") == [("B", "702", "1", 1), ("a", "531", "1", 7), ("a", "531", "1", 7), ("never", "531", "1", 9)]
    assert [r[0] for r in rows("person_attributes")] == ["a", "never", "orphan", None]
    got = rollup.read_rollup(spark, rollup.inside(left.folder)).where("attribute = 'gender'").collect()
    assert [tuple(r) for r in got] == [("531", "1", "gender", "Male", 3)]


def test_without_deliveries_all_households_stay(spark, small):
    assert delisting.delisted_households(small.household_deliveries.limit(0)).count() == 0
