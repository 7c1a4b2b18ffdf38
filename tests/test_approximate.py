"""Approximate reports stay within their error bounds; the SQL runner binds parameters."""

from pyspark.sql import functions as F

from marketlens.plans import catalog, cohort, sql
from marketlens.selections import MARKETS


def within(approx, exact):
    return abs(approx - exact) <= (2 if exact <= 100 else 0.05 * exact)


def test_approx_catalogs(tables):
    exact = {(r.dma_code, r.dma_name): r.hh_count for r in catalog.market_catalog(tables.households,
                                                                                  tables.lookup).collect()}
    approx = {(r.dma_code, r.dma_name): r.hh_count_approx
              for r in catalog.approx_market_catalog(tables.households, tables.lookup).collect()}
    assert exact.keys() == approx.keys()
    assert all(within(approx[k], exact[k]) for k in exact)
    exact = {(r.zipcode, r.dma_code): r.hh_count for r in catalog.zip_catalog(tables.households, MARKETS).collect()}
    approx = {(r.zipcode, r.dma_code): r.hh_count_approx
              for r in catalog.approx_zip_catalog(tables.households, MARKETS).collect()}
    assert exact.keys() == approx.keys()
    assert all(within(approx[k], exact[k]) for k in exact)


def test_approx_medians_are_near_the_middle_rank(tables):
    got = cohort.approx_cohort_summary(tables.households, tables.persons, MARKETS).collect()[0]
    rows = cohort.cohort(tables.households, tables.persons, MARKETS)
    assert got.total_persons == rows.count()
    for col, approx in (("exact_age", got.median_age_approx), ("est_income_amt_thousands", got.median_income_approx)):
        vals = rows.where(F.col(col).isNotNull())
        n = vals.count()
        below = vals.where(F.col(col) < approx).count()
        at_or_below = vals.where(F.col(col) <= approx).count()
        # Some rank of the value lies within 1% of n from n/2.
        assert below - 0.01 * n <= n / 2 <= at_or_below + 0.01 * n


def test_run_sql_binds_parameters(spark, small):
    tables = {"households": small.households, "person_attributes": small.persons, "dma_lookup": small.lookup}
    few = sql.run_sql(spark, tables, sql.MARKET_PERSONS_SQL, {"min_persons": 1}).count()
    many = sql.run_sql(spark, tables, sql.MARKET_PERSONS_SQL, {"min_persons": 50}).count()
    assert few > many
    out = sql.run_sql(spark, tables, "SELECT COUNT(*) AS n FROM households WHERE dma = :code", {"code": "531"})
    assert out.collect()[0].n == small.households.where("dma = '531'").count()
