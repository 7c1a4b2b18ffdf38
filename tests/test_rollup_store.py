"""The stored rollup answers selections exactly as the direct join does."""

import pytest
from pyspark.sql import functions as F

from marketlens.plans import cohort, distributions, rollup
from marketlens.selections import MARKETS, ZIP_MARKETS, ZIPS
from marketlens.sources import store
from tests.util import bag


@pytest.fixture(scope="module")
def stored(spark, small):
    import tempfile
    base = tempfile.mkdtemp(prefix="rollup-") + "/store"
    rollup.store_rollup(rollup.build_rollup(small.households, small.persons), base)
    return base


@pytest.mark.parametrize("markets,zips", [(MARKETS, ()), (ZIP_MARKETS, ZIPS), (("0531",), ())])
def test_rollup_answers_equal_direct(spark, small, stored, markets, zips):
    r = rollup.read_rollup(spark, stored)
    hh, p = small.households, small.persons
    assert bag(rollup.rollup_summary(r, markets, zips).collect()) == bag(
        cohort.cohort_summary(hh, p, markets, zips).collect())
    assert bag(rollup.rollup_full_profile(r, markets, zips).collect()) == bag(
        distributions.full_profile(hh, p, markets, zips).collect())
    assert bag(rollup.rollup_coverage(r, markets, zips).collect()) == bag(
        cohort.attribute_coverage(hh, p, markets, zips).collect())
    assert bag(rollup.rollup_dashboard_profile(r, markets, zips).collect()) == bag(
        distributions.dashboard_profile(hh, p, markets, zips).collect())
    direct = cohort.cohort_value_counts(hh, p, markets, zips)
    assert rollup.consistency_check(direct, r, markets, zips).count() == 0


def test_each_cell_sums_to_the_same_person_count(spark, stored):
    r = rollup.read_rollup(spark, stored)
    per = r.groupBy("dma", "zipcode", "attribute").agg(F.sum("cnt").alias("n"))
    spread = per.groupBy("dma", "zipcode").agg(F.countDistinct("n").alias("k"))
    assert spread.where("k <> 1").count() == 0


def test_refresh_rewrites_only_chosen_markets(spark, small, scratch):
    base = scratch + "/store"
    hh, p = small.households, small.persons
    rollup.store_rollup(rollup.build_rollup(hh, p), base)
    before = rollup.read_rollup(spark, base)
    before_other = bag(before.where(~F.col("dma").isin("531")).collect())
    # Drop market 531's households: its rows must disappear, every other market stays as it was.
    shrunk = hh.where(F.col("dma") != "531")
    after = rollup.refresh_markets(shrunk, p, base, ["531"])
    assert after.where(F.col("dma") == "531").count() == 0
    assert bag(after.collect()) == before_other
    again = rollup.refresh_markets(shrunk, p, base, ["531"])
    assert bag(again.collect()) == before_other


def test_failed_build_is_not_read(spark, small, scratch):
    base = scratch + "/store"
    rollup.store_rollup(rollup.build_rollup(small.households, small.persons), base)
    good = rollup.read_rollup(spark, base).count()
    # A build folder without its commit marker, as a stopped run leaves it.
    small.households.limit(1).write.parquet(store.version_path(base, 7) + "/dma=1")
    assert store.committed_versions(spark, base) == [1]
    assert rollup.read_rollup(spark, base).count() == good


def test_market_reports_from_the_rollup_equal_the_join(spark, small, stored):
    from marketlens.plans import markets
    r = rollup.read_rollup(spark, stored)
    hh, p = small.households, small.persons
    for fn in (markets.market_summaries, markets.zip_summaries, markets.market_distributions,
               markets.market_coverage):
        assert bag(fn(None, None, rollup=r).collect()) == bag(fn(hh, p).collect())
