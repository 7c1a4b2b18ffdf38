"""Jobs that write: reruns replace their output, and nothing is lost between accepted and quarantined rows."""

from marketlens.plans import cohort, requests
from marketlens.selections import MARKETS
from tests.util import bag


def test_cohort_export_replaces_on_rerun(spark, small, scratch):
    out = scratch + "/export"
    n = cohort.cohort_export(small.households, small.persons, MARKETS, (), out).count()
    again = cohort.cohort_export(small.households, small.persons, MARKETS, (), out)
    assert again.count() == n == cohort.cohort(small.households, small.persons, MARKETS).count()
    assert bag(again.drop("dma", "zipcode").collect()) == bag(
        cohort.cohort(small.households, small.persons, MARKETS).collect())


def test_popular_profiles_are_written_per_selection(spark, small, scratch):
    out = requests.precompute_popular_profiles(small.requests, small.households, small.persons, 5, scratch + "/p")
    n = out.count()
    keys = {r.selection_key for r in out.select("selection_key").distinct().collect()}
    top = {r.selection_key for r in requests.popular_selections(small.requests, 5).collect()}
    assert keys <= top
    again = requests.precompute_popular_profiles(small.requests, small.households, small.persons, 5, scratch + "/p")
    assert again.count() == n


def test_export_replaces_all_markets_in_dynamic_sessions(spark, small, scratch):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        cohort.cohort_export(small.households, small.persons, ["531", "702"], [], scratch + "/e")
        out = cohort.cohort_export(small.households, small.persons, ["531"], [], scratch + "/e")
        assert {r.dma for r in out.select("dma").distinct().collect()} == {"531"}
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
