"""Physical plans: filters and column pruning reach the Parquet scans; no Python in report plans."""

import pytest

from marketlens.plans import catalog, cohort, distributions, markets
from marketlens.selections import MARKETS


def plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def scan_lines(text: str, table_hint: str) -> list[str]:
    return [line for line in text.splitlines() if "FileScan parquet" in line and table_hint in line]


def test_cohort_summary_scans_only_what_it_needs(small):
    text = plan(cohort.cohort_summary(small.households, small.persons, MARKETS))
    persons = [line for line in scan_lines(text, "person_attributes") if "exact_age" in line]
    assert persons, text
    for line in persons:
        assert "GreaterThanOrEqual(reliability_code,1)" in line
        assert "LessThanOrEqual(reliability_code,4)" in line
        assert "gender" not in line.split("ReadSchema")[1]
        assert "education_level" not in line.split("ReadSchema")[1]
    households = scan_lines(text, "households")
    assert households and all("In(dma," in line for line in households)


@pytest.mark.parametrize("build", [
    lambda t: distributions.dashboard_profile(t.households, t.persons, MARKETS),
    lambda t: markets.market_distributions(t.households, t.persons),
    lambda t: catalog.market_catalog(t.households, t.lookup),
    lambda t: cohort.household_size_distribution(t.households, t.persons, MARKETS),
])
def test_reports_stay_in_the_jvm(small, build):
    text = plan(build(small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_market_catalog_broadcasts_the_checked_lookup(small):
    text = plan(catalog.market_catalog(small.households, small.lookup))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
