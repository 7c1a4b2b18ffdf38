"""Hand-written tables covering band edges, nulls, repeated rows, ties and empty cohorts.

The rows are made up for these tests.
"""

import pytest

from marketlens.plans import catalog, cohort, distributions
from marketlens.sources.tables import ATTRIBUTES_SCHEMA, HOUSEHOLDS_SCHEMA, LOOKUP_SCHEMA

LOOKUP = [(501, "Alpha"), (502, "Beta"), (503, "Gamma")]
HOUSEHOLDS = [
    ("h1", "501", "00001"),
    ("h2", "501", "00001"),
    ("h2", "501", "00001"),   # repeated row
    ("h3", "501", "00002"),
    ("h4", "501", None),
    ("h5", "502", "00002"),   # postal code shared with 501
    ("h6", "502", "00003"),   # no persons
    ("h7", None, "00004"),
    ("h8", "0501", "00005"),  # must not match 501
    ("h9", "999", "00006"),   # unnamed market
]
PERSONS = [
    ("h1", 1, 17, "Male", "A", 24, "Graduate Degree"),
    ("h1", 4, 18, "Female", "A", 25, "Some College"),
    ("h2", 2, 75, "Female", "B", 300, "Vocational"),
    ("h3", 3, 120, "Unknown", "Uncoded", 5000, None),
    ("h3", 1, -1, None, None, None, "High School Diploma"),
    ("h4", 1, None, "Male", "C", 75, None),
    ("h1", 0, 40, "Male", "A", 60, "Some College"),      # unreliable
    ("h1", 5, 40, "Male", "A", 60, "Some College"),      # unreliable
    ("h1", None, 40, "Male", "A", 60, "Some College"),   # unreliable
    ("h5", 1, 0, "Female", "B", 6, "Completed College"),  # median age of zero
    ("h8", 1, 40, "Male", "A", 60, "Some College"),
    ("h9", 1, 30, "Male", "A", 50, "Some College"),
    ("zz", 1, 30, "Male", "A", 50, "Some College"),      # no location
]


@pytest.fixture(scope="module")
def t(spark):
    class T:
        households = spark.createDataFrame(HOUSEHOLDS, HOUSEHOLDS_SCHEMA)
        persons = spark.createDataFrame(PERSONS, ATTRIBUTES_SCHEMA)
        lookup = spark.createDataFrame(LOOKUP, LOOKUP_SCHEMA)
    return T


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_market_catalog_and_options(t):
    cat = catalog.market_catalog(t.households, t.lookup)
    assert rows(cat, "dma_code", "dma_name", "hh_count") == [(501, "Alpha", 4), (502, "Beta", 2)]
    assert rows(catalog.market_options(cat), "label", "dma_code") == [("Alpha (4 HHs)", "501"), ("Beta (2 HHs)", "502")]


def test_zip_pickers(t):
    z = catalog.zip_catalog(t.households, ["501", "502"])
    assert rows(z, "zipcode", "dma_code", "hh_count") == [
        ("00001", "501", 2), ("00002", "501", 1), ("00002", "502", 1), ("00003", "502", 1)]
    assert rows(catalog.top_zips(t.households, "501", 1), "zipcode", "hh_count") == [("00001", 2)]
    assert rows(catalog.zip_options(t.households, ["501", "502"]), "zipcode", "zip_count") == [
        ("00001", 3), ("00002", 3), ("00003", 3)]


def test_empty_selection_is_an_error(t):
    with pytest.raises(ValueError):
        cohort.cohort(t.households, t.persons, [])
    with pytest.raises(ValueError):
        distributions.dashboard_profile(t.households, t.persons, [])


@pytest.mark.parametrize("markets,zips,want", [
    (["501"], [], (7, 46, 187)),
    (["501"], ["00002"], (2, 59, 5000)),
    (["503"], [], (0, None, None)),
    (["999"], [], (1, 30, 50)),
])
def test_cohort_summary(t, markets, zips, want):
    s = cohort.cohort_summary(t.households, t.persons, markets, zips)
    assert rows(s, "total_persons", "median_age", "median_income") == [want]


def test_cohort_keeps_repeats(t):
    assert cohort.cohort(t.households, t.persons, ["501"]).count() == 7


def test_summary_tiles(t):
    s = cohort.cohort_summary(t.households, t.persons, ["501"])
    assert rows(cohort.summary_tiles(s, ["501"]), "total_persons", "median_age", "median_income",
                "markets_selected") == [("7", "46", "$187K", "1")]
    s = cohort.cohort_summary(t.households, t.persons, ["502"])
    assert rows(cohort.summary_tiles(s, ["502"]), "total_persons", "median_age", "median_income",
                "markets_selected") == [("1", "N/A", "$6K", "1")]


def test_distributions(t):
    hh, p = t.households, t.persons
    assert rows(distributions.age_distribution(hh, p, ["501"]), "age_band", "cnt", "pct_label") == [
        ("<18", 2, "33.3%"), ("18-24", 1, "16.7%"), ("75+", 3, "50.0%")]
    assert rows(distributions.gender_distribution(hh, p, ["501"]), "gender", "cnt", "pct_label") == [
        ("Female", 3, "60.0%"), ("Male", 2, "40.0%")]
    assert rows(distributions.ethnicity_distribution(hh, p, ["501"]), "ethnic_group", "cnt", "pct_label") == [
        ("A", 2, "40.0%"), ("B", 2, "40.0%"), ("C", 1, "20.0%")]
    assert rows(distributions.ethnicity_distribution(hh, p, ["501"], k=1), "ethnic_group", "cnt", "pct_label") == [
        ("A", 2, "100.0%")]
    assert rows(distributions.income_distribution(hh, p, ["501"]), "income_band", "cnt", "pct_label") == [
        ("<$25K", 1, "16.7%"), ("$25-50K", 1, "16.7%"), ("$75-100K", 1, "16.7%"), ("$300K+", 3, "50.0%")]
    assert sorted(rows(distributions.education_counts(hh, p, ["501"]), "education_level", "cnt")) == [
        ("Graduate Degree", 1), ("High School Diploma", 1), ("Some College", 1), ("Vocational", 2)]
    assert rows(distributions.education_distribution(hh, p, ["501"]), "education_level", "cnt", "pct_label") == [
        ("High School Diploma", 1, "33.3%"), ("Some College", 1, "33.3%"), ("Graduate Degree", 1, "33.3%")]


def test_histograms(t):
    hh, p = t.households, t.persons
    assert [r.cnt for r in distributions.age_histogram(hh, p, ["501"]).collect()] == [1, 1, 0, 0, 0, 0, 0, 2]
    assert [r.cnt for r in distributions.age_histogram(hh, p, ["503"]).collect()] == [0] * 8
    assert [r.cnt for r in distributions.income_histogram(hh, p, ["501"]).collect()] == [1, 1, 0, 1, 0, 0, 0, 2]


def test_coverage(t):
    got = rows(cohort.attribute_coverage(t.households, t.persons, ["501"]), "attribute", "non_null", "total_persons",
               "pct_label")
    assert sorted(got) == sorted([("age", 6, 7, "85.7%"), ("income", 6, 7, "85.7%"), ("education", 5, 7, "71.4%")])
    got = rows(cohort.attribute_coverage(t.households, t.persons, ["503"]), "attribute", "non_null", "total_persons",
               "pct_label")
    assert sorted(got) == sorted([("age", 0, 0, None), ("income", 0, 0, None), ("education", 0, 0, None)])


def test_full_profile_equals_its_parts(t):
    hh, p = t.households, t.persons
    prof = distributions.full_profile(hh, p, ["501"])
    shares = {r.dimension: 0.0 for r in prof.collect()}
    for r in prof.collect():
        shares[r.dimension] += r.pct
    assert all(abs(v - 100.0) < 1e-9 for v in shares.values())
    age = {(r.bucket, r.cnt) for r in prof.collect() if r.dimension == "age"}
    assert age == set(rows(distributions.age_distribution(hh, p, ["501"]), "age_band", "cnt"))


def test_selection_check_without_markets(t):
    out = cohort.selection_check(t.households, t.persons, t.lookup, [], ["00001"]).collect()
    assert [tuple(r) for r in out] == [("error", "no market selected", None, None, None), ("zip", "00001", False, 0, 0)]
