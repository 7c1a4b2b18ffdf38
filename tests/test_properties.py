"""Random small tables (made up by hypothesis): Spark profiles equal a pandas brute force."""

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.plans import cohort, distributions
from marketlens.sources.tables import ATTRIBUTES_SCHEMA, HOUSEHOLDS_SCHEMA

ids = st.sampled_from(["h1", "h2", "h3", "h4", None])
households = st.lists(st.tuples(ids, st.sampled_from(["501", "502", "0501", None]),
                                st.sampled_from(["00001", "00002", None])), max_size=12)
persons = st.lists(st.tuples(ids, st.sampled_from([0, 1, 2, 4, 5, None]),
                             st.one_of(st.none(), st.integers(-2, 130)),
                             st.sampled_from(["Male", "Female", "Unknown", "female", None]),
                             st.sampled_from(["A", "B", "Uncoded", None]),
                             st.one_of(st.none(), st.integers(0, 9999)),
                             st.sampled_from(["Some College", "Graduate Degree", "Vocational/Technical", None])),
                   max_size=25)


def brute_cohort(hh, pa, markets, zips):
    h = pd.DataFrame(hh, columns=["luid", "dma", "zipcode"])
    p = pd.DataFrame(pa, columns=["recd_luid", "reliability_code", "exact_age", "gender", "ethnic_group",
                                  "est_income_amt_thousands", "education_level"])
    h = h[h.dma.isin(markets) & h.luid.notna()]
    if zips:
        h = h[h.zipcode.isin(zips)]
    p = p[p.reliability_code.between(1, 4) & p.recd_luid.notna()]
    return h.merge(p, left_on="luid", right_on="recd_luid")


def trunc_median(s):
    s = s.dropna()
    return None if s.empty else int(math.trunc(float(s.astype(float).median())))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(hh=households, pa=persons, zips=st.sampled_from([[], ["00001"], ["00002", "00009"]]))
def test_summary_and_profile_match_brute_force(spark, hh, pa, zips):
    markets = ["501", "502"]
    hdf = spark.createDataFrame(hh, HOUSEHOLDS_SCHEMA)
    pdf = spark.createDataFrame(pa, ATTRIBUTES_SCHEMA)
    c = brute_cohort(hh, pa, markets, zips)
    got = cohort.cohort_summary(hdf, pdf, markets, zips).collect()[0]
    assert got.total_persons == len(c)
    assert got.median_age == trunc_median(c.exact_age)
    assert got.median_income == trunc_median(c.est_income_amt_thousands)
    prof = distributions.full_profile(hdf, pdf, markets, zips).collect()
    gender = {r.bucket: r.cnt for r in prof if r.dimension == "gender"}
    g = c.gender.dropna()
    assert gender == g[g != "Unknown"].value_counts().to_dict()
    for dim in {r.dimension for r in prof}:
        assert abs(sum(r.pct for r in prof if r.dimension == dim) - 100.0) < 1e-9
