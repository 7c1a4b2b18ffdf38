"""Target groups, reach plans and the household spine against plain Python."""

import os

import pytest

from marketlens import jobs
from marketlens.plans import campaigns, cohort
from marketlens.plans.campaigns import TargetGroup
from marketlens.sources.tables import table_path
from tests.conftest import data_root
from tests.util import bag

GROUPS = [TargetGroup(), TargetGroup(min_age=30, max_age=55, min_income=100), TargetGroup(max_income=0),
          TargetGroup(education_levels=("Graduate Degree", "Unknown"), max_age=-1), TargetGroup(education_levels=("Some College",))]


def fits(p, g):
    def within(value, low, high):
        return (low is None and high is None) or (
            value is not None and (low is None or value >= low) and (high is None or value <= high))
    return (p.reliability_code in (1, 2, 3, 4) and within(p.exact_age, g.min_age, g.max_age)
            and within(p.est_income_amt_thousands, g.min_income, g.max_income)
            and (not g.education_levels or p.education_level in g.education_levels))


@pytest.mark.parametrize("group", GROUPS)
def test_target_households(tables, group):
    homes, people = tables.households.collect(), tables.persons.collect()
    zips = [h.zipcode for h in homes if h.dma == "531" and h.zipcode][:40]
    selected = {h.luid for h in homes if h.dma in ("531", "702") and h.zipcode in zips}
    want = {}
    for p in people:
        if p.recd_luid in selected and fits(p, group):
            want[p.recd_luid] = want.get(p.recd_luid, 0) + 1
    got = campaigns.target_households(tables.households, tables.persons, ["531", "702"], zips, group).collect()
    assert {r.luid: r.persons for r in got} == want and len(got) == len(want)


def test_target_list_replaces_the_one_before(spark, small, scratch):
    first = jobs.target_households(spark, small.folder, ["531"], base=scratch)
    again = jobs.target_households(spark, small.folder, ["531"], base=scratch)
    assert bag(first.collect()) == bag(again.collect())
    with pytest.raises(ValueError):
        jobs.target_households(spark, small.folder, [])


def plan(homes, people, share, group):
    wanted = {p.recd_luid for p in people if p.recd_luid is not None and fits(p, group)}
    reach = {}
    for h in homes:
        if h.dma is not None and h.luid in wanted:
            reach.setdefault(h.dma, set()).add(h.luid)
    total, reached, steps = len(set().union(*reach.values())), set(), []
    while len(reached) < share * total:
        best = min(reach, key=lambda m: (-len(reach[m] - reached), m))
        added = len(reach[best] - reached)
        reached |= reach[best]
        steps.append((len(steps) + 1, best, added, len(reached), len(reached) / total * 100))
    return steps


@pytest.mark.parametrize("share,group", [(0.3, TargetGroup()), (1.0, TargetGroup(min_income=1500)), (0.5, TargetGroup(min_age=999))])
def test_reach_plan(small, share, group):
    got = campaigns.reach_plan(small.households, small.persons, share, group)
    assert bag(got.collect()) == bag(plan(small.households.collect(), small.persons.collect(), share, group))


def test_reach_plan_counts_shared_households_once(spark):
    # Made-up households: h1-h3 lie in a and b, so b adds only h4 after a; c ties with b and comes after it.
    homes = spark.createDataFrame([*[(f"h{i}", "a", None) for i in range(1, 4)], *[(f"h{i}", "b", None) for i in range(1, 5)],
                                   ("h0", "a", None), ("h5", "c", None), ("h6", None, None)], "luid string, dma string, zipcode string")
    people = spark.createDataFrame([(f"h{i}", 1, 40, "x", "y", 50, "z") for i in range(7)],
                                   "recd_luid string, reliability_code int, exact_age int, gender string, ethnic_group string, "
                                   "est_income_amt_thousands int, education_level string")
    got = [tuple(r)[:4] for r in campaigns.reach_plan(homes, people, 1.0).orderBy("step").collect()]
    assert got == [(1, "a", 4, 4), (2, "b", 1, 5), (3, "c", 1, 6)]
    with pytest.raises(ValueError):
        campaigns.reach_plan(homes, people, 0)


def test_spine_takes_the_place_of_households(spark, small, scratch):
    got = jobs.location_spine(spark, os.path.join(data_root(), "odd"), base=scratch)
    assert bag(jobs.location_spine(spark, os.path.join(data_root(), "odd"), base=scratch).collect()) == bag(got.collect())
    assert got.count() == got.select("luid").distinct().count()
    small.persons.write.parquet(table_path(scratch, "person_attributes"))
    got.write.parquet(table_path(scratch, "households"))
    assert bag(jobs.cohort_summary(spark, scratch).collect()) == bag(cohort.cohort_summary(got, small.persons, ("531", "702", "513")).collect())


def test_mended_codes(spark):
    # Made-up codes with typical damage.
    rows = [("a", " 0531 ", "1234"), ("b", "000", "01234-5678"), ("c", "x5", "123456"), ("d", "531\n", " 00501 "), ("e", None, "1234-5678"),
            ("f", "", ""), ("g", None, "10001"), ("g", "700", None), ("g", "531", None)]
    got = {r.luid: (r.dma, r.zipcode) for r in jobs.spine.location_spine(
        spark.createDataFrame(rows, "luid string, dma string, zipcode string")).collect()}
    assert got == {"a": ("531", "01234"), "b": ("0", "01234"), "c": (None, None), "d": (None, "00501"), "e": (None, None),
                   "f": (None, None), "g": ("531", None)}
