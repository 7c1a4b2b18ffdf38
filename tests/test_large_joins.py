"""Joins of all persons hash the households, so that persons are neither sorted nor spilled for it."""

import pytest

from marketlens.operators import joins
from marketlens.plans import deliveries, rollup
from tests.util import bag, plan_of, without_broadcasts


def joins_by_hash(df):
    plan = plan_of(df)
    return "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_rollup(spark, small):
    with without_broadcasts(spark):
        assert joins_by_hash(rollup.build_rollup(small.households, small.persons))


def test_deliveries(spark, small):
    with without_broadcasts(spark):
        assert joins_by_hash(deliveries.delivery_join_rows(small.household_deliveries, small.person_deliveries))


@pytest.mark.parametrize("build,households,persons", [
    (rollup.build_rollup, "households", "persons"),
    (deliveries.delivery_join_rows, "household_deliveries", "person_deliveries"),
])
def test_larger_tables_get_more_tasks(spark, small, monkeypatch, build, households, persons):
    tables = getattr(small, households), getattr(small, persons)
    want = bag(build(*tables).collect())
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    tasks = -(-sum(t.count() for t in tables) // 100)
    spread = build(*tables)
    assert joins_by_hash(spread)
    assert plan_of(spread).count(f", {tasks}), REPARTITION_BY_NUM") == 2, "both sides are dealt over as many tasks"
    assert bag(spread.collect()) == want


@pytest.mark.parametrize("splits,other_splits", [({}, {}), ({"a": 7}, {}), ({}, {"a": 3}), ({"a": 7}, {"a": 3})])
def test_rows_are_shuffled_once_whatever_is_split(spark, splits, other_splits):
    large = spark.createDataFrame([("a", i) for i in range(50)] + [("b", 1), (None, 2)], "k string, v int")
    other = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "z")], "j string, w string")
    with without_broadcasts(spark):
        got = joins.skew_safe_join(large, other, "k", "j", splits=splits, other_splits=other_splits, tasks=9)
        assert plan_of(got).count("Exchange ") == plan_of(got).count(", 9), REPARTITION_BY_NUM") == 2
        assert bag(got.select("k", "v", "w").collect()) == bag(large.join(other, large.k == other.j).select("k", "v", "w").collect())
