"""Request-log reports checked against straightforward Python versions."""

import datetime as dt

import pandas as pd

from marketlens.plans import cohort, requests


def sequential_replay(acc: pd.DataFrame) -> dict:
    acc = acc.sort_values(["requested_at", "request_id"], kind="mergesort")
    cache, want = {}, {}
    for r in acc.itertuples():
        key = (tuple(r.dma_codes), tuple(r.zip_codes if r.zip_codes is not None else ()))
        t = pd.Timestamp(r.requested_at)
        filled = cache.get(key)
        if filled is not None and (t - filled) < pd.Timedelta(seconds=600):
            want[r.request_id] = (True, filled)
        else:
            cache[key] = t
            want[r.request_id] = (False, t)
    return want


def test_cache_replay_on_a_busy_key(spark):
    # Made-up log: one key asked every 70 s for three hours (long chains of misses), with equal
    # timestamps, gaps of exactly 600 s, and a second key.
    base = dt.datetime(2026, 1, 5, 9, 0, 0)
    rows, rid = [], 0
    for i in range(160):
        rid += 1
        rows.append((rid, base + dt.timedelta(seconds=70 * i), ["531"], []))
    for extra in (0, 0, 600, 1200, 1201):
        rid += 1
        rows.append((rid, base + dt.timedelta(seconds=extra), ["531"], []))
    for i in range(20):
        rid += 1
        rows.append((rid, base + dt.timedelta(seconds=300 * i), ["702"], ["46414"]))
    df = spark.createDataFrame([(r, t, t, "an-1", d, z) for r, t, d, z in rows],
                               "request_id long, requested_at timestamp, received_at timestamp, user_ref string, "
                               "dma_codes array<string>, zip_codes array<string>")
    want = sequential_replay(df.toPandas())
    got = {r.request_id: (r.hit, pd.Timestamp(r.filled_at)) for r in requests.request_cache_replay(df).collect()}
    assert got == want


def test_daily_activity_uses_utc_days_in_any_session_zone(spark, small):
    want = {(r.day, r.requests) for r in requests.request_daily_activity(small.requests).collect()}
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {(r.day, r.requests) for r in requests.request_daily_activity(small.requests).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == want


def test_odd_selections_do_not_add_up(spark, small):
    # Made-up requests whose lists look alike when written as text.
    asked = [(1, ["531"], []), (2, ["531", None], []), (3, ["531"], [""]), (4, ["531"], None)]
    log = spark.createDataFrame(
        [(i, dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 5), "an-1", d, z) for i, d, z in asked],
        "request_id long, requested_at timestamp, received_at timestamp, user_ref string, dma_codes array<string>, zip_codes array<string>")
    got = {r.request_id: r.total_persons for r in requests.answer_requests(log, small.households, small.persons).collect()}
    whole = cohort.cohort_summary(small.households, small.persons, ["531"]).first().total_persons
    assert whole > 0
    assert got == {1: whole, 2: whole, 3: 0, 4: whole}


def test_popular_profile_reads_only_its_selection(spark, small, scratch):
    from marketlens.plans import distributions
    from tests.util import bag
    requests.precompute_popular_profiles(small.requests, small.households, small.persons, k=5, path=scratch)
    for row in requests.popular_selections(small.requests, 5).collect():
        got = requests.popular_profile(spark, scratch, row.dma_codes[::-1], row.zip_codes)
        assert bag(got.collect()) == bag(distributions.full_profile(small.households, small.persons, row.dma_codes, row.zip_codes).collect())
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(selection" in plan and "md5" not in plan
    assert requests.popular_profile(spark, scratch, ["no such market"]).count() == 0


def test_selections_with_nulls_stay_apart(spark):
    # Made-up log: one selection with and one without a null code; their display keys are the same.
    t = dt.datetime(2026, 1, 5)
    log = spark.createDataFrame([(1, t, t, "a", ["531"], []), (2, t, t, "a", ["531", None], []), (3, t, t, "b", ["531"], [])],
                                "request_id long, requested_at timestamp, received_at timestamp, user_ref string, "
                                "dma_codes array<string>, zip_codes array<string>")
    assert [r.requests for r in requests.popular_selections(log).orderBy("rank").collect()] == [2, 1]
