"""Published deliveries: later calls answer from what is stored, and a failed run changes nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import deliveries, refresh, rollup
from marketlens.sources import published
from marketlens.sources.tables import table_path
from tests.conftest import TABLES, Tables, duck_for
from tests.util import assert_same_rows, bag

FIRST, LAST = dt.date(2025, 12, 29), dt.date(2026, 3, 23)


def scanned(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString() + " ".join(df.inputFiles())


def copy_deliveries(spark, tables, folder, until):
    for name in ("household_deliveries", "person_deliveries"):
        spark.read.parquet(table_path(tables.folder, name)).where(F.col("delivered_on") <= until).write.mode("overwrite").parquet(
            table_path(folder, name))
    tables.lookup.write.mode("overwrite").parquet(table_path(folder, "dma_lookup"))


def test_refresh_reports_the_newest_delivery(spark, tables, scratch):
    got = jobs.delivery_refresh(spark, tables.folder, base=scratch)
    assert_same_rows(got, duck_for(tables.folder).execute(refresh.DELIVERY_REFRESH_SQL).fetchall())


def test_a_new_delivery_replaces_all_answers(spark, small, scratch):
    source, base = f"{scratch}/in", f"{scratch}/out"
    copy_deliveries(spark, small, source, FIRST)
    old = jobs.refreshed_tables(spark, source, base=base)
    assert jobs.refreshed_tables(spark, source, base=base) == old, "nothing new, nothing written"
    before = bag(jobs.rollup_summary(spark, old.folder).collect())
    assert before == bag(jobs.cohort_summary(spark, old.folder).collect())
    assert "person_attributes" not in scanned(jobs.rollup_summary(spark, old.folder))

    copy_deliveries(spark, small, source, LAST)
    new = jobs.refreshed_tables(spark, source, base=base)
    assert new.folder != old.folder
    assert bag(jobs.rollup_summary(spark, new.folder).collect()) == bag(jobs.cohort_summary(spark, new.folder).collect()) != before
    assert bag(jobs.rollup_summary(spark, old.folder).collect()) == before, "readers of the old set still see it whole"
    as_of = jobs.delivery_refresh(spark, source, as_of=FIRST, base=f"{scratch}/then")
    assert bag(as_of.collect()) == bag(refresh.market_figures(spark, old).collect())


def test_a_failed_refresh_leaves_the_old_set(spark, small, scratch, monkeypatch):
    source, base = f"{scratch}/in", f"{scratch}/out"
    copy_deliveries(spark, small, source, FIRST)
    old = jobs.refreshed_tables(spark, source, base=base)
    copy_deliveries(spark, small, source, LAST)

    def fail(*args):
        raise OSError("disk full")

    monkeypatch.setattr(rollup, "store_rollup", fail)
    with pytest.raises(OSError):
        jobs.refreshed_tables(spark, source, base=base)
    assert published.current(spark, base) == old
    monkeypatch.undo()
    assert jobs.refreshed_tables(spark, source, base=base) != old


def test_tables_by_catalog_name(spark, small, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS census LOCATION '{scratch}/census'")
    for name in TABLES:
        spark.read.parquet(table_path(small.folder, name)).write.parquet(f"{scratch}/{name}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS census.{name} USING parquet LOCATION '{scratch}/{name}'")
    for job in (jobs.delivery_refresh, jobs.cohort_summary, jobs.rollup_summary, jobs.market_growth, jobs.load_households,
                jobs.request_volume_windows):
        assert bag(job(spark, "census").collect()) == bag(job(spark, small.folder).collect()), job.__doc__


def test_rejected_households_keep_their_reason(spark, tables, scratch):
    now = jobs.refreshed_tables(spark, tables.folder, base=scratch)
    rejected = spark.read.parquet(f"{now.folder}/rejected_households.parquet")
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {"null_luid", "bad_dma", "bad_zipcode"}
    kept = Tables.__new__(Tables)
    day = tables.household_deliveries.where(F.col("delivered_on") == LAST)
    kept.households = spark.read.parquet(table_path(now.folder, "households"))
    assert kept.households.count() + rejected.count() == day.count()


def test_load_report_agrees_with_the_rollup(spark, tables):
    day = F.col("delivered_on") == LAST
    cells = rollup.build_rollup(tables.household_deliveries.where(day), tables.person_deliveries.where(day))
    total = cells.where("attribute = 'gender'").agg(F.sum("cnt")).first()[0]
    report = deliveries.delivery_load_report(tables.household_deliveries, tables.person_deliveries)
    assert report.where(day).first().rollup_persons == total


def test_moves_add_up_to_all_households_listed(tables):
    hh = tables.household_deliveries
    by_day = {r.delivered_on: set(r.ids) for r in hh.groupBy("delivered_on").agg(F.collect_set("luid").alias("ids")).collect()}
    days = sorted(by_day)
    moves = {r.delivered_on: r.n for r in deliveries.market_moves(hh).groupBy("delivered_on").agg(F.sum("households").alias("n")).collect()}
    assert moves == {b: len(by_day[a] | by_day[b]) for a, b in zip(days, days[1:])}


def test_history_taken_in_one_by_one_equals_all_at_once(spark, tables, scratch):
    hh = tables.household_deliveries
    for day in sorted(r[0] for r in hh.select("delivered_on").distinct().collect()):
        got = deliveries.keep_history(hh.where(F.col("delivered_on") <= day), scratch)
    assert bag(got.collect()) == bag(deliveries.address_periods(hh).collect())
    files = deliveries.keep_history(hh, scratch).inputFiles()
    assert files == got.inputFiles(), "the same deliveries again change nothing"
    then = got.where((F.col("valid_from") <= FIRST) & (F.col("valid_to").isNull() | (F.col("valid_to") > FIRST)))
    assert bag(then.select("luid", "dma", "zipcode").collect()) == bag(
        hh.where(F.col("delivered_on") == FIRST).select("luid", "dma", "zipcode").distinct().collect())


def test_no_delivery_at_all(spark, small, scratch):
    none, people = small.household_deliveries.limit(0), small.person_deliveries
    for report in (deliveries.market_growth(none), deliveries.market_moves(none), deliveries.address_periods(none),
                   deliveries.delivery_drift(none, people)):
        assert report.count() == 0
    answers = deliveries.answer_requests_as_of(small.requests, none, people).collect()
    assert answers and {(r.delivered_on, r.total_persons) for r in answers} == {(None, 0)}
    copy_deliveries(spark, small, scratch, dt.date(2000, 1, 1))
    assert jobs.delivery_refresh(spark, scratch).count() == 0
