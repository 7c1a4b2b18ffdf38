"""Jobs on tables that are folders of part files, and on input files that were replaced."""

import os

import pytest

from marketlens import jobs
from tests.conftest import TABLES, data_root
from tests.util import bag


def deliver(spark, source, folder):
    for table in TABLES:
        spark.read.parquet(os.path.join(data_root(), source, f"{table}.parquet")).repartition(3).write.mode("overwrite").parquet(
            f"{folder}/{table}.parquet")


def test_streams_read_tables_stored_as_folders(spark, scratch):
    deliver(spark, "sf0.001", scratch)
    assert bag(jobs.streaming_market_catalog(spark, scratch).collect()) == bag(jobs.market_catalog(spark, scratch).collect())
    assert bag(jobs.streaming_request_answers(spark, scratch).collect()) == bag(jobs.answer_requests(spark, scratch).collect())
    assert jobs.request_volume_windows(spark, scratch).count() > 0
    assert bag(jobs.streaming_rollup(spark, scratch).collect()) == bag(jobs.profile_rollup(spark, scratch).collect())


@pytest.mark.parametrize("job", [jobs.dashboard_profile, jobs.full_profile, jobs.cohort_percentiles, jobs.market_distributions])
def test_reports_follow_a_new_delivery(spark, scratch, job):
    deliver(spark, "sf0.001", scratch)
    before = bag(job(spark, scratch).collect())
    deliver(spark, "odd", scratch)
    after = bag(job(spark, scratch).collect())
    assert after != before
    assert after == bag(job(spark, os.path.join(data_root(), "odd")).collect())
