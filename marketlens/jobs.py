"""Ready-to-run jobs: each reads the input tables and runs one report.

Every function here takes ``(spark, tables_dir)`` and returns a DataFrame.
``tables_dir`` is a folder that holds ``households``, ``person_attributes``,
``dma_lookup``, ``profile_requests``, ``household_deliveries`` and
``person_deliveries`` as Parquet, as far as the job reads them, or the name of
a database in the catalog with these tables.  Selections and
other parameters are keyword arguments; their defaults are an example
selection (three markets, all postal codes) so each job can run as is.
Jobs that write (exports, loads, stores, streams) write below a fresh
folder inside the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import (
    campaigns,
    catalog,
    cohort,
    delisting,
    deliveries,
    distributions,
    imputation,
    loading,
    markets,
    quality,
    refresh,
    requests,
    rollup,
    spine,
    sql,
)
from marketlens.session import new_run_dir
from marketlens.sources import published
from marketlens.sources.tables import (
    read_dma_lookup,
    read_households,
    read_person_attributes,
    read_profile_requests,
    read_table,
    table_path,
)
from marketlens.streaming import jobs as streams

from marketlens.selections import MARKETS, ONE_MARKET, ZIP_MARKETS, ZIPS


def _hh(spark, d):
    return read_households(spark, table_path(d, "households"))


def _pa(spark, d):
    return read_person_attributes(spark, table_path(d, "person_attributes"))


def _lk(spark, d):
    return read_dma_lookup(spark, table_path(d, "dma_lookup"))


def _rq(spark, d):
    return read_profile_requests(spark, table_path(d, "profile_requests"))


# ---------------------------------------------------------------- pickers

def market_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct households per named market, largest first (the market picker)."""
    return catalog.market_catalog(_hh(spark, tables_dir), _lk(spark, tables_dir))


def market_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picker labels such as 'Name (1,234 HHs)' with the market code as text."""
    return catalog.market_options(market_catalog(spark, tables_dir))


def zip_catalog(spark, tables_dir, dma_codes=MARKETS) -> DataFrame:
    """Distinct households per postal code and market within the chosen markets."""
    return catalog.zip_catalog(_hh(spark, tables_dir), dma_codes)


def top_zips(spark, tables_dir, dma_code=ONE_MARKET, k=50) -> DataFrame:
    """The k postal codes of one market with the most households."""
    return catalog.top_zips(_hh(spark, tables_dir), dma_code, k)


def zip_options(spark, tables_dir, dma_codes=MARKETS) -> DataFrame:
    """Distinct postal codes of the chosen markets in text order, with their number."""
    return catalog.zip_options(_hh(spark, tables_dir), dma_codes)


def zip_rank_within_market(spark, tables_dir, k=50) -> DataFrame:
    """The top k postal codes of every market by distinct households."""
    return catalog.zip_rank_within_market(_hh(spark, tables_dir), k)


def zip_market_overlap(spark, tables_dir) -> DataFrame:
    """Postal codes that lie in more than one market."""
    return catalog.zip_market_overlap(_hh(spark, tables_dir))


def approx_market_catalog(spark, tables_dir) -> DataFrame:
    """Market catalog with approximate (HyperLogLog) household counts."""
    return catalog.approx_market_catalog(_hh(spark, tables_dir), _lk(spark, tables_dir))


def approx_zip_catalog(spark, tables_dir, dma_codes=MARKETS) -> DataFrame:
    """Postal-code catalog with approximate (HyperLogLog) household counts."""
    return catalog.approx_zip_catalog(_hh(spark, tables_dir), dma_codes)


# ---------------------------------------------------------------- one selection

def _sel(fn):
    def job(spark, tables_dir, dma_codes=MARKETS, zip_codes=()):
        return fn(_hh(spark, tables_dir), _pa(spark, tables_dir), dma_codes, zip_codes)
    job.__doc__ = fn.__doc__
    return job


cohort_summary = _sel(cohort.cohort_summary)
attribute_coverage = _sel(cohort.attribute_coverage)
household_size_distribution = _sel(cohort.household_size_distribution)
age_distribution = _sel(distributions.age_distribution)
gender_distribution = _sel(distributions.gender_distribution)
income_distribution = _sel(distributions.income_distribution)
education_counts = _sel(distributions.education_counts)
education_distribution = _sel(distributions.education_distribution)
age_histogram = _sel(distributions.age_histogram)
income_histogram = _sel(distributions.income_histogram)
full_profile = _sel(distributions.full_profile)
dashboard_profile = _sel(distributions.dashboard_profile)


def cohort_job(spark, tables_dir, dma_codes=MARKETS, zip_codes=()) -> DataFrame:
    """One row per reliable person of the selection."""
    return cohort.cohort(_hh(spark, tables_dir), _pa(spark, tables_dir), dma_codes, zip_codes)


def ethnicity_distribution(spark, tables_dir, dma_codes=MARKETS, zip_codes=(), k=10) -> DataFrame:
    """The k largest ethnic groups of a selection, shares among those k."""
    return distributions.ethnicity_distribution(_hh(spark, tables_dir), _pa(spark, tables_dir), dma_codes,
                                                zip_codes, k)


def summary_tiles(spark, tables_dir, dma_codes=MARKETS, zip_codes=()) -> DataFrame:
    """The selection summary as the dashboard's four text tiles."""
    return cohort.summary_tiles(cohort_summary(spark, tables_dir, dma_codes, zip_codes), dma_codes)


def cohort_percentiles(spark, tables_dir, dma_codes=ZIP_MARKETS, zip_codes=ZIPS) -> DataFrame:
    """Exact age and income deciles of a selection."""
    return cohort.cohort_percentiles(_hh(spark, tables_dir), _pa(spark, tables_dir), dma_codes, zip_codes)


def approx_cohort_summary(spark, tables_dir, dma_codes=MARKETS, zip_codes=()) -> DataFrame:
    """Exact head count and approximate medians of a selection."""
    return cohort.approx_cohort_summary(_hh(spark, tables_dir), _pa(spark, tables_dir), dma_codes, zip_codes)


def selection_check(spark, tables_dir, dma_codes=ZIP_MARKETS + ("0531", "999"), zip_codes=ZIPS) -> DataFrame:
    """Which chosen markets and postal codes exist and have data."""
    return cohort.selection_check(_hh(spark, tables_dir), _pa(spark, tables_dir), _lk(spark, tables_dir),
                                  dma_codes, zip_codes)


def cohort_export(spark, tables_dir, dma_codes=MARKETS, zip_codes=(), path: str | None = None) -> DataFrame:
    """Write a selection's person rows, partitioned by market, and return them."""
    out = path or new_run_dir(spark, "cohort_export")
    return cohort.cohort_export(_hh(spark, tables_dir), _pa(spark, tables_dir), dma_codes, zip_codes, out)


def age_income_crosstab(spark, tables_dir, dma_codes=ZIP_MARKETS, zip_codes=ZIPS) -> DataFrame:
    """Persons of a selection by age band and income band."""
    return distributions.age_income_crosstab(_hh(spark, tables_dir), _pa(spark, tables_dir), dma_codes, zip_codes)


def gender_age_pyramid(spark, tables_dir, dma_codes=MARKETS, zip_codes=()) -> DataFrame:
    """Persons of a selection by age band and gender, zero-filled."""
    return distributions.gender_age_pyramid(_hh(spark, tables_dir), _pa(spark, tables_dir), dma_codes, zip_codes)


def median_income_by_education(spark, tables_dir, dma_codes=MARKETS, zip_codes=()) -> DataFrame:
    """Exact median income per listed education level of a selection."""
    return cohort.median_income_by_education(_hh(spark, tables_dir), _pa(spark, tables_dir), dma_codes, zip_codes)


def notebook_market_report(spark, tables_dir, dma_code=ONE_MARKET, zip_codes=()) -> DataFrame:
    """The notebook's whole profile of one market in one long table."""
    return distributions.notebook_market_report(_hh(spark, tables_dir), _pa(spark, tables_dir), dma_code, zip_codes)


def reliability_breakdown(spark, tables_dir) -> DataFrame:
    """Person rows per market and reliability code, before the quality filter."""
    return cohort.reliability_breakdown(_hh(spark, tables_dir), _pa(spark, tables_dir))


# ---------------------------------------------------------------- all markets

def market_summaries(spark, tables_dir) -> DataFrame:
    """Head count and exact medians of every market."""
    return markets.market_summaries(_hh(spark, tables_dir), _pa(spark, tables_dir))


def zip_summaries(spark, tables_dir) -> DataFrame:
    """Head count and exact medians of every market and postal code."""
    return markets.zip_summaries(_hh(spark, tables_dir), _pa(spark, tables_dir))


def market_distributions(spark, tables_dir) -> DataFrame:
    """The five dashboard distributions of every market."""
    return markets.market_distributions(_hh(spark, tables_dir), _pa(spark, tables_dir))


def market_coverage(spark, tables_dir) -> DataFrame:
    """Known age, income and education of every market."""
    return markets.market_coverage(_hh(spark, tables_dir), _pa(spark, tables_dir))


def market_income_ranking(spark, tables_dir) -> DataFrame:
    """Named markets ranked by exact median income."""
    return markets.market_income_ranking(_hh(spark, tables_dir), _pa(spark, tables_dir), _lk(spark, tables_dir))


def market_index_vs_all(spark, tables_dir) -> DataFrame:
    """Each market's age and income band shares against all markets, as an index."""
    return markets.market_index_vs_all(_hh(spark, tables_dir), _pa(spark, tables_dir))


def similar_markets(spark, tables_dir, dma=ONE_MARKET, k=10) -> DataFrame:
    """The k markets whose age mix is closest to the chosen market's."""
    return markets.similar_markets(_hh(spark, tables_dir), _pa(spark, tables_dir), dma, k)


def market_segments(spark, tables_dir, k=5) -> DataFrame:
    """Markets grouped into k segments of similar demographic mix."""
    return markets.market_segments(_hh(spark, tables_dir), _pa(spark, tables_dir), k)


def income_imputation(spark, tables_dir) -> DataFrame:
    """Income estimates for reliable persons whose income is missing."""
    return imputation.income_imputation(_hh(spark, tables_dir), _pa(spark, tables_dir))


# ---------------------------------------------------------------- input checks

def orphan_persons(spark, tables_dir) -> DataFrame:
    """Person ids that match no household row."""
    return quality.orphan_persons(_hh(spark, tables_dir), _pa(spark, tables_dir))


def market_code_mismatches(spark, tables_dir) -> DataFrame:
    """Household market codes that match no lookup code as text."""
    return quality.market_code_mismatches(_hh(spark, tables_dir), _lk(spark, tables_dir))


def repeated_location_rows(spark, tables_dir) -> DataFrame:
    """Household rows delivered more than once."""
    return quality.repeated_location_rows(_hh(spark, tables_dir))


def households_multi_address(spark, tables_dir) -> DataFrame:
    """Households seen with more than one market or postal code."""
    return quality.households_multi_address(_hh(spark, tables_dir))


def heavy_households(spark, tables_dir, k=20) -> DataFrame:
    """The household ids with the most person rows."""
    return quality.heavy_households(_pa(spark, tables_dir), k)


def attribute_value_audit(spark, tables_dir) -> DataFrame:
    """Attribute values outside their documented domain."""
    return quality.attribute_value_audit(_pa(spark, tables_dir))


def input_quality_report(spark, tables_dir) -> DataFrame:
    """Row, null and distinct counts of every column the jobs read."""
    return quality.input_quality_report(_hh(spark, tables_dir), _pa(spark, tables_dir), _lk(spark, tables_dir))


# ---------------------------------------------------------------- loaders

def load_households(spark, tables_dir, out: str | None = None) -> DataFrame:
    """Load household files, quarantining malformed codes; returns the accepted rows."""
    base = out or new_run_dir(spark, "load_households")
    return loading.load_households(spark, table_path(tables_dir, "households"), f"{base}/households",
                                   f"{base}/households_quarantine")


def load_person_attributes(spark, tables_dir, out: str | None = None) -> DataFrame:
    """Load the seven profiling columns of the person files."""
    base = out or new_run_dir(spark, "load_person_attributes")
    return loading.load_person_attributes(spark, table_path(tables_dir, "person_attributes"),
                                          f"{base}/person_attributes")


def load_dma_lookup(spark, tables_dir, out: str | None = None) -> DataFrame:
    """Load the market lookup with the code as text."""
    base = out or new_run_dir(spark, "load_dma_lookup")
    return loading.load_dma_lookup(spark, table_path(tables_dir, "dma_lookup"), f"{base}/dma_lookup")


def load_profile_requests(spark, tables_dir, out: str | None = None) -> DataFrame:
    """Load the request log, collapse retries, quarantine requests without a market."""
    base = out or new_run_dir(spark, "load_profile_requests")
    return loading.load_profile_requests(spark, table_path(tables_dir, "profile_requests"),
                                         f"{base}/profile_requests", f"{base}/profile_requests_quarantine")


# ---------------------------------------------------------------- request log

def answer_requests(spark, tables_dir) -> DataFrame:
    """Every logged request with its selection's head count and medians."""
    return requests.answer_requests(_rq(spark, tables_dir), _hh(spark, tables_dir), _pa(spark, tables_dir))


def popular_selections(spark, tables_dir, k=20) -> DataFrame:
    """The k most requested selections."""
    return requests.popular_selections(_rq(spark, tables_dir), k)


def request_cache_replay(spark, tables_dir) -> DataFrame:
    """Which requests the 600-second profile cache would have served."""
    return requests.request_cache_replay(_rq(spark, tables_dir))


def approx_popular_markets(spark, tables_dir) -> DataFrame:
    """Market codes in at least 1% of requests, with their counts."""
    return requests.approx_popular_markets(_rq(spark, tables_dir))


def request_daily_activity(spark, tables_dir) -> DataFrame:
    """Requests, analysts, markets, requests without a market and late arrivals per UTC day."""
    return requests.request_daily_activity(_rq(spark, tables_dir))


def precompute_popular_profiles(spark, tables_dir, k=20, path: str | None = None) -> DataFrame:
    """Full profiles of the most requested selections, written per selection."""
    out = path or new_run_dir(spark, "popular_profiles")
    return requests.precompute_popular_profiles(_rq(spark, tables_dir), _hh(spark, tables_dir),
                                                _pa(spark, tables_dir), k, out)


# ---------------------------------------------------------------- rollup

def profile_rollup(spark, tables_dir, base: str | None = None) -> DataFrame:
    """Build and store the rollup, then return the stored rows.

    Without ``base`` it goes to the place from which later reports on the
    same tables are answered.
    """
    if base:
        rollup.store_rollup(rollup.build_rollup(_hh(spark, tables_dir), _pa(spark, tables_dir)), base)
    return rollup.read_rollup(spark, base or rollup.kept_rollup(spark, tables_dir, if_changed="replace"))


def rollup_refresh_markets(spark: SparkSession, tables_dir: str, dma_codes=MARKETS, base: str | None = None) -> DataFrame:
    """Rebuild only the chosen markets' rows of a stored rollup; returns the whole store."""
    base = base or rollup.kept_rollup(spark, tables_dir, if_changed="keep")
    return rollup.refresh_markets(_hh(spark, tables_dir), _pa(spark, tables_dir), base, dma_codes)


def _from_rollup(fn, default_markets=MARKETS, default_zips=()):
    def job(spark, tables_dir, dma_codes=default_markets, zip_codes=default_zips, base: str | None = None):
        return fn(rollup.read_rollup(spark, base or rollup.kept_rollup(spark, tables_dir)), dma_codes, zip_codes)
    job.__doc__ = fn.__doc__
    return job


rollup_summary = _from_rollup(rollup.rollup_summary)
rollup_full_profile = _from_rollup(rollup.rollup_full_profile)
rollup_coverage = _from_rollup(rollup.rollup_coverage)
rollup_dashboard_profile = _from_rollup(rollup.rollup_dashboard_profile)
rollup_histograms = _from_rollup(rollup.rollup_histograms, ZIP_MARKETS, ZIPS)


def rollup_consistency_check(spark, tables_dir, dma_codes=MARKETS, zip_codes=(), base: str | None = None):
    """Differences between the direct profile and the stored rollup for a selection.

    The rollup is taken as it was stored, even if the tables have changed since.
    """
    stored = rollup.read_rollup(spark, base or rollup.kept_rollup(spark, tables_dir, if_changed="keep"))
    direct = cohort.cohort_value_counts(_hh(spark, tables_dir), _pa(spark, tables_dir), dma_codes, zip_codes)
    return rollup.consistency_check(direct, stored, dma_codes, zip_codes)


# ---------------------------------------------------------------- deliveries

def _hd(spark, d):
    return read_table(spark, table_path(d, "household_deliveries"), "household_deliveries")


def _pd(spark, d):
    return read_table(spark, table_path(d, "person_deliveries"), "person_deliveries")


def refreshed_tables(spark: SparkSession, tables_dir: str, as_of: datetime.date | None = None,
                     base: str | None = None) -> published.TableSet:
    """Take in the newest delivery, if it isn't in yet, and return the tables to answer from.

    Give the ``folder`` of the result to any other job as its ``tables_dir``.
    """
    return refresh.refresh(spark, tables_dir, base or published.place(spark, "delivery_refresh", tables_dir), as_of)


def delivery_refresh(spark, tables_dir, as_of: datetime.date | None = None, base: str | None = None) -> DataFrame:
    """Take in the newest delivery and report households, persons and medians of every market."""
    return refresh.market_figures(spark, refreshed_tables(spark, tables_dir, as_of, base))


def tables_without_delisted(spark: SparkSession, tables_dir: str, base: str | None = None) -> published.TableSet:
    """Remove households that the vendor no longer delivers, if that isn't done yet, and return the tables to answer from."""
    return delisting.delist(spark, tables_dir, base or published.place(spark, "delist_households", tables_dir))


def delist_households(spark, tables_dir, base: str | None = None) -> DataFrame:
    """Remove households that the vendor no longer delivers and return the rollup of those that remain."""
    left = tables_without_delisted(spark, tables_dir, base)
    return rollup.read_rollup(spark, rollup.inside(left.folder))


def market_growth(spark, tables_dir) -> DataFrame:
    """Households per market in every delivery, with the change since the one before."""
    return deliveries.market_growth(_hd(spark, tables_dir))


def market_moves(spark, tables_dir) -> DataFrame:
    """Where households came from and went to between deliveries."""
    return deliveries.market_moves(_hd(spark, tables_dir))


def delivery_load_report(spark, tables_dir) -> DataFrame:
    """Rows, households, persons, rejects and orphans of every delivery."""
    return deliveries.delivery_load_report(_hd(spark, tables_dir), _pd(spark, tables_dir))


def delivery_drift(spark, tables_dir) -> DataFrame:
    """How much each market's mix of persons changed from one delivery to the next."""
    return deliveries.delivery_drift(_hd(spark, tables_dir), _pd(spark, tables_dir))


def answer_requests_as_of(spark, tables_dir) -> DataFrame:
    """Every logged request, answered from the delivery that was current when it was asked."""
    return deliveries.answer_requests_as_of(_rq(spark, tables_dir), _hd(spark, tables_dir), _pd(spark, tables_dir))


def household_history(spark, tables_dir, base: str | None = None) -> DataFrame:
    """Bring the stored address history up to date with all deliveries and return it."""
    base = base or published.place(spark, "household_history", tables_dir)
    return deliveries.keep_history(_hd(spark, tables_dir), base)


# ---------------------------------------------------------------- campaigns

def location_spine(spark, tables_dir, base: str | None = None) -> DataFrame:
    """Write one row per household with mended codes, as a ``households`` table, and return it."""
    base = base or published.place(spark, "location_spine", tables_dir)
    return spine.publish_spine(_hh(spark, tables_dir), base)


def target_households(spark, tables_dir, dma_codes=MARKETS, zip_codes=(), min_age=None, max_age=None, min_income=None,
                      max_income=None, education_levels=(), base: str | None = None) -> DataFrame:
    """Write the list of a selection's households in which somebody fits the target group, and return it."""
    group = campaigns.TargetGroup(min_age, max_age, min_income, max_income, tuple(education_levels))
    found = campaigns.target_households(_hh(spark, tables_dir), _pa(spark, tables_dir), dma_codes, zip_codes, group)
    return campaigns.publish_list(found, base or published.place(spark, "target_households", tables_dir))


def zip_income_ranking(spark, tables_dir, dma_code=ONE_MARKET) -> DataFrame:
    """Postal codes of a market ranked by exact median income."""
    return campaigns.zip_income_ranking(_hh(spark, tables_dir), _pa(spark, tables_dir), dma_code)


def reach_plan(spark, tables_dir, share=0.8, min_age=None, max_age=None, min_income=None, max_income=None,
               education_levels=()) -> DataFrame:
    """Markets to choose one after another until ``share`` of all target households is reached."""
    group = campaigns.TargetGroup(min_age, max_age, min_income, max_income, tuple(education_levels))
    return campaigns.reach_plan(_hh(spark, tables_dir), _pa(spark, tables_dir), share, group)


# ---------------------------------------------------------------- SQL

def run_sql(spark, tables_dir, text: str = sql.MARKET_PERSONS_SQL, args=None) -> DataFrame:
    """Run SQL text with bound parameters over the four tables."""
    tables = {"households": _hh(spark, tables_dir), "person_attributes": _pa(spark, tables_dir),
              "dma_lookup": _lk(spark, tables_dir), "profile_requests": _rq(spark, tables_dir)}
    return sql.run_sql(spark, tables, text, args if args is not None else {"min_persons": 100})


# ---------------------------------------------------------------- streams

def _files_of(tables_dir: str, table: str) -> str:
    """A stream source that follows a table, be it one file, a folder of part files or a catalog table."""
    return f"{tables_dir}/{{{table}}}.parquet" if "/" in tables_dir else table_path(tables_dir, table)


def streaming_market_catalog(spark, tables_dir, out: str | None = None) -> DataFrame:
    """Run the streaming market catalog over the household files and return its result."""
    base = out or new_run_dir(spark, "streaming_market_catalog")
    streams.streaming_market_catalog(spark, _files_of(tables_dir, "households"), _lk(spark, tables_dir), f"{base}/out", f"{base}/checkpoint")
    return streams.read_streaming_catalog(spark, f"{base}/out")


def streaming_request_answers(spark, tables_dir, out: str | None = None) -> DataFrame:
    """Answer the request log as a stream and return the answers."""
    base = out or new_run_dir(spark, "streaming_request_answers")
    streams.streaming_request_answers(spark, _files_of(tables_dir, "profile_requests"), _hh(spark, tables_dir), _pa(spark, tables_dir),
                                      f"{base}/out", f"{base}/checkpoint")
    return streams.read_streaming_answers(spark, f"{base}/out")


def request_volume_windows(spark, tables_dir, out: str | None = None) -> DataFrame:
    """Count requests per market and hour as the log streams in; return the counts."""
    base = out or new_run_dir(spark, "request_volume_windows")
    streams.request_volume_windows(spark, _files_of(tables_dir, "profile_requests"), f"{base}/out", f"{base}/checkpoint")
    return streams.read_request_volume(spark, f"{base}/out")


def streaming_rollup(spark, tables_dir, out: str | None = None) -> DataFrame:
    """Keep the rollup current from a stream of person files; return the stored rows."""
    base = out or new_run_dir(spark, "streaming_rollup")
    streams.streaming_rollup(spark, _files_of(tables_dir, "person_attributes"), _hh(spark, tables_dir), f"{base}/store", f"{base}/checkpoint")
    return rollup.read_rollup(spark, f"{base}/store")
