import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from marketlens.sources.tables import (
    read_dma_lookup,
    read_households,
    read_person_attributes,
    read_profile_requests,
    read_table,
    table_path,
)

TABLES = ("households", "person_attributes", "dma_lookup", "profile_requests", "household_deliveries", "person_deliveries")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="marketlens-test-")
    s = (SparkSession.builder.master("local[4]").appName("marketlens-tests")
         .config("spark.sql.shuffle.partitions", "4")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.checkpoint.dir", ckpt)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(ckpt)
    yield s


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="marketlens-scratch-")


class Tables:
    def __init__(self, spark, folder):
        self.folder = folder
        self.households = read_households(spark, table_path(folder, "households"))
        self.persons = read_person_attributes(spark, table_path(folder, "person_attributes"))
        self.lookup = read_dma_lookup(spark, table_path(folder, "dma_lookup"))
        self.requests = read_profile_requests(spark, table_path(folder, "profile_requests"))
        self.household_deliveries = read_table(spark, table_path(folder, "household_deliveries"), "household_deliveries")
        self.person_deliveries = read_table(spark, table_path(folder, "person_deliveries"), "person_deliveries")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request, spark):
    return Tables(spark, os.path.join(data_root(), request.param))


@pytest.fixture(scope="session")
def small(spark):
    return Tables(spark, os.path.join(data_root(), "sf0.001"))


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(tables):
    return duck_for(tables.folder)
