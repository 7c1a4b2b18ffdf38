"""Counts that grow batch by batch and are summed when read.

Each batch adds a build with its own counts only, so what a batch writes
depends on the batch and not on all that came before.  Every ``FAN_IN`` builds
of one level are merged into one of the next, so a count is rewritten a
logarithmic number of times and a reader sums few builds.  A repeated batch
replaces its own build and the merged ones that end with it, which hold the
same counts again.  Merged builds are left in place; expire them as needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources import store

FAN_IN = 16


def _level(base: str, level: int) -> str:
    return f"{base.rstrip('/')}/level={level}"


def builds(spark: SparkSession, base: str, last: int | None = None, fan_in: int = FAN_IN) -> list[str]:
    """The fewest builds that hold every batch up to ``last`` (the newest one, if not given) exactly once."""
    committed = [set(store.committed_versions(spark, _level(base, 0)))]
    last = max(committed[0], default=0) if last is None else last
    while fan_in ** len(committed) <= last:
        committed.append(set(store.committed_versions(spark, _level(base, len(committed)))))
    found, at = [], 0
    while at < last:
        level = max((k for k, ends in enumerate(committed) if at % fan_in**k == 0 and at + fan_in**k <= last and at + fan_in**k in ends),
                    default=None)
        if level is None:
            raise FileNotFoundError(f"batch {at + 1} is missing below {base}")
        at += fan_in**level
        found.append(store.version_path(_level(base, level), at))
    return found


def _summed(spark: SparkSession, paths: list[str], schema: str, keys: Sequence[str], count: str) -> DataFrame:
    parts = [spark.read.schema(schema).parquet(p).select(*keys, count) for p in paths]
    if not parts:
        return spark.createDataFrame([], schema).select(*keys, count)
    return reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(F.sum(count).cast("long").alias(count))


def add_batch(counts: DataFrame, base: str, batch: int, schema: str, keys: Sequence[str], count: str = "cnt",
              partition_by: tuple[str, ...] = (), fan_in: int = FAN_IN) -> None:
    """Store the counts of batch number ``batch`` (from 1, without gaps) and merge what has come together.

    ``schema`` lists the stored columns, those of ``partition_by`` last.
    """
    spark = counts.sparkSession
    store.write_version(counts, _level(base, 0), batch, partition_by, partition_by)
    level = 1
    while batch % fan_in**level == 0:
        step = fan_in ** (level - 1)
        paths = [store.version_path(_level(base, level - 1), batch - i * step) for i in range(fan_in)]
        store.write_version(_summed(spark, paths, schema, keys, count), _level(base, level), batch, partition_by, partition_by)
        level += 1


def read_counts(spark: SparkSession, base: str, schema: str, keys: Sequence[str], count: str = "cnt",
                fan_in: int = FAN_IN) -> DataFrame:
    """The sum of all batches stored so far; without any, an empty table."""
    return _summed(spark, builds(spark, base, fan_in=fan_in), schema, keys, count)
