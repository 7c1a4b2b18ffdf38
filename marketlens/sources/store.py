"""Versioned folders for tables that readers must always see whole.

A store is a folder of builds ``v=<n>``.  A build becomes visible only once
Spark's job commit has written its ``_SUCCESS`` marker, so a stopped or
failed build is never read: readers take the newest committed build.
Folder listing uses the Hadoop file system of the session, so the same code
works on HDFS, object stores and local disks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_versions(spark: SparkSession, base: str) -> list[int]:
    """Build numbers under ``base`` whose write has committed, ascending."""
    fs, hpath, jvm = _fs(spark, base)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def version_path(base: str, version: int) -> str:
    return f"{base.rstrip('/')}/v={version:012d}"


def latest_path(spark: SparkSession, base: str) -> str | None:
    versions = committed_versions(spark, base)
    return version_path(base, versions[-1]) if versions else None


def next_version(spark: SparkSession, base: str) -> int:
    """One past the newest build folder, committed or not (a failed build's number is not reused)."""
    fs, hpath, _ = _fs(spark, base)
    if not fs.exists(hpath):
        return 1
    nums = [int(s.getPath().getName()[2:]) for s in fs.listStatus(hpath)
            if s.getPath().getName().startswith("v=") and s.getPath().getName()[2:].isdigit()]
    return max(nums, default=0) + 1


def write_version(df: DataFrame, base: str, version: int, partition_by: tuple[str, ...] = (),
                  cluster_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as build ``version`` of ``base`` (replacing a failed attempt of that build).

    With ``cluster_by`` (the partition columns), rows are first
    hash-partitioned on those columns, so each partition folder is written
    by one task as one file instead of one file per task.  Use it only for
    tables whose rows per partition value are bounded: the rollup holds at
    most one row per postal code and attribute value of a market, however
    many persons live there.
    """
    path = version_path(base, version)
    if cluster_by:
        df = df.repartition(*cluster_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
