"""Sets of tables that become current together.

A job that writes several tables first writes all of them into a new folder
and then commits the folder's name.  Readers ask for the current set, so
they see either all tables of the last complete run or all of the run before:
a run that fails, or is stopped, changes nothing for them.  Nothing is ever
overwritten or removed; expire old sets when no reader needs them.

Each set keeps a note of what it was made from, by default a digest of the
input files, so a job can tell whether its stored result is still that of its
inputs.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from marketlens.session import shared_dir
from marketlens.sources import store

COMMIT_SCHEMA = "name string, made_from string"


@dataclass(frozen=True)
class TableSet:
    """A folder of Parquet tables, usable wherever a folder of tables is asked for."""

    folder: str
    made_from: str


def place(spark: SparkSession, job: str, tables: str) -> str:
    """Where ``job`` keeps its result for ``tables``: the same folder on every call."""
    return f"{shared_dir(spark)}/marketlens/{job}/{hashlib.sha256(tables.rstrip('/').encode()).hexdigest()[:32]}"


def current(spark: SparkSession, base: str) -> TableSet | None:
    """The set committed last below ``base``, if there is one."""
    commit = store.latest_path(spark, f"{base}/commits")
    if commit is None:
        return None
    name, made_from = spark.read.schema(COMMIT_SCHEMA).parquet(commit).first()
    return TableSet(f"{base}/sets/{name}", made_from)


def publish(spark: SparkSession, base: str, made_from: str, write: Callable[[str], None]) -> TableSet:
    """Let ``write`` fill a new folder, then make it the current set.

    If two runs end at the same moment, one of them fails instead of
    replacing the other's commit.
    """
    name = uuid.uuid4().hex
    folder = f"{base}/sets/{name}"
    write(folder)
    commits = f"{base}/commits"
    note = spark.range(1).select(F.lit(name).alias("name"), F.lit(made_from).alias("made_from"))
    note.coalesce(1).write.mode("error").parquet(store.version_path(commits, store.next_version(spark, commits)))
    return TableSet(folder, made_from)


def files_digest(spark: SparkSession, *sources: str) -> str:
    """A digest of the paths, sizes and times of all files that ``sources`` (paths or catalog tables) consist of.

    Spark lists the files; it doesn't read them.
    """
    paths = [p for s in sources for p in ([s] if "/" in s else spark.table(s).inputFiles())]
    if not paths:
        return "no files"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    each = F.xxhash64("path", "length", "modificationTime")
    n, size, digest = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(each)).first()
    return f"{n} files, {size} bytes, {digest}"
