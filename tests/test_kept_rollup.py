"""The rollup of a folder of tables is kept until the files change, and batches add up to it."""

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import rollup
from marketlens.sources import counts, store
from marketlens.sources.tables import table_path
from tests.util import bag


def copy_tables(tables, folder, households=None):
    (households or tables.households).write.mode("overwrite").parquet(table_path(folder, "households"))
    tables.persons.write.mode("overwrite").parquet(table_path(folder, "person_attributes"))


def test_answers_reuse_the_rollup_until_the_files_change(spark, small, scratch):
    copy_tables(small, scratch)
    first = rollup.kept_rollup(spark, scratch)
    answer = jobs.rollup_summary(spark, scratch)
    assert rollup.kept_rollup(spark, scratch) == first
    assert all(first in f for f in answer.inputFiles())
    assert bag(answer.collect()) == bag(jobs.cohort_summary(spark, scratch).collect())
    assert jobs.rollup_consistency_check(spark, scratch).count() == 0

    # The same rows without those of one market: the check sees the old rollup, an answer brings it up to date.
    copy_tables(small, scratch, small.households.where(F.col("dma") != "531"))
    found = {(r.dimension, r.bucket): (r.direct, r.from_rollup) for r in jobs.rollup_consistency_check(spark, scratch).collect()}
    direct, stored = found["summary", "total_persons"]
    assert direct == jobs.cohort_summary(spark, scratch).first().total_persons < stored
    assert jobs.rollup_summary(spark, scratch).first().total_persons == direct
    assert rollup.kept_rollup(spark, scratch) != first
    assert jobs.rollup_consistency_check(spark, scratch).count() == 0


def test_check_finds_a_changed_count(spark, small, scratch):
    good = rollup.build_rollup(small.households, small.persons)
    more = F.when((F.col("attribute") == "gender") & (F.col("dma") == "531"), F.col("cnt") + 1).otherwise(F.col("cnt"))
    rollup.store_rollup(good.withColumn("cnt", more), scratch)
    found = jobs.rollup_consistency_check(spark, small.folder, base=scratch).collect()
    assert found and {r.dimension for r in found} == {"gender"}
    assert all(r.direct < r.from_rollup for r in found)


def test_batches_add_up_whatever_is_merged(spark, scratch):
    schema, keys = "word string, cnt bigint", ("word",)
    want = {}
    for batch in range(1, 12):
        rows = [("all", batch), (f"b{batch}", 1), (None, 2)]
        for word, n in rows:
            want[word] = want.get(word, 0) + n
        for _ in range(1 + (batch == 9)):  # one batch is repeated, as after a lost commit
            counts.add_batch(spark.createDataFrame(rows, schema), scratch, batch, schema, keys, fan_in=3)
        assert {r.word: r.cnt for r in counts.read_counts(spark, scratch, schema, keys, fan_in=3).collect()} == want
    assert len(counts.builds(spark, scratch, fan_in=3)) == 3  # nine batches in one, and two more
    written = spark.read.parquet(store.version_path(f"{scratch}/level=0", 11))
    assert written.count() == 3, "a batch writes its own counts only"
