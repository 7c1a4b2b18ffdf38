"""The salted join returns exactly the plain join's rows, hot keys included."""

from pyspark.sql import functions as F

from marketlens.operators.joins import broadcast_if_small, hot_keys, skew_safe_join
from tests.util import bag


def test_hot_key_is_split_and_result_is_exact(spark):
    # Made-up ids: one key holds 40% of the large side, and also repeats on the other side.
    large = spark.createDataFrame(
        [("hot", i) for i in range(400)] + [(f"k{i % 50}", i) for i in range(600)] + [(None, 1)],
        "key string, v int")
    other = spark.createDataFrame([("hot", "a"), ("hot", "b")] + [(f"k{i}", "x") for i in range(60)] + [(None, "n")],
                                  "id string, w string")
    opts = dict(sample_fraction=1.0, min_sampled_rows=1, hot_share=0.2, rows_per_split=50)
    hot = hot_keys(large, "key", **opts).collect()
    assert [(r._hot_key, r._splits) for r in hot] == [("hot", 8)]
    got = skew_safe_join(large, other, "key", "id", **opts)
    want = large.join(other, large.key == other.id, "inner")
    assert bag(got.select("key", "v", "id", "w").collect()) == bag(want.select("key", "v", "id", "w").collect())
    left = skew_safe_join(large, other, "key", "id", how="left", **opts)
    want_left = large.join(other, large.key == other.id, "left")
    assert bag(left.select("key", "v", "id", "w").collect()) == bag(want_left.select("key", "v", "id", "w").collect())


def test_keys_hot_on_both_sides_meet_once(spark):
    # Made-up ids: "hot" holds most rows of both sides, "half" only of the other side.
    large = spark.createDataFrame([("hot", i) for i in range(300)] + [("half", 1), ("cold", 2)], "key string, v int")
    other = spark.createDataFrame([("hot", f"h{i}") for i in range(40)] + [("half", f"x{i}") for i in range(60)]
                                  + [("cold", "c")], "id string, w string")
    got = skew_safe_join(large, other, "key", "id", splits={"hot": 5}, other_splits={"hot": 3, "half": 4})
    want = large.join(other, large.key == other.id)
    assert bag(got.select("key", "v", "w").collect()) == bag(want.select("key", "v", "w").collect())
    left = skew_safe_join(large, other, "key", "id", how="left", splits={"hot": 5}, other_splits={"half": 4},
                          salt_by="content")
    want_left = large.join(other, large.key == other.id, "left")
    assert bag(left.select("key", "v", "w").collect()) == bag(want_left.select("key", "v", "w").collect())


def test_no_hot_keys_means_plain_join(spark):
    large = spark.range(100).select(F.col("id").cast("string").alias("k"))
    other = spark.range(50).select(F.col("id").cast("string").alias("j"))
    assert hot_keys(large, "k").count() == 0
    assert skew_safe_join(large, other, "k", "j").count() == 50


def test_given_splits_are_used(spark):
    # Made-up keys: every row of "a" must still meet both rows of the other side.
    large = spark.createDataFrame([("a", i) for i in range(100)] + [("b", 1)], "k string, v int")
    other = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "z")], "j string, w string")
    want = bag(large.join(other, large.k == other.j).select("k", "v", "w").collect())
    for salt_by in ("position", "content"):
        got = skew_safe_join(large, other, "k", "j", splits={"a": 7, "zz": 3}, other_splits={}, salt_by=salt_by)
        assert bag(got.select("k", "v", "w").collect()) == want


def test_broadcast_only_when_small(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert "broadcast" in broadcast_if_small(small, 100)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in broadcast_if_small(big, 100)._jdf.queryExecution().analyzed().toString().lower()


def test_numeric_keys(spark):
    # Made-up integer ids, one of them hot on the large side.
    large = spark.createDataFrame([(7, i) for i in range(50)] + [(1, 0), (None, 0)], "k long, v int")
    other = spark.createDataFrame([(7, "a"), (1, "b"), (None, "c")], "j long, w string")
    got = skew_safe_join(large, other, "k", "j", splits={7: 4}, other_splits={})
    assert bag(got.select("k", "v", "w").collect()) == bag(
        large.join(other, large.k == other.j).select("k", "v", "w").collect())
