"""Joins that stay balanced when one key holds a large share of the rows.

Person files carry a placeholder household id on a large share of rows (and
any id may become that hot).  A plain shuffle join sends every row of a key
to one task, so a key holding a third of the rows becomes a third of the
job in a single task.  :func:`skew_safe_join` splits such keys:

1. Hot keys are found from a Bernoulli sample of each side's key
   column.  A key is hot when it holds at least ``hot_share`` of the sampled
   rows, so there can be at most ``1 / hot_share`` hot keys: the hot-key
   table has a proven size bound and is safe to broadcast.  The sample only
   decides *which keys get split*; every row still takes part in the join.
2. Rows with a hot key get a salt in ``[0, n)``; rows of the other side
   with that key are replicated once per salt value (a key hot on both
   sides is split on both, in a grid).  Keys that are not hot keep salt 0
   and are joined as usual.
3. The join runs on ``(key, salt)``; Spark and adaptive execution pick the
   physical join (broadcast when the selected side is small, sort-merge
   otherwise).

The bounded hot-key list is fetched once per plan of the large side and
travels into the join as a literal map, so the salting is a projection in
whole-stage code rather than another join.

Whatever salt a row draws, exactly one replica of each matching row on the
other side carries it, so the result is the plain join's result.  Salts are
also chosen so that a retried task draws the same ones (see ``salt_by``):
a shuffle whose rows could move between attempts could otherwise lose or
repeat rows when an executor is lost mid-stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.001          # a key with >= 0.1% of the sampled rows is hot (<= 1,000 hot keys)
SAMPLE_FRACTION = 0.01     # share of the large side's keys sampled to find hot keys
MIN_SAMPLED_ROWS = 20      # below this many sampled rows a key is never hot
ROWS_PER_SPLIT = 1_000_000  # target rows of one hot key per join task
ROWS_PER_TASK = 1_000_000  # rows of both sides that one task of a join of whole tables holds at most, on average


def hot_keys(df: DataFrame, key: str, *, hot_share: float = HOT_SHARE, sample_fraction: float = SAMPLE_FRACTION,
             min_sampled_rows: int = MIN_SAMPLED_ROWS, rows_per_split: int = ROWS_PER_SPLIT,
             seed: int = 17) -> DataFrame:
    """Keys holding at least ``hot_share`` of ``df``'s rows, with a split count.

    Returns ``(_hot_key, _splits)`` with at most ``1 / hot_share`` rows.  The
    size of the sample is counted first (one small job), so the threshold is
    a literal and the key counts need only one more aggregation.
    """
    sample = df.select(F.col(key).alias("_hot_key")).where(F.col("_hot_key").isNotNull())
    sample = sample.sample(withReplacement=False, fraction=sample_fraction, seed=seed)
    threshold = max(float(min_sampled_rows), sample.count() * hot_share)
    counts = sample.groupBy("_hot_key").agg(F.count(F.lit(1)).alias("_sampled"))
    estimated_rows = F.col("_sampled") / F.lit(sample_fraction)
    splits = F.greatest(F.lit(2), F.ceil(estimated_rows / F.lit(rows_per_split))).cast("int")
    return counts.where(F.col("_sampled") >= F.lit(threshold)).select("_hot_key", splits.alias("_splits"))


# Hot-key lists already computed in this process, keyed by the large side's plan.
# A stale entry can only make a split less balanced, never a result wrong.
_SPLITS_MEMO: dict = {}
_MEMO_SIZE = 64


def _memo_key(df: DataFrame, *parts) -> tuple:
    return (df.sparkSession.sparkContext.applicationId, df.semanticHash(), *parts)


def hot_key_splits(df: DataFrame, key: str, **hot_options) -> dict:
    """``{hot key: number of splits}`` for ``df`` (at most ``1 / hot_share`` entries)."""
    memo = _memo_key(df, key, tuple(sorted(hot_options.items())))
    if memo not in _SPLITS_MEMO:
        if len(_SPLITS_MEMO) >= _MEMO_SIZE:
            _SPLITS_MEMO.pop(next(iter(_SPLITS_MEMO)))
        _SPLITS_MEMO[memo] = {r._hot_key: int(r._splits) for r in hot_keys(df, key, **hot_options).collect()}
    return _SPLITS_MEMO[memo]


def tasks_for(*tables: DataFrame) -> int | None:
    """How many tasks a join of ``tables`` needs so that none outgrows its memory.

    None if the session's shuffle partitions are enough.  Rows are counted on
    every call, as a table that has grown needs more tasks; for Parquet files
    the counts come from their footers.
    """
    tasks = -(-sum(t.count() for t in tables) // ROWS_PER_TASK)
    return tasks if tasks > int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def _salt_pick(df: DataFrame, splits: F.Column, salt_by: str) -> F.Column:
    if salt_by == "position":
        return F.floor(F.rand(23) * splits).cast("int")
    if salt_by == "content":
        return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), splits.cast("long")).cast("int")
    raise ValueError("salt_by is 'position' or 'content'")


def _split_map(splits: dict) -> F.Column:
    return F.create_map(*[x for k, n in sorted(splits.items()) for x in (F.lit(k), F.lit(int(n)))])


def skew_safe_join(large: DataFrame, other: DataFrame, large_key: str, other_key: str, how: str = "inner",
                   splits: dict | None = None, other_splits: dict | None = None, salt_by: str = "position",
                   tasks: int | None = None, **hot_options) -> DataFrame:
    """Equi-join ``large.large_key == other.other_key`` with hot keys split on either side.

    ``how`` is ``inner`` or ``left`` (rows of ``large`` kept).  Join keys are
    compared exactly; null keys never match.  ``splits`` / ``other_splits``
    map hot keys of each side to split counts; by default they are computed
    from the data (and remembered for later joins of the same plans).

    A key hot on one side is split there and the other side's rows of that
    key are copied once per split.  A key hot on both sides is split on
    both, in a grid: a row of ``large`` in split ``i`` is copied to every
    column ``j`` of the other side's splits and vice versa, so each pair of
    rows still meets in exactly one cell.  With no hot key this is the plain
    join.

    ``salt_by`` chooses how a row picks its split, so that a retried task
    sends every row where the first attempt did:

    * ``"position"`` (for inputs read straight from files): a generator
      seeded per input partition, which replays the same salts when a task
      re-reads its file split; exact copies of a row are spread too.
    * ``"content"`` (for inputs that come out of a shuffle, such as an
      aggregation): a hash of the row's columns, which does not depend on
      the order rows arrive in.  Use it where rows are distinct.

    ``tasks`` spreads an inner join over that many tasks (see :func:`tasks_for`)
    instead of the session's shuffle partitions.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_safe_join supports inner and left joins")
    if tasks and how != "inner":
        raise ValueError("tasks can be given for inner joins only")
    if splits is None:
        splits = hot_key_splits(large, large_key, **hot_options)
    if other_splits is None:
        other_splits = hot_key_splits(other, other_key, **hot_options)
    if not splits and not other_splits:
        if tasks:
            large, other = large.repartition(tasks, large_key), other.repartition(tasks, other_key)
        return large.join(other, large[large_key] == other[other_key], how)
    if how == "left":
        # Matched rows come from the split inner join; unmatched rows from an anti join against the
        # other side's distinct keys (a hot key there is one row after partial aggregation).
        matched = skew_safe_join(large, other, large_key, other_key, "inner", splits, other_splits, salt_by)
        keys = other.select(F.col(other_key).alias("_k")).distinct()
        unmatched = large.join(keys, large[large_key] == keys["_k"], "left_anti")
        unmatched = unmatched.select(*large.columns, *[F.lit(None).cast(f.dataType).alias(f.name)
                                                       for f in other.schema.fields])
        return matched.unionByName(unmatched)
    # Hot-key tables hold at most 1 / hot_share entries each, so they travel with the plan as literal maps.
    def lookup(table, key):
        # A missing or null key gives null: the row is not hot.
        return F.try_element_at(table, F.col(key))

    def copies(n):
        return F.explode(F.when(n.isNotNull(), F.sequence(F.lit(0), n - 1)).otherwise(F.array(F.lit(0))))

    salted_large, salted_other = large, other
    if splits:
        a_map = _split_map(splits)
        a_l, a_o = lookup(a_map, large_key), lookup(a_map, other_key)
        salted_large = salted_large.withColumn(
            "_sl", F.when(a_l.isNotNull(), _salt_pick(large, a_l, salt_by)).otherwise(F.lit(0)))
        salted_other = salted_other.withColumn("_sl_o", copies(a_o))
    else:
        salted_large, salted_other = salted_large.withColumn("_sl", F.lit(0)), salted_other.withColumn("_sl_o", F.lit(0))
    if other_splits:
        b_map = _split_map(other_splits)
        b_l, b_o = lookup(b_map, large_key), lookup(b_map, other_key)
        salted_other = salted_other.withColumn(
            "_so_o", F.when(b_o.isNotNull(), _salt_pick(other, b_o, salt_by)).otherwise(F.lit(0)))
        salted_large = salted_large.withColumn("_so", copies(b_l))
    else:
        salted_large, salted_other = salted_large.withColumn("_so", F.lit(0)), salted_other.withColumn("_so_o", F.lit(0))
    if tasks:
        # Only salts that vary are join keys; rows dealt by a constant one too would be shuffled once more.
        salts = ["_sl"] * bool(splits) + ["_so"] * bool(other_splits)
        salted_large = salted_large.repartition(tasks, large_key, *salts)
        salted_other = salted_other.repartition(tasks, other_key, *[f"{c}_o" for c in salts])
    cond = ((salted_large[large_key] == salted_other[other_key]) & (salted_large["_sl"] == salted_other["_sl_o"])
            & (salted_large["_so"] == salted_other["_so_o"]))
    return salted_large.join(salted_other, cond, how).drop("_sl", "_so", "_sl_o", "_so_o")


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows.  A larger table is returned
    unmarked and joined by shuffle instead.
    """
    # Checked on every call (not remembered): a table that has grown must not be broadcast.
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
