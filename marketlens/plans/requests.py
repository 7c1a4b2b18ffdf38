"""The dashboard's request log: answering, usage and caching.

Requests are answered from per-(market, postal code) value counts rather
than one join per request: a selection's counts are the sum of the counts
of its cells, so a batch of requests costs one join of the base tables plus
small joins of selections to cells.  Identical selections are answered once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import profile as P
from marketlens.operators.joins import skew_safe_join
from marketlens.plans.cohort import reliable_join_rows
from marketlens.plans.loading import FIRST_ARRIVALS_SQL, accepted_requests, first_arrivals, has_market
from marketlens.plans.markets import grouped_profile_sql

# Seconds a cached dashboard profile stays fresh.
CACHE_TTL_SECONDS = 600


def selection_id(dmas: Column, zips: Column) -> Column:
    """A short text that only equal sorted lists of market and postal codes share."""
    return F.md5(F.to_json(F.struct(dmas.alias("sel_dmas"), zips.alias("sel_zips"))).cast("binary"))


def normalized_selections(requests: DataFrame) -> DataFrame:
    """Add ``sel_dmas``/``sel_zips`` (sorted distinct lists), ``selection_key`` and ``selection``.

    The key is the sorted market codes joined by ',', then '|', then the
    sorted postal codes joined by ','.  It is for display: lists that hold
    nulls or empty codes can share one.  ``selection`` is a short id that
    only equal lists share, to group and join on.
    """
    d = F.array_sort(F.array_distinct(F.col("dma_codes")))
    z = F.array_sort(F.array_distinct(F.coalesce(F.col("zip_codes"), F.array().cast("array<string>"))))
    return (requests.withColumn("sel_dmas", d).withColumn("sel_zips", z)
            .withColumn("selection_key", F.concat(F.array_join("sel_dmas", ","), F.lit("|"),
                                                  F.array_join("sel_zips", ",")))
            .withColumn("selection", F.unhex(selection_id(F.col("sel_dmas"), F.col("sel_zips")))))


def cell_value_counts(households: DataFrame, persons: DataFrame, attributes=P.PROFILE_ATTRIBUTES) -> DataFrame:
    """``dma, zipcode, attribute, value, cnt`` over reliable join rows of every market."""
    return P.value_counts(reliable_join_rows(households, persons), ("dma", "zipcode"), attributes)


def selection_value_counts(selections: DataFrame, cells: DataFrame, key: str = "selection") -> DataFrame:
    """``key, attribute, value, cnt`` for distinct selections.

    ``selections`` has ``sel_dmas, sel_zips`` and the column ``key``; ``cells`` has
    ``dma, zipcode, attribute, value, cnt``.  A selection without postal
    codes takes its markets' totals (null postal codes included); one with
    postal codes takes the cells of those codes whose market is selected.
    """
    sel = selections.select(key, "sel_dmas", "sel_zips").distinct()
    by_market = cells.groupBy(F.col("dma").alias("cell_dma"), "attribute", "value").agg(F.sum("cnt").alias("cnt"))
    # A popular market appears in many selections; the salted join spreads its selections over several
    # tasks.  The cell side holds at most one row per market (or postal code) and value, so it is never
    # split, only copied for the hot markets.
    whole = skew_safe_join(
        sel.where(F.size("sel_zips") == 0).select(key, F.explode("sel_dmas").alias("dma")),
        by_market, "dma", "cell_dma", other_splits={}, salt_by="content").select(
        key, "attribute", "value", "cnt")
    zipped = skew_safe_join(
        sel.where(F.size("sel_zips") > 0).select(key, "sel_dmas", F.explode("sel_zips").alias("zip")),
        cells, "zip", "zipcode", other_splits={}, salt_by="content")
    zipped = zipped.where(F.array_contains(F.col("sel_dmas"), F.col("dma"))).select(
        key, "attribute", "value", "cnt")
    return whole.unionByName(zipped).groupBy(key, "attribute", "value").agg(F.sum("cnt").alias("cnt"))


# Medians are found by narrowing down: each step splits a range of values into this many (two to the power of BITS) parts.
BITS = 5


def _area(*codes) -> Column:
    """A text for a market, or for a postal code within a market; only equal codes share one."""
    return F.to_json(F.struct(*codes))


def selected_areas(selections: DataFrame, cells: DataFrame) -> DataFrame:
    """``selection, area`` for each market of a selection or, if it has postal codes, each of its cells."""
    sel = selections.select("selection", "sel_dmas", "sel_zips").distinct()
    markets = sel.where(F.size("sel_zips") == 0).select("selection", F.explode("sel_dmas").alias("dma"))
    zips = sel.where(F.size("sel_zips") > 0).select("selection", "sel_dmas", F.explode("sel_zips").alias("zipcode"))
    known = cells.where(F.col("zipcode").isNotNull()).select("dma", "zipcode").distinct()
    within = zips.join(known, "zipcode").where(F.array_contains("sel_dmas", F.col("dma")))
    return markets.where(F.col("dma").isNotNull()).select("selection", _area("dma").alias("area")).unionByName(
        within.select("selection", _area("dma", "zipcode").alias("area")))


def _descend(counts: Column, rank: Column) -> Column:
    """``part, rank``: the part that holds the value of this rank, and its rank within the part."""
    start = F.struct(F.lit(0).cast("long").alias("part"), rank.cast("long").alias("rank"), F.lit(False).alias("found"))

    def step(at, n):
        here = at["found"] | (at["rank"] <= n)
        return F.struct(F.when(here, at["part"]).otherwise(at["part"] + 1).alias("part"),
                        F.when(here, at["rank"]).otherwise(at["rank"] - n).alias("rank"), here.alias("found"))
    return F.aggregate(counts, start, step)


def selection_summaries(selections: DataFrame, cells: DataFrame) -> DataFrame:
    """``selection, total_persons, median_age, median_income`` of distinct selections; those without persons are left out.

    ``selections`` has ``selection, sel_dmas, sel_zips``; ``cells`` are stored
    value counts of ages and incomes, which are read several times.  A median
    isn't looked for among all values of a selection: persons are counted in
    32 ranges of values, then within the range that holds the median, and so
    on to a single value.  So a selection takes a row per area and step,
    however many values its areas hold, and the result is exact.
    """
    areas = P.shared(selected_areas(selections, cells), "selected_areas")
    places = F.array(_area("dma"), F.when(F.col("zipcode").isNotNull(), _area("dma", "zipcode")))
    low, high = cells.agg(F.min(F.col("value").cast("int")), F.max(F.col("value").cast("int"))).first()
    low, high = low or 0, high or 0
    offset = F.col("value").cast("int").cast("long") - F.lit(low)
    counted = cells.select(F.explode(F.array_compact(places)).alias("area"), "attribute", offset.alias("offset"), "cnt")
    totals = (areas.join(counted.where(F.col("attribute") == P.AGE).groupBy("area").agg(F.sum("cnt").alias("cnt")), "area")
              .groupBy("selection").agg(F.sum("cnt").alias("total_persons")))

    parts = [f"part_{i}" for i in range(2**BITS)]
    summed = [F.sum(c).alias(c) for c in parts]

    def ranges(step: int) -> DataFrame:
        part = F.shiftright("offset", BITS * step).bitwiseAND(F.lit(2**BITS - 1))
        return counted.where(F.col("offset").isNotNull()).groupBy(
            "area", "attribute", F.shiftright("offset", BITS * (step + 1)).alias("range")).agg(
            *[F.sum(F.when(part == i, F.col("cnt")).otherwise(0)).alias(c) for i, c in enumerate(parts)])

    steps = max(1, -(-(high - low).bit_length() // BITS))
    n = sum((F.col(c) for c in parts[1:]), F.col(parts[0]))
    # The middle value, or the middle pair.
    middle = F.array_distinct(F.array(F.floor((n + 1) / 2), F.floor(n / 2) + 1))
    found = areas.join(ranges(steps - 1), "area").groupBy("selection", "attribute", "range").agg(*summed).withColumn(
        "rank", F.explode(middle))
    for step in reversed(range(steps)):
        if step < steps - 1:
            found = (found.join(areas, "selection").join(ranges(step), ["area", "attribute", "range"])
                     .groupBy("selection", "attribute", "range", "rank").agg(*summed))
        found = found.withColumn("at", _descend(F.array(*parts), F.col("rank"))).select(
            "selection", "attribute", (F.col("range") * 2**BITS + F.col("at.part")).alias("range"), F.col("at.rank").alias("rank"))

    def median(attribute: str) -> Column:
        # Truncated toward zero.
        return F.avg(F.when(F.col("attribute") == attribute, F.col("range") + F.lit(low))).cast("long").cast("int")

    medians = found.groupBy("selection").agg(median(P.AGE).alias("median_age"), median(P.INCOME).alias("median_income"))
    return totals.join(medians, "selection", "left")


def answers(asked: DataFrame, cells: DataFrame) -> DataFrame:
    """Head count and exact medians of each request, given with its selection (see :func:`normalized_selections`)."""
    return asked.select("request_id", "selection").join(selection_summaries(asked, cells), "selection", "left").select(
        "request_id", F.coalesce(F.col("total_persons"), F.lit(0)).cast("long").alias("total_persons"),
        "median_age", "median_income")


def answers_from_cells(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Head count and exact medians of each request's selection among cohort ``rows``.

    ``requests`` has ``request_id, dma_codes, zip_codes``; ``rows`` has ``dma,
    zipcode`` and the attributes.  Ages and incomes stay integers, so they
    are counted without text conversion.
    """
    pairs = [F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in (P.AGE, P.INCOME)]
    cells = (rows.select("dma", "zipcode", F.inline(F.array(*pairs)))
             .groupBy("dma", "zipcode", "attribute", "value").agg(F.count(F.lit(1)).alias("cnt")))
    # A cell's counts lie together, so that its ranges are summed where they are read.
    return answers(normalized_selections(requests), P.shared(cells.repartition("dma", "zipcode"), "cells"))


def answer_requests(requests: DataFrame, households: DataFrame, persons: DataFrame) -> DataFrame:
    """Every accepted request with its selection's head count and exact medians."""
    return answers_from_cells(accepted_requests(requests), reliable_join_rows(households, persons))


def popular_selections(requests: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested selections (ties by key), with distinct analysts."""
    acc = normalized_selections(accepted_requests(requests))
    # Grouped by the exact lists: two selections can share a key if one of them holds a null.
    g = acc.groupBy("sel_dmas", "sel_zips", "selection_key").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("user_ref").alias("users")).withColumnsRenamed(
        {"sel_dmas": "dma_codes", "sel_zips": "zip_codes"})
    order = [F.desc("requests"), "selection_key", "dma_codes", "zip_codes"]
    top = g.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select("selection_key", "dma_codes", "zip_codes", F.col("requests").cast("long"),
                      F.col("users").cast("long"), F.row_number().over(w).cast("int").alias("rank"))


def precompute_popular_profiles(requests: DataFrame, households: DataFrame, persons: DataFrame,
                                k: int = 20, path: str | None = None) -> DataFrame:
    """Full profiles of the ``k`` most requested selections, keyed by selection.

    Written to ``path`` (replacing it) when given, with a folder for each
    selection (see :func:`popular_profile`); the rows written are returned.
    Only households in the markets of these selections are joined.
    """
    spark = requests.sparkSession
    # k rows, needed to name the markets that the household scan must find.
    rows = popular_selections(requests, k).select("selection_key", "dma_codes", "zip_codes").collect()
    top = spark.createDataFrame(rows, "selection_key string, sel_dmas array<string>, sel_zips array<string>").withColumn(
        "selection", selection_id(F.col("sel_dmas"), F.col("sel_zips")))
    codes = sorted({c for row in rows for c in row.dma_codes if c is not None})
    vc = selection_value_counts(top, cell_value_counts(households.where(F.col("dma").isin(codes)), persons))
    prof = P.full_profile(vc, keys=("selection",)).join(F.broadcast(top.select("selection", "selection_key")), "selection")
    if path is not None:
        prof.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("selection").parquet(path)
        prof = spark.read.schema(POPULAR_SCHEMA).parquet(path)
    return prof.select("selection_key", *P.PROFILE_COLUMNS)


POPULAR_SCHEMA = ("dimension string, bucket string, position int, cnt bigint, pct double, pct_label string, selection_key string, "
                  "selection string")


def popular_profile(spark: SparkSession, path: str, dma_codes: Sequence, zip_codes: Sequence = ()) -> DataFrame:
    """The precomputed profile of one selection; no rows if it isn't among the popular ones.

    Only the selection's own folder is read.
    """
    dmas, zips = (F.lit(sorted(set(map(str, codes)))).cast("array<string>") for codes in (dma_codes, zip_codes))
    stored = spark.read.schema(POPULAR_SCHEMA).parquet(path)
    return stored.where(F.col("selection") == selection_id(dmas, zips)).select(*P.PROFILE_COLUMNS)


def request_daily_activity(requests: DataFrame) -> DataFrame:
    """Per UTC day of request: requests, analysts, markets asked for, without a market, late arrivals."""
    # The UTC calendar day, whatever the session's time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / F.lit(86_400_000_000)).cast("int"))
    first = first_arrivals(requests).withColumn("day", utc_day)
    late = (F.unix_micros("received_at") - F.unix_micros("requested_at")) > F.lit(3600 * 1_000_000)
    per_day = first.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("user_ref").alias("users"),
        F.count(F.when(~has_market(), F.lit(1))).alias("no_market"),
        F.count(F.when(late, F.lit(1))).alias("late"))
    markets = (first.select("day", F.explode("dma_codes").alias("code")).where(F.col("code").isNotNull())
               .groupBy("day").agg(F.count_distinct("code").alias("markets")))
    out = per_day.join(markets, "day", "left")
    return out.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                               for c in ("requests", "users", "markets", "no_market", "late")])


def approx_popular_markets(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Market codes in at least ``min_share`` of distinct requests, with their counts.

    The counts here are exact -- a per-code count with map-side partial
    aggregation is already a single pass with a few hundred groups -- so they
    meet any error bound an approximate count would have to.
    """
    first = first_arrivals(requests.select("request_id", "received_at", "dma_codes"))
    n = first.select(F.count(F.lit(1))).scalar()
    counts = (first.select(F.explode(F.array_distinct("dma_codes")).alias("dma")).where(F.col("dma").isNotNull())
              .groupBy("dma").agg(F.count(F.lit(1)).alias("requests_approx")))
    return counts.where(F.col("requests_approx") >= n * F.lit(min_share)).select(
        "dma", F.col("requests_approx").cast("long"))


TTL_MICROS = CACHE_TTL_SECONDS * 1_000_000


def _next_miss_links(reqs: DataFrame) -> DataFrame:
    """``cache_key, request_id, t, nxt``: ``nxt`` is the first request of the same
    key at or after ``t + TTL`` (in (time, id) order) -- the next miss if this
    request fills the cache.

    Time is cut into TTL-long buckets per key.  A probe at ``t + TTL`` always
    falls in the next bucket, so each lookup is an as-of search inside one
    (key, bucket) window, done with a running ``last`` over rows sorted
    newest first.  When that bucket holds no later request, the answer is the
    first request of the next non-empty bucket.
    """
    cands = reqs.select("cache_key", "bucket", F.col("t").alias("time"), F.lit(1).alias("kind"),
                        F.col("request_id").alias("order_id"), F.col("request_id").alias("cand"),
                        F.lit(None).cast("long").alias("probe"))
    probes = reqs.select("cache_key", (F.col("bucket") + 1).alias("bucket"), (F.col("t") + TTL_MICROS).alias("time"),
                         F.lit(0).alias("kind"), F.lit(None).cast("long").alias("order_id"),
                         F.lit(None).cast("long").alias("cand"), F.col("request_id").alias("probe"))
    w = (Window.partitionBy("cache_key", "bucket").orderBy(F.desc("time"), F.desc("kind"), F.desc("order_id"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (cands.unionByName(probes).withColumn("hit_cand", F.last("cand", ignorenulls=True).over(w))
             .where(F.col("probe").isNotNull()).select(F.col("probe").alias("request_id"), "hit_cand"))
    # First request of every non-empty bucket, and of the next non-empty bucket after it.
    firsts = reqs.groupBy("cache_key", "bucket").agg(
        F.min_by("request_id", F.struct("t", "request_id")).alias("first_id"))
    wb = Window.partitionBy("cache_key").orderBy("bucket")
    firsts = firsts.withColumn("next_first", F.lead("first_id").over(wb))
    own = firsts.select("cache_key", "bucket", F.col("next_first").alias("after_own"))
    nxt_b = firsts.select("cache_key", (F.col("bucket") - 1).alias("bucket"),
                          F.lit(True).alias("next_exists"), F.col("next_first").alias("after_next"))
    links = (reqs.join(found, "request_id", "left").join(own, ["cache_key", "bucket"], "left")
             .join(nxt_b, ["cache_key", "bucket"], "left"))
    fallback = F.when(F.col("next_exists"), F.col("after_next")).otherwise(F.col("after_own"))
    return links.select("cache_key", "request_id", "t", "bucket",
                        F.coalesce(F.col("hit_cand"), fallback).alias("nxt"))


def request_cache_replay(requests: DataFrame) -> DataFrame:
    """Replay the log against the shared 600-second profile cache.

    The cache key is the two lists exactly as given.  The first request of a
    key misses; after a miss at ``t`` the next miss is the first request at
    or after ``t + 600 s``.  Misses are therefore the chain of "next miss"
    links from each key's first request, which is found by pointer doubling
    (each round doubles the links' reach, so a key with m misses needs about
    log2(m) rounds of joins over request ids); every other step works inside
    one key and one 600-second bucket.  No step holds a whole key in one
    task, however busy the key.  Each round's tables are checkpointed to the
    shared checkpoint folder to keep lineage short.
    """
    from marketlens.session import shared_dir

    spark = requests.sparkSession
    shared_dir(spark)
    acc = accepted_requests(requests).select(
        "request_id", "requested_at",
        F.to_json(F.struct("dma_codes", F.coalesce("zip_codes", F.array().cast("array<string>")))).alias("cache_key"))
    reqs = acc.withColumn("t", F.unix_micros("requested_at")).withColumn(
        "bucket", F.floor(F.col("t") / F.lit(TTL_MICROS)))
    links = _next_miss_links(reqs).checkpoint()
    roots = links.groupBy("cache_key").agg(F.min_by("request_id", F.struct("t", "request_id")).alias("request_id"))
    misses = roots.checkpoint()
    frontier = misses
    jump = links.select("request_id", F.col("nxt").alias("j")).checkpoint()
    while True:
        reached = frontier.join(jump, "request_id").where(F.col("j").isNotNull()).select(F.col("j").alias("request_id"))
        reached = reached.join(misses.select("request_id"), "request_id", "left_anti").checkpoint()
        if reached.isEmpty():
            break
        misses = misses.select("request_id").unionByName(reached).checkpoint()
        frontier = misses
        j2 = jump.alias("a").join(jump.alias("b"), F.col("a.j") == F.col("b.request_id"), "left").select(
            F.col("a.request_id").alias("request_id"), F.col("b.j").alias("j"))
        jump = j2.checkpoint()
    fills = links.join(misses.select("request_id"), "request_id").select("cache_key", "bucket", "t", "request_id")
    # The miss serving a request lies in its bucket or the one before: copy each miss into both.
    fill_rows = fills.select("cache_key", "bucket", "t", "request_id", F.lit(0).alias("kind"),
                             F.col("t").alias("fill_t")).unionByName(
        fills.select("cache_key", (F.col("bucket") + 1).alias("bucket"), "t", "request_id", F.lit(0).alias("kind"),
                     F.col("t").alias("fill_t")))
    req_rows = links.select("cache_key", "bucket", "t", "request_id", F.lit(1).alias("kind"),
                            F.lit(None).cast("long").alias("fill_t"))
    w = (Window.partitionBy("cache_key", "bucket").orderBy("t", "request_id", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    served = (fill_rows.unionByName(req_rows).withColumn("served_t", F.last("fill_t", ignorenulls=True).over(w))
              .where(F.col("kind") == 1))
    out = served.join(misses.select("request_id", F.lit(True).alias("miss")), "request_id", "left")
    return out.select("request_id", F.col("miss").isNull().alias("hit"),
                      F.timestamp_micros("served_t").alias("filled_at"))


# Reference SQL.

_ACCEPTED = f"SELECT * FROM ({FIRST_ARRIVALS_SQL}) f WHERE dma_codes IS NOT NULL AND len(dma_codes) > 0"

ANSWER_REQUESTS_SQL = f"""
WITH acc AS ({_ACCEPTED}),
rows AS (
  SELECT a.request_id, p.exact_age, p.est_income_amt_thousands
  FROM acc a JOIN households h ON list_contains(a.dma_codes, h.dma)
        AND (len(a.zip_codes) = 0 OR list_contains(a.zip_codes, h.zipcode))
  JOIN person_attributes p ON p.recd_luid = h.luid AND p.reliability_code BETWEEN 1 AND 4)
SELECT a.request_id, CAST(COUNT(r.request_id) AS BIGINT) AS total_persons,
       CAST(trunc(median(r.exact_age)) AS INTEGER) AS median_age,
       CAST(trunc(median(r.est_income_amt_thousands)) AS INTEGER) AS median_income
FROM acc a LEFT JOIN rows r ON r.request_id = a.request_id GROUP BY a.request_id
"""

POPULAR_SELECTIONS_SQL = f"""
WITH acc AS (SELECT request_id, user_ref, list_sort(list_distinct(dma_codes)) AS d,
                    list_sort(list_distinct(zip_codes)) AS z FROM ({_ACCEPTED}) a),
g AS (SELECT array_to_string(d, ',') || '|' || array_to_string(z, ',') AS selection_key, d AS dma_codes,
             z AS zip_codes, COUNT(*) AS requests, COUNT(DISTINCT user_ref) AS users FROM acc GROUP BY d, z)
SELECT selection_key, dma_codes, zip_codes, CAST(requests AS BIGINT) AS requests, CAST(users AS BIGINT) AS users,
       CAST(row_number() OVER (ORDER BY requests DESC, selection_key) AS INTEGER) AS rank
FROM g ORDER BY requests DESC, selection_key LIMIT 20
"""

REQUEST_DAILY_ACTIVITY_SQL = f"""
WITH f AS ({FIRST_ARRIVALS_SQL}),
d AS (SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, * FROM f),
m AS (SELECT day, COUNT(DISTINCT code) AS markets FROM (SELECT day, unnest(dma_codes) AS code FROM d)
      WHERE code IS NOT NULL GROUP BY day)
SELECT d.day, CAST(COUNT(*) AS BIGINT) AS requests, CAST(COUNT(DISTINCT user_ref) AS BIGINT) AS users,
       CAST(COALESCE(ANY_VALUE(m.markets), 0) AS BIGINT) AS markets,
       CAST(COUNT(*) FILTER (WHERE dma_codes IS NULL OR len(dma_codes) = 0) AS BIGINT) AS no_market,
       CAST(COUNT(*) FILTER (WHERE received_at - requested_at > INTERVAL 1 HOUR) AS BIGINT) AS late
FROM d LEFT JOIN m ON m.day = d.day GROUP BY d.day
"""

APPROX_POPULAR_MARKETS_SQL = f"""
WITH f AS ({FIRST_ARRIVALS_SQL}),
c AS (SELECT dma, COUNT(*) AS n FROM (SELECT unnest(list_distinct(dma_codes)) AS dma FROM f) WHERE dma IS NOT NULL
      GROUP BY dma)
SELECT dma, CAST(n AS BIGINT) AS requests_approx FROM c WHERE n >= (SELECT COUNT(*) FROM f) * 0.01
"""

REQUEST_VOLUME_WINDOWS_SQL = f"""
WITH f AS ({FIRST_ARRIVALS_SQL})
SELECT time_bucket(INTERVAL 1 HOUR, requested_at) AS window_start, dma, CAST(COUNT(DISTINCT request_id) AS BIGINT) AS requests
FROM (SELECT request_id, requested_at, unnest(list_distinct(dma_codes)) AS dma FROM f) WHERE dma IS NOT NULL
GROUP BY 1, 2
"""

REQUEST_CACHE_REPLAY_SQL = f"""
WITH RECURSIVE acc AS (
  SELECT request_id, requested_at, dma_codes AS d, COALESCE(zip_codes, []) AS z FROM ({_ACCEPTED}) a),
r AS (SELECT *, row_number() OVER (PARTITION BY d, z ORDER BY requested_at, request_id) AS rn FROM acc),
misses(d, z, request_id, requested_at) AS (
  SELECT d, z, request_id, requested_at FROM r WHERE rn = 1
  UNION ALL
  SELECT m.d, m.z, n.request_id, n.requested_at FROM misses m,
    LATERAL (SELECT request_id, requested_at FROM r WHERE r.d = m.d AND r.z = m.z
             AND r.requested_at >= m.requested_at + INTERVAL 600 SECOND
             ORDER BY requested_at, request_id LIMIT 1) n)
SELECT r.request_id, m.request_id IS NULL AS hit,
  (SELECT max(x.requested_at) FROM misses x WHERE x.d = r.d AND x.z = r.z
     AND (x.requested_at < r.requested_at OR (x.requested_at = r.requested_at AND x.request_id <= r.request_id)))
    AS filled_at
FROM r LEFT JOIN misses m ON m.request_id = r.request_id
"""

PRECOMPUTE_POPULAR_PROFILES_SQL = grouped_profile_sql(f"""
SELECT s.selection_key, p.exact_age, p.gender, p.ethnic_group, p.est_income_amt_thousands, p.education_level
FROM ({POPULAR_SELECTIONS_SQL}) s
JOIN households h ON list_contains(s.dma_codes, h.dma) AND (len(s.zip_codes) = 0 OR list_contains(s.zip_codes, h.zipcode))
JOIN person_attributes p ON p.recd_luid = h.luid AND p.reliability_code BETWEEN 1 AND 4
""", "selection_key")
