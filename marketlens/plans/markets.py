"""Every market at once.

These reports read the reliable join rows of all markets and aggregate them
to value counts per market (and postal code), the same table the stored
rollup holds.  Aggregation is partial map-side, so a market holding a large
share of persons costs one partial row per value per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.bands import AGE_BANDS, INCOME_BANDS
from marketlens.functions.columns import code_text
from marketlens.operators import profile as P
from marketlens.operators.joins import broadcast_if_small
from marketlens.plans.cohort import reliable_join_rows
from marketlens.selections import (
    AGE_LABELS_SQL,
    AGE_POSITION_SQL,
    EDUCATION_LEVELS_SQL,
    INCOME_LABELS_SQL,
    INCOME_POSITION_SQL,
    ONE_MARKET,
    RELIABLE_ROWS_SQL,
    label_sql,
    pct_sql,
    trunc_int_sql,
)


def market_value_counts(households: DataFrame | None, persons: DataFrame | None, keys=("dma",),
                        rollup: DataFrame | None = None, attributes=P.PROFILE_ATTRIBUTES) -> DataFrame:
    """``keys..., attribute, value, cnt`` over reliable join rows of every market.

    Only ``attributes`` are read from the person file and counted.

    With a stored ``rollup`` (see :mod:`marketlens.plans.rollup`) the counts
    are summed from it instead of joining the base tables: ``keys`` must
    then be ``dma`` and optionally ``zipcode``, the rollup's own grain.
    """
    if rollup is not None:
        wanted = rollup.where(F.col("attribute").isin(*attributes))
        return wanted.groupBy(*keys, "attribute", "value").agg(F.sum("cnt").alias("cnt"))
    return P.value_counts(reliable_join_rows(households, persons), keys, attributes)


def market_summaries(households, persons, rollup: DataFrame | None = None) -> DataFrame:
    """Head count and exact medians per market (as stored text)."""
    return P.summary(market_value_counts(households, persons, rollup=rollup, attributes=(P.AGE, P.INCOME)), keys=("dma",))


def zip_summaries(households, persons, rollup: DataFrame | None = None) -> DataFrame:
    """Head count and exact medians per (market, postal code); null postal code is its own group."""
    vc = market_value_counts(households, persons, keys=("dma", "zipcode"), rollup=rollup, attributes=(P.AGE, P.INCOME))
    return P.summary(vc, keys=("dma", "zipcode"))


def market_distributions(households, persons, rollup: DataFrame | None = None) -> DataFrame:
    """The five dashboard distributions of every market."""
    return P.full_profile(market_value_counts(households, persons, rollup=rollup), keys=("dma",))


def market_coverage(households, persons, rollup: DataFrame | None = None) -> DataFrame:
    """Known age, income and education of every market."""
    known = (P.AGE, P.INCOME, P.EDUCATION)
    return P.coverage(market_value_counts(households, persons, rollup=rollup, attributes=known), keys=("dma",))


def market_income_ranking(households, persons, lookup) -> DataFrame:
    """Named markets ranked by exact median income of their reliable persons."""
    s = market_summaries(households, persons).where(F.col("median_income").isNotNull())
    lk = broadcast_if_small(lookup.select("dma_code", "dma_name").distinct())
    out = s.join(lk, s.dma == code_text(lk.dma_code), "inner")
    w = Window.orderBy(F.desc("median_income"), "dma_code", "dma_name")
    # One row per named market: a few hundred rows, so a global ordering window is fine.
    return out.select("dma_code", "dma_name", "total_persons", "median_income",
                      F.row_number().over(w).cast("int").alias("rank"))


def band_shares(households, persons) -> DataFrame:
    """``dma, dimension, bucket, cnt, share``: open-ended age and income band shares per market."""
    vc = P.shared(market_value_counts(households, persons, attributes=(P.AGE, P.INCOME)))
    age = P.band_distribution(vc, P.AGE, AGE_BANDS, keys=("dma",)).withColumn("dimension", F.lit("age"))
    inc = P.band_distribution(vc, P.INCOME, INCOME_BANDS, keys=("dma",)).withColumn("dimension", F.lit("income"))
    both = age.unionByName(inc)
    total = F.sum("cnt").over(Window.partitionBy("dma", "dimension"))
    return both.select("dma", "dimension", "bucket", "position", "cnt",
                       (F.col("cnt").cast("double") / total.cast("double")).alias("share"))


def market_index_vs_all(households, persons) -> DataFrame:
    """Each market's band share against all markets together, as an index (100 = same share)."""
    shares = band_shares(households, persons)
    overall = shares.groupBy("dimension", "bucket").agg(F.sum("cnt").alias("all_cnt"))
    overall = overall.withColumn("all_share", F.col("all_cnt") / F.sum("all_cnt").over(Window.partitionBy("dimension")))
    out = shares.join(overall, ["dimension", "bucket"])
    return out.select("dma", "dimension", "bucket", F.col("cnt").cast("long"), "share", "all_share",
                      (F.col("share") / F.col("all_share") * 100.0).alias("index"))


def similar_markets(households, persons, dma: str, k: int = 10) -> DataFrame:
    """The ``k`` markets whose age-band mix is closest (L1 distance) to ``dma``'s."""
    vc = market_value_counts(households, persons, attributes=(P.AGE,))
    age = P.band_distribution(vc, P.AGE, AGE_BANDS, keys=("dma",))
    age = age.select("dma", "position", (F.col("cnt").cast("double") / F.sum("cnt").over(
        Window.partitionBy("dma")).cast("double")).alias("share"))
    vec = age.groupBy("dma").agg(F.map_from_entries(F.collect_list(F.struct("position", "share"))).alias("v"))
    # The chosen market's eight shares, as a scalar subquery (one row, one map).
    target = vec.where(F.col("dma") == str(dma)).select("v").scalar()
    others = vec.where((F.col("dma") != str(dma)) & target.isNotNull()).withColumn("tv", target)
    dist = F.aggregate(
        F.sequence(F.lit(1), F.lit(len(AGE_BANDS.labels))), F.lit(0.0),
        lambda acc, i: acc + F.abs(F.coalesce(F.element_at("v", i), F.lit(0.0))
                                   - F.coalesce(F.element_at("tv", i), F.lit(0.0))))
    scored = others.select("dma", dist.alias("distance"))
    # One row per market (a few hundred), so a global ordering window is fine.
    w = Window.orderBy("distance", "dma")
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def market_segments(households, persons, k: int = 5, seed: int = 7) -> DataFrame:
    """Group markets into ``k`` segments of similar demographic mix (k-means).

    Features per market: shares of the eight age bands, the eight income
    bands and the five listed education levels.  Returns
    ``dma, segment, total_persons, distance`` (distance to its segment centre).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    vc = P.shared(market_value_counts(households, persons))
    parts = [
        P.band_distribution(vc, P.AGE, AGE_BANDS, keys=("dma",)).select("dma", "position", "pct"),
        P.band_distribution(vc, P.INCOME, INCOME_BANDS, keys=("dma",)).select(
            "dma", (F.col("position") + 8).alias("position"), "pct"),
        P.level_distribution(vc, keys=("dma",)).select("dma", (F.col("position") + 16).alias("position"), "pct"),
    ]
    long = parts[0].unionByName(parts[1]).unionByName(parts[2])
    n_features = 21
    feats = long.groupBy("dma").agg(F.map_from_entries(F.collect_list(F.struct("position", "pct"))).alias("m"))
    feats = feats.select("dma", F.transform(F.sequence(F.lit(1), F.lit(n_features)),
                                            lambda i: F.coalesce(F.element_at("m", i), F.lit(0.0)) / 100.0).alias("f"))
    feats = feats.withColumn("features", array_to_vector("f"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(feats)
    centers = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    scored = model.transform(feats)
    arr = vector_to_array("features")
    dist = F.sqrt(F.aggregate(F.sequence(F.lit(0), F.lit(n_features - 1)), F.lit(0.0),
                              lambda acc, i: acc + F.pow(F.element_at(arr, i + 1)
                                                         - F.element_at(F.element_at(centers, F.col("segment") + 1),
                                                                        i + 1), 2)))
    totals = P.summary(vc, keys=("dma",)).select("dma", "total_persons")
    return scored.select("dma", F.col("segment").cast("int"), dist.alias("distance")).join(totals, "dma").select(
        "dma", "segment", "total_persons", "distance")


# Reference SQL (see marketlens.selections for the example market).

_R = RELIABLE_ROWS_SQL
_AGE_POS = AGE_POSITION_SQL.format(c="exact_age")
_INC_POS = INCOME_POSITION_SQL.format(c="est_income_amt_thousands")

MARKET_SUMMARIES_SQL = f"""
SELECT dma, CAST(COUNT(*) AS BIGINT) AS total_persons, {trunc_int_sql('median(exact_age)')} AS median_age,
       {trunc_int_sql('median(est_income_amt_thousands)')} AS median_income
FROM ({_R}) r GROUP BY dma
"""

ZIP_SUMMARIES_SQL = f"""
SELECT dma, zipcode, CAST(COUNT(*) AS BIGINT) AS total_persons, {trunc_int_sql('median(exact_age)')} AS median_age,
       {trunc_int_sql('median(est_income_amt_thousands)')} AS median_income
FROM ({_R}) r GROUP BY dma, zipcode
"""

MARKET_COVERAGE_SQL = f"""
WITH t AS (SELECT dma, COUNT(*) AS n, COUNT(exact_age) AS age, COUNT(est_income_amt_thousands) AS income,
                  COUNT(education_level) AS education FROM ({_R}) r GROUP BY dma),
u AS (SELECT dma, 'age' AS attribute, age AS non_null, n FROM t UNION ALL SELECT dma, 'income', income, n FROM t
      UNION ALL SELECT dma, 'education', education, n FROM t)
SELECT dma, attribute, CAST(non_null AS BIGINT) AS non_null, CAST(n AS BIGINT) AS total_persons,
       {pct_sql('non_null', 'n')} AS pct, {label_sql(pct_sql('non_null', 'n'))} AS pct_label FROM u
"""

def grouped_profile_sql(rows: str, key: str) -> str:
    """The five-dimension profile of every ``key`` group of a row query (``key`` plus the attributes)."""
    return f"""
WITH r AS ({rows}),
b AS (
  SELECT {key}, 'age' AS dimension, {AGE_LABELS_SQL}[{_AGE_POS}] AS bucket, {_AGE_POS} AS position FROM r
    WHERE exact_age IS NOT NULL
  UNION ALL SELECT {key}, 'income', {INCOME_LABELS_SQL}[{_INC_POS}], {_INC_POS} FROM r
    WHERE est_income_amt_thousands IS NOT NULL
  UNION ALL SELECT {key}, 'gender', gender, NULL FROM r WHERE gender IS NOT NULL AND gender <> 'Unknown'
  UNION ALL SELECT {key}, 'ethnicity', ethnic_group, NULL FROM r
    WHERE ethnic_group IS NOT NULL AND ethnic_group <> 'Uncoded'
  UNION ALL SELECT {key}, 'education', education_level, list_position({EDUCATION_LEVELS_SQL}, education_level) FROM r
    WHERE list_contains({EDUCATION_LEVELS_SQL}, education_level)),
g AS (SELECT {key}, dimension, bucket, MIN(position) AS position, COUNT(*) AS cnt FROM b GROUP BY 1, 2, 3),
k AS (SELECT {key}, dimension, bucket,
             COALESCE(position, row_number() OVER (PARTITION BY {key}, dimension ORDER BY cnt DESC, bucket)) AS position,
             cnt FROM g),
f AS (SELECT * FROM k WHERE dimension <> 'ethnicity' OR position <= 10)
SELECT {key}, dimension, bucket, CAST(position AS INTEGER) AS position, CAST(cnt AS BIGINT) AS cnt,
       {pct_sql('cnt', f'SUM(cnt) OVER (PARTITION BY {key}, dimension)')} AS pct,
       {label_sql(pct_sql('cnt', f'SUM(cnt) OVER (PARTITION BY {key}, dimension)'))} AS pct_label
FROM f
"""


MARKET_DISTRIBUTIONS_SQL = grouped_profile_sql(_R, "dma")

MARKET_INCOME_RANKING_SQL = f"""
WITH s AS (SELECT dma, COUNT(*) AS n, {trunc_int_sql('median(est_income_amt_thousands)')} AS m FROM ({_R}) r
           GROUP BY dma),
d AS (SELECT DISTINCT dma_code, dma_name FROM dma_lookup)
SELECT d.dma_code, d.dma_name, CAST(s.n AS BIGINT) AS total_persons, s.m AS median_income,
       CAST(row_number() OVER (ORDER BY s.m DESC, d.dma_code, d.dma_name NULLS FIRST) AS INTEGER) AS rank
FROM s JOIN d ON s.dma = CAST(d.dma_code AS VARCHAR) WHERE s.m IS NOT NULL
"""

MARKET_INDEX_VS_ALL_SQL = f"""
WITH r AS ({_R}),
b AS (SELECT dma, 'age' AS dimension, {AGE_LABELS_SQL}[{_AGE_POS}] AS bucket FROM r WHERE exact_age IS NOT NULL
      UNION ALL SELECT dma, 'income', {INCOME_LABELS_SQL}[{_INC_POS}] FROM r WHERE est_income_amt_thousands IS NOT NULL),
g AS (SELECT dma, dimension, bucket, COUNT(*) AS cnt FROM b GROUP BY 1, 2, 3),
s AS (SELECT *, CAST(cnt AS DOUBLE) / CAST(SUM(cnt) OVER (PARTITION BY dma, dimension) AS DOUBLE) AS share FROM g),
a AS (SELECT dimension, bucket, SUM(cnt) AS all_cnt FROM g GROUP BY 1, 2),
aa AS (SELECT *, CAST(all_cnt AS DOUBLE) / CAST(SUM(all_cnt) OVER (PARTITION BY dimension) AS DOUBLE) AS all_share FROM a)
SELECT s.dma, s.dimension, s.bucket, CAST(s.cnt AS BIGINT) AS cnt, s.share, aa.all_share,
       s.share / aa.all_share * 100.0 AS "index"
FROM s JOIN aa ON aa.dimension = s.dimension AND aa.bucket = s.bucket
"""

SIMILAR_MARKETS_SQL = f"""
WITH r AS ({_R}),
g AS (SELECT dma, {_AGE_POS} AS position, COUNT(*) AS cnt FROM r WHERE exact_age IS NOT NULL GROUP BY 1, 2),
s AS (SELECT dma, position, CAST(cnt AS DOUBLE) / CAST(SUM(cnt) OVER (PARTITION BY dma) AS DOUBLE) AS share FROM g),
grid AS (SELECT d.dma, p.position FROM (SELECT DISTINCT dma FROM s) d, (SELECT unnest(range(1, 9)) AS position) p),
v AS (SELECT grid.dma, grid.position, COALESCE(s.share, 0.0) AS share FROM grid
      LEFT JOIN s ON s.dma = grid.dma AND s.position = grid.position),
t AS (SELECT position, share FROM v WHERE dma = '{ONE_MARKET}'),
dist AS (SELECT v.dma, SUM(abs(v.share - t.share)) AS distance FROM v JOIN t ON t.position = v.position
         WHERE v.dma <> '{ONE_MARKET}' GROUP BY v.dma)
SELECT dma, distance, rank FROM (
  SELECT dma, distance, CAST(row_number() OVER (ORDER BY distance, dma) AS INTEGER) AS rank FROM dist) WHERE rank <= 10
"""
