"""Reports without a fixed answer: income imputation and market segments."""

from pyspark.sql import functions as F

from marketlens.plans import imputation, markets
from marketlens.plans.cohort import reliable_join_rows


def test_imputation_recovers_a_known_pattern_on_held_out_rows(spark):
    # Made-up persons whose income follows education and market, with noise.
    import random
    rnd = random.Random(5)
    levels = ["High School Diploma", "Some College", "Completed College", "Graduate Degree"]
    rows = []
    for i in range(4000):
        dma = rnd.choice(["501", "502"])
        edu = rnd.choice(levels)
        base = 30 + 25 * levels.index(edu) + (40 if dma == "502" else 0)
        rows.append((i, dma, f"0000{i % 7}", rnd.randint(18, 80), "Female", "A", base + rnd.randint(-10, 10), edu))
    df = spark.createDataFrame(rows, "_id long, dma string, zipcode string, exact_age int, gender string, "
                                     "ethnic_group string, est_income_amt_thousands int, education_level string")
    held = df.where(F.pmod(F.col("_id"), F.lit(5)) == 0)
    blind = held.withColumn("est_income_amt_thousands", F.lit(None).cast("int"))
    train = df.join(held.select("_id"), "_id", "left_anti")
    est = imputation.impute_income(train.unionByName(blind))
    pairs = est.join(held.select("_id", F.col("est_income_amt_thousands").alias("truth")), "_id").toPandas()
    assert len(pairs) == held.count()
    overall = float(train.approxQuantile("est_income_amt_thousands", [0.5], 0)[0])
    mae_model = (pairs["truth"] - pairs["imputed_income"]).abs().mean()
    mae_const = (pairs["truth"] - overall).abs().mean()
    assert mae_model < 0.5 * mae_const


def test_imputation_gives_every_missing_income_one_estimate(tables):
    rows = reliable_join_rows(tables.households, tables.persons)
    est = imputation.impute_income(rows)
    assert est.count() == rows.where(F.col("est_income_amt_thousands").isNull()).count()
    assert est.where(F.col("imputed_income").isNull()).count() == 0
    assert {r.level for r in est.select("level").distinct().collect()} <= {n for n, _ in imputation.LEVELS}


def test_segments_cover_every_market(small):
    seg = markets.market_segments(small.households, small.persons, k=3)
    n_markets = reliable_join_rows(small.households, small.persons).select("dma").distinct().count()
    assert seg.count() == n_markets
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2}


def test_estimates_name_their_household(small):
    est = imputation.income_imputation(small.households, small.persons)
    assert est.count() > 0
    assert est.join(small.households, ["luid", "dma"], "left_anti").count() == 0
