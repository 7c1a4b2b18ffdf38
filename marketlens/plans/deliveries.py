"""Reports over the deliveries of household and person files.

Every delivery is complete and replaces the one before, so each
``delivered_on`` is a table version of its own: households and persons are
only ever matched within one delivery.  There are few deliveries (one row of
their dates is all that leaves the executors), however large each is.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.bands import AGE_BANDS, INCOME_BANDS
from marketlens.functions.columns import percent, reliable
from marketlens.operators import profile as P
from marketlens.operators.joins import tasks_for
from marketlens.plans.cohort import join_persons, reliable_persons
from marketlens.plans.loading import DMA_PATTERN, ZIP_PATTERN, accepted_requests
from marketlens.plans.requests import answers_from_cells
from marketlens.selections import AGE_POSITION_SQL, INCOME_POSITION_SQL
from marketlens.sources import published


def delivery_dates(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(F.col("delivered_on").isNotNull()).select("delivered_on").distinct()


def common_dates(households: DataFrame, persons: DataFrame) -> list[datetime.date]:
    """Dates of deliveries that are found in both tables, ascending."""
    both = delivery_dates(households).join(delivery_dates(persons), "delivered_on", "left_semi")
    return sorted(row.delivered_on for row in both.collect())


def _date_list(dates: DataFrame) -> Column:
    """All dates as one sorted array, computed once as a scalar subquery."""
    return dates.select(F.sort_array(F.collect_set("delivered_on"))).scalar()


def market_growth(households: DataFrame) -> DataFrame:
    """Households per market and delivery, with the change since the delivery before.

    Every market has a row for every delivery, with 0 households where it has
    none that day.  ``change`` is null for the first delivery, ``change_pct``
    also where there were no households before.  Markets are codes as stored.
    """
    placed = households.where(F.col("dma").isNotNull() & F.col("delivered_on").isNotNull())
    counts = placed.groupBy("dma", "delivered_on").agg(F.count_distinct("luid").alias("households"))
    # One entry per delivery, so a market's map stays small.
    markets = counts.groupBy("dma").agg(F.map_from_entries(F.collect_list(F.struct("delivered_on", "households"))).alias("on"))

    def listed(date: Column) -> Column:
        return F.coalesce(F.try_element_at("on", date), F.lit(0))

    dense = markets.withColumn("dates", _date_list(delivery_dates(households))).select(
        "dma", "on", "dates", F.posexplode("dates").alias("at", "delivered_on"))
    before = F.when(F.col("at") > 0, listed(F.get("dates", F.col("at") - 1)))
    return dense.select("delivered_on", "dma", listed(F.col("delivered_on")).alias("households"), before.alias("before")).select(
        "delivered_on", "dma", "households", (F.col("households") - F.col("before")).alias("change"),
        percent(F.col("households") - F.col("before"), F.nullif("before", F.lit(0))).alias("change_pct"))


UNCLEAR, ABSENT = "unclear", "absent"


def market_moves(households: DataFrame) -> DataFrame:
    """How many households went from where to where between each delivery and the one before.

    A household's place is its market if its rows in the delivery name exactly
    one well-formed code, else ``unclear``; ``absent`` if the delivery doesn't
    list it.  The households of a delivery add up to all that it or the one
    before lists.
    """
    code = F.when(F.col("dma").rlike(DMA_PATTERN), F.col("dma"))
    places = (households.where(F.col("luid").isNotNull() & F.col("delivered_on").isNotNull())
              .groupBy("luid", "delivered_on").agg(F.min(code).alias("low"), F.max(code).alias("high"))
              .select("luid", "delivered_on", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(UNCLEAR).alias("place")))
    dates = _date_list(delivery_dates(households))
    by_household = Window.partitionBy("luid").orderBy("at")
    timed = places.withColumn("dates", dates).withColumn("at", F.array_position("dates", F.col("delivered_on")).cast("int"))
    seen = timed.select("dates", "at", "place", F.lag("at").over(by_household).alias("at_before"),
                        F.lag("place").over(by_household).alias("place_before"), F.lead("at").over(by_household).alias("at_next"))
    listed_before = F.coalesce(F.col("at_before") == F.col("at") - 1, F.lit(False))
    arrival = F.when(F.col("at") > 1, F.struct(
        F.col("at").alias("at"), F.when(listed_before, F.col("place_before")).otherwise(ABSENT).alias("from_place"),
        F.col("place").alias("to_place")))
    goes = (F.col("at") < F.size("dates")) & ~F.coalesce(F.col("at_next") == F.col("at") + 1, F.lit(False))
    departure = F.when(goes, F.struct(
        (F.col("at") + 1).alias("at"), F.col("place").alias("from_place"), F.lit(ABSENT).alias("to_place")))
    moves = seen.select("dates", F.inline(F.array_compact(F.array(arrival, departure))))
    return moves.groupBy(F.get("dates", F.col("at") - 1).alias("delivered_on"), "from_place", "to_place").agg(
        F.count(F.lit(1)).alias("households"))


def _rejected() -> Column:
    def bad(column, pattern):
        return F.col(column).isNotNull() & ~F.col(column).rlike(pattern)
    return bad("dma", DMA_PATTERN) | bad("zipcode", ZIP_PATTERN)


def delivery_load_report(households: DataFrame, persons: DataFrame) -> DataFrame:
    """What each delivery brought, and how its two files fit together.

    Both files are first counted per household id, so a placeholder id shared
    by many persons is one row of the join, and all figures come from one pass
    over each file.  ``rollup_persons`` is what the rollup of the delivery's
    tables sums to for any one attribute.
    """
    one = F.lit(1)
    hh = households.groupBy("delivered_on", F.col("luid").alias("id")).agg(
        F.count(one).alias("household_rows"), F.count(F.when(_rejected(), one)).alias("rejected_rows"),
        F.count("dma").alias("with_market"))
    people = persons.groupBy("delivered_on", F.col("recd_luid").alias("id")).agg(
        F.count(one).alias("person_rows"), F.count(F.when(reliable(), one)).alias("reliable_rows"))
    both = hh.join(people, ["delivered_on", "id"], "full")
    known = F.col("id").isNotNull()

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name)

    return both.where(F.col("delivered_on").isNotNull()).groupBy("delivered_on").agg(
        total(F.col("household_rows"), "household_rows"), total(F.col("rejected_rows"), "rejected_rows"),
        F.count(F.when(known & F.col("household_rows").isNotNull(), one)).alias("households"),
        total(F.col("person_rows"), "person_rows"), total(F.col("reliable_rows"), "reliable_rows"),
        total(F.when(known & F.col("household_rows").isNull(), F.col("person_rows")), "orphan_rows"),
        total(F.col("with_market") * F.col("reliable_rows"), "rollup_persons"))


def in_delivery(code: str) -> Column:
    """A code together with its delivery, so that equal codes match within one delivery only; null stays null."""
    return F.concat(F.col("delivered_on").cast("string"), F.lit(" "), F.col(code))


def delivery_join_rows(households: DataFrame, persons: DataFrame) -> DataFrame:
    """Reliable person rows of households with a market, matched within each delivery.

    ``delivered_on, dma, zipcode`` and the five attributes.
    """
    hh = households.where(F.col("dma").isNotNull()).select(in_delivery("luid").alias("luid"), "delivered_on", "dma", "zipcode")
    people = reliable_persons(persons.withColumn("recd_luid", in_delivery("recd_luid")))
    return join_persons(hh.hint("shuffle_hash"), people, keep=("delivered_on", "dma", "zipcode"), all_households=hh,
                        tasks=tasks_for(households, persons))


def answer_requests_as_of(requests: DataFrame, households: DataFrame, persons: DataFrame) -> DataFrame:
    """Every accepted request, answered from the delivery that was current on its day (UTC).

    That is the latest one found in both files and not after the day.  Only
    deliveries asked for are read beyond their dates.  A market of one delivery
    is a market of its own, so requests are answered as they are from a single
    table.
    """
    dates = common_dates(households, persons)
    known = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / F.lit(86_400_000_000)).cast("int"))
    asked = accepted_requests(requests).withColumn("day", day)
    asked = asked.withColumn("delivered_on", F.array_max(F.filter(known, lambda d: d <= F.col("day"))))
    used = [r.delivered_on for r in asked.select("delivered_on").distinct().collect() if r.delivered_on]
    wanted = F.col("delivered_on").isin(used)
    rows = delivery_join_rows(households.where(wanted), persons.where(wanted))
    cells = rows.withColumns({"dma": in_delivery("dma"), "zipcode": in_delivery("zipcode")})
    tag = F.concat(F.col("delivered_on").cast("string"), F.lit(" "))
    keyed = asked.withColumns({c: F.transform(c, lambda code: F.concat(tag, code)) for c in ("dma_codes", "zip_codes")})
    answers = answers_from_cells(keyed, cells)
    return asked.select("request_id", "delivered_on").join(answers, "request_id")


def address_periods(households: DataFrame) -> DataFrame:
    """Every household's addresses as periods ``[valid_from, valid_to)`` of unbroken deliveries.

    ``valid_to`` is null while the latest delivery still lists the address.
    For any delivery day, the rows valid on it are that delivery's distinct rows.
    """
    known = households.where(F.col("delivered_on").isNotNull())
    runs = known.groupBy("luid", "dma", "zipcode").agg(F.collect_set("delivered_on").alias("on"))
    runs = runs.withColumn("dates", _date_list(delivery_dates(households)))
    at = F.sort_array(F.transform("on", lambda d: F.array_position("dates", d).cast("int")))
    runs = runs.withColumn("at", at)
    starts = F.filter("at", lambda i: ~F.array_contains("at", i - 1))
    ends = F.filter("at", lambda i: ~F.array_contains("at", i + 1))
    each = runs.select("luid", "dma", "zipcode", "dates", F.inline(F.arrays_zip(starts.alias("first"), ends.alias("last"))))
    return each.select("luid", "dma", "zipcode", F.get("dates", F.col("first") - 1).alias("valid_from"),
                       F.get("dates", F.col("last")).alias("valid_to"))


def take_in_delivery(periods: DataFrame, delivery: DataFrame, day: datetime.date) -> DataFrame:
    """``periods`` after one more delivery, later than all before it.

    Addresses that it no longer lists end on its day, and new ones begin.
    """
    listed = delivery.select("luid", "dma", "zipcode").distinct().withColumn("listed", F.lit(True))
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"d.{c}")) for c in ("luid", "dma", "zipcode")]
    open_now = periods.where("valid_to is null")
    both = open_now.alias("p").join(listed.alias("d"), same, "full")
    began = F.col("p.valid_from").isNotNull()
    merged = both.select(
        *[F.when(began, F.col(f"p.{c}")).otherwise(F.col(f"d.{c}")).alias(c) for c in ("luid", "dma", "zipcode")],
        F.coalesce("p.valid_from", F.lit(day)).alias("valid_from"),
        F.when(F.col("d.listed").isNull(), F.lit(day)).alias("valid_to"))
    return periods.where("valid_to is not null").unionByName(merged)


def keep_history(households: DataFrame, base: str) -> DataFrame:
    """The address history stored below ``base``, after taking in all deliveries later than those it knows.

    A first call makes the history of all deliveries at once; later ones take
    in one delivery after the other.  Without a new delivery nothing is written.
    """
    spark = households.sparkSession
    schema = "luid string, dma string, zipcode string, valid_from date, valid_to date"
    now = published.current(spark, base)
    days = sorted(row.delivered_on for row in delivery_dates(households).collect())

    def publish(periods: DataFrame, day: datetime.date | None) -> published.TableSet:
        return published.publish(spark, base, str(day), lambda folder: periods.write.parquet(f"{folder}/household_history.parquet"))

    def stored() -> DataFrame:
        return spark.read.schema(schema).parquet(f"{now.folder}/household_history.parquet")

    if now is None or now.made_from == str(None):
        now = publish(address_periods(households), days[-1] if days else None)
    for day in (d for d in days if str(d) > now.made_from):
        now = publish(take_in_delivery(stored(), households.where(F.col("delivered_on") == F.lit(day)), day), day)
    return stored()


# What each compared attribute is called and how its values are grouped.
COMPARED = {P.AGE: ("age", AGE_BANDS), P.INCOME: ("income", INCOME_BANDS), P.GENDER: ("gender", None),
            P.ETHNICITY: ("ethnicity", None), P.EDUCATION: ("education", None)}


def delivery_drift(households: DataFrame, persons: DataFrame) -> DataFrame:
    """How much each market's mix of persons differs from the delivery before, per attribute.

    ``drift`` is half the sum of the absolute differences between the shares
    of all values: 0 for the same mix, 1 for nothing in common, null if the
    market has no persons in one of the two deliveries.  Null counts as a value.
    """
    dates = common_dates(households, persons)
    known = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    wanted = F.col("delivered_on").isin(dates)
    rows = delivery_join_rows(households.where(wanted), persons.where(wanted))
    banded = rows.select("delivered_on", "dma", *[
        (bands.position(F.col(c)).cast("string") if bands else F.col(c)).alias(name) for c, (name, bands) in COMPARED.items()])
    counts = P.value_counts(banded, ("delivered_on", "dma"), [name for name, _ in COMPARED.values()])
    # Each count serves its own delivery as the present and the next one as the past.
    at = F.array_position(known, F.col("delivered_on")).cast("int")
    sides = counts.select("dma", "attribute", "value", F.inline(F.array(
        F.struct(at.alias("at"), F.lit(0).cast("long").alias("past"), F.col("cnt").alias("now")),
        F.struct((at + 1).alias("at"), F.col("cnt").alias("past"), F.lit(0).cast("long").alias("now")))))
    keys = ["at", "dma", "attribute"]
    values = sides.where((F.col("at") > 1) & (F.col("at") <= len(dates))).groupBy(*keys, "value").agg(
        F.sum("past").alias("past"), F.sum("now").alias("now"))
    market = Window.partitionBy(*keys)
    shares = values.withColumns({"persons_before": F.sum("past").over(market), "persons": F.sum("now").over(market)})
    apart = F.abs(F.try_divide("now", "persons") - F.try_divide("past", "persons_before"))
    return shares.groupBy(*keys, "persons_before", "persons").agg((F.sum(apart) / 2).alias("drift")).select(
        F.get(known, F.col("at") - 1).alias("delivered_on"), "dma", "attribute", "persons_before", "persons", "drift")


# Reference SQL.

MARKET_GROWTH_SQL = """
WITH d AS (SELECT delivered_on, lag(delivered_on) OVER (ORDER BY delivered_on) AS before
           FROM (SELECT DISTINCT delivered_on FROM household_deliveries)),
m AS (SELECT DISTINCT dma FROM household_deliveries WHERE dma IS NOT NULL),
c AS (SELECT delivered_on, dma, COUNT(DISTINCT luid) AS n FROM household_deliveries GROUP BY ALL),
g AS (SELECT d.delivered_on, d.before, m.dma, COALESCE(c.n, 0) AS n, COALESCE(b.n, 0) AS was
      FROM d CROSS JOIN m LEFT JOIN c ON c.delivered_on = d.delivered_on AND c.dma = m.dma
      LEFT JOIN c b ON b.delivered_on = d.before AND b.dma = m.dma)
SELECT delivered_on, dma, CAST(n AS BIGINT) AS households,
       CASE WHEN before IS NOT NULL THEN CAST(n - was AS BIGINT) END AS change,
       CASE WHEN before IS NOT NULL AND was > 0 THEN CAST(n - was AS DOUBLE) / was * 100 END AS change_pct
FROM g
"""

MARKET_MOVES_SQL = """
WITH d AS (SELECT delivered_on, lag(delivered_on) OVER (ORDER BY delivered_on) AS before
           FROM (SELECT DISTINCT delivered_on FROM household_deliveries)),
p AS (SELECT delivered_on, luid, CASE WHEN COUNT(DISTINCT dma) FILTER (WHERE regexp_full_match(dma, '[0-9]{3}')) = 1
             THEN MIN(dma) FILTER (WHERE regexp_full_match(dma, '[0-9]{3}')) ELSE 'unclear' END AS place
      FROM household_deliveries GROUP BY ALL),
u AS (SELECT DISTINCT d.delivered_on, d.before, p.luid FROM d JOIN p ON p.delivered_on IN (d.delivered_on, d.before)
      WHERE d.before IS NOT NULL)
SELECT u.delivered_on, COALESCE(a.place, 'absent') AS from_place, COALESCE(b.place, 'absent') AS to_place,
       CAST(COUNT(*) AS BIGINT) AS households
FROM u LEFT JOIN p a ON a.delivered_on = u.before AND a.luid = u.luid
LEFT JOIN p b ON b.delivered_on = u.delivered_on AND b.luid = u.luid GROUP BY ALL
"""

DELIVERY_LOAD_REPORT_SQL = """
WITH d AS (SELECT delivered_on FROM household_deliveries UNION SELECT delivered_on FROM person_deliveries),
h AS (SELECT delivered_on, COUNT(*) AS n, COUNT(DISTINCT luid) AS ids, COUNT(*) FILTER (
        WHERE NOT COALESCE(regexp_full_match(dma, '[0-9]{3}'), true)
           OR NOT COALESCE(regexp_full_match(zipcode, '[0-9]{5}'), true)) AS bad
      FROM household_deliveries GROUP BY ALL),
p AS (SELECT delivered_on, COUNT(*) AS n, COUNT(*) FILTER (WHERE reliability_code BETWEEN 1 AND 4) AS good,
             COUNT(*) FILTER (WHERE recd_luid IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM household_deliveries x WHERE x.delivered_on = q.delivered_on AND x.luid = q.recd_luid)) AS orphans
      FROM person_deliveries q GROUP BY ALL),
r AS (SELECT h.delivered_on, COUNT(*) AS n FROM household_deliveries h
      JOIN person_deliveries p ON p.delivered_on = h.delivered_on AND p.recd_luid = h.luid
      WHERE h.dma IS NOT NULL AND p.reliability_code BETWEEN 1 AND 4 GROUP BY ALL)
SELECT d.delivered_on, CAST(COALESCE(h.n, 0) AS BIGINT) AS household_rows, CAST(COALESCE(h.bad, 0) AS BIGINT) AS rejected_rows,
       CAST(COALESCE(h.ids, 0) AS BIGINT) AS households, CAST(COALESCE(p.n, 0) AS BIGINT) AS person_rows,
       CAST(COALESCE(p.good, 0) AS BIGINT) AS reliable_rows, CAST(COALESCE(p.orphans, 0) AS BIGINT) AS orphan_rows,
       CAST(COALESCE(r.n, 0) AS BIGINT) AS rollup_persons
FROM d LEFT JOIN h USING (delivered_on) LEFT JOIN p USING (delivered_on) LEFT JOIN r USING (delivered_on)
"""

ANSWER_REQUESTS_AS_OF_SQL = """
WITH first AS (SELECT * FROM profile_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1),
r AS (SELECT request_id, dma_codes, zip_codes, (SELECT MAX(h.delivered_on) FROM household_deliveries h
        WHERE h.delivered_on <= CAST(requested_at AT TIME ZONE 'UTC' AS DATE)
          AND h.delivered_on IN (SELECT delivered_on FROM person_deliveries)) AS delivered_on
      FROM first WHERE len(dma_codes) > 0),
j AS (SELECT r.request_id, p.exact_age, p.est_income_amt_thousands FROM r
      JOIN household_deliveries h ON h.delivered_on = r.delivered_on AND list_contains(r.dma_codes, h.dma)
           AND (len(r.zip_codes) = 0 OR list_contains(r.zip_codes, h.zipcode))
      JOIN person_deliveries p ON p.delivered_on = r.delivered_on AND p.recd_luid = h.luid
           AND p.reliability_code BETWEEN 1 AND 4)
SELECT r.request_id, ANY_VALUE(r.delivered_on) AS delivered_on, CAST(COUNT(j.request_id) AS BIGINT) AS total_persons,
       CAST(trunc(median(j.exact_age)) AS INTEGER) AS median_age,
       CAST(trunc(median(j.est_income_amt_thousands)) AS INTEGER) AS median_income
FROM r LEFT JOIN j ON j.request_id = r.request_id GROUP BY r.request_id
"""

HOUSEHOLD_HISTORY_SQL = """
WITH d AS (SELECT delivered_on, row_number() OVER (ORDER BY delivered_on) AS i
           FROM (SELECT DISTINCT delivered_on FROM household_deliveries)),
a AS (SELECT DISTINCT luid, dma, zipcode, i FROM household_deliveries JOIN d USING (delivered_on)),
g AS (SELECT *, i - row_number() OVER (PARTITION BY luid, dma, zipcode ORDER BY i) AS run FROM a),
r AS (SELECT luid, dma, zipcode, MIN(i) AS lo, MAX(i) AS hi FROM g GROUP BY luid, dma, zipcode, run)
SELECT luid, dma, zipcode, f.delivered_on AS valid_from, t.delivered_on AS valid_to
FROM r JOIN d f ON f.i = r.lo LEFT JOIN d t ON t.i = r.hi + 1
"""

DELIVERY_DRIFT_SQL = f"""
WITH d AS (SELECT delivered_on, lag(delivered_on) OVER (ORDER BY delivered_on) AS before FROM (
             SELECT delivered_on FROM household_deliveries INTERSECT SELECT delivered_on FROM person_deliveries)),
j AS (SELECT h.delivered_on, h.dma, p.* EXCLUDE (delivered_on) FROM household_deliveries h
      JOIN person_deliveries p ON p.delivered_on = h.delivered_on AND p.recd_luid = h.luid
      WHERE h.dma IS NOT NULL AND p.reliability_code BETWEEN 1 AND 4),
v AS (SELECT delivered_on, dma, unnest([
        {{'a': 'age', 'v': CASE WHEN exact_age IS NOT NULL THEN CAST({AGE_POSITION_SQL.format(c="exact_age")} AS VARCHAR) END}},
        {{'a': 'income', 'v': CASE WHEN est_income_amt_thousands IS NOT NULL
                                   THEN CAST({INCOME_POSITION_SQL.format(c="est_income_amt_thousands")} AS VARCHAR) END}},
        {{'a': 'gender', 'v': gender}}, {{'a': 'ethnicity', 'v': ethnic_group}}, {{'a': 'education', 'v': education_level}}]) AS x FROM j),
c AS (SELECT delivered_on, dma, x.a AS attribute, x.v AS value, COUNT(*) AS n FROM v GROUP BY ALL),
k AS (SELECT DISTINCT d.delivered_on, d.before, c.dma, c.attribute, c.value FROM d JOIN c ON c.delivered_on IN (d.delivered_on, d.before)
      WHERE d.before IS NOT NULL),
b AS (SELECT k.delivered_on, k.dma, k.attribute, COALESCE(was.n, 0) AS past, COALESCE(now.n, 0) AS present FROM k
      LEFT JOIN c was ON was.delivered_on = k.before AND was.dma = k.dma AND was.attribute = k.attribute AND was.value IS NOT DISTINCT FROM k.value
      LEFT JOIN c now ON now.delivered_on = k.delivered_on AND now.dma = k.dma AND now.attribute = k.attribute
                     AND now.value IS NOT DISTINCT FROM k.value),
t AS (SELECT *, SUM(past) OVER w AS persons_before, SUM(present) OVER w AS persons FROM b WINDOW w AS (PARTITION BY delivered_on, dma, attribute))
SELECT delivered_on, dma, attribute, CAST(persons_before AS BIGINT) AS persons_before, CAST(persons AS BIGINT) AS persons,
       CASE WHEN persons > 0 AND persons_before > 0 THEN SUM(abs(present / persons - past / persons_before)) / 2 END AS drift
FROM t GROUP BY t.delivered_on, t.dma, t.attribute, t.persons_before, t.persons
"""
