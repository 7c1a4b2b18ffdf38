"""Answers to many selections at once, checked against plain medians."""

import datetime as dt
import random
import statistics

from marketlens.plans import deliveries, requests
from tests.util import most_rows

REQUESTS = ("request_id long, requested_at timestamp, received_at timestamp, user_ref string, dma_codes array<string>, "
            "zip_codes array<string>")
HOUSEHOLDS = "luid string, dma string, zipcode string"
PERSONS = ("recd_luid string, reliability_code int, exact_age int, gender string, ethnic_group string, "
           "est_income_amt_thousands int, education_level string")


def log(spark, asked):
    t = dt.datetime(2026, 1, 5)
    return spark.createDataFrame([(i, t, t, "a", dmas, zips) for i, (dmas, zips) in enumerate(asked)], REQUESTS)


def plain(households, persons, dmas, zips):
    got = [p for p in persons for h in households if h[0] == p[0] and h[1] in dmas and (not zips or h[2] in zips)]

    def median(values):
        known = [v for v in values if v is not None]
        return int(statistics.median(known)) if known else None
    return len(got), median([p[2] for p in got]), median([p[5] for p in got])


def check(spark, households, persons, asked):
    got = requests.answer_requests(log(spark, asked), spark.createDataFrame(households, HOUSEHOLDS),
                                   spark.createDataFrame(persons, PERSONS))
    assert {tuple(r) for r in got.collect()} == {(i, *plain(households, persons, *a)) for i, a in enumerate(asked)}
    return got


def test_medians_of_odd_values(spark):
    # Made-up persons with negative, huge, missing and equal values.
    rng = random.Random(5)
    values = [None, -7, -2, -1, 0, 1, 31, 32, 33, 1023, 1024, 2**31 - 1, -2**31]
    households = [(str(i), rng.choice(["1", "2", "3"]), rng.choice(["a", "", None, "b"])) for i in range(40)]
    persons = [(str(rng.randrange(40)), 1, rng.choice(values), None, None, rng.choice(values[:9]), None) for _ in range(150)]
    households += [("none", "4", "a")]
    persons += [("none", 1, None, None, None, None, None)]
    check(spark, households, persons, [(["1"], []), (["1", "2"], []), (["3", "2", "1"], ["a"]), (["2"], ["", "b"]), (["4"], []),
                                       (["4", "1"], ["a", "b"]), (["5"], []), (["1", "1"], ["b", "b"]), (["1"], ["c"])])


# Made-up persons of two markets, all with incomes of their own, and selections that all differ.
TWO_HOUSEHOLDS = [("x", "1", "a"), ("y", "2", "b")]
MANY_INCOMES = [("xy"[i % 2], 1, 40, None, None, i, None) for i in range(1000)]
MANY_SELECTIONS = [(["1", "2", f"no market {i}"], []) for i in range(100)]


def test_a_selection_costs_the_same_however_many_values_its_markets_hold(spark):
    assert most_rows(check(spark, TWO_HOUSEHOLDS, MANY_INCOMES, MANY_SELECTIONS)) < 10_000


def test_a_selection_of_a_delivery_costs_the_same_however_many_values_it_holds(spark):
    day = dt.date(2026, 1, 1)
    households = spark.createDataFrame([(*h, day) for h in TWO_HOUSEHOLDS], HOUSEHOLDS + ", delivered_on date")
    persons = spark.createDataFrame([(*p, day) for p in MANY_INCOMES], PERSONS + ", delivered_on date")
    got = deliveries.answer_requests_as_of(log(spark, MANY_SELECTIONS), households, persons)
    assert {tuple(r)[1:] for r in got.collect()} == {(day, 1000, 40, 499)}
    assert most_rows(got) < 10_000
