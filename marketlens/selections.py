"""Example selections the ready-to-run jobs use by default, and SQL text helpers.

The reference SQL constants beside each report describe the report for
these default selections in plain SQL (standard enough for DuckDB), so tests
can compare a Spark job with an independent engine.
"""

from __future__ import annotations

from collections.abc import Sequence

# Three markets with all postal codes.
MARKETS = ("531", "702", "513")
# Two markets narrowed to four postal codes (the last lies in neither market).
ZIP_MARKETS = ("531", "702")
ZIPS = ("46414", "41758", "46426", "16652")
# One market for single-market reports.
ONE_MARKET = "531"


def sql_list(values: Sequence[str]) -> str:
    """``'a', 'b'`` for an SQL ``IN`` list of text values."""
    return ", ".join("'" + str(v).replace("'", "''") + "'" for v in values)


def cohort_sql(markets: Sequence[str], zips: Sequence[str] = (), extra: str = "") -> str:
    """SQL for the cohort of a selection: household columns plus the five attributes."""
    zip_clause = f" AND h.zipcode IN ({sql_list(zips)})" if zips else ""
    return f"""
SELECT h.luid, h.dma, h.zipcode{extra}, p.exact_age, p.gender, p.ethnic_group, p.est_income_amt_thousands,
       p.education_level
FROM households h JOIN person_attributes p ON p.recd_luid = h.luid
WHERE h.dma IN ({sql_list(markets)}) AND p.reliability_code BETWEEN 1 AND 4{zip_clause}
"""


RELIABLE_ROWS_SQL = """
SELECT h.luid, h.dma, h.zipcode, p.exact_age, p.gender, p.ethnic_group, p.est_income_amt_thousands,
       p.education_level
FROM households h JOIN person_attributes p ON p.recd_luid = h.luid
WHERE h.dma IS NOT NULL AND p.reliability_code BETWEEN 1 AND 4
"""

# Open-ended band positions as SQL CASE expressions over a column.
AGE_POSITION_SQL = """CASE WHEN {c} < 18 THEN 1 WHEN {c} < 25 THEN 2 WHEN {c} < 35 THEN 3 WHEN {c} < 45 THEN 4
 WHEN {c} < 55 THEN 5 WHEN {c} < 65 THEN 6 WHEN {c} < 75 THEN 7 ELSE 8 END"""
INCOME_POSITION_SQL = """CASE WHEN {c} < 25 THEN 1 WHEN {c} < 50 THEN 2 WHEN {c} < 75 THEN 3 WHEN {c} < 100 THEN 4
 WHEN {c} < 150 THEN 5 WHEN {c} < 200 THEN 6 WHEN {c} < 300 THEN 7 ELSE 8 END"""
AGE_LABELS_SQL = "['<18', '18-24', '25-34', '35-44', '45-54', '55-64', '65-74', '75+']"
INCOME_LABELS_SQL = "['<$25K', '$25-50K', '$50-75K', '$75-100K', '$100-150K', '$150-200K', '$200-300K', '$300K+']"
EDUCATION_LEVELS_SQL = ("['Less Than High School Diploma', 'High School Diploma', 'Some College', "
                        "'Completed College', 'Graduate Degree']")


def pct_sql(cnt: str, total: str) -> str:
    return f"CAST({cnt} AS DOUBLE) / CAST(NULLIF({total}, 0) AS DOUBLE) * 100.0"


def label_sql(pct: str) -> str:
    return f"printf('%.1f', {pct}) || '%'"


def trunc_int_sql(expr: str) -> str:
    return f"CAST(trunc({expr}) AS INTEGER)"
