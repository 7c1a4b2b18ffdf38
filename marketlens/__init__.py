"""marketlens: profile a population by media market and postal code on Spark.

Given household locations, person attributes and market names, the library
counts households per market and postal code, selects a cohort of reliable
persons, and reports its size, exact medians, attribute coverage and the
distributions of age, gender, ethnicity, income and education -- either by
joining the base tables or from a stored per-market rollup.

Every operator is a lazy DataFrame transformation built from Spark's own
functions; nothing unbounded is collected to the Spark driver (only bounded lists such
as the hot household ids of a join).
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
