"""Ordered categories used by the profile reports.

Lower band edges are inclusive and upper edges exclusive.  The dashboard's
bands are open-ended (anything below the first inner edge falls in the first
band, anything above the last in the last).  The notebook's histograms are
bounded by outer edges and drop values outside them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    name: str
    inner_edges: tuple[int, ...]
    labels: tuple[str, ...]
    lower: int
    upper: int

    def position(self, col: Column) -> Column:
        """1-based open-ended band position; null only for a null value."""
        expr = None
        for i, edge in enumerate(self.inner_edges, start=1):
            expr = F.when(col < edge, F.lit(i)) if expr is None else expr.when(col < edge, F.lit(i))
        return F.when(col.isNull(), F.lit(None).cast("int")).otherwise(expr.otherwise(F.lit(len(self.labels))))

    def bounded_position(self, col: Column) -> Column:
        """As :meth:`position`, but null outside ``[lower, upper)``."""
        return F.when((col >= self.lower) & (col < self.upper), self.position(col))

    def label(self, position: Column) -> Column:
        return F.element_at(F.array(*[F.lit(x) for x in self.labels]), position)

    def rows(self) -> list[tuple[str, int]]:
        return [(label, i) for i, label in enumerate(self.labels, start=1)]


# Age bands in years: inner edges and labels, youngest first; the notebook bounds them to [0, 120).
AGE_BANDS = Bands(
    "age",
    (18, 25, 35, 45, 55, 65, 75),
    ("<18", "18-24", "25-34", "35-44", "45-54", "55-64", "65-74", "75+"),
    0,
    120,
)

# Household income bands in $1,000s, lowest first; the notebook bounds them to [0, 5000).
INCOME_BANDS = Bands(
    "income",
    (25, 50, 75, 100, 150, 200, 300),
    ("<$25K", "$25-50K", "$50-75K", "$75-100K", "$100-150K", "$150-200K", "$200-300K", "$300K+"),
    0,
    5000,
)

# The five listed education levels, in report order.
EDUCATION_LEVELS = (
    "Less Than High School Diploma",
    "High School Diploma",
    "Some College",
    "Completed College",
    "Graduate Degree",
)

# Values dropped from the gender and ethnicity reports (exact, case-sensitive).
GENDER_UNKNOWN = "Unknown"
ETHNICITY_UNCODED = "Uncoded"

# Record quality codes that count as usable (inclusive).
RELIABLE_MIN, RELIABLE_MAX = 1, 4

# Documented value domains, used by the attribute audit.
AGE_DOMAIN = (0, 119)
INCOME_DOMAIN = (6, 2500)
GENDER_VALUES = ("Male", "Female", "Unknown")


def level_position(col: Column, levels: tuple[str, ...] = EDUCATION_LEVELS) -> Column:
    """1-based position of ``col`` in ``levels``; null when not listed."""
    pos = F.array_position(F.array(*[F.lit(x) for x in levels]), col).cast("int")
    return F.when(pos > 0, pos)
