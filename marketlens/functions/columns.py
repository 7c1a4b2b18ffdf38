"""Selection predicates, shares and display formatting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from marketlens.functions.bands import RELIABLE_MAX, RELIABLE_MIN


def as_codes(values: Iterable | None) -> list[str]:
    """Selection values as a list of text, order kept."""
    return [str(v) for v in (values or ())]


def require_markets(dma_codes: Sequence | None) -> list[str]:
    """Markets of a selection; an empty selection is an error, never 'match nothing'."""
    codes = as_codes(dma_codes)
    if not codes:
        raise ValueError("select at least one market")
    return codes


def in_selection(dma_codes: Sequence, zip_codes: Sequence | None = (), dma: str = "dma", zipcode: str = "zipcode") -> Column:
    """Household rows in the selected markets (exact text) and, if any are
    given, postal codes.  An empty postal list adds no predicate, so rows
    with a null postal code stay in."""
    cond = F.col(dma).isin(require_markets(dma_codes))
    zips = as_codes(zip_codes)
    if zips:
        cond = cond & F.col(zipcode).isin(zips)
    return cond


def reliable(col: str = "reliability_code") -> Column:
    """Usable person records: reliability code 1-4 inclusive; null fails."""
    return F.col(col).between(RELIABLE_MIN, RELIABLE_MAX)


def code_text(col: Column) -> Column:
    """An integer market code as the plain decimal text household rows carry."""
    return col.cast("string")


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` in that order; null when ``whole`` is 0 or null."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def pct_label(pct: Column) -> Column:
    """One-decimal percent label such as ``'85.7%'``; null stays null."""
    return F.concat(F.format_number(pct, 1), F.lit("%"))


def with_share(df, by: Sequence[str] = (), cnt: str = "cnt"):
    """Add ``pct`` and ``pct_label``: each count as a share of the rows shown.

    Meant for aggregated rows only (a handful per group); the denominator is
    the sum over the rows of the same ``by`` group that are present.
    """
    w = Window.partitionBy(*by)
    pct = percent(F.col(cnt), F.sum(cnt).over(w))
    return df.withColumn("pct", pct).withColumn("pct_label", pct_label(F.col("pct")))


def thousands(col: Column) -> Column:
    """Integer text with comma thousands separators, e.g. ``'1,234'``."""
    return F.format_number(col.cast("long"), 0)
