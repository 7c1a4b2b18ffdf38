"""Personal data in texts: patterns propose spans, checks confirm them, nearby words adjust the score.

A pattern cuts a text into matches and the gaps between them.  Gaps and
matches become rows, and a running sum of their lengths gives each match its
place, so nothing but short strings leaves the scan.  Card numbers must pass
the Luhn check and bank accounts (IBAN) the remainder modulo 97.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.staging import document_texts, read_corpus

CONTEXT_CHARS = 48
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod_97(match: Column) -> Column:
    """Remainder of an account number: its first four characters go to the end, letters count from 10."""
    bare = F.regexp_replace(match, " ", "")
    moved = F.concat(bare.substr(F.lit(5), F.length(bare)), F.left(bare, F.lit(4)))
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda acc, c: F.when(
        c == "", acc).otherwise((acc * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97))


OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``pattern`` must try each position once and never step back into a
    repeated group, so that long runs of one character cost linear time.
    ``holds`` is a plain string that every match contains.  ``score`` is the
    confidence without context; ``near`` are words that raise it.
    """

    name: str
    pattern: str
    valid: callable
    score: float
    near: str
    holds: str = ""


# In order of report. The first four are always reported when valid; the others need MIN_SCORE.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, "mail|contact|write to", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), 0.6, r"\bip\b|address|server|host", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda m: F.length(_digits(m)).between(13, 19) & F.call_function("luhn_check", _digits(m)), 0.7, "card|visa|credit|payment|account"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(9, 15), 0.7, r"phone|\btel|call|mobile|fax", "+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         lambda m: F.length(F.regexp_replace(m, " ", "")).between(15, 34) & (_mod_97(m) == 1), 0.8, "iban|bank|account"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, r"\bssn\b|social security", "-"),
)
ALWAYS = ("email", "ip", "card", "phone")


def _cuts(kind: Kind) -> Column:
    """``(kind, gap, before, after, match)`` per match: the length of the gap before it, and its context."""
    text = F.col("text")
    gaps = F.transform(F.split(text, kind.pattern, -1), lambda g: F.struct(
        F.length(g).alias("gap"), F.right(g, F.lit(CONTEXT_CHARS)).alias("end"), F.left(g, F.lit(CONTEXT_CHARS)).alias("begin")))
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    # Only texts with a match are cut; the others are read once.
    found = text.rlike(kind.pattern)
    found = found & text.contains(kind.holds) if kind.holds else found
    return F.when(found, F.struct(gaps.alias("gaps"), matches.alias("matches")))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans of personal data, and a row without span for each document that has none.

    Returns ``row, doc_id, kind, start, end, match, score``; ``start`` and
    ``end`` (exclusive) count code points, and ``row`` tells rows with the
    same id apart.  Null and empty texts have no spans.
    """
    texts = document_texts(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    cut = texts.select("row", "doc_id", *[_cuts(k).alias(k.name) for k in KINDS])
    named = F.array_compact(F.array(*[F.when(F.col(k.name).isNotNull(), F.struct(
        F.lit(i).alias("kind"), F.col(k.name)["gaps"].alias("gaps"), F.col(k.name)["matches"].alias("matches")))
        for i, k in enumerate(KINDS)]))
    by_kind = cut.select("row", "doc_id", F.explode_outer(named).alias("k")).select("row", "doc_id", "k.*")
    cuts = by_kind.select("row", "doc_id", "kind", F.posexplode_outer(F.arrays_zip("gaps", "matches")).alias("nth", "cut"))
    here = Window.partitionBy("row", "doc_id", "kind").orderBy("nth")
    length = F.length("cut.matches")
    placed = cuts.repartition("row", "doc_id").select(
        "row", "doc_id", "kind", F.col("cut.matches").alias("match"),
        (F.sum(F.col("cut.gaps.gap") + F.coalesce(length, F.lit(0))).over(here)).alias("end"),
        F.lower(F.concat_ws(" ", "cut.gaps.end", F.lead("cut.gaps.begin").over(here))).alias("context"))
    of_kind = lambda value: F.coalesce(*[F.when(F.col("kind") == i, value(k)) for i, k in enumerate(KINDS)])
    near = of_kind(lambda k: F.col("context").rlike(k.near))
    score = of_kind(lambda k: F.lit(k.score)) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
    scored = placed.select(
        "row", "doc_id", "kind", "match", (F.col("end") - F.length("match")).alias("start"), "end",
        F.least(score, F.lit(1.0)).alias("score"), of_kind(lambda k: k.valid(F.col("match"))).alias("valid"))
    always = F.col("kind") < len(ALWAYS)
    real = F.col("match").isNotNull() & F.col("valid") & (always | (F.col("score") >= MIN_SCORE))
    name = F.element_at(F.array(*[F.lit(k.name) for k in KINDS]), F.col("kind") + 1)
    return scored.select("row", "doc_id", "match", "start", "end", "score", F.when(real, F.col("kind")).alias("nth_kind"),
                         F.when(real, name).alias("kind"))


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and places of personal data per document.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans,
    max_score``.  ``spans`` lists ``kind:start:end``; ``base_sha256`` is the
    digest of that list without account and social security numbers.
    """
    found = find_personal_data(docs, id_col, text_col)
    span = F.when(F.col("kind").isNotNull(), F.struct("nth_kind", "start", F.concat_ws(":", "kind", "start", "end").alias("span")))
    per_doc = found.groupBy("row", "doc_id").agg(
        F.sort_array(F.collect_list(span)).alias("all"), F.max(F.when(F.col("kind").isNotNull(), F.col("score"))).alias("max_score"),
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in ALWAYS])
    base = F.filter("all", lambda s: s["nth_kind"] < len(ALWAYS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: s["span"]), ",")
    return per_doc.select("doc_id", *[f"n_{k}" for k in ALWAYS], F.sha2(listed(base), 256).alias("base_sha256"),
                          listed(F.col("all")).alias("spans"), "max_score")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(read_corpus(spark, tables_dir))
