"""Words and phrases that spread in recent patents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.plans.prior_art import words_of
from grantlake.plans.sql_text import CLEAN_TABLES_SQL
from grantlake.schemas import UNKNOWN_TITLE

#: How many times larger a term's share must be among recent patents.
LEAST_GROWTH = 2


def _phrases(words: str) -> Column:
    """Each two successive words, joined by one space."""
    pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, pairs), F.slice(words, 2, pairs), lambda a, b: F.concat_ws(" ", a, b))


def patent_terms(patents: DataFrame) -> DataFrame:
    """``filing_date, term``: every word and two-word phrase of a patent, once.

    Title and abstract are read on their own, so no phrase spans both. The default
    title has no terms.
    """
    title = F.when(F.col("title") != UNKNOWN_TITLE, F.col("title"))
    read = lambda text: words_of(F.coalesce(text, F.lit("")))
    words = patents.select("filing_date", read(title).alias("titled"), read(F.col("abstract")).alias("told"))
    terms = F.array_distinct(F.concat("titled", "told", _phrases("titled"), _phrases("told")))
    return words.select("filing_date", F.explode(terms).alias("term"))


def emerging_terms(patents: DataFrame, since: str | date = "2021-01-01", min_patents: int = 5) -> DataFrame:
    """``term, recent_patents, earlier_patents, growth`` of terms that spread.

    Patents filed on or after ``since`` are recent, those without a date don't count.
    ``growth`` is the term's share of recent patents over its share of earlier ones,
    null if no earlier patent has it. Terms with fewer than ``min_patents`` recent
    patents, or a growth below LEAST_GROWTH, are left out.
    """
    dated = patents.where(F.col("filing_date").isNotNull())
    recent = F.col("filing_date") >= F.lit(since).cast("date")
    totals = dated.agg(F.count_if(recent).alias("recent"), F.count_if(~recent).alias("earlier")).first()
    counts = patent_terms(dated).groupBy("term").agg(F.count_if(recent).alias("recent_patents"), F.count_if(~recent).alias("earlier_patents"))
    # The two shares over a common denominator, as whole numbers.
    now = F.col("recent_patents") * F.lit(totals.earlier)
    before = F.col("earlier_patents") * F.lit(totals.recent)
    return counts.where((F.col("recent_patents") >= min_patents) & ((F.col("earlier_patents") == 0) | (now >= LEAST_GROWTH * before))).select(
        "term", "recent_patents", "earlier_patents", F.when(F.col("earlier_patents") > 0, now / before).alias("growth")
    )


# ------------------------------------------------------------ SQL statement

EMERGING_TERMS_SQL = CLEAN_TABLES_SQL + r"""
, texts AS (
  SELECT patent_id, filing_date >= DATE '2021-01-01' AS recent, unnest([CASE WHEN title = 'Unknown Title' THEN '' ELSE title END, abstract]) AS text
  FROM clean_patents WHERE filing_date IS NOT NULL),
words AS (SELECT patent_id, recent, list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS w FROM texts),
terms AS (
  SELECT DISTINCT patent_id, recent, unnest(w || [w[i] || ' ' || w[i + 1] for i in range(1, len(w))]) AS term FROM words),
totals AS (SELECT count(*) FILTER (filing_date >= DATE '2021-01-01') AS r, count(*) FILTER (filing_date < DATE '2021-01-01') AS e FROM clean_patents),
counts AS (SELECT term, count(*) FILTER (recent) AS recent_patents, count(*) FILTER (NOT recent) AS earlier_patents FROM terms GROUP BY term)
SELECT term, recent_patents, earlier_patents,
       CASE WHEN earlier_patents > 0 THEN (recent_patents * e)::DOUBLE / (earlier_patents * r) END AS growth
FROM counts, totals WHERE recent_patents >= 5 AND (earlier_patents = 0 OR recent_patents * e >= 2 * earlier_patents * r)
"""
