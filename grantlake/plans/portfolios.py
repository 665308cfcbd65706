"""Companies that were delivered under several ids, brought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.functions.text import WHITESPACE
from grantlake.plans.sql_text import CLEAN_TABLES_SQL


def company_key(organization: Column) -> Column:
    """What makes two organisation names equal: case, the width of gaps and one
    final period don't count."""
    spaced = F.regexp_replace(F.lower(organization), f"[{WHITESPACE}]+", " ")
    return F.regexp_replace(spaced, r"\.\z", "")


def company_identities(company_records: DataFrame) -> DataFrame:
    """``company_id, name, main_id, main_name``: the id and name each company goes by.

    Ids whose organisation names are equal by :func:`company_key` are one company,
    known by its smallest id. Individuals and companies without a name stay alone.
    """
    known = company_records.select("company_id", "name", F.coalesce(company_key(F.col("organization")), F.concat(F.lit("\n"), "company_id")).alias("key"))
    mains = known.groupBy("key").agg(F.min(F.struct("company_id", "name")).alias("main"))
    return known.join(mains, "key").select("company_id", "name", F.col("main.company_id").alias("main_id"), F.col("main.name").alias("main_name"))


def consolidate_relationships(relationships: DataFrame, identities: DataFrame) -> DataFrame:
    """``relationships`` with every company under its main id, each triple once."""
    mains = identities.select("company_id", "main_id")
    return (
        relationships.join(mains, "company_id", "left")
        .select("patent_id", "inventor_id", F.coalesce("main_id", "company_id").alias("company_id"))
        .distinct()
    )


def company_portfolios(identities: DataFrame, consolidated: DataFrame) -> DataFrame:
    """``identities`` with ``patents``, the distinct patents of the whole company."""
    counts = consolidated.select("patent_id", F.col("company_id").alias("main_id")).distinct().groupBy("main_id").agg(F.count(F.lit(1)).alias("patents"))
    return identities.join(counts, "main_id", "left").select(
        "company_id", "name", "main_id", "main_name", F.coalesce("patents", F.lit(0)).cast("long").alias("patents")
    )


# ------------------------------------------------------------ SQL statement

_GAPS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]+"

COMPANY_PORTFOLIOS_SQL = CLEAN_TABLES_SQL + f"""
, keyed AS (
  SELECT c.company_id, c.name,
         coalesce(regexp_replace(regexp_replace(lower(l.org), '{_GAPS}', ' ', 'g'), '\\.$', ''), chr(10) || c.company_id) AS key
  FROM clean_companies c JOIN company_lines l ON l.company_id = c.company_id),
ids AS (SELECT company_id, name, min(company_id) OVER (PARTITION BY key) AS main_id FROM keyed),
counts AS (
  SELECT main_id, count(DISTINCT patent_id) AS patents
  FROM relationships r JOIN ids ON ids.company_id = r.company_id GROUP BY main_id)
SELECT i.company_id, i.name, i.main_id, m.name AS main_name, coalesce(c.patents, 0) AS patents
FROM ids i JOIN clean_companies m ON m.company_id = i.main_id LEFT JOIN counts c ON c.main_id = i.main_id
"""
