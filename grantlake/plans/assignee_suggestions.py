"""The likely company of patents that were delivered without one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.plans.sql_text import CLEAN_TABLES_SQL
from grantlake.session import staged


def _party_set(pairs: DataFrame, party: str, name: str) -> DataFrame:
    """``patent_id, <name>``: a text that is equal for patents with the same parties."""
    # A set is told apart by its size and two sums of hashes.
    lane = lambda seed: F.sum(F.shiftright(F.xxhash64(F.lit(seed), party), 12))
    return pairs.groupBy("patent_id").agg(F.concat_ws(":", F.count(F.lit(1)), lane(1), lane(2)).alias(name))


def _period(day: Column, width: int) -> Column:
    return F.floor(F.unix_date(day) / F.lit(width))


def assignee_suggestions(patents: DataFrame, inv_pairs: DataFrame, comp_pairs: DataFrame, companies: DataFrame, max_days: int = 1095) -> DataFrame:
    """``patent_id, company_id, name, inventors, patents`` for patents without a company.

    A company is supported by the patents it shares with one of the patent's
    inventors, filed at most ``max_days`` before or after. The one that most
    inventors support is suggested, then the one with most such patents, then the
    smaller id. ``inventors`` and ``patents`` count its support. Patents without a
    filing date neither get nor give any.

    Patents of one day with the same inventors (and companies) are compared once
    and counted by their number, and each inventor's patents are matched period by
    period, so a prolific inventor's are spread over tasks.
    """
    dated = patents.where(F.col("filing_date").isNotNull()).select("patent_id", "filing_date")
    teams = staged(_party_set(inv_pairs, "inventor_id", "team").join(dated, "patent_id"), "dated-teams")
    owners = staged(_party_set(comp_pairs, "company_id", "owners"), "owners")
    width = max(max_days, 1)

    asked = staged(
        teams.join(owners, "patent_id", "left_anti").select("patent_id", "filing_date", F.concat_ws("/", "team", "filing_date").alias("question")), "unassigned"
    )
    questions = (
        asked.groupBy("question", "filing_date")
        .agg(F.min("patent_id").alias("patent_id"))
        .join(inv_pairs, "patent_id")
        .select("question", "inventor_id", F.col("filing_date").alias("asked_day"), _period(F.col("filing_date"), width).alias("period"))
    )
    grants = teams.join(owners, "patent_id").groupBy("team", "owners", "filing_date").agg(F.min("patent_id").alias("patent_id"), F.count(F.lit(1)).alias("alike"))
    around = F.explode(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda d: _period(F.col("filing_date"), width) + d))
    support = (
        grants.join(inv_pairs, "patent_id")
        .join(comp_pairs, "patent_id")
        .select("inventor_id", "company_id", F.col("patent_id").alias("grant"), "alike", "filing_date", around.alias("period"))
    )
    hits = staged(
        questions.join(support, ["inventor_id", "period"])
        .where(F.abs(F.datediff("asked_day", "filing_date")) <= max_days)
        .select("question", "company_id", "inventor_id", "grant", "alike"),
        "company-support",
    )
    pair = ["question", "company_id"]
    inventors = hits.select(*pair, "inventor_id").distinct().groupBy(*pair).agg(F.count(F.lit(1)).alias("inventors"))
    granted = hits.select(*pair, "grant", "alike").distinct().groupBy(*pair).agg(F.sum("alike").alias("patents"))
    best = (
        inventors.join(granted, pair)
        .groupBy("question")
        .agg(F.min(F.struct((-F.col("inventors")).alias("i"), (-F.col("patents")).alias("p"), "company_id")).alias("best"))
        .select("question", "best.company_id", (-F.col("best.i")).alias("inventors"), (-F.col("best.p")).alias("patents"))
    )
    return (
        asked.join(best, "question").join(companies.select("company_id", "name"), "company_id", "left").select("patent_id", "company_id", "name", "inventors", "patents")
    )


# ------------------------------------------------------------ SQL statement

ASSIGNEE_SUGGESTIONS_SQL = CLEAN_TABLES_SQL + """
, asked AS (
  SELECT i.patent_id, i.inventor_id, p.filing_date FROM inventor_pairs i JOIN clean_patents p USING (patent_id)
  WHERE p.filing_date IS NOT NULL AND i.patent_id NOT IN (SELECT patent_id FROM company_pairs)),
support AS (
  SELECT a.patent_id, r.company_id, count(DISTINCT r.inventor_id) AS inventors, count(DISTINCT r.patent_id) AS patents
  FROM asked a JOIN relationships r ON r.inventor_id = a.inventor_id JOIN clean_patents p ON p.patent_id = r.patent_id
  WHERE abs(date_diff('day', a.filing_date, p.filing_date)) <= 1095
  GROUP BY a.patent_id, r.company_id)
SELECT s.patent_id, s.company_id, c.name, s.inventors, s.patents
FROM support s JOIN clean_companies c ON c.company_id = s.company_id
QUALIFY row_number() OVER (PARTITION BY s.patent_id ORDER BY s.inventors DESC, s.patents DESC, s.company_id) = 1
"""
