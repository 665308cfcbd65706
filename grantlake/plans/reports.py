"""The nested patent report, the leader board, and report files.

Report inputs are top-n lists and one-row totals, so every report frame is
bounded by ``top_n`` (or by the number of countries or years) and can be
written as one file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.functions import thousands
from grantlake.operators.dedup import union_batches
from grantlake.plans.sql_text import CLEAN_TABLES_SQL

_SECTION_SCHEMA = (
    "section string, position int, name string, patents bigint, share double"
)


def _numbered(df: DataFrame, order: list) -> DataFrame:
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def patent_report(
    total: DataFrame,
    top_inventors: DataFrame,
    top_companies: DataFrame,
    country_share: DataFrame,
) -> DataFrame:
    """One row: ``total_patents``, ``top_inventors`` and ``top_companies`` as
    arrays of ``{name, patents}``, ``top_countries`` as ``{country, share}``.

    Inputs are the bounded top lists; ``country_share`` also carries the
    ``patent_count`` that orders it. The lists are
    collected in one aggregate over at most ``3 top_n + 1`` rows.
    """
    inv = _numbered(top_inventors, [F.desc("patent_count"), F.asc("inventor_name")]).select(
        F.lit("inventors").alias("section"),
        F.col("position").cast("int"),
        F.col("inventor_name").alias("name"),
        F.col("patent_count").alias("patents"),
        F.lit(None).cast("double").alias("share"),
    )
    comp = _numbered(top_companies, [F.desc("patent_count"), F.asc("company_name")]).select(
        F.lit("companies").alias("section"),
        F.col("position").cast("int"),
        F.col("company_name").alias("name"),
        F.col("patent_count").alias("patents"),
        F.lit(None).cast("double").alias("share"),
    )
    cty = _numbered(country_share, [F.desc("patent_count"), F.asc("country")]).select(
        F.lit("countries").alias("section"),
        F.col("position").cast("int"),
        F.col("country").alias("name"),
        F.lit(None).cast("long").alias("patents"),
        F.col("share"),
    )
    tot = total.select(
        F.lit("total").alias("section"),
        F.lit(0).alias("position"),
        F.lit(None).cast("string").alias("name"),
        F.col("total_patents").cast("long").alias("patents"),
        F.lit(None).cast("double").alias("share"),
    )
    rows = union_batches([tot, inv, comp, cty])

    def listed(section: str, fields: list[tuple[str, str]]):
        items = F.collect_list(
            F.when(
                F.col("section") == section,
                F.struct(F.col("position").alias("p"), *[F.col(c).alias(a) for a, c in fields]),
            )
        )
        return F.transform(
            F.array_sort(items), lambda x: F.struct(*[x[a].alias(a) for a, _ in fields])
        )

    return rows.agg(
        F.max(F.when(F.col("section") == "total", F.col("patents"))).alias("total_patents"),
        listed("inventors", [("name", "name"), ("patents", "patents")]).alias("top_inventors"),
        listed("companies", [("name", "name"), ("patents", "patents")]).alias("top_companies"),
        listed("countries", [("country", "name"), ("share", "share")]).alias("top_countries"),
    )


def leaderboard(
    total: DataFrame,
    top_inventors: DataFrame,
    top_companies: DataFrame,
    top_countries: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """``section, position, label, patent_count, display``: the console
    report as a table (total, then inventors, companies, countries)."""
    tot = total.select(
        F.lit("total").alias("section"),
        F.lit(0).alias("position"),
        F.lit("Total patents").alias("label"),
        F.col("total_patents").cast("long").alias("patent_count"),
    )
    inv = _numbered(top_inventors, [F.desc("patent_count"), F.asc("inventor_name")]).select(
        F.lit("inventors").alias("section"), "position",
        F.col("inventor_name").alias("label"), "patent_count",
    )
    comp = _numbered(top_companies, [F.desc("patent_count"), F.asc("company_name")]).select(
        F.lit("companies").alias("section"), "position",
        F.col("company_name").alias("label"), "patent_count",
    )
    cty = (
        top_countries.orderBy(F.desc("patent_count"), F.asc("country"))
        .limit(top_n)
    )
    cty = _numbered(cty, [F.desc("patent_count"), F.asc("country")]).select(
        F.lit("countries").alias("section"), "position",
        F.col("country").alias("label"), "patent_count",
    )
    rows = union_batches([tot, inv, comp, cty])
    return rows.select(
        "section",
        F.col("position").cast("int"),
        "label",
        F.col("patent_count").cast("long"),
        thousands("patent_count").alias("display"),
    )


# ------------------------------------------------------------ report files

REPORT_FILES = {
    "top_inventors": "top_inventors.csv",
    "top_companies": "top_companies.csv",
    "top_countries": "country_trends.csv",
    "trends_over_time": "trends_over_time.csv",
}
# Sort keys that restore each report's query order: (column, descending).
REPORT_ORDER = {
    "top_inventors": (("patent_count", True), ("inventor_name", False)),
    "top_companies": (("patent_count", True), ("company_name", False)),
    "top_countries": (("patent_count", True), ("country", False)),
    "trends_over_time": (("year", False),),
}


def _order_cols(name: str) -> list:
    return [F.desc(c) if d else F.asc(c) for c, d in REPORT_ORDER[name]]


def write_report_csvs(reports: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write the four tabular reports as headered CSV files in query order.

    Each report is small and lands as one part file in a folder named after
    the report file, replacing an earlier run's. Returns ``file_name,
    row_count`` as read back from the written files.
    """
    spark: SparkSession | None = None
    counts = []
    for name, file_name in REPORT_FILES.items():
        df = reports[name]
        spark = df.sparkSession
        path = f"{folder.rstrip('/')}/{file_name}"
        (
            df.coalesce(1)
            .sortWithinPartitions(*_order_cols(name))
            .write.mode("overwrite")
            .option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
        back = spark.read.option("header", True).option("multiLine", True).option(
            "escape", '"'
        ).csv(path)
        counts.append(
            back.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(file_name).alias("file_name"), "row_count"
            )
        )
    return union_batches(counts)


def write_report_json(report: DataFrame, folder: str) -> DataFrame:
    """Write the one-row report as a UTF-8 JSON document named
    ``patent_report.json``; returns ``document``, the written text."""
    path = f"{folder.rstrip('/')}/patent_report.json"
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return report.sparkSession.read.text(path).select(F.col("value").alias("document"))


# ------------------------------------------------------------ SQL statements

LEADERBOARD_SQL = CLEAN_TABLES_SQL + """
, inv AS (
  SELECT i.name AS label, count(DISTINCT r.patent_id) AS patent_count, r.inventor_id AS id
  FROM relationships r JOIN clean_inventors i ON i.inventor_id = r.inventor_id
  GROUP BY r.inventor_id, i.name ORDER BY patent_count DESC, label, id LIMIT 10),
comp AS (
  SELECT c.name AS label, count(DISTINCT r.patent_id) AS patent_count, r.company_id AS id
  FROM relationships r JOIN clean_companies c ON c.company_id = r.company_id
  GROUP BY r.company_id, c.name ORDER BY patent_count DESC, label, id LIMIT 10),
cty AS (
  SELECT i.country AS label, count(DISTINCT r.patent_id) AS patent_count
  FROM relationships r JOIN clean_inventors i ON i.inventor_id = r.inventor_id
  GROUP BY i.country ORDER BY patent_count DESC, label LIMIT 10),
rows AS (
  SELECT 'total' AS section, 0 AS position, 'Total patents' AS label,
         (SELECT count(*) FROM clean_patents) AS patent_count
  UNION ALL SELECT 'inventors', CAST(row_number() OVER (ORDER BY patent_count DESC, label, id) AS INTEGER), label, patent_count FROM inv
  UNION ALL SELECT 'companies', CAST(row_number() OVER (ORDER BY patent_count DESC, label, id) AS INTEGER), label, patent_count FROM comp
  UNION ALL SELECT 'countries', CAST(row_number() OVER (ORDER BY patent_count DESC, label) AS INTEGER), label, patent_count FROM cty)
SELECT section, CAST(position AS INTEGER) AS position, label, CAST(patent_count AS BIGINT) AS patent_count,
       format('{:,}', patent_count) AS display
FROM rows
"""

