"""End-to-end jobs: full refresh, load-and-analyze, reports, bridge build
and the dashboard refresh.

Jobs write their outputs under locations given as arguments, each table or
report in its own named folder that a rerun replaces, so a rerun or a
restart after a stop leaves the same outputs and never duplicates rows.
Later stages read the tables earlier stages wrote, which cuts lineage and
lets a restarted job reuse finished work.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.operators.dedup import dedup_first, union_batches
from grantlake.operators.distributions import equal_width_histogram, gaussian_density
from grantlake.operators.ranking import global_position, number_top_rows
from grantlake.plans import analytics as A
from grantlake.plans import cleaning as C
from grantlake.plans.publish import PUBLISHED, conform, publish_tables, read_published
from grantlake.plans.reports import patent_report, write_report_csvs, write_report_json
from grantlake.plans.sql_text import CLEAN_TABLES_SQL
from grantlake.plans.tables import PatentTables, read_raw_feeds
from grantlake.schemas import SOURCE_ORDER
from grantlake.session import run_folder
from grantlake.sources.landing import land_all

CLEAN_TABLE_NAMES = ("locations", "patents", "inventors", "companies", "relationships")


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _count_rows(tables: Mapping[str, DataFrame], names) -> DataFrame:
    return union_batches(
        [
            tables[n]
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(n).alias("table_name"), "row_count")
            for n in names
        ]
    )


def write_clean_tables(t: PatentTables, clean_dir: str) -> dict[str, DataFrame]:
    """Build and write the five clean tables, each stage reading the last.

    Dimension tables keep the source position (``src_file, src_line``) of
    the line that supplied each row, so later caps and previews can use it.
    """
    root = clean_dir.rstrip("/")
    locations = _write(
        C.location_records(t.raw["locations"], t.order_by), f"{root}/locations"
    )
    abstracts = _write(C.clean_abstracts(t.raw["abstracts"], t.order_by), f"{root}/abstracts")
    patents = _write(
        C.attach_abstracts(C.patent_records(t.raw["patents"], t.order_by), abstracts).select(
            "patent_id", "title", "abstract", "filing_date", "year", *t.order_by
        ),
        f"{root}/patents",
    )
    inventors = _write(
        C.resolve_country(C.inventor_records(t.raw["inventors"], t.order_by), locations).select(
            "inventor_id", "name", "country", *t.order_by
        ),
        f"{root}/inventors",
    )
    companies = _write(
        C.company_records(t.raw["companies"], t.order_by).select(
            "company_id", "name", *t.order_by
        ),
        f"{root}/companies",
    )
    inv_pairs = _write(C.inventor_pairs(t.raw["inventors"]), f"{root}/inventor_pairs")
    comp_pairs = _write(C.company_pairs(t.raw["companies"]), f"{root}/company_pairs")
    relationships = _write(
        C.build_relationships(inv_pairs, comp_pairs), f"{root}/relationships"
    )
    return {
        "locations": locations,
        "abstracts": abstracts,
        "patents": patents,
        "inventors": inventors,
        "companies": companies,
        "inventor_pairs": inv_pairs,
        "company_pairs": comp_pairs,
        "relationships": relationships,
    }


def read_clean_tables(spark: SparkSession, clean_dir: str) -> dict[str, DataFrame]:
    root = clean_dir.rstrip("/")
    return {n: spark.read.parquet(f"{root}/{n}") for n in CLEAN_TABLE_NAMES}


def analysis_reports(
    tables: Mapping[str, DataFrame], report_dir: str, top_n: int = 10
) -> DataFrame:
    """Reports over published tables: four CSVs and ``patent_report.json``.

    Counts go through the published relationships table. Returns the
    report's single row.
    """
    patents, inventors = tables["patents"], tables["inventors"]
    companies, rel = tables["companies"], tables["relationships"]
    inv_counts = A.patent_counts_from_bridge(rel, "inventor_id")
    comp_counts = A.patent_counts_from_bridge(rel, "company_id")
    countries = A.top_countries(A.country_patents_from_bridge(rel, inventors))
    total = A.total_patents(patents)
    top_inv = A.top_inventors(inv_counts, inventors, top_n)
    top_comp = A.top_companies(comp_counts, companies, top_n)
    trends = A.trends_over_time(patents)
    spark = patents.sparkSession
    # Each small result is computed once; both kinds of file are made from it.
    results = {
        "top_inventors": top_inv,
        "top_companies": top_comp,
        "top_countries": countries,
        "trends_over_time": trends,
    }
    folder = run_folder(spark, "reports")
    saved = {name: _write(df, f"{folder}/{name}") for name, df in results.items()}
    write_report_csvs(saved, report_dir)
    shares = A.country_share(saved["top_countries"], patents, top_n, keep_count=True)
    report = patent_report(total, saved["top_inventors"], saved["top_companies"], shares)
    write_report_json(report, report_dir)
    return spark.read.schema(report.schema).json(f"{report_dir.rstrip('/')}/patent_report.json")


def full_refresh(
    spark: SparkSession,
    feed_dir: str,
    clean_dir: str,
    report_dir: str,
    top_n: int = 10,
    table_prefix: str = "",
) -> DataFrame:
    """Raw feeds to clean tables, published tables and every report.

    Only the patents feed is required (its absence raises, naming the path
    tried); other absent feeds warn and act as empty. Raw feeds are only
    read. Returns ``table_name, row_count`` for the five clean tables.
    """
    t = PatentTables(read_raw_feeds(spark, feed_dir))
    written = write_clean_tables(t, clean_dir)
    publish_tables(
        {n: written[n] for n in PUBLISHED},
        f"{clean_dir.rstrip('/')}/published",
        "replace",
        table_prefix,
    )
    analysis_reports(read_published(spark, table_prefix), report_dir, top_n)
    return _count_rows(written, CLEAN_TABLE_NAMES)


def refresh_from_deliveries(
    spark: SparkSession,
    incoming_dir: str,
    raw_dir: str,
    clean_dir: str,
    report_dir: str,
    delivery_log: DataFrame | None = None,
    top_n: int = 10,
    table_prefix: str = "",
) -> DataFrame:
    """One run from delivered feed files to clean tables, published tables and reports.

    Lands every file under ``incoming_dir/<raw table>/`` that ``raw_dir`` lacks,
    whatever the order and spelling of its headers, and then does a
    :func:`full_refresh` of all landed lines. A restart lands no line twice. No
    patent file at all is an error; another missing feed only warns. Returns the
    published relationships with the names, title and abstract length they lead to.
    """
    land_all(spark, incoming_dir, raw_dir, delivery_log)
    full_refresh(spark, raw_dir, clean_dir, report_dir, top_n, table_prefix)
    return described_relationships(read_published(spark, table_prefix))


def described_relationships(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each relationship with ``inventor_name, country, company_name, title, year,
    abstract_length``; patent values are null where the patent is missing."""
    inventors = tables["inventors"].withColumnRenamed("name", "inventor_name")
    companies = tables["companies"].withColumnRenamed("name", "company_name")
    patents = tables["patents"].select("patent_id", "title", "year", F.length("abstract").alias("abstract_length"))
    return (
        tables["relationships"]
        .join(patents, "patent_id", "left")
        .join(inventors, "inventor_id", "left")
        .join(companies, "company_id", "left")
        .select("patent_id", "inventor_id", "company_id", "inventor_name", "country", "company_name", "title", "year", "abstract_length")
    )


def cap_rows(df: DataFrame, cap: int, order) -> DataFrame:
    """The ``cap`` first rows in ``order`` (a total order), distributed."""
    return global_position(df, order, "_pos").filter(F.col("_pos") <= cap).drop("_pos")


def load_and_analyze(
    spark: SparkSession,
    clean_dir: str,
    report_dir: str,
    cap: int | None = None,
    top_n: int = 10,
    table_prefix: str = "",
) -> DataFrame:
    """Publish written clean tables, optionally capped per table, and report.

    With ``cap``, each table keeps independently its ``cap`` rows with the
    smallest source position (relationships: smallest ids), so joins may
    lose rows. Each table is then one row per key and replaces the
    published table. The clean tables are left unchanged.
    """
    clean = read_clean_tables(spark, clean_dir)
    keys = {
        "patents": ["patent_id"],
        "inventors": ["inventor_id"],
        "companies": ["company_id"],
        "relationships": ["patent_id", "inventor_id", "company_id"],
    }
    out = {}
    for name in PUBLISHED:
        df = clean[name]
        order = list(SOURCE_ORDER) + keys[name] if name != "relationships" else keys[name]
        if cap is not None:
            df = cap_rows(df, cap, order)
        if name != "relationships":
            df = dedup_first(df, keys[name], list(SOURCE_ORDER))
        else:
            df = df.distinct()
        out[name] = df
    counts = publish_tables(out, f"{clean_dir.rstrip('/')}/published", "replace", table_prefix)
    analysis_reports(read_published(spark, table_prefix), report_dir, top_n)
    return counts


def relationships_build(
    spark: SparkSession, inventor_pairs_path: str, company_pairs_path: str, out_path: str
) -> DataFrame:
    """Standalone bridge build from two written pair sets.

    The inputs are only read; a rerun replaces the output. Returns the
    written triples.
    """
    ip = spark.read.parquet(inventor_pairs_path)
    cp = spark.read.parquet(company_pairs_path)
    return _write(C.build_relationships(ip, cp), out_path)


def head_rows(
    patents: DataFrame,
    inventors: DataFrame,
    companies: DataFrame,
    locations: DataFrame,
    n: int = 5,
) -> DataFrame:
    """``table_name, position, row_key, label``: the ``n`` first rows of each
    clean table by the source position of the line that supplied them."""
    parts = []
    order = [F.asc(c) for c in SOURCE_ORDER]
    for name, df, key, label in (
        ("patents", patents, "patent_id", "title"),
        ("inventors", inventors, "inventor_id", "name"),
        ("companies", companies, "company_id", "name"),
        ("locations", locations, "location_id", "country"),
    ):
        top = number_top_rows(df, n, order + [F.asc(key)], "position")
        parts.append(
            top.select(
                F.lit(name).alias("table_name"),
                F.col("position").cast("int"),
                F.col(key).alias("row_key"),
                F.col(label).alias("label"),
            )
        )
    return union_batches(parts)


def dashboard_refresh(spark: SparkSession, clean_dir: str, out_dir: str) -> DataFrame:
    """Every dashboard figure from the whole clean tables, one small table
    each under ``out_dir``. Returns the summary figures."""
    c = {n: spark.read.parquet(f"{clean_dir.rstrip('/')}/{n}") for n in (
        "locations", "patents", "inventors", "companies", "relationships",
        "inventor_pairs", "company_pairs")}
    inv_counts = A.inventor_patent_counts(c["inventor_pairs"], c["company_pairs"])
    comp_counts = A.company_patent_counts(c["company_pairs"], c["inventor_pairs"])
    country_pairs = A.country_patents(c["inventor_pairs"], c["company_pairs"], c["inventors"])
    trends = A.trends_over_time(c["patents"])
    lengths = A.abstract_lengths_of(c["patents"])
    figures = {
        "summary_stats": A.summary_stats(c["patents"], c["inventors"], c["companies"], c["relationships"]),
        "trends_over_time": trends,
        "recent_years": A.recent_years(trends, 15),
        "company_leaders": A.company_leaders(comp_counts, c["companies"], 15),
        "inventor_leaders": A.inventor_leaders(inv_counts, c["inventors"], 15),
        "country_leaders": A.country_leaders(country_pairs, 15),
        "abstract_lengths": lengths,
        "length_histogram": equal_width_histogram(lengths, "abstract_length", 50),
        "length_density": gaussian_density(lengths, "abstract_length", 200, 50),
        "head_rows": head_rows(c["patents"], c["inventors"], c["companies"], c["locations"], 5),
    }
    root = out_dir.rstrip("/")
    for name, df in figures.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    return spark.read.parquet(f"{root}/summary_stats")


__all__ = [
    "analysis_reports",
    "cap_rows",
    "conform",
    "dashboard_refresh",
    "full_refresh",
    "head_rows",
    "load_and_analyze",
    "read_clean_tables",
    "relationships_build",
    "write_clean_tables",
]


# ------------------------------------------------------------ SQL statements


HEAD_ROWS_SQL = CLEAN_TABLES_SQL + """
, firsts AS (
  SELECT 'patents' AS table_name, patent_id AS row_key, title AS label, src_file, src_line
  FROM patent_lines
  UNION ALL SELECT 'inventors', inventor_id,
         CASE WHEN full_name = '' THEN 'Unknown Inventor' ELSE full_name END, src_file, src_line
  FROM inventor_lines
  UNION ALL SELECT 'companies', company_id,
         coalesce(org, CASE WHEN person <> '' THEN person END, 'Unknown Company'), src_file, src_line
  FROM company_lines
  UNION ALL SELECT 'locations', location_id, country, src_file, src_line FROM clean_locations),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY src_file, src_line, row_key) AS position
  FROM firsts)
SELECT table_name, CAST(position AS INTEGER) AS position, row_key, label FROM ranked WHERE position <= 5
"""

DESCRIBED_RELATIONSHIPS_SQL = CLEAN_TABLES_SQL + """
SELECT r.patent_id, r.inventor_id, r.company_id, i.name AS inventor_name, i.country, c.name AS company_name,
       p.title, p.year, CAST(length(p.abstract) AS INTEGER) AS abstract_length
FROM relationships r LEFT JOIN clean_patents p ON p.patent_id = r.patent_id
LEFT JOIN clean_inventors i ON i.inventor_id = r.inventor_id
LEFT JOIN clean_companies c ON c.company_id = r.company_id
"""

PUBLISHED_COUNTS_SQL = CLEAN_TABLES_SQL + """
SELECT 'patents' AS table_name, count(*) AS row_count FROM clean_patents
UNION ALL SELECT 'inventors', count(*) FROM clean_inventors
UNION ALL SELECT 'companies', count(*) FROM clean_companies
UNION ALL SELECT 'relationships', count(*) FROM relationships
"""

PATENTS_BY_YEAR_SQL = CLEAN_TABLES_SQL + """
SELECT year, count(*) AS row_count FROM clean_patents GROUP BY year
"""

CLEAN_FILE_COUNTS_SQL = CLEAN_TABLES_SQL + """
SELECT 'clean_locations' AS table_name, count(*) AS row_count FROM clean_locations
UNION ALL SELECT 'clean_patents', count(*) FROM clean_patents
UNION ALL SELECT 'clean_inventors', count(*) FROM clean_inventors
UNION ALL SELECT 'clean_companies', count(*) FROM clean_companies
UNION ALL SELECT 'clean_relationships', count(*) FROM relationships
"""

CLEAN_READ_COUNTS_SQL = CLEAN_TABLES_SQL + """
SELECT 'patents' AS table_name, count(*) AS row_count FROM clean_patents
UNION ALL SELECT 'inventors', count(*) FROM clean_inventors
UNION ALL SELECT 'companies', count(*) FROM clean_companies
UNION ALL SELECT 'relationships', count(*) FROM relationships
UNION ALL SELECT 'locations', count(*) FROM clean_locations
UNION ALL SELECT 'years', count(*) FROM clean_patents
"""

REPORT_FILE_COUNTS_SQL = CLEAN_TABLES_SQL + """
SELECT 'top_inventors.csv' AS file_name,
       least(10, (SELECT count(DISTINCT r.inventor_id) FROM relationships r
                  JOIN clean_inventors i ON i.inventor_id = r.inventor_id)) AS row_count
UNION ALL SELECT 'top_companies.csv',
       least(10, (SELECT count(DISTINCT r.company_id) FROM relationships r
                  JOIN clean_companies c ON c.company_id = r.company_id))
UNION ALL SELECT 'country_trends.csv',
       (SELECT count(DISTINCT i.country) FROM relationships r
        JOIN clean_inventors i ON i.inventor_id = r.inventor_id)
UNION ALL SELECT 'trends_over_time.csv',
       (SELECT count(DISTINCT year) FROM clean_patents WHERE year IS NOT NULL)
"""
