"""SQL fragments used to state the clean tables in plain SQL.

They build the statements the test-suite runs on DuckDB, as an independent
statement of what each Spark plan must return. The Spark plans never run
them.
"""

from __future__ import annotations

from grantlake.functions.text import NULL_TOKENS, WHITESPACE

_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def strip_sql(col: str) -> str:
    return f"trim(CAST({col} AS VARCHAR), {_WS})"


def missing_sql(col: str, keep: tuple[str, ...] = ()) -> str:
    toks = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS if t not in keep)
    s = strip_sql(col)
    return f"({s} IS NULL OR {s} = '' OR {s} IN ({toks}))"


def clean_sql(col: str, keep: tuple[str, ...] = ()) -> str:
    return f"(CASE WHEN {missing_sql(col, keep)} THEN NULL ELSE {strip_sql(col)} END)"


def full_name_sql(first: str, last: str) -> str:
    a = f"(CASE WHEN {missing_sql(first)} THEN '' ELSE {first} END)"
    b = f"(CASE WHEN {missing_sql(last)} THEN '' ELSE {last} END)"
    return strip_sql(f"({a} || ' ' || {b})")


def iso_date_sql(col: str) -> str:
    s = strip_sql(col)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END)"
    )


def ratio_sql(num: str, den: str, places: int = 4) -> str:
    scale = 10**places
    return (
        f"(CASE WHEN {den} > 0 THEN CAST((CAST({num} AS HUGEINT) * {2 * scale} + {den}) "
        f"// (CAST({den} AS HUGEINT) * 2) AS DOUBLE) / {float(scale)} END)"
    )


# The clean tables and the bridge over the raw tables, as one WITH list.
CLEAN_TABLES_SQL = f"""
WITH
clean_locations AS (
  SELECT location_id, country, src_file, src_line FROM (
    SELECT {clean_sql('location_id')} AS location_id,
           coalesce(upper({clean_sql('disambig_country', ('NA',))}), 'UNK') AS country,
           src_file, src_line,
           row_number() OVER (PARTITION BY {clean_sql('location_id')}
                              ORDER BY src_file, src_line) AS rn
    FROM raw_locations) t
  WHERE location_id IS NOT NULL AND rn = 1),
clean_abstracts AS (
  SELECT patent_id, abstract FROM (
    SELECT {clean_sql('patent_id')} AS patent_id,
           coalesce({clean_sql('patent_abstract')}, '') AS abstract,
           row_number() OVER (PARTITION BY {clean_sql('patent_id')}
                              ORDER BY src_file DESC, src_line DESC) AS rn
    FROM raw_abstracts) t
  WHERE patent_id IS NOT NULL AND rn = 1),
patent_lines AS (
  SELECT * FROM (
    SELECT {clean_sql('patent_id')} AS patent_id,
           coalesce({clean_sql('patent_title')}, 'Unknown Title') AS title,
           {iso_date_sql('patent_date')} AS filing_date,
           patent_date AS raw_date, src_file, src_line,
           row_number() OVER (PARTITION BY {clean_sql('patent_id')}
                              ORDER BY src_file, src_line) AS rn
    FROM raw_patents) t
  WHERE patent_id IS NOT NULL AND rn = 1),
clean_patents AS (
  SELECT p.patent_id, p.title, coalesce(a.abstract, '') AS abstract,
         p.filing_date, CAST(year(p.filing_date) AS INTEGER) AS year
  FROM patent_lines p LEFT JOIN clean_abstracts a ON a.patent_id = p.patent_id),
inventor_lines AS (
  SELECT * FROM (
    SELECT {clean_sql('inventor_id')} AS inventor_id,
           {full_name_sql('disambig_inventor_name_first', 'disambig_inventor_name_last')} AS full_name,
           {clean_sql('location_id')} AS location_id, src_file, src_line,
           row_number() OVER (PARTITION BY {clean_sql('inventor_id')}
                              ORDER BY src_file, src_line) AS rn
    FROM raw_inventors) t
  WHERE inventor_id IS NOT NULL AND rn = 1),
clean_inventors AS (
  SELECT i.inventor_id,
         CASE WHEN i.full_name = '' THEN 'Unknown Inventor' ELSE i.full_name END AS name,
         coalesce(l.country, 'UNK') AS country
  FROM inventor_lines i LEFT JOIN clean_locations l ON l.location_id = i.location_id),
company_lines AS (
  SELECT * FROM (
    SELECT {clean_sql('assignee_id')} AS company_id,
           {clean_sql('disambig_assignee_organization')} AS org,
           {full_name_sql('disambig_assignee_individual_name_first', 'disambig_assignee_individual_name_last')} AS person,
           src_file, src_line,
           row_number() OVER (PARTITION BY {clean_sql('assignee_id')}
                              ORDER BY src_file, src_line) AS rn
    FROM raw_assignees) t
  WHERE company_id IS NOT NULL AND rn = 1),
clean_companies AS (
  SELECT company_id,
         coalesce(org, CASE WHEN person <> '' THEN person END, 'Unknown Company') AS name
  FROM company_lines),
inventor_pairs AS (
  SELECT DISTINCT * FROM (
    SELECT {clean_sql('patent_id')} AS patent_id, {clean_sql('inventor_id')} AS inventor_id
    FROM raw_inventors) t
  WHERE patent_id IS NOT NULL AND inventor_id IS NOT NULL),
company_pairs AS (
  SELECT DISTINCT * FROM (
    SELECT {clean_sql('patent_id')} AS patent_id, {clean_sql('assignee_id')} AS company_id
    FROM raw_assignees) t
  WHERE patent_id IS NOT NULL AND company_id IS NOT NULL),
relationships AS (
  SELECT i.patent_id, i.inventor_id, c.company_id
  FROM inventor_pairs i JOIN company_pairs c ON c.patent_id = i.patent_id)
"""
