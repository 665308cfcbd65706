"""Profiles and audits of raw feeds and clean tables.

These report on data quality without changing anything: missing values,
key coverage, replays, superseded lines, orphans and constraint violations.
Every result is an aggregate computed in one or two passes per table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions import clean_text, is_missing
from grantlake.operators.columns import column_presence, header_mapping, standardize_columns
from grantlake.operators.dedup import dedup_first, dedup_last, union_batches
from grantlake.schemas import (
    ABSTRACT_ID_HEADER,
    ABSTRACT_TEXT_HEADERS,
    COLUMN_ALIASES,
    LANDING_COLUMNS,
    RAW_KEYS,
    RAW_TABLES,
    REQUIRED_COLUMNS,
    SOURCE_ORDER,
)
from grantlake.plans.sql_text import (
    CLEAN_TABLES_SQL,
    clean_sql,
    full_name_sql,
    iso_date_sql,
    missing_sql,
)

# Feed name used in profiles for each raw table.
FEED_OF_TABLE = {
    "raw_patents": "patents",
    "raw_abstracts": "abstracts",
    "raw_inventors": "inventors",
    "raw_assignees": "companies",
    "raw_locations": "locations",
}
# Columns whose values may legitimately be the code NA.
COUNTRY_COLUMNS = ("disambig_country",)
# The abstract feed is matched on exact header names.
ABSTRACT_ALIASES = {"patent_id": (ABSTRACT_ID_HEADER,), "abstract": ABSTRACT_TEXT_HEADERS}


def _feed_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in LANDING_COLUMNS]


def header_map(spark: SparkSession, raw: Mapping[str, DataFrame]) -> DataFrame:
    """``feed, source_column, column``: each raw header's logical name."""
    rows = []
    for table, df in raw.items():
        feed = FEED_OF_TABLE[table]
        if feed == "abstracts":
            mapping = header_mapping(_feed_columns(df), ABSTRACT_ALIASES, exact=True)
        else:
            mapping = header_mapping(_feed_columns(df), COLUMN_ALIASES[feed])
        rows.extend((feed, src, dst) for src, dst in mapping)
    return spark.createDataFrame(rows, "feed string, source_column string, column string")


def required_column_presence(spark: SparkSession, raw: Mapping[str, DataFrame]) -> DataFrame:
    """``feed, position, column, present`` after header standardisation."""
    rows = []
    for table, df in raw.items():
        feed = FEED_OF_TABLE[table]
        if feed not in REQUIRED_COLUMNS or feed == "abstracts":
            continue
        std = standardize_columns(df, COLUMN_ALIASES[feed], passthrough=LANDING_COLUMNS)
        rows.extend(
            (feed, pos, col, present)
            for pos, col, present in column_presence(std, REQUIRED_COLUMNS[feed])
        )
    return spark.createDataFrame(
        rows, "feed string, position int, column string, present boolean"
    )


def missing_values(raw: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column, missing`` for every feed column of every table."""
    parts = []
    for table, df in raw.items():
        cols = _feed_columns(df)
        if not cols:
            continue
        counts = df.agg(
            *[
                F.count_if(
                    is_missing(F.col(f"`{c}`"), ("NA",) if c in COUNTRY_COLUMNS else ())
                ).alias(f"m{i}")
                for i, c in enumerate(cols)
            ]
        )
        stacked = counts.select(
            F.lit(table).alias("table_name"),
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("missing"))
                        for i, c in enumerate(cols)
                    ]
                )
            ).alias("s"),
        )
        parts.append(stacked.select("table_name", "s.column", "s.missing"))
    return union_batches(parts)


def key_coverage(raw: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, rows, kept, dropped, keys`` of each raw table's key."""
    parts = []
    for table, df in raw.items():
        key = clean_text(RAW_KEYS[table])
        parts.append(
            df.select(key.alias("k"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count("k").alias("kept"),
                F.count_distinct("k").alias("keys"),
            )
            .select(
                F.lit(table).alias("table_name"),
                "rows",
                "kept",
                (F.col("rows") - F.col("kept")).alias("dropped"),
                "keys",
            )
        )
    return union_batches(parts)


def first_positions(raw_patents: DataFrame, order_by: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """``patent_id, src_file, src_line`` of the first line per patent id."""
    keyed = raw_patents.select(clean_text("patent_id").alias("patent_id"), *order_by).filter(
        F.col("patent_id").isNotNull()
    )
    return dedup_first(keyed, ["patent_id"], order_by, payload=[])


def last_positions(raw_abstracts: DataFrame, order_by: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """``patent_id, src_file, src_line`` of the last line per patent id."""
    keyed = raw_abstracts.select(clean_text("patent_id").alias("patent_id"), *order_by).filter(
        F.col("patent_id").isNotNull()
    )
    return dedup_last(keyed, ["patent_id"], order_by, payload=[])


def batch_profile(batches: Sequence[DataFrame]) -> DataFrame:
    """``src_file, rows, first_line, last_line, loaded_at`` of unioned batches."""
    return (
        union_batches(batches)
        .groupBy("src_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("src_line").alias("first_line"),
            F.max("src_line").alias("last_line"),
            F.max("loaded_at").alias("loaded_at"),
        )
    )


def feed_quality_profile(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table: ``rows, lines, replayed, missing_keys, keys,
    repeated_keys, files``.

    Lines are distinct ``(src_file, src_line)``; a key is repeated when it is
    found on more than one distinct line, so padding and replays never make
    a key repeated. Per-key line counts are pre-aggregated per task.
    """
    parts = []
    for table, df in raw.items():
        key = clean_text(RAW_KEYS[table])
        lines = df.groupBy("src_file", "src_line").agg(
            F.count(F.lit(1)).alias("copies"), F.first(key, ignorenulls=True).alias("k")
        )
        per_key = lines.groupBy("k").agg(
            F.count(F.lit(1)).alias("n_lines"), F.sum("copies").alias("n_rows")
        )
        stats = per_key.agg(
            F.sum("n_rows").alias("rows"),
            F.sum("n_lines").alias("lines"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n_lines"))), F.lit(0)).alias(
                "missing_keys"
            ),
            F.count("k").alias("keys"),
            F.count_if(F.col("k").isNotNull() & (F.col("n_lines") > 1)).alias("repeated_keys"),
        ).withColumn("table_name", F.lit(table))
        files = df.agg(F.count_distinct("src_file").alias("files")).withColumn(
            "table_name", F.lit(table)
        )
        parts.append(
            stats.join(files, "table_name").select(
                "table_name",
                F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                (F.coalesce("rows", F.lit(0)) - F.coalesce("lines", F.lit(0)))
                .cast("long")
                .alias("replayed"),
                F.col("missing_keys").cast("long"),
                F.col("keys").cast("long"),
                F.col("repeated_keys").cast("long"),
                F.col("files").cast("long"),
            )
        )
    return union_batches(parts)


def quarantine_rejects(
    raw: Mapping[str, DataFrame], order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """``table_name, src_file, src_line, reason`` of every unused raw line.

    ``missing_key`` for lines without a key, ``superseded`` for keyed lines
    that are not the winning line of their key (first in source order; last
    for abstracts). The anti join runs on (key, file, line), so a hot key
    does not crowd one task.
    """
    parts = []
    for table, df in raw.items():
        key = clean_text(RAW_KEYS[table])
        lines = df.select(key.alias("k"), *order_by).distinct()
        keyed = lines.filter(F.col("k").isNotNull())
        pick = dedup_last if table == "raw_abstracts" else dedup_first
        winners = pick(keyed, ["k"], order_by, payload=[])
        superseded = keyed.join(winners, ["k", *order_by], "left_anti").select(
            *order_by, F.lit("superseded").alias("reason")
        )
        missing = lines.filter(F.col("k").isNull()).select(
            *order_by, F.lit("missing_key").alias("reason")
        )
        parts.append(
            superseded.unionByName(missing).select(
                F.lit(table).alias("table_name"), *order_by, "reason"
            )
        )
    return union_batches(parts)


def integrity_audit(
    patents: DataFrame,
    inventors: DataFrame,
    companies: DataFrame,
    relationships: DataFrame,
) -> DataFrame:
    """``table_name, check_name, violations`` of the declared constraints:
    primary keys, not-null columns and the bridge's foreign keys."""

    def foreign_key(col: str, dim: DataFrame) -> DataFrame:
        # Rows are counted per id first, so the join sees each id once.
        return (
            relationships.groupBy(col)
            .agg(F.count(F.lit(1)).alias("n"))
            .join(dim.select(col), col, "left_anti")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
            .select(
                F.lit("relationships").alias("table_name"),
                F.lit(f"foreign_key_{col}").alias("check_name"),
                "violations",
            )
        )

    bridge_ids = ["patent_id", "inventor_id", "company_id"]
    checks = [
        _key_and_nulls(patents, "patents", ["patent_id"], []),
        _key_and_nulls(inventors, "inventors", ["inventor_id"], ["name"]),
        _key_and_nulls(companies, "companies", ["company_id"], ["name"]),
        _key_and_nulls(relationships, "relationships", bridge_ids, bridge_ids),
        foreign_key("patent_id", patents),
        foreign_key("inventor_id", inventors),
        foreign_key("company_id", companies),
    ]
    return union_batches(checks).select(
        "table_name", "check_name", F.col("violations").cast("long")
    )


def _key_and_nulls(
    df: DataFrame, table: str, keys: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Violations of a table's primary key and not-null columns in one pass.

    The key's are rows less distinct non-null keys: each key adds its rows
    less one, and rows with a null key part count in full.
    """
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in required],
    )
    has_null = F.greatest(F.lit(False), *[F.col(k).isNull() for k in keys])
    found = {"primary_key": F.sum(F.when(has_null, F.col("n")).otherwise(F.col("n") - 1))}
    found |= {f"not_null_{c}": F.sum(f"null_{c}") for c in required}
    counted = per_key.agg(*[F.coalesce(v, F.lit(0)).alias(name) for name, v in found.items()])
    rows = [F.struct(F.lit(name).alias("check_name"), F.col(name).alias("violations")) for name in found]
    return counted.select(F.inline(F.array(*rows))).select(
        F.lit(table).alias("table_name"), "check_name", "violations"
    )


def location_resolution(raw_inventors: DataFrame, locations: DataFrame) -> DataFrame:
    """``outcome, lines, inventors``: how distinct inventor lines resolve."""
    # A line is (src_file, src_line); replays are copies, so projecting the
    # two ids before the distinct shuffles only what the outcome needs.
    lines = (
        raw_inventors.select(
            clean_text("inventor_id").alias("inventor_id"),
            clean_text("location_id").alias("location_id"),
            *SOURCE_ORDER,
        )
        .filter(F.col("inventor_id").isNotNull())
        .distinct()
    )
    known = locations.select("location_id", F.lit(True).alias("_known"))
    outcome = (
        F.when(F.col("location_id").isNull(), "missing_location")
        .when(F.col("_known").isNull(), "unknown_location")
        .otherwise("resolved")
    )
    return (
        lines.join(known, "location_id", "left")
        .select(outcome.alias("outcome"), "inventor_id")
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("inventor_id").alias("inventors"))
    )


def location_country_changes(
    raw_locations: DataFrame, order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """``location_id, first_country, other_country, lines``: locations whose
    later lines name another country than the winning first line, with the
    number of distinct lines naming each other country. A later line without
    a country names none, so it is no change. Audits the first-delivery-wins
    rule of the location lookup."""
    from grantlake.plans.cleaning import UNKNOWN_COUNTRY, location_lines

    lines = location_lines(raw_locations, order_by).distinct()
    first = dedup_first(lines, ["location_id"], order_by).select(
        "location_id", F.col("country").alias("first_country")
    )
    return (
        lines.join(first, "location_id")
        .filter((F.col("country") != F.col("first_country")) & (F.col("country") != UNKNOWN_COUNTRY))
        .groupBy("location_id", "first_country", F.col("country").alias("other_country"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def company_name_variants(
    raw_assignees: DataFrame, order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """``company_id, name, variant, lines``: for companies whose lines give
    more than one organisation spelling, each stripped spelling with the
    number of distinct lines using it; ``name`` is the clean name from the
    first line. Shows what the first-line rule hides."""
    from grantlake.plans.cleaning import company_records

    lines = raw_assignees.select(
        clean_text("assignee_id").alias("company_id"),
        clean_text("disambig_assignee_organization").alias("variant"),
        *order_by,
    ).filter(F.col("company_id").isNotNull() & F.col("variant").isNotNull()).distinct()
    per = lines.groupBy("company_id", "variant").agg(F.count(F.lit(1)).alias("lines"))
    several = per.groupBy("company_id").agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") > 1)
    names = company_records(raw_assignees, order_by).select("company_id", "name")
    return (
        per.join(several.select("company_id"), "company_id", "left_semi")
        .join(names, "company_id")
        .select("company_id", "name", "variant", "lines")
    )


def inventor_name_variants(
    raw_inventors: DataFrame, order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """``inventor_id, name, variant, lines``: for inventors whose lines
    spell the full name in more than one way (capitals, extra spaces), each
    spelling (first and last parts joined as in the clean name) with the
    number of distinct lines using it; ``name`` is the clean name. Lines
    without a name spell none."""
    from grantlake.plans.cleaning import UNKNOWN_INVENTOR, inventor_lines, inventor_records

    lines = (
        inventor_lines(raw_inventors, order_by)
        .filter(F.col("name") != UNKNOWN_INVENTOR)
        .select("inventor_id", F.col("name").alias("variant"), *order_by)
        .distinct()
    )
    per = lines.groupBy("inventor_id", "variant").agg(F.count(F.lit(1)).alias("lines"))
    several = per.groupBy("inventor_id").agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") > 1)
    names = inventor_records(raw_inventors, order_by).select("inventor_id", "name")
    return (
        per.join(several.select("inventor_id"), "inventor_id", "left_semi")
        .join(names, "inventor_id")
        .select("inventor_id", "name", "variant", "lines")
    )


def grant_lag(raw_patents: DataFrame, late_days: int = 365) -> DataFrame:
    """``landing_month, lines, mean_delay_days, max_delay_days, late_lines``:
    how many days after their grant date the distinct keyed patent lines
    with a usable date landed, per landing month (UTC, ``yyyy-MM``). Lines
    landing more than ``late_days`` after the grant count as late. Only
    sums and maxima, so a busy month is pre-aggregated in every task."""
    from grantlake.functions import iso_date

    # The UTC calendar day of the landing instant, independent of the
    # session time zone.
    landed = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    rows = (
        raw_patents.filter(clean_text("patent_id").isNotNull())
        .select(*SOURCE_ORDER, iso_date("patent_date").alias("filing_date"), landed.alias("landed"))
        .filter(F.col("filing_date").isNotNull())
        .distinct()
    )
    delay = F.datediff("landed", "filing_date")
    return (
        rows.select(F.date_format("landed", "yyyy-MM").alias("landing_month"), delay.alias("delay"))
        .groupBy("landing_month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("delay").alias("mean_delay_days"),
            F.max("delay").alias("max_delay_days"),
            F.count_if(F.col("delay") > late_days).alias("late_lines"),
        )
    )


def unusable_dates(patent_records: DataFrame) -> DataFrame:
    """``patent_id, raw_date`` of clean patents whose date could not be used."""
    return patent_records.filter(F.col("filing_date").isNull()).select("patent_id", "raw_date")


# ------------------------------------------------------------ SQL statements

_RAW_KEY_SQL = {t: clean_sql(k) for t, k in RAW_KEYS.items()}

KEY_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count({k}) AS kept, "
    f"count(*) - count({k}) AS dropped, count(DISTINCT {k}) AS keys FROM {t}"
    for t, k in _RAW_KEY_SQL.items()
)

FIRST_POSITIONS_SQL = f"""
SELECT patent_id, src_file, src_line FROM (
  SELECT {clean_sql('patent_id')} AS patent_id, src_file, src_line,
         row_number() OVER (PARTITION BY {clean_sql('patent_id')} ORDER BY src_file, src_line) AS rn
  FROM raw_patents) t
WHERE patent_id IS NOT NULL AND rn = 1
"""

LAST_POSITIONS_SQL = f"""
SELECT patent_id, src_file, src_line FROM (
  SELECT {clean_sql('patent_id')} AS patent_id, src_file, src_line,
         row_number() OVER (PARTITION BY {clean_sql('patent_id')}
                            ORDER BY src_file DESC, src_line DESC) AS rn
  FROM raw_abstracts) t
WHERE patent_id IS NOT NULL AND rn = 1
"""

DISTINCT_INVENTOR_LINES_SQL = """
SELECT DISTINCT patent_id, inventor_sequence, inventor_id, disambig_inventor_name_first,
       disambig_inventor_name_last, location_id, src_file, src_line, loaded_at
FROM raw_inventors
"""

BATCH_PROFILE_SQL = """
SELECT src_file, count(*) AS rows, min(src_line) AS first_line, max(src_line) AS last_line,
       max(loaded_at) AS loaded_at
FROM raw_patents GROUP BY src_file
"""

FEED_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT src_file, src_line FROM {t})) AS lines,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT src_file, src_line FROM {t})) AS replayed,
       (SELECT count(*) FROM (SELECT DISTINCT src_file, src_line FROM {t} WHERE {k} IS NULL)) AS missing_keys,
       (SELECT count(DISTINCT {k}) FROM {t}) AS keys,
       (SELECT count(*) FROM (SELECT k FROM (SELECT DISTINCT {k} AS k, src_file, src_line FROM {t}) x
                              WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(DISTINCT src_file) FROM {t}) AS files"""
    for t, k in _RAW_KEY_SQL.items()
)

QUARANTINE_REJECTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, src_file, src_line,
       CASE WHEN k IS NULL THEN 'missing_key' ELSE 'superseded' END AS reason
FROM (SELECT k, src_file, src_line,
             row_number() OVER (PARTITION BY k ORDER BY src_file {d}, src_line {d}) AS rn
      FROM (SELECT DISTINCT {k} AS k, src_file, src_line FROM {t}) x) y
WHERE k IS NULL OR rn > 1"""
    for t, k in _RAW_KEY_SQL.items()
    for d in (("DESC" if t == "raw_abstracts" else "ASC"),)
)

INTEGRITY_AUDIT_SQL = CLEAN_TABLES_SQL + """
SELECT 'patents' AS table_name, 'primary_key' AS check_name,
       (SELECT count(*) FROM clean_patents) - (SELECT count(DISTINCT patent_id) FROM clean_patents) AS violations
UNION ALL SELECT 'inventors', 'primary_key',
       (SELECT count(*) FROM clean_inventors) - (SELECT count(DISTINCT inventor_id) FROM clean_inventors)
UNION ALL SELECT 'inventors', 'not_null_name', (SELECT count(*) FROM clean_inventors WHERE name IS NULL)
UNION ALL SELECT 'companies', 'primary_key',
       (SELECT count(*) FROM clean_companies) - (SELECT count(DISTINCT company_id) FROM clean_companies)
UNION ALL SELECT 'companies', 'not_null_name', (SELECT count(*) FROM clean_companies WHERE name IS NULL)
UNION ALL SELECT 'relationships', 'primary_key',
       (SELECT count(*) FROM relationships) - (SELECT count(*) FROM (SELECT DISTINCT * FROM relationships))
UNION ALL SELECT 'relationships', 'not_null_patent_id', (SELECT count(*) FROM relationships WHERE patent_id IS NULL)
UNION ALL SELECT 'relationships', 'not_null_inventor_id', (SELECT count(*) FROM relationships WHERE inventor_id IS NULL)
UNION ALL SELECT 'relationships', 'not_null_company_id', (SELECT count(*) FROM relationships WHERE company_id IS NULL)
UNION ALL SELECT 'relationships', 'foreign_key_patent_id',
       (SELECT count(*) FROM relationships WHERE patent_id NOT IN (SELECT patent_id FROM clean_patents))
UNION ALL SELECT 'relationships', 'foreign_key_inventor_id',
       (SELECT count(*) FROM relationships WHERE inventor_id NOT IN (SELECT inventor_id FROM clean_inventors))
UNION ALL SELECT 'relationships', 'foreign_key_company_id',
       (SELECT count(*) FROM relationships WHERE company_id NOT IN (SELECT company_id FROM clean_companies))
"""

LOCATION_RESOLUTION_SQL = CLEAN_TABLES_SQL + f"""
, lines AS (
  SELECT {clean_sql('inventor_id')} AS inventor_id, {clean_sql('location_id')} AS location_id
  FROM (SELECT DISTINCT * FROM raw_inventors) r)
SELECT CASE WHEN l.location_id IS NULL THEN 'missing_location'
            WHEN c.location_id IS NULL THEN 'unknown_location' ELSE 'resolved' END AS outcome,
       count(*) AS lines, count(DISTINCT l.inventor_id) AS inventors
FROM lines l LEFT JOIN clean_locations c ON c.location_id = l.location_id
WHERE l.inventor_id IS NOT NULL
GROUP BY 1
"""

LOCATION_COUNTRY_CHANGES_SQL = CLEAN_TABLES_SQL + f"""
, lines AS (
  SELECT DISTINCT {clean_sql('location_id')} AS location_id,
         coalesce(upper({clean_sql('disambig_country', ('NA',))}), 'UNK') AS country,
         src_file, src_line
  FROM raw_locations)
SELECT l.location_id, c.country AS first_country, l.country AS other_country, count(*) AS lines
FROM lines l JOIN clean_locations c ON c.location_id = l.location_id
WHERE l.country <> c.country AND l.country <> 'UNK'
GROUP BY 1, 2, 3
"""

COMPANY_NAME_VARIANTS_SQL = CLEAN_TABLES_SQL + f"""
, lines AS (
  SELECT DISTINCT {clean_sql('assignee_id')} AS company_id,
         {clean_sql('disambig_assignee_organization')} AS variant, src_file, src_line
  FROM raw_assignees),
per AS (
  SELECT company_id, variant, count(*) AS lines FROM lines
  WHERE company_id IS NOT NULL AND variant IS NOT NULL GROUP BY 1, 2),
several AS (SELECT company_id FROM per GROUP BY 1 HAVING count(*) > 1)
SELECT p.company_id, c.name, p.variant, p.lines
FROM per p JOIN several s ON s.company_id = p.company_id
JOIN clean_companies c ON c.company_id = p.company_id
"""

INVENTOR_NAME_VARIANTS_SQL = CLEAN_TABLES_SQL + f"""
, lines AS (
  SELECT DISTINCT {clean_sql('inventor_id')} AS inventor_id,
         {full_name_sql('disambig_inventor_name_first', 'disambig_inventor_name_last')} AS full_name,
         src_file, src_line
  FROM raw_inventors),
per AS (
  SELECT inventor_id, full_name AS variant, count(*) AS lines
  FROM lines WHERE inventor_id IS NOT NULL AND full_name <> '' GROUP BY 1, 2),
several AS (SELECT inventor_id FROM per GROUP BY 1 HAVING count(*) > 1)
SELECT p.inventor_id, i.name, p.variant, p.lines
FROM per p JOIN several s ON s.inventor_id = p.inventor_id
JOIN clean_inventors i ON i.inventor_id = p.inventor_id
"""

GRANT_LAG_SQL = CLEAN_TABLES_SQL + f"""
, lines AS (
  SELECT DISTINCT src_file, src_line, {iso_date_sql('patent_date')} AS filing_date,
         strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m') AS landing_month,
         CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS landed
  FROM raw_patents WHERE {clean_sql('patent_id')} IS NOT NULL)
SELECT landing_month, count(*) AS lines,
       avg(landed - filing_date) AS mean_delay_days,
       CAST(max(landed - filing_date) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE landed - filing_date > 365) AS late_lines
FROM lines WHERE filing_date IS NOT NULL GROUP BY landing_month
"""

UNUSABLE_DATES_SQL = CLEAN_TABLES_SQL + """
SELECT patent_id, raw_date FROM patent_lines WHERE filing_date IS NULL
"""


# Delivery headers of each raw table, in file order.
FEED_HEADERS = {
    "raw_patents": (
        "patent_id", "patent_type", "patent_date", "patent_title", "wipo_kind", "num_claims",
    ),
    "raw_abstracts": ("patent_id", "patent_abstract"),
    "raw_inventors": (
        "patent_id", "inventor_sequence", "inventor_id", "disambig_inventor_name_first",
        "disambig_inventor_name_last", "location_id",
    ),
    "raw_assignees": (
        "patent_id", "assignee_sequence", "assignee_id", "assignee_type",
        "disambig_assignee_individual_name_first", "disambig_assignee_individual_name_last",
        "disambig_assignee_organization",
    ),
    "raw_locations": (
        "location_id", "disambig_city", "disambig_state", "disambig_country", "latitude",
        "longitude",
    ),
}

MISSING_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column, "
    f"count(*) FILTER (WHERE {missing_sql(c, ('NA',) if c in COUNTRY_COLUMNS else ())}) AS missing "
    f"FROM {t}"
    for t, cols in FEED_HEADERS.items()
    for c in cols
)


def replays_by_file(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per delivery file, how many of its lines landed more than once.

    Returns ``table_name, src_file, lines`` (distinct), ``replayed_lines`` and
    ``extra_rows`` (rows beyond one per line), files without replays included.
    """
    parts = []
    for table, df in raw.items():
        lines = df.groupBy("src_file", "src_line").agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            lines.groupBy(F.lit(table).alias("table_name"), "src_file").agg(
                F.count(F.lit(1)).alias("lines"), F.count_if(F.col("n") > 1).alias("replayed_lines"), F.sum(F.col("n") - 1).alias("extra_rows")
            )
        )
    return union_batches(parts)


REPLAYS_BY_FILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, src_file, count(*) AS lines, count(*) FILTER (n > 1) AS replayed_lines, "
    f"CAST(sum(n - 1) AS BIGINT) AS extra_rows "
    f"FROM (SELECT src_file, src_line, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY src_file"
    for t in RAW_TABLES.values()
)
