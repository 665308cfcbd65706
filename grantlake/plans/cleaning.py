"""Raw feeds to clean tables and the patent x inventor x company bridge.

Every cleaner takes a raw feed DataFrame (the delivery's own headers plus
the landing columns) and returns a key-unique clean table. "First" and
"last" mean source order, ``(src_file, src_line)`` by default; ``order_by``
accepts any other sequence columns. Winning rows are picked whole with an
aggregate (see :func:`grantlake.operators.dedup.pick_by_order`), which
pre-reduces every key on the map side, so hot keys stay cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.functions import clean_text, full_name, iso_date
from grantlake.operators.columns import ensure_columns, standardize_columns
from grantlake.operators.dedup import dedup_first, dedup_last
from grantlake.plans.sql_text import CLEAN_TABLES_SQL, clean_sql
from grantlake.schemas import (
    ABSTRACT_ID_HEADER,
    ABSTRACT_TEXT_HEADERS,
    COLUMN_ALIASES,
    COUNTRY_KEEP,
    INDIVIDUAL_FIRST,
    INDIVIDUAL_LAST,
    LANDING_COLUMNS,
    SOURCE_ORDER,
    UNKNOWN_COMPANY,
    UNKNOWN_COUNTRY,
    UNKNOWN_INVENTOR,
    UNKNOWN_TITLE,
)


def _conformed(
    raw: DataFrame, feed: str, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    df = standardize_columns(raw, COLUMN_ALIASES[feed], passthrough=LANDING_COLUMNS)
    return ensure_columns(df, columns, keep=order_by)


# ---------------------------------------------------------------- locations


def location_lines(
    raw_locations: DataFrame, order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Every keyed location line: ``location_id, country`` and the order."""
    df = _conformed(raw_locations, "locations", ("location_id", "country"), order_by)
    return df.select(
        clean_text("location_id").alias("location_id"),
        F.coalesce(
            F.upper(clean_text("country", keep=COUNTRY_KEEP)), F.lit(UNKNOWN_COUNTRY)
        ).alias("country"),
        *order_by,
    ).filter(F.col("location_id").isNotNull())


def location_records(
    raw_locations: DataFrame, order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """First line per stripped location id, with the source position."""
    rows = location_lines(raw_locations, order_by)
    return dedup_first(rows, ["location_id"], order_by)


def clean_locations(
    raw_locations: DataFrame, order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """``location_id, country``: upper-cased code, UNK when missing, NA kept."""
    return location_records(raw_locations, order_by).select("location_id", "country")


# ---------------------------------------------------------------- abstracts


def abstract_lines(
    raw_abstracts: DataFrame, order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Every keyed abstract line: ``patent_id, abstract`` and the order."""
    cols = set(raw_abstracts.columns)
    text = next((h for h in ABSTRACT_TEXT_HEADERS if h in cols), None)
    text_col = F.col(text) if text else F.lit(None).cast("string")
    pid = (
        clean_text(ABSTRACT_ID_HEADER)
        if ABSTRACT_ID_HEADER in cols
        else F.lit(None).cast("string")
    )
    return raw_abstracts.select(
        pid.alias("patent_id"),
        F.coalesce(clean_text(text_col), F.lit("")).alias("abstract"),
        *order_by,
    ).filter(F.col("patent_id").isNotNull())


def clean_abstracts(
    raw_abstracts: DataFrame, order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """``patent_id, abstract``: the last delivered line per id wins, even if
    its abstract is empty; the text is stripped, inner content kept."""
    lines = abstract_lines(raw_abstracts, order_by)
    return dedup_last(lines, ["patent_id"], order_by).select("patent_id", "abstract")


def abstract_length_lookup(
    raw_abstracts: DataFrame, order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """``patent_id, abstract_length`` of the winning abstract line.

    The length is taken before the shuffle, so only a number per line moves
    instead of the text, which is the bulk of the feed.
    """
    lines = abstract_lines(raw_abstracts, order_by).select(
        "patent_id", F.length("abstract").alias("abstract_length"), *order_by
    )
    return dedup_last(lines, ["patent_id"], order_by).select(
        "patent_id", "abstract_length"
    )


# ---------------------------------------------------------------- patents


def patent_lines(
    raw_patents: DataFrame,
    order_by: Sequence[str] = SOURCE_ORDER,
    date_formats: tuple[str, ...] = (),
) -> DataFrame:
    """Every keyed patent line, cleaned field by field (no dedup).

    Columns: ``patent_id, title, filing_date, year, raw_date, inline_abstract,
    patent_type, num_claims`` and the order columns. ``raw_date`` is the date
    text exactly as delivered; ``num_claims`` is null unless it is digits.
    ``date_formats`` lists extra date patterns accepted besides ISO dates. ``year`` comes from a source column named ``year`` if the
    feed has one, else from the date. Row-level only, so it also runs on a
    stream.
    """
    has_year = "year" in raw_patents.columns
    extra = [c for c in ("patent_type", "num_claims") if c in raw_patents.columns]
    df = _conformed(
        raw_patents,
        "patents",
        ("patent_id", "title", "abstract", "filing_date") + (("year",) if has_year else ()),
        list(order_by) + extra,
    )
    date = iso_date("filing_date", date_formats)
    year = (
        clean_text("year").try_cast("double").try_cast("int")
        if has_year
        else F.year(date).cast("int")
    )
    rows = df.select(
        clean_text("patent_id").alias("patent_id"),
        F.coalesce(clean_text("title"), F.lit(UNKNOWN_TITLE)).alias("title"),
        date.alias("filing_date"),
        year.alias("year"),
        F.col("filing_date").alias("raw_date"),
        clean_text("abstract").alias("inline_abstract"),
        _optional_text(df, "patent_type").alias("patent_type"),
        _claims(df).alias("num_claims"),
        *order_by,
    ).filter(F.col("patent_id").isNotNull())
    return rows


def _optional_text(raw: DataFrame, name: str):
    return clean_text(name) if name in raw.columns else F.lit(None).cast("string")


def _claims(raw: DataFrame):
    if "num_claims" not in raw.columns:
        return F.lit(None).cast("int")
    c = clean_text("num_claims")
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("int"))


def patent_records(
    raw_patents: DataFrame,
    order_by: Sequence[str] = SOURCE_ORDER,
    date_formats: tuple[str, ...] = (),
) -> DataFrame:
    """First line per stripped patent id, before abstracts are attached
    (columns of :func:`patent_lines`)."""
    lines = patent_lines(raw_patents, order_by, date_formats)
    return dedup_first(lines, ["patent_id"], order_by)


def patent_ids(raw_patents: DataFrame) -> DataFrame:
    """``patent_id``: the distinct stripped ids of keyed patent lines, i.e.
    the keys of the clean patents table."""
    df = standardize_columns(raw_patents, COLUMN_ALIASES["patents"], passthrough=LANDING_COLUMNS)
    if "patent_id" not in df.columns:
        return raw_patents.sparkSession.createDataFrame([], "patent_id string")
    return (
        df.select(clean_text("patent_id").alias("patent_id"))
        .filter(F.col("patent_id").isNotNull())
        .distinct()
    )


def attach_abstracts(
    patents: DataFrame, abstracts: DataFrame, keep_inline: bool = True
) -> DataFrame:
    """Add ``abstract``: the lookup's text, else the feed's own, else "".

    Both sides are large and keyed on ``patent_id``; the join is a shuffle
    join. ``keep_inline=False`` ignores an abstract delivered in the patent
    feed itself.
    """
    inline = (
        F.col("inline_abstract")
        if keep_inline and "inline_abstract" in patents.columns
        else F.lit(None).cast("string")
    )
    joined = patents.join(
        abstracts.select("patent_id", F.col("abstract").alias("_lookup")),
        "patent_id",
        "left",
    )
    return joined.withColumn(
        "abstract", F.coalesce(F.col("_lookup"), inline, F.lit(""))
    ).drop("_lookup")


def clean_patents(
    raw_patents: DataFrame,
    abstracts: DataFrame,
    order_by: Sequence[str] = SOURCE_ORDER,
    date_formats: tuple[str, ...] = (),
) -> DataFrame:
    """``patent_id, title, abstract, filing_date, year``, one row per id.

    The first line in source order supplies every patent field; later
    corrections are ignored. ``abstracts`` is :func:`clean_abstracts`.
    """
    recs = patent_records(raw_patents, order_by, date_formats)
    return attach_abstracts(recs, abstracts).select(
        "patent_id", "title", "abstract", "filing_date", "year"
    )


# ---------------------------------------------------------------- inventors


def inventor_lines(
    raw_inventors: DataFrame, order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Every keyed inventor line: ``inventor_id, name, own_country,
    location_id`` plus the order columns.

    ``name`` is the feed's full-name column if present and not missing,
    else first and last parts joined by one space, else Unknown Inventor.
    """
    cols = ("inventor_id", "name_first", "name_last", "name", "country", "location_id")
    df = _conformed(raw_inventors, "inventors", cols, order_by)
    built = full_name("name_first", "name_last")
    name = F.coalesce(
        clean_text("name"), F.when(built != F.lit(""), built), F.lit(UNKNOWN_INVENTOR)
    )
    rows = df.select(
        clean_text("inventor_id").alias("inventor_id"),
        name.alias("name"),
        F.upper(clean_text("country", keep=COUNTRY_KEEP)).alias("own_country"),
        clean_text("location_id").alias("location_id"),
        *order_by,
    ).filter(F.col("inventor_id").isNotNull())
    return rows


def inventor_records(
    raw_inventors: DataFrame, order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """First line per stripped inventor id (columns of :func:`inventor_lines`)."""
    return dedup_first(inventor_lines(raw_inventors, order_by), ["inventor_id"], order_by)


def resolve_country(records: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``country``: the row's own country, else its location's, else UNK.

    ``locations`` is :func:`clean_locations`. Null location ids never match.
    """
    joined = records.join(
        locations.select("location_id", F.col("country").alias("_loc_country")),
        "location_id",
        "left",
    )
    own = (
        F.col("own_country")
        if "own_country" in records.columns
        else F.lit(None).cast("string")
    )
    return joined.withColumn(
        "country", F.coalesce(own, F.col("_loc_country"), F.lit(UNKNOWN_COUNTRY))
    ).drop("_loc_country")


def clean_inventors(
    raw_inventors: DataFrame,
    locations: DataFrame,
    order_by: Sequence[str] = SOURCE_ORDER,
) -> DataFrame:
    """``inventor_id, name, country`` from each inventor's first line."""
    recs = inventor_records(raw_inventors, order_by)
    return resolve_country(recs, locations).select("inventor_id", "name", "country")


# ---------------------------------------------------------------- companies


def company_lines(
    raw_assignees: DataFrame,
    order_by: Sequence[str] = SOURCE_ORDER,
    individual_fallback: bool = True,
) -> DataFrame:
    """Every keyed assignee line: ``company_id, name, assignee_type,
    organization`` and the order.

    The name is the organisation, else (per row) the individual's first and
    last name, else Unknown Company.
    """
    df = standardize_columns(
        raw_assignees, COLUMN_ALIASES["companies"], passthrough=LANDING_COLUMNS
    )
    extra = ["assignee_type"] if "assignee_type" in df.columns else []
    df = ensure_columns(
        df, ("company_id", "name", INDIVIDUAL_FIRST, INDIVIDUAL_LAST), keep=list(order_by) + extra
    )
    person = full_name(INDIVIDUAL_FIRST, INDIVIDUAL_LAST)
    fallback = (
        F.when(person != F.lit(""), person)
        if individual_fallback
        else F.lit(None).cast("string")
    )
    rows = df.select(
        clean_text("company_id").alias("company_id"),
        F.coalesce(clean_text("name"), fallback, F.lit(UNKNOWN_COMPANY)).alias("name"),
        _optional_text(df, "assignee_type").alias("assignee_type"),
        clean_text("name").alias("organization"),
        *order_by,
    ).filter(F.col("company_id").isNotNull())
    return rows


def company_records(
    raw_assignees: DataFrame,
    order_by: Sequence[str] = SOURCE_ORDER,
    individual_fallback: bool = True,
) -> DataFrame:
    """First line per stripped company id (columns of :func:`company_lines`)."""
    rows = company_lines(raw_assignees, order_by, individual_fallback)
    return dedup_first(rows, ["company_id"], order_by)


def clean_companies(
    raw_assignees: DataFrame,
    order_by: Sequence[str] = SOURCE_ORDER,
    individual_fallback: bool = True,
) -> DataFrame:
    """``company_id, name`` from each company's first assignee line."""
    recs = company_records(raw_assignees, order_by, individual_fallback)
    return recs.select("company_id", "name")


# ---------------------------------------------------------------- pairs, bridge


def _pairs(raw: DataFrame, feed: str, id_name: str) -> DataFrame:
    df = standardize_columns(raw, COLUMN_ALIASES[feed], passthrough=LANDING_COLUMNS)
    if "patent_id" not in df.columns or id_name not in df.columns:
        return raw.sparkSession.createDataFrame(
            [], f"patent_id string, {id_name} string"
        )
    return (
        df.select(
            clean_text("patent_id").alias("patent_id"),
            clean_text(id_name).alias(id_name),
        )
        .dropna()
    )


def inventor_pair_lines(raw_inventors: DataFrame) -> DataFrame:
    """``(patent_id, inventor_id)`` of every inventor line that has both."""
    return _pairs(raw_inventors, "inventors", "inventor_id")


def company_pair_lines(raw_assignees: DataFrame) -> DataFrame:
    """``(patent_id, company_id)`` of every assignee line that has both."""
    return _pairs(raw_assignees, "companies", "company_id")


def inventor_pairs(raw_inventors: DataFrame) -> DataFrame:
    """Distinct ``(patent_id, inventor_id)`` of the inventor lines."""
    return inventor_pair_lines(raw_inventors).distinct()


def company_pairs(raw_assignees: DataFrame) -> DataFrame:
    """Distinct ``(patent_id, company_id)`` of the assignee lines."""
    return company_pair_lines(raw_assignees).distinct()


def build_relationships(inv_pairs: DataFrame, comp_pairs: DataFrame) -> DataFrame:
    """The bridge: every inventor of a patent with every company of it.

    Distinct inputs give distinct triples, so no final distinct is needed;
    a patent with m inventors and n companies gives m x n rows. Adaptive
    execution splits a patent whose rows crowd one partition.
    """
    return inv_pairs.join(comp_pairs, "patent_id").select(
        "patent_id", "inventor_id", "company_id"
    )


__all__ = [
    "abstract_length_lookup",
    "attach_abstracts",
    "build_relationships",
    "clean_abstracts",
    "clean_companies",
    "clean_inventors",
    "clean_locations",
    "clean_patents",
    "company_pairs",
    "company_records",
    "inventor_pairs",
    "inventor_records",
    "location_records",
    "patent_records",
    "resolve_country",
]


# ------------------------------------------------------------ SQL statements
# The same clean tables stated in plain SQL (DuckDB dialect), for tests.

CLEAN_LOCATIONS_SQL = CLEAN_TABLES_SQL + "SELECT location_id, country FROM clean_locations"
CLEAN_ABSTRACTS_SQL = CLEAN_TABLES_SQL + "SELECT patent_id, abstract FROM clean_abstracts"
CLEAN_PATENTS_SQL = CLEAN_TABLES_SQL + (
    "SELECT patent_id, title, abstract, filing_date, year FROM clean_patents"
)
CLEAN_INVENTORS_SQL = CLEAN_TABLES_SQL + "SELECT inventor_id, name, country FROM clean_inventors"
CLEAN_COMPANIES_SQL = CLEAN_TABLES_SQL + "SELECT company_id, name FROM clean_companies"
INVENTOR_PAIRS_SQL = CLEAN_TABLES_SQL + "SELECT patent_id, inventor_id FROM inventor_pairs"
COMPANY_PAIRS_SQL = CLEAN_TABLES_SQL + "SELECT patent_id, company_id FROM company_pairs"
RELATIONSHIPS_SQL = CLEAN_TABLES_SQL + (
    "SELECT patent_id, inventor_id, company_id FROM relationships"
)
ATTACHED_ABSTRACTS_SQL = CLEAN_TABLES_SQL + "SELECT patent_id, abstract FROM clean_patents"
RESOLVED_LOCATIONS_SQL = CLEAN_TABLES_SQL + f"""
, ids AS (SELECT DISTINCT {clean_sql('location_id')} AS location_id FROM raw_inventors)
SELECT ids.location_id, coalesce(l.country, 'UNK') AS country
FROM ids LEFT JOIN clean_locations l ON l.location_id = ids.location_id
WHERE ids.location_id IS NOT NULL
"""
NAMED_BRIDGE_SQL = CLEAN_TABLES_SQL + """
SELECT r.patent_id, r.inventor_id, r.company_id, i.name AS inventor_name,
       c.name AS company_name, i.country
FROM relationships r
JOIN clean_inventors i ON i.inventor_id = r.inventor_id
JOIN clean_companies c ON c.company_id = r.company_id
"""
LABELED_BRIDGE_SQL = CLEAN_TABLES_SQL + """
SELECT r.patent_id, r.inventor_id, r.company_id, i.name AS inventor_name, i.country
FROM relationships r LEFT JOIN clean_inventors i ON i.inventor_id = r.inventor_id
"""
