"""One nested document per patent, for a search index or an API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.functions.text import clean_text, strip
from grantlake.operators.columns import ensure_columns, standardize_columns
from grantlake.operators.joins import label_with_dimension
from grantlake.plans.sql_text import CLEAN_TABLES_SQL, clean_sql, strip_sql
from grantlake.schemas import COLUMN_ALIASES, LANDING_COLUMNS

#: Place of a party whose lines give no usable sequence: after all that do.
LAST_PLACE = 1_000_000_000


def listed_parties(raw: DataFrame, feed: str, party: str, sequence: str) -> DataFrame:
    """``patent_id, <party>, place``: a feed's distinct pairs and where each is listed.

    The place is the smallest ``sequence`` of the pair's lines. A sequence is 1 to 9
    digits; without one the party comes last.
    """
    df = standardize_columns(raw, COLUMN_ALIASES[feed], passthrough=(*LANDING_COLUMNS, sequence))
    df = ensure_columns(df, ("patent_id", party, sequence))
    place = F.when(strip(sequence).rlike("^[0-9]{1,9}$"), strip(sequence).try_cast("int"))
    return (
        df.select(clean_text("patent_id").alias("patent_id"), clean_text(party).alias(party), F.coalesce(place, F.lit(LAST_PLACE)).alias("place"))
        .where(F.col("patent_id").isNotNull() & F.col(party).isNotNull())
        .groupBy("patent_id", party)
        .agg(F.min("place").alias("place"))
    )


def _lists(listed: DataFrame, dimension: DataFrame, party: str, columns: tuple[str, ...], name: str) -> DataFrame:
    """``patent_id, <name>``: each patent's parties in their listed order."""
    entry = F.struct("place", party, *columns)
    ordered = F.array_sort(F.collect_list(entry))
    plain = lambda e: F.struct(*[e[c].alias(c) for c in (party, *columns)])
    return label_with_dimension(listed, dimension, party, columns).groupBy("patent_id").agg(F.transform(ordered, plain).alias(name))


def patent_documents(patents: DataFrame, inventor_places: DataFrame, company_places: DataFrame, inventors: DataFrame, companies: DataFrame) -> DataFrame:
    """``patents`` with ``inventors`` and ``companies``, lists in the feeds' own order.

    The places are :func:`listed_parties` of the two feeds. Ties go by id. A patent
    without inventors or companies has an empty list.
    """
    return (
        patents.join(_lists(inventor_places, inventors, "inventor_id", ("name", "country"), "inventors"), "patent_id", "left")
        .join(_lists(company_places, companies, "company_id", ("name",), "companies"), "patent_id", "left")
        .withColumn("inventors", F.coalesce("inventors", F.array()))
        .withColumn("companies", F.coalesce("companies", F.array()))
    )


def write_documents(documents: DataFrame, path: str) -> DataFrame:
    """Write one UTF-8 JSON document per line, null fields included, and read them back."""
    documents.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return documents.sparkSession.read.schema(documents.schema).json(path)


# ------------------------------------------------------------ SQL statement


def _places_sql(table: str, party: str, sequence: str) -> str:
    digits = strip_sql(sequence)
    return f"""
  SELECT {clean_sql('patent_id')} AS patent_id, {clean_sql(party)} AS id,
         coalesce(min(CASE WHEN regexp_full_match({digits}, '[0-9]{{1,9}}') THEN CAST({digits} AS INTEGER) END), {LAST_PLACE}) AS place
  FROM {table} WHERE {clean_sql('patent_id')} IS NOT NULL AND {clean_sql(party)} IS NOT NULL GROUP BY ALL"""


PATENT_DOCUMENTS_SQL = CLEAN_TABLES_SQL + f"""
, inventor_places AS ({_places_sql('raw_inventors', 'inventor_id', 'inventor_sequence')}),
company_places AS ({_places_sql('raw_assignees', 'assignee_id', 'assignee_sequence')}),
people AS (
  SELECT patent_id, list(row(id, name, country) ORDER BY place, id) AS inventors
  FROM inventor_places JOIN clean_inventors ON inventor_id = id GROUP BY patent_id),
firms AS (
  SELECT patent_id, list(row(id, name) ORDER BY place, id) AS companies
  FROM company_places JOIN clean_companies ON company_id = id GROUP BY patent_id)
SELECT p.patent_id, title, abstract, filing_date, year, coalesce(inventors, []) AS inventors, coalesce(companies, []) AS companies
FROM clean_patents p LEFT JOIN people USING (patent_id) LEFT JOIN firms USING (patent_id)
"""
