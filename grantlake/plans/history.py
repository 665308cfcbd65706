"""Every state a patent's row has had, and when it held."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlake.plans import cleaning as C
from grantlake.plans.sql_text import CLEAN_TABLES_SQL, clean_sql, iso_date_sql
from grantlake.schemas import SOURCE_ORDER

ORDER = list(SOURCE_ORDER)
STATE = ("title", "abstract", "filing_date")


def patent_history(raw_patents: DataFrame, raw_abstracts: DataFrame) -> DataFrame:
    """``patent_id, valid_from, valid_to, title, abstract, filing_date``.

    At any moment the last landed line in source order supplies a patent's title
    and date, and the last landed abstract line its abstract (empty before the
    first). A row is one longest period without a change: ``valid_from`` is its
    first moment and ``valid_to`` the next period's, null for the current one. A
    patent exists from its first line in ``raw_patents``.

    Lines are first reduced to one per patent and landing time, so a patent's
    timeline is never longer than the number of deliveries.
    """
    record = F.struct(*ORDER, "title", "filing_date")
    text = F.struct(*ORDER, "abstract")
    patents = C.patent_lines(raw_patents, [*ORDER, "loaded_at"]).groupBy("patent_id", "loaded_at").agg(F.max(record).alias("record"))
    abstracts = C.abstract_lines(raw_abstracts, [*ORDER, "loaded_at"]).groupBy("patent_id", "loaded_at").agg(F.max(text).alias("text"))
    moments = patents.join(abstracts, ["patent_id", "loaded_at"], "full")
    timeline = Window.partitionBy("patent_id").orderBy("loaded_at")
    upto = timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = (
        moments.select("patent_id", "loaded_at", F.max("record").over(upto).alias("record"), F.max("text").over(upto).alias("text"))
        .where("record is not null")
        .select(
            "patent_id",
            F.col("loaded_at").alias("valid_from"),
            F.struct("record.title", F.coalesce("text.abstract", F.lit("")).alias("abstract"), "record.filing_date").alias("state"),
        )
    )
    timeline = Window.partitionBy("patent_id").orderBy("valid_from")
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(timeline))
    return (
        states.withColumn("changed", changed)
        .where("changed")
        .select("patent_id", "valid_from", F.lead("valid_from").over(timeline).alias("valid_to"), *[F.col(f"state.{c}").alias(c) for c in STATE])
    )


def write_patent_history(raw_patents: DataFrame, raw_abstracts: DataFrame, path: str) -> DataFrame:
    """Write the history table to ``path``, in place of an earlier one, and read it back."""
    history = patent_history(raw_patents, raw_abstracts)
    history.write.mode("overwrite").parquet(path)
    return raw_patents.sparkSession.read.schema(history.schema).parquet(path)


def patents_as_of(history: DataFrame, moment: datetime | Column) -> DataFrame:
    """The patents table as it was at ``moment``: ``patent_id`` and the state's columns."""
    at = moment if isinstance(moment, Column) else F.lit(moment)
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).select("patent_id", *STATE)


# ------------------------------------------------------------ SQL statement

PATENT_HISTORY_SQL = CLEAN_TABLES_SQL + f"""
, p AS (
  SELECT DISTINCT {clean_sql('patent_id')} AS patent_id, loaded_at, src_file, src_line,
         coalesce({clean_sql('patent_title')}, 'Unknown Title') AS title, {iso_date_sql('patent_date')} AS filing_date
  FROM raw_patents WHERE {clean_sql('patent_id')} IS NOT NULL),
a AS (
  SELECT DISTINCT {clean_sql('patent_id')} AS patent_id, loaded_at, src_file, src_line,
         coalesce({clean_sql('patent_abstract')}, '') AS abstract
  FROM raw_abstracts WHERE {clean_sql('patent_id')} IS NOT NULL),
moments AS (SELECT patent_id, loaded_at FROM p UNION SELECT patent_id, loaded_at FROM a),
pat AS (
  SELECT m.patent_id, m.loaded_at, p.title, p.filing_date FROM moments m
  JOIN p ON p.patent_id = m.patent_id AND p.loaded_at <= m.loaded_at
  QUALIFY row_number() OVER (PARTITION BY m.patent_id, m.loaded_at ORDER BY p.src_file DESC, p.src_line DESC) = 1),
txt AS (
  SELECT m.patent_id, m.loaded_at, a.abstract FROM moments m
  JOIN a ON a.patent_id = m.patent_id AND a.loaded_at <= m.loaded_at
  QUALIFY row_number() OVER (PARTITION BY m.patent_id, m.loaded_at ORDER BY a.src_file DESC, a.src_line DESC) = 1),
states AS (
  SELECT patent_id, loaded_at, title, coalesce(abstract, '') AS abstract, filing_date
  FROM pat LEFT JOIN txt USING (patent_id, loaded_at)),
marked AS (
  SELECT *, row_number() OVER w AS nth, lag(title) OVER w AS t, lag(abstract) OVER w AS x, lag(filing_date) OVER w AS d
  FROM states WINDOW w AS (PARTITION BY patent_id ORDER BY loaded_at))
SELECT patent_id, loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY patent_id ORDER BY loaded_at) AS valid_to,
       title, abstract, filing_date
FROM marked WHERE nth = 1 OR title <> t OR abstract <> x OR filing_date IS DISTINCT FROM d
"""
