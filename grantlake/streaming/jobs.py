"""Streaming maintenance of clean tables, the bridge and figures.

Each job reads landed raw files as a file stream (``maxFilesPerTrigger``
bounds a micro-batch), and a ``foreachBatch`` sink brings Parquet tables up to
date (see :mod:`grantlake.streaming.state`). Merges are by source
position, so files may arrive in any order and a late line is never
dropped: no watermark is used because corrections can land years after
their grant week. Progress is kept in the checkpoint folder; a restarted
job resumes with the first unfinished micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlake.functions import clean_text, full_name
from grantlake.operators.ranking import top_k
from grantlake.plans import cleaning as C
from grantlake.schemas import (
    INDIVIDUAL_FIRST,
    INDIVIDUAL_LAST,
    SOURCE_ORDER,
    UNKNOWN_COMPANY,
)
from grantlake.session import few_listing_tasks
from grantlake.streaming.state import (
    all_deltas,
    append_newest,
    newest_rows,
    run_to_end,
    write_delta,
)

ORDER = list(SOURCE_ORDER)
CLEAN_PATENTS = "patent_id string, title string, abstract string, filing_date date, year int"


def file_stream(
    spark: SparkSession, folder: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """Landed Parquet files of one raw feed as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    with few_listing_tasks(spark):
        return reader.parquet(folder)


def _tag(df: DataFrame, feed: str, columns: dict[str, str]) -> DataFrame:
    cols = [F.lit(feed).alias("feed")]
    for name, typ in columns.items():
        cols.append(F.col(name) if name in df.columns else F.lit(None).cast(typ).alias(name))
    return df.select(*cols)


# ------------------------------------------------------------ abstracts


def latest_abstracts(
    spark: SparkSession,
    abstracts_dir: str,
    feed_schema: T.StructType,
    state_root: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Keep the abstract lookup current; the last line in source order wins.

    Spark's state store holds each id's winning line, so a micro-batch reads
    only its own files and appends the ids that they touch.

    Returns the lookup (``patent_id, abstract``) after all landed files.
    """
    root = f"{state_root.rstrip('/')}/abstracts"
    schema = "patent_id string, abstract string"
    lines = C.abstract_lines(file_stream(spark, abstracts_dir, feed_schema, max_files), ORDER)
    latest = (
        lines.groupBy("patent_id")
        .agg(F.max(F.struct(*ORDER, "abstract")).alias("line"))
        .select("patent_id", "line.abstract")
    )

    def save(rows: DataFrame, batch_id: int) -> None:
        append_newest(rows, root, batch_id, schema, "patent_id")

    run_to_end(spark, latest.writeStream.outputMode("update").foreachBatch(save), checkpoint)
    return newest_rows(spark, root, schema, "patent_id")


# ------------------------------------------------------------ clean patents

_PATENT_STREAM_COLS = {
    "patent_id": "string",
    "title": "string",
    "filing_date": "date",
    "year": "int",
    "raw_date": "string",
    "inline_abstract": "string",
    "patent_type": "string",
    "num_claims": "int",
    "abstract": "string",
    "src_file": "string",
    "src_line": "bigint",
}


def clean_patents_stream(
    spark: SparkSession,
    patents_dir: str,
    patents_schema: T.StructType,
    abstracts_dir: str,
    abstracts_schema: T.StructType,
    state_root: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain clean patents from the patent and abstract streams.

    Both feeds run in one query (a union) grouped by patent. Spark's state
    store holds each patent's first record line and last abstract line, so a
    micro-batch reads only its own files and appends the patents that they
    touch. Returns the clean patents after all landed files.
    """
    root = f"{state_root.rstrip('/')}/patents"

    def save(rows: DataFrame, batch_id: int) -> None:
        append_newest(rows, root, batch_id, CLEAN_PATENTS, "patent_id")

    pat_stream = C.patent_lines(file_stream(spark, patents_dir, patents_schema, max_files), ORDER)
    abs_stream = C.abstract_lines(
        file_stream(spark, abstracts_dir, abstracts_schema, max_files), ORDER
    )
    both = _tag(pat_stream, "patents", _PATENT_STREAM_COLS).unionByName(
        _tag(abs_stream, "abstracts", _PATENT_STREAM_COLS)
    )
    record = F.struct(*ORDER, "title", "filing_date", "year", "inline_abstract")
    text = F.struct(*ORDER, "abstract")
    patents = (
        both.groupBy("patent_id")
        .agg(
            F.min(F.when(F.col("feed") == "patents", record)).alias("record"),
            F.max(F.when(F.col("feed") == "abstracts", text)).alias("text"),
        )
        .where(F.col("record").isNotNull())
        .select(
            "patent_id",
            "record.title",
            F.coalesce("text.abstract", "record.inline_abstract", F.lit("")).alias("abstract"),
            "record.filing_date",
            "record.year",
        )
    )
    run_to_end(spark, patents.writeStream.outputMode("update").foreachBatch(save), checkpoint)
    return newest_rows(spark, root, CLEAN_PATENTS, "patent_id")


# ------------------------------------------------------------ bridge

_PAIR = "patent_id string, party_id string"
BRIDGE = "patent_id string, inventor_id string, company_id string"


def _as(pairs: DataFrame, name: str) -> DataFrame:
    return pairs.withColumnRenamed("party_id", name)


def _pair_lines(stream: DataFrame, id_header: str) -> DataFrame:
    return stream.select(
        clean_text("patent_id").alias("patent_id"), clean_text(id_header).alias("party_id")
    ).dropna()


def bridge_stream(
    spark: SparkSession,
    inventors_dir: str,
    inventors_schema: T.StructType,
    assignees_dir: str,
    assignees_schema: T.StructType,
    state_root: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain the bridge as inventor and assignee lines stream in.

    Spark's state store holds every distinct pair of either feed, and a new pair
    is joined to the other feed's pairs of its patent there. So a micro-batch
    reads only its own files, whatever came before, and each triple appears once.
    State is kept without a time limit, because a patent's lines may arrive years
    apart. A batch's triples are appended to the relationships table as its delta.
    Returns all triples.
    """
    root = f"{state_root.rstrip('/')}/relationships"
    inventors = _pair_lines(file_stream(spark, inventors_dir, inventors_schema, max_files), "inventor_id")
    assignees = _pair_lines(file_stream(spark, assignees_dir, assignees_schema, max_files), "assignee_id")
    triples = C.build_relationships(
        _as(inventors, "inventor_id").dropDuplicates(), _as(assignees, "company_id").dropDuplicates()
    )

    def save(rows: DataFrame, batch_id: int) -> None:
        write_delta(rows, root, batch_id)

    run_to_end(spark, triples.writeStream.outputMode("append").foreachBatch(save), checkpoint)
    return all_deltas(spark, root, BRIDGE)


# ------------------------------------------------------------ company board

_FIRST_LINE = "struct<src_file: string, src_line: bigint, name: string>"
_BOARD = f"company_id string, patent_count bigint, first_line {_FIRST_LINE}"


def top_companies_stream(
    spark: SparkSession,
    inventors_dir: str,
    inventors_schema: T.StructType,
    assignees_dir: str,
    assignees_schema: T.StructType,
    state_root: str,
    checkpoint: str,
    top_n: int = 10,
    max_files: int | None = None,
) -> DataFrame:
    """Keep the company leader board current.

    Spark's state store holds the company-patent pairs and the patents that have an
    inventor, so a pair reaches the board once, when both are there. A micro-batch
    reads only its own files and appends, per company that they touch, how many
    patents reached the board and the first assignee line, which names the company.
    Returns the board ``company_name, patent_count`` after all landed files.
    """
    root = f"{state_root.rstrip('/')}/company_board"
    inventors = _pair_lines(file_stream(spark, inventors_dir, inventors_schema, max_files), "inventor_id")
    assignees = file_stream(spark, assignees_dir, assignees_schema, max_files)
    pairs = _as(_pair_lines(assignees, "assignee_id"), "company_id").dropDuplicates()
    reached = pairs.join(inventors.select("patent_id").dropDuplicates(), "patent_id").select(
        "company_id", F.lit(1).alias("patents"), F.lit(None).cast(_FIRST_LINE).alias("line")
    )
    person = full_name(INDIVIDUAL_FIRST, INDIVIDUAL_LAST)
    name = F.coalesce(
        clean_text("disambig_assignee_organization"),
        F.when(person != F.lit(""), person),
        F.lit(UNKNOWN_COMPANY),
    )
    # Lines without a patent still name their company.
    named = assignees.select(
        clean_text("assignee_id").alias("company_id"),
        F.lit(0).alias("patents"),
        F.struct(*ORDER, name.alias("name")).cast(_FIRST_LINE).alias("line"),
    ).where(F.col("company_id").isNotNull())

    def save(rows: DataFrame, batch_id: int) -> None:
        write_delta(_board_totals(rows, "patents", "line"), root, batch_id)

    run_to_end(spark, reached.unionByName(named).writeStream.outputMode("append").foreachBatch(save), checkpoint)
    board = _board_totals(all_deltas(spark, root, _BOARD), "patent_count", "first_line").where("patent_count > 0")
    return top_k(
        board.select("company_id", "first_line.name", "patent_count"),
        top_n,
        [F.desc("patent_count"), F.asc("name"), F.asc("company_id")],
    ).select(F.col("name").alias("company_name"), "patent_count")


def _board_totals(rows: DataFrame, patents: str, line: str) -> DataFrame:
    return rows.groupBy("company_id").agg(F.sum(patents).alias("patent_count"), F.min(line).alias("first_line"))


# ------------------------------------------------------------ first-line counts


def first_line_counts_stream(
    spark: SparkSession,
    patents_dir: str,
    schema: T.StructType,
    attribute: str,
    state_root: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Patents per value of ``attribute`` (``year`` or ``filing_date``) of
    each id's first delivered line, kept current as files land.

    Spark's state store holds each id's first line, so a micro-batch reads only
    its own files and appends the ids that they touch; replays and corrections
    never count twice. Returns ``<attribute>, patents``; null values are excluded.
    """
    typ = {"year": "int", "filing_date": "date"}[attribute]
    record_schema = f"patent_id string, {attribute} {typ}"
    root = f"{state_root.rstrip('/')}/records"
    lines = C.patent_lines(file_stream(spark, patents_dir, schema, max_files), ORDER)
    firsts = (
        lines.groupBy("patent_id").agg(F.min(F.struct(*ORDER, attribute)).alias("line")).select("patent_id", f"line.{attribute}")
    )

    def save(rows: DataFrame, batch_id: int) -> None:
        append_newest(rows, root, batch_id, record_schema, "patent_id")

    run_to_end(spark, firsts.writeStream.outputMode("update").foreachBatch(save), checkpoint)
    return (
        newest_rows(spark, root, record_schema, "patent_id")
        .where(F.col(attribute).isNotNull())
        .groupBy(attribute)
        .agg(F.count(F.lit(1)).alias("patents"))
    )
