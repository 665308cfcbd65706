"""Clean tables as headered CSV files, and reading them back."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.operators.dedup import union_batches
from grantlake.operators.ranking import global_position
from grantlake.schemas import CLEAN_SCHEMAS
from grantlake.sources.files import exists

CLEAN_FILE_NAMES = {
    "locations": "clean_locations",
    "patents": "clean_patents",
    "inventors": "clean_inventors",
    "companies": "clean_companies",
    "relationships": "clean_relationships",
}
CAPPED = ("patents", "inventors", "companies", "relationships")


def write_clean_csv(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write the five clean tables as headered CSV, replacing earlier files.

    Comma-separated, doubled-quote escaping, embedded newlines and outer
    spaces kept, dates as ``yyyy-MM-dd``, empty strings as empty fields.
    Returns ``table_name, row_count`` of what was written.
    """
    counts = []
    for table, name in CLEAN_FILE_NAMES.items():
        df = tables[table].select(*CLEAN_SCHEMAS[table].fieldNames())
        path = f"{folder.rstrip('/')}/{name}"
        (
            df.write.mode("overwrite")
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", "")
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path)
        )
        back = read_clean_table(df.sparkSession, folder, table)
        counts.append(
            back.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    return union_batches(counts)


def read_clean_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One clean CSV table with its declared types; abstracts never null."""
    path = f"{folder.rstrip('/')}/{CLEAN_FILE_NAMES[table]}"
    df = (
        spark.read.schema(CLEAN_SCHEMAS[table])
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    if table == "patents":
        df = df.withColumn("abstract", F.coalesce("abstract", F.lit("")))
    return df


def _in_file_order(df: DataFrame) -> DataFrame:
    # Multi-line CSV files are never split, so ids rise within a file.
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_rid"),
    )


def read_clean(
    spark: SparkSession, folder: str, cap: int | None = None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read the clean CSV tables back, with an optional per-table cap.

    With ``cap``, patents, inventors, companies and relationships keep
    their first ``cap`` rows in file order; locations (possibly absent,
    then empty) and the ``year`` column of patents are read whole. Returns
    the tables and ``table_name, row_count`` for patents, inventors,
    companies, relationships, locations and years.
    """
    tables: dict[str, DataFrame] = {}
    for table in CLEAN_FILE_NAMES:
        path = f"{folder.rstrip('/')}/{CLEAN_FILE_NAMES[table]}"
        if table == "locations" and not exists(spark, path):
            tables[table] = spark.createDataFrame([], CLEAN_SCHEMAS["locations"])
            continue
        df = read_clean_table(spark, folder, table)
        if cap is not None and table in CAPPED:
            ordered = _in_file_order(df)
            df = (
                global_position(ordered, ["_file", "_rid"], "_pos")
                .filter(F.col("_pos") <= cap)
                .drop("_pos", "_file", "_rid")
            )
        tables[table] = df
    tables["years"] = read_clean_table(spark, folder, "patents").select("year")
    counts = union_batches(
        [
            tables[t]
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(t).alias("table_name"), "row_count")
            for t in ("patents", "inventors", "companies", "relationships", "locations", "years")
        ]
    )
    return tables, counts
