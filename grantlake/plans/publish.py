"""Publishing clean tables as typed, queryable catalog tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.operators.dedup import union_batches
from grantlake.schemas import CLEAN_SCHEMAS
from grantlake.sources.files import list_names, move_folder

PUBLISHED = ("patents", "inventors", "companies", "relationships")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` to the declared columns and types of ``table``."""
    schema = CLEAN_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def publish_tables(
    tables: Mapping[str, DataFrame],
    location: str,
    mode: str = "replace",
    prefix: str = "",
) -> DataFrame:
    """Write the four tables with declared types and register them.

    Each table is Parquet at ``{location}/{name}`` and a catalog table named
    ``{prefix}{name}``. ``mode`` is ``replace`` (the table holds exactly the
    new rows) or ``append``. No row is rejected. Returns ``table_name,
    row_count`` as read back after the load.
    """
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    write_mode = "overwrite" if mode == "replace" else "append"
    counts = []
    spark: SparkSession | None = None
    for name in PUBLISHED:
        df = conform(tables[name], name)
        spark = df.sparkSession
        path = f"{location.rstrip('/')}/{name}"
        df.write.mode(write_mode).option("path", path).format("parquet").saveAsTable(
            f"{prefix}{name}"
        )
        spark.catalog.refreshTable(f"{prefix}{name}")
        back = spark.table(f"{prefix}{name}")
        counts.append(
            back.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    return union_batches(counts)


#: Most files per year in the year-partitioned patents table.
YEAR_FILES = 16


def read_published(spark: SparkSession, prefix: str = "") -> dict[str, DataFrame]:
    """The four published catalog tables by name."""
    return {name: spark.table(f"{prefix}{name}") for name in PUBLISHED}


NULL_YEAR = "__HIVE_DEFAULT_PARTITION__"


def _year_versions(spark: SparkSession, path: str) -> tuple[int, dict[str, int]]:
    """The table's latest version and, for each year's folder, the version that holds it."""
    seen = [int(n.removeprefix("_table=")) for n in list_names(spark, path, dirs=True) if n.startswith("_table=")]
    if not seen:
        return 0, {}
    # One row per year.
    rows = spark.read.schema("folder string, version int").parquet(f"{path}/_table={max(seen)}").collect()
    return max(seen), {r["folder"]: r["version"] for r in rows}


def write_years(patents: DataFrame, path: str, replaced: Sequence[int | None] | None = None) -> None:
    """Write patents by year, and put them in place of the ``replaced`` years (by
    default, of the whole table) in one step.

    The years are written beside those that readers see. A list of every year's
    current folder, renamed into place at the end, makes them visible; until
    then, and if the write stops, the table is what it was. A table takes one
    writer at a time. Rows are gathered by year and a bucket of their id first,
    so a year has a few files, not one per task.
    """
    spark, path = patents.sparkSession, path.rstrip("/")
    latest, folders = _year_versions(spark, path)
    # A write that stopped may have left a folder with the next number.
    started = [int(n.removeprefix("version=")) for n in list_names(spark, path, dirs=True) if n.startswith("version=")]
    version = max([latest, *started]) + 1
    bucket = F.pmod(F.xxhash64("patent_id"), F.lit(YEAR_FILES))
    conform(patents, "patents").repartition("year", bucket).write.partitionBy("year").parquet(f"{path}/version={version}")
    gone = folders if replaced is None else {f"year={NULL_YEAR if y is None else y}" for y in replaced}
    kept = {f: v for f, v in folders.items() if f not in gone}
    made = {f: version for f in list_names(spark, f"{path}/version={version}", dirs=True) if f.startswith("year=")}
    draft = f"{path}/_draft-{uuid.uuid4().hex}"
    listed = spark.createDataFrame(list((kept | made).items()), "folder string, version int")
    listed.coalesce(1).write.parquet(draft)
    move_folder(spark, draft, f"{path}/_table={version}")


def publish_by_year(patents: DataFrame, path: str) -> DataFrame:
    """Write patents laid out by ``year`` (null years in their own folder), so a
    year filter reads only that year's files. Replaces the table at ``path``.
    Returns ``year, row_count`` from the written table."""
    write_years(patents, path)
    back = read_by_year(patents.sparkSession, path)
    return back.groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))


def read_by_year(spark: SparkSession, path: str) -> DataFrame:
    """The patents table that :func:`write_years` keeps, with its declared types."""
    path, schema = path.rstrip("/"), CLEAN_SCHEMAS["patents"]
    _, folders = _year_versions(spark, path)
    if not folders:
        return spark.createDataFrame([], schema)
    paths = [f"{path}/version={v}/{f}" for f, v in folders.items()]
    return spark.read.schema(schema).option("basePath", path).parquet(*paths).select(*schema.fieldNames())
