"""Incremental refresh of the clean tables, and upserts of corrections.

A refresh run reads only delivery files it has not processed yet. Each
clean table is kept with the source position of its winning line, so new
lines are merged by position (first wins; last for abstracts) and the
result equals a full refresh over all files, whatever order files landed
in. Run ``N`` reads the state committed by earlier runs and writes its own
snapshot of every table; the list of files it processed is written last
and commits the run. A restarted run gets the same number and rewrites the
same snapshots, so nothing is duplicated.

A faulty delivery can be taken back (:func:`withdraw`). That is a run too,
committed by the entry it leaves in the list of withdrawals.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.operators.dedup import dedup_first, dedup_last, union_batches
from grantlake.plans import cleaning as C
from grantlake.plans.publish import conform, read_by_year, write_years
from grantlake.plans.sql_text import CLEAN_TABLES_SQL, clean_sql, iso_date_sql
from grantlake.schemas import CLEAN_SCHEMAS, RAW_TABLES, SOURCE_ORDER
from grantlake.session import staged
from grantlake.sources.files import is_complete, list_names
from grantlake.streaming.state import (
    snapshot_before,
    upsert_by_position,
    write_delta,
    write_snapshot,
)

ORDER = list(SOURCE_ORDER)
_POS = "src_file string, src_line bigint"
STATE = {
    "locations": f"location_id string, country string, {_POS}",
    "abstracts": f"patent_id string, abstract string, {_POS}",
    "patent_records": "patent_id string, title string, filing_date date, year int, "
    f"raw_date string, inline_abstract string, patent_type string, num_claims int, {_POS}",
    "inventor_records": "inventor_id string, name string, own_country string, "
    f"location_id string, {_POS}",
    "companies": f"company_id string, name string, {_POS}",
    "patents": "patent_id string, title string, abstract string, filing_date date, year int",
    "inventors": "inventor_id string, name string, country string",
}
_PAIRS = {
    "inventor_pairs": "patent_id string, inventor_id string",
    "company_pairs": "patent_id string, company_id string",
    "relationships": "patent_id string, inventor_id string, company_id string",
}
_DONE = "feed string, src_file string"
_WITHDRAWN = f"{_DONE}, start timestamp, stop timestamp"


def _committed(spark: SparkSession, root: str, log: str) -> list[int]:
    return [
        int(n.split("=", 1)[1])
        for n in list_names(spark, f"{root}/{log}", dirs=True)
        if n.startswith("batch=") and is_complete(spark, f"{root}/{log}/{n}")
    ]


def _next_run(spark: SparkSession, root: str) -> int:
    runs = _committed(spark, root, "_processed") + _committed(spark, root, "_withdrawn")
    return (max(runs) + 1) if runs else 0


def _log(spark: SparkSession, root: str, log: str, schema: str) -> DataFrame:
    """The entries of a log with the run, ``batch``, that made them."""
    paths = [f"{root}/{log}/batch={n}" for n in _committed(spark, root, log)]
    if not paths:
        return spark.createDataFrame([], f"{schema}, batch bigint")
    return spark.read.schema(f"{schema}, batch bigint").option("basePath", f"{root}/{log}").parquet(*paths)


def _processed_files(spark: SparkSession, root: str) -> DataFrame:
    """``feed, src_file`` of processed files. One that lost lines to a withdrawal
    since counts as new, so that its corrected delivery is read."""
    done = _log(spark, root, "_processed", _DONE).groupBy("feed", "src_file").agg(F.max("batch").alias("done"))
    lost = _log(spark, root, "_withdrawn", _WITHDRAWN).groupBy("feed", "src_file").agg(F.max("batch").alias("lost"))
    return done.join(lost, ["feed", "src_file"], "left").where("lost is null or lost < done").select("feed", "src_file")


def _withdrawn_lines(spark: SparkSession, root: str) -> Column:
    """Whether a line landed in a withdrawn period, of which there are few."""
    periods = _log(spark, root, "_withdrawn", _WITHDRAWN).select(F.unix_micros("start"), F.unix_micros("stop")).distinct().collect()
    taken = F.lit(False)
    for start, stop in periods:
        taken |= _landed_within(F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(stop)))
    return taken


def _landed_within(start: Column, stop: Column) -> Column:
    return F.coalesce((F.col("loaded_at") >= start) & (F.col("loaded_at") < stop), F.lit(False))


def _grown(spark: SparkSession, root: str, name: str, run: int) -> DataFrame:
    """A table of pairs or triples before ``run``: what runs added since the last
    withdrawal, which left a whole copy."""
    whole = max((n for n in _committed(spark, root, "_withdrawn") if n < run), default=-1)
    later = [n for n in _committed(spark, root, name) if whole < n < run]
    paths = [f"{root}/{name}/batch={n}" for n in later] + ([f"{root}/{name}/v={whole}"] if whole >= 0 else [])
    return spark.read.schema(_PAIRS[name]).parquet(*paths) if paths else spark.createDataFrame([], _PAIRS[name])


def refresh(spark: SparkSession, raw: Mapping[str, DataFrame], state_dir: str) -> DataFrame:
    """Fold the not yet processed files of ``raw`` into the clean tables.

    ``raw`` maps feed names (patents, abstracts, inventors, companies,
    locations) to raw tables that may hold old and new files alike.
    Returns ``table_name, row_count`` of the five clean tables afterwards.
    """
    root = state_dir.rstrip("/")
    run = _next_run(spark, root)
    done = _processed_files(spark, root)
    withdrawn = _withdrawn_lines(spark, root)
    raw = {feed: lines.where(~withdrawn) for feed, lines in raw.items()}

    def fresh(feed: str) -> DataFrame:
        seen = done.filter(F.col("feed") == feed).select("src_file")
        # Two narrow columns tell when the first new file landed. Its landing
        # time is a filter that the scan uses to skip what landed earlier.
        landed = raw[feed].select("src_file", "loaded_at").join(seen, "src_file", "left_anti")
        first = landed.agg(F.min(F.unix_micros("loaded_at"))).first()[0]
        recent = F.col("loaded_at").isNull()
        if first is not None:
            recent |= F.col("loaded_at") >= F.timestamp_micros(F.lit(first))
        return raw[feed].where(recent).join(seen, "src_file", "left_anti")

    new = {feed: fresh(feed) for feed in raw}

    def merge(name: str, lines: DataFrame, key: str, last: bool = False) -> DataFrame:
        prev = snapshot_before(spark, f"{root}/{name}", run, STATE[name])
        merged, _ = upsert_by_position(prev, lines.select(*prev.columns), [key], ORDER, last)
        write_snapshot(merged, f"{root}/{name}", run)
        return spark.read.schema(STATE[name]).parquet(f"{root}/{name}/v={run}")

    locations = merge("locations", C.location_lines(new["locations"], ORDER), "location_id")
    abstracts = merge("abstracts", C.abstract_lines(new["abstracts"], ORDER), "patent_id", True)
    records = merge("patent_records", C.patent_lines(new["patents"], ORDER), "patent_id")
    inventors = merge("inventor_records", C.inventor_lines(new["inventors"], ORDER), "inventor_id")
    companies = merge("companies", C.company_lines(new["companies"], ORDER), "company_id")
    _write_joined(records, abstracts, inventors, locations, root, run)

    # Pairs and the bridge grow by deltas that are disjoint from the past.
    def new_pairs(name: str, pairs: DataFrame) -> DataFrame:
        prev = _grown(spark, root, name, run)
        delta = pairs.join(prev, list(pairs.columns), "left_anti")
        write_delta(delta, f"{root}/{name}", run)
        return prev, spark.read.schema(_PAIRS[name]).parquet(f"{root}/{name}/batch={run}")

    prev_ip, new_ip = new_pairs("inventor_pairs", C.inventor_pairs(new["inventors"]))
    prev_cp, new_cp = new_pairs("company_pairs", C.company_pairs(new["companies"]))
    triples = C.build_relationships(new_ip, prev_cp.unionByName(new_cp)).unionByName(
        C.build_relationships(prev_ip, new_cp)
    )
    write_delta(triples, f"{root}/relationships", run)

    processed = union_batches(
        [new[f].select(F.lit(f).alias("feed"), "src_file").distinct() for f in new]
    )
    write_delta(processed, f"{root}/_processed", run)
    return _row_counts(current_tables(spark, state_dir))


def _write_joined(
    records: DataFrame, abstracts: DataFrame, inventors: DataFrame, locations: DataFrame, root: str, run: int
) -> None:
    """Write the two clean tables that look values up in another."""
    write_snapshot(
        C.attach_abstracts(records, abstracts).select(*CLEAN_SCHEMAS["patents"].fieldNames()),
        f"{root}/patents",
        run,
    )
    write_snapshot(
        C.resolve_country(inventors, locations).select("inventor_id", "name", "country"),
        f"{root}/inventors",
        run,
    )


def _row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_batches(
        [
            tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(n).alias("table_name"), "row_count"
            )
            for n in ("locations", "patents", "inventors", "companies", "relationships")
        ]
    )


def current_tables(spark: SparkSession, state_dir: str) -> dict[str, DataFrame]:
    """The five clean tables as of the last committed refresh run."""
    root = state_dir.rstrip("/")
    run = _next_run(spark, root)  # what a stopped run left has this number

    def table(name: str) -> DataFrame:
        return snapshot_before(spark, f"{root}/{name}", run, STATE[name])

    return {
        "locations": table("locations").select("location_id", "country"),
        "patents": table("patents"),
        "inventors": table("inventors"),
        "companies": table("companies").select("company_id", "name"),
        "relationships": _grown(spark, root, "relationships", run),
    }


# ------------------------------------------------------------ withdrawals


def withdraw(spark: SparkSession, raw: Mapping[str, DataFrame], state_dir: str, start: datetime | str, stop: datetime | str) -> DataFrame:
    """Take back all lines that landed from ``start`` until before ``stop``.

    The clean tables that :func:`refresh` keeps in ``state_dir`` become what they
    would be without those lines, and later refreshes pass over them. Only keys
    that a withdrawn line names are built again, from their other lines in ``raw``.
    Readers see the old tables until the run is complete; a stopped one is repeated
    from its start, and a repeated one changes nothing.

    Returns ``table_name, row_count, removed, changed``: rows afterwards, rows whose
    key is gone, and rows with other values.
    """
    root = state_dir.rstrip("/")
    run = _next_run(spark, root)
    before = current_tables(spark, state_dir)
    since, until = (F.lit(t).cast("timestamp") for t in (start, stop))
    taken = _landed_within(since, until)
    gone = {feed: lines.where(taken) for feed, lines in raw.items()}
    done = _log(spark, root, "_processed", _DONE)
    earlier = _withdrawn_lines(spark, root)
    left = {
        feed: lines.where(~taken & ~earlier).join(done.where(F.col("feed") == feed).select("src_file").distinct(), "src_file", "left_semi")
        for feed, lines in raw.items()
    }

    def rebuild(name: str, feed: str, lines_of, key: str, last: bool = False) -> DataFrame:
        previous = snapshot_before(spark, f"{root}/{name}", run, STATE[name])
        touched = lines_of(gone[feed], ORDER).select(key).distinct()
        others = lines_of(left[feed], ORDER).join(touched, key, "left_semi")
        won = (dedup_last if last else dedup_first)(others, [key], ORDER).select(*previous.columns)
        write_snapshot(previous.join(touched, key, "left_anti").unionByName(won), f"{root}/{name}", run)
        return spark.read.schema(STATE[name]).parquet(f"{root}/{name}/v={run}")

    locations = rebuild("locations", "locations", C.location_lines, "location_id")
    abstracts = rebuild("abstracts", "abstracts", C.abstract_lines, "patent_id", last=True)
    records = rebuild("patent_records", "patents", C.patent_lines, "patent_id")
    inventors = rebuild("inventor_records", "inventors", C.inventor_lines, "inventor_id")
    rebuild("companies", "companies", C.company_lines, "company_id")
    _write_joined(records, abstracts, inventors, locations, root, run)

    def lost_pairs(name: str, feed: str, pairs_of) -> DataFrame:
        previous = _grown(spark, root, name, run)
        lost = staged(pairs_of(gone[feed]).join(pairs_of(left[feed]), previous.columns, "left_anti"), "lost-pairs")
        write_snapshot(previous.join(lost, previous.columns, "left_anti"), f"{root}/{name}", run)
        return lost

    lost_inventors = lost_pairs("inventor_pairs", "inventors", C.inventor_pairs)
    lost_companies = lost_pairs("company_pairs", "companies", C.company_pairs)
    bridge = before["relationships"].join(lost_inventors, lost_inventors.columns, "left_anti").join(lost_companies, lost_companies.columns, "left_anti")
    write_snapshot(bridge.select(*before["relationships"].columns), f"{root}/relationships", run)

    files = union_batches([gone[f].select(F.lit(f).alias("feed"), "src_file").distinct() for f in gone])
    period = spark.range(1).select(F.lit(None).cast("string").alias("feed"), F.lit(None).cast("string").alias("src_file"))
    write_delta(files.unionByName(period).select("*", since.alias("start"), until.alias("stop")), f"{root}/_withdrawn", run)
    after = current_tables(spark, state_dir)
    return _row_counts(after).join(union_batches([_differences(n, before[n], after[n]) for n in after]), "table_name")


def _differences(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """``table_name, removed, changed``: keys that are gone, keys with other values."""
    key = before.columns if name == "relationships" else before.columns[:1]
    # JSON names the fields, so a null can't be taken for its neighbour's value.
    values = F.xxhash64(F.to_json(F.struct(*before.columns)))
    rows = before.select(*key, values.alias("old")).join(after.select(*key, values.alias("new")), key, "left")
    return rows.agg(F.count_if(F.col("new").isNull()).alias("removed"), F.count_if(F.col("new") != F.col("old")).alias("changed")).select(
        F.lit(name).alias("table_name"), "removed", "changed"
    )


# ------------------------------------------------------------ corrections


def correction_rows(
    raw_patents: DataFrame, abstracts: DataFrame, order_by=SOURCE_ORDER
) -> DataFrame:
    """Clean patent rows from correction lines: the last line per id wins."""
    lines = C.patent_lines(raw_patents, order_by)
    latest = dedup_last(lines, ["patent_id"], list(order_by))
    return C.attach_abstracts(latest, abstracts).select(*CLEAN_SCHEMAS["patents"].fieldNames())


def _in_years(years: list[int | None]):
    """Rows of the given years, as a condition that prunes partitions."""
    known = [y for y in years if y is not None]
    return F.col("year").isin(known) | (F.col("year").isNull() if None in years else F.lit(False))


def upsert_patents(spark: SparkSession, table_path: str, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into the patents table that is kept by year.

    A changed id's row is replaced (it may move to another year), new ids are
    inserted, all other rows stay. Only the years that lose or gain a row are
    read in full and written again, beside the old ones; readers see all of them
    change in one step. A run that stops changes nothing, and the same changes
    applied again leave the table as it is. Returns the table.
    """
    current = read_by_year(spark, table_path)
    changes = conform(changes, "patents")
    ids = changes.select("patent_id")
    # One value per distinct year: a small, bounded set.
    years = current.join(ids, "patent_id", "left_semi").select("year").union(changes.select("year")).distinct()
    touched = [r["year"] for r in years.collect()]
    rest = current.where(_in_years(touched)).join(ids, "patent_id", "left_anti")
    write_years(rest.unionByName(changes), table_path, touched)
    return read_by_year(spark, table_path)


# ------------------------------------------------------------ SQL statements


_CUTOFF_SQL = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"

CORRECTED_PATENTS_SQL = CLEAN_TABLES_SQL + f"""
, pl AS (
  SELECT {clean_sql('patent_id')} AS patent_id,
         coalesce({clean_sql('patent_title')}, 'Unknown Title') AS title,
         {iso_date_sql('patent_date')} AS filing_date, src_file, src_line, loaded_at
  FROM raw_patents),
tgt AS (
  SELECT patent_id, title, filing_date FROM (
    SELECT *, row_number() OVER (PARTITION BY patent_id ORDER BY src_file, src_line) AS rn
    FROM pl WHERE patent_id IS NOT NULL AND loaded_at < {_CUTOFF_SQL}) t WHERE rn = 1),
chg AS (
  SELECT patent_id, title, filing_date FROM (
    SELECT *, row_number() OVER (PARTITION BY patent_id ORDER BY src_file DESC, src_line DESC) AS rn
    FROM pl WHERE patent_id IS NOT NULL AND loaded_at >= {_CUTOFF_SQL}) t WHERE rn = 1),
merged AS (
  SELECT * FROM chg
  UNION ALL SELECT * FROM tgt WHERE patent_id NOT IN (SELECT patent_id FROM chg))
SELECT m.patent_id, m.title, coalesce(a.abstract, '') AS abstract, m.filing_date,
       CAST(year(m.filing_date) AS INTEGER) AS year
FROM merged m LEFT JOIN clean_abstracts a ON a.patent_id = m.patent_id
"""

CLEAN_TABLE_COUNTS_SQL = CLEAN_TABLES_SQL + """
SELECT 'locations' AS table_name, count(*) AS row_count FROM clean_locations
UNION ALL SELECT 'patents', count(*) FROM clean_patents
UNION ALL SELECT 'inventors', count(*) FROM clean_inventors
UNION ALL SELECT 'companies', count(*) FROM clean_companies
UNION ALL SELECT 'relationships', count(*) FROM relationships
"""


def _remaining_sql(start: str, stop: str) -> str:
    """The clean tables without the lines landed in a period, named ``left_...``."""
    kept = ", ".join(
        f"left_{t} AS (SELECT * FROM {t} WHERE NOT (loaded_at >= TIMESTAMPTZ '{start}' AND loaded_at < TIMESTAMPTZ '{stop}'))"
        for t in RAW_TABLES.values()
    )
    named = re.sub(r"\b(raw_\w+|clean_\w+|\w+_lines|\w+_pairs|relationships)\b", r"left_\1", CLEAN_TABLES_SQL)
    return f", {kept}, " + named.replace("WITH", "", 1)


def _withdrawal_sql(name: str, table: str, key: str) -> str:
    old, new = f"(SELECT {{}} FROM {table})", f"(SELECT {{}} FROM left_{table})"
    rows = ", ".join(CLEAN_SCHEMAS[name].fieldNames())
    removed = f"(SELECT count(*) FROM ({old.format(key)} EXCEPT {new.format(key)}))"
    return f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM left_{table}) AS row_count, {removed} AS removed,
       (SELECT count(*) FROM ({old.format(rows)} EXCEPT {new.format(rows)})) - {removed} AS changed"""


WITHDRAWN_DELIVERY_SQL = (
    CLEAN_TABLES_SQL
    + _remaining_sql("2024-12-01 00:00:00+00", "2025-01-01 00:00:00+00")
    + " UNION ALL ".join(
        [
            _withdrawal_sql("locations", "clean_locations", "location_id"),
            _withdrawal_sql("patents", "clean_patents", "patent_id"),
            _withdrawal_sql("inventors", "clean_inventors", "inventor_id"),
            _withdrawal_sql("companies", "clean_companies", "company_id"),
            _withdrawal_sql("relationships", "relationships", "patent_id, inventor_id, company_id"),
        ]
    )
)
