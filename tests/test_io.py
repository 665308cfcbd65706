"""Round trips through delimited files, published tables and reports."""

from __future__ import annotations

import csv
import datetime
import json
import os
import warnings

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlake.plans import publish
from grantlake.plans.jobs import full_refresh, read_clean_tables
from grantlake.plans.reports import patent_report, write_report_csvs, write_report_json
from grantlake.schemas import CLEAN_SCHEMAS
from grantlake.sources import clean_files
from grantlake.streaming.jobs import file_stream
from tests.conftest import as_bag

# Made-up rows with the awkward values a CSV round trip must survive.
PATENTS = [
    ("007", ' Valve "X", v2 ', "line one\nline two\twith tab", datetime.date(2019, 3, 5), 2019),
    ("7", "Lamp", "", None, None),
    ("D100", "Ünïcode ≤ H₂O", "  padded  ", datetime.date(2001, 1, 2), 2001),
]


def _clean_tables(spark):
    return {
        "locations": spark.createDataFrame([("L1", "US"), ("L2", "NA")], CLEAN_SCHEMAS["locations"]),
        "patents": spark.createDataFrame(PATENTS, CLEAN_SCHEMAS["patents"]),
        "inventors": spark.createDataFrame([("I1", "Ann  Lee", "US")], CLEAN_SCHEMAS["inventors"]),
        "companies": spark.createDataFrame([("C1", "Acme, Inc.")], CLEAN_SCHEMAS["companies"]),
        "relationships": spark.createDataFrame(
            [("007", "I1", "C1"), ("7", "I1", "C1")], CLEAN_SCHEMAS["relationships"]
        ),
    }


def test_clean_csv_round_trip(spark, scratch):
    tables = _clean_tables(spark)
    counts = {r.table_name: r.row_count for r in clean_files.write_clean_csv(tables, scratch).collect()}
    assert counts == {
        "clean_locations": 2,
        "clean_patents": 3,
        "clean_inventors": 1,
        "clean_companies": 1,
        "clean_relationships": 2,
    }
    back, profile = clean_files.read_clean(spark, scratch)
    for name, df in tables.items():
        assert as_bag(back[name].collect()) == as_bag(df.collect()), name
    got = {r.table_name: r.row_count for r in profile.collect()}
    assert got["years"] == 3 and got["locations"] == 2


def test_read_clean_cap_keeps_file_order(spark, scratch):
    clean_files.write_clean_csv(_clean_tables(spark), scratch)
    back, profile = clean_files.read_clean(spark, scratch, cap=1)
    got = {r.table_name: r.row_count for r in profile.collect()}
    assert got == {
        "patents": 1, "inventors": 1, "companies": 1, "relationships": 1, "locations": 2, "years": 3,
    }


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_publish_replace_and_append(spark, scratch):
    tables = _clean_tables(spark)
    counts = publish.publish_tables(tables, scratch, "replace", "t_io_").collect()
    assert {r.table_name: r.row_count for r in counts}["patents"] == 3
    counts = publish.publish_tables(tables, scratch, "append", "t_io_").collect()
    assert {r.table_name: r.row_count for r in counts}["relationships"] == 4
    counts = publish.publish_tables(tables, scratch, "replace", "t_io_").collect()
    assert {r.table_name: r.row_count for r in counts}["relationships"] == 2
    assert spark.table("t_io_patents").schema == CLEAN_SCHEMAS["patents"]


def test_publish_by_year_prunes_partitions(spark, scratch):
    tables = _clean_tables(spark)
    path = os.path.join(scratch, "by_year")
    counts = {r.year: r.row_count for r in publish.publish_by_year(tables["patents"], path).collect()}
    assert counts == {2019: 1, 2001: 1, None: 1}
    back = publish.read_by_year(spark, path)
    assert as_bag(back.collect()) == as_bag(tables["patents"].collect())
    plan = back.filter(F.col("year") == 2019)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_report_files(spark, scratch):
    inv = spark.createDataFrame([("Ann", 3), ("Bo", 2)], "inventor_name string, patent_count long")
    comp = spark.createDataFrame([("Acme", 3)], "company_name string, patent_count long")
    cty = spark.createDataFrame([("US", 3), ("NA", 1)], "country string, patent_count long")
    trends = spark.createDataFrame([(2020, 2), (2019, 1)], "year int, patent_count long")
    counts = write_report_csvs(
        {"top_inventors": inv, "top_companies": comp, "top_countries": cty, "trends_over_time": trends},
        scratch,
    ).collect()
    assert {r.file_name: r.row_count for r in counts} == {
        "top_inventors.csv": 2, "top_companies.csv": 1, "country_trends.csv": 2, "trends_over_time.csv": 2,
    }
    years = spark.read.option("header", True).csv(os.path.join(scratch, "trends_over_time.csv"))
    assert [r.year for r in years.collect()] == ["2019", "2020"]
    total = spark.createDataFrame([(5,)], "total_patents long")
    shares = spark.createDataFrame([("US", 0.6, 3), ("NA", 0.2, 1)], "country string, share double, patent_count long")
    report = patent_report(total, inv, comp, shares)
    doc = write_report_json(report, scratch).first().document
    parsed = json.loads(doc)
    assert parsed == {
        "total_patents": 5,
        "top_inventors": [{"name": "Ann", "patents": 3}, {"name": "Bo", "patents": 2}],
        "top_companies": [{"name": "Acme", "patents": 3}],
        "top_countries": [{"country": "US", "share": 0.6}, {"country": "NA", "share": 0.2}],
    }


def test_many_landed_files_are_listed_by_few_tasks(spark, scratch):
    cores = spark.sparkContext.defaultParallelism
    files = max(40, 3 * cores)
    spark.range(files).selectExpr("id", "concat('f', id) AS src_file").coalesce(1).write.partitionBy("src_file").parquet(f"{scratch}/in")
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        file_stream(spark, f"{scratch}/in", T.StructType.fromDDL("id bigint, src_file string"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    assert stages and all(s.numTasks <= cores for s in stages)
