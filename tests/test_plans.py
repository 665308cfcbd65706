"""Physical plans: no Python in the hot path, partial aggregation before
shuffles, top-k instead of global sorts, pruned scans, and windows without
partitions only over bounded inputs. Also a skewed input where one company
and one location hold a third of the rows."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from grantlake import queries as q
from grantlake.plans import analytics as A
from grantlake.plans.tables import PatentTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_dedup_is_pre_aggregated_before_the_shuffle(spark, folder):
    text = plan(q.clean_patents(spark, folder))
    assert "partial_min(struct(" in text and "partial_max(struct(" in text
    assert "Window" not in text


def test_top_lists_use_a_distributed_top_k(spark, folder):
    for name in ("top_inventors", "top_companies", "join_details", "bridge_fanout", "top_k"):
        assert "TakeOrderedAndProject" in plan(getattr(q, name)(spark, folder)), name


def test_ranking_window_sees_only_the_top_rows(spark, folder):
    lines = plan(q.inventor_ranking(spark, folder)).splitlines()
    window = next(i for i, line in enumerate(lines) if "Window [" in line)
    assert any("TakeOrderedAndProject" in line for line in lines[window:])


def test_scans_read_only_needed_columns(spark, folder):
    text = plan(q.top_k(spark, folder))
    scan = [line for line in text.splitlines() if "raw_inventors" in line and "ReadSchema" in line]
    assert scan and all("disambig_inventor_name_first" not in line for line in scan)
    assert all("ReadSchema: struct<patent_id:string,inventor_id:string>" in line for line in scan)


def test_hot_keys_give_exact_counts(spark):
    # Made-up feeds: one company and one location carry a third of the rows.
    n = 3000
    inv = pd.DataFrame(
        {
            "patent_id": [f"P{i % 1000}" for i in range(n)],
            "inventor_id": [f"I{i % 700}" for i in range(n)],
            "disambig_inventor_name_first": ["A"] * n,
            "disambig_inventor_name_last": [f"L{i % 50}" for i in range(n)],
            "location_id": ["HOT" if i % 3 == 0 else f"LOC{i % 40}" for i in range(n)],
            "src_file": [f"f{i // 100:03d}.csv" for i in range(n)],
            "src_line": [i % 100 + 2 for i in range(n)],
        }
    )
    asg = pd.DataFrame(
        {
            "patent_id": [f"P{i % 1000}" for i in range(n)],
            "assignee_id": ["BIG" if i % 3 == 0 else f"C{i % 90}" for i in range(n)],
            "disambig_assignee_organization": ["Big Co" if i % 3 == 0 else f"Co {i % 90}" for i in range(n)],
            "src_file": [f"a{i // 100:03d}.csv" for i in range(n)],
            "src_line": [i % 100 + 2 for i in range(n)],
        }
    )
    loc = pd.DataFrame(
        {
            "location_id": ["HOT"] + [f"LOC{i}" for i in range(40)],
            "disambig_country": ["US"] + ["JP" if i % 2 else "de" for i in range(40)],
            "src_file": ["loc.csv"] * 41,
            "src_line": list(range(2, 43)),
        }
    )
    pats = pd.DataFrame(
        {
            "patent_id": [f"P{i}" for i in range(1000)],
            "patent_title": ["t"] * 1000,
            "patent_date": ["2020-01-07"] * 1000,
            "src_file": ["g.tsv"] * 1000,
            "src_line": list(range(2, 1002)),
        }
    )
    raw = {
        "inventors": spark.createDataFrame(inv).repartition(6),
        "companies": spark.createDataFrame(asg).repartition(6),
        "locations": spark.createDataFrame(loc),
        "patents": spark.createDataFrame(pats),
        "abstracts": spark.createDataFrame([], "patent_id string, patent_abstract string, src_file string, src_line long"),
    }
    t = PatentTables(raw)
    counts = A.company_patent_counts(t.company_pairs, t.inventor_pairs)
    got = {r.company_id: r.patent_count for r in counts.collect()}
    merged = asg[["patent_id", "assignee_id"]].drop_duplicates().merge(
        inv[["patent_id"]].drop_duplicates(), on="patent_id"
    )
    want = merged.groupby("assignee_id").patent_id.nunique().to_dict()
    assert got == want
    countries = {r.country: r.patent_count for r in A.top_countries(
        A.country_patents(t.inventor_pairs, t.company_pairs, t.inventors)).collect()}
    assert sum(countries.values()) >= 1000 and set(countries) <= {"US", "JP", "DE"}
    assert "partial_count" in plan(counts)
