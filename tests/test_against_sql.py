"""Every query that has a plain-SQL statement of its result is compared
with DuckDB over the same raw tables, on the small scale and on the copy
with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from grantlake import queries as q
from grantlake.plans import analytics as A
from tests.conftest import duck_for

SCALES = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def ducks(data_root):
    return {s: duck_for(os.path.join(data_root, s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
def test_nested_report_matches_sql(spark, data_root, ducks, scale):
    folder = os.path.join(data_root, scale)
    con = ducks[scale]
    total = con.execute(A.TOTAL_PATENTS_SQL).fetchone()[0]
    inv = [tuple(r) for r in con.execute(A.TOP_INVENTORS_SQL).fetchall()]
    comp = [tuple(r) for r in con.execute(A.TOP_COMPANIES_SQL).fetchall()]
    shares = [tuple(r) for r in con.execute(A.COUNTRY_SHARE_SQL).fetchall()]
    for fn in (q.patent_report, q.analysis_reports_run):
        row = fn(spark, folder).collect()
        assert len(row) == 1
        r = row[0]
        assert r.total_patents == total
        assert [(x.name, x.patents) for x in r.top_inventors] == inv
        assert [(x.name, x.patents) for x in r.top_companies] == comp
        assert [(x.country, x.share) for x in r.top_countries] == shares
    doc = q.write_report_json(spark, folder).first().document
    import json

    parsed = json.loads(doc)
    assert parsed["total_patents"] == total
    assert [(d["name"], d["patents"]) for d in parsed["top_inventors"]] == inv
    assert [(d["country"], d["share"]) for d in parsed["top_countries"]] == shares
