"""Documents, suggested companies, spreading terms, hubs and withdrawn deliveries on made rows."""

from __future__ import annotations

import collections
import datetime
import json
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from grantlake.plans import assignee_suggestions as suggestions
from grantlake.plans import emerging_terms as terms
from grantlake.plans import incremental, innovation_hubs, patent_documents
from grantlake.plans.tables import PatentTables

DAY = datetime.date
PATENTS = "patent_id string, title string, abstract string, filing_date date, year int"


def test_documents_list_parties_in_feed_order_and_keep_nulls(spark, scratch):
    lines = [("P1", "b", "10"), ("P1", "b", " 2 "), ("P1", "a", "3"), ("P1", "z", "x"), ("P1", "y", None), ("P1", "c", "3"), (" P1", "a", "7"), ("P9", "a", "0")]
    places = patent_documents.listed_parties(spark.createDataFrame(lines, "patent_id string, inventor_id string, inventor_sequence string"), "inventors", "inventor_id", "inventor_sequence")
    firms = spark.createDataFrame([], "patent_id string, company_id string, place int")
    people = spark.createDataFrame([(i, i.upper(), "US") for i in "abcyz"], "inventor_id string, name string, country string")
    patents = spark.createDataFrame([("P1", "Títle\n ", "", None, None), ("P2", "t", "a", DAY(2020, 2, 29), 2020)], PATENTS)
    documents = patent_documents.patent_documents(patents, places, firms, people, spark.createDataFrame([], "company_id string, name string"))
    got = {r.patent_id: r for r in patent_documents.write_documents(documents, f"{scratch}/documents").collect()}
    assert [i.inventor_id for i in got["P1"].inventors] == ["b", "a", "c", "y", "z"]
    assert got["P1"].title == "Títle\n " and got["P2"].filing_date == DAY(2020, 2, 29)
    assert (got["P2"].inventors, got["P2"].companies) == ([], []) and len(got) == 2
    parsed = [json.loads(r.value) for r in spark.read.text(f"{scratch}/documents").collect()]
    assert {"filing_date", "year"} <= {k for d in parsed if d["patent_id"] == "P1" for k, v in d.items() if v is None}


@pytest.mark.parametrize("max_days", [0, 30, 400])
def test_suggestions_equal_a_plain_count(spark, max_days):
    rng = random.Random(max_days)
    days = {f"P{i:03}": DAY(2020, 1, 1) + datetime.timedelta(days=rng.choice([0, 1, 30, 31, 60, 400, 401, 900])) if i % 11 else None for i in range(180)}
    # Small teams, so that many patents have equal ones.
    team = {p: set(rng.choices("abcdefg", k=rng.randint(1, 3))) for p in days}
    firm = {p: set(rng.choices("XYZ", k=rng.randint(1, 2))) if rng.random() < 0.6 else set() for p in days}
    want = {}
    for p, day in days.items():
        if day and not firm[p]:
            people, grants = collections.defaultdict(set), collections.defaultdict(set)
            for o, then in days.items():
                if then and abs((then - day).days) <= max_days and team[o] & team[p]:
                    for c in firm[o]:
                        people[c] |= team[o] & team[p]
                        grants[c].add(o)
            if people:
                i, n, c = min((-len(people[c]), -len(grants[c]), c) for c in people)
                want[p] = (c, c.lower(), -i, -n)
    got = suggestions.assignee_suggestions(
        spark.createDataFrame([(p, "t", "", d, None) for p, d in days.items()], PATENTS),
        spark.createDataFrame([(p, i) for p in team for i in team[p]], "patent_id string, inventor_id string"),
        spark.createDataFrame([(p, c) for p in firm for c in firm[p]], "patent_id string, company_id string"),
        spark.createDataFrame([(c, c.lower()) for c in "XYZ"], "company_id string, name string"),
        max_days,
    ).collect()
    assert {r.patent_id: tuple(r)[1:] for r in got} == want and len(got) == len(want) > 0


def test_terms_count_patents_once_and_never_span_title_and_abstract(spark):
    old, new = DAY(2020, 12, 31), DAY(2021, 1, 1)
    rows = [("A", "Solid-state CELL", "cell, cell; solid State", new), ("B", "Unknown Title", "solid.state", new), ("C", "state", "cell", old), ("D", "", "other", old), ("E", "solid state", "", None)]
    table = spark.createDataFrame([(p, t, a, d, None) for p, t, a, d in rows], PATENTS)
    got = {r.term: tuple(r)[1:] for r in terms.emerging_terms(table, min_patents=1).collect()}
    assert got == {"solid": (2, 0, None), "solid state": (2, 0, None), "state": (2, 1, 2.0), "state cell": (1, 0, None), "cell cell": (1, 0, None), "cell solid": (1, 0, None)}
    assert terms.emerging_terms(table.limit(0)).isEmpty()


@pytest.mark.parametrize("radius", [0, 150, 5000, 30000])
def test_hubs_equal_a_comparison_of_all_places(spark, radius):
    rng = random.Random(4)
    spots = [(0.0, 179.9), (0.0, -179.9), (-0.0, 180.0), (89.9, 10.0), (89.9, -170.0), (90.0, 0.0), (48.1, 11.5), (48.1, 11.5), (48.3, 11.9)]
    spots += [(rng.uniform(40, 50), rng.uniform(0, 12)) for _ in range(40)]
    where = {f"L{i:02}": s for i, s in enumerate(spots)}
    named = {(f"P{rng.randint(0, 60)}", rng.choice(sorted(where))) for _ in range(220)}
    used = sorted({place for _, place in named})

    def apart(a, b):
        (la, oa), (lb, ob) = ([math.radians(x) for x in where[p]] for p in (a, b))
        return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2)))

    area = {a: {b for b in used if a == b or apart(a, b) <= radius} for a in used}
    patents = {a: len({p for p, place in named if place in area[a]}) for a in used}
    want = {a: (patents[a], len(area[a])) for a in used if min((-patents[b], b) for b in area[a])[1] == a}
    places = spark.createDataFrame([(i, None, "US", *s) for i, s in where.items()], "location_id string, city string, country string, latitude double, longitude double")
    got = innovation_hubs.innovation_hubs(places, spark.createDataFrame(sorted(named), "patent_id string, location_id string"), radius).collect()
    assert {r.location_id: (r.patents, r.locations) for r in got} == want and len(got) == len(want)


def _same_tables(got, want) -> bool:
    return all(got[n].exceptAll(want[n]).isEmpty() and want[n].exceptAll(got[n]).isEmpty() for n in want)


def test_withdrawn_lines_stay_out_and_a_stopped_withdrawal_shows_nothing(spark, data_root, scratch, monkeypatch):
    raw = dict(PatentTables.from_folder(spark, os.path.join(data_root, "odd")).raw)
    late = F.col("loaded_at") >= F.lit("2025-03-01 00:00:00+00:00").cast("timestamp")
    early = {feed: lines.where(~late) for feed, lines in raw.items()}
    period = ("2024-12-01 00:00:00+00:00", "2025-01-01 00:00:00+00:00")
    within = (F.col("loaded_at") >= F.lit(period[0]).cast("timestamp")) & (F.col("loaded_at") < F.lit(period[1]).cast("timestamp"))
    without = lambda feeds: PatentTables({feed: lines.where(~within) for feed, lines in feeds.items()}).clean()
    incremental.refresh(spark, early, scratch)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "write_delta", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.withdraw(spark, early, scratch, *period)
    assert _same_tables(incremental.current_tables(spark, scratch), PatentTables(early).clean())

    first = incremental.withdraw(spark, early, scratch, *period).collect()
    assert _same_tables(incremental.current_tables(spark, scratch), without(early)) and sum(r.removed for r in first) > 0
    again = incremental.withdraw(spark, early, scratch, *period).collect()
    assert {(r.table_name, r.row_count, 0, 0) for r in first} == {tuple(r) for r in again}
    # Later deliveries arrive, among them files that lost lines.
    incremental.refresh(spark, raw, scratch)
    assert _same_tables(incremental.current_tables(spark, scratch), without(raw))
