"""Prior art, teams, moves, name matches, topics, portfolios and history on made rows."""

from __future__ import annotations

import collections
import datetime
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlake.operators.components import connected_components
from grantlake.plans import history, inventor_careers, portfolios
from grantlake.plans.tables import PatentTables

DAY = datetime.date
PATENTS = "patent_id string, title string, abstract string, filing_date date, year int"


def test_components_equal_a_plain_union_find(spark):
    rng = random.Random(5)
    links = [(f"n{rng.randint(0, 150)}", f"n{rng.randint(0, 150)}") for _ in range(110)]
    links += [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)] + [("x", "x"), (None, "x")]
    root = {}
    for a, b in links:
        if a and b and a != b:
            old = {root.setdefault(a, a), root.setdefault(b, b)}
            root = {k: min(old) if r in old else r for k, r in root.items()}
    got = connected_components(spark.createDataFrame(links, "a string, b string")).collect()
    assert {r.id: r.root for r in got} == root and len(got) == len(root)


def test_teams_count_patents_with_equal_inventors(spark):
    pairs = [(p, i) for p in ("P1", "P2") for i in ("a", "b", "c")] + [("P3", "c"), ("P3", "d"), ("P4", "c"), ("P4", "d"), ("P4", "e"), ("P5", "e")]
    got = inventor_careers.inventor_teams(spark.createDataFrame(pairs, "patent_id string, inventor_id string")).collect()
    assert sorted(tuple(r) for r in got) == [("a", "a", 2, 4), ("b", "a", 2, 4), ("c", "a", 3, 4), ("d", "a", 1, 4)]


def test_moves_with_equal_starts_and_returns(spark):
    # Starts: A and B on day 1, C on day 2; then back to A, which is no move.
    patents = [(f"P{i}", "t", "", DAY(2020, 1, d) if d else None, 2020) for i, d in enumerate([1, 1, 2, 3, None])]
    bridge = [("P0", "i", "A"), ("P1", "i", "B"), ("P2", "i", "C"), ("P3", "i", "A"), ("P4", "i", "D"), ("P2", "j", "C"), ("P3", "j", "A")]
    got = inventor_careers.company_moves(
        spark.createDataFrame(bridge, "patent_id string, inventor_id string, company_id string"),
        spark.createDataFrame(patents, PATENTS),
        spark.createDataFrame([(c, c.lower()) for c in "ABCD"], "company_id string, name string"),
    )
    day = lambda d: DAY(2020, 1, d)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("A", "C", "a", "c", 1, day(2), day(2)), ("B", "C", "b", "c", 1, day(2), day(2)), ("C", "A", "c", "a", 1, day(3), day(3)),
    ]


def _one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes two names equal."""
    if len(a) > len(b):
        a, b = b, a
    cut = [b[:i] + b[i + 1 :] for i in range(len(b))]
    return a in cut if len(a) < len(b) else len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_name_matches_equal_a_comparison_of_all_pairs(spark, data_root, scale):
    t = PatentTables.from_folder(spark, os.path.join(data_root, scale))
    people = {r.inventor_id: r.name for r in t.inventors.collect() if r.name != "Unknown Inventor"}
    # Made up for the test: misspelt copies of inventors, who share their company.
    ids = sorted(people)[:40]
    twins = {f"{i}-x": people[i][:3] + "é" * (n % 2) + people[i][3 + n % 3 :].upper() for n, i in enumerate(ids)}
    bridge = {(r.patent_id, r.inventor_id, r.company_id) for r in t.relationships.collect()}
    bridge |= {(p + "-x", i + "-x", c) for p, i, c in bridge if i in ids}
    pairs = {(p, i) for p, i, _ in bridge} | {tuple(r) for r in t.inventor_pairs.collect()}
    people |= twins
    spelt = {i: " ".join(n.lower().split()) for i, n in people.items()}
    firms, patents, named = collections.defaultdict(set), collections.defaultdict(set), collections.defaultdict(set)
    for _, i, c in bridge:
        firms[i].add(c)
    for p, i in pairs:
        patents[i].add(p)
        named[p].add(i)
    partners = {i: {o for p in patents[i] for o in named[p]} for i in people}
    want = set()
    for a in people:
        for b in people:
            if a < b and firms[a] & firms[b] and not patents[a] & patents[b]:
                x, y = spelt[a], spelt[b]
                edits = 0 if x == y else 1 if min(len(x), len(y)) >= 8 and _one_edit(x, y) else None
                if edits is not None:
                    want.add((a, b, people[a], people[b], edits, len(firms[a] & firms[b]), len((partners[a] & partners[b]) - {a, b})))
    got = inventor_careers.name_matches(
        spark.createDataFrame([(i, n, "US") for i, n in people.items()], "inventor_id string, name string, country string"),
        spark.createDataFrame(list(bridge), "patent_id string, inventor_id string, company_id string"),
        spark.createDataFrame(list(pairs), "patent_id string, inventor_id string"),
    ).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(r[4] == 1 for r in want)


def test_one_portfolio_counts_a_shared_patent_once(spark):
    records = [("c1", "Acme  Corp.", "Acme  Corp."), ("c2", "ACME corp", "ACME corp"), ("c3", "Ann Acme", None), ("c4", "Ann Acme", None), ("c5", "Acme Corp..", "Acme Corp..")]
    companies = spark.createDataFrame(records, "company_id string, name string, organization string")
    bridge = spark.createDataFrame([("P1", "i", "c1"), ("P1", "i", "c2"), ("P2", "i", "c2"), ("P2", "i", "c3")], "patent_id string, inventor_id string, company_id string")
    identities = portfolios.company_identities(companies)
    consolidated = portfolios.consolidate_relationships(bridge, identities)
    assert sorted(tuple(r) for r in consolidated.collect()) == [("P1", "i", "c1"), ("P2", "i", "c1"), ("P2", "i", "c3")]
    got = {r.company_id: (r.main_id, r.main_name, r.patents) for r in portfolios.company_portfolios(identities, consolidated).collect()}
    assert got == {
        "c1": ("c1", "Acme  Corp.", 2), "c2": ("c1", "Acme  Corp.", 2), "c3": ("c3", "Ann Acme", 1), "c4": ("c4", "Ann Acme", 0), "c5": ("c5", "Acme Corp..", 0),
    }


def test_past_states_equal_a_direct_computation(spark, data_root):
    t = PatentTables.from_folder(spark, os.path.join(data_root, "odd"))
    states = history.patent_history(t.raw["patents"], t.raw["abstracts"]).persist()
    for moment in ("2024-01-20", "2025-02-01", "2030-01-01"):
        at = F.to_timestamp(F.lit(moment))
        landed = {f: t.raw[f].where(F.col("loaded_at") <= at) for f in ("patents", "abstracts")}
        from grantlake.plans import cleaning as C
        from grantlake.plans.incremental import correction_rows

        # The last line per id, as corrections are read.
        want = correction_rows(landed["patents"], C.clean_abstracts(landed["abstracts"])).select("patent_id", "title", "abstract", "filing_date")
        got = history.patents_as_of(states, at)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    open_ends = states.where("valid_to is null")
    assert open_ends.count() == states.select("patent_id").distinct().count()


def test_namesakes_are_paired_once_per_company(spark):
    """Long equal names share many texts with a character taken out, and still meet once."""
    spellings = spark.createDataFrame([(1, "maria alexandrova"), (2, "maria alexandrov"), (3, "li wei")], "number long, spelling string")
    alike = inventor_careers._alike_spellings(spellings)
    assert sorted(map(tuple, alike.collect())) == [(1, 1, 0), (1, 2, 1), (2, 1, 1), (2, 2, 0), (3, 3, 0)]
    staff = [("c", f"i{i}", 1) for i in range(5)] + [("c", "i5", 2), ("c", "i6", 3), ("d", "i0", 1), ("d", "i1", 1)]
    members = spark.createDataFrame(staff, "company_id string, inventor_id string, number long")
    pairs = inventor_careers._alike_members(members, alike, "company_id").collect()
    assert len(pairs) == 10 + 5 + 1
    assert len(set(pairs)) == 15
