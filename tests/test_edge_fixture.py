"""A small hand-worked fixture with the awkward cases the cleaners must
handle: padded and duplicate ids, a keyless line, an impossible date,
namesakes, a lower-case padded country, Namibia's code NA, an unknown
location, an orphan abstract and a patent with no assignee.

The files are made up for the test; expected values were worked by hand.
"""

from __future__ import annotations

import datetime
import os

import pytest

from grantlake.plans import analytics as A

FILES = {
    "locations.csv": 'location_id,disambig_country\nL1," us "\nL2,JP\nL3,\nL1,DE\nL4,NA\n',
    "patents.csv": (
        "Patent_Number,patent_title,patent_date\n"
        '" 100 "," Widget ",2019-03-05\n'
        "101,,2020-07-14\n"
        "D102,Lamp,2020-02-30\n"
        "103,Valve,2020-01-07\n"
        "100,Duplicate,2021-01-01\n"
        "104,Solo,2021-06-01\n"
        ",No key,2021-06-01\n"
    ),
    "abstracts.csv": (
        "patent_id,patent_abstract\n"
        "100,old\n"
        '100," new text "\n'
        "101,\n"
        '103,"a ""b"", c"\n'
        "999,orphan\n"
    ),
    "inventors.csv": (
        "patent_id,inventor_id,disambig_inventor_name_first,disambig_inventor_name_last,location_id\n"
        "100,I1,Ann,Lee,L1\n101,I1,Ann,Lee,L2\n103,I1,Ann,Lee,L1\n100,I2,Bo,,L2\n"
        "101,I2,Bo,,L2\nD102,I3,Ann,Lee,L3\n103,I3,Ann,Lee,L3\n104,I4,,,L9\n"
        "999,I5,Cy,Om,L4\n100,I1,Ann,Lee,L1\n"
    ),
    "companies.csv": (
        "patent_id,assignee_id,disambig_assignee_organization,"
        "disambig_assignee_individual_name_first,disambig_assignee_individual_name_last\n"
        "100,C1,Acme,,\n100,C2,Bolt,,\nD102,C3,,Di,Fox\n101,C1,Acme,,\n103,C1,Acme,,\n999,C2,Bolt,,\n"
    ),
}
FEEDS = {
    "locations": "locations.csv",
    "patents": "patents.csv",
    "abstracts": "abstracts.csv",
    "inventors": "inventors.csv",
    "companies": "companies.csv",
}


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_missing_values_are_no_variants_and_long_claim_counts_stay(spark):
    from grantlake.plans import audits, cleaning

    places = [("L1", "US", "f", 2), ("L1", None, "f", 3), ("L1", "de", "f", 4), ("L2", None, "f", 5), ("L2", "FR", "f", 6)]
    raw = spark.createDataFrame(places, "location_id string, disambig_country string, src_file string, src_line long")
    got = {tuple(r) for r in audits.location_country_changes(raw).collect()}
    assert got == {("L1", "US", "DE", 1), ("L2", "UNK", "FR", 1)}

    people = [("i1", "Ann", "Lee", 2), ("i1", None, None, 3), ("i2", "Bo", "Ek", 4), ("i2", "BO", "EK", 5)]
    raw = spark.createDataFrame(
        [(i, a, b, None, "f", n) for i, a, b, n in people],
        "inventor_id string, disambig_inventor_name_first string, disambig_inventor_name_last string, "
        "location_id string, src_file string, src_line long",
    )
    got = {tuple(r) for r in audits.inventor_name_variants(raw).collect()}
    assert got == {("i2", "Bo Ek", "Bo Ek", 1), ("i2", "Bo Ek", "BO EK", 1)}

    claims = spark.createDataFrame([("1234567",), ("0000012",), ("99999999999",), ("x",)], "num_claims string")
    assert [r[0] for r in claims.select(cleaning._claims(claims)).collect()] == [1234567, 12, None, None]
