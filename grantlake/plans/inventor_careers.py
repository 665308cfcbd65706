"""Who patents together, who may be one person, and between which companies
inventors move."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.functions.text import WHITESPACE
from grantlake.operators.components import connected_components
from grantlake.operators.joins import join_hot_keys
from grantlake.plans.sql_text import CLEAN_TABLES_SQL, clean_sql
from grantlake.schemas import UNKNOWN_COUNTRY, UNKNOWN_INVENTOR
from grantlake.session import staged

#: Names shorter than this must be equal to match.
LEAST_EDITED = 8


def repeat_partners(inv_pairs: DataFrame, min_shared: int = 2) -> DataFrame:
    """``a, b, shared``: inventors named together by at least ``min_shared`` patents.

    ``a`` is the smaller id. Inventors with fewer patents than that are left out
    first, which leaves most patents with nobody to pair, and patents that name
    the same inventors are paired once and counted by their number.
    """
    busy = inv_pairs.groupBy("inventor_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_shared)
    members = inv_pairs.join(busy.select("inventor_id"), "inventor_id")
    # A set of inventors is told apart by its size and two sums of hashes.
    lane = lambda seed: F.sum(F.shiftright(F.xxhash64(F.lit(seed), "inventor_id"), 12))
    sets = (
        members.groupBy("patent_id")
        .agg(F.count(F.lit(1)).alias("size"), lane(1).alias("h1"), lane(2).alias("h2"))
        .where("size > 1")
        .groupBy("size", "h1", "h2")
        .agg(F.min("patent_id").alias("patent_id"), F.count(F.lit(1)).alias("patents"))
        .select("patent_id", "patents")
    )
    named = staged(members.join(sets, "patent_id"), "team-members")
    other = named.select("patent_id", F.col("inventor_id").alias("b"))
    return (
        named.withColumnRenamed("inventor_id", "a")
        .join(other, "patent_id")
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.sum("patents").alias("shared"))
        .where(F.col("shared") >= min_shared)
    )


def inventor_teams(inv_pairs: DataFrame, min_shared: int = 2) -> DataFrame:
    """``inventor_id, team_id, partners, team_size`` of inventors with repeat partners.

    A team is everybody connected by :func:`repeat_partners`, directly or through
    others; its id is its smallest inventor id.
    """
    links = staged(repeat_partners(inv_pairs, min_shared), "partners")
    ends = links.select(F.explode(F.array("a", "b")).alias("inventor_id"))
    partners = ends.groupBy("inventor_id").agg(F.count(F.lit(1)).alias("partners"))
    teams = staged(connected_components(links).toDF("inventor_id", "team_id"), "teams")
    sizes = staged(teams.groupBy("team_id").agg(F.count(F.lit(1)).alias("team_size")), "team-sizes")
    return join_hot_keys(teams, sizes, "team_id").join(partners, "inventor_id").select("inventor_id", "team_id", "partners", "team_size")


def company_starts(relationships: DataFrame, patents: DataFrame) -> DataFrame:
    """``inventor_id, company_id, start``: the first dated patent with each company."""
    dated = patents.where(F.col("filing_date").isNotNull()).select("patent_id", "filing_date")
    return relationships.join(dated, "patent_id").groupBy("inventor_id", "company_id").agg(F.min("filing_date").alias("start"))


def company_moves(relationships: DataFrame, patents: DataFrame, companies: DataFrame) -> DataFrame:
    """Between which companies inventors move, how many, and when.

    An inventor moves from every company of one start date to every company of
    the next. Later patents with a company already met are no move, and companies
    with the same start date have none between them. Returns ``from_company_id,
    to_company_id, from_name, to_name, inventors, first_move, last_move``.
    """
    starts = staged(company_starts(relationships, patents), "company-starts")
    following = Window.partitionBy("inventor_id").orderBy("start")
    steps = starts.select("inventor_id", "start").distinct().withColumn("moved", F.lead("start").over(following)).where("moved is not null")
    left = starts.join(steps, ["inventor_id", "start"]).select("inventor_id", F.col("company_id").alias("from_company_id"), "moved")
    joined = starts.select("inventor_id", F.col("company_id").alias("to_company_id"), F.col("start").alias("moved"))
    # Nobody starts twice at a company, so rows count inventors.
    moves = (
        left.join(joined, ["inventor_id", "moved"])
        .groupBy("from_company_id", "to_company_id")
        .agg(F.count(F.lit(1)).alias("inventors"), F.min("moved").alias("first_move"), F.max("moved").alias("last_move"))
    )
    name = lambda end: companies.select(F.col("company_id").alias(f"{end}_company_id"), F.col("name").alias(f"{end}_name"))
    return (
        moves.join(name("from"), "from_company_id", "left")
        .join(name("to"), "to_company_id", "left")
        .select("from_company_id", "to_company_id", "from_name", "to_name", "inventors", "first_move", "last_move")
    )


def _alike_spellings(spellings: DataFrame) -> DataFrame:
    """``number, other, edits``: spellings that are equal or differ by one character.

    ``spellings`` has ``number, spelling``, each spelling once. Two that are one edit
    apart have a text in common with at most one character taken out, so only those
    are compared. Each pair comes in both orders.
    """
    cut = F.transform(
        F.sequence(F.lit(1), F.length("spelling")),
        lambda i: F.concat(F.substring("spelling", F.lit(1), i - 1), F.substring("spelling", i + 1, F.length("spelling"))),
    )
    parts = F.array_distinct(F.concat(F.array("spelling"), cut))
    keyed = spellings.where(F.length("spelling") >= LEAST_EDITED).select("number", "spelling", F.explode(parts).alias("part"))
    keyed = keyed.select("number", "spelling", F.xxhash64("part").alias("key"))
    other = keyed.select("key", F.col("number").alias("other"), F.col("spelling").alias("compared"))
    one_apart = keyed.join(other, "key").where("number != other").where(F.levenshtein("spelling", "compared") == 1)
    equal = spellings.select("number", F.col("number").alias("other"), F.lit(0).alias("edits"))
    return equal.unionByName(one_apart.select("number", "other", F.lit(1).alias("edits")).distinct())


def _alike_members(members: DataFrame, alike: DataFrame, group: str) -> DataFrame:
    """``a, b, edits``: pairs of inventors with alike names, once per ``group`` with both.

    ``members`` has ``group, inventor_id, number`` (of the spelling), each row once.
    Inventors meet by group and spelling, so no others are ever paired.
    """
    left = members.withColumnRenamed("inventor_id", "a").join(alike, "number").drop("number")
    right = members.select(group, F.col("inventor_id").alias("b"), F.col("number").alias("other"))
    return left.join(right, [group, "other"]).where("a < b").select("a", "b", "edits")


def name_matches(inventors: DataFrame, relationships: DataFrame, inv_pairs: DataFrame) -> DataFrame:
    """Inventors who are probably one person under two ids.

    Two match if their names are equal, or differ by one character when both have
    LEAST_EDITED, if they share a company, and if no patent names both. Case and
    the width of gaps don't count.

    Spellings are compared once each, whoever has them. Then the inventors with alike
    spellings are paired within each company, each patent and each partner's circle,
    which gives the shared companies, the patents that name both and the shared partners.
    Returns ``inventor_id, other_id, name, other_name, edits, shared_companies,
    shared_partners``, the smaller id first.
    """
    spelling = F.regexp_replace(F.lower("name"), f"[{WHITESPACE}]+", " ")
    named = inventors.where(F.col("name") != UNKNOWN_INVENTOR).select("inventor_id", "name", spelling.alias("spelling"))
    spellings = staged(named.select("spelling").distinct().withColumn("number", F.monotonically_increasing_id()), "spellings")
    people = staged(named.join(spellings, "spelling").select("inventor_id", "name", "number"), "people")
    alike = staged(_alike_spellings(spellings), "alike-spellings")

    numbers = people.select("inventor_id", "number")
    staff = relationships.select("inventor_id", "company_id").distinct().join(numbers, "inventor_id")
    similar = staged(
        _alike_members(staff, alike, "company_id").groupBy("a", "b", "edits").agg(F.count(F.lit(1)).alias("shared_companies")),
        "similar-names",
    )
    # Only these inventors' patents and partners matter from here on.
    ends = staged(similar.select(F.explode(F.array("a", "b")).alias("inventor_id")).distinct().join(numbers, "inventor_id"), "similar-people")
    patents = staged(inv_pairs.join(ends, "inventor_id").select("patent_id", "inventor_id", "number"), "similar-people-patents")
    together = _alike_members(patents, alike, "patent_id").select("a", "b").distinct()
    pairs = staged(similar.join(together, ["a", "b"], "left_anti"), "name-matches")
    circles = staged(
        patents.join(inv_pairs.select("patent_id", F.col("inventor_id").alias("partner")), "patent_id")
        .where("partner != inventor_id")
        .select("partner", "inventor_id", "number")
        .distinct(),
        "circles",
    )
    shared = _alike_members(circles, alike, "partner").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_partners"))
    called = lambda end, name: people.select(F.col("inventor_id").alias(end), F.col("name").alias(name))
    return (
        pairs.join(shared, ["a", "b"], "left")
        .join(called("a", "name"), "a")
        .join(called("b", "other_name"), "b")
        .select(
            F.col("a").alias("inventor_id"),
            F.col("b").alias("other_id"),
            "name",
            "other_name",
            "edits",
            "shared_companies",
            F.coalesce("shared_partners", F.lit(0)).cast("long").alias("shared_partners"),
        )
    )


def inventor_mobility(inventor_lines: DataFrame, inventors: DataFrame, locations: DataFrame) -> DataFrame:
    """Inventors whose lines name more than one location.

    Returns ``inventor_id, first_country`` (the clean inventor's),
    ``other_countries`` (those of any line, ascending) and ``locations`` (distinct
    ones named). Lines without a location, and unknown countries, name none.
    """
    named = inventor_lines.select("inventor_id", "location_id").dropna().distinct()
    known = locations.where(F.col("country") != UNKNOWN_COUNTRY)
    places = (
        named.join(known, "location_id", "left")
        .groupBy("inventor_id")
        .agg(F.count(F.lit(1)).alias("locations"), F.collect_set("country").alias("countries"))
        .where("locations > 1")
    )
    return places.join(inventors.select("inventor_id", F.col("country").alias("first_country")), "inventor_id").select(
        "inventor_id", "first_country", F.array_sort(F.array_remove("countries", F.col("first_country"))).alias("other_countries"), "locations"
    )


# ------------------------------------------------------------ SQL statements

INVENTOR_MOBILITY_SQL = CLEAN_TABLES_SQL + f"""
, named AS (
  SELECT DISTINCT {clean_sql('inventor_id')} AS inventor_id, {clean_sql('location_id')} AS location_id
  FROM raw_inventors WHERE {clean_sql('inventor_id')} IS NOT NULL AND {clean_sql('location_id')} IS NOT NULL)
SELECT n.inventor_id, i.country AS first_country,
       coalesce(list_sort(list_distinct(list(l.country) FILTER (l.country <> 'UNK' AND l.country <> i.country))), []) AS other_countries,
       count(*) AS locations
FROM named n JOIN clean_inventors i ON i.inventor_id = n.inventor_id
LEFT JOIN clean_locations l ON l.location_id = n.location_id
GROUP BY n.inventor_id, i.country HAVING count(*) > 1
"""

INVENTOR_TEAMS_SQL = CLEAN_TABLES_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, links AS (
  SELECT a.inventor_id AS a, b.inventor_id AS b
  FROM inventor_pairs a JOIN inventor_pairs b ON a.patent_id = b.patent_id AND a.inventor_id <> b.inventor_id
  GROUP BY ALL HAVING count(*) >= 2),
reach AS (
  SELECT a AS inventor_id, a AS other FROM links
  UNION SELECT r.inventor_id, l.b FROM reach r JOIN links l ON l.a = r.other)
SELECT inventor_id, min(other) AS team_id,
       (SELECT count(*) FROM links l WHERE l.a = reach.inventor_id) AS partners, count(*) AS team_size
FROM reach GROUP BY inventor_id
"""

COMPANY_MOVES_SQL = CLEAN_TABLES_SQL + """
, starts AS (
  SELECT inventor_id, company_id, min(filing_date) AS start
  FROM relationships JOIN clean_patents USING (patent_id) WHERE filing_date IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY inventor_id ORDER BY start) AS step FROM starts)
SELECT a.company_id AS from_company_id, b.company_id AS to_company_id, any_value(f.name) AS from_name,
       any_value(t.name) AS to_name, count(DISTINCT a.inventor_id) AS inventors,
       min(b.start) AS first_move, max(b.start) AS last_move
FROM ranked a JOIN ranked b ON a.inventor_id = b.inventor_id AND b.step = a.step + 1
JOIN clean_companies f ON f.company_id = a.company_id JOIN clean_companies t ON t.company_id = b.company_id
GROUP BY a.company_id, b.company_id
"""
