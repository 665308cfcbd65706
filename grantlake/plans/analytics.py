"""Rankings, counts, trends and shares over the clean tables.

Counts "through the bridge" never need the m x n bridge itself: a patent
reaches the bridge exactly when it has at least one inventor pair and one
company pair, so distinct patents per inventor are the inventor pairs
semi-joined to the company pairs (and symmetrically for companies). The
``*_from_bridge`` variants compute the same counts from a published
relationships table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.functions import round_ratio
from grantlake.operators.joins import label_few
from grantlake.operators.ranking import (
    competition_rank,
    global_position,
    number_top_rows,
    top_k,
)
from grantlake.plans.sql_text import CLEAN_TABLES_SQL, clean_sql, ratio_sql

# ------------------------------------------------------------ bridge counts


def _with_company(inv_pairs: DataFrame, comp_pairs: DataFrame) -> DataFrame:
    # Distinct patent ids let the optimizer drop the pair-level distinct and
    # leave the ids hash-partitioned by patent_id, as the semi join needs.
    return inv_pairs.join(comp_pairs.select("patent_id").distinct(), "patent_id", "left_semi")


def _with_inventor(comp_pairs: DataFrame, inv_pairs: DataFrame) -> DataFrame:
    return comp_pairs.join(inv_pairs.select("patent_id").distinct(), "patent_id", "left_semi")


def inventor_patent_counts(inv_pairs: DataFrame, comp_pairs: DataFrame) -> DataFrame:
    """``inventor_id, patent_count``: distinct bridge patents per inventor."""
    return (
        _with_company(inv_pairs, comp_pairs)
        .groupBy("inventor_id")
        .agg(F.count(F.lit(1)).alias("patent_count"))
    )


def company_patent_counts(comp_pairs: DataFrame, inv_pairs: DataFrame) -> DataFrame:
    """``company_id, patent_count``: distinct bridge patents per company."""
    return (
        _with_inventor(comp_pairs, inv_pairs)
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("patent_count"))
    )


def country_patents(
    inv_pairs: DataFrame, comp_pairs: DataFrame, inventors: DataFrame
) -> DataFrame:
    """Distinct ``(country, patent_id)`` of bridge patents by inventor country."""
    return (
        _with_company(inv_pairs, comp_pairs)
        .join(inventors.select("inventor_id", "country"), "inventor_id")
        .select("country", "patent_id")
        .distinct()
    )


def patent_counts_from_bridge(relationships: DataFrame, key: str) -> DataFrame:
    """``<key>, patent_count`` from a relationships table (distinct patents)."""
    return (
        relationships.select(key, "patent_id")
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("patent_count"))
    )


def country_patents_from_bridge(
    relationships: DataFrame, inventors: DataFrame
) -> DataFrame:
    """Distinct ``(country, patent_id)`` from a relationships table."""
    return (
        relationships.select("patent_id", "inventor_id")
        .join(inventors.select("inventor_id", "country"), "inventor_id")
        .select("country", "patent_id")
        .distinct()
    )


# ------------------------------------------------------------ named queries


def total_patents(patents: DataFrame) -> DataFrame:
    """One row: ``total_patents``, the number of clean patents."""
    return patents.agg(F.count(F.lit(1)).alias("total_patents"))


def top_inventors(counts: DataFrame, inventors: DataFrame, top_n: int = 10) -> DataFrame:
    """``inventor_name, patent_count`` of the ``top_n`` inventors by id.

    Inventors must exist in the dimension. Order: count descending, name,
    then id (so namesakes stay apart and ties are repeatable).
    """
    named = counts.join(inventors.select("inventor_id", "name"), "inventor_id")
    return top_k(
        named, top_n, [F.desc("patent_count"), F.asc("name"), F.asc("inventor_id")]
    ).select(F.col("name").alias("inventor_name"), "patent_count")


def top_companies(counts: DataFrame, companies: DataFrame, top_n: int = 10) -> DataFrame:
    """``company_name, patent_count`` of the ``top_n`` companies by id."""
    named = counts.join(companies.select("company_id", "name"), "company_id")
    return top_k(
        named, top_n, [F.desc("patent_count"), F.asc("name"), F.asc("company_id")]
    ).select(F.col("name").alias("company_name"), "patent_count")


def top_countries(country_pairs: DataFrame) -> DataFrame:
    """``country, patent_count`` for every country, count descending."""
    return (
        country_pairs.groupBy("country")
        .agg(F.count(F.lit(1)).alias("patent_count"))
        .orderBy(F.desc("patent_count"), F.asc("country"))
    )


def trends_over_time(patents: DataFrame) -> DataFrame:
    """``year, patent_count`` over years that occur, ascending."""
    return (
        patents.filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("patent_count"))
        .orderBy("year")
    )


def join_details(
    relationships: DataFrame,
    patents: DataFrame,
    inventors: DataFrame,
    companies: DataFrame,
    limit: int = 100,
) -> DataFrame:
    """The first ``limit`` fully named bridge rows, newest years first.

    Order: year descending (nulls last), patent, inventor, company. This
    form joins the whole relationships table; :func:`join_details_from_pairs`
    gives the same rows without expanding the bridge.
    """
    rows = (
        relationships.join(patents.select("patent_id", "title", "year"), "patent_id")
        .join(
            inventors.select("inventor_id", F.col("name").alias("inventor_name")),
            "inventor_id",
        )
        .join(
            companies.select("company_id", F.col("name").alias("company_name")),
            "company_id",
        )
    )
    return top_k(rows, limit, _detail_order()).select(
        "patent_id", "title", "year", "inventor_name", "company_name"
    )


def _detail_order():
    return [
        F.col("year").desc_nulls_last(),
        F.asc("patent_id"),
        F.asc("inventor_id"),
        F.asc("company_id"),
    ]


def join_details_from_pairs(
    inv_pairs: DataFrame,
    comp_pairs: DataFrame,
    patents: DataFrame,
    inventors: DataFrame,
    companies: DataFrame,
    limit: int = 100,
) -> DataFrame:
    """:func:`join_details` computed from the pair sets.

    Every patent contributes at least one row, so the first ``limit`` rows
    come from the first ``limit`` eligible patents in (year, id) order. A
    patent is eligible when it is a clean patent with an inventor pair whose
    inventor is known and a company pair whose company is known; that test
    runs on the pairs, never on the m x n bridge. Only the chosen patents'
    pairs are expanded.
    """
    inv_names = inventors.select("inventor_id", F.col("name").alias("inventor_name"))
    comp_names = companies.select("company_id", F.col("name").alias("company_name"))
    named_inv = inv_pairs.join(inv_names, "inventor_id")
    named_comp = comp_pairs.join(comp_names, "company_id")
    eligible = (
        patents.select("patent_id", "title", "year")
        .join(named_inv.select("patent_id").distinct(), "patent_id", "left_semi")
        .join(named_comp.select("patent_id").distinct(), "patent_id", "left_semi")
    )
    chosen = top_k(eligible, limit, [F.col("year").desc_nulls_last(), F.asc("patent_id")])
    # ``chosen`` has at most ``limit`` rows; the joins below only touch the
    # pairs of those patents, and adaptive execution broadcasts by size.
    rows = (
        named_inv.join(chosen, "patent_id")
        .join(named_comp, "patent_id")
    )
    return top_k(rows, limit, _detail_order()).select(
        "patent_id", "title", "year", "inventor_name", "company_name"
    )


def bridge_row_count(inv_pairs: DataFrame, comp_pairs: DataFrame) -> DataFrame:
    """One row, ``value``: the number of bridge rows, the sum over patents
    of inventors times companies, computed from per-patent pair counts."""
    m = inv_pairs.groupBy("patent_id").agg(F.count(F.lit(1)).alias("_m"))
    k = comp_pairs.groupBy("patent_id").agg(F.count(F.lit(1)).alias("_k"))
    return m.join(k, "patent_id").agg(
        F.coalesce(F.sum(F.col("_m") * F.col("_k")), F.lit(0)).cast("long").alias("value")
    )


def repeat_inventors(
    counts: DataFrame, inventors: DataFrame, top_n: int = 10, min_patents: int = 2
) -> DataFrame:
    """``inventor_name, patents``: top inventors with at least ``min_patents``."""
    named = counts.filter(F.col("patent_count") >= min_patents).join(
        inventors.select("inventor_id", "name"), "inventor_id"
    )
    return top_k(
        named, top_n, [F.desc("patent_count"), F.asc("name"), F.asc("inventor_id")]
    ).select(F.col("name").alias("inventor_name"), F.col("patent_count").alias("patents"))


def inventor_ranking(counts: DataFrame, inventors: DataFrame, top_n: int = 10) -> DataFrame:
    """``inventor_name, patent_count, patent_rank`` for the first ``top_n`` rows.

    The top rows are taken first and ranked afterwards: every inventor with a
    larger count is already among them, so their competition rank over all
    inventors equals the rank inside the prefix, and no window ever sees the
    whole inventor table.
    """
    named = counts.join(inventors.select("inventor_id", "name"), "inventor_id")
    order = [F.desc("patent_count"), F.asc("name"), F.asc("inventor_id")]
    top = top_k(named, top_n, order)
    ranked = top.withColumn(
        "patent_rank", F.rank().over(Window.orderBy(F.desc("patent_count"))).cast("long")
    )
    return ranked.orderBy("patent_rank", "name", "inventor_id").select(
        F.col("name").alias("inventor_name"), "patent_count", "patent_rank"
    )


def rank_companies(counts: DataFrame) -> DataFrame:
    """``company_id, patent_count, patent_rank`` for every company."""
    return competition_rank(counts, "patent_count", "patent_rank", descending=True).select(
        "company_id", "patent_count", F.col("patent_rank").cast("long")
    )


def numbered_top_inventors(
    counts: DataFrame, inventors: DataFrame, top_n: int = 10
) -> DataFrame:
    """``position, inventor_name, patent_count``: the top list numbered 1..n."""
    named = counts.join(inventors.select("inventor_id", "name"), "inventor_id")
    order = [F.desc("patent_count"), F.asc("name"), F.asc("inventor_id")]
    return (
        number_top_rows(named, top_n, order, "position")
        .orderBy("position")
        .select(
            F.col("position").cast("int"),
            F.col("name").alias("inventor_name"),
            "patent_count",
        )
    )


def most_inventors(inv_pairs: DataFrame, k: int = 25) -> DataFrame:
    """``patent_id, inventors``: the ``k`` patents with most inventors."""
    per = inv_pairs.groupBy("patent_id").agg(F.count(F.lit(1)).alias("inventors"))
    return top_k(per, k, [F.desc("inventors"), F.asc("patent_id")])


def sorted_patents(patents: DataFrame) -> DataFrame:
    """``position, patent_id, year``: all patents by year (nulls first), id."""
    return global_position(
        patents.select("patent_id", "year"),
        [F.col("year").asc_nulls_first(), F.col("patent_id").asc()],
        "position",
    ).select("position", "patent_id", "year")


# ------------------------------------------------------------ dashboard figures


def summary_stats(
    patents: DataFrame,
    inventors: DataFrame,
    companies: DataFrame,
    relationships: DataFrame | None = None,
    relationships_rows: DataFrame | None = None,
) -> DataFrame:
    """``metric, value``: row counts of the four clean tables.

    ``relationships_rows`` (one row, ``value``) may replace the
    relationships table, e.g. :func:`bridge_row_count`.
    """
    if relationships_rows is None:
        relationships_rows = relationships.agg(F.count(F.lit(1)).alias("value"))
    parts = [
        df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("metric"), "value")
        for name, df in (("patents", patents), ("inventors", inventors), ("companies", companies))
    ]
    parts.append(relationships_rows.select(F.lit("relationships").alias("metric"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recent_years(trends: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` latest years of a trend, newest first."""
    return top_k(trends, n, [F.desc("year")]).select("year", "patent_count")


def company_leaders(counts: DataFrame, companies: DataFrame, n: int = 15) -> DataFrame:
    """``company_id, patent_count, name``; companies absent from the
    dimension stay, with a null name. The top rows are picked before the
    names are looked up."""
    top = top_k(counts, n, [F.desc("patent_count"), F.asc("company_id")])
    return (
        label_few(top, companies, "company_id", ["name"])
        .orderBy(F.desc("patent_count"), F.asc("company_id"))
        .select("company_id", "patent_count", "name")
    )


def inventor_leaders(counts: DataFrame, inventors: DataFrame, n: int = 15) -> DataFrame:
    """``inventor_id, patent_count, name``, keeping unknown inventors."""
    top = top_k(counts, n, [F.desc("patent_count"), F.asc("inventor_id")])
    return (
        label_few(top, inventors, "inventor_id", ["name"])
        .orderBy(F.desc("patent_count"), F.asc("inventor_id"))
        .select("inventor_id", "patent_count", "name")
    )


def country_leaders(country_pairs: DataFrame, n: int = 15) -> DataFrame:
    """``country, patent_count`` for the ``n`` leading non-null countries."""
    per = (
        country_pairs.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("patent_count"))
    )
    return top_k(per, n, [F.desc("patent_count"), F.asc("country")])


def country_share(
    countries: DataFrame, patents: DataFrame, top_n: int = 10, keep_count: bool = False
) -> DataFrame:
    """``country, share``: the first ``top_n`` countries' counts over the
    total number of patents, rounded half away from zero to 4 places.

    The total enters as a scalar subquery. ``keep_count`` keeps the
    ``patent_count`` column that orders the rows.
    """
    total = patents.agg(F.count(F.lit(1)).alias("t")).scalar()
    top = top_k(countries, top_n, [F.desc("patent_count"), F.asc("country")])
    out = top.select(
        "country", round_ratio(F.col("patent_count"), total, 4).alias("share"), "patent_count"
    )
    return out if keep_count else out.select("country", "share")


def approx_country_counts(
    inv_pairs: DataFrame,
    comp_pairs: DataFrame,
    inventors: DataFrame,
    rsd: float = 0.01,
) -> DataFrame:
    """``country, patent_count`` estimated with HyperLogLog++ sketches.

    No distinct (country, patent) set is shuffled: each task keeps one
    fixed-size sketch per country and only sketches are merged.
    """
    rows = _with_company(inv_pairs, comp_pairs).join(
        inventors.select("inventor_id", "country"), "inventor_id"
    )
    return (
        rows.groupBy("country")
        .agg(F.approx_count_distinct("patent_id", rsd).cast("long").alias("patent_count"))
        .orderBy(F.desc("patent_count"), F.asc("country"))
    )


def approx_company_leaders(
    comp_pairs: DataFrame,
    inv_pairs: DataFrame,
    companies: DataFrame,
    n: int = 15,
    rsd: float = 0.01,
) -> DataFrame:
    """``company_id, patent_count, name``: leaders by estimated patents.

    Each company's bridge patents are estimated with a HyperLogLog++ sketch
    per task, merged per company; the top rows are named afterwards.
    """
    est = _with_inventor(comp_pairs, inv_pairs).groupBy("company_id").agg(
        F.approx_count_distinct("patent_id", rsd).cast("long").alias("patent_count")
    )
    top = top_k(est, n, [F.desc("patent_count"), F.asc("company_id")])
    return (
        label_few(top, companies, "company_id", ["name"])
        .orderBy(F.desc("patent_count"), F.asc("company_id"))
        .select("company_id", "patent_count", "name")
    )


# ------------------------------------------------------------ time axes, coverage


def company_year_trends(
    comp_pairs: DataFrame, inv_pairs: DataFrame, patents: DataFrame, companies: DataFrame
) -> DataFrame:
    """``company_id, name, year, patent_count``: bridge patents per company-year.

    Names join the counts, so a company's rows never meet in one task."""
    return (
        _with_inventor(comp_pairs, inv_pairs)
        .join(patents.select("patent_id", "year").filter(F.col("year").isNotNull()), "patent_id")
        .groupBy("company_id", "year")
        .agg(F.count(F.lit(1)).alias("patent_count"))
        .join(companies.select("company_id", "name"), "company_id")
        .select("company_id", "name", "year", "patent_count")
    )


def country_year_trends(country_pairs: DataFrame, patents: DataFrame) -> DataFrame:
    """``country, year, patent_count``: bridge patents per country-year."""
    return (
        country_pairs.join(
            patents.select("patent_id", "year").filter(F.col("year").isNotNull()),
            "patent_id",
        )
        .groupBy("country", "year")
        .agg(F.count(F.lit(1)).alias("patent_count"))
        .select("country", "year", "patent_count")
    )


def unassigned_patents(
    patents: DataFrame, inv_pairs: DataFrame, comp_pairs: DataFrame
) -> DataFrame:
    """``patent_id, year, inventors``: patents with inventors but no company."""
    per = (
        inv_pairs.join(comp_pairs.select("patent_id"), "patent_id", "left_anti")
        .groupBy("patent_id")
        .agg(F.count(F.lit(1)).alias("inventors"))
    )
    return per.join(patents.select("patent_id", "year"), "patent_id").select(
        "patent_id", "year", "inventors"
    )


def bridge_fanout(inv_pairs: DataFrame, comp_pairs: DataFrame, n: int = 100) -> DataFrame:
    """``patent_id, inventors, companies, triples``: the largest fan-outs.

    Computed from per-patent pair counts; the bridge is never expanded.
    """
    m = inv_pairs.groupBy("patent_id").agg(F.count(F.lit(1)).alias("inventors"))
    k = comp_pairs.groupBy("patent_id").agg(F.count(F.lit(1)).alias("companies"))
    per = m.join(k, "patent_id").withColumn(
        "triples", F.col("inventors") * F.col("companies")
    )
    return top_k(per, n, [F.desc("triples"), F.asc("patent_id")]).select(
        "patent_id", "inventors", "companies", "triples"
    )


def feed_orphans(
    patents: DataFrame,
    abstracts: DataFrame,
    inv_pairs: DataFrame,
    comp_pairs: DataFrame,
) -> DataFrame:
    """``feed, orphan_ids, orphan_rows`` for abstracts, inventors, companies
    and relationships: outputs whose patent id is not a clean patent."""
    ids = patents.select("patent_id")

    def orphans(df: DataFrame, feed: str, weight=None) -> DataFrame:
        o = df.join(ids, "patent_id", "left_anti")
        w = F.lit(1) if weight is None else weight
        return o.agg(
            F.count_distinct("patent_id").alias("orphan_ids"),
            F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("orphan_rows"),
        ).select(F.lit(feed).alias("feed"), "orphan_ids", "orphan_rows")

    m = inv_pairs.groupBy("patent_id").agg(F.count(F.lit(1)).alias("_m"))
    k = comp_pairs.groupBy("patent_id").agg(F.count(F.lit(1)).alias("_k"))
    fan = m.join(k, "patent_id")
    return (
        orphans(abstracts, "abstracts")
        .unionByName(orphans(inv_pairs, "inventors"))
        .unionByName(orphans(comp_pairs, "companies"))
        .unionByName(orphans(fan, "relationships", F.col("_m") * F.col("_k")))
    )


def abstract_lengths(patent_ids: DataFrame, length_lookup: DataFrame) -> DataFrame:
    """``patent_id, abstract_length`` for every patent; 0 without abstract."""
    return patent_ids.select("patent_id").join(length_lookup, "patent_id", "left").select(
        "patent_id", F.coalesce("abstract_length", F.lit(0)).cast("int").alias("abstract_length")
    )


def abstract_lengths_of(patents: DataFrame) -> DataFrame:
    """``patent_id, abstract_length`` from a patents table with text."""
    return patents.select(
        "patent_id", F.length(F.coalesce("abstract", F.lit(""))).cast("int").alias("abstract_length")
    )


def abstract_coverage(patents: DataFrame, lengths: DataFrame) -> DataFrame:
    """``year, patents, with_abstract, share`` per grant year."""
    per = (
        patents.select("patent_id", "year")
        .filter(F.col("year").isNotNull())
        .join(lengths, "patent_id")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("patents"),
            F.count_if(F.col("abstract_length") > 0).alias("with_abstract"),
        )
    )
    return per.select(
        "year", "patents", "with_abstract",
        round_ratio("with_abstract", "patents", 4).alias("share"),
    )


def abstract_length_by_year(patents: DataFrame, lengths: DataFrame) -> DataFrame:
    """``year, patents, mean_length, max_length`` per grant year."""
    return (
        patents.select("patent_id", "year")
        .filter(F.col("year").isNotNull())
        .join(lengths, "patent_id")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("patents"),
            F.avg("abstract_length").alias("mean_length"),
            F.max("abstract_length").cast("int").alias("max_length"),
        )
    )


# ------------------------------------------------------------ grant mix


def patent_type_trends(patent_records: DataFrame) -> DataFrame:
    """``year, patent_type, patents``: clean patents per grant year and type
    (utility, design, plant, reissue) of each patent's first line."""
    return (
        patent_records.filter(F.col("year").isNotNull())
        .groupBy("year", "patent_type")
        .agg(F.count(F.lit(1)).alias("patents"))
    )


def claims_by_year(patent_records: DataFrame) -> DataFrame:
    """``year, patents, with_claims, mean_claims, max_claims`` per grant
    year; claim counts come from each patent's first line."""
    return (
        patent_records.filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("patents"),
            F.count("num_claims").alias("with_claims"),
            F.avg("num_claims").alias("mean_claims"),
            F.max("num_claims").alias("max_claims"),
        )
    )


def inventor_first_year(
    inv_pairs: DataFrame, comp_pairs: DataFrame, patents: DataFrame
) -> DataFrame:
    """``year, inventors``: inventors whose earliest bridge patent (by grant
    year) falls in that year, the inflow of new inventors."""
    firsts = (
        _with_company(inv_pairs, comp_pairs)
        .join(patents.select("patent_id", "year").filter(F.col("year").isNotNull()), "patent_id")
        .groupBy("inventor_id")
        .agg(F.min("year").alias("year"))
    )
    return firsts.groupBy("year").agg(F.count(F.lit(1)).alias("inventors"))


def assignee_type_share(
    comp_pairs: DataFrame, inv_pairs: DataFrame, company_records: DataFrame
) -> DataFrame:
    """``assignee_type, patents, share``: distinct bridge patents per
    assignee type (2 US company, 3 foreign company, 4 individual) of each
    company's first line, and their share of all bridge patents (rounded
    half away from zero to 4 places). A patent counts once per type."""
    reached = _with_inventor(comp_pairs, inv_pairs)
    total = reached.select("patent_id").distinct().agg(F.count(F.lit(1))).scalar()
    per = (
        reached.join(company_records.select("company_id", "assignee_type"), "company_id")
        .select("assignee_type", "patent_id")
        .distinct()
        .groupBy("assignee_type")
        .agg(F.count(F.lit(1)).alias("patents"))
    )
    return per.select("assignee_type", "patents", round_ratio("patents", total, 4).alias("share"))


def bridge_coverage_by_year(
    patent_records: DataFrame, inv_pairs: DataFrame, comp_pairs: DataFrame
) -> DataFrame:
    """``year, patents, in_bridge, share``: per grant year, clean patents,
    those with both an inventor and a company (so they reach the bridge),
    and that share rounded half away from zero to 4 places."""
    bridged = (
        inv_pairs.select("patent_id").distinct()
        .join(comp_pairs.select("patent_id").distinct(), "patent_id", "left_semi")
        .withColumn("_b", F.lit(1))
    )
    per = (
        patent_records.select("patent_id", "year")
        .filter(F.col("year").isNotNull())
        .join(bridged, "patent_id", "left")
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("patents"), F.count("_b").alias("in_bridge"))
    )
    return per.select("year", "patents", "in_bridge", round_ratio("in_bridge", "patents", 4).alias("share"))


def company_country_mix(comp_pairs: DataFrame, country_pairs: DataFrame) -> DataFrame:
    """``company_id, country, patent_count``: a company's distinct bridge
    patents by the countries of the inventors on them. ``country_pairs`` are
    the distinct ``(country, patent_id)`` of :func:`country_patents`."""
    return (
        comp_pairs.join(country_pairs, "patent_id")
        .groupBy("company_id", "country")
        .agg(F.count(F.lit(1)).alias("patent_count"))
    )


# ------------------------------------------------------------ SQL statements
# Plain-SQL statements of the same results over the raw tables, for tests.

TOP_INVENTORS_SQL = CLEAN_TABLES_SQL + """
SELECT i.name AS inventor_name, count(DISTINCT r.patent_id) AS patent_count
FROM relationships r JOIN clean_inventors i ON i.inventor_id = r.inventor_id
GROUP BY r.inventor_id, i.name
ORDER BY patent_count DESC, inventor_name, r.inventor_id
LIMIT 10
"""

TOP_COMPANIES_SQL = CLEAN_TABLES_SQL + """
SELECT c.name AS company_name, count(DISTINCT r.patent_id) AS patent_count
FROM relationships r JOIN clean_companies c ON c.company_id = r.company_id
GROUP BY r.company_id, c.name
ORDER BY patent_count DESC, company_name, r.company_id
LIMIT 10
"""

TOP_COUNTRIES_SQL = CLEAN_TABLES_SQL + """
SELECT i.country, count(DISTINCT r.patent_id) AS patent_count
FROM relationships r JOIN clean_inventors i ON i.inventor_id = r.inventor_id
GROUP BY i.country
ORDER BY patent_count DESC, country
"""

TOTAL_PATENTS_SQL = CLEAN_TABLES_SQL + """
SELECT count(*) AS total_patents FROM clean_patents
"""

TRENDS_OVER_TIME_SQL = CLEAN_TABLES_SQL + """
SELECT year, count(*) AS patent_count FROM clean_patents
WHERE year IS NOT NULL GROUP BY year ORDER BY year
"""

JOIN_DETAILS_SQL = CLEAN_TABLES_SQL + """
SELECT r.patent_id, p.title, p.year, i.name AS inventor_name, c.name AS company_name
FROM relationships r
JOIN clean_patents p ON p.patent_id = r.patent_id
JOIN clean_inventors i ON i.inventor_id = r.inventor_id
JOIN clean_companies c ON c.company_id = r.company_id
ORDER BY p.year DESC NULLS LAST, r.patent_id, r.inventor_id, r.company_id
LIMIT 100
"""

REPEAT_INVENTORS_SQL = CLEAN_TABLES_SQL + """
, counts AS (
  SELECT r.inventor_id, i.name, count(DISTINCT r.patent_id) AS patents
  FROM relationships r JOIN clean_inventors i ON i.inventor_id = r.inventor_id
  GROUP BY r.inventor_id, i.name)
SELECT name AS inventor_name, patents FROM counts WHERE patents >= 2
ORDER BY patents DESC, inventor_name, inventor_id LIMIT 10
"""

INVENTOR_RANKING_SQL = CLEAN_TABLES_SQL + """
, counts AS (
  SELECT r.inventor_id, i.name, count(DISTINCT r.patent_id) AS patent_count
  FROM relationships r JOIN clean_inventors i ON i.inventor_id = r.inventor_id
  GROUP BY r.inventor_id, i.name)
SELECT name AS inventor_name, patent_count,
       CAST(rank() OVER (ORDER BY patent_count DESC) AS BIGINT) AS patent_rank
FROM counts ORDER BY patent_rank, inventor_name, inventor_id LIMIT 10
"""

RANK_COMPANIES_SQL = CLEAN_TABLES_SQL + """
, counts AS (
  SELECT company_id, count(DISTINCT patent_id) AS patent_count
  FROM relationships GROUP BY company_id)
SELECT company_id, patent_count,
       CAST(rank() OVER (ORDER BY patent_count DESC) AS BIGINT) AS patent_rank
FROM counts
"""

NUMBERED_TOP_INVENTORS_SQL = CLEAN_TABLES_SQL + """
, counts AS (
  SELECT r.inventor_id, i.name, count(DISTINCT r.patent_id) AS patent_count
  FROM relationships r JOIN clean_inventors i ON i.inventor_id = r.inventor_id
  GROUP BY r.inventor_id, i.name)
SELECT CAST(row_number() OVER (ORDER BY patent_count DESC, name, inventor_id) AS INTEGER) AS position,
       name AS inventor_name, patent_count
FROM counts ORDER BY position LIMIT 10
"""

MOST_INVENTORS_SQL = CLEAN_TABLES_SQL + """
SELECT patent_id, count(*) AS inventors FROM inventor_pairs
GROUP BY patent_id ORDER BY inventors DESC, patent_id LIMIT 25
"""

SORTED_PATENTS_SQL = CLEAN_TABLES_SQL + """
SELECT row_number() OVER (ORDER BY year ASC NULLS FIRST, patent_id) AS position,
       patent_id, year
FROM clean_patents
"""

SUMMARY_STATS_SQL = CLEAN_TABLES_SQL + """
SELECT 'patents' AS metric, count(*) AS value FROM clean_patents
UNION ALL SELECT 'inventors', count(*) FROM clean_inventors
UNION ALL SELECT 'companies', count(*) FROM clean_companies
UNION ALL SELECT 'relationships', count(*) FROM relationships
"""

RECENT_YEARS_SQL = CLEAN_TABLES_SQL + """
SELECT year, count(*) AS patent_count FROM clean_patents
WHERE year IS NOT NULL GROUP BY year ORDER BY year DESC LIMIT 15
"""

COMPANY_LEADERS_SQL = CLEAN_TABLES_SQL + """
, counts AS (
  SELECT company_id, count(DISTINCT patent_id) AS patent_count
  FROM relationships GROUP BY company_id
  ORDER BY patent_count DESC, company_id LIMIT 15)
SELECT k.company_id, k.patent_count, c.name
FROM counts k LEFT JOIN clean_companies c ON c.company_id = k.company_id
ORDER BY k.patent_count DESC, k.company_id
"""

INVENTOR_LEADERS_SQL = CLEAN_TABLES_SQL + """
, counts AS (
  SELECT inventor_id, count(DISTINCT patent_id) AS patent_count
  FROM relationships GROUP BY inventor_id
  ORDER BY patent_count DESC, inventor_id LIMIT 15)
SELECT k.inventor_id, k.patent_count, i.name
FROM counts k LEFT JOIN clean_inventors i ON i.inventor_id = k.inventor_id
ORDER BY k.patent_count DESC, k.inventor_id
"""

COUNTRY_LEADERS_SQL = CLEAN_TABLES_SQL + """
SELECT i.country, count(DISTINCT r.patent_id) AS patent_count
FROM relationships r LEFT JOIN clean_inventors i ON i.inventor_id = r.inventor_id
WHERE i.country IS NOT NULL
GROUP BY i.country ORDER BY patent_count DESC, country LIMIT 15
"""

COUNTRY_SHARE_SQL = CLEAN_TABLES_SQL + f"""
, top AS (
  SELECT i.country, count(DISTINCT r.patent_id) AS patent_count
  FROM relationships r JOIN clean_inventors i ON i.inventor_id = r.inventor_id
  GROUP BY i.country ORDER BY patent_count DESC, country LIMIT 10),
total AS (SELECT count(*) AS t FROM clean_patents)
SELECT country, {ratio_sql('patent_count', 't')} AS share
FROM top, total ORDER BY patent_count DESC, country
"""

COMPANY_YEAR_TRENDS_SQL = CLEAN_TABLES_SQL + """
SELECT r.company_id, c.name, p.year, count(DISTINCT r.patent_id) AS patent_count
FROM relationships r
JOIN clean_companies c ON c.company_id = r.company_id
JOIN clean_patents p ON p.patent_id = r.patent_id
WHERE p.year IS NOT NULL
GROUP BY r.company_id, c.name, p.year
"""

COUNTRY_YEAR_TRENDS_SQL = CLEAN_TABLES_SQL + """
SELECT i.country, p.year, count(DISTINCT r.patent_id) AS patent_count
FROM relationships r
JOIN clean_inventors i ON i.inventor_id = r.inventor_id
JOIN clean_patents p ON p.patent_id = r.patent_id
WHERE p.year IS NOT NULL
GROUP BY i.country, p.year
"""

UNASSIGNED_PATENTS_SQL = CLEAN_TABLES_SQL + """
SELECT p.patent_id, p.year, count(*) AS inventors
FROM clean_patents p JOIN inventor_pairs ip ON ip.patent_id = p.patent_id
WHERE p.patent_id NOT IN (SELECT patent_id FROM company_pairs)
GROUP BY p.patent_id, p.year
"""

BRIDGE_FANOUT_SQL = CLEAN_TABLES_SQL + """
SELECT patent_id, count(DISTINCT inventor_id) AS inventors,
       count(DISTINCT company_id) AS companies, count(*) AS triples
FROM relationships GROUP BY patent_id
ORDER BY triples DESC, patent_id LIMIT 100
"""

FEED_ORPHANS_SQL = CLEAN_TABLES_SQL + """
, orphan_rows AS (
  SELECT 'abstracts' AS feed, patent_id FROM clean_abstracts
  UNION ALL SELECT 'inventors', patent_id FROM inventor_pairs
  UNION ALL SELECT 'companies', patent_id FROM company_pairs
  UNION ALL SELECT 'relationships', patent_id FROM relationships)
SELECT f.feed, count(DISTINCT o.patent_id) AS orphan_ids, count(o.patent_id) AS orphan_rows
FROM (VALUES ('abstracts'), ('inventors'), ('companies'), ('relationships')) f(feed)
LEFT JOIN orphan_rows o ON o.feed = f.feed
  AND o.patent_id NOT IN (SELECT patent_id FROM clean_patents)
GROUP BY f.feed
"""

ABSTRACT_LENGTHS_SQL = CLEAN_TABLES_SQL + """
SELECT patent_id, CAST(length(abstract) AS INTEGER) AS abstract_length FROM clean_patents
"""

ABSTRACT_COVERAGE_SQL = CLEAN_TABLES_SQL + f"""
, per AS (
  SELECT year, count(*) AS patents, count(*) FILTER (WHERE abstract <> '') AS with_abstract
  FROM clean_patents WHERE year IS NOT NULL GROUP BY year)
SELECT year, patents, with_abstract, {ratio_sql('with_abstract', 'patents')} AS share FROM per
"""

ABSTRACT_LENGTH_BY_YEAR_SQL = CLEAN_TABLES_SQL + """
SELECT year, count(*) AS patents, avg(length(abstract)) AS mean_length,
       CAST(max(length(abstract)) AS INTEGER) AS max_length
FROM clean_patents WHERE year IS NOT NULL GROUP BY year
"""

PATENT_TYPE_TRENDS_SQL = CLEAN_TABLES_SQL + f"""
SELECT CAST(year(p.filing_date) AS INTEGER) AS year,
       {clean_sql('r.patent_type')} AS patent_type, count(*) AS patents
FROM patent_lines p
JOIN (SELECT DISTINCT src_file, src_line, patent_type FROM raw_patents) r
  ON r.src_file = p.src_file AND r.src_line = p.src_line
WHERE p.filing_date IS NOT NULL
GROUP BY 1, 2
"""

CLAIMS_BY_YEAR_SQL = CLEAN_TABLES_SQL + f"""
, claims AS (
  SELECT p.patent_id, CAST(year(p.filing_date) AS INTEGER) AS year,
         CASE WHEN regexp_full_match({clean_sql('r.num_claims')}, '[0-9]+')
              THEN TRY_CAST({clean_sql('r.num_claims')} AS INTEGER) END AS num_claims
  FROM patent_lines p
  JOIN (SELECT DISTINCT src_file, src_line, num_claims FROM raw_patents) r
    ON r.src_file = p.src_file AND r.src_line = p.src_line
  WHERE p.filing_date IS NOT NULL)
SELECT year, count(*) AS patents, count(num_claims) AS with_claims,
       avg(num_claims) AS mean_claims, max(num_claims) AS max_claims
FROM claims GROUP BY year
"""

COMPANY_COUNTRY_MIX_SQL = CLEAN_TABLES_SQL + """
SELECT r.company_id, i.country, count(DISTINCT r.patent_id) AS patent_count
FROM relationships r JOIN clean_inventors i ON i.inventor_id = r.inventor_id
GROUP BY r.company_id, i.country
"""

LENGTH_HISTOGRAM_SQL = CLEAN_TABLES_SQL + """
, lengths AS (SELECT CAST(length(abstract) AS BIGINT) AS x FROM clean_patents),
stats AS (
  SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM lengths),
span AS (
  SELECT CASE WHEN lo = hi THEN 2 * lo - 1 ELSE 2 * lo END AS lo2,
         CASE WHEN lo = hi THEN 2 ELSE 2 * (hi - lo) END AS span2,
         CASE WHEN lo = hi THEN lo - 0.5 ELSE CAST(lo AS DOUBLE) END AS start,
         CASE WHEN lo = hi THEN 1.0 ELSE CAST(hi - lo AS DOUBLE) END / 50 AS width, n
  FROM stats WHERE n > 0),
binned AS (
  SELECT least(((2 * x - lo2) * 50) // span2, 49) AS bin, count(*) AS n
  FROM lengths, span GROUP BY 1),
bins AS (SELECT CAST(range AS BIGINT) AS bin FROM range(50))
SELECT CAST(b.bin AS INTEGER) AS bin, start + b.bin * width AS bin_start,
       start + (b.bin + 1) * width AS bin_end, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM bins b CROSS JOIN span LEFT JOIN binned c ON c.bin = b.bin
"""

INVENTOR_FIRST_YEAR_SQL = CLEAN_TABLES_SQL + """
, firsts AS (
  SELECT r.inventor_id, min(p.year) AS year
  FROM relationships r JOIN clean_patents p ON p.patent_id = r.patent_id
  WHERE p.year IS NOT NULL GROUP BY r.inventor_id)
SELECT year, count(*) AS inventors FROM firsts GROUP BY year
"""

ASSIGNEE_TYPE_SHARE_SQL = CLEAN_TABLES_SQL + f"""
, types AS (
  SELECT company_id, {clean_sql('assignee_type')} AS assignee_type FROM (
    SELECT {clean_sql('assignee_id')} AS company_id, assignee_type,
           row_number() OVER (PARTITION BY {clean_sql('assignee_id')} ORDER BY src_file, src_line) AS rn
    FROM raw_assignees) t
  WHERE company_id IS NOT NULL AND rn = 1),
per AS (
  SELECT t.assignee_type, count(DISTINCT r.patent_id) AS patents
  FROM relationships r JOIN types t ON t.company_id = r.company_id GROUP BY 1),
total AS (SELECT count(DISTINCT patent_id) AS n FROM relationships)
SELECT assignee_type, patents, {ratio_sql('patents', 'n')} AS share FROM per, total
"""

BRIDGE_COVERAGE_BY_YEAR_SQL = CLEAN_TABLES_SQL + f"""
, per AS (
  SELECT p.year, count(*) AS patents,
         count(*) FILTER (WHERE p.patent_id IN (SELECT patent_id FROM relationships)) AS in_bridge
  FROM clean_patents p WHERE p.year IS NOT NULL GROUP BY p.year)
SELECT year, patents, in_bridge, {ratio_sql('in_bridge', 'patents')} AS share FROM per
"""
