"""Ready-made results over a folder of raw tables.

Each function takes a SparkSession and a folder holding ``raw_patents``,
``raw_abstracts``, ``raw_inventors``, ``raw_assignees`` and
``raw_locations`` (Parquet), and returns a lazy DataFrame. They compose the
cleaners of :mod:`grantlake.plans.cleaning` with the plans of
:mod:`grantlake.plans.analytics`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.operators.distributions import (
    approx_quantiles,
    equal_width_histogram,
    gaussian_density,
)
from grantlake.operators.ranking import sample_exact
from grantlake.plans import analytics as A
from grantlake.plans import cleaning as C
from grantlake.plans.tables import PatentTables


def _t(spark: SparkSession, folder: str) -> PatentTables:
    return PatentTables.from_folder(spark, folder)


def _inv_counts(t: PatentTables) -> DataFrame:
    return A.inventor_patent_counts(t.inventor_pairs, t.company_pairs)


def _comp_counts(t: PatentTables) -> DataFrame:
    return A.company_patent_counts(t.company_pairs, t.inventor_pairs)


def _country_pairs(t: PatentTables) -> DataFrame:
    return A.country_patents(t.inventor_pairs, t.company_pairs, t.inventors)


def _lengths(t: PatentTables) -> DataFrame:
    return A.abstract_lengths(t.patent_records, t.abstract_lengths_lookup)


# ------------------------------------------------------------ clean tables


def clean_locations(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).locations


def clean_abstracts(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).abstracts


def clean_patents(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).patents


def clean_inventors(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).inventors


def clean_companies(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).companies


def inventor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).inventor_pairs


def company_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).company_pairs


def build_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).relationships


def attach_abstracts(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).patents.select("patent_id", "abstract")


def resolve_country(spark: SparkSession, folder: str) -> DataFrame:
    """Country of every location id named by inventor lines (UNK if unknown)."""
    from grantlake.functions import clean_text

    t = _t(spark, folder)
    ids = (
        t.raw["inventors"]
        .select(clean_text("location_id").alias("location_id"))
        .filter(F.col("location_id").isNotNull())
        .distinct()
    )
    return ids.join(t.locations, "location_id", "left").select(
        "location_id", F.coalesce("country", F.lit("UNK")).alias("country")
    )


# ------------------------------------------------------------ named queries


def total_patents(spark: SparkSession, folder: str) -> DataFrame:
    return A.total_patents(_t(spark, folder).patent_ids)


def top_inventors(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    t = _t(spark, folder)
    return A.top_inventors(_inv_counts(t), t.inventors, top_n)


def top_companies(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    t = _t(spark, folder)
    return A.top_companies(_comp_counts(t), t.companies, top_n)


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_countries(_country_pairs(_t(spark, folder)))


def trends_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return A.trends_over_time(_t(spark, folder).patent_records)


def join_details(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.join_details_from_pairs(
        t.inventor_pairs, t.company_pairs, t.patent_records, t.inventors, t.companies
    )


def repeat_inventors(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    t = _t(spark, folder)
    return A.repeat_inventors(_inv_counts(t), t.inventors, top_n, 2)


def inventor_ranking(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    t = _t(spark, folder)
    return A.inventor_ranking(_inv_counts(t), t.inventors, top_n)


def rank_by(spark: SparkSession, folder: str) -> DataFrame:
    return A.rank_companies(_comp_counts(_t(spark, folder)))


def position_by(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    t = _t(spark, folder)
    return A.numbered_top_inventors(_inv_counts(t), t.inventors, top_n)


def top_k(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    return A.most_inventors(_t(spark, folder).inventor_pairs, k)


def sort_all(spark: SparkSession, folder: str) -> DataFrame:
    return A.sorted_patents(_t(spark, folder).patent_records)


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.summary_stats(
        t.patent_records,
        t.inventor_records,
        t.company_records,
        relationships_rows=A.bridge_row_count(t.inventor_pairs, t.company_pairs),
    )


def recent_years(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    return A.recent_years(A.trends_over_time(_t(spark, folder).patent_records), n)


def company_leaders(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    t = _t(spark, folder)
    return A.company_leaders(_comp_counts(t), t.companies, n)


def inventor_leaders(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    t = _t(spark, folder)
    return A.inventor_leaders(_inv_counts(t), t.inventors, n)


def country_leaders(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    return A.country_leaders(_country_pairs(_t(spark, folder)), n)


def country_share(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    t = _t(spark, folder)
    return A.country_share(A.top_countries(_country_pairs(t)), t.patent_ids, top_n)


def abstract_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return _lengths(_t(spark, folder))


def length_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    return equal_width_histogram(_lengths(_t(spark, folder)), "abstract_length", bins)


def length_density(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    return gaussian_density(_lengths(_t(spark, folder)), "abstract_length", points, 50)


def abstract_sample(
    spark: SparkSession, folder: str, size: int = 5000, seed: int = 42
) -> DataFrame:
    return sample_exact(_lengths(_t(spark, folder)), size, seed, "patent_id")


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    probs = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
    q = approx_quantiles(_lengths(_t(spark, folder)), "abstract_length", probs)
    return q.select("p", F.col("abstract_length").cast("int").alias("length"))


def approx_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    lines = C.inventor_pair_lines(t.raw["inventors"])  # sketches ignore repeats
    return A.approx_country_counts(lines, t.company_pairs, t.inventors)


def approx_company_leaders(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    t = _t(spark, folder)
    lines = C.company_pair_lines(t.raw["companies"])  # sketches ignore repeats
    return A.approx_company_leaders(lines, t.inventor_pairs, t.companies, n)


def company_year_trends(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.company_year_trends(t.company_pairs, t.inventor_pairs, t.patent_records, t.companies)


def country_year_trends(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.country_year_trends(_country_pairs(t), t.patent_records)


def unassigned_patents(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.unassigned_patents(t.patent_records, t.inventor_pairs, t.company_pairs)


def bridge_fanout(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    t = _t(spark, folder)
    return A.bridge_fanout(t.inventor_pairs, t.company_pairs, n)


def feed_orphans(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.feed_orphans(t.patent_ids, t.abstracts, t.inventor_pairs, t.company_pairs)


def abstract_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.abstract_coverage(t.patent_records, _lengths(t))


def abstract_length_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.abstract_length_by_year(t.patent_records, _lengths(t))


# ------------------------------------------------------------ profiles, audits


def _raw_by_table(t: PatentTables) -> dict[str, DataFrame]:
    from grantlake.schemas import RAW_TABLES

    return {RAW_TABLES[f]: t.raw[f] for f in RAW_TABLES}


def standardize_columns(spark: SparkSession, folder: str) -> DataFrame:
    from grantlake.plans.audits import header_map

    return header_map(spark, _raw_by_table(_t(spark, folder)))


def ensure_columns(spark: SparkSession, folder: str) -> DataFrame:
    from grantlake.plans.audits import required_column_presence

    return required_column_presence(spark, _raw_by_table(_t(spark, folder)))


def normalize_nulls(spark: SparkSession, folder: str) -> DataFrame:
    from grantlake.plans.audits import missing_values

    return missing_values(_raw_by_table(_t(spark, folder)))


def normalize_keys(spark: SparkSession, folder: str) -> DataFrame:
    from grantlake.plans.audits import key_coverage

    return key_coverage(_raw_by_table(_t(spark, folder)))


def dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    from grantlake.plans.audits import first_positions

    return first_positions(_t(spark, folder).raw["patents"])


def dedup_last(spark: SparkSession, folder: str) -> DataFrame:
    from grantlake.plans.audits import last_positions

    return last_positions(_t(spark, folder).raw["abstracts"])


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    from grantlake.operators.dedup import distinct_rows as _distinct

    return _distinct(_t(spark, folder).raw["inventors"])


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the weekly batches of the patent feed, unioned by name."""
    from grantlake.plans.audits import batch_profile

    raw = _t(spark, folder).raw["patents"]
    return batch_profile([raw])


def feed_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    from grantlake.plans.audits import feed_quality_profile as _profile

    return _profile(_raw_by_table(_t(spark, folder)))


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected raw lines, written to a quarantine table and read back."""
    from grantlake.plans.audits import quarantine_rejects as _rejects
    from grantlake.session import run_folder

    path = f"{run_folder(spark, 'quarantine')}/rejects"
    _rejects(_raw_by_table(_t(spark, folder))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    from grantlake.plans.audits import integrity_audit as _audit
    from grantlake.session import run_folder

    t = _t(spark, folder)
    bridge = run_folder(spark, "bridge")  # several checks read it
    t.relationships.write.parquet(bridge)
    return _audit(t.patent_records, t.inventors, t.companies, spark.read.parquet(bridge))


def location_resolution(spark: SparkSession, folder: str) -> DataFrame:
    from grantlake.plans.audits import location_resolution as _resolution

    t = _t(spark, folder)
    return _resolution(t.raw["inventors"], t.locations)


def unusable_dates(spark: SparkSession, folder: str) -> DataFrame:
    from grantlake.plans.audits import unusable_dates as _unusable

    return _unusable(_t(spark, folder).patent_records)


# ------------------------------------------------------------ reports


def _report_inputs(t: PatentTables, top_n: int):
    countries = A.top_countries(_country_pairs(t))
    return (
        A.total_patents(t.patent_ids),
        A.top_inventors(_inv_counts(t), t.inventors, top_n),
        A.top_companies(_comp_counts(t), t.companies, top_n),
        countries,
        A.country_share(countries, t.patent_ids, top_n, keep_count=True),
    )


def patent_report(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    from grantlake.plans.reports import patent_report as _report

    total, inv, comp, _, shares = _report_inputs(_t(spark, folder), top_n)
    return _report(total, inv, comp, shares)


def leaderboard(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    from grantlake.plans.reports import leaderboard as _board

    total, inv, comp, countries, _ = _report_inputs(_t(spark, folder), top_n)
    return _board(total, inv, comp, countries, top_n)


def write_report_csvs(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    from grantlake.plans.reports import write_report_csvs as _write
    from grantlake.session import run_folder

    t = _t(spark, folder)
    _, inv, comp, countries, _ = _report_inputs(t, top_n)
    reports = {
        "top_inventors": inv,
        "top_companies": comp,
        "top_countries": countries,
        "trends_over_time": A.trends_over_time(t.patent_records),
    }
    return _write(reports, run_folder(spark, "reports"))


def write_report_json(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    from grantlake.plans.reports import patent_report as _report
    from grantlake.plans.reports import write_report_json as _write
    from grantlake.session import run_folder

    total, inv, comp, _, shares = _report_inputs(_t(spark, folder), top_n)
    return _write(_report(total, inv, comp, shares), run_folder(spark, "report-json"))


def head_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    from grantlake.plans.jobs import head_rows as _head

    t = _t(spark, folder)
    return _head(
        t.patent_records, t.inventor_records, t.company_records,
        C.location_records(t.raw["locations"], t.order_by), n,
    )


# ------------------------------------------------------------ jobs


def _prefix(label: str) -> str:
    import uuid

    return f"{label}_{uuid.uuid4().hex[:8]}_"


def publish_tables(spark: SparkSession, folder: str, mode: str = "replace") -> DataFrame:
    from grantlake.plans.publish import publish_tables as _publish
    from grantlake.session import run_folder

    t = _t(spark, folder)
    tables = {
        "patents": t.patents,
        "inventors": t.inventors,
        "companies": t.companies,
        "relationships": t.relationships,
    }
    return _publish(tables, run_folder(spark, "published"), mode, _prefix("pub"))


def publish_patents_by_year(spark: SparkSession, folder: str) -> DataFrame:
    from grantlake.plans.publish import publish_by_year
    from grantlake.session import run_folder

    return publish_by_year(_t(spark, folder).patents, f"{run_folder(spark, 'by-year')}/patents")


def full_refresh_run(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    from grantlake.plans.jobs import full_refresh
    from grantlake.session import run_folder

    root = run_folder(spark, "full-refresh")
    return full_refresh(spark, folder, f"{root}/clean", f"{root}/reports", top_n, _prefix("full"))


def load_and_analyze_run(
    spark: SparkSession, folder: str, cap: int | None = None, top_n: int = 10
) -> DataFrame:
    from grantlake.plans.jobs import load_and_analyze, write_clean_tables
    from grantlake.session import run_folder

    root = run_folder(spark, "load-analyze")
    write_clean_tables(_t(spark, folder), f"{root}/clean")
    return load_and_analyze(spark, f"{root}/clean", f"{root}/reports", cap, top_n, _prefix("load"))


def analysis_reports_run(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    from grantlake.plans.jobs import analysis_reports
    from grantlake.plans.publish import publish_tables as _publish
    from grantlake.plans.publish import read_published
    from grantlake.session import run_folder

    t = _t(spark, folder)
    root = run_folder(spark, "analysis")
    prefix = _prefix("rep")
    _publish(
        {
            "patents": t.patents,
            "inventors": t.inventors,
            "companies": t.companies,
            "relationships": t.relationships,
        },
        f"{root}/published",
        "replace",
        prefix,
    )
    return analysis_reports(read_published(spark, prefix), f"{root}/reports", top_n)


def relationships_build_run(spark: SparkSession, folder: str) -> DataFrame:
    from grantlake.plans.jobs import relationships_build
    from grantlake.session import run_folder

    t = _t(spark, folder)
    root = run_folder(spark, "bridge")
    t.inventor_pairs.write.mode("overwrite").parquet(f"{root}/inventor_pairs")
    t.company_pairs.write.mode("overwrite").parquet(f"{root}/company_pairs")
    return relationships_build(
        spark, f"{root}/inventor_pairs", f"{root}/company_pairs", f"{root}/relationships"
    )


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    from grantlake.plans.jobs import dashboard_refresh as _dash
    from grantlake.plans.jobs import write_clean_tables
    from grantlake.session import run_folder

    root = run_folder(spark, "dashboard")
    write_clean_tables(_t(spark, folder), f"{root}/clean")
    return _dash(spark, f"{root}/clean", f"{root}/figures")


def write_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five clean tables as headered CSV; ``table_name, row_count``."""
    from grantlake.session import run_folder
    from grantlake.sources.clean_files import write_clean_csv as _write

    return _write(_t(spark, folder).clean(), run_folder(spark, "clean-csv"))


# ------------------------------------------------------------ incremental work

# Landing-time cutoff, an instant in UTC whatever the session time zone.
DEFAULT_CUTOFF = "2025-01-01 00:00:00Z"


def _split_by_landing(raw: dict[str, DataFrame], cutoff: str, before: bool) -> dict[str, DataFrame]:
    ts = F.to_timestamp(F.lit(cutoff))
    cond = (F.col("loaded_at") < ts) if before else (F.col("loaded_at") >= ts)
    return {feed: df.filter(cond) for feed, df in raw.items()}


def incremental_refresh(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Two refresh runs: files landed before ``cutoff`` (UTC), then all files;
    the second run skips what the first processed."""
    from grantlake.plans.incremental import refresh
    from grantlake.session import run_folder

    t = _t(spark, folder)
    root = run_folder(spark, "incremental")
    refresh(spark, _split_by_landing(t.raw, cutoff, before=True), root)
    return refresh(spark, t.raw, root)


def patent_corrections_upsert(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Publish patents from lines landed before ``cutoff``, then merge the
    later lines into that table as corrections."""
    from grantlake.plans.incremental import correction_rows, upsert_patents
    from grantlake.plans.publish import publish_by_year
    from grantlake.session import run_folder

    t = _t(spark, folder)
    early = _split_by_landing(t.raw, cutoff, before=True)["patents"]
    late = _split_by_landing(t.raw, cutoff, before=False)["patents"]
    path = f"{run_folder(spark, 'upsert')}/patents"
    publish_by_year(C.attach_abstracts(C.patent_records(early), t.abstracts), path)
    return upsert_patents(spark, path, correction_rows(late, t.abstracts))


REPEAT_INVENTORS_BY_SQL = """
SELECT i.name AS inventor_name, count(DISTINCT r.patent_id) AS patents
FROM {relationships} r JOIN {inventors} i ON i.inventor_id = r.inventor_id
GROUP BY r.inventor_id, i.name
HAVING count(DISTINCT r.patent_id) >= :min_patents
ORDER BY patents DESC, inventor_name, r.inventor_id
LIMIT :top_n
"""


def sql_query(
    spark: SparkSession,
    folder: str,
    text: str = REPEAT_INVENTORS_BY_SQL,
    args: dict | None = None,
) -> DataFrame:
    """Caller-supplied parameterised SQL over the four published tables (by
    default, inventors with at least two bridge patents). The tables are
    published first, so no reference to one cleans the feeds again."""
    from grantlake.plans.publish import publish_tables as _publish
    from grantlake.plans.publish import read_published
    from grantlake.plans.sql_queries import run_sql
    from grantlake.session import run_folder

    t = _t(spark, folder)
    tables = {
        "patents": t.patents,
        "inventors": t.inventors,
        "companies": t.companies,
        "relationships": t.relationships,
    }
    prefix = _prefix("sql")
    _publish(tables, run_folder(spark, "published"), "replace", prefix)
    values = args if args is not None else {"min_patents": 2, "top_n": 10}
    return run_sql(spark, read_published(spark, prefix), text, values)


# ------------------------------------------------------------ grant mix


def patent_type_trends(spark: SparkSession, folder: str) -> DataFrame:
    return A.patent_type_trends(_t(spark, folder).patent_records)


def claims_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.claims_by_year(_t(spark, folder).patent_records)


def company_country_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.company_country_mix(t.company_pairs, _country_pairs(t))


def inventor_first_year(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.inventor_first_year(t.inventor_pairs, t.company_pairs, t.patent_records)


def location_country_changes(spark: SparkSession, folder: str) -> DataFrame:
    from grantlake.plans.audits import location_country_changes as _changes

    return _changes(_t(spark, folder).raw["locations"])


def assignee_type_share(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.assignee_type_share(t.company_pairs, t.inventor_pairs, t.company_records)


def company_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    from grantlake.plans.audits import company_name_variants as _variants

    return _variants(_t(spark, folder).raw["companies"])


def inventor_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    from grantlake.plans.audits import inventor_name_variants as _variants

    return _variants(_t(spark, folder).raw["inventors"])


def grant_lag(spark: SparkSession, folder: str) -> DataFrame:
    from grantlake.plans.audits import grant_lag as _lag

    return _lag(_t(spark, folder).raw["patents"])


def bridge_coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.bridge_coverage_by_year(t.patent_records, t.inventor_pairs, t.company_pairs)


# ------------------------------------------------------------ search, people, companies, history


def inventor_teams(spark: SparkSession, folder: str, min_shared: int = 2) -> DataFrame:
    """Inventors who repeatedly patent together, by team."""
    from grantlake.plans.inventor_careers import inventor_teams as _teams
    from grantlake.session import staged

    return _teams(staged(_t(spark, folder).inventor_pairs, "inventor-pairs"), min_shared)


def inventor_company_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Between which companies inventors move, and when."""
    from grantlake.plans.inventor_careers import company_moves

    t = _t(spark, folder)
    return company_moves(t.relationships, t.patent_records, t.companies)


def patent_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every state of the patents table with its period, and read it back."""
    from grantlake.plans.history import write_patent_history
    from grantlake.session import run_folder

    t = _t(spark, folder)
    return write_patent_history(t.raw["patents"], t.raw["abstracts"], f"{run_folder(spark, 'history')}/patents")


def company_consolidation(spark: SparkSession, folder: str) -> DataFrame:
    """Companies with the id they go by and the patents of all their ids; writes
    the relationships under those ids."""
    from grantlake.plans import portfolios as P
    from grantlake.session import staged

    t = _t(spark, folder)
    identities = staged(P.company_identities(t.company_records), "identities")
    consolidated = staged(P.consolidate_relationships(t.relationships, identities), "consolidated-relationships")
    return P.company_portfolios(identities, consolidated)


def inventor_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Inventors who are probably one person under several ids, for review."""
    from grantlake.plans.inventor_careers import name_matches
    from grantlake.session import staged

    t = _t(spark, folder)
    return name_matches(t.inventors, t.relationships, staged(t.inventor_pairs, "inventor-pairs"))


def inventor_mobility(spark: SparkSession, folder: str) -> DataFrame:
    """Inventors whose lines name several locations, with their countries."""
    from grantlake.plans.inventor_careers import inventor_mobility as _mobility

    t = _t(spark, folder)
    return _mobility(C.inventor_lines(t.raw["inventors"]), t.inventors, t.locations)


def replay_audit_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery file, how many of its lines landed more than once."""
    from grantlake.plans.audits import replays_by_file

    return replays_by_file(_raw_by_table(_t(spark, folder)))


def patent_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write one nested JSON document per patent and read them back."""
    from grantlake.plans import patent_documents as D
    from grantlake.session import run_folder

    t = _t(spark, folder)
    inventor_places = D.listed_parties(t.raw["inventors"], "inventors", "inventor_id", "inventor_sequence")
    company_places = D.listed_parties(t.raw["companies"], "companies", "company_id", "assignee_sequence")
    documents = D.patent_documents(t.patents, inventor_places, company_places, t.inventors, t.companies)
    return D.write_documents(documents, f"{run_folder(spark, 'documents')}/patents")


def assignee_suggestions(spark: SparkSession, folder: str, max_days: int = 1095) -> DataFrame:
    """The likely company of patents without one, from their inventors' other patents."""
    from grantlake.plans.assignee_suggestions import assignee_suggestions as _suggestions
    from grantlake.session import staged

    t = _t(spark, folder)
    inv_pairs, comp_pairs = staged(t.inventor_pairs, "inventor-pairs"), staged(t.company_pairs, "company-pairs")
    return _suggestions(t.patent_records, inv_pairs, comp_pairs, t.companies, max_days)


def emerging_terms(spark: SparkSession, folder: str, since: str = "2021-01-01", min_patents: int = 5) -> DataFrame:
    """Words and phrases that spread in recent patents."""
    from grantlake.plans.emerging_terms import emerging_terms as _terms

    return _terms(_t(spark, folder).patents, since, min_patents)


def innovation_hubs(spark: SparkSession, folder: str, radius_km: float = 100) -> DataFrame:
    """Regions where inventors concentrate, by the coordinates of their locations."""
    from grantlake.plans import innovation_hubs as H

    t = _t(spark, folder)
    return H.innovation_hubs(H.located_places(t.raw["locations"]), H.patent_places(t.raw["inventors"]), radius_km)


def delivery_withdrawal(
    spark: SparkSession, folder: str, start: str = "2024-12-01 00:00:00+00:00", stop: str = "2025-01-01 00:00:00+00:00"
) -> DataFrame:
    """Refresh the clean tables from all lines, then take back what landed in a period."""
    from grantlake.plans.incremental import refresh, withdraw
    from grantlake.session import run_folder

    raw = _t(spark, folder).raw
    root = run_folder(spark, "withdrawal")
    refresh(spark, raw, root)
    return withdraw(spark, raw, root, start, stop)
