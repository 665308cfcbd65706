"""End-to-end jobs and streams agree with the batch clean tables."""

from __future__ import annotations

import datetime
import os
import shutil
import warnings

import pytest
from pyspark.sql import functions as F

from grantlake import queries as q
from grantlake.plans import incremental, jobs
from grantlake.plans.tables import PatentTables, read_raw_feeds
from grantlake.streaming import jobs as S
from grantlake.streaming.state import COMPACT_EVERY, append_newest, newest_rows, run_to_end, write_snapshot
from tests.conftest import as_bag

CLEAN = ("locations", "patents", "inventors", "companies", "relationships")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def batch(spark, folder):
    return PatentTables.from_folder(spark, folder)


def _drop_pos(df):
    return df.drop("src_file", "src_line")


def test_full_refresh_writes_clean_tables_and_reports(spark, folder, batch, scratch):
    clean, reports = os.path.join(scratch, "clean"), os.path.join(scratch, "reports")
    for _ in range(2):  # a rerun leaves the same outputs
        counts = jobs.full_refresh(spark, folder, clean, reports, 10, "t_full_").collect()
    got = {r.table_name: r.row_count for r in counts}
    written = jobs.read_clean_tables(spark, clean)
    for name in CLEAN:
        assert got[name] == batch.clean()[name].count()
        assert as_bag(_drop_pos(written[name]).collect()) == as_bag(batch.clean()[name].collect())
    for f in ("top_inventors.csv", "top_companies.csv", "country_trends.csv", "trends_over_time.csv",
              "patent_report.json"):
        assert os.path.exists(os.path.join(reports, f, "_SUCCESS"))
    top = spark.read.option("header", True).csv(os.path.join(reports, "top_inventors.csv")).collect()
    want = q.top_inventors(spark, folder).collect()
    assert [(r.inventor_name, int(r.patent_count)) for r in top] == [tuple(r) for r in want]


def test_missing_optional_feeds_act_as_empty(spark, folder, scratch):
    feeds = os.path.join(scratch, "feeds")
    os.makedirs(feeds)
    shutil.copy(os.path.join(folder, "raw_patents.parquet"), feeds)
    shutil.copy(os.path.join(folder, "raw_inventors.parquet"), feeds)
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        t = PatentTables(read_raw_feeds(spark, feeds))
        assert t.relationships.count() == 0
        assert t.inventors.filter(F.col("country") != "UNK").count() == 0
        assert t.patents.filter(F.col("abstract") != "").count() == 0
    assert {str(w.message).split("'")[1] for w in caught} >= {"abstracts", "companies", "locations"}


def test_missing_patents_feed_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError) as err:
        read_raw_feeds(spark, scratch)
    assert "raw_patents" in str(err.value)


def test_incremental_refresh_equals_full_refresh(spark, folder, batch, scratch):
    raw = read_raw_feeds(spark, folder)
    cutoff = F.to_timestamp(F.lit("2025-01-01 00:00:00"))
    early = {k: v.filter(F.col("loaded_at") < cutoff) for k, v in raw.items()}
    incremental.refresh(spark, early, scratch)
    incremental.refresh(spark, raw, scratch)
    again = incremental.refresh(spark, raw, scratch)  # nothing new: no change
    tables = incremental.current_tables(spark, scratch)
    for name in CLEAN:
        assert as_bag(tables[name].collect()) == as_bag(batch.clean()[name].collect()), name
    assert {r.table_name: r.row_count for r in again.collect()}["relationships"] == batch.relationships.count()


def test_a_stopped_refresh_shows_the_run_before(spark, folder, scratch):
    raw = read_raw_feeds(spark, folder)
    cutoff = F.to_timestamp(F.lit("2025-01-01 00:00:00"))
    early = {k: v.filter(F.col("loaded_at") < cutoff) for k, v in raw.items()}
    incremental.refresh(spark, early, scratch)
    before = {n: df.count() for n, df in incremental.current_tables(spark, scratch).items()}
    # What a run leaves that stops before it records its files.
    for name in ("patents", "locations"):
        write_snapshot(spark.createDataFrame([], incremental.STATE[name]), f"{scratch}/{name}", 1)
    after = {n: df.count() for n, df in incremental.current_tables(spark, scratch).items()}
    assert after == before and before["patents"] > 0


def test_appended_tables_keep_the_latest_row_and_survive_replays(spark, scratch):
    schema = "k string, v int"
    for batch in [*range(COMPACT_EVERY + 2), COMPACT_EVERY + 1]:  # the last batch is run twice
        rows = spark.createDataFrame([("all", batch), (f"k{batch}", None)], schema)
        append_newest(rows, scratch, batch, schema, "k")
    last = COMPACT_EVERY + 1
    want = [("all", last), *((f"k{b}", None) for b in range(last + 1))]
    assert as_bag(newest_rows(spark, scratch, schema, "k").collect()) == as_bag(want)
    assert os.path.exists(f"{scratch}/v={COMPACT_EVERY - 1}/_SUCCESS")


def test_corrections_upsert_is_idempotent(spark, folder):
    first = as_bag(q.patent_corrections_upsert(spark, folder).collect())
    t = PatentTables.from_folder(spark, folder)
    late = t.raw["patents"].filter(F.col("loaded_at") >= F.to_timestamp(F.lit("2025-01-01 00:00:00")))
    changes = incremental.correction_rows(late, t.abstracts)
    ids = {r.patent_id for r in changes.collect()}
    untouched = [r for r in first if r[0] not in ids]
    clean = {r[0]: r for r in as_bag(t.patents.collect())}
    assert all(clean[r[0]] == r for r in untouched)


def test_upsert_twice_gives_the_same_table(spark, folder, scratch):
    from grantlake.plans.publish import publish_by_year

    t = PatentTables.from_folder(spark, folder)
    path = os.path.join(scratch, "patents")
    publish_by_year(t.patents, path)
    changes = incremental.correction_rows(t.raw["patents"].limit(50), t.abstracts)
    once = as_bag(incremental.upsert_patents(spark, path, changes).collect())
    twice = as_bag(incremental.upsert_patents(spark, path, changes).collect())
    assert once == twice
    assert len(once) == len({r[0] for r in once})


def test_load_and_analyze_caps_each_table(spark, folder, batch, scratch):
    clean, reports = os.path.join(scratch, "clean"), os.path.join(scratch, "reports")
    jobs.write_clean_tables(batch, clean)
    full = {r.table_name: r.row_count for r in jobs.load_and_analyze(spark, clean, reports, None, 10, "t_la_").collect()}
    for name in ("patents", "inventors", "companies", "relationships"):
        assert full[name] == batch.clean()[name].count()
    capped = {r.table_name: r.row_count for r in jobs.load_and_analyze(spark, clean, reports, 25, 10, "t_la_").collect()}
    assert all(v == 25 for v in capped.values())
    first = spark.table("t_la_patents").collect()
    written = jobs.read_clean_tables(spark, clean)["patents"].orderBy("src_file", "src_line", "patent_id").limit(25)
    assert as_bag(first) == as_bag(_drop_pos(written).collect())


def _stage(spark, folder, table, out):
    raw = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    raw.write.mode("overwrite").partitionBy("src_file").parquet(out)
    fields = [f for f in raw.schema.fields if f.name != "src_file"]
    from pyspark.sql import types as T

    return T.StructType(fields + [T.StructField("src_file", T.StringType())])


def test_streams_match_batch(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    t = PatentTables.from_folder(spark, folder)
    pat_s = _stage(spark, folder, "raw_patents", f"{scratch}/patents")
    abs_s = _stage(spark, folder, "raw_abstracts", f"{scratch}/abstracts")
    inv_s = _stage(spark, folder, "raw_inventors", f"{scratch}/inventors")
    asg_s = _stage(spark, folder, "raw_assignees", f"{scratch}/assignees")

    got = S.latest_abstracts(spark, f"{scratch}/abstracts", abs_s, f"{scratch}/s1", f"{scratch}/c1", 40)
    assert as_bag(got.collect()) == as_bag(t.abstracts.collect())
    # A restart from the same checkpoint finds nothing new and changes nothing.
    again = S.latest_abstracts(spark, f"{scratch}/abstracts", abs_s, f"{scratch}/s1", f"{scratch}/c1", 40)
    assert as_bag(again.collect()) == as_bag(t.abstracts.collect())

    got = S.clean_patents_stream(
        spark, f"{scratch}/patents", pat_s, f"{scratch}/abstracts", abs_s, f"{scratch}/s2", f"{scratch}/c2", 40
    )
    assert as_bag(got.collect()) == as_bag(t.patents.collect())

    got = S.bridge_stream(
        spark, f"{scratch}/inventors", inv_s, f"{scratch}/assignees", asg_s, f"{scratch}/s3", f"{scratch}/c3", 40
    )
    assert as_bag(got.collect()) == as_bag(t.relationships.collect())
    assert got.count() == got.distinct().count()

    got = S.top_companies_stream(
        spark, f"{scratch}/inventors", inv_s, f"{scratch}/assignees", asg_s, f"{scratch}/s4", f"{scratch}/c4", 10, 40
    )
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in q.top_companies(spark, folder).collect()]

    got = S.first_line_counts_stream(spark, f"{scratch}/patents", pat_s, "year", f"{scratch}/s5", f"{scratch}/c5", 40)
    want = q.trends_over_time(spark, folder)
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_streams_resume_after_a_stop(spark, data_root, scratch):
    """Files land in two waves; the second run resumes from the checkpoint
    and the result equals the batch tables, with no repeated triple."""
    folder = os.path.join(data_root, "sf0.001")
    t = PatentTables.from_folder(spark, folder)
    for table in ("raw_inventors", "raw_assignees", "raw_patents"):
        raw = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
        files = sorted(r.src_file for r in raw.select("src_file").distinct().collect())
        half = set(files[::2])
        wave1 = raw.filter(F.col("src_file").isin(list(half)))
        wave1.write.partitionBy("src_file").parquet(f"{scratch}/{table}")
    from pyspark.sql import types as T

    def schema(table):
        raw = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
        return T.StructType([f for f in raw.schema.fields if f.name != "src_file"] + [T.StructField("src_file", T.StringType())])

    def run():
        bridge = S.bridge_stream(
            spark, f"{scratch}/raw_inventors", schema("raw_inventors"), f"{scratch}/raw_assignees",
            schema("raw_assignees"), f"{scratch}/bridge", f"{scratch}/bridge_ckpt", 30,
        )
        trends = S.first_line_counts_stream(
            spark, f"{scratch}/raw_patents", schema("raw_patents"), "year", f"{scratch}/trends",
            f"{scratch}/trends_ckpt", 30,
        )
        return bridge, trends

    run()
    for table in ("raw_inventors", "raw_assignees", "raw_patents"):
        raw = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
        done = {r.src_file for r in spark.read.parquet(f"{scratch}/{table}").select("src_file").distinct().collect()}
        raw.filter(~F.col("src_file").isin(list(done))).write.mode("append").partitionBy("src_file").parquet(
            f"{scratch}/{table}"
        )
    bridge, trends = run()
    assert bridge.count() == bridge.distinct().count()
    assert as_bag(bridge.collect()) == as_bag(t.relationships.collect())
    assert as_bag(trends.collect()) == as_bag(q.trends_over_time(spark, folder).collect())


def test_stream_state_has_one_part_per_core(spark, scratch):
    """The setting for shuffles grows with the tables; the parts of a stream's state don't."""
    rows = [("1", "i1", "f.csv", 2), ("1", "i1", "f.csv", 3)]
    feed = spark.createDataFrame(rows, "patent_id string, inventor_id string, src_file string, src_line long")
    feed.write.parquet(f"{scratch}/in")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    more = str(spark.sparkContext.defaultParallelism + 5)
    spark.conf.set("spark.sql.shuffle.partitions", more)
    try:
        distinct = S.file_stream(spark, f"{scratch}/in", feed.schema).select("patent_id", "inventor_id").dropDuplicates()
        found = []
        run_to_end(spark, distinct.writeStream.foreachBatch(lambda rows, _: found.extend(rows.collect())), f"{scratch}/ckpt")
        assert spark.conf.get("spark.sql.shuffle.partitions") == more
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert [tuple(r) for r in found] == [("1", "i1")]
    kept = [name for name in os.listdir(f"{scratch}/ckpt/state/0") if name.isdigit()]
    assert len(kept) == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("step", ["conform", "move_folder"])
def test_upsert_that_stops_changes_nothing(spark, scratch, monkeypatch, step):
    from grantlake.plans import publish
    from grantlake.schemas import CLEAN_SCHEMAS

    day = datetime.date
    rows = [(f"P{y}{i}", "t", "a", day(y, 1, 1), y) for y in (1990, 1991) for i in range(4)]
    rows += [("M1", "moves", "a", day(1999, 1, 1), 1999), ("M2", "moves", "a", None, None)]
    path = f"{scratch}/patents"
    publish.publish_by_year(spark.createDataFrame(rows, CLEAN_SCHEMAS["patents"]), path)
    moved = [("M1", "moved", "b", day(1991, 2, 2), 1991), ("M2", "moved", "b", day(1992, 2, 2), 1992)]
    changes = spark.createDataFrame(moved, CLEAN_SCHEMAS["patents"])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(publish, step, stop)
        with pytest.raises(RuntimeError):
            incremental.upsert_patents(spark, path, changes)
    assert as_bag(publish.read_by_year(spark, path).collect()) == as_bag(rows)
    for _ in range(2):
        got = as_bag(incremental.upsert_patents(spark, path, changes).collect())
        assert got == as_bag(rows[:8] + moved)
