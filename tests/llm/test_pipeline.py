"""The corpus pipeline and its stages on odd rows."""

from __future__ import annotations

import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from grantlake.llm import queries, secret_scan, toxicity
from grantlake.llm.staging import part_by_hash, short_batches

LINE = "A line of more than forty characters, which many documents share"
BASE = " ".join(f"word{i}" for i in range(60))
OWN = [" ".join(f"own{i}x{j}" for j in range(30)) for i in range(6)]
#: Made up for the tests: near copies, repeated ids, equal rows, nulls, long white space.
ROWS = [
    (1, BASE, "a"), (2, BASE + " end", "a"), (7, BASE + " more", "b"), (7, "other text of the same id", "b"),
    (8, "twice", "b"), (8, "twice", "b"), (9, None, None), (10, "", "a"), (11, " " * 1_200_000 + "x", "a"),
    *[(20 + i, f"{LINE}\n{own}", "c") for i, own in enumerate(OWN)],
]
DDL = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DDL).withColumn("n_lines", F.lit(5)).withColumn("row_id", F.lit("taken")).withColumn("kept_id", F.lit(0))


def test_one_of_each_group_stays_whatever_ids_repeat(spark, docs):
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted((r.doc_id, (r.text or "")[-20:]) for r in kept.collect())
    assert got == sorted((i, (t or "")[-20:]) for i, t, _ in [ROWS[0], ROWS[3], ROWS[4], *ROWS[6:]])


def test_lines_go_and_clashing_columns_stay(spark, docs):
    got = {r.doc_id: r for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").where("doc_id >= 9").collect()}
    assert [got[20 + i].text for i in range(6)] == [*OWN[:5], f"{LINE}\n{OWN[5]}"]
    assert (got[20].n_lines, got[20].row_id, got[9].text, got[10].text) == (2, "taken", None, "")


def test_all_stages_run_on_odd_and_on_no_documents(spark, docs, scratch):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    # The mix leaves some documents out; near copies and wordless texts never come through.
    assert packed and {r.doc_id for r in packed} <= {1, 7, 8, 11, *range(20, 26)}
    assert all(r.offset + r.length <= 2048 for r in packed)
    docs.limit(0).write.mode("overwrite").parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_packing_takes_very_long_white_space(spark, docs):
    pieces = corpus_pipeline.pack(spark, docs.where("doc_id = 11"), "").collect()
    library = Tokenizer.from_file(queries.tokenizer_path())
    assert sum(r.length for r in pieces) == len(library.encode(ROWS[8][1], add_special_tokens=False).ids) + 1


def test_time_grows_with_the_matches_not_their_square(spark):
    def scan(n):
        text = spark.createDataFrame([("0123456789abcdef " * n,)], "text string")
        start = time.monotonic()
        spans = text.select(secret_scan.rule_spans(F.col("text"), secret_scan.RULES["hex"]).alias("s")).first().s
        assert [(s.start, s.end) for s in spans] == [(17 * i, 17 * i + 16) for i in range(n)]
        return time.monotonic() - start

    def weigh(n):
        words = ["vile", "kind"] * n
        lexicon = toxicity.Lexicon({"vile ": 1.0}, frozenset({"vile kind"}), 1.0, 0.0)
        start = time.monotonic()
        assert toxicity.weigh(lexicon.automaton(), words) == 0
        return time.monotonic() - start

    scan(100)
    # A square law would take 16 times as long.
    assert scan(100_000) < 10 * scan(25_000) + 1
    assert weigh(400_000) < 10 * weigh(100_000) + 1


def test_full_width_letters_and_combining_marks_are_folded():
    assert toxicity.folded_words("ＶＩＬＥ v́ile v1le") == ["vile", "vile", "vile"]


def test_only_texts_with_a_likely_partner_are_joined(spark):
    rows = spark.range(2000).select("id", F.xxhash64("id").alias("hash"), F.lit(1).alias("word"), F.lit(2).alias("bits"))
    wanted = rows.where("id % 100 = 0").select("hash")
    some, others = part_by_hash(rows, rows["hash"], wanted, "hash")
    assert sorted(r.id for r in some.union(others).collect()) == list(range(2000))
    found = {r.id for r in some.collect()}
    assert found >= set(range(0, 2000, 100)) and len(found) < 300
    assert part_by_hash(rows, rows["hash"], wanted.limit(0), "hash")[1].count() == 2000


def test_large_batches_are_graded_in_short_ones():
    batch = pa.RecordBatch.from_pydict({"text": [str(i) for i in range(600)]})
    parts = list(short_batches([batch, batch.slice(0, 0)]))
    assert [p.num_rows for p in parts] == [256, 256, 88]
    assert pa.Table.from_batches(parts).column("text").to_pylist() == batch.column("text").to_pylist()
