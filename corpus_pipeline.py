"""Turn raw documents into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm import lines, mixing, near_text, packing, quality
from grantlake.llm.queries import tokenizer_path
from grantlake.llm.staging import part_by_hash, staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the rated ones, accepts.

    A null text is judged as an empty one; repeated rows are judged alike. With
    fewer than two different ratings, everything is accepted.
    """
    model = quality.train_grades(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "quality")
    return quality.grade_documents(docs, model).where("accepted").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that stand in many of them.

    Every document stays, even one that loses all its lines; null texts stay null.
    Columns ``n_chars``, ``n_lines`` and ``n_dropped`` are brought up to date where
    there are any.
    """
    cut = lines.drop_repeated_lines(docs).select(docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the least id, of every group of near copies.

    Rows that repeat an id with other texts are documents of their own; of rows
    equal in id and text one stays. Documents without words have no near copies.
    """
    groups = staged(near_text.near_duplicate_groups(docs), "groups")
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")
    heads = groups.where("group_id is not null").groupBy("group_id").agg(F.min(name).alias("head")).select("head.doc_id", "head.text_id")
    rows = groups.groupBy(F.col("doc_id").alias("row_id"), F.col("text_id").alias("row_text")).agg(
        F.count(F.lit(1)).alias("copies"), F.first("group_id").alias("group")
    )
    is_head = F.col("row_id").eqNullSafe(F.col("doc_id")) & (F.col("row_text") == F.col("text_id"))
    lone, grouped = rows.where("group is null"), rows.where("group is not null")
    repeated = staged(lone.unionByName(grouped.join(heads, is_head, "left_semi")).where("copies > 1"), "repeated")
    # Fewer documents go than stay, so the list of those that go is what meets the texts.
    gone = staged(grouped.join(heads, is_head, "left_anti").unionByName(repeated), "gone")
    among = lambda some: docs["doc_id"].eqNullSafe(some["row_id"]) & (F.xxhash64(docs["text"]) == some["row_text"])
    some, others = part_by_hash(docs, F.xxhash64(docs["text"]), gone, "row_text")
    once = others.union(some.join(gone, among(gone), "left_anti"))
    if repeated.isEmpty():
        return once
    return once.union(docs.join(repeated, among(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources at their target weights: some documents repeat, others are left out.

    Documents without words take no part. A repeated document keeps its id.
    """
    mixed = mixing.mix_sources(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else mixed


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of the mixed documents lies in the training sequences.

    Each copy of a repeated document has pieces of its own, under the same id and
    piece numbers; their place in a sequence tells them apart.
    """
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, saving each result for the next one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
