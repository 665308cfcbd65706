"""Ready-made results of the corpus operators over a folder of tables.

Each function takes the session and the folder that holds ``documents``,
``embeddings`` and ``labels``, and returns one row per document, vector or
piece with short digests in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm import bpe_tree, lines, mixing, near_text, packing, quality, secret_scan, toxicity, vectors, whitening
from grantlake.llm.staging import text_of
from grantlake.session import run_folder

#: The vocabulary that documents are packed with, in the tokenizer folder.
VOCABULARY = "byte_bpe_50k.json"
#: The vocabulary for texts in many languages, as token ranks.
RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vectors with their number of near copies and the group they belong to."""
    return vectors.link_near_vectors(_table(spark, sf_dir, "embeddings"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer_path())


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected quality grade of every document and whether it is accepted."""
    docs = _table(spark, sf_dir, "documents")
    model = quality.train_grades(docs, _table(spark, sf_dir, "labels"), "quality")
    return quality.grade_documents(docs.select("doc_id", "text"), model).drop("text")


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document loses to line dedup, and a hash of the rest."""
    kept = lines.drop_repeated_lines(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text_of(), 256).alias("kept_sha256"))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and their places in code points."""
    found = secret_scan.scan_new_versions(
        _table(spark, sf_dir, "documents"), f"{run_folder(spark, 'secrets')}/ledger", "doc_id"
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    places = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secret_scan.RULES],
        F.sha2(places, 256).alias("base_sha256"),
        places.alias("spans"),
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; one id in five is held out from learning."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    sample = toxicity.labelled_sample(docs, _table(spark, sf_dir, "labels").where(~held_out), "toxic")
    return toxicity.score_toxicity(docs, toxicity.learn_lexicon(sample)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources at weights 1, 2, 3 takes."""
    taken = mixing.take_by_weight(_table(spark, sf_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by shared runs of five words, and which one to keep."""
    return near_text.near_duplicate_groups(_table(spark, sf_dir, "documents"))


def encoded_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document as a digest, and a digest of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    encoded = bpe_tree.encode_texts(_table(spark, sf_dir, "documents").select("doc_id", "text"), ranks)
    decoded = bpe_tree.decode_ids(encoded.drop("text"), ranks)
    return decoded.select(
        "doc_id",
        F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_vectors(spark: SparkSession, sf_dir: str, components: int = 32) -> DataFrame:
    """Every vector's leading whitened components, a row for each.

    Entries are first rounded down to whole 64ths, counted from a million.
    ``deviation`` is a vector's squared distance from the mean, times the squared
    number of vectors: a whole number, null where a long can't hold it.
    """
    rows = _table(spark, sf_dir, "embeddings").where(whitening.usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000).alias("steps")
    )
    model = whitening.fit_whitening(rows, "steps", components)
    if model is None:
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    n = F.lit(model.count).cast("long")
    sums = rows.agg(*[F.sum(F.get("steps", F.lit(i))) for i in range(len(model.origin))]).first()
    distances = F.zip_with("steps", F.array(*[F.lit(s).cast("long") for s in sums]), lambda x, s: n * x - s)
    deviation = F.aggregate(distances, F.lit(0).cast("long"), lambda acc, d: F.try_add(acc, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.values])
    return (
        whitening.whiten_vectors(rows, model, "steps")
        .select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("at")).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )
