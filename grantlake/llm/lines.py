"""Drop lines that repeat across documents, keeping one document's copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.llm.staging import part_by_hash, staged, text_of


def line_key(line: Column) -> Column:
    """What makes two lines equal: outer white space and the case of A-Z don't count."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(bare, upper, upper.lower())


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        F.col(id_col).alias("row_id"), F.xxhash64(text_col).alias("text_id"), F.split(text_of(text_col), "\n").alias("lines")
    )


def repeated_line_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Which lines every document loses, as sparse bitmaps instead of text.

    Hashes of long lines are range-partitioned and sorted by hash, document
    and position, so the copies of a line stand in a row, over as many
    partitions as they need. Each partition sums up its own part of a hash
    (documents, largest id), and those sums decide which hashes repeat and
    which document keeps them.

    Returns ``row_id, text_id, dropped, words``: ``words`` maps ``position div
    64`` to a number whose bits mark dropped lines; documents that lose nothing
    have no row. A null id counts as the least one.
    """
    lines = (
        _lines(docs, id_col, text_col)
        .select("row_id", "text_id", F.posexplode("lines").alias("position", "line"))
        .where(F.length("line") >= min_chars)
        .withColumn("line", line_key(F.col("line")))
        .where(F.length("line") >= min_chars)
        .select(F.xxhash64("line").alias("hash"), "row_id", "text_id", "position")
    )
    order = ["hash", F.desc_nulls_last("row_id"), "text_id", "position"]
    found = staged(lines.repartitionByRange(*order).sortWithinPartitions(*order), "line-hashes")
    repeats = staged(
        found.groupBy("hash")
        .agg(F.count(F.lit(1)).alias("lines"), F.max("row_id").alias("keeper"))
        .where(F.col("lines") >= min_docs),
        "repeats",
    )
    holders = found.join(repeats.select("hash", "keeper"), "hash").select("hash", "keeper", "row_id", "text_id", "position")
    holders = staged(holders, "holders")
    spread = staged(
        holders.select("hash", "row_id").distinct()
        .groupBy("hash").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") >= min_docs).select("hash"),
        "spread",
    )
    return (
        holders.join(spread, "hash")
        .where(~F.col("row_id").eqNullSafe(F.col("keeper")))
        .groupBy("row_id", "text_id", F.expr("position div 64").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("bits"))
        .groupBy("row_id", "text_id")
        .agg(
            F.sum(F.bit_count("bits")).cast("long").alias("dropped"),
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"),
        )
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the lines that repeat across documents.

    A line goes when its key has at least ``min_chars`` code points and stands
    in at least ``min_docs`` documents, except in the document with the largest
    id. The other lines stay, joined by newlines. Adds ``n_lines`` (before) and
    ``n_dropped``, in place of columns of those names. Null texts count as one empty line and stay null unless read
    otherwise; rows with the same id are one document when lines are counted,
    but each is cut on its own; an empty table gives an empty result.
    """
    cuts = staged(repeated_line_bitmaps(docs, id_col, text_col, **options), "bitmaps")
    # Columns are named through their tables, so equal names don't clash.
    text = docs[text_col]
    # Most documents lose nothing; their texts don't move.
    some, whole_docs = part_by_hash(docs, F.xxhash64(text), cuts, "text_id")
    joined = some.join(cuts, some[id_col].eqNullSafe(cuts["row_id"]) & (F.xxhash64(some[text_col]) == cuts["text_id"]), "left")
    word = lambda i: F.coalesce(cuts["words"][F.floor(i / 64)], F.lit(0).cast("long"))
    stays = lambda line, i: F.getbit(word(i), i % 64) == 0
    kept = F.array_join(F.filter(F.split(text, "\n"), stays), "\n")
    whole = F.coalesce(text, F.lit(""))

    def counted(rows: DataFrame, new_text: Column, dropped: Column) -> DataFrame:
        return rows.select(
            *[new_text.alias(c) if c == text_col else docs[c] for c in docs.columns if c not in ("n_lines", "n_dropped")],
            (F.length(whole) - F.length(F.replace(whole, F.lit("\n"))) + 1).cast("long").alias("n_lines"),
            dropped.cast("long").alias("n_dropped"),
        )

    cut = counted(joined, F.when(cuts["dropped"].isNull(), text).otherwise(kept), F.coalesce(cuts["dropped"], F.lit(0)))
    return cut.union(counted(whole_docs, text, F.lit(0)))
