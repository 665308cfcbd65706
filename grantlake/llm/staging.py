"""Saved intermediate tables, row blocks and small shared column helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.session import staged

__all__ = ["SPACE", "block_of", "likely_members", "part_by_hash", "short_batches", "staged", "text_of"]

#: ASCII white space as a regular-expression class body.
SPACE = r"\x20\x09-\x0D"

#: Most 64-bit words in the bitmap of :func:`likely_members`, 16 MB with their numbers.
MOST_WORDS = 1 << 20


def text_of(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def block_of(key: Column, blocks: Column, seed: int = 0) -> Column:
    """A repeatable block number in ``[0, blocks)`` for a row key."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.greatest(blocks, F.lit(1)).cast("long")).cast("int")


def part_by_hash(rows: DataFrame, row_hash: Column, wanted: DataFrame, hash_col: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose 64-bit hash may be among the ``wanted`` ones, and all others.

    Put before an exact join of wide rows with a short saved list, this keeps
    most rows without a partner out of its shuffle. Every task gets a bitmap
    with 32 bits for each wanted row, up to MOST_WORDS words. For longer lists
    more of the other rows are in the first part, but no wanted one is ever in
    the second.
    """
    words = min(MOST_WORDS, max(1, wanted.count() // 2))
    word = lambda value: F.pmod(value, F.lit(words).cast("long"))
    bit = lambda value: F.shiftrightunsigned(value, 58).cast("int")
    places = wanted.select(word(wanted[hash_col]).alias("word"), bit(wanted[hash_col]).alias("bit"))
    bits = staged(places.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")), "bits")
    marked = lambda how: rows.join(F.broadcast(bits), word(row_hash) == bits["word"], how)
    is_set = F.getbit(bits["bits"], bit(row_hash)) == 1
    columns = [rows[c] for c in rows.columns]
    return marked("inner").where(is_set).select(*columns), marked("left").where(~F.coalesce(is_set, F.lit(False))).select(*columns)


def likely_members(rows: DataFrame, wanted: DataFrame, hash_col: str) -> DataFrame:
    """The first part of :func:`part_by_hash`, for rows with a column named like the wanted one."""
    return part_by_hash(rows, rows[hash_col], wanted, hash_col)[0]


def short_batches(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, for steps that need much memory for a row."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
