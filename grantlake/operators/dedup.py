"""Keep-first / keep-last deduplication, distinct rows and batch unions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ordered(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def pick_by_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] | None = None,
    last: bool = False,
) -> DataFrame:
    """One whole row per key: the row with the smallest (or largest) order.

    The row is chosen as ``min`` (``max``) of one struct whose leading fields
    are the order columns, so every output column comes from the same input
    row and nothing mixes values of different rows. It is an ordinary
    aggregate: each map task pre-reduces its rows per key before the
    shuffle, so a key holding a large share of the rows costs one row per
    map task, not a hot reducer. The result does not depend on partitioning
    or on the physical order of the input. Rows tied on the whole order are
    expected to be exact copies.
    """
    if payload is None:
        payload = [c for c in df.columns if c not in keys and c not in order]
    fields = list(order) + [c for c in payload if c not in order]
    agg = F.max if last else F.min
    picked = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_picked"))
    return picked.select(
        *keys, *[F.col(f"_picked.`{c}`").alias(c) for c in fields]
    )


def dedup_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **kw
) -> DataFrame:
    """Keep the whole first row per key in ``order``."""
    return pick_by_order(df, keys, order, last=False, **kw)


def dedup_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **kw
) -> DataFrame:
    """Keep the whole last row per key in ``order``."""
    return pick_by_order(df, keys, order, last=True, **kw)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; nulls compare equal, nothing is stripped."""
    return df.distinct()


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Union-all of batches, matching columns by name (absent ones null)."""
    if not batches:
        raise ValueError("union_batches needs at least one batch")
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), batches
    )
