"""Top-k, ranks, positions and repeatable samples.

Nothing here funnels an unbounded input through one task: windows without a
partition run only over inputs whose size is bounded by a limit or by the
number of distinct values of a count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, k: int, order: Sequence[str | Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a distributed top-k)."""
    return df.orderBy(*_cols(order)).limit(k)


def number_top_rows(
    df: DataFrame, k: int, order: Sequence[str | Column], name: str = "position"
) -> DataFrame:
    """Top ``k`` rows in ``order`` numbered 1..k in that order.

    The numbering window sees at most ``k`` rows, because the top-k runs
    first.
    """
    top = top_k(df, k, order)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*_cols(order))))


def competition_rank(
    df: DataFrame, value: str, name: str = "rank", descending: bool = True
) -> DataFrame:
    """Add ``1 + (number of rows with a strictly better value)`` (1, 2, 2, 4).

    Ranks are computed on the histogram of values, not on the rows: it has
    one row per distinct value. For a column of counts whose total is ``N``
    there are at most ``sqrt(2 N)`` distinct values, so the histogram is
    small enough to rank in one task and to broadcast back to every row.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_k"))
    key = F.col(value).desc() if descending else F.col(value).asc()
    before = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        value, (F.coalesce(F.sum("_k").over(before), F.lit(0)) + 1).alias(name)
    )
    return df.join(F.broadcast(ranks), value)


def global_position(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Number every row 1..n in a total ``order``, without a one-task sort.

    Rows are range-partitioned and sorted within partitions; each row gets
    its index inside its partition, the sorted partitions are saved with a
    reliable checkpoint so the indices are stable, and a running total over
    the per-partition counts (one row per partition) gives each partition's
    offset. ``order`` must be a total order for positions to be repeatable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = _cols(order)
    staged = (
        df.repartitionByRange(n, *ordered)
        .sortWithinPartitions(*ordered)
        .withColumn("_rid", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    staged = staged.withColumn("_part", F.shiftrightunsigned("_rid", 33)).withColumn(
        "_idx", F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    out = staged.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + F.col("_idx") + F.lit(1)
    )
    return out.drop("_rid", "_part", "_idx", "_offset")


def sample_exact(df: DataFrame, size: int, seed: int, key: str) -> DataFrame:
    """Exactly ``min(size, n)`` rows, uniformly, repeatable for a seed.

    Every row gets a pseudo-random priority from a 64-bit hash of the seed
    and its key; the ``size`` smallest priorities win. The choice depends
    only on the keys and the seed, never on the cluster layout. Keys must be
    distinct.
    """
    prio = F.xxhash64(F.lit(int(seed)), F.col(key))
    return (
        df.withColumn("_prio", prio)
        .orderBy("_prio", key)
        .limit(int(size))
        .drop("_prio")
    )
