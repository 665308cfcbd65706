"""Exact links inside groups of any size, compared in bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import methodcaller

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.llm.staging import block_of, staged

#: near(payloads) -> f(i, others): which of ``others`` item ``i`` links with.
Matcher = Callable[[list], Callable[[int, np.ndarray], np.ndarray]]


def spanning_links(n: int, near, start: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Breadth-first search that compares an item only with unreached ones.

    Returns the links of a spanning forest and each item's tree number; the
    search begins at the items of ``start`` in order.
    """
    tree = np.full(n, -1)
    links = []
    for t, root in enumerate(start):
        if tree[root] >= 0:
            continue
        tree[root] = t
        queue = [root]
        while queue:
            i = queue.pop()
            rest = np.flatnonzero(tree < 0)
            if not len(rest):
                break
            hit = rest[near(i, rest)]
            tree[hit] = t
            links += [(i, j) for j in hit]
            queue += list(hit)
    return links, tree


def _within(matcher: Matcher) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            keys, blocks, ids, other, unreached = [], [], [], [], []
            # One group at a time: a batch may hold thousands, with their texts.
            for key, whole, group in zip(*(map(methodcaller("as_py"), batch.column(c)) for c in ("key", "whole", "members"))):
                group.sort(key=lambda m: (not m["pivot"], m["id"]))
                links, tree = spanning_links(
                    len(group), matcher([m["payload"] for m in group]), np.arange(len(group))
                )
                for i, j in links:
                    keys.append(key)
                    ids.append(group[i]["id"])
                    other.append(group[j]["id"])
                    unreached.append(False)
                if not whole:
                    for j in np.flatnonzero(tree != 0):
                        keys.append(key)
                        ids.append(group[j]["id"])
                        other.append(group[j]["id"])
                        unreached.append(True)
            yield pa.RecordBatch.from_pydict(
                {
                    "key": pa.array(keys, pa.int64()),
                    "a": pa.array(ids, pa.int64()),
                    "b": pa.array(other, pa.int64()),
                    "unreached": pa.array(unreached, pa.bool_()),
                }
            )

    return run


def _across(matcher: Matcher) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            a, b = [], []
            for group in map(methodcaller("as_py"), batch.column("members")):
                near = matcher([m["payload"] for m in group])
                ids = np.array([m["id"] for m in group])
                _, tree = np.unique(ids, return_inverse=True)
                member = np.array([not m["pivot"] for m in group])
                for i in np.flatnonzero(~member):
                    rest = np.flatnonzero(member & (tree != tree[i]))
                    if len(rest):
                        hit = rest[near(i, rest)]
                        trees, firsts = np.unique(tree[hit], return_index=True)
                        a += [ids[i]] * len(firsts)
                        b += list(ids[hit[firsts]])
                        tree[np.isin(tree, trees)] = tree[i]
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def links_within(members: DataFrame, matcher: Matcher, block: int = 64) -> DataFrame:
    """Links ``(a, b)`` that connect exactly what all pairs of each group would.

    ``members`` has ``key long, id long, size long, payload``; ``size`` is the
    payload's weight in bytes. A group of up to ``block`` members is compared
    in one piece. A larger one is dealt into blocks, each with a copy of one
    pivot member; whatever a block cannot tie to the pivot is then compared
    with every other block. So no link between different parts is lost, work
    inside a tight group grows with its size rather than its square, and no
    task ever holds more than a few blocks. Groups of one member give no rows.
    """
    members = staged(members, "members")
    sizes = staged(
        members.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes"), F.min("id").alias("least"))
        .where("n > 1")
        .withColumn(
            "blocks",
            F.when(F.col("n") <= block, F.lit(1)).otherwise(F.ceil(F.col("n") / block)).cast("long"),
        )
        .withColumn("blocks", F.greatest("blocks", F.least("n", F.ceil(F.col("bytes") / (4 << 20))))),
        "sizes",
    )
    dealt = members.join(sizes, "key").withColumn("part", block_of(F.col("id"), F.col("blocks")))
    spread = F.when(
        F.col("id") == F.col("least"), F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)
    ).otherwise(F.array("part"))
    first = staged(
        dealt.select("key", "id", "payload", "blocks", "least", F.explode(spread).alias("part"))
        # Joined by key, a group would stay in one task without this.
        .repartition("key", "part")
        .groupBy("key", "part", (F.col("blocks") == 1).alias("whole"))
        .agg(F.collect_list(F.struct("id", "payload", (F.col("id") == F.col("least")).alias("pivot"))).alias("members"))
        .select("key", "whole", "members")
        .mapInArrow(_within(matcher), "key long, a long, b long, unreached boolean"),
        "within",
    )
    links = first.where("not unreached").select("a", "b")
    loose = first.where("unreached").select("key", F.col("a").alias("id")).distinct()
    if loose.isEmpty():
        return links
    loose = staged(loose, "loose")
    counts = staged(
        loose.groupBy("key").agg(F.count(F.lit(1)).alias("n_loose"))
        .join(sizes.select("key", "blocks"), "key")
        .withColumn("chunks", F.ceil(F.col("n_loose") / block)),
        "counts",
    )
    open_groups = members.join(counts, "key")
    every = open_groups.select(
        "key", "id", "payload", F.lit(False).alias("pivot"),
        block_of(F.col("id"), F.col("blocks")).alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("chunks").cast("int") - 1)).alias("chunk"),
    )
    again = open_groups.join(loose, ["key", "id"]).select(
        "key", "id", "payload", F.lit(True).alias("pivot"),
        F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)).alias("part"),
        block_of(F.col("id"), F.col("chunks"), 1).alias("chunk"),
    )
    second = (
        every.union(again)
        .repartition("key", "part", "chunk")
        .groupBy("key", "part", "chunk")
        .agg(F.collect_list(F.struct("id", "payload", "pivot")).alias("members"))
        .select("members")
        .mapInArrow(_across(matcher), "a long, b long")
    )
    return links.union(staged(second, "across"))
