"""The trie of shared conversation openings, with subtree totals by Euler tour.

Conversations that start with the same turns share nodes, so a trainer can
compute a shared opening once. Totals over whole subtrees come from the tour
that enters and leaves every node once: what lies between a node's two arcs is
its subtree, so two running sums give each total, however deep or wide the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.llm.mixing import word_count
from grantlake.llm.staging import staged, text_of
from grantlake.operators.ranking import global_position

#: Turns of one conversation that are numbered, or summed up, in one piece.
BLOCK = 4096
#: Bits of each of the two hash sums that name a sequence of turns.
BITS = 48
#: Nodes whose arcs one task links up.
TASK_NODES = 250_000
#: A parent of more than one node in so many is broadcast; there can't be more.
BIG_FAMILIES = 2000
#: What running sums over the tour count: arcs, childless nodes, saved words.
SUMS = ("arcs", "leaves", "saved")

_EARLIER = (Window.unboundedPreceding, -1)


def number_turns(
    conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``conv_id, position, content, words``: turns by place, texts as digests.

    Positions run from 1 in the order of ``turn_col``, null first; equal turn
    numbers go by role, then by a hash of the text. A null role or text is an
    empty one. Rows without a conversation id are left out.
    """
    role, text = text_of(role_col), text_of(text_col)
    turns = conversations.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv_id"),
        F.col(turn_col).cast("long").alias("turn"),
        role.alias("role"),
        F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b")).alias("content"),
        word_count(text).alias("words"),
        F.coalesce(F.expr(f"cast(`{turn_col}` as long) div {BLOCK}"), F.lit(-(2**63))).alias("block"),
    )
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "content")
    blocks = turns.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(*_EARLIER)
    starts = blocks.select("conv_id", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return (
        turns.withColumn("nth", F.row_number().over(inside))
        .join(starts, ["conv_id", "block"])
        .select("conv_id", (F.col("start") + F.col("nth")).alias("position"), "content", "words")
    )


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every opening of every conversation: its key ``a, b`` and its parent's.

    A key sums up hashes of (position, turn), which tell sequences apart as a
    chain of hashes would, but can be added up block by block.
    """
    own = [F.expr(f"xxhash64({i}, position, content) & {(1 << BITS) - 1}L").alias(k) for i, k in enumerate("ab")]
    rows = turns.select("conv_id", "position", "words", F.expr(f"(position - 1) div {BLOCK}").alias("block"), *own)
    inside = Window.partitionBy("conv_id", "block").orderBy("position")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(*_EARLIER)
    blocks = rows.groupBy("conv_id", "block").agg(*[(F.sum(k) % (1 << BITS)).alias(k) for k in "ab"])
    starts = blocks.select("conv_id", "block", *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"start_{k}") for k in "ab"])
    keyed = rows.select("*", *[F.sum(k).over(inside).alias(f"run_{k}") for k in "ab"]).join(starts, ["conv_id", "block"])
    upto = {k: F.col(f"start_{k}") + F.col(f"run_{k}") for k in "ab"}
    return keyed.select(
        "conv_id",
        F.col("position").cast("int").alias("depth"),
        "words",
        *[(upto[k] % (1 << BITS)).alias(k) for k in "ab"],
        *[((upto[k] - F.col(k)) % (1 << BITS)).alias(f"parent_{k}") for k in "ab"],
    )


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's id lists, which arrive in order, joined by commas."""
    key, digest = None, None
    for batch in batches:
        done = []
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:3] == key:
                digest.update(b",")
            else:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = row[:3], hashlib.sha256()
            digest.update(row[4].encode())
        yield _hashes(done)
    if key:
        yield _hashes([(*key, digest.hexdigest())])


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    types = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["depth", "a", "b", "ends_sha256"])


def _ends(prefixes: DataFrame, ids: DataFrame) -> DataFrame:
    """``depth, a, b, ends_sha256``: which conversations end at a node.

    Ids are first joined to lists in ranges of numbers, so the one task that has
    to hash a node's ids in order reads few rows and holds none of them.
    """
    lengths = ids.join(prefixes.groupBy("conv_id").agg(F.max("depth").alias("depth")), "conv_id", "left")
    last = lengths.join(prefixes.select("conv_id", "depth", "a", "b"), ["conv_id", "depth"], "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("depth", "a", "b")]
    )
    lists = last.groupBy("depth", "a", "b", F.floor(F.col("conv_id") / BLOCK).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")
    )
    return (
        lists.repartition("depth", "a", "b")
        .sortWithinPartitions("depth", "a", "b", "range")
        .mapInArrow(_hash_lists, "depth int, a long, b long, ends_sha256 string")
    )


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``, the id that names the node above."""
    keys = ["depth", "parent_a", "parent_b"]
    names = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id")
    )
    families = nodes.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * BIG_FAMILIES > nodes.count())
    # Each of these parents has more than 1 in BIG_FAMILIES of all nodes.
    big = F.broadcast(staged(names.join(families, keys).drop("n").withColumnRenamed("parent_conv_id", "big"), "families"))
    known = nodes.join(big, keys, "left")
    rest = known.where("big is null and depth > 0").join(names, keys)
    return known.where("big is not null or depth = 0").withColumn("parent_conv_id", F.col("big")).unionByName(rest).drop("big")


def link_runs(arcs: np.ndarray, following: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Follow the tour as far as it stays among these arcs.

    ``following`` is the next arc of each, or -1 at the end of the tour. Returns
    for each arc the first arc outside, or -1, the sums up to there, and whether
    the tour came in at this arc. Every pass doubles the distance covered.
    """
    order = np.argsort(arcs)
    place = np.searchsorted(arcs, following, sorter=order).clip(max=max(len(arcs) - 1, 0))
    jump = np.where(arcs[order[place]] == following, order[place], -1) if len(arcs) else place
    first = np.ones(len(arcs), dtype=bool)
    first[jump[jump >= 0]] = False
    out, sums = following.copy(), sums.copy()
    while (go := np.flatnonzero(jump >= 0)).size:
        to = jump[go]
        sums[go], out[go], jump[go] = sums[go] + sums[to], out[to], jump[to]
    return out, sums, first


_RUN = "struct<arc:long,next:long,first:boolean," + ",".join(f"{s}:long" for s in SUMS) + ">"


def _link_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return
    node, after_enter, after_exit, leaf, saved = (
        np.concatenate([b.column(i).to_numpy(zero_copy_only=False) for b in rows]) for i in range(5)
    )
    sums = np.zeros((2 * len(node), 3), dtype=np.int64)
    sums[:, 0] = 1
    sums[: len(node), 1], sums[: len(node), 2] = leaf, saved
    arcs = np.concatenate([2 * node, 2 * node + 1])
    out, sums, first = link_runs(arcs, np.concatenate([after_enter, after_exit]), sums)
    fields = ["arc", "next", "first", *SUMS]
    columns = [arcs, out, first, *sums.T]
    for at in range(0, len(node), 10_000):
        halves = [
            pa.StructArray.from_arrays([pa.array(c[start + at : min(start + at + 10_000, start + len(node))]) for c in columns], fields)
            for start in (0, len(node))
        ]
        yield pa.RecordBatch.from_arrays([pa.array(node[at : at + 10_000]), *halves], ["node", "enter", "exit"])


def _rank(runs: DataFrame) -> DataFrame:
    """``arc`` and the sums from it to the end of the tour, for arcs where a run starts.

    Pointers double their reach with every pass, so the passes grow with the
    logarithm of the number of runs.
    """
    both = runs.select(F.explode(F.array("enter", "exit")).alias("r")).where("r.first").select("r.arc", "r.next", *[f"r.{s}" for s in SUMS])
    ranked = staged(both, "runs")
    while not ranked.where("next >= 0").isEmpty():
        ahead = ranked.select(F.col("arc").alias("next"), F.col("next").alias("beyond"), *[F.col(s).alias(f"{s}_on") for s in SUMS])
        moved = ranked.where("next >= 0").join(ahead, "next").select(
            "arc", F.col("beyond").alias("next"), *[(F.col(s) + F.col(f"{s}_on")).alias(s) for s in SUMS]
        )
        ranked = staged(ranked.where("next < 0").union(moved), "runs")
    return ranked.drop("next")


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """``node, n_children`` and the SUMS over each node's subtree, itself included.

    ``nodes`` has ``node, conv_id, depth, parent_conv_id, saved``; ``node``
    numbers siblings without a gap. Tasks link up the arcs of nearby nodes;
    only the few places where the tour changes tasks are ranked by joins.
    """
    families = staged(
        nodes.where("depth > 0")
        .groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
        .agg(F.min("node").alias("eldest"), F.max("node").alias("youngest"))
        .join(nodes.select("conv_id", "depth", "node"), ["conv_id", "depth"])
        .select("node", "eldest", "youngest"),
        "children",
    )
    up = families.select(F.col("youngest").alias("node"), F.col("node").alias("parent"))
    tour = staged(
        nodes.join(families, "node", "left")
        .join(up, "node", "left")
        .select(
            "conv_id",
            "depth",
            "node",
            F.coalesce(2 * F.col("eldest"), 2 * F.col("node") + 1).alias("after_enter"),
            F.when(F.col("depth") == 0, -1).otherwise(F.coalesce(2 * F.col("parent") + 1, 2 * F.col("node") + 2)).cast("long").alias("after_exit"),
            F.col("eldest").isNull().cast("long").alias("leaf"),
            "saved",
            F.coalesce(F.col("youngest") - F.col("eldest") + 1, F.lit(0)).alias("n_children"),
        ),
        "tour",
    )
    parts = -(-tour.count() // TASK_NODES) or 1
    runs = staged(
        tour.repartitionByRange(parts, "conv_id", "depth")
        .select("node", "after_enter", "after_exit", "leaf", "saved")
        .mapInArrow(_link_task, f"node long, enter {_RUN}, exit {_RUN}"),
        "tour-runs",
    )
    one_run = F.col("enter.next") == F.col("exit.next")
    within = runs.where(one_run).select("node", *[(F.col(f"enter.{s}") - F.col(f"exit.{s}")).alias(s) for s in SUMS])
    ranked = _rank(runs)
    on = lambda end: ranked.select(F.col("arc").alias(f"{end}_next"), *[F.col(s).alias(f"{end}_{s}") for s in SUMS])
    across = (
        runs.where(~one_run)
        .select("node", "enter", "exit", F.col("enter.next").alias("enter_next"), F.col("exit.next").alias("exit_next"))
        .join(on("enter"), "enter_next", "left")
        .join(on("exit"), "exit_next", "left")
        .select(
            "node",
            *[
                (F.col(f"enter.{s}") + F.coalesce(f"enter_{s}", F.lit(0)) - F.col(f"exit.{s}") - F.coalesce(f"exit_{s}", F.lit(0))).alias(s)
                for s in SUMS
            ],
        )
    )
    return tour.select("node", "n_children").join(within.union(across), "node")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations, the empty one included.

    ``turns`` comes from :func:`number_turns` (positions from 1 without gaps);
    ``conversations`` may name further ``conv_id``, those without turns. A node
    is named by its depth and the least id of its members, the conversations
    that start with its turns.

    Returns ``conv_id, depth, parent_conv_id, n_convs`` (members),
    ``n_children, n_leaves`` (childless nodes in the subtree), ``saved_tokens``
    (words that need not be read again, over the subtree), ``ends_sha256`` (of
    the ids that end here, ascending) and ``n_nodes`` (in the subtree). Equal
    conversations share all their nodes. Without conversations there is no row.
    """
    prefixes = staged(_prefixes(turns), "prefixes")
    ids = prefixes.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    ids = staged(ids.distinct(), "conversations")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    inner = prefixes.groupBy("depth", "a", "b", "parent_a", "parent_b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words")
    )
    zero = F.lit(0).cast("long")
    nodes = inner.unionByName(
        root.select("*", F.lit(0).alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("words")), allowMissingColumns=True
    )
    named = _with_parents(staged(nodes, "nodes")).withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
    placed = staged(
        global_position(named.drop("parent_a", "parent_b", "words"), ["parent_conv_id", "depth", "conv_id"], "node"), "places"
    )
    totals = subtree_sums(placed.select("node", "conv_id", "depth", "parent_conv_id", "saved"))
    return (
        placed.drop("saved")
        .join(totals, "node")
        .join(_ends(prefixes, ids), ["depth", "a", "b"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
            F.expr("(arcs + 1) div 2").alias("n_nodes"),
        )
    )


def conversation_trie(conversations: DataFrame, **columns: str) -> DataFrame:
    """The :func:`prefix_trie` of a table of turns; ``columns`` as in :func:`number_turns`."""
    return prefix_trie(staged(number_turns(conversations, **columns), "turns"))
