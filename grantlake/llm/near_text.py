"""Near-duplicate documents by a chosen-path similarity join over word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.llm.groups import links_within
from grantlake.llm.shingles import mix, shingle_set
from grantlake.llm.staging import likely_members, staged
from grantlake.operators.components import connected_components

#: Independent trees, tokens in a document's minwise sample, nodes that are
#: compared without further branching, and branches per level below the first.
TREES = 10
TOKENS = 64
LEAF = 64
BRANCHES = 2
DEPTH = 6
#: Share of equal sample tokens from which two documents get an exact check.
#: A lone pair of similarity 0.75 falls below it about once in 23,000 times.
LIKELY = 0.52

_ODD = np.random.default_rng(11).integers(0, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minwise_sample(shingles: np.ndarray) -> np.ndarray:
    """For each of TOKENS orderings, a hash of the set's least shingle."""
    out = np.empty(TOKENS, dtype=np.uint64)
    for i, odd in enumerate(_ODD):
        out[i] = (shingles * odd).min()
    return mix(out + np.arange(TOKENS, dtype=np.uint64))


def _sketch(words: int, trees: int):
    def run(batches):
        for batch in batches:
            sizes, digests, samples, roots = [], [], [], []
            for text in batch.column("text"):
                s = shingle_set(text.as_py(), words)
                sizes.append(len(s))
                digests.append(int(mix(s * np.uint64(3)).sum(dtype=np.uint64).view(np.int64)) if len(s) else None)
                sample = minwise_sample(s) if len(s) else None
                samples.append(sample.astype("<u2").tobytes() if len(s) else None)
                roots.append(sample[np.arange(trees) % TOKENS].view(np.int64) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row_id"), batch.column("text_id"), pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.int64()), pa.array(samples, pa.binary()), pa.array(roots, pa.list_(pa.int64())),
                ],
                ["row_id", "text_id", "n_shingles", "id", "payload", "roots"],
            )

    return run


def _sample_matcher(likely: float):
    def matcher(payloads):
        x = np.stack([np.frombuffer(p, dtype="<u2") for p in payloads])
        return lambda i, others: (x[others] == x[i]).mean(axis=1) >= likely

    return matcher


def _exact_matcher(words: int, percent: int):
    def matcher(payloads):
        sets = [shingle_set(p, words) for p in payloads]
        sizes = np.array([len(s) for s in sets])
        _, flat = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        seen = np.zeros(flat.max() + 1, dtype=bool)

        def near(i, others):
            seen[flat[starts[i] : ends[i]]] = True
            if len(others) > len(sets) // 2:
                common = np.add.reduceat(seen[flat], starts, dtype=np.int64)[others]
            else:
                common = np.array([np.count_nonzero(seen[flat[starts[j] : ends[j]]]) for j in others])
            seen[flat[starts[i] : ends[i]]] = False
            return 100 * common >= percent * (sizes[i] + sizes[others] - common)

        return near

    return matcher


def chosen_path_leaves(sketches: DataFrame, leaf: int) -> DataFrame:
    """``(key, id)``: the leaves of random trees over minwise samples.

    ``roots`` holds the first token of every tree. At a node, every document
    moves on along tokens chosen by the node, so two documents stay together
    with a chance equal to their similarity. A node with more than ``leaf``
    documents branches again, by several tokens to make up for pairs that part,
    unless half of its parent's documents are still in it: they are alike, and
    are handed on whole, as is what is still large after DEPTH levels.
    """
    level = sketches.select("id", F.explode("roots").alias("key"), F.lit(1 << 62).alias("parent"))
    leaves = None
    for depth in range(1, DEPTH + 1):
        level = staged(level, "level")
        sizes = staged(level.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "sizes")
        level = staged(level.join(sizes, "key"), "level")
        final = (F.col("n") <= leaf) | (2 * F.col("n") >= F.col("parent")) | F.lit(depth == DEPTH)
        done = level.where(final).select("key", "id")
        leaves = done if leaves is None else leaves.union(done)
        large = level.where(~final)
        if large.isEmpty():
            break
        token = F.pmod(F.xxhash64("key", "branch"), F.lit(TOKENS)).cast("int")
        level = (
            large.join(sketches.select("id", "payload"), "id")
            .withColumn("branch", F.explode(F.sequence(F.lit(1), F.lit(BRANCHES))))
            .select("id", F.xxhash64("key", token, F.substring("payload", 2 * token + 1, F.lit(2))).alias("key"), F.col("n").alias("parent"))
            .distinct()
        )
    return leaves


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 75,
    trees: int = TREES,
    likely: float = LIKELY,
) -> DataFrame:
    """Group documents that share at least ``percent`` of their word shingles.

    Sets are the distinct runs of ``words`` words, A-Z read as a-z. Documents
    with equal sets are one item. Random trees over minwise samples bring
    similar items together; those whose samples agree are then compared on
    their full sets, recomputed from the whole texts. ``likely`` is the share of
    equal samples that it takes; with 0, all that meet in a tree are compared.

    Returns ``id_col, n_shingles, component_id, kept, text_id, group_id``, one row
    per input row: ``component_id`` is the least id reachable by links. Null or
    wordless texts link with nothing. Rows repeating an id keep their own texts:
    ``text_id``, a hash of the text, tells them apart, and ``group_id`` their
    groups, where the least ids are equal; it is null for wordless texts. An
    empty table gives an empty result; other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("row_id"), F.xxhash64(text_col).alias("text_id"), F.col(text_col).alias("text")
    )
    sketches = staged(
        rows.mapInArrow(
            _sketch(words, trees), "row_id long, text_id long, n_shingles long, id long, payload binary, roots array<long>"
        ),
        "sketches",
    )
    heads = staged(
        sketches.where("id is not null").groupBy("id", "payload", "roots").agg(F.min(F.struct("row_id", "text_id")).alias("head")),
        "heads",
    )
    leaves = chosen_path_leaves(heads, LEAF)
    met = leaves.join(heads, "id").select("key", "id", F.lit(2 * TOKENS).cast("long").alias("size"), "payload")
    likely = staged(connected_components(links_within(met, _sample_matcher(likely))), "likely")

    wanted = staged(
        likely.join(heads, "id").select(F.col("root").alias("key"), "id", "head.row_id", "head.text_id"), "wanted"
    )
    few = likely_members(rows, wanted, "text_id")
    texts = (
        few.join(wanted, (few.row_id.eqNullSafe(wanted.row_id)) & (few.text_id == wanted.text_id))
        .select("key", "id", F.octet_length("text").cast("long").alias("size"), F.col("text").alias("payload"))
        .dropDuplicates(["key", "id"])
    )
    groups = staged(connected_components(links_within(texts, _exact_matcher(words, percent))), "groups")

    least = staged(heads.select("id", "head.row_id").join(groups, "id", "left")
                   .select("id", F.coalesce("root", "id").alias("root"), "row_id"), "roots")
    names = staged(least.groupBy("root").agg(F.min("row_id").alias("component_id")), "names")
    named = staged(least.join(names, "root").select("id", "root", "component_id"), "named")
    return sketches.select("row_id", "text_id", "n_shingles", "id").join(named, "id", "left").select(
        F.col("row_id").alias(id_col),
        "n_shingles",
        F.coalesce("component_id", "row_id").alias("component_id"),
        F.coalesce(F.col("row_id") == F.coalesce("component_id", "row_id"), F.lit(False)).alias("kept"),
        "text_id",
        F.col("root").alias("group_id"),
    )
