"""Pack tokenized documents into fixed-length sequences, best fit decreasing."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.llm.staging import staged
from grantlake.llm.tokens import encode, load_encoding


class OpenRoom:
    """A segment tree over remaining capacities: how many open bins have each.

    ``tightest(n)`` finds the least capacity of at least ``n`` that some open
    bin has, in logarithmic time.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.size)

    def add(self, room: int, bins: int) -> None:
        i = room + self.size
        while i:
            self.tree[i] += bins
            i >>= 1

    def tightest(self, least: int) -> int | None:
        i = least + self.size
        if self.tree[i]:
            return least
        while i > 1:
            if i % 2 == 0 and self.tree[i + 1]:
                i += 1
                while i < self.size:
                    i = 2 * i if self.tree[2 * i] else 2 * i + 1
                return i - self.size
            i >>= 1
        return None


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over runs of equally long pieces.

    ``counts`` maps a length in ``1..capacity`` to its number of pieces. Equal
    pieces are interchangeable, and so are bins with equal room, so whole runs
    are placed at once, exactly where placing one piece after the other would
    put them. Returns rows ``(length, first, last, bin, per_bin, offset)``:
    pieces number ``first..last`` of that length fill bins from ``bin`` on,
    ``per_bin`` to a bin, the first of them at ``offset``. The number of rows
    depends on the capacity, not on the number of pieces.
    """
    room = OpenRoom(capacity)
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    opened = 0
    plan = []
    for length in sorted((n for n, c in counts.items() if c), reverse=True):
        placed, left = 0, counts[length]
        while left:
            free = room.tightest(length)
            if free is None:
                free, fresh = capacity, -(-left // (capacity // length))
                first, bins = opened, fresh
                opened += fresh
            else:
                first, bins = runs[free].pop()
                room.add(free, -bins)
            per_bin = min(free // length, left)
            used = min(bins, left // per_bin)
            plan.append((length, placed, placed + used * per_bin - 1, first, per_bin, capacity - free))
            placed += used * per_bin
            left -= used * per_bin
            for start, n, now in ((first, used, free - per_bin * length), (first + used, bins - used, free)):
                if n and now:
                    runs[now].append((start, n))
                    room.add(now, n)
    return plan


def _cut(tokenizer_path: str, end_id: int, capacity: int):
    def run(batches):
        encoding = load_encoding(tokenizer_path)
        task = TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(encoding, text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                start, end = 0, len(ids) % capacity or capacity
                piece = 0
                while start < len(ids):
                    n = min(end, len(ids)) - start
                    rows.append((doc_id, piece, start, n, zlib.crc32(ids[start : start + n]), task, seen[n]))
                    seen[n] += 1
                    start, end, piece = start + n, start + n + capacity, piece + 1
            names = ["row_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
            types = [batch.schema.field(0).type, pa.int32(), *[pa.int64()] * 5]
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity``.

    A document is its token ids and ``end_id``; only a longer one than a
    sequence is cut, and then its first piece takes the remainder. Tasks count
    pieces by length; those counts, at most ``capacity`` of them, decide the
    places, and every piece finds its own from its length and number.

    Returns a row per piece: ``id_col, piece, start, length, ids_crc32,
    sequence_id, offset``. A null or empty text is one piece of ``end_id``.
    Rows repeating an id are packed each on its own; an empty table gives an
    empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    pieces = staged(
        docs.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("text")).mapInArrow(
            _cut(tokenizer_path, end_id, capacity),
            f"row_id {id_type}, piece int, start long, length long, ids_crc32 long, task long, nth long",
        ),
        "pieces",
    )
    counts = staged(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "counts")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_bins(totals, capacity), "length long, first long, last long, bin long, per_bin long, base long"
    )
    number = F.col("nth") + F.col("earlier")
    return (
        pieces.join(offsets, ["length", "task"])
        .withColumn("number", number)
        .join(F.broadcast(plan), ["length"])
        .where("number between first and last")
        .select(
            F.col("row_id").alias(id_col),
            "piece",
            "start",
            "length",
            "ids_crc32",
            F.expr("bin + (number - first) div per_bin").alias("sequence_id"),
            F.expr("base + (number - first) % per_bin * length").alias("offset"),
        )
    )
