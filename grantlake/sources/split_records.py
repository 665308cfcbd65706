"""Records of a delimited file of any size, read by many tasks.

A quoted value may hold line breaks, so a task that starts inside a file does
not know whether its first line starts a record. Each task therefore first
counts its records both ways. These counts, two for each part of a file, tell
how every part starts and which number its first record has. Then the tasks put
their lines together; only records that cross parts are joined afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.session import session_settings, staged

#: A quoted value up to its closing quote or the end of the line.
_QUOTED = re.compile(rb'[^"]*+(?:""[^"]*+)*+')
#: Bytes of records that a task hands on at a time.
_BATCH = 4 << 20


def quote_open_after(line: bytes, is_open: bool, sep: bytes) -> bool:
    """Whether a quoted value goes on behind ``line``, given whether one was open before it."""
    if b'"' not in line:
        return is_open
    at = 0
    if not is_open and line.startswith(b'"'):
        at, is_open = 1, True
    while True:
        if is_open:
            at = _QUOTED.match(line, at).end()
            if at == len(line):
                return True
        # Quotes inside a plain value stand for themselves.
        at = line.find(sep, at)
        if at < 0:
            return False
        at += 1
        is_open = line.startswith(b'"', at)
        at += is_open


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], bytes]]:
    for batch in batches:
        for file, start, line in zip(*(batch.column(c) for c in ("file", "start", "line"))):
            yield (file.as_py(), start.as_py()), line.as_py()


def _count(sep: bytes):
    """Per part, for both ways it may start: records that end in it, and whether one is open at its end."""

    def run(batches):
        found: dict[tuple[str, int], list[list]] = {}
        for part, line in _lines(batches):
            for way in found.setdefault(part, [[0, False], [0, True]]):
                blank = not way[1] and line in (b"", b"\r")
                way[1] = quote_open_after(line, way[1], sep)
                way[0] += not way[1] and not blank
        rows = [(*part, *closed, *opened) for part, (closed, opened) in found.items()]
        names = ["file", "start", "ends", "open", "ends_if_open", "open_if_open"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema(
            [("file", pa.string()), ("start", pa.int64()), ("ends", pa.int64()), ("open", pa.bool_()),
             ("ends_if_open", pa.int64()), ("open_if_open", pa.bool_())]
        ))

    return run


def _join_lines(sep: bytes, end: bytes, starts: dict[tuple[str, int], tuple[int, bool]]):
    """Rows ``file, record, part, text``; ``part`` is null for a record that lies in one part."""
    schema = pa.schema([("file", pa.string()), ("record", pa.int64()), ("part", pa.int64()), ("text", pa.binary())])

    def records(batches):
        current, held = None, []
        for part, line in _lines(batches):
            if part != current:
                if held:
                    yield current[0], number, current[1], end.join(held)
                current, held = part, []
                number, is_open = starts[part]
                continued = is_open
            if not is_open and line in (b"", b"\r"):
                continue
            held.append(line)
            is_open = quote_open_after(line, is_open, sep)
            if not is_open:
                yield part[0], number, part[1] if continued else None, end.join(held)
                number, held, continued = number + 1, [], False
        if held:
            yield current[0], number, current[1], end.join(held)

    def run(batches):
        rows, size = [], 0
        for row in records(batches):
            rows.append(row)
            size += len(row[3]) + 64
            if size >= _BATCH:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return run


def split_records(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """``record, text``: every record of a delimited file as it is written there.

    Records are numbered from 0, the header. Blank lines between records don't
    count. Line ends may be those of any system; line breaks in quoted values are
    kept. The records are saved below ``spark.checkpoint.dir``.
    """
    first = (spark.read.text(path, lineSep="\n").first() or [""])[0]
    end = "\r" if "\r" in first[:-1] and '"' not in first else "\n"
    with_return = end == "\n" and first.endswith("\r")
    # Both passes must cut the file at the same places.
    fixed = {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)}
    with session_settings(spark, fixed):
        lines = spark.read.text(path, lineSep=end).select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("line")
        )
        counts = lines.mapInArrow(_count(sep.encode()), "file string, start long, ends long, open boolean, ends_if_open long, open_if_open boolean")
        starts, file = {}, None
        for row in sorted(counts.collect(), key=lambda r: (r["file"], r["start"])):
            if row["file"] != file:
                file, number, is_open = row["file"], 0, False
            starts[file, row["start"]] = number, is_open
            number += row["ends_if_open"] if is_open else row["ends"]
            is_open = row["open_if_open"] if is_open else row["open"]
        saved = staged(
            lines.mapInArrow(_join_lines(sep.encode(), end.encode(), starts), "file string, record long, part long, text binary"), "records"
        )
    saved = saved.withColumn("text", F.col("text").cast("string"))
    crossing = saved.where("part is not null").groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("part", "text"))).alias("parts"))
    records = saved.where("part is null").select("record", "text").union(crossing.select("record", F.array_join("parts.text", end)))
    return records.withColumn("text", F.regexp_replace("text", "\r\\z", "")) if with_return else records
