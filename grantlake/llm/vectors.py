"""Near-duplicate vectors by lattice hashing with verified cosines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlake.llm.groups import links_within
from grantlake.llm.staging import block_of, staged
from grantlake.operators.components import connected_components

TABLES = 16
#: Lattice blocks of eight projected dimensions that make up one cell.
FACTORS = 2
#: Nearest lattice points tried per block: the home cell and its neighbours.
PROBES = 3
SCALE = 0.7
#: Vectors of one block when the links inside a component are counted. Each vector
#: is sent once per block of its component.
COUNTED = 512


def _coset(x: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest point of D8 + shift to each row, and a close second one."""
    y = x - shift
    near = np.rint(y)
    error = y - near
    worst = np.argsort(-np.abs(error), axis=1)
    step = np.where(error >= 0, 1.0, -1.0)
    odd = near.sum(axis=1) % 2 != 0
    rows = np.arange(len(x))
    first, second = near.copy(), near.copy()
    i, j = worst[:, 0], worst[:, 1]
    first[rows[odd], i[odd]] += step[rows[odd], i[odd]]
    second[rows, j] += step[rows, j]
    second[rows[~odd], i[~odd]] += step[rows[~odd], i[~odd]]
    return first + shift, second + shift


def lattice_points(x: np.ndarray, probes: int) -> np.ndarray:
    """The ``probes`` (at most 4) closest E8 lattice points found per row.

    E8 is D8, the integer points of even sum, together with D8 shifted by one
    half. The result has shape (rows, probes, 8), nearest first.
    """
    found = np.stack([*_coset(x, 0.0), *_coset(x, 0.5)], axis=1)
    order = np.argsort(((found - x[:, None]) ** 2).sum(axis=2), axis=1, kind="stable")
    return np.take_along_axis(found, order[:, :probes, None], axis=1)


def lattice_keys(unit: np.ndarray, tables: int, seed: int) -> np.ndarray:
    """Cell keys of unit vectors: shape (rows, tables * PROBES ** FACTORS)."""
    rng = np.random.default_rng(seed)
    out = []
    for table in range(tables):
        keys = np.full((len(unit), 1), table + 1, dtype=np.uint64)
        for _ in range(FACTORS):
            points = lattice_points(unit @ (rng.normal(size=(unit.shape[1], 8)) * SCALE), PROBES)
            odd = rng.integers(1, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            part = ((2 * points).astype(np.int64).view(np.uint64) * odd).sum(axis=2)
            keys = keys[:, :, None] * np.uint64(0x9E3779B97F4A7C15) + part[:, None, :]
            keys = keys.reshape(len(unit), -1)
            keys ^= keys >> np.uint64(29)
        out.append(keys)
    return np.concatenate(out, axis=1).view(np.int64)


def _unit(payloads: list[bytes]) -> np.ndarray:
    x = np.stack([np.frombuffer(p, dtype="<f8") for p in payloads])
    x = x / np.abs(x).max(axis=1)[:, None]
    return x / np.linalg.norm(x, axis=1)[:, None]


def _cosine_matcher(least: float):
    def matcher(payloads):
        same_length = len({len(p) for p in payloads}) == 1
        x = _unit(payloads) if same_length else None

        def near(i, others):
            if same_length:
                return x[others] @ x[i] >= least
            return np.array(
                [len(payloads[j]) == len(payloads[i]) and np.prod(_unit([payloads[i], payloads[j]]), axis=0).sum() >= least for j in others],
                dtype=bool,
            )

        return near

    return matcher


def _hash_cells(tables: int, seed: int):
    def run(batches):
        for batch in batches:
            keys, ids = [], []
            by_length: dict[int, list] = {}
            for i, payload in zip(batch.column("id").to_pylist(), batch.column("payload").to_pylist()):
                by_length.setdefault(len(payload), []).append((i, payload))
            for items in by_length.values():
                cells = lattice_keys(_unit([p for _, p in items]), tables, seed)
                keys.append(cells.ravel())
                ids.append(np.repeat(np.array([i for i, _ in items], dtype=np.int64), cells.shape[1]))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys)), pa.array(np.concatenate(ids))], ["key", "id"]
                )

    return run


def _to_payload(batches):
    for batch in batches:
        vectors = batch.column("vector").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([np.array(v, dtype="<f8").tobytes() for v in vectors], pa.binary())],
            ["id", "payload"],
        )


def _count_links(least: float):
    def run(batches):
        for batch in batches:
            ids, counts = [], []
            for lo, hi, group in zip(*(batch.column(c).to_pylist() for c in ("lo", "hi", "members"))):
                by_length: dict[int, list] = {}
                for m in group:
                    by_length.setdefault(len(m["payload"]), []).append(m)
                for items in by_length.values():
                    x = _unit([m["payload"] for m in items])
                    near = x @ x.T >= least
                    np.fill_diagonal(near, False)
                    if lo != hi:
                        part = np.array([m["part"] for m in items])
                        near &= part[:, None] != part[None, :]
                    ids += [m["id"] for m in items]
                    counts += list(near @ np.array([m["copies"] for m in items], dtype=np.int64))
            yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "links": pa.array(counts, pa.int64())})

    return run


def link_near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    least: float = 0.95,
    tables: int = TABLES,
    seed: int = 7,
) -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and label their groups.

    Every vector is projected at random onto eight-dimensional blocks, each
    decoded to its closest E8 lattice points; vectors meeting in a cell of any
    table, home or neighbouring, are compared in double precision. Equal
    vectors are compared once and counted with their multiplicity. Links are
    then counted between all members of a component, block against block.

    Two vectors that nothing else ties together are missed if they share no cell.
    With 16 tables that befell none of 400,000 random pairs in 64 dimensions,
    half of cosine 0.95 to 0.96 and half of 0.9501; with 8 tables, 37 and 96 of
    200,000 each. A smaller ``least`` needs more tables.

    Returns ``id_col, n_links, component_id, kept``, one row per input row.
    Vectors that are null, empty, zero, or hold null or non-finite components
    link with nothing. Rows repeating an id are rows of their own; a component
    is named by its least id. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("row_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = (
        F.col("vector").isNotNull()
        & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("vector", lambda v: v != 0)
    )
    rows = staged(
        rows.withColumn("usable", F.coalesce(usable, F.lit(False))).select(
            "row_id", F.when(F.col("usable"), F.xxhash64("vector")).alias("id"), F.when(F.col("usable"), F.col("vector")).alias("vector")
        ),
        "vectors",
    )
    classes = staged(
        rows.where("id is not null").groupBy("id", "vector").agg(F.count(F.lit(1)).alias("copies"), F.min("row_id").alias("least_row")),
        "classes",
    )
    payloads = staged(classes.select("id", "vector").mapInArrow(_to_payload, "id long, payload binary"), "payloads")
    cells = staged(payloads.mapInArrow(_hash_cells(tables, seed), "key long, id long").distinct(), "cells")
    shared = cells.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    members = (
        cells.join(staged(shared, "shared"), "key")
        .join(payloads, "id")
        .select("key", "id", F.length("payload").cast("long").alias("size"), "payload")
    )
    links = links_within(members, _cosine_matcher(least))
    grouped = staged(connected_components(links), "components")

    sizes = staged(
        grouped.groupBy("root").agg(F.count(F.lit(1)).alias("n")).withColumn("blocks", F.ceil(F.col("n") / COUNTED)), "sizes"
    )
    dealt = (
        grouped.join(sizes, "root")
        .withColumn("part", block_of(F.col("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
        .join(payloads, "id")
        .join(classes.select("id", "copies"), "id")
    )
    counts = (
        dealt.groupBy("root", F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"))
        .agg(F.collect_list(F.struct("id", "payload", "part", "copies")).alias("members"))
        .select("lo", "hi", "members")
        .mapInArrow(_count_links(least), "id long, links long")
        .groupBy("id")
        .agg(F.sum("links").alias("links"))
    )
    named = grouped.join(classes, "id").groupBy("root").agg(F.min("least_row").alias("component_row"))
    named = grouped.join(named, "root").select("id", "component_row")
    labels = staged(
        classes.select("id", "copies", "least_row")
        .join(named, "id", "left")
        .join(counts, "id", "left")
        .select(
            "id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_row", "least_row").alias("component_id"),
        ),
        "labels",
    )
    # Unusable rows have no id to join by; together they would fill one task.
    alone = rows.where("id is null").select("row_id", F.lit(0).cast("long").alias("n_links"), F.col("row_id").alias("component_id"))
    linked = rows.where("id is not null").select("row_id", "id").join(labels, "id").select("row_id", F.col("n_links").cast("long"), "component_id")
    return linked.unionByName(alone).select(
        F.col("row_id").alias(id_col),
        "n_links",
        F.coalesce("component_id", "row_id").alias("component_id"),
        F.coalesce(F.col("row_id") == F.coalesce("component_id", "row_id"), F.lit(False)).alias("kept"),
    )
