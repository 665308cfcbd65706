"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.session import staged


def _with_least(edges: DataFrame, key: str, other: str) -> DataFrame:
    """Edges with ``least``: the smallest partner of their ``key`` end."""
    least = staged(edges.groupBy(key).agg(F.min(other).alias("least")), "least")
    return edges.join(least, key)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("hi", "lo").union(edges.select(F.col("lo"), F.col("hi")))
    both = both.toDF("u", "v")
    near = _with_least(both, "u", "v").where("v > u")
    return near.select(F.col("v").alias("hi"), F.least("u", "least").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    near = _with_least(edges, "hi", "lo")
    moved = near.where("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    kept = near.where("lo = least").select("hi", "lo")
    return moved.union(kept).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """True when every larger end has one link, to an id that is no larger end itself."""
    ends = edges.select(F.col("hi").alias("id"), F.lit(1).alias("links"), F.lit(0).alias("center"))
    centers = edges.select(F.col("lo").alias("id"), F.lit(0).alias("links"), F.lit(1).alias("center"))
    seen = ends.union(centers).groupBy("id").agg(F.sum("links").alias("links"), F.max("center").alias("center"))
    return seen.where("links > 1 or (links = 1 and center = 1)").isEmpty()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, root)`` for every id with a link: ``root`` is its component's least id.

    Each pass replaces links by links to smaller ids and ends when every
    component is a star around its least id; the number of passes grows with
    the logarithm of the longest chain. Links are pre-reduced per map task and
    joined with saved minima, so an id with a large share of all links does
    not fill one task. Self links and nulls are ignored; an empty table gives
    an empty result.
    """
    edges = staged(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct(),
        "links",
    )
    while not _all_stars(edges):
        edges = staged(_small_star(staged(_large_star(edges), "links")), "links")
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("root")).union(
        edges.select(F.col("lo").alias("id"), F.col("lo").alias("root")).distinct()
    )
