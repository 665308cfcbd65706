"""Mix sources to target weights by cutting hash-ordered documents at a budget."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlake.llm.staging import SPACE, staged, text_of

#: Documents per bucket of the random order, on average.
BUCKET = 4096


def word_count(text: Column) -> Column:
    """How many runs of anything but ASCII white space a text holds."""
    return F.regexp_count(text, F.lit(f"[^{SPACE}]+")).cast("long")


def source_targets(sizes: dict, weights: Sequence[float], most: float) -> dict:
    """Target size of each source; ``sizes`` is in the order of the weights.

    Weights repeat along the sources and share out the total size. A source
    gets at most ``most`` times its own size; what is over is shared again by
    weight among the others until nobody is above.
    """
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sizes)}
    open_sources = [s for s in sizes if sizes[s]]
    left = float(sum(sizes.values()))
    targets = dict.fromkeys(sizes, 0.0)
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if weight[s] * share > most * sizes[s]]
        if not full:
            targets.update({s: weight[s] * share for s in open_sources})
            break
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
        open_sources = [s for s in open_sources if s not in full]
    return targets


def _random_place(row_id: Column, text_id: Column, seed: int) -> Column:
    """Where a row stands in its source's random order; equal rows share a place."""
    return F.struct(
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id, text_id), 16).alias("key"), row_id.alias("row_id"), text_id.alias("text_id")
    )


def take_by_weight(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (1, 2, 3),
    most: float = 3,
    seed: int = 17,
) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes.

    Documents get hash-random keys. Each source is taken in key order, whole
    rounds first, and the last round stops exactly at the source's budget, so
    one document per source may be taken in part. Running totals come from
    sums over key ranges, so a source with most of the rows is spread over
    many tasks. The table of sources must fit on the driver.

    Returns ``id_col, text_id, size, source, source_size, target, taken``: sizes
    in words, ``text_id`` a hash of the text that tells rows with a repeated id
    apart. Sources count in code-point order, null last. Null and wordless
    texts have size 0 and take nothing; equal rows share one place in the order
    and are told apart by nothing, so either may be the one cut short. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    sized = staged(
        docs.select(
            F.col(id_col).alias("row_id"),
            F.xxhash64(text_col).alias("text_id"),
            F.col(source_col).cast("string").alias("source"),
            word_count(text_of(text_col)).alias("size"),
        ),
        "sized",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = {r["source"]: r["size"] for r in totals}
    targets = source_targets(sizes, weights, most)
    budgets = spark.createDataFrame(
        [(r["source"], r["size"], targets[r["source"]], max(1, -(-r["n"] // BUCKET))) for r in totals],
        "name string, source_size long, target double, buckets long",
    )
    keyed = (
        sized.join(F.broadcast(budgets), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("key", _random_place(F.col("row_id"), F.col("text_id"), seed)["key"])
        .withColumn("bucket", F.expr("key div (281474976710656 div buckets + 1)"))
        .drop("name", "buckets")
    )
    sums = staged(keyed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")), "sums")
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("source").alias("name"), F.col("bucket").alias("range"), F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("source", "bucket").orderBy("key", "row_id", "text_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("name")) & (F.col("bucket") == F.col("range"))
    )
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as long) div source_size")).otherwise(F.lit(0))
    rest = budget - rounds * F.col("source_size") - F.col("start") - F.col("before")
    return placed.select(
        F.col("row_id").alias(id_col),
        "text_id",
        "size",
        "source",
        "source_size",
        "target",
        (rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))).alias("taken"),
    )


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17, **options
) -> DataFrame:
    """The mixed corpus itself, with the columns of ``docs``.

    A document appears once for every whole time it is taken; the one where a
    source's budget ends appears with only the words still due. Options are
    those of :func:`take_by_weight`, which also defines the odd cases;
    documents of which nothing is taken are left out.

    Every source is cut at one place of its random order, so a small table of
    cuts tells how often a document is taken, and no text is shuffled.
    """
    extra = F.col("taken") - F.col("rounds") * F.col("size")
    taken = staged(
        take_by_weight(docs, id_col, text_col, source_col, seed=seed, **options)
        .where("source_size > 0")
        .withColumn("rounds", F.expr("cast(round(target) as long) div source_size"))
        .select("source", "rounds", "size", extra.alias("extra"), _random_place(F.col(id_col), F.col("text_id"), seed).alias("place")),
        "taken",
    )
    cuts = staged(
        taken.groupBy("source").agg(F.first("rounds").alias("rounds"), F.max(F.when(F.col("extra") > 0, F.col("place"))).alias("cut")),
        "cuts",
    )
    at_cut = taken.join(cuts.select(F.col("source").alias("name"), "cut"), F.col("source").eqNullSafe(F.col("name")) & (F.col("place") == F.col("cut")))
    ends = staged(at_cut.groupBy("source", "cut").agg(F.first("size").alias("size"), F.sum("extra").alias("due")), "ends")

    # Rows travel as one column, so their names clash with nothing.
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    source = docs[source_col].cast("string")
    place = _random_place(docs[id_col], F.xxhash64(docs[text_col]), seed)
    times = cuts["rounds"] + F.when(place < cuts["cut"], 1).otherwise(0)
    whole = (
        docs.where(docs[text_col].rlike(f"[^{SPACE}]"))
        .join(cuts, source.eqNullSafe(cuts["source"]))
        .select(row, F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
        .select("row.*")
    )
    last = docs.join(ends, source.eqNullSafe(ends["source"]) & (place == ends["cut"])).select(
        row, ends["size"], ends["due"], F.row_number().over(Window.partitionBy(ends["source"]).orderBy(F.lit(0))).alias("copy")
    )
    words = F.least(F.col("size"), F.col("due") - (F.col("copy") - 1) * F.col("size"))
    text = F.col("row")[text_col]
    parts = F.split(text, f"(?<=[^{SPACE}])(?=[{SPACE}])")
    cut = F.when(words == F.col("size"), text).otherwise(F.array_join(F.slice(parts, F.lit(1), words.cast("int")), ""))
    part = last.where(words > 0).select(*[cut.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
    return whole.union(part)
