"""Scan every version of every text for secrets once, with an incremental ledger."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.staging import staged, text_of
from grantlake.sources.files import exists


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` is long enough."""

    pattern: str
    least: int
    group: int = 0
    version: int = 1
    hint: str | None = None


#: Assigned credentials, cloud access keys and long hexadecimal keys.
RULES = {
    "assign": Rule(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, group=1
    ),
    "access": Rule(r"AKIA[A-Z0-9]+", 18, hint="AKIA"),
    "hex": Rule(r"[0-9a-f]+", 16),
}

#: Matches whose positions are summed up in one list.
BLOCK = 256

LEDGER = "blob string, kind string, version int, spans array<struct<start:int,end:int>>"


def _walk(parts: Column, start: Column, least: int) -> Column:
    """Spans of the parts with a value of at least ``least`` characters."""
    none = F.expr("cast(array() as array<struct<start:int,end:int>>)")

    def step(acc: Column, p: Column) -> Column:
        span = F.struct((acc["at"] + p["gap"]).alias("start"), (acc["at"] + p["gap"] + p["size"]).alias("end"))
        return F.struct(
            span["end"].alias("at"),
            F.when(p["value"] >= least, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"),
        )

    return F.aggregate(parts, F.struct(start.alias("at"), none.alias("spans")), step)["spans"]


def _walk_blocks(parts: Column, least: int) -> Column:
    """:func:`_walk` over blocks of matches: growing lists are copied at each step,
    so they must stay short."""
    blocks = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(parts) - 1, F.lit(0)), F.lit(BLOCK)), lambda i: F.slice(parts, i + 1, F.lit(BLOCK))
    )
    width = lambda block: F.aggregate(block, F.lit(0), lambda acc, p: acc + p["gap"] + p["size"])
    starts = lambda bs: F.aggregate(bs, F.array(F.lit(0)), lambda acc, b: F.concat(acc, F.array(F.element_at(acc, -1) + width(b))))
    # A list of one element names its value, which is then computed once.
    named = F.transform(F.array(blocks), lambda bs: F.zip_with(bs, F.slice(starts(bs), F.lit(1), F.size(bs)), lambda b, s: _walk(b, s, least)))
    return F.flatten(F.element_at(named, 1))


def rule_spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive, in code points) of a rule's matches.

    The text between matches and the matches themselves alternate, so running
    lengths give the positions.
    """
    between = F.split(text, rule.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    parts = F.zip_with(
        F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda b, m: F.struct(F.length(b).alias("gap"), F.length(m).alias("size"))),
        values,
        lambda p, v: F.struct(p["gap"].alias("gap"), p["size"].alias("size"), F.length(v).alias("value")),
    )
    spans = F.element_at(F.transform(F.array(parts), lambda p: _walk_blocks(p, rule.least)), 1)
    may_match = F.contains(text, F.lit(rule.hint)) if rule.hint else F.rlike(text, F.lit(_long_enough(rule)))
    return F.when(may_match, spans).otherwise(F.expr("cast(array() as array<struct<start:int,end:int>>)"))


def _long_enough(rule: Rule) -> str:
    """A pattern that every text with a long enough match also matches."""
    head, _, tail = rule.pattern.rpartition("+")
    return f"{head}{{{rule.least},}}{tail}"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Everything scanned so far: one row per blob, rule and rule version."""
    if not exists(spark, path):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(path)


def scan_new_versions(
    versions: DataFrame, ledger: str, path_col: str, text_col: str = "text", rules: Mapping[str, Rule] = RULES
) -> DataFrame:
    """Scan what the ledger lacks, add it, and return every version's findings.

    A version is a row of ``versions``: a path, or any id, and its text. Texts
    are addressed by their SHA-256 hash, so equal ones are scanned once, and
    never again until a rule's version number changes. ``ledger`` is a folder
    of Parquet files that this function only ever adds to; a run that stops
    early adds nothing.

    Returns ``path_col, blob`` and an array ``spans`` of ``kind, start, end``
    ordered by start, then by the order of ``rules``; it is empty where nothing
    was found. A null text is an empty one. Repeated rows each get their
    findings; an empty table gives an empty result; other columns are ignored.
    """
    spark = versions.sparkSession
    texts = versions.select(F.col(path_col).alias("path"), text_of(text_col).alias("content"))
    paths = staged(texts.select("path", F.xxhash64("content").alias("quick"), F.sha2("content", 256).alias("blob")), "paths")
    blobs = paths.groupBy("blob").agg(F.min(F.struct("path", "quick")).alias("at"))
    current_rules = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(r.version).alias("version")) for k, r in rules.items()])
    wanted = blobs.select("blob", "at", F.inline(current_rules))
    unseen = staged(
        wanted.join(read_ledger(spark, ledger), ["blob", "kind", "version"], "left_anti")
        .groupBy("blob", "at.path", "at.quick")
        .agg(F.collect_set("kind").alias("kinds")),
        "unseen",
    )
    content = texts.join(
        unseen, texts.path.eqNullSafe(unseen.path) & (F.xxhash64(texts.content) == unseen.quick)
    ).select("blob", "kinds", "content")
    scanned = content.select(
        "blob",
        F.explode(
            F.array(
                *[
                    F.when(
                        F.array_contains("kinds", kind),
                        F.struct(
                            F.lit(kind).alias("kind"), F.lit(rule.version).alias("version"), rule_spans(F.col("content"), rule).alias("spans")
                        ),
                    )
                    for kind, rule in rules.items()
                ]
            )
        ).alias("found"),
    ).where("found is not null")
    scanned.select("blob", "found.kind", "found.version", "found.spans").write.mode("append").parquet(ledger)

    current = F.lit(False)
    order = F.lit(len(rules))
    for i, (kind, rule) in enumerate(rules.items()):
        current |= (F.col("kind") == kind) & (F.col("version") == rule.version)
        order = F.when(F.col("kind") == kind, i).otherwise(order)
    hits = (
        read_ledger(spark, ledger)
        .where(current & (F.size("spans") > 0))
        .dropDuplicates(["blob", "kind"])
        .select("blob", "kind", order.alias("nth"), F.explode("spans").alias("span"))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_list(F.struct("span.start", "nth", "kind", "span.end"))).alias("spans"))
    )
    spans = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    empty = F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)")
    return paths.join(staged(hits, "hits"), "blob", "left").select(
        F.col("path").alias(path_col), "blob", F.coalesce(spans, empty).alias("spans")
    )
