"""Multiset fingerprints of texts: paragraph hashes added up lane by lane."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.llm.staging import SPACE, text_of

#: Lanes hold sums modulo 2**31. The first four tell different multisets of
#: paragraphs apart; the next one counts word groups; the rest count, for each
#: bit of a word group's hashes, how often it is set.
EXACT = 4
HASHES = 2
BITS = 62
MODULUS = 1 << 31

#: Words hashed together to measure likeness: every word starts a group of up to
#: three of its line, so an added or removed word changes only the groups at it.
GROUP = f"(?=([^{SPACE}]++(?:[{SPACE}]++[^{SPACE}]++){{0,2}}))[^{SPACE}]++"


def fingerprint_texts(texts: DataFrame, keys: Sequence[str], text_col: str = "text") -> DataFrame:
    """One fingerprint per row key: ``keys`` and ``lanes array<long>``.

    A paragraph is a line of the text. Each contributes a wide vector hashed
    from it, and a fingerprint is the sum of those vectors modulo a power of
    two. So paragraphs in another order give the same fingerprint, and adding
    or removing one is :func:`with_paragraphs` or :func:`without_paragraphs`,
    whatever the rest of the text. ``keys`` must tell the rows apart. Null and
    empty texts are one empty paragraph.
    """
    paragraphs = texts.select(*keys, F.explode(F.split(text_of(text_col), "\n")).alias("fp_paragraph"))
    groups = paragraphs.select(
        *keys,
        F.xxhash64("fp_paragraph").alias("fp_0"),
        F.xxhash64(F.lit(1), "fp_paragraph").alias("fp_1"),
        F.posexplode_outer(F.regexp_extract_all("fp_paragraph", F.lit(GROUP), F.lit(1))).alias("fp_nth", "fp_words"),
    ).select(
        *keys,
        F.coalesce(F.col("fp_nth") == 0, F.lit(True)).alias("fp_first"),
        "fp_0",
        "fp_1",
        *[F.when(F.col("fp_words").isNotNull(), F.xxhash64(F.lit(i), "fp_words")).alias(f"h{i}") for i in range(HASHES)],
    )
    half = BITS // 2
    exact = [
        F.sum(F.when(F.col("fp_first"), F.expr(f"shiftrightunsigned({p}, {s}) & {MODULUS - 1}L")))
        for p in ("fp_0", "fp_1")
        for s in (0, 32)
    ]
    # Two counters share one sum: bits i and i + half, 31 places apart.
    counters = [
        F.coalesce(F.sum(F.expr(f"shiftrightunsigned(h{h}, {i}) & {MODULUS + 1}L")), F.lit(0))
        for h in range(HASHES)
        for i in range(half)
    ]
    names = [f"c{i}" for i in range(len(counters))]
    summed = groups.groupBy(*keys).agg(
        *[e.alias(f"e{i}") for i, e in enumerate(exact)],
        F.count("h0").alias("groups"),
        *[c.alias(n) for c, n in zip(counters, names)],
    )
    low = [F.expr(f"{n} % {MODULUS}L") for n in names]
    high = [F.shiftrightunsigned(n, 31) for n in names]
    lanes = F.array(*[F.expr(f"e{i} % {MODULUS}L") for i in range(len(exact))], F.col("groups"), *low, *high)
    return summed.select(*keys, lanes.alias("lanes"))


def with_paragraphs(lanes: Column, added: Column) -> Column:
    """The fingerprint after inserting the paragraphs of fingerprint ``added``."""
    return F.zip_with(lanes, added, lambda a, b: (a.cast("long") + b) % MODULUS)


def without_paragraphs(lanes: Column, removed: Column) -> Column:
    """The fingerprint after deleting the paragraphs of fingerprint ``removed``."""
    return F.zip_with(lanes, removed, lambda a, b: (a.cast("long") - b + MODULUS) % MODULUS)


def fingerprint_string(lanes: Column) -> Column:
    """A fingerprint as hexadecimal text, lanes separated by dots."""
    return F.lower(F.array_join(F.transform(lanes, lambda x: F.hex(x)), "."))


def likeness(a: Column, b: Column) -> Column:
    """How much of their word groups two fingerprints share, from 0 to 1.

    Lanes count set bits, so twice a lane less the number of groups adds one
    for a set bit and takes one for a clear bit; the cosine of two such vectors
    estimates the cosine of the word groups themselves. Equal fingerprints give
    exactly 1.
    """

    def signs(lanes):
        return F.transform(
            F.slice(lanes, EXACT + 2, HASHES * BITS), lambda x: (2 * x - lanes[EXACT]).cast("double")
        )

    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)
    x, y = signs(a), signs(b)
    norm = F.sqrt(dot(x, x) * dot(y, y))
    cosine = F.when(norm > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), dot(x, y) / norm))).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(cosine)
