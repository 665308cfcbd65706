"""Toxicity scores from a weighted lexicon matched in folded text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Look-alikes that are read as Latin letters: Cyrillic and Greek letters,
#: then digits and signs used for letters.
LOOK_ALIKES = dict(zip("асеорхуікѕјԁոνοαρτυι", "aceopxyiksjdnvoaptui")) | dict(zip("013457@$!", "oieastasi"))
#: Lengths of word beginnings that may become lexicon entries.
STEMS = (4, 5, 6, 7, 8)
_WORD = re.compile(r"[^\W_]+")
_SIGNS = re.compile(r"(?<=[^\W_])[@$!](?=[^\W_])")


def _fold_table() -> dict[int, str]:
    """Look-alikes and, for accented and full-width Latin letters, the plain letter.

    Combining marks go.
    """
    plain = {c: unicodedata.normalize("NFKD", chr(c))[0] for c in range(0xC0, 0x250)}
    wide = {0xFEE0 + ord(c): c for c in "abcdefghijklmnopqrstuvwxyz"} | {0xFF10 + int(d): LOOK_ALIKES.get(d, d) for d in "0123456789"}
    marks = dict.fromkeys(range(0x300, 0x370))
    return marks | wide | {c: p for c, p in plain.items() if p.isascii() and p.isalpha()} | {ord(k): v for k, v in LOOK_ALIKES.items() if k not in "@$!"}


_FOLD = _fold_table()


def folded_words(text: str | None) -> list[str]:
    """Lower-cased words with look-alikes and digits read as letters."""
    text = (text or "").lower()
    if "@" in text or "$" in text or "!" in text:
        text = _SIGNS.sub(lambda m: LOOK_ALIKES[m[0]], text)
    return _WORD.findall(text.translate(_FOLD))


@dataclass(frozen=True)
class Lexicon:
    """Weighted entries, harmless phrases, and the curve from density to score.

    An entry starts at a word's beginning; one that ends in a blank is a whole
    word. ``exceptions`` are phrases in which entries do not count.
    """

    weights: dict[str, float]
    exceptions: frozenset[str]
    slope: float
    offset: float

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(" " + entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, None))
        if len(found):
            found.make_automaton()
        return found


def weigh(automaton: ahocorasick.Automaton, words: list[str]) -> float:
    """The summed weight of entries outside exception phrases, per square root of length."""
    if not len(automaton) or not words:
        return 0.0
    best: dict[int, float] = {}
    harmless = []
    for end, (size, weight) in automaton.iter(f" {' '.join(words)} "):
        if weight is None:
            harmless.append((end - size, end))
        else:
            best[end - size] = max(weight, best.get(end - size, 0.0))
    starts, ends = [], []
    for a, b in sorted(harmless):
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    in_phrase = lambda at: (i := bisect_right(starts, at)) and at < ends[i - 1]
    total = sum(w for at, w in best.items() if not in_phrase(at))
    return total / np.sqrt(len(words) + 20)


def _entries(words: list[str]) -> set[str]:
    out = set()
    for w in set(words):
        out.update(w[:n] for n in STEMS if n < len(w))
        out.add(w + " ")
    return out


def _count_terms(terms_of):
    def run(batches):
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                (toxic if label else clean).update(terms_of(folded_words(text.as_py())))
        terms = list(toxic.keys() | clean.keys())
        for i in range(0, len(terms), 50_000):
            part = terms[i : i + 50_000]
            yield pa.RecordBatch.from_pydict(
                {"term": part, "toxic": pa.array([toxic[t] for t in part], pa.int64()), "clean": pa.array([clean[t] for t in part], pa.int64())}
            )

    return run


def _term_table(sample: DataFrame, terms_of) -> DataFrame:
    return (
        sample.select("text", "label").mapInArrow(_count_terms(terms_of), "term string, toxic long, clean long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def learn_lexicon(sample: DataFrame, most_entries: int = 5000, least_docs: int = 3) -> Lexicon:
    """Learn entries, exceptions and the score curve from ``text, label`` rows.

    A word, or a word's beginning, becomes an entry when it is much more
    frequent in toxic texts than in others; a longer form is left out where a
    shorter one says the same. Words and word pairs around an entry that only
    harmless texts contain become exceptions. Rows without a label are left
    out; without both kinds of label the lexicon is empty.
    """
    sample = sample.where("label is not null and text is not null").select("text", F.col("label").cast("int").alias("label"))
    totals = {r["label"] > 0: r["n"] for r in sample.groupBy((F.col("label") > 0).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(totals) < 2:
        return Lexicon({}, frozenset(), 1.0, -4.0)
    ratio = F.log((F.col("toxic") + 0.5) / (totals[True] + 1)) - F.log((F.col("clean") + 0.5) / (totals[False] + 1))
    rows = (
        _term_table(sample, _entries)
        .withColumn("weight", ratio)
        .where((F.col("toxic") >= least_docs) & (F.col("weight") > 2))
        .orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "term")
        .limit(most_entries)
        .collect()
    )
    weights: dict[str, float] = {}
    docs = {r["term"]: r["toxic"] for r in rows}
    for r in sorted(rows, key=lambda r: (len(r["term"]), r["term"])):
        shorter = [r["term"][:n] for n in STEMS if r["term"][:n] in weights and n < len(r["term"])]
        if not any(weights[s] >= 0.7 * r["weight"] or docs[s] == r["toxic"] for s in shorter):
            weights[r["term"]] = float(r["weight"])
    plain = Lexicon(weights, frozenset(), 1.0, 0.0)

    def around(words):
        hit = [any(w[:n] in weights for n in STEMS) or w + " " in weights for w in words]
        out = {w for w, h in zip(words, hit) if h}
        out.update(f"{a} {b}" for a, b, h, k in zip(words, words[1:], hit, hit[1:]) if h or k)
        return out

    harmless = _term_table(sample, around).where((F.col("toxic") == 0) & (F.col("clean") >= least_docs))
    exceptions = frozenset(r["term"] for r in harmless.orderBy(F.desc("clean"), "term").limit(most_entries).collect())
    lexicon = Lexicon(weights, exceptions, 1.0, 0.0)

    def densities(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            d = [weigh(automaton, folded_words(t.as_py())) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(d, pa.float64()), batch.column("label")], ["density", "label"])

    seen = sample.mapInArrow(densities, "density double, label int").collect()
    x = np.array([r["density"] for r in seen])
    y = np.array([r["label"] > 0 for r in seen], dtype=float)
    slope, offset = 1.0, -1.0
    for _ in range(50):  # Newton steps; the small penalty keeps separable labels finite
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        g = np.array([((p - y) * x).sum() + 0.1 * slope, (p - y).sum() + 0.1 * offset])
        v = p * (1 - p)
        h = np.array([[(v * x * x).sum() + 0.1, (v * x).sum()], [(v * x).sum(), v.sum() + 0.1]])
        slope, offset = np.array([slope, offset]) - np.clip(np.linalg.solve(h, g), -2, 2)
    return Lexicon(weights, exceptions, float(slope), float(offset))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", most_rows: int = 20000) -> DataFrame:
    """At most ``most_rows`` labels, chosen by a hash of their id, with their texts."""
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("label_id"), "label_id", "label")
        .limit(most_rows)
    )
    # The broadcast side has at most most_rows ids and labels.
    return docs.select(F.col(id_col).alias("label_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "label_id").select("text", "label")


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` without their text, with ``score`` from 0 to 1; higher is more toxic.

    Null and wordless texts hold no entry and get the lowest score. An existing
    column ``score`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text_col, "score")]

    def run(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            d = np.array([weigh(automaton, folded_words(t.as_py())) for t in batch.column(text_col)], dtype=float)
            score = 1 / (1 + np.exp(-np.clip(lexicon.slope * d + lexicon.offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(score, pa.float64())], [*kept, "score"])

    return docs.select(*kept, text_col).mapInArrow(run, docs.select(*kept).schema.add("score", "double"))
