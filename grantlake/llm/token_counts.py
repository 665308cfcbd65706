"""Token counts that follow edits without encoding whole texts again."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from grantlake.llm.tokens import encode, load_encoding

#: Least characters of a leaf; it ends at the next safe cut.
LEAF_CHARS = 400
#: No token of a byte-level BPE vocabulary spans such a place: a single blank
#: between two other characters always begins a pre-token.
_CUT = re.compile(r"(?<=\S) (?=\S)")

LEAVES = pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())]))
LEAVES_DDL = "array<struct<chars:int,tokens:int>>"


def cut_leaves(text: str) -> list[str]:
    """Cut a text into runs of whole pre-tokens of at least LEAF_CHARS characters."""
    out, start = [], 0
    while len(text) - start > LEAF_CHARS:
        cut = _CUT.search(text, start + LEAF_CHARS)
        if not cut:
            break
        out.append(text[start : cut.start()])
        start = cut.start()
    return [*out, text[start:]]


class TokenTree:
    """A segment tree over a text's leaves with sums of characters and tokens."""

    def __init__(self, leaves: list[tuple[int, int]]):
        self.rebuild(leaves)

    def rebuild(self, leaves: list[tuple[int, int]]) -> None:
        self.n = len(leaves)
        self.size = 1 << max(0, (self.n - 1).bit_length())
        empty = [0] * self.size
        self.chars = [*empty, *(c for c, _ in leaves), *[0] * (self.size - self.n)]
        self.tokens = [*empty, *(t for _, t in leaves), *[0] * (self.size - self.n)]
        for i in range(self.size - 1, 0, -1):
            self._sum(i)

    def _sum(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def leaves(self) -> list[tuple[int, int]]:
        span = slice(self.size, self.size + self.n)
        return list(zip(self.chars[span], self.tokens[span]))

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` (or the last one) and its start."""
        i, start = 1, 0
        while i < self.size:
            i *= 2
            if at >= start + self.chars[i] and self.chars[i + 1]:
                start += self.chars[i]
                i += 1
        return i - self.size, start

    def replace(self, first: int, last: int, leaves: list[tuple[int, int]]) -> None:
        """Put new leaves in place of ``first..last`` and update the sums above."""
        if len(leaves) != last - first + 1:
            old = self.leaves()
            self.rebuild(old[:first] + leaves + old[last + 1 :])
            return
        for i, (chars, tokens) in enumerate(leaves, first + self.size):
            self.chars[i], self.tokens[i] = chars, tokens
            while i > 1:
                i //= 2
                self._sum(i)


def edit_text(text: str, tree: TokenTree, start: int, end: int, new: str, count) -> tuple[str, int]:
    """Replace ``text[start:end]`` by ``new`` and bring the tree up to date.

    Encodes the touched leaves and one on either side, whose outer ends are
    safe cuts that the edit cannot reach. Returns the new text and how many
    characters were encoded. Positions beyond the text count as its end.
    """
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    first, _ = tree.find(start)
    last, _ = tree.find(end)
    first, last = max(0, first - 1), min(tree.n - 1, last + 1)
    sizes = tree.chars[tree.size : tree.size + tree.n]
    left = tree.find(start)[1] - (sizes[first] if first < tree.find(start)[0] else 0)
    right = left + sum(sizes[first : last + 1])
    region = text[left:start] + new + text[end:right]
    leaves = cut_leaves(region)
    tree.replace(first, last, [(len(x), count(x)) for x in leaves])
    return text[:left] + region + text[right:], len(region)


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``leaves``, the counts that later edits build on, and ``n_tokens``.

    A null text has no tokens and stays null. Existing columns of those names
    are replaced.
    """
    kept = [c for c in docs.columns if c not in ("leaves", "n_tokens")]

    def run(batches):
        encoding = load_encoding(tokenizer_path)
        for batch in batches:
            trees = [
                [{"chars": len(x), "tokens": len(encode(encoding, x))} for x in cut_leaves(t.as_py() or "")]
                for t in batch.column(text_col)
            ]
            totals = pa.array([sum(x["tokens"] for x in t) for t in trees], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(trees, LEAVES), totals], [*kept, "leaves", "n_tokens"]
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)
    return docs.select(*kept).mapInArrow(run, f"{schema}, leaves {LEAVES_DDL}, n_tokens long")


def recount_edited(counted: DataFrame, tokenizer_path: str, text_col: str = "text", edits_col: str = "edits") -> DataFrame:
    """Apply edits to counted documents and update their counts.

    ``counted`` comes from :func:`count_tokens` and has a column of edits,
    ``array<struct<start,end,text>>`` in code points, each of which applies to
    the text that the one before it left. Only the leaves around an edit are
    encoded again. Returns the same columns, with the edited text and its new
    ``leaves`` and ``n_tokens``, and ``encoded_chars``. Null edits change
    nothing, a null position is 0, and a null text is edited as an empty one.
    """
    kept = [c for c in counted.columns if c not in (text_col, "leaves", "n_tokens", edits_col, "encoded_chars")]

    def run(batches):
        encoding = load_encoding(tokenizer_path)
        count = lambda x: len(encode(encoding, x))
        for batch in batches:
            texts, trees, totals, encoded = [], [], [], []
            for text, leaves, edits in zip(*(batch.column(c).to_pylist() for c in (text_col, "leaves", edits_col))):
                tree = TokenTree([(x["chars"], x["tokens"]) for x in leaves])
                done = 0
                for e in edits or ():
                    if e is not None:
                        text, n = edit_text(text or "", tree, e["start"] or 0, e["end"] or 0, e["text"] or "", count)
                        done += n
                texts.append(text)
                trees.append([{"chars": c, "tokens": t} for c, t in tree.leaves()])
                totals.append(tree.tokens[1])
                encoded.append(done)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(texts, pa.string()), pa.array(trees, LEAVES), pa.array(totals, pa.int64()), pa.array(encoded, pa.int64())],
                [*kept, text_col, "leaves", "n_tokens", "encoded_chars"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in counted.select(*kept).schema)
    return counted.mapInArrow(run, f"{schema}{', ' if schema else ''}`{text_col}` string, leaves {LEAVES_DDL}, n_tokens long, encoded_chars long")
