"""Byte-level BPE as a tree reduction: encode halves, then join neighbours.

Byte-pair merging never looks at more than two neighbouring tokens. So a row
of tokens is the encoding of its bytes exactly when every neighbouring pair in
one pre-token is: the first merge across a border would also happen if the two
tokens at that border stood alone. Joining two encodings therefore only needs
a window around the border, encoded again. As soon as the window begins and
ends with tokens that its neighbours already stood next to, every pair is
known to hold, and no token outside the window can change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from grantlake.llm.tokens import ByteTokenizer, load_ranks

#: Bytes encoded in one piece at the bottom of the tree, ids decoded in one piece.
LEAF = 8192
#: Tokens on either side of a border in the first window.
WINDOW = 16
#: Bytes of finished rows that are sent back to Spark at once.
BATCH_BYTES = 16 << 20


def _is_space(c: str) -> bool:
    return c.isspace() and c not in "\x1c\x1d\x1e\x1f"


def can_start_window(data: bytes, at: int) -> bool:
    """Whether a text cut here splits into the same pre-tokens on both sides.

    A blank belongs to the word after it, and an apostrophe may begin an
    ending such as ``'ll``; places next to those, and inside a character, are
    left out.
    """
    if data[at] & 0xC0 == 0x80:
        return False
    before = data[max(0, at - 15) : at].decode("utf-8", "ignore")[-3:]
    after = data[at : at + 12].decode("utf-8", "ignore")[:2]
    if _is_space(before[-1:]) and not _is_space(after[:1]):
        return False
    return "'" not in before + after[:1] or not any(c.isalpha() for c in after)


def join_encodings(tokenizer: ByteTokenizer, data: bytes, cut: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The encoding of a text from those of its parts before and after ``cut``.

    ``data`` holds both parts and nothing else. Windows double until the tokens
    outside are stable.
    """
    size = tokenizer.token_bytes
    reach = WINDOW
    while True:
        i, j = max(0, len(left) - reach), min(len(right), reach)
        start, end = cut - int(size[left[i:]].sum()), cut + int(size[right[:j]].sum())
        while i and not can_start_window(data, start):
            i -= 1
            start -= int(size[left[i]])
        while j < len(right) and not can_start_window(data, end):
            end += int(size[right[j]])
            j += 1
        window = tokenizer.encode(data[start:end].decode("utf-8"))
        if (i == 0 or window[0] == left[i]) and (j == len(right) or window[-1] == right[j - 1]):
            return np.concatenate([left[:i], window, right[j:]])
        reach *= 2


def encode_tree(tokenizer: ByteTokenizer, data: bytes, leaf: int = LEAF) -> np.ndarray:
    """Token ids of UTF-8 text, halves first."""
    if len(data) <= leaf:
        return tokenizer.encode(data.decode("utf-8"))
    cut = len(data) // 2
    while data[cut] & 0xC0 == 0x80:
        cut -= 1
    return join_encodings(
        tokenizer, data, cut, encode_tree(tokenizer, data[:cut], leaf), encode_tree(tokenizer, data[cut:], leaf)
    )


def decode_tree(tokenizer: ByteTokenizer, ids: np.ndarray, leaf: int = LEAF) -> bytes:
    """The bytes of token ids: those of the first half, then those of the second."""
    if len(ids) <= leaf:
        return tokenizer.vocabulary.decode_bytes(ids.tolist())
    half = len(ids) // 2
    return decode_tree(tokenizer, ids[:half], leaf) + decode_tree(tokenizer, ids[half:], leaf)


def _with_column(rows: DataFrame, source: str, target: str, convert) -> DataFrame:
    """``rows`` with binary column ``target`` made from ``source`` in Arrow batches."""
    kept = [c for c in rows.columns if c != target]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert_one = convert()
        for batch in batches:
            made, start, held = [], 0, 0
            for n, value in enumerate(batch.column(source), 1):
                made.append(convert_one(value))
                held += len(made[-1])
                if held >= BATCH_BYTES or n == batch.num_rows:
                    part = batch.select(kept).slice(start, len(made))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(made, pa.binary())], [*kept, target])
                    made, start, held = [], n, 0

    return rows.mapInArrow(run, T.StructType([*rows.select(*kept).schema.fields, T.StructField(target, T.BinaryType())]))


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of every whole text.

    ``ids_col`` holds them packed, four bytes to an id, least byte first. Null
    and empty texts have no ids. Strings that look like special tokens are
    ordinary text. An existing column of that name is replaced; all other
    columns and rows stay as they are, repeated ones too.
    """

    def convert():
        tokenizer = load_ranks(ranks_path)
        return lambda text: encode_tree(tokenizer, (text.as_py() or "").encode()).astype("<u4").tobytes()

    return _with_column(docs, text_col, ids_col, convert)


def decode_ids(encoded: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``encoded`` with the UTF-8 bytes that packed token ids stand for.

    Null ids stand for no bytes. An id that the vocabulary lacks raises an error.
    """

    def convert():
        tokenizer = load_ranks(ranks_path)
        return lambda ids: decode_tree(tokenizer, np.frombuffer(ids.as_py() or b"", dtype="<u4"))

    return _with_column(encoded, ids_col, bytes_col, convert)
