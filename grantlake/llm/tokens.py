"""Token ids of a public byte-level BPE vocabulary, for use inside Spark tasks."""

from __future__ import annotations

import base64
import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level BPE cuts a text into pre-tokens before merging bytes.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


#: Longer runs of white space exhaust the stack of the pattern's lookahead.
_LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{65536,}")


class ByteTokenizer:
    """A byte-level BPE vocabulary, given as the rank of each token's bytes.

    Strings of ``special`` that stand in a text get their own ids.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int] | None = None):
        self.vocabulary = tiktoken.Encoding("byte-bpe", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=special or {})
        self._blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.token_bytes[list(ranks.values())] = [len(t) for t in ranks]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text as unsigned 32-bit numbers."""
        out, at = [], 0
        if len(text) >= 65536:
            for run in _LONG_BLANKS.finditer(text):
                # The last blank before other characters belongs to what follows.
                end = run.end() - (run.end() < len(text))
                out += [self._part(text[at : run.start()]), self._blanks.encode_to_numpy(text[run.start() : end])]
                at = end
        out.append(self._part(text[at:]))
        return np.concatenate(out) if len(out) > 1 else out[0]

    def _part(self, text: str) -> np.ndarray:
        return self.vocabulary.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=2)
def load_encoding(path: str) -> ByteTokenizer:
    """The tokenizer of a ``tokenizers`` JSON file of the byte-level BPE kind.

    Ids must follow the order of the merges, as they do in such vocabularies.
    Special tokens written out in a text get their special ids, which is what
    the file's own library does by default.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    letters = _byte_letters()
    ranks = {
        bytes(letters[c] for c in token): i
        for token, i in spec["model"]["vocab"].items()
        if token not in special
    }
    return ByteTokenizer(ranks, special)


@lru_cache(maxsize=2)
def load_ranks(path: str) -> ByteTokenizer:
    """The tokenizer of a rank file: a line per token with its bytes in base 64 and its id."""
    with open(path, "rb") as f:
        return ByteTokenizer({base64.b64decode(token): int(i) for token, i in map(bytes.split, f)})


def encode(encoding: ByteTokenizer, text: str) -> np.ndarray:
    """The ids of a whole text as a NumPy array of unsigned 32-bit numbers."""
    return encoding.encode(text)
