"""Tree-shaped encoding, whitening and the conversation trie against plain versions."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlake.llm import bpe_tree, prefix_trie, whitening
from grantlake.llm.tokens import load_encoding, load_ranks

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
#: Made up for the tests: pieces at whose borders texts split in different ways.
PIECES = ["'s", "'ll", "'", "re", " ", "  ", "\n", "\t", "a", "the", "漢字", "。", "é", "123", "((", "　", "\x1c", "🙂", "aaaa", "==="]


@pytest.fixture(scope="module")
def tokenizer():
    return load_ranks(RANKS)


def test_encoding_by_halves_equals_encoding_whole_texts(tokenizer):
    rng = random.Random(4)
    for _ in range(2000):
        text = "".join(rng.choices(rng.sample(PIECES, rng.randint(1, 8)), k=rng.randint(0, 100)))
        ids = bpe_tree.encode_tree(tokenizer, text.encode(), leaf=rng.choice([8, 16, 50]))
        assert ids.tolist() == tokenizer.vocabulary.encode_ordinary(text)
        assert bpe_tree.decode_tree(tokenizer, ids, leaf=5) == text.encode()


@pytest.mark.parametrize("text", ["a" * 100_003, "'" * 50_001 + "s", "漢" * 50_000, "word " * 30_000])
def test_runs_without_a_border_converge(tokenizer, text):
    assert bpe_tree.encode_tree(tokenizer, text.encode()).tolist() == tokenizer.vocabulary.encode_ordinary(text)


def test_very_long_white_space_encodes_as_the_tokenizers_library_does():
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), load_encoding(path)
    for text in (" " * 2_000_000, "x" + "\n" * 1_000_001 + "y", "a" + " \n\t" * 400_000 + "<|endoftext|> b"):
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_encoded_rows_keep_their_columns_and_round_trip(spark, tokenizer):
    rows = [(1, "it's one", "x"), (1, "it's one", "x"), (2, None, None), (None, "", "y"), (3, "long text " * 9000, "z"), (4, "<|endoftext|>", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string").withColumn("ids", F.lit(0))
    encoded = bpe_tree.encode_texts(docs, RANKS)
    got = bpe_tree.decode_ids(encoded, RANKS).collect()
    assert len(got) == len(rows)
    for r in got:
        assert bytes(r.decoded) == (r.text or "").encode()
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == tokenizer.vocabulary.encode_ordinary(r.text or "")
    assert bpe_tree.encode_texts(docs.limit(0), RANKS).count() == 0


def _vectors(n, width, seed=0):
    rng = np.random.default_rng(seed)
    return 1e6 + rng.normal(size=(n, width)) @ rng.normal(size=(width, width))


@pytest.mark.parametrize("width,components", [(40, 6), (10, 32)])
def test_whitening_matches_a_direct_eigensolver(spark, width, components):
    x = _vectors(700, width)
    odd = [(-1, None), (-2, [None] * width), (-3, [float("nan")] * width), (-4, [float("inf")] + [0.0] * (width - 1)), (-5, []), (-6, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd + [(0, x[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("whitened", F.lit("taken")).withColumn("vector", F.lit(1))
    model = whitening.fit_whitening(table, components=components)
    assert model.count == 701 and model.identity_error < 1e-9
    centred = np.concatenate([x, x[:1]])
    centred = centred - centred.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 701)
    k = min(width, components)
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    assert np.allclose(model.values, values, rtol=1e-9) and np.isclose(model.trace, (centred**2).sum() / 701)
    got = whitening.whiten_vectors(table, model).collect()
    assert len(got) == 701
    want = centred @ axes / np.sqrt(values)
    made = np.array([r.whitened for r in got])
    want = want[[r.vec_id for r in got]]
    signs = np.sign((made * want).sum(axis=0))
    assert np.allclose(made * signs, want, atol=1e-6)


def test_whitening_without_variance_or_vectors(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(same)
    assert len(model.values) == 0
    assert [r.whitened for r in whitening.whiten_vectors(same, model).collect()] == [[], [], []]
    assert whitening.fit_whitening(same.where("vec_id < 0")) is None


def plain_trie(conversations: dict[int, tuple]) -> dict:
    """Nodes by (least member, depth), computed from lists of all openings."""
    members, children = collections.defaultdict(list), collections.defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    for key in members:
        if key:
            children[key[:-1]].append(key)
    out = {}

    for key in sorted(members, key=len, reverse=True):
        below = [out[min(members[c]), len(c)] for c in children[key]]
        saved = (len(members[key]) - 1) * len(key[-1][1].split()) if key else 0
        ends = ",".join(map(str, sorted(c for c in members[key] if len(conversations[c]) == len(key))))
        out[min(members[key]), len(key)] = (
            min(members[key[:-1]]) if key else None,
            len(members[key]),
            len(below),
            sum(b[3] for b in below) or 1,
            saved + sum(b[4] for b in below),
            hashlib.sha256(ends.encode()).hexdigest(),
            1 + sum(b[6] for b in below),
        )
    return out


def trie_rows(frame) -> dict:
    rows = frame.collect()
    out = {
        (r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256, r.n_nodes)
        for r in rows
    }
    assert len(out) == len(rows)
    return out


def test_conversation_trie_matches_a_plain_one(spark, monkeypatch):
    # Few nodes to a task and turns to a block, so that runs must be joined up.
    monkeypatch.setattr(prefix_trie, "TASK_NODES", 40)
    monkeypatch.setattr(prefix_trie, "BLOCK", 8)
    rng = random.Random(2)
    made = {c: tuple(("user", rng.choice(["a b", "c", ""])) for _ in range(rng.randint(1, 4))) for c in range(-3, 120)}
    made[500] = tuple(("user", f"turn {i}") for i in range(150))
    made |= {c: made[500] for c in range(501, 530)}
    rows = [(c, i, role, text) for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    rows += [(600, None, None, None), (600, 1, "", "x"), (None, 1, "user", "lost")]
    made |= {600: (("", ""), ("", "x"))}
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("a", F.lit("clash"))
    assert trie_rows(prefix_trie.conversation_trie(table)) == plain_trie(made)


def test_trie_of_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.conversation_trie(empty).count() == 0
    turns = prefix_trie.number_turns(empty)
    alone = trie_rows(prefix_trie.prefix_trie(turns, spark.createDataFrame([(4,), (9,)], "conv_id long")))
    assert alone == plain_trie({4: (), 9: ()})
