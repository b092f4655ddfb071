"""Check token counting, encoding and decoding against the ``tokenizers`` library."""

import hashlib
import os
import random
import struct
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from letterweave.llm import bpe, jobs
from letterweave.llm.token_counts import count_tokens, single_token_texts
from letterweave.llm.vocabulary import MemoCache, Vocabulary, pre_tokenizer, to_symbols
from tests.compare import assert_rows
from tests.llm.corpora import create_local_df, with_conflicting_columns


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.read_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.BacktrackingEncoder(vocabulary)


def make_toy_vocabulary(merges):
    tokens = [to_symbols(bytes([byte])) for byte in range(256)] + [
        "".join(m) for m in merges
    ]
    return Vocabulary(
        {token: n for n, token in enumerate(dict.fromkeys(tokens))}, merges, {}
    )


def test_jobs_match_reference_tokenizer(spark, corpus, library):
    counts, digests = [], []
    for row in jobs.table(spark, corpus, "documents").fillna("", "text").collect():
        ids = library.encode(row.text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        hashes = [hashlib.sha256(raw).hexdigest() for raw in (packed, decoded)]
        counts.append((row.doc_id, len(row.text.encode()), len(ids), len(ids) > 512))
        digests.append((row.doc_id, len(ids), *hashes))
    assert_rows(jobs.token_counts(spark, corpus), counts)
    assert_rows(jobs.bpe_round_trip(spark, corpus), digests)


def test_pre_tokenizer_matches_reference_across_unicode(library):
    split = pre_tokenizer([])
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE1000),
        sys.maxunicode,
    ]
    for start in range(0, len(code_points), 1_000):
        text = "".join(
            f"a{chr(code_point)}1" for code_point in code_points[start : start + 1_000]
        )
        expected = [piece for piece, _ in library.pre_tokenizer.pre_tokenize_str(text)]
        assert [to_symbols(piece.encode()) for piece in split(text)] == expected


@settings(max_examples=500)
@given(
    st.binary(min_size=1)
    | st.text("aeinst =-.0", min_size=1, max_size=200).map(str.encode)
)
def test_backtracking_matches_reference_on_arbitrary_bytes(library, encoder, raw):
    assert encoder(raw) == [
        token.id for token in library.model.tokenize(to_symbols(raw))
    ]


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_handles_unreachable_tokens(seed):
    rng, tokens, merges = random.Random(seed), list("ab"), []
    while len(merges) < 25:
        pair = tuple(
            rng.choices(tokens, [1 / len(token) ** 2 for token in tokens], k=2)
        )
        if "".join(pair) not in tokens:
            tokens, merges = [*tokens, "".join(pair)], [*merges, pair]
    toy_vocab = make_toy_vocabulary(merges)
    encoder = bpe.BacktrackingEncoder(toy_vocab)
    reference = BPE(toy_vocab.ids, toy_vocab.merges)
    for text in ("".join(rng.choices("ab", k=length)) for length in range(1, 150)):
        assert encoder(text.encode()) == [
            token.id for token in reference.tokenize(text)
        ]


def test_pair_cache_handles_slot_collisions(monkeypatch, vocabulary):
    monkeypatch.setattr(bpe, "PAIR_SLOTS", 7)
    tree = bpe.MergeTree(vocabulary)
    cache = bpe.PairCompatibilityCache(tree)
    pairs = [(left, right) for left in range(60, 300, 3) for right in range(60, 300, 5)]
    for pair in pairs:
        assert (
            cache.compatible(*pair) == cache.compatible(*pair) == tree.compatible(*pair)
        )
    assert {tree.compatible(*pair) for pair in pairs} == {False, True}


def test_single_token_texts_excludes_unreachable_vocabulary_entries():
    texts = single_token_texts(
        make_toy_vocabulary([("b", "c"), ("a", "b"), ("ab", "c")])
    )
    assert {"ab", "bc"} <= texts and "abc" not in texts


def test_decode_matches_reference_on_invalid_utf8_and_unknown_ids(
    spark, library, vocabulary
):
    sequences = [[], [127], [127, 64, 50_256], [60_000, 64], list(range(100, 260))]
    df = create_local_df(
        spark,
        [(s,) for s in [*sequences, None, [None, -1, 64]]],
        "token_ids array<int>",
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences] + [
        "",
        "a",
    ]
    assert [row.text for row in bpe.decode(df, vocabulary).collect()] == expected


def test_preserves_rows_and_unrelated_columns(spark, vocabulary):
    docs = with_conflicting_columns(create_local_df(spark, [(None, "Hello world")] * 2))
    encoded_df = bpe.encode(
        count_tokens(docs, vocabulary, output="size"), vocabulary, output="set"
    )
    assert_rows(
        encoded_df.select("doc_id", "size", "set", "key"),
        [(None, 2, [15496, 995], "key")] * 2,
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_memo_cache_is_bounded_and_retains_fixed_entries(monkeypatch):
    monkeypatch.setattr("letterweave.llm.vocabulary.MEMO_ENTRIES", 5)
    cache = MemoCache(len, fixed={"fixed": 0})
    assert [cache["x" * n] for n in range(100)] == list(range(100))
    assert len(cache) <= 6 and cache["fixed"] == 0
