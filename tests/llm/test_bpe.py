"""Test the tokenization automaton against naive BPE, and the codec against the ``tokenizers`` library."""

import hashlib
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from querywake.llm import bpe, queries, vocabularies
from querywake.llm.arrays import RaggedArray
from querywake.llm.automaton import TokenAutomaton
from querywake.llm.vocabularies import unpack_token_ids, tokenizer_path
from tests.compare import assert_same_rows, get_physical_plan, create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, sample_rows

TOKENIZER_PATH = tokenizer_path(queries.BYTE_BPE_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    ".",
    ",",
    "'s",
    "'",
    "the",
    "É",
    "7",
    "\u00a0",
    "<|endoftext|>",
    "<",
    "\t",
]


def encode_with_reference(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def encode_locally(texts):
    return [
        ids.tolist()
        for ids in bpe.load_codec(TOKENIZER_PATH).encode(
            RaggedArray.from_binary(pa.array(texts, pa.string()))
        )
    ]


def apply_merges_naively(word, merges):
    tokens = list(word)
    for left, right in merges:
        pos = 0
        while pos < len(tokens) - 1:
            if tokens[pos : pos + 2] == [left, right]:
                tokens[pos : pos + 2] = [left + right]
            pos += 1
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_automaton_accepts_only_canonical_bpe_tokenization(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) <= 5:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    automaton = TokenAutomaton(vocabulary, merges)
    for word in map("".join, product("ab", repeat=7)):
        expected = apply_merges_naively(word, merges)
        assert [tokens[token_id] for token_id in automaton.encode(word)] == expected
        for split_mask in product((False, True), repeat=6):
            boundaries = [0, *(pos + 1 for pos in range(6) if split_mask[pos]), 7]
            parts = [word[start:stop] for start, stop in pairwise(boundaries)]
            if set(parts) <= set(tokens):
                assert automaton.accepts([vocabulary[part] for part in parts]) == (
                    parts == expected
                )


def test_rejects_out_of_order_merges_and_unsupported_tokenizers():
    with pytest.raises(ValueError, match="Merge 0"):
        TokenAutomaton({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteCodec(tokenizer_path(queries.WORD_BPE_FILE))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
            "".join
        ),
        max_size=4,
    )
)
def test_arbitrary_texts_match_reference_token_ids(texts):
    assert encode_locally(texts) == [encode_with_reference(text) for text in texts]


def test_concatenated_tokens_match_reference_under_cache_eviction(monkeypatch):
    monkeypatch.setattr(vocabularies, "_MEMORY_BYTES", 20_000)
    rng = random.Random(0)
    for _ in range(4):
        texts = [
            REFERENCE_TOKENIZER.decode(rng.choices(range(50_000), k=4)).replace(
                " ", "", 2
            )
            for _ in range(3000)
        ]
        assert encode_locally(texts) == [encode_with_reference(text) for text in texts]


def test_edge_case_rows_round_trip_without_shuffle(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(0, 200_000), "ab" * 50_000, "=" * 9999]
        ),
        (None, "x"),
        (5, "a"),
        (5, "b"),
    ]
    encoded_df = bpe.encode(documents(spark, rows), TOKENIZER_PATH)
    assert_same_rows(
        encoded_df,
        [
            (doc_id, np.array(encode_with_reference(text), "<u4").tobytes())
            for doc_id, text in rows
        ],
    )
    assert_same_rows(
        bpe.decode(encoded_df, TOKENIZER_PATH),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert bpe.round_trip(documents(spark, []), TOKENIZER_PATH).isEmpty()


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(spark):
    sequences = [[], [50256, 127, 64], [172, 253, 4_000_000_000, 262], [158, 224, 158]]
    packed_rows = [
        (doc_id, np.array(ids, "<u4").tobytes()) for doc_id, ids in enumerate(sequences)
    ]
    encoded_df = create_df(spark, "doc_id long, ids binary", [*packed_rows, (9, None)])
    expected = [
        (doc_id, REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(sequences)
    ]
    assert_same_rows(bpe.decode(encoded_df, TOKENIZER_PATH), [*expected, (9, "")])
    assert_same_rows(
        encoded_df.select("doc_id", unpack_token_ids("ids")),
        [*enumerate(sequences), (9, None)],
    )


def test_query_digests_match_reference(spark, sample_folder):
    expected = []
    for doc_id, text in sample_rows(sample_folder, "documents", "doc_id", "text"):
        ids = np.array(encode_with_reference(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, sample_folder), expected)
