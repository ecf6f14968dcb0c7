"""Tests for byte-level BPE, with and without chunking, using tiktoken as the reference."""

from random import Random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import bpe, queries
from airtally.llm.pretokens import (
    Pretokens,
    find_chunk_boundaries,
    find_pretoken_ends,
    merge_chunk_boundaries,
)
from tests.llm import brute_force
from tests.llm.support import (
    make_documents_df,
    generate_text,
    table,
    with_extra_columns,
)
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"'stlreva1 \n\t!é語😀\U000323b0\xa0\x1c\x85\0",
    "'ll",
    "'re",
    "  ",
    "\r\n",
    "<|endoftext|>",
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=80).map(
    "".join
)
unicode_texts = st.text(st.characters(exclude_categories=["Cs"]))


@given(edge_case_texts, st.integers(1, 20), st.integers(0, 10))
@settings(max_examples=500, deadline=None)
def test_merged_chunk_boundaries_match_unchunked_boundaries(text, chunk_size, overlap):
    starts = range(0, len(text), chunk_size)
    chunk_boundaries = [
        start + find_chunk_boundaries(text[start : start + chunk_size + overlap])
        for start in starts
    ]
    assert (
        merge_chunk_boundaries(text, chunk_boundaries).tolist()
        == find_pretoken_ends(text).tolist()
    )


@given(st.lists(edge_case_texts | unicode_texts | st.text("ab", max_size=200)))
@settings(max_examples=200, deadline=None)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, texts):
    token_ids = Pretokens.of([text.encode() for text in texts]).encode(vocabulary)
    assert token_ids.to_pylist() == list(
        map(brute_force.tokenizer(vocabulary.name).encode_ordinary, texts)
    )
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize(("neighbour", "pattern"), [("a", r"\p{L}"), ("1", r"\p{N}")])
def test_unicode_letter_and_number_classes_match_tiktoken(neighbour, pattern):
    characters = [
        chr(code) for code in range(128, 0x110000) if not 0xD800 <= code < 0xE000
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "matcher", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    pretoken_ends = set(
        find_pretoken_ends(neighbour + f"\0{neighbour}".join(characters)).tolist()
    )
    same_class_chars = {
        character
        for i, character in enumerate(characters)
        if 3 * i + 1 not in pretoken_ends
    }
    assert not same_class_chars ^ set(
        matcher.decode(matcher.encode_ordinary("".join(characters)))
    )


def test_sample_documents_match_tiktoken_and_round_trip(spark, data_dir, sample_texts):
    tokenize = brute_force.tokenizer(queries.VOCABULARY).encode_ordinary
    token_ids_by_doc = {doc_id: tokenize(text) for doc_id, text in sample_texts.items()}
    assert collect_sorted_rows(queries.token_round_trip(spark, data_dir)) == sorted(
        (
            doc_id,
            len(ids),
            brute_force.sha256(",".join(map(str, ids))),
            brute_force.sha256(sample_texts[doc_id]),
        )
        for doc_id, ids in token_ids_by_doc.items()
    )


@pytest.mark.parametrize("chunking", [{}, {"chunk_chars": 50, "overlap_chars": 12}])
def test_handles_edge_case_rows_regardless_of_chunk_size(spark, vocabulary, chunking):
    long_text = "".join(Random(0).choices(EDGE_CASE_FRAGMENTS, k=90_000))
    texts = [
        None,
        "",
        "a",
        generate_text(30, 1),
        "ab" * 40_000,
        " " * 70_000 + "x",
        "語" * 30_000,
        long_text,
    ]
    rows = [
        (None, texts[3]),
        (None, long_text),
        *enumerate(texts),
        (7, long_text),
        (7, long_text + "!"),
    ]
    input_df = with_extra_columns(
        make_documents_df(spark, rows), "token_ids", "copies", "number"
    )
    encoded_df = bpe.encode(input_df, vocabulary, **chunking)
    actual = (
        bpe.decode(encoded_df, vocabulary)
        .select("doc_id", "decoded", "token_ids", "n_tokens")
        .collect()
    )
    tokenize = brute_force.tokenizer(vocabulary.name).encode_ordinary
    expected = [
        (doc_id, (text or "").encode(), ids := tokenize(text or ""), len(ids))
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, vocabulary):
    partial_utf8_id = brute_force.tokenizer(vocabulary.name).encode_single_token(
        b"\xc3"
    )
    rows = enumerate(
        [[partial_utf8_id], [], None, [10**6], [-1], [partial_utf8_id, None]]
    )
    decoded_df = bpe.decode(
        table(spark, rows, "n INT, token_ids ARRAY<INT>"), vocabulary
    )
    assert [value for _, value in collect_sorted_rows(decoded_df, "n", "decoded")] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_handles_empty_input(spark, vocabulary):
    assert (
        collect_sorted_rows(
            bpe.decode(bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary)
        )
        == []
    )
