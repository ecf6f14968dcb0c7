"""Tests for circulant MinHash, connected components, and near-duplicate detection against an all-pairs reference."""

from random import Random

import numpy as np
import pytest

from airtally.llm import queries
from airtally.llm.link_groups import find_document_components
from airtally.llm.minhash import CirculantMinHash, SimilarityConfig
from airtally.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm import brute_force
from tests.llm.support import (
    make_documents_df,
    generate_text,
    table,
    with_extra_columns,
    generate_words,
)
from tests.support import collect_sorted_rows, settings

TRIGRAM_SIMILARITY = SimilarityConfig(3, 85)


def apply_random_edits(words: list[str], n_edits: int, rng: Random) -> list[str]:
    edited_words = words.copy()
    for index in rng.sample(range(len(edited_words)), n_edits):
        edited_words[index] = f"edit{rng.randrange(3)}"
    return edited_words


def test_signature_values_are_minima_under_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(TRIGRAM_SIMILARITY, universe_bits=12)
    hashes = TRIGRAM_SIMILARITY.hashes(generate_text(2500, 1).encode())
    elements = minhash.scatter[(hashes % 4096).astype(int)]
    expected = [
        np.roll(minhash.shifted, shift)[elements].min()
        for shift in range(1, minhash.length + 1)
    ]
    assert minhash.signatures([hashes])[0].tolist() == expected


def test_signature_and_band_collision_rates_follow_jaccard_similarity():
    minhash = CirculantMinHash(SimilarityConfig(1, 85))
    signature_matches, band_matches = [], []
    for seed in range(300):
        words = [f"{seed}-{i}" for i in range(200)]
        pair = [" ".join(words[:185]).encode(), " ".join(words[15:]).encode()]
        signature_matches.append(
            np.equal(*minhash.signatures(list(map(minhash.similarity.hashes, pair))))
        )
        band_matches.append(
            np.equal(*(buckets for _, _, buckets in minhash.sketch(pair)))
        )
    assert np.mean(signature_matches) == pytest.approx(0.85, abs=0.01)
    assert np.mean(band_matches) == pytest.approx(0.85**5, abs=0.02)
    assert np.any(band_matches, axis=1).all()


@pytest.mark.parametrize("links_per_block", [7, 1000])
def test_component_id_is_min_doc_id_regardless_of_block_size(spark, links_per_block):
    edges = (
        [(i + 1, i) for i in range(-5, 20)]
        + [(100, i) for i in range(50, 70)]
        + [(200, 201)] * 2
    )
    Random(0).shuffle(edges)
    expected = [(i, -5) for i in range(-5, 21)] + [
        (i, 50) for i in [*range(50, 70), 100]
    ]
    components_df = find_document_components(
        table(spark, edges, "a BIGINT, b BIGINT"), links_per_block
    )
    assert collect_sorted_rows(components_df) == expected + [(200, 200), (201, 200)]


def test_sample_documents_match_brute_force(spark, data_dir, sample_texts):
    expected = brute_force.find_near_duplicates(sample_texts, 3, 85)
    assert collect_sorted_rows(queries.near_duplicates(spark, data_dir)) == expected


@pytest.mark.parametrize("similarity", [TRIGRAM_SIMILARITY, SimilarityConfig()])
def test_large_clusters_near_similarity_threshold_match_brute_force(spark, similarity):
    rng = Random(1)
    base_words = generate_words(120, 1)
    shared_prefix = generate_words(60, 2)
    sliding_window_words = generate_words(400, 3)
    word_lists = [
        apply_random_edits(base_words, rng.randint(0, 8), rng) for _ in range(300)
    ]
    word_lists += [apply_random_edits(words, 1, rng) for words in word_lists[:100]]
    word_lists += [
        shared_prefix + generate_words(rng.randint(2, 14), 10 + i) for i in range(100)
    ]
    word_lists += [
        sliding_window_words[start : start + 100] for start in range(0, 300, 6)
    ]
    rng.shuffle(word_lists)
    texts_by_id = dict(enumerate(map(" ".join, word_lists)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = collect_sorted_rows(
            group_near_duplicates(
                make_documents_df(spark, texts_by_id.items()), similarity
            )
        )
    assert actual == brute_force.find_near_duplicates(
        texts_by_id, similarity.shingle_words, similarity.percent
    )


def test_handles_edge_case_rows(spark):
    words = generate_words(22, 4)
    long_text = generate_text(150_000, 5)
    rows = [
        *[(1, None), (2, None), (3, ""), (4, " \n\t")],
        *[(5, "Two Words"), (6, "two\nwords"), (7, "É"), (8, "é")],
        *[(9, " ".join(words)), (10, " ".join(words[:19])), (11, " ".join(words[4:]))],
        *[(12, long_text), (13, long_text + " and more")],
        *[
            (14, "twice"),
            (14, "twice"),
            (15, "two words"),
            (15, "another text"),
            (None, "two words"),
        ],
    ]
    input_df = with_extra_columns(
        make_documents_df(spark, rows), "kept", "component_id", "buckets", "n_shingles"
    )
    assert collect_sorted_rows(group_near_duplicates(input_df, TRIGRAM_SIMILARITY)) == [
        (None, 1, None, True),
        *[(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 0, 4, True)],
        *[(5, 1, 5, True), (6, 1, 5, False), (7, 1, 7, True), (8, 1, 8, True)],
        *[(9, 20, 9, True), (10, 17, 9, False), (11, 16, 11, True)],
        *[(12, 149_998, 12, True), (13, 150_000, 12, False)],
        *[(14, 1, 14, True), (14, 1, 14, True), (15, 1, 5, False), (15, 1, 5, False)],
    ]


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(200, 6)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (7, text),
        (8, None),
        (None, text),
    ]
    input_df = with_extra_columns(
        make_documents_df(spark, rows), "kept", "copy", "content"
    )
    expected = [(None, text), (2, text + " more"), (8, None)]
    assert collect_sorted_rows(drop_near_duplicates(input_df)) == [
        (*row, "extra", "extra", "extra") for row in expected
    ]


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(group_near_duplicates(make_documents_df(spark, []))) == []
    )
