"""Tests for Wu-Manber search and benchmark decontamination against brute-force references."""

from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from airtally.llm import queries
from airtally.llm.decontamination import drop_contaminated, find_benchmark_passages
from airtally.llm.wu_manber import WuManber
from tests.llm import brute_force
from tests.llm.support import (
    make_documents_df,
    get_physical_plan,
    generate_text,
    table,
    with_extra_columns,
)
from tests.support import collect_sorted_rows

OVERLAP_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids")


def make_benchmark_df(spark, items):
    return table(spark, items, "item_id BIGINT, text STRING")


@pytest.mark.parametrize("length, alphabet", [(1, 40), (2, 9), (3, 5), (6, 3), (10, 2)])
def test_wu_manber_finds_each_occurrence_once(length, alphabet):
    rng = np.random.default_rng(length)
    patterns = np.unique(rng.integers(alphabet, size=(12, length)), axis=0)
    words = rng.integers(alphabet, size=3000)
    matches = [pair for batch in WuManber(patterns).find(words) for pair in zip(*batch)]
    windows = np.lib.stride_tricks.sliding_window_view(words, length)
    assert (
        sorted(matches)
        == list(zip(*np.nonzero((windows[:, None] == patterns).all(axis=2))))
        != []
    )


def test_shift_table_skips_most_positions():
    rng = np.random.default_rng(0)
    searcher = WuManber(rng.integers(1, 5000, size=(500, 10)))
    assert searcher.shifts.mean() > 6
    assert len(searcher.stops(rng.integers(1, 5000, size=100_000))) < 2000


def test_sample_documents_match_brute_force_without_shuffle(
    spark, data_dir, sample_texts
):
    items = list(
        zip(*pq.read_table(f"{data_dir}/benchmark.parquet").to_pydict().values())
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force.compute_benchmark_overlap(
            sample_texts, items
        )
    ]
    result_df = queries.benchmark_overlap(spark, data_dir)
    assert collect_sorted_rows(result_df) == expected and any(
        row[-1] for row in expected
    )
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("block_bytes", [400, 10**6])
def test_finds_short_and_overlapping_items_regardless_of_block_size(spark, block_bytes):
    rng = Random(2)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice(("a", "A", "é", "É", "7")) + rng.choice(" ,\n_")
            for _ in range(n_words)
        )

    items = [(i, make_text(rng.randint(4, 14))) for i in range(30)]
    items += [(2, make_text(5)), (None, "7 7 7"), (40, None), (41, "?!"), (42, "word")]
    items += [items[0], (43, items[0][1])]
    texts = {
        i: make_text(rng.randint(0, 90)) + rng.choice(items[:30])[1] + make_text(3)
        for i in range(150)
    }
    result_df = find_benchmark_passages(
        make_documents_df(spark, texts.items()),
        make_benchmark_df(spark, items),
        10,
        block_bytes,
    )
    assert collect_sorted_rows(
        result_df, *OVERLAP_COLUMNS
    ) == brute_force.compute_benchmark_overlap(texts, items)


def test_handles_edge_case_rows(spark):
    item_text = generate_text(12, 1)
    item_parts = item_text.split(" ", 6)
    rows = [
        (1, None),
        (2, ""),
        (3, " ".join(item_parts[:6])),
        (4, item_parts[6]),
        (5, item_text),
        (5, item_text),
    ]
    rows += [(None, item_text.upper()), (6, f"{generate_text(200_000, 2)} {item_text}")]
    input_df = with_extra_columns(
        make_documents_df(spark, rows), "n_hit", "passages", "contaminated", "_item_ids"
    )
    benchmark_df = make_benchmark_df(spark, [(10, item_text), (9, item_text)])
    assert collect_sorted_rows(
        find_benchmark_passages(input_df, benchmark_df), *OVERLAP_COLUMNS, "passages"
    ) == [
        (None, 12, 12, ["10", "9"], [(0, 12)]),
        *[(1, 0, 0, [], []), (2, 0, 0, [], []), (3, 6, 0, [], []), (4, 6, 0, [], [])],
        *[(5, 12, 12, ["10", "9"], [(0, 12)])] * 2,
        (6, 200_012, 12, ["10", "9"], [(200_000, 200_012)]),
    ]
    assert collect_sorted_rows(
        drop_contaminated(input_df, benchmark_df)
    ) == collect_sorted_rows(input_df.filter("doc_id < 5"))


def test_handles_empty_benchmark_or_corpus(spark):
    result_df = find_benchmark_passages(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(result_df, *OVERLAP_COLUMNS, "contaminated") == [
        (1, 2, 0, [], False)
    ]
    assert (
        collect_sorted_rows(
            find_benchmark_passages(
                make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
            )
        )
        == []
    )
