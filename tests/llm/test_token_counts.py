"""Tests that token rollups maintained incrementally from signed deltas match a full recomputation."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

from airtally.llm import queries
from airtally.llm.commits import Commits, Draft
from airtally.llm.token_counts import TokenRollup, count_tokens
from tests.llm import brute_force
from tests.llm.support import generate_text, table, with_extra_columns
from tests.support import assert_same_rows, collect_sorted_rows

COUNTS_SCHEMA = (
    "doc_id BIGINT, source STRING, lang STRING, tokenizer STRING, n_tokens BIGINT"
)


@pytest.fixture
def rollup(spark, tmp_path) -> TokenRollup:
    return TokenRollup(spark, str(tmp_path / "rollup"))


def compute_expected_totals(counts) -> list[tuple]:
    document_totals = Counter()
    token_totals = Counter()
    for _, *group_key, n_tokens in counts:
        document_totals[*group_key] += 1
        token_totals[*group_key] += n_tokens or 0
    return [
        (*group_key, n_documents, token_totals[group_key])
        for group_key, n_documents in document_totals.items()
    ]


def test_sample_totals_match_reference_and_rerun_is_idempotent(
    spark, data_dir, tmp_path
):
    counts = [
        (
            row["doc_id"],
            row["source"],
            row["lang"],
            name,
            len(tokenizer.encode_ordinary(row["text"])),
        )
        for name in queries.COUNTED_VOCABULARIES
        for tokenizer in [brute_force.tokenizer(name)]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]
    for _ in range(2):
        assert_same_rows(
            queries.token_totals(spark, data_dir, str(tmp_path)).collect(),
            compute_expected_totals(counts),
        )
    assert len(Commits.open(spark, str(tmp_path)).batches) == 1


def test_upserts_and_deletes_match_full_recomputation(spark, rollup):
    rng, expected_state = Random(0), {}
    for batch in range(4):
        deleted_ids = rng.sample(range(30), 6)
        keys = rng.sample(
            [(doc_id, version) for doc_id in range(25) for version in ("v1", "v2")], 20
        )
        counts = [
            (
                doc_id,
                *rng.choice([("web", "en"), ("web", None), (None, "de")]),
                version,
                rng.randrange(99),
            )
            for doc_id, version in keys
        ]
        expected_state = {
            key: row for key, row in expected_state.items() if key[0] not in deleted_ids
        } | dict(zip(keys, counts))
        deleted_df = table(spark, zip(deleted_ids * 2), "doc_id BIGINT")
        assert rollup.apply(
            f"batch {batch}", table(spark, counts, COUNTS_SCHEMA), deleted_df
        )
        assert_same_rows(
            rollup.totals().collect(), compute_expected_totals(expected_state.values())
        )


def test_sync_writes_only_deltas(spark, rollup):
    before = [
        (1, "web", "en", "v1", 5),
        (2, "web", "en", "v1", 7),
        (3, "books", "de", "v1", 9),
    ]
    after = [before[0], (2, "web", "en", "v1", 4), (4, "web", "fr", "v1", 1)]
    rollup.sync("monday", table(spark, before, COUNTS_SCHEMA))
    rollup.sync("tuesday", table(spark, after, COUNTS_SCHEMA))
    assert collect_sorted_rows(rollup.totals()) == [
        ("web", "en", "v1", 2, 9),
        ("web", "fr", "v1", 1, 1),
    ]
    schema = "doc_id BIGINT, n_documents BIGINT, n_tokens BIGINT"
    entries_df = Commits.open(spark, rollup.folder).read(
        "entries", schema, latest_only=True
    )
    assert collect_sorted_rows(entries_df) == [(2, 0, -3), (3, -1, -9), (4, 1, 1)]


def test_batch_is_applied_exactly_once_despite_crash_and_late_replay(
    spark, rollup, monkeypatch
):
    first_df, second_df = (
        table(spark, [(1, "web", "en", "v1", n_tokens)], COUNTS_SCHEMA)
        for n_tokens in (5, 8)
    )
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Draft, "commit", lambda *_: 1 / 0)
        rollup.apply("first", first_df)
    assert collect_sorted_rows(rollup.totals()) == []
    assert rollup.apply("first", first_df) and rollup.apply("second", second_df)
    assert not TokenRollup(spark, rollup.folder).apply("first", first_df)
    assert collect_sorted_rows(rollup.totals()) == [("web", "en", "v1", 1, 8)]


def test_rejects_conflicting_concurrent_commit(spark, tmp_path):
    commits = Commits.open(spark, str(tmp_path))
    commits.draft().commit("one")
    with pytest.raises(FileExistsError):
        commits.draft().commit("other")


def test_handles_edge_case_rows_and_empty_batches(spark, rollup, vocabulary):
    long_text = generate_text(100_000, 1)
    rows = [(1, None, None, None), (2, "", "web", "en"), (None, "a", "web", None)]
    rows += [(3, long_text, "web", "en")] * 2
    input_df = table(
        spark, rows, "doc_id BIGINT, text STRING, source STRING, lang STRING"
    )
    input_df = with_extra_columns(input_df, "n_tokens", "tokenizer", "counts")
    rollup.apply("load", count_tokens(input_df, [vocabulary]))
    rollup.apply("no rows", count_tokens(input_df.limit(0), [vocabulary]))
    n_long_text_tokens = len(
        brute_force.tokenizer(vocabulary.name).encode_ordinary(long_text)
    )
    columns = ("source", "lang", "n_documents", "n_tokens")
    expected = [
        (None, None, 1, 0),
        ("web", None, 1, 1),
        ("web", "en", 3, 2 * n_long_text_tokens),
    ]
    assert collect_sorted_rows(rollup.totals(), *columns) == expected
    rollup.apply("withdraw", deleted=input_df)
    assert collect_sorted_rows(rollup.totals(), *columns) == [("web", None, 1, 1)]
