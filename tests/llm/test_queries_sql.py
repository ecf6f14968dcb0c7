"""Tests that the corpus queries match their reference SQL, run in DuckDB."""

import duckdb
import pytest

from airtally.llm import queries, queries_sql
from tests.llm.support import make_documents_df, generate_text, table, generate_words
from tests.support import collect_sorted_rows

EXPECTED_SQL = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP_SQL,
}


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    words = generate_words(80, 1)
    texts = [
        None,
        "",
        " \n",
        "Two Words",
        "two\twords",
        "É",
        "é",
        f"a {generate_text(12, 2).upper()}, two-words",
    ]
    texts += [" ".join(words[start : start + 40]) for start in range(0, 40, 3)]
    items = [
        (9, "two words"),
        (10, generate_text(30, 2)),
        (10, "é"),
        (11, None),
        (12, " ".join(words[35:50])),
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, items, "item_id BIGINT, text STRING").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize("query", EXPECTED_SQL)
@pytest.mark.parametrize(
    ("corpus", "files"), [("data_dir", ""), ("odd_corpus", "/*.parquet")]
)
def test_query_matches_reference_sql(spark, request, query, corpus, files):
    corpus_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{corpus_dir}/{table_name}.parquet{files}").create_view(
                table_name
            )
        expected = conn.sql(EXPECTED_SQL[query])
        result_df = query(spark, corpus_dir)
        assert result_df.columns == expected.columns
        assert collect_sorted_rows(result_df) == sorted(expected.fetchall())
