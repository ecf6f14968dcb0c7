"""Tests for decision list learning and rule-based document quality filtering."""

import numpy as np
import pyarrow as pa

from airtally.functions.sql import aggregate
from airtally.llm import queries
from airtally.llm.decision_list import Condition, DecisionList, learn_decision_list
from airtally.llm.quality import drop_low_quality, evaluate_quality, learn_quality_rules
from airtally.sources.tables import Tables
from tests.llm import brute_force
from tests.llm.support import (
    make_documents_df,
    get_physical_plan,
    generate_text,
    table,
    with_extra_columns,
)
from tests.support import collect_sorted_rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CAPITAL_SHARE_RULES = DecisionList(((Condition("capital_share", True, 0.5),),))


def test_learns_conjunctions_from_noisy_labels_and_evaluates_them_in_spark(spark):
    rng = np.random.default_rng(0)

    def generate_dataset(n_rows: int) -> tuple[dict, np.ndarray]:
        features = {name: rng.random(n_rows) for name in "abcd"}
        return features, (features["a"] > 0.6) & (features["b"] <= 0.4) | (
            features["c"] > 0.9
        )

    train_features, train_labels = generate_dataset(6000)
    decision_list = learn_decision_list(
        train_features, train_labels ^ (rng.random(6000) < 0.03)
    )
    assert sum(map(len, decision_list.rules)) <= 10

    test_features, test_labels = generate_dataset(3000)
    prediction_sql = (
        f"{decision_list.first_match({name: name for name in 'abcd'})} IS NOT NULL"
    )
    test_df = spark.createDataFrame(pa.table(test_features | {"wanted": test_labels}))
    assert (
        test_df.selectExpr(f"avg(int(({prediction_sql}) = wanted))").first()[0] > 0.98
    )


def test_learns_no_rules_from_random_or_single_class_labels():
    rng = np.random.default_rng(1)
    features = {"a": rng.random(900), "constant": np.ones(900)}
    for labels in (rng.random(900) < 0.2, np.zeros(900, bool), np.ones(900, bool)):
        assert learn_decision_list(features, labels).rules == ()


def test_base_statistics_match_reference_on_sample_documents(
    spark, data_dir, sample_texts
):
    result_df = queries.quality_verdicts(spark, data_dir)
    expected = sorted(
        (doc_id, *brute_force.compute_base_statistics(text))
        for doc_id, text in sample_texts.items()
    )
    assert collect_sorted_rows(result_df, "doc_id", *BASE_COLUMNS) == expected
    assert result_df.filter(
        "base_failed AND kept"
    ).isEmpty() and "Exchange" not in get_physical_plan(result_df)


def test_learned_rules_predict_held_out_labels(spark, data_root):
    tables = Tables(spark, str(data_root / "sf0.1"))
    documents_df = tables.as_stored("documents")
    labels_df = tables.as_stored("labels")
    rules = learn_quality_rules(
        documents_df, labels_df.filter("doc_id % 2 = 0"), max_examples=1000
    )
    result_df = evaluate_quality(
        documents_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), rules
    )
    pass_rate_by_label = dict(
        aggregate(
            result_df.filter("NOT base_failed"), "quality", share="avg(int(kept))"
        ).collect()
    )
    assert pass_rate_by_label[1] > 0.995 and pass_rate_by_label[0] < 0.03


def test_handles_edge_case_rows(spark):
    valid_text = generate_text(50, 1)
    texts = [
        None,
        "",
        " \n ",
        generate_text(49, 1),
        valid_text,
        valid_text.upper(),
        "a b c\n\n \n \na b c\r\na b c\n😀\xa0<#>",
    ]
    texts += [
        "a b c " * 10 + generate_text(30, 2),
        "a b c " * 10 + generate_text(29, 2),
        generate_text(200_000, 3),
    ]
    rows = [(None, valid_text), *enumerate(texts), (9, texts[9])]
    input_df = with_extra_columns(
        make_documents_df(spark, rows), "kept", "n_words", "RULE"
    )
    result_df = evaluate_quality(input_df, CAPITAL_SHARE_RULES)
    assert collect_sorted_rows(result_df, "doc_id", *BASE_COLUMNS) == [
        (doc_id, *brute_force.compute_base_statistics(text)) for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        result_df.filter("rule IS NOT NULL"), "doc_id", "rule"
    ) == [(5, "capital_share > 0.5")]
    expected_df = input_df.filter("doc_id IS NULL OR doc_id IN (4, 7, 9)")
    assert collect_sorted_rows(
        drop_low_quality(input_df, CAPITAL_SHARE_RULES)
    ) == collect_sorted_rows(expected_df)


def test_handles_null_duplicate_and_missing_labels(spark):
    documents_df = make_documents_df(
        spark,
        [
            (i, generate_text(60, i).upper() if i < 10 else generate_text(60, i))
            for i in range(30)
        ]
        * 2,
    )
    labels = [(i, int(i >= 10)) for i in range(30)] + [
        (0, 1),
        (11, None),
        (None, 0),
        (99, 0),
    ]
    schema = "doc_id BIGINT, quality INT"
    labels = with_extra_columns(table(spark, labels, schema), "text")
    rules = learn_quality_rules(with_extra_columns(documents_df, "quality"), labels)
    assert collect_sorted_rows(
        drop_low_quality(documents_df, rules)
    ) == collect_sorted_rows(documents_df.filter("doc_id >= 10"))
    assert learn_quality_rules(documents_df, table(spark, [], schema)) == DecisionList()
    assert (
        collect_sorted_rows(
            evaluate_quality(make_documents_df(spark, []), DecisionList())
        )
        == []
    )
