"""Tests for language identification: held-out accuracy and the contribution of each signal."""

import re

import pytest

from airtally.llm import queries
from airtally.llm.language import identify_languages
from airtally.llm.language_model import train_text_model
from airtally.sources.tables import Tables
from tests.llm.support import table, with_extra_columns
from tests.support import collect_sorted_rows, settings

ENGLISH = (
    "the weather is fine and the children walk through the town with their friends"
)
GERMAN = "das wetter ist schön und die kinder gehen mit ihren freunden durch die stadt"
LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ENGLISH, "en"),
        (2, GERMAN, "DE"),
        (3, None, "en"),
        (None, "unlabelled", None),
    ]
    return train_text_model(
        with_extra_columns(table(spark, rows, LABELLED_SCHEMA), "language")
    )


def make_pages_df(spark, rows):
    return table(spark, rows, "page_id BIGINT, url STRING, html STRING, text STRING")


def test_text_only_accuracy_on_held_out_documents(spark, data_dir):
    labelled_df = Tables(spark, data_dir).as_stored("documents")
    held_out_df = labelled_df.filter("doc_id % 2 = 1").selectExpr(
        "lang AS page_id", "'' AS url", "'' AS html", "text"
    )
    result_df = identify_languages(
        held_out_df, train_text_model(labelled_df.filter("doc_id % 2 = 0"), 40)
    )
    assert result_df.selectExpr("avg(int(lang = page_id))").first()[0] > 0.98


def test_accuracy_on_sample_pages(spark, data_dir, sample_pages):
    expected = {
        page["page_id"]: re.search('lang="(..)"', page["html"])[1]
        for page in sample_pages
    }
    actual = dict(
        collect_sorted_rows(queries.page_languages(spark, data_dir), "page_id", "lang")
    )
    assert len(actual) == len(expected) and len(
        actual.items() & expected.items()
    ) >= 0.98 * len(expected)


@pytest.mark.parametrize("broadcast_limit", [-1, 10**7])
def test_strongest_available_signal_determines_language(spark, model, broadcast_limit):
    pages = [(0, "http://a.site.com/", "<html lang=en>", ENGLISH)] * 60
    pages += [(0, "http://de.site.com/", "<html lang=de>", GERMAN)] * 20
    pages += [(0, "http://www.other.com/", "", GERMAN)] * 20
    cases = [
        ("http://a.site.com/", "<html lang=en>", GERMAN, "de"),
        ("http://new.com/", '<HTML class="x" xml:lang="de-AT">', "", "de"),
        (
            "http://new.com/",
            '<meta content="de" http-equiv="Content-Language">',
            "42",
            "de",
        ),
        ("http://DE.site.com:8080/", "", "", "de"),
        ("http://new.other.com/", "", "", "de"),
        ("http://new.site.com/", "", "", "en"),
        ("http://new.de/", "", "", "de"),
        ("http://new.com/", "<html lang=xx>", "", "en"),
    ]
    pages += [(i, *case[:3]) for i, case in enumerate(cases, 1)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = collect_sorted_rows(
            identify_languages(make_pages_df(spark, pages), model), "page_id", "lang"
        )[-len(cases) :]
    assert actual == [(i, case[3]) for i, case in enumerate(cases, 1)]


def test_host_prior_matches_manual_calculation(spark, model):
    pages = [(0, "http://a.com/", "", GERMAN)] * 3
    pages += [(0, "http://b.com/", "", ENGLISH), (1, "http://a.com/", "", "")]
    global_prior = (3 + 1) / (4 + 2)
    other_domains_prior = (0 + 5 * global_prior) / (1 + 5)
    actual = (
        identify_languages(make_pages_df(spark, pages), model)
        .filter("page_id = 1")
        .first()
    )
    assert (actual.lang, actual.confidence) == (
        "de",
        pytest.approx((3 + 5 * other_domains_prior) / (3 + 5)),
    )


def test_lang_attribute_shared_by_all_pages_has_low_weight(spark, model):
    pages = [
        (0, "http://a.com/", "<html lang=en>", ENGLISH),
        (0, "http://b.com/", "<html lang=en>", GERMAN),
    ]
    result_df = identify_languages(
        make_pages_df(spark, pages * 200 + [(1, None, "<html lang=en>", "")]), model
    )
    assert 0.5 < result_df.filter("page_id = 1").first().confidence < 0.52


def test_handles_edge_case_rows(spark, model):
    pages = [
        (None, None, None, None),
        (1, "no address", "", ""),
        (2, "http://tie.org", "<html" * 50_000, ""),
    ]
    pages += [(3, None, None, GERMAN * 20_000)] * 2 + [
        (4, None, None, ENGLISH * 20_000)
    ] * 2
    result_df = identify_languages(
        with_extra_columns(make_pages_df(spark, pages), "lang", "host", "votes"), model
    )
    assert collect_sorted_rows(
        result_df, "page_id", "lang", "confidence", "text_lang"
    ) == [
        *[(None, "und", None, None), (1, "und", None, None), (2, "de", 0.5, None)],
        *[(3, "de", 1.0, "de")] * 2,
        *[(4, "en", 1.0, "en")] * 2,
    ]


def test_handles_empty_input_or_training_set(spark, model):
    assert (
        collect_sorted_rows(identify_languages(make_pages_df(spark, []), model)) == []
    )
    empty_model = train_text_model(table(spark, [], LABELLED_SCHEMA))
    result_df = identify_languages(
        make_pages_df(spark, [(1, "http://a.de/", "", GERMAN)]), empty_model
    )
    assert result_df.first().lang == "und"
