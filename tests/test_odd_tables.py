"""Test every exact query against its reference SQL on edge cases, forcing large-scale query plans."""

import pytest

from airtally.operators.series import SLICE_ROWS_SETTING
from airtally.queries import cleaning, health, quality
from tests.expected import EXPECTED_SQL
from tests.support import assert_matches_sql, settings, write_tables

LARGE_SCALE_CONF = {SLICE_ROWS_SETTING: 5, "spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, odd_dir, query):
    with settings(spark, LARGE_SCALE_CONF):
        assert_matches_sql(query(spark, odd_dir), EXPECTED_SQL[query], odd_dir)


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (cleaning.cleaning_report, 35),
        (cleaning.export_to_database, 0),
        (cleaning.resolve_alias_chains, 0),
        (cleaning.upsert_published_readings, 0),
        (quality.profile_raw_readings, 11),
        (quality.approx_raw_profile, 9),
        (health.hotspot_regions, 0),
    ],
)
def test_query_handles_empty_tables(spark, tmp_path, query, n_rows):
    assert len(query(spark, write_tables(tmp_path)).collect()) == n_rows
