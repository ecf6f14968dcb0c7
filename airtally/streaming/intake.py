"""Streaming ingestion: extract readings from feed responses and stage CSV uploads."""

from pyspark.sql import DataFrame

from airtally.operators.responses import (
    PULL_KEY,
    deduplicate_responses,
    ingest,
    filter_known_feeds,
    latest_responses,
    parse_responses,
)
from airtally.operators.uploads import (
    build_load_ledger,
    rejected_uploads,
    stage_uploads,
)
from airtally.session import run_concurrently
from airtally.sources.destination import Destination
from airtally.sources.folded import ReducedTable, GroupedTable, scope_to_groups
from airtally.streaming.job import LiveJob
from airtally.streaming.sinks import AppendTable


def live_extraction(responses_df: DataFrame, destination: Destination) -> LiveJob:
    """Maintain the raw readings table, re-extracting a pull whenever it receives a new response."""
    responses_table = ReducedTable(
        destination, "live/latest_responses", latest_responses, time="run_at"
    )
    readings_table = GroupedTable(
        destination, "live/raw_readings", PULL_KEY, time="run_at"
    )
    quarantine_table = AppendTable(destination, "live/unusable_responses")

    def extract_pulls(batch_df: DataFrame, batch_id: int) -> None:
        responses_table.merge(batch_id, latest_responses(batch_df))
        pull_keys_df = batch_df.select(*PULL_KEY).distinct()
        latest_df = responses_table.read(scope_to_groups(pull_keys_df, time="run_at"))
        readings_table.replace(batch_id, ingest(latest_df), cleared=pull_keys_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        unusable_df = (
            parse_responses(batch_df)
            .filter("NOT usable")
            .select(*batch_df.columns, "reason")
        )
        run_concurrently(
            destination.spark,
            lambda: extract_pulls(batch_df, batch_id),
            lambda: quarantine_table.append(
                batch_id, deduplicate_responses(unusable_df)
            ),
        )

    return LiveJob(
        "live_extraction",
        destination,
        filter_known_feeds(responses_df),
        process_batch,
        readings_table.read,
    )


def live_staging(uploads_df: DataFrame, destination: Destination) -> LiveJob:
    """Append each uploaded file to the staging table exactly once and record it in the load ledger."""
    staging_table = AppendTable(destination, "live/staging_air_weather")
    quarantine_table = AppendTable(destination, "live/rejected_uploads")
    ledger_table = AppendTable(destination, "live/load_ledger")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df, rejected_df = run_concurrently(
            destination.spark,
            lambda: staging_table.append(batch_id, stage_uploads(batch_df)),
            lambda: quarantine_table.append(batch_id, rejected_uploads(batch_df)),
        )
        ledger_table.append(
            batch_id, build_load_ledger(batch_df, staged_df, rejected_df)
        )

    return LiveJob(
        "live_staging", destination, uploads_df, process_batch, ledger_table.read
    )
