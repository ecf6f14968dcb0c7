"""Streaming tables of readings that handle late arrivals and revisions in the raw feed."""

from functools import partial

from pyspark.sql import DataFrame

from airtally.functions.clock import date_of
from airtally.functions.numeric import round_for_comparison
from airtally.functions.sql import aggregate, derive, project
from airtally.operators.dedup import dedup_keep_last
from airtally.operators.lineage import checkpoint
from airtally.operators.ranges import floor_nonnegative, repair_ranges
from airtally.operators.standardize import rejected_readings, valid_readings
from airtally.schema import CITY_DAY, KEY
from airtally.session import run_concurrently
from airtally.sources.destination import Destination
from airtally.sources.folded import ReducedTable, GroupedTable, scope_to_groups
from airtally.streaming.job import LiveJob
from airtally.streaming.sinks import AppendTable


def live_readings(
    raw_df: DataFrame, aliases_df: DataFrame, destination: Destination
) -> LiveJob:
    """Upsert the last ingested reading per city and timestamp, after casting and range repair."""
    table = ReducedTable(
        destination, "live/readings", dedup_keep_last, time="timestamp"
    )
    quarantine_table = AppendTable(destination, "live/rejected_readings")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            destination.spark,
            lambda: table.merge(
                batch_id,
                repair_ranges(dedup_keep_last(valid_readings(batch_df, aliases_df))),
            ),
            lambda: quarantine_table.append(batch_id, rejected_readings(batch_df)),
        )

    return LiveJob("live_readings", destination, raw_df, process_batch, table.read)


def live_daily_pollution(
    raw_df: DataFrame, aliases_df: DataFrame, destination: Destination
) -> LiveJob:
    """Maintain daily PM2.5 metrics per city and flag each city's worst day.

    A batch rewrites the days it contains, plus any whose ``is_worst`` flag changes as a result.
    """
    deduplicate = partial(dedup_keep_last, keys=(*KEY, "reading_date"))
    pm25_table = ReducedTable(
        destination, "live/pm25_values", deduplicate, time="reading_date"
    )
    daily_table = GroupedTable(
        destination, "live/daily_pollution", CITY_DAY, time="reading_date"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pm25_table.merge(batch_id, deduplicate(batch_df))
        if batch_id == 0:
            daily_table.replace(
                batch_id, _flag_worst_day(_daily_metrics(pm25_table.read()))
            )
            return
        batch_keys_df = checkpoint(batch_df.select(*CITY_DAY).distinct())
        recomputed_df = _daily_metrics(
            pm25_table.read(scope_to_groups(batch_keys_df, time="reading_date"))
        )
        other_days_df = daily_table.read(
            scope_to_groups(batch_keys_df.select("city"))
        ).join(batch_keys_df, list(CITY_DAY), "left_anti")
        daily_df = recomputed_df.unionByName(other_days_df, allowMissingColumns=True)
        flagged_df = _flag_worst_day(
            daily_df.withColumnRenamed("is_worst", "was_worst")
        )
        changed_df = flagged_df.filter("is_worst IS DISTINCT FROM was_worst").drop(
            "was_worst"
        )
        daily_table.replace(batch_id, changed_df, cleared=batch_keys_df)

    valid_df = floor_nonnegative(valid_readings(raw_df, aliases_df), ["pm2_5"])
    stream_df = project(
        valid_df, *KEY, "ingest_seq", "pm2_5", reading_date=date_of("timestamp")
    )
    return LiveJob(
        "live_daily_pollution", destination, stream_df, process_batch, daily_table.read
    )


def _daily_metrics(pm25_df: DataFrame) -> DataFrame:
    return aggregate(
        pm25_df.filter("pm2_5 IS NOT NULL"),
        *CITY_DAY,
        n_values="count(*)",
        daily_pm25="avg(pm2_5)",
        peak_pm25="max(pm2_5)",
    )


def _flag_worst_day(daily_df: DataFrame) -> DataFrame:
    """Flag each city's day with the highest mean PM2.5. The window input is one row per city and date."""
    window_spec = f"PARTITION BY city ORDER BY {round_for_comparison('daily_pm25')} DESC, reading_date"
    return derive(daily_df, is_worst=f"row_number() OVER ({window_spec}) = 1")
