"""Streaming monitors for data quality, current conditions, and outage, smog and heat alerts.

No watermark is set, so windows stay open and late readings are never dropped.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.analytics.exposure import is_smog, with_heat_index, with_heat_stress
from airtally.functions.clock import (
    from_epoch_micros,
    date_of,
    epoch_micros,
    epoch_hour,
    hours_between,
)
from airtally.functions.heat import DANGEROUS_HEAT
from airtally.functions.sql import aggregate, derive, project
from airtally.operators.impute import NULL_MEASURE_COUNT
from airtally.operators.ranges import count_out_of_range, repair_ranges
from airtally.operators.spans import merge_overlapping, merge_spans
from airtally.operators.spatial import with_coordinates
from airtally.operators.standardize import (
    coerce_numeric,
    drop_missing_keys,
    standardize_keys,
    valid_readings,
)
from airtally.schema import CITY_DAY, KEY, PHYSICAL_RANGES, POLLUTANTS
from airtally.sources.destination import Destination
from airtally.sources.folded import ReducedTable, GroupedTable, scope_to_groups
from airtally.streaming.job import LiveJob

MAP_MEASURES = ("temperature_2m", "relative_humidity_2m", *POLLUTANTS)
MAX_SILENT_HOURS = 3
MIN_WINDOW_READINGS = 18


def live_quality_counters(
    raw_df: DataFrame, aliases_df: DataFrame, destination: Destination
) -> LiveJob:
    """Count rows, covered hours, missing values and out-of-range values per city and day."""
    table = GroupedTable(
        destination, "live/quality_counters", CITY_DAY, time="reading_date"
    )
    metrics = {
        "n_rows": "count(*)",
        "hours_seen": "bit_count(bit_or(shiftleft(1, hour(timestamp))))",
        "n_missing": f"sum({NULL_MEASURE_COUNT})",
        "n_out_of_range": f"sum({count_out_of_range()})",
    }
    daily_df = _aggregate_24h_windows(valid_readings(raw_df, aliases_df), 24, metrics)
    counters_df = daily_df.selectExpr(
        "city", f"{date_of('window_start')} AS reading_date", *metrics
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.replace(batch_id, updates_df)

    return LiveJob(
        "live_quality_counters", destination, counters_df, process_batch, table.read
    )


def live_conditions(
    raw_df: DataFrame,
    aliases_df: DataFrame,
    locations_df: DataFrame,
    destination: Destination,
) -> LiveJob:
    """Maintain each city's latest reading, with range repairs, heat stress and coordinates."""
    table = GroupedTable(destination, "live/current_conditions", ["city"])
    latest_expr = f"max(struct(timestamp, ingest_seq, {', '.join(MAP_MEASURES)}))"
    latest_df = aggregate(
        drop_missing_keys(standardize_keys(raw_df, aliases_df)),
        "city",
        reading=latest_expr,
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        typed_df = coerce_numeric(updates_df.select("city", "reading.*"), MAP_MEASURES)
        repaired_df = repair_ranges(
            typed_df, {name: PHYSICAL_RANGES[name] for name in MAP_MEASURES}
        )
        enriched_df = with_coordinates(with_heat_stress(repaired_df), locations_df)
        output_df = enriched_df.selectExpr(
            *KEY, "lat", "lon", *MAP_MEASURES, "heat_index_c", "heat_stress"
        )
        table.replace(batch_id, output_df)

    return LiveJob("live_conditions", destination, latest_df, process_batch, table.read)


def live_smog_alerts(readings_df: DataFrame, destination: Destination) -> LiveJob:
    """Alert on 24-hour windows, sliding every six hours, whose mean PM2.5 exceeds the limit."""
    table = GroupedTable(
        destination, "live/smog_alerts", ["city", "window_start"], time="window_start"
    )
    metrics = {
        "n_readings": "count(*)",
        "avg_pm25": "avg(pm2_5)",
        "peak_pm25": "max(pm2_5)",
    }
    windows_df = _aggregate_24h_windows(readings_df, 6, metrics)

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        alerts_df = updates_df.filter(
            f"n_readings >= {MIN_WINDOW_READINGS} AND {is_smog('avg_pm25')}"
        )
        table.replace(batch_id, alerts_df, cleared=updates_df)

    return LiveJob(
        "live_smog_alerts", destination, windows_df, process_batch, table.read
    )


def live_outage_alerts(
    raw_df: DataFrame, aliases_df: DataFrame, destination: Destination
) -> LiveJob:
    """Alert on outages in each city's feed, and retract alerts when late readings fill the gap.

    State holds only the time spans covered by the readings.
    """
    reducer = partial(merge_overlapping, within_hours=MAX_SILENT_HOURS)
    coverage_table = ReducedTable(destination, "live/covered_stretches", reducer)
    alerts_table = GroupedTable(destination, "live/outage_alerts", ["city"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        coverage_table.merge(
            batch_id, merge_spans(_hourly_spans(batch_df), MAX_SILENT_HOURS)
        )
        cities_df = batch_df.select("city").distinct()
        gaps_df = project(
            coverage_table.read(scope_to_groups(cities_df)),
            "city",
            silent_from="end_time",
            resumed_at="lead(start_time) OVER (PARTITION BY city ORDER BY start_time)",
        ).filter("resumed_at IS NOT NULL")
        outages_df = derive(
            gaps_df, silent_hours=hours_between("silent_from", "resumed_at")
        )
        alerts_table.replace(batch_id, outages_df, cleared=cities_df)

    stream_df = valid_readings(raw_df, aliases_df).select(*KEY)
    return LiveJob(
        "live_outage_alerts", destination, stream_df, process_batch, alerts_table.read
    )


def live_heat_spells(readings_df: DataFrame, destination: Destination) -> LiveJob:
    """Sessionize dangerously hot readings at most an hour apart. A late reading can merge two spells."""
    agg_funcs = {"n_readings": "sum", "peak_heat_index_c": "max"}
    reducer = partial(merge_overlapping, within_hours=1, **agg_funcs)
    table = ReducedTable(destination, "live/heat_spells", reducer)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans_df = _hourly_spans(
            batch_df, n_readings="count(*)", peak_heat_index_c="max(heat_index_c)"
        )
        table.merge(batch_id, merge_spans(spans_df, 1, **agg_funcs))

    hot_df = with_heat_index(readings_df).filter(f"heat_index_c >= {DANGEROUS_HEAT}")
    return LiveJob(
        "live_heat_spells",
        destination,
        hot_df.select(*KEY, "heat_index_c"),
        process_batch,
        table.read,
    )


def _aggregate_24h_windows(
    readings_df: DataFrame, slide_hours: int, metrics: dict[str, str]
) -> DataFrame:
    """Aggregate a stream per city and 24-hour window. Windowing requires the event time as an instant."""
    events_df = derive(
        readings_df, instant=f"timestamp_micros({epoch_micros('timestamp')})"
    )
    window = F.window("instant", "24 hours", f"{slide_hours} hours")
    windows_df = aggregate(events_df.select("*", window), "city", "window", **metrics)
    bounds = (
        f"{from_epoch_micros(f'unix_micros(window.{bound})')} AS window_{bound}"
        for bound in ("start", "end")
    )
    return windows_df.selectExpr("city", *bounds, *metrics)


def _hourly_spans(readings_df: DataFrame, **metrics: str) -> DataFrame:
    """Pre-aggregate to one span per city and hour, limiting skew from cities that report every second."""
    return aggregate(
        readings_df,
        "city",
        f"{epoch_hour('timestamp')} AS hour",
        start_time="min(timestamp)",
        end_time="max(timestamp)",
        **metrics,
    )
