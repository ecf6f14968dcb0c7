"""Data quality checks and profiling for the raw readings."""

from pyspark.sql import DataFrame

from airtally.functions.clock import MICROS_PER_HOUR, add_hours, micros_between
from airtally.functions.sql import aggregate, derive, literal, explode_records, project
from airtally.operators.dedup import dedup_keep_last
from airtally.operators.gaps import grid_extents, annotate_gaps
from airtally.operators.lineage import checkpoint
from airtally.operators.profile import QUARTILES, describe_columns
from airtally.operators.ranges import PARTICLE_CHECK, range_violation_exprs
from airtally.operators.ranking import add_tallies, summarize_value_counts, count_values
from airtally.operators.series import POSITION, Series, last_before, max_before
from airtally.operators.spans import merge_spans
from airtally.operators.standardize import coerce_numeric
from airtally.schema import KEY, MEASURES, READING_COLUMNS

# Exclude precipitation: days of zeros in dry weather are indistinguishable from a stuck sensor.
STUCK_SENSOR_MEASURES = tuple(name for name in MEASURES if name != "precipitation")


def profile_raw_readings(raw_df: DataFrame) -> DataFrame:
    """Return the row count, type and non-null count per column, plus summary statistics per measure.

    All metrics derive from value counts built in a single scan, so each distinct string is parsed
    only once. Key columns and the rows themselves are counted by presence only, not by value.
    """

    def non_null_count_expr(name: str) -> str:
        return f"coalesce(sum(IF(column_name = {literal(name)}, n, 0)), 0)"

    readings = raw_df.selectExpr(*READING_COLUMNS)
    strings_df = project(
        readings,
        _row="''",
        **{name: f"IF({name} IS NULL, NULL, '')" for name in KEY},
        **{name: f"string({name})" for name in MEASURES},
    )
    value_counts_df = checkpoint(count_values(strings_df, strings_df.columns))
    profile_df = describe_columns(
        value_counts_df,
        readings.dtypes,
        non_null_count_expr("_row"),
        non_null_count_expr,
    )
    numeric_df = coerce_numeric(value_counts_df, ["value"])
    # Zero the counts of unparseable values, since a filter would be pushed down below the aggregation.
    valid_counts_df = derive(numeric_df, n="IF(value IS NULL, 0, n)")
    stats_df = summarize_value_counts(add_tallies(valid_counts_df), QUARTILES)
    is_measure = f"column_name IN ({', '.join(map(literal, MEASURES))})"
    return derive(
        profile_df.join(stats_df, "column_name", "left"),
        n_numbers=f"IF({is_measure}, coalesce(n_numbers, 0), NULL)",
    )


def count_nulls(deduped_series: Series) -> DataFrame:
    """Return the null count and longest run of consecutive nulls per city and measure."""
    last_non_null_exprs = {
        f"known_{name}": max_before(f"IF({name} IS NULL, NULL, position)")
        for name in MEASURES
    }
    positions_df = (
        deduped_series.scan(position=POSITION).scan(**last_non_null_exprs).rows
    )
    null_run_exprs = {
        f"run_{name}": f"max(IF({name} IS NULL, position - coalesce(known_{name}, -1), 0))"
        for name in MEASURES
    }
    null_count_exprs = {
        f"null_{name}": f"count_if({name} IS NULL)" for name in MEASURES
    }
    unpivot_expr = explode_records(
        {
            "measure_name": literal(name),
            "n_rows": "n",
            "n_null": f"null_{name}",
            "longest_null_run": f"run_{name}",
        }
        for name in MEASURES
    )
    city_stats_df = aggregate(
        positions_df, "city", n="count(*)", **null_count_exprs, **null_run_exprs
    )
    return project(city_stats_df, "city", unpivot_expr).filter("n_null > 0")


def count_duplicates(valid_df: DataFrame) -> DataFrame:
    """Count exact duplicates and conflicting versions of the same key per city."""
    versions_df = aggregate(valid_df, *READING_COLUMNS, n_rows="count(*)")
    key_counts_df = aggregate(
        versions_df, *KEY, copies="sum(n_rows)", versions="count(*)"
    )
    return aggregate(
        key_counts_df,
        "city",
        n_rows="sum(copies)",
        n_keys="count(*)",
        exact_dupes="sum(copies - versions)",
        key_dupes="sum(versions - 1)",
        conflicting_keys="count_if(versions > 1)",
    )


def summarise_range_violations(imputed_df: DataFrame) -> DataFrame:
    """Count range violations per city and check, with their first and last timestamps."""
    checks = range_violation_exprs()
    violations_df = project(imputed_df, *KEY, **checks).filter(" OR ".join(checks))
    unpivot_expr = explode_records(
        {"check_name": literal(name), "broken": name} for name in checks
    )
    return aggregate(
        project(violations_df, *KEY, unpivot_expr).filter("broken"),
        "city",
        "check_name",
        n_bad="count(*)",
        first_time="min(timestamp)",
        last_time="max(timestamp)",
    )


def count_pm_order_violations(readings: DataFrame) -> DataFrame:
    """Count rows where PM10 is below PM2.5 after both are clamped."""
    return aggregate(
        readings, n_bad=f"count_if({range_violation_exprs()[PARTICLE_CHECK]})"
    )


def summarise_gaps(series: Series) -> DataFrame:
    """Summarise missing hours and outages for each city with gaps, to identify heavily imputed series."""
    gaps_df = project(
        annotate_gaps(series).rows.filter("n_missing > 0"),
        "city",
        "n_missing",
        start_time="gap_start",
        end_time=add_hours("gap_start", "n_missing - 1"),
    )
    outages_df = aggregate(
        merge_spans(gaps_df, 1, n_missing="sum"),
        "city",
        missing_hours="sum(n_missing)",
        n_outages="count(*)",
        longest_outage_hours="max(n_missing)",
        longest_outage_start="min(struct(-n_missing, start_time)).start_time",
    )
    expected_hours_df = project(
        grid_extents(series.rows), "city", expected_hours="n_hours"
    )
    return expected_hours_df.join(outages_df, "city")


def recover_readings_from_uploads(
    gaps_df: DataFrame, uploads_df: DataFrame
) -> DataFrame:
    """Return the latest uploaded row for each missing key. Measures are parsed only for matching rows."""
    matched_df = coerce_numeric(
        uploads_df.join(gaps_df.hint("merge"), list(KEY), "left_semi")
    )
    arrivals_df = derive(matched_df, arrival="struct(upload_id, line_no)")
    return dedup_keep_last(arrivals_df, KEY, "arrival").drop("arrival")


def find_stuck_sensor_runs(deduped_series: Series, min_readings: int = 6) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive readings in which a measure is constant."""
    # Use NaN as a null sentinel so that a missing value ends a run instead of being skipped.
    lag_exprs = {
        f"previous_{m}": last_before(f"coalesce({m}, double('NaN'))")
        for m in STUCK_SENSOR_MEASURES
    }
    run_start_exprs, run_records = {}, []
    for m in STUCK_SENSOR_MEASURES:
        is_repeat = f"{m} = previous_{m}"
        run_start_exprs[f"first_row_{m}"] = max_before(
            f"IF({is_repeat}, NULL, position)"
        )
        run_start_exprs[f"first_time_{m}"] = max_before(
            f"IF({is_repeat}, NULL, timestamp)"
        )
        run_length = f"IF({is_repeat}, position - first_row_{m} + 1, NULL)"
        run_records.append(
            {
                "measure_name": literal(m),
                "start_time": f"first_time_{m}",
                "n": run_length,
                "value": m,
            }
        )
    runs_df = (
        deduped_series.scan(position=POSITION, **lag_exprs).scan(**run_start_exprs).rows
    )
    stuck_df = runs_df.filter(
        " OR ".join(f"{run['n']} >= {min_readings}" for run in run_records)
    )
    return aggregate(
        project(stuck_df, *KEY, explode_records(run_records)).filter(
            f"n >= {min_readings}"
        ),
        "city",
        "measure_name",
        "start_time",
        end_time="max(timestamp)",
        n_readings="max(n)",
        stuck_value="max(value)",
    )


def summarise_late_arrivals(valid_df: DataFrame) -> DataFrame:
    """Summarise late-arriving rows per city, measured against the latest event time already ingested."""
    arrival_series = Series.of(
        valid_df.selectExpr(*KEY, "ingest_seq"), order="ingest_seq"
    )
    watermarks_df = arrival_series.scan(newest=max_before("timestamp")).rows
    return aggregate(
        derive(
            watermarks_df, delay=f"greatest({micros_between('timestamp', 'newest')}, 0)"
        ),
        "city",
        n_rows="count(*)",
        n_late="count_if(delay > 0)",
        n_over_24h=f"count_if(delay > {24 * MICROS_PER_HOUR})",
        max_delay_hours=f"max(delay) / {MICROS_PER_HOUR}",
    )
