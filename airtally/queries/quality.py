"""Entry points for the data-quality reports."""

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import data_quality, estimates, fill_error
from airtally.operators.gaps import distinct_timestamps
from airtally.operators.standardize import coerce_numeric
from airtally.operators.validation import check_readings
from airtally.plans import stage
from airtally.queries import inputs
from airtally.sources.destination import Destination
from airtally.sources.tables import Tables


def profile_raw_readings(
    spark: SparkSession, data_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Compute non-null counts and exact statistics per raw column. Also write types and a preview."""
    destination = destination or Destination.fresh(spark, "profile")
    profile_df = stage.profile(
        Tables(spark, data_dir).read("raw_readings"), destination
    )
    return profile_df.drop("dtype", "n_cols")


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and distinct counts for each raw measure in a single pass."""
    return estimates.approx_profile(coerce_numeric(inputs.raw(spark, data_dir)))


def approx_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cities and city-hours in the raw feed per day and month."""
    return estimates.approx_reporting_coverage(inputs.read_valid_keys(spark, data_dir))


def validate_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the column, null and unique-key checks on the published and raw readings as stored."""
    published_checks_df, raw_checks_df = (
        check_readings(Tables(spark, data_dir).as_stored(table_name)).selectExpr(
            f"'{table_name}' AS table_name", "*"
        )
        for table_name in ("published_readings", "raw_readings")
    )
    return published_checks_df.union(raw_checks_df)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count and longest run of consecutive nulls per city and measure."""
    return data_quality.count_nulls(inputs.build_cleaning_run(spark, data_dir).deduped)


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates and conflicting versions per city."""
    return data_quality.count_duplicates(inputs.valid(spark, data_dir))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise range violations per city and check, including imputed values."""
    return data_quality.summarise_range_violations(
        inputs.build_cleaning_run(spark, data_dir).imputed
    )


def gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing hours and the longest outage for each city with gaps."""
    return data_quality.summarise_gaps(
        distinct_timestamps(inputs.read_valid_keys(spark, data_dir))
    )


def interpolation_error_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear interpolation error by measure and gap length."""
    return fill_error.compute_interpolation_error_by_gap(
        inputs.deduped(spark, data_dir)
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive readings in which a measure is constant."""
    return data_quality.find_stuck_sensor_runs(
        inputs.build_cleaning_run(spark, data_dir).deduped
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise late-arriving readings per city to help size its lookback window."""
    return data_quality.summarise_late_arrivals(inputs.read_valid_keys(spark, data_dir))
