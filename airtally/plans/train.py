"""Jobs that train the models, evaluate them on held-out data and save the model artifacts."""

from pyspark.sql import DataFrame

from airtally.functions.sql import aggregate, literal
from airtally.models import clusters, forecast, ozone
from airtally.models.linear import LinearModel
from airtally.operators.lineage import checkpoint_with_metrics
from airtally.operators.ranking import compute_medians, count_values
from airtally.session import run_concurrently
from airtally.sources import files
from airtally.sources.destination import Destination

HOURLY_MODEL = "models/hourly_pm25.json"
SMOG_MODEL = "models/smog_days.json"
CLUSTER_CENTRES = "models/cluster_centres"


def backtest_hourly_forecast(
    readings: DataFrame, destination: Destination
) -> DataFrame:
    """Fit and save the hourly model, and return its holdout predictions.

    Reports the mean absolute error (MAE) of the model and of a previous-day baseline.
    """
    features = forecast.build_hourly_features(readings)
    model, holdout = forecast.fit_with_holdout(features, forecast.HOURLY_FEATURES)
    model.save(destination.spark, destination.path(HOURLY_MODEL))
    predictions = forecast.forecast_hours(holdout, model)
    metrics = aggregate(
        predictions,
        rows="count(*)",
        model_error="avg(abs(predicted_pm25 - actual_pm25))",
        baseline_error="avg(abs(baseline_pm25 - actual_pm25))",
    )
    destination.report("hourly_forecast", **metrics.collect()[0].asDict())
    return predictions


def backtest_smog_days(readings: DataFrame, destination: Destination) -> DataFrame:
    """Fit and save the smog model, and return probabilities and actual outcomes for the holdout week."""
    features = forecast.build_daily_features(readings)
    model, holdout = forecast.fit_with_holdout(features, forecast.DAILY_FEATURES)
    model.save(destination.spark, destination.path(SMOG_MODEL))
    return forecast.forecast_smog_days(holdout, model)


def outlook(readings: DataFrame, destination: Destination) -> DataFrame:
    """Forecast each city's next day with the saved models, fitting any missing model on the full history."""

    def load_or_fit_model(
        model_path: str, features: DataFrame, feature_names: tuple[str, ...]
    ) -> LinearModel:
        if files.glob_paths(destination.spark, destination.path(model_path)):
            return LinearModel.load(destination.spark, destination.path(model_path))
        return forecast.fit_change_model(features, feature_names)

    hourly_model = load_or_fit_model(
        HOURLY_MODEL, forecast.build_hourly_features(readings), forecast.HOURLY_FEATURES
    )
    daily_model = load_or_fit_model(
        SMOG_MODEL, forecast.build_daily_features(readings), forecast.DAILY_FEATURES
    )
    return forecast.forecast_next_day(readings, hourly_model, daily_model)


def cross_validate_ozone(readings: DataFrame, destination: Destination) -> DataFrame:
    """Return the ozone estimates and report their MAE against a global-median baseline."""
    estimates, medians = run_concurrently(
        destination.spark,
        lambda: ozone.estimate_ozone(readings),
        lambda: compute_medians(count_values(readings, ["ozone"])),
    )
    estimates, metrics = checkpoint_with_metrics(
        estimates,
        rows="count(*)",
        model_error="avg(abs(estimated_ozone - ozone))",
        median_error=f"avg(abs({literal(medians.get('ozone'))} - ozone))",
    )
    destination.report("ozone_fill", **metrics)
    return estimates


def cluster_cities(readings: DataFrame, destination: Destination) -> DataFrame:
    """Write the cluster centroids and return each city's cluster assignment."""
    assignments, centroids = clusters.cluster_cities(readings)
    destination.write_parquet(centroids, CLUSTER_CENTRES)
    return assignments
