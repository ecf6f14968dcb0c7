"""Ozone estimation from a city's other measures, using models trained on other cities."""

from pyspark.sql import DataFrame

from airtally.functions.sql import aggregate, project
from airtally.models.linear import fit_cross_validation_models
from airtally.operators.lineage import checkpoint
from airtally.operators.lookup import join_lookup
from airtally.schema import KEY

N_FOLDS = 10

# Sunlight produces ozone and nitrogen oxides deplete it. Temperature and humidity relative to the city
# mean are a proxy for sunlight; absolute values mostly reflect climate and do not generalise across cities.
RELATIVE_MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
    "nitrogen_dioxide",
)


def estimate_ozone(readings: DataFrame) -> DataFrame:
    """Return each reading's observed ``ozone`` and out-of-fold ``estimated_ozone``.

    Cities are hashed into folds by name, and each fold is scored by a model trained on the others.
    No estimate depends on the city's own ozone, which simulates a city with no ozone feed.
    """
    city_means_df = aggregate(
        readings, "city", **{f"usual_{m}": f"avg({m})" for m in RELATIVE_MEASURES}
    )
    feature_exprs = {f"relative_{m}": f"{m} - usual_{m}" for m in RELATIVE_MEASURES}
    features_df = project(
        join_lookup(readings, checkpoint(city_means_df), "city", spread_by="timestamp"),
        *KEY,
        "ozone",
        fold=f"pmod(xxhash64(city), {N_FOLDS})",
        **feature_exprs,
    )
    models = fit_cross_validation_models(
        features_df.filter("ozone IS NOT NULL"), list(feature_exprs), "ozone", N_FOLDS
    )
    when_clauses = " ".join(
        f"WHEN {fold} THEN {model.prediction}" for fold, model in enumerate(models)
    )
    return project(
        features_df,
        *KEY,
        "ozone",
        estimated_ozone=f"greatest(CASE fold {when_clauses} END, 0)",
    )
