"""Hourly air quality index (AQI) computed from the four pollutants."""

from itertools import pairwise

from pyspark.sql import DataFrame

from airtally.functions.clock import hour_start
from airtally.functions.numeric import is_below_rounded, interpolate_between
from airtally.functions.sql import derive, project
from airtally.operators.periods import HourWindow, hourly_means, add_hourly_windows
from airtally.schema import POLLUTANTS

AVERAGING_WINDOW_HOURS = {"pm2_5": 24, "pm10": 24, "nitrogen_dioxide": 24, "ozone": 8}

# AQI breakpoints, the matching concentrations in µg/m³, and the category that starts at each one.
AQI_BREAKPOINTS = (0, 50, 100, 200, 300, 400)
CONCENTRATION_BREAKPOINTS = {
    "pm2_5": (0, 30, 60, 90, 120, 250),
    "pm10": (0, 50, 100, 250, 350, 430),
    "nitrogen_dioxide": (0, 40, 80, 180, 280, 400),
    "ozone": (0, 50, 100, 168, 208, 748),
}
AQI_CATEGORIES = ("Good", "Satisfactory", "Moderate", "Poor", "Very Poor", "Severe")


def compute_air_quality_index(readings: DataFrame) -> DataFrame:
    """Return the AQI (highest rolling-mean sub-index), main pollutant and category per city and hour."""
    windows = {
        f"mean_{name}": HourWindow(f"avg({name})", 1 - n, 0)
        for name, n in AVERAGING_WINDOW_HOURS.items()
    }
    means_df = add_hourly_windows(hourly_means(readings, *POLLUTANTS), **windows)
    sub_indices_df = project(
        means_df, "city", "hour", **{name: _sub_index_expr(name) for name in POLLUTANTS}
    )
    pollutant_cases = " ".join(
        f"WHEN NOT {is_below_rounded(name, 'aqi')} THEN '{name}'" for name in POLLUTANTS
    )
    category_cases = " ".join(
        f"WHEN {i} THEN '{name}'" for i, name in enumerate(AQI_CATEGORIES)
    )
    category_index = " + ".join(
        f"int({is_below_rounded(str(bound), 'aqi')})" for bound in AQI_BREAKPOINTS[1:]
    )
    return project(
        derive(sub_indices_df, aqi=f"greatest({', '.join(POLLUTANTS)})"),
        "city",
        hour_start=hour_start("hour"),
        aqi="aqi",
        main_pollutant=f"CASE {pollutant_cases} END",
        category=f"CASE {category_index} {category_cases} END",
    )


def _sub_index_expr(pollutant: str) -> str:
    """Return SQL for a pollutant's piecewise linear sub-index, extrapolated past the outer breakpoints."""
    mean_col = f"mean_{pollutant}"
    points = zip(
        map(str, CONCENTRATION_BREAKPOINTS[pollutant]),
        map(str, AQI_BREAKPOINTS),
        strict=True,
    )
    *segments, (_, last_expr) = [
        (high[0], interpolate_between(mean_col, *low, *high))
        for low, high in pairwise(points)
    ]
    return f"CASE {' '.join(f'WHEN {mean_col} <= {upper} THEN {expr}' for upper, expr in segments)} ELSE {last_expr} END"
