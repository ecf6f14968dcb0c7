"""Air quality comparisons between neighbouring cities."""

from pyspark.sql import DataFrame

from airtally.analytics.exposure import is_smog
from airtally.functions.numeric import round_for_comparison
from airtally.functions.sql import aggregate, array, derive, project
from airtally.functions.statistics import correlation
from airtally.operators.lineage import checkpoint
from airtally.operators.lookup import join_summary
from airtally.operators.periods import daily_means
from airtally.operators.spatial import nearby_cities, nearby_sites, placed, with_regions

RADIUS_KM = 50
MIN_SHARED_HOURS = 24


def compute_neighbour_correlation(
    readings: DataFrame, locations: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Compute the correlation of hourly PM2.5 for each pair of nearby cities.

    Hourly values are packed into daily arrays, so the joins shuffle one row per day, not per hour.
    """
    hourly_array = array(
        round_for_comparison(f"avg(pm2_5) FILTER (WHERE hour = {hour})")
        for hour in range(24)
    )
    daily_df = checkpoint(
        daily_means(derive(readings, hour="hour(timestamp)"), hours=hourly_array)
    )
    city_pairs_df = (
        nearby_cities(placed(locations), radius_km)
        .join(project(daily_df, "reading_date", city_a="city", a="hours"), "city_a")
        .join(
            project(daily_df, "reading_date", city_b="city", b="hours"),
            ["city_b", "reading_date"],
        )
    )
    pair_keys = ("city_a", "city_b", "distance_km")
    shared_hours_df = city_pairs_df.selectExpr(
        *pair_keys, "inline(arrays_zip(a, b))"
    ).dropna(subset=["a", "b"])
    correlations_df = aggregate(
        shared_hours_df,
        *pair_keys,
        n_hours="count(*)",
        correlation=correlation("a", "b"),
    )
    return correlations_df.filter(f"n_hours >= {MIN_SHARED_HOURS}")


def compute_local_pollution_excess(
    readings: DataFrame, locations: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Compare each city's daily PM2.5 with its neighbours' mean, weighted by inverse squared distance.

    Cities are pre-aggregated by site before the pairwise join. Co-located cities have a weight of 1.
    """
    site_day_keys = ["lat", "lon", "reading_date"]
    daily_df = checkpoint(
        daily_means(readings, daily_pm25="avg(pm2_5)").join(placed(locations), "city")
    )
    neighbour_keys = ("lat AS other_lat", "lon AS other_lon", "reading_date")
    site_totals_df = aggregate(
        daily_df, *neighbour_keys, n="count(*)", total="sum(daily_pm25)"
    )
    site_pairs_df = derive(
        nearby_sites(placed(locations), radius_km),
        here="lat = other_lat AND lon = other_lon",
        weight="pow(greatest(distance_km, 1), -2)",
    )
    neighbour_totals_df = aggregate(
        site_pairs_df.join(site_totals_df, ["other_lat", "other_lon"]),
        *site_day_keys,
        n_neighbours="sum(n) - 1",
        weights="sum(IF(here, n - 1, n * weight))",
        total_here="sum(IF(here, total, 0))",
        total_away="sum(IF(here, 0, total * weight))",
    )
    background_df = project(
        join_summary(daily_df, neighbour_totals_df, site_day_keys),
        "city",
        "reading_date",
        "daily_pm25",
        "n_neighbours",
        background_pm25="try_divide(total_here - daily_pm25 + total_away, weights)",
    )
    return derive(background_df, excess_ratio="try_divide(daily_pm25, background_pm25)")


def find_hotspot_regions(
    readings: DataFrame, locations: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Group polluted cities into regions, each a connected component of polluted neighbours."""
    polluted_df = aggregate(readings, "city", avg_pm25="avg(pm2_5)").filter(
        is_smog("avg_pm25")
    )
    hotspots_df = checkpoint(polluted_df.join(placed(locations), "city"))
    city_regions_df = checkpoint(with_regions(hotspots_df, radius_km))
    region_stats_df = aggregate(
        city_regions_df,
        "region",
        region_name="min(city)",
        region_size="count(*)",
        region_pm25="avg(avg_pm25)",
    )
    return join_summary(city_regions_df, region_stats_df, ["region"]).drop(
        "region", "lat", "lon"
    )
