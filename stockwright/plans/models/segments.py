"""Cluster series by their seasonal consumption profile."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from stockwright.clock import DEFAULT_AS_OF
from stockwright.functions import alias_columns
from stockwright.functions.keys import SERIES_KEY
from stockwright.operators.consumption import REGULAR_MONTHS, monthly_consumption
from stockwright.sources.extract import read_table
from stockwright.sources.tables import Table
from stockwright.sources.workspace import stage

NUM_SEGMENTS = 6
CALENDAR_MONTHS = range(12)


def compute_seasonal_profiles(reservations: DataFrame, as_of: date) -> DataFrame:
    """Compute each regular series' share of consumption per calendar month, January to December."""
    share_exprs = ", ".join(
        f"sum(IF(calendar_month = {month}, amount, 0)) / sum(amount)"
        for month in CALENDAR_MONTHS
    )
    return (
        monthly_consumption(reservations, as_of)
        .selectExpr(
            *SERIES_KEY,
            f"(month + {as_of.month - 1}) % 12 AS calendar_month",
            "double(qty) AS amount",
        )
        .groupBy(SERIES_KEY)
        .agg(*alias_columns(active_months="count(*)", profile=f"array({share_exprs})"))
        .filter(f"active_months >= {REGULAR_MONTHS}")
        .drop("active_months")
    )


def assign_segments(profiles: DataFrame) -> DataFrame:
    """Add a ``segment`` column with each profile's k-means cluster."""
    k = profiles.selectExpr("profile").distinct().limit(NUM_SEGMENTS).count()
    if k < 2:
        return profiles.selectExpr("*", "0 AS segment")
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(k=k, predictionCol="segment", tol=1e-3, seed=1)
    return kmeans.fit(features_df).transform(features_df).drop("features")


def compute_segment_means(assignments: DataFrame) -> DataFrame:
    """Compute each segment's size and mean profile (centroid)."""
    mean_exprs = ", ".join(f"avg(profile[{month}])" for month in CALENDAR_MONTHS)
    return assignments.groupBy("segment").agg(
        *alias_columns(size="count(*)", mean_profile=f"array({mean_exprs})")
    )


def consumption_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster regular series into at most six segments by seasonal profile.

    Publishes each segment's centroid and size, and returns each series' distance to its centroid.
    """
    profiles = stage(
        compute_seasonal_profiles(read_table(spark, data_dir, "reservations"), as_of)
    )
    assignments = assign_segments(profiles)
    centroids = Table(spark, output_dir, "segment_profiles").publish(
        compute_segment_means(assignments)
    )
    centroid_map = centroids.selectExpr(
        "map_from_entries(collect_list(struct(segment, mean_profile)))"
    )
    squared_distance = " + ".join(
        f"pow(profile[{i}] - means[segment][{i}], 2)" for i in CALENDAR_MONTHS
    )
    return assignments.withColumn("means", centroid_map.scalar()).selectExpr(
        *SERIES_KEY, "segment", f"sqrt({squared_distance}) AS distance"
    )
