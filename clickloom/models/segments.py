"""Cluster users into behavioural segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.draws import DEFAULT_SEED
from clickloom.functions.times import duration_seconds
from clickloom.operators.sessions import END, START
from clickloom.operators.shape import select_distinct_fields, filter_not_null
from clickloom.session import create_local_dataframe

# The components of a user's feature vector, before standardization.
FEATURE_EXPRESSIONS = ("ln(events)", "click_share", "scroll_share", "log1p(mean_dwell)")

_CENTROID_SCHEMA = (
    "segment_no int, centre array<double>, mean array<double>, scale array<double>"
)


def build_usage_profiles(events: DataFrame) -> DataFrame:
    """Compute each user's event count, click and scroll shares, and mean dwell time."""
    actions = filter_not_null(
        select_distinct_fields(events, "user_no", "event_type", START, END), "user_no"
    )
    return actions.groupBy("user_no").agg(
        F.count("*").alias("events"),
        (F.count_if(F.col("event_type") == "click") / F.count("*")).alias(
            "click_share"
        ),
        (F.count_if(F.col("event_type") == "scroll") / F.count("*")).alias(
            "scroll_share"
        ),
        F.coalesce(F.avg(duration_seconds(START, END)), F.lit(0.0)).alias("mean_dwell"),
    )


def fit_centroids(
    profiles: DataFrame, segments: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit k-means on standardized features. Returns each ``centre`` with the ``mean`` and ``scale`` used to standardize."""
    spark = profiles.sparkSession
    user_count, mean, scale = profiles.agg(
        F.count("*"),
        F.array(*(F.expr(f"avg({feature})") for feature in FEATURE_EXPRESSIONS)),
        F.array(
            *(
                F.expr(
                    f"if(min({feature}) < max({feature}), 1 / stddev_pop({feature}), 0)"
                )
                for feature in FEATURE_EXPRESSIONS
            )
        ),
    ).first()
    if not user_count:
        return create_local_dataframe(spark, [], _CENTROID_SCHEMA)
    feature_vectors = profiles.select(
        array_to_vector(F.array(*_standardize_features(mean, scale))).alias("features")
    )
    # The block solver fails when there are fewer distinct points than segments.
    centroids = (
        KMeans(k=segments, seed=seed, maxIter=100, tol=0.01, solver="row")
        .fit(feature_vectors)
        .clusterCenters()
    )
    rows = [
        (segment_no, centroid, mean, scale)
        for segment_no, centroid in enumerate(sorted(c.tolist() for c in centroids))
    ]
    return create_local_dataframe(spark, rows, _CENTROID_SCHEMA)


def assign_segments(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the ``segment_no`` of the nearest centroid. ``centroids`` is collected to the driver, so it must be small."""
    candidates = []
    for segment_no, centroid, mean, scale in centroids.collect():
        squared_distance = sum(
            (feature - coordinate) ** 2
            for feature, coordinate in zip(_standardize_features(mean, scale), centroid)
        )
        candidates.append(
            F.struct(
                squared_distance.alias("distance"),
                F.lit(segment_no).alias("segment_no"),
            )
        )
    nearest_segment = (
        F.array_min(F.array(*candidates))["segment_no"]
        if candidates
        else F.lit(None).cast("int")
    )
    return profiles.withColumn("segment_no", nearest_segment)


def _standardize_features(mean: list[float], scale: list[float]) -> list[Column]:
    return [
        (F.expr(feature) - feature_mean) * feature_scale
        for feature, feature_mean, feature_scale in zip(
            FEATURE_EXPRESSIONS, mean, scale
        )
    ]
