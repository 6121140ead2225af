"""Approximate aggregations using bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.times import monday_of, utc_date
from clickloom.operators.sessions import START
from clickloom.operators.shape import fields, filter_not_null

# 2**14 registers give a standard error of 0.8% in at most 16 KiB.
_HLL_LG_CONFIG_K = 14
# A frequent-items sketch that tracks k items has a maximum error of (this factor / k) * total rows.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5
_MERGE_GROUPS = 256


def build_daily_audience_sketches(events: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of ``users`` and ``devices`` for each app and UTC day."""
    valid_events = filter_not_null(
        fields(events, "project_name", START, "user_no", "mac_address"),
        "project_name",
        START,
    )
    # HLL sketches ignore empty strings, so add a prefix to count an empty MAC address as a device.
    device_key = F.concat(F.lit("@"), "mac_address")
    return valid_events.groupBy(
        "project_name", utc_date(F.col(START)).alias("day")
    ).agg(
        F.hll_sketch_agg("user_no", _HLL_LG_CONFIG_K).alias("users"),
        F.hll_sketch_agg(device_key, _HLL_LG_CONFIG_K).alias("devices"),
    )


def estimate_audience_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct users and devices per app, for each week and for ``all`` time."""
    periods = F.array(monday_of(F.col("day")).cast("string"), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("project_name", "period")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("users", "devices")
            )
        )
    )


def find_hot_resources(
    events: DataFrame, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find the URLs that account for at least ``share`` of the rows, in one pass and without grouping by URL.

    Counts are accurate to within ``error`` times the row count, so URLs up to ``2 * error`` below ``share`` may
    also be returned. Duplicate rows are counted, since they also contribute to load.
    """
    if not 0 < error < share:
        raise ValueError("the error must be positive and below the share")
    max_items = math.ceil(_FREQUENT_ITEMS_ERROR_FACTOR / error)
    urls = filter_not_null(fields(events, "url"), "url")
    # Merge in two stages so that no single task receives the sketches of every input partition.
    partial_sketches = urls.groupBy(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("group")
    ).agg(
        F.expr(f"approx_top_k_accumulate(url, {max_items})").alias("sketch"),
        F.count("*").alias("rows"),
    )
    # Group by an always-true key so that empty input yields no rows; a global aggregation would fail on it.
    merged_sketch = partial_sketches.groupBy(F.col("rows") > 0).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_items = merged_sketch.select(
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_items})")), "total_rows"
    )
    estimates = top_items.toDF("url", "estimated_rows", "total_rows")
    return estimates.filter(
        F.col("estimated_rows") >= (share - error) * F.col("total_rows")
    )
