"""Identity resolution: group users who are linked by shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.components import connected_components
from clickloom.operators.shape import fields, filter_not_null
from clickloom.operators.skew import skew_join
from clickloom.sources.workspace import materialize
from clickloom.vocabulary import RECIPES

# The MAC address a phone reports when it hides its real one.
PLACEHOLDER_MAC = "02:00:00:00:00:00"


def group_users_by_device(events_df: DataFrame) -> DataFrame:
    """Return each user's group, the group's size and the user's own device count.

    A group is a connected component of users linked by shared devices, identified by its minimum ``user_no``.
    """
    addresses_df = filter_not_null(
        fields(events_df, "user_no", "mac_address"), "user_no"
    )
    normalized_df = addresses_df.withColumn(
        "device", F.replace(F.lower("mac_address"), F.lit("-"), F.lit(":"))
    )
    is_valid_mac = F.expr(RECIPES["mac_address"].accepts("device")) & (
        F.col("device") != PLACEHOLDER_MAC
    )
    devices_df = normalized_df.select(
        "user_no", F.when(is_valid_mac, F.col("device")).alias("device")
    )
    user_devices_df = materialize(devices_df.distinct(), "devices")

    # Linking each device's users to its minimum user connects them all without generating every pair.
    valid_devices_df = filter_not_null(user_devices_df, "device")
    shared_devices_df = (
        valid_devices_df.groupBy("device")
        .agg(F.min("user_no").alias("low"), F.count("*").alias("users"))
        .filter("users > 1")
    )
    edges_df = skew_join(
        valid_devices_df, shared_devices_df, ["device"], spread_by=["user_no"]
    ).selectExpr("user_no as high", "low")
    components_df = connected_components(edges_df.filter("high > low")).toDF(
        "user_no", "group_no"
    )

    group_sizes_df = components_df.groupBy("group_no").agg(
        (F.count("*") + 1).alias("group_users")
    )
    members_df = skew_join(
        components_df, group_sizes_df, ["group_no"], spread_by=["user_no"]
    )
    linked_users_df = members_df.unionByName(
        group_sizes_df.withColumn("user_no", F.col("group_no"))
    )
    device_counts_df = user_devices_df.groupBy("user_no").agg(
        F.count("device").alias("devices")
    )
    return device_counts_df.join(linked_users_df, "user_no", "left").select(
        "user_no",
        F.coalesce("group_no", "user_no").alias("group_no"),
        F.coalesce("group_users", F.lit(1)).alias("group_users"),
        "devices",
    )
