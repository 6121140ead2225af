"""Profile the leaf fields of an event table. All statistics count duplicate rows once."""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from clickloom.functions.quoting import format_literals
from clickloom.operators.shape import select_distinct_fields, fields, filter_not_null
from clickloom.schema import INTEGER, LEAVES, REAL, TEXT, TEXT_LIST

# Categorical leaf fields, keyed by the label used in audit reports.
CATEGORICAL_LEAVES = {
    "manufacturer": "manufacturer",
    "systemName": "system_name",
    "navigationParams.type": "nav_type",
    "eventType": "event_type",
    "ghSubType": "gh_sub_type",
    "payload.type": "payload_type",
    "category": "category",
    "format": "media_format",
    "language": "media_language",
}

# The SQL expression whose min and max are profiled, for each data type.
_RANGE_EXPRESSIONS = {
    TEXT: "length(value)",
    INTEGER: "value",
    REAL: "value",
    TEXT_LIST: "array_size(value)",
}

_ROUNDING_TOLERANCE = 1e-14


def profile_leaves(events_df: DataFrame) -> DataFrame:
    """Return each leaf field's null count, exact distinct count, and min and max value or length.

    Duplicate rows add no distinct values, and nulls are distinguished by ``event_no``, so every statistic can be
    computed from the distinct values. Each leaf is read once, and full events are never shuffled.
    """
    profile_df = reduce(
        DataFrame.unionByName,
        (_profile_type(events_df, data_type) for data_type in _RANGE_EXPRESSIONS),
    )
    leaf_paths_df = events_df.sparkSession.sql(
        f"select explode(array({format_literals(leaf.path for leaf in LEAVES)})) as leaf_path"
    )
    return leaf_paths_df.join(profile_df, "leaf_path", "left").fillna(
        0, ["null_count", "distinct_count"]
    )


def _profile_type(events_df: DataFrame, data_type: DataType) -> DataFrame:
    names, paths = zip(
        *((leaf.name, leaf.path) for leaf in LEAVES if leaf.data_type == data_type)
    )
    exploded_df = fields(events_df, "event_no", *names).select(
        "event_no", F.posexplode(F.array(*names)).alias("leaf", "value")
    )
    distinct_df = exploded_df.withColumn(
        "event_no", F.when(F.isnull("value"), F.col("event_no"))
    ).distinct()
    range_expr = F.expr(_RANGE_EXPRESSIONS[data_type]).cast("double")
    return distinct_df.groupBy(
        F.expr(f"get(array({format_literals(paths)}), leaf)").alias("leaf_path")
    ).agg(
        F.count("event_no").alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min(range_expr).alias("low"),
        F.max(range_expr).alias("high"),
    )


def _count_category_combinations(events_df: DataFrame) -> DataFrame:
    """Count events per combination of categorical values. There are far fewer combinations than events."""
    names = CATEGORICAL_LEAVES.values()
    return select_distinct_fields(events_df, *names).groupBy(*names).count()


def measure_uniformity(events_df: DataFrame) -> DataFrame:
    """Return each categorical field's chi-square statistic against a uniform distribution, and its mode."""
    stack_args = ", ".join(
        f"'{label}', {name}" for label, name in CATEGORICAL_LEAVES.items()
    )
    unpivoted_df = _count_category_combinations(events_df).selectExpr(
        f"stack({len(CATEGORICAL_LEAVES)}, {stack_args}) as (leaf_name, value)", "count"
    )
    counts_df = (
        filter_not_null(unpivoted_df, "value")
        .groupBy("leaf_name", "value")
        .agg(F.sum("count").alias("count"))
    )
    return counts_df.groupBy("leaf_name").agg(
        F.sum("count").alias("observed"),
        F.count("*").alias("levels"),
        (F.count("*") * F.var_pop("count") / F.avg("count")).alias("chi_square"),
        F.min_by("value", F.struct(-F.col("count"), "value")).alias("top_value"),
        (F.max("count") / F.sum("count")).alias("top_share"),
    )


def measure_association(events_df: DataFrame) -> DataFrame:
    """Return Pearson's chi-square and Cramer's V for each pair of categorical fields, null unless both vary."""
    pair_cols = ["leaf_a", "leaf_b"]
    pairs = list(combinations(CATEGORICAL_LEAVES, 2))
    stack_args = ", ".join(
        f"'{a}', '{b}', {CATEGORICAL_LEAVES[a]}, {CATEGORICAL_LEAVES[b]}"
        for a, b in pairs
    )
    unpivoted_df = _count_category_combinations(events_df).selectExpr(
        f"stack({len(pairs)}, {stack_args}) as (leaf_a, leaf_b, a, b)", "count"
    )
    contingency_df = (
        filter_not_null(unpivoted_df, "a", "b")
        .groupBy(*pair_cols, "a", "b")
        .agg(F.sum("count").alias("count"))
    )
    for side in ("a", "b"):
        marginal_window = Window.partitionBy(*pair_cols, side)
        contingency_df = contingency_df.withColumns(
            {
                f"share_of_{side}": F.col("count")
                / F.sum("count").over(marginal_window),
                f"first_of_{side}": F.row_number().over(
                    marginal_window.orderBy("a", "b")
                )
                == 1,
            }
        )
    # In this form of the statistic, empty cells contribute nothing and can be omitted from the contingency table.
    phi_square = F.sum(F.col("share_of_a") * F.col("share_of_b")) - 1
    pair_stats_df = contingency_df.groupBy(*pair_cols).agg(
        F.sum("count").alias("observed"),
        F.when(phi_square > _ROUNDING_TOLERANCE, phi_square)
        .otherwise(0.0)
        .alias("phi_square"),
        (F.least(F.count_if("first_of_a"), F.count_if("first_of_b")) - 1).alias(
            "freedom"
        ),
    )
    label_literals = format_literals(label for pair in pairs for label in pair)
    all_pairs_df = events_df.sparkSession.sql(
        f"select stack({len(pairs)}, {label_literals}) as (leaf_a, leaf_b)"
    )
    both_vary = F.col("freedom") > 0
    return all_pairs_df.join(pair_stats_df, pair_cols, "left").select(
        *pair_cols,
        F.coalesce("observed", F.lit(0)).alias("observed"),
        F.when(both_vary, F.col("phi_square") * F.col("observed")).alias("chi_square"),
        F.when(both_vary, F.sqrt(F.col("phi_square") / F.col("freedom"))).alias(
            "cramers_v"
        ),
    )
