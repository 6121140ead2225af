"""Compare the per-field value distributions of two event tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.quoting import format_literals
from clickloom.operators.ordered import with_window_columns
from clickloom.operators.shape import fields, require_columns
from clickloom.sources.tables import FLAT_COLUMNS
from clickloom.sources.workspace import materialize

COMPARED_FIELDS = {
    name: sql_type for name, sql_type in FLAT_COLUMNS.items() if name != "user_no"
}
# Maps flat columns to their nested leaf fields where the names differ.
FIELD_TO_LEAF = {"start_time": "screen_start_time", "stop_time": "screen_end_time"}

_SIDES = ("recorded", "candidate")
# Each type has its own value column, so large integers keep their precision and numbers sort numerically.
_VALUE_TYPES = {"text": "string", "whole": "bigint", "real": "double"}


def compare_fields(recorded_df: DataFrame, candidate_df: DataFrame) -> DataFrame:
    """Return each flat field's null rate on both sides and the ``distance`` between its non-null distributions.

    ``recorded_df`` holds nested events, which are deduplicated, and ``candidate_df`` holds flat rows. The distance
    ranges from 0 to 1: the Kolmogorov-Smirnov statistic for numbers, and the total variation distance for strings
    and tag lists. It is exact, and null if either side has no non-null values.
    """
    require_columns(candidate_df, COMPARED_FIELDS)
    leaves_df = fields(
        recorded_df,
        "event_no",
        *(FIELD_TO_LEAF.get(name, name) for name in COMPARED_FIELDS),
    )
    deduped_df = leaves_df.toDF("event_no", *COMPARED_FIELDS).dropDuplicates(
        ["event_no"]
    )
    values_df = _values(deduped_df, "recorded").union(
        _values(candidate_df, "candidate")
    )
    grouped_df = values_df.groupBy("field_name", *_VALUE_TYPES).agg(
        *(F.count_if(F.col("side") == side) for side in _SIDES)
    )
    counts_df = materialize(
        grouped_df.toDF("field_name", *_VALUE_TYPES, *_SIDES), "field-values"
    )

    is_text = F.isnotnull("text")
    is_number = F.isnotnull("whole") | F.isnotnull("real")
    totals_df = counts_df.groupBy("field_name").agg(
        *(F.sum(side).alias(f"{side}_rows") for side in _SIDES),
        *(
            F.sum(F.when(is_text | is_number, F.col(side)).otherwise(0)).alias(
                f"{side}_values"
            )
            for side in _SIDES
        ),
    )
    running = {f"{side}_so_far": F.col(side) for side in _SIDES}
    cumulative_df = with_window_columns(
        counts_df.filter(is_number), ["field_name"], ["whole", "real"], running=running
    )
    points_df = counts_df.filter(is_text).select("field_name", "text", *_SIDES)
    points_df = points_df.union(cumulative_df.select("field_name", "text", *running))

    abs_diff = F.abs(
        F.try_divide("recorded", "recorded_values")
        - F.try_divide("candidate", "candidate_values")
    )
    # The totals have only one row per field, so they are safe to broadcast.
    diffs_df = points_df.join(F.broadcast(totals_df), "field_name").withColumn(
        "gap", abs_diff
    )
    distance = F.when(F.bool_or(is_text), F.sum("gap") / 2).otherwise(F.max("gap"))
    distances_df = diffs_df.groupBy("field_name").agg(
        F.when(distance > 1, 1.0).otherwise(distance).alias("distance")
    )

    field_names_df = recorded_df.sparkSession.sql(
        f"select explode(array({format_literals(COMPARED_FIELDS)})) as field_name"
    )
    null_rate_exprs = (
        f"try_divide({side}_rows - {side}_values, {side}_rows) as {side}_null_share"
        for side in _SIDES
    )
    report_df = field_names_df.join(totals_df, "field_name", "left").join(
        distances_df, "field_name", "left"
    )
    return report_df.selectExpr("field_name", *null_rate_exprs, "distance")


def _values(df: DataFrame, side: str) -> DataFrame:
    """Unpivot the compared fields into one row per input row and field."""
    struct_exprs = []
    for name, sql_type in COMPARED_FIELDS.items():
        value, sql_type = (
            (name, sql_type)
            if sql_type in _VALUE_TYPES.values()
            else (f"to_json({name})", "string")
        )
        value_exprs = (
            f"{value if col_type == sql_type else f'{col_type}(null)'} as {col_name}"
            for col_name, col_type in _VALUE_TYPES.items()
        )
        struct_exprs.append(f"struct('{name}' as field_name, {', '.join(value_exprs)})")
    return df.selectExpr(
        f"inline(array({', '.join(struct_exprs)}))", f"'{side}' as side"
    )
