"""End-to-end reconciliation of the request bodies a collector logged against the queued events."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.nesting import leaf, leaf_path
from clickloom.functions.quoting import format_literals
from clickloom.functions.strict_json import (
    variant_type_at,
    text_at,
    variant_at,
    with_parsed_json,
)
from clickloom.operators.sieve import may_be_among
from clickloom.operators.skew import skew_join
from clickloom.schema import INTEGER, LEAVES, LEAF_PATHS, REAL, TEXT, TEXT_LIST, Leaf
from clickloom.sources.workspace import materialize

_ID_FIELDS = ("user_label", "session_id", "event_id")
_EVENT_KEY = ["run_id", *_ID_FIELDS]
_BODY_KEY = [*_EVENT_KEY, "leaves"]

# For each leaf data type: a regex of the compatible variant types, and the SQL type used for comparison.
_NUMERIC_COMPARISON = ("^(BIGINT|DOUBLE|DECIMAL)", "double")
_COMPARISON_TYPES = {
    TEXT: ("^STRING$", "string"),
    INTEGER: _NUMERIC_COMPARISON,
    REAL: _NUMERIC_COMPARISON,
    TEXT_LIST: ("^ARRAY<(VOID|STRING)>$", "array<string>"),
}


def verify_bodies(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Return a ``verdict`` for each logged line and, if it matches an event, the ``event_no`` and ``changed_paths``.

    A line is ``unusable`` unless it is a JSON object with user, session and event ids, and ``unknown`` if its run
    queued no event with those ids. Otherwise it is matched to the candidate event with the fewest differing leaf
    fields, and is ``intact`` or ``altered``. Duplicate rows count once.

    Bodies are reduced to one hash per leaf field before any shuffle, and deduplicated before comparison. Intact
    lines are matched by equality, so only altered lines are compared with every event that shares their ids.
    """
    # Run ids are hashed for prefiltering and salting, and equal ids of different types hash differently.
    [(_, run_id_type)] = lines.select("run_id").union(events.select("run_id")).dtypes
    lines, events = (
        df.withColumn("run_id", F.col("run_id").cast(run_id_type))
        for df in (lines, events)
    )
    id_columns = [text_at(LEAF_PATHS[name]).alias(name) for name in _ID_FIELDS]
    logged = with_parsed_json(lines, "raw_text").select(
        "line_no", "run_id", *id_columns, _hash_leaves(_received_hash_sql)
    )
    logged = materialize(logged.distinct(), "logged-bodies")

    bodies = materialize(_deduplicate_bodies(logged, events), "distinct-bodies")
    no_changes = F.array().cast("array<string>").alias("changed_paths")
    intact = bodies.filter("is_logged and is_queued").select(
        *_BODY_KEY, "event_no", no_changes
    )
    unmatched = bodies.filter("not is_queued").select(*_BODY_KEY)
    queued = bodies.filter("is_queued").select(
        *_EVENT_KEY, F.col("leaves").alias("expected"), "event_no"
    )
    candidates = skew_join(unmatched, queued, _EVENT_KEY, spread_by=["leaves"])
    diff_sql = f"filter(array({format_literals(LEAF_PATHS.values())}), (path, place) -> leaves[place] != expected[place])"
    best_match = F.min(
        F.struct(F.size("changed_paths"), "event_no", "changed_paths")
    ).alias("closest")
    altered = (
        candidates.withColumn("changed_paths", F.expr(diff_sql))
        .groupBy(*_BODY_KEY)
        .agg(best_match)
    )
    matches = intact.unionByName(
        altered.select(*_BODY_KEY, "closest.event_no", "closest.changed_paths")
    )

    verdict = (
        F.when(
            F.expr(" or ".join(f"{name} is null" for name in _ID_FIELDS)), "unusable"
        )
        .when(F.isnull("event_no"), "unknown")
        .when(F.size("changed_paths") == 0, "intact")
        .otherwise("altered")
    )
    joined = skew_join(logged, matches, _BODY_KEY, spread_by=["line_no"], how="left")
    return joined.select(
        "line_no", verdict.alias("verdict"), "event_no", "changed_paths"
    )


def _deduplicate_bodies(logged: DataFrame, events: DataFrame) -> DataFrame:
    """Return each distinct candidate body with ``is_logged`` and ``is_queued`` flags and its lowest ``event_no``."""
    # groupBy treats nulls as equal, but a line with a null run id or id field must not match anything.
    received = logged.dropna(subset=_EVENT_KEY).select(
        *_BODY_KEY, F.lit(True).alias("is_line")
    )
    candidate_events = events.filter(may_be_among(logged, ["run_id"]))
    id_columns = [leaf(name).alias(name) for name in _ID_FIELDS]
    sent = candidate_events.select(
        "event_no",
        "run_id",
        *id_columns,
        _hash_leaves(_sent_hash_sql),
        F.lit(False).alias("is_line"),
    )
    combined = sent.unionByName(received, allowMissingColumns=True)
    return combined.groupBy(*_BODY_KEY).agg(
        F.bool_or("is_line").alias("is_logged"),
        F.bool_or(~F.col("is_line")).alias("is_queued"),
        F.min("event_no").alias("event_no"),
    )


def _hash_leaves(build_hash_sql: Callable[[Leaf], str]) -> Column:
    return F.expr(f"array({', '.join(map(build_hash_sql, LEAVES))})").alias("leaves")


def _hash_value_sql(value: str, of: Leaf) -> str:
    """Return SQL that hashes a leaf value. 0.0 and -0.0 hash the same; arrays are hashed as JSON to preserve nulls."""
    cast_sql = f"cast({value} as {_COMPARISON_TYPES[of.data_type][1]})"
    return (
        f"xxhash64({f'to_json({cast_sql})' if of.data_type == TEXT_LIST else cast_sql})"
    )


def _sent_hash_sql(of: Leaf) -> str:
    return _hash_value_sql(leaf_path(of.name), of)


def _received_hash_sql(of: Leaf) -> str:
    is_null = f"coalesce({variant_type_at(of.path)}, 'VOID') = 'VOID'"
    type_matches = (
        f"{variant_type_at(of.path)} rlike '{_COMPARISON_TYPES[of.data_type][0]}'"
    )
    return f"if({is_null} or {type_matches}, {_hash_value_sql(variant_at(of.path), of)}, 0L)"
