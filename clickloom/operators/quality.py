"""Validate events against the wire format, and detect and resolve id collisions."""

from collections.abc import Iterable
from itertools import combinations, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.draws import HexId, derive_bits
from clickloom.functions.nesting import leaf, leaf_path, replace_leaves
from clickloom.operators.shape import fields, filter_not_null
from clickloom.schema import LEAF_PATHS, START_LEAVES, STOP_LEAVES
from clickloom.vocabulary import RECIPES


def _out_of_domain_predicates(*names: str) -> list[str]:
    return [f"not ({RECIPES[name].accepts(leaf_path(name))})" for name in names]


def _comparison_predicates(
    pairs: Iterable[tuple[str, str]], operator: str
) -> list[str]:
    return [f"{leaf_path(left)} {operator} {leaf_path(right)}" for left, right in pairs]


# Maps each flag to the SQL predicates that set it. A predicate that evaluates to null is not a violation.
VALIDATION_RULES = {
    "missing_leaf": [
        *(f"{leaf_path(name)} is null" for name in LEAF_PATHS),
        f"exists({leaf_path('tags')}, tag -> tag is null)",
    ],
    "bad_id": _out_of_domain_predicates(
        "project_id", "nav_id", "session_id", "event_id", "test_id"
    ),
    "bad_mac": _out_of_domain_predicates("mac_address"),
    "bad_code": _out_of_domain_predicates(
        "nav_type",
        "event_type",
        "gh_type",
        "gh_sub_type",
        "payload_type",
        "category",
        "media_format",
        "media_language",
    ),
    "out_of_range": _out_of_domain_predicates(
        "tags", "media_size", "rating", "latitude", "longitude"
    ),
    "bad_times": [
        *_comparison_predicates(zip(STOP_LEAVES, START_LEAVES), "<"),
        *_comparison_predicates(
            [*combinations(START_LEAVES, 2), *combinations(STOP_LEAVES, 2)], "!="
        ),
        *_comparison_predicates([("app_installed_time", "last_update_time")], ">="),
    ],
}

_LONG_EVENT_ID = HexId(RECIPES["event_id"].prefix, digits=16)


def flag_violations(events_df: DataFrame) -> DataFrame:
    """Add a non-null boolean flag for each rule in ``VALIDATION_RULES``, and ``is_valid``, true if none is set."""
    flags = {
        name: F.expr(f"({' or '.join(predicates)}) is true")
        for name, predicates in VALIDATION_RULES.items()
    }
    return events_df.withColumns(flags).withColumn(
        "is_valid", F.expr(f"not ({' or '.join(VALIDATION_RULES)})")
    )


def find_id_collisions(events_df: DataFrame) -> DataFrame:
    """Return event and navigation ids shared by multiple events, and session ids shared by multiple users."""
    ids_df = fields(
        events_df, "event_no", "user_no", "event_id", "nav_id", "session_id"
    ).selectExpr(
        "stack(3, 'event', event_id, event_no, 'nav', nav_id, event_no, 'session', session_id, user_no)"
        " as (id_kind, id_value, owner)"
    )
    owner_counts_df = (
        filter_not_null(ids_df, "id_value", "owner")
        .distinct()
        .groupBy("id_kind", "id_value")
        .agg(
            F.count("*").alias("owners"),
            F.min("owner").alias("first_owner"),
            F.max("owner").alias("last_owner"),
        )
    )
    return owner_counts_df.filter(F.col("owners") > 1)


def make_event_ids_unique(events_df: DataFrame) -> DataFrame:
    """Assign a new long id to each event whose id is null or is also used by an event with a lower ``event_no``.

    Returns one row per event, with the id updated in ``body`` and with ``old_event_id`` and ``reissued``
    added. If the id's parent struct is null, it is created with its other fields null.
    """
    ids_df = filter_not_null(fields(events_df, "event_no", "event_id"), "event_id")
    first_occurrences_df = ids_df.groupBy(F.col("event_id").alias("kept_id")).agg(
        F.min("event_no").alias("event_no")
    )
    # Join on the event number rather than the id to avoid skew when many events share an id.
    joined_df = events_df.dropDuplicates(["event_no"]).join(
        first_occurrences_df, "event_no", "left"
    )
    body = replace_leaves(
        {"event_id": f"coalesce(kept_id, {_unique_long_id_sql(events_df)})"},
        create_structs=True,
    )
    updated_df = joined_df.withColumns(
        {
            "old_event_id": leaf("event_id"),
            "reissued": F.isnull("kept_id"),
            "body": body,
        }
    )
    return updated_df.drop("kept_id")


def _unique_long_id_sql(events_df: DataFrame) -> str:
    """Return a SQL expression for an id that is unique per ``event_no`` and does not collide with existing ids.

    The hash of a single 64-bit integer is one-to-one, so only long ids from an earlier reissue can collide.
    """
    existing_ids_df = (
        fields(events_df, "event_id")
        .filter(_LONG_EVENT_ID.accepts("event_id"))
        .distinct()
    )
    candidate_exprs = (
        _LONG_EVENT_ID.draw(derive_bits("event_no", salt)) for salt in count()
    )
    if existing_ids_df.isEmpty():
        return next(candidate_exprs)
    event_numbers_df = events_df.select("event_no").distinct()
    return next(
        id_expr
        for id_expr in candidate_exprs
        if event_numbers_df.join(
            existing_ids_df, F.expr(f"event_id = {id_expr}")
        ).isEmpty()
    )
