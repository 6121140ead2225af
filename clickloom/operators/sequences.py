"""Mine frequent screen sequences from sessions."""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.ordered import with_window_columns, with_row_index
from clickloom.operators.sessions import (
    SCREEN,
    SESSION_KEYS,
    SESSION_ORDER,
    get_session_steps,
)
from clickloom.operators.shape import filter_not_null
from clickloom.operators.skew import skew_join
from clickloom.sources.workspace import interim_tables, materialize

PATH_SEPARATOR = " > "

_CODE = "screen_code"


def mine_frequent_sequences(
    events: DataFrame,
    min_share: float = 0.005,
    min_sessions: int = 3,
    max_length: int = 5,
    block_size: int = 256,
) -> DataFrame:
    """Find ordered sequences of two or more screens, not necessarily adjacent, that meet the minimum support.

    Frequent paths grow one screen at a time, as in PrefixSpan (Pei et al., 2001). For each session and path,
    only the end position of the earliest match is kept. Sessions are never collected into arrays: matches
    are extended by a join within blocks of ``block_size`` positions, so long sessions need no truncation.
    """
    if max_length < 2:
        raise ValueError("a sequence has at least two screens")
    indexed_steps = with_row_index(
        get_session_steps(events, SCREEN), SESSION_KEYS, SESSION_ORDER, "position"
    )
    with interim_tables(events.sparkSession, "sequences") as checkpoint:
        steps = checkpoint(indexed_steps.select(*SESSION_KEYS, "position", SCREEN))
        num_sessions = steps.filter(F.col("position") == 0).count()
        min_support = max(
            min_sessions, math.ceil(Fraction(str(min_share)) * num_sessions)
        )
        screen_support = (
            filter_not_null(steps, SCREEN)
            .groupBy(SCREEN)
            .agg(F.count_distinct(*SESSION_KEYS).alias("sessions"))
        )
        frequent_screens = screen_support.filter(F.col("sessions") >= min_support)
        screen_codes = materialize(
            frequent_screens.select(
                SCREEN, F.monotonically_increasing_id().alias(_CODE)
            ),
            "screen-codes",
        )
        encoded_steps = skew_join(
            steps, screen_codes, [SCREEN], spread_by=[*SESSION_KEYS, "position"]
        ).drop(SCREEN)
        paths_by_length = _grow_prefixes(
            checkpoint(_index_next_visits(encoded_steps, block_size)),
            min_support,
            max_length,
            block_size,
            checkpoint,
        )
        paths = reduce(DataFrame.unionByName, paths_by_length)
    path_items = paths.select("*", F.posexplode("path").alias("place", _CODE))
    screen_names = F.sort_array(F.collect_list(F.struct("place", SCREEN)))[SCREEN]
    grouped_items = skew_join(
        path_items, screen_codes, [_CODE], spread_by=["path"]
    ).groupBy("path", "sessions")
    decoded_paths = grouped_items.agg(
        F.array_join(screen_names, PATH_SEPARATOR).alias("screen_path")
    )
    return decoded_paths.select(
        "screen_path", F.size("path").alias("path_length"), "sessions"
    )


def _grow_prefixes(
    visits: DataFrame,
    min_support: int,
    max_length: int,
    block_size: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield, for each length, the materialized screen-code paths that occur in at least ``min_support`` sessions."""
    first_visits = visits.filter((F.col("since") < 0) & (F.col("block") == 0))
    matches = first_visits.select(
        *SESSION_KEYS, F.array(_CODE).alias("path"), F.col("position").alias("end")
    )
    frequent_paths = None
    for length in range(2, max_length + 1):
        matches = _extend_matches(matches, visits, block_size)
        if frequent_paths is not None:
            # Apriori pruning: a path is frequent only if its suffix is, which eliminates most candidates.
            candidates = matches.withColumn("tail", F.slice("path", 2, length))
            matches = skew_join(
                candidates,
                frequent_paths.selectExpr("path as tail"),
                ["tail"],
                spread_by=SESSION_KEYS,
            ).drop("tail")
        if length < max_length:
            matches = checkpoint(matches)
        path_support = matches.groupBy("path").agg(F.count("*").alias("sessions"))
        frequent_paths = materialize(
            path_support.filter(F.col("sessions") >= min_support), "paths"
        )
        yield frequent_paths
        if length == max_length or frequent_paths.isEmpty():
            return
        matches = skew_join(
            matches, frequent_paths.select("path"), ["path"], spread_by=SESSION_KEYS
        )


def _index_next_visits(steps: DataFrame, block_size: int) -> DataFrame:
    """Emit each visit once per block overlapping ``[since, position)``, where it is the next visit to its screen."""
    visits = with_window_columns(
        steps, [*SESSION_KEYS, _CODE], ["position"], previous={"since": "position"}
    )
    first_block, last_block = (
        f"greatest({bound}, 0) div {block_size:d}"
        for bound in ("since", "position - 1")
    )
    return visits.fillna({"since": -1}).withColumn(
        "block", F.expr(f"explode(sequence({first_block}, {last_block}))")
    )


def _extend_matches(
    matches: DataFrame, visits: DataFrame, block_size: int
) -> DataFrame:
    """Extend each match with the next visit to every screen that occurs later in the session."""
    match_end = F.col("end")
    return (
        matches.withColumn("block", F.expr(f"`end` div {block_size:d}"))
        .join(visits, [*SESSION_KEYS, "block"])
        .filter((F.col("since") <= match_end) & (match_end < F.col("position")))
        .select(
            *SESSION_KEYS,
            F.array_append("path", F.col(_CODE)).alias("path"),
            F.col("position").alias("end"),
        )
    )
