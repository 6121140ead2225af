"""Fit a model of recorded traffic and generate any volume of similar synthetic traffic.

The model has three parts, none of which stores a row per event or per session. Correlated leaf fields are grouped into
factors, modelled as frequency tables conditioned on an earlier field. Sessions per user and steps per session are also
frequency tables. Times and ratings are histograms. Screen order is a Markov chain. Session, navigation and event ids,
MAC addresses and the fractional part of coordinates are generated at random rather than learned.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.draws import (
    DEFAULT_SEED,
    Bernoulli,
    UniformInteger,
    UniformReal,
    derive_bits,
    row_bits,
)
from clickloom.functions.nesting import to_wire_json
from clickloom.functions.times import HOUR
from clickloom.models.chain import ENTRY_STATE, simulate_markov_chain
from clickloom.models.histograms import Histogram, count_values, fit_histograms
from clickloom.operators.columns import with_random_columns
from clickloom.operators.expand import repeat_rows
from clickloom.operators.generate import EVENT_KEYS
from clickloom.operators.ordered import with_window_columns
from clickloom.operators.sessions import (
    END,
    SCREEN,
    SESSION_KEYS,
    SESSION_ORDER,
    START,
    get_session_steps,
)
from clickloom.operators.shape import (
    select_distinct_fields,
    fields,
    get_flat_mapping,
    nest_columns,
)
from clickloom.operators.sieve import build_duplicate_filter
from clickloom.operators.weighted import WeightedSampler
from clickloom.schema import LEAVES, LEAF_PATHS
from clickloom.sources.stored import StoredTable, overwrite_table
from clickloom.sources.workspace import interim_tables
from clickloom.vocabulary import get_recipes

_USER, _SESSION = EVENT_KEYS[:1], EVENT_KEYS[:2]
_PREVIOUS_SCREEN = "previous_screen_name"
_LEAF_TYPES = {leaf.name: leaf.data_type.simpleString() for leaf in LEAVES}

# Features sampled at the same quantile as another feature, so later sessions get later device update times.
_TIME_ANCHORS = {"updated": "first_start"}


class Factor(NamedTuple):
    """Columns sampled jointly, once per ``per`` key, from their observed distribution conditioned on ``given``."""

    name: str
    per: Sequence[str]
    given: Sequence[str]
    values: Sequence[str]

    @property
    def context(self) -> Column:
        """The conditioning columns encoded as JSON, or null if there are none."""
        return (
            to_wire_json(F.struct(*self.given))
            if self.given
            else F.lit(None).cast("string")
        )

    def frequencies(self, df: DataFrame) -> DataFrame:
        """Return the ``count`` of each context and outcome. Aggregates first so that each pair is encoded only once."""
        counts = df.groupBy(*self.given, *self.values).count()
        outcome = to_wire_json(F.struct(*self.values))
        return counts.select(
            F.lit(self.name).alias("factor"),
            self.context.alias("context"),
            outcome.alias("outcome"),
            "count",
        )


# Per-user app and device attributes. Weighting by event count makes the traffic mix match the recorded data.
CLIENT_FACTORS = (
    Factor(
        "app",
        _USER,
        [],
        ["project_id", "project_name", "app_version", "api_version", "test_id"],
    ),
    Factor(
        "device",
        _USER,
        [],
        ["device_model", "manufacturer", "system_name", "system_version"],
    ),
    Factor("place", _USER, [], ["media_language", "latitude", "longitude"]),
)
# Traffic volume. A few very large users or sessions can account for much of it, so every observed size is kept.
SESSIONS_PER_USER = Factor("sessions", _USER, [], ["sessions"])
STEPS_PER_SESSION = Factor("steps", _SESSION, [], ["steps"])
# The wide resource text columns are sampled last so that they pass through no other join.
_CONTENT_TYPE_COLUMNS = ["payload_type", "category"]
STEP_FACTORS = (
    Factor(
        "action",
        EVENT_KEYS,
        [SCREEN],
        ["nav_type", "event_type", "gh_type", "gh_sub_type"],
    ),
    Factor("kind", EVENT_KEYS, [SCREEN], _CONTENT_TYPE_COLUMNS),
    Factor(
        "resource",
        EVENT_KEYS,
        _CONTENT_TYPE_COLUMNS,
        ["url", "title", "description", "tags", "media_format", "media_size"],
    ),
)


class TrafficModel(NamedTuple):
    """Factor ``frequencies``, numeric feature ``histograms``, and screen transition counts (``moves``)."""

    frequencies: DataFrame
    histograms: DataFrame
    moves: DataFrame


def fit_traffic_model(events: DataFrame, folder: str) -> TrafficModel:
    """Fit a model and write its tables to ``folder``. Field values are learned from all events, ordering from sessions."""
    with interim_tables(events.sparkSession, "lookalike") as persist:
        lag_columns = {"screen_before": SCREEN, "start_before": START}
        steps = persist(
            with_window_columns(
                get_session_steps(events, SCREEN, _PREVIOUS_SCREEN),
                SESSION_KEYS,
                SESSION_ORDER,
                previous=lag_columns,
            )
        )
        source = (
            F.when(F.isnull("start_before"), ENTRY_STATE)
            .otherwise(F.xxhash64("screen_before"))
            .alias("source")
        )
        transitions = steps.groupBy(
            source, F.xxhash64(SCREEN).alias("target"), SCREEN, _PREVIOUS_SCREEN
        ).count()
        sessions = persist(
            steps.groupBy(*SESSION_KEYS).agg(
                F.count("*").alias("steps"), F.min(START).alias("first_start")
            )
        )
        users = sessions.groupBy("user_no").agg(F.count("*").alias("sessions"))
        frequency_tables = [
            *_leaf_frequencies(events, persist),
            SESSIONS_PER_USER.frequencies(users),
            STEPS_PER_SESSION.frequencies(sessions),
        ]
        frequencies = overwrite_table(
            reduce(DataFrame.union, frequency_tables), f"{folder}/frequencies"
        )
        value_counts = persist(
            reduce(
                DataFrame.union,
                map(count_values, _extract_numeric_features(events, steps, sessions)),
            )
        )
        histograms = fit_histograms(value_counts)
        return TrafficModel(
            frequencies,
            overwrite_table(histograms, f"{folder}/histograms"),
            overwrite_table(transitions, f"{folder}/moves"),
        )


def load_traffic_model(spark: SparkSession, folder: str) -> TrafficModel:
    """Load a model saved by :func:`fit_traffic_model`."""
    return TrafficModel(
        *(
            StoredTable(spark, f"{folder}/{name}").read()
            for name in TrafficModel._fields
        )
    )


def synthesize_lookalikes(
    users: DataFrame, model: TrafficModel, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate sessions for each ``user_no`` over the recorded date range. Returns the event keys and a full ``body``."""
    histograms = {
        name: (null_share, edges)
        for name, null_share, edges in model.histograms.collect()
    }

    def sample_numeric_sql(name: str, bits: str, data_type: str = "bigint") -> str:
        null_share, edges = histograms.get(name, (1, [0.0]))
        value = Histogram(edges, is_whole=data_type == "bigint").draw(
            derive_bits(bits, _TIME_ANCHORS.get(name, name))
        )
        return f"{data_type}(if({Bernoulli(null_share).draw(derive_bits(bits, f'no {name}'))}, null, {value}))"

    def with_numeric_columns(
        df: DataFrame, keys: Sequence[str], *names: str
    ) -> DataFrame:
        sampled_columns = {
            name: F.expr(
                sample_numeric_sql(
                    name, row_bits(seed, keys), _LEAF_TYPES.get(name, "bigint")
                )
            )
            for name in names
        }
        return df.withColumns(sampled_columns)

    def with_factors(df: DataFrame, factors: Sequence[Factor]) -> DataFrame:
        sampler = _build_sampler(model.frequencies, factors)
        for factor in factors:
            keyed = df.withColumns(
                {"factor": F.lit(factor.name), "context": factor.context}
            )
            sampled = sampler.draw(
                keyed, derive_bits(row_bits(seed, factor.per), factor.name)
            )
            df = sampled.select(
                *df.columns, *(f"_values.{name}" for name in factor.values)
            )
        return df

    cell_offset = UniformReal(0, 1, places=6)
    client_generators = get_recipes("mac_address") | {
        "_north": cell_offset,
        "_east": cell_offset,
    }
    clients = with_random_columns(
        with_factors(users.select("user_no"), (*CLIENT_FACTORS, SESSIONS_PER_USER)),
        client_generators,
        _USER,
        seed,
    )
    clients = with_numeric_columns(clients, _USER, "installed")

    sessions = with_factors(
        repeat_rows(clients, "sessions", "session_no", _USER), [STEPS_PER_SESSION]
    )
    sessions = with_numeric_columns(sessions, _SESSION, "first_start", "updated")
    sessions = with_random_columns(
        sessions,
        get_recipes("session_id") | {"_shift": UniformInteger(-HOUR, HOUR)},
        _SESSION,
        seed,
    )
    # Pack session-level columns into one struct, which sorts and joins copy as a single opaque value.
    session_struct = F.struct(
        *(name for name in sessions.columns if name not in (*_SESSION, "steps"))
    ).alias("_shared")
    packed_sessions = sessions.select(*_SESSION, "steps", session_struct)
    steps = _generate_session_steps(
        packed_sessions,
        model.moves,
        sample_numeric_sql("gap", row_bits(seed, EVENT_KEYS)),
        seed,
    )
    steps = with_numeric_columns(steps, EVENT_KEYS, "dwell", "rating")
    # Resources have high cardinality, so they get a separate sampler to keep the other one small enough to broadcast.
    steps = with_random_columns(
        with_factors(steps, STEP_FACTORS[:-1]),
        get_recipes("nav_id", "event_id"),
        EVENT_KEYS,
        seed,
    )
    events = with_factors(steps, STEP_FACTORS[-1:]).select("*", "_shared.*")

    derived_columns = {
        "start_time": "first_start + _shift + elapsed",
        "stop_time": "first_start + _shift + elapsed + dwell",
        "app_installed_time": "installed - greatest(installed - first_start - _shift, 0)",
        "last_update_time": "updated + _shift",
        "latitude": "if(latitude = 90, latitude, round(latitude + _north, 6))",
        "longitude": "if(longitude = 180, longitude, round(longitude + _east, 6))",
    }
    flat_events = events.withColumns(
        {name: F.expr(expr) for name, expr in derived_columns.items()}
    )
    return nest_columns(
        flat_events,
        get_flat_mapping() | {LEAF_PATHS["gh_type"]: "gh_type"},
        keep=EVENT_KEYS,
    )


def _leaf_frequencies(
    events: DataFrame, persist: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Return a frequency table per leaf field factor, after deduplication. Only possible duplicates are shuffled."""
    factors = (*CLIENT_FACTORS, *STEP_FACTORS)
    maybe_duplicate = build_duplicate_filter(events, ["event_no"])
    leaf_values = fields(
        events,
        "event_no",
        SCREEN,
        *(name for factor in factors for name in factor.values),
    )
    deduplicated = leaf_values.filter(~maybe_duplicate).union(
        persist(leaf_values.filter(maybe_duplicate).distinct())
    )
    geo_binned = deduplicated.withColumns(
        {name: F.floor(name).cast("double") for name in ("latitude", "longitude")}
    )
    return [factor.frequencies(geo_binned) for factor in factors]


def _build_sampler(
    frequencies: DataFrame, factors: Sequence[Factor]
) -> WeightedSampler:
    """Build a sampler for these factors' ``_values``, parsing the JSON once per outcome instead of once per sample."""
    schema = ", ".join(
        f"{name} {_LEAF_TYPES.get(name, 'bigint')}"
        for factor in factors
        for name in factor.values
    )
    factor_frequencies = frequencies.filter(
        F.col("factor").isin([factor.name for factor in factors])
    )
    parsed = factor_frequencies.withColumn("_values", F.from_json("outcome", schema))
    return WeightedSampler(
        parsed,
        given=["factor", "context"],
        outcome=["outcome", "_values"],
        weight="count",
    )


def _extract_numeric_features(
    events: DataFrame, steps: DataFrame, sessions: DataFrame
) -> list[DataFrame]:
    """Return numeric feature tables for events, gaps between events, and sessions."""
    event_features = select_distinct_fields(
        events, START, END, "app_installed_time", "last_update_time", "rating"
    ).selectExpr(
        f"{END} - {START} as dwell",
        "app_installed_time as installed",
        "last_update_time as updated",
        "rating",
    )
    gaps = steps.filter("start_before is not null").selectExpr(
        f"{START} - start_before as gap"
    )
    return [event_features, gaps, sessions.select("first_start")]


def _generate_session_steps(
    sessions: DataFrame, transitions: DataFrame, gap_sql: str, seed: int
) -> DataFrame:
    """Generate one row per session step, with its screens, ``nav_no`` and seconds ``elapsed`` since the session start."""
    walk_steps = simulate_markov_chain(
        sessions,
        "steps",
        "nav_no",
        transitions,
        derive_bits(row_bits(seed, _SESSION), SCREEN),
    )
    steps_with_gaps = walk_steps.withColumn(
        "gap", F.expr(f"if(nav_no = 0, 0, {gap_sql})")
    )
    steps = with_window_columns(
        steps_with_gaps, _SESSION, ["nav_no"], running={"elapsed": F.col("gap")}
    )
    screen_sampler = WeightedSampler(
        transitions,
        given=["source", "target"],
        outcome=[SCREEN, _PREVIOUS_SCREEN],
        weight="count",
    )
    return screen_sampler.draw(
        steps, derive_bits(row_bits(seed, EVENT_KEYS), _PREVIOUS_SCREEN)
    )
