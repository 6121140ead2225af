"""Inject faults into valid events to test a collector's error handling."""

from collections.abc import Mapping
from itertools import accumulate
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.draws import (
    DEFAULT_SEED,
    Bernoulli,
    UniformInteger,
    derive_bits,
    row_bits,
)
from clickloom.functions.nesting import to_wire_json
from clickloom.schema import EVENT_TYPE
from clickloom.sources.stored import overwrite_table

FAULTS = ("lost", "doubled", "late", "cut", "mistyped")
NO_FAULT = "none"


def inject_faults(
    events_df: DataFrame,
    probabilities: Mapping[str, float] = MappingProxyType(dict.fromkeys(FAULTS, 0.02)),
    max_delay_s: int = 3600,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each event at most one ``fault`` and build the messages to send: ``copy_no``, ``send_at``, ``raw_text``.

    A ``lost`` event has a null send time and text. A ``doubled`` event gets a duplicate row. A ``late`` event is
    sent up to ``max_delay_s`` after it was queued. A ``cut`` event has truncated JSON, and a ``mistyped`` event has
    one top-level field replaced by ``true``. The outcome depends only on the seed and the event itself. The input
    is deduplicated on ``event_no``.
    """
    if (
        set(probabilities) - set(FAULTS)
        or min(probabilities.values(), default=0) < 0
        or round(sum(probabilities.values()), 9) > 1
    ):
        raise ValueError(
            f"the chances must be those of {FAULTS}, and add up to at most 1"
        )
    bits = row_bits(seed, ["event_no"])

    def random_int(label: str, high: int | str) -> Column:
        return F.expr(UniformInteger(1, high).draw(derive_bits(bits, label)))

    def has_fault(name: str) -> Column:
        return F.col("fault") == name

    threshold_checks = (
        F.expr(Bernoulli(min(threshold, 1)).draw(derive_bits(bits, "fault")))
        for threshold in accumulate(probabilities.values())
    )
    fault = F.coalesce(
        *(
            F.when(is_below, name)
            for is_below, name in zip(threshold_checks, probabilities)
        ),
        F.lit(NO_FAULT),
    )
    mistyped_position = random_int("part", len(EVENT_TYPE))
    mistyped_json = F.coalesce(
        *(
            F.when(
                mistyped_position == position,
                to_wire_json(F.col("body").withField(name, F.lit(True))),
            )
            for position, name in enumerate(EVENT_TYPE.names, 1)
        )
    )
    labelled_df = (
        events_df.select("event_no", "queued_at", "body")
        .dropDuplicates(["event_no"])
        .withColumn("fault", fault)
    )
    serialized_df = labelled_df.withColumn(
        "text",
        F.when(has_fault("mistyped"), mistyped_json).otherwise(to_wire_json("body")),
    )

    delayed_send_at = F.timestamp_micros(
        F.unix_micros("queued_at") + random_int("delay", max_delay_s) * 1_000_000
    )
    truncated_text = F.left("text", random_int("cut", "length(text) - 1").cast("int"))
    return serialized_df.select(
        "event_no",
        F.explode(
            F.sequence(F.lit(1), F.when(has_fault("doubled"), 2).otherwise(1))
        ).alias("copy_no"),
        "fault",
        F.when(has_fault("late"), delayed_send_at)
        .when(~has_fault("lost"), F.col("queued_at"))
        .alias("send_at"),
        F.when(has_fault("cut"), truncated_text)
        .when(~has_fault("lost"), F.col("text"))
        .alias("raw_text"),
    )


def write_faulty_feed(faulty_df: DataFrame, folder: str) -> None:
    """Write the collector's input to the ``feed`` table and each event's fault to a separate ``faults`` table."""
    overwrite_table(
        faulty_df.filter(F.col("fault") != "lost").select("send_at", "raw_text"),
        f"{folder}/feed",
    )
    overwrite_table(
        faulty_df.filter(F.col("copy_no") == 1).select("event_no", "fault"),
        f"{folder}/faults",
    )
