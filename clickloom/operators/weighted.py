"""Weighted sampling from observed frequencies, implemented with joins to scale to any frequency table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.draws import row_bits
from clickloom.functions.logic import evaluate_once
from clickloom.functions.quoting import identifier
from clickloom.operators.ordered import with_window_columns
from clickloom.operators.skew import SkewedKeys, is_broadcastable, skew_join
from clickloom.session import get_task_count
from clickloom.sources.workspace import materialize


class WeightedSampler:
    """Samples an outcome for each row in proportion to its observed frequency for the row's ``given`` values.

    Each combination of ``given`` values is a context. Its total weight (``_tickets``) is split into equal-width
    buckets (``_drawer``), about one per outcome, so looking up a random offset (``_ticket``) is an equi-join that
    matches two outcomes on average, and a frequent context is distributed across all of its buckets. The table of
    per-context totals is broadcast if it is small. Otherwise the join is salted on the keys most likely to be
    skewed: contexts containing a null, which represent a start state or no condition, and the most frequently
    observed contexts.
    """

    def __init__(
        self,
        counts_df: DataFrame,
        given: Sequence[str],
        outcome: Sequence[str],
        weight: str,
    ) -> None:
        """``counts_df`` must have one row per ``given`` and ``outcome``, with a positive integer ``weight``."""
        self._context = F.expr(row_bits(0, given))
        has_null = F.expr(
            " or ".join(f"{identifier(name)} is null" for name in given)
        ).alias("_is_open")
        outcomes_df = counts_df.select(
            self._context.alias("_context"),
            has_null,
            *outcome,
            F.col(weight).alias("_weight"),
        )
        totals_df = outcomes_df.groupBy("_context", "_is_open").agg(
            F.sum("_weight").alias("_tickets"),
            F.ceil(F.avg("_weight")).alias("_per_drawer"),
        )
        self._sizes = materialize(totals_df, "contexts")
        self._crowded = None if is_broadcastable(self._sizes) else self._likely_crowds()
        ranges_df = with_window_columns(
            outcomes_df.drop("_is_open"),
            ["_context"],
            outcome,
            running={"_end": F.col("_weight")},
        )
        bucket_ids = F.expr(
            "explode(sequence((_end - _weight) div _per_drawer, (_end - 1) div _per_drawer))"
        )
        bucketed_df = skew_join(
            ranges_df, self._sizes, ["_context"], spread_by=["_end"]
        ).withColumn("_drawer", bucket_ids)
        self._drawers = materialize(
            bucketed_df.drop("_is_open", "_tickets", "_per_drawer"), "drawers"
        )
        self._outcome = list(outcome)

    def draw(self, df: DataFrame, random_expr: str) -> DataFrame:
        """Add outcome columns sampled with the SQL expression ``random_expr``. Rows with an unseen context are dropped."""
        # If every row has the same context, constant folding would otherwise remove the join key.
        keyed_df = df.withColumn("_context", evaluate_once(self._context)).withColumn(
            "_luck", F.expr(random_expr)
        )
        if self._crowded is None:
            with_totals_df = keyed_df.join(F.broadcast(self._sizes), "_context")
        else:
            with_totals_df = self._crowded.join(
                keyed_df, self._sizes, spread_by=["_luck"]
            )
        offset_expr = "pmod(_luck, _tickets)"
        bucketed_df = with_totals_df.selectExpr(
            "*",
            f"{offset_expr} as _ticket",
            f"{offset_expr} div _per_drawer as _drawer",
        )
        candidates_df = bucketed_df.join(self._drawers, ["_context", "_drawer"])
        return candidates_df.filter(
            "_end - _weight <= _ticket and _ticket < _end"
        ).select(*df.columns, *self._outcome)

    def _likely_crowds(self) -> SkewedKeys:
        ranked_df = self._sizes.orderBy(F.desc("_is_open"), F.desc("_tickets"))
        hot_keys_df = ranked_df.limit(
            2 * get_task_count(ranked_df.sparkSession)
        ).select(F.xxhash64("_context"), "_tickets")
        return SkewedKeys(["_context"], dict(hot_keys_df.collect()), limit=0)
