"""Weighted source mixing by hash-based sampling, with thresholds computed from histograms.

Each document gets a deterministic hash value, its ``draw``. A source is repeated in full as many times as fits in
its target, and the remainder is sampled from documents whose draw is below a threshold. Documents are never sorted,
and the mix for a smaller budget is a subset of the mix for a larger one. Uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.documents import text_or_empty
from clickloom.operators.ordered import with_row_index
from clickloom.operators.skew import skew_join
from clickloom.sources.workspace import interim_tables, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DRAW_BITS = 60
_BUCKET_BITS = 10


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: each document's ``size`` and ``draw``, and each source's target, full passes and threshold."""

    documents: DataFrame
    sources: DataFrame
    seed: int

    def shares(self) -> DataFrame:
        """Return each document's ``size``, ``copies``, words ``taken``, and its ``source_size`` and source ``target``."""
        return self._with_copies(self.documents).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies as taken",
            "copies",
            "origin.source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row repeated as planned and numbered by a one-based ``copy_no``."""
        keyed_df = (
            docs.drop("copy_no")
            .select(_null_safe_source_key(), _draw(self.seed), F.struct("*"))
            .toDF("origin", "draw", "row")
        )
        sampled_df = self._with_copies(keyed_df).filter("copies > 0")
        return sampled_df.select(
            "row.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy_no")
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        joined_df = skew_join(
            df, self.sources, ["origin"], spread_by=["draw"], sized_by=self.documents
        )
        return joined_df.withColumn("copies", F.expr("passes + int(draw < threshold)"))


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources in code point order, nulls last."""
    sources_df = docs.selectExpr(
        "0 as corpus", "source is null as is_null", "source"
    ).distinct()
    ranked_df = with_row_index(sources_df, ["corpus"], ["is_null", "source"], "rank")
    return ranked_df.select(
        "source",
        F.array(*map(F.lit, weights))[F.col("rank") % len(weights)].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights_df: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, allocated by ``weights_df`` (``source``, ``weight``).

    Each target is capped at ``max_repeats`` times the source's size, and the excess is redistributed to the other
    sources by weight. A source's sampled word count differs from its target by at most half a document.

    A null text has size 0, and a null source is treated as a regular value. Sources with a missing or non-positive
    weight are excluded; if a source has several weights, the highest is used. The draw is a hash of the ID and text,
    so null and duplicate IDs are allowed, and rows that match on both are included or excluded together. A document
    is excluded if including it would overshoot the target by as much as excluding it would undershoot. Other columns
    are ignored. Empty input gives an empty mix.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    doc_sizes_df = docs.select(
        "doc_id", _null_safe_source_key(), word_count, _draw(seed)
    ).toDF("doc_id", "origin", "size", "draw")
    documents_df = materialize(doc_sizes_df, "sizes")
    with interim_tables(docs.sparkSession, "mix") as materialize_temp:
        source_sizes_df = documents_df.groupBy("origin").agg(
            F.sum("size").alias("source_size")
        )
        max_weights_df = weights_df.groupBy(
            _null_safe_source_key().alias("origin")
        ).agg(F.max("weight").cast("double").alias("weight"))
        sources_df = materialize_temp(
            source_sizes_df.join(max_weights_df, "origin", "left").withColumn(
                "weight", F.greatest("weight", F.lit(0.0))
            )
        )
        sources_df = sources_df.withColumn(
            "target", _compute_target_size(sources_df, budget, max_repeats)
        )
        sources_df = sources_df.withColumn(
            "passes", F.expr("int(coalesce(try_divide(target, source_size), 0))")
        )

        remainder_df = sources_df.selectExpr(
            "origin", "0L as bucket", "target - passes * source_size as wanted"
        )
        candidates_df, pending_df, threshold_dfs = (
            documents_df.filter("size > 0"),
            remainder_df.filter("wanted > 0"),
            [],
        )
        for shift in range(_DRAW_BITS, 0, -_BUCKET_BITS):
            bucketed_df = candidates_df.select(
                "origin", "size", "draw", F.shiftright("draw", shift).alias("bucket")
            )
            candidates_df = skew_join(
                bucketed_df, pending_df, ["origin", "bucket"], spread_by=["draw"]
            )
            candidates_df = (
                candidates_df
                if shift == _DRAW_BITS
                else materialize_temp(candidates_df)
            )
            boundaries_df = materialize_temp(
                _find_boundary_buckets(candidates_df, shift - _BUCKET_BITS)
            )
            resolved_df = boundaries_df.filter("is_single")
            threshold_dfs.append(
                resolved_df.selectExpr(
                    "origin", "draw + int(2 * wanted > size) as threshold"
                )
            )
            pending_df = boundaries_df.filter("not is_single").select(
                "origin", "bucket", "wanted"
            )
            if pending_df.isEmpty():
                break
        all_thresholds_df = reduce(DataFrame.union, threshold_dfs)
        plan_df = sources_df.join(all_thresholds_df, "origin", "left").fillna(
            0, "threshold"
        )
        return MixPlan(
            documents_df, materialize(plan_df.hint("rebalance"), "mix-sources"), seed
        )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join and grouping key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _draw(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )


def _compute_target_size(
    sources_df: DataFrame, budget: float, max_repeats: float
) -> Column:
    """Compute each source's target by water-filling: raise words per unit weight until no more sources are capped."""
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    rate = 0.0
    while True:
        is_capped = cap <= rate * weight
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_rate = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate * (1 + 1e-12):
            return F.least(cap, rate * weight)
        rate = next_rate


def _find_boundary_buckets(df: DataFrame, shift: int) -> DataFrame:
    """Return, per source, the bucket where the cumulative size reaches ``wanted`` and the words needed from it.

    There are few sources, so the histograms are aggregated map-side before the shuffle, and only they are sorted.
    """
    histograms_df = df.groupBy(
        "origin", "wanted", F.shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("draw"),
        (F.min("draw") == F.max("draw")).alias("is_single"),
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("origin").orderBy("bucket")
    ) - F.col("size")
    return histograms_df.withColumn("wanted", F.col("wanted") - preceding_size).filter(
        "wanted > 0 and wanted <= size"
    )
