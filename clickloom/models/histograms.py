"""Fixed-size histograms that cover the full range of observed values.

Bins are equi-depth, except that the two outermost are repeatedly halved until they hold a single value. An extreme
outlier is therefore sampled at about its observed frequency instead of widening an entire bin.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.draws import UniformInteger, ValueGenerator, derive_bits
from clickloom.functions.quoting import format_literals
from clickloom.operators.ordered import with_window_columns

_NUM_BINS = 200
_TAIL_HALVINGS = 40

_TAIL_QUANTILE_LEVELS = [
    0.0,
    *(0.5**halvings / _NUM_BINS for halvings in range(_TAIL_HALVINGS, 0, -1)),
]
# The quantile level of each bin edge, i.e. the fraction of values below it.
_QUANTILE_LEVELS = [
    *_TAIL_QUANTILE_LEVELS,
    *(i / _NUM_BINS for i in range(1, _NUM_BINS)),
    *(1 - level for level in reversed(_TAIL_QUANTILE_LEVELS)),
]


def count_values(numbers: DataFrame) -> DataFrame:
    """Return the ``count`` of each distinct ``value`` per column ``name``."""
    doubles = numbers.select(*(F.col(name).cast("double") for name in numbers.columns))
    return doubles.unpivot([], None, "name", "value").groupBy("name", "value").count()


def fit_histograms(value_counts: DataFrame) -> DataFrame:
    """Compute the ``null_share`` and the bin ``edges`` (exact quantiles) for each ``name`` with non-null values."""
    non_null_count = F.sum(F.when(F.isnotnull("value"), F.col("count")))
    totals = value_counts.groupBy("name").agg(
        non_null_count.alias("known"),
        (1 - non_null_count / F.sum("count")).alias("null_share"),
    )
    quantile_levels = totals.selectExpr(
        "*", f"explode(array({format_literals(_QUANTILE_LEVELS)})) as share"
    )
    ranks = quantile_levels.withColumn(
        "rank", F.expr("least(floor(share * known), known - 1)")
    )
    cumulative_counts = with_window_columns(
        value_counts.filter("value is not null"),
        ["name"],
        ["value"],
        running={"stop": F.col("count")},
    )
    edges = cumulative_counts.join(F.broadcast(ranks), "name").filter(
        "stop - count <= rank and rank < stop"
    )
    return edges.groupBy("name", "null_share").agg(
        F.sort_array(F.collect_list("value")).alias("edges")
    )


@dataclass(frozen=True)
class Histogram(ValueGenerator):
    """Samples any integer within a bin or, for non-integers, one of its two ``edges`` to preserve observed precision."""

    edges: Sequence[float]
    is_whole: bool

    def draw(self, bits: str) -> str:
        base_bin = UniformInteger(0, _NUM_BINS - 1).draw(bits)
        fraction = _uniform_fraction_sql(derive_bits(bits, "within"))
        halvings = f"least(floor(-log2({_uniform_fraction_sql(derive_bits(bits, 'tail'))})), {_TAIL_HALVINGS})"
        tail_offset = f"case {base_bin} when 0 then -{halvings} when {_NUM_BINS - 1} then {halvings} else 0 end"
        edges = f"array({format_literals(self.edges)})"
        bin_no = f"int({_TAIL_HALVINGS} + {base_bin} + {tail_offset})"
        low = f"get({edges}, {bin_no})"
        high = f"get({edges}, {bin_no} + 1)"
        if self.is_whole:
            return f"({low} + floor({fraction} * ({high} - {low} + 1)))"
        return f"if({fraction} < 0.5D, {low}, {high})"


def _uniform_fraction_sql(bits: str) -> str:
    """Return SQL for a uniform random double in [0, 1)."""
    return f"(shiftrightunsigned({bits}, 11) / {2**53}D)"
