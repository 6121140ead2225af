"""Add synthetic columns to any keyed batch or streaming DataFrame."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.draws import (
    DEFAULT_SEED,
    UniformInteger,
    ValueGenerator,
    derive_bits,
    row_bits,
)
from clickloom.functions.quoting import format_literals
from clickloom.vocabulary import DWELL_SECONDS, STEP_SECONDS

_BITS = "_bits"

# Catalogue rows are numbered in parallel across this many hash buckets. Changing it changes which rows are sampled.
_CATALOGUE_BUCKETS = 1024


def with_random_columns(
    df: DataFrame,
    generators: Mapping[str, ValueGenerator],
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add an independent random column per generator, without a shuffle.

    Each value depends only on the seed, the column name and the row's ``keys``. Rows with equal keys therefore get
    equal values, which is how all rows of a session get the same id.
    """
    random_columns = {
        name: F.expr(generator.draw(derive_bits(_BITS, name)))
        for name, generator in generators.items()
    }
    return (
        df.withColumn(_BITS, F.expr(row_bits(seed, keys)))
        .withColumns(random_columns)
        .drop(_BITS)
    )


def fill_missing(
    df: DataFrame,
    generators: Mapping[str, ValueGenerator],
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fill nulls in the generators' columns with random values, and record the number filled per row in ``filled``."""
    null_count = sum((F.isnull(name).cast("int") for name in generators), F.lit(0))
    bits = row_bits(seed, keys)
    filled_columns = {
        name: F.coalesce(name, F.expr(generator.draw(derive_bits(bits, name))))
        for name, generator in generators.items()
    }
    return df.withColumns({"filled": null_count} | filled_columns)


def with_interval(
    df: DataFrame,
    base_time: Column,
    ordinal: Column,
    step: int = STEP_SECONDS,
    length: int = DWELL_SECONDS,
) -> DataFrame:
    """Add ``start_time`` at ``base_time + ordinal * step`` and ``stop_time`` ``length`` seconds later, in epoch seconds."""
    start = base_time + ordinal.cast("long") * step
    return df.withColumns({"start_time": start, "stop_time": start + length})


def with_samples(
    df: DataFrame,
    output_cols: Sequence[str],
    catalogue: DataFrame,
    value_col: str,
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each of ``output_cols`` as an independent uniform sample of the catalogue's ``value_col``.

    Sampling is an equi-join on a random row number. Spark broadcasts a small catalogue;
    a large one is shuffled without skew, since the join keys are uniformly distributed.
    """
    indexed_catalogue, row_count = _add_row_numbers(
        catalogue.select(F.col(value_col).alias("_value"))
    )
    if not row_count:
        raise ValueError("cannot sample from an empty catalogue")
    for name in output_cols:
        keyed = with_random_columns(
            df, {name: UniformInteger(1, row_count)}, keys, seed
        ).withColumn("_row", F.col(name))
        df = (
            keyed.join(indexed_catalogue, "_row")
            .withColumn(name, F.col("_value"))
            .drop("_row", "_value")
        )
    return df


def _add_row_numbers(values: DataFrame) -> tuple[DataFrame, int]:
    """Return the values with consecutive 1-based row numbers, independent of input order, and the row count."""
    bucketed = values.withColumn("_part", F.pmod(F.hash("_value"), _CATALOGUE_BUCKETS))
    bucket_sizes = dict(bucketed.groupBy("_part").count().collect())
    offsets = list(
        accumulate(
            (bucket_sizes.get(bucket, 0) for bucket in range(_CATALOGUE_BUCKETS)),
            initial=0,
        )
    )
    bucket_offset = F.expr(f"bigint(get(array({format_literals(offsets)}), _part))")
    row_in_bucket = F.row_number().over(Window.partitionBy("_part").orderBy("_value"))
    return (
        bucketed.select((bucket_offset + row_in_bucket).alias("_row"), "_value"),
        offsets[-1],
    )
