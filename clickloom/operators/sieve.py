"""Filter, deduplicate and bucket wide rows using only their key columns, to avoid shuffling full rows."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.draws import row_bits
from clickloom.session import create_local_dataframe
from clickloom.sources.stored import overwrite_table

# Maximum Bloom filter size in 64-bit words (8 MB). The false positive rate is about 1% at four million keys.
_MOST_WORDS = 1 << 20


def may_be_among(lookup_df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a Bloom filter predicate that matches every row whose ``keys`` occur in ``lookup_df``.

    Use it as a pre-filter before an exact check. Its size is bounded, so more keys only add false positives.
    """
    hash_sql = row_bits(0, keys)
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    nonzero_words = (
        lookup_df.groupBy(F.pmod(F.expr(hash_sql), _MOST_WORDS))
        .agg(F.bit_or(mask))
        .toArrow()
    )
    word_indices, masks = (column.to_numpy() for column in nonzero_words.columns)
    # Folding the filter in half introduces no false negatives, so shrink it when there are few keys.
    words = np.zeros(min(1 << len(word_indices).bit_length(), _MOST_WORDS), np.int64)
    np.bitwise_or.at(words, word_indices % len(words), masks)
    bloom_filter = create_local_dataframe(
        lookup_df.sparkSession, [(words,)], "words array<bigint>"
    ).scalar()
    return (
        F.get(
            bloom_filter, F.pmod(F.expr(hash_sql), len(words)).cast("int")
        ).bitwiseAND(mask)
        == mask
    )


def build_duplicate_filter(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that matches every row whose ``keys`` are duplicated in ``df``, with few false positives."""
    return may_be_among(
        df.groupBy(*keys).agg(F.count("*").alias("_times")).filter("_times > 1"), keys
    )


def deduplicate(
    df: DataFrame, keys: Sequence[str], seen: DataFrame | None = None
) -> DataFrame:
    """Keep one row per key, excluding the keys in ``seen``. Only potential duplicates are shuffled."""
    all_keys = (
        df.select(*keys) if seen is None else df.select(*keys).union(seen.select(*keys))
    )
    maybe_duplicate = build_duplicate_filter(all_keys, keys)
    deduplicated = df.filter(maybe_duplicate).dropDuplicates(list(keys))
    if seen is not None:
        deduplicated = deduplicated.join(
            seen.filter(maybe_duplicate).select(*keys).distinct(),
            list(keys),
            "left_anti",
        )
    return df.filter(~maybe_duplicate).unionByName(deduplicated)


def with_range_id(
    df: DataFrame,
    keys: Sequence[str],
    num_ranges: int,
    name: str,
    folder: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Split the keys into about ``num_ranges`` equal ranges and add each row's range ID without shuffling the rows.

    The bounds are sampled, so they are written to ``folder`` to keep them consistent for all readers of the result.
    If ``df`` is expensive to read, pass a cheaper DataFrame with a similar key distribution as ``sized_by``.
    """
    sort_key = F.struct(*keys)
    partitioned_keys = (
        (df if sized_by is None else sized_by)
        .select(*keys)
        .repartitionByRange(num_ranges, *keys)
    )
    lower_bounds = partitioned_keys.groupBy(F.spark_partition_id()).agg(
        F.min(sort_key).alias("first")
    )
    bounds = overwrite_table(
        lower_bounds.agg(F.sort_array(F.collect_list("first")).alias("firsts")), folder
    ).scalar()
    result = df.withColumn(name, F.lit(0))
    # Binary search for the last range whose lower bound is less than or equal to the row's key.
    for power in reversed(range((num_ranges - 1).bit_length())):
        candidate_id = F.col(name) + 2**power
        result = result.withColumn(
            name,
            F.when(F.get(bounds, candidate_id) <= sort_key, candidate_id).otherwise(
                F.col(name)
            ),
        )
    return result
