"""Enrich wide rows from lookup tables, reusing a shuffle that those rows already require."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.quoting import identifier
from clickloom.operators.sieve import may_be_among
from clickloom.operators.skew import is_broadcastable


class Lookup(NamedTuple):
    """A lookup table that is unique on the join key ``key``, with its join type ``how``."""

    table: DataFrame
    key: str
    how: Literal["left", "inner"] = "left"


def partition_with_lookups(
    df: DataFrame,
    num_partitions: int,
    partition_col: str,
    lookups: Sequence[Lookup] = (),
) -> DataFrame:
    """Repartition rows by the partition id in ``partition_col`` and join them to all the ``lookups``.

    The rows are shuffled once, regardless of lookup size. Small lookups are broadcast. Large ones are joined to
    the distinct join keys, and the matches are shuffled together with the rows and attached within each partition.
    """
    joined_df, large_lookups = df, []
    for lookup in lookups:
        if is_broadcastable(lookup.table):
            joined_df = joined_df.join(
                F.broadcast(lookup.table), lookup.key, lookup.how
            )
        else:
            large_lookups.append(lookup)
    if not large_lookups:
        return joined_df.repartitionById(num_partitions, partition_col)
    group_cols = [partition_col, *dict.fromkeys(lookup.key for lookup in large_lookups)]
    matches_df = df.select(*group_cols).distinct()
    for lookup_df, key, how in large_lookups:
        # Equal keys of different types hash differently, so only pre-filter when the types match.
        if lookup_df.schema[key].dataType == df.schema[key].dataType:
            lookup_df = lookup_df.filter(may_be_among(df, [key]))
        matches_df = matches_df.join(lookup_df, key, how)
    packed_df = matches_df.select(
        *group_cols,
        F.struct(*map(identifier, matches_df.drop(*group_cols).columns)).alias("_found")
    )
    # A window preserves the existing partitioning, whereas a join may trigger another shuffle.
    partitioned_df = joined_df.unionByName(
        packed_df, allowMissingColumns=True
    ).repartitionById(num_partitions, partition_col)
    enriched_df = partitioned_df.withColumn(
        "_shared",
        F.first("_found", ignorenulls=True).over(Window.partitionBy(*group_cols)),
    )
    result_df = enriched_df.filter(F.isnull("_found") & F.isnotnull("_shared"))
    return result_df.select(*map(identifier, joined_df.columns), "_shared.*")
