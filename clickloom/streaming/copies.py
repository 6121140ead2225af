"""Stream deduplication without a watermark, so duplicates are dropped however late or often they arrive."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key over the lifetime of the stream. Only the keys are kept in the state store.

    Unlike in a batch query, streaming ``dropDuplicates`` does no partial aggregation before the shuffle, so all
    duplicates of a hot key would go to one task. To avoid this skew, each task first deduplicates its Arrow batches.
    """
    key_columns = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("_row", "min")])["_row_min"]
            yield batch.take(first_indices.combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(key_columns)
