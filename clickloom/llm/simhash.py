"""Near-duplicate document detection using SimHash fingerprints and pigeonring filtering."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickloom.functions.quoting import identifier
from clickloom.llm.arrays import lengths_to_segment_ids, ranges, runs
from clickloom.llm.documents import DOC_KEY, key_columns
from clickloom.llm.tasks import SLICE_BYTES, whole_groups, with_text_results
from clickloom.llm.texts import NON_WHITESPACE_TABLE, TextBatch, WordBatch
from clickloom.operators.components import (
    EDGE_SCHEMA,
    contract_to_stars,
    connected_components,
)
from clickloom.operators.skew import first_per_key, skew_join
from clickloom.session import (
    ship_library_with_tasks,
    create_local_dataframe,
    get_task_count,
)
from clickloom.sources.workspace import materialize

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_MAX_PENDING_EDGES = 500_000


@dataclass(frozen=True)
class PigeonRing:
    """Splits fingerprints into a ring of equal segments to find pairs within Hamming distance ``max_distance``.

    By the pigeonring principle (Qin and Xiao, 2018), such a pair has a starting segment from which the cumulative
    distance never exceeds the average: for every ``n``, the first ``n`` segments differ in at most
    ``n * max_distance / segments`` bits. These thresholds are checked on chains of ``chain`` consecutive segments.
    """

    max_distance: int = 3
    segments: int = 8
    chain: int = 5

    def __post_init__(self) -> None:
        if _FINGERPRINT_BITS % self.segments or not (
            0 <= self.max_distance < self.segments and 1 <= self.chain <= self.segments
        ):
            raise ValueError(
                "segments must divide 64, exceed max_distance, and be no fewer than a chain's"
            )

    @property
    def budgets(self) -> list[int]:
        """The Hamming distance threshold for each prefix of a chain, shortest prefix first."""
        return [
            length * self.max_distance // self.segments
            for length in range(1, self.chain + 1)
        ]

    def segment(self, index: int) -> int:
        """Return the bitmask of the segment at ``index``, wrapping around the ring."""
        width = _FINGERPRINT_BITS // self.segments
        return (1 << width) - 1 << index % self.segments * width

    def signatures(self) -> list[int]:
        """Return bitmasks such that any pair with a chain within the thresholds is equal under at least one.

        The thresholds allow only a few segments of a chain to differ. There is one mask for each starting segment
        and each choice of differing segments, covering the rest of the chain.
        """
        thresholds, masks = self.budgets, set()
        for differing in combinations(range(self.chain), thresholds[-1]):
            if all(
                distance <= thresholds[offset]
                for distance, offset in enumerate(differing, 1)
            ):
                matching = [
                    offset for offset in range(self.chain) if offset not in differing
                ]
                masks |= {
                    sum(self.segment(start + offset) for offset in matching)
                    for start in range(self.segments)
                }
        return sorted(masks)

    def finer(self, mask: int) -> list[int]:
        """Return wider masks such that any near-duplicate pair equal under ``mask`` is equal under at least one.

        The unmasked bits are split into ``max_distance + 1`` parts, so at least one part has no differences.
        """
        unmasked_bits = [
            1 << bit for bit in range(_FINGERPRINT_BITS) if not mask >> bit & 1
        ]
        num_parts = self.max_distance + 1
        return [
            mask % 2**_FINGERPRINT_BITS | sum(unmasked_bits[part::num_parts])
            for part in range(num_parts)
        ]

    def has_viable_chain(self, differences: np.ndarray) -> np.ndarray:
        """Return whether each XOR of two fingerprints has a chain that satisfies all prefix thresholds."""
        segment_distances = np.stack(
            [
                np.bitwise_count(differences & np.uint64(self.segment(n)))
                for n in range(self.segments)
            ]
        )
        prefix_distances = np.zeros_like(segment_distances)
        is_viable = np.ones(segment_distances.shape, bool)
        for offset, threshold in enumerate(self.budgets):
            prefix_distances += np.roll(segment_distances, -offset, axis=0)
            is_viable &= prefix_distances <= threshold
        return is_viable.any(axis=0)


def with_fingerprints(docs_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, a signed 64-bit SimHash computed as the bitwise majority of a text's shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. The words of each shingle are joined with
    spaces and hashed with XXH64; repeated shingles count every time. A text with fewer than ``shingle_words`` words
    is a single shingle, and a text with no words has fingerprint 0.
    """
    return with_text_results(
        docs_df, partial(_compute_fingerprints, shingle_words), "fingerprint long"
    )


def build_similarity_edges(
    fingerprints_df: DataFrame, ring: PigeonRing = PigeonRing(), max_bucket: int = 512
) -> DataFrame:
    """Return edges (``high``, ``low``) with the same connectivity as all near-duplicate pairs of distinct fingerprints.

    Fingerprints are compared only within a bucket, whose members are equal under a signature mask. Buckets larger
    than ``max_bucket`` are split using finer masks, which loses no near-duplicate pair. Each pass fixes more bits,
    so after a few passes no bucket can hold that many distinct fingerprints, however dense a cluster is. Each task
    contracts its pairs to spanning stars before emitting them.
    """
    if max_bucket < 2**ring.max_distance:
        raise ValueError(
            "a bucket must hold all fingerprints that differ only in max_distance given bits"
        )
    ship_library_with_tasks()
    spark = fingerprints_df.sparkSession
    bucket_key = F.expr("xxhash64(mask, fingerprint & mask)")
    members_df = fingerprints_df.select(
        "fingerprint",
        F.explode(F.lit(_to_signed_int64(ring.signatures()))).alias("mask"),
    )
    members_df = members_df.withColumn("mask", F.col("mask").cast("long")).withColumn(
        "bucket", bucket_key
    )
    finalized_dfs = []
    while True:
        sizes_df = members_df.groupBy("bucket").agg(
            F.count("*").alias("size"), F.min("mask").alias("coarse")
        )
        oversized_df = materialize(
            sizes_df.filter(F.col("size") > max_bucket).hint("rebalance"),
            "crowded-buckets",
        )
        # Safe to collect: masks depend only on the ring, so their number does not grow with the corpus.
        finer_masks = [
            (mask, _to_signed_int64(ring.finer(mask)))
            for mask, in oversized_df.select("coarse").distinct().collect()
        ]
        if not finer_masks:
            break
        flagged_df = skew_join(
            members_df, oversized_df, ["bucket"], spread_by=["fingerprint"], how="left"
        )
        finalized_dfs.append(
            flagged_df.filter("coarse is null").select("bucket", "fingerprint")
        )
        mask_lookup_df = F.broadcast(
            create_local_dataframe(spark, finer_masks, "coarse long, finer array<long>")
        )
        refined_df = flagged_df.join(mask_lookup_df, "coarse").select(
            "fingerprint", F.explode("finer").alias("mask")
        )
        members_df = materialize(
            refined_df.distinct().withColumn("bucket", bucket_key), "refined-buckets"
        )
    all_members_df = reduce(
        DataFrame.union, finalized_dfs, members_df.select("bucket", "fingerprint")
    )
    by_bucket_df = all_members_df.repartition(
        get_task_count(spark), "bucket"
    ).sortWithinPartitions("bucket", "fingerprint")
    return by_bucket_df.mapInArrow(partial(_find_bucket_edges, ring), EDGE_SCHEMA)


def group_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 3,
    ring: PigeonRing = PigeonRing(),
    max_bucket: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``is_first`` and the document key for each input row.

    Documents are grouped into connected components, linking fingerprints within the ring's Hamming distance.
    ``component_id`` is the smallest ``doc_id`` in the component, and ``is_first`` flags that document. Identical
    fingerprints are treated as a single node.

    Null and empty texts have fingerprint 0 and are linked like any other. Null ids sort last, so ``component_id``
    is null only if every id in the component is null. Different texts with the same id are ordered by hash, and
    duplicate rows get the same result. Other columns are ignored, and empty input produces empty output.
    """
    fingerprinted_df = with_fingerprints(
        docs_df.select("doc_id", "text"), shingle_words
    )
    fingerprints_df = materialize(
        fingerprinted_df.select("doc_id", *key_columns(), "fingerprint"), "fingerprints"
    )
    first_docs_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
    )
    first_docs_df = materialize(first_docs_df, "distinct-fingerprints")

    roots_df = connected_components(
        build_similarity_edges(first_docs_df, ring, max_bucket)
    ).toDF("fingerprint", "root")
    components_df = first_docs_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components_df = materialize(components_df, "fingerprint-roots")
    canonical_df = components_df.groupBy("root").agg(F.min("first").alias("leader"))
    assignments_df = skew_join(
        components_df, canonical_df, ["root"], spread_by=["fingerprint"]
    ).select("fingerprint", "leader")
    return skew_join(
        fingerprints_df, assignments_df, ["fingerprint"], spread_by=DOC_KEY
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "leader.doc_id as component_id",
        "doc = leader.doc and twin = leader.twin as is_first",
        *DOC_KEY,
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, ring: PigeonRing = PigeonRing()
) -> DataFrame:
    """Keep exactly one unmodified row per component of :func:`group_near_duplicates`: its first document.

    If that document appears in several rows, the remaining columns break the tie.
    """
    first_keys_df = (
        group_near_duplicates(docs_df, shingle_words, ring)
        .filter("is_first")
        .select(*DOC_KEY)
        .distinct()
    )
    tiebreaker = F.to_json(F.struct(*map(identifier, docs_df.drop("text").columns)))
    keyed_df = docs_df.select(*key_columns(), tiebreaker, F.struct("*")).toDF(
        *DOC_KEY, "others", "row"
    )
    return (
        first_per_key(keyed_df, DOC_KEY, ["others"])
        .join(first_keys_df, list(DOC_KEY), "left_semi")
        .select("row.*")
    )


def _compute_fingerprints(
    shingle_words: int, batch: list[bytes]
) -> dict[str, np.ndarray]:
    words = WordBatch(TextBatch(batch), NON_WHITESPACE_TABLE, lower=True)
    data, offsets = words.spaced()
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    first_words = ranges(words.offsets[:-1], shingle_counts)
    doc_indices = lengths_to_segment_ids(shingle_counts)
    shingle_slices = map(
        slice,
        offsets[first_words].tolist(),
        (offsets[first_words + widths[doc_indices]] - 1).tolist(),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(data.__getitem__, shingle_slices), repeat(_HASH_SEED)),
        "<u8",
        len(doc_indices),
    )

    # For each byte position in the hashes, build a histogram of values and convert it to counts of its eight bits.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    fingerprints = np.empty((len(batch), 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histograms = np.bincount(
            doc_indices << 8 | values, minlength=len(batch) << 8
        ).reshape(-1, 256)
        fingerprints[:, byte_index] = np.packbits(
            2 * (histograms @ byte_to_bits) > shingle_counts[:, None]
        )
    return {"fingerprint": fingerprints.view("<i8").ravel()}


def _to_signed_int64(masks: list[int]) -> list[int]:
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_bucket_edges(
    ring: PigeonRing, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield near-duplicate edges by comparing all pairs within each bucket, vectorized across a batch's buckets."""
    for buckets in whole_groups(batches, "bucket", SLICE_BYTES):
        fingerprints = buckets["fingerprint"].to_numpy()
        starts, sizes = runs(buckets["bucket"].to_numpy())
        rows = np.arange(len(fingerprints))
        bucket_ends = np.repeat(starts + sizes, sizes)
        edges = [np.zeros((2, 0), np.int64)]
        num_pending = 0
        for offset in range(1, sizes.max()):
            rows = rows[rows + offset < bucket_ends[rows]]
            differences = (fingerprints[rows] ^ fingerprints[rows + offset]).view(
                np.uint64
            )
            candidates = np.flatnonzero(ring.has_viable_chain(differences))
            matches = rows[
                candidates[
                    np.bitwise_count(differences[candidates]) <= ring.max_distance
                ]
            ]
            edges.append(
                np.stack([fingerprints[matches + offset], fingerprints[matches]])
            )
            if (num_pending := num_pending + len(matches)) > _MAX_PENDING_EDGES:
                edges = [contract_to_stars(np.hstack(edges))]
                num_pending = 0
        high, low = contract_to_stars(np.hstack(edges))
        yield pa.record_batch({"high": high, "low": low})
