"""Predefined jobs that run each operator with standard settings on a directory of corpus tables.

Every job takes ``(spark, data_dir)`` and returns one row per document or page, with digests instead of full text.
Where the result can be expressed in SQL, the equivalent DuckDB query follows the job as a constant.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.decontamination import mark_contamination
from clickloom.llm.documents import to_utf8_bytes
from clickloom.llm.line_dedup import with_frequent_lines_removed
from clickloom.llm.mixing import MixPlan, assign_round_robin_weights, plan_mix
from clickloom.llm.quality_model import fit_quality_model
from clickloom.llm.quality_rules import evaluate_quality
from clickloom.llm.repeats import remove_repeated_substrings
from clickloom.llm.simhash import PigeonRing, group_near_duplicates
from clickloom.llm.token_counts import WholeTokenCounter, with_token_counts
from clickloom.llm.toxicity import fit_toxicity_model
from clickloom.llm.training import Scorer, with_scores
from clickloom.llm.warc import read_records, summarize_records, write_archive
from clickloom.sources.workspace import new_scratch_path

CONTEXT_TOKENS = 4096


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, the lines that fail each rule, and whether it passes the filter."""
    evaluated_df = evaluate_quality(_read_texts(spark, data_dir))
    return evaluated_df.withColumn("cleaned_sha256", F.sha2("cleaned_text", 256)).drop(
        "text", "cleaned_text"
    )


BASE_MEASURES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING) AS run
    FROM words QUALIFY len(run) = 8
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) AS steps(step)
    GROUP BY doc_id
), measures AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(measures.n_repeat_words, 0) AS n_repeat_words,
    len(words) < 20 OR 100 * coalesce(measures.n_repeat_words, 0) > 30 * len(words) AS base_failed
FROM measures
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 100+ bytes seen earlier in the corpus; return per-document counts and a digest of the rest."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_substrings(_read_texts(spark, data_dir), window=100).select(
        "doc_id",
        F.length(to_utf8_bytes()).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and summarize each page's record."""
    archive_dir = new_scratch_path(spark, "archive")
    index_df = write_archive(
        read_corpus_table(spark, data_dir, "pages"),
        archive_dir,
        datetime.now(UTC),
        min_revisit_bytes=100,
    )
    return summarize_records(read_records(index_df, archive_dir)).drop(
        "record_id", "url"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents; return per-document line counts and a digest of the rest."""
    deduplicated_df = with_frequent_lines_removed(
        _read_texts(spark, data_dir), min_docs=10
    )
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


FREQUENT_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(every) AS line, unnest(range(len(every))) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS every FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that are covered by benchmark 10-grams, and summarize the matching items."""
    marked_df = mark_contamination(
        _read_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
        window=10,
    )
    return marked_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS run
    FROM (SELECT is_item, id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
), phrases AS (
    SELECT id::VARCHAR AS item_id, run AS phrase FROM runs WHERE is_item AND (len(run) = 10 OR place = 0)
), candidates AS (
    SELECT id, place, run[:width] AS phrase FROM runs, (SELECT DISTINCT len(phrase) AS width FROM phrases)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT id, item_id, place + unnest(range(len(phrase))) AS word_no FROM candidates JOIN phrases USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the id of the first document in its near-duplicate group."""
    groups_df = group_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=3, ring=PigeonRing(max_distance=3)
    )
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) as fingerprint",
        "component_id",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    counts_df = with_token_counts(
        _read_texts(spark, data_dir), WholeTokenCounter.load("piece_bpe_32k.model")
    )
    return counts_df.drop("text").withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with one fifth of the labels held out."""
    return _train_and_score(
        spark,
        data_dir,
        "quality",
        fit_quality_model,
        _assign_fold(5) == 0,
        threshold=0.3,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one third of the labels held out."""
    return _train_and_score(
        spark,
        data_dir,
        "toxic",
        fit_toxicity_model,
        _assign_fold(3) == 1,
        threshold=0.7,
    )


def build_standard_mix(docs_df: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, with round-robin source weights 3, 1, 2 and at most two uses per document."""
    return plan_mix(
        docs_df,
        assign_round_robin_weights(docs_df, (3, 1, 2)),
        budget=1.5,
        max_repeats=2,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, along with its source's target."""
    return build_standard_mix(read_corpus_table(spark, data_dir, "documents")).shares()


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    label_column: str,
    fit_fn: Callable[[DataFrame, DataFrame], Scorer],
    is_held_out: Column,
    threshold: float,
) -> DataFrame:
    texts_df = _read_texts(spark, data_dir)
    labels_df = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", F.col(label_column).alias("label"))
    )
    return with_scores(texts_df, fit_fn(texts_df, labels_df)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
