"""Build a training mix from raw documents: clean, deduplicate lines and documents, decontaminate, then mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and processes the full
output of the previous stage. All but the last preserve their input columns, regardless of column names, and keep
``n_chars`` in sync with the text. Nulls are allowed in any column, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.decontamination import drop_contaminated
from clickloom.llm.jobs import read_corpus_table, build_standard_mix
from clickloom.llm.line_dedup import remove_frequent_lines
from clickloom.llm.quality_rules import filter_clean_documents
from clickloom.llm.simhash import PigeonRing, drop_near_duplicates
from clickloom.session import start_session
from clickloom.sources.workspace import interim_tables, materialize


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules, such as empty ones."""
    return _recompute_n_chars(filter_clean_documents(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. All rows are kept, even if their text becomes empty."""
    return _recompute_n_chars(remove_frequent_lines(docs, min_docs=10))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Empty texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, ring=PigeonRing(max_distance=3))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target. ``copy_no`` numbers the copies."""
    return build_standard_mix(docs).apply(docs)


STAGES = [
    ("quality_rules", clean),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Results are stored under ``spark.checkpoint.dir``; only the last stays."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (final_name, final_stage) = STAGES
    with interim_tables(spark, "pipeline") as materialize_interim:
        for _, stage in cleaning_stages:
            docs = materialize_interim(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def main() -> None:
    """Run the pipeline over a folder of corpus tables, and write the mix as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(start_session(), args.corpus).write.parquet(args.output)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
