"""Corpus preprocessing pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's full output. All stages but the last
only filter rows and preserve every input column, regardless of its name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.bpe import encode_and_verify
from shoptrail.llm.decontamination import Benchmark, drop_contaminated
from shoptrail.llm.documents import configure_for_text, read_table, checkpoint_stage
from shoptrail.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from shoptrail.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from shoptrail.llm.language_id import filter_by_language_score, train_language_model
from shoptrail.llm.queries import load_bpe_tokenizer


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled rows and drop documents with no language probability above 0.5.

    Null texts and texts with no letters are dropped. Rows are not dropped for having a null `lang` or being duplicates.
    """
    configure_for_text(spark)
    return filter_by_language_score(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, treating null as empty.

    Keeps the longest text in each group, breaking ties by smallest id.
    """
    return drop_exact_duplicates(
        docs, DigestIndex(configure_for_text(spark)), delivery="documents"
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates using a Jaccard similarity threshold of 0.8 on 5-word shingles.

    Keeps one row per connected component, the one with the smallest id. Blank texts are kept.
    """
    configure_for_text(spark)
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full.

    Null texts are kept.
    """
    return drop_contaminated(docs, Benchmark(read_table(spark, sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and a round-trip check for each row, treating null text as empty."""
    configure_for_text(spark)
    return encode_and_verify(docs, load_bpe_tokenizer()).select(
        "doc_id", "token_ids", "n_tokens", "decodes_to_text"
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written as Parquet under `spark.checkpoint.dir` and reread."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_stage(stage(spark, docs, sf_dir), name)
    return docs
