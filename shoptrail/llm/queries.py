"""Queries that apply each corpus operator to a full table in a data directory, as functions of `(spark, data_dir)`.

The directory contains the `documents`, `pages` and `benchmark` tables. Large outputs, such as token ids, are hashed
so that runs are easy to compare. Vocabularies are loaded from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from shoptrail.llm.bpe import (
    BytePairTokenizer,
    decode_documents,
    encode_documents,
    pack_token_ids,
)
from shoptrail.llm.decontamination import Benchmark, find_contamination
from shoptrail.llm.documents import read_table
from shoptrail.llm.exact_dedup import DigestIndex
from shoptrail.llm.html_text import extract_main_text
from shoptrail.llm.jaccard_join import SimilarityConfig, near_duplicate_groups
from shoptrail.llm.language_id import identify_languages, train_language_model
from shoptrail.llm.line_dedup import drop_duplicate_lines
from shoptrail.llm.personal_data import detect_pii
from shoptrail.llm.token_counts import UnigramModel, count_tokens
from shoptrail.llm.training_shards import read_sequences, write_training_shards
from shoptrail.sources.scratch import new_scratch_path

BPE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def get_reference_sql(name: str) -> str:
    """Return the unoptimized DuckDB reference SQL for the named query. Only queries expressible in SQL have one."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_bpe_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    return BytePairTokenizer.from_file(
        vocabulary_path(BPE_VOCABULARY_FILE, tokenizer_dir)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    docs = read_table(spark, data_dir, "documents")
    return DigestIndex(spark).admit(docs, delivery="documents").drop("document")


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    tokenizer = load_bpe_tokenizer(tokenizer_dir)
    encoded_df = encode_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return decode_documents(encoded_df, tokenizer).select(
        "doc_id",
        "n_tokens",
        sha2(pack_token_ids("token_ids"), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line in the corpus from each document."""
    return drop_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents flagged `held_out` are excluded from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using a Jaccard threshold of 0.85 on 4-word shingles."""
    groups_df = near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(words=4, threshold=0.85),
    )
    return groups_df.select("doc_id", "n_shingles", "component_id")


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the token count and log probability of each document's most likely segmentation."""
    model = UnigramModel.from_file(
        vocabulary_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), model).select(
        "doc_id", "n_tokens", "log_probability"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and which items they match."""
    benchmark = Benchmark(read_table(spark, data_dir, "benchmark"))
    return find_contamination(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled training shards, then read back each sequence's location and hash."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = output_dir or new_scratch_path(spark, "training-shards")
    shards = write_training_shards(
        docs, load_bpe_tokenizer(tokenizer_dir), output_dir, key="first epoch"
    )
    return (
        read_sequences(spark, shards)
        .withColumn("tokens_sha256", sha2("tokens", 256))
        .drop("tokens")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts by kind and a hash of the base spans, plus all spans as `kind:start:end`."""
    base_spans = F.filter("spans", lambda span: span["base"])

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
