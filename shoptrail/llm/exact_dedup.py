"""Exact deduplication against a persistent digest index.

The index is a Parquet table bucketed and sorted by digest. Each delivery is repartitioned to match the buckets
and sort-merge joined against it, so the index is never shuffled or rewritten, regardless of its size.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from shoptrail.llm.documents import (
    document_key,
    filter_kept_documents,
    releasing_shuffles,
    checkpoint_stage,
)
from shoptrail.llm.expressions import WHITE_SPACE
from shoptrail.operators.keys import join_lookup
from shoptrail.session import get_shuffle_partitions
from shoptrail.sources import storage
from shoptrail.sources.scratch import new_scratch_path

_GENERATION_PATTERN = re.compile(r"generation-(\d+)-buckets-(\d+)")


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the text with ASCII whitespace removed. Null is treated as empty."""
    return unhex(
        sha2(regexp_replace(coalesce(text, lit("")), f"[{WHITE_SPACE}]+", ""), 256)
    )


class DigestIndex:
    """Persistent index mapping each ingested text's digest to the integer id and delivery of the kept row.

    It is stored under the absolute `path`, or in a new directory under `spark.checkpoint.dir`, and does not support
    concurrent writers. `buckets` only applies to a new index and defaults to the session's shuffle partition count.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ):
        self.spark = spark
        self.path = path or new_scratch_path(spark, "digest-index")
        committed = [
            gen
            for gen in self._generations()
            if storage.exists(spark, f"{self._folder(*gen)}/_SUCCESS")
        ]
        self.generation, self.buckets = max(
            committed, default=(0, buckets or get_shuffle_partitions(spark))
        )

    def read(self) -> DataFrame:
        """Return the current index entries, with columns `digest`, `keep_id` and `delivery`."""
        with self._table(self.generation, self.buckets) as table:
            return self.spark.table(table)

    def admit(
        self,
        docs: DataFrame,
        delivery: str,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Append new digests to the index and return a deduplication decision for every row of `docs`.

        Texts are duplicates if they differ only in ASCII whitespace, so null, empty and blank texts all match.
        A row from an earlier delivery takes precedence. Otherwise the row with the most code points is kept, with
        ties broken by smallest id, nulls last; if both tie, exactly one row is kept. The call is idempotent for
        the same rows and `delivery`, so an interrupted job can safely be rerun.

        The result has the id, `keep_id`, `group_size` (rows with the same digest in this delivery), `kept`,
        `text_sha256` and the `document` key. No other column is read, and empty input gives an empty result.
        """
        text = col(text_column)
        digests_df = docs.select(
            document_key(id_column, text_column),
            text_digest(text).alias("digest"),
            coalesce(length(text), lit(0)).alias("length"),
            monotonically_increasing_id().alias("row"),
        )
        digests_df = checkpoint_stage(digests_df, "digests")
        best_row = F.min(struct((-col("length")).alias("shortness"), "document", "row"))
        groups_df = digests_df.groupBy("digest").agg(
            best_row.alias("best"), count("*").alias("group_size")
        )
        # Without this checkpoint, Spark would join a small index first, skewing all copies of a text into one task.
        groups_df = checkpoint_stage(groups_df, "digest-groups").repartition(
            self.buckets, "digest"
        )

        new_groups_df = groups_df.join(self.read().hint("merge"), "digest", "left_anti")
        self._append(
            new_groups_df.select("digest", "best.document.id", lit(delivery)),
            self.generation,
            self.buckets,
        )

        indexed_groups_df = groups_df.join(self.read().hint("merge"), "digest")
        is_best = (col("row") == col("best.row")) & col("keep_id").eqNullSafe(
            col("document.id")
        )
        return join_lookup(digests_df, indexed_groups_df, ["digest"], "left").select(
            col("document.id").alias(id_column),
            "keep_id",
            "group_size",
            (is_best & (col("delivery") == delivery)).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "document",
        )

    def compact(self, buckets: int | None = None) -> None:
        """Compact the index to one file per bucket in a new directory. Older directories can then be expired."""
        generation = 1 + max((number for number, _ in self._generations()), default=0)
        buckets = buckets or self.buckets
        # Deduplicating by digest forces a bucketed scan when Spark optimises away the redundant shuffle.
        self._append(
            self.read().repartition(buckets, "digest").dropDuplicates(["digest"]),
            generation,
            buckets,
        )
        self.generation, self.buckets = generation, buckets

    def _generations(self) -> list[tuple[int, int]]:
        matches = map(
            _GENERATION_PATTERN.fullmatch, storage.list_names(self.spark, self.path)
        )
        return [(int(match[1]), int(match[2])) for match in matches if match]

    def _folder(self, generation: int, buckets: int) -> str:
        return f"{self.path}/generation-{generation}-buckets-{buckets}"

    def _append(self, entries_df: DataFrame, generation: int, buckets: int) -> None:
        with self._table(generation, buckets) as table, releasing_shuffles(self.spark):
            entries_df.write.insertInto(table)

    @contextmanager
    def _table(self, generation: int, buckets: int) -> Iterator[str]:
        """Register a short-lived external table over the index files and yield its name.

        Spark only reads bucketing metadata from the catalog. Dropping the table does not delete the files.
        """
        table_name = f"shoptrail_digests_{uuid4().hex}"
        self.spark.sql(
            f"CREATE EXTERNAL TABLE {table_name} (digest BINARY, keep_id BIGINT, delivery STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION {{folder}}",
            folder=self._folder(generation, buckets),
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def drop_exact_duplicates(
    docs: DataFrame,
    index: DigestIndex,
    delivery: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by `DigestIndex.admit`, preserving all columns regardless of their names."""
    return filter_kept_documents(
        docs,
        index.admit(docs, delivery, id_column, text_column),
        id_column,
        text_column,
    )
