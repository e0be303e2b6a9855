"""Exactly-once incremental loading of a growing dataset, without relying on its timestamps or keys."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit

from shoptrail.operators.keys import expand_copies
from shoptrail.schemas import FEED_FILES_SCHEMA
from shoptrail.sources.feeds import Feed
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import Table, step_of


def _find_missing_rows(
    source_df: DataFrame, loaded_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Return the source rows minus the loaded rows, preserving duplicates (EXCEPT ALL semantics)."""
    negated_dfs = [
        df.select(*source_df.columns, lit(-1).alias("copies")) for df in loaded_dfs
    ]
    signed_rows = reduce(
        DataFrame.unionByName, negated_dfs, source_df.withColumn("copies", lit(1))
    )
    missing = (
        signed_rows.groupBy(*source_df.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
    )
    return expand_copies(materialize(missing, "missing-rows")).drop("occurrence")


def _find_new_files(files: DataFrame, loaded_files: DataFrame) -> DataFrame | None:
    """Return the files not yet loaded, or None if a previously loaded file was modified or deleted."""
    all_files = files.withColumn("is_loaded", lit(False)).unionByName(
        loaded_files.withColumn("is_loaded", lit(True))
    )
    is_loaded = col("is_loaded")
    is_new = col("is_new")
    is_removed = col("is_gone")
    file_status = all_files.groupBy(*files.columns).agg(
        every(~is_loaded).alias("is_new"), every(is_loaded).alias("is_gone")
    )
    changes = materialize(file_status.filter(is_new | is_removed), "changed-files")
    return (
        changes.select(*files.columns) if changes.filter(is_removed).isEmpty() else None
    )


def load_new_rows(
    feed: Feed,
    targets: Sequence[Table],
    write_batch: Callable[[DataFrame, str], None],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Call `write_batch` with the feed rows that are not yet in any target, and the label to commit them under.

    `transform` must be row-wise, and `write_batch` must append each row to exactly one target. A manifest of loaded
    files is stored next to the first target, so normally only new files are read. If a listed file was modified or
    deleted, or the targets contain writes that the manifest does not cover, this falls back to a row-level diff.
    Deletes in the feed are not propagated to the targets.
    """
    label = f"input-{feed.version}"
    manifest = Table(targets[0].spark, f"{targets[0].path}_inputs", FEED_FILES_SCHEMA)
    if manifest.has(label):
        return
    previous_steps = (
        [
            step_of(write.label)
            for write in target.writes()
            if step_of(write.label) != label
        ]
        for target in targets
    )
    latest_steps = {steps[-1] if steps else None for steps in previous_steps}
    if latest_steps == {None}:
        new_rows = transform(feed.rows)
    elif (
        latest_steps == set(manifest.labels()[-1:])
        and (new_files := _find_new_files(feed.files, manifest.read())) is not None
    ):
        new_rows = transform(feed.rows_of(new_files))
    else:
        new_rows = _find_missing_rows(
            transform(feed.rows), [target.read_without(label) for target in targets]
        )
    write_batch(new_rows, label)
    manifest.replace(feed.files, label)
