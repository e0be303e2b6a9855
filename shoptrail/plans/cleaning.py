"""Apply the validation rules to build session and attribution marts from clean events, and reconcile row counts."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, to_date, when

from shoptrail.functions.measures import money_sum
from shoptrail.operators.attribution import build_attribution
from shoptrail.operators.ingest import ARRIVAL_ORDER, deduplicate_by_key
from shoptrail.operators.keys import flag_duplicate_candidates
from shoptrail.operators.quality import split_duplicates, with_rule_violations
from shoptrail.operators.sessions import build_sessions
from shoptrail.operators.staging import stage_events
from shoptrail.operators.validation import EVENT_DEDUP_KEY, ValidationRules
from shoptrail.plans.warehouse import Warehouse
from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import materialize

CLEANING_STAGES = KEY_REJECTED, DUPLICATES, QUARANTINED, BOT_EVENTS = (
    "key_rejected",
    "duplicates",
    "quarantined",
    "bot_events",
)
# Placeholder `gate` value for rows that must go through deduplication first.
_DEDUP_CANDIDATE = "contested"

_union_by_name = partial(
    reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
)


def _with_row_rejection(
    events: DataFrame, now: datetime, rules: ValidationRules, only: Column | None = None
) -> DataFrame:
    """Add `gate` and `reason` for the two row-level stages, quarantine and bot filtering. A null `gate` means clean."""
    rejection_stage = when(col("reason") != "", QUARANTINED).when(
        rules.is_bot(), BOT_EVENTS
    )
    return (
        with_rule_violations(events, now, rules, only)
        .withColumnRenamed("reasons", "reason")
        .withColumn("gate", rejection_stage)
    )


def _split_dedup_candidates(
    events: DataFrame, now: datetime, rules: ValidationRules
) -> tuple[DataFrame, DataFrame]:
    """Split events in one pass into validated rows with a unique primary key and dedup key, and dedup candidates."""
    flagged = flag_duplicate_candidates(
        events, shares_key=["pkey"], shares_identity=EVENT_DEDUP_KEY
    )
    is_candidate = isnull("pkey") | col("shares_key") | col("shares_identity")
    checked = _with_row_rejection(flagged, now, rules, only=~is_candidate)
    rejection_stage = when(is_candidate, _DEDUP_CANDIDATE).otherwise(col("gate"))
    materialized = materialize(
        checked.withColumn("gate", rejection_stage), "screened-events", "gate"
    )
    needs_dedup = col("gate").eqNullSafe(_DEDUP_CANDIDATE)
    return materialized.filter(~needs_dedup), materialized.filter(needs_dedup)


def build_clean_marts(
    events: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    rules: ValidationRules = ValidationRules(),
) -> None:
    """Apply the `CLEANING_STAGES` in order, then rebuild sessions and attribution from the remaining events.

    Each stage sees only the rows that passed the previous one. Rejected rows are stored in full, with the
    rejecting stage (`gate`) and the reason.
    """
    unique_rows, candidates = _split_dedup_candidates(events, now, rules)
    accepted, key_rejected = deduplicate_by_key(
        candidates, ARRIVAL_ORDER, mark=col("shares_key")
    )
    deduplicated, duplicates = split_duplicates(accepted, mark=lit(True))
    rejected_dfs = [
        key_rejected.withColumn("gate", lit(KEY_REJECTED)),
        duplicates.withColumn("gate", lit(DUPLICATES)),
    ]
    classified = _union_by_name(
        [unique_rows, _with_row_rejection(deduplicated, now, rules), *rejected_dfs]
    )
    classified = classified.withColumn("event_date", to_date("ts"))

    def rebuild_marts() -> None:
        warehouse.mart_events.replace(classified.filter(isnull("gate")))
        staged = stage_events(warehouse.mart_events.read())
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.mart_sessions.replace(build_sessions(staged)),
            lambda: warehouse.mart_attribution.replace(build_attribution(staged)),
        )

    run_concurrently(
        warehouse.spark,
        rebuild_marts,
        lambda: warehouse.removed_events.replace(classified.filter(isnotnull("gate"))),
    )


def reconcile_row_counts(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count raw rows, rejected rows by stage, and mart rows per `event_date`. Each count comes from its own table."""

    def tag_columns(date_column: str, category: Column) -> list[Column]:
        return [to_date(date_column).alias("event_date"), category.alias("kind")]

    tagged_rows = _union_by_name(
        [
            events.select(tag_columns("ts", lit("raw_rows"))),
            warehouse.removed_events.read().select(
                tag_columns("event_date", col("gate"))
            ),
            warehouse.mart_events.read().select(
                tag_columns("event_date", lit("clean_events"))
            ),
            warehouse.mart_sessions.read().select(
                tag_columns("session_start", lit("sessions"))
            ),
            warehouse.mart_attribution.read().select(
                *tag_columns("purchase_date", lit("attributed_purchases")), "revenue"
            ),
        ]
    )
    categories = (
        "raw_rows",
        *CLEANING_STAGES,
        "clean_events",
        "sessions",
        "attributed_purchases",
    )
    counts = (
        count_if(col("kind") == category).alias(category) for category in categories
    )
    return tagged_rows.groupBy("event_date").agg(
        *counts, money_sum("revenue").alias("attributed_revenue")
    )
