"""CDC stream monitoring: message reconciliation and delivery lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from lakewright.functions.cleaning import first_matching_label
from lakewright.functions.dates import seconds_between, week_start
from lakewright.operators.dedup import deduplicate_by_max
from lakewright.operators.projection import union_all
from lakewright.operators.quantiles import describe
from lakewright.plans.changes import f3
from lakewright.workspace import materialize


def _normalize_deliveries(
    df: DataFrame, source: str, key_column: str, kind: Column, *order_columns: str
) -> DataFrame:
    return df.select(
        lit(source).alias("source"),
        col("received_at").cast("date").alias("received_on"),
        col(key_column).cast("string").alias("key"),
        kind.alias("kind"),
        *order_columns,
    )


def reconcile_messages(changes: DataFrame, messages: DataFrame) -> DataFrame:
    """Count deliveries by outcome for each sales system and arrival date. The counts sum to ``n_delivered``.

    Each delivery is a duplicate, a compaction tombstone, invalid, superseded by a later change, or
    the latest change to its transaction, which either deletes it or supplies its current row.
    """
    change_kind = first_matching_label({"deleting": col("op") == "d"}).otherwise(
        "current"
    )
    message_kind = when(col("reason").isNull(), change_kind).otherwise("unusable")
    tombstones = messages.filter(col("payload").isNull())
    deliveries = union_all(
        [
            _normalize_deliveries(
                f3.parse_messages(messages),
                "f3",
                "order_ref",
                message_kind,
                *f3.VERSION_ORDER,
            ),
            _normalize_deliveries(
                tombstones, "f3", "order_ref", lit("marker"), *f3.MESSAGE_KEYS
            ),
            _normalize_deliveries(changes, "f2", "txn_id", change_kind, "lsn"),
        ]
    )
    deduped = materialize(
        deliveries.groupBy(*deliveries.columns).agg(count("*").alias("n_copies")),
        "messages",
    )

    kind = col("kind")
    latest_kind = col("decided")
    is_change = kind.isin("current", "deleting")
    latest_changes = deduplicate_by_max(
        deduped.filter(is_change).drop("n_copies"), ["source", "key"], f3.VERSION_ORDER
    )
    return (
        union_all(
            [
                deduped,
                latest_changes.select("source", "received_on", kind.alias("decided")),
            ]
        )
        .groupBy("source", "received_on")
        .agg(
            F.sum("n_copies").alias("n_delivered"),
            F.sum(col("n_copies") - 1).alias("n_repeats"),
            count_if(kind == "marker").alias("n_markers"),
            count_if(kind == "unusable").alias("n_unusable"),
            (count_if(is_change) - count(latest_kind)).alias("n_superseded"),
            count_if(latest_kind == "deleting").alias("n_deleting"),
            count_if(latest_kind == "current").alias("n_current"),
        )
    )


def compute_delivery_lag(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Summarize change-to-delivery lag in seconds by source system and arrival week, including duplicates.

    This shows how long late-arriving data keeps changing a day's totals. F3 is excluded: it has no change timestamp.
    """
    received_at = col("received_at")
    lags = union_all(
        df.select(
            lit(source).alias("source"),
            week_start(received_at).alias("week_start"),
            seconds_between(col(changed_at), received_at)
            .cast("double")
            .alias("seconds"),
        )
        for source, df, changed_at in (
            ("f1", events, "updated_at"),
            ("f2", changes, "committed_at"),
        )
    )
    quantiles = {"median_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    return describe(lags, ["source", "week_start"], col("seconds"), quantiles).select(
        "source",
        "week_start",
        col("n_values").alias("n_timed"),
        *quantiles,
        col("max_value").alias("max_seconds"),
    )
