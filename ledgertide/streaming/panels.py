"""Monthly totals and features, updated incrementally from a stream of clean order lines.

Spark's state store holds one running total per series and month, and each micro-batch emits only
the totals that changed. They are materialized eagerly so that the state is updated exactly once
per batch, even when the target table skips a replayed batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    coalesce,
    col,
    concat,
    count_if,
    date_add,
    element_at,
    reverse,
    size,
    sort_array,
    to_date,
    when,
)

from ledgertide.functions.numbers import sum_or_zero
from ledgertide.operators.features import FeatureSpec, next_step_features
from ledgertide.operators.panel import (
    BY_CATEGORY,
    BY_STORE_CATEGORY,
    build_monthly_panel,
    collect_series_histories,
)
from ledgertide.runtime import materialize
from ledgertide.sources.loaded_table import partition_by_quarter
from ledgertide.streaming.runner import (
    RunningStream,
    start_foreach_batch,
    open_incremental_table,
    open_keyed_table,
)

DAYS_UNTIL_CLOSE = 5
STORE_BUCKETS = 16


def _maintain_totals(
    totals: DataFrame,
    keys: Sequence[str],
    partition: Column | None,
    folder: str,
    every: str | None,
) -> RunningStream:
    table = open_incremental_table(
        totals.sparkSession, f"{folder}/table", totals.schema, partition
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, materialize(batch_df), [*keys, "period_start"])

    return RunningStream(
        start_foreach_batch(totals, folder, every, upsert_batch), table.read
    )


def keep_monthly_sales(
    lines: DataFrame, folder: str, every: str | None = None
) -> RunningStream:
    """Maintain total sales, row count and latest arrival time per category and month."""
    last_received_at = F.max("received_at").alias("last_received_at")
    totals = build_monthly_panel(lines, BY_CATEGORY, also=[last_received_at])
    return _maintain_totals(totals, BY_CATEGORY, None, folder, every)


def keep_month_close(
    lines: DataFrame, folder: str, every: str | None = None
) -> RunningStream:
    """Maintain on-time and late-arriving sales per store and month, split at month-end close.

    Lateness is based on each line's ``received_at``, not on processing time.
    """
    close_date = date_add(add_months("period_start", 1), DAYS_UNTIL_CLOSE)
    is_late = col("is_late")
    amount = col("sales_amount")
    aggregations = [
        sum_or_zero(when(~is_late, amount)).alias("closed_sales"),
        count_if(~is_late).alias("n_on_time"),
        sum_or_zero(when(is_late, amount)).alias("late_sales"),
        count_if(is_late).alias("n_late"),
    ]
    flagged_df = lines.withColumn("is_late", to_date("received_at") >= close_date)
    totals = build_monthly_panel(flagged_df, ["store_id"], also=aggregations).drop(
        "sales", "n_rows"
    )
    return _maintain_totals(totals, ["store_id"], partition_by_quarter(), folder, every)


def keep_series_features(
    lines: DataFrame,
    folder: str,
    every: str | None = None,
    spec: FeatureSpec = FeatureSpec(),
    store_buckets: int = STORE_BUCKETS,
) -> RunningStream:
    """Maintain lag and rolling-mean features for scoring the next month per store and category.

    Each stored row also holds its series' monthly history, so late-arriving data can be merged
    into any month. A batch writes only the series that it changes. ``store_buckets`` is the
    table's partition count and must stay the same across restarts.
    """
    monthly_df = build_monthly_panel(lines, BY_STORE_CATEGORY)
    history = col("history")
    features = {
        "n_months": size(history).cast("bigint"),
        "last_period": element_at(history, -1)["period_start"],
    } | next_step_features(reverse(history["sales"]), spec)

    schema = (
        collect_series_histories(monthly_df, BY_STORE_CATEGORY)
        .withColumns(features)
        .schema
    )
    table = open_keyed_table(
        lines.sparkSession,
        f"{folder}/table",
        schema,
        BY_STORE_CATEGORY,
        n_partitions=store_buckets,
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(collect_series_histories(batch_df, BY_STORE_CATEGORY))
        stored_df = table.matching(updates_df, BY_STORE_CATEGORY).withColumnRenamed(
            "history", "stored"
        )
        joined_df = updates_df.join(stored_df, list(BY_STORE_CATEGORY), "left")
        merged_df = joined_df.withColumn(
            "history", _merge_history(col("stored"), history)
        )
        table.upsert(batch_id, merged_df.withColumns(features))

    query = start_foreach_batch(monthly_df, folder, every, merge_batch)
    return RunningStream(query, lambda: table.read(without=["history"]))


def _merge_history(stored: Column, updates: Column) -> Column:
    """Upsert the updated months into the stored history, which is null for a new series."""
    updated_months = updates["period_start"]
    unchanged = F.filter(
        stored, lambda month: ~array_contains(updated_months, month["period_start"])
    )
    return coalesce(sort_array(concat(unchanged, updates)), updates)
