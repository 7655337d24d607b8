"""Dry-run training report for all uploaded files, computed in a single query plan."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from ledgertide.functions.numbers import sum_or_zero
from ledgertide.operators.store_features import store_split_plan
from ledgertide.operators.uploads import classify_records, resolve_layouts
from ledgertide.runtime import store

_CLEANING_COLUMNS = ("n_bad_sales", "n_bad_date", "n_used", "n_panel")
_SPLIT_COLUMNS = ("roll_windows", "holdout_start", "holdout_end")


def training_run_report(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report each file's selected columns, record counts by outcome and train/holdout sizes.

    ``status`` gives the reason a file cannot be used for training. If its header or a required
    column is missing, only loaded and skipped records are counted and downstream metrics are null.
    """
    layouts = store(resolve_layouts(files, lines))
    classified = classify_records(lines, layouts)
    outcome_counts = store(classified.groupBy(*classified.columns).count())

    outcome, count = col("fate"), col("count")
    counts_by_file = outcome_counts.groupBy("file_id").agg(
        sum_or_zero(when(outcome != "skipped", count)).alias("n_loaded"),
        *[
            sum_or_zero(when(outcome == name, count)).alias(f"n_{name}")
            for name in ("skipped", "bad_sales", "bad_date", "used")
        ],
        count_if(outcome == "used").alias("n_panel"),
    )
    # The split depends only on which months a series has, so sales can be a placeholder.
    panel = outcome_counts.where(outcome == "used").select(
        col("file_id").alias("store_id"),
        "category",
        "period_start",
        lit(0.0).alias("sales"),
    )
    column_renames = {"store_id": "file_id", "status": "split_status"}
    splits = store_split_plan(panel).withColumnsRenamed(column_renames)

    is_readable = col("status") == "ok"
    count_columns = [*_CLEANING_COLUMNS, "n_train", "n_holdout"]
    status = when(is_readable, coalesce("split_status", lit("no_months")))
    return (
        layouts.join(counts_by_file, "file_id", "left")
        .join(splits, "file_id", "left")
        .fillna(0, ["n_loaded", "n_skipped", *count_columns])
        .withColumns(
            {
                name: when(is_readable, col(name))
                for name in [*count_columns, *_SPLIT_COLUMNS]
            }
        )
        .select(
            "file_id",
            status.otherwise(col("status")).alias("status"),
            *[f"{role}_column" for role in ("category", "sales", "date")],
            "n_loaded",
            "n_skipped",
            *_CLEANING_COLUMNS,
            "roll_windows",
            expr("n_panel - n_train - n_holdout").alias("n_warm_up"),
            "n_train",
            "n_holdout",
            "holdout_start",
            "holdout_end",
        )
    )
