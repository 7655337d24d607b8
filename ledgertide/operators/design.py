"""Prepare an externally built feature table for training."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, forall, lit

from ledgertide.errors import EmptyInputError
from ledgertide.functions.dates import truncate_to_month
from ledgertide.functions.numbers import (
    as_number,
    finite_or_null,
    is_finite,
    is_numeric_type,
)
from ledgertide.functions.text import named
from ledgertide.operators.holdout import HOLDOUT, TRAIN, HoldoutRule
from ledgertide.runtime import with_columns_no_inline

log = logging.getLogger(__name__)


def keep_numeric_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop the columns that are neither numeric nor boolean, except those in ``keep``."""
    non_numeric_cols = [
        field.name for field in df.schema if not is_numeric_type(field.dataType)
    ]
    drop_cols = [name for name in non_numeric_cols if name not in keep]
    if drop_cols:
        log.warning(
            "These columns are not numeric and are dropped: %s.", ", ".join(drop_cols)
        )
    return df.drop(*drop_cols)


def build_design_matrix(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    ignore: Sequence[str] = (),
    rule: HoldoutRule = HoldoutRule(),
) -> DataFrame:
    """Return the keys, ``side``, ``label``, ``feature_names`` and ``features`` of complete rows.

    All columns except the keys, the label, ``period_start`` and those in ``ignore`` are converted
    to numbers. Columns that are all null in the training split are dropped from both splits, so
    the training and holdout sets always have the same features.
    """
    labelled_df = df.where(
        col("period_start").isNotNull() & is_finite(named(label_col))
    )
    candidate_features = {
        field.name: finite_or_null(as_number(named(field.name), field.dataType))
        for field in df.schema
        if field.name not in {*keys, *ignore, label_col, "period_start"}
    }

    non_null_counts = array(*[count(expr) for expr in candidate_features.values()])
    counts_df = labelled_df.groupBy(truncate_to_month(col("period_start"))).agg(
        non_null_counts
    )
    counts_by_month = dict(counts_df.collect())
    split = rule.split_months(counts_by_month).require_both_sides()
    selected_features = {
        name: expr
        for position, (name, expr) in enumerate(candidate_features.items())
        if any(counts_by_month[month][position] for month in split.train_months)
    }

    matrix_df = (
        with_columns_no_inline(
            labelled_df,
            _vector=array(*selected_features.values()).cast("array<double>"),
        )
        .where(forall("_vector", lambda value: value.isNotNull()))
        .select(
            *keys,
            split.side.alias("side"),
            named(label_col).cast("double").alias("label"),
            lit(list(selected_features)).cast("array<string>").alias("feature_names"),
            col("_vector").alias("features"),
        )
    )
    split_sizes = dict(matrix_df.groupBy("side").count().collect())
    log.info(
        "Features kept: %s. Rows per side: %s.",
        ", ".join(selected_features),
        split_sizes,
    )
    for split_name in (TRAIN, HOLDOUT):
        if split_name not in split_sizes:
            raise EmptyInputError(f"No complete row is left on the {split_name} side.")
    return matrix_df
