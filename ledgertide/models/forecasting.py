"""Recursive multi-step forecasting with a one-month-ahead model."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrow_udf,
    col,
    concat,
    posexplode,
    reverse,
)

from ledgertide.functions.dates import calendar_features, to_month_index
from ledgertide.functions.text import named
from ledgertide.models.alignment import feature_vector
from ledgertide.models.tree_arrays import as_list_array, as_matrix, sum_tree_predictions
from ledgertide.models.tree_model import TreeModel
from ledgertide.operators.features import FeatureSpec, next_step_features
from ledgertide.runtime import materialize, get_target_parallelism


def recursive_forecast(
    tails: DataFrame,
    keys: Sequence[str],
    model: TreeModel,
    horizons: int = 6,
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Predict ``y_pred`` per series and horizon, feeding each prediction back as history.

    ``tails`` is the output of ``get_recent_history``. Extra columns, such as indicators, are
    treated as static features. Any other feature that the spec does not generate is zero-filled.
    """
    if horizons < 1:
        raise ValueError("A forecast needs a horizon of at least one month.")
    forecast_fn = (
        _forecast_with_broadcast if model.is_broadcast else _forecast_with_joins
    )
    forecast_df = forecast_fn(tails, keys, model, horizons, spec)
    step = col("ahead")
    return forecast_df.select("*", posexplode("path").alias("ahead", "y_pred")).select(
        *keys,
        (step + 1).alias("horizon"),
        add_months("period_start", step).alias("period_start"),
        "y_pred",
    )


def _forecast_with_broadcast(
    tails: DataFrame,
    keys: Sequence[str],
    model: TreeModel,
    horizons: int,
    spec: FeatureSpec,
) -> DataFrame:
    """Add a ``path`` array of predictions ordered by horizon, computed in one pass per batch."""
    trees = model.packed_trees
    base_score = model.base_score
    feature_names = model.split_features
    lags, windows = spec.lags, spec.windows

    @arrow_udf("array<double>")
    def forecast_path(
        static: pa.Array, past_values: pa.Array, start_month: pa.Array
    ) -> pa.Array:
        features = as_matrix(static).copy()
        history = list(as_matrix(past_values).T)
        for step in range(horizons):
            years, months = np.divmod(start_month.to_numpy() + step - 1, 12)
            step_features = {"cal_year": years, "cal_month": months + 1}
            step_features |= {f"lag_{k}": history[-k] for k in lags}
            step_features |= {f"roll_{w}": sum(history[-w:]) / w for w in windows}
            for i, name in enumerate(feature_names):
                features[:, i] = step_features.get(name, features[:, i])
            history.append(
                base_score + sum_tree_predictions(trees.value, features, 1)[:, 0]
            )
        return as_list_array(np.column_stack(history[-horizons:]))

    static = feature_vector(tails, feature_names, zeroed=keys)
    path = forecast_path(static, reverse("recent"), to_month_index(col("period_start")))
    # Rows are small but each needs many predictions, so repartition to use all cores.
    return tails.repartition(
        get_target_parallelism(tails.sparkSession), *keys
    ).withColumn("path", path)


def _forecast_with_joins(
    tails: DataFrame,
    keys: Sequence[str],
    model: TreeModel,
    horizons: int,
    spec: FeatureSpec,
) -> DataFrame:
    """Compute ``path`` one horizon at a time, for models too large to broadcast."""
    recent = col("recent")
    for step in range(horizons):
        month = add_months("period_start", step)
        features_df = tails.withColumns(
            calendar_features(month) | next_step_features(recent, spec)
        )
        scored_df = model.with_prediction(features_df, zeroed=keys)
        extended_df = scored_df.withColumn(
            "recent", concat(array("prediction"), recent)
        )
        tails = materialize(extended_df.select(*map(named, tails.columns)))
    return tails.withColumn("path", reverse(F.slice(recent, 1, horizons)))
