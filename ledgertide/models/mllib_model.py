"""Adapter that exposes MLlib models through the same interface as tree models."""

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import ImputerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, get, lit, struct

from ledgertide.errors import PredictionError
from ledgertide.functions.text import named
from ledgertide.models.alignment import (
    feature_vector,
    get_feature_columns,
    warn_zero_filled,
)
from ledgertide.models.base import RESULTS, Model


class MLlibModel(Model):
    """Wrapper for any fitted MLlib model or pipeline.

    ``feature_names`` defaults to the source columns read by the pipeline's imputers and
    assemblers. Missing values are passed in as NaN, which only an imputer stage can handle.
    """

    def __init__(
        self, model: Transformer, feature_names: Sequence[str] | None = None
    ) -> None:
        self.model = model
        self._stages = model.stages if isinstance(model, PipelineModel) else [model]
        self._assemblers = [
            stage for stage in self._stages if isinstance(stage, VectorAssembler)
        ]
        imputers = [stage for stage in self._stages if isinstance(stage, ImputerModel)]
        imputed_cols = _get_stage_columns(imputers, "inputCol", "inputCols")
        output_cols = _get_stage_columns(self._stages, "outputCol", "outputCols")
        assembled_cols = [
            x
            for x in _get_stage_columns(self._assemblers, "inputCols")
            if x not in output_cols
        ]
        self.feature_names = list(
            feature_names or dict.fromkeys([*imputed_cols, *assembled_cols])
        )
        self.handles_missing = bool(imputed_cols) and set(self.feature_names) <= set(
            imputed_cols
        )

    def with_results(self, df: DataFrame) -> DataFrame:
        """Add the results column, using the output of the pipeline's last prediction stage."""
        prediction_cols = _get_stage_columns(self._stages, "predictionCol")
        probability_cols = _get_stage_columns(self._stages, "probabilityCol")
        if not prediction_cols:
            raise PredictionError(f"{type(self.model).__name__} makes no predictions.")
        names = self.feature_names or (
            [] if self._assemblers else get_feature_columns(df)
        )
        warn_zero_filled(df, names)

        # The model may overwrite any column, so preserve the original row in a struct.
        vector = feature_vector(df, names).alias("_vector")
        output_cols = _get_stage_columns(
            self._stages, "outputCol", "outputCols", "rawPredictionCol"
        )
        input_df = df.select("*", struct("*").alias("_row"), vector).drop(*output_cols)
        scored_df = self._with_inputs(input_df, names).drop(
            *prediction_cols, *probability_cols
        )
        for stage in self._stages:
            param_overrides = (
                {stage.handleInvalid: "keep"} if stage in self._assemblers else {}
            )
            scored_df = stage.transform(scored_df, param_overrides)

        result_cols = [named(prediction_cols[-1]).alias("prediction")]
        if probability_cols:
            result_cols.append(
                vector_to_array(named(probability_cols[-1])).alias("probabilities")
            )
        return scored_df.select("_row.*", struct(*result_cols).alias(RESULTS))

    def _with_inputs(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Convert ``_vector`` to the first stage's input format: columns or an MLlib vector."""
        values = [coalesce(get("_vector", i), lit(math.nan)) for i in range(len(names))]
        if self._assemblers:
            return df.withColumns(dict(zip(names, values)))
        first = self._stages[:1]
        expected = getattr(first[0], "numFeatures", len(names))
        if expected not in (-1, len(names)):
            raise PredictionError(
                f"The model takes {expected} features, not these: {list(names)}"
            )
        (vector_col,) = _get_stage_columns(first, "featuresCol") or _get_stage_columns(
            first, "inputCol"
        )
        return df.withColumn(vector_col, array_to_vector(array(*values)))


def _get_stage_columns(stages: Sequence[Transformer], *param_names: str) -> list[str]:
    """Return the column names in the given params of each stage, skipping undefined params."""
    names: list[str] = []
    for stage in stages:
        for param_name in param_names:
            if stage.hasParam(param_name) and stage.isDefined(param_name):
                value = stage.getOrDefault(param_name)
                names += [value] if isinstance(value, str) else value
    return [name for name in names if name]
