"""Distributed inference on Arrow batches for Python models trained on a single machine.

A model file contains either a pickled object with a scikit-learn style ``predict`` or an XGBoost
booster in its native format. The model's dependencies must be installed on the driver and executors.
"""

import io
import pickle
import sys
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ledgertide.errors import PredictionError
from ledgertide.models.alignment import (
    feature_vector,
    get_feature_columns,
    warn_zero_filled,
)
from ledgertide.models.base import RESULTS, Model
from ledgertide.models.tree_arrays import as_list_array, as_matrix

# Maps the dtype kind of a model's output to the Spark and NumPy prediction types.
_PREDICTION_TYPES = {
    "f": ("double", np.float64),
    "i": ("bigint", np.int64),
    "u": ("bigint", np.int64),
    "b": ("boolean", bool),
}
_TEXT_LABELS = ("string", str)


class EstimatorModel(Model):
    """A model deserialized from bytes. Unpickling executes code, so only load trusted files.

    A model without feature names receives all numeric and boolean columns, in schema order. Missing
    values are passed as NaN.
    """

    def __init__(self, model_bytes: bytes, is_booster: bool = False) -> None:
        self._saved = model_bytes
        self._is_booster = is_booster
        self._estimator = _deserialize_model(model_bytes, is_booster)
        self.feature_names = list(
            map(str, getattr(self._estimator, "feature_names_in_", ()))
        )

    def with_results(self, df: DataFrame) -> DataFrame:
        """Append ``RESULTS``, preserving the model's output type: numeric, boolean or string."""
        names = self.feature_names or get_feature_columns(df)
        warn_zero_filled(df, names)
        (spark_type, numpy_type), has_probabilities = self._outputs(names)
        schema = f"prediction {spark_type}"
        if has_probabilities:
            schema += ", probabilities array<double>"
        model_bc = df.sparkSession.sparkContext.broadcast(self._saved)
        is_booster = self._is_booster

        @arrow_udf(schema)
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            estimator = _deserialize_model(model_bc.value, is_booster)
            for vectors in batches:
                pdf = pd.DataFrame(as_matrix(vectors), columns=names, copy=True)
                results = {
                    "prediction": np.ravel(estimator.predict(pdf)).astype(numpy_type)
                }
                if has_probabilities:
                    probabilities = np.asarray(estimator.predict_proba(pdf), np.float64)
                    results["probabilities"] = as_list_array(
                        probabilities.reshape(len(pdf), -1)
                    )
                yield pa.StructArray.from_arrays(list(results.values()), list(results))

        return df.withColumn(RESULTS, predict(feature_vector(df, names)))

    def _outputs(self, names: list[str]) -> tuple[tuple[str, type], bool]:
        """Infer the prediction type and ``predict_proba`` support by scoring a row of zeros."""
        probe = pd.DataFrame(np.zeros((1, len(names))), columns=names)
        try:
            kind = np.asarray(self._estimator.predict(probe)).dtype.kind
        except Exception as error:
            raise PredictionError(
                f"The model cannot predict from {names}: {error}"
            ) from error
        try:
            has_probabilities = self._estimator.predict_proba(probe) is not None
        except Exception:
            # Regressors have no predict_proba, and some classifiers define it but raise on call.
            has_probabilities = False
        return _PREDICTION_TYPES.get(kind, _TEXT_LABELS), has_probabilities


class _BoosterAdapter:
    """Adapter that exposes an XGBoost booster through the estimator interface."""

    def __init__(self, model_bytes: bytes) -> None:
        import xgboost

        booster = xgboost.Booster(model_file=bytearray(model_bytes))
        self.feature_names_in_ = booster.feature_names or ()
        self.predict = booster.inplace_predict


def _deserialize_model(model_bytes: bytes, is_booster: bool) -> Any:
    if is_booster:
        return _BoosterAdapter(model_bytes)
    try:
        import joblib
    except ImportError:
        return pickle.loads(model_bytes)
    return joblib.load(io.BytesIO(model_bytes))


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
