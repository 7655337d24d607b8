"""Hyperparameters for gradient-boosted tree regressors."""

import sys
from dataclasses import dataclass

from pyspark import cloudpickle


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for stochastic gradient boosting with squared loss.

    Small leaves are regularized by ``leaf_penalty`` in per-store models, and by ``min_leaf_rows``
    in all other models, which are trained with MLlib.
    """

    trees: int = 400
    rate: float = 0.05
    depth: int = 6
    row_sample: float = 0.8
    column_sample: float = 0.9
    bins: int = 256
    min_leaf_rows: int = 5
    leaf_penalty: float = 1.0
    seed: int = 42


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
