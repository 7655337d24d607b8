"""Base class for all model types."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgertide.functions.text import make_unique_name

RESULTS = "_results"


class Model(ABC):
    """A fitted model. Uses all numeric and boolean columns if ``feature_names`` is empty."""

    feature_names: list[str]
    # Whether the model natively handles null or NaN feature values.
    handles_missing: bool = True

    @abstractmethod
    def with_results(self, df: DataFrame) -> DataFrame:
        """Append ``RESULTS``: a struct of ``prediction`` and optional class ``probabilities``."""

    def score(self, df: DataFrame) -> DataFrame:
        """Append each result field as a column, adding a numeric suffix on name collisions."""
        scored = self.with_results(df)
        names = scored.schema[RESULTS].dataType.names
        results = [
            col(RESULTS)[name].alias(make_unique_name(name, df.columns))
            for name in names
        ]
        return scored.select("*", *results).drop(RESULTS)
