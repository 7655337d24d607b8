"""Catalog of externally trained tree models stored as tables."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc

from ledgertide.errors import SPARK_ERRORS, ModelLoadError
from ledgertide.models.tree_model import TreeModel


class ModelCatalog(Mapping[int, TreeModel]):
    """A mapping from model ids to lazily loaded models.

    Backed by two tables: ``models`` has one row per model and ``nodes`` has one row per tree node.
    """

    def __init__(self, models: DataFrame, nodes: DataFrame) -> None:
        self.models = models
        self.nodes = nodes

    def newest_regressor(self) -> tuple[int, TreeModel]:
        """Return ``(model_id, model)`` for the regressor with the highest id."""
        entry = get_latest_regressor_entry(self.models)
        return entry.model_id, self._load(entry)

    def regressors(self) -> "ModelCatalog":
        """Return a catalog filtered to regressors."""
        return ModelCatalog(self.models.where(col("n_classes") == 0), self.nodes)

    def classifiers(self) -> "ModelCatalog":
        """Return a catalog filtered to models with at least two classes."""
        return ModelCatalog(self.models.where(col("n_classes") >= 2), self.nodes)

    def __iter__(self) -> Iterator[int]:
        return (
            entry.model_id for entry in self.models.select("model_id").toLocalIterator()
        )

    def __len__(self) -> int:
        return self.models.count()

    def __getitem__(self, model_id: int) -> TreeModel:
        entry = self.models.where(col("model_id") == model_id).first()
        if entry is None:
            raise KeyError(model_id)
        return self._load(entry)

    def _load(self, entry: Row) -> TreeModel:
        try:
            nodes = self.nodes.where(col("model_id") == entry.model_id)
            return TreeModel(
                nodes, entry.feature_names, entry.base_score, entry.n_classes
            )
        except SPARK_ERRORS as error:
            raise ModelLoadError(
                f"Model {entry.model_id} cannot be read: {error}"
            ) from error


def get_latest_regressor_entry(models: DataFrame) -> Row:
    """Return the row of ``models`` for the regressor with the highest id."""
    entry = models.where(col("n_classes") == 0).orderBy(desc("model_id")).first()
    if entry is None:
        raise ModelLoadError("No regressor has been saved.")
    return entry
