"""File-based model registry that stores versions and tracks the current one.

    <path>/versions/<name>/          a model written by ``save_model``
    <path>/current/<number>.json     promotion decision log; the last entry has the current version

A decision is published only after its version is fully written, so a failed run has no effect
visible to readers. Versions are never deleted.
"""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from ledgertide.errors import ModelLoadError
from ledgertide.models.store import load_model, save_model
from ledgertide.models.tree_model import TreeModel
from ledgertide.sources.files import list_names, write_text_atomic, read_text


class ModelRegistry:
    """Version registry for one model. If two runs promote concurrently, the second fails."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        names = list_names(spark, f"{path}/current")
        self._n_decisions = sum(name.endswith(".json") for name in names)

    def add(self, model: TreeModel, **metadata: Any) -> str:
        """Save a model as a new version without promoting it, and return the version ID."""
        version = uuid.uuid4().hex
        save_model(self.spark, model, self.folder_of(version), **metadata)
        return version

    def folder_of(self, version: str) -> str:
        """Return the directory where a version is stored."""
        return f"{self.path}/versions/{version}"

    def make_current(self, version: str, **reasons: Any) -> None:
        """Promote a version to current, recording any reasons in the decision log."""
        decision = json.dumps({"current": version, **reasons}, indent=2)
        write_text_atomic(
            self.spark, self._decision_path(self._n_decisions + 1), decision
        )
        self._n_decisions += 1

    def last_decision(self) -> dict[str, Any]:
        """Return the latest record written by ``make_current``, or an empty dict if none exists."""
        if not self._n_decisions:
            return {}
        return json.loads(read_text(self.spark, self._decision_path(self._n_decisions)))

    def load_current(self) -> TreeModel:
        """Load the current model version."""
        if not (decision := self.last_decision()):
            raise ModelLoadError(f"{self.path} has no current model.")
        return load_model(self.spark, self.folder_of(decision["current"]))

    def _decision_path(self, sequence_no: int) -> str:
        return f"{self.path}/current/{sequence_no:010d}.json"
