"""Model persistence, including loading of externally trained models."""

import importlib
import json
from collections.abc import Mapping
from typing import Any

from pyspark.ml import Transformer
from pyspark.sql import SparkSession

from ledgertide.errors import ModelLoadError
from ledgertide.functions.text import matches_values
from ledgertide.models.base import Model
from ledgertide.models.estimator_model import EstimatorModel
from ledgertide.models.grouped import as_tree_model
from ledgertide.models.mllib_model import MLlibModel
from ledgertide.models.tree_model import NODE_SCHEMA, TreeModel
from ledgertide.sources.files import (
    exists,
    get_file_size,
    is_file,
    write_text_atomic,
    read_bytes,
    read_text,
)

# File extensions of saved XGBoost boosters.
BOOSTER_SUFFIXES = (".xgb", ".model", ".bin", ".json", ".ubj")
# Model files are broadcast, and every Python worker holds a full copy in memory.
MAX_MODEL_FILE_BYTES = 512 * 2**20

_MODEL_CARD_FILE = "model.json"


def save_model(
    spark: SparkSession, model: TreeModel | MLlibModel, path: str, **metadata: Any
) -> None:
    """Save a model to a new directory, with its ordered feature names and any extra metadata.

    ``model.json`` is written last and serves as the completion marker.
    """
    card = {**metadata, "feature_names": model.feature_names}
    if isinstance(model, TreeModel):
        model.nodes.write.parquet(f"{path}/nodes")
        card |= {
            "kind": "trees",
            "base_score": model.base_score,
            "n_classes": model.n_classes,
        }
        card |= {"text_features": model.text_features}
    else:
        model.model.save(f"{path}/mllib")
        card |= {"kind": "mllib"}
    write_text_atomic(spark, f"{path}/{_MODEL_CARD_FILE}", json.dumps(card, indent=2))


def read_model_card(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return the metadata written by ``save_model``, or an empty dict for any other model."""
    card_path = f"{path}/{_MODEL_CARD_FILE}"
    return json.loads(read_text(spark, card_path)) if exists(spark, card_path) else {}


def load_model(
    spark: SparkSession,
    path: str,
    trust_pickle: bool = False,
    max_file_bytes: int = MAX_MODEL_FILE_BYTES,
) -> Model:
    """Load a model from a ``save_model`` or MLlib directory, an XGBoost file, or a pickle.

    Unpickling can execute arbitrary code, so it must be enabled with ``trust_pickle``.
    Every Python worker holds the full model file. Increase ``max_file_bytes`` if memory allows.
    """
    if not exists(spark, path):
        raise ModelLoadError(f"There is no model at {path}.")
    try:
        if is_file(spark, path):
            return _load_file(spark, path, trust_pickle, max_file_bytes)
        card = read_model_card(spark, path)
        if not card:
            return MLlibModel(_load_mllib(spark, path))
        if card["kind"] == "mllib":
            return MLlibModel(
                _load_mllib(spark, f"{path}/mllib"), card["feature_names"]
            )
        nodes_df = spark.read.schema(NODE_SCHEMA).parquet(f"{path}/nodes")
        model_args = [card[key] for key in ("feature_names", "base_score", "n_classes")]
        return TreeModel(nodes_df, *model_args, card.get("text_features", ()))
    except Exception as error:
        raise ModelLoadError(f"The model at {path} cannot be read: {error}") from error


def load_group_model(
    spark: SparkSession, path: str, group_key: Mapping[str, Any]
) -> TreeModel:
    """Load the model for one group, such as ``{"store_id": 7}``, from a saved model table."""
    if not exists(spark, path):
        raise ModelLoadError(f"There are no models at {path}.")
    model_df = spark.read.parquet(path).where(matches_values(group_key))
    row = model_df.select("feature_names").first()
    if row is None:
        raise ModelLoadError(f"{path} has no model for {dict(group_key)}.")
    return as_tree_model(model_df, row.feature_names)


def _load_file(
    spark: SparkSession, path: str, trust_pickle: bool, max_bytes: int
) -> Model:
    is_booster = path.lower().endswith(BOOSTER_SUFFIXES)
    if not (is_booster or trust_pickle):
        raise ValueError(
            "a pickle can run any code, so it is loaded only if it is trusted"
        )
    if get_file_size(spark, path) > max_bytes:
        raise ValueError(f"it has more than {max_bytes:,} bytes")
    return EstimatorModel(read_bytes(spark, path), is_booster)


def _load_mllib(spark: SparkSession, path: str) -> Transformer:
    metadata = json.loads(spark.read.text(f"{path}/metadata").first().value)
    module, _, name = (
        metadata["class"].replace("org.apache.spark.", "pyspark.").rpartition(".")
    )
    if module.split(".")[:2] != ["pyspark", "ml"]:
        raise ValueError(f"{metadata['class']} is not an MLlib class")
    loaded = getattr(importlib.import_module(module), name).load(path)
    if not isinstance(loaded, Transformer):
        raise ValueError(f"{name} has not been fitted")
    # Unwrap the best model if this is the result of a hyperparameter search.
    return getattr(loaded, "bestModel", loaded)
