"""Model training on named feature columns."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from queue import SimpleQueue

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr

from ledgertide.errors import EmptyInputError
from ledgertide.functions.numbers import round_feature
from ledgertide.functions.text import named
from ledgertide.models.mllib_model import MLlibModel
from ledgertide.models.mllib_training import (
    fit_trees,
    extract_tree_nodes,
    build_training_frame,
    tune_tree_count,
)
from ledgertide.models.settings import BoostingSettings
from ledgertide.models.tree_model import TreeModel
from ledgertide.operators.feature_table import FeatureTable
from ledgertide.operators.features import FeatureSpec
from ledgertide.operators.holdout import HoldoutRule
from ledgertide.runtime import run_concurrently

# Each fit is a long sequence of small Spark jobs, so a cluster can run many fits concurrently.
CONCURRENT_FITS = 8

# Fraction of mean absolute sales added to each series' level, to keep it nonzero when inactive.
LEVEL_FLOOR_SHARE = 0.05

# Tells MLlib that there are two classes even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def as_examples(
    df: DataFrame, feature_names: Sequence[str], label_col: str = "sales"
) -> DataFrame:
    """Replace the feature columns with a ``features`` array and rename the target to ``label``."""
    passthrough_cols = [named(name) for name in df.columns if name not in feature_names]
    dtypes = dict(df.dtypes)
    feature_cols = [
        (
            round_feature(named(name))
            if dtypes[name] == "double"
            else named(name).cast("double")
        )
        for name in feature_names
    ]
    examples = df.select(*passthrough_cols, array(*feature_cols).alias("features"))
    return examples.withColumnRenamed(label_col, "label")


@dataclass(frozen=True)
class TrainingSet:
    """Training data prepared for MLlib once and reused across fits."""

    frame: DataFrame
    feature_names: list[str]

    @classmethod
    def of_columns(
        cls, df: DataFrame, feature_names: Sequence[str], label_col: str
    ) -> "TrainingSet":
        """Build a training set from a DataFrame with one column per feature."""
        examples = as_examples(df, feature_names, label_col)
        n_rows = _require_rows(df.count())
        train_df = build_training_frame(
            examples, n_rows * len(feature_names), n_rows=n_rows
        )
        return cls(train_df, list(feature_names))

    @classmethod
    def of_categories(cls, table: FeatureTable) -> "TrainingSet":
        """Build a sales training set from a feature table, with sparse one-hot categories."""
        df = table.numbered(table.spec).withColumn("sales", round_feature(col("sales")))
        examples = as_examples(df, table.spec.names)
        n_rows = _require_rows(table.rows.count())
        n_values = n_rows * len(table.feature_names)
        train_df = build_training_frame(
            examples, n_values, len(table.categories), n_rows
        )
        return cls(train_df, table.feature_names)

    def validated(
        self,
        settings: BoostingSettings,
        rule: HoldoutRule,
        on_full_trial: Callable[[int], None] | None = None,
    ) -> BoostingSettings:
        """Return the settings with the tree count tuned on a holdout of the latest months."""
        return tune_tree_count(self.frame, settings, rule, on_full_trial)

    def fit(self, settings: BoostingSettings) -> TreeModel:
        """Fit a regressor with distributed MLlib training, regardless of data size."""
        spark = self.frame.sparkSession
        nodes = pa.Table.from_struct_array(
            extract_tree_nodes(spark, fit_trees(self.frame, settings))
        )
        names = pa.array(self.feature_names).take(nodes["feature_no"])
        nodes_df = spark.createDataFrame(nodes.append_column("feature_name", names))
        return TreeModel(nodes_df, self.feature_names, base_score=0.0)


def fit_with_validation(
    fits: Sequence[tuple[TrainingSet, BoostingSettings]],
    tuning_set: TrainingSet,
    rule: HoldoutRule,
) -> tuple[int, list[TreeModel]]:
    """Return the largest tree count tuned on ``tuning_set`` across settings, and a model per fit.

    All settings must have the same maximum tree count. If tuning reaches that maximum, the final
    fits train all trees concurrently with it and are then truncated to the selected count. This
    gives the same models as training with that count directly.
    """
    spark = tuning_set.frame.sparkSession
    count_queue = SimpleQueue()
    candidates = dict.fromkeys(settings for _, settings in fits)

    def tune() -> int:
        count = 0
        trials = [
            partial(tuning_set.validated, c, rule, count_queue.put) for c in candidates
        ]
        try:
            count = max(settings.trees for settings in run_concurrently(spark, trials))
        finally:
            # On failure the count is 0, which unblocks fit_models without starting any training.
            count_queue.put(count)
        return count

    def fit_models() -> list[TreeModel]:
        count = count_queue.get()
        actions = [
            partial(data.fit, replace(settings, trees=count)) for data, settings in fits
        ]
        return run_concurrently(spark, actions, CONCURRENT_FITS) if count else []

    n_trees, models = run_concurrently(spark, [tune, fit_models])
    return n_trees, [model.first_trees(n_trees) for model in models]


def fit_pooled_regressor(
    df: DataFrame, spec: FeatureSpec, settings: BoostingSettings
) -> MLlibModel:
    """Fit one distributed ``sales`` regressor across series of very different scales.

    Trees cannot extrapolate, so without scaling a best seller would get the same prediction as a
    typical large series. The target is therefore normalized by each series' level, which is also
    the sample weight. The tree count is tuned on the latest months of ``df``. Returns an MLlib
    pipeline that predicts sales on the original scale.
    """
    n_rows, mean_sales = df.agg(
        F.count("*"), round_feature(avg(F.abs("sales")))
    ).first()
    _require_rows(n_rows)
    abs_sum = " + ".join(f"abs({name})" for name in spec.history_names)
    level = f"(({abs_sum}) / {len(spec.history_names)} + {LEVEL_FLOOR_SHARE * mean_sales or 1.0}D)"

    rounded_df = df.withColumns(
        {name: round_feature(col(name)) for name in spec.history_names}
    )
    examples = as_examples(rounded_df.withColumn("weight", expr(level)), spec.names)
    examples = examples.withColumn("label", round_feature(col("label")) / col("weight"))
    train_df = build_training_frame(examples, n_rows * len(spec.names), n_rows=n_rows)
    gbt_model = fit_trees(train_df, tune_tree_count(train_df, settings))
    rescale_sql = f"SELECT * EXCEPT (prediction), prediction * {level} AS prediction FROM __THIS__"
    assembler = VectorAssembler(inputCols=spec.names, outputCol="features")
    return MLlibModel(
        PipelineModel([assembler, gbt_model, SQLTransformer(statement=rescale_sql)])
    )


def fit_binary_classifier(
    df: DataFrame,
    feature_names: Sequence[str],
    n_trees: int = 24,
    depth: int = 7,
    seed: int = 42,
) -> MLlibModel:
    """Fit a random forest on a 0/1 ``label``. All trees are trained together in a few passes."""
    n_rows = _require_rows(df.count())
    examples = as_examples(df.drop("sales"), feature_names, "label")
    examples = examples.withMetadata("label", _BINARY_LABEL_METADATA)
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=depth,
        minInstancesPerNode=10,
        featureSubsetStrategy="0.6",
        seed=seed,
    )
    train_df = build_training_frame(
        examples, n_rows * len(feature_names), n_rows=n_rows
    )
    return MLlibModel(forest.fit(train_df), feature_names)


def _require_rows(n_rows: int) -> int:
    if not n_rows:
        raise EmptyInputError("There are no rows to train on.")
    return n_rows
