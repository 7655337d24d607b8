"""Distributed gradient boosting with MLlib."""

import logging
import math
from collections.abc import Callable
from dataclasses import replace

import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod

from ledgertide.models.settings import BoostingSettings
from ledgertide.models.tree_arrays import NODE_TYPE
from ledgertide.operators.holdout import HoldoutRule
from ledgertide.runtime import materialize, make_run_path

log = logging.getLogger(__name__)

# Feature values per task: enough to justify the task overhead, capped to limit memory use.
VALUES_PER_TASK = 175_000
MAX_VALUES_PER_TASK = 16_000_000
# MLlib uses a few hundred bytes per row regardless of the feature count.
MAX_ROWS_PER_TASK = 250_000

# Initial tree count for tuning, and the relative RMSE improvement required to try more trees.
FIRST_TRIAL_TREES = 16
MIN_RELATIVE_GAIN = 0.01


def build_training_frame(
    df: DataFrame, n_values: int, n_categories: int = 0, n_rows: int = 0
) -> DataFrame:
    """Convert ``features`` to an MLlib vector, with deterministic partitioning and row order.

    With ``n_categories``, append a sparse one-hot encoding of ``category_no``, dropping category 0.
    MLlib samples by row position, so reproducible training requires a deterministic layout.
    ``df`` should keep its series and month columns so identical examples do not cause skew.
    ``n_values`` and ``n_rows`` scale the partition count to keep partition sizes bounded.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(cores, math.ceil(n_values / VALUES_PER_TASK)),
        math.ceil(n_values / MAX_VALUES_PER_TASK),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )
    if n_partitions > cores:
        # Each tree level waits for all its tasks, so round up to avoid idle cores in the last wave.
        n_partitions = cores * math.ceil(n_partitions / cores)
    columns = df.columns
    partitioned_df = df.repartition(n_partitions, *columns).sortWithinPartitions(
        *columns
    )
    vectors_df = materialize(
        partitioned_df.withColumn("features", array_to_vector("features"))
    )
    return (
        _with_sparse_indicators(vectors_df, n_categories)
        if n_categories > 1
        else vectors_df
    )


def _with_sparse_indicators(df: DataFrame, n_categories: int) -> DataFrame:
    # OneHotEncoder drops the last category, so move the baseline category to the last index.
    nominal = {"ml_attr": {"type": "nominal", "num_vals": n_categories}}
    category_index = pmod(col("category_no") - 1, n_categories).alias(
        "_slot", metadata=nominal
    )
    indexed_df = df.select("*", category_index).withColumnRenamed(
        "features", "_numbers"
    )
    encoder = OneHotEncoder(inputCol="_slot", outputCol="_indicators").fit(indexed_df)
    assembler = VectorAssembler(
        inputCols=["_numbers", "_indicators"], outputCol="features"
    )
    assembled_df = assembler.transform(encoder.transform(indexed_df)).select(
        *df.columns
    )
    # Clear the metadata so MLlib splits indicators on a threshold, like continuous features.
    return assembled_df.withMetadata("features", {})


def boosted_regressor(settings: BoostingSettings) -> GBTRegressor:
    """Build a ``GBTRegressor`` from the settings. MLlib samples columns per node, not per tree."""
    return GBTRegressor(
        maxIter=settings.trees,
        # MLlib fits each tree to twice the residual, so halve the step to match the learning rate.
        stepSize=settings.rate / 2,
        maxDepth=settings.depth,
        subsamplingRate=settings.row_sample,
        featureSubsetStrategy=str(float(settings.column_sample)),
        maxBins=settings.bins,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )


def fit_trees(frame: DataFrame, settings: BoostingSettings) -> GBTRegressionModel:
    """Fit on the output of ``build_training_frame``, using the ``weight`` column if present."""
    gbt = boosted_regressor(settings)
    if frame.limit(2 * settings.min_leaf_rows).count() < 2 * settings.min_leaf_rows:
        # Disable subsampling: there are too few rows to split, and a sample could be empty.
        gbt.setSubsamplingRate(1.0)
    return (gbt.setWeightCol("weight") if "weight" in frame.columns else gbt).fit(frame)


def tune_tree_count(
    frame: DataFrame,
    settings: BoostingSettings,
    rule: HoldoutRule = HoldoutRule(),
    on_full_trial: Callable[[int], None] | None = None,
) -> BoostingSettings:
    """Return the settings with the tree count tuned on a holdout of the latest months.

    The count doubles, up to ``settings.trees``, while the second half of the trees still lowers
    the validation error. Single-month data cannot be validated and keeps all trees.
    ``on_full_trial`` is called with the tree count before the slowest trial, which fits all trees.
    """
    split = rule.split(frame)
    if not split.train_months:
        return settings
    train_df = frame.where(~split.is_holdout)
    validation_df = frame.where(split.is_holdout)

    def fit_and_evaluate(n_trees: int) -> list[float]:
        if on_full_trial and n_trees == settings.trees:
            on_full_trial(n_trees)
        model = fit_trees(train_df, replace(settings, trees=n_trees))
        return list(model.evaluateEachIteration(validation_df, "squared"))

    n_tried = n_fitted = min(FIRST_TRIAL_TREES, settings.trees)
    errors = fit_and_evaluate(n_fitted)
    while n_tried < settings.trees and _second_half_improves_rmse(
        errors[:n_tried], MIN_RELATIVE_GAIN
    ):
        if n_tried == n_fitted:
            n_fitted = _next_tree_count(errors, settings.trees)
            errors = fit_and_evaluate(n_fitted)
        n_tried = min(2 * n_tried, settings.trees)
    best_count = 1 + errors.index(min(errors[:n_tried]))
    log.info("Validation chose %d of the %d trees tried.", best_count, n_tried)
    return replace(settings, trees=best_count)


def _second_half_improves_rmse(errors: list[float], share: float) -> bool:
    """Check if the second half of an MSE curve lowers RMSE by more than the fraction ``share``."""
    return min(errors) < (1 - share) ** 2 * min(errors[: (len(errors) + 1) // 2])


def _next_tree_count(errors: list[float], most: int) -> int:
    """Return the tree count for the next fit, up to ``most``. This never affects the tuned count.

    MLlib cannot resume training, but a smaller ensemble is a prefix of any larger one. While the
    error falls steeply or steadily, a single fit can therefore cover several doublings.
    """
    lookahead = 4 * len(errors)
    if _second_half_improves_rmse(errors, 2 * MIN_RELATIVE_GAIN):
        return lookahead if 2 * lookahead <= most else most
    # The first trial is too short to show a trend.
    is_steady = len(errors) > FIRST_TRIAL_TREES and _should_double_trees(errors)
    return min(lookahead if is_steady else 2 * len(errors), most)


def _should_double_trees(errors: list[float]) -> bool:
    """Check if doubling again would exceed the minimum gain, assuming gains decay geometrically."""
    quarter, half, full = (
        min(errors[: math.ceil(len(errors) / parts)]) for parts in (4, 2, 1)
    )
    previous_gain = 1 - math.sqrt(half / quarter)
    last_gain = 1 - math.sqrt(full / half)
    return last_gain**2 > MIN_RELATIVE_GAIN * previous_gain


def extract_tree_nodes(
    spark: SparkSession, fitted: GBTRegressionModel
) -> pa.StructArray:
    """Convert MLlib trees to a ``NODE_TYPE`` array, whose size is bounded by the settings alone."""
    model_dir = make_run_path(spark, "cluster-fit")
    fitted.save(model_dir)
    table = (
        spark.read.parquet(f"{model_dir}/data")
        .selectExpr("treeID", "nodeData.*")
        .toArrow()
    )
    nodes_by_id = {(node["treeID"], node["id"]): node for node in table.to_pylist()}

    # MLlib links nodes by ID. Convert to heap indexing, where node n has children 2n and 2n + 1.
    weights, nodes = list(fitted.treeWeights), []
    queue = [(tree_no, 0, 1) for tree_no in range(len(weights))]
    for tree_no, node_id, node_no in queue:
        node = nodes_by_id[tree_no, node_id]
        if node["leftChild"] < 0:
            nodes.append(
                (tree_no, node_no, None, node["prediction"] * weights[tree_no], False)
            )
            continue
        # MLlib branches left on <= whereas we use <, so move the threshold up to the next float.
        threshold = math.nextafter(
            node["split"]["leftCategoriesOrThreshold"][0], math.inf
        )
        nodes.append(
            (tree_no, node_no, node["split"]["featureIndex"], threshold, False)
        )
        queue.append((tree_no, node["leftChild"], 2 * node_no))
        queue.append((tree_no, node["rightChild"], 2 * node_no + 1))
    return pa.array(nodes, NODE_TYPE)
