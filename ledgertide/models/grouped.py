"""Train and apply one gradient-boosted tree regressor per group.

Training examples are rows with a ``features`` array and a ``label``. Each model is stored as a row
with the group keys, ``n_train``, ``base_score`` and an array of ``nodes`` that reference features
by index.

The caller selects the training backend, so the algorithm never depends on the data volume.
Groups that grow with the business, such as categories, use distributed MLlib training. Groups of
bounded size, such as stores with one row per category and month, each train within a single task.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
)
from pyspark.sql.types import StructType

from ledgertide.functions.numbers import round_feature
from ledgertide.models.boosting import fit_boosted_trees
from ledgertide.models.mllib_training import (
    fit_trees,
    extract_tree_nodes,
    build_training_frame,
)
from ledgertide.models.settings import BoostingSettings
from ledgertide.models.tree_arrays import as_matrix, pack_trees, sum_tree_predictions
from ledgertide.models.tree_model import TreeModel
from ledgertide.operators.joins import lookup_join
from ledgertide.runtime import (
    materialize,
    make_run_path,
    run_concurrently,
    get_target_parallelism,
)

# Rows are scored in shards of about this many feature values (32 MB).
VALUES_PER_SHARD = 4_000_000

_NODES_DDL = (
    "array<struct<tree_no: bigint, node_no: bigint, feature_no: int,"
    " node_value: double, missing_left: boolean>>"
)


def fit_bounded_groups(
    examples: DataFrame, keys: Sequence[str], settings: BoostingSettings
) -> DataFrame:
    """Fit one model per group in parallel, each in a single task. Input values must be finite."""

    def fit_group(group: pa.Table) -> pa.Table:
        features = as_matrix(group["features"])
        labels = group["label"].to_numpy()
        base_score, nodes = fit_boosted_trees(features, labels, settings)
        return (
            group.select(list(keys))
            .slice(0, 1)
            .append_column("n_train", pa.array([group.num_rows]))
            .append_column("base_score", pa.array([base_score]))
            .append_column("nodes", pa.ListArray.from_arrays([0, len(nodes)], nodes))
        )

    model_ddl = f"n_train bigint, base_score double, nodes {_NODES_DDL}"
    train_df = examples.select(
        *keys, "features", round_feature(col("label")).alias("label")
    )
    # Repartition explicitly: training is CPU-bound, but Spark would size partitions by bytes.
    partitioned_df = train_df.repartition(
        get_target_parallelism(examples.sparkSession), *keys
    )
    return partitioned_df.groupBy(*keys).applyInArrow(
        fit_group, _extend_schema(examples.select(*keys), model_ddl)
    )


def fit_growing_groups(
    examples: DataFrame, keys: Sequence[str], settings: BoostingSettings
) -> DataFrame:
    """Fit one model per group using distributed MLlib training. Input values must be finite.

    ``examples`` is read twice. It is written out partitioned by group, so each fit reads only its
    own partition.
    """
    spark = examples.sparkSession
    base_path = make_run_path(examples.sparkSession, "group-fits")
    group_sizes_df = examples.groupBy(*keys).agg(
        count("*").alias("n_train"), F.sum(size("features")).alias("n_values")
    )
    groups_df = materialize(
        group_sizes_df.withColumn("group_no", monotonically_increasing_id())
    )
    indexed_df = lookup_join(examples, groups_df.select(*keys, "group_no"), keys)
    indexed_df.hint("rebalance", "group_no").write.partitionBy("group_no").parquet(
        f"{base_path}/rows"
    )

    def fit_and_save_group(group_no: int, n_values: int, n_rows: int) -> str:
        group_df = spark.read.schema(examples.schema).parquet(
            f"{base_path}/rows/group_no={group_no}"
        )
        rounded_df = group_df.withColumn("label", round_feature(col("label")))
        train_df = build_training_frame(rounded_df, n_values, n_rows=n_rows)
        nodes = extract_tree_nodes(spark, fit_trees(train_df, settings))
        model_data = {
            "group_no": [group_no],
            "nodes": pa.ListArray.from_arrays([0, len(nodes)], nodes),
        }
        spark.createDataFrame(pa.table(model_data)).write.parquet(
            f"{base_path}/models/{group_no}"
        )
        return f"{base_path}/models/{group_no}"

    group_stats = groups_df.select("group_no", "n_values", "n_train").collect()
    model_paths = run_concurrently(
        spark, [partial(fit_and_save_group, *stats) for stats in group_stats]
    )
    models_df = spark.read.schema(f"group_no bigint, nodes {_NODES_DDL}").parquet(
        *model_paths
    )
    base_score = lit(0.0).alias("base_score")
    return groups_df.join(models_df, "group_no").select(
        *keys, "n_train", base_score, "nodes"
    )


def predict_by_group(
    rows: DataFrame, models_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Score rows with their group's model, replacing ``features`` with ``n_train`` and ``y_pred``.

    Groups without a model get an ``n_train`` of 0 and a null ``y_pred``. Groups too large for one
    task are split into shards, with the model replicated to each shard. ``rows`` is read twice.
    """
    passthrough_cols = [name for name in rows.columns if name != "features"]
    output_schema = _extend_schema(
        rows.select(*passthrough_cols), "n_train bigint, y_pred double"
    )
    n_shards = ceil(F.sum(size("features")) / VALUES_PER_SHARD).cast("int")
    shard_counts_df = materialize(rows.groupBy(*keys).agg(n_shards.alias("_n_shards")))
    shard_id = pmod(F.hash(*rows.columns), col("_n_shards"))
    all_shard_ids = explode(sequence(lit(0), col("_n_shards") - 1))
    models_df = models_df.select(*keys, "n_train", "base_score", "nodes")
    sharded_dfs = (
        lookup_join(rows, shard_counts_df, keys).withColumn("_shard", shard_id),
        models_df.join(shard_counts_df, list(keys)).withColumn("_shard", all_shard_ids),
    )

    def predict_shard(shard: pa.Table, model: pa.Table) -> pa.Table:
        n_train = 0
        y_pred = pa.nulls(shard.num_rows, pa.float64())
        if model.num_rows and shard.num_rows:
            trees = pack_trees(pa.Table.from_struct_array(model["nodes"][0].values))
            tree_sums = sum_tree_predictions(trees, as_matrix(shard["features"]), 1)[
                :, 0
            ]
            n_train = model["n_train"][0].as_py()
            y_pred = model["base_score"][0].as_py() + tree_sums
        return (
            shard.select(passthrough_cols)
            .append_column("n_train", pa.repeat(n_train, shard.num_rows))
            .append_column("y_pred", pa.array(y_pred))
        )

    n_partitions = get_target_parallelism(rows.sparkSession)
    shard_keys = [*keys, "_shard"]
    grouped_rows, grouped_models = (
        df.repartition(n_partitions, *shard_keys).groupBy(*shard_keys)
        for df in sharded_dfs
    )
    return grouped_rows.cogroup(grouped_models).applyInArrow(
        predict_shard, output_schema
    )


def as_tree_model(model_df: DataFrame, feature_names: Sequence[str]) -> TreeModel:
    """Convert a single-row model DataFrame to a ``TreeModel`` that references features by name."""
    feature_name = get(lit(list(feature_names)).cast("array<string>"), "feature_no")
    nodes_df = model_df.select(inline("nodes")).withColumn("feature_name", feature_name)
    return TreeModel(
        nodes_df, feature_names, model_df.select("base_score").first().base_score
    )


def _extend_schema(rows: DataFrame, extra_columns_ddl: str) -> StructType:
    return StructType(
        [*rows.schema.toNullable(), *StructType.fromDDL(extra_columns_ddl)]
    )
