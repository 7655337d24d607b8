"""Tests for in-task gradient boosting against exhaustive search, and for per-group training."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from ledgertide.models import grouped, mllib_training
from ledgertide.models.boosting import fit_boosted_trees
from ledgertide.models.mllib_training import (
    fit_trees,
    extract_tree_nodes,
    build_training_frame,
)
from ledgertide.models.settings import BoostingSettings
from ledgertide.models.tree_arrays import pack_trees, sum_tree_predictions
from ledgertide.models.training import TrainingSet, fit_with_validation
from ledgertide.operators.feature_table import build_feature_table
from ledgertide.operators.holdout import HoldoutRule
from tests.comparing import assert_same_rows
from tests.samples import month, make_panel, rmse

NO_SAMPLING_SETTINGS = BoostingSettings(
    trees=4, rate=0.5, depth=3, row_sample=1, column_sample=1
)


def fit_predict(features, labels, settings):
    base_score, nodes = fit_boosted_trees(features, labels, settings)
    trees = pack_trees(pa.Table.from_struct_array(nodes))
    return base_score + sum_tree_predictions(trees, features, 1)[:, 0]


def fit_reference_tree(features, residuals, depth, penalty):
    """Fit a tree by exhaustive split search and return each row's leaf value."""

    def score(subset):
        return subset.sum() ** 2 / (len(subset) + penalty)

    def gain(left_mask):
        return (
            score(residuals[left_mask])
            + score(residuals[~left_mask])
            - score(residuals)
        )

    splits = [
        column < threshold
        for column in features.T
        for threshold in np.unique(column)[1:]
    ]
    best_split = max(splits, key=gain, default=None)
    values = np.full(len(residuals), residuals.sum() / (len(residuals) + penalty))
    if depth and best_split is not None and gain(best_split) > 0:
        for mask in (best_split, ~best_split):
            values[mask] = fit_reference_tree(
                features[mask], residuals[mask], depth - 1, penalty
            )
    return values


@pytest.mark.parametrize("seed", range(5))
def test_tree_splits_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    columns = [rng.normal(size=90), rng.integers(1, 13, 90), rng.random(90) < 0.2]
    features = np.column_stack([*columns, np.zeros(90)])
    labels = (
        3 * features[:, 0]
        + np.sin(features[:, 1])
        + 5 * features[:, 2]
        + rng.random(90)
    )

    expected = np.full(90, labels.mean())
    for _ in range(NO_SAMPLING_SETTINGS.trees):
        expected += NO_SAMPLING_SETTINGS.rate * fit_reference_tree(
            features, labels - expected, 3, penalty=1
        )
    assert fit_predict(features, labels, NO_SAMPLING_SETTINGS) == pytest.approx(
        expected
    )


def test_model_depends_on_seed_but_not_row_order():
    features = np.random.default_rng(0).normal(size=(400, 4))
    labels = features[:, 0] * features[:, 1]
    settings = BoostingSettings(trees=10, bins=16)
    model = fit_boosted_trees(features, labels, settings)
    assert fit_boosted_trees(features[::-1], labels[::-1], settings) == model
    assert fit_boosted_trees(features, labels, replace(settings, seed=1)) != model


@pytest.mark.parametrize("labels", [[7.0], [7.0, 7.0, 7.0], [4.0, 10.0]])
def test_constant_features_predict_label_mean(labels):
    predictions = fit_predict(
        np.ones((len(labels), 2)), np.array(labels), NO_SAMPLING_SETTINGS
    )
    assert predictions == pytest.approx([7.0] * len(labels))


@pytest.fixture
def examples(spark):
    rows = [("hot", n, [float(n % 20), 1.0], 100.0 * (n % 20)) for n in range(600)]
    rows += [("small", n, [float(n % 2), 1.0], -50.0 * (n % 2)) for n in range(40)]
    return spark.createDataFrame(
        rows, "name string, n int, features array<double>, label double"
    )


# Only MLlib uses a base score of zero instead of the label mean.
@pytest.mark.parametrize(
    ("fit", "base_scores"),
    [
        (grouped.fit_growing_groups, (0.0, 0.0)),
        (grouped.fit_bounded_groups, (950.0, -25.0)),
    ],
)
def test_large_and_small_groups_use_same_learner(
    examples, monkeypatch, fit, base_scores
):
    monkeypatch.setattr(grouped, "VALUES_PER_SHARD", 200)
    models = fit(examples, ["name"], NO_SAMPLING_SETTINGS).checkpoint()
    assert_same_rows(
        models.drop("nodes"), zip(("hot", "small"), (600, 40), base_scores)
    )
    assert fit(examples.limit(0), ["name"], NO_SAMPLING_SETTINGS).isEmpty()

    predictions = grouped.predict_by_group(examples, models, ["name"])
    rows = predictions.withColumn("task", spark_partition_id()).collect()
    assert len(rows) == 640
    assert rmse(row.label - row.y_pred for row in rows if row.name == "hot") < 80
    assert rmse(row.label - row.y_pred for row in rows if row.name == "small") < 3
    assert len({row.task for row in rows if row.name == "hot"}) > 1


def test_extracted_trees_match_mllib_predictions_including_at_thresholds(
    spark, examples
):
    model = fit_trees(build_training_frame(examples, 1280), NO_SAMPLING_SETTINGS)
    features = [[n / 2, 1.0] for n in range(-2, 42)]
    test_df = spark.createDataFrame(
        [(vector,) for vector in features], "features array<double>"
    )
    expected = [
        row.prediction
        for row in model.transform(build_training_frame(test_df, 44)).collect()
    ]
    trees = pack_trees(pa.Table.from_struct_array(extract_tree_nodes(spark, model)))
    assert sum_tree_predictions(trees, np.array(features), 1)[:, 0] == pytest.approx(
        expected
    )


def test_group_without_model_keeps_rows_with_null_predictions(examples):
    models = grouped.fit_bounded_groups(
        examples.where("name = 'hot'"), ["name"], NO_SAMPLING_SETTINGS
    )
    predictions = grouped.predict_by_group(
        examples.where("name = 'small'"), models, ["name"]
    )
    assert_same_rows(predictions.select("n_train", "y_pred"), [(0, None)] * 40)


def test_categories_are_encoded_as_sparse_one_hot_features(spark):
    table = build_feature_table(
        make_panel(spark, {f"c{i:02}": [1] * 7 for i in range(40)})
    )
    for row in TrainingSet.of_categories(table).frame.collect():
        names = [table.feature_names[index] for index in row.features.indices]
        assert names == table.spec.names + [f"Category_{row.category}"] * (
            row.category != "c00"
        )


@pytest.mark.parametrize(("later_factor", "expected"), [(1, 7), (0, 1)])
def test_early_stopping_selects_tree_count(spark, monkeypatch, later_factor, expected):
    # Stumps split on a first, then on b, which may have no effect in the validation months.
    rows = [
        (
            month(n),
            float(a),
            float(b),
            100.0 * a + 10 * (b - 0.5) * (later_factor if n > 7 else 1),
        )
        for n in range(10)
        for a in (0, 1)
        for b in (0, 1)
    ]
    df = spark.createDataFrame(rows, ["period_start", "a", "b", "sales"])
    monkeypatch.setattr(mllib_training, "FIRST_TRIAL_TREES", 2)
    training = TrainingSet.of_columns(df, ["a", "b"], "sales")
    assert (
        training.validated(
            replace(NO_SAMPLING_SETTINGS, trees=7, depth=1), HoldoutRule()
        ).trees
        == expected
    )


def mock_validation_curve(monkeypatch, rmses):
    """Stub ``fit_trees`` with a fixed RMSE curve; return a list recording each fit's tree count."""
    tree_counts = []

    def fake_fit(frame, settings):
        tree_counts.append(settings.trees)
        mse_curve = [error**2 for error in rmses[: settings.trees]]
        return SimpleNamespace(evaluateEachIteration=lambda df, loss: mse_curve)

    monkeypatch.setattr(mllib_training, "fit_trees", fake_fit)
    return tree_counts


@pytest.fixture(scope="module")
def noisy_set(spark):
    values = np.random.default_rng(0).normal(size=(200, 3)).tolist()
    rows = [
        (month(n % 10), a, b, 5.0 * (a > 0) + noise)
        for n, (a, b, noise) in enumerate(values)
    ]
    df = spark.createDataFrame(rows, ["period_start", "a", "b", "sales"])
    return TrainingSet.of_columns(df, ["a", "b"], "sales")


@pytest.mark.parametrize(
    ("rmses", "chosen", "fit_sizes"),
    [
        ([0.99**n for n in range(400)], 400, [16, 64, 400]),
        ([0.998**n for n in range(400)], 400, [16, 32, 128, 400]),
        ([0.9 ** min(n, 15) for n in range(32)] + [0.01] * 368, 16, [16, 64]),
        ([1.0] * 400, 1, [16]),
    ],
)
def test_reuses_fit_across_tree_count_doublings(
    noisy_set, monkeypatch, rmses, chosen, fit_sizes
):
    tree_counts = mock_validation_curve(monkeypatch, rmses)
    assert noisy_set.validated(BoostingSettings(), HoldoutRule()).trees == chosen
    assert tree_counts == fit_sizes


@pytest.mark.parametrize(
    ("gain_at_tree", "chosen", "fit_sizes"),
    [
        ({10: 0.04, 20: 0.025, 40: 0.018, 80: 0.013, 160: 0.005}, 160, [16, 64, 256]),
        (dict.fromkeys([10, 20, 40, 80, 160, 320], 0.015), 320, [16, 32, 128, 400]),
        ({10: 0.04, 20: 0.03, 40: 0.012, 80: 0.005}, 80, [16, 64, 128]),
        ({10: 0.04, 20: 0.025, 40: 0.018, 80: 0.005, 160: 0.5}, 80, [16, 64, 256]),
    ],
)
def test_slowly_decaying_gain_avoids_refit_at_every_doubling(
    noisy_set, monkeypatch, gain_at_tree, chosen, fit_sizes
):
    rmses = np.cumprod(
        [1 - gain_at_tree.get(tree, 0) for tree in range(1, 401)]
    ).tolist()
    tree_counts = mock_validation_curve(monkeypatch, rmses)
    assert noisy_set.validated(BoostingSettings(), HoldoutRule()).trees == chosen
    assert tree_counts == fit_sizes


def test_fit_concurrent_with_validation_matches_sequential_fit(noisy_set):
    settings = BoostingSettings(trees=8, rate=1.0, depth=2)
    rule = HoldoutRule()
    n_trees, (model,) = fit_with_validation([(noisy_set, settings)], noisy_set, rule)
    validated = noisy_set.validated(settings, rule)
    assert n_trees == validated.trees < settings.trees
    assert_same_rows(model.nodes, noisy_set.fit(validated).nodes)


def test_validation_failure_propagates_without_blocking_fits(noisy_set, monkeypatch):
    def failing_fit(frame, settings):
        raise RuntimeError(f"{settings.trees} trees failed")

    monkeypatch.setattr(mllib_training, "fit_trees", failing_fit)
    with pytest.raises(RuntimeError, match="16 trees failed"):
        fit_with_validation([(noisy_set, BoostingSettings())], noisy_set, HoldoutRule())
