"""Tests for input preservation, column naming and missing-value rules across model types."""

import logging
import math
import statistics
import tracemalloc
from collections import defaultdict
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import expr, lit, raise_error

from ledgertide.errors import SPARK_ERRORS, MalformedRecordError
from ledgertide.jobs.promotion import retrain_and_promote
from ledgertide.jobs.scoring import MissingValuePolicy, ScoringRules, batch_score
from ledgertide.models import diagnostics, explaining
from ledgertide.models.registry import ModelRegistry
from ledgertide.models.settings import BoostingSettings
from ledgertide.models.shapley import TreePaths
from ledgertide.models.store import load_model, read_model_card, save_model
from ledgertide.models.tree_model import NODE_SCHEMA, TreeModel
from ledgertide.plans import scoring
from ledgertide.plans.inputs import LEDGER_CTES, lag_features_sql, load_model_catalog
from ledgertide.runtime import get_shared_dir
from ledgertide.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows, connect
from tests.samples import ReferenceTreeModel, month, read_csv_parts


@pytest.fixture(scope="module", params=["trees", "mllib", "pickle"])
def model(request, spark, tmp_path_factory):
    """Save and reload a model of each type that predicts 9 for ``a == 1`` and 11 for ``a >= 2``."""
    path = tmp_path_factory.mktemp("kinds") / "model"
    if request.param == "trees":
        nodes = [
            (0, 1, "a", 1.5, False),
            (0, 2, None, -1.0, False),
            (0, 3, None, 1.0, False),
        ]
        stump = TreeModel(spark.createDataFrame(nodes, NODE_SCHEMA), ["a"], 10.0)
        save_model(spark, stump, str(path))
    elif request.param == "mllib":
        stages = [
            VectorAssembler(inputCols=["a"], outputCol="features"),
            DecisionTreeRegressor(),
        ]
        train_df = spark.createDataFrame([(1.0, 9.0), (2.0, 11.0)], ["a", "label"])
        Pipeline(stages=stages).fit(train_df).save(str(path))
    else:
        stub = SimpleNamespace(
            feature_names_in_=["a"], predict=lambda x: 11.0 - 2 * (x.a < 1.5)
        )
        path.write_bytes(cloudpickle.dumps(stub))
    return load_model(spark, str(path), trust_pickle=True)


def test_input_columns_are_preserved_on_name_collision(spark, model, output):
    columns = ["a", "Prediction", "probabilities", "row_index", "features"]
    df = spark.createDataFrame([(1.0, 42.0, 0.5, 7, "mine")], columns)
    scored_df = batch_score(spark, model, df, output)
    assert (
        scored_df.columns
        == list(read_csv_parts(output)[0])
        == ["row_index_1", *columns, "prediction_1"]
    )
    assert scored_df.collect() == [(0, 1.0, 42.0, 0.5, 7, "mine", 9.0)]
    assert model.score(df).first().asDict() == df.first().asDict() | {
        "prediction_1": 9.0
    }


def test_csv_values_are_written_back_unchanged(spark, model, tmp_path, output):
    (tmp_path / "rows.csv").write_text(
        "id,a,A\n12345678901234567890123,10,x\n007,1.0,NA\n"
    )
    batch_score(spark, model, str(tmp_path / "rows.csv"), output, order=["a"])
    assert [list(row.values()) for row in read_csv_parts(output)] == [
        ["0", "007", "1.0", "NA", "9.0"],
        ["1", "12345678901234567890123", "10", "x", "11.0"],
    ]


def test_preview_creates_no_files(spark, model):
    paths_before = set(Path(get_shared_dir(spark)).rglob("*"))
    assert batch_score(spark, model, spark.range(100).toDF("a")).count() == 20
    assert set(Path(get_shared_dir(spark)).rglob("*")) <= paths_before


def test_column_mapping_resolves_features_by_exact_name(spark, model):
    df = spark.createDataFrame([(5.0, 1.0)], ["a", "Amount"])
    mapped_df = batch_score(spark, model, df, rules=ScoringRules({"a": "Amount"}))
    assert mapped_df.first().asDict() == {"a": 5.0, "Amount": 1.0, "prediction": 9.0}
    with pytest.warns(match=r"\['a'\]"):
        unmatched_df = batch_score(
            spark, model, df, rules=ScoringRules({"a": "amount"})
        )
    assert unmatched_df.first().prediction == 9.0


ROWS_WITH_MISSING_VALUES = [
    ("x", 1.0),
    ("x", 8.0),
    ("x", None),
    ("y", 5.0),
    ("y", math.inf),
    (None, math.nan),
]


@pytest.mark.parametrize(
    ("missing", "for_gaps", "reported"),
    [
        (MissingValuePolicy.PASS, (11.0, 11.0), "0 rows were left unscored"),
        (MissingValuePolicy.SKIP, (None, None), "2 rows were left unscored"),
        (MissingValuePolicy.FILL, (9.0, 11.0), "{'a': 2}"),
    ],
)
def test_missing_values_are_passed_through_skipped_or_imputed(
    spark, model, output, caplog, missing, for_gaps, reported
):
    df = spark.createDataFrame(ROWS_WITH_MISSING_VALUES, "category string, a double")
    with caplog.at_level(logging.INFO, "ledgertide"):
        scored_df = batch_score(
            spark, model, df, output, rules=ScoringRules(missing=missing)
        )
    predictions = [row.prediction for row in scored_df.orderBy("row_index").collect()]
    assert predictions == [9.0, 11.0, for_gaps[0], 11.0, 11.0, for_gaps[1]]
    assert [row["a"] for row in read_csv_parts(output)] == [
        "1.0",
        "8.0",
        "",
        "5.0",
        "Infinity",
        "NaN",
    ]
    assert reported in caplog.text


def test_preview_imputes_missing_values_from_full_table(spark):
    constant_model = TreeModel(spark.createDataFrame([], NODE_SCHEMA), ["a"], 0.0)
    df = spark.range(100).selectExpr("id", "nullif(id, 0) AS a")
    rules = ScoringRules(missing=MissingValuePolicy.FILL)
    assert batch_score(
        spark, constant_model, df, order=["id"], rules=rules
    ).first().features == [50]


def test_pipeline_with_imputer_receives_missing_values_by_default(spark, output):
    stages = [
        Imputer(inputCol="a", outputCol="whole", strategy="mode"),
        VectorAssembler(inputCols=["whole"], outputCol="features"),
        DecisionTreeRegressor(),
    ]
    train_df = spark.createDataFrame(
        [(1.0, 9.0), (1.0, 9.0), (2.0, 11.0)], ["a", "label"]
    )
    Pipeline(stages=stages).fit(train_df).save(output)
    df = spark.createDataFrame([(None,), (2.0,)], "a double")
    assert batch_score(spark, output, df).collect() == [(None, 9.0), (2.0, 11.0)]


def test_scoring_fails_on_record_with_extra_fields(spark, model, tmp_path):
    (tmp_path / "rows.csv").write_text("id,a\n1,2\n2,1,204.50\n")
    with pytest.raises(MalformedRecordError, match="rows.csv, line 3"):
        batch_score(spark, model, str(tmp_path / "rows.csv"))


def test_compares_all_models_across_multiple_passes(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(diagnostics, "MODELS_PER_PASS", 2)
    comparison_df = scoring.compare_saved_models(spark, awkward_dir)
    assert_matches_sql(comparison_df, scoring.COMPARE_SAVED_MODELS_SQL, awkward_dir)


def load_latest_model(spark, data_dir):
    _, model = load_model_catalog(spark, data_dir).newest_regressor()
    return model, ReferenceTreeModel(model.nodes, model.base_score)


def collect_scoring_requests(spark, data_dir):
    df = read_table(spark, data_dir, "scoring_rows").drop("footfall")
    return [row.asDict() for row in df.collect()]


def test_mapped_store_history_matches_row_by_row_scoring(spark, sample_dir):
    _, ref_model = load_latest_model(spark, sample_dir)
    sql = f"WITH {LEDGER_CTES} {lag_features_sql('store_panel', 'store_id, category')} WHERE month_no > 6"
    with connect(sample_dir) as connection:
        history = connection.sql(sql)
        rows = [dict(zip(history.columns, row)) for row in history.fetchall()]
    for row in rows:
        for name in ("Camping", "Cookware", "Lighting"):
            is_baseline = name == min(other["category"] for other in rows)
            row[f"category_{name.lower()}"] = (
                row["category"] == name and not is_baseline
            )
    assert_same_rows(
        scoring.score_with_column_mapping(spark, sample_dir),
        [(*list(row.values())[:4], ref_model.predict(row)) for row in rows],
    )


def test_imputed_values_match_reference_medians(spark, awkward_dir):
    (model, ref_model), rows = load_latest_model(
        spark, awkward_dir
    ), collect_scoring_requests(spark, awkward_dir)
    finite = defaultdict(list)
    for row in rows:
        row["category"] = "nan" if row["category"] is None else row["category"]
        for name in set(model.feature_names):
            if row.get(name) is not None and math.isfinite(row[name]):
                finite[name].append(row[name])
                finite[name, row["category"]].append(row[name])
    expected = []
    for row in rows:
        present = [name for name in model.feature_names if name in row]
        missing = [
            name for name in present if row[name] is None or math.isnan(row[name])
        ]
        for name in missing:
            row[name] = statistics.median_low(
                finite[name, row["category"]] or finite[name] or [0]
            )
        values = [float(row.get(name, 0)) for name in model.feature_names]
        expected.append((row["request_id"], values, missing, ref_model.predict(row)))
    assert_same_rows(scoring.score_with_filled_cells(spark, awkward_dir), expected)


def reference_shapley_values(ref_model, background_rows, row, features):
    """Yield each feature's Shapley value for one row by enumerating all feature subsets."""

    def expected_value(tree_no, subset, node_rows, node_no=1):
        feature, threshold, missing_left = ref_model.nodes.get(
            (tree_no, node_no), (None, 0.0, None)
        )
        if feature is None:
            return threshold

        def get_branch(sample):
            value = sample.get(feature, 0)
            return 1 - (
                missing_left
                if value is None or math.isnan(value)
                else value < threshold
            )

        total = 0.0
        for branch in (0, 1):
            child_rows = [
                sample for sample in node_rows if get_branch(sample) == branch
            ]
            fraction = len(child_rows) / len(node_rows) if node_rows else 0.5
            if weight := (get_branch(row) == branch) if feature in subset else fraction:
                total += weight * expected_value(
                    tree_no, subset, child_rows, 2 * node_no + branch
                )
        return total

    subsets = [
        frozenset(s)
        for k in range(len(features) + 1)
        for s in combinations(features, k)
    ]
    values = {
        s: sum(expected_value(i, s, background_rows) for i in ref_model.tree_nos)
        for s in subsets
    }
    for name in features:
        gains = [
            (len(s), values[s | {name}] - values[s]) for s in subsets if name not in s
        ]
        yield name, sum(
            gain / math.comb(len(features) - 1, k) for k, gain in gains
        ) / len(features)


@pytest.mark.parametrize(("n_rows", "nodes_per_pass"), [(30, 10_000), (3, 100)])
def test_contributions_are_shapley_values(
    spark, awkward_dir, monkeypatch, n_rows, nodes_per_pass
):
    monkeypatch.setattr(explaining, "NODES_PER_PASS", nodes_per_pass)
    model, ref_model = load_latest_model(spark, awkward_dir)
    rows = collect_scoring_requests(spark, awkward_dir)[:n_rows]
    df = read_table(spark, awkward_dir, "scoring_rows").limit(n_rows)
    shap_rows = explaining.explain_predictions(df, ["request_id"], model).collect()
    assert_same_rows(
        [r[1:3] for r in shap_rows if r.request_id == rows[0]["request_id"]],
        reference_shapley_values(ref_model, rows, rows[0], model.split_features),
    )
    mean = statistics.fmean(map(ref_model.predict, rows))
    for row in rows:
        matches = [r for r in shap_rows if r.request_id == row["request_id"]]
        assert matches[0][3:] == pytest.approx((mean, ref_model.predict(row)))
        assert mean + sum(r.contribution for r in matches) == pytest.approx(
            ref_model.predict(row)
        )


@pytest.mark.parametrize(("n_features", "n_rows"), [(3, 5), (3, 40), (9, 20), (9, 520)])
def test_shapley_values_are_exact_for_deep_tree_with_missing_leaf(n_features, n_rows):
    # A chain of ten splits, each with a leaf as its right child. The last split has no left child.
    nodes = {
        2**level: (level % n_features, 2 - level / 8, level % 2 == 0)
        for level in range(10)
    }
    nodes |= {2**level + 1: (None, 1.5 * level - 6, False) for level in range(1, 11)}
    features = np.random.default_rng(0).normal(size=(n_rows, n_features))
    features[::4, :2] = np.nan
    tree = TreePaths(nodes)
    contributions = tree.contributions(
        features, tree.shares(tree.leaf_counts(features))
    )

    ref_model = SimpleNamespace(
        nodes={(0, i): node for i, node in nodes.items()}, tree_nos=[0]
    )
    rows = [dict(enumerate(row)) for row in features.tolist()]
    for row, actual in zip(rows[:2], contributions.tolist()):
        assert_same_rows(
            enumerate(actual),
            reference_shapley_values(ref_model, rows, row, range(n_features)),
        )


def test_contributions_use_less_than_one_byte_per_leaf_slot_per_row():
    nodes = {i: (i.bit_length() - 1, 0.0, False) for i in range(1, 64)}
    tree = TreePaths(nodes | {i: (None, 1.0 * i, False) for i in range(64, 128)})
    features = np.random.default_rng(0).normal(size=(10_000, 6))
    fractions = tree.shares([1] * 64)
    tracemalloc.start()
    try:
        tree.contributions(features, fractions)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < fractions.size * len(features)


def test_explain_predictions_handles_null_keys_duplicates_and_empty_input(spark):
    stump = [
        (0, 1, "a", 1.5, False),
        (0, 2, None, -1.0, False),
        (0, 3, None, 1.0, False),
    ]
    root_leaf = (1, 1, None, 5.0, False)
    orphan_node = (2, 2, "a", 0.0, True)
    nodes_df = spark.createDataFrame([*stump, root_leaf, orphan_node], NODE_SCHEMA)
    tree_model = TreeModel(nodes_df, ["a"], 10.0)
    df = spark.createDataFrame(
        [(None, 1.0), (1, None), (1, None), (2, math.nan)], ["id", "a"]
    )
    assert_same_rows(
        explaining.explain_predictions(df, ["id"], tree_model),
        [
            (None, "a", -1.5, 15.5, 14.0),
            *[(row_id, "a", 0.5, 15.5, 16.0) for row_id in (1, 1, 2)],
        ],
    )
    assert (
        explaining.explain_predictions(df.limit(0), ["id"], tree_model).collect() == []
    )


def test_challenger_is_promoted_only_if_strictly_better(spark, output):
    def retrain(df):
        settings = BoostingSettings(trees=2, depth=2, row_sample=1)
        args = (["id"], "sales", ModelRegistry(spark, output), constant_model)
        return retrain_and_promote(df, *args, settings=settings).collect()

    # Sales depend on a numeric feature that is stored as a string.
    rows = [(i, month(i % 10), str(i % 3), 100.0 * (i % 3)) for i in range(150)]
    df = spark.createDataFrame(
        rows, "id bigint, period_start date, visits string, sales double"
    )
    constant_model = TreeModel(spark.createDataFrame([], NODE_SCHEMA), [], 100.0)
    first_run = retrain(df)
    assert_same_rows(
        {row[4:] for row in first_run}, [(math.sqrt(20_000 / 3), 0.0, True)]
    )
    registry = ModelRegistry(spark, output)
    decision = registry.last_decision()
    assert read_model_card(spark, registry.folder_of(decision["current"]))[
        "is_promoted"
    ]
    assert (
        load_model(spark, registry.folder_of(decision["incumbent"])).base_score == 100
    )
    rescored_df = (
        registry.load_current()
        .score(df.where("id % 10 >= 8"))
        .select("id", "prediction")
    )
    assert_same_rows(rescored_df, [(row.id, row.challenger_pred) for row in first_run])

    # Changing only the holdout labels yields the same challenger, and a tie keeps the incumbent.
    second_run = retrain(df.withColumn("sales", expr("sales + IF(id % 10 >= 8, 7, 0)")))
    assert_same_rows({row[4:] for row in second_run}, [(7.0, 7.0, False)])
    with pytest.raises(SPARK_ERRORS):
        retrain(
            df.withColumn("sales", raise_error(lit("made-up failure")).cast("double"))
        )
    assert (
        ModelRegistry(spark, output).last_decision()["current"] == decision["current"]
    )
