"""Tests for the training jobs: predicted rows, model accuracy and output artifacts."""

import logging
import math
import statistics
import threading
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, spark_partition_id

from ledgertide.errors import EmptyInputError, ModelLoadError
from ledgertide.jobs import category_model, series_models
from ledgertide.models import mllib_training, tree_model
from ledgertide.models.settings import BoostingSettings
from ledgertide.models.store import load_group_model, read_model_card, save_model
from ledgertide.operators.feature_table import build_feature_table
from ledgertide.operators.features import FeatureSpec, build_feature_rows
from ledgertide.operators.panel import BY_PRODUCT, build_monthly_panel
from ledgertide.plans import training
from ledgertide.plans.features import (
    DESIGN_MATRIX_SQL,
    FEATURE_CTES,
    store_feature_tables,
)
from ledgertide.plans.inputs import (
    holdout_sql,
    lag_features_sql,
    latest_sales_sql,
    read_ledger,
    read_ledger_lines,
)
from ledgertide.plans.scoring import batch_score
from tests.comparing import assert_same_rows, fetch
from tests.samples import month, make_panel, read_csv_parts, rmse

FAST_SETTINGS = BoostingSettings(trees=3, rate=0.5, depth=2)
SERIES_BY_LEVEL = {
    name: [level + 3 * (n % 12) for n in range(30)]
    for name, level in {"low": 10, "middle": 200, "high": 900}.items()
}


@pytest.fixture
def requested_fits(monkeypatch):
    """Record the settings a query passes to MLlib and cap the number of trees in each fit.

    A full fit takes minutes even on a tiny dataset, so only the first test below runs one.
    """
    requested_settings = []
    original_regressor = mllib_training.boosted_regressor

    def build_capped_regressor(settings):
        requested_settings.append(settings)
        return original_regressor(replace(settings, trees=min(settings.trees, 4)))

    monkeypatch.setattr(mllib_training, "boosted_regressor", build_capped_regressor)
    return requested_settings


def post_warm_up_sql(panel, keys):
    subquery = f"(SELECT * FROM ({lag_features_sql(panel, keys)}) WHERE month_no > 6)"
    return f"({holdout_sql(subquery)})"


def assert_beats_the_mean(predictions, data_dir, source, keys):
    """Assert predictions cover exactly the holdout rows of ``source`` and beat its training mean."""
    sql = f"WITH {FEATURE_CTES} SELECT {', '.join(keys)}, period_start, sales, is_holdout FROM "
    rows = fetch(data_dir, sql + source)
    assert_same_rows(
        [
            [row[name] for name in (*keys, "period_start", "y_true")]
            for row in predictions
        ],
        [row[:-1] for row in rows if row[-1]],
    )
    train_mean = statistics.fmean(row[-2] for row in rows if not row[-1])
    assert compute_prediction_rmse(predictions) < rmse(
        row.y_true - train_mean for row in predictions
    )
    return [row[:-1] for row in rows if not row[-1]]


def compute_prediction_rmse(predictions):
    return rmse(row.y_true - row.y_pred for row in predictions)


def compute_rmse_by_key(predictions, key):
    groups = defaultdict(list)
    for row in predictions:
        groups[row[key]].append(row)
    return {value: compute_prediction_rmse(rows) for value, rows in groups.items()}


def make_sales_table(spark, series):
    return make_panel(spark, series).toDF("Category", "Date", "Sales")


def perturb_last_month(series):
    return {name: [*history[:-1], 1e6] for name, history in series.items()}


def test_category_model_end_to_end(spark, sample_dir, output, caplog):
    with caplog.at_level(logging.INFO, "ledgertide"):
        result = category_model.train_and_evaluate(
            spark, read_ledger(spark, sample_dir), output
        )
    rows = result.predictions.collect()
    train_rows = assert_beats_the_mean(
        rows, sample_dir, "category_features", ["category"]
    )

    rmse_by_category = compute_rmse_by_key(rows, "category")
    assert_same_rows(
        [(row.category, row.category_rmse, row.overall_rmse) for row in rows],
        [
            (
                row.category,
                rmse_by_category[row.category],
                compute_prediction_rmse(rows),
            )
            for row in rows
        ],
    )
    assert list(result.category_rmse) == sorted(
        rmse_by_category, key=rmse_by_category.get
    )
    assert f"Overall RMSE: {compute_prediction_rmse(rows):.3f}" in caplog.text

    saved_predictions = read_csv_parts(f"{output}/predictions")
    assert list(saved_predictions[0]) == [
        "category",
        "period_start",
        "y_true",
        "y_pred",
    ]
    assert [
        (row["category"], row["period_start"]) for row in saved_predictions
    ] == sorted((row.category, str(row.period_start)) for row in rows)
    features = read_csv_parts(f"{output}/features")
    assert len(features) == len(train_rows) + len(rows)

    model_card = read_model_card(spark, f"{output}/model")
    assert model_card["feature_names"] == list(features[0])[3:]
    assert model_card["categories"] == sorted({row["category"] for row in features})
    n_trees, max_node_no = result.model.nodes.agg(
        F.max("tree_no") + 1, F.max("node_no")
    ).first()
    assert (n_trees, max_node_no.bit_length() - 1) == (400, 6)


def test_reloaded_model_reproduces_predictions_on_exported_file(
    spark, awkward_dir, requested_fits
):
    rows = sorted(training.train_export_and_rescore(spark, awkward_dir).collect())
    assert requested_fits == [BoostingSettings()]
    sql = f"""
        WITH {FEATURE_CTES}
        SELECT row_number() OVER (ORDER BY category, period_start) - 1,
               category, period_start, sales
        FROM category_features WHERE is_holdout"""
    assert_same_rows([row[:4] for row in rows], fetch(awkward_dir, sql))
    assert all(
        math.isfinite(row.y_pred) and row.prediction == row.y_pred for row in rows
    )


def test_holdout_sales_do_not_leak_into_category_model(spark, tmp_path):
    models = [
        category_model.train_and_evaluate(
            spark,
            make_sales_table(spark, series),
            str(tmp_path / name),
            settings=FAST_SETTINGS,
        ).model
        for name, series in {
            "plain": SERIES_BY_LEVEL,
            "changed": perturb_last_month(SERIES_BY_LEVEL),
        }.items()
    ]
    assert_same_rows(models[0].nodes, models[1].nodes)


@pytest.mark.parametrize("n_months", [0, 3, 7])
def test_training_raises_on_empty_split(spark, output, n_months):
    with pytest.raises(EmptyInputError):
        category_model.train_and_evaluate(
            spark, make_sales_table(spark, {"A": range(n_months)}), output
        )


@pytest.mark.parametrize("broadcast_nodes", [1_000, 0])
def test_forecasts_use_saved_windows_and_categories(
    spark, tmp_path, output, monkeypatch, broadcast_nodes
):
    # Tree 0 adds 100 for category b.c. Tree 1 adds 2 if roll_2 >= 50, otherwise 1.
    nodes = [(0, 1, "Category_b.c", 0.5), (0, 2, None, 0.0), (0, 3, None, 100.0)]
    nodes += [(1, 1, "roll_2", 50.0), (1, 2, None, 1.0), (1, 3, None, 2.0)]
    nodes_df = spark.createDataFrame(
        [(*node, False) for node in nodes], tree_model.NODE_SCHEMA
    )
    model = tree_model.TreeModel(nodes_df, ["roll_2", "Category_b.c"], 0.0)
    path = f"{tmp_path}/model"
    save_model(spark, model, path, lags=[1], windows=[2], categories=["a", "b.c"])

    monkeypatch.setattr(tree_model, "MAX_BROADCAST_NODES", broadcast_nodes)
    sales_df = make_sales_table(
        spark, {"b.c": [0, 0, 0], "unseen": [60, 60], "too short": [1]}
    )
    assert_same_rows(
        category_model.forecast_categories(spark, path, sales_df, output, horizons=2),
        [
            ("b.c", 1, month(3), 101),
            ("b.c", 2, month(4), 102),
            ("unseen", 1, month(3), 2),
            ("unseen", 2, month(4), 1),
        ],
    )


def test_model_and_baselines_are_evaluated_on_same_rows(spark):
    series = {"A": [100 * (n % 2) for n in range(48)], "flat": [5] * 48}
    feature_table = build_feature_table(make_panel(spark, series))
    settings = BoostingSettings(trees=30, rate=0.3)
    rows = category_model.compare_with_baselines(
        feature_table, settings=settings
    ).collect()
    expected_rmse = {"lag_1": 100.0, "roll_3": 200 / 3, "roll_6": 50.0}
    assert_same_rows(
        [(row.category, row.method, row.n_holdout, row.baseline_rmse) for row in rows],
        [("A", method, 6, error) for method, error in expected_rmse.items()]
        + [("flat", method, 6, 0.0) for method in expected_rmse],
    )
    assert all(
        row.skill > 0.9 if row.category == "A" else row.skill is None for row in rows
    )


def test_backtest_trains_on_expanding_window(spark, sample_dir, caplog, requested_fits):
    with caplog.at_level(logging.INFO, "ledgertide"):
        rows = training.walk_forward_backtest(spark, sample_dir).collect()
    train_rows = assert_beats_the_mean(
        rows, sample_dir, "category_features", ["category"]
    )
    for row in rows:
        n_prior_holdout = sum(other.period_start < row.period_start for other in rows)
        assert row.n_train == len(train_rows) + n_prior_holdout
    assert len(set(requested_fits[-6:])) == 1
    for period, error in compute_rmse_by_key(rows, "period_start").items():
        assert f"RMSE in {period}: {error:.3f}" in caplog.text


def test_backtest_does_not_leak_target_month(spark):
    def run_backtest(series):
        feature_table = build_feature_table(make_panel(spark, series))
        return category_model.walk_forward_backtest(
            feature_table, settings=FAST_SETTINGS
        ).drop("y_true")

    assert_same_rows(
        run_backtest(perturb_last_month(SERIES_BY_LEVEL)), run_backtest(SERIES_BY_LEVEL)
    )


def test_tuning_selects_lowest_validation_rmse_without_holdout_leakage(spark, tmp_path):
    def run_tuning(series, run_name):
        feature_table = build_feature_table(make_panel(spark, series))
        trials_df = category_model.tune_regressor(
            feature_table, str(tmp_path / run_name), settings=FAST_SETTINGS
        )
        return sorted(
            trials_df.collect(), key=lambda row: (row.valid_rmse, row.depth, row.rate)
        )

    original = run_tuning(SERIES_BY_LEVEL, "plain")
    perturbed = run_tuning(perturb_last_month(SERIES_BY_LEVEL), "changed")
    assert {row[:4] for row in original} == {
        (d, r, 45, 12) for d in (3, 6) for r in (0.05, 0.2)
    }
    assert [row.is_chosen for row in original] == [True, False, False, False]
    assert [row.holdout_rmse is None for row in original] == [False, True, True, True]
    assert_same_rows([row[:-1] for row in perturbed], [row[:-1] for row in original])
    assert perturbed[0].holdout_rmse > original[0].holdout_rmse

    saved_settings = read_model_card(spark, str(tmp_path / "plain" / "model"))[
        "settings"
    ]
    assert (saved_settings["depth"], saved_settings["rate"]) == original[0][:2]


def test_tuning_query_reports_learning_rates_in_percent(
    spark, sample_dir, requested_fits
):
    trials_df = training.tune_regressor(spark, sample_dir)
    assert trials_df.schema.simpleString() == (
        "struct<depth:int,rate_percent:int,n_fit:bigint,n_valid:bigint,"
        "valid_rmse:double,is_chosen:boolean,holdout_rmse:double>"
    )
    assert_same_rows(
        trials_df.select("depth", "rate_percent"), [(3, 5), (3, 20), (6, 5), (6, 20)]
    )
    assert (
        len({replace(settings, depth=0, rate=0) for settings in requested_fits[-5:]})
        == 1
    )


def test_forecast_query_covers_six_months(spark, sample_dir, requested_fits):
    forecasts_df = training.category_forecast(spark, sample_dir)
    assert forecasts_df.columns == ["category", "horizon", "period_start", "y_pred"]
    months_df = (
        forecasts_df.where("NOT isnan(y_pred)")
        .select("horizon", "period_start")
        .distinct()
    )
    assert_same_rows(
        months_df, [(horizon, month(59 + horizon)) for horizon in range(1, 7)]
    )
    assert requested_fits == [BoostingSettings()]


def test_comparison_query_reports_skill_for_each_baseline(
    spark, sample_dir, requested_fits
):
    comparison_df = training.model_vs_baselines(spark, sample_dir)
    metric_cols = ["n_holdout", "model_rmse", "baseline_rmse", "skill"]
    assert comparison_df.columns == ["category", "method", *metric_cols]
    for row in comparison_df.where("baseline_rmse > 0").collect():
        assert row.skill == pytest.approx(1 - row.model_rmse / row.baseline_rmse)
    assert requested_fits == [BoostingSettings()]


def test_tuning_requires_three_periods(spark, output):
    with pytest.raises(EmptyInputError):
        category_model.tune_regressor(
            build_feature_table(make_panel(spark, {"A": range(8)})), output
        )


def test_challenger_beats_mean_and_is_compared_with_saved_regressor(
    spark, larger_sample_dir
):
    rows = training.retrain_and_promote(spark, larger_sample_dir).collect()
    matrix = fetch(
        larger_sample_dir, f"SELECT request_id, label, side FROM ({DESIGN_MATRIX_SQL})"
    )
    champion_preds = dict(
        batch_score(spark, larger_sample_dir)
        .select("request_id", "prediction")
        .collect()
    )
    holdout_rows = [
        (req_id, label, champion_preds[req_id])
        for req_id, label, split in matrix
        if split == "holdout"
    ]
    assert_same_rows([row[:3] for row in rows], holdout_rows)
    train_mean = statistics.fmean(
        label for _, label, split in matrix if split == "train"
    )
    assert rows[0].challenger_rmse < rmse(row.label - train_mean for row in rows)


def test_product_model_beats_mean(spark, sample_dir):
    rows = training.train_product_model(spark, sample_dir).collect()
    assert_beats_the_mean(
        rows, sample_dir, post_warm_up_sql("product_panel", "product_id"), BY_PRODUCT
    )


def make_product_lines(spark, last_month_factor=1):
    """Build low-volume seasonal products, one with zero sales, and a best seller unseen in training."""
    rows = [(p, month(n), p * (10.0 + n % 12)) for p in range(40) for n in range(30)]
    rows += [(99, month(n), 1e6 * (10.0 + n % 12)) for n in range(20, 30)]
    rows = [
        (p, m, sales * (last_month_factor if m == month(29) else 1))
        for p, m, sales in rows
    ]
    return spark.createDataFrame(
        rows, "product_id bigint, period_start date, sales_amount double"
    )


def test_product_model_scales_to_best_seller_without_holdout_leakage(spark, tmp_path):
    def train_and_predict(lines_df, run_name):
        predictions_df = series_models.train_product_model(
            lines_df, str(tmp_path / run_name), settings=FAST_SETTINGS
        )
        return predictions_df.select("product_id", "period_start", "y_pred").collect()

    lines_df = make_product_lines(spark)
    original = train_and_predict(lines_df, "plain")
    assert [5e6 < row.y_pred < 3e7 for row in original if row.product_id == 99] == [
        True
    ] * 4
    assert_same_rows(
        train_and_predict(make_product_lines(spark, 50).repartition(3), "changed"),
        original,
    )

    pipeline = PipelineModel.load(str(tmp_path / "plain" / "model" / "mllib"))
    features_df = build_feature_rows(
        build_monthly_panel(lines_df, BY_PRODUCT), BY_PRODUCT
    )
    mllib_predictions_df = pipeline.transform(
        features_df.where(col("period_start") >= month(25))
    )
    assert_same_rows(
        mllib_predictions_df.select("product_id", "period_start", "prediction"),
        original,
    )


def test_refitted_model_ranks_series_by_sales_level(spark, sample_dir, output):
    forecasts_df = series_models.refit_and_forecast(
        read_ledger_lines(spark, sample_dir), output
    )
    sql = f"""
        WITH {FEATURE_CTES}
        SELECT store_id, category, (max(last_period) OVER () + INTERVAL 1 MONTH)::DATE,
               sum(greatest(n_months - 6, 0)) OVER (), roll_6
        FROM ({latest_sales_sql("store_panel", "store_id, category")}) QUALIFY n_months >= 6"""
    assert_same_rows(forecasts_df.drop("y_pred"), fetch(sample_dir, sql))
    ranks = forecasts_df.select("roll_6", "y_pred").toPandas().rank()
    assert ranks.notna().all(axis=None) and ranks.roll_6.corr(ranks.y_pred) > 0.8
    assert (
        read_model_card(spark, f"{output}/model")["feature_names"]
        == FeatureSpec().names
    )


def test_trains_one_model_per_category(spark, sample_dir, output, requested_fits):
    lines_df = read_ledger_lines(spark, sample_dir)
    rows = series_models.train_per_category_models(lines_df, output).collect()
    source = post_warm_up_sql("store_panel", "store_id, category")
    train_rows = assert_beats_the_mean(
        rows, sample_dir, source, ["store_id", "category"]
    )
    n_train = Counter(category for _, category, *_ in train_rows)
    assert all(row.n_train == n_train[row.category] for row in rows)
    saved_models_df = spark.read.parquet(f"{output}/models").select(
        "category", "n_train"
    )
    assert dict(saved_models_df.collect()) == n_train
    assert requested_fits == [series_models.GROUP_MODEL_SETTINGS] * len(n_train)


def test_trains_one_reloadable_model_per_store(spark, sample_dir, output):
    rows = series_models.train_per_store_models(
        read_ledger_lines(spark, sample_dir), output
    ).collect()
    source = (
        "store_features QUALIFY bool_or(NOT is_holdout) OVER (PARTITION BY store_id)"
    )
    train_rows = assert_beats_the_mean(
        rows, sample_dir, source, ["store_id", "category"]
    )
    n_train = Counter(store_id for store_id, *_ in train_rows)
    rmse_by_store = compute_rmse_by_key(rows, "store_id")
    assert_same_rows(
        {(row.store_id, row.n_train, row.store_rmse) for row in rows},
        [
            (store_id, n_train[store_id], rmse_by_store[store_id])
            for store_id in n_train
        ],
    )

    store_id = rows[0].store_id
    model = load_group_model(spark, f"{output}/models", {"store_id": store_id})
    holdout_df = store_feature_tables(spark, sample_dir).where(
        f"store_id = {store_id} AND side = 'holdout'"
    )
    one_hot_cols = [
        name for name in model.feature_names if name.startswith("Category_")
    ]
    prefixed_category = concat(lit("Category_"), "category")
    scored_df = model.score(
        holdout_df.select(
            "*", *[(prefixed_category == name).alias(name) for name in one_hot_cols]
        )
    )
    assert_same_rows(
        scored_df.select("category", "period_start", "prediction"),
        [
            (row.category, row.period_start, row.y_pred)
            for row in rows
            if row.store_id == store_id
        ],
    )


def test_short_history_stores_are_reported_as_skipped_without_affecting_others(
    spark, tmp_path
):
    def train_and_predict(rows, run_name):
        schema = (
            "store_id bigint, category string, period_start date, sales_amount double"
        )
        lines_df = spark.createDataFrame(rows, schema)
        return series_models.train_per_store_models(
            lines_df, str(tmp_path / run_name)
        ).collect()

    long_history = [
        (1, name, month(n), float(x))
        for name in SERIES_BY_LEVEL
        for n, x in enumerate(SERIES_BY_LEVEL[name])
    ]
    short_history = [
        (store_id, "low", month(n), 5.0) for store_id in (2, 4) for n in range(store_id)
    ]
    assert_same_rows(
        train_and_predict(long_history + short_history, "all"),
        train_and_predict(long_history, "old"),
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "all" / "skipped_stores")), [(2,), (4,)]
    )
    with pytest.raises(ModelLoadError):
        load_group_model(spark, str(tmp_path / "all" / "models"), {"store_id": 2})


def test_rise_classifier_beats_base_rate(spark, sample_dir):
    rows = training.train_rise_classifier(spark, sample_dir).collect()
    sql = f"""
        WITH {FEATURE_CTES}
        SELECT product_id, period_start, (round(sales, 6) > round(lag_1, 6))::INT, is_holdout
        FROM {post_warm_up_sql("product_panel", "product_id")}"""
    labelled_rows = fetch(sample_dir, sql)
    assert_same_rows(
        [row[:3] for row in rows], [row[:3] for row in labelled_rows if row[3]]
    )
    for row in rows:
        assert min(
            row.prob_0, row.prob_1
        ) >= 0 and row.prob_0 + row.prob_1 == pytest.approx(1)
        assert row.prediction == (row.prob_1 > 0.5)
    base_rate = statistics.fmean(row[2] for row in labelled_rows if not row[3])
    assert rmse(r.label - r.prob_1 for r in rows) < rmse(
        r.label - base_rate for r in rows
    )


def test_rise_classifier_returns_both_probabilities_without_positive_labels(
    spark, output
):
    constant_sales_df = make_product_lines(spark).withColumn("sales_amount", lit(1.0))
    scored_df = series_models.train_rise_classifier(constant_sales_df, output)
    assert_same_rows(
        scored_df.select("label", "prob_0", "prob_1").distinct(), [(0, 1.0, 0.0)]
    )


def test_backtest_fits_all_months_concurrently_with_longest_validation_fit(
    spark, monkeypatch
):
    start_barrier = threading.Barrier(7, timeout=120)
    original_regressor = mllib_training.boosted_regressor

    def build_regressor_after_barrier(settings):
        start_barrier.wait()
        return original_regressor(settings)

    monkeypatch.setattr(
        mllib_training, "boosted_regressor", build_regressor_after_barrier
    )
    feature_table = build_feature_table(make_panel(spark, {"A": range(40)}))
    predictions_df = category_model.walk_forward_backtest(
        feature_table, settings=FAST_SETTINGS
    )
    assert_same_rows(
        predictions_df.select("period_start", "n_train"),
        [(month(n), n - 6) for n in range(34, 40)],
    )


def test_more_series_increase_training_partition_count_not_size(
    spark, output, monkeypatch
):
    partition_sizes = []
    original_fit = mllib_training.fit_trees

    def fit_spy(df, settings):
        partition_sizes.extend(
            n for _, n in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(df, settings)

    monkeypatch.setattr(mllib_training, "MAX_ROWS_PER_TASK", 100)
    monkeypatch.setattr("ledgertide.models.training.fit_trees", fit_spy)
    lines_df = make_product_lines(spark).withColumnRenamed("product_id", "store_id")
    forecasts_df = series_models.refit_and_forecast(
        lines_df.withColumn("category", lit("A")), output, FAST_SETTINGS
    )
    assert sum(partition_sizes) == forecasts_df.first().n_train == 964
    assert len(partition_sizes) == 12 and max(partition_sizes) < 120
