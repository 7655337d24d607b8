"""Tests for batch scoring with each model type, including failure modes."""

import math
import sys
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression

from ledgertide import errors
from ledgertide.jobs.scoring import batch_score, score_with_classifiers
from ledgertide.models import store
from ledgertide.models.tree_model import NODE_SCHEMA, TreeModel
from ledgertide.plans import scoring
from ledgertide.plans.inputs import LEDGER_CTES, load_model_catalog
from ledgertide.sources.tables import read_table
from tests.comparing import assert_same_rows, fetch
from tests.samples import ReferenceTreeModel, month, read_csv_parts, rmse


@pytest.fixture
def stump(spark):
    nodes = [
        (0, 1, "a", 2.0, True),
        (0, 2, None, -1.0, False),
        (0, 3, None, 1.0, False),
    ]
    return TreeModel(
        spark.createDataFrame(nodes, NODE_SCHEMA), ["a", "b", "c"], base_score=10.0
    )


@pytest.fixture
def requests(spark):
    rows = [(3.0, "z", 1.0), (0.0, "y", 2.0), (1.0, "x", None)]
    return spark.createDataFrame(rows, "c double, note string, a double")


def test_csv_scoring_preserves_columns_and_row_order(spark, stump, tmp_path, output):
    (tmp_path / "rows.csv").write_text('c,note,a\n3,"z, last",1.5\n0,y,2\n1,x,NA\n')
    store.save_model(spark, stump, str(tmp_path / "model"))
    with pytest.warns(errors.ZeroFilledWarning, match=r"\['b'\]"):
        batch_score(spark, str(tmp_path / "model"), str(tmp_path / "rows.csv"), output)
    output_rows = read_csv_parts(output)
    assert list(output_rows[0]) == ["row_index", "c", "note", "a", "prediction"]
    assert [list(row.values()) for row in output_rows] == [
        ["0", "3", "z, last", "1.5", "9.0"],
        ["1", "0", "y", "2", "11.0"],
        ["2", "1", "x", "NA", "9.0"],
    ]


def test_row_index_follows_sort_order_and_can_be_omitted(
    spark, stump, requests, output
):
    scored_df = batch_score(
        spark, stump, requests, output, order=["note"], write_index=False
    )
    assert_same_rows(
        scored_df.select("row_index", "note"), [(0, "x"), (1, "y"), (2, "z")]
    )
    assert list(read_csv_parts(output)[0]) == ["c", "note", "a", "prediction"]


def test_scoring_without_output_path_previews_first_rows(spark, stump):
    input_df = spark.range(100).repartition(3).withColumnRenamed("id", "a")
    preview_df = batch_score(spark, stump, input_df, order=["a"])
    assert preview_df.collect() == [(a, 9 if a < 2 else 11) for a in range(20)]


def test_each_failure_mode_raises_specific_error(
    spark, stump, requests, tmp_path, output
):
    missing_path = str(tmp_path / "absent")
    with pytest.raises(errors.MissingInputError):
        batch_score(spark, missing_path, missing_path, output)
    with pytest.raises(errors.ModelLoadError):
        batch_score(spark, missing_path, requests, output)
    with pytest.raises(errors.EmptyInputError):
        batch_score(spark, stump, requests.limit(0), output)


# The synthetic contents simulate corrupt or partially written files.
@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("model.json", "{"),
        (
            "model.json",
            '{"kind": "trees", "feature_names": [], "base_score": 0, "n_classes": 0}',
        ),
        ("metadata", '{"class": "os.system"}'),
        ("notes.txt", "no model here"),
    ],
)
def test_corrupt_model_directory_fails_to_load(spark, tmp_path, name, text):
    (tmp_path / name).write_text(text)
    with pytest.raises(errors.ModelLoadError):
        store.load_model(spark, str(tmp_path))


def test_each_classifier_writes_one_probability_column_per_class(
    spark, stump, requests, output
):
    classifiers = {n: TreeModel(stump.nodes, ["a"], 0.0, n_classes=n) for n in (2, 3)}
    assert score_with_classifiers(classifiers, requests, output).count() == 6
    for n in classifiers:
        prob_columns = [f"prob_{i}" for i in range(n)]
        for row in read_csv_parts(f"{output}/model_{n}"):
            assert list(row) == [*requests.columns, "prediction", *prob_columns]
            assert sum(float(row[name]) for name in prob_columns) == pytest.approx(1)
    assert score_with_classifiers({}, requests, output).isEmpty()


@pytest.fixture
def labelled(spark):
    rows = [(c, "xyz"[c], a, 2.0 * a + 5 * c + 1) for a in range(3) for c in range(3)]
    return spark.createDataFrame(rows, "c int, note string, a int, label double")


def test_mllib_pipeline_resolves_columns_by_name(
    spark, labelled, requests, tmp_path, output
):
    stages = [
        VectorAssembler(inputCols=["a", "c"], outputCol="features"),
        LinearRegression(),
    ]
    Pipeline(stages=stages).fit(labelled).save(str(tmp_path / "model"))
    scored_df = batch_score(spark, str(tmp_path / "model"), requests, output)
    assert scored_df.columns == ["row_index", *requests.columns, "prediction"]
    assert_same_rows(
        scored_df.select("note", "prediction"), [("z", 18.0), ("y", 5.0), ("x", None)]
    )

    with pytest.warns(errors.ZeroFilledWarning):
        zero_filled_df = batch_score(
            spark, str(tmp_path / "model"), requests.drop("c").dropna()
        )
    assert_same_rows(zero_filled_df, [("z", 1.0, 3.0), ("y", 2.0, 5.0)])


def test_mllib_pipeline_can_encode_string_columns(spark, labelled, requests, tmp_path):
    stages = [
        StringIndexer(
            inputCol="note", outputCol="note_no", stringOrderType="alphabetAsc"
        ),
        VectorAssembler(inputCols=["a", "note_no"], outputCol="features"),
        LinearRegression(),
    ]
    Pipeline(stages=stages).fit(labelled).save(str(tmp_path / "model"))
    scored_df = batch_score(spark, str(tmp_path / "model"), requests.dropna())
    assert_same_rows(scored_df.select("note", "prediction"), [("z", 13.0), ("y", 10.0)])


def test_standalone_mllib_model_uses_all_numeric_columns(
    spark, labelled, requests, tmp_path
):
    train_df = VectorAssembler(inputCols=["c", "a"], outputCol="features").transform(
        labelled
    )
    model = NaiveBayes(labelCol="c").fit(train_df)
    model.save(str(tmp_path / "model"))
    scored_df = batch_score(spark, str(tmp_path / "model"), labelled.drop("label"))
    assert_same_rows(
        scored_df.drop("note"),
        [
            (row.c, row.a, row.prediction, row.probability.tolist())
            for row in model.transform(train_df).collect()
        ],
    )
    with pytest.raises(errors.PredictionError, match="takes 2 features"):
        batch_score(spark, str(tmp_path / "model"), requests.drop("c"))


@pytest.fixture
def pickled(tmp_path):
    """Factory that pickles a stub estimator with the given attributes and returns its path."""

    def save_estimator(**attributes):
        (tmp_path / "model.pkl").write_bytes(
            cloudpickle.dumps(SimpleNamespace(**attributes))
        )
        return str(tmp_path / "model.pkl")

    return save_estimator


def test_pickle_loads_only_if_trusted_and_within_size_limit(spark, pickled):
    path = pickled(feature_names_in_=np.array(["a"]))
    with pytest.raises(errors.ModelLoadError, match="trusted"):
        store.load_model(spark, path)
    assert store.load_model(spark, path, trust_pickle=True).feature_names == ["a"]
    with pytest.raises(errors.ModelLoadError, match="bytes"):
        store.load_model(spark, path, trust_pickle=True, max_file_bytes=10)


def test_pickled_regressor_receives_columns_in_feature_order(spark, pickled, requests):
    path = pickled(
        feature_names_in_=["a", "b", "c"],
        predict=lambda pdf: (pdf.fillna(9).to_numpy() @ [100, 10, 1]).astype("float32"),
    )
    with pytest.warns(errors.ZeroFilledWarning, match=r"\['b'\]"):
        scored_df = batch_score(spark, path, requests, trust_pickle=True)
    assert scored_df.collect() == [
        (3, "z", 1, 103),
        (0, "y", 2, 200),
        (1, "x", None, 901),
    ]


@pytest.mark.parametrize(
    ("shares", "columns"),
    [
        ([0.25, 0.75], {"prob_0": "0.25", "prob_1": "0.75"}),
        (0.5, {"prob": "0.5"}),
        (None, {}),
    ],
)
def test_pickled_classifier_adds_probabilities_when_available(
    spark, pickled, requests, output, shares, columns
):
    def predict_proba(pdf):
        if shares is None:
            raise NotImplementedError
        return [shares] * len(pdf)

    path = pickled(
        predict=lambda pdf: ["+".join(pdf)] * len(pdf), predict_proba=predict_proba
    )
    batch_score(spark, path, requests, output, write_index=False, trust_pickle=True)
    base_row = {"c": "3.0", "note": "z", "a": "1.0", "prediction": "c+a"}
    assert read_csv_parts(output)[0] == base_row | columns


def test_prediction_error_on_one_row_fails_job(spark, pickled, requests, output):
    path = pickled(predict=lambda pdf: [int(value) for value in pdf["a"]])
    with pytest.raises(errors.PredictionError, match="NaN"):
        batch_score(spark, path, requests, output, trust_pickle=True)


def test_loading_booster_file_requires_xgboost(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(sys.modules, "xgboost", None)
    (tmp_path / "model.xgb").write_text("made up")
    with pytest.raises(errors.ModelLoadError, match="xgboost"):
        store.load_model(spark, str(tmp_path / "model.xgb"))


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_absent_feature_impact_matches_row_by_row_scoring(spark, data_dir):
    _, model = load_model_catalog(spark, data_dir).newest_regressor()
    ref_model = ReferenceTreeModel(model.nodes, model.base_score)
    input_df = read_table(spark, data_dir, "scoring_rows").drop("footfall")
    rows = [row.asDict() for row in input_df.dropna(subset="sales_amount").collect()]
    rows = [row for row in rows if math.isfinite(row["sales_amount"])]
    actual = np.array([row["sales_amount"] for row in rows])
    baseline = np.array([ref_model.predict(row) for row in rows])

    expected = []
    for name in set(model.feature_names):
        ablated = np.array([ref_model.predict(row | {name: 0}) for row in rows])
        metrics = (
            rmse(actual - baseline),
            rmse(actual - ablated),
            abs(ablated - baseline).mean(),
        )
        expected.append((name, len(rows), *metrics))
    assert_same_rows(scoring.absent_feature_impact(spark, data_dir), expected)


def test_recursive_forecast_matches_row_by_row_scoring(spark, data_dir):
    _, model = load_model_catalog(spark, data_dir).newest_regressor()
    ref_model = ReferenceTreeModel(model.nodes, model.base_score)
    sql = f"""
        WITH {LEDGER_CTES}
        SELECT product_id, list(sales ORDER BY period_start),
               date_diff('month', DATE '2020-01-01', max(max(period_start)) OVER ())
        FROM product_panel GROUP BY 1 QUALIFY count(*) >= 6"""
    expected = []
    for product_id, history, latest_month in fetch(data_dir, sql):
        for horizon in range(1, 7):
            period = month(latest_month + horizon)
            row = {"cal_year": period.year, "cal_month": period.month}
            row |= {f"lag_{k}": history[-k] for k in (1, 2, 3)}
            row |= {f"roll_{w}": sum(history[-w:]) / w for w in (3, 6)}
            history.append(ref_model.predict(row))
            expected.append((product_id, horizon, period, history[-1]))
    assert_same_rows(scoring.recursive_forecast(spark, data_dir), expected)
