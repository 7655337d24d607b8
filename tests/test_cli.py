"""End-to-end tests for CLI output and exit codes. All sales data is synthetic."""

import pytest

from ledgertide.cli import main
from ledgertide.models.store import read_model_card
from tests.samples import month, read_csv_parts


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return a directory containing ``sales.csv`` and its training output under ``trained``."""
    folder = tmp_path_factory.mktemp("cli")
    lines = [
        f"{month(n):%Y-%m},{category},{base_sales + n % 12}"
        for category, base_sales in {"Tea": 10, "Garden Tools": 500}.items()
        for n in range(24)
    ]
    (folder / "sales.csv").write_text(
        "\n".join(["YearMonth,Category,Turnover", *lines])
    )
    options = ["--measure", "Turnover", "--trees", "5"]
    assert main(["train", f"{folder}/sales.csv", f"{folder}/trained", *options]) == 0
    return folder


def test_train_applies_feature_and_holdout_options(folder, output):
    options = "--measure Turnover --lags 1 12 --windows 4 --holdout 1 --trees 2".split()
    assert main(["train", f"{folder}/sales.csv", output, *options]) == 0
    holdout = read_csv_parts(f"{output}/holdout")
    assert [row["period_start"] for row in holdout] == ["2021-12-01"] * 2
    assert list(holdout[0])[5:] == ["lag_1", "lag_12", "roll_4", "Category_Tea"]


def test_train_applies_hyperparameter_and_holdout_share_options(spark, folder, output):
    options = (
        "--measure Turnover --trees 2 --depth 1 --rate 0.5 --seed 7 --holdout-share 0.1"
    )
    assert main(["train", f"{folder}/sales.csv", output, *options.split()]) == 0
    settings = read_model_card(spark, f"{output}/model")["settings"]
    assert [settings[name] for name in ("trees", "depth", "rate", "seed")] == [
        2,
        1,
        0.5,
        7,
    ]
    assert len(read_csv_parts(f"{output}/holdout")) == 2 * 2


def test_score_applies_column_mapping_and_fills_missing_values(folder, output):
    (folder / "renamed.csv").write_text("Last,note\n500,a\nNA,b\n")
    paths = [f"{folder}/trained/model", f"{folder}/renamed.csv", output]
    assert main(["score", *paths, "--map", "lag_1=Last", "--missing", "fill"]) == 0
    actual = [(row["Last"], row["filled_features"]) for row in read_csv_parts(output)]
    assert actual == [("500", ""), ("NA", "lag_1")]


def test_score_reproduces_holdout_predictions_from_training(folder, output):
    assert (
        main(["score", f"{folder}/trained/model", f"{folder}/trained/holdout", output])
        == 0
    )
    expected = [
        row["y_pred"] for row in read_csv_parts(f"{folder}/trained/predictions")
    ]
    assert [row["prediction"] for row in read_csv_parts(output)] == expected


def test_forecast_covers_requested_horizon(folder, output):
    paths = [f"{folder}/trained/model", f"{folder}/sales.csv", output]
    assert main(["forecast", *paths, "--measure", "Turnover", "--months", "2"]) == 0
    assert [row["period_start"] for row in read_csv_parts(output)] == [
        "2022-01-01",
        "2022-02-01",
    ] * 2


def test_score_without_output_path_prints_preview(folder, capsys):
    assert main(["score", f"{folder}/trained/model", f"{folder}/trained/holdout"]) == 0
    assert "prediction" in capsys.readouterr().out


def test_exit_code_reflects_failure_type(folder, output):
    model_path = f"{folder}/trained/model"
    sales_path = f"{folder}/sales.csv"
    (folder / "header_only.csv").write_text("lag_1,lag_2\n")
    assert main(["train", sales_path, output]) == 1
    assert main(["score", model_path, sales_path, f"{folder}/trained"]) == 1
    assert main(["score", model_path, f"{folder}/absent.csv"]) == 2
    assert main(["score", sales_path, sales_path]) == 3
    assert main(["score", model_path, f"{folder}/header_only.csv"]) == 4


def test_strict_seasonality_accepts_valid_months(spark, folder, output):
    options = ["--measure", "Turnover", "--strict"]
    assert main(["seasonality", f"{folder}/sales.csv", output, *options]) == 0
    assert spark.read.parquet(f"{output}/month_box").count() == 12
