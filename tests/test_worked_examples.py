"""Tests for reports against hand-computed results on small inputs with ties, gaps and nulls."""

import math
from datetime import datetime

import pytest

from ledgertide.models.tree_model import NODE_SCHEMA
from ledgertide.operators.panel import longest_series
from ledgertide.operators.seasonality import seasonal_decomposition
from ledgertide.plans import features, forecasts, ingest, panels, scoring, seasonality
from tests.comparing import assert_same_rows
from tests.samples import month, make_panel

# Monthly sales by category and product, all in store 1. None is a month without sales.
SALES = {
    ("Tea", 1): [10, 10, 10, 10, 10, 10, None, 10, None, None, None, None, 40],
    (None, 2): [5] * 7,
    ("tea ", None): [2],
}
# (ID, forecaster, category, target month, prediction, issue month). The first row is duplicated.
FORECASTS = [
    (1, "ann", "Tea", 7, 13.0, 6),
    (1, "ann", "Tea", 7, 13.0, 6),
    (2, "ann", "Tea", 12, 37.0, 11),
    (3, "ann", None, 3, 2.0, 3),
    (4, "ann", "Tea", 6, 9.0, 5),
    (5, "bob", "Tea", 7, None, 5),
    (6, "ann", "Tea", 13, 100.0, 12),
    (7, "bob", "Tea", 13, 200.0, 12),
    (8, "bob", "Cups", 13, 50.0, 12),
]
AUGUST = month(19)
# Synthetic uploads by file ID: a header line followed by its records.
UPLOADS = {
    1: (
        "Date,Category,Sales,Spare",
        "3/4/2021,A,1,NA",
        "25/4/2021,A,2.5",
        "2021-05,A,3",
        "2021-07,A,4",
        "2021-08,A,5",
        "soon,A,6",
        "2021-09,A,NA",
        "2021-09,A,1,204,50",
        "",
    ),
    2: ("Date,Sales", "true,7"),
    3: (None, "orphan"),
    4: ("Date,Category,Sales",),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Write the example tables to Parquet and return a function that runs a query on them."""
    ledger_rows = [
        (f"{month(month_index):%Y-%m}", 1, product_id, category, float(amount), 2)
        for (category, product_id), history in SALES.items()
        for month_index, amount in enumerate(history)
        if amount is not None
    ]
    ledger_rows += [("2020-13", 1, 1, "Tea", 7.0, 1), ("2020-01", 1, 1, "Tea", None, 1)]
    forecast_rows = [
        (
            forecast_id,
            forecaster,
            1,
            category,
            month(target),
            y_pred,
            datetime.fromordinal(month(issued).toordinal()),
        )
        for forecast_id, forecaster, category, target, y_pred, issued in FORECASTS
    ]
    # Tree 0 returns 1 if x < 5 or x is missing, otherwise 3. Tree 2 lacks a branch. Tree 3 adds 0.
    nodes = [(0, 1, "x", 5.0, True), (0, 2, None, 1.0, False), (0, 3, None, 3.0, False)]
    nodes += [
        (2, 1, "x", 5.0, False),
        (2, 3, None, 4.0, False),
        (3, 1, None, 0.0, False),
    ]
    tables = {
        "order_ledger": (
            "year_month string, store_id bigint, product_id bigint, category string,"
            " sales_amount double, quantity int",
            ledger_rows,
        ),
        "forecast_log": (
            "forecast_id bigint, forecaster string, store_id bigint, category string,"
            " period_start date, y_pred double, issued_at timestamp_ntz",
            forecast_rows,
        ),
        "upload_files": (
            "file_id bigint, header_line string, day_first boolean",
            [(file_id, lines[0], None) for file_id, lines in UPLOADS.items()],
        ),
        "upload_lines": (
            "file_id bigint, line_no bigint, line_text string",
            [
                (file_id, *line)
                for file_id, lines in UPLOADS.items()
                for line in enumerate(lines[1:], 1)
            ],
        ),
        "scoring_rows": (
            "request_id bigint, x double, sales_amount double",
            [(1, 2.0, 11.0), (2, 5.0, 17.0), (3, None, 12.0), (4, math.nan, None)],
        ),
        "saved_models": (
            "model_id bigint, n_classes int, base_score double, feature_names array<string>",
            [(1, 0, 10.0, ["x"]), (2, 0, 14.0, []), (3, 0, 10.0, ["x", "absent"])],
        ),
        "model_nodes": (
            f"model_id bigint, {NODE_SCHEMA}",
            [(model_id, *node) for model_id in (1, 3) for node in nodes],
        ),
    }
    data_dir = tmp_path_factory.mktemp("worked")
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return lambda query: query(spark, str(data_dir))


# Training sales of 5 and 10 fall into bins 0 and 5, and the holdout value of 40 into bin 9.
SALES_PSI = (
    20 * math.log(11 / 6) + 7 * math.log(12 / 11) + 13 * math.log(24 / 11)
) / 132

# Maps each query to a filter condition and the rows expected after applying it.
EXPECTED = {
    forecasts.rmse_overall: (
        "true",
        [("ann", 5, 3, 3.0, 3.0, 1.0), ("bob", 3, 0, None, None, None)],
    ),
    forecasts.rmse_by_category: (
        "true",
        [("ann", "Tea", 2, 3.0, 1), ("ann", "nan", 1, 3.0, 2)],
    ),
    forecasts.rmse_by_horizon: (
        "true",
        [("ann", 0, 1, 3.0, 0.0), ("ann", 1, 2, 3.0, math.sqrt(450))],
    ),
    forecasts.forecast_intervals: (
        "category = 'Tea'",
        [
            (6, "ann", "Tea", month(13), 100.0, 2, 97.6, 102.4),
            (7, "bob", "Tea", month(13), 200.0, 0, None, None),
        ],
    ),
    forecasts.forecast_rollup: (
        "forecaster = 'bob' OR member = 'nan'",
        [
            ("ann", month(3), "category", "nan", 1, 2.0, 5.0),
            ("bob", month(13), "category", "Cups", 1, 50.0, None),
            ("bob", month(13), "category", "Tea", 1, 200.0, None),
            ("bob", month(13), "store", "1", 2, 250.0, None),
            ("bob", month(13), "chain", "all", 2, 250.0, None),
        ],
    ),
    forecasts.baseline_holdout_errors: (
        "true",
        [("Tea", method, 1, 30.0, 30.0) for method in ("lag_1", "roll_3", "roll_6")],
    ),
    forecasts.best_baseline_per_product: (
        "true",
        [(1, 2, "lag_1", math.sqrt(450), 40.0), (2, 1, "lag_1", 0.0, 5.0)],
    ),
    forecasts.exponential_smoothing_fit: (
        "true",
        [(1, 8, 0.1, math.sqrt(900 / 7), 13.0), (2, 7, 0.1, 0.0, 5.0)],
    ),
    # The demand intervals 1, 1, 1, 1, 1, 2 and 5 are smoothed to 1.2 and then to 1.96.
    forecasts.intermittent_demand_forecast: (
        "true",
        [(1, 8, 16.0, 1.96, 16 / 1.96), (2, 7, 5.0, 1.0, 5.0)],
    ),
    # The trailing twelve months total 14 units and 100 in sales.
    forecasts.product_demand_plan: (
        "true",
        [(7, 1, "Tea", month(13), 1, 1.0, 200.0, 28.0)],
    ),
    seasonality.seasonal_index: (
        "cal_month IN (1, 7)",
        [
            (1, "Tea", 1, "Jan", 2, 25.0, 25 / (85 / 7)),
            (1, "nan", 1, "Jan", 1, 5.0, 1.0),
            (1, "nan", 7, "Jul", 1, 5.0, 1.0),
            (1, "tea ", 1, "Jan", 1, 2.0, 1.0),
        ],
    ),
    seasonality.year_over_year_sales: (
        "period_start >= '2020-07-01'",
        [
            ("nan", month(6), 5.0, None, None, 35.0, None),
            ("Tea", month(7), 10.0, None, None, 70.0, None),
            ("Tea", month(12), 40.0, 10.0, 4.0, 40.0, 10.0),
        ],
    ),
    seasonality.unusual_product_months: (
        "true",
        [(1, month(12), 40.0, 10.0, 10.0, 10.0, "high")],
    ),
    panels.series_gap_report: (
        "true",
        [
            (1, month(0), month(12), 8, 5, 2, 4, 2),
            (2, month(0), month(6), 7, 0, 0, 0, 1),
        ],
    ),
    panels.top_category_series: (
        "period_start = '2020-01-01'",
        [
            ("Tea", month(0), 10, 8, 1),
            ("nan", month(0), 5, 7, 2),
            ("tea ", month(0), 2, 1, 3),
        ],
    ),
    panels.category_variants: ("true", [("tea ", "Tea", 1, 2.0)]),
    panels.detect_date_by_content: (
        "true",
        [(1, "year_month", 17, 17, True, True), (4, "category", 17, 0, False, False)],
    ),
    # The one-month series shortens the feature windows, so warm-up takes only three months.
    features.stage_row_counts: (
        "true",
        [
            ("loaded", 1, 18, 154.0),
            ("measured", 2, 17, 154.0),
            ("dated", 3, 16, 147.0),
            ("panel", 4, 16, 147.0),
            ("features", 5, 9, 100.0),
            ("train", 6, 8, 60.0),
            ("holdout", 7, 1, 40.0),
        ],
    ),
    features.feature_drift: (
        "feature_name = 'sales'",
        [(month(12), "sales", 2, 1, SALES_PSI, 1)],
    ),
    ingest.upload_date_formats: ("true", [(1, 6, 1, 4, 1), (4, None, 0, 0, 0)]),
    ingest.csv_column_types: (
        "file_id < 4",
        [
            (1, 1, "Date", 7, 0, "string", False),
            (1, 2, "Category", 7, 0, "string", False),
            (1, 3, "Sales", 7, 1, "double", True),
            (1, 4, "Spare", 7, 7, "empty", False),
            (2, 1, "Date", 1, 0, "boolean", True),
            (2, 2, "Sales", 1, 0, "integer", True),
        ],
    ),
    ingest.training_run_report: (
        "true",
        [
            (
                1,
                "ok",
                "Category",
                "Sales",
                "Date",
                7,
                2,
                1,
                1,
                5,
                5,
                "3",
                3,
                1,
                1,
                AUGUST,
                AUGUST,
            ),
            (2, "no_category", None, "Sales", "Date", 1, 0, *[None] * 10),
            (3, "no_header", None, None, None, 0, 1, *[None] * 10),
            (
                4,
                "no_months",
                "Category",
                "Sales",
                "Date",
                *[0] * 6,
                None,
                0,
                0,
                0,
                None,
                None,
            ),
        ],
    ),
    scoring.model_input_check: (
        "model_id > 1",
        [
            (3, 1, "x", True, 2, 2.0, 5.0, 2),
            (3, 2, "absent", False, None, None, None, 0),
        ],
    ),
    # The trees predict 11, 17 and 15 for actual sales of 11, 17 and 12.
    scoring.compare_saved_models: (
        "true",
        [
            (1, 3, math.sqrt(3), 1),
            (3, 3, math.sqrt(3), 2),
            (2, 3, math.sqrt(22 / 3), 3),
        ],
    ),
    scoring.boosting_error_curve: (
        "true",
        [
            (0, 3, math.sqrt(17 / 3), False),
            (2, 3, math.sqrt(3), True),
            (3, 3, math.sqrt(3), False),
        ],
    ),
    scoring.explain_predictions: (
        "true",
        [
            (req_id, "x", y - 14.5, 14.5, y)
            for req_id, y in enumerate([11.0, 17.0, 15.0, 15.0], start=1)
        ],
    ),
    scoring.score_with_filled_cells: (
        "request_id > 1",
        [
            (2, [5.0, 0.0], [], 17.0),
            (3, [2.0, 0.0], ["x"], 11.0),
            (4, [2.0, 0.0], ["x"], 11.0),
        ],
    ),
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(run, query):
    condition, expected_rows = EXPECTED[query]
    assert_same_rows(run(query).where(condition), expected_rows)


def test_series_of_equal_length_are_ranked_by_name(spark):
    panel_df = make_panel(
        spark, {"b": [1, None, 1], "a": [2, 2], "c": [3, 3], "long": [4, 4, 4]}
    )
    ranked_df = (
        longest_series(panel_df, top=3).select("category", "position").distinct()
    )
    assert_same_rows(ranked_df, [("long", 1), ("a", 2), ("b", 3)])


def test_month_missing_every_year_is_treated_as_seasonal_effect(spark):
    monthly_sales = [12, None, *[12] * 10]
    rows = seasonal_decomposition(
        make_panel(spark, {"A": monthly_sales * 2, "short": [1]})
    ).collect()
    assert_same_rows(
        [row for row in rows if row.period_start in (month(0), month(12), month(13))],
        [
            ("A", month(0), 12.0, None, 1.0, None),
            ("A", month(12), 12.0, 11.0, 1.0, 0.0),
            ("A", month(13), 0.0, 11.0, -11.0, 0.0),
            ("short", month(0), 1.0, None, None, None),
        ],
    )
