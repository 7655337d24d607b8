"""Scoring and diagnostics for pretrained models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgertide.jobs import scoring
from ledgertide.models import alignment, diagnostics, explaining, forecasting
from ledgertide.models.catalog import get_latest_regressor_entry
from ledgertide.operators.features import get_recent_history
from ledgertide.operators.panel import BY_PRODUCT
from ledgertide.plans.inputs import (
    read_ledger_lines,
    load_ledger_panel,
    load_model_catalog,
)
from ledgertide.runtime import make_run_path
from ledgertide.sources.tables import read_table, write_table

_LABEL = "sales_amount"
_ORDER = ("request_id",)
# Maps the saved models' feature names to column names in the store history table.
_HISTORY_COLUMN_MAPPING = {
    "cal_year": "Year",
    "cal_month": "Month",
    "category_camping": "Category_Camping",
    "category_cookware": "Category_Cookware",
    "category_lighting": "Category_Lighting",
}


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_rows")


def _read_rows_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_rows", costly_rows=True)


SCORING_CTES = """
    newest_regressor AS (
        SELECT * FROM saved_models WHERE n_classes = 0 ORDER BY model_id DESC LIMIT 1
    ),
    cells AS (
        SELECT id AS request_id, feature_name, CASE WHEN NOT isnan(number) THEN number END AS number
        FROM (
            SELECT request_id AS id,
                   COLUMNS(* EXCLUDE (category, period_start, footfall, planner_note))::DOUBLE
            FROM scoring_rows
        ) UNPIVOT INCLUDE NULLS (number FOR feature_name IN (COLUMNS(* EXCLUDE (id))))
    ),
    walks AS (
        SELECT request_id, model_id, tree_no, node_no
        FROM (
            SELECT *, unnest((SELECT list(request_id) FROM scoring_rows)) AS request_id
            FROM model_nodes WHERE node_no = 1
        )
        UNION ALL
        SELECT request_id, model_id, tree_no, 2 * node_no + 1 - coalesce(
            CASE WHEN cells.feature_name IS NULL THEN 0 ELSE number END < node_value, missing_left
        )::INT
        FROM walks JOIN model_nodes USING (model_id, tree_no, node_no)
        LEFT JOIN cells USING (request_id, feature_name)
        WHERE model_nodes.feature_name IS NOT NULL
    ),
    leaves AS (
        SELECT request_id, model_id, tree_no, node_value AS worth
        FROM walks JOIN model_nodes USING (model_id, tree_no, node_no) WHERE feature_name IS NULL
    ),
    asked AS (
        SELECT *, unnest((SELECT list(request_id) FROM scoring_rows)) AS request_id
        FROM saved_models
    ),
    predictions AS (
        SELECT model_id, request_id, base_score + coalesce(sum(worth), 0) AS prediction
        FROM asked LEFT JOIN leaves USING (model_id, request_id)
        WHERE n_classes = 0 GROUP BY model_id, request_id, base_score
    ),
    scored AS (
        SELECT scoring_rows.*, model_id, prediction
        FROM scoring_rows JOIN predictions USING (request_id)
        SEMI JOIN newest_regressor USING (model_id)
    )"""


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all rows with the latest regressor, write the result as CSV and return it."""
    _, model = load_model_catalog(spark, data_dir).newest_regressor()
    output_path = make_run_path(spark, "scored")
    return scoring.batch_score(
        spark, model, _read_requests(spark, data_dir), output_path, _ORDER
    )


BATCH_SCORE_SQL = f"""
    WITH RECURSIVE {SCORING_CTES}
    SELECT row_number() OVER (ORDER BY request_id) - 1 AS row_index, * EXCLUDE (model_id)
    FROM scored
"""


def batch_score_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 20 predictions without writing any output."""
    _, model = load_model_catalog(spark, data_dir).newest_regressor()
    preview_df = scoring.batch_score(
        spark, model, _read_requests(spark, data_dir), order=_ORDER
    )
    return preview_df.select("request_id", "category", "period_start", "prediction")


BATCH_SCORE_PREVIEW_SQL = f"""
    WITH RECURSIVE {SCORING_CTES}
    SELECT request_id, category, period_start, prediction FROM scored ORDER BY request_id LIMIT 20
"""


def score_with_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score store history with the latest regressor, mapping its columns to model features."""
    _, model = load_model_catalog(spark, data_dir).newest_regressor()
    lines_df = read_ledger_lines(spark, data_dir)
    output_path = make_run_path(spark, "scored-history")
    scored_df = scoring.score_store_history(
        model, lines_df, output_path, _HISTORY_COLUMN_MAPPING
    )
    return scored_df.select(
        "store_id", "category", "period_start", "sales", "prediction"
    )


def score_with_filled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all rows after imputing missing feature values with per-category medians."""
    _, model = load_model_catalog(spark, data_dir).newest_regressor()
    requests_df = _read_requests(spark, data_dir)
    output_path = make_run_path(spark, "scored-filled")
    rules = scoring.ScoringRules(missing=scoring.MissingValuePolicy.FILL)
    scored_df = scoring.batch_score(
        spark, model, requests_df, output_path, _ORDER, rules=rules
    )
    return scored_df.select("request_id", "features", "filled_features", "prediction")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions for each of the latest regressor's predictions."""
    _, model = load_model_catalog(spark, data_dir).newest_regressor()
    return explaining.explain_predictions(
        _read_rows_to_score(spark, data_dir), _ORDER, model
    )


def batch_score_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict classes and probabilities with every saved classifier, writing one CSV per model."""
    classifiers = load_model_catalog(spark, data_dir).classifiers()
    output_path = make_run_path(spark, "classified")
    scored_df = scoring.score_with_classifiers(
        classifiers, _read_rows_to_score(spark, data_dir), output_path
    )
    return scored_df.select("model_id", "request_id", "prediction", "probabilities")


BATCH_SCORE_CLASSIFIER_SQL = f"""
    WITH RECURSIVE {SCORING_CTES},
    class_scores AS (
        SELECT c.model_id, c.request_id, class_no, base_score + coalesce(sum(worth), 0) AS score
        FROM (SELECT *, unnest(range(n_classes)) AS class_no FROM asked WHERE n_classes >= 2) c
        LEFT JOIN leaves l
          ON l.model_id = c.model_id AND l.request_id = c.request_id
         AND tree_no % n_classes = class_no
        GROUP BY 1, 2, 3, base_score
    )
    SELECT model_id, request_id, first(class_no ORDER BY score DESC, class_no)::INT AS prediction,
           list(share ORDER BY class_no) AS probabilities
    FROM (
        SELECT *, odds / sum(odds) OVER (PARTITION BY model_id, request_id) AS share
        FROM (
            SELECT *, exp(score - max(score) OVER (PARTITION BY model_id, request_id)) AS odds
            FROM class_scores
        )
    ) GROUP BY 1, 2
"""


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest regressor's input feature vector for each scoring row."""
    entry = get_latest_regressor_entry(read_table(spark, data_dir, "saved_models"))
    model_id = lit(entry.model_id).cast("bigint").alias("model_id")
    aligned_df = alignment.align_features(
        _read_requests(spark, data_dir), entry.feature_names
    )
    return aligned_df.select("request_id", model_id, "features", "n_missing")


ALIGN_FEATURES_SQL = f"""
    WITH RECURSIVE {SCORING_CTES},
    wanted AS (
        SELECT request_id, model_id, unnest(feature_names) AS feature_name,
               generate_subscripts(feature_names, 1) AS slot
        FROM asked SEMI JOIN newest_regressor USING (model_id)
    )
    SELECT request_id, model_id,
           list(CASE WHEN cells.feature_name IS NULL THEN 0 ELSE number END ORDER BY slot)
               AS features,
           (count(cells.feature_name) - count(number))::INT AS n_missing
    FROM wanted LEFT JOIN cells USING (request_id, feature_name) GROUP BY 1, 2
"""


def model_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing feature columns and values in the scoring rows for each saved model."""
    catalog = load_model_catalog(spark, data_dir)
    return alignment.check_model_inputs(
        _read_requests(spark, data_dir), catalog.models, catalog.nodes
    )


MODEL_INPUT_CHECK_SQL = f"""
    WITH RECURSIVE {SCORING_CTES},
    wanted AS (
        SELECT model_id, generate_subscripts(feature_names, 1)::INT AS position,
               unnest(feature_names) AS feature_name
        FROM saved_models
    ),
    profiles AS (
        SELECT feature_name, count(*) - count(number) AS n_missing,
               min(number) AS min_value, max(number) AS max_value
        FROM cells GROUP BY 1
    )
    SELECT wanted.*, n_missing IS NOT NULL AS is_present, n_missing, min_value, max_value,
           (SELECT count(*) FROM model_nodes n
            WHERE n.model_id = wanted.model_id AND n.feature_name = wanted.feature_name) AS n_splits
    FROM wanted LEFT JOIN profiles USING (feature_name)
"""


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved regressors by RMSE on the same labelled rows."""
    regressors = load_model_catalog(spark, data_dir).regressors()
    return diagnostics.compare_models(
        _read_rows_to_score(spark, data_dir), regressors, _LABEL
    )


COMPARE_SAVED_MODELS_SQL = f"""
    WITH RECURSIVE {SCORING_CTES}
    SELECT model_id, count(*) AS n_scored, sqrt(avg(pow(sales_amount - prediction, 2))) AS rmse,
           row_number() OVER (ORDER BY round(rmse, 6), model_id)::INT AS position
    FROM predictions JOIN scoring_rows USING (request_id) WHERE isfinite(sales_amount) GROUP BY 1
"""


def absent_feature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the latest regressor's error changes if a feature silently defaults to zero."""
    _, model = load_model_catalog(spark, data_dir).newest_regressor()
    return diagnostics.absent_feature_impact(
        _read_rows_to_score(spark, data_dir), model, _LABEL
    )


def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest regressor's RMSE after each tree to find the best number of trees."""
    _, model = load_model_catalog(spark, data_dir).newest_regressor()
    return diagnostics.boosting_error_curve(
        _read_rows_to_score(spark, data_dir), model, _LABEL
    )


BOOSTING_ERROR_CURVE_SQL = f"""
    WITH RECURSIVE {SCORING_CTES},
    visits AS (
        SELECT DISTINCT model_id, request_id, tree_no, base_score
        FROM asked JOIN (SELECT DISTINCT model_id, tree_no FROM model_nodes) USING (model_id)
        SEMI JOIN newest_regressor USING (model_id)
    ),
    staged AS (
        SELECT tree_no, sales_amount - base_score - sum(coalesce(worth, 0)) OVER so_far AS error
        FROM visits LEFT JOIN leaves USING (model_id, request_id, tree_no)
        JOIN scoring_rows USING (request_id) WHERE isfinite(sales_amount)
        WINDOW so_far AS (PARTITION BY request_id ORDER BY tree_no)
    )
    SELECT tree_no, count(*) AS n_scored, sqrt(avg(error * error)) AS rmse,
           row_number() OVER (ORDER BY round(rmse, 6), tree_no) = 1 AS is_best
    FROM staged GROUP BY 1
"""


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months per product with the latest regressor and write the result as a table."""
    _, model = load_model_catalog(spark, data_dir).newest_regressor()
    history_df = get_recent_history(
        load_ledger_panel(spark, data_dir, BY_PRODUCT), BY_PRODUCT
    )
    forecasts_df = forecasting.recursive_forecast(history_df, BY_PRODUCT, model)
    return write_table(forecasts_df, make_run_path(spark, "recursive-forecast"))
