"""Streaming jobs that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from ledgertide.plans.forecasts import FORECAST_CTES
from ledgertide.plans.ingest import UPLOAD_CTES
from ledgertide.plans.inputs import (
    LEDGER_CTES,
    stream_ledger_lines,
    fences_sql,
    latest_sales_sql,
    read_ledger_lines,
    load_model_catalog,
)
from ledgertide.plans.scoring import SCORING_CTES
from ledgertide.runtime import make_run_path
from ledgertide.sources.tables import read_table, stream_table
from ledgertide.streaming import appends, panels
from ledgertide.streaming.corrections import keep_corrected_panel
from ledgertide.streaming.forecast_error import keep_forecast_error


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly sales per category, with no cutoff for late-arriving order lines."""
    lines_stream = stream_ledger_lines(spark, data_dir)
    return panels.keep_monthly_sales(
        lines_stream, make_run_path(spark, "monthly-sales")
    ).finish()


STREAM_MONTHLY_SALES_SQL = f"""
    WITH {LEDGER_CTES}
    SELECT label AS category, period_start, sum(sales_amount) AS sales, count(*) AS n_rows,
           max(received_at) AS last_received_at
    FROM lines GROUP BY 1, 2
"""


def stream_corrected_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly sales per category, deduplicating each line to its latest version."""
    lines_stream = stream_ledger_lines(spark, data_dir)
    return keep_corrected_panel(
        lines_stream, make_run_path(spark, "corrected-panel")
    ).finish()


STREAM_CORRECTED_PANEL_SQL = f"""
    WITH {LEDGER_CTES},
    counting AS (
        SELECT * FROM lines
        QUALIFY 1 = row_number() OVER (
            PARTITION BY line_id
            ORDER BY received_at DESC, sales_amount DESC, period_start DESC, label DESC
        )
    )
    SELECT label AS category, period_start, sum(sales_amount) AS sales, count(*) AS n_lines
    FROM counting GROUP BY 1, 2
"""


def stream_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each store's sales as of month close and restatements from late-arriving lines."""
    lines_stream = stream_ledger_lines(spark, data_dir)
    return panels.keep_month_close(
        lines_stream, make_run_path(spark, "month-close")
    ).finish()


STREAM_MONTH_CLOSE_SQL = f"""
    WITH {LEDGER_CTES}
    SELECT store_id, period_start,
           coalesce(sum(sales_amount) FILTER (NOT is_late), 0) AS closed_sales,
           count(*) FILTER (NOT is_late) AS n_on_time,
           coalesce(sum(sales_amount) FILTER (is_late), 0) AS late_sales,
           count(*) FILTER (is_late) AS n_late
    FROM (SELECT *, received_at >= last_day(period_start) + 6 AS is_late FROM lines)
    WHERE store_id IS NOT NULL GROUP BY 1, 2
"""


def stream_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest lag and trailing mean features per store and category for scoring."""
    lines_stream = stream_ledger_lines(spark, data_dir)
    return panels.keep_series_features(
        lines_stream, make_run_path(spark, "series-features")
    ).finish()


STREAM_SERIES_FEATURES_SQL = f"""
    WITH {LEDGER_CTES} {latest_sales_sql("store_panel", "store_id, category")}
"""


def stream_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track RMSE per forecaster and month. Forecasts and sales may arrive in any order."""
    forecasts_stream = stream_table(spark, data_dir, "forecast_log")
    lines_stream = stream_ledger_lines(spark, data_dir)
    return keep_forecast_error(
        forecasts_stream, lines_stream, make_run_path(spark, "forecast-error")
    ).finish()


STREAM_FORECAST_ERROR_SQL = f"""
    WITH {FORECAST_CTES}
    SELECT forecaster, period_start, count(*) AS n_scored, sqrt(avg(error * error)) AS rmse
    FROM scored GROUP BY 1, 2
"""


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag current-year order lines outside the IQR fences computed from prior years."""
    lines_stream = stream_ledger_lines(spark, data_dir)
    history_df = read_ledger_lines(spark, data_dir)
    return appends.alert_on_outliers(
        lines_stream, history_df, make_run_path(spark, "outlier-alerts")
    ).finish()


STREAM_OUTLIER_ALERTS_SQL = f"""
    WITH {LEDGER_CTES},
    dated AS (
        SELECT *, month(period_start) AS cal_month,
               year(period_start) = max(year(period_start)) OVER () AS is_current
        FROM lines WHERE category IS NOT NULL
    )
    SELECT line_id, category, period_start, sales_amount, low_fence, high_fence
    FROM dated
    JOIN ({fences_sql("dated WHERE NOT is_current", "category, cal_month", "sales_amount")})
         USING (category, cal_month)
    WHERE is_current AND sales_amount NOT BETWEEN low_fence AND high_fence
"""


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming rows with the latest regressor."""
    requests_stream = stream_table(spark, data_dir, "scoring_rows", costly_rows=True)
    catalog = load_model_catalog(spark, data_dir)
    return appends.score_stream(
        requests_stream, catalog, make_run_path(spark, "streamed-scores")
    ).finish()


STREAM_SCORE_SQL = f"""
    WITH RECURSIVE {SCORING_CTES}
    SELECT request_id, model_id, category, period_start, prediction FROM scored
"""


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean uploaded records as they arrive and append them to a single sales table."""
    lines_stream = stream_table(spark, data_dir, "upload_lines", costly_rows=True)
    files_df = read_table(spark, data_dir, "upload_files")
    return appends.ingest_uploads(
        lines_stream, files_df, make_run_path(spark, "uploaded-sales")
    ).finish()


STREAM_UPLOAD_INGEST_SQL = f"""
    WITH {UPLOAD_CTES}
    SELECT file_id, line_no, category, sale_date, sales
    FROM uploaded WHERE named_no IS NOT NULL AND isfinite(sales) AND sale_date IS NOT NULL
"""
