"""Queries that apply incremental loads to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgertide.jobs import incremental
from ledgertide.plans.forecasts import FORECAST_CTES
from ledgertide.plans.inputs import LEDGER_CTES, lag_features_sql, read_ledger_lines
from ledgertide.runtime import make_run_path
from ledgertide.sources.tables import read_table

FORECAST_LOADS = 3


def panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ledger into the product panel, one load per arrival year, and return the panel."""
    table = incremental.product_panel_table(
        spark, make_run_path(spark, "product-panel")
    )
    return incremental.merge_yearly_loads(table, read_ledger_lines(spark, data_dir))


PANEL_UPSERT_SQL = f"""
    WITH {LEDGER_CTES}
    SELECT product_id, period_start, sum(sales_amount) AS sales, count(*) AS n_rows,
           year(min(received_at))::INT AS first_load, year(max(received_at))::INT AS last_load
    FROM lines WHERE product_id IS NOT NULL GROUP BY 1, 2
"""


def feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return product features affected by sales received since the latest month began."""
    table = incremental.product_feature_table(
        spark, make_run_path(spark, "product-features")
    )
    upserted_df = incremental.refresh_with_latest_month(
        table, read_ledger_lines(spark, data_dir)
    )
    return upserted_df.drop("cal_year", "cal_month", "is_warm_up")


FEATURE_REFRESH_SQL = f"""
    WITH {LEDGER_CTES},
    flagged AS (
        SELECT product_id, period_start, sum(sales_amount) AS sales,
               bool_or(is_new) AS any_new, bool_and(is_new) AS all_new
        FROM (
            SELECT *, received_at >= (SELECT max(period_start) FROM product_panel) AS is_new
            FROM lines
        )
        WHERE product_id IS NOT NULL GROUP BY 1, 2
    )
    SELECT product_id, period_start, CASE WHEN all_new THEN 'insert' ELSE 'update' END AS change,
           sales, lag_1, lag_2, lag_3, roll_3, roll_6
    FROM ({lag_features_sql("flagged", "product_id")})
    QUALIFY bool_or(any_new) OVER (PARTITION BY product_id ORDER BY period_start ROWS 6 PRECEDING)
"""


def forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full forecast log in three loads and return the current forecast table."""
    log_df = read_table(spark, data_dir, "forecast_log")
    table = incremental.current_forecast_table(
        spark, make_run_path(spark, "current-forecasts")
    )
    return incremental.merge_forecast_log(
        table, log_df, incremental.compute_load_boundaries(log_df, FORECAST_LOADS)
    )


FORECAST_UPSERT_SQL = f"""
    WITH {FORECAST_CTES}
    SELECT forecaster, store_id, category, period_start, forecast_id, y_pred, issued_at FROM newest
"""
