"""Queries for evaluating logged forecasts and baseline models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgertide.jobs.exports import export_demand_plan
from ledgertide.operators import baselines, forecasts
from ledgertide.operators.panel import (
    BY_CATEGORY,
    BY_PRODUCT,
    BY_STORE_CATEGORY,
    get_latest_month,
)
from ledgertide.plans.inputs import (
    LEDGER_CTES,
    holdout_sql,
    lag_features_sql,
    latest_sales_sql,
    read_ledger_lines,
    load_ledger_panel,
)
from ledgertide.runtime import make_run_path
from ledgertide.sources.tables import read_table


def _load_log_and_panel(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    log_df = read_table(spark, data_dir, "forecast_log")
    return log_df, load_ledger_panel(spark, data_dir, BY_STORE_CATEGORY)


def _load_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.forecast_errors(*_load_log_and_panel(spark, data_dir))


FORECAST_CTES = f"""{LEDGER_CTES},
    logged AS (
        SELECT f.*, p.sales AS y_true
        FROM (SELECT * REPLACE (coalesce(category, 'nan') AS category) FROM forecast_log) f
        LEFT JOIN store_panel p USING (store_id, category, period_start)
    ),
    forecasts AS (
        SELECT DISTINCT ON (forecast_id) *,
               CASE WHEN isfinite(y_pred) THEN y_true - y_pred END AS error
        FROM logged
    ),
    scored AS (SELECT * FROM forecasts WHERE error IS NOT NULL),
    newest AS (
        SELECT * FROM forecasts
        WHERE store_id IS NOT NULL AND period_start IS NOT NULL AND isfinite(y_pred)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY forecaster, store_id, category, period_start
            ORDER BY issued_at DESC, forecast_id DESC
        )
    )"""


def attach_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join logged forecasts to actual sales."""
    log_df, panel_df = _load_log_and_panel(spark, data_dir)
    forecasts_df = log_df.select("forecast_id", *forecasts.FORECAST_KEYS, "y_pred")
    return forecasts.attach_actuals(forecasts_df, panel_df)


ATTACH_ACTUALS_SQL = f"WITH {FORECAST_CTES} SELECT * EXCLUDE (issued_at) FROM logged"


def rmse_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's RMSE, MAE and bias across all forecasts."""
    return forecasts.error_summary(
        _load_forecast_errors(spark, data_dir), ["forecaster"]
    )


RMSE_OVERALL_SQL = f"""
    WITH {FORECAST_CTES}
    SELECT forecaster, count(*) AS n_forecasts, count(error) AS n_scored,
           sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae, avg(error) AS bias
    FROM forecasts GROUP BY 1
"""


def rmse_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each forecaster's categories by ascending RMSE."""
    return forecasts.rank_categories_by_error(_load_forecast_errors(spark, data_dir))


RMSE_BY_CATEGORY_SQL = f"""
    WITH {FORECAST_CTES}
    SELECT forecaster, category, count(*) AS n_scored, sqrt(avg(error * error)) AS rmse,
           row_number() OVER (PARTITION BY forecaster ORDER BY round(rmse, 6), category)::INT
               AS position
    FROM scored GROUP BY 1, 2
"""


def rmse_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE per forecast horizon with a naive baseline that repeats the last known month."""
    return forecasts.errors_by_horizon(*_load_log_and_panel(spark, data_dir))


RMSE_BY_HORIZON_SQL = f"""
    WITH {FORECAST_CTES}
    SELECT forecaster,
           date_diff('month', date_trunc('month', issued_at), f.period_start)::INT AS horizon,
           count(*) AS n_scored, sqrt(avg(error * error)) AS rmse,
           sqrt(avg(pow(y_true - p.sales, 2))) AS naive_rmse
    FROM scored f ASOF JOIN store_panel p
      ON p.store_id = f.store_id AND p.category = f.category
     AND p.period_start < date_trunc('month', f.issued_at)::DATE
    WHERE horizon >= 0 GROUP BY 1, 2
"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate error quantiles per forecaster to show typical and tail errors that RMSE hides."""
    return forecasts.error_quantiles(
        _load_forecast_errors(spark, data_dir), ["forecaster"]
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 80% prediction intervals for future months from each forecaster's past errors."""
    log_df, panel_df = _load_log_and_panel(spark, data_dir)
    latest_month = lit(get_latest_month(read_ledger_lines(spark, data_dir)))
    return forecasts.forecast_intervals(
        log_df, forecasts.forecast_errors(log_df, panel_df), latest_month
    )


FORECAST_INTERVALS_SQL = f"""
    WITH {FORECAST_CTES},
    spreads AS (
        SELECT forecaster, category, count(*) AS n, quantile_cont(error, [0.1, 0.9]) AS ends
        FROM scored GROUP BY 1, 2
    )
    SELECT forecast_id, forecaster, category, period_start, y_pred, coalesce(n, 0) AS n_errors,
           y_pred + ends[1] AS y_low, y_pred + ends[2] AS y_high
    FROM forecasts LEFT JOIN spreads USING (forecaster, category)
    WHERE isfinite(y_pred) AND period_start > (SELECT last_day(max(period_start)) FROM lines)
"""


def forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest forecasts and their actuals at store, category and chain level."""
    return forecasts.forecast_rollup(*_load_log_and_panel(spark, data_dir))


FORECAST_ROLLUP_SQL = f"""
    WITH {FORECAST_CTES}
    SELECT forecaster, period_start, level, member, count(*) AS n_series,
           sum(y_pred) AS y_pred, sum(y_true) AS y_true
    FROM (
        SELECT *, unnest(['store', 'category', 'chain']) AS level,
               unnest([store_id::VARCHAR, category, 'all']) AS member
        FROM newest
    ) GROUP BY 1, 2, 3, 4
"""


def baseline_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout RMSE for the naive and two rolling-mean baselines a model should beat."""
    return baselines.baseline_holdout_errors(
        load_ledger_panel(spark, data_dir, BY_CATEGORY)
    )


BASELINE_HOLDOUT_ERRORS_SQL = f"""
    WITH {LEDGER_CTES},
    warm AS (SELECT * FROM ({lag_features_sql("category_panel", "category")}) WHERE month_no > 6),
    tried AS (
        SELECT category, unnest(['lag_1', 'roll_3', 'roll_6']) AS method,
               pow(sales - unnest([lag_1, roll_3, roll_6]), 2) AS square
        FROM ({holdout_sql("warm")}) WHERE is_holdout
    )
    SELECT category, method, count(*) AS n_holdout, sqrt(avg(square)) AS rmse,
           sqrt(sum(sum(square)) OVER w / sum(count(*)) OVER w) AS overall_rmse
    FROM tried GROUP BY 1, 2 WINDOW w AS (PARTITION BY method)
"""


def best_baseline_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's lowest-RMSE baseline and its forecast for next month."""
    return baselines.select_best_baseline(
        load_ledger_panel(spark, data_dir, BY_PRODUCT), BY_PRODUCT
    )


BEST_BASELINE_PER_PRODUCT_SQL = f"""
    WITH {LEDGER_CTES},
    tried AS (
        SELECT product_id, choice, count(*) AS n_tests, sqrt(avg(pow(sales - guess, 2))) AS rmse
        FROM (
            SELECT *, unnest([1, 2, 3]) AS choice, unnest([lag_1, roll_3, roll_6]) AS guess
            FROM ({lag_features_sql("product_panel", "product_id")}) WHERE month_no > 6
        ) GROUP BY 1, 2
    )
    SELECT product_id, n_tests, ['lag_1', 'roll_3', 'roll_6'][choice] AS method, rmse,
           [lag_1, roll_3, roll_6][choice] AS forecast
    FROM tried JOIN ({latest_sales_sql("product_panel", "product_id")}) USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY round(rmse, 6), choice) = 1
"""


def exponential_smoothing_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit simple exponential smoothing per product and return the best alpha and its forecast."""
    return baselines.exponential_smoothing(
        load_ledger_panel(spark, data_dir, BY_PRODUCT), BY_PRODUCT
    )


EXPONENTIAL_SMOOTHING_FIT_SQL = f"""
    WITH RECURSIVE {LEDGER_CTES},
    months AS ({lag_features_sql("product_panel", "product_id")}),
    smoothed AS (
        SELECT product_id, n_months, month_no, unnest(range(1, 10)) / 10 AS alpha,
               sales AS level, 0::DOUBLE AS squares
        FROM months WHERE month_no = 1 AND n_months >= 3
        UNION ALL
        SELECT m.product_id, m.n_months, m.month_no, alpha,
               level + alpha * (sales - level), squares + pow(sales - level, 2)
        FROM smoothed s JOIN months m ON m.product_id = s.product_id AND m.month_no = s.month_no + 1
    )
    SELECT product_id, n_months, alpha, sqrt(squares / (n_months - 1)) AS rmse, level AS forecast
    FROM smoothed WHERE month_no = n_months
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY round(rmse, 6), alpha) = 1
"""


def intermittent_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly sales per product using Croston's method for intermittent demand."""
    return baselines.intermittent_forecast(
        load_ledger_panel(spark, data_dir, BY_PRODUCT), BY_PRODUCT
    )


INTERMITTENT_DEMAND_FORECAST_SQL = f"""
    WITH {LEDGER_CTES},
    steps AS (
        SELECT *, date_diff('month', lag(period_start) OVER series, period_start)::DOUBLE AS waited
        FROM product_panel WINDOW series AS (PARTITION BY product_id ORDER BY period_start)
    )
    SELECT product_id, len(sizes) AS n_months,
           list_reduce(sizes, lambda level, x: 0.8 * level + 0.2 * x) AS size,
           list_reduce(waits[2:], lambda level, x: 0.8 * level + 0.2 * x) AS "interval",
           size / "interval" AS forecast
    FROM (
        SELECT product_id, list(sales ORDER BY period_start) AS sizes,
               list(waited ORDER BY period_start) AS waits
        FROM steps GROUP BY 1 HAVING count(*) > 1
    )
"""


def product_demand_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the latest forecasts for future months to sales and units per store and product."""
    log_df = read_table(spark, data_dir, "forecast_log")
    output_path = make_run_path(spark, "demand-plan")
    return export_demand_plan(log_df, read_ledger_lines(spark, data_dir), output_path)


PRODUCT_DEMAND_PLAN_SQL = f"""
    WITH {FORECAST_CTES},
    sold AS (
        SELECT *, max(period_start) OVER () AS latest FROM lines
        WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
    ),
    sellers AS (
        SELECT store_id, label AS category, product_id, sum(sales_amount) AS sales,
               sum(quantity) AS units
        FROM sold WHERE period_start > latest - INTERVAL 12 MONTH
        GROUP BY 1, 2, 3 HAVING round(sales, 6) > 0
    ),
    coming AS (
        SELECT * FROM newest WHERE period_start > (SELECT max(latest) FROM sold)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY store_id, category, period_start ORDER BY issued_at DESC, forecast_id DESC
        )
    )
    SELECT forecast_id, store_id, category, period_start, product_id,
           sales / sum(sales) OVER (PARTITION BY forecast_id) AS share,
           y_pred * share AS planned_sales, planned_sales * units / sales AS planned_units
    FROM coming JOIN sellers USING (store_id, category)
"""
