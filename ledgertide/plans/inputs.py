"""Shared Spark readers and SQL fragments for the retail input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgertide.models.catalog import ModelCatalog
from ledgertide.operators.cleaning import clean_sales_lines
from ledgertide.operators.panel import build_monthly_panel
from ledgertide.sources.tables import read_table, stream_table


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order ledger."""
    return read_table(spark, data_dir, "order_ledger")


def read_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ledger rows that have a finite amount and a valid month."""
    return clean_sales_lines(read_ledger(spark, data_dir))


def stream_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ledger rows that have a finite amount and a valid month."""
    return clean_sales_lines(stream_table(spark, data_dir, "order_ledger"))


def load_ledger_panel(
    spark: SparkSession, data_dir: str, keys: Sequence[str]
) -> DataFrame:
    """Load the ledger and aggregate monthly sales by ``keys``."""
    return build_monthly_panel(read_ledger_lines(spark, data_dir), keys)


def load_model_catalog(spark: SparkSession, data_dir: str) -> ModelCatalog:
    """Load the catalog of externally trained models."""
    return ModelCatalog(
        read_table(spark, data_dir, "saved_models"),
        read_table(spark, data_dir, "model_nodes"),
    )


LEDGER_CTES = """
    lines AS (
        SELECT *, coalesce(category, 'nan') AS label,
               TRY_CAST(year_month || '-01' AS DATE) AS period_start
        FROM order_ledger
        WHERE isfinite(sales_amount) AND regexp_full_match(year_month, '[0-9]{4}-(0?[1-9]|1[0-2])')
    ),
    category_panel AS (
        SELECT label AS category, period_start, sum(sales_amount) AS sales, count(*) AS n_rows
        FROM lines GROUP BY 1, 2
    ),
    product_panel AS (
        SELECT product_id, period_start, sum(sales_amount) AS sales
        FROM lines WHERE product_id IS NOT NULL GROUP BY 1, 2
    ),
    store_panel AS (
        SELECT store_id, label AS category, period_start, sum(sales_amount) AS sales
        FROM lines WHERE store_id IS NOT NULL GROUP BY 1, 2, 3
    )"""


def lag_features_sql(panel: str, keys: str) -> str:
    """Build SQL that adds calendar fields, a month index, lags and rolling means to a panel."""
    lag_exprs = ", ".join(
        f"lag(sales, {k}) OVER series AS lag_{k}" for k in range(1, 7)
    )
    return f"""
        SELECT *, (lag_1 + lag_2) / 2 AS roll_2, (lag_1 + lag_2 + lag_3) / 3 AS roll_3,
               (lag_1 + lag_2 + lag_3 + lag_4 + lag_5 + lag_6) / 6 AS roll_6
        FROM (
            SELECT *, year(period_start)::INT AS cal_year, month(period_start)::INT AS cal_month,
                   row_number() OVER series AS month_no,
                   count(*) OVER (PARTITION BY {keys}) AS n_months, {lag_exprs}
            FROM {panel} WINDOW series AS (PARTITION BY {keys} ORDER BY period_start)
        )"""


def holdout_sql(table: str, partition_by: str = "NULL") -> str:
    """Build SQL that flags the latest months of each partition with ``is_holdout``."""
    return f"""
        SELECT *, recency <= least(
            6, greatest(1, round(0.2 * max(recency) OVER (PARTITION BY {partition_by})))
        ) AS is_holdout
        FROM (
            SELECT *, dense_rank() OVER (PARTITION BY {partition_by} ORDER BY period_start DESC) AS recency
            FROM {table}
        )"""


def fences_sql(table: str, keys: str, value_expr: str) -> str:
    """Build SQL for each group's quartiles and Tukey outlier fences (1.5 * IQR)."""
    return f"""
        SELECT {keys}, quantile_cont({value_expr}, 0.25) AS q1, quantile_cont({value_expr}, 0.5) AS median,
               quantile_cont({value_expr}, 0.75) AS q3,
               round(q1 - 1.5 * (q3 - q1), 6) AS low_fence,
               round(q3 + 1.5 * (q3 - q1), 6) AS high_fence
        FROM {table} GROUP BY {keys}"""


def latest_sales_sql(panel: str, keys: str) -> str:
    """Build SQL for each series' length, latest month and features for the following month."""
    return f"""
        SELECT {keys}, len(past) AS n_months, last_period,
               past[1] AS lag_1, past[2] AS lag_2, past[3] AS lag_3,
               CASE WHEN len(past) >= 3 THEN list_avg(past[1:3]) END AS roll_3,
               CASE WHEN len(past) >= 6 THEN list_avg(past[1:6]) END AS roll_6
        FROM (
            SELECT {keys}, max(period_start) AS last_period,
                   list(sales ORDER BY period_start DESC) AS past
            FROM {panel} GROUP BY {keys}
        )"""
