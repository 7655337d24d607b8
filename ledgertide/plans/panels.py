"""Monthly sales aggregates and data quality reports for the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgertide.functions.numbers import is_finite
from ledgertide.jobs.exports import describe_panel
from ledgertide.operators import cleaning, panel, sketches
from ledgertide.operators.features import FeatureSpec
from ledgertide.operators.panel import BY_CATEGORY, BY_PRODUCT
from ledgertide.plans.inputs import (
    LEDGER_CTES,
    read_ledger,
    read_ledger_lines,
    load_ledger_panel,
)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category and month, numbered in that order, for features and charts."""
    return describe_panel(load_ledger_panel(spark, data_dir, BY_CATEGORY))


MONTHLY_SALES_SQL = f"""
    WITH {LEDGER_CTES}
    SELECT *, row_number() OVER (ORDER BY category, period_start) AS position FROM category_panel
"""


def overall_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales and the distinct category count for each month."""
    return panel.overall_monthly_sales(load_ledger_panel(spark, data_dir, BY_CATEGORY))


OVERALL_MONTHLY_SALES_SQL = f"""
    WITH {LEDGER_CTES}
    SELECT period_start, sum(sales_amount) AS sales, count(DISTINCT label) AS n_categories
    FROM lines GROUP BY 1
"""


def top_category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series of the six categories with the most observed months, for charting."""
    return panel.longest_series(load_ledger_panel(spark, data_dir, BY_CATEGORY))


TOP_CATEGORY_SERIES_SQL = f"""
    WITH {LEDGER_CTES},
    ranked AS (
        SELECT category, count(*) AS n_months,
               row_number() OVER (ORDER BY count(*) DESC, category)::INT AS position
        FROM category_panel GROUP BY 1
    )
    SELECT category, period_start, sales, n_months, position
    FROM category_panel JOIN ranked USING (category) WHERE position <= 6
"""


def year_month_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ``year_month`` values that fail strict validation, with row counts and sales."""
    return cleaning.year_month_violations(read_ledger(spark, data_dir))


YEAR_MONTH_VIOLATIONS_SQL = """
    SELECT year_month, count(*) AS n_rows, min(line_id) AS first_line_id,
           coalesce(sum(sales_amount) FILTER (isfinite(sales_amount)), 0) AS sales
    FROM order_ledger
    WHERE year_month IS NULL OR NOT regexp_full_match(year_month, '[0-9]{4}-(0?[1-9]|1[0-2])')
    GROUP BY 1
"""


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a category's sales across multiple series."""
    return cleaning.find_category_variants(read_ledger_lines(spark, data_dir))


CATEGORY_VARIANTS_SQL = f"""
    WITH {LEDGER_CTES}
    SELECT category, first(category) OVER same_name AS usual_spelling,
           count(*) AS n_rows, sum(sales_amount) AS sales
    FROM lines WHERE category IS NOT NULL GROUP BY 1
    WINDOW same_name AS (
        PARTITION BY nfc_normalize(lower(trim(category, ' '))) ORDER BY count(*) DESC, category
    )
    QUALIFY category <> usual_spelling
"""


def detect_date_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect candidate date columns from the ledger's values and choose the leftmost match."""
    valid_df = read_ledger(spark, data_dir).where(is_finite(col("sales_amount")))
    return cleaning.profile_date_columns(valid_df)


DETECT_DATE_BY_CONTENT_SQL = """
    WITH tallies AS (
        SELECT column_name, count(*) AS n_rows,
               count(*) FILTER (regexp_matches(cell, '[0-9][0-9][-/][0-9]')) AS n_date_like,
               10 * n_date_like > 3 * n_rows AS qualifies
        FROM (
            SELECT COLUMNS('order_|year_month|category|segment|remark|received_at')::VARCHAR
            FROM order_ledger WHERE isfinite(sales_amount)
        ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        GROUP BY 1
    )
    SELECT (cid + 1)::INT AS column_no, tallies.*,
           qualifies AND cid = min(cid) FILTER (qualifies) OVER () AS is_chosen
    FROM tallies JOIN pragma_table_info('order_ledger') ON name = column_name
"""


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's series length and any gaps that its lag features would span."""
    product_panel = load_ledger_panel(spark, data_dir, BY_PRODUCT)
    return panel.gap_report(product_panel, BY_PRODUCT, FeatureSpec().warm_up)


SERIES_GAP_REPORT_SQL = f"""
    WITH {LEDGER_CTES},
    steps AS (
        SELECT *, date_diff('month', lag(period_start) OVER series, period_start) - 1 AS gap
        FROM product_panel WINDOW series AS (PARTITION BY product_id ORDER BY period_start)
    )
    SELECT product_id, min(period_start) AS first_period, max(period_start) AS last_period,
           count(*) AS n_months,
           date_diff('month', first_period, last_period) + 1 - n_months AS n_absent,
           count(*) FILTER (gap > 0) AS n_gaps, coalesce(max(gap), 0) AS longest_gap,
           greatest(n_months - 6, 0) AS n_feature_rows
    FROM steps GROUP BY 1
"""


def approx_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product, store and order counts per category and month."""
    return sketches.approx_active_counts(read_ledger_lines(spark, data_dir))
