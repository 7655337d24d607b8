"""Seasonal patterns, distributions and outliers in the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month

from ledgertide.jobs import seasonality as report
from ledgertide.jobs.series_models import cluster_seasonal_shapes
from ledgertide.operators import calendar_profile, seasonality, sketches, trimming
from ledgertide.operators.calendar_profile import (
    CATEGORY_BOX,
    CATEGORY_TOTAL,
    MONTH_BOX,
    YEAR_TOTAL,
)
from ledgertide.operators.panel import BY_CATEGORY, BY_PRODUCT, BY_STORE_CATEGORY
from ledgertide.plans.inputs import (
    LEDGER_CTES,
    fences_sql,
    read_ledger,
    read_ledger_lines,
    load_ledger_panel,
)
from ledgertide.runtime import make_run_path
from ledgertide.sources.tables import write_table

_MONTH_NAME_SQL = "strftime(make_date(2000, cal_month, 1), '%b') AS month_name"

AMOUNT_CTES = f"""{LEDGER_CTES},
    amounts AS (SELECT *, month(period_start)::INT AS cal_month FROM lines)"""


def seasonality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly totals by year and category, and monthly box statistics, in four sections."""
    output_path = make_run_path(spark, "seasonality")
    return report.seasonality_report(spark, read_ledger(spark, data_dir), output_path)


SEASONALITY_REPORT_SQL = f"""
    WITH {AMOUNT_CTES},
    placed AS (
        SELECT * FROM (
            SELECT unnest(['year_total', 'category_total', 'category_box', 'month_box']) AS section,
                   unnest([year(period_start)::VARCHAR, category, category, 'all']) AS series,
                   cal_month, sales_amount
            FROM amounts
        ) WHERE series IS NOT NULL
    ),
    boxed AS (SELECT * FROM placed WHERE section LIKE '%box'),
    boxes AS ({fences_sql("boxed", "section, series, cal_month", "sales_amount")})
    SELECT section, series, cal_month, {_MONTH_NAME_SQL}, count(*) AS n_rows,
           sum(sales_amount) FILTER (q1 IS NULL) AS sales, q1, median, q3,
           least(q1, min(sales_amount) FILTER (sales_amount >= low_fence)) AS whisker_low,
           greatest(q3, max(sales_amount) FILTER (sales_amount <= high_fence)) AS whisker_high,
           sum((sales_amount NOT BETWEEN low_fence AND high_fence)::INT)::BIGINT AS n_outliers
    FROM placed LEFT JOIN boxes USING (section, series, cal_month)
    GROUP BY section, series, cal_month, q1, median, q3
"""


def seasonal_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year and calendar month to compare seasonality across years."""
    totals_df = calendar_profile.seasonal_totals(
        read_ledger_lines(spark, data_dir), [YEAR_TOTAL]
    )
    cal_year = col("series").cast("int").alias("cal_year")
    return totals_df.select(cal_year, "cal_month", "month_name", "n_rows", "sales")


SEASONAL_BY_YEAR_SQL = f"""
    WITH {AMOUNT_CTES}
    SELECT year(period_start)::INT AS cal_year, cal_month, {_MONTH_NAME_SQL},
           count(*) AS n_rows, sum(sales_amount) AS sales
    FROM amounts GROUP BY 1, 2
"""


def seasonal_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category and calendar month across all years."""
    totals_df = calendar_profile.seasonal_totals(
        read_ledger_lines(spark, data_dir), [CATEGORY_TOTAL]
    )
    return totals_df.drop("section").withColumnRenamed("series", "category")


SEASONAL_BY_CATEGORY_SQL = f"""
    WITH {AMOUNT_CTES}
    SELECT category, cal_month, {_MONTH_NAME_SQL}, count(*) AS n_rows, sum(sales_amount) AS sales
    FROM amounts WHERE category IS NOT NULL GROUP BY 1, 2
"""


def box_stats_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box statistics of line amounts per calendar month."""
    box_stats_df = calendar_profile.seasonal_boxes(
        read_ledger_lines(spark, data_dir), [MONTH_BOX]
    )
    return box_stats_df.drop("section", "series")


BOX_STATS_BY_MONTH_SQL = f"""
    SELECT * EXCLUDE (section, series, sales)
    FROM ({SEASONALITY_REPORT_SQL}) WHERE section = 'month_box'
"""


def box_stats_by_month_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box statistics of line amounts per category and calendar month."""
    box_stats_df = calendar_profile.seasonal_boxes(
        read_ledger_lines(spark, data_dir), [CATEGORY_BOX]
    )
    return box_stats_df.drop("section").withColumnRenamed("series", "category")


BOX_STATS_BY_MONTH_CATEGORY_SQL = f"""
    SELECT series AS category, * EXCLUDE (section, series, sales)
    FROM ({SEASONALITY_REPORT_SQL}) WHERE section = 'category_box'
"""


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines outside their calendar month's IQR fences, overall or per category."""
    return calendar_profile.box_outliers(read_ledger_lines(spark, data_dir))


BOX_OUTLIERS_SQL = f"""
    WITH {AMOUNT_CTES}
    SELECT line_id, category, cal_month, sales_amount,
           sales_amount NOT BETWEEN m.low_fence AND m.high_fence AS month_outlier,
           coalesce(sales_amount NOT BETWEEN c.low_fence AND c.high_fence, false)
               AS category_outlier
    FROM amounts
    JOIN ({fences_sql("amounts", "cal_month", "sales_amount")}) m USING (cal_month)
    LEFT JOIN ({fences_sql("amounts", "cal_month, category", "sales_amount")}) c
         USING (cal_month, category)
    WHERE month_outlier OR category_outlier
"""


def iterated_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize line amounts per category and calendar month after iterative outlier removal."""
    lines_df = read_ledger_lines(spark, data_dir).where(col("category").isNotNull())
    amounts_df = lines_df.withColumn("cal_month", month("period_start"))
    return trimming.trim_outliers(amounts_df, ["category", "cal_month"], "sales_amount")


ITERATED_OUTLIER_TRIM_SQL = f"""
    WITH RECURSIVE {AMOUNT_CTES},
    passes AS (
        SELECT category, cal_month, 0 AS pass_no, count(*) AS size, list(sales_amount) AS kept
        FROM amounts WHERE category IS NOT NULL GROUP BY 1, 2
        UNION ALL
        SELECT category, cal_month, pass_no + 1, size, [
            x FOR x IN kept
            IF x BETWEEN round(q1 - 1.5 * (q3 - q1), 6) AND round(q3 + 1.5 * (q3 - q1), 6)
        ] AS inside
        FROM (
            SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1,
                   list_aggregate(kept, 'quantile_cont', 0.75) AS q3
            FROM passes
        )
        WHERE len(inside) < len(kept)
    )
    SELECT category, cal_month, pass_no AS n_rounds,
           len(kept) AS n_kept, size - len(kept) AS n_dropped,
           list_min(kept) AS min_kept, list_max(kept) AS max_kept, list_avg(kept) AS mean_kept
    FROM passes QUALIFY pass_no = max(pass_no) OVER (PARTITION BY category, cal_month)
"""


def unusual_product_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier months in each product's history, which would distort its lag features."""
    return seasonality.find_outlier_months(
        load_ledger_panel(spark, data_dir, BY_PRODUCT), BY_PRODUCT
    )


UNUSUAL_PRODUCT_MONTHS_SQL = f"""
    WITH {LEDGER_CTES},
    rounded AS (SELECT * REPLACE (round(sales, 6) AS sales) FROM product_panel)
    SELECT product_id, period_start, sales, median, low_fence, high_fence,
           CASE WHEN sales > high_fence THEN 'high' ELSE 'low' END AS side
    FROM rounded JOIN ({fences_sql("rounded", "product_id", "sales")}) USING (product_id)
    WHERE sales NOT BETWEEN low_fence AND high_fence
"""


def year_over_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly and year-to-date sales with the prior year."""
    return seasonality.year_over_year(load_ledger_panel(spark, data_dir, BY_CATEGORY))


YEAR_OVER_YEAR_SALES_SQL = f"""
    WITH {LEDGER_CTES}
    SELECT p.category, p.period_start, p.sales,
           sum(o.sales) FILTER (date_diff('month', o.period_start, p.period_start) = 12)
               AS prior_sales,
           CASE WHEN round(prior_sales, 6) > 0 THEN p.sales / prior_sales END AS ratio,
           sum(o.sales) FILTER (year(o.period_start) = year(p.period_start)) AS year_to_date,
           sum(o.sales) FILTER (year(o.period_start) = year(p.period_start) - 1)
               AS prior_year_to_date
    FROM category_panel p
    JOIN category_panel o
      ON o.category = p.category AND month(o.period_start) <= month(p.period_start)
    GROUP BY 1, 2, 3
"""


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each calendar month's sales relative to the average month, per store and category."""
    store_panel = load_ledger_panel(spark, data_dir, BY_STORE_CATEGORY)
    return seasonality.seasonal_index(store_panel, BY_STORE_CATEGORY)


SEASONAL_INDEX_SQL = f"""
    WITH {LEDGER_CTES},
    months AS (
        SELECT store_id, category, month(period_start)::INT AS cal_month, count(*) AS n_years,
               avg(sales) AS mean_sales,
               avg(avg(sales)) OVER (PARTITION BY store_id, category) AS level
        FROM store_panel GROUP BY 1, 2, 3
    )
    SELECT store_id, category, cal_month, {_MONTH_NAME_SQL}, n_years, mean_sales,
           CASE WHEN round(level, 6) > 0 THEN mean_sales / level END AS seasonal_index
    FROM months
"""


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's monthly sales into trend, seasonal and remainder components."""
    return seasonality.seasonal_decomposition(
        load_ledger_panel(spark, data_dir, BY_CATEGORY)
    )


SEASONAL_DECOMPOSITION_SQL = f"""
    WITH {LEDGER_CTES},
    calendar AS (
        SELECT category, unnest(
            generate_series(min(period_start), max(period_start), INTERVAL 1 MONTH)
        )::DATE AS day
        FROM category_panel GROUP BY 1
    ),
    filled AS (
        SELECT c.category, day AS period_start, coalesce(sales, 0) AS sales
        FROM calendar c
        LEFT JOIN category_panel p ON p.category = c.category AND p.period_start = day
    ),
    trended AS (
        SELECT category, period_start, month(period_start) AS cal_month, sales,
               (list_sum(around) - (around[1] + around[13]) / 2) / 12 AS trend
        FROM (
            SELECT *, list(sales) OVER (
                PARTITION BY category ORDER BY period_start ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING
            ) AS around
            FROM filled
        )
    ),
    effects AS (
        SELECT category, cal_month,
               CASE WHEN count(effect) OVER w = 12 THEN effect - avg(effect) OVER w END AS seasonal
        FROM (SELECT category, cal_month, avg(sales - trend) AS effect FROM trended GROUP BY 1, 2)
        WINDOW w AS (PARTITION BY category)
    )
    SELECT category, period_start, sales, trend, seasonal, sales - trend - seasonal AS remainder
    FROM trended JOIN effects USING (category, cal_month)
"""


def approx_box_stats_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box statistics per calendar month from approximate quartiles, without shuffling lines."""
    return sketches.approx_box_stats(read_ledger_lines(spark, data_dir))


def approx_trailing_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's trailing 12-month quartiles from persisted monthly sketches."""
    sketches_df = sketches.build_amount_sketches(read_ledger_lines(spark, data_dir))
    return sketches.trailing_quartiles(
        write_table(sketches_df, make_run_path(spark, "amount-sketches"))
    )


def seasonal_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products by seasonal sales profile and write the cluster centroids."""
    output_path = make_run_path(spark, "shape-clusters")
    return cluster_seasonal_shapes(read_ledger_lines(spark, data_dir), output_path)
