"""Queries for feature tables, time-based train/holdout splits and categorical encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgertide.jobs import exports
from ledgertide.operators import design, drift, encoding, feature_table, store_features
from ledgertide.operators.features import (
    FeatureSpec,
    build_feature_rows,
    build_lag_table,
    window_report,
)
from ledgertide.operators.holdout import HoldoutRule
from ledgertide.operators.panel import BY_CATEGORY, BY_PRODUCT, BY_STORE_CATEGORY
from ledgertide.plans.ingest import parse_number_sql
from ledgertide.plans.inputs import (
    LEDGER_CTES,
    holdout_sql,
    lag_features_sql,
    latest_sales_sql,
    read_ledger,
    read_ledger_lines,
    load_ledger_panel,
)
from ledgertide.runtime import make_run_path
from ledgertide.sources.tables import read_table

_FEATURE_COLUMNS = (
    "category, period_start, sales, cal_year, cal_month,"
    " lag_1, lag_2, lag_3, roll_2, roll_3, roll_6"
)


def _trimmed_sql(panel: str, keys: str, partition_by: str) -> str:
    return f"""
        SELECT * REPLACE (
            CASE WHEN shortest < 4 THEN roll_2 END AS roll_2,
            CASE WHEN shortest >= 4 THEN roll_3 END AS roll_3,
            CASE WHEN shortest > 6 THEN roll_6 END AS roll_6
        )
        FROM (
            SELECT *, min(n_months) OVER (PARTITION BY {partition_by}) AS shortest
            FROM ({lag_features_sql(panel, keys)})
        )
        WHERE month_no > CASE WHEN shortest > 6 THEN 6 ELSE 3 END"""


FEATURE_CTES = f"""{LEDGER_CTES},
    trimmed AS ({_trimmed_sql("category_panel", "category", "NULL")}),
    category_features AS (
        SELECT *, (dense_rank() OVER (ORDER BY category) - 1)::INT AS category_no
        FROM ({holdout_sql("trimmed")})
    ),
    store_trimmed AS ({_trimmed_sql("store_panel", "store_id, category", "store_id")}),
    store_features AS ({holdout_sql("store_trimmed", "store_id")})"""


def feature_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly category feature table to CSV and return it."""
    output_path = make_run_path(spark, "feature-table")
    return exports.export_feature_table(
        spark, read_ledger(spark, data_dir), output_path
    ).numbered()


FEATURE_TABLE_EXPORT_SQL = f"""
    WITH {FEATURE_CTES} SELECT {_FEATURE_COLUMNS}, category_no FROM category_features
"""


def holdout_set_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the category feature table's holdout rows to CSV for scoring and return them."""
    output_path = make_run_path(spark, "holdout-set")
    return exports.export_holdout_set(
        spark, read_ledger(spark, data_dir), output_path
    ).numbered()


HOLDOUT_SET_EXPORT_SQL = f"{FEATURE_TABLE_EXPORT_SQL} WHERE is_holdout"


def effective_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rolling windows are used and how many category series are too short for each."""
    return window_report(load_ledger_panel(spark, data_dir, BY_CATEGORY), BY_CATEGORY)


EFFECTIVE_WINDOWS_SQL = f"""
    WITH {LEDGER_CTES}
    SELECT roll_window, count(*) AS n_series, count(*) FILTER (n <= roll_window) AS n_too_short,
           min(n) AS shortest_series,
           CASE roll_window WHEN 2 THEN min(n) < 4 ELSE n_too_short = 0 END AS is_used
    FROM (
        SELECT count(*) AS n, unnest([2, 3, 6]) AS roll_window FROM category_panel GROUP BY category
    ) GROUP BY 1
"""


def holdout_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split, row count and total sales for each month of the category feature table."""
    features_df = feature_table.build_feature_table(
        load_ledger_panel(spark, data_dir, BY_CATEGORY)
    ).rows
    return features_df.groupBy(
        "period_start", HoldoutRule().split(features_df).side.alias("side")
    ).agg(count("*").alias("n_rows"), F.sum("sales").alias("sales"))


HOLDOUT_MONTHS_SQL = f"""
    WITH {FEATURE_CTES}
    SELECT period_start, CASE WHEN is_holdout THEN 'holdout' ELSE 'train' END AS side,
           count(*) AS n_rows, sum(sales) AS sales
    FROM category_features GROUP BY 1, 2
"""


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and total sales at each stage from ledger to holdout to trace data loss."""
    return feature_table.stage_row_counts(read_ledger(spark, data_dir))


STAGE_ROW_COUNTS_SQL = f"""
    WITH {FEATURE_CTES}
    SELECT stage, stage_no, n_rows, coalesce(sales, 0) AS sales FROM (
        SELECT 'loaded' AS stage, 1 AS stage_no, count(*) AS n_rows,
               sum(sales_amount) FILTER (isfinite(sales_amount)) AS sales FROM order_ledger
        UNION ALL SELECT 'measured', 2, count(*), sum(sales_amount)
                  FROM order_ledger WHERE isfinite(sales_amount)
        UNION ALL SELECT 'dated', 3, count(*), sum(sales_amount) FROM lines
        UNION ALL SELECT 'panel', 4, count(*), sum(sales) FROM category_panel
        UNION ALL SELECT 'features', 5, count(*), sum(sales) FROM category_features
        UNION ALL SELECT 'train', 6, count(*), sum(sales)
                  FROM category_features WHERE NOT is_holdout
        UNION ALL SELECT 'holdout', 7, count(*), sum(sales)
                  FROM category_features WHERE is_holdout
    )
"""


def product_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly lag features per product, keeping and flagging warm-up months."""
    return build_lag_table(load_ledger_panel(spark, data_dir, BY_PRODUCT), BY_PRODUCT)


PRODUCT_LAG_FEATURES_SQL = f"""
    WITH {LEDGER_CTES}
    SELECT product_id, period_start, sales, cal_year, cal_month,
           lag_1, lag_2, lag_3, roll_3, roll_6, month_no <= 6 AS is_warm_up
    FROM ({lag_features_sql("product_panel", "product_id")})
"""


def sparse_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export features with one-hot encoded products as sparse vectors and return the table."""
    output_path = make_run_path(spark, "sparse-features")
    return exports.export_sparse_features(
        read_ledger_lines(spark, data_dir), output_path
    )


SPARSE_FEATURE_EXPORT_SQL = f"""
    WITH {LEDGER_CTES},
    numbered AS (
        SELECT *, (dense_rank() OVER (ORDER BY product_id::VARCHAR) - 1)::INT AS category_no
        FROM ({lag_features_sql("product_panel", "product_id")}) WHERE month_no > 6
    )
    SELECT product_id, period_start, sales, category_no, max(category_no) OVER () + 7 AS n_features,
           [0, 1, 2, 3, 4, 5, 6, category_no + 6][:7 + sign(category_no)] AS positions,
           [cal_year, cal_month, lag_1, lag_2, lag_3, roll_3, roll_6, 1][:7 + sign(category_no)]
               AS feature_values
    FROM numbered
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure product sales and feature drift (PSI) per holdout month against the training set."""
    features_df = build_feature_rows(
        load_ledger_panel(spark, data_dir, BY_PRODUCT), BY_PRODUCT
    )
    return drift.feature_drift(features_df, ["sales", *FeatureSpec().history_names])


FEATURE_DRIFT_SQL = f"""
    WITH {LEDGER_CTES},
    warm AS (SELECT * FROM ({lag_features_sql("product_panel", "product_id")}) WHERE month_no > 6),
    cells AS (
        SELECT CASE WHEN is_holdout THEN period_start END AS held, feature_name,
               round(exact, 6) AS cell
        FROM ({holdout_sql("warm")})
        UNPIVOT (exact FOR feature_name IN (sales, lag_1, lag_2, lag_3, roll_3, roll_6))
    ),
    trained AS (
        SELECT feature_name, sorted[1] AS low, sorted[-1] AS high,
               list_select(sorted, [(k * len(sorted) + 9) // 10 FOR k IN range(1, 10)]) AS edges
        FROM (
            SELECT feature_name, list(cell ORDER BY cell) AS sorted
            FROM cells WHERE held IS NULL GROUP BY 1
        )
    ),
    shares AS (
        SELECT held, feature_name, bin, count(*) AS n_rows,
               (count(*) FILTER (own_bin = bin) + 1) / (count(*) + 10) AS share,
               count(*) FILTER (cell < low OR cell > high) AS n_out_of_range
        FROM (
            SELECT *, len([edge FOR edge IN edges IF edge < cell]) AS own_bin,
                   unnest(range(10)) AS bin
            FROM cells JOIN trained USING (feature_name)
        ) GROUP BY 1, 2, 3
    )
    SELECT p.held AS period_start, feature_name, q.n_rows AS n_train, p.n_rows,
           sum((p.share - q.share) * ln(p.share / q.share)) AS psi, p.n_out_of_range
    FROM shares p JOIN shares q USING (feature_name, bin)
    WHERE p.held IS NOT NULL AND q.held IS NULL GROUP BY ALL
"""


def next_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each product's scoring features for next month to CSV and return them."""
    return exports.export_next_month(
        read_ledger_lines(spark, data_dir), make_run_path(spark, "next-month")
    )


NEXT_MONTH_FEATURES_SQL = f"""
    WITH {LEDGER_CTES}
    SELECT product_id, (max(last_period) OVER () + INTERVAL 1 MONTH)::DATE AS period_start,
           year(period_start)::INT AS cal_year, month(period_start)::INT AS cal_month,
           last_period, lag_1, lag_2, lag_3, roll_3, roll_6
    FROM ({latest_sales_sql("product_panel", "product_id")}) QUALIFY n_months >= 6
"""


def store_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features with per-store windows and splits, exporting train and holdout separately."""
    output_path = make_run_path(spark, "store-features")
    return exports.export_store_tables(read_ledger_lines(spark, data_dir), output_path)


STORE_FEATURE_TABLES_SQL = f"""
    WITH {FEATURE_CTES}
    SELECT store_id, {_FEATURE_COLUMNS},
           CASE WHEN is_holdout THEN 'holdout' ELSE 'train' END AS side
    FROM store_features
"""


def store_split_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's rolling windows, split and whether it has enough history for training."""
    return store_features.store_split_plan(
        load_ledger_panel(spark, data_dir, BY_STORE_CATEGORY)
    )


STORE_SPLIT_PLAN_SQL = f"""
    WITH {FEATURE_CTES},
    stores AS (
        SELECT store_id, min(n) AS shortest_series
        FROM (SELECT store_id, count(*) AS n FROM store_panel GROUP BY store_id, category)
        GROUP BY 1
    )
    SELECT store_id, shortest_series,
           CASE WHEN shortest_series > 6 THEN '3,6' WHEN shortest_series > 3 THEN '3' ELSE '2' END
               AS roll_windows,
           count(DISTINCT period_start) AS n_months,
           count(DISTINCT period_start) FILTER (is_holdout) AS n_holdout_months,
           min(period_start) FILTER (is_holdout) AS holdout_start,
           max(period_start) FILTER (is_holdout) AS holdout_end,
           count(*) FILTER (NOT is_holdout) AS n_train, count(*) FILTER (is_holdout) AS n_holdout,
           CASE count(DISTINCT period_start) WHEN 0 THEN 'no_months' WHEN 1 THEN 'empty_train'
                ELSE 'ok' END AS status
    FROM stores LEFT JOIN store_features USING (store_id) GROUP BY 1, 2
"""


def one_hot_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the scoring rows' categories using a vocabulary built from the ledger."""
    panel_df = load_ledger_panel(spark, data_dir, BY_CATEGORY)
    # Rolling windows shrink to fit the shortest series, so only lags can exclude a category.
    vocabulary = encoding.build_category_vocabulary(
        panel_df, warm_up=max(FeatureSpec().lags)
    )
    scoring_df = read_table(spark, data_dir, "scoring_rows").select(
        "request_id", "category"
    )
    return encoding.one_hot_encode(scoring_df, vocabulary)


ONE_HOT_CATEGORY_SQL = f"""
    WITH {LEDGER_CTES},
    vocabulary AS (
        SELECT coalesce(list(category ORDER BY category), []) AS names
        FROM (SELECT category FROM category_panel GROUP BY 1 HAVING count(*) >= 4)
    ),
    requests AS (
        SELECT request_id, coalesce(category, 'nan') AS category, (FROM vocabulary) AS names
        FROM scoring_rows
    )
    SELECT request_id, category, list_contains(names, category) AS is_known,
           CASE WHEN list_contains(names[2:], category) THEN 'Category_' || category END
               AS indicator_name,
           [name = category FOR name IN names[2:]] AS indicators
    FROM requests
"""


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build complete feature vectors from the planners' labelled rows, with a time-based split."""
    scoring_df = read_table(spark, data_dir, "scoring_rows")
    return design.build_design_matrix(
        scoring_df, ["request_id"], "sales_amount", ignore=["category"]
    )


DESIGN_MATRIX_SQL = f"""
    WITH taken AS (
        SELECT request_id, sales_amount AS label, date_trunc('month', period_start) AS period_start,
               [cal_year, cal_month, roll_6, roll_3, lag_1, lag_2, lag_3, lag_12,
                category_cookware::DOUBLE, category_lighting::DOUBLE,
                {parse_number_sql("footfall")}, {parse_number_sql("planner_note")}] AS numbers
        FROM scoring_rows WHERE period_start IS NOT NULL AND isfinite(sales_amount)
    ),
    cells AS (
        SELECT request_id, label, is_holdout, unnest(numbers) AS number, unnest(range(12)) AS slot,
               unnest(['cal_year', 'cal_month', 'roll_6', 'roll_3', 'lag_1', 'lag_2', 'lag_3',
                       'lag_12', 'category_cookware', 'category_lighting',
                       'footfall', 'planner_note']) AS name
        FROM ({holdout_sql("taken")})
    )
    SELECT request_id, CASE WHEN is_holdout THEN 'holdout' ELSE 'train' END AS side, label,
           list(name ORDER BY slot) AS feature_names, list(number ORDER BY slot) AS features
    FROM cells WHERE slot IN (SELECT slot FROM cells WHERE NOT is_holdout AND isfinite(number))
    GROUP BY 1, 2, 3 HAVING bool_and(coalesce(isfinite(number), false))
"""
