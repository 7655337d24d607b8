"""Export model training and evaluation datasets from raw sales."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ledgertide.operators.cleaning import (
    SalesLayout,
    log_cleaning_summary,
    parse_sales_lines,
)
from ledgertide.operators.demand import demand_plan
from ledgertide.operators.design import keep_numeric_columns
from ledgertide.operators.encoding import (
    build_category_vocabulary,
    indicator_fields,
    indicator_names,
    sparse_feature_names,
    with_sparse_vectors,
)
from ledgertide.operators.feature_table import FeatureTable, build_feature_table
from ledgertide.operators.features import (
    FeatureSpec,
    build_feature_rows,
    next_month_features,
)
from ledgertide.operators.holdout import HoldoutRule
from ledgertide.operators.ordering import with_row_index
from ledgertide.operators.panel import (
    BY_PRODUCT,
    BY_STORE_CATEGORY,
    build_monthly_panel,
)
from ledgertide.operators.store_features import store_feature_tables
from ledgertide.runtime import materialize, store
from ledgertide.sources.csv import resolve_source, write_csv, write_wide_csv
from ledgertide.sources.tables import write_table

log = logging.getLogger(__name__)

ROW_KEYS = ("category", "period_start")
PANEL_PREVIEW_ROWS = 5


def category_panel(
    spark: SparkSession, sales: DataFrame | str, layout: SalesLayout = SalesLayout()
) -> DataFrame:
    """Sum a sales table or CSV by category and month, counting dropped rows in the same scan."""
    sales_lines = parse_sales_lines(resolve_source(spark, sales), layout)
    monthly_totals = materialize(
        build_monthly_panel(
            sales_lines, also=[count("sales_amount").alias("n_measured")]
        )
    )
    log_cleaning_summary(monthly_totals)
    return monthly_totals.where(col("period_start").isNotNull()).drop("n_measured")


def describe_panel(panel: DataFrame) -> DataFrame:
    """Add a ``position`` row index to a category panel, and log its size and first rows."""
    indexed_df = with_row_index(panel, ROW_KEYS, "position", start=1)
    preview_rows = sorted(
        indexed_df.where(col("position") <= PANEL_PREVIEW_ROWS).collect()
    )
    log.info(
        "The panel has %d rows and %d columns, starting with:\n%s",
        indexed_df.count(),
        len(panel.columns),
        "\n".join(map(str, preview_rows)),
    )
    return indexed_df.select(*panel.columns, "position")


def write_feature_csv(table: FeatureTable, path: str) -> None:
    """Write keys, sales, features and indicators as CSV, sorted by category and month."""
    features_df = keep_numeric_columns(
        table.numbered(table.spec), keep=ROW_KEYS
    ).orderBy(*ROW_KEYS)
    indicators = indicator_fields(col("category_no"), len(table.categories))
    indicator_cols = list(indicator_names(table.categories).values())
    write_wide_csv(
        features_df.withColumn("category_no", indicators), indicator_cols, path
    )


def export_feature_table(
    spark: SparkSession,
    sales: DataFrame | str,
    output: str,
    layout: SalesLayout = SalesLayout(),
    spec: FeatureSpec = FeatureSpec(),
) -> FeatureTable:
    """Build the feature table from a sales table or CSV, and write it to ``<output>/features``."""
    table = build_feature_table(category_panel(spark, sales, layout), spec)
    write_feature_csv(table, f"{output}/features")
    return table


def export_holdout_set(
    spark: SparkSession,
    sales: DataFrame | str,
    output: str,
    layout: SalesLayout = SalesLayout(),
    spec: FeatureSpec = FeatureSpec(),
    rule: HoldoutRule = HoldoutRule(),
) -> FeatureTable:
    """Write the latest months of the feature table to ``<output>/holdout``, ready for scoring."""
    table = build_feature_table(category_panel(spark, sales, layout), spec)
    split = rule.split(table.rows).require_holdout()
    log.info("Split: %s.", split)
    holdout = table.where(split.is_holdout)
    write_feature_csv(holdout, f"{output}/holdout")
    return holdout


def export_store_tables(sales_lines: DataFrame, output: str) -> DataFrame:
    """Write every store's feature rows to ``<output>/side=train`` and ``<output>/side=holdout``."""
    features_df = store_feature_tables(
        build_monthly_panel(sales_lines, BY_STORE_CATEGORY)
    )
    features_df.write.partitionBy("side").parquet(output)
    return features_df.sparkSession.read.schema(features_df.schema).parquet(output)


def export_next_month(sales_lines: DataFrame, output: str) -> DataFrame:
    """Write each product's scoring features for the next month as CSV to ``output``."""
    features_df = next_month_features(
        build_monthly_panel(sales_lines, BY_PRODUCT), BY_PRODUCT
    )
    write_csv(features_df, output)
    return features_df


def export_sparse_features(
    sales_lines: DataFrame, output: str, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Write the feature table as sparse vectors, treating each product as a separate category.

    Writes rows to ``<output>/features`` and the index-to-name map to ``<output>/feature_names``.
    """
    features_df = store(
        build_feature_rows(
            build_monthly_panel(sales_lines, BY_PRODUCT), BY_PRODUCT, spec
        )
    )
    categorized_df = features_df.withColumn(
        "category", col("product_id").cast("string")
    )
    vocabulary = build_category_vocabulary(categorized_df, warm_up=0)
    write_table(sparse_feature_names(spec.names, vocabulary), f"{output}/feature_names")
    vectors_df = with_sparse_vectors(categorized_df, spec.names, vocabulary)
    return write_table(vectors_df.drop("category", *spec.names), f"{output}/features")


def export_demand_plan(
    forecast_log: DataFrame, sales_lines: DataFrame, output: str
) -> DataFrame:
    """Allocate the current forecasts to products and write the result to ``<output>/plan``.

    Forecasts with no recent sales for their store and category go to ``<output>/unplaced``.
    """
    plan = demand_plan(forecast_log, sales_lines)
    if n_unallocated := write_table(plan.unplaced, f"{output}/unplaced").count():
        log.warning(
            "%d forecasts have no product to go to; see %s/unplaced.",
            n_unallocated,
            output,
        )
    return write_table(plan.rows, f"{output}/plan")
