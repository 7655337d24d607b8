"""Stateless streaming jobs that process each row independently and append the result."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, year

from ledgertide.functions.boxplot import FENCES, is_outlier
from ledgertide.functions.dates import calendar_features
from ledgertide.models.catalog import ModelCatalog
from ledgertide.operators.joins import lookup_join
from ledgertide.operators.panel import get_latest_month
from ledgertide.operators.quantiles import box_fences
from ledgertide.operators.uploads import detect_layouts_by_name, parse_upload_sales
from ledgertide.sources.loaded_table import IncrementalTable
from ledgertide.streaming.runner import (
    RunningStream,
    append_to_table,
    start_foreach_batch,
    open_incremental_table,
)

_FENCES_SCHEMA = (
    "category string, cal_year int, cal_month int, low_fence double, high_fence double"
)


def ingest_uploads(
    lines_stream: DataFrame, files: DataFrame, folder: str, every: str | None = None
) -> RunningStream:
    """Parse uploaded records and append them to a single sales table.

    The date column cannot be inferred from values until a file is complete, so only files that
    name their category, measure and date columns produce rows. ``files`` is read at stream start.
    """
    sales = parse_upload_sales(lines_stream, detect_layouts_by_name(files)).select(
        "file_id",
        "line_no",
        "category",
        "sale_date",
        col("sales_amount").alias("sales"),
    )
    return append_to_table(sales, folder, every)


def score_stream(
    features_stream: DataFrame,
    catalog: ModelCatalog,
    folder: str,
    every: str | None = None,
) -> RunningStream:
    """Score feature rows with the latest regressor as of stream start."""
    model_id, model = catalog.newest_regressor()
    model_id_col = lit(model_id).cast("bigint").alias("model_id")
    columns = ("request_id", model_id_col, "category", "period_start", "prediction")
    if model.is_broadcast:
        return append_to_table(
            model.score(features_stream).select(*columns), folder, every
        )

    # Join-based scoring needs batch operators, so each micro-batch is scored separately.
    schema = features_stream.withColumn("prediction", lit(0.0)).select(*columns).schema
    table = open_incremental_table(
        features_stream.sparkSession, f"{folder}/table", schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_id, model.score(batch_df).select(*columns))

    return RunningStream(
        start_foreach_batch(features_stream, folder, every, process_batch), table.read
    )


def alert_on_outliers(
    lines_stream: DataFrame,
    historical_lines: DataFrame,
    folder: str,
    every: str | None = None,
) -> RunningStream:
    """Flag current-year lines that fall outside the box plot fences of prior years.

    The current year is the latest in ``historical_lines``. Fences are computed per category and
    calendar month and persisted on the first run, so a restarted stream reuses them. Groups with
    no history raise no alerts.
    """
    fences = IncrementalTable(
        historical_lines.sparkSession, f"{folder}/fences", _FENCES_SCHEMA
    )
    if not fences.has_load("start"):
        fences.replace("start", _compute_current_year_fences(historical_lines))

    with_calendar = lines_stream.withColumns(calendar_features(col("period_start")))
    alerts = (
        lookup_join(with_calendar, fences.read(), ["category", "cal_year", "cal_month"])
        .where(is_outlier(col("sales_amount")))
        .select("line_id", "category", "period_start", "sales_amount", *FENCES)
    )
    return append_to_table(alerts, folder, every)


def _compute_current_year_fences(lines: DataFrame) -> DataFrame:
    categorized = lines.where(col("category").isNotNull())
    current_year = year(lit(get_latest_month(categorized)))
    with_calendar = categorized.withColumns(calendar_features(col("period_start")))
    prior_years = with_calendar.where(col("cal_year") < current_year)
    fences = box_fences(prior_years, ["category", "cal_month"], "sales_amount")
    return fences.withColumn("cal_year", current_year)
