"""Tests for streaming queries that receive data incrementally and restart between batches."""

import shutil
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from ledgertide.errors import ModelLoadError
from ledgertide.models.catalog import ModelCatalog
from ledgertide.plans import streams
from ledgertide.plans.inputs import (
    stream_ledger_lines,
    read_ledger_lines,
    load_model_catalog,
)
from ledgertide.sources import loaded_table
from ledgertide.sources.tables import read_table, stream_table
from ledgertide.streaming import appends, panels
from ledgertide.streaming.corrections import keep_corrected_panel
from ledgertide.streaming.forecast_error import keep_forecast_error
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import LEDGER_SCHEMA, month, get_physical_plan


class StreamReplayHarness:
    """Feeds tables to a stream in two halves, then forces a replay of the last micro-batch."""

    def __init__(self, source: str, work_dir: Path) -> None:
        self.source = source
        self.inbox = str(work_dir / "inbox")
        self.folder = work_dir

    def check(self, start_stream, tables, sql):
        """Assert that the final output of ``start_stream(stream_dir)`` matches the SQL result."""
        stream_dir = self.folder / "stream"
        self.deliver(tables, half=0)
        start_stream(str(stream_dir)).finish()
        self.deliver(tables, half=1)
        start_stream(str(stream_dir)).finish()

        # Simulate a crash by deleting the last batch's commit log entry from the checkpoint.
        for name in ("1", ".1.crc"):
            (stream_dir / "checkpoint" / "commits" / name).unlink(
                missing_ok=name != "1"
            )
        assert_matches_sql(start_stream(str(stream_dir)).finish(), sql, self.source)

    def deliver(self, tables, half):
        for name in tables:
            table = pq.read_table(f"{self.source}/{name}.parquet")
            target_dir = Path(self.inbox, f"{name}.parquet")
            target_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(table[half::2], self.folder / "draft")
            shutil.move(self.folder / "draft", target_dir / f"{half}.parquet")


@pytest.fixture
def deliveries(awkward_dir, tmp_path):
    return StreamReplayHarness(awkward_dir, tmp_path)


@pytest.mark.parametrize(
    ("keep", "sql"),
    [
        (panels.keep_monthly_sales, streams.STREAM_MONTHLY_SALES_SQL),
        (panels.keep_month_close, streams.STREAM_MONTH_CLOSE_SQL),
        (panels.keep_series_features, streams.STREAM_SERIES_FEATURES_SQL),
        (keep_corrected_panel, streams.STREAM_CORRECTED_PANEL_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_ledger_streams_resume_without_data_loss_or_duplicates(
    spark, deliveries, keep, sql
):
    def start_stream(stream_dir):
        return keep(stream_ledger_lines(spark, deliveries.inbox), stream_dir)

    deliveries.check(start_stream, ["order_ledger"], sql)


def test_journal_compaction_preserves_record_versions(spark, deliveries, monkeypatch):
    def start_stream(stream_dir):
        return keep_corrected_panel(
            stream_ledger_lines(spark, deliveries.inbox), stream_dir
        )

    monkeypatch.setattr(loaded_table, "MAX_LAYERS", 1)
    deliveries.check(start_stream, ["order_ledger"], streams.STREAM_CORRECTED_PANEL_SQL)


def test_late_arriving_sales_update_earlier_forecast_errors(spark, deliveries):
    def start_stream(stream_dir):
        forecasts_df = stream_table(spark, deliveries.inbox, "forecast_log")
        lines_df = stream_ledger_lines(spark, deliveries.inbox)
        return keep_forecast_error(forecasts_df, lines_df, stream_dir)

    deliveries.check(
        start_stream,
        ["order_ledger", "forecast_log"],
        streams.STREAM_FORECAST_ERROR_SQL,
    )


def test_outlier_alerts_reuse_initial_thresholds_after_restart(spark, deliveries):
    history_df = read_ledger_lines(spark, deliveries.source)
    histories = iter(
        [
            history_df,
            history_df.withColumn("sales_amount", lit(0.0)),
            history_df.limit(0),
        ]
    )

    def start_stream(stream_dir):
        lines_df = stream_ledger_lines(spark, deliveries.inbox)
        return appends.alert_on_outliers(lines_df, next(histories), stream_dir)

    deliveries.check(start_stream, ["order_ledger"], streams.STREAM_OUTLIER_ALERTS_SQL)


def test_stream_scores_each_row_exactly_once(spark, deliveries):
    def start_stream(stream_dir):
        df = stream_table(spark, deliveries.inbox, "scoring_rows")
        return appends.score_stream(
            df, load_model_catalog(spark, deliveries.source), stream_dir
        )

    deliveries.check(start_stream, ["scoring_rows"], streams.STREAM_SCORE_SQL)


def test_ingests_upload_split_across_batches(spark, deliveries):
    def start_stream(stream_dir):
        lines_df = stream_table(spark, deliveries.inbox, "upload_lines")
        files_df = read_table(spark, deliveries.source, "upload_files")
        return appends.ingest_uploads(lines_df, files_df, stream_dir)

    deliveries.check(start_stream, ["upload_lines"], streams.STREAM_UPLOAD_INGEST_SQL)


def test_scoring_does_not_start_without_a_regressor(spark, awkward_dir, output):
    catalog = load_model_catalog(spark, awkward_dir)
    classifier_catalog = ModelCatalog(
        catalog.models.where("n_classes > 0"), catalog.nodes
    )
    df = stream_table(spark, awkward_dir, "scoring_rows")
    with pytest.raises(ModelLoadError):
        appends.score_stream(df, classifier_catalog, output)


def test_backlog_is_processed_in_multiple_batches(
    spark, deliveries, output, monkeypatch
):
    monkeypatch.setattr("ledgertide.sources.tables.BATCH_BYTES", 1)
    for half in (0, 1):
        deliveries.deliver(["order_ledger"], half)
    stream = panels.keep_monthly_sales(
        stream_ledger_lines(spark, deliveries.inbox), output
    )
    assert_matches_sql(
        stream.finish(), streams.STREAM_MONTHLY_SALES_SQL, deliveries.source
    )
    assert stream.query.lastProgress.batchId == 1


def test_active_stream_output_is_up_to_date_after_each_batch(spark, deliveries, output):
    deliveries.deliver(["order_ledger"], half=0)
    lines_df = stream_ledger_lines(spark, deliveries.inbox)
    stream = panels.keep_monthly_sales(lines_df, output, every="100 milliseconds")
    try:
        stream.query.processAllAvailable()
        assert_matches_sql(
            stream.read(), streams.STREAM_MONTHLY_SALES_SQL, deliveries.inbox
        )
        deliveries.deliver(["order_ledger"], half=1)
        stream.query.processAllAvailable()
        assert_matches_sql(
            stream.read(), streams.STREAM_MONTHLY_SALES_SQL, deliveries.source
        )
    finally:
        stream.query.stop()


def test_correction_fully_retracts_previous_version(spark, tmp_path, output):
    def ingest_batch(*versions):
        rows = [
            (line_id, period, 1, 1, category, amount, datetime(2021, 1, day))
            for line_id, period, category, amount, day in versions
        ]
        ledger_df = spark.createDataFrame(rows, LEDGER_SCHEMA)
        ledger_df.write.mode("append").parquet(str(tmp_path / "order_ledger.parquet"))
        return keep_corrected_panel(
            stream_ledger_lines(spark, str(tmp_path)), output
        ).finish()

    wrong_amount = (1, "2020-01", "A", 4e15, 2)
    wrong_group = (2, "2020-02", "B", 7.0, 2)
    ingest_batch(wrong_amount, wrong_group, (3, "2020-01", "A", 0.01, 2))
    stale = (3, "2020-01", "A", 99.0, 1)
    panel_df = ingest_batch(
        (1, "2020-01", "A", 4.15, 3), (2, "2020-01", "A", 7.0, 3), stale
    )
    assert_same_rows(panel_df, [("A", month(0), 11.16, 3)])


@pytest.fixture
def corrected_after(spark, tmp_path, output):
    """Provide a function that ingests a batch of records and returns the corrected panel.

    Each record is a tuple of (line ID, month, category, amount, arrival day).
    """

    def ingest_batch(*versions):
        rows = [
            (line_id, period, 1, 1, category, amount, day and datetime(2021, 1, day))
            for line_id, period, category, amount, day in versions
        ]
        ledger_df = spark.createDataFrame(rows, LEDGER_SCHEMA)
        ledger_df.write.mode("append").parquet(str(tmp_path / "order_ledger.parquet"))
        return keep_corrected_panel(
            stream_ledger_lines(spark, str(tmp_path)), output
        ).finish()

    return ingest_batch


def test_latest_versions_merge_into_totals_without_extra_shuffle(
    corrected_after, monkeypatch
):
    plans = []
    original_merge = loaded_table.IncrementalTable.merge

    def merge_spy(table, load_id, changes, combine):
        plans.append(get_physical_plan(changes))
        return original_merge(table, load_id, changes, combine)

    monkeypatch.setattr(loaded_table.IncrementalTable, "merge", merge_spy)
    corrected_after((1, "2020-01", "A", 1.0, 1), (2, "2020-01", "A", 2.0, 1))
    assert_same_rows(
        corrected_after((1, "2020-01", "A", 4.0, 2)), [("A", month(0), 6.0, 2)]
    )
    assert ["Exchange" in plan for plan in plans] == [False, False]


def test_crash_between_journal_and_totals_writes_loses_no_corrections(
    corrected_after, monkeypatch
):
    def fail_merge(*_):
        raise OSError("made-up failure")

    corrected_after((1, "2020-01", "A", 1.0, 2), (2, "2020-01", "A", 2.0, 2))
    correction = (1, "2020-02", "B", 4.0, 3)
    stale = (2, "2020-01", "A", 99.0, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(loaded_table.IncrementalTable, "merge", fail_merge)
        corrected_after(correction, correction, stale, (3, "2020-01", "A", 8.0, 3))
    assert_same_rows(
        corrected_after(), [("A", month(0), 10.0, 2), ("B", month(1), 4.0, 1)]
    )


def test_keeps_one_version_per_line_with_duplicates_ties_and_nulls(corrected_after):
    assert (
        corrected_after(
            (1, "2020-13", "A", 1.0, 9), (1, "2020-01", "A", None, 9)
        ).count()
        == 0
    )
    version_pairs = [
        [(1, "2020-01", None, 1.0, 1), (1, "2020-01", None, 1.0, 1)],
        [(2, "2020-01", "A", 99.0, None), (2, "2020-01", "nan", 2.0, 1)],
        [(3, "2020-02", "B", -4.0, 1), (3, "2020-01", "", 4.0, 1)],
        [(4, "2020-01", "z", 8.0, 1), (4, "2020-2", "a", 8.0, 1)],
        [(5, "2020-02", "Z", 16.0, 1), (5, "2020-02", "a", 16.0, 1)],
    ]
    expected = [
        ("nan", month(0), 3.0, 2),
        ("", month(0), 4.0, 1),
        ("a", month(1), 24.0, 2),
    ]
    superseded, retained = zip(*version_pairs)
    assert_same_rows(corrected_after(*superseded, *retained), expected)
    assert_same_rows(corrected_after(*superseded), expected)


def test_reading_series_features_prunes_history_column(spark, tmp_path, output):
    def ingest_batch(*sales):
        rows = [
            (1, period, store_id, 1, category, amount, datetime(2021, 1, 1))
            for store_id, category, period, amount in sales
        ]
        ledger_df = spark.createDataFrame(rows, LEDGER_SCHEMA)
        ledger_df.write.mode("append").parquet(str(tmp_path / "order_ledger.parquet"))
        lines_df = stream_ledger_lines(spark, str(tmp_path))
        return panels.keep_series_features(lines_df, output).finish()

    assert (
        ingest_batch((None, "A", "2020-01", 1.0), (1, "A", "2020-01", None)).count()
        == 0
    )
    duplicate = (1, None, "2020-03", 2.0)
    ingest_batch(
        duplicate, duplicate, (1, "nan", "2020-01", 8.0), (2, "", "2020-1", 1.0)
    )
    features_df = ingest_batch((1, None, "2020-02", 3.0))
    updated_row = (1, "nan", 3, month(2), 4.0, 3.0, 8.0, 5.0, None)
    assert_same_rows(
        features_df, [updated_row, (2, "", 1, month(0), 1.0, None, None, None, None)]
    )
    assert "history" not in get_physical_plan(features_df)


SMALL_BLOCK_CORRECTED_PANEL = partial(keep_corrected_panel, ids_per_block=100)


@pytest.mark.parametrize(
    ("keep", "table", "sql"),
    [
        (panels.keep_series_features, "table", streams.STREAM_SERIES_FEATURES_SQL),
        (SMALL_BLOCK_CORRECTED_PANEL, "journal", streams.STREAM_CORRECTED_PANEL_SQL),
        (keep_forecast_error, "facts", streams.STREAM_FORECAST_ERROR_SQL),
    ],
    ids=["features", "corrections", "errors"],
)
def test_late_row_reads_and_writes_one_file(
    spark, tmp_path, output, files_read, keep, table, sql
):
    def ingest_batch(line_ids, day):
        arrival = datetime(2021, 1, day)
        rows = [
            (i, f"2020-{i % 7 + 1}", i % 32, 1, "A", 1.0 * day, arrival)
            for i in line_ids
        ]
        ledger_df = spark.createDataFrame(rows, LEDGER_SCHEMA)
        ledger_df.write.mode("append").parquet(f"{tmp_path}/order_ledger.parquet")
        sources = [stream_table(spark, str(tmp_path), "forecast_log")] * (
            table == "facts"
        )
        return keep(
            *sources, stream_ledger_lines(spark, str(tmp_path)), output
        ).finish()

    log_rows = [(i, "office", i, "A", month(i % 7), 3.0) for i in range(32)]
    columns = [
        "forecast_id",
        "forecaster",
        "store_id",
        "category",
        "period_start",
        "y_pred",
    ]
    log_df = spark.createDataFrame(log_rows, columns).withColumn(
        "issued_at", col("period_start")
    )
    log_df.write.parquet(f"{tmp_path}/forecast_log.parquet")
    ingest_batch(range(1600), day=1)
    initial_files = set(Path(output, table).rglob("*.parquet"))
    files_read.clear()

    result_df = ingest_batch([5], day=2)
    (new_file,) = set(Path(output, table).rglob("*.parquet")) - initial_files
    assert len(initial_files) >= 16 and len(files_read & initial_files) == 1
    assert pq.read_metadata(new_file).num_rows == 1
    assert_matches_sql(result_df, sql, str(tmp_path))
