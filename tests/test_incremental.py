"""Tests for incremental tables under repeated, failed, concurrent and out-of-order loads."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when, year

from ledgertide.errors import SPARK_ERRORS, WorkspaceError
from ledgertide.jobs import incremental
from ledgertide.operators.features import build_lag_table
from ledgertide.operators.panel import BY_PRODUCT, build_monthly_panel
from ledgertide.plans.features import PRODUCT_LAG_FEATURES_SQL
from ledgertide.plans.incremental import FORECAST_UPSERT_SQL, PANEL_UPSERT_SQL
from ledgertide.plans.inputs import read_ledger_lines
from ledgertide.sources.keyed_table import KeyedTable
from ledgertide.sources.loaded_table import IncrementalTable
from ledgertide.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import month

SCHEMA = "key int, value string"


@pytest.fixture
def reopen(spark, output):
    return lambda: IncrementalTable(spark, output, SCHEMA, col("key") % 2)


@pytest.fixture
def table(spark, reopen):
    table = reopen()
    assert table.read().collect() == []
    table.upsert(
        "first", spark.createDataFrame([(1, "old"), (2, "old")], SCHEMA), ["key"]
    )
    return table


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, table, reopen
):
    even_key_files = table.read([0]).inputFiles()
    changes = spark.createDataFrame([(1, "new"), (3, "new")], SCHEMA)
    assert table.upsert("second", changes, ["key"])
    assert not reopen().upsert(
        "first", changes.withColumn("value", lit("again")), ["key"]
    )
    assert_same_rows(reopen().read(), [(1, "new"), (2, "old"), (3, "new")])
    assert table.read([0]).inputFiles() == even_key_files


def test_failed_load_leaves_table_unchanged_and_can_be_retried(spark, table, reopen):
    changes = spark.createDataFrame([(1, "new"), (2, "new")], SCHEMA)
    error_col = when(col("key") == 2, raise_error(lit("made-up failure"))).otherwise(
        "new"
    )
    with pytest.raises(SPARK_ERRORS):
        table.upsert("second", changes.withColumn("value", error_col), ["key"])
    assert_same_rows(reopen().read(), [(1, "old"), (2, "old")])

    snapshot_df = table.read()
    assert table.upsert("second", changes, ["key"])
    assert_same_rows(table.read(), changes)
    assert_same_rows(snapshot_df, [(1, "old"), (2, "old")])
    superseded = table.superseded_folders()
    assert any(folder in snapshot_df.inputFiles()[0] for folder in superseded)
    assert not any(folder in table.read().inputFiles()[0] for folder in superseded)


def test_concurrent_write_conflict_fails_later_commit(spark, table, reopen):
    def merge_with_conflict(existing, changes):
        reopen().upsert("rival", spark.createDataFrame([(3, "rival")], SCHEMA), ["key"])
        return existing.unionByName(changes)

    with pytest.raises(WorkspaceError):
        table.merge(
            "slow", spark.createDataFrame([(5, "slow")], SCHEMA), merge_with_conflict
        )
    assert_same_rows(table.read(), [(1, "old"), (2, "old"), (3, "rival")])


def test_merge_can_delete_all_rows_in_partition(spark, table):
    deletes = spark.createDataFrame([(1, "old")], SCHEMA)
    table.merge(
        "second", deletes, lambda existing, changes: existing.exceptAll(changes)
    )
    assert_same_rows(table.read(), [(2, "old")])


def test_panel_merge_resumes_from_first_unapplied_load(spark, awkward_dir, output):
    lines = read_ledger_lines(spark, awkward_dir)
    initial_lines = lines.where(year("received_at") < 2022)
    incremental.merge_yearly_loads(
        incremental.product_panel_table(spark, output), initial_lines
    )
    panel = incremental.merge_yearly_loads(
        incremental.product_panel_table(spark, output), lines
    )
    assert_matches_sql(panel, PANEL_UPSERT_SQL, awkward_dir)


def test_feature_refresh_is_idempotent_and_matches_full_rebuild(
    spark, awkward_dir, output
):
    lines = read_ledger_lines(spark, awkward_dir)
    table = incremental.product_feature_table(spark, output)
    assert not incremental.refresh_with_latest_month(table, lines).isEmpty()
    assert incremental.refresh_with_latest_month(table, lines).isEmpty()
    assert_matches_sql(table.read(), PRODUCT_LAG_FEATURES_SQL, awkward_dir)


def test_latest_month_ignores_null_product_ids(spark, output):
    rows = [(1, 0), (1, 1), (None, 2)]
    lines = spark.createDataFrame(
        [(product, month(offset), 1.0, month(offset)) for product, offset in rows],
        "product_id bigint, period_start date, sales_amount double, received_at date",
    )
    table = incremental.product_feature_table(spark, output)
    upserted = incremental.refresh_with_latest_month(table, lines)
    assert_same_rows(upserted.select("period_start", "change"), [(month(1), "insert")])


def test_backfilled_months_update_later_lags(spark, awkward_dir, output):
    panel = build_monthly_panel(read_ledger_lines(spark, awkward_dir), BY_PRODUCT)
    table = incremental.product_feature_table(spark, output)
    is_march = F.month("period_start") == 3
    incremental.refresh_features(table, "all but March", panel.where(~is_march))
    incremental.refresh_features(table, "March", panel.where(is_march))
    assert_matches_sql(table.read(), PRODUCT_LAG_FEATURES_SQL, awkward_dir)


def test_late_arriving_month_reads_and_writes_one_file(spark, output, files_read):
    def to_df(rows):
        return spark.createDataFrame(
            rows, "product_id bigint, period_start date, sales double"
        )

    history = [
        (product, month(n), 1.0 * n) for product in range(32) for n in range(1, 24)
    ]
    table = incremental.product_feature_table(spark, output)
    incremental.refresh_features(table, "history", to_df(history))
    initial_files = set(table.read().inputFiles())
    assert (
        incremental.refresh_features(table, "late", to_df([(5, month(0), 9.0)])).count()
        == 7
    )
    assert (len(initial_files), len(files_read), len(table.read().inputFiles())) == (
        16,
        1,
        17,
    )
    assert_same_rows(
        table.read(), build_lag_table(to_df([*history, (5, month(0), 9.0)]), BY_PRODUCT)
    )


def test_layer_compaction_preserves_table_contents(spark, output, monkeypatch):
    monkeypatch.setattr("ledgertide.sources.loaded_table.MAX_LAYERS", 2)
    table = KeyedTable(spark, output, SCHEMA, ["key"], n_partitions=2)
    for load_id, keys in enumerate([(1, 2, 3), (1,), (-1, 3, 4)]):
        table.upsert(
            load_id,
            spark.createDataFrame([(key, str(load_id)) for key in keys], SCHEMA),
        )
    assert_same_rows(table.read(), [(-1, "2"), (1, "1"), (2, "0"), (3, "2"), (4, "2")])
    assert sum("_part=1" in path for path in table.read().inputFiles()) == 1


def test_forecast_merge_handles_overlapping_and_out_of_order_loads(
    spark, awkward_dir, output
):
    forecast_log = read_table(spark, awkward_dir, "forecast_log")
    table = incremental.current_forecast_table(spark, output)
    for predicate in (
        "year(issued_at) >= 2023",
        "forecast_id % 2 = 0",
        "year(issued_at) < 2023",
    ):
        assert incremental.merge_forecast_load(
            table, predicate, forecast_log.where(predicate)
        )
    assert not incremental.merge_forecast_load(table, predicate, forecast_log)
    assert_matches_sql(table.read(), FORECAST_UPSERT_SQL, awkward_dir)
