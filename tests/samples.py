"""Test data builders and pure-Python reference implementations."""

import csv
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

LEDGER_SCHEMA = (
    "line_id bigint, year_month string, store_id bigint, product_id bigint, category string,"
    " sales_amount double, received_at timestamp_ntz"
)


def month(serial: int) -> date:
    """Return the first day of the month ``serial`` months after January 2020."""
    return date(2020 + serial // 12, serial % 12 + 1, 1)


def make_panel(
    spark: SparkSession, series: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Build a category panel of monthly sales from January 2020; None marks a missing month."""
    rows = [
        (category, month(month_offset), float(sales))
        for category, history in series.items()
        for month_offset, sales in enumerate(history)
        if sales is not None
    ]
    return spark.createDataFrame(
        rows, "category string, period_start date, sales double"
    )


def read_csv_parts(directory: str) -> list[dict]:
    """Read the records from all CSV files in a directory, in filename order."""
    rows = []
    for part in sorted(Path(directory).glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def rmse(errors: Iterable[float]) -> float:
    squared_errors = [error * error for error in errors]
    return math.sqrt(sum(squared_errors) / len(squared_errors))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


class ReferenceTreeModel:
    """Reference tree ensemble that scores one row at a time by recursive traversal."""

    def __init__(self, nodes: DataFrame, base_score: float) -> None:
        self.nodes = {
            (tree_id, node_id): rest for tree_id, node_id, *rest in nodes.collect()
        }
        self.tree_nos = sorted({tree_id for tree_id, _ in self.nodes})
        self.base_score = base_score

    def worth(self, tree_id: int, row: Mapping, node_id: int = 1) -> float:
        feature, node_value, missing_left = self.nodes.get(
            (tree_id, node_id), (None, 0.0, None)
        )
        if feature is None:
            return node_value
        value = row.get(feature, 0)
        goes_left = (
            missing_left if value is None or math.isnan(value) else value < node_value
        )
        return self.worth(tree_id, row, 2 * node_id + (not goes_left))

    def predict(self, row: Mapping) -> float:
        return self.base_score + sum(
            self.worth(tree_id, row) for tree_id in self.tree_nos
        )
