"""The model-ready feature table for category series, and row counts for each pipeline stage."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from ledgertide.functions.dates import parse_year_month
from ledgertide.functions.numbers import finite_or_null, sum_or_zero
from ledgertide.functions.text import category_label
from ledgertide.operators.encoding import build_category_vocabulary, indicator_names
from ledgertide.operators.features import FeatureSpec, is_warm_up, with_features
from ledgertide.operators.holdout import HoldoutRule
from ledgertide.operators.panel import BY_CATEGORY
from ledgertide.runtime import materialize


class _Vocabulary:
    """The category vocabulary of a set of feature rows, indexed and collected lazily."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows

    @cached_property
    def numbers(self) -> DataFrame:
        return build_category_vocabulary(self._rows, warm_up=0)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return tuple(
            sorted(
                name for (name,) in self._rows.select("category").distinct().collect()
            )
        )


@dataclass(frozen=True)
class FeatureTable:
    """Monthly category features after warm-up, with windows and vocabulary derived from the data.

    ``rows`` holds keys, sales and features. Indicators are not stored as columns, so the column
    count does not depend on the number of categories.
    """

    rows: DataFrame
    spec: FeatureSpec
    _vocabulary: _Vocabulary

    @property
    def categories(self) -> tuple[str, ...]:
        """All categories in code point order, for file headers and model metadata."""
        return self._vocabulary.names

    @property
    def feature_names(self) -> list[str]:
        """Model input names in order: the features, then the non-baseline category indicators."""
        return [*self.spec.names, *indicator_names(self.categories).values()]

    def where(self, condition: Column) -> "FeatureTable":
        """Filter the rows, keeping the same spec and vocabulary."""
        return replace(self, rows=self.rows.where(condition))

    def numbered(
        self, output_spec: FeatureSpec = FeatureSpec().with_fallback()
    ) -> DataFrame:
        """Return the rows with a fixed schema that does not depend on the data.

        Features in ``output_spec`` that were not selected are null, and ``category_no`` replaces
        the indicator columns.
        """
        missing_cols = [
            name for name in output_spec.names if name not in self.spec.names
        ]
        # Each category has at most one row per month, so this join has no hot keys.
        df = self.rows.join(self._vocabulary.numbers, "category")
        return df.withColumns(
            dict.fromkeys(missing_cols, lit(None).cast("double"))
        ).select(
            "category",
            "period_start",
            "sales",
            *output_spec.names,
            col("category_no").cast("int")
        )


def build_feature_table(
    panel: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> FeatureTable:
    """Build features for a category panel, using the windows its shortest series supports."""
    candidates = materialize(with_features(panel, BY_CATEGORY, spec.with_fallback()))
    (min_length,) = candidates.groupBy("category").count().agg(F.min("count")).first()
    trimmed_spec = spec.trimmed(min_length or 0)
    rows = candidates.where(~is_warm_up(trimmed_spec)).select(
        "category", "period_start", "sales", *trimmed_spec.names
    )
    return FeatureTable(rows, trimmed_spec, _Vocabulary(rows))


def stage_row_counts(
    ledger: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    rule: HoldoutRule = HoldoutRule(),
) -> DataFrame:
    """Compute row counts and sales per stage, from raw ledger to holdout, in a single scan."""
    amount = finite_or_null(col("sales_amount"))
    month = when(amount.isNotNull(), parse_year_month(col("year_month")))
    counts = ledger.groupBy(
        category_label(col("category")).alias("category"), month.alias("period_start")
    ).agg(
        count("*").alias("n_loaded"),
        count(amount).alias("n_measured"),
        F.sum(amount).alias("sales"),
    )
    # Rows excluded from the panel are counted under a null month, in a separate window partition.
    counts = counts.withColumn("in_panel", col("period_start").isNotNull())
    counts = materialize(
        with_features(counts, ["category", "in_panel"], spec.with_fallback())
    )

    in_panel = col("in_panel")
    min_length = (
        counts.where(in_panel)
        .groupBy("category")
        .count()
        .agg(F.min("count"))
        .first()[0]
    )
    is_feature_row = ~is_warm_up(spec.trimmed(min_length or 0))
    is_holdout = rule.split(counts.where(is_feature_row)).is_holdout

    one = lit(1)
    stages = [
        ("loaded", lit(True), col("n_loaded")),
        ("measured", lit(True), col("n_measured")),
        ("dated", in_panel, col("n_measured")),
        ("panel", in_panel, one),
        ("features", is_feature_row, one),
        ("train", is_feature_row & ~is_holdout, one),
        ("holdout", is_feature_row & is_holdout, one),
    ]
    totals = [
        struct(
            lit(stage).alias("stage"),
            lit(stage_no).alias("stage_no"),
            sum_or_zero(when(in_stage, n_rows)).alias("n_rows"),
            sum_or_zero(when(in_stage, col("sales"))).alias("sales"),
        )
        for stage_no, (stage, in_stage, n_rows) in enumerate(stages, start=1)
    ]
    return counts.agg(array(*totals).alias("stages")).select(inline("stages"))
