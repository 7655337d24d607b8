"""Time-based splitting of feature rows: train on earlier months and hold out the latest."""

import datetime
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    dense_rank,
    desc,
    greatest,
    least,
    lit,
    when,
)

from ledgertide.errors import EmptyInputError

TRAIN, HOLDOUT = "train", "holdout"


@dataclass(frozen=True)
class TimeSplit:
    """The train and holdout months for a single cutoff, in ascending order."""

    train_months: tuple[datetime.date, ...]
    holdout_months: tuple[datetime.date, ...]

    @property
    def is_holdout(self) -> Column:
        """Whether a row's ``period_start`` is on or after the cutoff."""
        if not self.holdout_months:
            return lit(False)
        return col("period_start") >= lit(self.holdout_months[0])

    @property
    def side(self) -> Column:
        """A row's split label: ``train`` or ``holdout``."""
        return _split_label(self.is_holdout)

    def require_holdout(self) -> "TimeSplit":
        """Return this split, or raise ``EmptyInputError`` if the holdout set is empty."""
        if not self.holdout_months:
            raise EmptyInputError(
                "No month is left after warm-up, so nothing can be held out."
            )
        return self

    def require_both_sides(self) -> "TimeSplit":
        """Return this split, or raise ``EmptyInputError`` if the train or holdout set is empty."""
        if not self.require_holdout().train_months:
            raise EmptyInputError(
                "The only month is held out, so nothing is left to train on."
            )
        return self

    def __str__(self) -> str:
        holdout = self.holdout_months
        summary = (
            f"{len(self.train_months) + len(holdout)} months, {len(holdout)} held out"
        )
        return f"{summary} ({holdout[0]} to {holdout[-1]})" if holdout else summary


@dataclass(frozen=True)
class HoldoutRule:
    """Hold out a fraction of the distinct months: at least one and at most ``max_months``."""

    share: float = 0.2
    max_months: int = 6

    def __post_init__(self) -> None:
        if self.max_months < 1 or not 0 <= self.share <= 1:
            raise ValueError(
                "The holdout needs a share from 0 to 1 and room for one month."
            )

    def split_months(self, months: Iterable[datetime.date]) -> TimeSplit:
        """Split distinct months into train and holdout sets."""
        sorted_months = tuple(sorted(months))
        n_holdout = min(self.max_months, max(1, round(self.share * len(sorted_months))))
        return TimeSplit(sorted_months[:-n_holdout], sorted_months[-n_holdout:])

    def split(self, df: DataFrame) -> TimeSplit:
        """Compute a global cutoff. Only the distinct months are collected to the driver."""
        months = df.select("period_start").distinct().collect()
        return self.split_months(row.period_start for row in months)

    def with_side(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the split label as ``side``, using a separate cutoff for each group."""
        window = Window.partitionBy(*keys)
        recency = dense_rank().over(window.orderBy(desc("period_start")))
        n_requested = bround(self.share * F.max("_recency").over(window))
        n_holdout = least(lit(self.max_months), greatest(lit(1), n_requested))
        ranked = df.withColumn("_recency", recency)
        return ranked.withColumn(
            "side", _split_label(col("_recency") <= n_holdout)
        ).drop("_recency")


def _split_label(is_holdout: Column) -> Column:
    return when(is_holdout, HOLDOUT).otherwise(TRAIN)
