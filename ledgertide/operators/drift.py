"""Measure feature drift between the training months and the holdout months."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    transform,
    when,
    zip_with,
)

from ledgertide.functions.numbers import round_for_comparison
from ledgertide.operators.holdout import HoldoutRule
from ledgertide.operators.quantiles import order_statistics
from ledgertide.runtime import store

N_BINS = 10


def _bin_edge_position(edge_no: int, n_values: Column) -> Column:
    """Return a bin edge's 0-based rank: edge 0 is the minimum, edge k is nearest-rank decile k."""
    return greatest(ceil(edge_no * n_values / N_BINS) - 1, lit(0))


def feature_drift(
    df: DataFrame, feature_names: Sequence[str], rule: HoldoutRule = HoldoutRule()
) -> DataFrame:
    """Compute the population stability index and out-of-range count per holdout month and feature.

    The bins are the exact deciles of the training months, with add-one smoothing so that no bin
    is empty. A ``psi`` above 0.25 is commonly taken as a sign to retrain.
    ``n_out_of_range`` counts the values outside the training range.
    """
    rounded_df = store(
        df.select(
            "period_start",
            *[round_for_comparison(col(x)).alias(x) for x in feature_names],
        )
    )
    is_holdout = rule.split(rounded_df).is_holdout
    unpivoted_df = rounded_df.unpivot(
        "period_start", list(feature_names), "feature_name", "cell"
    )
    edge_positions = {
        f"edge_{i}": partial(_bin_edge_position, i) for i in range(N_BINS + 1)
    }
    bin_edges_df = order_statistics(
        unpivoted_df.where(~is_holdout), ["feature_name"], "cell", edge_positions
    )

    value = col("cell")
    edges = list(map(col, edge_positions))
    bin_no = sum((edge < value).cast("int") for edge in edges[1:-1])
    histograms_df = store(
        unpivoted_df.join(broadcast(bin_edges_df), "feature_name")
        .withColumn("bin_no", bin_no)
        .groupBy(
            when(is_holdout, col("period_start")).alias("period_start"), "feature_name"
        )
        .agg(
            count("*").alias("n_rows"),
            array(*[count_if(col("bin_no") == i) for i in range(N_BINS)]).alias(
                "counts"
            ),
            count_if(~value.between(edges[0], edges[-1])).alias("n_out_of_range"),
        )
        .withColumn(
            "shares", transform("counts", lambda n: (n + 1) / (col("n_rows") + N_BINS))
        )
    )
    train_histograms_df = histograms_df.where("period_start IS NULL").select(
        "feature_name",
        col("n_rows").alias("n_train"),
        col("shares").alias("train_shares"),
    )
    psi_terms = zip_with("shares", "train_shares", lambda p, q: (p - q) * log(p / q))
    psi = aggregate(psi_terms, lit(0.0), lambda acc, x: acc + x).alias("psi")
    holdout_df = histograms_df.where("period_start IS NOT NULL").join(
        train_histograms_df, "feature_name"
    )
    return holdout_df.select(
        "period_start", "feature_name", "n_train", "n_rows", psi, "n_out_of_range"
    )
