"""One-hot encoding of categories. The first in code point order is dropped as the baseline."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    repeat,
    sign,
    when,
)

from ledgertide.functions.text import category_label
from ledgertide.operators.joins import lookup_join
from ledgertide.operators.ordering import with_row_index

INDICATOR_PREFIX = "Category_"


def indicator_names(categories: Sequence[str]) -> dict[str, str]:
    """Map each category except the baseline to its indicator column name.

    Spark cannot write or read column names that differ only in case, so a name that collides with
    an earlier one is suffixed with its category index.
    """
    column_names: dict[str, str] = {}
    used_names: set[str] = set()
    for index, category in enumerate(categories[1:], start=1):
        name = INDICATOR_PREFIX + category
        while name.upper().casefold() in used_names:
            name += f"_{index}"
        used_names.add(name.upper().casefold())
        column_names[category] = name
    return column_names


def with_indicators(
    df: DataFrame, categories: Sequence[str], only: Collection[str] | None = None
) -> DataFrame:
    """Add a boolean column per non-baseline category, or just the columns named in ``only``.

    All indicators are false for unseen categories.
    """
    label = category_label(col("category"))
    names = indicator_names(categories)
    selected = set(names.values() if only is None else only)
    return df.withColumns(
        {name: label == key for key, name in names.items() if name in selected}
    )


def indicator_fields(category_no: Column, n_categories: int) -> Column:
    """Format the indicators as trailing CSV fields, each preceded by a comma."""
    active = when(category_no > 0, ",true").otherwise("")
    n_before = category_no - 1
    n_after = n_categories - category_no - 1
    return concat(
        repeat(lit(",false"), n_before), active, repeat(lit(",false"), n_after)
    )


def with_sparse_vectors(
    df: DataFrame, names: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Add ``category_no`` and a sparse vector (``n_features``, ``positions``, ``feature_values``).

    The features in ``names`` come first and are always stored. The indicators follow, and only the
    active one is stored, so row size does not depend on the vocabulary size.
    """
    index = col("category_no")
    n_stored = len(names) + sign("category_no").cast("int")
    vector = {
        "category_no": index.cast("int"),
        "n_features": lit(len(names) + vocabulary.count() - 1),
        "positions": array(
            *map(lit, range(len(names))), (len(names) + index - 1).cast("int")
        ),
        "feature_values": array(
            *[col(name).cast("double") for name in names], lit(1.0)
        ),
    }
    vector |= {
        name: F.slice(vector[name], 1, n_stored)
        for name in ("positions", "feature_values")
    }
    return df.join(vocabulary, "category").withColumns(vector)


def sparse_feature_names(names: Sequence[str], vocabulary: DataFrame) -> DataFrame:
    """Return the ``feature_name`` for each ``position`` in the ``with_sparse_vectors`` output."""
    base_features = posexplode(lit(list(names))).alias("position", "feature_name")
    indicators = vocabulary.where("category_no > 0").select(
        (len(names) + col("category_no") - 1).cast("int"),
        concat(lit(INDICATOR_PREFIX), "category"),
    )
    return vocabulary.sparkSession.range(1).select(base_features).union(indicators)


def indicator_array(category_no: Column, n_categories: Column) -> Column:
    """Return the indicators as a boolean array, which also supports per-group vocabularies."""
    index = coalesce(category_no, lit(0)).cast("int")
    prefix = array_repeat(lit(False), index)
    suffix = array_repeat(lit(False), n_categories.cast("int") - index - 1)
    return F.slice(concat(prefix, lit([True]), suffix), 2, n_categories.cast("int"))


def build_category_vocabulary(panel: DataFrame, warm_up: int) -> DataFrame:
    """Return the categories with more than ``warm_up`` months, with a 0-based ``category_no``."""
    eligible = panel.groupBy("category").count().where(col("count") > warm_up)
    return with_row_index(eligible.select("category"), ["category"], "category_no")


def one_hot_encode(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``is_known``, ``indicator_name`` and ``indicators`` using a fixed vocabulary."""
    labelled = df.withColumn("category", category_label(col("category")))
    index = col("category_no")
    encoding = {
        "is_known": index.isNotNull(),
        "indicator_name": when(index > 0, concat(lit(INDICATOR_PREFIX), "category")),
        "indicators": indicator_array(index, lit(vocabulary.count())),
    }
    indexed = lookup_join(labelled, vocabulary, ["category"], "left")
    return indexed.withColumns(encoding).select(*df.columns, *encoding)
