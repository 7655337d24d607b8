"""Batch scoring with a saved model.

The model receives a projection of the table with its features renamed, parsed or imputed. The
original row is preserved in a struct column, so no input column is modified or dropped. A result
column whose name collides with an input column gets a numeric suffix, as in ``prediction_1``.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    col,
    explode,
    forall,
    get,
    isnull,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from ledgertide.errors import (
    SPARK_ERRORS,
    EmptyInputError,
    MissingColumnError,
    PredictionError,
)
from ledgertide.functions.text import category_label, make_unique_name
from ledgertide.models.alignment import feature_vector, get_feature_columns
from ledgertide.models.base import RESULTS, Model
from ledgertide.models.filling import with_imputed_features
from ledgertide.models.store import load_model
from ledgertide.operators.encoding import (
    INDICATOR_PREFIX,
    indicator_names,
    with_indicators,
)
from ledgertide.operators.features import build_feature_rows
from ledgertide.operators.ordering import (
    ROW_POSITION,
    positions_to_index,
    with_partition_positions,
)
from ledgertide.operators.panel import BY_STORE_CATEGORY, build_monthly_panel
from ledgertide.runtime import (
    materialize,
    make_run_path,
    run_concurrently,
    store,
    get_target_parallelism,
)
from ledgertide.sources.csv import infer_column_casts, numbered, read_csv, write_csv
from ledgertide.sources.files import require_input
from ledgertide.sources.tables import write_table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20

_INPUT = "_input"
_GROUP = "_fill_group"
_INDEX = "_index"
_CLASSIFIER_RESULTS_SCHEMA = (
    "prediction int, probabilities array<double>, model_id bigint"
)


class MissingValuePolicy(Enum):
    """How to handle rows with a null or NaN feature."""

    PASS = "pass"
    FILL = "fill"
    SKIP = "skip"


@dataclass(frozen=True)
class ScoringRules:
    """Options for converting input columns to model features.

    ``column_mapping`` maps feature names to source columns where the names differ. ``missing``
    selects whether to pass missing values to the model, impute them with the medians of each
    ``fill_by`` group, or skip the affected rows, leaving their results null. The default is to pass
    them if the model supports missing values and to skip the rows otherwise. For CSV input,
    ``text_columns`` are never parsed as numbers.
    """

    column_mapping: Mapping[str, str] = field(default_factory=dict)
    missing: MissingValuePolicy | None = None
    fill_by: str = "category"
    text_columns: Collection[str] = ("category",)


def batch_score(
    spark: SparkSession,
    model: Model | str,
    rows: DataFrame | str,
    output: str | None = None,
    order: Sequence[str] = (),
    write_index: bool = True,
    rules: ScoringRules = ScoringRules(),
    trust_pickle: bool = False,
) -> DataFrame:
    """Append a model's results to every row of a table or CSV, and write them as CSV to ``output``.

    ``model`` is a model or a path accepted by ``load_model``. The first column, ``row_index``,
    follows ``order`` if given, else input order; ``write_index=False`` omits it from the file.
    Without ``output`` nothing is written and only the first rows are scored, as a preview. CSV
    values are returned as the original strings. Imputation adds ``features`` and ``filled_features``.

    Raises ``MissingInputError``, ``ModelLoadError``, ``MalformedRecordError``, ``EmptyInputError``
    or ``PredictionError``.
    """
    is_csv = isinstance(rows, str)
    if is_csv:
        require_input(spark, rows)
    if isinstance(model, str):
        model = load_model(spark, model, trust_pickle)
    if is_csv:
        rows = read_csv(spark, rows, verbatim=True)
    if rows.isEmpty():
        raise EmptyInputError("The table to score has no rows.")

    input_df = _prepare_model_input(rows, model, rules, order, is_csv)
    sort_keys = [f"_order_{i}" for i in range(len(order))]
    if output is None:
        first_rows = (input_df.orderBy(*sort_keys) if order else input_df).limit(
            PREVIEW_ROWS
        )
        preview_df = _score_eagerly(
            model,
            first_rows.drop(*sort_keys),
            rules,
            _materialize_on_driver,
            whole=input_df,
        )
        return _select_output_columns(preview_df, rows.columns)

    positioned_df = with_partition_positions(
        input_df, sort_keys, get_target_parallelism(spark)
    ).drop(*sort_keys)
    # Unlike a table, a checkpoint preserves partition order, so no sort is needed before writing.
    scored_df = positions_to_index(
        _score_eagerly(model, positioned_df, rules, materialize, whole=input_df), _INDEX
    )
    _report_missing_values(scored_df)
    output_df = _flatten_results(scored_df if write_index else scored_df.drop(_INDEX))
    write_csv(_select_output_columns(output_df, rows.columns), output)
    return _select_output_columns(scored_df, rows.columns)


def score_with_classifiers(
    classifiers: Mapping[int, Model], rows: DataFrame, output: str
) -> DataFrame:
    """Score the rows with every classifier, writing each result as CSV to ``<output>/model_<id>``.

    Returns the rows once per classifier, with ``prediction``, ``probabilities`` and ``model_id``.
    Concurrency is bounded, so any number of classifiers is supported.
    """
    spark = rows.sparkSession
    staging_dir = make_run_path(rows.sparkSession, "class-scores")

    def score_and_write(model_id: int) -> str:
        def stage_scores(scored_df: DataFrame) -> DataFrame:
            results_with_id = col(RESULTS).withField(
                "model_id", lit(model_id).cast("bigint")
            )
            return write_table(
                scored_df.withColumn(RESULTS, results_with_id),
                f"{staging_dir}/{model_id}",
            )

        model = classifiers[model_id]
        rules = ScoringRules()
        scored_df = _score_eagerly(
            model, _prepare_model_input(rows, model, rules), rules, stage_scores
        )
        output_df = scored_df.withColumn(RESULTS, col(RESULTS).dropFields("model_id"))
        write_csv(
            _select_output_columns(_flatten_results(output_df), rows.columns),
            f"{output}/model_{model_id}",
        )
        return f"{staging_dir}/{model_id}"

    paths = run_concurrently(
        spark, [partial(score_and_write, model_id) for model_id in classifiers]
    )
    schema = StructType().add(_INPUT, numbered(rows).schema)
    schema.add(RESULTS, StructType.fromDDL(_CLASSIFIER_RESULTS_SCHEMA))
    return _select_output_columns(
        spark.read.schema(schema).parquet(*paths), rows.columns
    )


def score_store_history(
    model: Model, lines: DataFrame, output: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Score all months after warm-up for every store and category, and write them as CSV.

    The table has spreadsheet-style columns: ``Year``, ``Month``, lags, rolling means, and an
    indicator per category except the first. ``column_mapping`` maps the model's features to them.
    """
    rows = store(
        build_feature_rows(
            build_monthly_panel(lines, BY_STORE_CATEGORY), BY_STORE_CATEGORY
        )
    )
    categories = sorted(
        name for (name,) in rows.select("category").distinct().collect()
    )
    renames = {"cal_year": "Year", "cal_month": "Month"}
    features_df = with_indicators(rows, categories).withColumnsRenamed(renames)
    # Indicators that differ only in case get numeric suffixes, but mappings use unsuffixed names.
    indicator_cols = {
        INDICATOR_PREFIX + key: name
        for key, name in indicator_names(categories).items()
    }
    sources = {name: column_mapping.get(name, name) for name in model.feature_names}
    rules = ScoringRules(
        {name: indicator_cols.get(source, source) for name, source in sources.items()}
    )
    scored_df = _score_eagerly(
        model, _prepare_model_input(features_df, model, rules), rules, store
    )
    write_csv(
        _select_output_columns(_flatten_results(scored_df), features_df.columns), output
    )
    return _select_output_columns(scored_df, features_df.columns)


def _prepare_model_input(
    rows: DataFrame,
    model: Model,
    rules: ScoringRules,
    order: Sequence[str] = (),
    is_csv: bool = False,
) -> DataFrame:
    """Select the model's input columns, along with the original row and its sort keys."""
    if missing_cols := [name for name in order if name not in rows.columns]:
        raise MissingColumnError(f"The table cannot be ordered by {missing_cols}.")
    numbered_df = numbered(rows)
    col_exprs = dict(zip(rows.columns, map(col, numbered_df.columns)))
    sources = {
        name: rules.column_mapping.get(name, name) for name in model.feature_names
    }
    if is_csv:
        cols_to_infer = {*(sources.values() or rows.columns), *order}.difference(
            rules.text_columns
        )
        col_exprs |= infer_column_casts(rows, cols_to_infer)

    # A pipeline may read additional columns, but Spark resolves column names case-insensitively.
    for name, source in [
        *rules.column_mapping.items(),
        *zip(rows.columns, rows.columns),
    ]:
        is_renamed = name == source and source in rules.column_mapping.values()
        if not is_renamed and name.lower() not in map(str.lower, sources):
            sources[name] = source
    imputation_group = col_exprs.get(rules.fill_by, lit(None)).cast("string")
    return numbered_df.select(
        struct("*").alias(_INPUT),
        category_label(imputation_group).alias(_GROUP),
        *[col_exprs[name].alias(f"_order_{i}") for i, name in enumerate(order)],
        *[
            col_exprs[source].alias(name)
            for name, source in sources.items()
            if source in col_exprs
        ],
    )


def _score_eagerly(
    model: Model,
    input_df: DataFrame,
    rules: ScoringRules,
    materialize_fn: Callable[[DataFrame], DataFrame],
    whole: DataFrame | None = None,
) -> DataFrame:
    """Score eagerly so that prediction errors can be distinguished from write errors."""
    default_policy = (
        MissingValuePolicy.PASS if model.handles_missing else MissingValuePolicy.SKIP
    )
    try:
        scored_df = _add_model_results(
            model, input_df, rules.missing or default_policy, whole or input_df
        )
        return materialize_fn(
            scored_df.select(
                _INPUT, RESULTS, *{ROW_POSITION}.intersection(input_df.columns)
            )
        )
    except SPARK_ERRORS as error:
        raise PredictionError(f"The model could not be applied: {error}") from error


def _add_model_results(
    model: Model, input_df: DataFrame, policy: MissingValuePolicy, whole: DataFrame
) -> DataFrame:
    """Score ``input_df``, computing any imputation medians from the full input, ``whole``."""
    if policy is MissingValuePolicy.PASS:
        return model.with_results(input_df)
    available_cols = get_feature_columns(input_df)
    feature_names = model.feature_names or available_cols
    if policy is MissingValuePolicy.FILL:
        input_df = with_imputed_features(input_df, whole, feature_names, col(_GROUP))
        imputation_cols = [
            col("_features").alias("features"),
            col("_filled").alias("filled_features"),
        ]
        results = struct(*imputation_cols, f"{RESULTS}.*")
    else:
        # Replace missing values with zeros so that the model cannot fail on a skipped row.
        input_df = input_df.withColumn(
            "_given", feature_vector(input_df, feature_names)
        )
        input_df = input_df.withColumn(
            "_features", transform("_given", lambda value: zeroifnull(value))
        )
        results = when(forall("_given", lambda value: value.isNotNull()), col(RESULTS))
    filled_cols = {
        name: get("_features", i)
        for i, name in enumerate(feature_names)
        if name in available_cols
    }
    return model.with_results(input_df.withColumns(filled_cols)).withColumn(
        RESULTS, results
    )


def _materialize_on_driver(rows: DataFrame) -> DataFrame:
    return rows.sparkSession.createDataFrame(rows.collect(), rows.schema)


def _get_result_names(scored_df: DataFrame) -> list[str]:
    return scored_df.schema[RESULTS].dataType.names


def _report_missing_values(scored_df: DataFrame) -> None:
    if n_unscored := scored_df.where(isnull(col(RESULTS)["prediction"])).count():
        log.warning(
            "%d rows were left unscored; filling their gaps would score them.",
            n_unscored,
        )
    else:
        log.info("0 rows were left unscored.")
    if "filled_features" in _get_result_names(scored_df):
        names = explode(array_distinct(f"{RESULTS}.filled_features")).alias("name")
        counts = scored_df.select(names).groupBy("name").count().collect()
        log.info("Cells filled per feature: %s.", dict(sorted(counts)))


def _flatten_results(scored_df: DataFrame) -> DataFrame:
    """Flatten or drop array-typed results, since CSV does not support arrays.

    Probabilities become ``prob_0``, ``prob_1`` and so on, or ``prob`` if there is only one.
    """
    results: dict[str, Column] = {
        name: col(RESULTS)[name] for name in _get_result_names(scored_df)
    }
    if results.pop("features", None) is not None:
        results["filled_features"] = array_join(results["filled_features"], ";")
    if (probabilities := results.pop("probabilities", None)) is not None:
        sizes_df = scored_df.select(array_size(probabilities).alias("width"))
        (n_probabilities,) = sizes_df.dropna().first() or (0,)
        names = (
            ["prob"]
            if n_probabilities == 1
            else [f"prob_{i}" for i in range(n_probabilities)]
        )
        results |= {name: get(probabilities, i) for i, name in enumerate(names)}
    fields = [value.alias(name) for name, value in results.items()]
    return scored_df.withColumn(RESULTS, struct(*fields))


def _select_output_columns(
    scored_df: DataFrame, input_names: Sequence[str]
) -> DataFrame:
    """Select the index if present, the input columns with their original names, and the results."""
    index = (
        {_INDEX: make_unique_name("row_index", input_names)}
        if _INDEX in scored_df.columns
        else {}
    )
    result_names = [
        make_unique_name(name, input_names) for name in _get_result_names(scored_df)
    ]
    output_df = scored_df.select(*index, f"{_INPUT}.*", f"{RESULTS}.*")
    return output_df.toDF(*index.values(), *input_names, *result_names)
