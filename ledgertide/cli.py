"""Run the everyday jobs on CSV input: train, forecast, score, seasonality, uploads and report."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgertide import errors
from ledgertide.jobs.category_model import forecast_categories, train_and_evaluate
from ledgertide.jobs.ingest import report_training_runs_at, upload_folder_to_panel
from ledgertide.jobs.scoring import (
    PREVIEW_ROWS,
    MissingValuePolicy,
    ScoringRules,
    batch_score,
)
from ledgertide.jobs.seasonality import seasonality_report
from ledgertide.models.settings import BoostingSettings
from ledgertide.operators.cleaning import SalesLayout
from ledgertide.operators.features import FeatureSpec
from ledgertide.operators.holdout import HoldoutRule
from ledgertide.session import build_session
from ledgertide.sources.files import exists

log = logging.getLogger("ledgertide")

# Distinct exit codes let a scheduler identify these failures; other LedgertideErrors exit with 1.
EXIT_CODES = {
    errors.MissingInputError: 2,
    errors.ModelLoadError: 3,
    errors.EmptyInputError: 4,
    errors.PredictionError: 5,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.WARNING if options.quiet else logging.INFO)
    # CSV headers that differ only in case are distinct columns.
    spark_conf = {"spark.sql.caseSensitive": "true"}
    spark = SparkSession.getActiveSession() or build_session(options.cores, spark_conf)
    try:
        if options.output and exists(spark, options.output):
            raise errors.WorkspaceError(
                f"{options.output} exists already; name a new folder."
            )
        options.run(spark, options)
    except errors.LedgertideError as error:
        log.error("%s", error)
        return EXIT_CODES.get(type(error), 1)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgertide", description=__doc__)
    parser.add_argument(
        "--cores",
        type=_parse_positive_int,
        help="run on this machine with so many cores",
    )
    parser.add_argument(
        "--quiet", action="store_true", help="report only warnings and errors"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    train = subparsers.add_parser(
        "train", help="train a model on category series and evaluate it"
    )
    _add_sales_arguments(train)
    _add_training_arguments(train)
    train.set_defaults(run=_run_train)

    forecast = subparsers.add_parser(
        "forecast", help="forecast the coming months with a trained model"
    )
    forecast.add_argument("model", help="the model folder that train wrote")
    _add_sales_arguments(forecast)
    forecast.add_argument(
        "--months", type=_parse_positive_int, default=6, help="how far to look ahead"
    )
    forecast.set_defaults(run=_run_forecast)

    score = subparsers.add_parser("score", help="apply a saved model to feature rows")
    score.add_argument("model", help="the folder or file of a saved model")
    score.add_argument("input", help="a CSV file or a folder of them")
    score.add_argument(
        "output", nargs="?", help="a new folder; without it, show the first rows"
    )
    score.add_argument(
        "--order", nargs="+", default=(), help="the columns that the index follows"
    )
    score.add_argument(
        "--no-index", action="store_true", help="do not write the row index"
    )
    score.add_argument(
        "--trust-pickle", action="store_true", help="allow a pickled model"
    )
    score.add_argument(
        "--map",
        type=_parse_column_mapping,
        nargs="+",
        default=(),
        help="FEATURE=COLUMN, where names differ",
    )
    score.add_argument(
        "--missing",
        choices=[policy.value for policy in MissingValuePolicy],
        help="pass missing cells to the model, fill them with medians, or skip their rows",
    )
    score.set_defaults(run=_run_score)

    seasonality = subparsers.add_parser(
        "seasonality", help="profile sales by calendar month"
    )
    _add_sales_arguments(seasonality)
    seasonality.add_argument(
        "--strict", action="store_true", help="stop at a malformed month"
    )
    seasonality.set_defaults(run=_run_seasonality)

    uploads = subparsers.add_parser(
        "uploads", help="sum files with differing headers by month"
    )
    _add_file_arguments(uploads)
    uploads.set_defaults(run=_run_uploads)

    report = subparsers.add_parser(
        "report", help="tell what training would make of each file"
    )
    _add_file_arguments(report)
    report.set_defaults(run=_run_report)
    return parser


def _add_file_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input", help="a CSV file or a folder of them")
    parser.add_argument("output", help="a new folder for the results")
    parser.add_argument(
        "--day-first", action="store_true", help="read 3/4/2021 as 3 April"
    )


def _add_sales_arguments(parser: argparse.ArgumentParser) -> None:
    _add_file_arguments(parser)
    parser.add_argument(
        "--date-format", help="the only form of date to accept, such as dd.MM.yyyy"
    )
    for role in ("category", "measure", "date"):
        parser.add_argument(
            f"--{role}", help=f"the {role} column, if it is not to be detected"
        )


def _add_training_arguments(parser: argparse.ArgumentParser) -> None:
    int_kwargs = {"type": _parse_positive_int}
    int_list_kwargs = {"type": _parse_positive_int, "nargs": "+"}
    parser.add_argument(
        "--lags",
        **int_list_kwargs,
        default=FeatureSpec.lags,
        help="months to look back",
    )
    parser.add_argument(
        "--windows",
        **int_list_kwargs,
        default=FeatureSpec.windows,
        help="months to average",
    )
    parser.add_argument(
        "--holdout", **int_kwargs, default=HoldoutRule.max_months, help="months at most"
    )
    parser.add_argument(
        "--trees", **int_kwargs, default=BoostingSettings.trees, help="how many to grow"
    )
    parser.add_argument(
        "--depth", **int_kwargs, default=BoostingSettings.depth, help="levels per tree"
    )
    parser.add_argument(
        "--rate",
        type=_parse_fraction,
        default=BoostingSettings.rate,
        help="learning rate",
    )
    parser.add_argument(
        "--seed", type=int, default=BoostingSettings.seed, help="for the sampling"
    )
    parser.add_argument(
        "--holdout-share",
        type=_parse_fraction,
        default=HoldoutRule.share,
        help="of months",
    )


def _parse_fraction(text: str) -> float:
    if not 0 < float(text) <= 1:
        raise argparse.ArgumentTypeError(f"{text} is not above zero and at most one")
    return float(text)


def _parse_column_mapping(text: str) -> tuple[str, str]:
    feature, _, column = text.partition("=")
    if not (feature and column):
        raise argparse.ArgumentTypeError(
            f"{text} does not have the form FEATURE=COLUMN"
        )
    return feature, column


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is not a whole number above zero")
    return int(text)


def _build_sales_layout(options: argparse.Namespace) -> SalesLayout:
    return SalesLayout(
        options.category,
        options.measure,
        options.date,
        options.day_first,
        options.date_format,
    )


def _run_train(spark: SparkSession, options: argparse.Namespace) -> None:
    train_and_evaluate(
        spark,
        options.input,
        options.output,
        _build_sales_layout(options),
        FeatureSpec(tuple(options.lags), tuple(options.windows)),
        HoldoutRule(options.holdout_share, options.holdout),
        BoostingSettings(options.trees, options.rate, options.depth, seed=options.seed),
    )


def _run_forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    forecast_categories(
        spark,
        options.model,
        options.input,
        options.output,
        options.months,
        _build_sales_layout(options),
    )


def _run_seasonality(spark: SparkSession, options: argparse.Namespace) -> None:
    seasonality_report(
        spark,
        options.input,
        options.output,
        options.strict,
        _build_sales_layout(options),
    )


def _run_uploads(spark: SparkSession, options: argparse.Namespace) -> None:
    upload_folder_to_panel(spark, options.input, options.output, options.day_first)


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    report_training_runs_at(spark, options.input, options.output, options.day_first)


def _run_score(spark: SparkSession, options: argparse.Namespace) -> None:
    scored_df = batch_score(
        spark,
        options.model,
        options.input,
        options.output,
        options.order,
        write_index=not options.no_index,
        rules=ScoringRules(
            dict(options.map), options.missing and MissingValuePolicy(options.missing)
        ),
        trust_pickle=options.trust_pickle,
    )
    if options.output is None:
        scored_df.show(PREVIEW_ROWS, truncate=False)
