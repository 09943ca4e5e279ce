"""Run the library's jobs from the command line.

An input can be Parquet, a table written by another job, or CSV with a header row if its path ends in .csv.
"""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime, time
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from marquee.models.bundle import Bundle
from marquee.models.importance import permutation_importance
from marquee.models.search import SearchPlan
from marquee.plans import releases, scoring, settings, stores
from marquee.plans.backtest import accuracy_by_year, run_backtest
from marquee.plans.deliveries import ingest_deliveries, load_sheet_files
from marquee.plans.evaluation import evaluate_model
from marquee.plans.features import FeatureSpace, export_training_matrix
from marquee.plans.forecast import FORECAST_DAYS, run_forecast
from marquee.plans.incremental import FilmCatalog, ProfileStore, advance_profiles
from marquee.plans.registry import Registry
from marquee.plans.requests import score_requests
from marquee.plans.training import TrainingPlan, train_band_model
from marquee.plans.workflow import WorkflowSettings, run_workflow, started_as_of
from marquee.queries.catalog import QUERIES
from marquee.queries.common import OUTPUT_SETTING
from marquee.session import build_session
from marquee.sources.csv_files import is_csv, write_csv
from marquee.sources.folders import stage
from marquee.sources.inputs import read_path, read_stream
from marquee.sources.stored import Load, StoredTable
from marquee.streaming import schemas
from marquee.streaming.monitor import start_accuracy_monitor
from marquee.streaming.releases import start_release_ingest, start_role_profiles
from marquee.streaming.scoring import start_band_scoring, start_request_scoring
from marquee.streaming.stores import start_store_features

EXIT_GATE_FAILED = 3

Command = Callable[[SparkSession, Namespace], int | None]

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}
_OPTIONS: dict[str, dict[str, Any]] = {
    "--input": {"required": True, "help": "the table to read"},
    "--output": {"required": True, "help": "where to write"},
    "--model": {"required": True, "help": "the model folder"},
    "--price-index": {
        "help": "table of index_year and multiplier (default: the built-in index)"
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "ages count from then (default: as stored, or noon today)",
    },
    "--to": {
        "type": datetime.fromisoformat,
        "help": "the later as-of time (default: noon today)",
    },
    "--drop": {
        "nargs": "*",
        "default": settings.UNUSED_SHEET_COLUMNS,
        "help": "the sheet's unused columns",
    },
    "--quarantine": {
        "help": "where the unreadable records of a CSV sheet go (default: OUTPUT.quarantine)"
    },
    "--strict-dates": {
        "action": "store_true",
        "help": "stop at a malformed date instead of leaving its film out",
    },
    "--keep-codirected": {
        "action": "store_true",
        "help": "keep co-directed films, under their first director",
    },
    "--id-column": {
        "default": "row_id",
        "help": "the unique id of a row (default: %(default)s)",
    },
    "--candidates": {
        "type": int,
        "default": SearchPlan.candidates,
        "help": "settings to try (default: %(default)s)",
    },
    "--tree-budget": {
        "type": float,
        "default": SearchPlan.tree_budget,
        "help": "factor on the searched tree counts",
    },
    "--max-fitted-rows": {
        "type": int,
        "help": "most train rows to fit on; all of them unless given",
    },
    "--threshold": {
        "type": float,
        "default": settings.ACCURACY_THRESHOLD,
        "help": "the accuracy to reach",
    },
    "--approval-status": {
        "default": settings.APPROVAL_STATUS,
        "help": "status of a registered model",
    },
    "--model-group": {
        "default": WorkflowSettings.model_group,
        "help": "the model family to register in",
    },
    "--registry": {"help": "the registry folder (default: inside the output)"},
    "--years": {
        "type": int,
        "nargs": "+",
        "required": True,
        "help": "the release years to predict",
    },
    "--before": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "train only on earlier days",
    },
    "--days": {
        "type": int,
        "default": FORECAST_DAYS,
        "help": "how many days to forecast (default: %(default)s)",
    },
    "--approximate": {
        "action": "store_true",
        "help": "fill gaps with medians estimated in a single scan",
    },
    "--load": {
        "required": True,
        "help": "a name for this load; a name is taken only once",
    },
    "--every": {
        "help": "trigger interval such as '1 minute' (default: take what has arrived, then stop)"
    },
    "--data": {"required": True, "help": "folder with one NAME.parquet per table"},
    "--keep": {
        "help": "folder in which to keep the tables and models written on the way"
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
}
_RELEASE_INPUT_OPTIONS = (
    "--input",
    "--quarantine",
    "--strict-dates",
    "--drop",
    "--price-index",
)
_SEARCH_OPTIONS = ("--candidates", "--tree-budget", "--max-fitted-rows")
_PUBLISH_OPTIONS = ("--threshold", "--approval-status", "--model-group", "--registry")


def _register_command(*options: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand with the given options. Its docstring is the help text."""

    def register(func: Command) -> Command:
        _COMMANDS[func.__name__.replace("_", "-")] = func, options
        return func

    return register


def _load_releases(spark: SparkSession, args: Namespace) -> DataFrame:
    quarantine = args.quarantine or f"{args.output.rstrip('/')}.quarantine"
    sheet = (
        releases.read_sheet(spark, args.input, quarantine)
        if is_csv(args.input)
        else read_path(spark, args.input)
    )
    return releases.require_valid_dates(sheet) if args.strict_dates else sheet


def _load_price_index(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_path(spark, args.price_index)
        if args.price_index
        else releases.built_in_price_index(spark)
    )


def _load_adjusted_films(spark: SparkSession, args: Namespace) -> DataFrame:
    cleaned_df = releases.clean_releases(_load_releases(spark, args), args.drop)
    return releases.adjust_for_inflation(cleaned_df, _load_price_index(spark, args))


def _noon_today() -> datetime:
    return datetime.combine(datetime.now(UTC).date(), time(12))


def _resolve_as_of(args: Namespace, stored_as_of: datetime | None = None) -> datetime:
    """Return `--as-of`, else the output's stored as-of time (so a job can resume after midnight), else noon today."""
    return args.as_of or stored_as_of or _noon_today()


def _build_training_plan(args: Namespace) -> TrainingPlan:
    return TrainingPlan(
        SearchPlan(args.candidates, args.tree_budget),
        max_fitted_rows=args.max_fitted_rows,
    )


def _write_output(df: DataFrame, path: str) -> None:
    """Write new CSV files if the path ends in .csv; otherwise overwrite the stored table."""
    if is_csv(path):
        write_csv(df, path)
    else:
        StoredTable(df.sparkSession, path).replace(df)


@_register_command(
    *_RELEASE_INPUT_OPTIONS,
    "--output",
    "--as-of",
    "--keep-codirected",
    *_SEARCH_OPTIONS,
    *_PUBLISH_OPTIONS,
)
def workflow(spark: SparkSession, args: Namespace) -> int:
    """Build features, train, evaluate and register the model. Exits with 3 if it fails the accuracy gate."""
    config = WorkflowSettings(
        as_of=_resolve_as_of(args, started_as_of(spark, args.output)),
        threshold=args.threshold,
        approval_status=args.approval_status,
        model_group=args.model_group,
        keep_codirected=args.keep_codirected,
        unused_columns=args.drop,
        training=_build_training_plan(args),
    )
    result = run_workflow(
        _load_releases(spark, args),
        _load_price_index(spark, args),
        args.output,
        config,
        args.registry,
    )
    print(json.dumps(asdict(result)))
    return 0 if result.passed else EXIT_GATE_FAILED


@_register_command("--input", "--output")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load raw CSV records into a typed table, quarantining bad records. An invalid header fails the job."""
    ingest_deliveries(read_path(spark, args.input), args.output, strict_headers=True)


@_register_command("--input", "--output", "--strict-dates")
def load_sheet(spark: SparkSession, args: Namespace) -> None:
    """Load a CSV file or directory into a typed table, quarantining bad records. An invalid header fails the job."""
    load_sheet_files(
        spark,
        args.input,
        args.output,
        strict_headers=True,
        strict_dates=args.strict_dates,
    )


@_register_command(*_RELEASE_INPUT_OPTIONS, "--output", "--as-of", "--keep-codirected")
def features(spark: SparkSession, args: Namespace) -> None:
    """Build the feature table from the film sheet."""
    films = stage(_load_adjusted_films(spark, args), "films")
    _write_output(
        FeatureSpace.fit(
            films, _resolve_as_of(args), args.keep_codirected
        ).feature_table(films),
        args.output,
    )


@_register_command("--input", "--output", "--id-column")
def export_matrix(spark: SparkSession, args: Namespace) -> None:
    """Export the features and label of a feature table's labelled rows as CSV."""
    export_training_matrix(read_path(spark, args.input), args.output, args.id_column)


@_register_command("--input", "--model", "--id-column", *_SEARCH_OPTIONS)
def train(spark: SparkSession, args: Namespace) -> None:
    """Fit a baseline, tune the forest's hyperparameters, and save the best model with its holdout set."""
    train_band_model(
        read_path(spark, args.input),
        args.model,
        args.id_column,
        _build_training_plan(args),
    )


@_register_command("--model", "--output")
def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a saved model on its holdout set, and write the per-band scores and the metrics report."""
    evaluate_model(spark, args.model, args.output).orderBy("band").show(truncate=False)


@_register_command("--model", "--output")
def importance(spark: SparkSession, args: Namespace) -> None:
    """Rank a saved model's features by permutation importance, measured as the drop in holdout accuracy."""
    bundle = Bundle.load(spark, args.model)
    if bundle.holdout is None:
        raise ValueError(f"The model at {args.model} was saved without a holdout")
    ranking = permutation_importance(
        bundle.forest, bundle.holdout, settings.LABEL, bundle.notes["id_column"]
    )
    _write_output(ranking, args.output)


@_register_command("--input", "--output")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Apply the accuracy gate to evaluation reports and publish the results to the registry at the output path."""
    Registry(spark, args.output).publish(read_path(spark, args.input)).groupBy(
        "verdict"
    ).count().show()


@_register_command("--input", "--model", "--output", "--id-column")
def score(spark: SparkSession, args: Namespace) -> None:
    """Predict a band for every row of a feature table."""
    bundle = Bundle.load(spark, args.model)
    _write_output(
        scoring.score_examples(read_path(spark, args.input), bundle, args.id_column),
        args.output,
    )


@_register_command("--input", "--model", "--output")
def predict_plans(spark: SparkSession, args: Namespace) -> None:
    """Predict bands for unreleased films, using a model saved by the workflow."""
    scoring.predict_planned_releases(
        read_path(spark, args.input), args.model, args.output
    )


@_register_command(*_RELEASE_INPUT_OPTIONS, "--output", "--years")
def backtest(spark: SparkSession, args: Namespace) -> None:
    """Backtest each of the given release years, training only on earlier years."""
    predictions = run_backtest(_load_adjusted_films(spark, args), args.years)
    _write_output(predictions, args.output)
    accuracy_by_year(predictions).orderBy("release_year").show()


@_register_command("--input", "--output", "--load")
def merge_catalog(spark: SparkSession, args: Namespace) -> None:
    """Merge one load of sheet rows into the film catalog."""
    FilmCatalog(spark, args.output).merge(read_path(spark, args.input), Load(args.load))


@_register_command(*_RELEASE_INPUT_OPTIONS, "--output", "--as-of", "--load")
def merge_profiles(spark: SparkSession, args: Namespace) -> None:
    """Merge one load of sheet rows into the stored profiles at their current as-of time."""
    as_of = _resolve_as_of(args, ProfileStore.stored_as_of(spark, args.output))
    ProfileStore(spark, args.output, as_of).merge(
        _load_adjusted_films(spark, args), Load(args.load)
    )


@_register_command("--output", "--to")
def roll_profiles(spark: SparkSession, args: Namespace) -> None:
    """Advance the stored profiles to a later as-of time, without reading any releases."""
    advance_profiles(spark, args.output, args.to or _noon_today())


@_register_command("--input", "--output", "--approximate")
def store_features(spark: SparkSession, args: Namespace) -> None:
    """Build the nine model features for the full store-sales history."""
    _write_output(
        stores.build_store_features(read_path(spark, args.input), not args.approximate),
        args.output,
    )


@_register_command("--input", "--model", "--before")
def train_sales(spark: SparkSession, args: Namespace) -> None:
    """Fit the sales model on precomputed store features and save it."""
    stores.train_sales_model(read_path(spark, args.input), args.before, args.model)


@_register_command("--input", "--output", "--days")
def forecast_sales(spark: SparkSession, args: Namespace) -> None:
    """Fit the sales model on the full history and forecast daily sales for each store."""
    run_forecast(read_path(spark, args.input), args.output, args.days)


@_register_command("--input", "--model", "--output")
def answer(spark: SparkSession, args: Namespace) -> None:
    """Score a table of requests with the sales model."""
    _write_output(
        score_requests(
            read_path(spark, args.input), Bundle.load(spark, args.model).forest
        ),
        args.output,
    )


@_register_command("--input", "--price-index", "--output", "--every")
def stream_releases(spark: SparkSession, args: Namespace) -> None:
    """Clean, inflation-adjust and label a stream of film rows."""
    sheet = read_stream(spark, args.input, schemas.RELEASES)
    start_release_ingest(
        sheet, _load_price_index(spark, args), args.output, args.every
    ).wait()


@_register_command("--input", "--price-index", "--output", "--as-of", "--every")
def stream_profiles(spark: SparkSession, args: Namespace) -> None:
    """Update profiles and tiers from a stream of film rows."""
    sheet = read_stream(spark, args.input, schemas.RELEASES)
    as_of = _resolve_as_of(
        args, ProfileStore.stored_as_of(spark, f"{args.output}/profiles")
    )
    start_role_profiles(
        sheet, _load_price_index(spark, args), as_of, args.output, args.every
    ).wait()


@_register_command("--input", "--output", "--every")
def stream_stores(spark: SparkSession, args: Namespace) -> None:
    """Update the features for each store's next prediction from a stream of daily reports."""
    start_store_features(
        read_stream(spark, args.input, schemas.STORE_DAYS), args.output, args.every
    ).wait()


@_register_command("--input", "--model", "--output", "--every")
def stream_bands(spark: SparkSession, args: Namespace) -> None:
    """Predict bands for a stream of feature rows."""
    features_df = read_stream(spark, args.input, schemas.TRAINING_ROWS)
    start_band_scoring(features_df, args.model, args.output, args.every).wait()


@_register_command("--input", "--model", "--output", "--every")
def stream_requests(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of requests."""
    requests = read_stream(spark, args.input, schemas.SCORE_REQUESTS)
    start_request_scoring(requests, args.model, args.output, args.every).wait()


@_register_command("--input", "--output", "--threshold", "--every")
def stream_accuracy(spark: SparkSession, args: Namespace) -> None:
    """Track each run's daily and cumulative test accuracy from a stream of scored rows."""
    scored_df = read_stream(spark, args.input, schemas.SCORED_ROWS)
    start_accuracy_monitor(scored_df, args.output, args.threshold, args.every).wait()


@_register_command("name", "--data", "--output", "--keep")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query or report over a data directory."""
    if args.keep:
        spark.conf.set(OUTPUT_SETTING, args.keep)
    _write_output(QUERIES[args.name](spark, args.data), args.output)


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(prog="marquee", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="JOB")
    for name, (func, options) in _COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        subcommand.set_defaults(run=func)
        for option in options:
            subcommand.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("marquee").setLevel(logging.INFO)
    return args.run(build_session(), args) or 0
