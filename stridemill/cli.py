"""Command-line interface for running a single stage, the full workflow or a named query."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from stridemill.errors import (
    ConvergenceError,
    InvalidInputError,
    MissingInputError,
    NoModelError,
    StageError,
)
from stridemill.models.folder import ModelFolder
from stridemill.plans import evaluation, preprocessing, restoration, training
from stridemill.plans.layout import OutputLayout
from stridemill.plans.probabilities import feed_probabilities
from stridemill.plans.workflow import STAGES, Workflow
from stridemill.queries import all_queries
from stridemill.session import build_session
from stridemill.settings import Settings
from stridemill.sources.run_log import RunLog
from stridemill.sources.tables import read_table, write_table

logger = logging.getLogger(__name__)

_HANDLED_ERRORS = (
    ConvergenceError,
    InvalidInputError,
    MissingInputError,
    NoModelError,
    StageError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 0 on success, 1 on failure."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        settings = Settings.from_file(args.params) if args.params else Settings()
        settings = settings.updated(dict(args.set))
    except (OSError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stridemill").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args, settings)
    except _HANDLED_ERRORS as error:
        logger.error("%s", error)
        return 1
    return 0


def _preprocess(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Preprocess subject files into balanced windows."""
    preprocessing.preprocess(
        spark, _resolve_source(args), args.out, settings, usable_only=False
    )


def _train(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Fit, score and save the three classifiers."""
    training.train(spark, _resolve_processed_path(args), args.out, settings)


def _evaluate(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Evaluate the saved classifiers on their held-out rows."""
    evaluation.evaluate(spark, _resolve_processed_path(args), args.out, settings)


def _run(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Run the stages whose output is missing or stale."""
    for outcome in Workflow(spark, _resolve_source(args), args.out, settings).refresh(
        args.stop_after
    ):
        print(f"{outcome.stage}: {outcome.action}")


def _status(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Show which stages would run, and why."""
    for stage, reason in (
        Workflow(spark, _resolve_source(args), args.out, settings).status().items()
    ):
        print(f"{stage}: {reason or 'up to date'}")


def _publish(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Add the trained classifiers to a data folder's saved models."""
    for name, model_id in training.publish(spark, args.out, args.data_dir).items():
        print(f"{name}: published as model {model_id}")


def _restore(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Restore a logged evaluation's models from its run artifacts and re-score them."""
    run_log = RunLog(spark, args.out, settings.tracking)
    run_ids = args.run_id or restoration.get_latest_evaluation_ids(run_log, 1)
    if not run_ids:
        raise MissingInputError(f"there is no finished evaluation in {run_log.path}")
    for run_id in run_ids:
        for model in restoration.restore(spark, run_log, run_id):
            print(
                f"{run_id} {model.model_name}: accuracy {model.restored_accuracy:.4f},"
                f" reported {model.reported_accuracy:.4f}, at {model.model_path}"
            )


def _probabilities(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Write a saved SVM's class probabilities for the feed to <out>/probabilities.parquet."""
    model_path = args.model or ModelFolder(spark, OutputLayout(args.out).models).file(
        "svm"
    )
    readings = read_table(spark, args.data_dir, "sensor_readings")
    windows = feed_probabilities(readings, model_path, settings.data)
    write_table(windows, f"{args.out}/probabilities.parquet")


def _query(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Run a query, write its result to <out>/<name>.parquet and show the first rows."""
    query = all_queries()[args.name]
    optional_kwargs = {"out_dir": args.out, "settings": settings}
    supported_params = (
        optional_kwargs.keys() & inspect.signature(query).parameters.keys()
    )
    result = query(
        spark,
        args.data_dir,
        **{name: optional_kwargs[name] for name in supported_params},
    )
    write_table(result, f"{args.out}/{args.name}.parquet").show(truncate=False)


def _resolve_source(args: argparse.Namespace) -> str | list[str]:
    is_file_list = len(args.source) > 1 or args.source[0].endswith(".csv")
    return args.source if is_file_list else args.source[0]


def _resolve_processed_path(args: argparse.Namespace) -> str:
    return args.data or OutputLayout(args.out).processed_data


def _parse_setting(text: str) -> tuple[str, object]:
    key, _, value = text.partition("=")
    try:
        return key, json.loads(value)
    except ValueError:
        return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stridemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name the queries and say what each does.")

    def add_command(name: str, handler: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--out", required=True, help="the output folder")
        subparser.add_argument("--params", help="a YAML or JSON file of settings")
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            type=_parse_setting,
            metavar="KEY=VALUE",
            help="one setting, such as data.window_size=40",
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit doesn't set it"
        )
        return subparser

    run = add_command("run", _run)
    run.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    for subparser in (
        run,
        add_command("status", _status),
        add_command("preprocess", _preprocess),
    ):
        subparser.add_argument(
            "source",
            nargs="+",
            help="a folder of CSV files, CSV files, or a .parquet of uploads",
        )
    for subparser in (add_command("train", _train), add_command("evaluate", _evaluate)):
        subparser.add_argument(
            "--data", help="processed CSV or .parquet data, if not that in --out"
        )
    query = add_command("query", _query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    restore = add_command("restore", _restore)
    restore.add_argument(
        "run_id", nargs="*", type=int, help="evaluation runs, if not the latest"
    )
    probabilities = add_command("probabilities", _probabilities)
    probabilities.add_argument("--model", help="an SVM's file, if not that in --out")
    for subparser in (query, probabilities, add_command("publish", _publish)):
        subparser.add_argument("data_dir", help="the folder that holds the tables")
    return parser
