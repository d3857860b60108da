"""The command line: `python -m holdfast <command>`, or `holdfast/__main__.py` in `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from holdfast.operators.scores import get_valid_scores
from holdfast.plans.analysis import MODEL_COMPARISON, analyse_files, analyse_tables
from holdfast.plans.call_queue import extend_call_queue
from holdfast.plans.features import FEATURES, build_features, build_features_from_files
from holdfast.plans.ingest import ingest, rejection_summary
from holdfast.plans.modelling import export_call_list, score_members
from holdfast.plans.nightly import score_new_files
from holdfast.plans.refresh import FeatureRefresh
from holdfast.plans.reporting import SUMMARY
from holdfast.queries import activity, evaluation, features, members, outreach, training
from holdfast.session import get_session
from holdfast.settings import Settings
from holdfast.sources.store import Store
from holdfast.sources.tables import read_members_and_logs, read_table
from holdfast.streaming.landing import start_ingest_stream

QUERIES = {
    name: function
    for module in (members, activity, features, training, evaluation, outreach)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    settings = Settings.from_file(options.settings) if options.settings else Settings()
    options.run(get_session(), options, settings)


def _analyse(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> None:
    """Run or resume the whole analysis, up to the model, the call list and the report."""
    analyse = analyse_files if options.files else analyse_tables
    results = analyse(spark, options.files or options.tables, options.output, settings)
    for name in (SUMMARY, MODEL_COMPARISON):
        results.read(name).show(truncate=False, vertical=True)
    for name in ("threshold_comparison", "class_reports"):
        results.read(name).show(truncate=False)
    _list_tables(results)


def _ingest(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> None:
    """Land new CSV and ZIP files as typed tables, once or continuously."""
    if options.every:
        stream = start_ingest_stream(
            spark, options.files, options.output, settings.files, options.every
        )
        stream.awaitTermination()
        return
    store = ingest(spark, options.files, options.output, settings.files)
    rejection_summary(store).show(truncate=False)
    _list_tables(store)


def _features(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> None:
    """Build the feature table."""
    if options.files:
        store = build_features_from_files(
            spark, options.files, options.output, settings
        )
    else:
        inputs = read_members_and_logs(spark, options.tables, settings.files.id_type)
        store = build_features(*inputs, options.output, settings.features)
    _list_tables(store)


def _refresh(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> None:
    """Merge the log rows loaded since the last refresh into the stored feature table."""
    refresh = FeatureRefresh(spark, options.output, settings.features)
    inputs = read_members_and_logs(spark, options.tables, settings.files.id_type)
    print(
        "merged" if refresh.catch_up(options.through, *inputs) else "already up to date"
    )


def _score(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> None:
    """Score a stored feature table with a published model."""
    table = Store(spark, options.features).read(FEATURES)
    _list_tables(score_members(table, options.model, options.output))


def _rank(spark: SparkSession, options: argparse.Namespace, settings: Settings) -> None:
    """Rank a stored feature table with a published model, and export the call list."""
    table = Store(spark, options.features).read(FEATURES)
    per_file = settings.outreach.members_per_file
    _list_tables(
        export_call_list(table, options.model, options.size, options.output, per_file)
    )


def _nightly(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> None:
    """Take in new files, update the features, and rank everyone with a published model."""
    given = options.files, options.model, options.size, options.output
    _list_tables(score_new_files(spark, *given, settings))


def _queue(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> None:
    """Add daily call lists to a contact history, going by one delivered model's scores."""
    delivered, *tables = (
        read_table(spark, options.tables, name, settings.files.id_type)
        for name in ("model_scores", "members", "member_updates")
    )
    scores = get_valid_scores(
        delivered.filter(delivered.model_name == options.model_name)
    )
    days = options.since or options.through, options.through
    _list_tables(
        extend_call_queue(scores, *tables, *days, options.size, options.output)
    )


def _query(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> None:
    """Answer one of the ready-made questions."""
    result = QUERIES[options.name](spark, options.tables, settings)
    if options.output:
        with Store(spark, options.output).commit() as change:
            result = change.replace(options.name, result)
    result.show(truncate=False)


def _show(spark: SparkSession, options: argparse.Namespace, settings: Settings) -> None:
    """List the current tables of an output folder, or print the first rows of one."""
    store = Store(spark, options.folder)
    if options.table:
        store.read(options.table).show(truncate=False)
    elif options.superseded:
        print(*store.superseded(), sep="\n")
    else:
        _list_tables(store)


def _list_tables(store: Store) -> None:
    for name in sorted(store.tables):
        print(f"{name}: {' '.join(store.paths(name))}")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "holdfast", description="Member retention analytics on Spark."
    )
    parser.add_argument("--settings", type=Path, help="JSON file of settings to change")
    commands = parser.add_subparsers(required=True)
    folders = {
        "files": "folder of delivered CSV and ZIP files",
        "tables": "folder of Parquet tables",
        "features": "output folder of a features or refresh run",
        "model": "folder with a published model, such as <analysis>/results",
        "output": "folder for the results",
    }

    def command(run: Callable, *needs: str) -> argparse.ArgumentParser:
        """Each need names a folder, or alternatives such as `files|tables`."""
        purpose = run.__doc__
        sub = commands.add_parser(
            run.__name__.strip("_"), help=purpose, description=purpose
        )
        sub.set_defaults(run=run)
        for need in needs:
            alternatives = sub.add_mutually_exclusive_group(required=True)
            for name in need.split("|"):
                alternatives.add_argument(f"--{name}", help=folders[name])
        return sub

    command(_analyse, "files|tables", "output")
    landing = command(_ingest, "files", "output")
    landing.add_argument(
        "--every", help='keep running, with a batch every e.g. "5 minutes"'
    )
    command(_features, "files|tables", "output")
    refresh = command(_refresh, "tables", "output")
    refresh.add_argument(
        "--through", type=date.fromisoformat, required=True, help="last load_date"
    )
    command(_score, "features", "model", "output")
    rank = command(_rank, "features", "model", "output")
    nightly = command(_nightly, "files", "model", "output")
    queue = command(_queue, "tables", "output")
    queue.add_argument(
        "--model-name", required=True, help="the model in model_scores to go by"
    )
    queue.add_argument(
        "--since", type=date.fromisoformat, help="first day of a new history"
    )
    queue.add_argument(
        "--through", type=date.fromisoformat, required=True, help="last day to list"
    )
    for listing in (rank, nightly, queue):
        listing.add_argument(
            "--size", type=int, required=True, help="members on a call list"
        )
    query = command(_query, "tables")
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    query.add_argument("--output", help=folders["output"])
    show = command(_show)
    show.add_argument("folder")
    show.add_argument("table", nargs="?")
    show.add_argument(
        "--superseded", action="store_true", help="list the folders no table uses"
    )
    return parser
