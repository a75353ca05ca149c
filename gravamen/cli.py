"""The command line: one subcommand per job, all working on one workspace folder."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gravamen.errors import BadSettings, GateFailed, GravamenError
from gravamen.functions.dates import DATE_FORMATS
from gravamen.models.reviewed import ReviewedTopics
from gravamen.models.topics import TopicModel, TopicSettings
from gravamen.operators.sampling import DEFAULT_SEED
from gravamen.periods import CompleteMonths
from gravamen.plans import dashboard_files
from gravamen.plans.backfill import Backfill
from gravamen.plans.conform import ConformedExport
from gravamen.plans.extract import SAMPLE_SIZE, extract_snapshot
from gravamen.plans.incremental import IncrementalWarehouse
from gravamen.plans.load import LOADED, load_feature_file
from gravamen.plans.narrative_features import build_narrative_features
from gravamen.plans.refresh import Refresh, Workspace
from gravamen.plans.relational import publish_sources
from gravamen.plans.verification import verify_warehouse
from gravamen.quality.suites import SUITE_NAMES
from gravamen.queries.catalog import all_queries
from gravamen.session import build_session
from gravamen.sources.archives import BulkExport, list_archives
from gravamen.sources.relational import Database
from gravamen.sources.snapshots import list_snapshot_files
from gravamen.sources.word_lists import read_lexicon, read_stop_words

log = logging.getLogger(__name__)

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

MAX_DISPLAY_ROWS = 40


def extract(spark: SparkSession, options: Options) -> None:
    """Sample the bulk export into a new CSV snapshot."""
    report = extract_snapshot(
        _load_archive_list(spark, options.archives),
        _create_workspace(spark, options).snapshots,
        CompleteMonths(options.run_date, options.months),
        options.size,
        options.seed,
        options.strict,
        date_formats=options.date_format,
    )
    print(f"Wrote {report.gate.total_rows} complaints to {report.snapshot_name}")


def load(spark: SparkSession, options: Options) -> None:
    """Replace the raw table with the last written snapshot, if that passes its checks."""
    workspace = _create_workspace(spark, options)
    files = list_snapshot_files(spark, options.snapshots or workspace.snapshots)
    attempt = workspace.raw.load_latest(files, options.expected_rows)
    if attempt.status != LOADED:
        raise GateFailed(f"{attempt.snapshot_name} was refused: {attempt.status}")
    print(
        f"Loaded {attempt.snapshot_name}: {attempt.rows_before} rows became {attempt.rows_after}"
    )


def features(spark: SparkSession, options: Options) -> None:
    """Export the sentiment, urgency and topic of the last written snapshot's narratives."""
    workspace = _create_workspace(spark, options)
    model, names = _load_topic_model(workspace, options)
    report = build_narrative_features(
        list_snapshot_files(spark, options.snapshots or workspace.snapshots),
        read_lexicon(spark, options.lexicon),
        read_stop_words(spark, options.stop_words),
        workspace.exports,
        names,
        TopicSettings(topics=options.topics),
        model,
        options.date_format,
    )
    for topic_id, keywords in enumerate(report.model.keywords()):
        print(f"Topic {topic_id}: {keywords}")


def load_features(spark: SparkSession, options: Options) -> None:
    """Replace the feature table with the exported features, or with another feature file."""
    workspace = _create_workspace(spark, options)
    done = load_feature_file(
        options.file or workspace.feature_export.path, workspace.features
    )
    print(f"Loaded features: {done.rows_before} rows became {done.rows_loaded}")


def build(spark: SparkSession, options: Options) -> None:
    """Rebuild the warehouse, or the named relations and what they depend on."""
    warehouse = _create_workspace(spark, options).warehouse()
    given = {name: warehouse.read(name) for name in options.keep}
    warehouse.build(*options.relations, strict=options.strict, given=given)
    _show(warehouse.inventory(*options.relations).orderBy("relation_name"))


def update(spark: SparkSession, options: Options) -> None:
    """Apply a batch of raw rows to the warehouse of current complaints, without a rebuild."""
    workspace = _create_workspace(spark, options)
    folder = f"{options.workspace}/current_warehouse"
    live = IncrementalWarehouse(
        folder, workspace.features.read(), workspace.date_formats
    )
    done = live.apply(spark.read.parquet(options.rows), options.batch)
    print(
        f"{done.inserted} inserted, {done.replaced} replaced and {done.set_aside} set aside"
    )
    for check, (expected, actual) in done.discrepancies.items():
        print(f"{check} accounts for {actual} of {expected}")


def verify(spark: SparkSession, options: Options) -> None:
    """Run all assertions, or the named suites, and fail if any is violated."""
    warehouse = _create_workspace(spark, options).warehouse()
    verdict = verify_warehouse(warehouse, options.suites or SUITE_NAMES)
    _show(verdict.by_suite_and_rule().orderBy("suite", "rule_name"))
    if not verdict.passed:
        raise GateFailed(f"{verdict.failed} of {verdict.assertions} assertions failed")


def refresh(spark: SparkSession, options: Options) -> None:
    """Run every job from the export to the tested warehouse, resuming a stopped run."""
    workspace = _create_workspace(spark, options)
    Refresh(
        workspace,
        _load_archive_list(spark, options.archives),
        read_lexicon(spark, options.lexicon),
        read_stop_words(spark, options.stop_words),
        CompleteMonths(options.run_date, options.months),
        options.size,
        options.seed,
        options.strict,
        *_load_topic_model(workspace, options),
    ).run(options.until, options.start_over)
    if not options.until:
        _show(workspace.scored_companies().orderBy("risk_score", ascending=False))


def backfill(spark: SparkSession, options: Options) -> None:
    """Refresh unsampled for several run dates in turn, keeping the reviewed topics."""
    job = Backfill(
        _create_workspace(spark, options),
        _load_archive_list(spark, options.archives),
        read_lexicon(spark, options.lexicon),
        read_stop_words(spark, options.stop_words),
        ReviewedTopics.of(spark.read.parquet(options.reviewed_topics)),
        options.strict,
    )
    _show(job.run(options.run_dates).orderBy("run_date", "reviewed_topic_id"))


def export_files(spark: SparkSession, options: Options) -> None:
    """Replace the CSV files of the marts and the topic summary, for reporting tools."""
    warehouse = _create_workspace(spark, options).warehouse()
    relations = {
        name: warehouse.read(name) for name in dashboard_files.REQUIRED_RELATIONS
    }
    _show(dashboard_files.export_dashboard(relations, options.folder))


def conform_dates(spark: SparkSession, options: Options) -> None:
    """Detect how each archive writes its dates, and store its records with the dates converted."""
    conformed = ConformedExport(spark, f"{options.workspace}/conformed_export")
    names = ["iso", *(options.date_format or DATE_FORMATS)]
    forms = {name: DATE_FORMATS.get(name, name) for name in names}
    conformed.replace(
        BulkExport.of(_load_archive_list(spark, options.archives)).stored().records(),
        forms,
    )
    _show(conformed.report.read().orderBy("unreadable_dates", ascending=False))


def publish(spark: SparkSession, options: Options) -> None:
    """Copy the raw and feature tables to the database in GRAVAMEN_DB_URL, _USER and _PASSWORD."""
    names = ("url", "user", "password")
    settings = {name: os.environ.get(f"GRAVAMEN_DB_{name.upper()}") for name in names}
    database = Database.from_settings(settings)
    publish_sources(_create_workspace(spark, options).warehouse().sources, database)


def sql(spark: SparkSession, options: Options) -> None:
    """Run a Spark SQL query over the published relations."""
    _create_workspace(spark, options).warehouse().register()
    _write_or_show(spark.sql(options.statement), options)


def query(spark: SparkSession, options: Options) -> None:
    """Run one named query over a folder of landed tables."""
    run = all_queries()[options.name]
    if options.run_date:
        if "run_date" not in inspect.signature(run).parameters:
            raise BadSettings(f"{options.name} doesn't depend on a run date")
        run = partial(run, run_date=options.run_date)
    _write_or_show(run(spark, options.data), options)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if the job refused or failed a check, else 0."""
    options = _build_parser().parse_args(arguments)
    if options.command is None:
        for name, function in all_queries().items():
            print(f"{name:32}{function.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gravamen").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        options.master, dict(options.conf)
    )
    try:
        options.command(spark, options)
    except GravamenError as failure:
        log.error("%s", failure)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gravamen", description="Complaint risk analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        about = command.__doc__
        added = commands.add_parser(name, help=about, description=about, parents=shared)
        added.set_defaults(command=command)
        return added

    space, source, export, snapshots, words, model, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    space.add_argument(
        "--workspace", required=True, help="folder that holds all outputs"
    )
    space.add_argument(
        "--schema", help="also publish the tables in this schema of the catalog"
    )
    space.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="month_first, day_first or a pattern",
    )
    source.add_argument(
        "--archives", required=True, help="folder of ZIPs, or a .parquet table"
    )
    today = datetime.now(timezone.utc).date()
    export.add_argument(
        "--run-date", type=date.fromisoformat, default=today, metavar="YYYY-MM-DD"
    )
    export.add_argument(
        "--months", type=int, default=12, help="complete months to sample from"
    )
    export.add_argument(
        "--size", type=int, default=SAMPLE_SIZE, help="complaints to sample"
    )
    export.add_argument("--seed", type=int, default=DEFAULT_SEED)
    export.add_argument("--strict", action="store_true", help="stop on any bad input")
    snapshots.add_argument(
        "--snapshots", help="snapshot folder, if not the workspace's own"
    )
    words.add_argument(
        "--lexicon", required=True, help="Parquet or CSV: token, kind, weight"
    )
    words.add_argument("--stop-words", required=True, help="Parquet or CSV: word")
    output.add_argument(
        "--output", help="new folder for all rows as Parquet; else some are shown"
    )
    model.add_argument(
        "--keep-model", action="store_true", help="reuse the saved topics"
    )
    model.add_argument(
        "--reviewed-topics", help="use the named topics of this Parquet table"
    )
    model.add_argument(
        "--topic-name", type=_topic, action="append", default=[], metavar="ID=NAME"
    )

    add(extract, space, source, export)
    add(load, space, snapshots).add_argument("--expected-rows", type=int)
    topics = add(features, space, snapshots, words, model)
    topics.add_argument(
        "--topics", type=int, default=TopicSettings.topics, help="topics to learn"
    )
    add(load_features, space).add_argument("--file", help="a headed feature CSV")
    building = add(build, space)
    building.add_argument("relations", nargs="*")
    building.add_argument(
        "--strict", action="store_true", help="stop on an unreadable date"
    )
    building.add_argument(
        "--keep", action="append", default=[], help="a table to use as stored"
    )
    updating = add(update, space)
    updating.add_argument(
        "batch", help="a name for these rows; each name is applied once"
    )
    updating.add_argument("rows", help="Parquet with the columns of the raw table")
    add(verify, space).add_argument("suites", nargs="*", help=", ".join(SUITE_NAMES))
    whole = add(refresh, space, source, export, words, model)
    whole.add_argument("--until", metavar="STAGE", help="stop after this stage")
    whole.add_argument(
        "--start-over", action="store_true", help="also redo finished stages"
    )
    catching_up = add(backfill, space, source, words)
    catching_up.add_argument(
        "run_dates", nargs="+", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    catching_up.add_argument(
        "--reviewed-topics", required=True, help="Parquet table of topics"
    )
    catching_up.add_argument(
        "--strict", action="store_true", help="stop on any bad input"
    )
    add(export_files, space).add_argument(
        "folder", help="gets one subfolder per export"
    )
    add(conform_dates, space, source)
    add(publish, space)
    add(sql, space, output).add_argument("statement")
    named = add(query, output)
    named.add_argument("name", choices=all_queries(), metavar="NAME")
    named.add_argument("--data", required=True, help="folder of <table>.parquet inputs")
    named.add_argument("--run-date", type=date.fromisoformat, metavar="YYYY-MM-DD")
    commands.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _topic(text: str) -> tuple[int, str]:
    topic_id, name = _setting(text)
    return int(topic_id), name


def _create_workspace(spark: SparkSession, options: Options) -> Workspace:
    return Workspace(spark, options.workspace, options.schema, options.date_format)


def _load_topic_model(
    workspace: Workspace, options: Options
) -> tuple[TopicModel | None, dict[int, str]]:
    """The model to use, if none is to be fitted, and the names of its topics."""
    if options.reviewed_topics:
        reviewed = ReviewedTopics.of(
            workspace.spark.read.parquet(options.reviewed_topics)
        )
        return reviewed.model, {**reviewed.names, **dict(options.topic_name)}
    return workspace.saved_model() if options.keep_model else None, dict(
        options.topic_name
    )


def _load_archive_list(spark: SparkSession, path: str) -> DataFrame:
    is_table = path.rstrip("/").endswith(".parquet")
    return spark.read.parquet(path) if is_table else list_archives(spark, path)


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        _show(rows)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=48)
