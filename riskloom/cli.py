"""Run the jobs of a diabetes deployment. All jobs write their output under --root."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from riskloom import diabetes
from riskloom.functions.times import RunSchedule
from riskloom.operators.lineage import compare_runs
from riskloom.operators.requests import MAX_INSTANCES
from riskloom.plans import monitoring, serving
from riskloom.plans.content_store import read_folder_lines
from riskloom.plans.end_to_end import Deployment, bootstrap
from riskloom.plans.ingest import ingest_exports, load_by_header
from riskloom.plans.profile import profile_dataset
from riskloom.plans.retention import AUDIT_RETENTION_PERIOD, AuditStore, apply_retention
from riskloom.plans.scoring import rescore_runs, run_daily_scoring
from riskloom.plans.training import TrainingConfig, train_model
from riskloom.plans.training_set import build_training_set
from riskloom.session import get_or_create_session
from riskloom.sources.json_files import read_documents, write_json_lines
from riskloom.sources.registry import load_model
from riskloom.sources.tables import read_parquet
from riskloom.streaming.exports import load_exports, read_load_records
from riskloom.streaming.requests import score_with_model_refresh
from riskloom.streaming.runner import StreamOutput
from riskloom.streaming.sources import read_parquet_stream

_USER_ERRORS = (FileExistsError, FileNotFoundError, LookupError, ValueError)
_REQUEST_SCHEMA = diabetes.SCHEMAS["scoring_requests"]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    site = Deployment(
        get_or_create_session(args.master), args.root.rstrip("/"), args.tables
    )
    try:
        args.run(site, args)
    except _USER_ERRORS as error:
        # Subclasses such as KeyError indicate bugs, so re-raise them with their traceback.
        if type(error) not in _USER_ERRORS:
            raise
        raise SystemExit(f"riskloom: {error}") from error


def _bootstrap(site: Deployment, args: Namespace) -> None:
    """Ingest CSV exports, train and register a model, and score a first batch. Resumable."""
    bootstrap(site, args.exports, args.end or args.at, args.step, args.at).batch.show()


def _ingest(site: Deployment, args: Namespace) -> None:
    """Load CSV exports into the feature and label tables."""
    version = ingest_exports(
        site.spark, args.exports, site.ingested.root, args.at, args.step
    )
    print(version.path, version.facts["n_lines"])


def _load_by_header(site: Deployment, args: Namespace) -> None:
    """Load CSV exports with differing headers into one table, and list files missing the label."""
    version = load_by_header(
        site.spark, args.exports, f"{site.root}/loaded", args.label
    )
    version.table("unlabelled_files").show(truncate=False)
    print(version.path)


def _ingest_stream(site: Deployment, args: Namespace) -> None:
    """Incrementally ingest CSV exports from a directory, loading each file once."""
    output = StreamOutput(site.spark, f"{site.root}/export_stream", args.every)
    load_exports(args.exports, output).awaitTermination()
    read_load_records(output).show(truncate=False)


def _version_files(site: Deployment, args: Namespace) -> None:
    """Record a directory of raw files as a new version, deduplicating storage by content."""
    site.contents.add(read_folder_lines(site.spark, args.exports)).show(truncate=False)


def _file_status(site: Deployment, args: Namespace) -> None:
    """List the raw files that are new, modified or deleted since the last recorded version."""
    status_df = site.contents.status(read_folder_lines(site.spark, args.exports))
    changed_df = write_json_lines(
        status_df.filter("file_status != 'unchanged'"), site.root, "file_status"
    )
    changed_df.select("file_name", "file_status", "is_stored").show(truncate=False)


def _restore_files(site: Deployment, args: Namespace) -> None:
    """Restore a recorded version of the raw files into an empty directory, byte for byte."""
    site.contents.restore(args.version, args.folder)


def _training_set(site: Deployment, args: Namespace) -> None:
    """Join labels to their point-in-time features and save the result as a named dataset."""
    features = args.features or "model_inputs"
    build_training_set(
        site.labels(),
        site.catalog(),
        features,
        site.datasets,
        args.dataset,
        replace=args.replace,
    ).show()


def _profile(site: Deployment, args: Namespace) -> None:
    """Write all profiling reports for a saved dataset."""
    output_dir = f"{site.root}/profiles/{args.dataset}"
    reports = profile_dataset(
        site.datasets, args.dataset, output_dir, args.label, args.exclude
    )
    reports.table("columns").show(truncate=False)
    print(reports.path)


def _train(site: Deployment, args: Namespace) -> None:
    """Split a saved dataset, fit and evaluate a model, and record the run."""
    config = TrainingConfig(features=args.features)
    print(
        train_model(site.datasets, args.dataset, site.runs, args.run_id, config).metrics
    )


def _runs(site: Deployment, args: Namespace) -> None:
    """List the best recorded training runs with their tags, parameters and accuracies."""
    compare_runs(site.runs.tracked(), args.dataset).orderBy("test_rank", "run_id").show(
        args.count
    )


def _register(site: Deployment, args: Namespace) -> None:
    """Register a training run's model as a new model version."""
    run = site.runs.get(args.run_id)
    if run is None:
        raise LookupError(f"no run {args.run_id} is recorded")
    print(
        args.model, site.registry.register(args.model, run.model, run.run_id, args.at)
    )


def _score(site: Deployment, args: Namespace) -> None:
    """Refresh the feature snapshot, score patients and append to the prediction history."""
    versions = site.registry.versions()
    limit = None if args.all else args.count
    outputs = site.batch_files, site.history
    run_daily_scoring(
        site.snapshot(), versions, *outputs, args.at, args.model, limit
    ).batch.show()


def _daily(site: Deployment, args: Namespace) -> None:
    """Score all patients, append to the history, and write run statistics and a drift report."""
    inputs = (
        site.snapshot().view,
        site.registry.versions(),
        site.batch_files,
        site.history,
    )
    baseline_df = site.datasets.load(args.baseline)
    _, drift_df = monitoring.score_and_monitor(
        *inputs, baseline_df, site.monitoring_dir, args.at, args.model
    )
    drift_df.selectExpr("batch_id", "inline(features)").show()


def _materialize(site: Deployment, args: Namespace) -> None:
    """Refresh the snapshot as of the run time, and optionally backfill late-arriving readings."""
    snapshot = site.snapshot()
    snapshot.refresh(args.at)
    if args.backfill_from:
        snapshot.backfill(args.backfill_from, args.at).groupBy(
            "change_kind"
        ).count().show()


def _rescore(site: Deployment, args: Namespace) -> None:
    """Rescore the daily runs from a start time through the run time, replacing their batches."""
    model = load_model(site.registry.versions(), args.model, args.version)
    rescore_runs(
        site.snapshot().view, model, site.history, RunSchedule(args.first, args.at)
    )
    print(*site.history.withdrawn_paths(), sep="\n")


def _answer(site: Deployment, args: Namespace) -> None:
    """Write a JSON response for every request in a Parquet table."""
    requests_df = read_parquet(site.spark, args.requests, _REQUEST_SCHEMA)
    versions = site.registry.versions()
    output_dir = f"{site.root}/responses"
    serving.serve_single_requests(requests_df, versions, output_dir, args.model)
    serving.serve_batch_requests(
        requests_df, versions, output_dir, args.model, args.max_instances
    )
    print(output_dir)


def _score_files(site: Deployment, args: Namespace) -> None:
    """Score a directory of JSON files, each containing one instance or an array of instances."""
    model = load_model(site.registry.versions(), args.model, args.version)
    scored_df = serving.score_files(read_documents(site.spark, args.folder), model)
    write_json_lines(scored_df, f"{site.root}/responses", "file_scores").show(
        truncate=False
    )


def _score_stream(site: Deployment, args: Namespace) -> None:
    """Score requests as they arrive in a directory, refreshing the model from the registry."""
    requests_df = read_parquet_stream(site.spark, args.requests, _REQUEST_SCHEMA)
    output = StreamOutput(site.spark, f"{site.root}/request_stream", args.every)
    query = score_with_model_refresh(
        requests_df, site.registry.versions, output, args.model
    )
    query.awaitTermination()


def _monitor(site: Deployment, args: Namespace) -> None:
    """Log statistics for batches not yet logged, plus drift if a baseline dataset is given."""
    history_df = site.history.read()
    monitoring_dir = site.monitoring_dir
    monitoring.log_monitoring(history_df, monitoring_dir).drop("feature_stats").show()
    if args.baseline:
        monitoring.log_drift(
            history_df, site.datasets.load(args.baseline), monitoring_dir
        )


def _analyse(site: Deployment, args: Namespace) -> None:
    """Regenerate the analysis reports, given a directory with one JSON Lines log per other site."""
    log_lines_df = read_folder_lines(site.spark, args.logs).withColumnRenamed(
        "file_name", "site_name"
    )
    reports = monitoring.publish_history_analysis(
        site.history.read(), log_lines_df, f"{site.root}/analysis"
    )
    reports.table("weekly").show()
    print(reports.path)


def _retain(site: Deployment, args: Namespace) -> None:
    """Add recent batches to the audit store, and print the expired paths to delete."""
    audit_store = AuditStore(site.spark, f"{site.root}/audit")
    apply_retention(
        site.history.read(), audit_store, args.at, timedelta(days=args.days)
    ).show()
    print(*audit_store.expired_paths(), sep="\n")


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> ArgumentParser:
    parse_time = datetime.fromisoformat
    parser = ArgumentParser("riskloom", description=__doc__)
    parser.add_argument("--root", required=True, help="the deployment's folder")
    parser.add_argument(
        "--tables", help="a folder of tables to use instead of the ingested ones"
    )
    parser.add_argument(
        "--model", default=diabetes.MODEL_NAME, help="the registered model's name"
    )
    parser.add_argument(
        "--at", type=parse_time, default=datetime.now(), help="the run time, if not now"
    )
    parser.add_argument("--master", help="the Spark master, if spark-submit names none")
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, handler: Callable[..., None], *positional: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    bootstrap_parser = add_command("bootstrap", _bootstrap, "exports")
    bootstrap_parser.add_argument(
        "--end", type=parse_time, help="the date of the last line, if not the run time"
    )
    for subparser in (bootstrap_parser, add_command("ingest", _ingest, "exports")):
        subparser.add_argument(
            "--step", type=_parse_seconds, default="1", help="seconds between lines"
        )
    subparser = add_command("load-by-header", _load_by_header, "exports")
    subparser.add_argument("--label", default=diabetes.LABEL_COLUMN)
    add_command("version-files", _version_files, "exports")
    add_command("file-status", _file_status, "exports")
    add_command("restore-files", _restore_files, "folder").add_argument(
        "version", type=int
    )

    subparser = add_command("training-set", _training_set, "dataset")
    subparser.add_argument("--features", nargs="+", metavar="VIEW:FEATURE")
    subparser.add_argument("--replace", action="store_true")

    subparser = add_command("profile", _profile, "dataset")
    subparser.add_argument("--label", default=diabetes.LABEL_COLUMN)
    subparser.add_argument("--exclude", nargs="*", default=diabetes.METADATA_COLUMNS)

    add_command("train", _train, "dataset", "run_id").add_argument(
        "--features", nargs="+"
    )
    subparser = add_command("runs", _runs)
    subparser.add_argument("--dataset")
    subparser.add_argument("--count", type=int, default=20)
    add_command("register", _register, "run_id")

    subparser = add_command("score", _score)
    subparser.add_argument("--count", type=int, default=diabetes.PATIENTS_PER_RUN)
    subparser.add_argument(
        "--all", action="store_true", help="score every complete patient"
    )
    add_command("daily", _daily, "baseline")
    add_command("materialize", _materialize).add_argument(
        "--backfill-from", type=parse_time
    )
    subparser = add_command("rescore", _rescore)
    subparser.add_argument("first", type=parse_time)
    subparser.add_argument("--version", type=int)

    subparser = add_command("answer", _answer, "requests")
    subparser.add_argument("--max-instances", type=int, default=MAX_INSTANCES)
    add_command("score-files", _score_files, "folder").add_argument(
        "--version", type=int
    )
    for subparser in (
        add_command("score-stream", _score_stream, "requests"),
        add_command("ingest-stream", _ingest_stream, "exports"),
    ):
        subparser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )

    add_command("monitor", _monitor).add_argument("--baseline", metavar="DATASET")
    add_command("analyse", _analyse, "logs")
    add_command("retain", _retain).add_argument(
        "--days", type=int, default=AUDIT_RETENTION_PERIOD.days
    )
    return parser
