"""Retail analytics jobs on Spark. Each command runs one job, manually or from a scheduler."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.customers import compute_rfm_metrics
from tillhouse.audits import reconciliation
from tillhouse.catalog import all_queries
from tillhouse.maintenance import (
    backfill,
    compaction,
    erasure,
    expiry,
    incremental,
    order_changes,
    recovery,
)
from tillhouse.models import churn, clusters, forecast, order_loss, recommendations
from tillhouse.plans import bronze, gold, reports, serve, silver
from tillhouse.plans.daily_run import STAGES, DailyRun
from tillhouse.quality.checks import QualityError
from tillhouse.session import open_session
from tillhouse.sources.exports import Exports, read_file_stream
from tillhouse.sources.sample import SampleShop
from tillhouse.storage import layout
from tillhouse.storage.lake import Lake
from tillhouse.storage.lock import LakeBusyError
from tillhouse.storage.serving import (
    DEFAULT_DATABASE,
    CatalogServingLayer,
    JdbcServingLayer,
    ServingLayer,
    ServingTableConflictError,
)
from tillhouse.streaming import customers, events, orders

log = logging.getLogger(__name__)

_REPORTS = {name.replace("_", "-"): report for name, report in reports.REPORTS.items()}
_DAY = {"required": True, "type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ARGUMENTS = {
    "--exports": {"required": True, "help": "folder of the raw Parquet exports"},
    "--lake": {"required": True, "help": "folder of the stored layers"},
    "--database": {
        "default": DEFAULT_DATABASE,
        "help": "database of the serving tables",
    },
    "--jdbc-url": {
        "help": "serve from this external database instead of Spark's catalog"
    },
    "--table-layout": {
        "default": "",
        "help": "end of CREATE TABLE in the external database, with $month_key and $sort_key",
    },
    "--table-options": {
        "action": "append",
        "nargs": 2,
        "default": [],
        "metavar": ("MART", "SQL"),
        "help": "another such ending for a single mart",
    },
    "--output": {"help": "write the whole result to this new Parquet folder instead"},
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
    "--stage": {
        "action": "append",
        "choices": STAGES,
        "help": "run only this stage; repeatable",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad row instead of setting it aside",
    },
    "--keep-other-days": {
        "action": "store_true",
        "help": "replace only the days in the exports",
    },
    "--run-id": {"help": "name of the run; that of a stopped run resumes it"},
    "--retry-seconds": {
        "type": float,
        "default": 0,
        "help": "pause before a stage's one retry",
    },
    "--first-day": _DAY,
    "--last-day": _DAY,
    "--cutoff": _DAY | {"help": "first day that the model must not see"},
    "--dataset": {"default": "orders", "choices": ["orders", "order_redelivery"]},
    "--table": {
        "default": layout.SALES.folder,
        "choices": [
            folder for folder, table in layout.TABLES.items() if table.partitioning
        ],
    },
    "--target-bytes": {"type": int, "default": compaction.TARGET_FILE_BYTES},
    "--inbox": {"required": True, "help": "folder in which the Parquet files arrive"},
    "--name": {
        "help": "name of the stream's checkpoint; by default that of its source"
    },
    "--interval": {"help": "keep running at this interval, such as '1 minute'"},
    "--files-per-batch": {"type": int},
    "--customers": {"type": int, "default": SampleShop.customer_count},
    "--products": {"type": int, "default": SampleShop.product_count},
    "--orders": {"type": int, "default": SampleShop.order_count},
    "--seed": {"type": int, "default": SampleShop.seed},
    "report": {"choices": [*_REPORTS, "all"]},
    "source": {"choices": ["orders", "events", "customer_changes"]},
    "model": {
        "choices": ["churn", "order-loss", "clusters", "forecast", "recommendations"]
    },
    "saved_model": {"choices": ["churn", "order-loss", "clusters"]},
    "query": {"help": "a name listed by the queries command"},
}
_SERVING = ("--lake", "--database", "--jdbc-url", "--table-layout", "--table-options")


class Job:
    """A command's parsed arguments and lazily initialized resources."""

    def __init__(self, args: Namespace) -> None:
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        return open_session(f"tillhouse-{self.args.command}")

    @cached_property
    def exports(self) -> Exports:
        return Exports(self.spark, self.args.exports)

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self.args.lake)

    @cached_property
    def records(self) -> dict[str, DataFrame]:
        return self.exports.read_all("customers", "products")

    @cached_property
    def serving(self) -> ServingLayer:
        if not self.args.jdbc_url:
            return CatalogServingLayer(self.lake, self.args.database)
        creds = {
            key: os.getenv(f"TILLHOUSE_JDBC_{key.upper()}")
            for key in ("user", "password")
        }
        creds = {key: value for key, value in creds.items() if value}
        clauses = dict(self.args.table_options), self.args.table_layout
        return JdbcServingLayer(
            self.lake, self.args.jdbc_url, self.args.database, creds, *clauses
        )

    def deliver(self, result: DataFrame) -> None:
        """Write the result as Parquet if `--output` is set; otherwise show its first rows."""
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            result.show(self.args.rows, truncate=60)


Command = Callable[[Job], None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


@_command("generate", "--exports", "--customers", "--products", "--orders", "--seed")
def _generate(job: Job) -> None:
    """Generate synthetic exports for a sample shop."""
    args = job.args
    SampleShop(job.spark, args.customers, args.products, args.orders, args.seed).write(
        args.exports
    )


@_command(
    "run",
    "--exports",
    *_SERVING,
    "--stage",
    "--strict",
    "--keep-other-days",
    "--run-id",
    "--retry-seconds",
)
def _run(job: Job) -> None:
    """Run the daily pipeline: init, bronze, silver and gold."""
    args = job.args
    daily_run = DailyRun(
        job.exports,
        job.lake,
        job.serving,
        strict=args.strict,
        keep_other_days=args.keep_other_days,
        retry_seconds=args.retry_seconds,
    )
    daily_run.run(args.run_id, args.stage or STAGES)


@_command("serve", *_SERVING)
def _serve(job: Job) -> None:
    """Refresh the serving tables from gold, for example after a correction."""
    job.serving.create()
    serve.refresh(job.lake, job.serving)


@_command("report", "report", *_SERVING, "--output", "--rows")
def _report(job: Job) -> None:
    """Run one or all of the predefined reports against the serving tables."""
    job.serving.create()
    if job.args.report == "all":
        job.deliver(reports.all_reports(job.serving))
    else:
        mart, report = _REPORTS[job.args.report]
        job.deliver(report(job.serving.read(mart)))


@_command("reconcile", "--exports", "--lake", "--output", "--rows")
def _reconcile(job: Job) -> None:
    """Reconcile exported order rows against the lake, and fail if any daily total differs."""
    job.deliver(
        reconciliation.reconcile(job.lake, job.exports.read("orders"), **job.records)
    )


@_command("backfill", "--exports", "--lake", "--first-day", "--last-day", "--dataset")
def _backfill(job: Job) -> None:
    """Overwrite a date range from a corrected export."""
    corrected = job.exports.read(job.args.dataset)
    backfill.backfill(
        job.lake, job.args.first_day, job.args.last_day, corrected, **job.records
    )


@_command("apply-changes", "--exports", "--lake")
def _apply_changes(job: Job) -> None:
    """Apply the order change log to silver and the marts."""
    order_changes.apply_order_changes(
        job.lake, job.exports.read("order_changes"), **job.records
    )


@_command("catch-up", "--exports", *_SERVING)
def _catch_up(job: Job) -> None:
    """Incrementally propagate the order, customer and product change logs to the serving tables."""
    if not job.lake.exists(layout.MIRROR_ORDERS):
        incremental.init_mirror(job.lake, **job.exports.read_all(*silver.INPUTS))
    job.serving.create()
    incremental.catch_up(
        job.lake, job.serving, **job.exports.read_all(*incremental.CHANGE_LOGS)
    )


@_command("expire", "--lake", "--first-day")
def _expire(job: Job) -> None:
    """Roll up stored events older than the first retained day into daily counts."""
    expiry.expire(job.lake, job.args.first_day)


@_command("retry-parked", "--exports", "--lake", "--output", "--rows")
def _retry_parked(job: Job) -> None:
    """Reprocess quarantined order rows whose customer and product are valid in these exports."""
    job.deliver(recovery.retry_parked(job.lake, **job.records))


@_command("erase", "--exports", *_SERVING, "--output", "--rows")
def _erase(job: Job) -> None:
    """Erase accounts closed in the customer change log from the lake and the serving tables."""
    closed_accounts = erasure.get_closed_accounts(job.exports.read("customer_changes"))
    removed = erasure.erase(job.lake, closed_accounts)
    if marts := [mart for mart in gold.MARTS if job.lake.exists(mart)]:
        job.serving.create()
        serve.refresh(job.lake, job.serving, marts)
    job.deliver(removed)


@_command("compact", "--lake", "--table", "--target-bytes")
def _compact(job: Job) -> None:
    """Compact the small files of a partitioned table, or the revisions of a customer table."""
    compaction.compact(job.lake, layout.TABLES[job.args.table], job.args.target_bytes)


@_command(
    "stream",
    "source",
    "--inbox",
    "--exports",
    "--lake",
    "--name",
    "--interval",
    "--files-per-batch",
)
def _stream(job: Job) -> None:
    """Stream incoming files and keep their downstream tables up to date."""
    args, lake = job.args, job.lake
    stream_df = read_file_stream(
        job.spark, args.inbox, args.source, args.files_per_batch
    )
    options = {"interval": args.interval, "name": args.name or args.source}
    if args.source == "orders":
        views = [orders.DailySalesView(), orders.CustomerSegmentsView()]
        query = orders.start_order_stream(
            stream_df, lake, **job.records, views=views, **options
        )
    elif args.source == "events":
        window_counts = events.WindowCountsView(job.exports.read("products"))
        views = [window_counts, events.SessionsView(), events.CartMatchesView()]
        query = events.follow_events(stream_df, lake, views, **options)
    else:
        snapshot_df = job.exports.read("customers")
        query = customers.start_customer_cdc_stream(
            stream_df, lake, snapshot_df, **options
        )
    query.awaitTermination()


@_command("train", "model", "--lake", "--cutoff")
def _train(job: Job) -> None:
    """Train a model on lake data, and save it to the lake with its evaluation metrics."""
    lake = job.lake
    cutoff = job.args.cutoff
    sales = job.lake.read(layout.SALES)
    match job.args.model:
        case "churn":
            churn.predict_churn(
                lake, sales, **bronze.read_datasets(lake, "events"), cutoff=cutoff
            )
        case "order-loss":
            order_loss.predict_losses(
                lake, **bronze.read_datasets(lake, *silver.INPUTS), cutoff=cutoff
            )
        case "clusters":
            clusters.fit_clusters(
                lake, compute_rfm_metrics(sales.filter(sales.order_date < cutoff))
            )
        case "forecast":
            forecast.forecast(lake, sales, cutoff)
        case "recommendations":
            recommendations.build_recommendations(lake, sales, cutoff)


@_command("score", "saved_model", "--lake", "--cutoff", "--output", "--rows")
def _score(job: Job) -> None:
    """Score lake data as of a cutoff date with a saved model, without retraining."""
    lake = job.lake
    cutoff = job.args.cutoff
    sales = job.lake.read(layout.SALES)
    match job.args.saved_model:
        case "churn":
            scored = churn.score_churn(
                lake, sales, **bronze.read_datasets(lake, "events"), cutoff=cutoff
            )
        case "order-loss":
            inputs = bronze.read_datasets(lake, *silver.INPUTS)
            scored = order_loss.score_losses(lake, **inputs, cutoff=cutoff)
        case "clusters":
            rfm_metrics = compute_rfm_metrics(sales.filter(sales.order_date < cutoff))
            scored = clusters.assign_clusters(lake, rfm_metrics)
    job.deliver(scored)


@_command("queries")
def _queries(job: Job) -> None:
    """List the queries that run directly on an export directory."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:31}{query.__doc__.splitlines()[0]}")


@_command("query", "query", "--exports", "--output", "--rows")
def _query(job: Job) -> None:
    """Run a named query on an export directory."""
    query = all_queries().get(job.args.query)
    if query is None:
        raise SystemExit(f"there is no query named {job.args.query}")
    job.deliver(query(job.spark, job.args.exports))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument("--log-level", default="INFO")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)-7s %(message)s")
    logging.getLogger(__package__).setLevel(args.log_level.upper())
    command, _ = _COMMANDS[args.command]
    try:
        command(Job(args))
    except (
        QualityError,
        LakeBusyError,
        ServingTableConflictError,
        FileNotFoundError,
    ) as error:
        log.error("%s stopped: %s", args.command, error)
        return 1
    return 0
