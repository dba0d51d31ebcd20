"""Command-line interface. Paths and job settings come from the environment; see ``Settings``."""

from __future__ import annotations

import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tickstream.jobs import audit, maintenance
from tickstream.jobs.dashboard import Dashboard
from tickstream.operators import assets
from tickstream.operators.trades import parse_valid_trades
from tickstream.plans.catalog import discover_queries
from tickstream.settings import Settings
from tickstream.sources.assets import read_asset_csv, read_lines
from tickstream.sources.database import MetricDatabase
from tickstream.sources.lines import stream_lines
from tickstream.sources.tables import SCHEMAS, stream_parquet
from tickstream.sources.trade_log import open_trade_log
from tickstream.sources.workspace import work_scope
from tickstream.store.archive import TradeArchive
from tickstream.store.metric_table import MetricTable
from tickstream.streaming import clicks, trades, words
from tickstream.streaming.puts import stream_puts
from tickstream.streaming.runner import SinkConfig, await_all

Command = Callable[[SparkSession, Settings, Namespace], None]

_WORD_JOBS = {
    "counts": words.stream_counts,
    "windowed-counts": words.stream_windowed_counts,
    "sessions": words.stream_sessions,
    "idle-sessions": words.stream_idle_sessions,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and clean up its intermediate tables on exit."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{_docstring_summary(query)}")
        return
    try:
        settings = Settings.from_env()
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickstream").setLevel(logging.INFO)
    with work_scope():
        args.run(_create_session(settings, args.command), settings, args)


def _ingest(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Stream feed frames into the trade log."""
    await_all(trades.start_ingest(spark, settings, args.drain))


def _metrics(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Stream the trade log into the metric table."""
    await_all(trades.start_metrics(spark, settings, args.drain))


def _run(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Run ingestion and metrics together."""
    await_all(*trades.start_ingest_and_metrics(spark, settings, args.drain))


def _alerts(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Append finalized anomalous windows to the alert log."""
    await_all(trades.start_alerts(spark, settings, args.drain))


def _puts(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Apply a stream of partial upserts to a copy of the metric table."""
    puts_df = stream_parquet(
        spark, args.source, SCHEMAS["metric_puts"], settings.batch_bytes
    )
    sink = SinkConfig(args.output, settings.checkpoint("puts"), args.drain)
    await_all(
        stream_puts(puts_df, MetricTable(spark, settings.metric_table).read(), sink)
    )


def _words(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Compute word counts or word sessions from a text stream."""
    sink = SinkConfig(args.output, settings.checkpoint(f"words-{args.job}"), args.drain)
    options = {"lateness": settings.lateness} if args.job == "sessions" else {}
    await_all(_WORD_JOBS[args.job](stream_lines(spark, args.source), sink, **options))


def _clicks(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Compute counts or member sessions from the clickstream."""
    page_views_df = stream_parquet(
        spark, args.source, SCHEMAS["page_views"], settings.batch_bytes
    )
    sink = SinkConfig(
        args.output, settings.checkpoint(f"clicks-{args.job}"), args.drain
    )
    if args.job == "sessions":
        await_all(clicks.stream_closed_sessions(page_views_df, sink))
    else:
        await_all(
            clicks.stream_counter(args.job, page_views_df, sink, settings.lateness)
        )


def _subscription(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Print the feed subscription for the symbols in the asset list."""
    symbols_df = assets.feed_symbols(read_lines(spark, settings.asset_csv))
    print(assets.subscription(symbols_df).first().streams)


def _audit(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Quarantine the log's rejected records and show the latest verdict counts."""
    counts_df = audit.quarantine_rejects(
        open_trade_log(settings).read(spark), args.output
    )
    counts_df.orderBy("hour_start", "verdict", ascending=[False, True]).show(
        truncate=False
    )


def _backfill(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Recompute all windows of the trade log and merge them into the metric table."""
    maintenance.backfill(
        MetricTable(spark, settings.metric_table).read(),
        open_trade_log(settings).read(spark),
        trades.load_asset_details(spark, settings),
        settings.metric_table,
        settings.rule,
    ).groupBy("outcome").count().show()


def _reenrich(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Refresh asset names and risk tiers in the metric table."""
    maintenance.reenrich(
        MetricTable(spark, settings.metric_table).read(),
        assets.asset_details(read_asset_csv(spark, settings.asset_csv)),
        settings.metric_table,
    ).groupBy("changed").count().show()


def _compact(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Compact the metric table into one commit and print the paths that can be expired."""
    table = MetricTable(spark, settings.metric_table)
    table.compact()
    print(*table.commits.obsolete(), sep="\n")


def _archive(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Archive the log's trades, partitioned by date and hour."""
    TradeArchive(spark, args.output).replace(
        parse_valid_trades(open_trade_log(settings).read(spark))
    )


def _export(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Export the metric table as sparse cells for a wide-column store."""
    maintenance.export_cells(
        MetricTable(spark, settings.metric_table).read(), args.output
    )


def _publish(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Copy the metric table to a database table."""
    if settings.database_url is None:
        raise SystemExit("publishing needs DATABASE_URL")
    database = MetricDatabase(settings.database_url, settings.database_table)
    database.publish(
        MetricTable(spark, settings.metric_table).read(), settings.database_mode
    )


def _dashboard(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Print the dashboard's panels."""
    table = MetricTable(spark, settings.metric_table)
    while True:
        with work_scope():
            page_df = table.last_rows(settings.row_limit)
            dashboard = Dashboard(
                page_df, settings.row_limit, settings.horizon_seconds, args.now
            )
            for name, panel_df in dashboard.panels().items():
                print(name)
                panel_df.show(settings.row_limit, truncate=False)
        if not args.watch:
            return
        time.sleep(settings.refresh_seconds)


def _query(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Run a named query on a data directory; save its result or show the first rows."""
    result_df = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tickstream", description="Market trade analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_stream_command(name: str, handler: Command) -> ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--drain", action="store_true", help="handle the backlog, then stop"
        )
        return subparser

    add_stream_command("ingest", _ingest)
    add_stream_command("metrics", _metrics)
    add_stream_command("run", _run)
    add_stream_command("alerts", _alerts)
    add_command("subscription", _subscription)
    add_command("audit", _audit).add_argument(
        "output", help="a new folder for the rejected records"
    )
    add_command("backfill", _backfill)
    add_command("reenrich", _reenrich)
    add_command("compact", _compact)
    add_command("archive", _archive).add_argument("output", help="the archive's folder")
    add_command("export", _export).add_argument("output", help="the export's folder")
    add_command("publish", _publish)

    dashboard_parser = add_command("dashboard", _dashboard)
    dashboard_parser.add_argument(
        "--watch", action="store_true", help="refresh until interrupted"
    )
    dashboard_parser.add_argument(
        "--now", type=_parse_timestamp, help="an ISO time to use instead of the clock"
    )

    puts_parser = add_stream_command("puts", _puts)
    puts_parser.add_argument("source", help="a Parquet folder of puts")
    puts_parser.add_argument("output", help="the folder of the copy")

    for name, handler, jobs, source_help in (
        (
            "words",
            _words,
            list(_WORD_JOBS),
            "a folder of text files, socket://... or kafka://...",
        ),
        (
            "clicks",
            _clicks,
            [*clicks.COUNTERS, "sessions"],
            "a Parquet folder of page views",
        ),
    ):
        stream_parser = add_stream_command(name, handler)
        stream_parser.add_argument("job", choices=jobs)
        stream_parser.add_argument("source", help=source_help)
        stream_parser.add_argument("output", help="the folder of the result")

    subparsers.add_parser("list", help="List the named queries.")
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=list(discover_queries()), metavar="NAME")
    query_parser.add_argument("data_dir", help="the folder of the Parquet tables")
    query_parser.add_argument("--output", help="a new folder to save the result in")
    return parser


def _create_session(settings: Settings, command: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"tickstream-{command}")
    options = {
        "spark.master": settings.master,
        "spark.sql.shuffle.partitions": settings.shuffle_partitions,
        "spark.ui.enabled": "false",
    }
    return builder.config(
        map={key: value for key, value in options.items() if value}
    ).getOrCreate()


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _docstring_summary(function: Callable[..., object]) -> str:
    return (function.__doc__ or "").partition("\n")[0]
