"""Run tweet and football-result jobs on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fanpulse.operators.figures import total_tweets
from fanpulse.operators.quality import store_quality_by_day
from fanpulse.plans import ingest, maintenance, reports, results, summaries
from fanpulse.plans.report_cache import ReportCache
from fanpulse.queries import catalogue
from fanpulse.schemas import RESULT_SCHEMAS, STORED_TWEET
from fanpulse.session import build_session
from fanpulse.sources.datasets import read_table
from fanpulse.sources.feed import read_lines
from fanpulse.sources.result_files import read_csv_typed
from fanpulse.sources.store import import_store, load_tweets, open_store
from fanpulse.sources.table import LoadId, Table
from fanpulse.streaming import merges, windows
from fanpulse.streaming.ingest import stream_ingest_tweets
from fanpulse.streaming.runner import run_store_stream, live_table_path

Job = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

STREAM_WRITERS = {
    "latest-tweets": merges.stream_latest_tweets,
    "dashboard-counts": merges.stream_dashboard_counts,
    "daily-rollup": merges.stream_daily_rollup,
    "user-sessions": merges.stream_user_sessions,
    "early-retweets": merges.stream_early_retweets,
}

LIVE_TABLES = {
    "latest-tweets": merges.open_latest_tweets,
    "dashboard-counts": merges.open_dashboard_counts,
    "daily-rollup": summaries.daily_rollup,
    "user-sessions": merges.open_user_sessions,
    "early-retweets": merges.open_early_retweets,
    "hashtags": windows.open_hashtag_windows,
    "teams": windows.open_team_buzz,
}

ARGUMENTS = {
    "folder": {"help": "folder of raw JSON Lines files"},
    "store": {"help": "path of the tweet store"},
    "export": {"help": "Parquet file or folder of clean tweets with a store_id"},
    "target": {"help": "path of the table to keep"},
    "data_dir": {"help": "dataset folder with one <table>.parquet per table"},
    "query": {"help": "a name that the `queries` command lists"},
    "follower": {"choices": STREAM_WRITERS},
    "live_table": {"choices": LIVE_TABLES},
    **{kind: {"help": f"CSV file or folder of {kind}"} for kind in RESULT_SCHEMAS},
    "--name": {
        "required": True,
        "help": "name of this load; each name is applied once",
    },
    "--max-files": {"type": int, "help": "load only this many of the earliest files"},
    "--langs": {"nargs": "*", "help": "languages to report on (default: all)"},
    "--no-retweets": {
        "dest": "include_retweets",
        "action": "store_false",
        "help": "report on originals only",
    },
    "--top-tweets": {
        "action": "store_true",
        "help": "give the most retweeted tweets in full instead of the panels",
    },
    "--cached": {
        "action": "store_true",
        "help": "the path is a cache that `refresh-cache` keeps",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute' (default: catch up and stop)"
    },
    "--lateness": {
        "help": "close windows after this long, such as '4 days' (default: every late row counts)"
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--show": {"type": int, "default": 200, "help": "rows to show (default: 200)"},
}


def _store(spark: SparkSession, args: argparse.Namespace) -> Table:
    return open_store(spark, args.store).existing()


def _import(spark, args):
    """Rebuild the store from a Parquet export of clean tweets."""
    return total_tweets(
        import_store(
            spark.read.schema(STORED_TWEET).parquet(args.export), args.store
        ).read()
    )


def _ingest(spark, args):
    """Rebuild the store from a feed folder."""
    return total_tweets(
        ingest.ingest_tweets(spark, args.folder, args.store, args.max_files).read()
    )


def _resume(spark, args):
    """Incrementally load unprocessed files from a feed folder."""
    return ingest.loaded_files_report(
        ingest.resume_ingest(spark, args.folder, args.store)
    )


def _append(spark, args):
    """Append a feed folder to the store without deduplicating."""
    return ingest.append_load(
        read_lines(spark, args.folder), _store(spark, args), LoadId(args.name)
    )


def _upsert(spark, args):
    """Upsert a feed folder into the store by tweet id."""
    merged = maintenance.upsert_tweets(
        read_lines(spark, args.folder), _store(spark, args), LoadId(args.name)
    )
    return merged.groupBy("outcome").count()


def _delete(spark, args):
    """Apply the delete notices in a feed folder to the store."""
    return maintenance.apply_delete_notices(
        read_lines(spark, args.folder), _store(spark, args)
    )


def _quarantine(spark, args):
    """Quarantine the lines in a feed folder that ingestion rejects."""
    quarantine = ingest.quarantine_lines(
        read_lines(spark, args.folder), args.target, LoadId(args.name)
    )
    return quarantine.read().groupBy("reason").count()


def _check(spark, args):
    """Report the store's data quality by day."""
    return store_quality_by_day(load_tweets(spark, args.store)).orderBy("date_only")


def _overview(spark, args):
    """Compute the overview dashboard."""
    if args.cached:
        return ReportCache(spark, args.store).overview_report(args.langs)
    return reports.overview_report(load_tweets(spark, args.store), args.langs)


def _engagement(spark, args):
    """Compute the engagement dashboard."""
    if args.cached:
        report = ReportCache(spark, args.store).engagement_report(
            args.langs, args.include_retweets
        )
    else:
        report = reports.engagement_report(
            load_tweets(spark, args.store), args.langs, args.include_retweets
        )
    return report.top_tweets if args.top_tweets else report.panels


def _ingest_and_report(spark, args):
    """Rebuild the store from a feed folder and compute the engagement dashboard."""
    report = ingest.ingest_and_report(
        spark, args.folder, args.store, args.langs, args.include_retweets
    )
    return report.top_tweets if args.top_tweets else report.panels


def _load_results(spark, args):
    """Load match, goal and country CSV files into typed tables and profile them."""
    typed_tables = {
        kind: read_csv_typed(spark, getattr(args, kind), kind)
        for kind in RESULT_SCHEMAS
    }
    return results.load_results(typed_tables, args.data_dir)


def _merge_results(spark, args):
    """Merge match, goal and country CSV files into one row per match."""
    return results.merge_csv_files(spark, args.matches, args.goals, args.countries)


def _publish_matches(spark, args):
    """Publish the latest row per match from CSV files, with later files overriding earlier ones."""
    return results.publish_csv_files(
        spark, args.matches, args.goals, args.countries, args.target
    ).read()


def _watch(spark, args):
    """Stream raw files into the store as they arrive."""
    stream_ingest_tweets(spark, args.folder, args.store, args.every).awaitTermination()


def _stream_live_table(spark, args):
    """Keep a live table in sync with the store."""
    run_store_stream(
        _store(spark, args),
        args.target,
        partial(STREAM_WRITERS[args.follower], every=args.every),
    )


def _stream_hashtags(spark, args):
    """Maintain a live table of the top hashtags per one-hour sliding window."""
    start_query = partial(
        windows.stream_hashtag_windows, every=args.every, lateness=args.lateness
    )
    run_store_stream(_store(spark, args), args.target, start_query)


def _stream_teams(spark, args):
    """Maintain a live table of hourly tweet counts per team."""

    def start_query(tweets, path):
        return windows.stream_team_buzz(
            tweets, read_table(spark, args.data_dir, "countries"), path, args.every
        )

    run_store_stream(_store(spark, args), args.target, start_query)


def _refresh_cache(spark, args):
    """Refresh the cached counts for both dashboards from the store."""
    ReportCache(spark, args.target).catch_up(_store(spark, args))


def _show(spark, args):
    """Read a live table."""
    return (
        LIVE_TABLES[args.live_table](spark, live_table_path(spark, args.target))
        .existing()
        .read()
    )


def _list_unused_folders(spark, args):
    """List store folders that no longer contain live rows, for a retention job to remove."""
    for path in _store(spark, args).unused_paths():
        print(path)


def _query(spark, args):
    """Run a predefined query on a dataset."""
    return catalogue()[args.query](spark, args.data_dir)


COMMANDS: dict[str, tuple[Job, list[str]]] = {
    "ingest": (_ingest, ["folder", "store", "--max-files"]),
    "import": (_import, ["export", "store"]),
    "resume": (_resume, ["folder", "store"]),
    "append": (_append, ["folder", "store", "--name"]),
    "upsert": (_upsert, ["folder", "store", "--name"]),
    "delete": (_delete, ["folder", "store"]),
    "quarantine": (_quarantine, ["folder", "target", "--name"]),
    "check": (_check, ["store"]),
    "overview": (_overview, ["store", "--langs", "--cached"]),
    "engagement": (
        _engagement,
        ["store", "--langs", "--no-retweets", "--top-tweets", "--cached"],
    ),
    "ingest-and-report": (
        _ingest_and_report,
        ["folder", "store", "--langs", "--no-retweets", "--top-tweets"],
    ),
    "load-results": (_load_results, [*RESULT_SCHEMAS, "data_dir"]),
    "merge-results": (_merge_results, [*RESULT_SCHEMAS]),
    "publish-matches": (_publish_matches, [*RESULT_SCHEMAS, "target"]),
    "watch": (_watch, ["folder", "store", "--every"]),
    "follow": (_stream_live_table, ["follower", "store", "target", "--every"]),
    "follow-hashtags": (_stream_hashtags, ["store", "target", "--every", "--lateness"]),
    "follow-teams": (_stream_teams, ["store", "data_dir", "target", "--every"]),
    "refresh-cache": (_refresh_cache, ["store", "target"]),
    "show": (_show, ["live_table", "target"]),
    "unused": (_list_unused_folders, ["store"]),
    "query": (_query, ["query", "data_dir"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fanpulse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in (*arguments, "--output", "--show"):
            subparser.add_argument(argument, **ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failed job raises, so the process exits with a non-zero status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, query in sorted(catalogue().items()):
            print(f"{name:<28} {inspect.getdoc(query)}")
        return
    if args.command == "query" and args.query not in catalogue():
        parser.error(f"there is no query named {args.query}")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fanpulse").setLevel(logging.INFO)
    result = args.job(
        SparkSession.getActiveSession() or build_session(f"fanpulse {args.command}"),
        args,
    )
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=80)
