"""Command-line interface for running jobs from a scheduler or shell: `python -m tunelake --help`."""

import argparse
import os
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tunelake.functions.time import day_range
from tunelake.kinds import KIND_NAMES, event_kind
from tunelake.operators.rollup import GRAINS, query_rollup
from tunelake.plans.adoption import import_bronze
from tunelake.plans.catalog import load_catalog, upsert_catalog
from tunelake.plans.compaction import TARGET_FILE_BYTES, compact
from tunelake.plans.erasure import erase_cancelled
from tunelake.plans.gold import build_gold, hold_unmatched_listens, recover_listens
from tunelake.plans.refresh import refresh
from tunelake.plans.restatement import restate
from tunelake.plans.rollups import build_rollup
from tunelake.plans.silver import load_silver
from tunelake.plans.specs import RollupSpec, build_from_spec, load_spec
from tunelake.plans.star import ListenStar
from tunelake.registry import discover_queries
from tunelake.sources.catalog import Catalog, FolderCatalog, open_catalog
from tunelake.sources.deliveries import read_deliveries
from tunelake.sources.lake import Lake
from tunelake.sources.table import DEFAULT_BUCKETS
from tunelake.streaming import accounts, counts, ingest, visits
from tunelake.streaming.batches import await_all

PASSWORD_ENV_VAR = "TUNELAKE_DB_PASSWORD"

Arguments = argparse.Namespace

# Maps each live view to its streaming job, followed by its input event kinds.
_LIVE_VIEWS = {
    "unique_listens": (ingest.keep_unique_listens, "listen"),
    "page_views_hourly": (counts.count_page_views, "page_view"),
    "song_chart": (counts.chart_songs, "listen"),
    "visits": (visits.track_visits, "page_view"),
    "levels": (accounts.track_levels, "status_change"),
    "login_alerts": (accounts.watch_failed_logins, "auth"),
    "login_waits": (accounts.match_logins_to_listens, "auth", "listen"),
}


def days(text: str) -> list[date]:
    """Parse dates and inclusive date ranges, e.g. `2023-10-16,2023-10-23..2023-10-29`."""
    ranges = (
        [date.fromisoformat(day) for day in part.split("..")]
        for part in text.split(",")
    )
    return [day for bounds in ranges for day in day_range(bounds[0], bounds[-1])]


def setting(text: str) -> tuple[str, str]:
    """Parse a key-value pair such as `level=paid`."""
    name, value = text.split("=", 1)
    return name, value


def specification(path: str) -> RollupSpec:
    """Load a rollup spec (name, source and typed dimensions) from a JSON file."""
    try:
        return RollupSpec.from_json(Path(path).read_text("utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_OPTIONS = {
    "kind": dict(type=event_kind, help="auth, listen, page_view or status_change"),
    "query": dict(
        choices=sorted(discover_queries()), metavar="QUERY", help="see `list`"
    ),
    "view": dict(choices=list(_LIVE_VIEWS)),
    "rollup": dict(
        help="a kind of event, or the name of a rollup built from a specification"
    ),
    "spec": dict(type=specification, help=specification.__doc__),
    "--root": dict(required=True, help="the lake's folder"),
    "--days": dict(required=True, type=days, help=days.__doc__),
    "--only": dict(type=days, help="only these days, written as for --days"),
    "--bronze": dict(required=True, help="a folder of <kind>/<day>/*.json"),
    "--buckets": dict(
        type=int,
        default=DEFAULT_BUCKETS,
        help="the partitions of a new table keyed by id",
    ),
    "--state-codes": dict(
        help="a CSV file of state codes and names, if not those of the US"
    ),
    "--zone": dict(default="UTC", help="the time zone of event days"),
    "--replace": dict(action="store_true", help="replace what an earlier run stored"),
    "--catalog": dict(required=True, help="the song catalog's folder or JDBC URL"),
    "--table": dict(default="songs", help="the catalog's table in a database"),
    "--jdbc": dict(
        type=setting,
        nargs="*",
        default=[],
        metavar="NAME=VALUE",
        help=f"connection properties; the password is read from {PASSWORD_ENV_VAR}",
    ),
    "--sql": dict(help="a query whose result in the database is the catalog"),
    "--split-on": dict(
        help="an integer column by which to fetch the catalog in parallel"
    ),
    "--one-match": dict(
        action="store_true", help="use one catalog row per artist and title"
    ),
    "--hold": dict(action="store_true", help="keep unmatched listens for `recover`"),
    "--inbox": dict(required=True, help="the folder of delivered CSV files"),
    "--delivery": dict(
        required=True, help="a name for these files; a name is applied once"
    ),
    "--logs": dict(required=True, help="a glob such as '/logs/*/{kind}_events.*'"),
    "--stamped": dict(
        action="store_true", help="lines start with their arrival time and a tab"
    ),
    "--every": dict(help="keep running at an interval such as '10 seconds'"),
    "--batch-bytes": dict(
        type=int, default=ingest.BATCH_BYTES, help="the size of a batch's files"
    ),
    "--name": dict(help="the rollup table; by default <kind>_hourly"),
    "--by": dict(nargs="*", default=[], help="dimensions to group by"),
    "--grain": dict(choices=GRAINS, default="hour", help="the periods, in UTC"),
    "--where": dict(type=setting, nargs="*", default=[], metavar="DIMENSION=VALUE"),
    "--top": dict(type=int, help="only this many of the largest groups"),
    "--sums": dict(nargs="*", default=[], help="numeric dimensions to add up"),
    "--means": dict(nargs="*", default=[], help="numeric dimensions to average"),
    "--file-bytes": dict(
        type=int, default=TARGET_FILE_BYTES, help="the file size to aim for"
    ),
    "--data": dict(required=True, help="the folder of a snapshot's Parquet tables"),
    "--output": dict(
        help="a new folder for the result as Parquet; otherwise its start is printed"
    ),
}
_CATALOG_OPTIONS = ("--catalog", "--table", "--jdbc", "--sql", "--split-on")
_STREAMING_OPTIONS = ("--every", "--batch-bytes")

_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable:
    def register(handler: Callable) -> Callable:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _lake(spark: SparkSession, args: Arguments) -> Lake:
    options = vars(args)
    return Lake(
        spark,
        args.root,
        options.get("state_codes"),
        options.get("buckets", DEFAULT_BUCKETS),
    )


def _catalog(spark: SparkSession, args: Arguments) -> Catalog:
    properties = dict(args.jdbc)
    if PASSWORD_ENV_VAR in os.environ:
        properties["password"] = os.environ[PASSWORD_ENV_VAR]
    return open_catalog(
        spark, args.catalog, args.table, properties, args.split_on, args.sql
    )


def _output_result(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(50, truncate=60)


@_command("collect", "--root", "--logs", "--stamped", *_STREAMING_OPTIONS)
def _collect_logs(spark: SparkSession, args: Arguments) -> None:
    """Ingest server logs into bronze."""
    lake = _lake(spark, args)
    await_all(
        ingest.collect_logs(lake, args.logs, args.stamped, args.every, args.batch_bytes)
    )


@_command("drain", "--root", "--logs", "--stamped", "--batch-bytes", "--output")
def _drain_backlog(spark: SparkSession, args: Arguments) -> None:
    """Ingest a log backlog in size-limited batches and report what was loaded."""
    _output_result(
        ingest.drain_backlog(
            _lake(spark, args), args.logs, args.stamped, args.batch_bytes
        ),
        args,
    )


@_command("adopt", "--root", "--bronze", "--only", "--state-codes", "--zone")
def _import_bronze(spark: SparkSession, args: Arguments) -> None:
    """Load another collector's bronze folders into silver."""
    import_bronze(_lake(spark, args), args.bronze, args.only, args.zone)


@_command("silver", "kind", "--root", "--days", "--state-codes", "--zone", "--replace")
def _build_silver(spark: SparkSession, args: Arguments) -> None:
    """Load bronze events into silver for the given arrival dates."""
    load_silver(_lake(spark, args), args.kind, args.days, args.zone, args.replace)


@_command(
    "gold", "--root", "--days", *_CATALOG_OPTIONS, "--one-match", "--replace", "--hold"
)
def _build_gold(spark: SparkSession, args: Arguments) -> None:
    """Join silver listens to the catalog for the given event dates."""
    lake = _lake(spark, args)
    catalog = _catalog(spark, args)
    build_gold(lake, args.days, catalog, args.one_match, args.replace)
    if args.hold:
        hold_unmatched_listens(lake, args.days, catalog)


@_command("rollup", "kind", "--root", "--days", "--name", "--replace")
def _build_rollup(spark: SparkSession, args: Arguments) -> None:
    """Count events by hour and dimensions for the given event dates."""
    build_rollup(_lake(spark, args), args.kind, args.days, args.name, args.replace)


@_command("rollup-spec", "spec", "--root", "--days", "--replace")
def _build_rollup_from_spec(spark: SparkSession, args: Arguments) -> None:
    """Build an hourly rollup from a spec for the given event dates."""
    build_from_spec(_lake(spark, args), args.spec, args.days, args.replace)


@_command("star", "--root", "--days", *_CATALOG_OPTIONS, "--state-codes", "--buckets")
def _load_star_schema(spark: SparkSession, args: Arguments) -> None:
    """Load bronze listens into the star schema, once per completed arrival date."""
    lake = _lake(spark, args)
    with _catalog(spark, args).for_joins() as songs:
        for day in args.days:
            ListenStar(lake).load(
                lake.bronze_events("listen", [day]), songs, f"arrivals {day}"
            )


@_command(
    "refresh",
    "--root",
    "--days",
    *_CATALOG_OPTIONS,
    "--state-codes",
    "--one-match",
    "--zone",
)
def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Process all logs from bronze through to rollups for the given arrival dates (idempotent)."""
    refresh(
        _lake(spark, args), args.days, _catalog(spark, args), args.one_match, args.zone
    )


@_command("follow", "--root", *_CATALOG_OPTIONS, "--state-codes", *_STREAMING_OPTIONS)
def _stream_listens(spark: SparkSession, args: Arguments) -> None:
    """Stream listens from bronze into silver and gold."""
    lake = _lake(spark, args)
    catalog = _catalog(spark, args)
    await_all(
        [ingest.start_listen_pipeline(lake, catalog, args.every, args.batch_bytes)]
    )


@_command("live", "view", "--root", "--state-codes", "--buckets", *_STREAMING_OPTIONS)
def _stream_live_view(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a table under live/ from the bronze event streams."""
    lake, (start_query, *kinds) = _lake(spark, args), _LIVE_VIEWS[args.view]
    streams = (
        ingest.stream_bronze_events(lake, kind, args.batch_bytes) for kind in kinds
    )
    await_all([start_query(lake, *streams, interval=args.every)])


@_command("load-catalog", "--root", "--inbox", *_CATALOG_OPTIONS)
def _load_catalog(spark: SparkSession, args: Arguments) -> None:
    """Append delivered CSV files to the catalog."""
    load_catalog(_lake(spark, args), args.inbox, _catalog(spark, args))


@_command("upsert-catalog", "--root", "--inbox", "--delivery", "--catalog", "--buckets")
def _upsert_catalog(spark: SparkSession, args: Arguments) -> None:
    """Upsert delivered CSV files into a catalog folder by song_id."""
    lines, _ = read_deliveries(spark, args.inbox)
    catalog = FolderCatalog(spark, args.catalog, args.buckets)
    upsert_catalog(_lake(spark, args), lines, catalog, args.delivery)


@_command(
    "restate", "--root", "--inbox", "--delivery", "--catalog", "--one-match", "--output"
)
def _restate(spark: SparkSession, args: Arguments) -> None:
    """Upsert delivered CSV files into a catalog folder, and restate gold and its rollup."""
    (lines, _), catalog = read_deliveries(spark, args.inbox), FolderCatalog(
        spark, args.catalog
    )
    _output_result(
        restate(_lake(spark, args), lines, catalog, args.delivery, args.one_match), args
    )


@_command("recover", "--root", "--inbox", "--delivery")
def _recover_held_listens(spark: SparkSession, args: Arguments) -> None:
    """Backfill gold with previously unmatched listens whose songs have now been delivered."""
    lines, _ = read_deliveries(spark, args.inbox)
    recover_listens(_lake(spark, args), lines, args.delivery)


@_command("compact", "kind", "--root", "--only", "--file-bytes")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact small files in a silver table."""
    compact(_lake(spark, args).silver(args.kind), args.only, args.file_bytes)


@_command("erase", "--root", "--output")
def _erase_cancelled_accounts(spark: SparkSession, args: Arguments) -> None:
    """Erase cancelled accounts from bronze."""
    _output_result(erase_cancelled(_lake(spark, args)), args)


_REQUEST_OPTIONS = ("--by", "--grain", "--where", "--top", "--sums", "--means")


@_command("ask", "rollup", "--root", "--days", "--name", *_REQUEST_OPTIONS, "--output")
def _query_rollup(spark: SparkSession, args: Arguments) -> None:
    """Run a dashboard query against a stored rollup for the given event dates."""
    lake, filters = _lake(spark, args), {}
    if args.rollup in (*KIND_NAMES, "status"):
        rollup = lake.rollup(args.rollup, args.name).read(args.days)
    else:
        rollup = load_spec(lake, args.rollup).table(lake).read(args.days)
    for dimension, value in args.where:
        filters.setdefault(dimension, []).append(value)
    _output_result(
        query_rollup(
            rollup, args.by, args.grain, filters, args.top, args.sums, args.means
        ),
        args,
    )


@_command("run", "query", "--data", "--output")
def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a snapshot."""
    _output_result(discover_queries()[args.query](spark, args.data), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tunelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Describe the queries that `run` knows.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Configure the master, storage and resources through spark-submit."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    handler, _ = _COMMANDS[args.command]
    handler(
        SparkSession.builder.appName(f"tunelake {args.command}").getOrCreate(), args
    )
