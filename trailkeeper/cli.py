"""The `trailkeeper` command. Results go to standard output as JSON lines, and a failure gives status 1."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from trailkeeper import layouts
from trailkeeper.operators import enrich, lookups, paging
from trailkeeper.plans import discover_jobs
from trailkeeper.replication import maintenance, policies, requests, transfers, upkeep
from trailkeeper.session import build_session
from trailkeeper.sources.files import (
    Folder,
    FolderWithStores,
    Source,
    scan_base_store,
    scan_audit_trail,
)
from trailkeeper.sources.jdbc import Database, database_replica
from trailkeeper.sources.json_lines import to_json_lines, export_json
from trailkeeper.sources.replicas import Target, create_replica
from trailkeeper.sources.table import Table
from trailkeeper.streaming import databases, replicate
from trailkeeper.streaming.runner import read_parquet_stream
from trailkeeper.workspace import create_small_dataframe

log = logging.getLogger("trailkeeper")

# A result with more rows than this must go to `--output`.
MAX_PRINT_ROWS = 100_000

REPLICAS = ("mysql_replica", "pg_replica")

_LOAD_POLICIES = {
    "event-key": policies.sync_by_event_key,
    "mark": policies.sync_newer_rows,
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. Bad arguments are refused before Spark starts or anything is written."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(spark or build_session(options.master), options)
    except Exception:
        log.exception("the command failed")
        return 1
    return 0


def _page(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show pages of the newest events with their SQL text."""
    _output_rows(
        requests.page_source(
            _open_source(spark, options), options.page, options.size, options.fixed_size
        ),
        options,
    )


def _day(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show one day's events with their SQL text."""
    source = _open_source(spark, options)
    _output_rows(
        enrich.events_of_day(
            scan_audit_trail(source), scan_base_store(source), options.day
        ),
        options,
    )


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land the events that meet a condition. Repeating an extract number replaces that extract."""
    source = _open_source(spark, options)
    landed = transfers.extract_events(
        source, options.landing, options.number, options.where, dict(options.param)
    )
    print(json.dumps({"extract_no": options.number, "landed": landed.count()}))


def _sync(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replicate pages under a policy and report what each request stored."""
    target = _open_target(spark, options, requests.policy_named(options.policy).replica)
    quarantine = _open_quarantine_table(spark, options)
    pages = requests.fetch_pages(
        _open_source(spark, options), options.page, options.size
    )
    for receipt in requests.run_requests(options.policy, pages, target, quarantine):
        print(json.dumps(receipt._asdict()))


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring a page-appended replica up to date from the whole source."""
    source = _open_source(spark, options)
    target = _open_target(spark, options, "pg_replica")
    stored = _LOAD_POLICIES[options.by](
        scan_audit_trail(source), scan_base_store(source), target
    )
    print(json.dumps({"admitted": stored.count()}))


def _create(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create a replica that starts from existing Parquet files."""
    create_replica(
        spark, options.target, layouts.SCHEMAS_BY_TABLE[options.layout], options.seed
    )


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Correct a page-appended replica from the source, and fill in SQL text that came late."""
    source = _open_source(spark, options)
    replica = Table(spark, options.target)
    merged = (
        maintenance.upsert_replica(scan_audit_trail(source), replica)
        .groupBy("change_kind")
        .count()
    )
    filled = maintenance.backfill_sql_text(scan_base_store(source), replica).filter(
        "was_filled"
    )
    print(json.dumps(dict(merged.collect()) | {"filled": filled.count()}))


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove the duplicates from a page-appended replica."""
    print(
        json.dumps(
            {
                "replica_rows": maintenance.compact_replica(
                    Table(spark, options.target)
                ).count()
            }
        )
    )


def _expire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move a replica's old days to an archive."""
    replica = Table(spark, options.target)
    archive = Table(spark, options.archive)
    maintenance.expire_replica_rows(replica, archive, timedelta(days=options.days))
    print(
        json.dumps(
            {
                "replica_rows": replica.read().count(),
                "archive_rows": archive.read().count(),
            }
        )
    )


def _maintain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load, backfill, compact and expire a page-appended replica in one job that resumes after a stop."""
    replica = Table(spark, options.target, layouts.PG_REPLICA)
    archive = Table(spark, options.archive)
    print(
        json.dumps(
            upkeep.maintain_replica(
                _open_source(spark, options),
                replica,
                archive,
                timedelta(days=options.days),
            )
        )
    )


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders of a replica that earlier runs replaced. They may be deleted while no job is running."""
    print(json.dumps({"unused": Table(spark, options.target).unused_locations()}))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replicate continuously: the files that land in a folder, or the rows that reach a database."""
    source = _open_source(spark, options)
    target = _open_target(spark, options, requests.policy_named(options.policy).replica)
    timing = {"interval": options.interval} if options.interval or options.once else {}
    if not isinstance(source, Folder) or not isinstance(target, Table):
        if not options.state or options.policy == "append":
            raise ValueError(
                "a stream from or to a database needs --state, and the policy session or timestamp"
            )
    if not isinstance(target, Table):
        target = databases.JournaledReplica(
            target, Table(spark, f"{options.state}/journal")
        )

    if isinstance(source, Database):
        route = (
            source,
            Table(spark, f"{options.state}/landing"),
            target,
            _open_quarantine_table(spark, options),
            options.policy,
        )
        if options.once:
            databases.poll_database(*route, arrival_column=options.arrival_column)
        else:
            databases.replicate_database(
                *route, arrival_column=options.arrival_column, **timing
            ).awaitTermination()
        return
    trail = read_parquet_stream(
        spark, source.location("unified_trail"), layouts.TRAIL, options.files_per_batch
    )
    if options.policy == "append":
        query = replicate.stream_append_all(
            trail, lambda: scan_base_store(source), target, **timing
        )
    else:
        start = (
            replicate.stream_by_session
            if options.policy == "session"
            else replicate.stream_by_timestamp
        )
        query = start(
            trail,
            lambda: scan_base_store(source),
            target,
            _open_quarantine_table(spark, options),
            **timing,
        )
    query.awaitTermination()


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the rows of a key-checked replica that another, such as one in a database, lacks."""
    rows = Table(spark, options.source).read()
    target = _open_target(spark, options, "mysql_replica")
    print(
        json.dumps(
            {
                "admitted": transfers.publish_replica(
                    rows, target, _open_quarantine_table(spark, options)
                ).count()
            }
        )
    )


def _values(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the users or the actions that occur in a replica."""
    collation = lookups.CI_AI_COLLATION if options.fold else None
    replica = _stored(spark, options).read()
    _output_rows(lookups.distinct_values(replica, options.column, collation), options)


def _lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ask a replica for the newest row of sessions, the rows at moments, its newest row or its columns."""
    asked = None
    if options.requests:
        asked = spark.read.schema(layouts.LOOKUP_REQUESTS).parquet(options.requests)
    elif options.session:
        keys = [
            (number, session, options.time, None)
            for number, session in enumerate(options.session, start=1)
        ]
        asked = create_small_dataframe(spark, keys, layouts.LOOKUP_REQUESTS)
    _output_rows(
        lookups.look_up(options.lookup, _stored(spark, options).read(), asked), options
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Serve a whole replica."""
    _output_rows(_stored(spark, options).read(), options)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made job over a folder of tables. With --target, that replica stands in for the table --layout."""
    if options.target and not options.layout:
        raise ValueError("--target needs --layout")
    stores = {options.layout: _stored(spark, options)} if options.target else {}
    job = discover_jobs()[options.job]
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    if unknown := dict(options.set).keys() - defaults.keys():
        raise ValueError(f"{options.job} has no parameter {', '.join(sorted(unknown))}")
    parameters = {
        name: _parse_as_type_of(defaults[name], text) for name, text in options.set
    }
    _output_rows(
        job(spark, FolderWithStores(options.source, stores), **parameters), options
    )


def _parse_as_type_of(default: object, text: str) -> object:
    """`text` as a value of the same kind as `default`. Lists are separated by commas."""
    if isinstance(default, tuple):
        return tuple(_parse_as_type_of(default[0], item) for item in text.split(","))
    return (
        type(default).fromisoformat(text)
        if isinstance(default, date)
        else type(default)(text)
    )


def _open_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    return _open_database(spark, options.source, options.source_settings) or Folder(
        spark, options.source
    )


def _open_target(
    spark: SparkSession, options: argparse.Namespace, replica: str | None
) -> Target:
    database = _open_database(spark, options.target, options.target_settings)
    if database is None:
        return Table(spark, options.target, layouts.SCHEMAS_BY_TABLE.get(replica))
    if replica is None:
        raise ValueError("a replica in a database needs --layout")
    return database_replica(database, options.table, replica)


def _stored(spark: SparkSession, options: argparse.Namespace) -> Target:
    """A replica that is only read, and so must be there."""
    replica = _open_target(spark, options, options.layout)
    if isinstance(replica, Table) and not replica.exists():
        raise FileNotFoundError(f"there is no replica at {options.target}")
    return replica


def _open_database(
    spark: SparkSession, location: str, settings: Path | None
) -> Database | None:
    if not location.startswith("jdbc:"):
        return None
    return Database(
        spark, location, **(json.loads(settings.read_text()) if settings else {})
    )


def _open_quarantine_table(spark: SparkSession, options: argparse.Namespace) -> Table:
    if options.target.startswith("jdbc:") and not options.quarantine:
        raise ValueError("a replica in a database needs --quarantine")
    return Table(spark, options.quarantine or f"{options.target}/quarantine")


def _output_rows(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        export_json(rows, options.output)
        print(json.dumps({"written_to": options.output}))
        return
    lines = to_json_lines(rows).take(MAX_PRINT_ROWS + 1)
    if len(lines) > MAX_PRINT_ROWS:
        raise ValueError(
            f"the result has over {MAX_PRINT_ROWS} rows; write it to a folder with --output"
        )
    for [line] in lines:
        print(line)


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"must be 1 or more, got {text}")
    return int(text)


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_ASSIGNMENT_KWARGS = {
    "type": _assignment,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}

# The options that several commands share.
_OPTIONS = {
    "--source": {"required": True, "help": "folder of tables, or JDBC URL"},
    "--source-settings": {
        "type": Path,
        "help": "JSON file with the database's settings, table_names, connections",
    },
    "--target": {"required": True, "help": "folder of the replica, or JDBC URL"},
    "--target-settings": {
        "type": Path,
        "help": "JSON file with the database's settings and connections",
    },
    "--table": {
        "default": "audit",
        "help": "name of a replica in a database (default: audit)",
    },
    "--layout": {"choices": REPLICAS, "help": "layout of a replica in a database"},
    "--quarantine": {"help": "folder for rejected rows (default: TARGET/quarantine)"},
    "--page": {
        "type": _positive,
        "nargs": "+",
        "default": [1],
        "help": "pages, counted from 1 (default: 1)",
    },
    "--size": {
        "type": _positive,
        "default": paging.PAGE_SIZE,
        "help": "rows on page 1 (default: %(default)s)",
    },
    "--output": {"help": "write the result to this folder instead of printing it"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trailkeeper", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master (default: as spark-submit is configured)"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, *shared: str) -> argparse.ArgumentParser:
        summary = inspect.getdoc(command)
        subparser = commands.add_parser(
            command.__name__.lstrip("_"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name in shared:
            subparser.add_argument(name, **_OPTIONS[name])
        return subparser

    source = ("--source", "--source-settings")
    target = ("--target", "--target-settings", "--table")

    page = add(_page, *source, "--page", "--size", "--output")
    page.add_argument(
        "--fixed-size", action="store_true", help="pages that neither grow nor overlap"
    )

    day = add(_day, *source, "--output")
    day.add_argument(
        "--day", type=date.fromisoformat, help="YYYY-MM-DD (default: today)"
    )

    extract = add(_extract, *source)
    extract.add_argument("--landing", required=True, help="folder for the extracts")
    extract.add_argument(
        "--number",
        type=_positive,
        default=1,
        help="number of this extract (default: 1)",
    )
    extract.add_argument(
        "--where", default="true", help="SQL condition, which may use :name parameters"
    )
    extract.add_argument(
        "--param", **_ASSIGNMENT_KWARGS, help="value of a :name parameter"
    )

    sync = add(_sync, *source, *target, "--quarantine", "--page", "--size")
    sync.add_argument("--policy", required=True, choices=requests.POLICIES)

    load = add(_load, *source, *target)
    load.add_argument(
        "--by",
        choices=_LOAD_POLICIES,
        default="event-key",
        help="how to find new rows (default: %(default)s)",
    )

    create = add(_create)
    create.add_argument("--layout", required=True, choices=REPLICAS)
    create.add_argument(
        "--seed",
        required=True,
        help="file or folder; it must stay in place and is never changed",
    )

    expire = add(_expire)
    maintain = add(_maintain, *source)
    for archiving in (expire, maintain):
        archiving.add_argument("--archive", required=True, help="folder of the archive")
        archiving.add_argument(
            "--days",
            type=_positive,
            default=maintenance.RETENTION.days,
            help="days to keep live",
        )
    for in_files_only in (
        create,
        expire,
        maintain,
        add(_repair, *source),
        add(_compact),
        add(_unused),
    ):
        in_files_only.add_argument(
            "--target", required=True, help="folder of the replica"
        )

    stream = add(_stream, *source, *target, "--quarantine")
    stream.add_argument(
        "--state", help="folder for the progress of a stream from or to a database"
    )
    stream.add_argument(
        "--arrival-column",
        default=databases.ARRIVAL_COLUMN,
        help="numbers a database's new rows",
    )
    stream.add_argument(
        "--policy", required=True, choices=("session", "timestamp", "append")
    )
    stream.add_argument(
        "--files-per-batch",
        type=_positive,
        help="work off a backlog in steps of this many files",
    )
    timing = stream.add_mutually_exclusive_group()
    timing.add_argument(
        "--interval", help="time between micro-batches, such as '30 seconds'"
    )
    timing.add_argument(
        "--once", action="store_true", help="take what has landed and stop"
    )

    publish = add(_publish, *target, "--quarantine")
    publish.add_argument(
        "--source", required=True, help="folder of the replica to copy from"
    )

    values = add(_values, *target, "--layout", "--output")
    values.add_argument("column", choices=lookups.DISTINCT_VALUE_COLUMNS)
    values.add_argument("--fold", action="store_true", help="ignore case and accents")

    lookup = add(_lookup, *target, "--layout", "--output")
    lookup.add_argument("lookup", choices=lookups.LOOKUPS)
    lookup.add_argument("--session", type=int, nargs="+", help="sessions to ask for")
    lookup.add_argument(
        "--time", help="the moment, such as '2025-10-07 21:05:09.123456'"
    )
    lookup.add_argument(
        "--requests", help="Parquet table of request_id, sessionid and event_time"
    )

    add(_export, *target, "--layout", "--output")

    run = add(_run, "--target-settings", "--table", "--layout", "--output")
    run.add_argument("--target", help=_OPTIONS["--target"]["help"])
    run.add_argument(
        "job",
        choices=sorted(discover_jobs()),
        metavar="job",
        help="one of: %(choices)s",
    )
    run.add_argument("--source", required=True, help="folder of tables")
    run.add_argument(
        "--set",
        **_ASSIGNMENT_KWARGS,
        help="a parameter of the job, such as pages=1,2 or day=2025-10-07",
    )
    return parser
