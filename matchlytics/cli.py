"""The command line: ``python -m matchlytics <command> ...``, or the same under ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from matchlytics.operators.merge import UnknownColumnsError
from matchlytics.plans import publishing, running_totals
from matchlytics.plans.compaction import list_superseded_paths
from matchlytics.plans.match_ingest import InvalidDocumentsError, repair_partial_matches
from matchlytics.plans.migration import (
    import_database,
    load_database,
    upsert_database_profiles,
)
from matchlytics.plans.refresh import JOBS, compact, export, refresh
from matchlytics.plans.widening import read_extra_values
from matchlytics.queries import get_named_queries
from matchlytics.rules import COHORT_SIZE, POSITIONS
from matchlytics.scratch import Scratch
from matchlytics.session import build_session
from matchlytics.sources.landing import (
    FORMAT_OPTIONS,
    MATCH_FEED,
    PROFILE_FEED,
    Landing,
)
from matchlytics.sources.relational import Database
from matchlytics.sources.store import PROFILES, TABLES, Store
from matchlytics.sources.tables import UnfinishedCompactionError
from matchlytics.streaming import ingest, live

INGEST_STREAMS = {
    "ladders": ingest.start_ladder_ingest,
    "profiles": ingest.start_profile_ingest,
    "matches": ingest.start_match_ingest,
}
STREAMS = {
    **INGEST_STREAMS,
    "discovery": ingest.start_match_discovery,
    "champion-tallies": live.start_champion_tallies,
    "rate-limits": live.start_rate_limit_windows,
    "ladder-peaks": live.start_ladder_peaks,
    "play-sessions": live.start_play_sessions,
}
PREVIEW_ROWS = 25


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    if options.run is _list:
        _list()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("matchlytics").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except (
        FileNotFoundError,
        InvalidDocumentsError,
        UnfinishedCompactionError,
        UnknownColumnsError,
    ) as error:
        raise SystemExit(f"matchlytics: {error}") from error


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest the landed responses and rebuild the exports and results."""
    refresh(
        spark,
        options.landing,
        options.store,
        options.jobs,
        cohort_size=options.cohort_size,
        run_time=options.run_time,
        file_format=options.format,
        strict=options.strict,
        widen=options.widen,
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming query, resuming from its checkpoint in the store."""
    landing = Landing(spark, options.landing, options.format, options.files_per_batch)
    choices = (
        {"cohort_size": options.cohort_size, "widen": options.widen}
        if options.name in INGEST_STREAMS
        else {}
    )
    STREAMS[options.name](
        landing, Store(spark, options.store), options.interval, **choices
    ).awaitTermination()


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start a store with copies of existing tables, from Parquet or from a database."""
    store = Store(spark, options.store)
    if options.source.startswith("jdbc:"):
        import_database(Database(spark, options.source), store, options.tables)
    else:
        store.import_tables(Store(spark, options.source), options.tables)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring a database's copies of the tables up to date."""
    load_database(
        Store(spark, options.store), Database(spark, options.target), options.tables
    )


def _upsert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply the landed profiles to a player table in a database."""
    responses = Landing(spark, options.landing, options.format).scan(
        PROFILE_FEED, keep_damaged=True
    )
    rejects = Store(spark, options.store).rejects(PROFILE_FEED)
    upsert_database_profiles(
        Database(spark, options.target), options.table, responses, rejects
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the small files of the tables that grow by appends."""
    compact(spark, options.store)


def _totals(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show every player's event totals. The first call starts them, and the ingest then keeps them current."""
    store = Store(spark, options.store)
    running_totals.initialize_totals(store)
    _write_or_show(running_totals.read_totals(store), options.output)


def _extras(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the undeclared values that widening has kept for a table, also those that fit no column."""
    _write_or_show(
        read_extra_values(Store(spark, options.store), options.table), options.output
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish further results as JSON rows, such as the live statistics. The jobs publish their own."""
    store = Store(spark, options.store)
    for name in options.results:
        store.json_result(name).publish(store.result(name).read())


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild only the exports and the players' folders."""
    export(spark, options.store, options.output or options.store, options.cohort_size)


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Complete the ranked matches that were stored with too few rows."""
    responses = Landing(spark, options.landing, options.format).read(MATCH_FEED)
    with Scratch(spark) as scratch:
        _write_or_show(
            repair_partial_matches(Store(spark, options.store), responses, scratch),
            options.output,
        )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the ready-made queries."""
    _write_or_show(
        get_named_queries()[options.name](spark, options.data), options.output
    )


def _show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Preview something published; by default the best champions."""
    store = Store(spark, options.store)
    if options.player is not None:
        rows = store.player_folders.read(options.player)
    elif options.result:
        rows = store.result(options.result).read()
    else:
        rows = publishing.read_best_champions(store, options.position)
    _write_or_show(rows)
    print(f"last updated: {publishing.last_updated(store) or 'never'}")


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders of files that compaction has replaced, for a retention policy to remove."""
    for path in list_superseded_paths(Store(spark, options.store)):
        print(path)


def _list() -> None:
    """List the ready-made queries."""
    for name, query in get_named_queries().items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")


def _write_or_show(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(PREVIEW_ROWS, truncate=False)


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    store, landing, cohort, output, widen = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    store.add_argument(
        "--store", required=True, help="folder of the tables, exports and results"
    )
    landing.add_argument(
        "--landing", required=True, help="folder of the landed responses"
    )
    landing.add_argument(
        "--format",
        choices=FORMAT_OPTIONS,
        default="parquet",
        help="format of the landed files",
    )
    cohort.add_argument(
        "--cohort-size",
        type=_positive,
        default=COHORT_SIZE,
        help="number of top players",
    )
    output.add_argument("--output", help="folder to write to")
    widen.add_argument(
        "--widen",
        action="store_true",
        help="add a column for each field that a table lacks",
    )

    parser = argparse.ArgumentParser(
        prog="matchlytics", description="Ladder and match analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), parents=shared, help=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    refreshing = command(_refresh, landing, store, cohort, widen)
    refreshing.add_argument("--jobs", nargs="+", choices=JOBS, default=JOBS)
    refreshing.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time to record; default now",
    )
    refreshing.add_argument(
        "--strict", action="store_true", help="fail if any match document is invalid"
    )

    streaming = command(_stream, landing, store, cohort, widen)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--interval", help='keep running, e.g. "1 hour"; by default stop when caught up'
    )
    streaming.add_argument(
        "--files-per-batch", type=_positive, help="most files to take in one batch"
    )

    importing = command(_import, store)
    importing.add_argument(
        "--source", required=True, help="folder of <name>.parquet tables, or a JDBC URL"
    )
    importing.add_argument("--tables", nargs="+", choices=TABLES, default=TABLES)

    loading = command(_load, store)
    loading.add_argument(
        "--target", required=True, help="JDBC URL of a database that has the tables"
    )
    loading.add_argument("--tables", nargs="+", choices=TABLES, default=TABLES)

    upserting = command(_upsert, landing, store)
    upserting.add_argument("--target", required=True, help="JDBC URL of the database")
    upserting.add_argument(
        "--table", default=PROFILES, help="its player table, with one row per puuid"
    )

    command(_extras, store, output).add_argument("table", choices=TABLES)
    command(_publish, store).add_argument(
        "results", nargs="+", help="names of published results"
    )

    querying = command(_query, output)
    querying.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="see the list command"
    )
    querying.add_argument(
        "--data", required=True, help="a store, or any folder of <name>.parquet tables"
    )

    shown = command(_show, store).add_mutually_exclusive_group()
    shown.add_argument(
        "--position",
        type=int,
        choices=range(1, len(POSITIONS) + 1),
        help="1 TOP to 5 UTILITY",
    )
    shown.add_argument("--result", help="name of a published result")
    shown.add_argument("--player", help="puuid whose match rows to show")

    command(_export, store, cohort, output)
    command(_repair, landing, store, output)
    command(_totals, store, output)
    command(_compact, store)
    command(_superseded, store)
    command(_list)
    return parser
