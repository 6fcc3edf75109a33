"""Queries for match discovery, validation and ingestion, and the jobs built from those steps."""

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    zeroifnull,
)

from matchlytics.analytics.collection import audit_matches, find_header_changes
from matchlytics.analytics.events import EVENTS
from matchlytics.concurrency import run_concurrently
from matchlytics.functions.nested import quoted
from matchlytics.ingest.drift import profile_columns
from matchlytics.ingest.match_batch import MatchBatch, drop_stored_matches
from matchlytics.ingest.matches import judge_matches, pruned_match_schema
from matchlytics.ingest.responses import accepted, stage_responses
from matchlytics.plans import match_ingest, publishing, roster, running_totals
from matchlytics.plans.compaction import get_file_sizes
from matchlytics.plans.matches import list_matches_to_fetch
from matchlytics.plans.refresh import compact, refresh
from matchlytics.queries.inputs import Inputs
from matchlytics.scratch import Scratch
from matchlytics.sources.landing import MATCH_FEED, MATCH_LIST_FEED
from matchlytics.sources.store import (
    APPEND_ONLY_TABLES,
    HEADERS,
    PARTICIPANTS,
    PROFILES,
    TABLES,
    Store,
)

APPENDS_PER_DAY = 24


class _InjectedFailure(Exception):
    """Raised to simulate a failure during an ingest."""


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the roster job and then the match job, and return row counts for every table, export and result."""
    store = Inputs(spark, data_dir).trial_store(*TABLES)
    refresh(spark, data_dir, store.root.path)
    result_names = (
        roster.RANKING_TABLE,
        roster.PLAYER_LOOKUP,
        *publishing.CHAMPION_RESULT_TABLES,
    )
    outputs = {
        **store.tables,
        **{name: store.export(name) for name in publishing.EXPORTS},
        **{name: store.result(name) for name in result_names},
    }
    output_dfs = run_concurrently(spark, *(output.read for output in outputs.values()))
    counts = (
        df.agg(lit(name).alias("output"), count("*").alias("row_count"))
        for name, df in zip(outputs, output_dfs)
    )
    return reduce(DataFrame.unionByName, counts)


def refresh_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly match job and return the published top champions with their last-updated timestamp."""
    store = Inputs(spark, data_dir).trial_store(PROFILES, HEADERS, PARTICIPANTS)
    refresh(spark, data_dir, store.root.path, ["matches"])
    return publishing.read_best_champions(store).withColumn(
        "last_updated", lit(publishing.last_updated(store))
    )


def new_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ids of the cohort's latest matches that are not stored yet."""
    data = Inputs(spark, data_dir)
    return list_matches_to_fetch(
        data.trial_store(),
        data.landing.read(MATCH_LIST_FEED),
        data.cohort,
        data.headers,
    )


def quarantine_matches(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid match documents and return them with their rejection reasons, or raise if ``strict``."""
    data = Inputs(spark, data_dir)
    store = data.trial_store()
    match_ingest.quarantine_matches(store, data.landing.read(MATCH_FEED), strict=strict)
    return store.rejects(MATCH_FEED).read().drop("status", "body")


def ingest_match_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new valid matches from all queues and return the updated header table."""
    data = Inputs(spark, data_dir)
    store = data.trial_store(HEADERS)
    responses = data.landing.read(MATCH_FEED)
    validated = drop_stored_matches(
        judge_matches(responses, pruned_match_schema()), responses, store.headers.read()
    )
    with Scratch(spark) as scratch:
        store.headers.append(match_ingest.take_in(store, validated, scratch).headers())
    return store.headers.read()


def ingest_match_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new ranked matches and return the appended participant rows."""
    data = Inputs(spark, data_dir)
    store = data.trial_store(HEADERS, PARTICIPANTS)
    return match_ingest.ingest_matches(store, data.landing.read(MATCH_FEED))


def resume_match_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise failure recovery: fail an ingest between its two writes, rerun it, and count rows per match."""

    def inject_failure() -> None:
        raise _InjectedFailure

    data = Inputs(spark, data_dir)
    store_dir = data.trial_store(HEADERS, PARTICIPANTS).root.path
    responses = data.landing.read(MATCH_FEED)
    with suppress(_InjectedFailure):
        match_ingest.ingest_matches(
            Store(spark, store_dir), responses, between_writes=inject_failure
        )
    store = Store(spark, store_dir)
    match_ingest.ingest_matches(store, responses)
    headers = store.headers.read().select("matchId", lit(True).alias("is_header"))
    participants = store.participants.read().select(
        "matchId", lit(False).alias("is_header")
    )
    return (
        headers.unionByName(participants)
        .groupBy("matchId")
        .agg(
            count_if("is_header").alias("header_rows"),
            count_if(~col("is_header")).alias("participant_rows"),
        )
    )


def widen_participant_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest matches with schema evolution enabled, then profile every column of the participant table."""
    data = Inputs(spark, data_dir)
    store = data.trial_store(HEADERS, PARTICIPANTS)
    original_columns = store.participants.read_wide().columns
    match_ingest.ingest_matches(store, data.landing.read(MATCH_FEED), widen=True)
    return profile_columns(store.participants.read_wide(), original_columns)


def audit_match_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches that are inconsistent between the header and participant tables."""
    data = Inputs(spark, data_dir)
    return audit_matches(data.headers, data.participants)


def revised_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored match fields that changed in a later fetch. The ingest never applies these changes."""
    data = Inputs(spark, data_dir)
    return find_header_changes(data.landing.read(MATCH_FEED), data.headers)


def repair_partial_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing rows of partially stored ranked matches and return a per-match report."""
    data = Inputs(spark, data_dir)
    store = data.trial_store(HEADERS, PARTICIPANTS)
    return match_ingest.repair_partial_matches(
        store, data.landing.read(MATCH_FEED), Scratch(spark)
    )


def incremental_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-player event totals from the stored rows, then update them incrementally with landed matches."""
    data = Inputs(spark, data_dir)
    store = data.trial_store()
    running_totals.add_batch_to_totals(store, data.participants, batch_number=0)
    with Scratch(spark) as scratch:
        staged = stage_responses(
            judge_matches(
                accepted(data.landing.read(MATCH_FEED)), pruned_match_schema(*EVENTS)
            ),
            scratch,
        )
        new_participants = MatchBatch.unseen(
            staged, data.headers, scratch
        ).new_participants(data.participants)
        running_totals.add_batch_to_totals(store, new_participants, batch_number=1)
    return running_totals.read_totals(store)


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the three append-only tables into a day's worth of small files, compact them, and return table stats."""
    data = Inputs(spark, data_dir)
    store = data.trial_store()

    def write_small_files(name: str) -> int:
        store.tables[name].write(
            data.store.tables[name].read_wide().repartition(APPENDS_PER_DAY)
        )
        return len(get_file_sizes(store.tables[name]))

    def compute_table_stats(name: str, files_before: int) -> DataFrame:
        table = store.tables[name]
        df = table.read_wide()
        file_sizes = get_file_sizes(table)
        file_stats = {
            "files_before": files_before,
            "files_after": len(file_sizes),
            "bytes_after": sum(file_sizes.values()),
        }
        non_null_count = array_size(
            F.filter(
                array(*(isnotnull(quoted(c)) for c in df.columns)),
                lambda is_set: is_set,
            )
        )
        return df.select(table.keys[0], non_null_count.alias("filled")).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(table.keys[0]).alias("key_count"),
            zeroifnull(F.sum("filled")).alias("filled"),
            *(
                lit(value).cast("long").alias(column)
                for column, value in file_stats.items()
            ),
        )

    files_before = run_concurrently(
        spark, *(partial(write_small_files, name) for name in APPEND_ONLY_TABLES)
    )
    compact(spark, store.root.path)
    return reduce(
        DataFrame.unionByName,
        map(compute_table_stats, APPEND_ONLY_TABLES, files_before),
    )
