"""Queries on raw landed responses: routing, pending requests, data quality and payload contents."""

import math

from pyspark.sql import DataFrame, SparkSession

from matchlytics.analytics import collection
from matchlytics.ingest import responses
from matchlytics.ingest.drift import field_occurrence_stats
from matchlytics.ingest.match_lists import judge_match_lists
from matchlytics.ingest.matches import judge_matches, summarize_documents
from matchlytics.ingest.roster import judge_ladders, judge_profiles
from matchlytics.queries.inputs import Inputs
from matchlytics.scratch import Scratch
from matchlytics.sources.landing import (
    LADDER_FEED,
    MATCH_FEED,
    MATCH_LIST_FEED,
    PROFILE_FEED,
    Landing,
    union_feeds,
)

MIN_JSON_FILES = 4
FEED_VALIDATORS = {
    LADDER_FEED: judge_ladders,
    PROFILE_FEED: judge_profiles,
    MATCH_LIST_FEED: judge_match_lists,
    MATCH_FEED: judge_matches,
}


def route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write responses partitioned by route (accepted, throttled or failed) and return them without bodies."""
    deduplicated = responses.deduplicate_responses(
        Inputs(spark, data_dir).landing.read_all(), ["feed", "response_id"]
    )
    routed = responses.route_responses(deduplicated)
    return (
        Scratch(spark)
        .save(routed, partition_by=["route"])
        .select(*routed.columns)
        .drop("body")
    )


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collector's retry queue: requests whose latest attempt was throttled or failed."""
    return collection.pending_requests(Inputs(spark, data_dir).landing.read_all())


def feed_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid responses and each error type per feed and day, with an example of each."""
    landing = Inputs(spark, data_dir).landing
    return union_feeds(
        {
            feed: collection.daily_error_counts(validate(landing.read(feed)))
            for feed, validate in FEED_VALIDATORS.items()
        }
    )


def polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per player, how often polling five ids at a time may have missed matches."""
    return collection.find_polling_gaps(
        Inputs(spark, data_dir).landing.read(MATCH_LIST_FEED)
    )


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the match responses through JSON Lines files and summarize each successful response's document."""
    json_landing = Landing(spark, Scratch(spark).path, "json")
    match_responses = Inputs(spark, data_dir).landing.read(MATCH_FEED)
    json_landing.write(
        MATCH_FEED,
        match_responses,
        rows_per_file=math.ceil(match_responses.count() / MIN_JSON_FILES),
    )
    return summarize_documents(json_landing.read(MATCH_FEED))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each participant and challenge field's frequency, when it was first seen, and whether it is stored."""
    data = Inputs(spark, data_dir)
    return field_occurrence_stats(
        data.landing.read(MATCH_FEED), data.store.participants.read_wide().columns
    )


def trace_listed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion status of every polled match id: stored, fetched, never requested, or lost."""
    data = Inputs(spark, data_dir)
    return collection.match_ingestion_status(
        data.landing.read(MATCH_LIST_FEED), data.landing.read(MATCH_FEED), data.headers
    )
