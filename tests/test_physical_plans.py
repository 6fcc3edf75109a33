"""Tests for the physical plan properties that the jobs need to scale to very large tables."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql.functions import spark_partition_id

from matchlytics import schemas
from matchlytics.analytics import champions, ranking
from matchlytics.analytics.cohort import Cohort
from matchlytics.ingest.match_batch import MatchBatch
from matchlytics.ingest.matches import judge_matches, participant_rows
from matchlytics.ingest.responses import (
    deduplicate_responses,
    filter_valid_responses,
    stage_responses,
)
from matchlytics.operators.balance import repartition_scan_if_needed
from matchlytics.operators.joins import BROADCAST_LIMIT_KEY
from matchlytics.queries.inputs import Inputs
from matchlytics.scratch import Scratch, materialize
from matchlytics.sources.landing import MATCH_FEED
from tests.builders import make_dataframe, match_rows, epoch_millis

NO_BROADCASTS = {BROADCAST_LIMIT_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def data(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    return Inputs(spark, sample_dir)


def get_physical_plan(df):
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def test_ranking_scans_required_columns_once_and_shuffles_only_partial_aggregates(data):
    plan = get_physical_plan(ranking.aggregate_champion_counts(data.cohort_games))
    scanned_columns = [
        set(re.findall(r"(\w+):", columns))
        for columns in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    ranking_columns = {
        "championId",
        "championName",
        "teamPosition",
        "win",
        "kda",
        "bansChampionId",
    }
    assert scanned_columns == [ranking_columns | {"puuid"}]
    assert (
        "PushedFilters: [In(puuid" in plan
        and "TakeOrderedAndProject" in get_physical_plan(data.cohort.rows)
    )
    assert re.findall(r"Exchange hashpartitioning.*\n.*- (\w+)", plan) == [
        "HashAggregate"
    ]


def test_very_large_cohort_is_not_broadcast(data, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Broadcast" in get_physical_plan(
        Cohort.of_profiles(data.profiles, 10_000).restrict(data.participants)
    )
    assert "Broadcast" not in get_physical_plan(
        Cohort.of_profiles(data.profiles, 10_000_000).restrict(data.participants)
    )


def test_json_is_parsed_once_for_validation_and_flattening(data):
    plan = get_physical_plan(
        participant_rows(
            filter_valid_responses(judge_matches(data.landing.read(MATCH_FEED)))
        )
    )
    assert plan.count("from_json") == 1


def test_small_batch_does_not_shuffle_documents_or_history(spark, data):
    with Scratch(spark) as scratch:
        batch = MatchBatch.unseen(
            stage_responses(judge_matches(data.landing.read(MATCH_FEED)), scratch),
            data.headers,
            scratch,
        )
        assert "hashpartitioning" not in get_physical_plan(
            batch.new_participants(data.participants)
        )


def test_large_staged_feed_keeps_scan_parallelism_with_few_new_matches(spark, data):
    with Scratch(spark) as scratch:
        staged_df = stage_responses(
            judge_matches(data.landing.read(MATCH_FEED).repartition(8)), scratch
        )
        documents_df = MatchBatch.unseen(staged_df, data.headers, scratch).documents
        assert "Coalesce" not in get_physical_plan(documents_df)
        partition_counts = [
            df.select(spark_partition_id()).distinct().count()
            for df in (documents_df, staged_df)
        ]
        assert partition_counts[0] == partition_counts[1]


def test_deduplication_shuffles_only_duplicate_responses(data):
    deduplicated_df = deduplicate_responses(
        data.landing.read_all(), ["feed", "response_id"]
    )
    unique_plan = get_physical_plan(deduplicated_df).split("LeftAnti")[0]
    duplicate_plan = get_physical_plan(deduplicated_df).split("LeftSemi")[0]
    assert (
        "hashpartitioning" not in unique_plan
        and "hashpartitioning(feed" in duplicate_plan
    )


def test_scan_is_repartitioned_only_when_cores_would_be_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        "Exchange"
        in get_physical_plan(repartition_scan_if_needed(spark.range(0, 1000, 1, 1)))
    ) == (cores > 1)
    assert "Exchange" not in get_physical_plan(
        repartition_scan_if_needed(spark.range(0, 1000, 1, cores))
    )
    assert "Exchange" not in get_physical_plan(
        repartition_scan_if_needed(spark.range(0, 10, 1, 1))
    )


def test_skewed_match_partition_is_split_when_headers_are_too_large_to_broadcast(
    spark, settings
):
    settings(NO_BROADCASTS)
    settings({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    settings({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k"})
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    skewed_df = make_dataframe(
        spark,
        schemas.PARTICIPANTS_SCHEMA,
        match_rows("hot", [f"p{n}" for n in range(5000)]),
    )
    headers_df = make_dataframe(
        spark,
        schemas.HEADERS_SCHEMA,
        [{"matchId": "hot", "gameStartTimestamp": epoch_millis()}],
    )
    rates_df = champions.rolling_rates(
        materialize(skewed_df.repartition(8)), headers_df
    )
    rates_df.collect()
    assert "skew=true" in get_physical_plan(rates_df)
