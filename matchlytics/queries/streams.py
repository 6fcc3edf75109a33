"""Streaming queries, each run over a full replay of its feed with a restart between micro-batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, zeroifnull

from matchlytics.plans.widening import read_extra_values
from matchlytics.queries.inputs import Inputs
from matchlytics.sources.landing import (
    FEEDS,
    LADDER_FEED,
    MATCH_FEED,
    MATCH_LIST_FEED,
    PROFILE_FEED,
)
from matchlytics.sources.store import HEADERS, LADDER, PARTICIPANTS, PROFILES
from matchlytics.streaming import ingest, live
from matchlytics.streaming.replay import replay


def ingest_matches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the match feed into both match tables; return each match's participant count and whether it is new."""
    inputs = Inputs(spark, data_dir)
    store = inputs.trial_store(PROFILES, HEADERS, PARTICIPANTS)
    replay(_read_feeds(inputs, MATCH_FEED), store, ingest.start_match_ingest)
    existing_matches_df = inputs.headers.select("matchId", lit(False).alias("added"))
    return (
        store.headers.read()
        .join(store.participants.read().groupBy("matchId").count(), "matchId", "left")
        .join(existing_matches_df, "matchId", "left")
        .select(
            "matchId", "queueId", zeroifnull("count").alias("participant_rows"), "added"
        )
        .fillna({"added": True})
    )


def widen_matches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the match feed with schema evolution and return the stored values of undeclared participant fields."""
    inputs = Inputs(spark, data_dir)
    store = inputs.trial_store(HEADERS, PARTICIPANTS)
    replay(
        _read_feeds(inputs, MATCH_FEED),
        store,
        partial(ingest.start_match_ingest, widen=True),
    )
    return read_extra_values(store, PARTICIPANTS)


def ingest_roster_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ladders and profiles into their tables and return the union of both."""
    inputs = Inputs(spark, data_dir)
    store = inputs.trial_store(LADDER, PROFILES)
    replay(
        _read_feeds(inputs, LADDER_FEED, PROFILE_FEED),
        store,
        ingest.start_ladder_ingest,
        ingest.start_profile_ingest,
    )
    ladder_df = store.ladder.read().selectExpr(
        f"'{LADDER}' AS source",
        "summonerId AS id",
        "regDate",
        "summonerName AS name",
        "leaguePoints",
    )
    profiles_df = store.profiles.read().selectExpr(
        f"'{PROFILES}' AS source", "puuid AS id", "regDate", "name", "summonerLevel"
    )
    return ladder_df.unionByName(profiles_df, allowMissingColumns=True)


def discover_match_ids_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated fetch queue of new matches found in all players' match lists."""
    inputs = Inputs(spark, data_dir)
    store = inputs.trial_store(HEADERS)
    replay(_read_feeds(inputs, MATCH_LIST_FEED), store, ingest.start_match_discovery)
    return ingest.fetch_queue(store).read()


def champion_tallies_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate running games, wins and KDA per position and champion directly from the match feed."""
    inputs = Inputs(spark, data_dir)
    store = inputs.trial_store()
    replay(_read_feeds(inputs, MATCH_FEED), store, live.start_champion_tallies)
    return store.result(live.CHAMPION_TALLIES).read()


def rate_limit_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, throttled and failed responses per feed in hourly windows."""
    inputs = Inputs(spark, data_dir)
    store = inputs.trial_store()
    replay(_read_feeds(inputs, *FEEDS), store, live.start_rate_limit_windows)
    return store.result(live.RATE_LIMIT_WINDOWS).read()


def ladder_peaks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest and peak ladder points from the ladder feed."""
    inputs = Inputs(spark, data_dir)
    store = inputs.trial_store()
    replay(_read_feeds(inputs, LADDER_FEED), store, live.start_ladder_peaks)
    return live.read_ladder_peaks(store)


def play_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's matches from match headers that may arrive out of order."""
    inputs = Inputs(spark, data_dir)
    store = inputs.trial_store()
    replay({HEADERS: inputs.headers}, store, live.start_play_sessions)
    return live.read_play_sessions(store)


def _read_feeds(inputs: Inputs, *feeds: str) -> dict[str, DataFrame]:
    return {feed: inputs.landing.read(feed) for feed in feeds}
