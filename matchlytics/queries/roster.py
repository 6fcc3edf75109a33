"""Ladder and profile queries: ingestion, published results and history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matchlytics.analytics import ladder
from matchlytics.concurrency import run_concurrently
from matchlytics.plans import roster
from matchlytics.plans.refresh import refresh
from matchlytics.plans.widening import read_extra_values
from matchlytics.queries.inputs import Inputs
from matchlytics.sources.landing import LADDER_FEED, PROFILE_FEED
from matchlytics.sources.store import LADDER, PROFILES


def refresh_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily roster job and return the published ladder and player lookup."""
    store = Inputs(spark, data_dir).trial_store(LADDER, PROFILES)
    refresh(spark, data_dir, store.root.path, ["roster"])

    def read_result(name: str, *columns: str) -> DataFrame:
        return (
            store.result(name)
            .read()
            .toDF(*columns)
            .select(lit(name).alias("result"), "*")
        )

    ranking = read_result(roster.RANKING_TABLE, "id", "name", "leaguePoints", "regDate")
    return ranking.unionByName(
        read_result(roster.PLAYER_LOOKUP, "id", "name"), allowMissingColumns=True
    )


def ingest_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new landed snapshots and return the updated ladder table."""
    data = Inputs(spark, data_dir)
    store = data.trial_store(LADDER)
    roster.ingest_ladders(store, data.landing.read(LADDER_FEED))
    return store.ladder.read()


def upsert_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed profiles and return the updated profile table."""
    data = Inputs(spark, data_dir)
    store = data.trial_store(PROFILES)
    roster.upsert_profiles(store, data.landing.read(PROFILE_FEED))
    return store.profiles.read()


def widen_roster_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ladders and profiles with schema evolution enabled, and return every stored undeclared value."""
    data = Inputs(spark, data_dir)
    store = data.trial_store(LADDER, PROFILES)
    run_concurrently(
        spark,
        lambda: roster.ingest_ladders(
            store, data.landing.read(LADDER_FEED), widen=True
        ),
        lambda: roster.upsert_profiles(
            store, data.landing.read(PROFILE_FEED), widen=True
        ),
    )
    value_columns = ["regDate", "field", "kind", "number_value", "text_value"]
    ladder_extras = read_extra_values(store, LADDER).selectExpr(
        f"'{LADDER}' AS source", "summonerId AS id", *value_columns
    )
    profile_extras = read_extra_values(store, PROFILES).join(
        store.profiles.read(), "puuid"
    )
    return ladder_extras.unionByName(
        profile_extras.selectExpr(
            f"'{PROFILES}' AS source", "puuid AS id", *value_columns
        )
    )


def current_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the players in the latest snapshot rows with their points."""
    data = Inputs(spark, data_dir)
    return roster.publish_current_ladder(data.trial_store(), data.ladder)


def player_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the name lookup for cohort players and read it back by result name."""
    data = Inputs(spark, data_dir)
    store = data.trial_store()
    roster.publish_player_lookup(store, data.profiles)
    return store.result(roster.PLAYER_LOOKUP).read()


def ladder_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's daily rank by points and the change since their previous day on the ladder."""
    return ladder.daily_standings(Inputs(spark, data_dir).ladder)


def ladder_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's continuous periods on the ladder."""
    return ladder.tenure_periods(Inputs(spark, data_dir).ladder)


def ladder_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained, new, returning and churned ladder players per day."""
    return ladder.daily_churn(Inputs(spark, data_dir).ladder)


def name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's names with their validity periods."""
    return ladder.name_history(Inputs(spark, data_dir).ladder)
