"""Champion pick, ban and win statistics across all players, overall and over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_union,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    get,
    lag,
    lit,
    split,
    try_divide,
    try_multiply,
    unix_date,
)
from pyspark.sql.types import ArrayType

from matchlytics.analytics.games import with_patch, with_start_timestamp
from matchlytics.functions.game import win_rate
from matchlytics.functions.nested import parse_json_strict
from matchlytics.functions.numbers import share_of_group
from matchlytics.functions.times import DAYS_PER_WEEK, utc_date_from_millis
from matchlytics.operators.selection import first_per_key
from matchlytics.rules import NO_BAN
from matchlytics.schemas import WHOLE, build_struct
from matchlytics.scratch import materialize

PERKS_SCHEMA = build_struct(
    styles=ArrayType(build_struct(selections=ArrayType(build_struct(perk=WHOLE))))
)


def patch_trends(participants: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute each champion's pick share and win rate per patch, along with the values from its previous patch."""
    version_parts = split("patch", r"\.").cast("array<int>")
    champion_window = Window.partitionBy("championId").orderBy(version_parts, "patch")
    lag_cols = [
        lag(name).over(champion_window).alias(f"previous_{name}")
        for name in ("patch", "pick_share", "win_rate")
    ]
    return (
        with_patch(participants, headers)
        .groupBy("patch", "championId")
        .agg(count("*").alias("games"), win_rate().alias("win_rate"))
        .withColumn("pick_share", share_of_group("games", Window.partitionBy("patch")))
        .filter(col("championId").isNotNull())
        .select("patch", "championId", "games", "pick_share", "win_rate", *lag_cols)
    )


def rolling_rates(participants: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute each champion's daily games and wins, plus totals and win rate over the trailing 7 calendar days."""
    window_7d = (
        Window.partitionBy("championId")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - DAYS_PER_WEEK, 0)
    )
    return (
        with_start_timestamp(participants.dropna(subset=["championId", "win"]), headers)
        .groupBy("championId", utc_date_from_millis("gameStartTimestamp").alias("day"))
        .agg(count("*").alias("games"), count_if("win").alias("wins"))
        .withColumns(
            {
                "games_7d": F.sum("games").over(window_7d),
                "wins_7d": F.sum("wins").over(window_7d),
            }
        )
        .withColumn("win_rate_7d", col("wins_7d") / col("games_7d"))
    )


def rates_by_bucket(games: DataFrame, measure: str, bucket_width: int) -> DataFrame:
    """Compute games, pick share and win rate per champion and ``measure`` bucket, with lower bound ``band_start``."""
    return (
        games.dropna(subset=["championId", measure])
        .groupBy(
            try_multiply(floor(col(measure) / bucket_width), lit(bucket_width)).alias(
                "band_start"
            ),
            "championId",
        )
        .agg(count("*").alias("games"), win_rate().alias("win_rate"))
        .withColumn(
            "pick_share", share_of_group("games", Window.partitionBy("band_start"))
        )
    )


def presence(participants: DataFrame) -> DataFrame:
    """Compute each champion's pick count, ban count and presence (share of matches where it was picked or banned)."""
    per_match = participants.groupBy("matchId").agg(
        collect_set("championId").alias("picks"),
        collect_set("bansChampionId").alias("bans"),
    )
    # Append a null sentinel to every match so the same aggregation also produces the total match count.
    champion_ids = array_append(array_union("picks", "bans"), lit(None).cast("long"))
    champion_id = col("championId")
    counts = materialize(
        per_match.select("picks", "bans", explode(champion_ids).alias("championId"))
        .groupBy("championId")
        .agg(
            count_if(array_contains("picks", champion_id)).alias("picked"),
            count_if(array_contains("bans", champion_id)).alias("banned"),
            count("*").alias("matches"),
        )
    )
    presence_rate = (
        col("matches") / counts.filter(champion_id.isNull()).select("matches").scalar()
    )
    named_counts = counts.filter(champion_id != NO_BAN).join(
        most_common_champion_names(participants), "championId", "left"
    )
    return named_counts.select(
        "championId",
        "championName",
        "picked",
        "banned",
        presence_rate.alias("presence"),
    )


def most_common_champion_names(participants: DataFrame) -> DataFrame:
    """Return the most common spelling of each champion's name, breaking ties lexicographically."""
    name_groups = (
        participants.select("championId", "championName")
        .dropna()
        .groupBy("championId", "championName")
    )
    return first_per_key(
        name_groups.count(), ["championId"], [-col("count"), "championName"]
    ).drop("count")


def perk_win_rates(participants: DataFrame) -> DataFrame:
    """Compute usage and win rate per champion and keystone (the first selected perk).

    Most players use a few popular perk pages, so rows are pre-aggregated by the raw JSON to avoid parsing every row.
    """
    perk_page_counts = (
        participants.filter(col("championId").isNotNull())
        .groupBy("championId", "perks")
        .agg(
            count("*").alias("games"),
            count_if("win").alias("wins"),
            count("win").alias("decided"),
        )
    )
    keystone = get(get("page.styles", 0)["selections"], 0)["perk"]
    return (
        perk_page_counts.select(
            "*", parse_json_strict(col("perks"), PERKS_SCHEMA).alias("page")
        )
        .groupBy("championId", keystone.alias("keystone"))
        .agg(
            F.sum("games").alias("games"),
            try_divide(F.sum("wins"), F.sum("decided")).alias("win_rate"),
        )
        .withColumn("share", share_of_group("games", Window.partitionBy("championId")))
        .select("championId", "keystone", "games", "share", "win_rate")
    )


def position_agreement(participants: DataFrame) -> DataFrame:
    """Aggregate games by the three position labels, counting those played outside the assigned position."""
    position_cols = ["teamPosition", "individualPosition", "lane"]
    return (
        participants.groupBy(*position_cols)
        .agg(
            count("*").alias("games"),
            count_if(col("playedChampSelectPosition") == 0).alias("off_position"),
            win_rate().alias("win_rate"),
        )
        .withColumn(
            "share", share_of_group("games", Window.partitionBy("teamPosition"))
        )
        .select(*position_cols, "games", "share", "off_position", "win_rate")
    )
