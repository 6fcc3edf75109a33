"""Team-level win rates by lane matchup, champion set and objective."""

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_or,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
)

from matchlytics.analytics.games import split_by_match_size
from matchlytics.functions.game import has_valid_position
from matchlytics.operators.itemsets import frequent_itemsets
from matchlytics.operators.joins import SizedFrame
from matchlytics.rules import TEAM_SIZE

OBJECTIVE_FLAGS = (
    "firstBloodKill",
    "firstTowerKill",
    "firstDragon",
    "riftHerald",
    "firstBaron",
    "firstInhibitor",
)

# A champion set is frequent if it appears in at least 1 / INVERSE_MIN_SUPPORT of all teams.
INVERSE_MIN_SUPPORT = 500


def pair_lane_opponents(participants: DataFrame) -> DataFrame:
    """Pair each side of a lane (``own``) with each of its opponents (``other``).

    In a regular match, each side is one participant row. Oversized matches are pre-aggregated by champion,
    so their matchups are counted by multiplication instead of being enumerated, regardless of the number
    of teams. This also counts same-team pairs, which are offset by extra rows with negated ``other`` metrics.
    """
    lane_keys = ["matchId", "teamPosition"]
    id_cols = ["teamId", "championId"]
    is_valid = (
        has_valid_position()
        & col("teamId").isNotNull()
        & col("championId").isNotNull()
        & col("win").isNotNull()
    )
    metrics = {
        "rows": lit(1).cast("long"),
        "wins": col("win").cast("long"),
        "gold_sum": col("goldPerMinute"),
        "gold_rows": col("goldPerMinute").isNotNull().cast("long"),
    }
    side_struct = struct(*id_cols, *metrics)
    regular, oversized = split_by_match_size(participants)
    matchups = (
        regular.filter(is_valid)
        .repartition("matchId")
        .withColumns(metrics)
        .groupBy(*lane_keys)
        .agg(collect_list(side_struct).alias("sides"))
        .select(*lane_keys, "sides", explode("sides").alias("own"))
        .select(*lane_keys, "own", explode("sides").alias("other"))
        .filter(col("own.teamId") != col("other.teamId"))
    )
    if oversized is None:
        return matchups
    sum_exprs = [F.sum(metric).alias(name) for name, metric in metrics.items()]
    for join_keys, sign in ((lane_keys, 1), ([*lane_keys, "teamId"], -1)):
        champion_totals = (
            oversized.filter(is_valid).groupBy(*join_keys, "championId").agg(*sum_exprs)
        )
        own_side = champion_totals.select(
            *join_keys, struct("championId", *metrics).alias("own")
        )
        signed_struct = struct(
            "championId", *((sign * col(name)).alias(name) for name in metrics)
        )
        oversized_matchups = own_side.join(
            champion_totals.select(*join_keys, signed_struct.alias("other")), join_keys
        ).select(*matchups.columns)
        matchups = matchups.unionByName(oversized_matchups, allowMissingColumns=True)
    return matchups


def lane_matchups(participants: DataFrame) -> DataFrame:
    """Compute each champion's win rate and gold per minute against each opponent in the same position."""

    def sum_product(own_field: str, other_field: str) -> Column:
        return F.sum(col(f"own.{own_field}") * col(f"other.{other_field}"))

    games = sum_product("rows", "rows")
    wins = sum_product("wins", "rows")
    return (
        pair_lane_opponents(participants)
        .groupBy(
            "teamPosition",
            "own.championId",
            col("other.championId").alias("opponentId"),
        )
        .agg(
            games.alias("games"),
            wins.alias("wins"),
            (wins / games).alias("win_rate"),
            try_divide(
                sum_product("gold_sum", "rows"), sum_product("gold_rows", "rows")
            ).alias("gold"),
            try_divide(
                sum_product("rows", "gold_sum"), sum_product("rows", "gold_rows")
            ).alias("opponent_gold"),
        )
        .filter(col("games") > 0)
    )


def objective_win_rates(participants: DataFrame) -> DataFrame:
    """Compute the win rate of teams that took each objective first."""
    teams = _group_by_team(participants).agg(
        *(bool_or(name).alias(name) for name in ("win", *OBJECTIVE_FLAGS))
    )
    objective_structs = [
        struct(
            lit(flag).alias("objective"),
            count_if(flag).alias("teams"),
            count_if(col(flag) & col("win")).alias("wins"),
        )
        for flag in OBJECTIVE_FLAGS
    ]
    totals = teams.agg(array(*objective_structs).alias("records")).select(
        inline("records")
    )
    return totals.withColumn("win_rate", try_divide("wins", "teams"))


def frequent_champion_sets(
    participants: DataFrame, inverse_min_support: int = INVERSE_MIN_SUPPORT
) -> DataFrame:
    """Find frequent sets of two to five champions and their win rates.

    A set is frequent if it appears in at least ``1 / inverse_min_support`` of all teams.
    """
    team_compositions = SizedFrame.saved(
        _group_by_team(participants)
        .agg(
            sort_array(collect_set("championId")).alias("champions"),
            count_if("win").alias("winners"),
        )
        .select(
            "champions",
            lit(1).alias("teams"),
            (col("winners") > 0).cast("int").alias("wins"),
        )
    )
    min_teams = math.ceil(team_compositions.count / inverse_min_support)
    itemsets = frequent_itemsets(
        team_compositions.rows,
        "champions",
        "teams",
        min_teams,
        TEAM_SIZE,
        totals=["wins"],
    )
    return itemsets.select(
        array_join(col("itemset").cast("array<string>"), ",").alias("champions"),
        array_size("itemset").alias("size"),
        "teams",
        "wins",
        (col("wins") / col("teams")).alias("win_rate"),
    ).filter(col("size") >= 2)


def _group_by_team(participants: DataFrame) -> GroupedData:
    return participants.filter(col("teamId").isNotNull()).groupBy("matchId", "teamId")
