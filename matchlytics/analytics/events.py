"""Totals of special events, such as penta kills and first bloods, by player or by champion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, grouping, when

from matchlytics.operators.selection import top_k_per_group
from matchlytics.rules import TOP_N

# The exported totals, in column order. Per-minute rates are summed like the rest, not averaged.
EVENTS = (
    "inhibitorKills",
    "turretKills",
    "damagePerMinute",
    "visionScorePerMinute",
    "firstBloodKill",
    "firstTowerKill",
    "pentaKills",
    "soloKills",
    "quickSoloKills",
    "soloBaronKills",
)
FLAG_EVENTS = ("firstBloodKill", "firstTowerKill")


def aggregate_event_totals(games: DataFrame, group_col: str) -> DataFrame:
    """Count games and sum events by ``group_col``. All-null sums are null; flags that are never true count as 0."""
    return games.groupBy(group_col).agg(count("*").alias("count"), *_totals())


def merge_event_totals(
    existing_totals: DataFrame, new_totals: DataFrame, group_col: str
) -> DataFrame:
    """Merge two :func:`aggregate_event_totals` results by summing their counts and totals."""
    sum_exprs = [F.sum(name).alias(name) for name in ("count", *EVENTS)]
    return existing_totals.unionByName(new_totals).groupBy(group_col).agg(*sum_exprs)


def event_leaders(games: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the top ``top_n`` players and champions by total for each event, breaking ties by lowest ID."""
    id_cols = ["puuid", "championId"]
    totals = games.groupingSets([[id_col] for id_col in id_cols], *id_cols).agg(
        when(grouping("puuid") == 0, "puuid").otherwise("championId").alias("target"),
        coalesce("puuid", col("championId").cast("string")).alias("subject"),
        count("*").alias("games"),
        *_totals(),
    )
    per_event = totals.unpivot(
        [*id_cols, "target", "subject", "games"], list(EVENTS), "event", "total"
    )
    non_null_totals = per_event.dropna(subset=["subject", "total"])
    leaders = top_k_per_group(
        non_null_totals, ["target", "event"], [desc("total"), *id_cols], top_n
    )
    return leaders.select("target", "event", "rank", "subject", "total", "games")


def _totals() -> list[Column]:
    return [
        (count_if(name) if name in FLAG_EVENTS else F.sum(name)).alias(name)
        for name in EVENTS
    ]
