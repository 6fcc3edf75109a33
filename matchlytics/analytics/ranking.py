"""Rank champions per position by a weighted score of scaled win rate, pick rate, ban rate and KDA.

Game rows are scanned once and pre-aggregated. All later steps use the aggregates, whose size depends on
the number of champions rather than the number of stored matches. ``scope`` lists additional grouping
columns, such as the patch, and all metrics are computed separately for each group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc_nulls_last,
    try_divide,
    when,
)

from matchlytics.functions.game import has_valid_position
from matchlytics.functions.numbers import (
    minmax_scale,
    round_for_display,
    weighted_score,
)
from matchlytics.operators.selection import top_k_per_group, with_rank
from matchlytics.rules import MIN_GAMES, SCORE_WEIGHTS, TOP_N
from matchlytics.scratch import materialize

# Columns of the published champion table.
CHAMPION_COLUMNS = (
    "championId",
    "championName",
    "teamPosition",
    "individualPosition",
    "playedChampSelectPosition",
    "kda",
    "win",
    "lane",
    "bansChampionId",
)

# Maps each scaled column to its source column.
SCALED_MEASURES = {
    "scaled_kda": "kda",
    "scaled_win": "win",
    "scaled_ban": "ban_rate",
    "scaled_pick": "pick_rate",
}

RATE_COLUMNS = (
    "championId",
    "kda",
    "win",
    "pick_rate",
    "count",
    "bansChampionId",
    "ban_rate",
)
SUMMARY_COLUMNS = (
    "championId",
    "count",
    "kda",
    "win",
    "pick_rate",
    "ban_rate",
    "result",
)


def select_champion_columns(games: DataFrame) -> DataFrame:
    """Select the columns needed for champion statistics, excluding player identifiers."""
    return games.select(*CHAMPION_COLUMNS)


def aggregate_champion_counts(games: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate counts and sums by position, champion and ban.

    The rate calculations read the result more than once, so callers should materialize it.
    """
    return games.groupBy(
        *scope, "teamPosition", "championId", "championName", "bansChampionId"
    ).agg(
        count("*").alias("rows"),
        F.sum("kda").alias("kda_sum"),
        count("kda").alias("kda_rows"),
        count_if("win").alias("wins"),
        count("win").alias("decided_rows"),
    )


def ban_rates(
    champion_counts: DataFrame, scope: Sequence[str] = (), rows_per_opportunity: int = 2
) -> DataFrame:
    """Compute each champion's bans per ``rows_per_opportunity`` game rows, across all positions.

    Each row holds only the ban for its own slot, so the rates sum to ``rows_per_opportunity``. The no-ban
    sentinel gets a rate like any other champion ID.
    """
    ban_counts = champion_counts.groupBy(*scope, "bansChampionId").agg(
        F.sum("rows").alias("rows"), F.sum(_rows_with_champion_id()).alias("bans")
    )
    total_rows = (
        F.sum("rows").over(Window.partitionBy(*scope))
        if scope
        else champion_counts.agg(F.sum("rows")).scalar()
    )
    ban_opportunities = total_rows / rows_per_opportunity
    rates = ban_counts.select(
        *scope, "bansChampionId", (col("bans") / ban_opportunities).alias("ban_rate")
    )
    return rates.filter(col("bansChampionId").isNotNull())


def pick_rates(champion_counts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute the game ``count``, ``pick_rate``, and mean ``kda`` and ``win`` per position and champion.

    Games are counted by champion name and then averaged over the ID's rows, so an ID with two name
    spellings has fewer games than rows. Rows with a null name or ID still count towards the position total.
    """
    position_keys = [*scope, "teamPosition"]
    window_totals = {
        "position_rows": F.sum("rows").over(Window.partitionBy(*position_keys)),
        "name_games": F.sum(_rows_with_champion_id()).over(
            Window.partitionBy(*position_keys, "championName")
        ),
    }
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("rows", "kda_sum", "kda_rows", "wins", "decided_rows")
    ]
    game_count = F.sum(col("name_games").cast("double") * col("rows")) / F.sum("rows")
    return (
        champion_counts.filter(has_valid_position())
        .groupBy(*position_keys, "championId", "championName")
        .agg(*sum_exprs)
        .withColumns(window_totals)
        .dropna(subset=["championId", "championName"])
        .groupBy(*position_keys, "championId")
        .agg(
            try_divide(F.sum("kda_sum"), F.sum("kda_rows")).alias("kda"),
            try_divide(F.sum("wins"), F.sum("decided_rows")).alias("win"),
            (game_count / F.max("position_rows")).alias("pick_rate"),
            game_count.alias("count"),
        )
    )


def champion_rates(champion_counts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Left join ban rates onto :func:`pick_rates`, filling nulls with 0, including in the ban columns."""
    bans = ban_rates(champion_counts, scope).withColumn(
        "championId", col("bansChampionId")
    )
    rates = pick_rates(champion_counts, scope).join(
        bans, [*scope, "championId"], "left"
    )
    return rates.fillna(0, list(RATE_COLUMNS)).select(
        *scope, "teamPosition", *RATE_COLUMNS
    )


def champion_scores(
    champion_counts: DataFrame,
    scope: Sequence[str] = (),
    min_games: int = MIN_GAMES,
    weights: Mapping[str, float] = SCORE_WEIGHTS,
    on_constant: float | None = None,
) -> DataFrame:
    """Filter to champions with at least ``min_games``, scale their measures and add the score as ``result``.

    A measure that is constant within a position cannot be min-max scaled and is set to ``on_constant``.
    With the default of null, all scores for that position are null.
    """
    position_window = Window.partitionBy(*scope, "teamPosition")
    scaled_cols = {
        name: minmax_scale(measure, position_window, on_constant)
        for name, measure in SCALED_MEASURES.items()
    }
    qualified = champion_rates(champion_counts, scope).filter(col("count") >= min_games)
    return qualified.withColumns(scaled_cols).withColumn(
        "result", weighted_score(weights)
    )


def format_for_display(rates: DataFrame) -> DataFrame:
    """Convert the win, ban and pick rates to percentages, and round them and KDA to one decimal place."""
    percentage_cols = {
        name: round_for_display(col(name) * 100)
        for name in ("win", "ban_rate", "pick_rate")
    }
    return rates.withColumns({**percentage_cols, "kda": round_for_display(col("kda"))})


def top_champions(scores: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the top ``top_n`` rows of :func:`champion_scores` per position, formatted for display."""
    top_scores = format_for_display(
        top_k_per_group(scores, ["teamPosition"], _ranking_order(), top_n)
    )
    return top_scores.select(
        "teamPosition", "rank", *RATE_COLUMNS, *SCALED_MEASURES, "result"
    )


def tier_list(games: DataFrame) -> DataFrame:
    """Rank all qualifying champions within each position, with rates as unrounded fractions."""
    ranked = with_rank(
        champion_scores(materialize(aggregate_champion_counts(games))),
        ["teamPosition"],
        _ranking_order(),
    )
    return ranked.select("teamPosition", *SUMMARY_COLUMNS, "rank")


def top_champions_by_scope(
    games: DataFrame, scope: Sequence[str], top_n: int = TOP_N
) -> DataFrame:
    """Return the top champions per ``scope`` group and position, with rates as unrounded fractions."""
    position_keys = [*scope, "teamPosition"]
    scores = champion_scores(
        materialize(aggregate_champion_counts(games, scope)), scope
    )
    return top_k_per_group(scores, position_keys, _ranking_order(), top_n).select(
        *position_keys, "rank", *SUMMARY_COLUMNS
    )


def _rows_with_champion_id() -> Column:
    return when(col("championId").isNotNull(), col("rows")).otherwise(0)


def _ranking_order() -> list[Column]:
    return [desc_nulls_last("result"), asc("championId")]
