"""Champion recommendations using item-based collaborative filtering on players' champion pools."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_position,
    array_size,
    arrays_zip,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
)

from matchlytics.functions.numbers import share_of_group
from matchlytics.operators.joins import SizedFrame
from matchlytics.operators.selection import top_k_per_group
from matchlytics.scratch import materialize

NUM_RECOMMENDATIONS = 5

# Global popularity is weighted like a champion that the player picks in this share of their games.
POPULARITY_WEIGHT = 0.1


def build_champion_pools(games: DataFrame) -> DataFrame:
    """Return one row per player with their ``champions``, most played first, and matching ``shares`` of games."""
    return (
        games.filter(col("championId").isNotNull())
        .groupBy("puuid", "championId")
        .count()
        .transform(_collect_ranked_arrays, "puuid", "champions", "shares")
    )


def compute_affinities(pools: DataFrame) -> DataFrame:
    """Rank the ``related`` champions of each ``source`` champion by conditional probability (``chances``).

    Each player contributes links in both directions between their main champion and their other champions.
    This is linear in the pool size, whereas counting all pairs would be quadratic. The row with a null source
    ranks all champions by popularity.
    """
    main_champion = get("champions", 0)
    champion = col("championId")

    def make_link(source: Column, target: Column) -> Column:
        return struct(source.alias("source"), target.alias("championId"))

    links = array(
        make_link(main_champion, champion),
        make_link(champion, main_champion),
        make_link(lit(None).cast("long"), champion),
    )
    return (
        pools.select("champions", explode("champions").alias("championId"))
        .select(inline(links))
        .filter(~col("source").eqNullSafe(champion))
        .groupBy("source", "championId")
        .count()
        .transform(_collect_ranked_arrays, "source", "related", "chances")
    )


def recommend(
    games: DataFrame, num_recommendations: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each player's top-scoring champions among those they have not played in ``games``.

    A candidate's score is the maximum, over the player's champions, of that champion's share of games times
    the candidate's conditional probability. The overall top k are therefore among the top k of each played
    champion, so only those candidates are exploded into rows.
    """
    pools = materialize(build_champion_pools(games))
    affinities = SizedFrame.saved(compute_affinities(pools)).join_side
    weighted_sources = arrays_zip(
        array_append("champions", lit(None).cast("long")).alias("own"),
        array_append("shares", lit(POPULARITY_WEIGHT)).alias("share"),
    )
    candidates = F.slice("related", 1, array_size("champions") + num_recommendations)
    unplayed = F.slice(array_except(candidates, "champions"), 1, num_recommendations)
    probability = element_at(
        "chances", array_position("related", col("championId")).cast("int")
    )
    scores = (
        pools.repartition("puuid")
        .select("puuid", "champions", inline(weighted_sources))
        .join(affinities, col("own").eqNullSafe(col("source")))
        .select("*", explode(unplayed).alias("championId"))
        .groupBy("puuid", "championId")
        .agg(F.max(col("share") * probability).alias("score"))
    )
    top_k_df = top_k_per_group(
        scores, ["puuid"], [desc("score"), "championId"], num_recommendations
    )
    return top_k_df.select("puuid", "rank", "championId", "score")


def _collect_ranked_arrays(
    counts: DataFrame, owner: str, champions: str, shares: str
) -> DataFrame:
    """Collect parallel champion and share arrays per ``owner``, sorted by descending count.

    Array length is bounded by the number of champions in the game.
    """
    entry = struct(-col("count"), "championId", "share")
    ranked_df = (
        counts.withColumn("share", share_of_group("count", Window.partitionBy(owner)))
        .groupBy(owner)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return ranked_df.select(
        owner,
        col("entries.championId").alias(champions),
        col("entries.share").alias(shares),
    )
