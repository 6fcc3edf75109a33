"""Rebuild the exports and champion result tables from the cohort's games."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchlytics.analytics import ranking
from matchlytics.analytics.comparison import player_comparison_rows
from matchlytics.analytics.events import aggregate_event_totals
from matchlytics.analytics.games import with_patch
from matchlytics.concurrency import run_concurrently
from matchlytics.functions.game import decode_position, extract_patch
from matchlytics.functions.times import batch_timestamp
from matchlytics.rules import POSITIONS
from matchlytics.scratch import Scratch
from matchlytics.sources.store import Store
from matchlytics.sources.tables import (
    OverwriteTable,
    list_data_files,
    overwrite_partitions,
)

# Names of the exports and published results.
ALL_MATCH_DATA = "all_match_data"
TOP_PLAYER_TABLE = "top_player_table"
EVENT_TOTALS = {"puuid": "sp_table_by_puuid", "championId": "sp_table_by_championId"}
CHAMPION_TABLE = "champion_table"
CHAMPION_BAN_TABLE = "champion_ban_table"
BEST_CHAMPIONS = {position: f"best_{position}" for position in POSITIONS}
BEST_BY_PATCH = "best_champions_by_patch"
LAST_UPDATED = "last_updated"

EXPORTS = (ALL_MATCH_DATA, TOP_PLAYER_TABLE, *EVENT_TOTALS.values())
CHAMPION_RESULT_TABLES = (CHAMPION_TABLE, CHAMPION_BAN_TABLE, *BEST_CHAMPIONS.values())


def publish_match_outputs(
    store: Store, games: DataFrame, run_time: datetime | None = None
) -> None:
    """Overwrite all exports and champion results from a single evaluation of ``games``, then record the run time."""
    run_time = run_time or datetime.now(UTC)
    exported_df = store.export(ALL_MATCH_DATA).write(games)
    run_concurrently(
        store.spark,
        partial(publish_champion_results, store, exported_df, run_time),
        *_build_derived_export_tasks(store, exported_df),
    )
    record_update(store, run_time)


def export_match_data(store: Store, games: DataFrame) -> None:
    """Overwrite the four exports and the per-player folders.

    ``games`` is evaluated once, for the full export. The other outputs are derived from that export for consistency.
    """
    run_concurrently(
        store.spark,
        *_build_derived_export_tasks(store, store.export(ALL_MATCH_DATA).write(games)),
    )


def _build_derived_export_tasks(
    store: Store, exported_df: DataFrame
) -> list[Callable[[], object]]:
    return [
        partial(store.player_folders.write, exported_df),
        partial(export_comparison_rows, store, exported_df),
        *(
            partial(export_event_totals, store, exported_df, target)
            for target in EVENT_TOTALS
        ),
    ]


def export_comparison_rows(store: Store, games: DataFrame) -> DataFrame:
    return store.export(TOP_PLAYER_TABLE).write(player_comparison_rows(games))


def export_event_totals(store: Store, games: DataFrame, target: str) -> DataFrame:
    return store.export(EVENT_TOTALS[target]).write(
        aggregate_event_totals(games, target)
    )


def publish_champion_results(
    store: Store, games: DataFrame, run_time: datetime | None = None
) -> None:
    """Overwrite the champion rows, ban rates and rankings. ``games`` is evaluated once, so all three are consistent."""
    run_time = run_time or datetime.now(UTC)
    with Scratch(store.spark) as scratch:
        champion_counts_df = scratch.save(
            ranking.aggregate_champion_counts(
                publish_champion_rows(store, games, run_time)
            )
        )
        publishers = publish_ban_rates, publish_best_champions
        run_concurrently(
            store.spark,
            *(
                partial(publish, store, champion_counts_df, run_time)
                for publish in publishers
            ),
        )


def publish_champion_rows(
    store: Store, games: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    return store.publish(
        CHAMPION_TABLE, ranking.select_champion_columns(games), run_time
    )


def publish_ban_rates(
    store: Store, tallies: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    return store.publish(CHAMPION_BAN_TABLE, ranking.ban_rates(tallies), run_time)


def publish_best_champions(
    store: Store, tallies: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Rank champions once, overwrite each position's table even if its ranking is empty, and return all five combined."""
    top_champions_df = ranking.top_champions(ranking.champion_scores(tallies))
    return store.publish_parts(
        BEST_CHAMPIONS, top_champions_df, "teamPosition", run_time
    )


def read_best_champions(store: Store, position_code: int | None = None) -> DataFrame:
    """Read the published ranking for one position, 1 (TOP) to 5 (UTILITY), or for all five by default."""
    positions = POSITIONS if position_code is None else [decode_position(position_code)]
    return reduce(
        DataFrame.unionByName,
        (store.result(BEST_CHAMPIONS[position]).read() for position in positions),
    )


def publish_patch_rankings(
    store: Store, participants_df: DataFrame, headers_df: DataFrame
) -> DataFrame:
    """Overwrite the ranking partition of each patch in ``headers_df``, and return the rankings of all published patches.

    Pass a single patch's headers to rebuild only that patch. If no champion qualifies in a patch any
    more, its partition is emptied.
    """
    output_dir = store.root / BEST_BY_PATCH
    published_patches = [
        name.removeprefix("patch=") for name in list_data_files(output_dir)
    ]
    with Scratch(store.spark) as scratch:
        rankings_df = scratch.save(
            ranking.top_champions_by_scope(
                with_patch(participants_df, headers_df), ["patch"]
            )
        )
        overwrite_partitions(rankings_df, output_dir, "patch")
        rebuilt_patches_df = headers_df.select(
            extract_patch("gameVersion").alias("patch")
        ).filter(col("patch").isin(published_patches))
        for (patch,) in rebuilt_patches_df.subtract(
            rankings_df.select("patch")
        ).collect():
            OverwriteTable(output_dir / f"patch={patch}").write(
                rankings_df.drop("patch").limit(0)
            )
    return (
        store.spark.read.schema(rankings_df.schema)
        .parquet(output_dir.path)
        .select(*rankings_df.columns)
    )


def record_update(store: Store, run_time: datetime | None = None) -> None:
    """Record that the results are complete as of ``run_time``. This is the final step of a run."""
    store.result(LAST_UPDATED).write(
        store.spark.range(0, 1, 1, 1).select(
            batch_timestamp(run_time).alias(LAST_UPDATED)
        )
    )


def last_updated(store: Store) -> str | None:
    """Return the UTC timestamp of the last run that published all outputs, or None if there is none."""
    last_updated_table = store.result(LAST_UPDATED)
    return last_updated_table.read().first()[0] if last_updated_table.exists() else None
