"""The top-player cohort, defined as the players most recently recorded by the roster job."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from matchlytics.functions.nested import quoted
from matchlytics.functions.times import format_timestamp, truncate_to_hour
from matchlytics.operators.joins import get_broadcast_limit
from matchlytics.operators.selection import last_per_key, latest_n
from matchlytics.rules import COHORT_SIZE

# Estimated size of one ID in a broadcast table; the API's longest IDs are under 100 characters.
BYTES_PER_ID = 128
# Maximum number of IDs to inline in an IN filter. Beyond this, planning overhead outweighs the scan savings.
MAX_IN_FILTER_IDS = 2000


@dataclass(frozen=True)
class Cohort:
    """The players in the latest ``size`` rows of a roster table, identified by the ``key`` column."""

    rows: DataFrame
    key: str
    size: int

    @classmethod
    def of_profiles(cls, profiles: DataFrame, size: int = COHORT_SIZE) -> Cohort:
        """Build the cohort of players whose matches are collected and analysed."""
        return cls(latest_n(profiles, "regDate", "puuid", size), "puuid", size)

    @classmethod
    def of_ladder(cls, ladder: DataFrame, size: int = COHORT_SIZE) -> Cohort:
        """Build the cohort whose profiles are refreshed. ``size`` counts rows, so duplicates yield fewer players."""
        return cls(latest_n(ladder, "regDate", "summonerId", size), "summonerId", size)

    def ids(self, alias: str) -> DataFrame:
        """Return the player IDs as column ``alias``, with a broadcast hint if ``size`` IDs fit the broadcast limit."""
        ids_df = self.rows.select(col(self.key).alias(alias))
        return (
            broadcast(ids_df)
            if self.size * BYTES_PER_ID < get_broadcast_limit(ids_df.sparkSession)
            else ids_df
        )

    @cached_property
    def _id_list(self) -> str:
        """The IDs as comma-separated SQL literals, hex-encoded to avoid escaping."""
        ids = {
            key for (key,) in self.rows.select(self.key).collect() if key is not None
        }
        return (
            ", ".join(f"CAST(X'{key.encode().hex()}' AS STRING)" for key in sorted(ids))
            or "NULL"
        )

    def restrict(self, df: DataFrame, column: str = "puuid") -> DataFrame:
        """Filter ``df`` to rows whose ``column`` matches a cohort player.

        Typical cohorts are small enough for an IN filter, which is pushed down to Parquet statistics and
        dictionaries. This skips most pages when files are sorted by player.
        """
        if self.size <= MAX_IN_FILTER_IDS:
            return df.filter(f"{quoted(column)} IN ({self._id_list})")
        return df.join(self.ids("_member"), col(column) == col("_member"), "left_semi")

    def mark(self, df: DataFrame, column: str = "puuid") -> DataFrame:
        """Add an ``in_cohort`` flag indicating whether ``column`` matches a cohort player."""
        joined = df.join(self.ids("_member"), col(column) == col("_member"), "left")
        return joined.withColumn("in_cohort", col("_member").isNotNull()).drop(
            "_member"
        )


def current_ladder(ladder: DataFrame, size: int = COHORT_SIZE) -> DataFrame:
    """Return each player's latest points and formatted snapshot hour from the latest ``size`` snapshot rows."""
    latest_snapshots = last_per_key(
        Cohort.of_ladder(ladder, size).rows, ["summonerId"], ["regDate"]
    )
    snapshot_hour = format_timestamp(truncate_to_hour("regDate"))
    return latest_snapshots.select(
        "summonerId", "summonerName", "leaguePoints", snapshot_hour.alias("regDate")
    )


def player_lookup(profiles: DataFrame, size: int = COHORT_SIZE) -> DataFrame:
    """Return a ``puuid`` to name lookup table for the cohort."""
    return Cohort.of_profiles(profiles, size).rows.select("puuid", "name")
