"""Column expressions for game-specific fields and formats."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    col,
    lit,
    nullif,
    regexp_extract,
    split,
)

from matchlytics.rules import BOT_PUUID, POSITIONS


def decode_position(code: int) -> str:
    """Return the position name for a code from 1 (TOP) to 5 (UTILITY)."""
    if not 1 <= code <= len(POSITIONS):
        raise ValueError(
            f"a position code lies between 1 and {len(POSITIONS)}, got {code}"
        )
    return POSITIONS[code - 1]


def has_valid_position() -> Column:
    """Check that ``teamPosition`` is exactly one of the five positions, not blank, padded or lowercase."""
    return col("teamPosition").isin(*POSITIONS)


def extract_patch(version: str | Column) -> Column:
    """The first two numbers of a game version, ``3.10`` for ``3.10.424.3452``; null if it has none."""
    return nullif(
        regexp_extract(version, r"\A([0-9]{1,9}\.[0-9]{1,9})(?:\.|\z)", 1), lit("")
    )


def parse_human_players(participants: str | Column) -> Column:
    """Parse a match header's comma-separated participants into distinct player IDs, excluding blanks and bots."""
    return array_except(split(participants, ","), array(lit(""), lit(BOT_PUUID)))


def win_rate() -> Column:
    """Aggregate the win rate over rows with a non-null outcome, or return null if there are none."""
    return avg(col("win").cast("double"))
