"""Streaming aggregations over the landing zone, maintained incrementally in Spark's state store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, max_by, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from matchlytics import schemas
from matchlytics.analytics.activity import play_sessions, play_slots
from matchlytics.analytics.collection import hourly_response_counts
from matchlytics.functions.game import has_valid_position
from matchlytics.ingest.matches import (
    judge_matches,
    pruned_match_schema,
    participant_rows,
)
from matchlytics.ingest.responses import accepted, filter_valid_responses
from matchlytics.ingest.roster import judge_ladders, ladder_entries
from matchlytics.rules import RANKED_QUEUE
from matchlytics.sources.landing import LADDER_FEED, MATCH_FEED, Landing
from matchlytics.sources.store import HEADERS, Store
from matchlytics.streaming.runtime import UpdateLog, deduplicate_stream, start

CHAMPION_TALLIES = "champion_tallies"
RATE_LIMIT_WINDOWS = "rate_limit_windows"
LADDER_PEAKS = "ladder_peaks"
PLAY_SLOTS = "play_slots"


def start_champion_tallies(
    landing: Landing, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Publish games, wins and KDA per position and champion, counting each ranked match once."""
    match_schema = pruned_match_schema("teamPosition", "championId", "win", "kda")
    valid_df = filter_valid_responses(
        judge_matches(accepted(landing.stream(MATCH_FEED)), match_schema)
    )
    ranked_df = valid_df.filter(col("doc.info.queueId") == RANKED_QUEUE).select(
        "matchId", "doc"
    )
    champion_stats_df = (
        participant_rows(deduplicate_stream(ranked_df, ["matchId"]))
        .filter(has_valid_position() & col("championId").isNotNull())
        .groupBy("teamPosition", "championId")
        .agg(
            count("*").alias("games"),
            count_if("win").alias("wins"),
            avg("kda").alias("kda"),
        )
    )
    return _publish_complete_output(
        champion_stats_df, store, CHAMPION_TALLIES, interval
    )


def start_rate_limit_windows(
    landing: Landing, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Publish hourly request outcomes per feed, counting each response once."""
    responses_df = deduplicate_stream(
        landing.stream_all().drop("request_key", "body"), ["feed", "response_id"]
    )
    return _publish_complete_output(
        hourly_response_counts(responses_df), store, RATE_LIMIT_WINDOWS, interval
    )


def start_ladder_peaks(
    landing: Landing, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Track each player's latest and peak points. Min and max are unaffected by duplicates and arrival order."""
    entries_df = ladder_entries(judge_ladders(accepted(landing.stream(LADDER_FEED))))
    earliest_first = -unix_micros("regDate")
    peaks_df = (
        entries_df.filter(col("leaguePoints").isNotNull())
        .groupBy("summonerId")
        .agg(
            F.min("regDate").alias("first_seen"),
            F.max("regDate").alias("last_seen"),
            max_by("leaguePoints", struct("regDate", "leaguePoints")).alias(
                "latest_points"
            ),
            F.max("leaguePoints").alias("peak_points"),
            max_by("regDate", struct("leaguePoints", earliest_first)).alias("peak_at"),
        )
    )
    return start(
        peaks_df, store, LADDER_PEAKS, _peak_log(store).append, "update", interval
    )


def read_ladder_peaks(store: Store) -> DataFrame:
    return _peak_log(store).read()


def start_play_sessions(
    landing: Landing, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Stream the header table under ``landing`` and maintain the aggregates for :func:`read_play_sessions`.

    Spark's session windows would need a watermark, or rewrite every session with each batch. Aggregating
    by player and hour avoids both: a late match updates one row, which may merge two sessions.
    """
    slots_df = play_slots(landing.stream(HEADERS, schemas.HEADERS_SCHEMA))
    return start(
        slots_df, store, PLAY_SLOTS, _slot_log(store).append, "update", interval
    )


def read_play_sessions(store: Store) -> DataFrame:
    """Return every player's sessions as of the last micro-batch, including open sessions."""
    return play_sessions(_slot_log(store).read())


def _publish_complete_output(
    totals: DataFrame, store: Store, name: str, interval: str | None
) -> StreamingQuery:
    """Start a query in complete output mode that rewrites the result on each micro-batch.

    Only for aggregations whose key cardinality is bounded by champions or time windows, not by input volume.
    """
    return start(
        totals,
        store,
        name,
        lambda batch_df, _: store.result(name).write(batch_df),
        "complete",
        interval,
    )


def _peak_log(store: Store) -> UpdateLog:
    return UpdateLog(store.root / "live" / LADDER_PEAKS, ("summonerId",))


def _slot_log(store: Store) -> UpdateLog:
    return UpdateLog(store.root / "live" / PLAY_SLOTS, ("puuid", "slot"))
