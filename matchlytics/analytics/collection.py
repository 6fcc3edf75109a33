"""Data collection monitoring: pending requests, throttling, missed matches and partially stored matches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_overlap,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    max_by,
    split,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from matchlytics.functions.numbers import share_of_group
from matchlytics.functions.times import to_utc_date, truncate_to_hour
from matchlytics.ingest.match_lists import polls
from matchlytics.ingest.matches import (
    flatten_match_header,
    judge_matches,
    pruned_match_schema,
)
from matchlytics.ingest.responses import (
    RESPONSE_ORDER,
    accepted,
    route_for_status,
    filter_valid_responses,
)
from matchlytics.operators.joins import SizedFrame
from matchlytics.operators.selection import last_per_key
from matchlytics.operators.timeline import Timeline
from matchlytics.rules import IDS_PER_POLL, MATCH_SIZE, RANKED_QUEUE, STATUS_OK
from matchlytics.schemas import HEADERS_SCHEMA


def pending_requests(responses: DataFrame) -> DataFrame:
    """Return the requests per ``feed`` whose latest attempt was throttled or failed. Response bodies are not read."""
    request_cols = ["feed", "request_key"]
    sort_key = struct(*RESPONSE_ORDER)
    latest_accepted = (
        accepted(responses)
        .groupBy(*request_cols)
        .agg(F.max(sort_key).alias("answered"))
    )
    return (
        responses.filter(~col("status").eqNullSafe(STATUS_OK))
        .join(SizedFrame.saved(latest_accepted).join_side, request_cols, "left")
        .filter(col("answered").isNull() | (sort_key > col("answered")))
        .select(*request_cols, *RESPONSE_ORDER, "status")
        .dropDuplicates(["feed", "response_id"])
        .groupBy(*request_cols)
        .agg(
            count("*").alias("attempts"),
            F.min("fetched_at").alias("waiting_since"),
            max_by("status", sort_key).alias("last_status"),
        )
        .withColumn("route", route_for_status(col("last_status")))
    )


def hourly_response_counts(responses: DataFrame) -> DataFrame:
    """Count accepted, throttled and failed responses per ``feed`` and UTC hour. The input must be deduplicated."""
    route = route_for_status(col("status"))
    throttled_count = count_if(route == "retry")
    return responses.groupBy(
        "feed", truncate_to_hour("fetched_at").alias("window_start")
    ).agg(
        count_if(route == "accept").alias("accepted"),
        throttled_count.alias("throttled"),
        count_if(route == "error").alias("failed"),
        (throttled_count / count("*")).alias("throttled_share"),
    )


def daily_error_counts(validation_results: DataFrame) -> DataFrame:
    """Count one feed's responses per UTC day and ``reason`` (null if valid), with each reason's daily share."""
    return (
        validation_results.select(
            "response_id", to_utc_date("fetched_at").alias("day"), "reason"
        )
        .distinct()
        .groupBy("day", "reason")
        .agg(count("*").alias("responses"), F.min("response_id").alias("example_id"))
        .withColumn("share", share_of_group("responses", Window.partitionBy("day")))
    )


def find_polling_gaps(
    match_lists: DataFrame, ids_per_poll: int = IDS_PER_POLL
) -> DataFrame:
    """Count each player's polls that returned a full page of new IDs, meaning matches may have been missed."""
    polled_players = accepted(match_lists).select(col("request_key").alias("puuid"))
    timeline = Timeline.of(
        polls(match_lists, count=ids_per_poll).distinct(),
        "puuid",
        RESPONSE_ORDER,
        polled_players,
    )
    previous_poll = get("previous", 0)
    is_gap = (array_size("ids") == ids_per_poll) & ~arrays_overlap(
        "ids", previous_poll["ids"]
    )
    interval_micros = unix_micros("fetched_at") - unix_micros(
        previous_poll["fetched_at"]
    )
    return (
        timeline.with_previous("previous", struct("ids", "fetched_at"))
        .rows.groupBy("puuid")
        .agg(
            count("*").alias("polls"),
            count_if(is_gap).alias("gaps"),
            F.max(interval_micros).alias("micros"),
        )
        .select(
            "puuid",
            "polls",
            "gaps",
            expr("micros div 1000000").alias("longest_wait_seconds"),
        )
    )


def match_ingestion_status(
    match_lists: DataFrame, match_responses: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return the poll count, fetch attempts and ingestion status (``fate``) of every polled match ID.

    Each feed is aggregated to one row per match before the joins, and response bodies are never shuffled.
    """
    poll_stats = (
        polls(match_lists)
        .distinct()
        .select(explode("ids").alias("matchId"), "fetched_at")
        .groupBy("matchId")
        .agg(count("*").alias("polls"), F.min("fetched_at").alias("first_listed"))
    )
    attempt_stats = (
        judge_matches(match_responses, pruned_match_schema())
        .select(
            col("request_key").alias("matchId"), *RESPONSE_ORDER, "status", "reason"
        )
        .distinct()
        .groupBy("matchId")
        .agg(
            count("*").alias("attempts"),
            F.min(when(col("reason").isNull(), col("fetched_at"))).alias("first_valid"),
            max_by("status", struct(*RESPONSE_ORDER)).alias("last_status"),
        )
    )
    route = route_for_status(col("last_status"))
    ingestion_status = (
        when(col("stored"), "stored")
        .when(col("first_valid").isNotNull(), "fetched")
        .when(col("attempts").isNull(), "unrequested")
        .when(route == "accept", "invalid")
        .when(route == "retry", "throttled")
        .otherwise("failed")
    )
    attempts = zeroifnull("attempts").alias("attempts")
    return (
        poll_stats.join(attempt_stats, "matchId", "left")
        .join(headers.select("matchId", lit(True).alias("stored")), "matchId", "left")
        .select(
            "matchId",
            "polls",
            "first_listed",
            attempts,
            "first_valid",
            ingestion_status.alias("fate"),
        )
    )


def find_header_changes(match_responses: DataFrame, headers: DataFrame) -> DataFrame:
    """Diff each stored header against the match's latest valid response, returning changed fields as strings.

    Stored rows are immutable, so this is the only place where upstream corrections are visible.
    """
    compare_cols = [name for name in HEADERS_SCHEMA.names if name != "matchId"]
    valid_responses = filter_valid_responses(
        judge_matches(accepted(match_responses), pruned_match_schema())
    )
    latest_headers = last_per_key(
        flatten_match_header(valid_responses, *RESPONSE_ORDER),
        ["matchId"],
        RESPONSE_ORDER,
    )
    stack_args = ", ".join(
        f"'{name}', string(stored.{name}), string(landed.{name})"
        for name in compare_cols
    )
    return (
        headers.alias("stored")
        .join(SizedFrame.saved(latest_headers).join_side.alias("landed"), "matchId")
        .selectExpr(
            "matchId",
            "response_id",
            f"stack({len(compare_cols)}, {stack_args}) AS (field, stored, landed)",
        )
        .filter(~col("stored").eqNullSafe(col("landed")))
    )


def audit_matches(headers: DataFrame, participants: DataFrame) -> DataFrame:
    """Reconcile headers with participants, returning inconsistent matches and the first failed check as ``problem``.

    The tables are unioned and aggregated instead of joined, so a skewed match never sends all its rows to one task.
    """
    header_players = headers.select(
        "matchId", "queueId", explode_outer(split("participants", ",")).alias("puuid")
    )
    stored_players = participants.select("matchId", "puuid", lit(True).alias("stored"))
    match_counts = (
        header_players.withColumn("listed", lit(True))
        .unionByName(stored_players, allowMissingColumns=True)
        .groupBy("matchId", "puuid")
        .agg(*(F.max(name).alias(name) for name in ("queueId", "listed", "stored")))
        .groupBy("matchId")
        .agg(
            F.max("queueId").alias("queueId"),
            count("stored").alias("participant_rows"),
            count("listed").alias("listings"),
            count_if(col("listed").isNull()).alias("unlisted"),
        )
    )
    is_ranked = col("queueId").eqNullSafe(RANKED_QUEUE)
    row_count = col("participant_rows")
    problem = (
        when(col("listings") == 0, "no_header")
        .when(~is_ranked & (row_count > 0), "wrong_queue")
        .when(is_ranked & (row_count == 0), "no_rows")
        .when(is_ranked & (row_count != MATCH_SIZE), "row_count")
        .when(col("unlisted") > 0, "unlisted_player")
    )
    report = match_counts.select(
        "matchId", problem.alias("problem"), "queueId", "participant_rows"
    )
    return report.filter(col("problem").isNotNull())
