"""Validate match documents and flatten them into header and participant rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    exists,
    get,
    posexplode,
    transform,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from matchlytics.functions.nested import merge_structs
from matchlytics.ingest.responses import RESPONSE_ORDER, accepted, validate_responses
from matchlytics.operators.selection import first_per_key
from matchlytics.rules import MATCH_SIZE, RANKED_QUEUE, TEAM_SIZE
from matchlytics.schemas import (
    EXTRAS_COLUMN,
    GAME_FIELDS,
    PLAYER_FIELDS,
    TEXT,
    WHOLE,
    build_match_body_schema,
    build_struct,
)

TEAMS_PER_MATCH = MATCH_SIZE // TEAM_SIZE

# Participant column for each objective whose ``first`` flag is stored.
OBJECTIVE_COLUMNS = {
    "baron": "firstBaron",
    "dragon": "firstDragon",
    "inhibitor": "firstInhibitor",
    "riftHerald": "riftHerald",
}

# The minimal schema needed to identify and classify a match document.
MATCH_SUMMARY_SCHEMA = build_struct(
    metadata=build_struct(matchId=TEXT),
    info=build_struct(
        queueId=WHOLE,
        gameVersion=TEXT,
        participants=ArrayType(build_struct(teamId=WHOLE)),
        teams=ArrayType(build_struct(teamId=WHOLE)),
    ),
)


def pruned_match_schema(*field_names: str) -> StructType:
    """Prune the player schema to ``field_names`` and the fields validation needs. Omitted fields are not parsed."""
    return StructType(
        [
            field
            for field in PLAYER_FIELDS
            if field.name in ("puuid", "perks", *field_names)
        ]
    )


def judge_matches(
    responses: DataFrame, player_fields: StructType = PLAYER_FIELDS
) -> DataFrame:
    """Parse and validate match responses, setting a rejection ``reason`` on the invalid ones.

    A ranked match must have the data for all ten participant rows, so that it is never partially
    stored. Other queues only produce a header row and require only an id.
    """
    players = col("doc.info.participants")
    teams = col("doc.info.teams")
    is_ranked = col("doc.info.queueId") == RANKED_QUEUE

    def is_incomplete_player(player: Column) -> Column:
        return (
            player["puuid"].isNull()
            | player["challenges"].isNull()
            | player["perks"].isNull()
        )

    def is_incomplete_team(team: Column) -> Column:
        return _is_shorter_than(team["bans"], TEAM_SIZE) | team["objectives"].isNull()

    rejection_rules = {
        "no_header": col("doc.metadata.matchId").isNull()
        | col("doc.info.queueId").isNull(),
        "few_participants": is_ranked & _is_shorter_than(players, MATCH_SIZE),
        "incomplete_participant": is_ranked
        & exists(F.slice(players, 1, MATCH_SIZE), is_incomplete_player),
        "incomplete_teams": is_ranked
        & (
            _is_shorter_than(teams, TEAMS_PER_MATCH)
            | exists(F.slice(teams, 1, TEAMS_PER_MATCH), is_incomplete_team)
        ),
    }
    validated_df = validate_responses(
        responses, build_match_body_schema(player_fields), rejection_rules
    )
    return validated_df.withColumn("matchId", col("doc.metadata.matchId"))


def summarize_documents(responses: DataFrame) -> DataFrame:
    """Return one row per successful response, with whether its body is parseable and, if so, its match metadata."""
    validated_df = validate_responses(accepted(responses), MATCH_SUMMARY_SCHEMA)
    return validated_df.select(
        "response_id",
        "request_key",
        "fetched_at",
        col("doc").isNotNull().alias("readable"),
        "doc.metadata.matchId",
        "doc.info.queueId",
        "doc.info.gameVersion",
        array_size("doc.info.participants").alias("participant_count"),
        array_size("doc.info.teams").alias("team_count"),
    ).distinct()


def get_earliest_documents(documents: DataFrame) -> DataFrame:
    """Return the earliest document for each match. Later fetches may differ, but never replace it."""
    return first_per_key(documents, ["matchId"], RESPONSE_ORDER)


def flatten_match_header(documents: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one header row per document, for any queue. Fields in ``info`` take precedence over ``metadata``."""
    return documents.select(
        "matchId",
        array_join("doc.metadata.participants", ",").alias("participants"),
        *merge_structs(GAME_FIELDS.names, "doc.info", "doc.metadata"),
        *passthrough_columns,
    )


def explode_participants(documents: DataFrame) -> DataFrame:
    """Explode ranked matches into one row per participant, with ``slot`` (0 to 9), ``player``, ``puuid`` and ``teams``.

    A player listed twice keeps the lower slot. Deduplication happens within the row to avoid a shuffle.
    """
    players = F.slice("doc.info.participants", 1, MATCH_SIZE)
    puuids = transform(
        players, lambda player: coalesce(player["challenges"]["puuid"], player["puuid"])
    )
    return (
        documents.filter(col("doc.info.queueId") == RANKED_QUEUE)
        .withColumns({"teams": col("doc.info.teams"), "_seated": puuids})
        .select("*", posexplode(players).alias("slot", "player"))
        .withColumn("puuid", get("_seated", "slot"))
        .filter(array_position("_seated", col("puuid")) == col("slot") + 1)
        .drop("doc", "_seated")
    )


def team_fields() -> list[Column]:
    """Return a participant's ban and team objective columns. Teams and bans are matched by position, not ``teamId``."""
    team = get("teams", (col("slot") / TEAM_SIZE).cast("int"))
    ban = get(team["bans"], col("slot") % TEAM_SIZE)
    objective_flags = [
        team["objectives"][name]["first"].alias(column)
        for name, column in OBJECTIVE_COLUMNS.items()
    ]
    return [
        ban["championId"].alias("bansChampionId"),
        ban["pickTurn"].alias("pickTurn"),
        *objective_flags,
    ]


def participant_rows(documents: DataFrame) -> DataFrame:
    """Return one row per player of each ranked match, with all parsed fields. Challenge fields take precedence."""
    participants_df = explode_participants(documents)
    field_names = participants_df.schema["player"].dataType["challenges"].dataType.names
    extras = (
        [get(EXTRAS_COLUMN, "slot").alias(EXTRAS_COLUMN)]
        if EXTRAS_COLUMN in participants_df.columns
        else []
    )
    return participants_df.select(
        "matchId",
        *merge_structs(field_names, "player.challenges", "player"),
        *team_fields(),
        *extras,
    )


def _is_shorter_than(items: Column, length: int) -> Column:
    return zeroifnull(array_size(items)) < length
