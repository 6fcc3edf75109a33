"""Declared schemas for raw responses, their JSON bodies and the stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()
FLAG = BooleanType()
TIME = TimestampType()


def build_struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas`` followed by ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# One delivered API response. All four feeds share this schema.
RESPONSE_SCHEMA = build_struct(
    response_id=WHOLE,
    request_key=TEXT,
    status=IntegerType(),
    fetched_at=TIME,
    body=TEXT,
)
REJECT_SCHEMA = build_struct(RESPONSE_SCHEMA, reason=TEXT)

# Intermediate column that holds a row's undeclared fields until they are written to a table.
EXTRAS_COLUMN = "_extras"

# Game-level fields of a match document.
GAME_FIELDS = build_struct(
    gameCreation=WHOLE,
    gameDuration=WHOLE,
    gameEndTimestamp=WHOLE,
    gameId=WHOLE,
    gameMode=TEXT,
    gameName=TEXT,
    gameStartTimestamp=WHOLE,
    gameType=TEXT,
    gameVersion=TEXT,
    mapId=WHOLE,
    platformId=TEXT,
    queueId=WHOLE,
)

# Player-level fields of a match document, found on the participant or in its challenges.
# ``perks`` is a nested object; declaring it as a string preserves it as JSON.
PLAYER_FIELDS = build_struct(
    puuid=TEXT,
    teamId=WHOLE,
    championId=WHOLE,
    championName=TEXT,
    teamPosition=TEXT,
    individualPosition=TEXT,
    lane=TEXT,
    win=FLAG,
    inhibitorKills=WHOLE,
    turretKills=WHOLE,
    pentaKills=WHOLE,
    firstBloodKill=FLAG,
    firstTowerKill=FLAG,
    totalDamageDealtToChampions=WHOLE,
    totalDamageTaken=WHOLE,
    perks=TEXT,
    kda=REAL,
    damagePerMinute=REAL,
    visionScorePerMinute=REAL,
    goldPerMinute=REAL,
    gameLength=REAL,
    playedChampSelectPosition=WHOLE,
    soloKills=WHOLE,
    quickSoloKills=WHOLE,
    soloBaronKills=WHOLE,
)

# Team-level columns denormalized onto each participant row.
TEAM_COLUMNS = build_struct(
    bansChampionId=WHOLE,
    pickTurn=WHOLE,
    firstBaron=FLAG,
    firstDragon=FLAG,
    firstInhibitor=FLAG,
    riftHerald=FLAG,
)

# Response bodies and their nested structs.
LADDER_ENTRY_SCHEMA = build_struct(
    summonerId=TEXT, summonerName=TEXT, leaguePoints=WHOLE, wins=WHOLE, losses=WHOLE
)
LADDER_BODY_SCHEMA = build_struct(entries=ArrayType(LADDER_ENTRY_SCHEMA))
PROFILE_DETAIL_FIELDS = build_struct(
    name=TEXT, profileIconId=WHOLE, summonerLevel=WHOLE, revisionDate=WHOLE
)
PROFILE_BODY_SCHEMA = build_struct(PROFILE_DETAIL_FIELDS, puuid=TEXT)
MATCH_LIST_BODY_SCHEMA = ArrayType(TEXT)
OBJECTIVE_SCHEMA = build_struct(first=FLAG)
TEAM_SCHEMA = build_struct(
    bans=ArrayType(build_struct(championId=WHOLE, pickTurn=WHOLE)),
    objectives=build_struct(
        baron=OBJECTIVE_SCHEMA,
        dragon=OBJECTIVE_SCHEMA,
        inhibitor=OBJECTIVE_SCHEMA,
        riftHerald=OBJECTIVE_SCHEMA,
    ),
)

# Stored tables.
LADDER_SCHEMA = build_struct(LADDER_ENTRY_SCHEMA, regDate=TIME)
PROFILES_SCHEMA = build_struct(
    build_struct(puuid=TEXT, summonerId=TEXT), PROFILE_DETAIL_FIELDS, regDate=TIME
)
HEADERS_SCHEMA = build_struct(
    build_struct(matchId=TEXT, participants=TEXT), GAME_FIELDS
)
PARTICIPANTS_SCHEMA = build_struct(
    build_struct(matchId=TEXT), PLAYER_FIELDS, TEAM_COLUMNS
)


def build_match_body_schema(player_fields: StructType = PLAYER_FIELDS) -> StructType:
    """Build the match document schema with ``player_fields`` for every participant.

    The API moves fields between a participant and its challenges, and between metadata and info,
    so each field is declared in both places.
    """
    participant_schema = build_struct(player_fields, challenges=player_fields)
    return build_struct(
        metadata=build_struct(GAME_FIELDS, matchId=TEXT, participants=ArrayType(TEXT)),
        info=build_struct(
            GAME_FIELDS,
            participants=ArrayType(participant_schema),
            teams=ArrayType(TEAM_SCHEMA),
        ),
    )
