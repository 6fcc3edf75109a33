"""Builders for small test rows and documents. All players, matches and responses are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from matchlytics import schemas
from matchlytics.rules import POSITIONS
from matchlytics.sources.landing import FEEDS
from matchlytics.sources.store import TABLES
from tests.compare import table_to_tuples

MONDAY = datetime(2024, 3, 4, tzinfo=UTC)
SCHEMAS = {
    **dict(
        zip(
            TABLES,
            (
                schemas.LADDER_SCHEMA,
                schemas.PROFILES_SCHEMA,
                schemas.HEADERS_SCHEMA,
                schemas.PARTICIPANTS_SCHEMA,
            ),
        )
    ),
    **dict.fromkeys(FEEDS, schemas.RESPONSE_SCHEMA),
}


def at(**offset):
    return MONDAY + timedelta(**offset)


def epoch_millis(**offset):
    return round(at(**offset).timestamp() * 1000)


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))


def make_dataframe(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder, **tables):
    """Write all four tables and four feeds under ``folder``; any not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def response(response_id, key, body, status=200, fetched_at=MONDAY):
    body_text = (
        body
        if body is None or isinstance(body, str)
        else json.dumps(body, separators=(",", ":"))
    )
    return dict(
        response_id=response_id,
        request_key=key,
        status=status,
        fetched_at=fetched_at,
        body=body_text,
    )


def responses(spark, *rows):
    return make_dataframe(spark, schemas.RESPONSE_SCHEMA, rows)


def make_match_document(match_id, players=None, queue=420, start=None):
    """Build a complete match document: the first team wins, and slot n plays champion n + 1 and bans n + 101."""
    players = [f"p{slot}" for slot in range(10)] if players is None else players

    def make_participant(slot, puuid):
        return {
            "puuid": puuid,
            "teamId": 100 if slot < 5 else 200,
            "championId": slot + 1,
            "championName": f"C{slot + 1}",
            "teamPosition": POSITIONS[slot % 5],
            "win": slot < 5,
            "turretKills": slot % 3,
            "perks": {
                "styles": [{"style": 100, "selections": [{"perk": 101 + slot % 2}]}]
            },
            "challenges": {"kda": slot / 4, "soloKills": 1},
        }

    def make_team(index):
        return {
            "teamId": 100 + 100 * index,
            "bans": [
                {"championId": 101 + turn, "pickTurn": 1 + turn}
                for turn in range(5 * index, 5 * index + 5)
            ],
            "objectives": {
                name: {"first": index == 0}
                for name in ("baron", "dragon", "inhibitor", "riftHerald")
            },
        }

    return {
        "metadata": {"matchId": match_id, "participants": list(players)},
        "info": {
            "queueId": queue,
            "gameStartTimestamp": epoch_millis() if start is None else start,
            "gameVersion": "3.10.1",
            "participants": [
                make_participant(*slot_and_puuid)
                for slot_and_puuid in enumerate(players)
            ],
            "teams": [make_team(0), make_team(1)],
        },
    }


def match_rows(match_id, players, first_team_wins=True, champions=None):
    """Build the participant rows for a match; the first half of ``players`` is the first team."""
    champions = champions or range(1, len(players) + 1)
    return [
        {
            "matchId": match_id,
            "puuid": puuid,
            "teamId": 100 if 2 * slot < len(players) else 200,
            "championId": champion,
            "championName": f"C{champion}",
            "teamPosition": POSITIONS[slot % 5],
            "win": (2 * slot < len(players)) == first_team_wins,
        }
        for slot, (puuid, champion) in enumerate(zip(players, champions))
    ]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    rows = table_to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
