"""Test that schema widening preserves undeclared values regardless of type or when they first appear.

All payloads are synthetic.
"""

import json

import pytest

from matchlytics import schemas
from matchlytics.ingest import drift
from matchlytics.plans import roster
from matchlytics.plans.match_ingest import ingest_matches
from matchlytics.plans.widening import read_extra_values
from matchlytics.sources.store import LADDER, PARTICIPANTS, PROFILES
from tests.builders import (
    at,
    make_match_document,
    response,
    responses,
    collect_sorted_rows,
)


def ingest(store, match_id, extra_fields, **kwargs):
    document = make_match_document(match_id)
    document["info"]["participants"][0].update(extra_fields)
    ingest_matches(
        store, responses(store.spark, response(1, match_id, document)), **kwargs
    )


def test_type_mismatches_are_stored_in_side_table_and_counted(store, caplog):
    ingest(store, "a", {"f": True, "g": 1, "h": 1.5, "t": "text"}, widen=True)
    mismatched_fields = {"f": 2, "g": "x", "h": 2**62 + 1, "t": {"deep": [1]}}
    ingest(store, "b", mismatched_fields)
    assert collect_sorted_rows(
        store.participants.read_wide().filter("puuid = 'p0'"),
        "matchId",
        *mismatched_fields,
    ) == [
        ("a", True, 1.0, 1.5, "text"),
        ("b", None, None, 2.0**62, '{"deep":[1]}'),
    ]
    mismatch_rows = collect_sorted_rows(store.misfits(PARTICIPANTS).read())
    assert [(*key, json.loads(raw_json)) for *key, raw_json in mismatch_rows] == [
        ("b", "p0", *item) for item in mismatched_fields.items()
    ]
    assert "4 values do not fit" in caplog.text


def test_field_with_case_insensitive_name_collision_is_preserved_without_new_column(
    store,
):
    ingest(store, "a", {"MATCHID": 7, "a.b `c`": "odd"}, widen=True)
    assert store.participants.read_wide().columns == [
        *schemas.PARTICIPANTS_SCHEMA.names,
        "a.b `c`",
    ]
    extra_values = collect_sorted_rows(
        read_extra_values(store, PARTICIPANTS), "field", "number_value", "text_value"
    )
    assert extra_values == [("MATCHID", 7.0, None), ("a.b `c`", None, "odd")]


def test_column_inference_has_no_field_limit(spark):
    extras_df = spark.range(12_000).selectExpr(
        f"map('field' || id, '1') AS {schemas.EXTRAS_COLUMN}"
    )
    assert len(drift.infer_new_columns(extras_df, [])) == 12_000


def test_extra_fields_are_set_only_by_first_response_for_new_player(spark, store):
    def upsert(*bodies):
        response_rows = (
            response(n, "key", body, fetched_at=at(hours=n))
            for n, body in enumerate(bodies)
        )
        roster.upsert_profiles(store, responses(spark, *response_rows), widen=True)

    upsert(
        {"puuid": "old"},
        {"puuid": "p", "tier": "gold"},
        {"puuid": "p", "tier": "iron", "late": 1},
    )
    upsert(
        {"puuid": "old", "tier": "tin"},
        {"puuid": "p", "name": "Ann"},
        {"puuid": "q", "tier": 3},
    )
    assert collect_sorted_rows(store.profiles.read(), "puuid", "name") == [
        ("old", None),
        ("p", "Ann"),
        ("q", None),
    ]
    assert collect_sorted_rows(read_extra_values(store, PROFILES)) == [
        ("p", "tier", "string", None, "gold"),
        ("q", "tier", "number", 3.0, None),
    ]
