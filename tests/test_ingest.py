"""Ingestion tests. All documents are synthetic, and many are intentionally malformed."""

import json

import pytest

from matchlytics import schemas
from matchlytics.ingest import match_lists, matches
from matchlytics.ingest.match_batch import drop_stored_matches
from matchlytics.ingest.responses import route_responses, filter_valid_responses
from matchlytics.plans import match_ingest, roster
from matchlytics.scratch import Scratch
from matchlytics.sources.landing import LADDER_FEED, MATCH_FEED, PROFILE_FEED
from tests.builders import (
    at,
    make_dataframe,
    make_match_document,
    response,
    responses,
    collect_sorted_rows,
)


def ingest(store, *rows, **options):
    return match_ingest.ingest_matches(store, responses(store.spark, *rows), **options)


def rejects(store, feed):
    return collect_sorted_rows(store.rejects(feed).read(), "response_id", "reason")


def flatten(spark, document):
    return matches.participant_rows(
        filter_valid_responses(
            matches.judge_matches(responses(spark, response(1, "m", document)))
        )
    )


def make_modified_document(mutate, queue=420):
    document = make_match_document("m", queue=queue)
    mutate(document["info"])
    return document


def test_routes_by_status_and_retries_throttled_requests_after_ten_seconds(spark):
    raw_df = responses(
        spark,
        *(
            response(n, "k", "", status)
            for n, status in enumerate([200, 429, 204, 500, None])
        ),
    )
    routes = [
        row[1:]
        for row in collect_sorted_rows(
            route_responses(raw_df), "response_id", "route", "retry_at"
        )
    ]
    assert routes == [
        ("accept", None),
        ("retry", at(seconds=10)),
        *[("error", None)] * 3,
    ]


def test_validation_reports_first_matching_reject_reason(spark):
    cases = [
        (make_match_document("m"), None),
        (json.dumps(make_match_document("m"))[:-1], "unreadable"),
        ([make_match_document("m")], "unreadable"),
        ({"status": {"message": "no answer"}}, "no_header"),
        (
            make_modified_document(
                lambda info: info.update(queueId=None, participants=[])
            ),
            "no_header",
        ),
        (
            make_modified_document(lambda info: info["participants"].pop()),
            "few_participants",
        ),
        (
            make_modified_document(
                lambda info: info.update(participants=None, teams=None)
            ),
            "few_participants",
        ),
        (
            make_modified_document(
                lambda info: info.update(participants=None, teams=None), queue=450
            ),
            None,
        ),
        (
            make_modified_document(
                lambda info: info["participants"][9].pop("challenges")
            ),
            "incomplete_participant",
        ),
        (
            make_modified_document(
                lambda info: info["participants"][0].update(perks=None)
            ),
            "incomplete_participant",
        ),
        (
            make_modified_document(lambda info: info["participants"].insert(3, None)),
            "incomplete_participant",
        ),
        (
            make_modified_document(
                lambda info: info["participants"][0].update(perks={}, challenges={})
            ),
            None,
        ),
        (make_modified_document(lambda info: info["participants"].append({})), None),
        (make_modified_document(lambda info: info["teams"].pop()), "incomplete_teams"),
        (
            make_modified_document(lambda info: info["teams"][1]["bans"].pop()),
            "incomplete_teams",
        ),
        (
            make_modified_document(lambda info: info["teams"][0].pop("objectives")),
            "incomplete_teams",
        ),
        (
            make_modified_document(
                lambda info: info["teams"][0].update(objectives={}, bans=[None] * 5)
            ),
            None,
        ),
        (make_modified_document(lambda info: info["teams"].append({})), None),
    ]
    raw_df = responses(
        spark, *(response(n, "m", body) for n, (body, _) in enumerate(cases))
    )
    reasons = collect_sorted_rows(
        matches.judge_matches(raw_df), "response_id", "reason"
    )
    assert reasons == [(n, reason) for n, (_, reason) in enumerate(cases)]


def test_assigns_teams_and_bans_by_slot_regardless_of_team_id(spark):
    df = flatten(
        spark, make_modified_document(lambda info: info["teams"].reverse())
    ).filter("puuid IN ('p2', 'p7')")
    assert collect_sorted_rows(
        df, "puuid", "teamId", "bansChampionId", "pickTurn", "firstBaron"
    ) == [
        ("p2", 100, 108, 8, False),
        ("p7", 200, 103, 3, True),
    ]


def test_keeps_first_ten_slots_and_deduplicates_players_by_lowest_slot(spark):
    df = flatten(spark, make_match_document("m", [*"abcdefghi", "b", "eleventh"]))
    assert collect_sorted_rows(df, "puuid", "championId") == list(
        zip("abcdefghi", range(1, 10))
    )


def test_non_null_challenge_field_overrides_participant_field(spark):
    document = make_match_document("m")
    participant = document["info"]["participants"][0]
    participant.update(turretKills=1, pentaKills=2, goldPerMinute=300)
    participant["challenges"].update(turretKills=5, pentaKills=None)
    row = flatten(spark, document).filter("puuid = 'p0'").first()
    assert (row.turretKills, row.pentaKills, row.goldPerMinute) == (5, 2, 300.0)
    assert json.loads(row.perks) == participant["perks"]


def test_stores_first_valid_document_and_only_headers_for_other_queues(store):
    ingest(
        store,
        response(
            1,
            "m",
            make_modified_document(
                lambda info: info.update(gameName="broken", teams=[])
            ),
            fetched_at=at(hours=1),
        ),
        response(
            3,
            "m",
            make_modified_document(lambda info: info.update(gameName="tied, later id")),
            fetched_at=at(hours=2),
        ),
        response(
            2,
            "m",
            make_modified_document(lambda info: info.update(gameName="first valid")),
            fetched_at=at(hours=2),
        ),
        response(
            0,
            "m",
            make_modified_document(lambda info: info.update(gameName="revised")),
            fetched_at=at(hours=3),
        ),
        response(
            4,
            "casual",
            make_match_document("casual", ["a", None, "BOT", "BOT"], queue=450),
        ),
        response(5, "slow", make_match_document("slow"), status=429),
    )
    assert collect_sorted_rows(
        store.headers.read(), "matchId", "gameName", "participants"
    ) == [
        ("casual", None, "a,BOT,BOT"),
        ("m", "first valid", "p0,p1,p2,p3,p4,p5,p6,p7,p8,p9"),
    ]
    assert collect_sorted_rows(store.participants.read(), "matchId") == [("m",)] * 10
    assert rejects(store, MATCH_FEED) == [(1, "incomplete_teams"), (5, "throttled")]


def test_strict_mode_quarantines_invalid_documents_and_stores_no_matches(spark, store):
    valid = response(1, "m", make_match_document("m"))
    invalid = response(2, "n", "<html>")
    with pytest.raises(match_ingest.InvalidDocumentsError, match="1 unreadable"):
        ingest(store, valid, invalid, invalid, strict=True)
    with pytest.raises(match_ingest.InvalidDocumentsError):
        match_ingest.quarantine_matches(
            store, responses(spark, valid, invalid), strict=True
        )
    assert store.headers.read().isEmpty() and store.participants.read().isEmpty()
    assert collect_sorted_rows(store.rejects(MATCH_FEED).read(), "body", "reason") == [
        ("<html>", "unreadable")
    ]

    ingest(store, valid, response(3, "n", None, status=429), strict=True)
    assert store.headers.read().count() == 1


def test_schema_evolution_infers_types_and_later_runs_populate_added_columns(store):
    def make_response_with_fields(match_id, participant_fields, challenges):
        document = make_match_document(match_id)
        document["info"]["participants"][0].update(participant_fields)
        document["info"]["participants"][0]["challenges"].update(challenges)
        return response(len(match_id), match_id, document)

    participant_fields = {
        "pings": 3,
        "muted": True,
        "title": "12",
        "seed": 2**62 + 1,
        "score": "overridden",
    }
    ingest(
        store,
        make_response_with_fields(
            "a", participant_fields, {"score": 1, "challenges": 2}
        ),
        widen=True,
    )
    ingest(
        store,
        make_response_with_fields("bb", {"pings": 2.5, "ignored": 1}, {"muted": False}),
    )
    wide_df = store.participants.read_wide().filter("puuid = 'p0'")
    added_columns = {
        name: dtype
        for name, dtype in wide_df.dtypes
        if name not in schemas.PARTICIPANTS_SCHEMA.names
    }
    assert added_columns == dict(
        challenges="double",
        muted="boolean",
        pings="double",
        score="double",
        seed="bigint",
        title="string",
    )
    assert collect_sorted_rows(wide_df, "matchId", *sorted(added_columns)) == [
        ("a", 2.0, True, 3.0, 1.0, 2**62 + 1, "12"),
        ("bb", None, False, 2.5, None, None, None),
    ]


def test_match_lists_use_first_five_ids_and_skip_stored_matches(spark):
    match_lists_df = responses(
        spark,
        response(1, "p", ["a", None, "a", "old", "b", "sixth"]),
        response(2, "q", ["b", "c"]),
    )
    headers_df = make_dataframe(spark, schemas.HEADERS_SCHEMA, [{"matchId": "old"}])
    new_matches_df = match_lists.find_new_matches(
        match_lists.mentions(match_lists_df), headers_df, Scratch(spark)
    )
    assert collect_sorted_rows(new_matches_df) == [("a", "p"), ("b", "p"), ("c", "q")]


def test_ladder_ingest_quarantines_entries_without_id_and_keeps_valid_entries(
    spark, store
):
    entries = [
        {"summonerId": "a", "leaguePoints": 1},
        {"leaguePoints": 2},
        {"summonerId": "a", "leaguePoints": 3},
    ]
    invalid_responses = response(2, "north", "{"), response(3, "south", "", 503)
    raw_df = responses(
        spark, response(1, "north", {"entries": entries}), *invalid_responses
    )
    for batch_df in (raw_df, responses(spark), raw_df):
        roster.ingest_ladders(store, batch_df)
        assert collect_sorted_rows(
            store.ladder.read(), "summonerId", "leaguePoints", "regDate"
        ) == [("a", 1, at())]
        assert rejects(store, LADDER_FEED) == [
            (1, "entry_without_id"),
            (2, "unreadable"),
            (3, "failed"),
        ]


def test_profile_upsert_overwrites_with_null_but_keeps_original_request_key(
    spark, store
):
    roster.upsert_profiles(
        store, responses(spark, response(1, "first key", {"puuid": "p", "name": "Ann"}))
    )
    later_response = response(
        2, "second key", {"puuid": "p", "summonerLevel": 9}, fetched_at=at(days=1)
    )
    roster.upsert_profiles(
        store, responses(spark, later_response, response(3, "other", {"name": "no id"}))
    )
    assert collect_sorted_rows(store.profiles.read()) == [
        ("p", "first key", None, None, 9, None, at(days=1))
    ]
    assert rejects(store, PROFILE_FEED) == [(3, "no_puuid")]


def test_profile_upsert_applies_late_arriving_older_response(spark, store):
    roster.upsert_profiles(
        store, responses(spark, response(2, "keyA", {"puuid": "p", "name": "one"}))
    )
    late_arrival = response(
        1, "keyB", {"puuid": "p", "name": "two"}, fetched_at=at(days=-1)
    )
    for _ in range(2):
        roster.upsert_profiles(store, responses(spark, late_arrival))
        assert collect_sorted_rows(
            store.profiles.read(), "summonerId", "name", "regDate"
        ) == [("keyA", "two", at(days=-1))]


def test_batch_without_new_matches_writes_no_files(store):
    raw_responses = [
        response(n, f"m{n}", make_match_document(f"m{n}")) for n in range(20)
    ]
    added_df = ingest(store, *raw_responses)
    assert added_df.count() == 200 and len(added_df.inputFiles()) == 1
    files_before = [
        table.read().inputFiles() for table in (store.headers, store.participants)
    ]
    assert ingest(store, *raw_responses).isEmpty()
    assert [
        table.read().inputFiles() for table in (store.headers, store.participants)
    ] == files_before


def test_staging_drops_stored_matches_but_keeps_their_invalid_documents(spark):
    raw_df = responses(
        spark,
        response(1, "m", make_match_document("m")),
        response(2, "m", make_modified_document(lambda info: info["teams"].pop())),
        response(3, "m", make_match_document("answered with another match")),
        response(4, "new", make_match_document("new")),
    )
    headers_df = make_dataframe(spark, schemas.HEADERS_SCHEMA, [{"matchId": "m"}])
    assert collect_sorted_rows(
        drop_stored_matches(matches.judge_matches(raw_df), raw_df, headers_df),
        "response_id",
    ) == [(2,), (3,), (4,)]
