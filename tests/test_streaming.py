"""Test that streaming results match their batch equivalents across restarts, replayed batches and late data."""

import json
from collections import defaultdict
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from matchlytics import schemas
from matchlytics.plans import publishing, roster
from matchlytics.plans.widening import read_extra_values
from matchlytics.queries import streams
from matchlytics.queries.sql import get_query_sql
from matchlytics.sources.landing import (
    FEEDS,
    LADDER_FEED,
    MATCH_FEED,
    MATCH_LIST_FEED,
    PROFILE_FEED,
    Landing,
)
from matchlytics.sources.store import HEADERS, PARTICIPANTS
from matchlytics.streaming import ingest, live, runtime
from tests.builders import (
    at,
    make_dataframe,
    make_match_document,
    epoch_millis,
    response,
    responses,
    collect_sorted_rows,
)
from tests.compare import assert_same_rows, assert_same_table, run_sql, table_to_tuples


def snapshot(day, points):
    return response(
        day,
        "north",
        {"entries": [{"summonerId": "a", "leaguePoints": points}]},
        fetched_at=at(days=day),
    )


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def deliver(spark, landing, store):
    """Return a helper that writes rows to the landing zone and runs a streaming query over them.

    The first run fails after writing its micro-batch but before committing it, so the restart must replay that batch.
    """

    def start_with_failure(stream_df, store, name, on_batch, *args, **kwargs):
        def write_then_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            raise RuntimeError("stopped before the batch was committed")

        return runtime.start(stream_df, store, name, write_then_fail, *args, **kwargs)

    def run_with_replay(start_query, feed, *rows, schema=schemas.RESPONSE_SCHEMA):
        landing.write(feed, make_dataframe(spark, schema, rows))
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped before"
        ):
            patch.setattr(ingest, "start", start_with_failure)
            patch.setattr(live, "start", start_with_failure)
            start_query(landing, store).awaitTermination()
        start_query(landing, store).awaitTermination()

    return run_with_replay


def test_match_ingest_stores_each_match_once_regardless_of_lateness(
    spark, store, deliver
):
    store.profiles.write(
        make_dataframe(spark, schemas.PROFILES_SCHEMA, [{"puuid": "p0"}])
    )
    deliver(
        ingest.start_match_ingest,
        MATCH_FEED,
        response(1, "a", make_match_document("a")),
        response(2, "x", "{"),
    )
    revised_response = response(
        3,
        "a",
        make_match_document("a", [f"other{n}" for n in range(10)]),
        fetched_at=at(days=-900),
    )
    late_response = response(4, "b", make_match_document("b"), fetched_at=at(days=-900))
    deliver(ingest.start_match_ingest, MATCH_FEED, revised_response, late_response)
    assert collect_sorted_rows(store.headers.read(), "matchId") == [("a",), ("b",)]
    assert collect_sorted_rows(store.participants.read(), "matchId", "puuid") == [
        (m, f"p{n}") for m in "ab" for n in range(10)
    ]
    assert store.rejects(MATCH_FEED).read().count() == 1
    assert store.result(publishing.CHAMPION_TABLE).read().count() == 2


def test_profile_ingest_keeps_latest_profile_when_responses_arrive_out_of_order(
    store, deliver
):
    deliver(
        ingest.start_profile_ingest,
        PROFILE_FEED,
        response(9, "later key", {"puuid": "p", "name": "new"}),
    )
    deliver(
        ingest.start_profile_ingest,
        PROFILE_FEED,
        response(8, "first key", {"puuid": "p", "name": "old"}),
    )
    assert collect_sorted_rows(
        store.profiles.read(), "puuid", "summonerId", "name"
    ) == [("p", "first key", "new")]
    assert collect_sorted_rows(store.result(roster.PLAYER_LOOKUP).read()) == [
        ("p", "new")
    ]


def test_discovery_enqueues_each_match_id_once(spark, store, deliver):
    store.headers.write(
        make_dataframe(spark, schemas.HEADERS_SCHEMA, [{"matchId": "stored"}])
    )
    deliver(
        ingest.start_match_discovery, MATCH_LIST_FEED, response(1, "q", ["a", "stored"])
    )
    deliver(
        ingest.start_match_discovery,
        MATCH_LIST_FEED,
        response(2, "p", ["b", "a"], fetched_at=at(days=-900)),
    )
    assert collect_sorted_rows(ingest.fetch_queue(store).read()) == [
        ("a", "q"),
        ("b", "p"),
    ]


def test_champion_tallies_count_each_match_once(store, deliver):
    first_match = response(1, "a", make_match_document("a"))
    deliver(live.start_champion_tallies, MATCH_FEED, first_match, first_match)
    unranked_match = response(4, "c", make_match_document("c", queue=450))
    refetched_match = response(2, "a", make_match_document("a"))
    second_match = response(3, "b", make_match_document("b"))
    deliver(
        live.start_champion_tallies,
        MATCH_FEED,
        refetched_match,
        second_match,
        unranked_match,
    )
    tallies_df = store.result(live.CHAMPION_TALLIES).read()
    assert collect_sorted_rows(tallies_df.filter("teamPosition = 'JUNGLE'")) == [
        ("JUNGLE", 2, 2, 2, 0.25),
        ("JUNGLE", 7, 2, 0, 1.5),
    ]


def test_rate_limit_windows_include_late_rows_and_ignore_duplicates(
    landing, store, deliver
):
    for feed in FEEDS:
        landing.folder(feed).create()
    throttled_response = response(1, "k", None, 429, at(hours=1))
    deliver(
        live.start_rate_limit_windows,
        LADDER_FEED,
        throttled_response,
        response(2, "k", None, 200, at(days=900)),
    )
    null_status_response = response(3, "k", None, None, at(hours=2, microseconds=-1))
    deliver(
        live.start_rate_limit_windows,
        LADDER_FEED,
        throttled_response,
        null_status_response,
    )
    assert collect_sorted_rows(store.result(live.RATE_LIMIT_WINDOWS).read()) == [
        (LADDER_FEED, at(hours=1), 0, 1, 1, 0.5),
        (LADDER_FEED, at(days=900), 1, 0, 0, 0.0),
    ]


def test_late_snapshot_updates_peak_but_not_latest_points(store, deliver):
    deliver(live.start_ladder_peaks, LADDER_FEED, snapshot(5, 90), snapshot(9, 40))
    deliver(live.start_ladder_peaks, LADDER_FEED, snapshot(2, 90), snapshot(1, 10))
    assert collect_sorted_rows(live.read_ladder_peaks(store)) == [
        ("a", at(days=1), at(days=9), 40, 90, at(days=2))
    ]


def test_late_match_merges_two_sessions(store, deliver):
    def make_header(minute):
        return {
            "matchId": f"m{minute}",
            "participants": "a,BOT",
            "gameStartTimestamp": epoch_millis(minutes=minute),
        }

    deliver(
        live.start_play_sessions,
        HEADERS,
        make_header(10),
        make_header(130),
        make_header(191),
        schema=schemas.HEADERS_SCHEMA,
    )
    assert live.read_play_sessions(store).count() == 3
    deliver(
        live.start_play_sessions,
        HEADERS,
        make_header(70),
        schema=schemas.HEADERS_SCHEMA,
    )
    assert collect_sorted_rows(live.read_play_sessions(store)) == [
        ("a", at(minutes=10), at(minutes=130), 3),
        ("a", at(minutes=191), at(minutes=191), 1),
    ]


def test_stream_with_trigger_interval_stays_active_and_processes_new_files(
    spark, landing, store
):
    landing.folder(LADDER_FEED).create()
    query = live.start_ladder_peaks(landing, store, interval="1 second")
    try:
        for day in (1, 2):
            landing.write(LADDER_FEED, responses(spark, snapshot(day, points=day)))
            query.processAllAvailable()
        assert query.isActive
        assert collect_sorted_rows(
            live.read_ladder_peaks(store), "first_seen", "latest_points"
        ) == [(at(days=1), 2)]
    finally:
        query.stop()


def test_truncated_line_is_rejected_and_remaining_lines_are_ingested(
    spark, store, tmp_path
):
    landing = Landing(spark, str(tmp_path), "json")
    lines = [
        json.dumps(response(n, m, make_match_document(m)), default=datetime.isoformat)
        for n, m in enumerate("abc")
    ]
    # Deliberately truncate the second line.
    lines[1] = lines[1][:200]
    landing.folder(MATCH_FEED).create()
    (tmp_path / f"{MATCH_FEED}.json" / "hour.json").write_text("\n".join(lines))
    ingest.start_match_ingest(landing, store).awaitTermination()
    assert collect_sorted_rows(store.headers.read(), "matchId") == [("a",), ("c",)]
    assert collect_sorted_rows(store.rejects(MATCH_FEED).read(), "body", "reason") == [
        (lines[1], "damaged_line")
    ]
    assert collect_sorted_rows(landing.read(MATCH_FEED), "request_key") == [
        ("a",),
        ("c",),
    ]


def test_widening_stream_preserves_field_whose_type_changes_across_restarts(
    store, deliver
):
    for index, value in enumerate([True, 2.5, ["x"]]):
        document = make_match_document(f"m{index}")
        document["info"]["participants"][0].update(
            {"mood": value, f"since{index}": "new"}
        )
        deliver(
            partial(ingest.start_match_ingest, widen=True),
            MATCH_FEED,
            response(index, f"m{index}", document),
        )
    assert store.participants.read_wide().columns[-4:] == [
        "mood",
        "since0",
        "since1",
        "since2",
    ]
    assert collect_sorted_rows(
        read_extra_values(store, PARTICIPANTS)
        .filter("field = 'mood'")
        .drop("puuid", "field")
    ) == [
        ("m0", "boolean", None, "true"),
        ("m1", "number", 2.5, None),
        ("m2", "array", None, None),
    ]


def test_widening_stream_preserves_all_undeclared_values(spark, data_dir):
    # Compare only matches whose valid documents are identical; on conflict, the stream keeps the first to arrive.
    consistent_matches_sql = f"""
        SELECT matchId FROM ({get_query_sql("_judged_matches")})
        WHERE reason IS NULL GROUP BY matchId HAVING count(DISTINCT doc) = 1
    """
    documents_sql = f"FROM ({get_query_sql('_first_documents')}) ANTI JOIN match_result USING (matchId)"
    expected_sql = f"WITH documents AS ({documents_sql} WHERE matchId IN ({consistent_matches_sql})) FROM ({get_query_sql('_landed_player_extras')})"
    actual_df = streams.widen_matches_stream(spark, data_dir)
    actual_df = actual_df.join(
        spark.createDataFrame(run_sql(data_dir, consistent_matches_sql)),
        "matchId",
        "left_semi",
    )
    assert_same_table(actual_df, run_sql(data_dir, expected_sql))


def test_streaming_match_ingest_equals_batch_ingest(spark, sample_dir):
    expected_sql = f"""
        SELECT matchId, queueId, participant_rows, matchId NOT IN (SELECT matchId FROM match_result) AS added
        FROM ({get_query_sql("ingest_match_headers")}) JOIN ({get_query_sql("resume_match_ingest")}) USING (matchId)
    """
    assert_same_table(
        streams.ingest_matches_stream(spark, sample_dir),
        run_sql(sample_dir, expected_sql),
    )


def test_streaming_tallies_equal_batch_aggregation_of_first_documents(
    spark, sample_dir
):
    expected_sql = f"""
        WITH documents AS ({get_query_sql("_first_documents")})
        SELECT teamPosition, championId, count(*) AS games, count(*) FILTER (win) AS wins, avg(kda) AS kda
        FROM ({get_query_sql("_participant_rows")})
        WHERE teamPosition IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY') AND championId IS NOT NULL
        GROUP BY ALL
    """
    assert_same_table(
        streams.champion_tallies_stream(spark, sample_dir),
        run_sql(sample_dir, expected_sql),
    )


def test_streaming_roster_ingest_equals_batch_ingest(spark, data_dir):
    def select_rows(columns, source_sql):
        return table_to_tuples(
            run_sql(data_dir, f"SELECT {columns} FROM ({source_sql})")
        )

    result_df = streams.ingest_roster_stream(spark, data_dir)
    profile_rows = collect_sorted_rows(
        result_df.filter("source = 'summoners_puuid'").drop("source")
    )
    assert_same_rows(
        profile_rows,
        select_rows(
            "puuid, regDate, name, NULL, summonerLevel",
            get_query_sql("upsert_profiles"),
        ),
    )

    # When landed responses conflict for a new key, the stream keeps the first to arrive.
    ladder_rows = collect_sorted_rows(
        result_df.filter("source = 'summoners'").drop("source")
    )
    columns = "summonerId, regDate, summonerName, leaguePoints, NULL"
    stored_rows = set(select_rows(columns, "FROM summoners"))
    landed_rows = set(select_rows(columns, get_query_sql("read_ladder")))
    assert_same_rows(
        [row[:2] for row in ladder_rows],
        select_rows("summonerId, regDate", get_query_sql("ingest_ladder")),
    )
    assert stored_rows <= set(ladder_rows) <= stored_rows | landed_rows


def test_discovery_enqueues_each_new_match_once_with_a_player_who_listed_it(
    spark, data_dir
):
    listed_matches_sql = (
        f"FROM (SELECT unnest(ids) AS matchId, puuid FROM ({get_query_sql('_polls')}))"
    )
    puuids_by_match = defaultdict(set)
    for match_id, puuid in table_to_tuples(
        run_sql(
            data_dir, f"{listed_matches_sql} ANTI JOIN match_result USING (matchId)"
        )
    ):
        puuids_by_match[match_id].add(puuid)
    queued_rows = collect_sorted_rows(
        streams.discover_match_ids_stream(spark, data_dir)
    )
    assert [match_id for match_id, _ in queued_rows] == sorted(puuids_by_match)
    assert all(puuid in puuids_by_match[match_id] for match_id, puuid in queued_rows)
