"""End-to-end job tests covering initial runs, reruns and recovery after a failure."""

import json
from datetime import UTC, datetime

import pytest

from matchlytics import cli, schemas
from matchlytics.plans import publishing, roster, running_totals
from matchlytics.plans.match_ingest import ingest_matches
from matchlytics.plans.refresh import refresh
from matchlytics.queries.matches import refresh_matches
from matchlytics.queries.sql import get_query_sql
from matchlytics.sources.store import Store
from tests.builders import (
    at,
    make_dataframe,
    make_match_document,
    match_rows,
    response,
    responses,
    collect_sorted_rows,
    write_tables,
)
from tests.compare import assert_same_table, run_sql

PLAYERS = [f"p{slot}" for slot in range(10)]


def write_raw_responses(
    folder, players=PLAYERS, match_ids=tuple(f"m{n}" for n in range(35)), day=0
):
    """Write one day of raw responses: a ladder and profiles for ``players``, and matches with all ten default players."""
    fetch_kwargs = {"fetched_at": at(days=day)}
    entries = [{"summonerId": f"s-{player}", "leaguePoints": 100} for player in players]
    profiles = {
        f"s-{player}": {"puuid": player, "name": player.upper()} for player in players
    }
    match_lists = [
        match_ids[start : start + 5] for start in range(0, len(match_ids), 5)
    ]
    return write_tables(
        folder,
        ladder_responses=[response(day, "north", {"entries": entries}, **fetch_kwargs)],
        profile_responses=[
            response(n, *key_and_body, **fetch_kwargs)
            for n, key_and_body in enumerate(profiles.items())
        ],
        match_list_responses=[
            response(n, players[0], ids, **fetch_kwargs)
            for n, ids in enumerate([*match_lists, ["unanswered"]])
        ],
        match_responses=[
            response(n, m, make_match_document(m), **fetch_kwargs)
            for n, m in enumerate([*match_ids, "unrequested"])
        ],
    )


def read_all_outputs(store):
    result_names = (
        roster.RANKING_TABLE,
        roster.PLAYER_LOOKUP,
        *publishing.CHAMPION_RESULT_TABLES,
    )
    outputs = [
        *store.tables.values(),
        *map(store.export, publishing.EXPORTS),
        *map(store.result, result_names),
    ]
    return [collect_sorted_rows(output.read()) for output in outputs] + [
        collect_sorted_rows(store.player_folders.read_all())
    ]


@pytest.fixture(scope="module")
def landing_dir(tmp_path_factory):
    return write_raw_responses(tmp_path_factory.mktemp("landing"))


@pytest.fixture(scope="module")
def finished(spark, landing_dir, tmp_path_factory):
    """Return a store populated by one uninterrupted initial run."""
    store = Store(spark, str(tmp_path_factory.mktemp("finished") / "store"))
    cli.main(
        [
            "refresh",
            "--landing",
            landing_dir,
            "--store",
            store.root.path,
            "--run-time",
            "2024-03-04T09:00+09:00",
        ]
    )
    return store


def test_incremental_refresh_updates_cohort_and_adds_only_new_matches(
    spark, store, landing_dir, tmp_path
):
    refresh(spark, landing_dir, store.root.path, cohort_size=2)
    next_day_dir = write_raw_responses(
        tmp_path / "next", players=["p1", "p2"], match_ids=["m0", "late"], day=1
    )
    refresh(spark, next_day_dir, store.root.path, cohort_size=2)
    assert collect_sorted_rows(store.result(roster.PLAYER_LOOKUP).read()) == [
        ("p1", "P1"),
        ("p2", "P2"),
    ]
    assert [store.player_folders.read(player).count() for player in PLAYERS[:4]] == [
        35,
        36,
        36,
        0,
    ]
    assert collect_sorted_rows(store.result(publishing.CHAMPION_BAN_TABLE).read()) == [
        (102, 1.0),
        (103, 1.0),
    ]
    assert collect_sorted_rows(
        publishing.read_best_champions(store), "teamPosition", "count"
    ) == [("JUNGLE", 36), ("MIDDLE", 36)]
    for name in (
        roster.RANKING_TABLE,
        roster.PLAYER_LOOKUP,
        *publishing.CHAMPION_RESULT_TABLES,
    ):
        json_df = store.json_result(name).load().drop("encoded", "last_updated")
        assert collect_sorted_rows(json_df) == collect_sorted_rows(
            store.result(name).read()
        )


def test_refresh_rejects_unknown_job(spark, store, landing_dir):
    with pytest.raises(ValueError, match="ladder"):
        refresh(spark, landing_dir, store.root.path, ["ladder"])


def test_match_job_ranks_existing_and_new_rows(spark, data_dir):
    started_at = datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S")
    top_champions_df = refresh_matches(spark, data_dir)
    assert_same_table(
        top_champions_df.drop("last_updated"),
        run_sql(data_dir, get_query_sql("_refreshed_best_champions")),
    )
    [(last_updated,)] = top_champions_df.select("last_updated").distinct().collect()
    assert started_at <= last_updated <= datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S")


def test_running_totals_skip_replayed_batch(spark, store):
    def make_batch(*rows):
        return make_dataframe(
            spark,
            schemas.PARTICIPANTS_SCHEMA,
            [{"puuid": puuid, "soloKills": kills} for puuid, kills in rows],
        )

    batches = [
        make_batch(("a", None), ("b", None)),
        make_batch(("a", 2), ("c", 1)),
        make_batch(("a", 3), ("b", None)),
    ]
    for batch_id in (0, 1, 1, 2, 1):
        running_totals.add_batch_to_totals(store, batches[batch_id], batch_id)
    totals = collect_sorted_rows(
        running_totals.read_totals(store), "puuid", "count", "soloKills"
    )
    assert totals == [("a", 3, 5), ("b", 2, None), ("c", 1, 1)]


def test_running_totals_reject_gap_in_batch_ids(spark, store):
    batch_df = make_dataframe(spark, schemas.PARTICIPANTS_SCHEMA, [{"puuid": "a"}])
    running_totals.add_batch_to_totals(store, batch_df, 0)
    with pytest.raises(running_totals.BatchGapError):
        running_totals.add_batch_to_totals(store, batch_df, 2)


def test_ingest_recovers_running_totals_after_failure_between_writes(spark, store):
    def ingest(*match_ids, **options):
        raw_df = responses(
            spark,
            *(response(n, m, make_match_document(m)) for n, m in enumerate(match_ids)),
        )
        ingest_matches(store, raw_df, **options)

    ingest("a")
    running_totals.initialize_totals(store)
    with pytest.raises(ZeroDivisionError):
        ingest("a", "b", between_writes=lambda: 1 / 0)
    ingest("a", "b", "c")
    assert collect_sorted_rows(
        running_totals.read_totals(store), "puuid", "count", "soloKills"
    ) == [(p, 3, 3) for p in PLAYERS]


def test_daily_job_reads_only_new_ladder_files_and_quarantines_corrupt_records(
    spark, store, tmp_path
):
    def write_ladder_file(day):
        ladder = {"entries": [{"summonerId": "s", "leaguePoints": day}]}
        line = json.dumps(
            response(day, "north", ladder) | {"fetched_at": at(days=day).isoformat()}
        )
        path = tmp_path / "ladder_responses.json" / f"day{day}" / "responses.json"
        path.parent.mkdir(parents=True)
        # Truncate the first line to simulate a corrupt record.
        path.write_text(f"{line[:-9]}\n{line}\n")
        return path

    (tmp_path / "profile_responses.json").mkdir()
    processed_file = write_ladder_file(5)
    refresh(spark, str(tmp_path), store.root.path, ["roster"], file_format="json")
    processed_file.write_text(
        processed_file.read_text().replace(r"\"s\"", r"\"read again\"")
    )
    write_ladder_file(1)
    refresh(spark, str(tmp_path), store.root.path, ["roster"], file_format="json")
    assert collect_sorted_rows(store.ladder.read(), "summonerId", "leaguePoints") == [
        ("s", 1),
        ("s", 5),
    ]
    assert set(
        collect_sorted_rows(store.rejects("ladder_responses").read(), "reason")
    ) == {("damaged_line",)}


def test_rebuilding_one_patch_preserves_other_patches(spark, store):
    def publish(versions, champion, matches=30):
        headers = [
            {"matchId": f"{v}-{n}", "gameVersion": v}
            for v in versions
            for n in range(matches)
        ]
        participants = [
            row
            for header in headers
            for row in match_rows(header["matchId"], ["a"], champions=[champion])
        ]
        tables = make_dataframe(
            spark, schemas.PARTICIPANTS_SCHEMA, participants
        ), make_dataframe(spark, schemas.HEADERS_SCHEMA, headers)
        return collect_sorted_rows(
            publishing.publish_patch_rankings(store, *tables), "patch", "championId"
        )

    assert publish(["3.1.5", "3.10.5"], champion=1) == [("3.1", 1), ("3.10", 1)]
    assert publish(["3.10.5"], champion=2) == [("3.1", 1), ("3.10", 2)]
    assert publish(["3.1.5"], champion=1, matches=29) == [("3.10", 2)]
    assert publish(["3.1.5"], champion=3) == [("3.1", 3), ("3.10", 2)]
