import json
import os
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from matchlytics import schemas
from matchlytics.concurrency import run_concurrently
from matchlytics.operators.merge import UnknownColumnsError
from matchlytics.queries.players import points_at_match_time
from matchlytics.queries.steps import snapshot_sizes
from matchlytics.scratch import (
    CHECKPOINT_DIR_KEY,
    Scratch,
    scratch_scope,
    get_shared_dir,
)
from matchlytics.sources.landing import MATCH_FEED, Landing
from matchlytics.sources.store import HEADERS, PROFILES, Store
from tests.builders import at, make_dataframe, response, responses, collect_sorted_rows
from tests.odd_tables import EDGE_CASE_IDS


def games(spark, *rows):
    return make_dataframe(
        spark,
        schemas.PARTICIPANTS_SCHEMA,
        [{"matchId": match_id, "puuid": puuid} for match_id, puuid in rows],
    )


def test_insert_ignore_adds_new_keys_without_updating_existing_rows(spark, store):
    def make_batch(*rows):
        return spark.createDataFrame(rows, "queueId int, matchId string")

    store.headers.insert_ignore(make_batch((420, "a")))
    for _ in range(2):
        store.headers.insert_ignore(make_batch((450, "a"), (450, "b")))
        assert collect_sorted_rows(store.headers.read(), "matchId", "queueId") == [
            ("a", 420),
            ("b", 450),
        ]


def test_uncommitted_files_from_killed_append_are_ignored(spark, store):
    store.participants.insert_ignore(games(spark, ("m1", "a")))
    # A task that finished before its application was killed leaves an uncommitted file here.
    task_dir = Path(
        store.participants.folder.path,
        "_temporary",
        "0",
        "task_202403040000_0001_m_000000",
    )
    task_dir.mkdir(parents=True)
    pq.write_table(games(spark, ("m2", "a")).toArrow(), task_dir / "part-00000.parquet")
    store.participants.insert_ignore(games(spark, ("m2", "a")))
    assert collect_sorted_rows(store.participants.read(), "matchId") == [
        ("m1",),
        ("m2",),
    ]


def test_import_recovers_from_partial_commit(spark, store, odd_dir):
    source = Store(spark, odd_dir)
    Path(store.headers.folder.path).mkdir(parents=True)
    pq.write_table(
        source.headers.read().toArrow()[:7],
        Path(store.headers.folder.path, "part-00000.parquet"),
    )
    store.import_tables(source, [HEADERS])
    assert collect_sorted_rows(store.headers.read()) == collect_sorted_rows(
        source.headers.read()
    )


def test_schema_widening_is_opt_in_and_does_not_rewrite_files(spark, store):
    store.participants.insert_ignore(games(spark, ("m1", "a")))
    original_files = set(store.participants.read().inputFiles())
    widened_df = games(spark, ("m2", "a")).withColumn("pings", lit(2.5))
    with pytest.raises(UnknownColumnsError):
        store.participants.insert_ignore(widened_df)
    store.participants.insert_ignore(widened_df, widen=True)
    store.participants.insert_ignore(
        games(spark, ("m3", "a")).withColumn("pings", lit(4))
    )
    assert collect_sorted_rows(store.participants.read_wide(), "matchId", "pings") == [
        ("m1", None),
        ("m2", 2.5),
        ("m3", 4.0),
    ]
    assert original_files < set(store.participants.read().inputFiles())


def test_failed_overwrite_leaves_previous_result_readable(spark, store):
    result = store.result("numbers")
    result.write(spark.range(3))
    failing_expr = when(col("id") < 8, col("id")).otherwise(raise_error("stop"))
    with pytest.raises(PySparkException):
        result.write(spark.range(9).withColumn("id", failing_expr))
    assert collect_sorted_rows(result.read()) == [(0,), (1,), (2,)]

    result.write(result.read().where("id > 1"))
    assert collect_sorted_rows(result.read()) == [(2,)]


def test_export_is_readable_at_stable_path_and_does_not_accumulate_files(spark, store):
    export = store.export("numbers")
    for num_rows, num_partitions in ((6, 3), (2, 1), (0, 1), (5, 2), (5, 2)):
        export.write(spark.range(0, num_rows, 1, num_partitions))
        assert sorted(pd.read_parquet(export.folder.path)["id"]) == list(
            range(num_rows)
        )
        assert collect_sorted_rows(spark.read.parquet(export.folder.path)) == [
            (n,) for n in range(num_rows)
        ]
        assert len(list(Path(store.root.path).rglob("*.parquet"))) == 3


def test_export_overwrite_preserves_unrelated_files(spark, store):
    export = store.export("numbers")
    export.write(spark.range(2))
    unrelated_file = Path(export.folder.path, "_remarks.txt")
    unrelated_file.write_text("mine")
    export.write(spark.range(1))
    assert unrelated_file.read_text() == "mine"


def test_profile_table_retains_only_current_and_previous_versions(spark, store):
    for puuid in "abcd":
        store.profiles.write(
            make_dataframe(spark, schemas.PROFILES_SCHEMA, [{"puuid": puuid}]).coalesce(
                1
            )
        )
        assert collect_sorted_rows(store.profiles.read(), "puuid") == [(puuid,)]
    data_files = Path(store.profiles.folder.path).rglob("part-*.parquet")
    assert sorted(pq.read_table(file)["puuid"][0].as_py() for file in data_files) == [
        "c",
        "d",
    ]


def test_table_schema_is_resolved_without_reading_data_files(spark, store):
    store.participants.append(
        games(spark, ("m1", "a")).withColumn("pings", lit(2.5)), widen=True
    )
    Path(store.participants.folder.path, "unreadable.parquet").write_text("no footer")
    assert store.participants.read_wide().columns == [
        *schemas.PARTICIPANTS_SCHEMA.names,
        "pings",
    ]


def test_reading_missing_result_or_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.result("nothing").read()
    with pytest.raises(PySparkException):
        store.headers.read()


def test_import_is_idempotent(spark, store, odd_dir):
    source = Store(spark, odd_dir)
    store.import_tables(source)
    store.import_tables(source)
    for name, table in store.tables.items():
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            source.tables[name].read()
        )


def test_player_partitions_preserve_edge_case_ids_and_overwrite_only_written_players(
    spark, store
):
    partitions = store.player_folders
    partitions.write(games(spark, *(("old", puuid) for puuid in EDGE_CASE_IDS)))
    partitions.write(games(spark, ("new", "007"), ("new", ""), ("newer", "")))
    overwritten_rows = {"007": [("new", "007")], "": [("new", ""), ("newer", "")]}
    for puuid in EDGE_CASE_IDS:
        player_df = partitions.read(puuid)
        assert collect_sorted_rows(
            player_df, "matchId", "puuid"
        ) == overwritten_rows.get(puuid, [("old", puuid)])
        assert player_df.columns == schemas.PARTICIPANTS_SCHEMA.names
        assert len({Path(file).parent for file in player_df.inputFiles()}) == 1
    assert partitions.read("nobody").isEmpty()
    assert partitions.read_all().count() == len(EDGE_CASE_IDS) + 1


def test_republishing_json_overwrites_rows_and_timestamp(spark, store):
    store.json_result("numbers").publish(spark.range(2), at(hours=1))
    store.json_result("numbers").publish(spark.range(1), at(hours=2))
    assert collect_sorted_rows(store.json_result("numbers").load()) == [
        (0, "[0]", "2024-03-04 02:00:00")
    ]


def test_json_results_are_plain_json_lines_for_external_readers(spark, store):
    store.publish(
        "numbers", spark.range(2).withColumn("name", lit("a\nb")), at(hours=1)
    )
    output_dir = Path(store.json_result("numbers").lines.folder.path)
    lines = [
        line
        for file in sorted(output_dir.glob("*.jsonl"))
        for line in file.read_text().splitlines()
    ]
    assert sorted(map(json.loads, lines)) == [[0, "a\nb"], [1, "a\nb"]]
    assert (
        json.loads((output_dir / "_table.json").read_text())["last_updated"]
        == "2024-03-04 01:00:00"
    )


def test_batch_read_includes_subdirectories(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    landing.write(MATCH_FEED, responses(spark, response(1, "top", "{}")))
    responses(spark, response(2, "below", "{}")).write.parquet(
        f"{landing.folder(MATCH_FEED).path}/2024-03-14"
    )
    assert collect_sorted_rows(landing.read(MATCH_FEED), "request_key") == [
        ("below",),
        ("top",),
    ]


def test_json_lines_round_trip_preserves_microseconds_and_text(spark, tmp_path):
    bodies = [None, *EDGE_CASE_IDS, "\r\n \x00"]
    responses_df = responses(
        spark,
        *(
            response(n, "", body, None, at(microseconds=n))
            for n, body in enumerate(bodies)
        ),
    )
    landing = Landing(spark, str(tmp_path), "json")
    landing.write(MATCH_FEED, responses_df)
    assert collect_sorted_rows(landing.read(MATCH_FEED)) == collect_sorted_rows(
        responses_df
    )


def test_scratch_dir_uses_configured_parent_and_deletes_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    (shared_dir / "someone-elses").mkdir()
    with Scratch(spark) as scratch:
        assert scratch.save(spark.range(3)).count() == 3
        assert Path(scratch.path).parent == shared_dir
    assert not Path(scratch.path).exists()
    assert (shared_dir / "someone-elses").exists()


def test_scratch_scope_cleans_up_intermediate_query_files(spark, odd_dir):
    shared_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    initial_paths = set(shared_dir.iterdir())
    with scratch_scope(spark):
        assert not points_at_match_time(spark, odd_dir).isEmpty()
        assert len(set(shared_dir.iterdir()) - initial_paths) == 1
    assert set(shared_dir.iterdir()) == initial_paths


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_shared_dir_raises(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(cluster_session)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
