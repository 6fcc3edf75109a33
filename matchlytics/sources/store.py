"""Storage layout for the four base tables and all datasets derived from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from matchlytics import schemas
from matchlytics.concurrency import run_concurrently
from matchlytics.folders import Folder
from matchlytics.sources.json_results import JsonResult, publish_results
from matchlytics.sources.player_folders import PlayerFolders
from matchlytics.sources.tables import (
    DESTINATION_COLUMN,
    AppendTable,
    OverwriteTable,
    VersionedTable,
    create_if_missing,
    overwrite_tables,
)

LADDER = "summoners"
PROFILES = "summoners_puuid"
HEADERS = "match_result"
PARTICIPANTS = "match_by_summoners"
TABLES = (LADDER, PROFILES, HEADERS, PARTICIPANTS)
APPEND_ONLY_TABLES = (LADDER, PARTICIPANTS, HEADERS)
PRIMARY_KEYS = {
    LADDER: ("summonerId", "regDate"),
    PROFILES: ("puuid",),
    HEADERS: ("matchId",),
    PARTICIPANTS: ("matchId", "puuid"),
}


class Store:
    """Catalog of the tables, results and exports under ``root``. Constructing it performs no I/O."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.ladder = self._append_table(
            LADDER, schemas.LADDER_SCHEMA, rising_key="regDate", sort_key="regDate"
        )
        self.profiles = VersionedTable(
            self.root / f"{PROFILES}.parquet", schemas.PROFILES_SCHEMA
        )
        self.headers = self._append_table(
            HEADERS, schemas.HEADERS_SCHEMA, rising_key="matchId", sort_key="matchId"
        )
        self.participants = self._append_table(
            PARTICIPANTS,
            schemas.PARTICIPANTS_SCHEMA,
            rising_key="matchId",
            sort_key="puuid",
        )
        self.tables = dict(
            zip(TABLES, (self.ladder, self.profiles, self.headers, self.participants))
        )
        self.player_folders = PlayerFolders(self.root / "summoners_match")

    def result(self, name: str) -> OverwriteTable:
        """Return the named result table, which each run overwrites."""
        return OverwriteTable(self.root / "results" / name)

    def json_result(self, name: str) -> JsonResult:
        return JsonResult(self.root / "json_results" / name)

    def publish(
        self, name: str, df: DataFrame, run_time: datetime | None = None
    ) -> DataFrame:
        """Overwrite a result table and its JSON copy, and read the result back."""
        published_df = self.result(name).write(df)
        self.json_result(name).publish(published_df, run_time)
        return published_df

    def publish_parts(
        self,
        result_names: Mapping[str, str],
        df: DataFrame,
        partition_col: str,
        run_time: datetime | None = None,
    ) -> DataFrame:
        """Split ``df`` by ``partition_col`` and :meth:`publish` one result per ``result_names`` entry, even if empty."""
        results = {value: self.result(name) for value, name in result_names.items()}
        published_df = reduce(
            DataFrame.union,
            overwrite_tables(
                results, df.withColumn(DESTINATION_COLUMN, col(partition_col))
            ),
        )
        json_results = {
            value: self.json_result(name) for value, name in result_names.items()
        }
        publish_results(
            json_results,
            published_df.withColumn(DESTINATION_COLUMN, col(partition_col)),
            run_time,
        )
        return published_df

    def export(self, name: str) -> OverwriteTable:
        """Return the named Parquet export for analysts, which each run overwrites."""
        return OverwriteTable(self.root / "exports" / name)

    def rejects(self, feed: str) -> AppendTable:
        """Return a feed's dead-letter table, which holds each rejected response with its raw body and reason."""
        return AppendTable(
            self.root / "rejects" / feed,
            schemas.REJECT_SCHEMA,
            ("response_id",),
            rising_key="response_id",
        )

    def misfits(self, name: str) -> AppendTable:
        """Return the table of raw JSON values that could not be stored as is in the added columns of table ``name``."""
        key_schema = StructType(
            [self.tables[name].schema[key] for key in PRIMARY_KEYS[name]]
        )
        schema = schemas.build_struct(key_schema, field=schemas.TEXT, json=schemas.TEXT)
        return AppendTable(
            self.root / "misfits" / name, schema, (*PRIMARY_KEYS[name], "field")
        )

    def create_missing_tables(self) -> None:
        run_concurrently(
            self.spark,
            *(partial(create_if_missing, table) for table in self.tables.values()),
        )

    def import_tables(self, source: Store, table_names: Sequence[str] = TABLES) -> None:
        """Seed the named tables from another store. Existing rows are left unchanged."""

        def copy_table(name: str) -> None:
            if source.misfits(name).exists():
                self.misfits(name).start_with(source.misfits(name).read())
            self.tables[name].start_with(source.tables[name].read_wide())

        run_concurrently(
            self.spark, *(partial(copy_table, name) for name in table_names)
        )

    def _append_table(
        self, name: str, schema: StructType, **layout_options: str
    ) -> AppendTable:
        return AppendTable(
            self.root / f"{name}.parquet", schema, PRIMARY_KEYS[name], **layout_options
        )
