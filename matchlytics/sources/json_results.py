"""Results published as JSON Lines, so a front end can serve them without a Parquet reader."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from matchlytics.folders import Folder
from matchlytics.functions.nested import from_json_row, to_json_row
from matchlytics.functions.times import format_run_time
from matchlytics.sources.tables import (
    DESTINATION_COLUMN,
    OverwriteTable,
    overwrite_tables,
)


class JsonResult:
    """A result stored as one JSON array per row, with ``columns`` and ``last_updated`` in a metadata file."""

    def __init__(self, folder: Folder):
        self.lines = OverwriteTable(folder, "text")

    def publish(self, df: DataFrame, run_time: datetime | None = None) -> None:
        self.lines.write(df.select(_encode_rows(df)), **_build_metadata(df, run_time))

    def load(self) -> DataFrame:
        """Return the published columns parsed from JSON, followed by ``encoded`` and ``last_updated``."""
        encoded_df = self.lines.read()
        metadata = self.lines.note()
        decoded_cols = from_json_row(
            "encoded", StructType.fromJson(metadata["columns"])
        )
        return encoded_df.select(
            *decoded_cols,
            "encoded",
            lit(metadata["last_updated"]).alias("last_updated")
        )


def publish_results(
    results: Mapping[str, JsonResult], df: DataFrame, run_time: datetime | None = None
) -> None:
    """Overwrite each of ``results`` with the rows of ``df`` whose ``DESTINATION_COLUMN`` matches its key."""
    payload_df = df.drop(DESTINATION_COLUMN)
    tables = {name: result.lines for name, result in results.items()}
    overwrite_tables(
        tables,
        df.select(_encode_rows(payload_df), DESTINATION_COLUMN),
        **_build_metadata(payload_df, run_time)
    )


def _encode_rows(df: DataFrame) -> Column:
    return to_json_row(df.columns).alias("encoded")


def _build_metadata(df: DataFrame, run_time: datetime | None) -> dict:
    return {"columns": df.schema.jsonValue(), "last_updated": format_run_time(run_time)}
