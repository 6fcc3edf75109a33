"""Match rows in Parquet partitioned by player, so a player's page reads only that player's partition."""

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, sha2, when

from matchlytics.folders import Folder
from matchlytics.schemas import PARTICIPANTS_SCHEMA, TEXT, build_struct
from matchlytics.sources.tables import create_empty_df, overwrite_partitions

PARTITION_COLUMN = "player_folder"

# An ID is used as the partition value if it is valid on every file system and Spark will not read it back as null.
# Any other ID is replaced by a tilde followed by its SHA-256 hash.
PATH_SAFE_ID_PATTERN = r"(?!__HIVE_DEFAULT_PARTITION__)[A-Za-z0-9_-]{1,128}"


@dataclass(frozen=True)
class PlayerFolders:
    """Per-player partitions under one root. ``puuid`` is also stored as a column, so every ID is preserved."""

    folder: Folder

    def write(self, rows: DataFrame) -> None:
        """Overwrite the partitions of the players in ``rows``, leaving all other partitions unchanged."""
        puuid = col("puuid")
        hashed_id = concat(lit("~"), sha2(puuid, 256))
        partition_value = when(
            puuid.rlike(rf"\A{PATH_SAFE_ID_PATTERN}\z"), puuid
        ).otherwise(hashed_id)
        overwrite_partitions(
            rows.withColumn(PARTITION_COLUMN, partition_value),
            self.folder,
            PARTITION_COLUMN,
        )

    def read(self, puuid: str) -> DataFrame:
        """Read one player's partition without listing the others. Return an empty DataFrame if it is missing."""
        partition_value = (
            puuid
            if re.fullmatch(PATH_SAFE_ID_PATTERN, puuid)
            else "~" + hashlib.sha256(puuid.encode()).hexdigest()
        )
        partition_dir = self.folder / f"{PARTITION_COLUMN}={partition_value}"
        spark = self.folder.spark
        return (
            spark.read.parquet(partition_dir.path)
            if partition_dir.exists()
            else create_empty_df(spark, PARTICIPANTS_SCHEMA)
        )

    def read_all(self) -> DataFrame:
        """Read the declared columns from all partitions."""
        reader = self.folder.spark.read.schema(
            build_struct(PARTICIPANTS_SCHEMA, **{PARTITION_COLUMN: TEXT})
        )
        return reader.parquet(self.folder.path).drop(PARTITION_COLUMN)
