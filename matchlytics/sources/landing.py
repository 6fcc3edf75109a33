"""Batch and streaming access to the landing zone, where a collector writes raw API responses."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when, xxhash64
from pyspark.sql.types import StructType

from matchlytics.folders import Folder
from matchlytics.operators.balance import repartition_scan_if_needed
from matchlytics.rules import STATUS_CORRUPT_LINE
from matchlytics.schemas import RESPONSE_SCHEMA, TEXT, build_struct

LADDER_FEED = "ladder_responses"
PROFILE_FEED = "profile_responses"
MATCH_LIST_FEED = "match_list_responses"
MATCH_FEED = "match_responses"
FEEDS = (LADDER_FEED, PROFILE_FEED, MATCH_LIST_FEED, MATCH_FEED)
LARGE_BODY_FEEDS = (LADDER_FEED, MATCH_FEED)
CORRUPT_RECORD_COLUMN = "_raw_line"

# Reader and writer options per file format. Spark's default JSON timestamp format truncates to milliseconds.
FORMAT_OPTIONS = {
    "parquet": ({}, {}),
    "json": (
        {"timeZone": "UTC", "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN},
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    ),
}


class Landing:
    """Raw feeds stored at ``<root>/<feed>.parquet`` or, as JSON Lines, at ``<root>/<feed>.json``.

    Files are discovered recursively. ``files_per_batch`` limits the number of new files per micro-batch; the
    rest are processed in later batches.

    Corrupt JSON lines are dropped unless ``keep_damaged`` is set. In that case each becomes a placeholder
    response with the raw line as its body, ``STATUS_CORRUPT_LINE`` as its status and a negative hash as its ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        files_per_batch: int | None = None,
    ):
        if file_format not in FORMAT_OPTIONS:
            raise ValueError(
                f"feeds are landed as {' or '.join(FORMAT_OPTIONS)}, not {file_format}"
            )
        self.spark = spark
        self.root = Folder(spark, root)
        self.file_format = file_format
        self.files_per_batch = files_per_batch
        self.has_lines = file_format == "json"
        read_options, self._write_options = FORMAT_OPTIONS[file_format]
        self._read_options = {"recursiveFileLookup": "true", **read_options}

    def folder(self, feed: str) -> Folder:
        return self.root / f"{feed}.{self.file_format}"

    def read(self, feed: str) -> DataFrame:
        """Read the whole feed, repartitioning large-body feeds if needed so that parsing uses all cores."""
        return (
            repartition_scan_if_needed(self.scan(feed))
            if feed in LARGE_BODY_FEEDS
            else self.scan(feed)
        )

    def scan(self, feed: str, *, keep_damaged: bool = False) -> DataFrame:
        """Read the whole feed without repartitioning."""
        reader = self.spark.read.options(**self._read_options)
        return self._sift(
            reader.load(
                self.folder(feed).path, self.file_format, self._as_read(RESPONSE_SCHEMA)
            ),
            keep_damaged,
        )

    def stream(
        self,
        feed: str,
        schema: StructType = RESPONSE_SCHEMA,
        *,
        keep_damaged: bool = False,
    ) -> DataFrame:
        """Read the feed as a file stream."""
        reader = self.spark.readStream.options(**self._read_options)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default a file stream skips files a week older than the newest one, but late files must be processed.
        reader = reader.option("maxFileAge", "36500d")
        return self._sift(
            reader.load(
                self.folder(feed).path, self.file_format, self._as_read(schema)
            ),
            keep_damaged,
        )

    def read_all(self) -> DataFrame:
        """Return the union of all four feeds, with a ``feed`` column identifying the source."""
        return union_feeds({feed: self.scan(feed) for feed in FEEDS})

    def stream_all(self) -> DataFrame:
        return union_feeds({feed: self.stream(feed) for feed in FEEDS})

    def write(self, feed: str, responses_df: DataFrame, rows_per_file: int = 0) -> None:
        """Append responses to the feed, one file per partition unless ``rows_per_file`` limits the file size."""
        writer = responses_df.write.options(
            maxRecordsPerFile=rows_per_file, **self._write_options
        )
        writer.save(self.folder(feed).path, self.file_format, "append")

    def _as_read(self, schema: StructType) -> StructType:
        return (
            build_struct(schema, **{CORRUPT_RECORD_COLUMN: TEXT})
            if self.has_lines
            else schema
        )

    def _sift(self, df: DataFrame, keep_damaged: bool) -> DataFrame:
        if not self.has_lines:
            return df
        # Spark parses and validates only the fields a query uses. Passing them all through one generator
        # prevents column pruning, so every query flags the same lines as corrupt.
        df = df.select(inline(array(struct("*"))))
        is_corrupt = col(CORRUPT_RECORD_COLUMN).isNotNull()
        if not keep_damaged:
            return df.filter(~is_corrupt).drop(CORRUPT_RECORD_COLUMN)
        placeholders = {
            "response_id": xxhash64(CORRUPT_RECORD_COLUMN).bitwiseOR(-(2**63)),
            "request_key": lit(""),
            "status": lit(STATUS_CORRUPT_LINE),
            "fetched_at": lit(None),
            "body": col(CORRUPT_RECORD_COLUMN),
        }
        updated_cols = {
            name: when(is_corrupt, value).otherwise(col(name))
            for name, value in placeholders.items()
        }
        return df.withColumns(updated_cols).drop(CORRUPT_RECORD_COLUMN)


def union_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, adding the feed name as a leading ``feed`` column."""
    tagged_dfs = (df.select(lit(feed).alias("feed"), "*") for feed, df in feeds.items())
    return reduce(DataFrame.unionByName, tagged_dfs)
