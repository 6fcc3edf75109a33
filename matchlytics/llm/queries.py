"""Queries that run each corpus operator on a full table. Each takes a Spark session and the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    flatten,
    length,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from matchlytics.llm.backoff import backoff_scores
from matchlytics.llm.contamination import find_overlaps
from matchlytics.llm.exact_duplicates import exact_duplicate_groups
from matchlytics.llm.frames import workspace
from matchlytics.llm.identifiers import SEED_FORMATS
from matchlytics.llm.language import train_language_identifier
from matchlytics.llm.main_text import extract_main_text
from matchlytics.llm.near_duplicates import near_duplicate_groups
from matchlytics.llm.packing import pack_documents
from matchlytics.llm.personal_data import find_personal_data
from matchlytics.llm.repeated_lines import find_repeated_runs
from matchlytics.llm.warc import PAGE_ID_HEADER, read_archives, write_archives
from matchlytics.operators.joins import skew_join
from matchlytics.scratch import materialize

# DuckDB reference SQL giving the expected results of two of the queries. It runs on views named after the tables.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM texts
"""

ARCHIVED_PAGE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
           CAST(CAST(unhex(sha1(coalesce(html, ''))) AS BIT) AS VARCHAR) AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + CAST('0b' || substr(bits, 1 + 5 * i, 5) AS INTEGER)]
           FOR i IN range(32)
       ], '') AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = train_language_identifier(docs.filter(~is_held_out)).identify()
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    )
    return predictions.select("doc_id", "held_out", "verdict.*")


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model of all other documents (leave-one-out)."""
    return backoff_scores(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's personal data as ``kind:start:end``. The per-kind counts and digest exclude discovered spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return _size(F.filter("base", lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    doc_spans = find_personal_data(read_table(spark, data_dir, "documents"))
    return doc_spans.withColumn(
        "base", F.filter("spans", lambda span: ~span["discovered"])
    ).select(
        "doc_id",
        *map(count_spans, SEED_FORMATS),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (_size("spans") - _size("base")).alias("n_discovered"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, matching those that share at least 80% of their four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, and count the runs and lines removed from each document."""
    deduplicated = find_repeated_runs(read_table(spark, data_dir, "documents"))
    removed_lines = flatten(
        transform("runs", lambda run: sequence(run["first_line"], run["last_line"]))
    )
    removal_counts = _size("runs").alias("runs_removed"), _size(
        array_distinct(removed_lines)
    ).alias("lines_removed")
    return deduplicated.select("doc_id", "text", *removal_counts)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and report the matched items and the longest overlap."""
    doc_overlaps = find_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(array_distinct("overlaps.item_id"))
    return doc_overlaps.select(
        "doc_id",
        (size("overlaps") > 0).alias("contaminated"),
        _size(item_ids).alias("n_items"),
        zeroifnull(array_max("overlaps.length")).cast("long").alias("longest_overlap"),
        array_join(item_ids.cast("array<string>"), ",").alias("items"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts differ only in whitespace, and mark the one to keep in each group."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def archived_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return the metadata of each page's record."""
    headers = col("headers")
    is_revisit = col("record_type") == "revisit"
    with workspace(spark) as scratch:
        archive_dir = (scratch / "archives").path
        write_archives(read_table(spark, data_dir, "pages"), archive_dir)
        records = read_archives(spark, archive_dir).filter(
            col("record_type") != "warcinfo"
        )
        records = scratch.save(
            records.select(
                headers[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
                when(is_revisit, headers["warc-refers-to"])
                .otherwise(headers["warc-record-id"])
                .alias("response"),
                octet_length("payload").cast("long").alias("stored_bytes"),
                "payload_digest",
                "record_type",
            )
        )
        responses = (
            records.filter(~is_revisit)
            .select("response", "page_id", "stored_bytes")
            .distinct()
        )
        responses = scratch.save(
            responses.toDF("response", "original", "payload_bytes")
        )
        refers_to = when(is_revisit, col("original")).alias("refers_to")
        joined = skew_join(records, responses, "response")
        return materialize(
            joined.select(
                "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
            )
        )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens, returning each document chunk and its position."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def _size(array: Column | str) -> Column:
    return size(array).cast("long")
