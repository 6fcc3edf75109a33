"""Extract the main text of web pages using content paths learned per host.

Single-page heuristics can fail: a long comment thread or a legal notice may outscore a short article. Each page
therefore votes for the generalised tag-and-class path of its best container, Spark aggregates the votes per host,
and a second pass extracts the text at the host's winning paths. Only the votes are shuffled, as long as the
winning paths are small enough to broadcast.
"""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    crc32,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from matchlytics.llm.arrays import slice_by_text_bytes
from matchlytics.llm.frames import null_to_empty, workspace
from matchlytics.llm.page_layout import PageLayout, TagFeaturesCache
from matchlytics.operators.joins import SizedFrame, lookup_join
from matchlytics.scratch import materialize

VOTE_SCHEMA = "host string, path string, checksum long, options array<long>"
HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)"


def learn_content_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.02
) -> DataFrame:
    """Return the main-content ``paths`` for each ``host``, ordered from most to least reliable.

    A path is selected if a majority of the pages containing it vote for it, so each of a site's templates can have
    its own path. It also needs at least ``min_votes`` votes and a ``min_share`` fraction of the host's total. Votes
    with the same path and text are deduplicated, so duplicate pages and site-wide notices count only once.
    """
    with workspace(pages.sparkSession) as scratch:
        page_votes = (
            _with_hosts(pages)
            .select("host", "text")
            .filter(col("host") != "")
            .mapInArrow(_emit_path_votes, VOTE_SCHEMA)
        )
        candidates = page_votes.dropDuplicates(["host", "path", "checksum"]).withColumn(
            "option", explode("options")
        )
        voted_path = when(crc32("path") == col("option"), col("path"))
        vote_aggs = (
            F.max(voted_path).alias("path"),
            count(voted_path).alias("votes"),
            count("*").alias("voters"),
        )
        vote_counts = scratch.save(
            candidates.groupBy("host", "option")
            .agg(*vote_aggs)
            .filter(col("votes") > 0)
        )
        host_totals = SizedFrame.saved(
            vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout")), scratch
        )
        has_enough_votes = col("votes") >= greatest(
            lit(min_votes), min_share * col("turnout")
        )
        selected_paths = lookup_join(vote_counts, host_totals, "host").filter(
            has_enough_votes & (2 * col("votes") > col("voters"))
        )
        ranked_paths = sort_array(
            collect_list(struct(-col("votes") / (col("voters") + 1), "path"))
        )["path"]
        return materialize(
            selected_paths.groupBy("host").agg(ranked_paths.alias("paths"))
        )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Extract the main text of each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns one row per input row with ``page_id``, ``url``, ``text``, the ``path`` used and ``by_consensus``.
    The text excludes menus, headers, footers, sidebars, notices, adverts, forms, comments and all markup.
    Character references are decoded, whitespace is collapsed within blocks, and blocks are separated by blank lines.
    Null HTML produces empty text.

    ``paths`` may be the output of :func:`learn_content_paths` for an earlier crawl. A page with no host, or with
    none of its host's paths, falls back to its own best container and has ``by_consensus`` set to false.
    """
    content_paths = SizedFrame.of(
        learn_content_paths(pages) if paths is None else paths.select("host", "paths")
    )
    pages_with_paths = lookup_join(_with_hosts(pages), content_paths, "host").drop(
        "host"
    )
    return pages_with_paths.mapInArrow(
        _extract_text_batches,
        "page_id long, url string, text string, path string, by_consensus boolean",
    )


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = regexp_extract(lower(null_to_empty("url")), HOST_PATTERN, 1).alias("host")
    return pages.select(
        col("page_id").cast("long"), "url", host, null_to_empty("html").alias("text")
    )


def _parse_layouts(batch: pa.RecordBatch) -> Iterator[PageLayout]:
    cache = TagFeaturesCache()
    return (PageLayout(html, cache) for html in batch["text"].to_pylist())


def _emit_path_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        votes = []
        for host, layout in zip(batch["host"].to_pylist(), _parse_layouts(batch)):
            best_container = layout.best()
            if text := layout.text(best_container):
                votes.append(
                    (
                        host,
                        layout.path(best_container),
                        zlib.crc32(text.encode()),
                        layout.path_checksums(),
                    )
                )
        if votes:
            yield pa.record_batch(
                [*map(pa.array, zip(*votes))], ["host", "path", "checksum", "options"]
            )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        rows = []
        for paths, layout in zip(batch["paths"].to_pylist(), _parse_layouts(batch)):
            best_container = layout.best()
            consensus_container = (
                best_container
                if layout.path(best_container) in (paths or ())
                else layout.follow(paths or ())
            )
            container = consensus_container or best_container
            rows.append(
                (
                    layout.text(container),
                    layout.path(container),
                    consensus_container is not None,
                )
            )
        columns = [batch["page_id"], batch["url"], *map(pa.array, zip(*rows))]
        yield pa.record_batch(
            columns, ["page_id", "url", "text", "path", "by_consensus"]
        )
