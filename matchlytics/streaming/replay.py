"""Replay stored rows, unchanged, through streaming queries for backfills and checkpoint recovery testing."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from matchlytics.concurrency import run_concurrently
from matchlytics.scratch import Scratch
from matchlytics.sources.landing import Landing
from matchlytics.sources.store import Store

NUM_DELIVERIES = 3


def replay(
    feeds: Mapping[str, DataFrame],
    store: Store,
    *query_starters: Callable[[Landing, Store], StreamingQuery],
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Write ``feeds`` to a landing zone in several deliveries, running the queries to completion after each.

    Rows are distributed regardless of event time, so most arrive late and duplicates are spread across
    deliveries. Every run after the first resumes from the previous run's checkpoint.
    """
    spark = store.spark
    with Scratch(spark) as scratch:
        staging_dir = scratch / "waiting"
        landing = Landing(spark, (scratch / "landing").path)

        def stage_feed(feed: str) -> None:
            staged_df = feeds[feed].withColumn(
                "delivery", monotonically_increasing_id() % num_deliveries
            )
            staged_df.write.partitionBy("delivery").parquet((staging_dir / feed).path)
            landing.folder(feed).create()

        def run_query(start_query: Callable[[Landing, Store], StreamingQuery]) -> None:
            start_query(landing, store).awaitTermination()

        run_concurrently(spark, *(partial(stage_feed, feed) for feed in feeds))
        for partition in (f"delivery={index}" for index in range(num_deliveries)):
            for feed in feeds:
                if (staging_dir / feed / partition).exists():
                    (staging_dir / feed / partition).move_to(
                        landing.folder(feed) / partition
                    )
                else:
                    landing.write(feed, feeds[feed].filter(lit(False)))
            run_concurrently(
                spark,
                *(partial(run_query, start_query) for start_query in query_starters),
            )
