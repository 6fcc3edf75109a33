"""Fault injection that simulates executor loss in a single-process Spark session."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

POLL_SECONDS = 0.005


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all shuffle output whenever new jobs start, forcing fetch failures and stage retries.

    Each job is affected at most once, since Spark aborts a stage after four attempts. Yields the affected job IDs.
    """
    sc = spark.sparkContext
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    affected_job_ids = set()

    def inject_failures():
        while not stop_event.wait(POLL_SECONDS):
            active_job_ids = sc.statusTracker().getActiveJobsIds()
            if active_job_ids and affected_job_ids.isdisjoint(active_job_ids):
                map_output_tracker.removeOutputsOnExecutor(
                    sc.getConf().get("spark.executor.id")
                )
                affected_job_ids.update(active_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
            future.result()
