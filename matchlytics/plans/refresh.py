"""Path-based entry points for schedulers."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import SparkSession

from matchlytics.plans.compaction import compact_store
from matchlytics.plans.matches import cohort_games, refresh_matches
from matchlytics.plans.publishing import export_match_data
from matchlytics.plans.roster import refresh_roster
from matchlytics.rules import COHORT_SIZE
from matchlytics.sources.landing import Landing
from matchlytics.sources.store import Store

JOBS = ("roster", "matches")


def refresh(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    jobs: Collection[str] = JOBS,
    *,
    cohort_size: int = COHORT_SIZE,
    run_time: datetime | None = None,
    file_format: str = "parquet",
    strict: bool = False,
    widen: bool = False,
) -> None:
    """Run the roster job, the match job, or both in that order, against one store.

    Missing tables are created. A failing stage raises an exception and later stages do not run. Previously
    published outputs remain readable, and a rerun completes the work without duplicating rows.
    """
    if unknown_jobs := sorted(set(jobs) - set(JOBS)):
        raise ValueError(
            f"unknown job {', '.join(unknown_jobs)}; choose from {', '.join(JOBS)}"
        )
    landing = Landing(spark, landing_dir, file_format)
    store = Store(spark, store_dir)
    if "roster" in jobs:
        refresh_roster(landing, store, cohort_size, run_time, widen=widen)
    if "matches" in jobs:
        refresh_matches(
            landing, store, cohort_size, run_time, strict=strict, widen=widen
        )


def export(
    spark: SparkSession, store_dir: str, export_dir: str, cohort_size: int = COHORT_SIZE
) -> None:
    """Write the cohort's exports and player folders under ``export_dir``, which may be the store itself."""
    export_match_data(
        Store(spark, export_dir),
        cohort_games(Store(spark, store_dir), cohort_size, wide=True),
    )


def compact(spark: SparkSession, store_dir: str) -> None:
    """Compact the small files created by appends to the store's tables, without changing any rows."""
    compact_store(Store(spark, store_dir))
