"""Access to the input data directory, plus temporary stores for queries that write."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.analytics.cohort import Cohort
from matchlytics.scratch import Scratch
from matchlytics.sources.landing import Landing
from matchlytics.sources.store import Store


class Inputs:
    """Read-only access to the tables and feeds in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.store = Store(spark, data_dir)
        self.landing = Landing(spark, data_dir)

    @property
    def ladder(self) -> DataFrame:
        return self.store.ladder.read()

    @property
    def profiles(self) -> DataFrame:
        return self.store.profiles.read()

    @property
    def headers(self) -> DataFrame:
        return self.store.headers.read()

    @property
    def participants(self) -> DataFrame:
        return self.store.participants.read()

    @property
    def cohort(self) -> Cohort:
        return Cohort.of_profiles(self.profiles)

    @property
    def cohort_games(self) -> DataFrame:
        return self.cohort.restrict(self.participants)

    def trial_store(self, *table_names: str) -> Store:
        """Create a temporary store in the shared scratch directory, seeded with copies of the given tables."""
        temp_store = Store(self.store.spark, Scratch(self.store.spark).path)
        temp_store.import_tables(self.store, table_names)
        return temp_store
