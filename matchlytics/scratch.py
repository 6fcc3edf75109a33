"""Intermediate tables materialized in the cluster's shared checkpoint directory.

Writing a DataFrame there truncates its lineage and tolerates executor loss. Unlike a cache, the copy
is not invalidated by appends to its source tables, later reads benefit from column pruning, and the
optimizer gets accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from matchlytics.folders import Folder
from matchlytics.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SCOPE_PROPERTY = "matchlytics.scratchScope"


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory accessible to all executors. It must be configured unless running in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can read and write"
        )
    return f"file://{tempfile.gettempdir()}"


class Scratch(Folder):
    """A uniquely named temporary directory for one unit of work.

    It is deleted when its ``with`` block exits, or otherwise on application shutdown. Nothing outside
    it is modified. Files that will be moved into place must be staged on the target's file system:
    pass ``inside`` to create the directory under that folder, hidden from readers.
    """

    def __init__(self, spark: SparkSession, inside: Folder | None = None):
        parent_dir = spark.sparkContext.getLocalProperty(
            SCOPE_PROPERTY
        ) or get_shared_dir(spark).rstrip("/")
        prefix = f"{inside.path}/_staging" if inside else f"{parent_dir}/matchlytics"
        super().__init__(spark, f"{prefix}-{uuid.uuid4().hex}")
        self.create()
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)

    def new_place(self) -> Folder:
        return self / uuid.uuid4().hex

    def save(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **options
    ) -> DataFrame:
        """Materialize ``rows`` as Parquet and read the copy back. ``options`` are passed to the writer."""
        path = self.new_place().path
        rows.write.options(**options).partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows``. The copy is readable until the application or enclosing :func:`scratch_scope` ends."""
    return Scratch(rows.sparkSession).save(rows)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete, on exit, all intermediate tables that this thread's work creates inside the block.

    A DataFrame returned by a query may depend on these tables, so by default they last until shutdown.
    Long-running applications should run each query, and write or collect its result, inside a scope.
    """
    previous_scope = spark.sparkContext.getLocalProperty(SCOPE_PROPERTY)
    with Scratch(spark) as scope_dir:
        spark.sparkContext.setLocalProperty(SCOPE_PROPERTY, scope_dir.path)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(SCOPE_PROPERTY, previous_scope)
