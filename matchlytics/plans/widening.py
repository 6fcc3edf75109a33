"""Schema evolution: store undeclared fields in added columns, or in a side table when values are incompatible."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from matchlytics.ingest import drift
from matchlytics.operators.joins import SizedFrame
from matchlytics.operators.merge import MERGE_COLUMNS
from matchlytics.schemas import EXTRAS_COLUMN, build_struct
from matchlytics.scratch import Scratch
from matchlytics.sources.store import PRIMARY_KEYS, Store
from matchlytics.sources.tables import create_empty_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Widening:
    """Schema evolution policy for a single ingest into the table ``name``.

    Previously ``added`` columns are always populated. New columns are added only if ``widen`` is set.
    """

    store: Store
    name: str
    added: StructType
    widen: bool

    @classmethod
    def of(cls, store: Store, table_name: str, widen: bool = False) -> "Widening":
        table = store.tables[table_name]
        known_columns = (*table.schema.names, *MERGE_COLUMNS)
        stored_schema = table.read_wide().schema if table.exists() else table.schema
        return cls(
            store,
            table_name,
            StructType(
                [field for field in stored_schema if field.name not in known_columns]
            ),
            widen,
        )

    @property
    def needs_extras(self) -> bool:
        """Whether undeclared fields need to be parsed."""
        return self.widen or len(self.added) > 0

    def apply(self, df: DataFrame, scratch: Scratch) -> DataFrame:
        """Expand the extras in ``df`` into columns, first saving incompatible values and logging their count."""
        if not self.needs_extras:
            return df
        df, extra_schema = scratch.save(df), self.added
        if self.widen:
            new_columns = drift.infer_new_columns(
                df, [*df.columns, *extra_schema.names, *MERGE_COLUMNS, EXTRAS_COLUMN]
            )
            log.info(
                "new columns of %s: %s",
                self.name,
                ", ".join(new_columns.names) or "none",
            )
            extra_schema = build_struct(extra_schema, new_columns)
        incompatible = SizedFrame.saved(
            drift.misfits(
                df, PRIMARY_KEYS[self.name], extra_schema, keep_all=self.widen
            ),
            scratch,
        )
        if incompatible.count:
            side_table = self.store.misfits(self.name)
            side_table.insert_ignore(incompatible.rows)
            log.warning(
                "%d values do not fit their columns and are kept in %s",
                incompatible.count,
                side_table.folder.path,
            )
        return drift.expand_extras(df, extra_schema)


def read_extra_values(store: Store, table_name: str) -> DataFrame:
    """Return one row per undeclared value stored for ``table_name``, with its JSON type."""
    side_table = store.misfits(table_name)
    incompatible = (
        side_table.read()
        if side_table.exists()
        else create_empty_df(store.spark, side_table.schema)
    )
    added_columns = Widening.of(store, table_name).added.names
    return drift.unpivot_extra_values(
        store.tables[table_name].read_wide(),
        PRIMARY_KEYS[table_name],
        added_columns,
        incompatible,
    )
