"""A keyed table of derived rows, with last-write-wins upserts and soft deletes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmart.schemas import BIGINT, BOOLEAN, extend
from sparkmart.sinks.incremental import UpsertTable


class VersionedTable:
    """An ``UpsertTable`` wrapper that stores a commit number and a soft-delete flag with each row."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        **layout: list[str]
    ):
        self.schema = schema
        stored_schema = extend(schema, revision=BIGINT, is_present=BOOLEAN)
        self.stored = UpsertTable(
            spark,
            path,
            stored_schema,
            keys=keys,
            order=["revision", "is_present"],
            **layout
        )

    def merge(
        self,
        df: DataFrame,
        token: str | None = None,
        delete_where: Column | None = None,
    ) -> None:
        """Upsert the rows of ``df``, deleting those that match ``delete_where``.

        ``df`` must have one row per key. See ``AppendTable.write`` for ``token``.
        """
        is_present = F.lit(True) if delete_where is None else ~delete_where
        self.stored.write(self._next_revision(df, is_present), token, unique=True)

    def replace(
        self, old_df: DataFrame, new_df: DataFrame, token: str | None = None
    ) -> None:
        """Delete ``old_df`` and insert ``new_df`` in one commit. For a key in both, the insert takes precedence."""
        deletes_df = self._next_revision(old_df, F.lit(False))
        inserts_df = self._next_revision(new_df, F.lit(True))
        self.stored.write(deletes_df.union(inserts_df), token)

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._present(self.stored.read())

    def read_keys(
        self, lookup_df: DataFrame, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows that match ``lookup_df`` on the key columns, or on the subset ``keys``."""
        return self._present(
            self.stored.read_matching(lookup_df, keys or self.stored.keys)
        )

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter("is_present").select(*self.schema.names)

    def _next_revision(self, df: DataFrame, is_present: Column) -> DataFrame:
        revision = F.lit(self.stored.next_number())
        return df.select(
            *self.schema.names,
            revision.alias("revision"),
            is_present.alias("is_present")
        )
