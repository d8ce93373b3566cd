"""Typed warehouse tables for the five retail feeds."""

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart import files
from sparkmart.schemas import FEEDS
from sparkmart.sinks.staging import replacing
from sparkmart.sources.tables import read_table, create_local_df, table_path


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables in ``folder``, which can be passed as ``data_dir`` to any retail query.

    If ``database`` is set, the tables are also registered in the catalog as ``<database>.<feed>``.
    """

    spark: SparkSession
    folder: str
    database: str | None = None

    def path(self, feed: str) -> str:
        return table_path(self.folder, f"retail_{feed}")

    def read(self, feed: str) -> DataFrame:
        return read_table(self.spark, self.folder, f"retail_{feed}")

    def tables(self) -> dict[str, DataFrame]:
        """Return all five tables, keyed by feed."""
        return {feed: self.read(feed) for feed in FEEDS}

    def sql(self, statement: str) -> DataFrame:
        """Register each table as a temporary view named after its feed, then run ``statement``."""
        for feed, df in self.tables().items():
            df.createOrReplaceTempView(feed)
        return self.spark.sql(statement)

    def create_or_replace(self, feed: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``. A failed write leaves the table unchanged."""
        with replacing(self.spark, self.path(feed)) as staging_path:
            _cast_to_feed_schema(df, feed).write.parquet(staging_path)
        self._register(feed)

    def create_if_missing(self, feed: str) -> None:
        """Create an empty table if it does not exist."""
        if not files.exists(self.spark, self.path(feed)):
            self.create_or_replace(feed, create_local_df(self.spark, [], FEEDS[feed]))

    def append_once(self, feed: str, df: DataFrame, token: str) -> None:
        """Append ``df``, unless this idempotency ``token`` has been used since the table was last replaced."""
        if not self.resume_append(feed, token):
            with replacing(self.spark, self._receipt(feed, token)) as staging_path:
                _cast_to_feed_schema(df, feed).write.parquet(staging_path)
            self.resume_append(feed, token)

    def resume_append(self, feed: str, token: str) -> bool:
        """Move any pending files for ``token`` into the table, and return whether that append was committed."""
        commit_path = self._receipt(feed, token)
        pending_parts = [
            part
            for part in files.list_names(self.spark, commit_path)
            if part.startswith("part-")
        ]
        for part in pending_parts:
            files.move(self.spark, f"{commit_path}/{part}", f"{self.path(feed)}/{part}")
        if pending_parts:
            self._register(feed)
        return files.is_complete(self.spark, commit_path)

    def _receipt(self, feed: str, token: str) -> str:
        return f"{self.path(feed)}/_appended/{sha256(token.encode()).hexdigest()}"

    def _register(self, feed: str) -> None:
        if self.database is None:
            return
        params = {
            "database": self.database,
            "table": f"{self.database}.{feed}",
            "path": self.path(feed),
        }
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)", params)
        if self.spark.catalog.tableExists(params["table"]):
            self.spark.sql("ALTER TABLE IDENTIFIER(:table) SET LOCATION :path", params)
        else:
            self.spark.catalog.createTable(
                params["table"], params["path"], "parquet", FEEDS[feed].toNullable()
            )
        self.spark.catalog.refreshTable(params["table"])


def _cast_to_feed_schema(df: DataFrame, feed: str) -> DataFrame:
    return df.select(*(F.col(field.name).cast(field.dataType) for field in FEEDS[feed]))
