"""Parquet output table partitioned by run date."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparkmart.functions.dates import parse_date
from sparkmart.sinks.staging import replacing

PREVIEW_ROWS = 20


@dataclass(frozen=True)
class DatedTable:
    """A Parquet table with partitions stored at ``<path>/date=<yyyy-MM-dd>``."""

    spark: SparkSession
    path: str
    compression: str = "gzip"

    def partition_path(self, run_date: date | str) -> str:
        return f"{self.path}/date={parse_date(run_date).isoformat()}"

    def publish(
        self, df: DataFrame, run_date: date | str, *partition_by: str
    ) -> DataFrame:
        """Overwrite the ``run_date`` partition with ``df`` and read it back. A failed write changes no partition."""
        partition_dir = self.partition_path(run_date)
        with replacing(self.spark, partition_dir) as staging_dir:
            df.write.partitionBy(*partition_by).parquet(
                staging_dir, compression=self.compression
            )
        return (
            self.spark.read.schema(df.schema).parquet(partition_dir).select(*df.columns)
        )

    def read(self) -> DataFrame:
        """Read all partitions, with the run date in the ``date`` column."""
        return self.spark.read.parquet(self.path)


def preview(df: DataFrame) -> None:
    """Print the first rows of ``df``. Pass a materialized DataFrame to avoid recomputing its plan."""
    df.show(PREVIEW_ROWS, truncate=40)
