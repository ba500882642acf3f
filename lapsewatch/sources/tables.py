"""The retail Parquet source tables, stored in a single data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapsewatch import schemas, storage

# Each micro-batch reads whole files up to this total size, so a backlog is processed in restartable steps.
BATCH_BYTES = 16 * 2**30


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``, oldest first."""
    if storage.is_file(spark, path):
        # The file source requires a directory or glob, so build a glob that matches only this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


@dataclass(frozen=True)
class Table:
    """A table stored as the file or directory ``<data_dir>/<name>.parquet``."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return storage.join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return stream_parquet(spark, self.path(data_dir), self.schema)


LEDGER = Table("invoice_lines", schemas.INVOICE_LINES)
FEED = Table("invoice_feed", schemas.INVOICE_FEED)
CUSTOMERS = Table("customer_base", schemas.RFM)
INVOICE_EXPORTS = Table("invoice_csv", schemas.TEXT_LINES)
CUSTOMER_EXPORTS = Table("customer_csv", schemas.TEXT_LINES)
