import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests import odd_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving time. Results must not depend on the time zone."""
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def tables() -> Path:
    """Return the directory containing the retail tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(tables, tmp_path_factory) -> str:
    """Copy the tables at the smallest scale factor to a temp directory, adding a file of edge-case rows to each."""
    output_dir = tmp_path_factory.mktemp("data")
    for name, rows in odd_rows.ROWS_BY_TABLE.items():
        base = pq.read_table(tables / "sf0.001" / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(base.schema.names, row, strict=True)) for row in rows],
            base.schema,
        )
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(base, table_dir / "usual.parquet")
        pq.write_table(edge_cases, table_dir / "odd.parquet")
    return str(output_dir)
